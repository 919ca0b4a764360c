"""Compute several conditional counts in one aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by_conditions(
    rows: DataFrame, by: Sequence[str], **conditions: str
) -> DataFrame:
    """Count the rows that match each SQL condition, returning one row per group and one column per condition."""
    return rows.groupBy(*by).agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        )
    )


def combine_counts(
    by: Sequence[str], first: DataFrame, *others: DataFrame
) -> DataFrame:
    """Merge the counts of several tables into one row per group. A group missing from a table counts as 0 there."""
    unioned = first
    for other in others:
        unioned = unioned.unionByName(other, allowMissingColumns=True)
    count_cols = [name for name in unioned.columns if name not in by]
    return unioned.groupBy(*by).agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols)
    )

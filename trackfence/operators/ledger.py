"""Joins against a ledger, the table of keys of the rows recorded as published ("tracked").

Ledger keys should be unique, but none of these joins fans out if a corrupt ledger contains duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.model import RecordKind


def filter_untracked(df: DataFrame, kind: RecordKind, ledger: DataFrame) -> DataFrame:
    """Return the rows whose key is not in the ledger."""
    return df.join(ledger, kind.key, "left_anti")


def filter_tracked(df: DataFrame, kind: RecordKind, ledger: DataFrame) -> DataFrame:
    """Return the rows whose key is in the ledger."""
    return df.join(ledger, kind.key, "left_semi")


def mark_tracked(
    df: DataFrame, kind: RecordKind, ledger: DataFrame, how: str = "left"
) -> DataFrame:
    """Add a ``tracked`` flag. With ``how="full"``, unmatched ledger keys are included with null data columns."""
    joined_df = df.join(
        ledger.distinct().selectExpr(*kind.key, "true AS tracked"), kind.key, how
    )
    return joined_df.selectExpr(*df.columns, "tracked IS NOT NULL AS tracked")


def count_rows_per_key(
    published: DataFrame, kind: RecordKind, ledger: DataFrame
) -> DataFrame:
    """Count the published rows (``copies``) and ledger rows (``entries``) for each key in either table.

    ``first_row_id`` is the smallest published ``row_id`` for the key.
    """
    return (
        published.select(*kind.key, "row_id")
        .unionByName(ledger, allowMissingColumns=True)
        .groupBy(*kind.key)
        .agg(
            F.expr("count(row_id) AS copies"),
            F.expr("min(row_id) AS first_row_id"),
            F.expr("count_if(row_id IS NULL) AS entries"),
        )
    )


def join_source_rows(keys: DataFrame, kind: RecordKind, source: DataFrame) -> DataFrame:
    """Left join each key to its source row and add ``in_source``, which is false if there is no match."""
    joined_df = keys.join(source.selectExpr("*", "true AS in_source"), kind.key, "left")
    return joined_df.fillna(False, ["in_source"])

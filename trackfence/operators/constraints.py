"""Checks for the not-null and unique key constraints that Parquet doesn't enforce."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.model import KINDS, LABEL_COLUMN_BY_MEASURE
from trackfence.sources import schemas

OPTIONAL_COLUMNS = {"geom", "status", "area", *LABEL_COLUMN_BY_MEASURE.values()}

NATURAL_KEYS = {
    "boundaries": ["project_id"],
    **{
        table: kind.key
        for kind in KINDS
        for table in (kind.source, kind.ledger, kind.published)
    },
}


class ConstraintError(ValueError):
    """Raised when a table has null or duplicate keys, so publishing from it could drop or duplicate rows."""


def build_constraint_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with counts of all rows, rows missing a required value, and duplicate natural keys."""
    return reduce(
        DataFrame.union,
        (_check_table_constraints(name, df) for name, df in tables.items()),
    )


def _check_table_constraints(table_name: str, df: DataFrame) -> DataFrame:
    is_incomplete = " OR ".join(
        f"{name} IS NULL"
        for name in schemas.columns(table_name)
        if name not in OPTIONAL_COLUMNS
    )
    return (
        df.groupBy(*NATURAL_KEYS[table_name])
        .agg(
            F.expr("count(*) AS copies"),
            F.expr(f"count_if({is_incomplete}) AS incomplete"),
        )
        .selectExpr(
            f"'{table_name}' AS table_name",
            "coalesce(sum(copies), 0) AS n_rows",
            "coalesce(sum(incomplete), 0) AS null_rows",
            "count_if(copies > 1) AS repeated_keys",
            "coalesce(sum(copies - 1), 0) AS surplus_rows",
        )
        .selectExpr("*", "null_rows = 0 AND repeated_keys = 0 AS passed")
    )

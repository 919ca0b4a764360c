"""Assign consecutive row ids in creation order, at any scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.runtime.workspace import materialize


def assign_row_ids(
    rows: DataFrame, order_by: Sequence[str], after: int
) -> tuple[DataFrame, int]:
    """Add a consecutive ``row_id`` from ``after + 1``, sorted by ``order_by``. Also return the highest id assigned.

    An unpartitioned window would run in one task. Instead each partition of a parallel sort numbers its
    own rows, and is then offset by the sizes of the preceding partitions. The sorted rows are
    materialized, so the ids stay the same if an executor is lost. Only one count per partition is
    collected.
    """
    sorted_rows = materialize(
        rows.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _slot",
        )
    )
    partition_stats = (
        sorted_rows.groupBy("_part").agg(F.min("_slot"), F.count("*")).collect()
    )

    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    max_row_id = after
    for partition_id, min_monotonic_id, n_rows in sorted(partition_stats):
        offsets[partition_id] = max_row_id + 1 - min_monotonic_id
        max_row_id += n_rows
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_part]"
    return (
        sorted_rows.selectExpr(f"_slot + {offset_expr} AS row_id", *rows.columns),
        max_row_id,
    )


def get_max_row_id(published: DataFrame) -> int:
    """Return the largest ``row_id`` in a published table, or 0 if it is empty."""
    return published.selectExpr("coalesce(max(row_id), 0)").collect()[0][0]

"""Window functions over animal tracks that also work when a track is too long for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.model import ANIMAL_KEY, TRACK_ORDER
from trackfence.runtime.limits import task_rows
from trackfence.runtime.workspace import materialize

_BLOCK_KEY = [*ANIMAL_KEY, "_block"]


class RunningAggregate(NamedTuple):
    """An aggregate of a SQL expression whose partial results can be merged with the same function."""

    function: str
    value: str


def nearest_non_null(expr: str) -> RunningAggregate:
    """Return an aggregate for the expression's nearest non-null value. For a struct, that is the adjacent row's."""
    return RunningAggregate("last", expr)


def running_max(expr: str) -> RunningAggregate:
    """Return an aggregate for the running maximum of the expression."""
    return RunningAggregate("max", expr)


def running_sum(expr: str) -> RunningAggregate:
    """Return an aggregate for the running sum of the expression."""
    return RunningAggregate("sum", expr)


@dataclass(frozen=True)
class TrackWindow:
    """An ordered window over each animal's rows, for adding running aggregates.

    If every track fits in one task, this is a plain window partitioned by animal. Otherwise the rows are
    range-partitioned into blocks of about equal size, and the windows run within blocks. A track that spans
    blocks carries over the partial aggregates of its earlier blocks, so the results are the same.
    """

    frame: DataFrame
    order: Sequence[str]
    in_blocks: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        order: Sequence[str] = TRACK_ORDER,
        derived_from: DataFrame | None = None,
    ) -> TrackWindow:
        """Create a window over each animal's rows. The ``order`` columns must have no ties and no nulls.

        If ``rows`` is expensive to compute, pass its upstream table as ``derived_from``. That table must have
        at least as many rows per animal. It is then counted instead, so ``rows`` is computed only once.
        """
        spark = rows.sparkSession
        n_blocks = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        track_lengths = (
            (rows if derived_from is None else derived_from)
            .groupBy(*ANIMAL_KEY)
            .count()
        )
        max_length, n_rows = track_lengths.selectExpr(
            "coalesce(max(count), 0)", "coalesce(sum(count), 0)"
        ).collect()[0]
        if max_length <= max(task_rows(spark), n_rows / n_blocks):
            return cls(rows, order, in_blocks=False)
        if derived_from is not None:
            # Range partitioning reads its input twice, first to sample the range boundaries.
            rows = materialize(rows)
        blocks = rows.repartitionByRange(n_blocks, *ANIMAL_KEY, *order).withColumn(
            "_block", F.spark_partition_id()
        )
        return cls(materialize(blocks), order, in_blocks=True)

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self.frame.drop("_block")

    def with_earlier(self, **aggregates: RunningAggregate) -> TrackWindow:
        """Add aggregates over the animal's preceding rows. They are null for its first row."""
        return self._scan(aggregates, forwards=True)

    def with_later(self, **aggregates: RunningAggregate) -> TrackWindow:
        """Add aggregates over the animal's following rows. They are null for its last row."""
        return self._scan(aggregates, forwards=False)

    def with_count(self, name: str, condition: str = "true") -> TrackWindow:
        """Add a running count of the animal's rows that match a condition, including the current row."""
        indicator = f"IF({condition}, 1L, 0L)"
        with_preceding_count = self.with_earlier(**{name: running_sum(indicator)}).frame
        return replace(
            self,
            frame=with_preceding_count.withColumn(
                name, F.expr(f"coalesce({name}, 0) + {indicator}")
            ),
        )

    def _scan(
        self, aggregates: Mapping[str, RunningAggregate], forwards: bool
    ) -> TrackWindow:
        rows = self.frame.selectExpr(
            "*",
            *(f"{aggregate.value} AS {name}" for name, aggregate in aggregates.items()),
        )
        if not self.in_blocks:
            return replace(
                self,
                frame=_aggregate_preceding(
                    rows, aggregates, ANIMAL_KEY, self.order, forwards
                ),
            )

        block_summaries = rows.groupBy(*_BLOCK_KEY).agg(
            *(
                F.expr(f"{self._summary(name, aggregate, forwards)} AS {name}")
                for name, aggregate in aggregates.items()
            )
        )
        carry_over = _aggregate_preceding(
            block_summaries, aggregates, ANIMAL_KEY, ["_block"], forwards
        ).dropna("all", subset=list(aggregates))
        # Add the carry-over to its block as an extra row, which sorts first because its order columns are null.
        unioned = rows.selectExpr("*", "true AS _own").unionByName(
            carry_over, allowMissingColumns=True
        )
        scanned = _aggregate_preceding(
            unioned, aggregates, _BLOCK_KEY, self.order, forwards
        )
        return replace(self, frame=scanned.filter("_own").drop("_own"))

    def _summary(self, name: str, aggregate: RunningAggregate, forwards: bool) -> str:
        if aggregate.function != "last":
            return f"{aggregate.function}({name})"
        sort_key = f"IF({name} IS NULL, NULL, struct({', '.join(self.order)}))"
        return f"{'max_by' if forwards else 'min_by'}({name}, {sort_key})"


def _aggregate_preceding(
    rows: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    partition_by: Sequence[str],
    order: Sequence[str],
    forwards: bool,
) -> DataFrame:
    """Replace each named column with its aggregate over the preceding rows."""
    order_clause = ", ".join(
        f"{column} {'ASC' if forwards else 'DESC'} NULLS FIRST" for column in order
    )
    window = f"PARTITION BY {', '.join(partition_by)} ORDER BY {order_clause} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return rows.withColumns(
        {
            name: F.expr(
                f"{function}({name}) {'IGNORE NULLS' if function == 'last' else ''} OVER ({window})"
            )
            for name, (function, _) in aggregates.items()
        }
    )

"""Reliable checkpoints that survive executor loss, and salted joins for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from trackfence.operators.skew import Salting
from trackfence.runtime.workspace import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class CheckpointedStage:
    """A reliably checkpointed DataFrame, with the row count and ``totals`` observed while writing it."""

    rows: DataFrame
    count: int
    totals: dict[str, int]


def checkpoint_stage(rows: DataFrame, **sum_exprs: str) -> CheckpointedStage:
    """Checkpoint ``rows`` to shared storage, summing each named SQL expression in the same pass.

    Upstream shuffle files are cleaned up immediately, since the checkpoint truncates the lineage.
    """
    conf = rows.sparkSession.conf
    observation = Observation()
    metrics = [
        F.expr(f"coalesce(sum({expr}), 0) AS {name}")
        for name, expr in {"n_rows": "1", **sum_exprs}.items()
    ]
    previous_cleanup = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        checkpointed = materialize(rows.observe(observation, *metrics))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup)
    totals = observation.get
    return CheckpointedStage(checkpointed, totals.pop("n_rows"), totals)


def skew_safe_join(
    source: CheckpointedStage,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a stage to a lookup table with few rows per key, salting hot keys to spread them across tasks."""
    return Salting(source.rows, source.count, join_keys).join(source.rows, lookup, how)

"""Size thresholds for choosing an execution strategy. They affect performance, never results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_CONF = "spark.trackfence.taskRows"
BROADCAST_BYTES_CONF = "spark.trackfence.broadcastBytes"

DEFAULT_TASK_ROWS = 250_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024

# Conservative size estimate for one key or small record in a hash table.
KEY_BYTES = 160

# A table counts as tiny if it fits within the broadcast limit divided by this factor.
TINY_BROADCAST_DIVISOR = 64


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group, such as an animal's track, that a task may process."""
    return int(spark.conf.get(TASK_ROWS_CONF, str(DEFAULT_TASK_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(
    spark: SparkSession, n_rows: int, row_bytes: int = KEY_BYTES
) -> bool:
    """Return whether a table of at most ``n_rows`` rows is within the broadcast limit."""
    return n_rows * row_bytes <= int(
        spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )


def broadcast_if_small(
    df: DataFrame, n_rows: int, row_bytes: int = KEY_BYTES
) -> DataFrame:
    """Hint a broadcast join if ``n_rows`` rows fit the broadcast limit, otherwise a sort-merge join."""
    return df.hint(
        "broadcast" if fits_broadcast(df.sparkSession, n_rows, row_bytes) else "merge"
    )


def broadcast_if_tiny(df: DataFrame, n_rows: int) -> DataFrame:
    """Like :func:`broadcast_if_small` with a lower limit, for joins to narrow rows that are cheap to shuffle.

    Every action rebuilds its broadcasts, so a larger one only pays off when it avoids shuffling full rows.
    """
    return broadcast_if_small(df, n_rows * TINY_BROADCAST_DIVISOR)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a batch input with fewer files than cores, so expensive per-row work uses every core.

    Large inputs already have enough files and are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if not df.isStreaming and 0 < len(df.inputFiles()) < cores
        else df
    )

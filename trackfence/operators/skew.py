"""Detect hot keys, and join skewed data without shuffling all rows of a key to one task."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.runtime.limits import (
    broadcast_if_small,
    fits_broadcast,
    get_shuffle_partitions,
    task_rows,
)
from trackfence.runtime.workspace import materialize_counting

# Expected number of sampled rows for a key that is exactly at the hot-key threshold.
HOT_KEY_SAMPLE_HITS = 32


class HotKeys:
    """The keys whose row count exceeds the per-task limit. Falsy if there are none.

    Each accounts for at least a full task of rows, so there are few even in a very large table.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str]):
        key_counts = rows.groupBy(*key).count()
        hot_keys, counts = materialize_counting(
            key_counts.filter(f"count > {task_rows(rows.sparkSession)}").drop("count")
        )
        self._keys = broadcast_if_small(hot_keys, counts["rows"])
        self._count = counts["rows"]

    def __len__(self) -> int:
        return self._count

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows without a hot key, then the rows with one."""
        key = self._keys.columns
        return rows.join(self._keys, key, "left_anti"), rows.join(
            self._keys, key, "left_semi"
        )


class Salting:
    """Salts the hot values of ``key``: those with over half of an average partition's share of the ``n_rows`` rows.

    There are at most a few hot keys per shuffle partition, whatever the size of the table. They are detected
    by sampling, which affects only how rows are partitioned, never the join result.
    """

    def __init__(self, rows: DataFrame, n_rows: int, key: Sequence[str]):
        self._key = list(key)
        self._ways: dict[int, int] = {}
        hot_threshold = max(
            4 * HOT_KEY_SAMPLE_HITS,
            n_rows / get_shuffle_partitions(rows.sparkSession) / 2,
        )
        if n_rows > hot_threshold:
            sample = rows.select(*key).sample(
                HOT_KEY_SAMPLE_HITS / hot_threshold, seed=0
            )
            hot_keys = (
                sample.groupBy(F.xxhash64(*key))
                .count()
                .filter(f"count >= {HOT_KEY_SAMPLE_HITS}")
            )
            self._ways = {
                key_hash: math.ceil(4 * n_sampled / HOT_KEY_SAMPLE_HITS)
                for key_hash, n_sampled in hot_keys.collect()
            }

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Shuffle-join rows to a lookup table with few rows per key, replicating those for each salt of a hot key."""
        if not self._ways:
            return rows.join(lookup.hint("merge"), self._key, how)
        key_hash = F.xxhash64(*self._key)
        n_salts_by_hash = F.from_json(F.lit(json.dumps(self._ways)), "map<string, int>")
        is_hot = key_hash.isin(list(self._ways))
        n_salts = n_salts_by_hash[key_hash.cast("string")]
        salted = rows.withColumn(
            "_salt", F.when(is_hot, F.pmod(F.hash(*rows.columns), n_salts)).otherwise(0)
        )
        replicated = lookup.withColumn(
            "_salt",
            F.explode(F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))),
        )
        return salted.join(replicated.hint("merge"), [*self._key, "_salt"], how).drop(
            "_salt"
        )


def join_key_summary(
    rows: DataFrame, summary: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Inner-join rows to a table that has at most one small row per key, typically their own aggregate.

    Spark cannot split a skewed join whose other side is an aggregation, so the summary is broadcast if it
    fits. Otherwise only its hot-key rows are broadcast, and the remaining keys use a shuffle join.
    """
    summary, counts = materialize_counting(summary)
    full_summary = broadcast_if_small(summary, counts["rows"])
    key = list(key)
    if fits_broadcast(rows.sparkSession, counts["rows"]) or not (
        hot_keys := HotKeys(rows, key)
    ):
        return rows.join(full_summary, key)
    other_rows, hot_rows = hot_keys.split(rows)
    _, hot_summary = hot_keys.split(summary)
    return other_rows.join(full_summary, key).union(
        hot_rows.join(broadcast_if_small(hot_summary, len(hot_keys)), key)
    )

"""Size-balanced sharding over a fixed set of virtual slots, using only built-in Spark functions.

Each record hashes to one of several thousand slots, and a persisted map assigns each slot to a shard. Rebalancing
produces the next version of that map, so only the records in reassigned slots have to move.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfence.llm.support.stages import checkpoint_stage
from trackfence.operators.row_ids import assign_row_ids

# Bytes per record in addition to its text, to account for the id.
RECORD_OVERHEAD = 8

_MAP_SCHEMA = "version int, n_shards int, shard_of_slot array<int>, slot_bytes array<long>, scattered array<long>"


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping, with each slot's size in bytes when the version was created.

    Records are hashed by text, so identical texts share a shard. A text whose duplicates would fill more than
    half a shard is salted with the record id to avoid skew; ``scattered`` lists the hashes of these few hot keys.
    """

    version: int
    n_shards: int
    shard_of_slot: list[int]
    slot_bytes: list[int]
    scattered: list[int]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write this version to ``folder``. Fails if the version already exists."""
        map_df = spark.range(1, numPartitions=1).select(
            _json_literal(asdict(self), _MAP_SCHEMA).alias("map")
        )
        map_df.select("map.*").drop("version").write.parquet(
            f"{folder}/version={self.version}"
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> SlotMap:
        """Load the given version from ``folder``, defaulting to the latest."""
        versions = spark.read.schema(_MAP_SCHEMA).parquet(folder)
        if version is not None:
            versions = versions.filter(F.col("version") == version)
        if (row := versions.orderBy(F.desc("version")).first()) is None:
            raise LookupError(f"{folder} holds no such slot map")
        return cls(**row.asDict())


class Records:
    """Document sizes and hashes, computed once and reused for shard planning and assignment.

    A record's ``size`` is its text length in bytes (0 if null) plus 8. Duplicate rows are separate
    records in the same slot, null ids are allowed, and other columns are ignored.
    """

    def __init__(self, docs: DataFrame):
        content = _text_bytes()
        records = docs.select(
            "doc_id",
            (F.length(content).cast("long") + RECORD_OVERHEAD).alias("size"),
            F.crc32(content).alias("text_crc32"),
            F.xxhash64(content).alias("text_hash"),
            F.monotonically_increasing_id().alias("serial"),
        )
        stage = checkpoint_stage(records, size="size")
        self._rows = stage.rows
        self._total_bytes = stage.totals["size"]

    def plan(self, n_shards: int, n_slots: int = 8192) -> SlotMap:
        """Create the initial slot map. Allow at least a few dozen slots per shard at the maximum expected shard count."""
        return self.rebalance(
            SlotMap(0, 0, [-1] * n_slots, [0] * n_slots, []), n_shards
        )

    def rebalance(
        self, current: SlotMap, n_shards: int | None = None, tolerance: float = 0.01
    ) -> SlotMap:
        """Return the next version of the slot map for these records, optionally with a new shard count.

        Slots only move off shards that were removed or that exceed the target size by more than ``tolerance``.
        """
        n_shards = current.n_shards if n_shards is None else n_shards
        n_slots = len(current.shard_of_slot)
        if not 0 < n_shards <= n_slots:
            raise ValueError(
                f"the number of shards must be between 1 and the {n_slots} slots"
            )
        text_sizes = self._rows.groupBy("text_hash").agg(F.sum("size").alias("size"))
        hot_keys = text_sizes.filter(
            F.col("size") > self._total_bytes / n_shards / 2
        ).select("text_hash")
        salted_hashes = sorted(
            {*current.scattered, *(row.text_hash for row in hot_keys.collect())}
        )
        slot_bytes = _collect_totals(
            self._slotted(n_slots, salted_hashes),
            "virtual_slot",
            F.sum("size"),
            n_slots,
        )
        shard_of_slot = _rebalance_slots(
            current.shard_of_slot, slot_bytes, n_shards, tolerance
        )
        return SlotMap(
            current.version + 1, n_shards, shard_of_slot, slot_bytes, salted_hashes
        )

    def assign(self, slot_map: SlotMap) -> DataFrame:
        """Return each record's ``doc_id``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard`` and ``position``.

        Positions are consecutive from 0 within each shard, ordered by slot, id and text hash. They come from a
        distributed sort, which also splits slots with few bytes but many rows, such as the slot of all empty texts.
        """
        with_slot = self._slotted(len(slot_map.shard_of_slot), slot_map.scattered)
        with_shard = with_slot.withColumns(
            {
                "shard": _shard_id(F.col("virtual_slot"), slot_map),
                "unnamed": F.isnull("doc_id"),
            }
        )
        sort_cols = [
            "shard",
            "virtual_slot",
            "unnamed",
            "doc_id",
            "text_hash",
            "serial",
        ]
        numbered, _ = assign_row_ids(with_shard, sort_cols, after=-1)
        shard_offsets = _json_literal(
            _collect_totals(numbered, "shard", F.min("row_id"), slot_map.n_shards),
            "array<long>",
        )
        position = F.col("row_id") - shard_offsets[F.col("shard")]
        return numbered.select(
            "doc_id",
            "size",
            "text_crc32",
            "virtual_slot",
            "shard",
            position.alias("position"),
        )

    def _slotted(self, n_slots: int, salted_hashes: list[int]) -> DataFrame:
        return self._rows.withColumn(
            "virtual_slot", _slot_id(F.col("text_hash"), n_slots, salted_hashes)
        )


def write_shards(docs: DataFrame, slot_map: SlotMap, folder: str) -> None:
    """Write full documents with their ``virtual_slot`` to a new folder, as Parquet partitioned by ``shard``.

    Spark splits a large shard across tasks. Files are sorted by slot, so a reassigned slot is cheap to read.
    """
    slot = _slot_id(
        F.xxhash64(_text_bytes()), len(slot_map.shard_of_slot), slot_map.scattered
    )
    with_shard = docs.withColumns(
        {"virtual_slot": slot, "shard": _shard_id(slot, slot_map)}
    )
    sorted_docs = with_shard.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "virtual_slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(folder)


def _text_bytes() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def _slot_id(text_hash: Column, n_slots: int, salted_hashes: list[int]) -> Column:
    slot_hash = F.when(
        text_hash.isin(salted_hashes), F.xxhash64("doc_id", text_hash)
    ).otherwise(text_hash)
    return F.pmod(slot_hash, F.lit(n_slots)).cast("int")


def _shard_id(slot: Column, slot_map: SlotMap) -> Column:
    return _json_literal(slot_map.shard_of_slot, "array<int>")[slot]


def _collect_totals(
    df: DataFrame, group_col: str, agg_expr: Column, n_groups: int
) -> list[int]:
    """Collect one aggregate per slot or shard, defaulting to 0 for those with no rows."""
    totals = dict(df.groupBy(group_col).agg(agg_expr).collect())
    return [totals.get(group_id, 0) for group_id in range(n_groups)]


def _rebalance_slots(
    shard_of_slot: Sequence[int],
    slot_bytes: Sequence[int],
    n_shards: int,
    tolerance: float,
) -> list[int]:
    """Evict excess slots from overloaded shards, then assign free slots, largest first, to the least loaded shard."""
    target_bytes = sum(slot_bytes) / n_shards
    assignments = [shard if 0 <= shard < n_shards else None for shard in shard_of_slot]
    loads = [0] * n_shards
    for shard, size in zip(assignments, slot_bytes):
        if shard is not None:
            loads[shard] += size
    overloaded = {
        shard
        for shard, load in enumerate(loads)
        if load > target_bytes * (1 + tolerance)
    }
    largest_first = sorted(range(len(assignments)), key=lambda slot: -slot_bytes[slot])
    for slot in largest_first:
        if (shard := assignments[slot]) in overloaded and 0 < slot_bytes[slot] <= loads[
            shard
        ] - target_bytes:
            loads[shard] -= slot_bytes[slot]
            assignments[slot] = None
    for slot in largest_first:
        if assignments[slot] is None:
            # Assign empty slots round-robin so that future records are distributed evenly.
            assignments[slot] = (
                loads.index(min(loads)) if slot_bytes[slot] else slot % n_shards
            )
            loads[assignments[slot]] += slot_bytes[slot]
    return assignments


def _json_literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    max_partition_rows,
    random_text,
)
from trackfence.llm.sharding import Records, SlotMap, write_shards

HOT_TEXT = "a third of all rows " * 8


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [random_text(rng, rng.randint(1, 40)) for _ in range(1500)]
    return [
        (doc_id, rng.choice(texts) if doc_id % 3 else HOT_TEXT)
        for doc_id in range(3000)
    ] + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def records(spark, rows):
    return Records(create_documents_df(spark, rows))


def get_shard_loads(slot_map):
    bytes_by_shard = Counter()
    for shard, size in zip(slot_map.shard_of_slot, slot_map.slot_bytes):
        bytes_by_shard[shard] += size
    return bytes_by_shard


def test_shards_are_balanced_and_positions_contiguous_despite_hot_key(rows, records):
    shards = defaultdict(list)
    for row in records.assign(records.plan(12)).collect():
        shards[row.shard].append(row)
    shard_sizes = [sum(row.size for row in shard) for shard in shards.values()]
    assert sorted(shards) == list(range(12)) and max(shard_sizes) < 1.01 * min(
        shard_sizes
    )
    assert all(
        sorted(row.position for row in shard) == list(range(len(shard)))
        for shard in shards.values()
    )
    actual = Counter(
        (row.doc_id, row.size) for shard in shards.values() for row in shard
    )
    assert actual == Counter(
        (doc_id, len((text or "").encode()) + 8) for doc_id, text in rows
    )
    shard_count_by_crc = Counter(
        crc for shard in shards.values() for crc in {row.text_crc32 for row in shard}
    )
    assert sum(count > 1 for count in shard_count_by_crc.values()) == 1


def test_slot_with_many_small_rows_is_numbered_without_partition_skew(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(6)
    records = Records(
        create_documents_df(
            spark,
            [(doc_id, random_text(rng, 40)) for doc_id in range(2000)]
            + [(None, "")] * 2000,
        )
    )
    slot_map = records.plan(4)
    assigned_df = records.assign(slot_map)
    assert slot_map.scattered == [] and max_partition_rows(assigned_df) < 1000
    shard_positions = {(row.shard, row.position) for row in assigned_df.collect()}
    assert len(shard_positions) == 4000 and all(
        position == 0 or (shard, position - 1) in shard_positions
        for shard, position in shard_positions
    )


@pytest.mark.parametrize("n_shards", [9, 12, 13, 24])
def test_rebalance_keeps_data_movement_near_minimum(records, n_shards):
    old_map = records.plan(12)
    new_map = records.rebalance(old_map, n_shards)
    slots = zip(old_map.shard_of_slot, new_map.shard_of_slot, new_map.slot_bytes)
    moved_bytes = sum(
        size for old_shard, new_shard, size in slots if old_shard != new_shard
    )
    assert moved_bytes <= 1.02 * sum(new_map.slot_bytes) * abs(n_shards - 12) / max(
        n_shards, 12
    )
    assert sorted(get_shard_loads(new_map)) == list(range(n_shards))
    assert max(get_shard_loads(new_map).values()) < 1.03 * min(
        get_shard_loads(new_map).values()
    )


def test_slot_map_versions_are_persisted_and_never_overwritten(
    spark, records, tmp_path
):
    map_v1 = records.plan(4, n_slots=1024)
    map_v2 = records.rebalance(map_v1, 5)
    for slot_map in (map_v1, map_v2):
        slot_map.save(spark, str(tmp_path))
    assert (
        SlotMap.load(spark, str(tmp_path), 1),
        SlotMap.load(spark, str(tmp_path)),
    ) == (map_v1, map_v2)
    with pytest.raises(AnalysisException):
        map_v1.save(spark, str(tmp_path))
    with pytest.raises(LookupError):
        SlotMap.load(spark, str(tmp_path), 3)


def test_writes_documents_to_assigned_shards(spark, rows, records, tmp_path):
    slot_map = records.plan(5)
    write_shards(create_documents_df(spark, rows), slot_map, f"{tmp_path}/shards")
    written_rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(rows)
    assigned_rows = records.assign(slot_map).collect()
    assert Counter((row.doc_id, row.shard) for row in written_rows) == Counter(
        (row.doc_id, row.shard) for row in assigned_rows
    )


def test_oversized_document_gets_dedicated_shard(spark):
    records = Records(
        create_documents_df(spark, [(0, "x" * 3_000_000), *EDGE_CASE_ROWS])
    )
    shards = records.assign(records.plan(3)).orderBy("size").select("shard").collect()
    assert shards[-1] not in shards[:-1]


def test_empty_input_distributes_slots_evenly(spark):
    records = Records(create_documents_df(spark, []))
    slot_map = records.plan(4)
    assert records.assign(slot_map).collect() == []
    assert set(Counter(slot_map.shard_of_slot).values()) == {2048}


def test_physical_plan_has_no_python_udfs_or_single_partition_exchange(records, capsys):
    records.assign(records.plan(4)).explain()
    physical_plan = capsys.readouterr().out
    assert not any(
        keyword in physical_plan
        for keyword in ("Python", "Arrow", "Pandas", "SinglePartition")
    )

"""Tests for the Parquet source, the state store and the shared scratch directory."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.support.tables import (
    make_arrow_table,
    fix,
    frame,
    published,
    values,
    write_tables,
)
from trackfence.model import LOCATION
from trackfence.plans.setup import create_tables, register_external_tables
from trackfence.plans.updates import delete, row_id_counter_name
from trackfence.queries.steps import scan_source
from trackfence.runtime.workspace import (
    CHECKPOINT_DIR_CONF,
    materialize_counting,
    new_scratch_path,
    get_shared_dir,
)
from trackfence.sources import schemas
from trackfence.sources.commits import CommitLog, ConcurrentRunError
from trackfence.sources.store import StateStore, Update
from trackfence.sources.tables import ParquetSource

LEDGER = LOCATION.ledger


def make_append_update(spark, *fix_ids: int) -> Update:
    return Update(append={LEDGER: frame(spark, LEDGER, map(fix, fix_ids))})


def test_create_tables_writes_empty_tables_with_expected_schemas(spark, store):
    state = create_tables(store)
    for table in state.parts:
        stored_df = spark.read.parquet(*state.paths(table))
        schemas.require_schema(table, stored_df.schema)
        assert stored_df.isEmpty()


def test_previous_snapshot_remains_readable(spark, store):
    first = store.snapshot().commit(make_append_update(spark, 1))
    first.commit(
        Update(replace={LEDGER: first[LEDGER].selectExpr("fix_id + 10 AS fix_id")}),
        make_append_update(spark, 2),
    )
    assert (
        values(first[LEDGER], "fix_id"),
        values(store.snapshot()[LEDGER], "fix_id"),
    ) == ([1], [2, 11])
    assert store.leftovers() == first.paths(LEDGER)


def test_concurrent_commit_is_rejected(spark, store):
    base_snapshot = store.snapshot()
    base_snapshot.commit(make_append_update(spark, 1))
    with pytest.raises(ConcurrentRunError):
        base_snapshot.commit(make_append_update(spark, 2))
    assert values(store.snapshot()[LEDGER], "fix_id") == [1]


def test_commit_log_finds_latest_version_after_old_entries_are_deleted(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    assert log.latest() == (0, {})
    for version in range(1, 20):
        log.add(version, {"n": version})
        assert log.latest() == (version, {"n": version})
    (tmp_path / "_commits" / "0000000001.json").unlink()
    assert log.latest() == (19, {"n": 19})


def test_commit_rejects_column_type_mismatch(spark, store):
    with pytest.raises(schemas.SchemaError, match="fix_id should be bigint but is int"):
        store.snapshot().commit(
            Update(append={LEDGER: spark.sql("SELECT 1 AS fix_id")})
        )


def test_compaction_preserves_rows_and_store_is_relocatable(spark, store, tmp_path):
    store.snapshot().commit(make_append_update(spark, 1)).commit(
        make_append_update(spark, 2)
    )
    assert len(store.snapshot().compact().paths(LEDGER)) == 1
    copied_state = StateStore(
        spark, str(shutil.copytree(store.folder, tmp_path / "copy"))
    ).snapshot()
    assert copied_state.paths(LEDGER)[0].startswith(str(tmp_path / "copy"))
    assert values(copied_state[LEDGER], "fix_id") == [1, 2]


@pytest.mark.parametrize("folder", ["state", "a state with 100% spaces"])
def test_delete_rewrites_only_affected_file(spark, tmp_path, folder):
    store = StateStore(spark, str(tmp_path / folder))
    before = store.snapshot().commit(
        Update(append={LEDGER: spark.range(0, 400, numPartitions=4).toDF("fix_id")})
    )
    after = before.commit(delete(before, LEDGER, frame(spark, LEDGER, [fix(250)])))

    assert values(after[LEDGER], "fix_id") == [*range(250), *range(251, 400)]
    assert len(set(before[LEDGER].inputFiles()) & set(after[LEDGER].inputFiles())) == 3
    assert values(spark.read.parquet(*store.leftovers()), "fix_id") == list(
        range(200, 300)
    )
    assert (
        after.commit(delete(after, LEDGER, frame(spark, LEDGER, [fix(250)]))) == after
    )
    copied_state = StateStore(
        spark, str(shutil.copytree(store.folder, tmp_path / "copy"))
    ).snapshot()
    assert all(
        path.startswith(str(tmp_path / "copy")) for path in copied_state.paths(LEDGER)
    )


def test_drop_preserves_files_of_external_tables_and_previous_runs(
    spark, store, tmp_path
):
    external_dir = write_tables(
        tmp_path / "given", published_locations=published([fix(5), fix(6)])
    )
    register_external_tables(
        store, ParquetSource(spark, external_dir), [LOCATION.published]
    ).commit(make_append_update(spark, 5))
    copied_store = StateStore(
        spark, str(shutil.copytree(store.folder, tmp_path / "from an earlier run"))
    )
    files_before = set(tmp_path.rglob("*.parquet"))
    state = copied_store.drop([LOCATION.published, LEDGER])

    assert (state.parts, state.counters) == ({}, {row_id_counter_name(LOCATION): 2})
    assert set(tmp_path.rglob("*.parquet")) == files_before
    assert values(spark.read.parquet(*copied_store.leftovers(LEDGER)), "fix_id") == [5]


@pytest.mark.parametrize(
    ("damaged", "column"), [(0, "status"), (2, "status"), (1, "geom"), (2, "fix_date")]
)
def test_read_fails_when_any_file_is_missing_a_column(spark, tmp_path, damaged, column):
    (table_dir := tmp_path / "locations.parquet").mkdir()
    for file_index in range(3):
        pq.write_table(
            make_arrow_table("locations", [fix(file_index, status="H"), fix(9, None)]),
            table_dir / f"{file_index}.parquet",
        )
    assert scan_source(spark, str(tmp_path)).count() == 6

    pq.write_table(
        make_arrow_table("locations", [fix(1, status="H")]).drop(column),
        table_dir / f"{damaged}.parquet",
    )
    with pytest.raises(
        schemas.SchemaError, match=f"{column} is missing in .*{damaged}.parquet"
    ):
        scan_source(spark, str(tmp_path))


def test_register_external_tables_does_not_overwrite_existing_tables(
    spark, store, tmp_path
):
    create_tables(store)
    with pytest.raises(FileExistsError):
        register_external_tables(
            store,
            ParquetSource(spark, write_tables(tmp_path, location_ledger=[])),
            [LEDGER],
        )


def test_read_fails_on_missing_table_or_schema_mismatch(spark, tmp_path):
    pq.write_table(pa.table({"fix_id": ["1"]}), tmp_path / "location_ledger.parquet")
    pq.write_table(pa.table({"project_id": ["park"]}), tmp_path / "boundaries.parquet")
    source = ParquetSource(spark, str(tmp_path))
    with pytest.raises(
        schemas.SchemaError, match="fix_id should be bigint but is string"
    ):
        source[LEDGER]
    with pytest.raises(schemas.SchemaError, match="area .* is missing"):
        source["boundaries"]
    with pytest.raises(AnalysisException):
        source["locations"]


def test_intermediate_results_are_written_to_shared_dir(spark):
    shared_dir = Path(spark.conf.get(CHECKPOINT_DIR_CONF))
    checkpoints_before = set(shared_dir.glob("*/rdd-*"))
    df, counts = materialize_counting(spark.range(10), even="id % 2 = 0")
    assert (counts, df.count()) == ({"rows": 10, "even": 5}, 10)
    assert set(shared_dir.glob("*/rdd-*")) - checkpoints_before
    assert Path(new_scratch_path(spark, "trial")).parent == shared_dir


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))

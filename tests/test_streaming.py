"""Tests for the streaming jobs: late data, duplicates, restarts and replayed micro-batches."""

from __future__ import annotations

import shutil
from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_same_rows, run_duckdb
from tests.support.tables import (
    ALSO_INSIDE,
    INSIDE,
    OUTSIDE,
    SQUARE,
    make_arrow_table,
    at_hour,
    make_boundary,
    make_change,
    fix,
    frame,
    make_movement,
    values,
)
from trackfence.model import LOCATION, MOVEMENT
from trackfence.operators.geofence import Geofence
from trackfence.operators.rules import create_projects_df
from trackfence.plans.setup import create_tables
from trackfence.plans.sync import QUARANTINE
from trackfence.queries.catalog import get_all_queries, load_duckdb_sql
from trackfence.sources.store import StateStore
from trackfence.streaming import crossings, live_views
from trackfence.streaming.crossings import CROSSING_ALERTS, alert_on_crossings
from trackfence.streaming.publisher import publish_arrivals
from trackfence.streaming.runner import read_file_stream

HOURS_PER_MONTH = 24 * 31


class FailAfterCommitStore(StateStore):
    """Store that fails after committing the tables but before Spark checkpoints the batch as complete."""

    def advance(self, *args):
        super().advance(*args)
        raise ConnectionError("lost after the commit")


class FailBeforeCommitStore(StateStore):
    def advance(self, *args):
        raise ConnectionError("lost before the commit")


@pytest.fixture(scope="module")
def geofence(spark):
    return Geofence(
        frame(spark, "boundaries", [make_boundary("park", [SQUARE])]), reuse=True
    )


@pytest.fixture(scope="module")
def park(spark):
    return create_projects_df(spark, ["park"])


@pytest.fixture
def deliver(spark, tmp_path: Path) -> Callable:
    """Return a function that writes rows to a new file in the input directory and returns a stream over it."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_batch(table: str, rows: Iterable[dict]):
        pq.write_table(
            make_arrow_table(table, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        return read_file_stream(spark, str(input_dir), table, files_per_batch=1)

    return write_batch


@pytest.mark.parametrize("kind", [LOCATION, MOVEMENT], ids=lambda kind: kind.name)
def test_stream_appends_same_rows_as_batch_sync(spark, sample_folder, kind):
    appended = get_all_queries()[f"stream_publish_{kind.source}"](
        spark, sample_folder
    ).toArrow()
    expected = run_duckdb(
        f"SELECT * FROM ({load_duckdb_sql()[f'sync_{kind.source}']}) WHERE is_new",
        sample_folder,
    )
    assert sorted(appended["row_id"].to_pylist()) == sorted(
        expected["row_id"].to_pylist()
    )
    assert_same_rows(
        appended.drop("row_id"), expected.select(appended.column_names[1:])
    )


@pytest.mark.parametrize("failing_store", [FailBeforeCommitStore, FailAfterCommitStore])
def test_replayed_batch_is_published_exactly_once(
    spark, store, geofence, park, deliver, failing_store
):
    create_tables(store)
    first_batch = [make_movement(5), make_movement(5), make_movement(6, speed=None)]
    with pytest.raises(StreamingQueryException):
        publish_arrivals(
            deliver("movements", first_batch),
            MOVEMENT,
            geofence,
            park,
            failing_store(spark, store.folder),
        ).awaitTermination()
    publish_arrivals(
        deliver("movements", [*first_batch, make_movement(-9000)]),
        MOVEMENT,
        geofence,
        park,
        store,
    ).awaitTermination()

    state = store.snapshot()
    assert values(state[MOVEMENT.published], "row_id", "start_date", "speed_t") == [
        (1, at_hour(5), "0.5"),
        (2, at_hour(-9000), "0.5"),
    ]
    assert values(state[MOVEMENT.ledger], "start_date") == [at_hour(-9000), at_hour(5)]
    assert values(state[QUARANTINE], "start_date") == [at_hour(6)]


@pytest.mark.parametrize("failing_store", [FailBeforeCommitStore, FailAfterCommitStore])
def test_replayed_batch_is_counted_exactly_once(
    spark, store, geofence, deliver, failing_store
):
    stream_df = deliver(
        "locations", [fix(1), fix(2, OUTSIDE), fix(3, hour=HOURS_PER_MONTH)]
    )
    with pytest.raises(StreamingQueryException):
        live_views.count_fixes_daily(
            stream_df, geofence, failing_store(spark, store.folder)
        ).awaitTermination()
    live_views.count_fixes_daily(
        deliver("locations", [fix(4, None), fix(5, OUTSIDE, status="")]),
        geofence,
        store,
    ).awaitTermination()
    assert values(store.snapshot().get(live_views.DAILY_COUNTS), "*") == [
        ("park", at_hour(0).date(), 4, 1, 1, 1),
        ("park", at_hour(HOURS_PER_MONTH).date(), 1, 0, 0, 0),
    ]


def test_late_changes_do_not_override_newer_updates_or_deletes(
    spark, store, geofence, park, deliver
):
    batches = [
        (
            [
                make_change(5, "delete", 0, fix(1)),
                make_change(6, "update", 0, fix(2, status="H")),
            ],
            [(3, 5, None)],
        ),
        (
            [
                make_change(4, "update", 0, fix(1)),
                make_change(7, "update", 0, fix(2, ALSO_INSIDE)),
            ],
            [(2, 6, 7), (3, 5, None)],
        ),
        (
            [
                make_change(6, "update", 0, fix(2, status="H")),
                make_change(8, "update", 0, fix(3, OUTSIDE)),
            ],
            [(2, 6, 7)],
        ),
    ]
    for changes, expected in batches:
        live_views.initialize_live_locations(
            frame(spark, "locations", [fix(1), fix(2), fix(3), fix(4, None)]),
            geofence,
            park,
            store,
        )
        live_views.apply_location_changes(
            deliver("location_changes", changes), geofence, park, store
        ).awaitTermination()
        assert (
            values(
                store.snapshot().get(live_views.LIVE_LOCATIONS),
                "fix_id",
                "geom.lon",
                "change_id",
            )
            == expected
        )


def test_latest_position_ignores_late_and_withheld_fixes(
    store, geofence, park, deliver
):
    batches = [
        ([fix(1, hour=5), fix(2, hour=5)], 2),
        ([fix(3, hour=1), fix(8, OUTSIDE), fix(9, None)], 2),
        ([fix(6)], 6),
    ]
    for fixes, expected in batches:
        live_views.track_latest_positions(
            deliver("locations", fixes), geofence, park, store
        ).awaitTermination()
        assert values(store.snapshot().get(live_views.LATEST_POSITIONS), "fix_id") == [
            expected
        ]


def test_late_fixes_insert_update_and_delete_alerts(store, geofence, deliver):
    def make_fix_in_month(month: int, position) -> dict:
        return fix(month, position, hour=month * HOURS_PER_MONTH)

    batches = [
        (
            [make_fix_in_month(1, INSIDE), make_fix_in_month(9, OUTSIDE)],
            [(9, "exit", 1)],
        ),
        ([make_fix_in_month(3, INSIDE)], [(9, "exit", 3)]),
        (
            [make_fix_in_month(7, OUTSIDE), make_fix_in_month(12, INSIDE)],
            [(7, "exit", 3), (12, "entry", 9)],
        ),
        ([make_fix_in_month(5, None)], [(7, "exit", 3), (12, "entry", 9)]),
        (
            [make_fix_in_month(0, OUTSIDE), make_fix_in_month(7, OUTSIDE)],
            [(1, "entry", 0), (7, "exit", 3), (12, "entry", 9)],
        ),
    ]
    for fixes, expected in batches:
        alert_on_crossings(
            deliver("locations", fixes), geofence, store
        ).awaitTermination()
        assert (
            values(
                store.snapshot().get(CROSSING_ALERTS),
                "fix_id",
                "direction",
                "previous_fix_id",
            )
            == expected
        )


def test_late_fix_reads_only_its_month_and_endpoints_of_other_months(
    store, geofence, deliver
):
    fixes = [
        fix(100 * m + n, hour=m * HOURS_PER_MONTH + n, animal=f"0{n % 2}")
        for m in range(6)
        for n in range(40)
    ]
    crossings.alert_on_crossings(
        deliver("locations", fixes), geofence, store
    ).awaitTermination()
    state = store.snapshot()
    affected_month_df = (
        state[crossings.FIX_HISTORY]
        .filter("fix_id = 101")
        .select("slice", "project_id", "animal_id")
    )
    endpoint_ids = {100 * month + n for month in range(6) for n in (1, 39)}
    assert set(
        values(crossings.read_adjacent_fixes(state, affected_month_df), "fix_id")
    ) == {*range(101, 140, 2), *endpoint_ids}


@pytest.mark.parametrize("restored", ["_streams", "_commits"])
def test_mismatched_checkpoint_and_state_are_rejected(
    spark, store, geofence, park, deliver, tmp_path, restored
):
    create_tables(store)
    backup_dir = shutil.copytree(store.folder, tmp_path / "backup")
    publish_arrivals(
        deliver("locations", [fix(1)]), LOCATION, geofence, park, store
    ).awaitTermination()
    shutil.copytree(
        store.folder,
        backup_dir,
        ignore=shutil.ignore_patterns(restored),
        dirs_exist_ok=True,
    )
    stream_df = deliver("locations", [fix(2)])
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="CheckpointError"):
            publish_arrivals(
                stream_df, LOCATION, geofence, park, StateStore(spark, str(backup_dir))
            ).awaitTermination()


def test_input_file_missing_status_column_publishes_nothing(
    spark, store, geofence, park, deliver, tmp_path
):
    before = create_tables(store)
    stream_df = deliver("locations", [])
    pq.write_table(
        make_arrow_table("locations", [fix(1, status="H")]).drop("status"),
        tmp_path / "inbox" / "0.parquet",
    )
    with pytest.raises(StreamingQueryException, match="status is missing"):
        publish_arrivals(stream_df, LOCATION, geofence, park, store).awaitTermination()
    assert store.snapshot() == before

"""Tests for incremental sync across multiple runs, including failure handling and recovery."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support.tables import (
    ALSO_INSIDE,
    OUTSIDE,
    SQUARE,
    at_hour,
    make_boundary,
    fix,
    create_dataframes,
    make_movement,
    published,
    values,
)
from trackfence.model import KINDS, LOCATION, MOVEMENT, STATE_TABLES
from trackfence.operators.constraints import ConstraintError
from trackfence.operators.rules import create_projects_df
from trackfence.plans import handover
from trackfence.plans.drill import simulate_sync_failure
from trackfence.plans.setup import copy_tables, create_tables
from trackfence.plans.sync import (
    QUARANTINE,
    SyncCounts,
    rebuild,
    run_sync,
    run_takedown,
)
from trackfence.runtime.limits import BROADCAST_BYTES_CONF, KEY_BYTES
from trackfence.sources.schemas import SchemaError
from trackfence.sources.store import MissingTableError, StateStore, Update

PARK = make_boundary("park", [SQUARE])


def make_source(spark, locations=(), movements=(), boundaries=(PARK,)):
    return create_dataframes(
        spark, locations=locations, movements=movements, boundaries=boundaries
    )


def seed_store(spark, store, **tables):
    copy_tables(
        store, create_dataframes(spark, **(dict.fromkeys(STATE_TABLES, ()) | tables))
    )


def list_parquet_files(store) -> set[Path]:
    return set(Path(store.folder).rglob("*.parquet"))


@pytest.fixture
def park(spark):
    return create_projects_df(spark, ["park"])


def test_initial_sync_publishes_and_rerun_is_noop(spark, store):
    source = make_source(
        spark,
        [fix(2), fix(1), fix(3, OUTSIDE)],
        [make_movement(1), make_movement(2, speed=None)],
    )
    projects = create_projects_df(spark, ["park", "unbounded"])
    create_tables(store)
    first_run = run_sync(source, store, projects)

    assert values(first_run.report(), "*") == [
        ("location", 0, 0, 0, 2, 2, 2),
        ("movement", 0, 0, 1, 1, 1, 1),
    ]
    assert first_run.unfenced_projects == ["unbounded"]
    assert values(
        first_run.state[LOCATION.published], "row_id", "fix_id", "geom.srid"
    ) == [(1, 1, 4326), (2, 2, 4326)]
    assert values(
        first_run.state[MOVEMENT.published],
        "row_id",
        "duration_t",
        "distance_t",
        "speed_t",
    ) == [(1, "1.0", "12.3", "0.5")]
    assert values(first_run.state[MOVEMENT.ledger], "start_date") == [at_hour(1)]
    assert values(first_run.state[QUARANTINE], "start_date") == [at_hour(2)]

    files_before = list_parquet_files(store)
    create_tables(store)
    second_run = run_sync(source, store, projects)
    assert second_run.counts == {
        LOCATION: SyncCounts(0, 0, 0, 0),
        MOVEMENT: SyncCounts(0, 0, 1, 0),
    }
    assert (store.snapshot(), list_parquet_files(store)) == (
        first_run.state,
        files_before,
    )


def test_republished_fix_gets_new_row_id(spark, store, park):
    create_tables(store)
    for status, expected in [
        (None, [(1, 1), (2, 2)]),
        ("", [(1, 1)]),
        (None, [(1, 1), (3, 2)]),
    ]:
        run_sync(
            make_source(spark, [fix(1), fix(2, status=status)]),
            StateStore(spark, store.folder),
            park,
            [LOCATION],
        )
        assert (
            values(store.snapshot()[LOCATION.published], "row_id", "fix_id") == expected
        )
        assert values(store.snapshot()[LOCATION.ledger], "fix_id") == [
            fix_id for _, fix_id in expected
        ]


def test_large_retraction_broadcasts_keys_only_for_the_two_table_rewrites(
    spark, store, park, configure, monkeypatch
):
    movements = [make_movement(hour) for hour in range(30)]
    seed_store(
        spark,
        store,
        published_movements=published([*movements, movements[-1]]),
        movement_ledger=movements,
    )
    configure(BROADCAST_BYTES_CONF, 100 * KEY_BYTES)
    right_side_plans = []
    original_join = type(park).join

    def spy_join(df, other, on=None, how=None):
        if on == MOVEMENT.key:
            right_side_plans.append(other._jdf.queryExecution().analyzed().toString())
        return original_join(df, other, on, how)

    monkeypatch.setattr(type(park), "join", spy_join)
    result = run_sync(
        make_source(spark, movements=movements[:10]), store, park, [MOVEMENT]
    )

    assert result.counts == {MOVEMENT: SyncCounts(20, 21, 0, 0)}
    assert values(result.state[MOVEMENT.published], "row_id", "speed_t") == [
        (i + 1, "0.5") for i in range(10)
    ]
    assert values(result.state[MOVEMENT.ledger], "start_date") == [
        at_hour(hour) for hour in range(10)
    ]
    assert values(result.state[MOVEMENT.handover], "start_date", "op", "speed_t") == [
        (
            (at_hour(hour), "label", "0.5")
            if hour < 10
            else (at_hour(hour), "delete", None)
        )
        for hour in range(30)
    ]
    assert sum("strategy=broadcast" in plan for plan in right_side_plans) == 2


def test_late_fix_is_appended_without_rewrite_and_edited_fix_is_not_updated(
    spark, store, park
):
    seed_store(
        spark, store, published_locations=published([fix(1)]), location_ledger=[fix(1)]
    )
    paths_before = store.snapshot().paths(LOCATION.published)
    state = run_sync(
        make_source(spark, [fix(1, ALSO_INSIDE), fix(2, hour=-9000)]),
        store,
        park,
        [LOCATION],
    ).state

    assert values(state[LOCATION.published], "fix_id", "geom.lon") == [(1, 5), (2, 5)]
    assert state.paths(LOCATION.published)[:-1] == paths_before


def test_completed_movement_is_released_from_quarantine(spark, store, park):
    create_tables(store)
    run_sync(
        make_source(spark, movements=[make_movement(1, speed=None)]),
        store,
        park,
        [MOVEMENT],
    )
    state = run_sync(
        make_source(spark, movements=[make_movement(1)]), store, park, [MOVEMENT]
    ).state
    assert (state[QUARANTINE].count(), state[MOVEMENT.published].count()) == (0, 1)


@pytest.mark.parametrize(
    "unwritten", [MOVEMENT.ledger, MOVEMENT.published, LOCATION.ledger]
)
def test_failed_sync_leaves_state_unchanged_and_retry_succeeds(
    spark, store, park, unwritten
):
    seed_store(
        spark,
        store,
        published_movements=published([make_movement(1)]),
        movement_ledger=[make_movement(1)],
    )
    source = make_source(spark, [fix(1)], [make_movement(2)])
    state_before = store.snapshot()
    files_before = list_parquet_files(store)

    assert simulate_sync_failure(source, store, park, unwritten)
    assert list_parquet_files(store) > files_before
    assert store.snapshot() == state_before
    assert values(state_before[MOVEMENT.published], "start_date") == [at_hour(1)]

    state = run_sync(source, StateStore(spark, store.folder), park).state
    assert values(state[MOVEMENT.published], "row_id", "start_date") == [
        (2, at_hour(2))
    ]
    assert values(state[MOVEMENT.ledger], "start_date") == [at_hour(2)]
    assert (
        values(state[LOCATION.published], "fix_id")
        == values(state[LOCATION.ledger], "fix_id")
        == [1]
    )


@pytest.mark.parametrize(
    ("table", "rows"),
    [
        ("locations", [fix(1) | {"fix_id": None}]),
        ("locations", [fix(1), fix(1, ALSO_INSIDE)]),
        ("movements", [make_movement(1, animal=None)]),
        ("location_ledger", [fix(1), fix(1)]),
        ("movement_ledger", [make_movement(1) | {"end_date": None}]),
        ("boundaries", [PARK, make_boundary("park")]),
    ],
)
def test_null_or_duplicate_keys_fail_sync_before_writing(
    spark, store, park, table, rows
):
    invalid_tables = create_dataframes(spark, **{table: rows})
    create_tables(store).commit(
        Update(append=invalid_tables if table in STATE_TABLES else {})
    )
    source = make_source(spark, [fix(7)]) | invalid_tables
    files_before = list_parquet_files(store)
    with pytest.raises(ConstraintError, match=table):
        run_sync(source, store, park)
    assert list_parquet_files(store) == files_before


def test_sync_rejects_source_missing_status_column(spark, store, park):
    create_tables(store)
    source = make_source(spark, [fix(1, status="H")])
    with pytest.raises(SchemaError, match="status"):
        run_sync(
            source | {"locations": source["locations"].drop("status")}, store, park
        )


def test_sync_rejects_uninitialized_store(spark, store, park):
    with pytest.raises(MissingTableError):
        run_sync(make_source(spark, [fix(1)]), store, park)


def test_takedown_deletes_only_tracked_rows_including_duplicates(spark, store):
    seed_store(
        spark,
        store,
        published_locations=published([fix(1), fix(1), fix(2), fix(3)]),
        location_ledger=[fix(1), fix(3), fix(4)],
        published_movements=published([make_movement(1)]),
    )
    source = make_source(
        spark, [fix(1, status="H"), fix(2, status="H"), fix(3), fix(5)]
    )
    results = run_takedown(source, store)
    state = store.snapshot()

    assert (
        results[LOCATION].retracted,
        values(results[LOCATION].deleted_rows, "row_id"),
    ) == (2, [1, 2])
    assert (
        values(state[LOCATION.published], "fix_id"),
        values(state[LOCATION.ledger], "fix_id"),
    ) == ([2, 3], [3])
    assert values(state[MOVEMENT.published], "speed_t") == [None]
    assert run_takedown(source, store)[LOCATION].retracted == 0
    assert store.snapshot() == state


def test_rebuild_removes_duplicates_and_opted_out_projects_without_reusing_ids(
    spark, store, park
):
    fixes = [fix(1), fix(2, project="opted out")]
    seed_store(
        spark,
        store,
        published_locations=published([*fixes, fix(1)]),
        location_ledger=fixes,
    )
    old_files = list_parquet_files(store)
    state = rebuild(make_source(spark, fixes), store, park).state

    assert values(state[LOCATION.published], "row_id", "fix_id") == [(4, 1)]
    assert values(state[LOCATION.ledger], "fix_id") == [1]
    assert not old_files & list_parquet_files(store)


def test_rebuild_from_invalid_source_preserves_existing_data(spark, store, park):
    seed_store(spark, store, published_locations=published([fix(1)]))
    with pytest.raises(ConstraintError):
        rebuild(make_source(spark, boundaries=[PARK, PARK]), store, park)
    assert values(store.snapshot()[LOCATION.published], "fix_id") == [1]


def test_retraction_and_label_update_rewrite_only_affected_files(spark, store, park):
    seed_store(
        spark,
        store,
        published_movements=published([make_movement(1)]),
        movement_ledger=[make_movement(1)],
    )
    store.snapshot().commit(
        Update(
            append={
                LOCATION.ledger: create_dataframes(spark, location_ledger=[fix(9)])[
                    LOCATION.ledger
                ]
            }
        )
    )
    for n_fixes in (2, 4):
        fixes = [fix(9), *map(fix, range(n_fixes))]
        before = run_sync(make_source(spark, fixes), store, park, [LOCATION]).state
    after = run_sync(
        make_source(spark, fixes[:-1], [make_movement(1)]), store, park
    ).state

    for table, n_rewritten in zip(STATE_TABLES, (1, 1, 1, 0)):
        assert (
            len(set(before[table].inputFiles()) - set(after[table].inputFiles()))
            == n_rewritten
        )
    assert values(after[LOCATION.published], "fix_id") == [0, 1, 2]


def test_replica_catches_up_on_multiple_runs_using_only_change_sets(
    spark, store, park, tmp_path
):
    replica = StateStore(spark, str(tmp_path / "copy"))
    for target_store in (store, replica):
        seed_store(
            spark,
            target_store,
            published_movements=published(
                [make_movement(1), make_movement(1), make_movement(7)]
            ),
        )
    run_sync(make_source(spark, [fix(1), fix(2)], [make_movement(2)]), store, park)
    run_takedown(
        make_source(spark, [fix(1, status="H"), fix(2)], [make_movement(2)]), store
    )
    state = run_sync(
        make_source(spark, [fix(1), fix(2)], [make_movement(3)]), store, park
    ).state

    changes = values(
        handover.read_changes_after(state, LOCATION, 0), "run", "op", "fix_id", "row_id"
    )
    assert [row[1:] for row in changes] == [
        ("insert", 1, 1),
        ("insert", 2, 2),
        ("delete", 1, None),
        ("insert", 1, 3),
    ]
    replica_state = handover.sync_replica(replica, state)
    latest_changes = {
        kind: handover.read_changes_after(state, kind, state.version - 1)
        for kind in KINDS
    }
    replayed_state = replica_state.commit(
        *(
            handover.apply_changes(replica_state, kind, latest_changes[kind], 9)
            for kind in KINDS
        )
    )
    handover.validate_replica(replayed_state, state)

    rebuilt_state = rebuild(make_source(spark, [fix(2)]), store, park).state
    with pytest.raises(RuntimeError, match="differs"):
        handover.validate_replica(replica.snapshot(), rebuilt_state)
    handover.validate_replica(
        handover.sync_replica(replica, rebuilt_state), rebuilt_state
    )

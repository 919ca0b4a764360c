"""Tests that a replica of the published tables stays in sync after each job using only the stored change sets."""

from __future__ import annotations

import pytest

from tests.support.tables import (
    ALSO_INSIDE,
    OUTSIDE,
    SQUARE,
    at_hour,
    make_boundary,
    fix,
    frame,
    make_movement,
    published,
    values,
    write_tables,
)
from trackfence.model import KINDS, LOCATION, MOVEMENT
from trackfence.operators.geofence import Geofence
from trackfence.operators.rules import create_projects_df
from trackfence.plans import corrections, handover, loading, maintenance
from trackfence.plans.setup import register_external_tables
from trackfence.runtime.limits import BROADCAST_BYTES_CONF
from trackfence.sources.store import StateStore
from trackfence.sources.tables import ParquetSource
from trackfence.streaming.publisher import publish_arrivals
from trackfence.streaming.runner import read_file_stream


@pytest.fixture
def mirror(spark, store, tmp_path) -> StateStore:
    """Seed the store and a replica from the same tables, with one duplicate published key per kind."""
    folder = write_tables(
        tmp_path / "given",
        published_locations=published([fix(1), fix(1, project="left"), fix(2)]),
        location_ledger=[fix(1), fix(2)],
        published_movements=published(
            [make_movement(1), make_movement(1), make_movement(2, project="left")]
        ),
        movement_ledger=[make_movement(1), make_movement(2, project="left")],
    )
    replica = StateStore(spark, str(tmp_path / "mirror"))
    source = ParquetSource(spark, folder)
    register_external_tables(store, source)
    register_external_tables(replica, source, [kind.published for kind in KINDS])
    return replica


def make_park_geofence(spark) -> Geofence:
    return Geofence(frame(spark, "boundaries", [make_boundary("park", [SQUARE])]))


def apply_and_verify_handover(store: StateStore, replica: StateStore) -> list[list]:
    """Sync the replica, verify that reapplying the changes is idempotent, and return the changes for each kind."""
    state = store.snapshot()
    changes = {kind: handover.read_changes_after(state, kind, 0) for kind in KINDS}
    synced_state = handover.sync_replica(replica, state)
    handover.validate_replica(synced_state, state)
    reapplied_state = synced_state.commit(
        *(
            handover.apply_changes(synced_state, kind, changes[kind], 9)
            for kind in KINDS
        )
    )
    handover.validate_replica(reapplied_state, state)
    return [values(changes[kind], "op", "row_id") for kind in KINDS]


def test_withdrawal_deletes_project_from_replica_but_keeps_shared_keys(
    spark, store, mirror
):
    maintenance.withdraw_unlisted_projects(
        frame(spark, "locations"), create_projects_df(spark, ["park"]), store
    )
    assert apply_and_verify_handover(store, mirror) == [[("erase", 2)], [("erase", 3)]]


def test_repair_deletes_only_duplicate_rows(store, mirror):
    maintenance.repair_state(store)
    assert apply_and_verify_handover(store, mirror) == [[("erase", 2)], [("erase", 2)]]


def test_corrected_and_refreshed_rows_replicate_as_updates(spark, store, mirror):
    correction = {"correction_id": 1, "kind": MOVEMENT.name, "row_id": 2, "speed": 7.5}
    corrections.correct_speeds(frame(spark, "corrections", [correction]), store)
    maintenance.refresh_locations(
        frame(spark, "locations", [fix(2, ALSO_INSIDE)]),
        make_park_geofence(spark),
        store,
    )
    assert apply_and_verify_handover(store, mirror) == [
        [("update", 3)],
        [("update", 2)],
    ]


def test_loaded_rows_and_backfilled_labels_are_replicated(spark, store, mirror):
    transfer_row = fix(9) | {
        "transfer_id": 1,
        "kind": LOCATION.name,
        "fix_date": str(at_hour(9)),
        "lat": 5.0,
        "lon": 5.0,
    }
    loading.load_transfers(
        frame(spark, "transfer_rows", [transfer_row]), LOCATION, store
    )
    maintenance.backfill_labels(store)
    assert apply_and_verify_handover(store, mirror) == [
        [("insert", 4)],
        [("label", 1), ("label", 2), ("label", 3)],
    ]


def test_streamed_fixes_are_replicated_with_broadcast_disabled(
    spark, store, mirror, tmp_path, configure
):
    configure(BROADCAST_BYTES_CONF, 0)
    input_folder = write_tables(
        tmp_path / "inbox", locations=[fix(2), fix(7), fix(8, OUTSIDE)]
    )
    stream_df = read_file_stream(spark, input_folder, "locations")
    publish_arrivals(
        stream_df,
        LOCATION,
        make_park_geofence(spark),
        create_projects_df(spark, ["park"]),
        store,
    ).awaitTermination()
    assert apply_and_verify_handover(store, mirror) == [[("insert", 4)], []]

"""Tests for the stored output and idempotency of load, correction and maintenance jobs."""

from __future__ import annotations

import random
from collections import Counter

from tests.support.tables import (
    ALSO_INSIDE,
    INSIDE,
    OUTSIDE,
    SQUARE,
    at_hour,
    make_boundary,
    make_change,
    fix,
    frame,
    create_dataframes,
    make_movement,
    published,
    values,
)
from trackfence.model import LOCATION, MOVEMENT
from trackfence.operators.geofence import Geofence
from trackfence.operators.rules import create_projects_df
from trackfence.plans import backlog, corrections, loading, maintenance
from trackfence.plans.setup import copy_tables


def seed_store(spark, store, **tables):
    copy_tables(store, create_dataframes(spark, **tables), list(tables))


def make_park_geofence(spark) -> Geofence:
    return Geofence(frame(spark, "boundaries", [make_boundary("park", [SQUARE])]))


def test_load_stores_all_line_vertices_and_quarantines_invalid_rows_unchanged(
    spark, store
):
    seed_store(
        spark,
        store,
        published_movements=published([make_movement(0)]),
        movement_ledger=[],
    )
    transfer_row = make_movement(1) | {
        "kind": "movement",
        "start_date": "2015-05-27 23:30:45.0000009",
        "end_date": "2015-05-28 23:30:45",
    }
    transfer_row["wkt"] = "LINESTRING(1 2, 3 4, 5 6)"
    rows = [
        transfer_row | {"transfer_id": 1, "speed": None},
        transfer_row | {"transfer_id": 2},
        transfer_row | {"transfer_id": 2},
        transfer_row | {"transfer_id": 3},
    ]
    transfers_df = frame(spark, "transfer_rows", rows)

    outcomes_df = loading.load_transfers(transfers_df, MOVEMENT, store)
    state = store.snapshot()
    assert values(outcomes_df, "transfer_id", "outcome") == [
        (1, "bad_measure"),
        (2, "loaded"),
        (3, "repeat"),
    ]
    loaded_df = state[MOVEMENT.published].filter("row_id = 2")
    assert values(loaded_df, "geom.coords.lat", "geom.srid", "speed_t") == [
        ([2, 4, 6], 4326, None)
    ]
    assert values(state[MOVEMENT.ledger], "CAST(start_date AS STRING)") == [
        "2015-05-27 23:30:45"
    ]
    assert values(state[loading.QUARANTINE], "*") == values(
        transfers_df.filter("transfer_id = 1"), "*", "'bad_measure'"
    )

    assert values(loading.load_transfers(transfers_df, MOVEMENT, store), "outcome") == [
        "bad_measure",
        "tracked",
        "tracked",
    ]
    assert store.snapshot() == state


def test_loaded_points_are_stored_longitude_first(spark, store):
    seed_store(spark, store, published_locations=[], location_ledger=[])
    transfer_row = fix(9) | {
        "transfer_id": 1,
        "kind": "location",
        "fix_date": str(at_hour(2.5)),
        "lat": 58.8,
        "lon": -153.4,
    }
    loading.load_transfers(
        frame(spark, "transfer_rows", [transfer_row]), LOCATION, store
    )
    assert values(
        store.snapshot()[LOCATION.published], "row_id", "fix_date", "geom"
    ) == [(1, at_hour(2.5), (-153.4, 58.8, 4326))]
    assert values(store.snapshot()[LOCATION.ledger], "fix_id") == [9]


def test_applies_latest_valid_correction_and_records_rejections(spark, store):
    seed_store(spark, store, published_locations=published([fix(7, None), fix(7)]))
    edits = [(1, 1, 1.0), (2, 1, 2.0), (2, 1, 2.0), (3, 1, float("nan")), (4, 99, 3.0)]
    corrections_df = frame(
        spark,
        "corrections",
        [
            {
                "correction_id": correction_id,
                "kind": "location",
                "row_id": row_id,
                "lon": lon,
                "lat": 0,
            }
            for correction_id, row_id, lon in edits
        ],
    )
    for _ in range(2):
        assert values(
            corrections.correct_points(corrections_df, store), "row_id", "correction_id"
        ) == [(1, 2)]
        state = store.snapshot()
        assert values(state[LOCATION.published], "row_id", "fix_date", "geom") == [
            (1, at_hour(7), (2, 0, 4326)),
            (2, at_hour(7), (5, 5, 4326)),
        ]
        assert values(state[corrections.REJECTED_TABLE], "correction_id", "reason") == [
            (3, "unusable"),
            (4, "unmatched"),
        ]


def test_backfill_fills_only_null_labels(spark, store):
    seed_store(
        spark,
        store,
        published_movements=published(
            [make_movement(1, duration_t="", speed_t="99.9")]
        ),
    )
    state = maintenance.backfill_labels(store)
    assert values(
        state[MOVEMENT.published],
        "duration_t",
        "distance_t",
        "speed_t",
        "geom.coords.lon",
    ) == [("", "12.3", "99.9", [5, 6])]
    assert maintenance.backfill_labels(store) == state


def test_repair_deduplicates_published_rows_and_reconciles_ledger(spark, store):
    seed_store(
        spark,
        store,
        published_locations=published([fix(1), fix(1, ALSO_INSIDE), fix(2)]),
        location_ledger=[fix(1), fix(3)],
        published_movements=published([make_movement(1), make_movement(1)]),
        movement_ledger=[make_movement(2)],
    )
    maintenance.repair_state(store)
    state = store.snapshot()
    assert values(state[LOCATION.published], "row_id", "fix_id", "geom.lon") == [
        (1, 1, 5),
        (3, 2, 5),
    ]
    assert values(state[LOCATION.ledger], "fix_id") == [1, 2]
    assert (
        values(state[MOVEMENT.published], "start_date")
        == values(state[MOVEMENT.ledger], "start_date")
        == [at_hour(1)]
    )
    maintenance.repair_state(store)
    assert store.snapshot() == state


def test_refresh_applies_only_publishable_updates(spark, store):
    seed_store(spark, store, published_locations=published(map(fix, range(1, 6))))
    updated_fixes = [
        fix(1, ALSO_INSIDE),
        fix(2, OUTSIDE),
        fix(3, ALSO_INSIDE, status="H"),
        fix(4, None, project="unbounded"),
    ]
    locations_df = frame(spark, "locations", updated_fixes)
    assert values(
        maintenance.refresh_locations(locations_df, make_park_geofence(spark), store),
        "row_id",
    ) == [1, 4]
    assert values(store.snapshot()[LOCATION.published], "row_id", "geom.lon") == [
        (1, 6),
        (2, 5),
        (3, 5),
        (4, None),
        (5, 5),
    ]
    assert maintenance.refresh_locations(
        locations_df, make_park_geofence(spark), store
    ).isEmpty()


def test_withdrawal_keeps_ledger_entry_for_fix_published_by_listed_project(
    spark, store
):
    seed_store(
        spark,
        store,
        published_locations=published(
            [fix(1), fix(1, project="left"), fix(2, project="left")]
        ),
        location_ledger=map(fix, range(1, 5)),
        published_movements=published(
            [make_movement(1), make_movement(1, project="left")]
        ),
        movement_ledger=[make_movement(1), make_movement(2, project="left")],
    )
    args = (
        frame(spark, "locations", [fix(3, project="left"), fix(4)]),
        create_projects_df(spark, ["park"]),
        store,
    )
    assert values(maintenance.withdraw_unlisted_projects(*args), "*") == [
        ("location", 1, 2, 2, 1, 2),
        ("movement", 1, 1, 1, 1, 1),
    ]
    state = store.snapshot()
    assert values(state[LOCATION.ledger], "fix_id") == [1, 4]
    maintenance.withdraw_unlisted_projects(*args)
    assert store.snapshot() == state


def test_merge_feed_is_idempotent(spark, store):
    seed_store(spark, store, locations=[fix(1), fix(2, status="H"), fix(3)])
    feed = [
        make_change(2, "delete", 0, fix(1)),
        make_change(1, "update", 5, fix(1)),
        make_change(3, "insert", 0, fix(2, None)),
        make_change(4, "update", 0, fix(4)),
    ]
    for _ in range(2):
        merged_df = backlog.merge_feed(frame(spark, "location_changes", feed), store)[
            "locations"
        ]
        assert values(merged_df, "fix_id", "geom.lon", "status") == [
            (2, None, None),
            (3, 5, None),
            (4, 5, None),
        ]


def test_replay_matches_sequential_daily_syncs(spark, store):
    rng = random.Random(5)

    def make_random_fix(fix_id: int) -> dict:
        position = rng.choice([INSIDE, INSIDE, OUTSIDE, None])
        project = rng.choice(["park", "park", "left"])
        return fix(
            fix_id, position, project=project, status=rng.choice([None, None, "H"])
        )

    snapshot, ledger = [make_random_fix(i) for i in range(80)], set(
        rng.sample(range(120), 60)
    )
    feed = [
        make_change(
            i,
            rng.choice(["insert", "update", "delete"]),
            rng.choice([0, 1, 2, 5, 6]),
            make_random_fix(rng.randrange(20, 100)),
        )
        for i in range(300)
    ]
    feed += [*feed[::10], make_change(300, "delete", 9, fix(999))]
    seed_store(spark, store, location_ledger=map(fix, ledger))
    report_df = backlog.replay_daily_syncs(
        frame(spark, "locations", snapshot),
        frame(spark, "location_changes", feed),
        make_park_geofence(spark),
        create_projects_df(spark, ["park"]),
        store,
    )

    expected_report, expected_journal = [], []
    for as_of in sorted({row["changed_at"] for row in feed}):
        changes_to_date = sorted(
            (row for row in feed if row["changed_at"] <= as_of),
            key=lambda row: row["change_id"],
        )
        latest = {row["fix_id"]: row for row in [*snapshot, *changes_to_date]}
        visible = {
            i: (row["project_id"], row["geom"])
            for i, row in latest.items()
            if row.get("op") != "delete" and row["status"] is None
        }
        retracted = {
            i
            for i in ledger
            if i not in visible or visible[i] == ("park", fix(0, OUTSIDE)["geom"])
        }
        added = {
            i for i in visible if visible[i] == ("park", fix(0, INSIDE)["geom"])
        } - ledger
        ledger = ledger - retracted | added
        expected_report.append((as_of.date(), len(retracted), len(added), len(ledger)))
        expected_journal += [
            (as_of.date(), i, "add" if i in added else "retract")
            for i in added | retracted
        ]

    assert values(report_df, "*") == expected_report
    assert Counter(values(store.snapshot()[backlog.JOURNAL_TABLE], "*")) == Counter(
        expected_journal
    )
    assert values(store.snapshot()[LOCATION.ledger], "fix_id") == sorted(ledger)

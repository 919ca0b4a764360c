"""Test change detection: which rows are added, retracted or left unchanged."""

from __future__ import annotations

import pytest

from tests.support.tables import (
    INSIDE,
    OUTSIDE,
    SQUARE,
    make_boundary,
    fix,
    frame,
    make_project_rows,
    make_movement,
    values,
)
from trackfence.model import LOCATION, MOVEMENT
from trackfence.operators.changes import (
    SyncAction,
    find_additions,
    find_changed_keys,
    find_retractions,
)
from trackfence.operators.geofence import Geofence

EXITING_LINE = (INSIDE, OUTSIDE)

# Each case is (source row, expected action if untracked, expected retraction reason if tracked).
CASES = {
    LOCATION: [
        (fix(1), SyncAction.ADD, None),
        (fix(2, OUTSIDE), None, "outside"),
        (fix(3, (10, 5)), None, "outside"),
        (fix(4, status=""), None, "hidden"),
        (fix(5, OUTSIDE, status="R"), None, "hidden"),
        (fix(6, None), None, None),
        (fix(7, None, project="no limit"), SyncAction.ADD, None),
        (fix(8, OUTSIDE, project="no row"), SyncAction.ADD, None),
        (fix(9, project="opted out"), None, None),
        (fix(10, OUTSIDE, project="opted out"), None, "outside"),
    ],
    MOVEMENT: [
        (make_movement(1), SyncAction.ADD, None),
        (make_movement(2, EXITING_LINE), None, "outside"),
        (make_movement(3, EXITING_LINE, distance=0), None, "outside"),
        (make_movement(4, distance=0), None, None),
        (make_movement(5, distance=None), None, None),
        (make_movement(6, None), None, None),
        (make_movement(7, None, project="no limit"), SyncAction.ADD, None),
        (make_movement(8, project="no row"), None, None),
        (make_movement(9, project="opted out"), None, None),
        (make_movement(10, EXITING_LINE, project="opted out"), None, "outside"),
        (make_movement(11, speed=None), SyncAction.QUARANTINE, None),
        (make_movement(12, duration=None), SyncAction.QUARANTINE, None),
    ],
}
MISSING_ROWS = {LOCATION: fix(99), MOVEMENT: make_movement(99)}


@pytest.fixture(scope="module")
def geofence(spark):
    boundaries = [
        make_boundary("park", [SQUARE]),
        make_boundary("opted out", [SQUARE]),
        make_boundary("no limit"),
    ]
    return Geofence(frame(spark, "boundaries", boundaries), reuse=True)


@pytest.fixture(scope="module")
def projects(spark):
    return frame(
        spark,
        "opted_projects",
        make_project_rows("park", "park", "no limit", "no row", "Opted out"),
    )


def key(kind, row) -> tuple:
    return tuple(row[name] for name in kind.key)


@pytest.mark.parametrize("kind", CASES, ids=lambda kind: kind.name)
def test_finds_additions_among_untracked_rows(spark, geofence, projects, kind):
    source_df = frame(spark, kind.source, [row for row, _, _ in CASES[kind]])
    ledger_df = frame(spark, kind.ledger)
    expected = sorted(
        (*key(kind, row), action) for row, action, _ in CASES[kind] if action
    )

    assert (
        values(find_changed_keys(kind, source_df, ledger_df, geofence, projects), "*")
        == expected
    )
    additions = values(
        find_additions(kind, source_df, ledger_df, geofence, projects),
        *kind.key,
        "true",
    )
    assert additions == [(*row[:-1], True) for row in expected]


@pytest.mark.parametrize("kind", CASES, ids=lambda kind: kind.name)
def test_finds_retractions_among_tracked_rows(spark, geofence, projects, kind):
    rows = [row for row, _, _ in CASES[kind]]
    source_df = frame(spark, kind.source, rows)
    ledger_df = frame(spark, kind.ledger, [*rows, MISSING_ROWS[kind]])
    expected = sorted(
        (*key(kind, row), reason)
        for row, _, reason in [*CASES[kind], (MISSING_ROWS[kind], None, "deleted")]
        if reason
    )

    assert (
        values(find_retractions(kind, source_df, ledger_df, geofence), "*") == expected
    )
    assert values(
        find_changed_keys(kind, source_df, ledger_df, geofence, projects), "*"
    ) == [(*row[:-1], SyncAction.RETRACT) for row in expected]

"""Reconcile rows across the source, ledger and published table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.model import ANIMAL_KEY, LOCATION, MEASURES, RecordKind
from trackfence.operators.geofence import EVICTED, HAS_BOUNDARY_ROW, Geofence
from trackfence.operators.ledger import count_rows_per_key, mark_tracked
from trackfence.operators.rules import DEGENERATE, HIDDEN, RULES, mark_opted_in
from trackfence.operators.tallies import combine_counts, count_by_conditions

_IS_UNTESTABLE = "(fence = 'area' AND contained IS NULL)"

# Order matters: each source row is assigned to the first class whose condition matches.
LOCATION_CLASSES = {
    "hidden": HIDDEN,
    "undecided": _IS_UNTESTABLE,
    "outside": EVICTED,
    "publishable": "true",
}
MOVEMENT_CLASSES = {
    "degenerate": DEGENERATE,
    "no_boundary": f"NOT {HAS_BOUNDARY_ROW}",
    "undecided": " OR ".join(
        [_IS_UNTESTABLE, *(f"{measure} IS NULL" for measure in MEASURES)]
    ),
    "outside": EVICTED,
    "publishable": "true",
}


def reconcile_locations(
    locations: DataFrame, ledger: DataFrame, published: DataFrame, geofence: Geofence
) -> DataFrame:
    """Count each animal's source fixes by class, tracked source fixes, and published rows."""
    classified = geofence.test_points(locations).selectExpr(
        *ANIMAL_KEY, "fix_id", _class_index_expr(LOCATION_CLASSES)
    )
    flagged = mark_tracked(classified, LOCATION, ledger)
    return _compare_with_published(
        published,
        count_by_conditions(
            flagged,
            ANIMAL_KEY,
            **_class_count_conditions(LOCATION_CLASSES),
            tracked="tracked",
        ),
    )


def reconcile_movements(
    movements: DataFrame, ledger: DataFrame, published: DataFrame, geofence: Geofence
) -> DataFrame:
    """Count each animal's source movements by class, ledger keys, and published rows."""
    geofenced = geofence.test_lines(movements, only_if=f"NOT {DEGENERATE}")
    classified = geofenced.selectExpr(*ANIMAL_KEY, _class_index_expr(MOVEMENT_CLASSES))
    source_counts = count_by_conditions(
        classified, ANIMAL_KEY, **_class_count_conditions(MOVEMENT_CLASSES)
    )
    return _compare_with_published(
        published,
        source_counts,
        count_by_conditions(ledger, ANIMAL_KEY, tracked="true"),
    )


def explain_locations(
    locations: DataFrame, ledger: DataFrame, geofence: Geofence, projects: DataFrame
) -> DataFrame:
    """Report whether each source fix is ``tracked``, and which action the ``next_sync`` will take.

    ``obstacle`` is the first reason the fix cannot be published, or null if there is none: it is ``hidden``,
    ``outside`` its area, has ``no_point`` to test, or its project is ``not_opted_in``.
    """
    retraction_reason = RULES[LOCATION].retraction
    deferral_reason = f"CASE WHEN {_IS_UNTESTABLE} THEN 'no_point' WHEN NOT opted_in THEN 'not_opted_in' END"
    evaluated = mark_opted_in(geofence.test_points(locations), projects).selectExpr(
        "fix_id",
        *ANIMAL_KEY,
        f"coalesce({retraction_reason}, {deferral_reason}) AS obstacle",
        f"{retraction_reason} IS NOT NULL AS must_go",
    )
    action_expr = """
        CASE WHEN tracked AND must_go THEN 'retract' WHEN NOT tracked AND obstacle IS NULL THEN 'add' ELSE 'leave' END
    """
    return mark_tracked(evaluated, LOCATION, ledger).selectExpr(
        "fix_id", *ANIMAL_KEY, "tracked", "obstacle", f"{action_expr} AS next_sync"
    )


def find_ledger_drift(
    kind: RecordKind, ledger: DataFrame, published: DataFrame
) -> DataFrame:
    """Return the keys that are untracked or not published exactly once.

    ``problem`` is ``missing`` (not published), ``untracked`` (not in the ledger) or ``repeated`` (duplicate rows).
    """
    problem_expr = "CASE WHEN copies = 0 THEN 'missing' WHEN entries = 0 THEN 'untracked' ELSE 'repeated' END"
    return (
        count_rows_per_key(published, kind, ledger)
        .filter("copies != 1 OR entries = 0")
        .selectExpr(*kind.key, f"{problem_expr} AS problem", "copies", "first_row_id")
    )


def count_keys_per_animal(
    kind: RecordKind, ledger: DataFrame, published: DataFrame
) -> DataFrame:
    """Count the rows, distinct keys and tracked keys for each animal in the published table."""
    rows_per_key = count_by_conditions(
        published, _with_key_columns(ANIMAL_KEY, kind), copies="true"
    )
    return (
        mark_tracked(rows_per_key, kind, ledger)
        .groupBy(*ANIMAL_KEY)
        .agg(
            F.expr("sum(copies) AS published_rows"),
            F.expr("count(*) AS published_keys"),
            F.expr("count_if(tracked) AS tracked_keys"),
        )
    )


def compute_key_churn(
    kind: RecordKind, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Compare two snapshots of a published table, returning row counts and keys removed and added per project."""
    key_columns = _with_key_columns(["project_id"], kind)
    combined = before.selectExpr(*key_columns, "true AS is_old").union(
        after.selectExpr(*key_columns, "false")
    )
    return (
        count_by_conditions(combined, key_columns, before="is_old", after="NOT is_old")
        .groupBy("project_id")
        .agg(
            F.expr("sum(before) AS rows_before"),
            F.expr("sum(after) AS rows_after"),
            F.expr("count_if(after = 0) AS keys_lost"),
            F.expr("count_if(before = 0) AS keys_gained"),
        )
    )


def _with_key_columns(columns: list[str], kind: RecordKind) -> list[str]:
    return columns + [name for name in kind.key if name not in columns]


def _class_index_expr(classes: Mapping[str, str]) -> str:
    return f"CASE {' '.join(f'WHEN {condition} THEN {index}' for index, condition in enumerate(classes.values()))} END AS class"


def _class_count_conditions(classes: Mapping[str, str]) -> dict[str, str]:
    return {
        "source_rows": "true",
        **{name: f"class = {index}" for index, name in enumerate(classes)},
    }


def _compare_with_published(published: DataFrame, *count_dfs: DataFrame) -> DataFrame:
    counts = combine_counts(
        ANIMAL_KEY,
        *count_dfs,
        count_by_conditions(published, ANIMAL_KEY, published_rows="true"),
    )
    return counts.selectExpr("*", "published_rows - tracked AS difference")

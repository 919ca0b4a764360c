"""Maintenance jobs for cases a sync does not handle: inconsistent state, stale values and withdrawn projects."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.model import ANIMAL_KEY, KINDS, LOCATION, MOVEMENT, RecordKind
from trackfence.operators.geofence import Geofence
from trackfence.operators.ledger import count_rows_per_key, filter_tracked
from trackfence.operators.publishing import HAS_NULL_LABEL, fill_labels
from trackfence.operators.rules import (
    mark_opted_in,
    filter_opted_in,
    filter_publishable,
)
from trackfence.plans.handover import record_changes, record_label_changes
from trackfence.plans.updates import delete, apply_edits, build_job_report, upsert
from trackfence.runtime.limits import broadcast_if_small
from trackfence.runtime.parallel import map_in_parallel, run_in_parallel
from trackfence.runtime.workspace import materialize_counting
from trackfence.sources.store import Snapshot, StateStore, Update


def backfill_labels(store: StateStore) -> Snapshot:
    """Backfill null labels in the published movements."""
    state = store.snapshot()
    unlabelled = state.located(MOVEMENT.published).filter(HAS_NULL_LABEL)
    update = state.rewrite(MOVEMENT.published, unlabelled, fill_labels)
    return (
        state.commit(update, record_label_changes(state, unlabelled))
        if update.retire
        else state
    )


def repair_state(store: StateStore) -> dict[RecordKind, DataFrame]:
    """Deduplicate the published tables, keeping the first row per key, and reconcile the ledgers with them.

    Each ledger ends up with exactly one entry per published key. A tracked key with no published row is
    removed from the ledger, so the next sync can publish it. For each kind, returns the retained
    ``row_id`` values with ``copies_deleted`` and ``newly_tracked``.
    """
    state = store.snapshot()

    def plan_repairs(kind: RecordKind) -> tuple[DataFrame, list[Update]]:
        rows_per_key = count_rows_per_key(
            state[kind.published], kind, state[kind.ledger]
        )
        is_ledger_mismatch = "copies = 0 OR entries != 1"
        keys, counts = materialize_counting(
            rows_per_key, repeated="copies > 1", misrecorded=is_ledger_mismatch
        )
        repairs = []
        if counts["misrecorded"]:
            mismatched_keys = broadcast_if_small(
                keys.filter(is_ledger_mismatch).select(*kind.key), counts["misrecorded"]
            )
            repairs.append(
                upsert(
                    state,
                    kind.ledger,
                    mismatched_keys,
                    keys.filter("copies > 0 AND entries != 1"),
                )
            )
        if counts["repeated"]:
            duplicate_keys = broadcast_if_small(
                keys.filter("copies > 1"), counts["repeated"]
            )
            duplicate_rows = (
                state.located(kind.published)
                .join(duplicate_keys, kind.key)
                .filter("row_id != first_row_id")
            )
            should_keep = "copies IS NULL OR row_id = first_row_id"
            repairs += [
                state.rewrite(
                    kind.published,
                    duplicate_rows,
                    lambda df: df.join(duplicate_keys, kind.key, "left").filter(
                        should_keep
                    ),
                ),
                record_changes(state, kind, "erase", duplicate_rows.select("row_id")),
            ]
        report = keys.filter("copies > 0").selectExpr(
            "first_row_id AS row_id",
            "copies - 1 AS copies_deleted",
            "entries = 0 AS newly_tracked",
        )
        return report, repairs

    reports, updates = zip(*map_in_parallel(store.spark, plan_repairs, KINDS))
    state.commit(*chain(*updates))
    return dict(zip(KINDS, reports))


def refresh_locations(
    locations: DataFrame, geofence: Geofence, store: StateStore
) -> DataFrame:
    """Apply source edits to the published fixes, provided the edited fix is publishable.

    Returns the refreshed rows, with a ``moved`` flag indicating whether the coordinates changed.
    """
    state = store.snapshot()
    published = state[LOCATION.published]
    value_columns = [*ANIMAL_KEY, "fix_date", "geom"]
    same_animal_and_date = " AND ".join(
        f"{name} = shown.{name}" for name in [*ANIMAL_KEY, "fix_date"]
    )
    changed = (
        published.select("row_id", "fix_id", F.struct(*value_columns).alias("shown"))
        .join(locations, "fix_id")
        .selectExpr(
            "*",
            "NOT (geom.lon <=> shown.geom.lon AND geom.lat <=> shown.geom.lat) AS moved",
        )
        .filter(f"moved OR NOT ({same_animal_and_date})")
        .drop("shown")
    )
    refreshed, counts = materialize_counting(
        filter_publishable(changed, LOCATION, geofence).select(
            "row_id", "fix_id", *value_columns, "moved"
        )
    )
    if counts["rows"]:
        edits = broadcast_if_small(
            refreshed.select("row_id", *value_columns), counts["rows"]
        )
        state.commit(*apply_edits(state, LOCATION, edits))
    return refreshed


def withdraw_unlisted_projects(
    locations: DataFrame, projects: DataFrame, store: StateStore
) -> DataFrame:
    """Delete the published rows of every project not in ``projects``, and return metrics per kind.

    The project's keys are also removed from the ledgers, so its rows are republished if it opts back in.
    """
    spark, state = store.spark, store.snapshot()

    def plan_withdrawal(kind: RecordKind) -> tuple[dict[str, int], list[Update]]:
        published = state[kind.published]
        ledger = state[kind.ledger]
        if kind is LOCATION:
            keys_to_untrack = _find_fix_ids_to_untrack(
                published, locations, ledger, projects
            )
        else:
            keys_to_untrack = ledger.join(
                projects, "project_id", "left_anti"
            ).distinct()
        rows_per_project = (
            published.join(projects, "project_id", "left_anti")
            .groupBy("project_id")
            .count()
        )
        (n_projects, rows_deleted), (keys, counts) = run_in_parallel(
            spark,
            lambda: rows_per_project.selectExpr(
                "count(*)", "coalesce(sum(count), 0)"
            ).collect()[0],
            lambda: materialize_counting(keys_to_untrack),
        )
        deletions = []
        if rows_deleted:
            unlisted_rows = state.located(kind.published).join(
                projects, "project_id", "left_anti"
            )
            deletions.append(
                state.rewrite(
                    kind.published,
                    unlisted_rows,
                    lambda df: filter_opted_in(df, projects),
                )
            )
            deletions.append(
                record_changes(state, kind, "erase", unlisted_rows.select("row_id"))
            )
        if counts["rows"]:
            deletions.append(
                delete(state, kind.ledger, broadcast_if_small(keys, counts["rows"]))
            )
        metrics = {
            "n_projects": n_projects,
            "rows_deleted": rows_deleted,
            "keys_untracked": counts["rows"],
        }
        return metrics, deletions

    metrics, updates = zip(*map_in_parallel(spark, plan_withdrawal, KINDS))
    report = build_job_report(state.commit(*chain(*updates)), dict(zip(KINDS, metrics)))
    return report.select("kind", *metrics[0], "published_rows", "ledger_rows")


def _find_fix_ids_to_untrack(
    published: DataFrame, locations: DataFrame, ledger: DataFrame, projects: DataFrame
) -> DataFrame:
    """Return tracked fix ids published or owned by an unlisted project and not published by any listed project."""
    published_ids = mark_opted_in(published, projects).select("fix_id", "opted_in")
    unlisted_source_ids = locations.join(
        projects, "project_id", "left_anti"
    ).selectExpr("fix_id", "false AS opted_in")
    withdrawn_ids = (
        published_ids.union(unlisted_source_ids)
        .groupBy("fix_id")
        .agg(F.bool_or("opted_in").alias("stays"))
        .filter("NOT stays")
    )
    return filter_tracked(withdrawn_ids.drop("stays"), LOCATION, ledger)

"""The scheduled sync job: retract rows that are no longer publishable, publish new rows, and backfill labels."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame

from trackfence.model import (
    KINDS,
    LABEL_COLUMN_BY_MEASURE,
    MEASURES,
    MOVEMENT,
    STATE_TABLES,
    RecordKind,
)
from trackfence.operators.changes import SyncAction, find_changed_keys, find_retractions
from trackfence.operators.constraints import ConstraintError
from trackfence.operators.geofence import Geofence
from trackfence.operators.publishing import (
    HAS_NULL_LABEL,
    delete_keys,
    fill_labels,
    prepare_for_publishing,
)
from trackfence.operators.rules import unfenced_projects
from trackfence.plans.handover import record_changes, record_label_changes
from trackfence.plans.setup import create_tables
from trackfence.plans.updates import delete, publish, build_job_report
from trackfence.runtime.limits import broadcast_if_small, broadcast_if_tiny
from trackfence.runtime.parallel import map_in_parallel, run_in_parallel
from trackfence.runtime.workspace import materialize, materialize_counting
from trackfence.sources import schemas
from trackfence.sources.store import Snapshot, StateStore, Update
from trackfence.sources.tables import Source, empty_table, open_tables

QUARANTINE = "quarantined_movements"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncCounts:
    """Sync metrics for one record kind.

    Attributes:
        retracted: keys removed from the ledger.
        rows_deleted: published rows deleted for those keys, including duplicates.
        quarantined: new rows rejected because a required value is null.
        added: rows that were published and tracked.
    """

    retracted: int
    rows_deleted: int
    quarantined: int
    added: int


@dataclass(frozen=True)
class ChangeSet:
    """The changed keys of one record kind, materialized and counted.

    Only key columns go through the large shuffle that detects changes. Daily changes are usually small
    enough to broadcast, so the wide source and published rows can then be filtered without a shuffle.
    """

    kind: RecordKind
    source: DataFrame
    actions: DataFrame
    sizes: Mapping[SyncAction, int]

    def keys(self, action: SyncAction) -> DataFrame:
        """Return the keys for an action, broadcast if small so that full rows are filtered without a shuffle."""
        return broadcast_if_small(self._calling_for(action), self.sizes[action])

    def search_keys(self, action: SyncAction) -> DataFrame:
        """Return the same keys for key lookups. They are shuffled rather than broadcast unless there are very few."""
        return broadcast_if_tiny(self._calling_for(action), self.sizes[action])

    def rows(self, action: SyncAction) -> DataFrame:
        """Return the source rows for an action."""
        return self.source.join(self.keys(action), self.kind.key, "left_semi")

    def _calling_for(self, action: SyncAction) -> DataFrame:
        return self.actions.filter(f"action = {action:d}").drop("action")


@dataclass(frozen=True)
class SyncResult:
    """The result of a sync run.

    Attributes:
        state: snapshot of the tables after the run.
        counts: metrics for each record kind.
        unfenced_projects: the opted-in projects that have no boundary area.
    """

    state: Snapshot
    counts: dict[RecordKind, SyncCounts]
    unfenced_projects: list[str]

    def report(self) -> DataFrame:
        """Return one row per kind, with its metrics and the row counts of its committed tables."""
        return build_job_report(
            self.state, {kind: asdict(counts) for kind, counts in self.counts.items()}
        )


@dataclass(frozen=True)
class TakedownResult:
    """The number of keys retracted for one kind, and the published rows deleted as a result."""

    retracted: int
    deleted_rows: DataFrame


def run_sync(
    source: Source,
    store: StateStore,
    projects: DataFrame,
    kinds: Sequence[RecordKind] = KINDS,
    *,
    retract: bool = True,
    strict: bool = True,
) -> SyncResult:
    """Sync the published tables and ledgers with the source in a single commit.

    The ledger is the source of truth for what is published. Retraction applies to all projects, publication
    only to those in ``projects``. The commit includes the run's change set, for an externally hosted map.
    A run with no changes writes nothing, and a run that fails at any point is safe to retry.

    Args:
        retract: set to False to skip retraction and only publish.
        strict: set to False to proceed even if a ledger has duplicate keys. They do not affect the run,
            but indicate that another process has written to the ledger. ``repair_state`` removes them.

    Raises:
        SchemaError: a source table is missing a declared column.
        ConstraintError: a source table, a ledger or the boundaries have a null or duplicate key.
        MissingTableError: the store has not been initialized.
    """
    state = store.snapshot()
    changes, unfenced_project_ids = _find_changes(
        source, projects, {kind: state[kind.ledger] for kind in kinds}, strict
    )
    return _apply_changes(changes, state, unfenced_project_ids, retract)


def rebuild(source: Source, store: StateStore, projects: DataFrame) -> SyncResult:
    """Run a full refresh: drop and recreate the published tables and ledgers, then republish everything.

    This also removes stale values, duplicate rows and projects that have opted out. Nothing is dropped
    until the entire source has been read and validated. The map is then empty until the final commit.
    """
    changes, unfenced_project_ids = _find_changes(
        source,
        projects,
        {kind: empty_table(store.spark, kind.ledger) for kind in KINDS},
    )
    old_keys = [
        store.snapshot().get(kind.published).select(*kind.key).distinct()
        for kind in KINDS
    ]
    materialized_keys = map_in_parallel(store.spark, materialize, old_keys)
    store.drop([*STATE_TABLES, QUARANTINE])
    empty_state = create_tables(store)
    cleared_state = empty_state.commit(
        *(
            record_changes(empty_state, kind, "delete", keys)
            for kind, keys in zip(KINDS, materialized_keys)
        )
    )
    return _apply_changes(changes, cleared_state, unfenced_project_ids, retract=False)


def run_takedown(source: Source, store: StateStore) -> dict[RecordKind, TakedownResult]:
    """Run only the retraction step of a sync, for urgent removals. No rows are added or labelled."""
    state = store.snapshot()
    tables = open_tables(
        store.spark, source, ["boundaries", *(kind.source for kind in KINDS)]
    )
    geofence = Geofence(tables["boundaries"])

    def plan_takedown(kind: RecordKind) -> tuple[TakedownResult, list[Update]]:
        retractions, counts = materialize_counting(
            find_retractions(kind, tables[kind.source], state[kind.ledger], geofence)
        )
        keys = broadcast_if_small(retractions.drop("reason"), counts["rows"])
        takedown = TakedownResult(
            counts["rows"], state[kind.published].join(keys, kind.key, "left_semi")
        )
        if not counts["rows"]:
            return takedown, []
        deletions = map_in_parallel(
            store.spark,
            lambda table: delete(state, table, keys),
            (kind.published, kind.ledger),
        )
        return takedown, [*deletions, record_changes(state, kind, "delete", keys)]

    takedowns, updates = zip(*map_in_parallel(store.spark, plan_takedown, KINDS))
    state.commit(*chain(*updates))
    for kind, takedown in zip(KINDS, takedowns):
        log.info("%s: retracted %d keys", kind.ledger, takedown.retracted)
    return dict(zip(KINDS, takedowns))


def _find_changes(
    source: Source,
    projects: DataFrame,
    ledgers: Mapping[RecordKind, DataFrame],
    strict: bool = True,
) -> tuple[dict[RecordKind, ChangeSet], list[str]]:
    """Read and validate the source without modifying state. Return the change sets and unfenced project ids."""
    spark = projects.sparkSession
    tables = open_tables(
        spark, source, ["boundaries", *(kind.source for kind in ledgers)]
    )
    geofence = Geofence(tables["boundaries"])

    def build_change_set(kind: RecordKind) -> ChangeSet:
        actions, counts = materialize_counting(
            find_changed_keys(
                kind, tables[kind.source], ledgers[kind], geofence, projects, strict
            ),
            **{action.name: f"action = {action:d}" for action in SyncAction},
        )
        sizes = {action: counts[action.name] for action in SyncAction}
        for table, violation in (
            (kind.source, SyncAction.BAD_IN_SOURCE),
            (kind.ledger, SyncAction.BAD_IN_LEDGER),
        ):
            if sizes[violation]:
                raise ConstraintError(
                    f"{table} has {sizes[violation]} keys that are null or repeated"
                )
        return ChangeSet(kind, tables[kind.source], actions, sizes)

    def collect_unfenced_project_ids() -> list[str]:
        # Safe to collect: these come from the manually maintained project list, which is small.
        return sorted(
            row.project_id
            for row in unfenced_projects(projects, tables["boundaries"]).collect()
        )

    unfenced_project_ids, *changes = run_in_parallel(
        spark,
        collect_unfenced_project_ids,
        *(partial(build_change_set, kind) for kind in ledgers),
    )
    if unfenced_project_ids:
        log.warning(
            "opted in without an area, so no position is withheld: %s",
            unfenced_project_ids,
        )
    return dict(zip(ledgers, changes)), unfenced_project_ids


def _apply_changes(
    changes: dict[RecordKind, ChangeSet],
    state: Snapshot,
    unfenced_project_ids: list[str],
    retract: bool,
) -> SyncResult:
    spark = state.store.spark

    def plan_updates(change_set: ChangeSet) -> tuple[SyncCounts, list[Update]]:
        kind, sizes = change_set.kind, change_set.sizes
        n_retracted = sizes[SyncAction.RETRACT] if retract else 0
        keys = (
            change_set.keys(SyncAction.RETRACT)
            if n_retracted
            else empty_table(spark, kind.ledger)
        )
        search_keys = (
            change_set.search_keys(SyncAction.RETRACT) if n_retracted else keys
        )

        def untrack_keys() -> list[Update]:
            return [
                delete(state, kind.ledger, keys, search_keys),
                record_changes(state, kind, "delete", keys),
            ]

        (rows_deleted, rewrite_updates), *updates = run_in_parallel(
            spark,
            lambda: _retract_and_backfill_labels(state, kind, keys, search_keys),
            lambda: untrack_keys() if n_retracted else [],
            lambda: _publish_additions(change_set, state),
            lambda: (
                [_refresh_quarantine(change_set, state)] if kind is MOVEMENT else []
            ),
        )
        sync_counts = SyncCounts(
            n_retracted,
            rows_deleted,
            sizes[SyncAction.QUARANTINE],
            sizes[SyncAction.ADD],
        )
        return sync_counts, list(chain(rewrite_updates, *updates))

    counts, updates = zip(*map_in_parallel(spark, plan_updates, changes.values()))
    new_state = state.commit(*chain(*updates))
    for kind, kind_counts in zip(changes, counts):
        log.info("%s: %s", kind.published, kind_counts)
    return SyncResult(new_state, dict(zip(changes, counts)), unfenced_project_ids)


def _retract_and_backfill_labels(
    state: Snapshot, kind: RecordKind, retracted_keys: DataFrame, search_keys: DataFrame
) -> tuple[int, list[Update]]:
    """Delete retracted keys and backfill labels in one pass, rewriting only the affected files.

    A single scan finds those files, the rows to label and the deleted row count, which is also returned.
    """
    label_fields = ", ".join(["row_id", *MEASURES, *LABEL_COLUMN_BY_MEASURE.values()])
    unlabelled_expr = (
        f"IF({HAS_NULL_LABEL}, struct({label_fields}), NULL)"
        if kind is MOVEMENT
        else "NULL"
    )
    needs_labels = "deleted IS NULL AND unlabelled IS NOT NULL"
    affected, counts = materialize_counting(
        state.located(kind.published)
        .selectExpr(*kind.key, "_file", f"{unlabelled_expr} AS unlabelled")
        .join(search_keys.selectExpr(*kind.key, "true AS deleted"), kind.key, "left")
        .filter("deleted OR unlabelled IS NOT NULL"),
        n_deleted="deleted",
        n_labelled=needs_labels,
    )

    def delete_and_fill_labels(df: DataFrame) -> DataFrame:
        remaining_rows = delete_keys(df, kind, retracted_keys)
        return fill_labels(remaining_rows) if counts["n_labelled"] else remaining_rows

    updates = (
        [state.rewrite(kind.published, affected, delete_and_fill_labels)]
        if counts["rows"]
        else []
    )
    if counts["n_labelled"]:
        updates.append(
            record_label_changes(
                state, affected.filter(needs_labels).select(*kind.key, "unlabelled.*")
            )
        )
    return counts["n_deleted"], updates


def _publish_additions(change_set: ChangeSet, state: Snapshot) -> list[Update]:
    if not change_set.sizes[SyncAction.ADD]:
        return []
    return [
        publish(
            state,
            change_set.kind,
            prepare_for_publishing(change_set.rows(SyncAction.ADD), change_set.kind),
        )
    ]


def _refresh_quarantine(change_set: ChangeSet, state: Snapshot) -> Update:
    """Overwrite the quarantine table with the movements rejected by this run, unless it already matches."""
    n_rejected = change_set.sizes[SyncAction.QUARANTINE]
    rejected = empty_table(state.store.spark, QUARANTINE)
    if n_rejected:
        rejected = materialize(
            change_set.rows(SyncAction.QUARANTINE).selectExpr(
                *schemas.columns(QUARANTINE)
            )
        )
    if QUARANTINE in state:
        is_unchanged = (
            state[QUARANTINE].count() == n_rejected
            and rejected.exceptAll(state[QUARANTINE]).isEmpty()
        )
    else:
        is_unchanged = n_rejected == 0
    return Update() if is_unchanged else Update(replace={QUARANTINE: rejected})

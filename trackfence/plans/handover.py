"""Change data capture (CDC) for incrementally replicating the published tables to an external map.

Every job or stream that changes published rows commits those changes with the state, to one handover table per
kind. Each row has its ``run`` number, an ``op``, and the applicable columns of the published table:

    delete   a retracted key, which removes all published rows with that key
    erase    the row id of one removed row, whose key may still be published in another row
    insert   a complete new row
    update   a complete edited row, which replaces the row with the same row id
    label    the row id, key and all three labels of an existing movement that was missing a label

Dropping a table is not recorded as a change. Drop it from the replica as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackfence.model import KINDS, LABEL_COLUMN_BY_MEASURE, MOVEMENT, RecordKind
from trackfence.operators.publishing import delete_keys, fill_labels, update_rows
from trackfence.runtime.limits import broadcast_if_small
from trackfence.runtime.parallel import map_in_parallel
from trackfence.sources import schemas
from trackfence.sources.store import Snapshot, StateStore, Update

LAST_RUN_COUNTER = "handover.last_run"

_IS_UPSERT = "op IN ('insert', 'update')"


def record_changes(
    state: Snapshot, kind: RecordKind, op: str, rows: DataFrame
) -> Update:
    """Add rows to the change set of the commit that follows ``state``. Missing columns are filled with nulls."""
    column_exprs = (
        name if name in rows.columns else f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in schemas.TABLES[kind.published].items()
    )
    return Update(
        append={
            kind.handover: rows.selectExpr(
                f"{state.version + 1}L AS run", f"'{op}' AS op", *column_exprs
            )
        }
    )


def record_label_changes(state: Snapshot, unlabelled: DataFrame) -> Update:
    """Add the backfilled labels of these published movements to the change set."""
    return record_changes(
        state,
        MOVEMENT,
        "label",
        fill_labels(unlabelled).select(
            "row_id", *MOVEMENT.key, *LABEL_COLUMN_BY_MEASURE.values()
        ),
    )


def read_changes_after(state: Snapshot, kind: RecordKind, run: int) -> DataFrame:
    """Read the changes of all runs after ``run``. Each run has its own files, so earlier files are skipped."""
    return state.get(kind.handover).filter(f"run > {run}")


def sync_replica(replica: StateStore, primary: Snapshot) -> Snapshot:
    """Update a replica of the published tables from the change sets alone, with one commit per run."""
    state = replica.snapshot()
    pending = {
        kind: read_changes_after(primary, kind, state.counters.get(LAST_RUN_COUNTER, 0))
        for kind in KINDS
    }
    change_counts = {
        kind: dict(changes.groupBy("run").count().collect())
        for kind, changes in pending.items()
    }
    for run in sorted(set().union(*change_counts.values())):
        tasks = [
            (
                state,
                kind,
                pending[kind].filter(f"run = {run}"),
                change_counts[kind].get(run),
            )
            for kind in KINDS
        ]
        updates = map_in_parallel(
            replica.spark,
            lambda task: apply_changes(*task),
            (task for task in tasks if task[-1]),
        )
        state = state.commit(*updates, Update(counters={LAST_RUN_COUNTER: run}))
    return state


def validate_replica(replica: Snapshot, primary: Snapshot) -> None:
    """Raise unless the replica's published tables contain exactly the same rows as the primary's."""

    def validate_table(table: str) -> None:
        signed_rows = (
            replica[table]
            .selectExpr("*", "1 AS side")
            .union(primary[table].selectExpr("*", "-1"))
        )
        if (
            n_mismatched := signed_rows.groupBy(*schemas.columns(table))
            .sum("side")
            .filter("`sum(side)` != 0")
            .count()
        ):
            raise RuntimeError(f"the copy of {table} differs in {n_mismatched} rows")

    map_in_parallel(
        replica.store.spark, validate_table, [kind.published for kind in KINDS]
    )


def apply_changes(
    state: Snapshot, kind: RecordKind, changes: DataFrame, n_changes: int
) -> Update:
    """Apply one run's changes to a published table. The operation is idempotent."""
    hinted_changes = broadcast_if_small(changes, n_changes)
    deletes = hinted_changes.filter("op = 'delete'")
    label_updates = hinted_changes.filter("op = 'label'")
    superseded = hinted_changes.filter(f"op = 'erase' OR {_IS_UPSERT}")

    def apply_deletes_and_labels(rows: DataFrame) -> DataFrame:
        remaining = delete_keys(rows, kind, deletes).join(
            superseded, "row_id", "left_anti"
        )
        return (
            update_rows(
                remaining,
                label_updates.select("row_id", *LABEL_COLUMN_BY_MEASURE.values()),
            )
            if kind is MOVEMENT
            else remaining
        )

    existing = state.located(kind.published)
    affected = existing.join(deletes, kind.key, "left_semi").unionByName(
        existing.join(hinted_changes, "row_id", "left_semi")
    )
    update = state.rewrite(kind.published, affected, apply_deletes_and_labels)
    upserts = changes.filter(_IS_UPSERT).drop("run", "op")
    update.append[kind.published] = (
        update.append[kind.published].unionByName(upserts) if update.append else upserts
    )
    return update

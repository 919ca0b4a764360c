"""Build the updates that jobs commit to change published tables, ledgers and change sets atomically."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from trackfence.model import RecordKind
from trackfence.operators.publishing import update_rows
from trackfence.operators.row_ids import assign_row_ids
from trackfence.plans.handover import record_changes
from trackfence.sources import schemas
from trackfence.sources.store import Snapshot, Update
from trackfence.sources.tables import empty_table


def row_id_counter_name(kind: RecordKind) -> str:
    """Return the name of the row id high-water mark counter. Unlike the table's maximum id, it never decreases."""
    return f"{kind.published}.last_row_id"


def allocate_row_ids(
    state: Snapshot, kind: RecordKind, df: DataFrame
) -> tuple[DataFrame, Update]:
    """Assign row ids above all previously allocated ids. The returned update stores the new high-water mark."""
    rows_with_ids, last_row_id = assign_row_ids(
        df, kind.creation_order, after=state.counters.get(row_id_counter_name(kind), 0)
    )
    return rows_with_ids, Update(counters={row_id_counter_name(kind): last_row_id})


def publish(state: Snapshot, kind: RecordKind, df: DataFrame) -> Update:
    """Append rows with new row ids, add their keys to the ledger, and record the inserts in the change set.

    The rows must be in the published layout, with distinct, untracked keys. No stored row is read or rewritten.
    """
    rows_with_ids, counter_update = allocate_row_ids(state, kind, df)
    change_set_appends = record_changes(state, kind, "insert", rows_with_ids).append
    return Update(
        append={
            kind.published: rows_with_ids,
            kind.ledger: rows_with_ids,
            **change_set_appends,
        },
        counters=counter_update.counters,
    )


def delete(
    state: Snapshot, table: str, keys: DataFrame, search_keys: DataFrame | None = None
) -> Update:
    """Delete the rows that match ``keys`` on all of its columns. Only the affected files are rewritten.

    ``search_keys`` holds the same keys with a different join hint, and is used to find those files.
    """
    affected = state.located(table).join(
        keys if search_keys is None else search_keys, keys.columns, "left_semi"
    )
    return state.rewrite(
        table, affected, lambda df: df.join(keys, keys.columns, "left_anti")
    )


def apply_edits(state: Snapshot, kind: RecordKind, edits: DataFrame) -> list[Update]:
    """Overwrite the columns in ``edits`` by ``row_id`` and record the changes. Only the affected files are rewritten."""
    affected = state.located(kind.published).join(edits, "row_id", "left_semi")
    return [
        state.rewrite(kind.published, affected, lambda df: update_rows(df, edits)),
        record_changes(state, kind, "update", update_rows(affected, edits)),
    ]


def upsert(state: Snapshot, table: str, keys: DataFrame, new_rows: DataFrame) -> Update:
    """Replace all stored rows that match ``keys`` with ``new_rows``. A key with no replacement row is deleted.

    The new rows are sorted together with the rest of the rewritten files, so each file still covers a range
    of the table's sort order.
    """
    deletion = delete(state, table, keys) if table in state else Update()
    remaining_rows = deletion.append.get(table, empty_table(state.store.spark, table))
    merged = remaining_rows.unionByName(
        new_rows.select(*remaining_rows.columns)
    ).orderBy(*schemas.order(table))
    return Update(append={table: merged}, retire=deletion.retire)


def append_to_quarantine(
    state: Snapshot, table: str, rejected: DataFrame, key: Sequence[str]
) -> Update:
    """Append rejected rows to a quarantine table, skipping keys already quarantined by an earlier run."""
    if table not in state:
        return Update(append={table: rejected})
    new_rows = rejected.join(state[table], list(key), "left_anti")
    return Update() if new_rows.isEmpty() else Update(append={table: new_rows})


def build_job_report(
    state: Snapshot, metrics: Mapping[RecordKind, Mapping[str, int]]
) -> DataFrame:
    """Return one row per kind: the job's metrics, then the stored ``ledger_rows`` and ``published_rows`` counts."""

    def build_row(kind: RecordKind) -> DataFrame:
        stored_rows = (
            state[kind.ledger]
            .selectExpr("true AS is_key")
            .union(state[kind.published].selectExpr("false"))
        )
        return stored_rows.selectExpr(
            f"'{kind.name}' AS kind",
            *(f"{value}L AS {name}" for name, value in metrics[kind].items()),
            "count_if(is_key) AS ledger_rows",
            "count_if(NOT is_key) AS published_rows",
        )

    return reduce(DataFrame.union, map(build_row, metrics))

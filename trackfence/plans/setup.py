"""Initialize a state folder, either empty or from an existing deployment's tables, and drop its tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from trackfence.model import KINDS, STATE_TABLES
from trackfence.operators.row_ids import get_max_row_id
from trackfence.plans.updates import row_id_counter_name
from trackfence.runtime.parallel import map_in_parallel
from trackfence.sources.store import Snapshot, StateStore, Update
from trackfence.sources.tables import ParquetSource, Source

log = logging.getLogger(__name__)


def create_tables(store: StateStore) -> Snapshot:
    """Create empty published tables and ledgers if they do not already exist."""
    return store.create(STATE_TABLES)


def register_external_tables(
    store: StateStore, source: ParquetSource, tables: Sequence[str] = STATE_TABLES
) -> Snapshot:
    """Register existing Parquet tables in place, without copying them. Row ids continue from their maximum."""
    return store.link(
        {table: source.paths(table) for table in tables},
        _compute_row_id_counters(store, source, tables),
    )


def copy_tables(
    store: StateStore, source: Source, tables: Sequence[str] = STATE_TABLES
) -> Snapshot:
    """Copy tables from any source into the store. Row ids continue from their maximum.

    A ledger is a set of keys, so it is deduplicated during the copy.
    """
    state = store.snapshot()
    state.require_absent(tables)
    counters = _compute_row_id_counters(store, source, tables)
    copies = {table: source[table] for table in tables}
    for kind in KINDS:
        if kind.ledger in copies:
            copies[kind.ledger] = copies[kind.ledger].dropDuplicates(kind.key)
    return state.commit(Update(replace=copies, counters=counters))


def drop_published_table(store: StateStore, table: str) -> list[str]:
    """Drop a published table, and return every path in the state folder that still contains any of its rows.

    The ledger is kept, and nothing is recreated or republished. Data written by the current run is deleted.
    Data from earlier runs and the stored change sets are only listed, for their owner to delete.
    """
    if (
        kind := next((kind for kind in KINDS if kind.published == table), None)
    ) is None:
        raise ValueError(f"{table} is not a published table")
    change_set_paths = store.drop([table]).paths(kind.handover)
    remaining_paths = [
        *store.leftovers(table),
        *change_set_paths,
        *store.leftovers(kind.handover),
    ]
    log.info(
        "dropped %s; %d places still hold some of its rows", table, len(remaining_paths)
    )
    return remaining_paths


def _compute_row_id_counters(
    store: StateStore, source: Source, tables: Sequence[str]
) -> dict[str, int]:
    """Open every table to validate its schema, and return the highest row ids allocated so far."""
    counter_by_table = {kind.published: row_id_counter_name(kind) for kind in KINDS}
    current_counters = store.snapshot().counters

    def read_max_row_id(table: str) -> int:
        df = source[table]
        return get_max_row_id(df) if table in counter_by_table else 0

    max_row_ids = dict(
        zip(tables, map_in_parallel(store.spark, read_max_row_id, tables))
    )
    return {
        counter: max(
            max_row_ids[table], current_counters.get(counter, max_row_ids[table])
        )
        for table, counter in counter_by_table.items()
        if table in max_row_ids
    }

"""A recovery drill: inject a write failure into a sync and verify that the committed state is unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackfence.plans.sync import run_sync
from trackfence.sources.store import StateStore
from trackfence.sources.tables import Source


class _InjectedFailure(Exception):
    pass


class _FaultInjectingStore(StateStore):
    """A store that fails writes to the ``unwritten`` table. The other tables are still written."""

    def __init__(self, spark: SparkSession, folder: str, unwritten: str):
        super().__init__(spark, folder)
        self._unwritten = unwritten

    def write_part(self, table: str, rows: DataFrame) -> str:
        if table == self._unwritten:
            raise _InjectedFailure
        return super().write_part(table, rows)


def simulate_sync_failure(
    source: Source, store: StateStore, projects: DataFrame, unwritten: str
) -> bool:
    """Run a sync that fails with every table written except ``unwritten``, leaving its uncommitted files behind.

    Returns whether the failure was triggered. The sync completes normally if that table has no changes to write.
    """
    initial_state = store.snapshot()
    try:
        run_sync(
            source, _FaultInjectingStore(store.spark, store.folder, unwritten), projects
        )
    except _InjectedFailure:
        if store.snapshot() != initial_state:
            raise RuntimeError(
                f"a stopped run changed the state in {store.folder}"
            ) from None
        return True
    return False

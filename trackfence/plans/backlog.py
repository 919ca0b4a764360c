"""Process a backlog of changes from the source change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.model import LOCATION, MOVEMENT
from trackfence.operators.drawing import derive_movements
from trackfence.operators.feed import (
    IS_DELETE,
    get_change_dates,
    compute_daily_ledger_changes,
    get_latest_changes,
)
from trackfence.operators.geofence import Geofence
from trackfence.plans.updates import delete
from trackfence.runtime.limits import broadcast_if_small
from trackfence.runtime.workspace import materialize_counting
from trackfence.sources.store import Snapshot, StateStore, Update

JOURNAL_TABLE = "replayed_changes"


def merge_feed(changes: DataFrame, store: StateStore) -> Snapshot:
    """Merge inserts, updates and deletes into the store's copy of the source fixes."""
    state = store.snapshot()
    latest_changes, counts = materialize_counting(get_latest_changes(changes))
    return state.commit(
        delete(
            state,
            LOCATION.source,
            broadcast_if_small(latest_changes.select("fix_id"), counts["rows"]),
        ),
        Update(append={LOCATION.source: latest_changes.filter(f"NOT {IS_DELETE}")}),
    )


def regenerate_movements(store: StateStore) -> Snapshot:
    """Recompute and overwrite the source movements from the store's copy of the source fixes."""
    state = store.snapshot()
    return state.commit(
        Update(replace={MOVEMENT.source: derive_movements(state[LOCATION.source])})
    )


def replay_daily_syncs(
    locations: DataFrame,
    changes: DataFrame,
    geofence: Geofence,
    projects: DataFrame,
    store: StateStore,
) -> DataFrame:
    """Replay one sync per day of the feed against the fix ledger, and journal each day's added and retracted ids.

    The published table is not modified: the journal is for an externally maintained map. Returns
    ``run_date``, ``retracted``, ``added`` and the ``ledger_rows`` after each day.
    """
    state = store.snapshot()
    ledger = state[LOCATION.ledger]
    journal, counts = materialize_counting(
        compute_daily_ledger_changes(locations, changes, ledger, geofence, projects)
    )
    tracked_after_replay = (
        journal.groupBy("fix_id")
        .agg(F.expr("max_by(action = 'add', run_date) AS tracked"))
        .filter("tracked")
    )
    state.commit(
        delete(
            state,
            LOCATION.ledger,
            broadcast_if_small(journal.select("fix_id"), counts["rows"]),
        ),
        Update(append={LOCATION.ledger: tracked_after_replay, JOURNAL_TABLE: journal}),
    )

    daily_counts = (
        journal.unionByName(get_change_dates(changes), allowMissingColumns=True)
        .groupBy("run_date")
        .agg(
            F.expr("count_if(action = 'retract') AS retracted"),
            F.expr("count_if(action = 'add') AS added"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_change = F.expr("sum(added - retracted) OVER (ORDER BY run_date)")
    return daily_counts.withColumn(
        "ledger_rows", ledger.selectExpr("count(*)").scalar() + cumulative_change
    )

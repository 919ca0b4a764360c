"""Streaming map layers and counts. Each micro-batch rewrites only the table files that contain changed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackfence.model import ANIMAL_KEY, LOCATION
from trackfence.operators.feed import IS_DELETE, get_latest_changes
from trackfence.operators.geofence import EVICTED, Geofence
from trackfence.operators.rules import (
    HIDDEN,
    RULES,
    VISIBLE,
    mark_opted_in,
    filter_opted_in,
    filter_publishable,
)
from trackfence.operators.tallies import count_by_conditions
from trackfence.plans.updates import upsert
from trackfence.runtime.limits import broadcast_if_small
from trackfence.runtime.workspace import materialize_counting
from trackfence.sources.store import Snapshot, StateStore, Update
from trackfence.streaming.runner import start_stream

LIVE_LOCATIONS = "live_locations"
APPLIED_CHANGES = "applied_changes"
LATEST_POSITIONS = "latest_positions"
DAILY_COUNTS = "daily_counts"

_DAILY_COUNTS_KEY = ["project_id", "fix_day"]


def initialize_live_locations(
    locations: DataFrame, geofence: Geofence, projects: DataFrame, store: StateStore
) -> Snapshot:
    """Create the live locations table from the publishable source fixes, unless it already exists."""
    snapshot = store.snapshot()
    if LIVE_LOCATIONS in snapshot:
        return snapshot
    publishable_df = filter_publishable(
        filter_opted_in(locations, projects), LOCATION, geofence
    )
    initial_df = publishable_df.selectExpr("*", "CAST(NULL AS BIGINT) AS change_id")
    return snapshot.commit(Update(replace={LIVE_LOCATIONS: initial_df}))


def apply_location_changes(
    changes: DataFrame,
    geofence: Geofence,
    projects: DataFrame,
    store: StateStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply a change feed to the live locations table, so that hidden fixes are removed immediately.

    The applied changes table stores the highest change ID of each changed fix, including deletes. A duplicate or
    late change therefore never overwrites a newer one, and the stream itself keeps no state in memory.
    """
    publishable_condition = (
        f"opted_in AND NOT {IS_DELETE} AND {RULES[LOCATION].may_show}"
    )

    def plan_batch(snapshot: Snapshot, batch_df: DataFrame) -> list[Update]:
        latest_df, counts = materialize_counting(get_latest_changes(batch_df))
        applied_df = snapshot.get(APPLIED_CHANGES).join(
            broadcast_if_small(latest_df, counts["rows"]), "fix_id", "left_semi"
        )
        applied_df = broadcast_if_small(
            applied_df.withColumnRenamed("change_id", "applied"), counts["rows"]
        )
        pending_df = latest_df.join(applied_df, "fix_id", "left").filter(
            "applied IS NULL OR change_id > applied"
        )
        pending_df, counts = materialize_counting(
            mark_opted_in(geofence.test_points(pending_df), projects)
        )
        if not counts["rows"]:
            return []
        keys_df = broadcast_if_small(pending_df.select("fix_id"), counts["rows"])
        return [
            upsert(
                snapshot,
                LIVE_LOCATIONS,
                keys_df,
                pending_df.filter(publishable_condition),
            ),
            upsert(snapshot, APPLIED_CHANGES, keys_df, pending_df),
        ]

    return start_stream(LIVE_LOCATIONS, changes, store, plan_batch, trigger_interval)


def track_latest_positions(
    stream_df: DataFrame,
    geofence: Geofence,
    projects: DataFrame,
    store: StateStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain each animal's latest publishable position. Animals outside the geofence keep their last one inside it."""
    latest_df = (
        filter_publishable(
            filter_opted_in(stream_df.filter("geom IS NOT NULL"), projects),
            LOCATION,
            geofence,
        )
        .groupBy(*ANIMAL_KEY)
        .agg(F.expr("max(struct(fix_date, fix_id, geom)) AS fix"))
        .selectExpr(*ANIMAL_KEY, "fix.*")
    )
    return _start_upsert_stream(
        LATEST_POSITIONS, ANIMAL_KEY, latest_df, store, trigger_interval
    )


def count_fixes_daily(
    stream_df: DataFrame,
    geofence: Geofence,
    store: StateStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain data quality counts per project and day. Late fixes count by event date, so no day is ever finalized."""
    counts_df = count_by_conditions(
        geofence.test_points(stream_df).selectExpr(
            "*", "CAST(fix_date AS DATE) AS fix_day"
        ),
        _DAILY_COUNTS_KEY,
        n_fixes="true",
        hidden=HIDDEN,
        no_point=f"{VISIBLE} AND geom IS NULL",
        outside=f"{VISIBLE} AND {EVICTED}",
    )
    return _start_upsert_stream(
        DAILY_COUNTS, _DAILY_COUNTS_KEY, counts_df, store, trigger_interval
    )


def _start_upsert_stream(
    table: str,
    key_columns: list[str],
    stream_df: DataFrame,
    store: StateStore,
    trigger_interval: str | None,
) -> StreamingQuery:
    def plan_batch(snapshot: Snapshot, batch_df: DataFrame) -> list[Update]:
        changed_df, counts = materialize_counting(batch_df)
        keys_df = broadcast_if_small(changed_df.select(*key_columns), counts["rows"])
        return [upsert(snapshot, table, keys_df, changed_df)] if counts["rows"] else []

    return start_stream(table, stream_df, store, plan_batch, trigger_interval)

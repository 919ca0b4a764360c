"""Streaming jobs, each replaying a full stored table in micro-batches with a restart between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackfence.functions.geometry import coordinates
from trackfence.model import (
    ANIMAL_KEY,
    LABEL_COLUMN_BY_MEASURE,
    LOCATION,
    MEASURES,
    MOVEMENT,
    MOVEMENT_KEY,
    RecordKind,
)
from trackfence.operators.geofence import Geofence
from trackfence.plans.updates import row_id_counter_name
from trackfence.queries.inputs import Folder, open_with_scratch_state
from trackfence.streaming.crossings import CROSSING_ALERTS, alert_on_crossings
from trackfence.streaming.live_views import (
    DAILY_COUNTS,
    LATEST_POSITIONS,
    LIVE_LOCATIONS,
    count_fixes_daily,
    initialize_live_locations,
    apply_location_changes,
    track_latest_positions,
)
from trackfence.streaming.publisher import publish_arrivals
from trackfence.streaming.runner import backfill


def stream_publish_locations(spark: SparkSession, folder: Folder) -> DataFrame:
    """Publish fixes as they arrive and return the appended rows."""
    return _run_publish_stream(spark, folder, LOCATION).select(
        "row_id", *ANIMAL_KEY, "fix_date", "fix_id", *coordinates()
    )


def stream_publish_movements(spark: SparkSession, folder: Folder) -> DataFrame:
    """Publish and label movements as they arrive and return the appended rows."""
    return _run_publish_stream(spark, folder, MOVEMENT).select(
        "row_id", *MOVEMENT_KEY, *MEASURES, *LABEL_COLUMN_BY_MEASURE.values()
    )


def stream_sync_location_changes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Apply the change feed to a live table of publishable fixes and return the table."""
    tables, store = open_with_scratch_state(spark, folder)
    geofence = Geofence(tables["boundaries"], reuse=True)
    projects_df = tables["opted_projects"]
    initialize_live_locations(tables["locations"], geofence, projects_df, store)
    backfill(
        tables,
        "location_changes",
        lambda changes_df: apply_location_changes(
            changes_df, geofence, projects_df, store
        ),
    )
    return (
        store.snapshot()
        .get(LIVE_LOCATIONS)
        .select("fix_id", *ANIMAL_KEY, "fix_date", *coordinates(), "change_id")
    )


def stream_boundary_crossings(spark: SparkSession, folder: Folder) -> DataFrame:
    """Create and update boundary-crossing alerts as fixes arrive and return the active alerts."""
    tables, store = open_with_scratch_state(spark, folder)
    geofence = Geofence(tables["boundaries"], reuse=True)
    backfill(
        tables,
        "locations",
        lambda fixes_df: alert_on_crossings(fixes_df, geofence, store),
    )
    return (
        store.snapshot()
        .get(CROSSING_ALERTS)
        .select(*ANIMAL_KEY, "fix_id", "fix_date", "direction", "previous_fix_id")
    )


def stream_daily_qc_counts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Update data quality counts per project and day as fixes arrive and return the counts."""
    tables, store = open_with_scratch_state(spark, folder)
    geofence = Geofence(tables["boundaries"], reuse=True)
    backfill(
        tables,
        "locations",
        lambda fixes_df: count_fixes_daily(fixes_df, geofence, store),
    )
    return store.snapshot().get(DAILY_COUNTS)


def stream_latest_positions(spark: SparkSession, folder: Folder) -> DataFrame:
    """Update each animal's latest publishable position as fixes arrive and return the positions."""
    tables, store = open_with_scratch_state(spark, folder)
    geofence = Geofence(tables["boundaries"], reuse=True)
    projects_df = tables["opted_projects"]
    backfill(
        tables,
        "locations",
        lambda fixes_df: track_latest_positions(fixes_df, geofence, projects_df, store),
    )
    return (
        store.snapshot()
        .get(LATEST_POSITIONS)
        .select(*ANIMAL_KEY, "fix_id", "fix_date", *coordinates())
    )


def _run_publish_stream(
    spark: SparkSession, folder: Folder, kind: RecordKind
) -> DataFrame:
    tables, store = open_with_scratch_state(spark, folder, kind.published, kind.ledger)
    geofence = Geofence(tables["boundaries"], reuse=True)
    projects_df = tables["opted_projects"]
    previous_max_id = store.snapshot().counters[row_id_counter_name(kind)]
    backfill(
        tables,
        kind.source,
        lambda records_df: publish_arrivals(
            records_df, kind, geofence, projects_df, store
        ),
    )
    return store.snapshot()[kind.published].filter(f"row_id > {previous_max_id}")

"""Individual sync and load steps, for debugging why a row is or is not published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfence.functions.geometry import (
    coordinates,
    is_on_globe,
    line,
    line_ends,
    point,
)
from trackfence.functions.measures import format_label
from trackfence.functions.times import try_parse_time
from trackfence.functions.wkt import try_parse_vertices
from trackfence.model import (
    ANIMAL_KEY,
    LABEL_COLUMN_BY_MEASURE,
    LOCATION,
    MEASURES,
    MOVEMENT,
    MOVEMENT_KEY,
    RecordKind,
)
from trackfence.operators import ledger, publishing, rules
from trackfence.operators.geofence import ALLOWED, EVICTED, HAS_BOUNDARY_ROW, Geofence
from trackfence.operators.row_ids import get_max_row_id, assign_row_ids
from trackfence.plans.updates import row_id_counter_name
from trackfence.queries.inputs import (
    Folder,
    open_source_for_write,
    open_source_for_read,
    get_pending_additions,
    get_pending_retractions,
)
from trackfence.runtime.workspace import materialize
from trackfence.sources.tables import ParquetSource, Source

_FIX_COLUMNS = ["fix_id", *ANIMAL_KEY, "fix_date"]


def scan_source(spark: SparkSession, folder: Folder) -> DataFrame:
    """Read the source fixes as a sync does, flattening each point into coordinate columns."""
    return open_source_for_write(spark, folder)["locations"].select(
        *_FIX_COLUMNS, *coordinates(), "geom.srid", "status"
    )


def filter_projects(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the fixes from opted-in projects."""
    tables = open_source_for_read(spark, folder)
    return rules.filter_opted_in(tables["locations"], tables["opted_projects"]).select(
        *_FIX_COLUMNS
    )


def filter_visibility(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the fixes that are not hidden by their status."""
    return (
        open_source_for_read(spark, folder)["locations"]
        .filter(rules.VISIBLE)
        .select(*_FIX_COLUMNS)
    )


def filter_degenerate(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the movements with a non-zero distance."""
    return (
        open_source_for_read(spark, folder)["movements"]
        .filter(rules.HAS_MOVED)
        .select(*MOVEMENT_KEY, "distance")
    )


def join_boundary_optional(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return every fix with its project's boundary type."""
    tables = open_source_for_read(spark, folder)
    return (
        Geofence(tables["boundaries"])
        .attach(tables["locations"])
        .select("fix_id", "project_id", "fence")
    )


def join_boundary_required(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the movements whose project has a boundary row. Other movements are never published."""
    tables = open_source_for_read(spark, folder)
    joined_df = Geofence(tables["boundaries"]).attach(tables["movements"])
    return joined_df.filter(HAS_BOUNDARY_ROW).select(*MOVEMENT_KEY, "fence")


def geofence_keep(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the fixes that pass the geofence: those inside the boundary or whose project has no area defined."""
    tables = open_source_for_read(spark, folder)
    return (
        Geofence(tables["boundaries"])
        .test_points(tables["locations"])
        .filter(ALLOWED)
        .select(*_FIX_COLUMNS)
    )


def geofence_evict(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the fixes that the geofence evicts: those with a point outside the project boundary."""
    tables = open_source_for_read(spark, folder)
    return (
        Geofence(tables["boundaries"])
        .test_points(tables["locations"])
        .filter(EVICTED)
        .select(*_FIX_COLUMNS)
    )


def untracked_locations(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the source fixes that are not in the ledger."""
    tables = open_source_for_read(spark, folder)
    return ledger.filter_untracked(
        tables["locations"], LOCATION, tables[LOCATION.ledger]
    ).select(*_FIX_COLUMNS)


def untracked_movements(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the source movements that are not in the ledger."""
    tables = open_source_for_read(spark, folder)
    return ledger.filter_untracked(
        tables["movements"], MOVEMENT, tables[MOVEMENT.ledger]
    ).select(*MOVEMENT_KEY)


def tracked_locations(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the source fixes that are in the ledger."""
    tables = open_source_for_read(spark, folder)
    return ledger.filter_tracked(
        tables["locations"], LOCATION, tables[LOCATION.ledger]
    ).select(*_FIX_COLUMNS, "status")


def lookup_ledger_locations(spark: SparkSession, folder: Folder) -> DataFrame:
    """Left join the location ledger to the current source rows."""
    tables = open_source_for_read(spark, folder)
    return ledger.join_source_rows(
        tables[LOCATION.ledger], LOCATION, tables["locations"]
    ).select(*_FIX_COLUMNS, "status", "in_source")


def lookup_ledger_movements(spark: SparkSession, folder: Folder) -> DataFrame:
    """Left join the movement ledger to the current source rows."""
    tables = open_source_for_read(spark, folder)
    joined_df = ledger.join_source_rows(
        tables[MOVEMENT.ledger], MOVEMENT, tables["movements"]
    )
    return joined_df.select(*MOVEMENT_KEY, *MEASURES, "in_source")


def shape_location_rows(spark: SparkSession, folder: Folder) -> DataFrame:
    """Convert the source fixes to the published schema."""
    return _flatten_geometry(
        publishing.to_published_layout(
            open_source_for_read(spark, folder)["locations"], LOCATION
        ),
        LOCATION,
    )


def shape_movement_rows(spark: SparkSession, folder: Folder) -> DataFrame:
    """Convert the source movements to the published schema, casting measures to 32-bit floats."""
    return _flatten_geometry(
        publishing.to_published_layout(
            open_source_for_read(spark, folder)["movements"], MOVEMENT
        ),
        MOVEMENT,
    )


def format_measures(spark: SparkSession, folder: Folder) -> DataFrame:
    """Format each source movement's measures as display labels."""
    label_columns = [
        format_label(measure).alias(name)
        for measure, name in LABEL_COLUMN_BY_MEASURE.items()
    ]
    return open_source_for_read(spark, folder)["movements"].select(
        *MOVEMENT_KEY, *label_columns
    )


def append_locations(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the published fixes with pending additions appended under new row IDs."""
    return _append_pending_additions(open_source_for_read(spark, folder), LOCATION)


def append_movements(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the published movements with pending additions appended, before labels are backfilled."""
    return _append_pending_additions(open_source_for_read(spark, folder), MOVEMENT)


def delete_locations(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the published fixes with pending retractions removed."""
    return _flatten_geometry(
        _delete_pending_retractions(
            open_source_for_read(spark, folder), LOCATION, LOCATION.published
        ),
        LOCATION,
    )


def delete_movements(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the published movements with pending retractions removed."""
    return _flatten_geometry(
        _delete_pending_retractions(
            open_source_for_read(spark, folder), MOVEMENT, MOVEMENT.published
        ),
        MOVEMENT,
    )


def ledger_add_locations(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the location ledger with the IDs of pending additions appended."""
    tables = open_source_for_read(spark, folder)
    return publishing.append_rows(
        tables[LOCATION.ledger], _get_storable_additions(tables, LOCATION)
    )


def ledger_add_movements(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the movement ledger with the keys of pending additions appended."""
    tables = open_source_for_read(spark, folder)
    return publishing.append_rows(
        tables[MOVEMENT.ledger], _get_storable_additions(tables, MOVEMENT)
    )


def ledger_remove_locations(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the location ledger with the IDs of pending retractions removed."""
    return _delete_pending_retractions(
        open_source_for_read(spark, folder), LOCATION, LOCATION.ledger
    )


def ledger_remove_movements(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the movement ledger with the keys of pending retractions removed."""
    return _delete_pending_retractions(
        open_source_for_read(spark, folder), MOVEMENT, MOVEMENT.ledger
    )


def build_points(spark: SparkSession, folder: Folder) -> DataFrame:
    """Build a point for each location transfer row, or null if its coordinates are out of range."""
    geom = F.when(is_on_globe(F.col("lon"), F.col("lat")), point("lon", "lat"))
    fixes_df = _read_transfer_rows(spark, folder).filter("kind = 'location'")
    return _flatten_geometry(
        fixes_df.select("transfer_id", geom.alias("geom")), LOCATION
    )


def ingest_wkt(spark: SparkSession, folder: Folder) -> DataFrame:
    """Parse each movement transfer row's WKT into a line, or null if it is malformed."""
    movements_df = (
        _read_transfer_rows(spark, folder)
        .filter("kind = 'movement'")
        .withColumn("coords", try_parse_vertices("wkt"))
    )
    lines_df = movements_df.select(
        "transfer_id",
        F.array_size("coords").alias("n_vertices"),
        line("coords").alias("geom"),
    )
    return _flatten_geometry(lines_df, MOVEMENT)


def ingest_timestamps(spark: SparkSession, folder: Folder) -> DataFrame:
    """Parse each transfer row's timestamps, returning null for invalid values."""
    timestamp_columns = [
        try_parse_time(name).alias(name)
        for name in ("fix_date", "start_date", "end_date")
    ]
    return _read_transfer_rows(spark, folder).select("transfer_id", *timestamp_columns)


def _read_transfer_rows(spark: SparkSession, folder: Folder) -> DataFrame:
    return open_source_for_read(spark, folder)["transfer_rows"].dropDuplicates(
        ["transfer_id"]
    )


def _flatten_geometry(rows: DataFrame, kind: RecordKind) -> DataFrame:
    return rows.select(
        "*", *(coordinates() if kind is LOCATION else line_ends()), "geom.srid"
    ).drop("geom")


def _get_storable_additions(tables: Source, kind: RecordKind) -> DataFrame:
    return get_pending_additions(tables, kind).filter(rules.RULES[kind].storable)


def _append_pending_additions(tables: ParquetSource, kind: RecordKind) -> DataFrame:
    published_df = tables[kind.published]
    additions_df = materialize(
        publishing.to_published_layout(_get_storable_additions(tables, kind), kind)
    )
    previous_max_id = tables.counters.get(row_id_counter_name(kind)) or get_max_row_id(
        published_df
    )
    numbered_df, _ = assign_row_ids(
        additions_df, kind.creation_order, after=previous_max_id
    )
    return _flatten_geometry(publishing.append_rows(published_df, numbered_df), kind)


def _delete_pending_retractions(
    tables: Source, kind: RecordKind, table: str
) -> DataFrame:
    return publishing.delete_keys(
        tables[table], kind, get_pending_retractions(tables, kind)
    )

"""Read queries, exports and map layers built on the published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackfence.analytics import grids, previews, travel
from trackfence.analytics.frames import interpolate_hourly_positions
from trackfence.analytics.simplify import simplify_tracks
from trackfence.analytics.speed_classes import compute_speed_classes
from trackfence.functions.geometry import coordinates, line_ends
from trackfence.model import (
    ANIMAL_KEY,
    LABEL_COLUMN_BY_MEASURE,
    LOCATION,
    MEASURES,
    MOVEMENT,
    MOVEMENT_KEY,
    RecordKind,
)
from trackfence.queries.inputs import (
    Folder,
    union_kinds,
    open_source_for_write,
    open_source_for_read,
)
from trackfence.runtime.workspace import new_scratch_path
from trackfence.sources import exports


def published_overview(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return row counts and date ranges for both published tables."""
    tables = open_source_for_read(spark, folder)
    return union_kinds(
        spark, lambda kind: previews.summarise_published(tables[kind.published], kind)
    )


def first_created_locations(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the first ten published fixes in creation order."""
    first_rows_df = previews.get_first_created_rows(
        open_source_for_read(spark, folder)[LOCATION.published]
    )
    return first_rows_df.select(
        "row_id", *ANIMAL_KEY, "fix_date", "fix_id", *coordinates(), "geom.srid"
    )


def first_created_movements(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the first ten published movements in creation order."""
    first_rows_df = previews.get_first_created_rows(
        open_source_for_read(spark, folder)[MOVEMENT.published]
    )
    return first_rows_df.select(
        "row_id",
        *MOVEMENT_KEY,
        *MEASURES,
        *LABEL_COLUMN_BY_MEASURE.values(),
        *line_ends(),
        "geom.srid",
    )


def earliest_locations(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the ten earliest published fixes, with their points as GeoJSON."""
    earliest_df = previews.get_earliest_rows(
        open_source_for_read(spark, folder)[LOCATION.published], LOCATION
    )
    return earliest_df.select("place", "fix_date", "fix_id", "geojson")


def earliest_movements(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the ten earliest published movements, with their lines as GeoJSON."""
    earliest_df = previews.get_earliest_rows(
        open_source_for_read(spark, folder)[MOVEMENT.published], MOVEMENT
    )
    return earliest_df.select("place", "row_id", "start_date", "geojson")


def export_locations_geojson(spark: SparkSession, folder: Folder) -> DataFrame:
    """Export the published fixes as GeoJSON files per project, and read them back."""
    features_df = _round_trip_geojson(spark, folder, LOCATION)
    return features_df.select(
        "row_id", *exports.PROPERTIES[LOCATION], *coordinates(), "feature"
    )


def export_movements_geojson(spark: SparkSession, folder: Folder) -> DataFrame:
    """Export the published movements with their labels as GeoJSON files per project, and read them back."""
    features_df = _round_trip_geojson(spark, folder, MOVEMENT)
    return features_df.select(
        "row_id", *exports.PROPERTIES[MOVEMENT], *line_ends(), "feature"
    )


def export_movements_wkt(spark: SparkSession, folder: Folder) -> DataFrame:
    """Export the source movements as CSV files with WKT lines, and read them back."""
    output_path = new_scratch_path(spark, "csv")
    exports.write_wkt_csv(
        open_source_for_write(spark, folder)["movements"], output_path
    )
    return exports.read_wkt_csv(spark, output_path).select(
        *MOVEMENT_KEY, *MEASURES, "wkt", *line_ends()
    )


def map_tile_counts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Export published fix counts per web map tile, partitioned by zoom level, and read them back."""
    tiles_df = grids.compute_tile_counts(
        open_source_for_write(spark, folder)[LOCATION.published]
    )
    output_path = exports.write_tiles(tiles_df, new_scratch_path(spark, "tiles"))
    return (
        spark.read.schema(tiles_df.schema)
        .parquet(output_path)
        .select(*tiles_df.columns)
    )


def published_track_lines(spark: SparkSession, folder: Folder) -> DataFrame:
    """Merge published movements into continuous track lines, leaving gaps at unpublished segments."""
    return travel.build_track_lines(
        open_source_for_read(spark, folder)[MOVEMENT.published]
    )


def published_track_pieces(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return track lines split into bounded-length chunks, for tracks too long to fit in a single value."""
    return travel.build_track_lines(
        open_source_for_read(spark, folder)[MOVEMENT.published], in_pieces=True
    )


def daily_travel_summary(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute daily distance and speed per animal, for the charts that accompany the map."""
    return travel.compute_daily_travel(
        open_source_for_read(spark, folder)[MOVEMENT.published]
    )


def approx_movement_quantiles(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute approximate quantiles of duration, distance and speed per project, for map legends."""
    return travel.estimate_measure_percentiles(
        open_source_for_read(spark, folder)[MOVEMENT.published]
    )


def approx_map_coverage(spark: SparkSession, folder: Folder) -> DataFrame:
    """Estimate each project's distinct animal count and spatial coverage, per month and overall."""
    return grids.estimate_coverage(
        open_source_for_read(spark, folder)[LOCATION.published]
    )


def sample_map_preview(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return a deterministic sample of twenty published fixes per animal, for a fast-loading preview."""
    sample_df = previews.sample_per_animal(
        open_source_for_read(spark, folder)[LOCATION.published]
    )
    return sample_df.select(
        *ANIMAL_KEY, "draw", "n_candidates", "row_id", "fix_date", "lon", "lat"
    )


def simplify_published_tracks(spark: SparkSession, folder: Folder) -> DataFrame:
    """Simplify each animal's published track with a 500-metre tolerance and return the retained fixes."""
    return simplify_tracks(open_source_for_read(spark, folder)[LOCATION.published])


def movement_speed_classes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute five natural-breaks speed classes per project, for colouring movements."""
    return compute_speed_classes(
        open_source_for_read(spark, folder)[MOVEMENT.published]
    )


def _round_trip_geojson(
    spark: SparkSession, folder: Folder, kind: RecordKind
) -> DataFrame:
    output_path = new_scratch_path(spark, "geojson")
    exports.write_geojson(
        open_source_for_write(spark, folder)[kind.published], kind, output_path
    )
    return exports.read_geojson(spark, kind, output_path)


def hourly_track_positions(spark: SparkSession, folder: Folder) -> DataFrame:
    """Interpolate each animal's position at every full hour covered by a published movement, for map animation."""
    return interpolate_hourly_positions(
        open_source_for_read(spark, folder)[MOVEMENT.published]
    )

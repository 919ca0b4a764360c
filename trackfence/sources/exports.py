"""Writers and readers for the files exported to map clients and other spatial databases.

Each export is written to a new directory and replaces the previous one with an atomic commit, so clients
never see a partial export or a project that has since been withdrawn. Use :func:`get_current_export` to
locate the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from trackfence.functions import geojson
from trackfence.functions.geometry import line, point
from trackfence.functions.times import ISO_FORMAT
from trackfence.functions.wkt import line_to_wkt, parse_vertices
from trackfence.model import (
    ANIMAL_KEY,
    LABEL_COLUMN_BY_MEASURE,
    LOCATION,
    MEASURES,
    MOVEMENT,
    MOVEMENT_KEY,
    RecordKind,
)
from trackfence.sources import schemas
from trackfence.sources.commits import CommitLog

PROPERTIES = {
    LOCATION: [*ANIMAL_KEY, "fix_id", "fix_date"],
    MOVEMENT: [*MOVEMENT_KEY, *LABEL_COLUMN_BY_MEASURE.values()],
}

# RFC 4180 quoting. Spark's defaults would escape with backslashes and trim whitespace around IDs.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": ISO_FORMAT,
}


def get_current_export(spark: SparkSession, export_dir: str) -> str:
    """Return the path of the latest committed export in ``export_dir``."""
    commit_log = CommitLog(spark, export_dir)
    version, manifest = commit_log.latest()
    if not version:
        raise FileNotFoundError(f"{export_dir} holds no complete export")
    return commit_log.path_of(manifest["files"])


def list_superseded_exports(spark: SparkSession, export_dir: str) -> list[str]:
    """List all exports in ``export_dir`` except the current one. Delete them once their readers have finished."""
    commit_log = CommitLog(spark, export_dir)
    return commit_log.paths_other_than(commit_log.latest()[1].values())


def write_geojson(published_df: DataFrame, kind: RecordKind, export_dir: str) -> str:
    """Export published rows as newline-delimited GeoJSON Features, partitioned by project.

    The rebalance hint coalesces small projects into a few tasks and splits large ones across many.
    """
    geometry = geojson.point_geometry() if kind is LOCATION else geojson.line_geometry()
    features_df = published_df.hint("rebalance", "project_id").select(
        "project_id",
        geojson.feature("row_id", geometry, PROPERTIES[kind]).alias("feature"),
    )
    return _replace_export(
        published_df.sparkSession,
        features_df.write.partitionBy("project_id").format("text"),
        export_dir,
    )


def read_geojson(spark: SparkSession, kind: RecordKind, export_dir: str) -> DataFrame:
    """Read a GeoJSON export as ``row_id``, the property columns, ``geom`` and the raw ``feature`` string."""
    coordinates_type = "array<double>" if kind is LOCATION else "array<array<double>>"
    feature_schema = (
        f"id bigint, geometry struct<coordinates: {coordinates_type}>,"
        f" properties struct<{_columns_ddl(kind.published, PROPERTIES[kind])}>"
    )
    return (
        spark.read.schema("feature string")
        .text(
            get_current_export(spark, export_dir),
            lineSep="\n",
            recursiveFileLookup=True,
        )
        .withColumn(
            "json",
            F.from_json(
                "feature", feature_schema, {**geojson.JSON_OPTIONS, "mode": "FAILFAST"}
            ),
        )
        .selectExpr(
            "json.id AS row_id",
            "json.properties.*",
            "json.geometry.coordinates",
            "feature",
        )
        .select(
            "row_id", *PROPERTIES[kind], _decode_geometry(kind).alias("geom"), "feature"
        )
    )


def write_wkt_csv(movements_df: DataFrame, export_dir: str) -> str:
    """Export source movements as CSV files with a header, encoding the line geometry as WKT."""
    df = movements_df.select(*MOVEMENT_KEY, *MEASURES, line_to_wkt().alias("wkt"))
    return _replace_export(
        movements_df.sparkSession,
        df.write.options(**CSV_OPTIONS).format("csv"),
        export_dir,
    )


def read_wkt_csv(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read a CSV export, parsing ``geom`` from ``wkt``. Malformed input fails the job."""
    df = (
        spark.read.schema(
            f"{_columns_ddl(MOVEMENT.source, [*MOVEMENT_KEY, *MEASURES])}, wkt string"
        )
        .options(
            **CSV_OPTIONS, mode="FAILFAST", multiLine="true", enforceSchema="false"
        )
        .csv(get_current_export(spark, export_dir))
    )
    # Spark reads an empty quoted field as null, but IDs are never null.
    return (
        df.fillna("", ANIMAL_KEY)
        .withColumn("geom", parse_vertices("wkt"))
        .withColumn("geom", line("geom"))
    )


def write_tiles(tiles_df: DataFrame, export_dir: str) -> str:
    """Export map tile summaries as Parquet, partitioned by zoom level."""
    return _replace_export(
        tiles_df.sparkSession,
        tiles_df.write.partitionBy("zoom").format("parquet"),
        export_dir,
    )


def _replace_export(
    spark: SparkSession, writer: DataFrameWriter, export_dir: str
) -> str:
    commit_log = CommitLog(spark, export_dir)
    version, _ = commit_log.latest()
    part = commit_log.new_part("files")
    writer.save(commit_log.path_of(part))
    commit_log.add(version + 1, {"files": part})
    return commit_log.path_of(part)


def _columns_ddl(table: str, column_names: list[str]) -> str:
    return ", ".join(f"{name} {schemas.TABLES[table][name]}" for name in column_names)


def _decode_geometry(kind: RecordKind) -> Column:
    if kind is LOCATION:
        return point("coordinates[0]", "coordinates[1]")
    return line(
        "transform(coordinates, pair -> named_struct('lon', pair[0], 'lat', pair[1]))"
    )

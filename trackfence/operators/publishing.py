"""Convert rows to the published schema, and append, update, delete and deduplicate published rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackfence.functions.geometry import line_ends, with_srid
from trackfence.functions.measures import format_label
from trackfence.model import (
    ANIMAL_KEY,
    LABEL_COLUMN_BY_MEASURE,
    LOCATION,
    MEASURES,
    MOVEMENT,
    RecordKind,
)
from trackfence.sources import schemas

HAS_NULL_LABEL = (
    "("
    + " OR ".join(f"{name} IS NULL" for name in LABEL_COLUMN_BY_MEASURE.values())
    + ")"
)


def to_published_layout(rows: DataFrame, kind: RecordKind) -> DataFrame:
    """Convert source rows to the published schema, without ``row_id``. Measures are cast to float; labels are null."""
    column_exprs = {"geom": with_srid(F.col("geom"))}
    if kind is MOVEMENT:
        column_exprs |= {
            measure: F.expr(f"CAST({measure} AS FLOAT)") for measure in MEASURES
        }
        column_exprs |= {
            name: F.expr("CAST(NULL AS STRING)")
            for name in LABEL_COLUMN_BY_MEASURE.values()
        }
    return rows.withColumns(column_exprs).selectExpr(
        *(name for name in schemas.columns(kind.published) if name != "row_id")
    )


def fill_labels(movements: DataFrame) -> DataFrame:
    """Fill each null label from its measure. Existing labels are kept, even if they are stale."""
    return movements.withColumns(
        {
            name: F.coalesce(name, format_label(measure))
            for measure, name in LABEL_COLUMN_BY_MEASURE.items()
        }
    )


def prepare_for_publishing(rows: DataFrame, kind: RecordKind) -> DataFrame:
    """Convert source rows to the published schema, and fill the labels of movements."""
    converted = to_published_layout(rows, kind)
    return fill_labels(converted) if kind is MOVEMENT else converted


def to_common_layout(
    published: DataFrame, kind: RecordKind, *leading_cols: str
) -> DataFrame:
    """Flatten published rows of either kind to a common schema. A fix's point becomes ``lon1``, ``lat1``."""
    column_types = {
        "row_id": "bigint",
        "project_id": "string",
        "animal_id": "string",
        "fix_id": "bigint",
    }
    column_types |= (
        schemas.TABLES[LOCATION.published] | schemas.TABLES[MOVEMENT.published]
    )
    columns = [
        (
            name
            if name in published.columns
            else F.lit(None).cast(column_types[name]).alias(name)
        )
        for name in column_types
    ]
    point_exprs = (
        "geom.lon AS lon1",
        "geom.lat AS lat1",
        "double(NULL) AS lon2",
        "double(NULL) AS lat2",
    )
    return published.select(
        *leading_cols,
        *columns,
        *(line_ends() if kind is MOVEMENT else map(F.expr, point_exprs)),
    ).drop("geom")


def append_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows to a published table or ledger, selecting only that table's columns."""
    return table.union(rows.selectExpr(*table.columns))


def delete_keys(table: DataFrame, kind: RecordKind, keys: DataFrame) -> DataFrame:
    """Remove all rows with the given keys, including duplicates, from a published table or ledger."""
    return table.join(keys, kind.key, "left_anti").selectExpr(*table.columns)


def update_rows(published: DataFrame, edits: DataFrame) -> DataFrame:
    """Overwrite the columns present in ``edits``, matching on ``row_id``. Unmatched edits are ignored.

    There must be at most one edit per row. A null in an edit is stored as null.
    """
    edited_cols = [name for name in edits.columns if name != "row_id"]
    return published.join(
        edits.select("row_id", F.struct(*edited_cols).alias("edit")), "row_id", "left"
    ).selectExpr(
        *(
            (
                f"IF(edit IS NULL, {name}, edit.{name}) AS {name}"
                if name in edited_cols
                else name
            )
            for name in published.columns
        )
    )


def deduplicate_published(published: DataFrame, kind: RecordKind) -> DataFrame:
    """Deduplicate published rows by key, keeping the row that was created first.

    Spark keeps one row per key before the shuffle, so a heavily duplicated key does not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*kind.key).orderBy("row_id"))
    return published.withColumn("_copy", row_number).filter("_copy = 1").drop("_copy")


def get_published_points(published_locations: DataFrame) -> DataFrame:
    """Return the deduplicated published fixes that have a geometry, with flat ``lon`` and ``lat`` columns."""
    points = published_locations.filter("geom IS NOT NULL")
    return deduplicate_published(
        points.selectExpr(
            "row_id", *ANIMAL_KEY, "fix_id", "fix_date", "geom.lon", "geom.lat"
        ),
        LOCATION,
    )

"""Builders for test rows and tables. All projects, animals and positions are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackfence.sources import schemas

XY = tuple[float, float]

# Two hours before the daylight saving time (DST) gap in the test session's time zone.
START_TIME = datetime(2022, 3, 13)

SQUARE = [(0, 0), (10, 0), (10, 10), (0, 10)]
INSIDE = (5, 5)
ALSO_INSIDE = (6, 4)
OUTSIDE = (20, 5)


def at_hour(hours: float) -> datetime:
    return START_TIME + timedelta(hours=hours)


def make_vertices(points: Iterable[XY]) -> list[dict]:
    return [{"lon": float(lon), "lat": float(lat)} for lon, lat in points]


def make_point(xy: XY | None) -> dict | None:
    return None if xy is None else {**make_vertices([xy])[0], "srid": 4326}


def make_line(points: Sequence[XY] | None) -> dict | None:
    return None if points is None else {"coords": make_vertices(points), "srid": 4326}


def make_boundary(project: str, *polygons: Sequence[Sequence[XY]]) -> dict:
    """Build a boundary row from polygons, each a list of open rings. The area is null if none are given."""
    closed_polygons = [
        [make_vertices([*ring, ring[0]]) for ring in polygon] for polygon in polygons
    ]
    return {
        "project_id": project,
        "area": {"polygons": closed_polygons, "srid": 4326} if polygons else None,
    }


def fix(
    fix_id: int,
    xy: XY | None = INSIDE,
    hour: float | None = None,
    project: str = "park",
    animal: str = "01",
    **more,
) -> dict:
    """Build a source fix row. The timestamp defaults to `fix_id` hours after START_TIME."""
    fix_date = at_hour(fix_id if hour is None else hour)
    return {
        "fix_id": fix_id,
        "project_id": project,
        "animal_id": animal,
        "fix_date": fix_date,
        "geom": make_point(xy),
        **more,
    }


def make_movement(
    hour: float,
    points: Sequence[XY] | None = (INSIDE, ALSO_INSIDE),
    project: str = "park",
    animal: str = "01",
    **more,
) -> dict:
    """Build a source movement row with a duration of one hour."""
    key = {
        "project_id": project,
        "animal_id": animal,
        "start_date": at_hour(hour),
        "end_date": at_hour(hour + 1),
    }
    return {
        **key,
        "duration": 1.0,
        "distance": 12.345,
        "speed": 0.456,
        "geom": make_line(points),
        **more,
    }


def make_change(change_id: int, op: str, day: int, changed_row: dict) -> dict:
    return {
        "change_id": change_id,
        "changed_at": at_hour(24 * day + 12),
        "op": op,
        **changed_row,
    }


def published(rows: Iterable[dict]) -> list[dict]:
    """Return the rows with a sequential `row_id` starting at 1."""
    return [{"row_id": row_id, **row} for row_id, row in enumerate(rows, 1)]


def make_project_rows(*projects: str) -> list[dict]:
    return [{"project_id": project} for project in projects]


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Missing fields are null and extra fields are dropped."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(schemas.ddl(table_name)))
    )


def frame(spark: SparkSession, table_name: str, rows: Iterable[dict] = ()) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schemas.ddl(table_name)
    )


def create_dataframes(
    spark: SparkSession, **tables: Iterable[dict]
) -> dict[str, DataFrame]:
    return {
        table_name: frame(spark, table_name, rows)
        for table_name, rows in tables.items()
    }


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect SQL expressions as sorted tuples (nulls first), or as scalars for a single expression other than `*`."""
    rows = [tuple(row) for row in df.selectExpr(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 and columns != ("*",) else rows

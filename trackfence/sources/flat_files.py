"""A source for CSV database dumps, with plain coordinates, WKT geometries and string timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfence.functions.geometry import is_on_globe
from trackfence.functions.times import try_parse_time
from trackfence.runtime.workspace import materialize
from trackfence.sources import schemas
from trackfence.sources.database import DatabaseSource
from trackfence.sources.exports import CSV_OPTIONS

_CSV_READ_OPTIONS = CSV_OPTIONS | {
    "mode": "FAILFAST",
    "multiLine": "true",
    # Have the executors validate each file's header against the declared columns.
    "enforceSchema": "false",
    # Spark reads an unquoted empty field as this sentinel, and then as null. A quoted one stays an empty string.
    "nullValue": "\x01 unquoted and empty",
}


def get_flat_columns(table: str) -> dict[str, str]:
    """Return a table's CSV columns and types in order: ``lat`` and ``lon`` for points, ``wkt`` for lines and areas."""
    columns = {}
    for name, data_type in schemas.TABLES[table].items():
        if data_type == schemas.POINT:
            columns |= {"lat": "double", "lon": "double"}
        elif data_type in (schemas.LINE, schemas.AREA):
            columns["wkt"] = "string"
        else:
            columns[name] = "string" if data_type == "timestamp_ntz" else data_type
    return columns


class FlatFileSource:
    """Reads each table from a UTF-8 ``<table>.csv`` file or directory whose header lists the table's flat columns.

    An unquoted empty field is null, while ``""`` is an empty string; an empty-string status hides its fix. Each
    table is fully parsed and materialized on first access, so a missing column or an invalid timestamp, number
    or geometry in any row fails the job before it changes anything.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self._spark = spark
        self._folder = str(source_dir).rstrip("/")
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = materialize(
                DatabaseSource({table: self._read(table)})[table]
            )
        return self._tables[table]

    def _read(self, table: str) -> DataFrame:
        columns = get_flat_columns(table)
        reader = self._spark.read.schema(
            ", ".join(map(" ".join, columns.items()))
        ).options(**_CSV_READ_OPTIONS)
        validated_columns = {
            name: _require_parsed(try_parse_time(name), name)
            for name, data_type in schemas.TABLES[table].items()
            if data_type == "timestamp_ntz"
        }
        if "lon" in columns:
            lon = F.when(is_on_globe(F.col("lon"), F.col("lat")), F.col("lon"))
            validated_columns["lon"] = _require_parsed(lon, "lat", "lon")
        return reader.csv(f"{self._folder}/{table}.csv").withColumns(validated_columns)


def _require_parsed(parsed: Column, *source_columns: str) -> Column:
    """Return ``parsed``, failing the job if it is null while any of its source columns is not."""
    error_message = F.concat_ws(
        " ", F.lit(f"unreadable {' and '.join(source_columns)}:"), *source_columns
    )
    return F.when(
        F.coalesce(*source_columns).isNotNull(),
        F.coalesce(parsed, F.raise_error(error_message)),
    )

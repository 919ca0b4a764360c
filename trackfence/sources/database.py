"""A source for spatial databases, whose geometry types can't be read over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.functions.geometry import area, line, point
from trackfence.functions.wkt import parse_polygons, parse_vertices
from trackfence.sources import schemas


class DatabaseSource:
    """Converts flat query results, such as partitioned JDBC reads, to the declared schemas.

    Each result must have its table's declared columns, with the geometry replaced by ``lon`` and ``lat``
    for points, or ``wkt`` for lines and areas. Malformed WKT fails the job. Other columns are cast, so
    narrower numeric types and string timestamps are accepted. Read timestamps with JDBC's ``preferTimestampNTZ``.
    """

    def __init__(self, query_results: Mapping[str, DataFrame]):
        self._results = query_results

    def __getitem__(self, table: str) -> DataFrame:
        df = self._results[table]
        column_types = schemas.TABLES[table]
        if "area" in column_types:
            df = df.withColumn("area", parse_polygons("wkt")).withColumn(
                "area", area("area")
            )
        elif column_types.get("geom") == schemas.LINE:
            df = df.withColumn("geom", parse_vertices("wkt")).withColumn(
                "geom", line("geom")
            )
        elif column_types.get("geom") == schemas.POINT:
            df = df.withColumn("geom", point("lon", "lat"))
        return df.select(
            *(
                F.col(name).cast(data_type).alias(name)
                for name, data_type in column_types.items()
            )
        )

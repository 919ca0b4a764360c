"""Serialize points and lines as GeoJSON for map clients."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackfence.functions.times import ISO_FORMAT

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": ISO_FORMAT}


def point_geometry(geom: str = "geom") -> Column:
    """Convert a point to a GeoJSON Point struct, preserving nulls."""
    return _geometry(geom, "Point", f"array({geom}.lon, {geom}.lat)")


def line_geometry(geom: str = "geom") -> Column:
    """Convert a line to a GeoJSON LineString struct, preserving nulls. Lines are not split at the antimeridian."""
    return _geometry(
        geom,
        "LineString",
        f"transform({geom}.coords, vertex -> array(vertex.lon, vertex.lat))",
    )


def feature(feature_id: str, geometry: Column, properties: Sequence[str]) -> Column:
    """Serialize a GeoJSON Feature. A null geometry or property is written as an explicit null."""
    feature_struct = F.struct(
        F.lit("Feature").alias("type"),
        F.col(feature_id).alias("id"),
        geometry.alias("geometry"),
        F.struct(*properties).alias("properties"),
    )
    return F.to_json(feature_struct, JSON_OPTIONS)


def _geometry(geom: str, geometry_type: str, coordinates: str) -> Column:
    return F.expr(
        f"IF({geom} IS NULL, NULL, named_struct('type', '{geometry_type}', 'coordinates', {coordinates}))"
    )

"""Constructors and accessors for the point, line and area structs in the track tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WGS84 = 4326


def point(lon: str, lat: str) -> Column:
    """Build a WGS 84 point from two coordinate columns, or null if either is null."""
    return F.expr(
        f"IF({lon} IS NULL OR {lat} IS NULL, NULL, named_struct('lon', {lon}, 'lat', {lat}, 'srid', {WGS84}))"
    )


def line(coords: str) -> Column:
    """Build a WGS 84 line from a column of vertices, preserving nulls."""
    return with_srid(
        F.expr(f"IF({coords} IS NULL, NULL, named_struct('coords', {coords}))")
    )


def area(polygons: str) -> Column:
    """Build a WGS 84 area from a column of polygons, preserving nulls."""
    return with_srid(
        F.expr(f"IF({polygons} IS NULL, NULL, named_struct('polygons', {polygons}))")
    )


def with_srid(geometry: Column, srid: int = WGS84) -> Column:
    """Set a geometry's SRID without reprojecting its coordinates."""
    return geometry.withField("srid", F.lit(srid))


def is_on_globe(lon: Column, lat: Column) -> Column:
    """Check that longitude and latitude are within their valid ranges. Returns false for null and NaN."""
    return F.coalesce(lon.between(-180, 180) & lat.between(-90, 90), F.lit(False))


def coordinates(geom: str = "geom") -> list[Column]:
    """Return the ``lon`` and ``lat`` columns of a point."""
    return [F.expr(f"{geom}.{axis} AS {axis}") for axis in ("lon", "lat")]


def first_vertex(geom: str = "geom") -> str:
    """Return SQL for the first vertex of a line."""
    return f"try_element_at({geom}.coords, 1)"


def last_vertex(geom: str = "geom") -> str:
    """Return SQL for the last vertex of a line."""
    return f"try_element_at({geom}.coords, -1)"


def line_ends(geom: str = "geom") -> list[Column]:
    """Return a line's endpoints as the columns ``lon1``, ``lat1``, ``lon2`` and ``lat2``."""
    endpoints = {1: first_vertex(geom), 2: last_vertex(geom)}
    return [
        F.expr(f"{vertex}.{axis} AS {axis}{suffix}")
        for suffix, vertex in endpoints.items()
        for axis in ("lon", "lat")
    ]

"""Parse and serialize lines and areas as well-known text (WKT), the interchange format of spatial databases.

Parsing is case-insensitive and ignores extra spaces. Each vertex is matched separately, because a single
pattern for the whole geometry would overflow the regex stack on long inputs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackfence.functions.geometry import is_on_globe

_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_VERTEX_PATTERN = rf"\A *+{_NUMBER_PATTERN} ++{_NUMBER_PATTERN} *+\z"

_LINESTRING_PATTERN = r"(?i)\A *+LINESTRING *+\(([^()]*+)\) *+\z"
_POLYGON_PATTERN = r"(?i)\A *+POLYGON *+\( *+\((.*)\) *+\) *+\z"
_MULTIPOLYGON_PATTERN = r"(?i)\A *+MULTIPOLYGON *+\( *+\( *+\((.*)\) *+\) *+\) *+\z"
_RING_SEPARATOR = r"\) *+, *+\("
_POLYGON_SEPARATOR = r"\) *+\) *+, *+\( *+\("


def vertex_to_wkt(vertex: str) -> str:
    """Return SQL that formats a vertex as ``lon lat``, with enough precision to round-trip the doubles."""
    return f"concat({vertex}.lon, ' ', {vertex}.lat)"


def vertices_to_wkt(coords: str) -> str:
    """Return SQL that formats an array of vertices as a parenthesised list."""
    return f"concat('(', array_join(transform({coords}, vertex -> {vertex_to_wkt('vertex')}), ', '), ')')"


def line_to_wkt(geom: str = "geom") -> Column:
    """Format a line as ``LINESTRING (lon lat, ...)``, preserving nulls."""
    return F.expr(f"concat('LINESTRING ', {vertices_to_wkt(f'{geom}.coords')})")


def try_parse_vertices(wkt_col: str) -> Column:
    """Parse the vertices of a LINESTRING. Returns null unless there are at least two, all 2D and within range."""
    return _null_unless(
        _parse_vertex_list(F.regexp_extract(wkt_col, _LINESTRING_PATTERN, 1)),
        _is_valid_line,
    )


def parse_vertices(wkt_col: str) -> Column:
    """Like :func:`try_parse_vertices`, but malformed WKT fails the job. Null input returns null."""
    return _raise_if_malformed(try_parse_vertices(wkt_col), wkt_col)


def parse_polygons(wkt_col: str) -> Column:
    """Parse a POLYGON or MULTIPOLYGON into polygons, each an array of closed rings. Null input returns null.

    Malformed WKT fails the job. There is no lenient variant, because a null area would not filter out any data.
    """
    multipolygon_parts = F.split(
        F.regexp_extract(wkt_col, _MULTIPOLYGON_PATTERN, 1), _POLYGON_SEPARATOR
    )
    polygon_texts = F.when(
        F.col(wkt_col).rlike(_MULTIPOLYGON_PATTERN), multipolygon_parts
    ).otherwise(F.array(F.regexp_extract(wkt_col, _POLYGON_PATTERN, 1)))
    polygons = F.transform(
        polygon_texts,
        lambda polygon: F.transform(
            F.split(polygon, _RING_SEPARATOR), _parse_vertex_list
        ),
    )
    return _raise_if_malformed(
        _null_unless(
            polygons, lambda parsed: F.forall(F.flatten(parsed), _is_valid_ring)
        ),
        wkt_col,
    )


def _parse_vertex_list(listing: Column) -> Column:
    """Parse a comma-separated vertex list. Any vertex that is not two numbers gets null coordinates."""
    pairs = F.transform(
        F.split(listing, ","),
        lambda item: F.when(item.rlike(_VERTEX_PATTERN), F.split(F.trim(item), " +")),
    )
    return F.transform(
        pairs,
        lambda pair: F.struct(
            pair[0].cast("double").alias("lon"), pair[1].cast("double").alias("lat")
        ),
    )


def _is_valid_line(coords: Column) -> Column:
    return (F.size(coords) >= 2) & F.forall(
        coords, lambda vertex: is_on_globe(vertex["lon"], vertex["lat"])
    )


def _is_valid_ring(coords: Column) -> Column:
    return (
        _is_valid_line(coords)
        & (F.size(coords) >= 4)
        & (F.element_at(coords, 1) == F.element_at(coords, -1))
    )


def _null_unless(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return ``value`` if it satisfies ``predicate``, otherwise null. The value is evaluated only once."""
    return F.get(F.filter(F.array(value), predicate), 0)


def _raise_if_malformed(parsed: Column, wkt_col: str) -> Column:
    return F.when(
        F.isnotnull(wkt_col),
        F.coalesce(parsed, F.raise_error(F.concat(F.lit("malformed WKT: "), wkt_col))),
    )

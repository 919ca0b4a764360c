"""Extract the extent and edges of each area from the project boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.functions.sphere import Position, Vector, longitude_delta
from trackfence.operators.geofence.boxes import PADDING, BoundingBox
from trackfence.operators.geofence.surfaces import Surface

_BEFORE = Position.of("ring[i - 1]")
_AFTER = Position.of("ring[i]")


def describe_areas(boundaries: DataFrame, surface: Surface) -> DataFrame:
    """Return the rings and extent of each boundary, keyed by ``_area``.

    ``_travel`` is the sum of the longitude spans of its edges, ``_origin`` is the longitude of its first
    vertex, and ``_pole_side`` is 1 if the area contains the north pole, otherwise -1.
    """
    if surface.wraps_around:
        lon_delta = longitude_delta(_BEFORE.lon, _AFTER.lon)
        pole_side = _north_pole_side()
    else:
        lon_delta = (
            f"{surface.longitude(_AFTER.lon)} - {surface.longitude(_BEFORE.lon)}"
        )
        pole_side = "-1"
    return boundaries.selectExpr(
        "project_id AS _area",
        "flatten(area.polygons) AS _rings",
        "flatten(flatten(area.polygons)).lat AS lats",
        "get(flatten(flatten(area.polygons)), 0).lon AS _origin",
    ).selectExpr(
        "_area",
        "_rings",
        "_origin",
        "_rings IS NOT NULL AS _has_area",
        "array_size(lats) AS _n_vertices",
        "array_min(lats) AS _south",
        "array_max(lats) AS _north",
        f"aggregate(_rings, 0D, (total, ring) -> total + {_ring_sum_expr(f'abs({lon_delta})')}) AS _travel",
        f"{pole_side} AS _pole_side",
    )


def explode_edges(areas: DataFrame, surface: Surface) -> DataFrame:
    """Explode ``_rings`` into one row per ``edge``.

    An edge runs from ``west``, ``west_lat`` to ``east``, ``east_lat``, and is bounded by ``south`` and
    ``north``. Its fields ``x``, ``y`` and ``z`` are the north-facing unit normal of its plane. On the
    sphere, an edge that reaches the antimeridian is emitted once for each side of it.
    """
    passthrough_columns = [name for name in areas.columns if name != "_rings"]
    a, b = surface.locate("a"), surface.locate("b")
    lon_offsets = "array(-360, 0, 360)" if surface.wraps_around else "array(0)"
    bbox = BoundingBox(
        "(w.lon + turn)",
        "(e.lon + (turn + IF(wraps, 360, 0)))",
        "least(w.lat, e.lat)",
        "greatest(w.lat, e.lat)",
    )

    west = Vector.of("w_vector")
    east = Vector.of("e_vector")
    normal = Vector.of("normal")
    unit_normal = Vector(
        *(f"try_divide({component}, {normal.norm()})" for component in normal)
    )
    edge_fields = [
        *bbox.with_bulge().columns(),
        "w.lat AS west_lat",
        "e.lat AS east_lat",
        *unit_normal.columns(),
    ]
    return (
        areas.selectExpr(*passthrough_columns, "explode(_rings) AS ring")
        .selectExpr(
            *passthrough_columns,
            "inline(arrays_zip(ring, slice(ring, 2, size(ring)))) AS (a, b)",
        )
        .filter("a != b")
        .selectExpr(
            *passthrough_columns,
            f"{a.struct()} AS a",
            f"{b.struct()} AS b",
            f"{surface.wraps_around} AND abs(a.lon - b.lon) > 180 AS wraps",
            f"explode({lon_offsets}) AS turn",
        )
        .selectExpr(
            "*",
            "IF((a.lon <= b.lon) != wraps, a, b) AS w",
            "IF((a.lon <= b.lon) != wraps, b, a) AS e",
        )
        .filter(
            f"turn = 0 OR ({bbox.west} <= 180 + {PADDING} AND {bbox.east} >= -180 - {PADDING})"
        )
        .selectExpr(
            "*",
            *(
                f"{surface.vector(Position.of(endpoint)).struct()} AS {endpoint}_vector"
                for endpoint in "we"
            ),
        )
        # Take the cross product with the chord instead of the other endpoint to preserve precision on very short edges.
        .selectExpr("*", f"{west.cross(east.minus(west)).struct()} AS normal")
        .selectExpr(*passthrough_columns, f"struct({', '.join(edge_fields)}) AS edge")
    )


def cover_with_cells(areas: DataFrame, surface: Surface) -> DataFrame:
    """Return the one-degree grid cells (``_cell_x``, ``_cell_y``) that each ``_area`` may intersect.

    If a meridian crosses an odd number of edges, the area extends to a pole.
    """
    south = "IF(polar AND _pole_side < 0, -90, greatest(south, -90))"
    north = "IF(polar AND _pole_side > 0, 90, least(north, 90))"
    return (
        explode_edges(areas, surface)
        .selectExpr(
            "*", "explode(sequence(floor(edge.west), floor(edge.east))) AS _cell_x"
        )
        .groupBy("_area", "_cell_x", "_pole_side")
        .agg(
            F.expr("min(edge.south) AS south"),
            F.expr("max(edge.north) AS north"),
            F.expr(
                "count_if(edge.west <= _cell_x AND _cell_x < edge.east) % 2 = 1 AS polar"
            ),
        )
        .selectExpr(
            "_area",
            "_cell_x",
            f"explode(sequence(floor({south}), floor({north}))) AS _cell_y",
        )
    )


def _ring_sum_expr(term: str) -> str:
    return f"IF(size(ring) < 2, 0D, aggregate(sequence(1, size(ring) - 1), 0D, (so_far, i) -> so_far + {term}))"


def _north_pole_side() -> str:
    """Return SQL that is 1 if the area contains the north pole, otherwise -1.

    A ring encloses the pole if the region on its other side, summed as triangles from the south pole, is larger.
    """
    lon_delta = f"radians({longitude_delta(_BEFORE.lon, _AFTER.lon)})"
    tan_start = f"tan(radians({_BEFORE.lat}) / 2)"
    tan_end = f"tan(radians({_AFTER.lat}) / 2)"
    triangle_area = f"{lon_delta} + 2 * atan2(tan({lon_delta} / 2) * ({tan_start} + {tan_end}), 1 + {tan_start} * {tan_end})"
    encloses_pole = f"array_max(ring.lon) - array_min(ring.lon) >= 180 AND abs({_ring_sum_expr(triangle_area)}) > 2 * pi()"
    return f"aggregate(_rings, -1, (side, ring) -> IF({encloses_pole}, -side, side))"

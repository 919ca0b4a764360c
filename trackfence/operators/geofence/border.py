"""Exact geometry tests for rows near a border, as SQL over the candidate ``_edges`` from the index.

A side is encoded as 1 for inside, -1 for outside and 0 for on the border.
"""

from __future__ import annotations

from trackfence.functions.binding import let
from trackfence.functions.sphere import (
    EARTH_RADIUS_M,
    Position,
    Vector,
    length_m,
    unit_vector,
)
from trackfence.operators.geofence.boxes import PADDING, BoundingBox
from trackfence.operators.geofence.surfaces import Surface

# A point within this many radians of an edge (less than 0.1 micrometres) is treated as on the edge.
BORDER_TOLERANCE = 1e-14

_NORMAL = Vector.of("edge")
_WEST_END = Position("edge.west", "edge.west_lat")
_EAST_END = Position("edge.east", "edge.east_lat")

# Endpoints of a leg, the part of a line between two consecutive vertices.
_A, _B = Vector.of("leg.a"), Vector.of("leg.b")


def at_pole_vertex(lat: str, surface: Surface) -> str:
    """Return SQL for whether a point is at a pole where the area has a vertex.

    All longitudes coincide at a pole, so such a point is on the border regardless of its longitude.
    """
    return f"({surface.wraps_around} AND abs({lat}) >= 90 - {PADDING} AND 90 * sign({lat}) IN (_south, _north))"


def point_side(point: Position, surface: Surface) -> str:
    """Return SQL for the side of a point, using ray casting due north.

    Edges entirely north of the point are counted on ``_meridian`` instead, and most are precomputed in
    ``_anchor``. Between that meridian and the point, their count changes only at transition vertices,
    where they connect to an edge that spans the point's latitude.
    """
    lon, lat = point
    plane_offset = _NORMAL.dot(surface.vector(point))
    # An edge between opposite meridians follows them through a pole. The rest of those meridians shares its
    # plane and bounding box, so must be excluded explicitly.
    through_pole = f"({surface.wraps_around} AND edge.east - edge.west >= 180)"
    pole_direction = "(edge.west_lat + edge.east_lat)"
    beyond_endpoint = f"sign({pole_direction}) * ({lat} - IF({lon} - edge.west < 90, edge.west_lat, edge.east_lat)) < -{PADDING}"
    in_plane = f"{lon} >= edge.west - {PADDING} AND {lon} <= edge.east + {PADDING} AND abs({plane_offset}) <= {BORDER_TOLERANCE}"
    on_edge = f"{in_plane} AND NOT ({through_pole} AND {beyond_endpoint})"
    crosses_ray = f"({lon} >= edge.west AND {lon} < edge.east AND IF({through_pole}, {pole_direction} > 0, {plane_offset} < 0))"

    def is_transition_vertex(endpoint: Position) -> str:
        return f"({endpoint.lat} > {lat} AND ({endpoint.lon} <= _meridian) != ({endpoint.lon} <= {lon}))"

    return f"""
        aggregate(_edges, IF({at_pole_vertex(lat, surface)}, 0, _anchor), (side, edge) -> CASE
            WHEN {lat} > edge.north THEN side
            WHEN {lat} < edge.south THEN IF(edge.west <= _meridian AND _meridian < edge.east, -side, side)
            WHEN {on_edge} THEN 0
            WHEN ({crosses_ray} != {is_transition_vertex(_WEST_END)}) != {is_transition_vertex(_EAST_END)} THEN -side
            ELSE side
        END)
    """


def vertex_side(vertex: str, surface: Surface) -> str:
    """Return SQL for the side of a line vertex."""
    return let(
        "vertex",
        surface.locate(vertex).struct(),
        point_side(Position.of("vertex"), surface),
    )


def line_side(coords: str, bbox: BoundingBox, surface: Surface) -> str:
    """Return SQL that is -1 if any segment of a line is outside, otherwise 1 if any is inside, otherwise 0."""
    merge_expr = f"IF(so_far < 0, so_far, CAST(sign(so_far + 2 * {_segment_side(surface)}) AS INT))"
    return _with_candidate_edges(
        bbox,
        _aggregate_segments(coords, surface, "0", merge_expr),
        vertex_side(f"{coords}[0]", surface),
    )


def length_inside_metres(coords: str, bbox: BoundingBox, surface: Surface) -> str:
    """Return SQL for the total length of the line's segments that are inside the area or on its border."""

    def angle_at(fraction: str) -> str:
        return f"atan2({fraction} * {_A.cross(_B).norm()}, 1 - {fraction} + {fraction} * {_A.dot(_B)})"

    segment_length_m = f"{EARTH_RADIUS_M}D * ({angle_at('cuts[piece]')} - {angle_at('cuts[piece - 1]')})"
    clipped_length = _aggregate_segments(
        coords,
        surface,
        "0D",
        f"so_far + IF({_segment_side(surface)} < 0, 0D, {segment_length_m})",
    )
    return _with_candidate_edges(
        bbox,
        clipped_length,
        f"IF({vertex_side(f'{coords}[0]', surface)} < 0, 0D, {length_m(coords)})",
    )


def metres_to_border(point: Position, search_bbox: BoundingBox) -> str:
    """Return SQL for the distance to the nearest edge, or null if none is in the circle bounded by ``search_bbox``.

    The search radius shrinks whenever a closer edge is found, so most edges are pruned by bounding box.
    The radius is in degrees of latitude; ``lon_scale`` converts degrees of longitude to that unit.
    """
    radius = f"({search_bbox.north} - {point.lat})"
    lon_scale = f"IF({search_bbox.east} > 180, 0D, try_divide({radius}, {search_bbox.east} - {point.lon}))"
    point_struct = f"struct({', '.join([*point.columns(), *unit_vector(point).columns()])}, {lon_scale} AS squeeze)"
    outside_radius = (
        "here.lat - edge.north > best OR edge.south - here.lat > best"
        " OR (edge.west - here.lon) * here.squeeze > best OR (here.lon - edge.east) * here.squeeze > best"
    )
    update_min_distance = f"(best, edge) -> IF({outside_radius}, best, least(best, {_degrees_to_edge(Vector.of('here'))}))"
    to_metres = f"best -> IF(best < {radius}, radians(best) * {EARTH_RADIUS_M}D, NULL)"
    return let(
        "here",
        point_struct,
        f"aggregate(_edges, {radius}, {update_min_distance}, {to_metres})",
    )


def _degrees_to_edge(point: Vector) -> str:
    west = Vector.of("arc.west")
    east = Vector.of("arc.east")
    tangent = Vector.of("arc.eastwards")
    arc_vectors = {
        "west": unit_vector(_WEST_END),
        "east": unit_vector(_EAST_END),
        "eastwards": _NORMAL.cross(point),
    }
    projects_onto_edge = f"{west.dot(tangent)} < 0 AND {east.dot(tangent)} > 0"
    cross_track_angle = f"asin(least(1D, abs({_NORMAL.dot(point)})))"
    nearest_endpoint_angle = f"2 * asin(least(2D, {point.minus(west).norm()}, {point.minus(east).norm()}) / 2)"
    arc_fields = ", ".join(
        f"{vector.struct()} AS {name}" for name, vector in arc_vectors.items()
    )
    return let(
        "arc",
        f"struct({arc_fields})",
        f"degrees(IF({projects_onto_edge}, {cross_track_angle}, {nearest_endpoint_angle}))",
    )


def _with_candidate_edges(
    bbox: BoundingBox, per_segment_expr: str, whole_line_expr: str
) -> str:
    """Bind ``touching`` to the edges that overlap a line's bounding box.

    If there are none, the whole line is on one side and ``whole_line_expr`` is used.
    """
    candidate_edges = f"filter(_edges, edge -> {BoundingBox.of('edge').overlaps(bbox)})"
    return let(
        "touching",
        candidate_edges,
        f"IF(size(touching) > 0, {per_segment_expr}, {whole_line_expr})",
    )


def _aggregate_segments(
    coords: str, surface: Surface, initial_value: str, merge_expr: str
) -> str:
    """Split a line at the border and fold ``merge_expr`` over the segments, with accumulator ``so_far``.

    Each segment lies entirely on one side. It covers the part of a leg between the fractions
    ``cuts[piece - 1]`` and ``cuts[piece]``.
    """
    vectors = f"transform({coords}, vertex -> {surface.vector(surface.locate('vertex')).struct()})"
    legs = "transform(sequence(1, size(stops) - 1), i -> struct(stops[i - 1] AS a, stops[i] AS b))"
    segments_agg = f"aggregate(sequence(1, size(cuts) - 1), before, (so_far, piece) -> {merge_expr})"
    legs_agg = f"aggregate({legs}, {initial_value}, (before, leg) -> {let('cuts', _edge_intersections(surface), segments_agg)})"
    return let("stops", vectors, legs_agg)


def _edge_intersections(surface: Surface) -> str:
    """Return SQL for the sorted fractions at which edges intersect the leg, including 0 and 1.

    False positives are harmless, but a missed intersection can give a wrong result.
    """
    a_offset = _NORMAL.dot(_A)
    b_offset = _NORMAL.dot(_B)
    west_offset, east_offset = (
        Vector.of("across").dot(surface.vector(endpoint))
        for endpoint in (_WEST_END, _EAST_END)
    )
    straddles_leg = let(
        "across",
        _A.cross(_B).struct(),
        f"{west_offset} * {east_offset} <= {10 * BORDER_TOLERANCE}",
    )
    intersecting_edges = (
        f"filter(touching, edge -> {a_offset} * {b_offset} < 0 AND {straddles_leg})"
    )
    return f"sort_array(concat(array(0D, 1D), transform({intersecting_edges}, edge -> {a_offset} / ({a_offset} - {b_offset}))))"


def _segment_side(surface: Surface) -> str:
    midpoint_vector = let(
        "share", "(cuts[piece - 1] + cuts[piece]) / 2", _A.towards(_B, "share").struct()
    )
    midpoint = let(
        "halfway", midpoint_vector, surface.position(Vector.of("halfway")).struct()
    )
    return let("middle", midpoint, point_side(Position.of("middle"), surface))

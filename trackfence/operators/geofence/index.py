"""Spatial index that splits areas into north-south strips, so nearby edges can be found with an equi-join.

A strip stores every edge that overlaps its longitude range, which includes every edge that a ray to the
north pole can cross. It is divided into 64 latitude bands, with one bit per band in each of three bitmasks:

    _busy     an edge may intersect the band
    _flipped  the band is on the opposite side of the border from the pole
    _listed   at least one edge has its southern bound in the band; ``_edges_by_band`` stores these edges

Most rows fall in bands without edges and are resolved from the bitmasks alone. The remaining rows get
only the edges of the surrounding bands.

Points use a single level of strips. Geometries with a width use several levels of increasingly wide strips
that overlap by half, up to a top level that covers the whole area. Each geometry fits in a single strip at
some level, so the join does not fan out and needs no aggregation afterwards.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.operators.geofence.areas import explode_edges
from trackfence.operators.geofence.boxes import PADDING, BoundingBox
from trackfence.operators.geofence.surfaces import Surface

BANDS = 64
LEVEL_GROWTH = 4
EDGE_BYTES = 96

# Strip counts are measured along the border: one full traversal crosses MIN_STRIPS strips at the finest level,
# or one per VERTICES_PER_STRIP vertices if that is more. The first level with fewer than TOP_STRIPS is the top.
MIN_STRIPS = 512
VERTICES_PER_STRIP = 4
TOP_STRIPS = 16

STRIP_KEY = ["_strip", "_level", "_area"]

_STRIP_WIDTH_EXPR = f"(_strip_width * pow({LEVEL_GROWTH}, _level))"


def max_index_entries(n_areas: int, n_vertices: int, for_shapes: bool) -> int:
    """Return an upper bound on the number of edges stored across all strips, for areas of any shape.

    Per level, an edge is stored three times plus once for each strip width that it spans. In the worst
    case, every edge is duplicated on both sides of the antimeridian.
    """
    n_strips = n_vertices / VERTICES_PER_STRIP + MIN_STRIPS * n_areas
    n_levels = (
        1 + math.ceil(math.log(max(n_strips, MIN_STRIPS) / TOP_STRIPS, LEVEL_GROWTH))
        if for_shapes
        else 1
    )
    return 2 * math.ceil(3 * n_vertices * n_levels + 2 * n_strips)


def count_index_entries(strips: DataFrame) -> int:
    """Count the edges stored across all strips, usually a small fraction of :func:`max_index_entries`."""
    return strips.selectExpr("coalesce(sum(size(flatten(_edges_by_band))), 0)").first()[
        0
    ]


def add_index_layout(areas: DataFrame) -> DataFrame:
    """Replace each area's ``_n_vertices`` and ``_travel`` with its band height, finest strip width and top level."""
    n_strips = f"greatest(_n_vertices / {VERTICES_PER_STRIP}, {MIN_STRIPS})"
    return areas.selectExpr(
        "* EXCEPT (_n_vertices, _travel)",
        # Reserve two bands at each end for latitudes outside the range of the vertices.
        f"greatest((_north - _south) / {BANDS - 4}, 1e-9) AS _band_height",
        f"greatest(_travel / {n_strips}, 1e-9) AS _strip_width",
        f"CAST(ceil(log({LEVEL_GROWTH}, {n_strips} / {TOP_STRIPS})) AS INT) AS _top_level",
    )


def build_strips(areas: DataFrame, surface: Surface, for_shapes: bool) -> DataFrame:
    """Build the strip index for all areas, keyed by :data:`STRIP_KEY`."""
    overlap, levels = (1, "sequence(0, _top_level)") if for_shapes else (0, "array(0)")
    first_strip = strip_of(f"edge.west - {PADDING}")
    last_strip = strip_of(f"edge.east + {PADDING}")
    meridian = _reference_meridian(surface)
    return (
        explode_edges(areas, surface)
        .selectExpr(
            "*", f"{_band_of('edge.south')} AS low", f"{_band_of('edge.north')} AS high"
        )
        .selectExpr("*", f"explode({levels}) AS _level")
        .selectExpr(
            "*",
            f"explode(sequence({first_strip} - IF(_level < _top_level, {overlap}, 0), {last_strip})) AS _strip",
        )
        .selectExpr(
            *STRIP_KEY,
            "edge",
            "low",
            "high",
            f"edge.west <= {meridian} AND {meridian} < edge.east AS flips",
        )
        # Repartition first, because map-side aggregation with collect_list would not reduce the shuffle size.
        .repartition(*STRIP_KEY)
        # Spark sorts by the grouping columns, which is fastest when the first is a high-cardinality number.
        .groupBy(F.expr(f"xxhash64(low, {', '.join(STRIP_KEY)})"), *STRIP_KEY, "low")
        .agg(
            F.expr("collect_list(edge) AS edges"),
            F.expr("max(high) AS high"),
            F.expr("count_if(flips) % 2 = 1 AS flips"),
        )
        .groupBy(*STRIP_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(low, edges))).edges AS _edges_by_band"
            ),
            F.expr("bit_or(shiftleft(1L, low)) AS _listed"),
            F.expr("max(high - low) AS _tallest"),
            F.expr(f"bit_or({_band_range_mask('low', 'high')}) AS _busy"),
            F.expr(f"bit_xor(IF(flips, {_bands_below_mask('low')}, 0L)) AS _flipped"),
        )
    )


def level_for(bbox: BoundingBox) -> str:
    """Return SQL for the finest level at which one strip is guaranteed to contain the bounding box."""
    required_level = f"ceil(log({LEVEL_GROWTH}, greatest(({bbox.east} - {bbox.west}) / _strip_width, 1D)))"
    return f"CAST(least({required_level}, _top_level) AS INT)"


def strip_of(lon: str) -> str:
    """Return SQL for the last strip of ``_level`` that starts at or before a longitude."""
    return f"IF(_level < _top_level, floor(({lon}) / {_STRIP_WIDTH_EXPR}), 0L)"


def narrow_to_bands(
    joined_df: DataFrame, bbox: BoundingBox, surface: Surface
) -> DataFrame:
    """Prune each row's joined strip to the latitude bands relevant to its bounding box.

    Adds ``_settled``, the side of the whole box (1 inside, -1 outside) if no edge is nearby. Other rows
    get the candidate ``_edges`` and ``_anchor``, the side computed from the edges farther north along the
    strip's ``_meridian``. Rows outside the area's longitude range match no strip and also get ``_settled``.
    """
    lowest_band = "greatest(_low - _tallest, 0)"
    slice_offset, slice_length = (
        f"bit_count(_listed & {mask})"
        for mask in (
            _bands_below_mask(lowest_band),
            _band_range_mask(lowest_band, "_high"),
        )
    )
    return (
        joined_df.selectExpr(
            "*", f"{_band_of(bbox.south)} AS _low", f"{_band_of(bbox.north)} AS _high"
        )
        .selectExpr(
            "*",
            "IF(getbit(_flipped, _high) = 1, -_pole_side, _pole_side) AS _anchor",
            f"_busy & {_band_range_mask('_low', '_high')} != 0 AS _is_near",
        )
        .selectExpr(
            "*",
            f"{_reference_meridian(surface)} AS _meridian",
            "IF(_is_near, NULL, _anchor) AS _settled",
            f"IF(_is_near, flatten(slice(_edges_by_band, {slice_offset} + 1, {slice_length})), NULL) AS _edges",
        )
    )


def _reference_meridian(surface: Surface) -> str:
    """Return SQL for a strip's western longitude, along which edge crossings are counted for ``_flipped``."""
    return (
        f"greatest(_strip * {_STRIP_WIDTH_EXPR}, -180D)"
        if surface.wraps_around
        else f"(_strip * {_STRIP_WIDTH_EXPR})"
    )


def _band_of(lat: str) -> str:
    return f"CAST(least(greatest(({lat} - _south) / _band_height + 2, 0D), {BANDS - 1}D) AS INT)"


def _band_range_mask(low: str, high: str) -> str:
    return f"(shiftleft(-1L, {low}) & shiftrightunsigned(-1L, {BANDS - 1} - {high}))"


def _bands_below_mask(band: str) -> str:
    return f"(~shiftleft(-1L, {band}))"

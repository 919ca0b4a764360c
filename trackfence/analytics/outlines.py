"""Convert sets of grid cells to polygons."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Offsets from one edge midpoint to the next, keeping the region on the left: left turn, straight ahead
# and right turn. Each is a complex multiplier of the edge's outward normal, in units of half a cell.
_MOVES = (-1 + 1j, 2j, 1 + 1j)


def polygonize_cells(cells: DataFrame, region_keys: Sequence[str]) -> DataFrame:
    """Return the ``polygons`` enclosing each region's distinct ``x``, ``y`` cells, and their ``area`` in cells.

    A polygon is an exterior ring followed by its holes; a ring is a closed list of ``[x, y]`` pairs. Rings
    pass through the midpoints of cell edges, which bevels corners and prevents rings from touching.

    Edges shared by two cells cancel out during aggregation, so each task receives only boundary edges.
    """
    boundary_edges = (
        cells.selectExpr(
            "*", "inline(array((1, 0), (0, 1), (-1, 0), (0, -1))) AS (out_x, out_y)"
        )
        .groupBy(
            *region_keys,
            F.expr("2 * x + out_x AS middle_x"),
            F.expr("2 * y + out_y AS middle_y"),
        )
        .agg(F.sum("out_x").alias("out_x"), F.sum("out_y").alias("out_y"))
        .filter("out_x != 0 OR out_y != 0")
    )

    def build_polygons(edges: pa.Table) -> pa.Table:
        rings = _trace_rings(edges)
        polygons = [
            [np.c_[ring.real, ring.imag].tolist() for ring in polygon]
            for polygon in _assign_holes(rings)
        ]
        result = edges.select(region_keys)[:1].append_column(
            "area", pa.array([sum(map(_signed_area, rings))])
        )
        return result.append_column("polygons", pa.array([polygons]))

    schema = f"{cells.select(*region_keys).schema.toDDL()}, area double, polygons array<array<array<array<double>>>>"
    return boundary_edges.groupBy(*region_keys).applyInArrow(build_polygons, schema)


def _trace_rings(edges: pa.Table) -> list[np.ndarray]:
    """Trace boundary edges into closed rings of complex coordinates: anticlockwise exteriors, clockwise holes."""
    sorted_edges = edges.sort_by([("middle_x", "ascending"), ("middle_y", "ascending")])
    midpoints = (
        sorted_edges["middle_x"].to_numpy() + 1j * sorted_edges["middle_y"].to_numpy()
    )
    outward_normals = (
        sorted_edges["out_x"].to_numpy() + 1j * sorted_edges["out_y"].to_numpy()
    )
    normal_by_midpoint = dict(zip(midpoints.tolist(), outward_normals.tolist()))

    rings, visited = [], set()
    for current in normal_by_midpoint:
        ring = []
        while current not in visited:
            visited.add(current)
            ring.append(current)
            current = next(
                candidate
                for candidate in (
                    current + normal_by_midpoint[current] * move for move in _MOVES
                )
                if candidate in normal_by_midpoint
            )
        if ring:
            rings.append(np.array([*ring, ring[0]]) / 2)
    return rings


def _assign_holes(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Assign each hole to the smallest exterior ring that contains it, using a winding number test."""
    polygons = [
        [ring] for ring in sorted(rings, key=_signed_area) if _signed_area(ring) > 0
    ]
    for hole in (ring for ring in rings if _signed_area(ring) < 0):
        for polygon in polygons:
            vertex_offsets = polygon[0] - hole[0]
            if np.angle(vertex_offsets[1:] / vertex_offsets[:-1]).sum() > np.pi:
                polygon.append(hole)
                break
    return polygons


def _signed_area(ring: np.ndarray) -> float:
    return (ring[:-1].conj() * ring[1:]).imag.sum() / 2

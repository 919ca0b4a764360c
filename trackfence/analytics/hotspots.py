"""Detect hotspots in each project's published fixes by clustering dense grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.analytics.grids import CELLS_PER_DEGREE, cell_index_sql
from trackfence.model import ANIMAL_KEY
from trackfence.operators.components import connected_components
from trackfence.operators.publishing import get_published_points
from trackfence.operators.skew import join_key_summary
from trackfence.runtime.workspace import materialize

_CELL_KEYS = ["project_id", "cell_x", "cell_y"]


def find_hotspots(published_locations: DataFrame) -> DataFrame:
    """Cluster adjacent cells whose fix count exceeds the project's mean per occupied cell.

    Each hotspot is identified by its minimum ``(cell_x, cell_y)``. Cells are adjacent if they share an
    edge or a corner, including across the antimeridian.
    """
    animal_cell_counts = materialize(
        get_published_points(published_locations)
        .groupBy(
            *ANIMAL_KEY,
            F.expr(f"{_wrap_cell_x(cell_index_sql('lon'))} AS cell_x"),
            F.expr(f"{cell_index_sql('lat')} AS cell_y"),
        )
        .agg(F.count("*").alias("n_fixes"))
    )
    return (
        connected_components(
            _build_adjacency_edges(materialize(_find_dense_cells(animal_cell_counts)))
        )
        .selectExpr("node.*", "component")
        .join(animal_cell_counts, _CELL_KEYS)
        .groupBy("project_id", "component")
        .agg(
            F.expr("min(struct(cell_x, cell_y)) AS smallest"),
            F.count_distinct("cell_x", "cell_y").alias("n_cells"),
            F.sum("n_fixes").alias("n_fixes"),
            F.count_distinct("animal_id").alias("n_animals"),
        )
        .selectExpr("project_id", "smallest.*", "n_cells", "n_fixes", "n_animals")
    )


def _find_dense_cells(animal_cell_counts: DataFrame) -> DataFrame:
    cell_counts = animal_cell_counts.groupBy(*_CELL_KEYS).agg(
        F.sum("n_fixes").alias("n_fixes")
    )
    # Integer division is safe: an integer exceeds the mean if and only if it exceeds the mean's floor.
    project_means = cell_counts.groupBy("project_id").agg(
        F.expr("sum(n_fixes) DIV count(*) AS mean")
    )
    return (
        join_key_summary(cell_counts, project_means, ["project_id"])
        .filter("n_fixes > mean")
        .select(*_CELL_KEYS)
    )


def _build_adjacency_edges(cells: DataFrame) -> DataFrame:
    """Return one edge per pair of adjacent cells, plus self-loops so that isolated cells also form hotspots."""
    offsets = "inline(array((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))) AS (dx, dy)"
    return (
        cells.selectExpr("struct(*) AS a", offsets)
        .selectExpr(
            "a",
            "a.project_id",
            f"{_wrap_cell_x('a.cell_x + dx')} AS cell_x",
            "a.cell_y + dy AS cell_y",
        )
        .join(cells, _CELL_KEYS)
        .select("a", F.struct(*_CELL_KEYS).alias("b"))
    )


def _wrap_cell_x(cell_x: str) -> str:
    half_grid_width = 180 * CELLS_PER_DEGREE
    return f"(pmod({cell_x} + {half_grid_width}, {2 * half_grid_width}) - {half_grid_width})"

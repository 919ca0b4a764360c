"""Kernel density contours that show an animal's home range without exposing individual positions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackfence.analytics.outlines import polygonize_cells
from trackfence.functions.sphere import (
    Position,
    Vector,
    bearing,
    destination,
    distance_m,
    vector_to_position,
    unit_vector,
)
from trackfence.functions.wkt import vertices_to_wkt
from trackfence.model import ANIMAL_KEY
from trackfence.operators.geofence import ALLOWED, Geofence
from trackfence.operators.publishing import get_published_points
from trackfence.operators.skew import join_key_summary
from trackfence.runtime.workspace import materialize

# With fewer fixes or a smaller bandwidth, a contour would expose individual positions.
MIN_FIXES = 5
MIN_BANDWIDTH_M = 250

CELLS_PER_BANDWIDTH = 2
KERNEL_CELLS = 3 * CELLS_PER_BANDWIDTH

# Densities are ranked in logarithmic buckets about one percent wide.
DENSITY_STEPS = 100

# Maximum distance, in cells, from any point on an outline to the centre of the nearest enclosed cell.
OUTLINE_REACH = 0.8

_HERE = Position("lon", "lat")
_CENTRE = Position.of("centre")
_CONTOUR_KEYS = ["grid", "pct"]


def compute_kernel_contours(
    published_locations: DataFrame,
    geofence: Geofence,
    percents: Sequence[int] = (50, 95),
    min_fixes: int = MIN_FIXES,
) -> DataFrame:
    """For each animal and ``pct``, compute the highest-density region containing that percentage of its density.

    Fixes are binned on a sparse grid around the animal and smoothed with a Gaussian kernel. The densest cells
    are selected, those outside the project's area or near its border are dropped, and the rest are
    polygonized. ``shown_share`` is the fraction of the density that remains, and ``contour_wkt`` is a
    MULTIPOLYGON. Every step before polygonization is an aggregation or a join.

    Every published animal appears in the output. If the contour is null, ``withheld`` gives the reason:
    ``too_few_fixes`` (fewer than ``min_fixes`` points) or ``outside_boundary`` (the range is outside the area).
    """
    fixes = materialize(
        get_published_points(published_locations).select(*ANIMAL_KEY, *_HERE)
    )
    animals = (
        published_locations.select(*ANIMAL_KEY)
        .distinct()
        .join(_build_grids(fixes), ANIMAL_KEY, "left")
    )
    grids = materialize(
        animals.fillna(0, ["n_fixes"]).withColumn(
            "grid", F.monotonically_increasing_id()
        )
    )
    has_min_fixes = f"n_fixes >= {max(min_fixes, 1)}"
    density = materialize(
        _estimate_density(
            join_key_summary(fixes, grids.filter(has_min_fixes), ANIMAL_KEY)
        )
    )

    cell_centre = destination(_CENTRE, "x * cell_m", "y * cell_m")
    dense_cells = (
        join_key_summary(
            density,
            grids.join(_compute_density_thresholds(density, percents), "grid"),
            ["grid"],
        )
        .filter("step >= array_min(cutoffs.step)")
        .selectExpr("*", f"{cell_centre.struct()} AS geom")
    )
    visible_cells = materialize(
        geofence.measure_border(dense_cells, f"cell_m * {OUTLINE_REACH}")
        .filter(f"{ALLOWED} AND border_m IS NULL")
        .selectExpr("*", "explode(cutoffs) AS cutoff")
        .filter("step >= cutoff.step")
        .select("grid", "cutoff.pct", "x", "y", "share")
    )
    return (
        grids.withColumn("pct", F.explode(F.lit(list(percents))))
        .join(
            visible_cells.groupBy(*_CONTOUR_KEYS).agg(F.sum("share").alias("share")),
            _CONTOUR_KEYS,
            "left",
        )
        .join(polygonize_cells(visible_cells, _CONTOUR_KEYS), _CONTOUR_KEYS, "left")
        .selectExpr(
            *ANIMAL_KEY,
            "pct",
            "n_fixes",
            f"cell_m * {CELLS_PER_BANDWIDTH} AS bandwidth_m",
            "coalesce(share, 0) AS shown_share",
            "coalesce(area * pow(cell_m / 1000, 2), 0) AS area_km2",
            f"{_multipolygon_wkt_sql()} AS contour_wkt",
            f"CASE WHEN NOT {has_min_fixes} THEN 'too_few_fixes' WHEN share IS NULL THEN 'outside_boundary' END withheld",
        )
    )


def _build_grids(fixes: DataFrame) -> DataFrame:
    """Compute the ``centre`` and cell size (``cell_m``) of each animal's grid.

    The bandwidth follows Silverman's rule for two dimensions. The spread is estimated from the median
    distance to the centre, which is robust to outliers.
    """
    median_position = vector_to_position(
        Vector(*(f"percentile_approx({axis}, 0.5)" for axis in unit_vector(_HERE)))
    )
    centres = fixes.groupBy(*ANIMAL_KEY).agg(
        F.expr(f"{median_position.struct()} AS centre"), F.count("*").alias("n_fixes")
    )
    spread = f"percentile_approx({distance_m(_CENTRE, _HERE)}, 0.5) / sqrt(2 * ln(2))"
    bandwidth = f"greatest({spread} * pow(n_fixes, -1 / 6), {MIN_BANDWIDTH_M})"
    return (
        join_key_summary(fixes, centres, ANIMAL_KEY)
        .groupBy(*ANIMAL_KEY, "centre", "n_fixes")
        .agg(F.expr(f"{bandwidth} / {CELLS_PER_BANDWIDTH} AS cell_m"))
    )


def _estimate_density(fixes_with_grids: DataFrame) -> DataFrame:
    """Estimate each cell's ``share`` of an animal's density using a separable Gaussian convolution."""
    offsets = np.arange(-KERNEL_CELLS, KERNEL_CELLS + 1)
    weights = np.exp(-((offsets / CELLS_PER_BANDWIDTH) ** 2) / 2)
    kernel = ", ".join(
        f"({offset}, {weight}D)"
        for offset, weight in zip(offsets, weights / weights.sum())
    )

    distance_in_cells = f"{distance_m(_CENTRE, _HERE)} / cell_m"
    bearing_rad = f"radians({bearing(_CENTRE, _HERE)})"
    cells = fixes_with_grids.groupBy(
        "grid",
        F.expr(f"CAST(rint({distance_in_cells} * sin({bearing_rad})) AS INT) AS x"),
        F.expr(f"CAST(rint({distance_in_cells} * cos({bearing_rad})) AS INT) AS y"),
    ).agg(F.expr("count(*) / max(n_fixes) AS share"))
    for axis, other_axis in (("x", "y"), ("y", "x")):
        # Repartition so each grid line is convolved within one task and the shuffle precedes the row explosion.
        cells = (
            cells.repartition("grid", other_axis)
            .selectExpr("*", f"inline(array({kernel})) AS (shift, weight)")
            .groupBy("grid", other_axis, F.expr(f"{axis} + shift AS {axis}"))
            .agg(F.expr("sum(share * weight) AS share"))
        )
    return cells.selectExpr("*", f"floor(ln(share) * {DENSITY_STEPS}) AS step")


def _compute_density_thresholds(
    density: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """For each grid and ``pct``, find the highest ``step`` where the cumulative share, densest first, reaches ``pct``.

    Each window partition holds one row per density bucket, so it has at most a few thousand rows.
    """
    cutoffs = ", ".join(
        f"struct({pct} AS pct, max(IF(held >= {pct / 100}, step, NULL)) AS step)"
        for pct in percents
    )
    return (
        density.groupBy("grid", "step")
        .agg(F.sum("share").alias("share"))
        .withColumn(
            "held",
            F.sum("share").over(Window.partitionBy("grid").orderBy(F.desc("step"))),
        )
        .groupBy("grid")
        .agg(F.expr(f"array({cutoffs}) AS cutoffs"))
    )


def _multipolygon_wkt_sql() -> str:
    lon, lat = destination(_CENTRE, "corner[0] * cell_m", "corner[1] * cell_m")
    vertex = Position(f"round({lon}, 6)", f"round({lat}, 6)").struct()
    ring = vertices_to_wkt(f"transform(ring, corner -> {vertex})")
    polygon = f"concat('(', array_join(transform(rings, ring -> {ring}), ', '), ')')"
    return f"concat('MULTIPOLYGON (', array_join(transform(polygons, rings -> {polygon}), ', '), ')')"

"""Outlier-robust range centres, computed as the geometric median of each animal's published fixes."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.functions.sphere import (
    EARTH_RADIUS_M,
    Position,
    Vector,
    bearing,
    distance_m,
    vector_to_position,
    unit_vector,
)
from trackfence.model import ANIMAL_KEY
from trackfence.operators.publishing import get_published_points
from trackfence.operators.skew import HotKeys
from trackfence.runtime.limits import broadcast_if_small
from trackfence.runtime.workspace import materialize, materialize_counting

# Relative convergence tolerance: stop once the mean distance is provably within this fraction of the minimum.
TOLERANCE = 2e-4

# Size of a summary cell relative to its distance from the centre. This caps a summary at 265,000 cells.
CELL_SIZE = 0.02

# Angles in radians. Points closer than the first are coincident; ranges wider than the second can have local minima.
COINCIDENT_TOLERANCE = 1e-9
WIDE_RANGE_THRESHOLD = 0.1

_ROW_POSITION = Position("lon", "lat")
_MEDIAN_SCHEMA = "project_id string, animal_id string, n_fixes bigint, x double, y double, z double, angle double"


def compute_range_centres(published_locations: DataFrame) -> DataFrame:
    """Return the geometric median of each animal's fixes and their mean distance from it."""
    fixes = get_published_points(published_locations)
    points = fixes.selectExpr(
        *ANIMAL_KEY,
        *_ROW_POSITION,
        *unit_vector(_ROW_POSITION).columns(),
        "1L AS weight",
    )
    hot_keys = HotKeys(published_locations, ANIMAL_KEY)
    if not hot_keys:
        return _solve_medians(points)
    regular_df, skewed_df = hot_keys.split(points)
    return _solve_medians(regular_df).unionByName(
        _solve_medians_from_summaries(skewed_df)
    )


def _solve_medians(points: DataFrame) -> DataFrame:
    centre = vector_to_position(Vector("x", "y", "z"))
    return (
        points.select(*ANIMAL_KEY, "x", "y", "z", "weight")
        .groupBy(*ANIMAL_KEY)
        .applyInArrow(_compute_geometric_median, _MEDIAN_SCHEMA)
        .selectExpr(
            *ANIMAL_KEY,
            "n_fixes",
            *centre.columns(),
            f"angle * {EARTH_RADIUS_M}D AS mean_distance_m",
        )
    )


def _solve_medians_from_summaries(points: DataFrame) -> DataFrame:
    """Compute medians for tracks of any length by aggregating into a bounded number of cells around an estimate.

    Cells are small near the estimated centre and grow with distance. Replacing points with their cell's centroid
    can only lower the minimum mean distance, so the summary gives both a better estimate and a lower bound.
    An animal has converged when the exact mean distance from its estimate is close to that bound. Each iteration
    processes only unconverged animals and raises ``ArithmeticError`` if any of them has stopped improving.
    """
    mean_direction = vector_to_position(Vector("avg(x)", "avg(y)", "avg(z)"))
    estimates, counts = materialize_counting(
        points.groupBy(*ANIMAL_KEY).agg(F.expr(f"{mean_direction.struct()} AS guess"))
    )
    estimates = estimates.withColumn("before_m", F.lit(np.inf))
    n_unconverged = counts["rows"]
    result_dfs = []
    is_unconverged = f"exact_m > mean_distance_m * {1 + TOLERANCE} + 0.1"
    while True:
        cells = materialize(
            _summarise_cells(
                points.join(broadcast_if_small(estimates, n_unconverged), ANIMAL_KEY)
            )
        )
        exact_distances = (
            cells.groupBy(*ANIMAL_KEY)
            .agg(F.expr("sum(metres) / sum(weight) AS exact_m"))
            .join(estimates, ANIMAL_KEY)
        )
        medians, counts = materialize_counting(
            exact_distances.join(_solve_medians(cells), ANIMAL_KEY),
            open=is_unconverged,
            stuck=f"{is_unconverged} AND exact_m >= before_m",
        )
        if counts["stuck"]:
            raise ArithmeticError(
                f"the centres of {counts['stuck']} animals cannot be brought within the tolerance"
            )
        converged_df = medians.filter(f"NOT {is_unconverged}")
        result_dfs.append(
            converged_df.selectExpr(
                *ANIMAL_KEY, "n_fixes", "guess.*", "exact_m AS mean_distance_m"
            )
        )
        if not (n_unconverged := counts["open"]):
            return reduce(DataFrame.union, result_dfs)
        estimates = medians.filter(is_unconverged).selectExpr(
            *ANIMAL_KEY, f"{_ROW_POSITION.struct()} AS guess", "exact_m AS before_m"
        )


def _summarise_cells(points: DataFrame) -> DataFrame:
    """Aggregate points into log-polar cells around ``guess``, with centroid, weight and total distance to ``guess``."""
    estimate = Position.of("guess")
    ring = f"floor(log1p(metres) / {CELL_SIZE})"
    sector = f"floor(radians({bearing(estimate, _ROW_POSITION)}) / {CELL_SIZE})"
    return (
        points.selectExpr("*", f"{distance_m(estimate, _ROW_POSITION)} AS metres")
        .groupBy(*ANIMAL_KEY, "guess", F.expr(ring), F.expr(sector))
        .agg(
            *(F.avg(axis).alias(axis) for axis in Vector._fields),
            F.count("*").alias("weight"),
            F.sum("metres").alias("metres"),
        )
    )


def _compute_geometric_median(animal: pa.Table) -> pa.Table:
    sorted_table = animal.sort_by([(axis, "ascending") for axis in "xyz"])
    points = np.column_stack([sorted_table[axis].to_numpy() for axis in "xyz"])
    counts = sorted_table["weight"].to_numpy()
    weights = counts / counts.sum()

    def cost(centre: np.ndarray) -> float:
        return weights @ _compute_angles_and_tangents(centre, points)[0]

    def select_initial_centres(n_candidates: int, top_k: int) -> list[np.ndarray]:
        candidates = points[
            np.unique(
                np.searchsorted(
                    np.cumsum(weights), (np.arange(n_candidates) + 0.5) / n_candidates
                )
            )
        ]
        return sorted(
            candidates / np.linalg.norm(candidates, axis=1, keepdims=True), key=cost
        )[:top_k]

    centre = _run_weiszfeld(select_initial_centres(3, 1)[0], points, weights)
    if cost(centre) > WIDE_RANGE_THRESHOLD:
        centre = min(
            [
                centre,
                *(
                    _run_weiszfeld(start, points, weights)
                    for start in select_initial_centres(64, 8)
                ),
            ],
            key=cost,
        )
    result = {
        "n_fixes": [counts.sum()],
        **dict(zip("xyz", centre[:, None])),
        "angle": [cost(centre)],
    }
    return pa.table({**{name: animal[name][:1] for name in ANIMAL_KEY}, **result})


def _run_weiszfeld(
    centre: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Run Weiszfeld's algorithm on the sphere, doubling the step size while the mean distance decreases.

    The optimum is within twice the mean distance of any point, so a slope below half the tolerance guarantees
    that the mean distance is within the tolerance. Iteration stops only then, or when no step reduces it.
    """
    angles, tangents = _compute_angles_and_tangents(centre, points)
    while True:
        non_coincident = angles > COINCIDENT_TOLERANCE
        neg_gradient = weights[non_coincident] @ tangents[non_coincident]
        slope = np.linalg.norm(neg_gradient) - weights[~non_coincident].sum()
        if slope <= TOLERANCE / 2:
            break
        start = centre
        direction = neg_gradient / np.linalg.norm(neg_gradient)
        step = slope / (weights[non_coincident] / angles[non_coincident]).sum()
        while step < np.pi:
            trial = start * np.cos(step) + direction * np.sin(step)
            trial_angles, trial_tangents = _compute_angles_and_tangents(trial, points)
            if weights @ trial_angles >= weights @ angles:
                break
            centre = trial
            angles = trial_angles
            tangents = trial_tangents
            step = 2 * step
        if centre is start:
            break
    return centre


def _compute_angles_and_tangents(
    centre: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the angular distance and unit tangent vector from the centre to each point."""
    centre = centre / np.linalg.norm(centre)
    cosines = points @ centre
    tangents = points - cosines[:, None] * centre
    sines = np.sqrt(np.einsum("ij,ij->i", tangents, tangents))
    return np.arctan2(sines, cosines), tangents / np.maximum(sines, 1e-300)[:, None]

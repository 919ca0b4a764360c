"""Classify each project's speeds by natural breaks, for colouring movements on the map."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.runtime.limits import broadcast_if_small
from trackfence.runtime.workspace import materialize_counting

FIRST_BIN_WIDTH = 1 / 128
REFINEMENT = 16

# If the within-bin cost is at most this fraction of the split's cost, the split costs under 1.1 times the optimum.
MAX_BINNING_COST = 0.002

_CLASSES_SCHEMA = (
    "project_id string, class_no int, min_speed float, max_speed float, typical_speed double,"
    " n_rows bigint, project_rows bigint, proven boolean"
)


def compute_speed_classes(
    published_movements: DataFrame, n_classes: int = 5
) -> DataFrame:
    """Split each project's positive speeds into classes with low within-class variance of log speed.

    Spark aggregates the speeds into a histogram, whose optimal breaks are computed exactly. The within-bin
    variance bounds the approximation error relative to classifying the raw rows. Projects for which that
    bound is too loose are recomputed with finer bins.
    """
    speeds = published_movements.filter("speed > 0").selectExpr(
        "project_id", "speed", "ln(speed) AS log_speed"
    )
    bin_width, converged_classes = FIRST_BIN_WIDTH, []
    while True:
        bins = speeds.groupBy(
            "project_id", F.expr(f"floor(log_speed / {bin_width}D) AS bin")
        ).agg(
            F.expr("count(*) AS n_rows"),
            F.expr("avg(log_speed) AS mean"),
            F.expr(
                "IF(min(speed) = max(speed), 0D, var_pop(log_speed) * count(*)) AS hidden_cost"
            ),
            F.expr("min(speed) AS min_speed"),
            F.expr("max(speed) AS max_speed"),
        )
        classes, counts = materialize_counting(
            bins.groupBy("project_id").applyInArrow(
                lambda histogram: _classify_histogram(histogram, n_classes),
                _CLASSES_SCHEMA,
            ),
            unproven="NOT proven",
        )
        converged_classes.append(classes.filter("proven").drop("proven"))
        if not counts["unproven"]:
            return reduce(DataFrame.union, converged_classes)
        unconverged_classes = broadcast_if_small(
            classes.filter("NOT proven"), counts["unproven"]
        )
        speeds = speeds.join(unconverged_classes, "project_id", "left_semi")
        bin_width /= REFINEMENT


def _classify_histogram(histogram: pa.Table, n_classes: int) -> pa.Table:
    bins = histogram.sort_by("bin")
    bin_sizes = bins["n_rows"].to_numpy()
    bin_means = bins["mean"].to_numpy()
    starts = _find_optimal_breaks(bin_means, bin_sizes, min(n_classes, len(bins)))
    ends = np.r_[starts[1:], len(bins)]

    class_sizes = np.add.reduceat(bin_sizes, starts)
    class_means = np.add.reduceat(bin_sizes * bin_means, starts) / class_sizes
    cost = bin_sizes @ (bin_means - np.repeat(class_means, ends - starts)) ** 2
    min_speeds = bins["min_speed"].to_numpy()[starts]
    max_speeds = bins["max_speed"].to_numpy()[ends - 1]
    needs_refinement = bins["hidden_cost"].to_numpy().sum() > MAX_BINNING_COST * cost
    return pa.table(
        {
            "project_id": bins["project_id"][: len(starts)],
            "class_no": np.arange(1, len(starts) + 1, dtype=np.int32),
            "min_speed": min_speeds,
            "max_speed": max_speeds,
            "typical_speed": np.clip(np.exp(class_means), min_speeds, max_speeds),
            "n_rows": class_sizes,
            "project_rows": np.full(len(starts), bin_sizes.sum()),
            "proven": np.full(len(starts), not needs_refinement),
        }
    )


def _find_optimal_breaks(
    values: np.ndarray, weights: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return the class start indices that minimise the weighted within-class sum of squares of sorted values."""
    centred = (values - np.median(values)).astype(np.longdouble)
    prefix_moments = np.array(
        [np.r_[0, np.cumsum(weights * centred**power)] for power in range(3)]
    )

    min_costs = np.r_[0, np.full(len(values), np.inf)]
    backpointers = []
    for _ in range(n_classes):
        min_costs, best_starts = _add_class(min_costs, prefix_moments)
        backpointers.append(best_starts)

    breaks = [len(values)]
    for best_starts in reversed(backpointers):
        breaks.insert(0, best_starts[breaks[0]])
    return np.array(breaks[:-1])


def _add_class(
    prev_costs: np.ndarray, prefix_moments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each prefix's minimum cost with one additional class, and the start index of that class.

    This is one dynamic programming step. The optimal start is non-decreasing in prefix length, so it uses
    divide and conquer: prefixes are solved at halving strides, each searching only between the optimal
    starts of its two solved neighbours.
    """
    n = len(prev_costs) - 1
    min_costs = np.full(n + 1, np.inf)
    best_starts = np.r_[np.zeros(n + 1, dtype=int), n]
    for stride in 2 ** np.arange(n.bit_length())[::-1]:
        ends = np.arange(stride, n + 1, 2 * stride)
        lower_bounds = best_starts[ends - stride]
        n_candidates = (
            np.minimum(best_starts[np.minimum(ends + stride, n + 1)], ends - 1)
            - lower_bounds
            + 1
        )
        offsets = np.cumsum(n_candidates) - n_candidates
        candidate_ends = np.repeat(ends, n_candidates)
        candidate_starts = np.repeat(lower_bounds - offsets, n_candidates) + np.arange(
            len(candidate_ends)
        )

        weight, total, sum_squares = (
            prefix_moments[:, candidate_ends] - prefix_moments[:, candidate_starts]
        )
        candidate_costs = prev_costs[candidate_starts] + (
            sum_squares - total**2 / weight
        ).astype(float)
        best_indices = np.lexsort((candidate_costs, candidate_ends))[offsets]
        min_costs[ends], best_starts[ends] = (
            candidate_costs[best_indices],
            candidate_starts[best_indices],
        )
    return min_costs, best_starts

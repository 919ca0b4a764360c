"""Compute home ranges as minimum convex polygons."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.functions.sphere import EARTH_RADIUS_M
from trackfence.functions.wkt import vertices_to_wkt
from trackfence.model import ANIMAL_KEY
from trackfence.operators.skew import HotKeys, join_key_summary
from trackfence.runtime.limits import task_rows
from trackfence.sources.schemas import VERTEX

EARTH_RADIUS_KM = EARTH_RADIUS_M / 1000
SQUARE_METRE_KM2 = 1e-6

_HULL_SCHEMA = f"project_id string, animal_id string, n_points bigint, area double, ring array<{VERTEX}>"


def compute_convex_ranges(published_locations: DataFrame) -> DataFrame:
    """Return each animal's count of distinct published points, and the area and WKT of their convex hull.

    Animals with too many points for one task are salted into buckets, and each bucket is first reduced
    to its hull vertices. This is exact because the hull of the partial hulls equals the full hull.
    """
    points = _project_equal_area(published_locations)
    if hot_keys := HotKeys(published_locations, ANIMAL_KEY):
        regular_points, hot_points = hot_keys.split(points)
        n_buckets = f"ceil(n_points / {task_rows(points.sparkSession)})"
        salted = hot_points.selectExpr(
            "*", f"pmod(xxhash64(vertex), {n_buckets}) AS share"
        )
        points = regular_points.union(
            salted.groupBy(*ANIMAL_KEY, "share")
            .applyInArrow(_find_hull_vertices, salted.schema)
            .drop("share")
        )

    is_degenerate = f"area < {SQUARE_METRE_KM2}"
    return (
        points.groupBy(*ANIMAL_KEY)
        .applyInArrow(_compute_hull_polygon, _HULL_SCHEMA)
        .selectExpr(
            *ANIMAL_KEY,
            "n_points",
            f"IF({is_degenerate}, 0D, area) AS area_km2",
            f"IF({is_degenerate}, NULL, concat('POLYGON (', {vertices_to_wkt('ring')}, ')')) AS hull_wkt",
        )
    )


def _project_equal_area(published_locations: DataFrame) -> DataFrame:
    """Project each distinct ``vertex`` to ``x`` and ``y`` in km, centred on the animal's first published longitude."""
    distinct_points = (
        published_locations.filter("geom IS NOT NULL")
        .groupBy(*ANIMAL_KEY, "geom.lon", "geom.lat")
        .agg(F.min("row_id").alias("row_id"))
    )
    animal_stats = distinct_points.groupBy(*ANIMAL_KEY).agg(
        F.count("*").alias("n_points"), F.min_by("lon", "row_id").alias("origin")
    )
    lon_offset = "lon - origin + CASE WHEN lon - origin >= 180 THEN -360 WHEN lon - origin < -180 THEN 360 ELSE 0 END"
    return join_key_summary(distinct_points, animal_stats, ANIMAL_KEY).selectExpr(
        *ANIMAL_KEY,
        "n_points",
        "struct(lon, lat) AS vertex",
        f"{EARTH_RADIUS_KM}D * radians({lon_offset}) AS x",
        f"{EARTH_RADIUS_KM}D * sin(radians(lat)) AS y",
    )


def _compute_hull_polygon(points: pa.Table) -> pa.Table:
    vertices = _find_hull_vertices(points)
    ring = pa.concat_tables([vertices, vertices[:1]])
    x, y = ring["x"].to_numpy(), ring["y"].to_numpy()
    twice_area = (x[:-1] - x[0]) @ np.diff(y) - (y[:-1] - y[0]) @ np.diff(x)
    return (
        points.select([*ANIMAL_KEY, "n_points"])[:1]
        .append_column("area", pa.array([twice_area / 2]))
        .append_column(
            "ring",
            pa.array([ring["vertex"].to_pylist()], pa.list_(ring["vertex"].type)),
        )
    )


def _find_hull_vertices(points: pa.Table) -> pa.Table:
    """Return the hull vertices anticlockwise, lower hull first, using the monotone chain algorithm."""
    x = points["x"].to_numpy()
    y = points["y"].to_numpy()
    _, sorted_indices = np.unique(x + 1j * y, return_index=True)
    return points.take(
        np.r_[
            _reduce_to_convex_chain(sorted_indices, x, y),
            _reduce_to_convex_chain(sorted_indices[::-1], x, y)[1:-1],
        ]
    )


def _reduce_to_convex_chain(
    chain: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Reduce sorted point indices to a convex chain containing only left turns.

    Vectorised passes run while they prune over 10 percent of the interior points, then a stack-based
    scan removes the rest. Both phases take linear time.
    """

    def is_left_turn(
        a: np.ndarray | int, b: np.ndarray | int, c: np.ndarray | int
    ) -> np.ndarray:
        return (x[b] - x[a]) * (y[c] - y[a]) > (y[b] - y[a]) * (x[c] - x[a])

    while (
        len(chain) > 2
        and (keep_mask := is_left_turn(chain[:-2], chain[1:-1], chain[2:])).mean() < 0.9
    ):
        chain = chain[np.r_[True, keep_mask, True]]
    stack: list[int] = []
    for point in chain.tolist():
        while len(stack) > 1 and not is_left_turn(stack[-2], stack[-1], point):
            stack.pop()
        stack.append(point)
    return np.array(stack)

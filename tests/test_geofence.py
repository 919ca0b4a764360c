"""Tests for containment, clipping and border distance, using exact border cases and brute-force references."""

from __future__ import annotations

from fractions import Fraction
from itertools import product

import numpy as np
import pytest

from tests.support import globe
from tests.support.tables import (
    SQUARE,
    make_boundary,
    fix,
    frame,
    make_movement,
    values,
)
from trackfence.operators.constraints import ConstraintError
from trackfence.operators.geofence import Geofence
from trackfence.runtime.limits import BROADCAST_BYTES_CONF

NOTCHED = [(0, 0), (10, 0), (10, 10), (6, 10), (6, 6), (4, 6), (4, 10), (0, 10)]
HOLE = [(1, 1), (1, 3), (3, 3), (3, 1)]
ISLAND = [(12, 2), (14, 6), (11, 9)]

POINTS = {
    (8, 2): True,
    (2, 6): True,
    (4, 2): True,
    (11, 5): False,
    (10, 5): False,
    (5, 0): False,
    (0, 0): False,
    (6, 6): False,
    (5, 8): False,
    (2, 2): False,
    (3, 2): False,
    (-172, -2): False,
    None: None,
}
LINES = {
    ((7, 1), (9, 5)): True,
    ((8, 2), (10, 2)): True,
    ((0, 5), (10, 5)): True,
    ((4, 4), (4, 8)): True,
    ((8, 2), (8, 2)): True,
    ((8, 8), (8, 4), (2, 4), (2, 8)): True,
    ((8, 8), (8, 4), (2, 8), (2, 4)): False,
    ((10, 2), (10, 2)): False,
    ((8, 2), (10.5, 2)): False,
    ((8, 5), (12.5, 5)): False,
    ((2, 8), (8, 8)): False,
    ((0.5, 2), (5, 2)): False,
    ((1, 1), (3, 3)): False,
    ((2, 0), (8, 0)): False,
    ((6, 10), (10, 10)): False,
    ((4, 8), (6, 8)): False,
    ((8, 2), (-175, 2)): False,
    None: None,
}


def create_points_df(spark, points, project="park"):
    return frame(
        spark, "locations", [fix(i, xy, project=project) for i, xy in enumerate(points)]
    )


def create_lines_df(spark, lines, project="park"):
    return frame(
        spark,
        "movements",
        [make_movement(i, points, project=project) for i, points in enumerate(lines)],
    )


def collect_ordered(df, column):
    return [
        row[1]
        for row in values(
            df, "fix_id" if "fix_id" in df.columns else "start_date", column
        )
    ]


def make_equivalent_ring(ring):
    """Return the same ring reversed, with a different start vertex and a duplicate vertex."""
    return [ring[1], ring[1], ring[0], *ring[:1:-1]]


@pytest.mark.parametrize("edges", ["spherical", "planar"])
@pytest.mark.parametrize(
    "polygons",
    [
        ([NOTCHED, HOLE], [ISLAND]),
        (
            [make_equivalent_ring(ISLAND)],
            [make_equivalent_ring(NOTCHED), make_equivalent_ring(HOLE)],
        ),
    ],
)
def test_containment_for_interior_border_holes_and_notches(spark, edges, polygons):
    geofence = Geofence(
        frame(spark, "boundaries", [make_boundary("park", *polygons)]), edges
    )
    assert (
        dict(
            zip(
                POINTS,
                collect_ordered(
                    geofence.test_points(create_points_df(spark, POINTS)), "contained"
                ),
            )
        )
        == POINTS
    )
    assert (
        dict(
            zip(
                LINES,
                collect_ordered(
                    geofence.test_lines(create_lines_df(spark, LINES)), "contained"
                ),
            )
        )
        == LINES
    )


def exact_side(x: Fraction, y: Fraction, edges) -> int:
    side = -1
    for (ax, ay), (bx, by) in edges:
        cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        if cross == 0 and (x - ax) * (x - bx) <= 0 and (y - ay) * (y - by) <= 0:
            return 0
        if (ay > y) != (by > y) and cross * (by - ay) > 0:
            side = -side
    return side


def is_contained_exact(start, end, edges) -> bool:
    (px, py), (dx, dy) = start, (end[0] - start[0], end[1] - start[1])
    splits = {Fraction(0), Fraction(1)}
    for (ax, ay), (bx, by) in edges:
        if determinant := dx * (by - ay) - dy * (bx - ax):
            splits.add(
                min(
                    max(
                        Fraction(
                            (ax - px) * (by - ay) - (ay - py) * (bx - ax), determinant
                        ),
                        0,
                    ),
                    1,
                )
            )
    midpoints = [
        Fraction(a + b) / 2 for a, b in zip(sorted(splits), sorted(splits)[1:])
    ]
    sides = {exact_side(px + t * dx, py + t * dy, edges) for t in midpoints}
    return 1 in sides and -1 not in sides


def make_globe_projection(centre, origin: complex, unit: complex):
    """Return an inverse gnomonic projection that maps ``origin`` to ``centre`` and lines to great-circle arcs."""
    return lambda points: globe.GnomonicProjection(centre).positions(
        (np.array(points) @ [1, 1j] - origin) * unit
    )


GRIDS = {
    "flat": ("planar", list),
    "slanted": (
        "spherical",
        make_globe_projection((12.3, 47.1), 5 + 5j, 1e-3 * np.exp(0.3j)),
    ),
    "with a corner on the date line": (
        "spherical",
        make_globe_projection((-180, 0), 6 + 6j, 1e-3 * np.exp(0.5j)),
    ),
    "with an edge over the pole": (
        "spherical",
        make_globe_projection((10, 90), 5, 1e-3),
    ),
}


@pytest.mark.parametrize("name", GRIDS)
def test_grid_line_containment_matches_exact_arithmetic(spark, name):
    """Grid lines often hit degenerate cases: overlapping an edge, ending on one or passing through a vertex."""
    edge_type, to_lon_lat = GRIDS[name]
    edges = [
        (ring[i - 1], ring[i])
        for ring in (NOTCHED, HOLE, ISLAND)
        for i in range(len(ring))
    ]
    grid = list(product(range(14), range(11)))
    lines = [
        (grid[a], grid[b])
        for a, b in np.random.default_rng(3).integers(len(grid), size=(3000, 2))
    ] + edges
    boundary = make_boundary(
        "park", [to_lon_lat(NOTCHED), to_lon_lat(HOLE)], [to_lon_lat(ISLAND)]
    )
    geofence = Geofence(frame(spark, "boundaries", [boundary]), edge_type)

    result_df = geofence.test_lines(
        create_lines_df(spark, map(to_lon_lat, lines)), count_ends=True
    )
    actual = values(result_df, "start_date", "contained", "ends_inside")
    assert [row[1:] for row in actual] == [
        (
            is_contained_exact(*line, edges),
            sum(exact_side(*end, edges) > 0 for end in line),
        )
        for line in lines
    ]


def random_jagged_ring(
    rng, n_vertices: int, radius: float, centre: complex = 0
) -> np.ndarray:
    angle_fractions = (
        np.arange(n_vertices) + rng.uniform(0, 0.8, n_vertices)
    ) / n_vertices
    return centre + radius * rng.uniform(0.6, 1, n_vertices) * np.exp(
        2j * np.pi * angle_fractions
    )


PLACES = {
    "a meadow": ((12.3, 47.1), 1e-5),
    "across the date line": ((179.9, 66), 0.01),
    "around the origin": ((0.1, -0.1), 0.01),
    "around the north pole": ((40, 89.7), 0.02),
    "with the north pole in a hole": ((-100, 89.99), 0.02),
    "around the south pole": ((-170, -89.7), 0.02),
    "a continent": ((-150, 55), 0.9),
}


@pytest.mark.parametrize("place", PLACES)
def test_random_shapes_match_brute_force(spark, place):
    (centre, radius), rng = PLACES[place], np.random.default_rng(4)
    projection = globe.GnomonicProjection(centre)
    rings = [
        random_jagged_ring(rng, 700, radius),
        random_jagged_ring(rng, 9, 0.2 * radius),
        random_jagged_ring(rng, 4, 0.2 * radius, 1.3 * radius),
    ]
    outer, hole, island = map(projection.positions, rings)
    geofence = Geofence(
        frame(spark, "boundaries", [make_boundary("park", [outer, hole], [island])]),
        reuse=True,
    )

    starts = (
        radius * rng.uniform(0, 1.6, 400) * np.exp(2j * np.pi * rng.uniform(size=400))
    )
    ends = starts + radius * 10 ** rng.uniform(-3, 0.3, 400) * np.exp(
        2j * np.pi * rng.uniform(size=400)
    )
    points_df = create_points_df(spark, projection.positions(starts))
    lines_df = create_lines_df(
        spark, zip(projection.positions(starts), projection.positions(ends))
    )
    inside = [globe.is_inside(start, rings) for start in starts]
    crossings = [
        globe.find_crossing_fractions(start, end, rings)
        for start, end in zip(starts, ends)
    ]

    assert collect_ordered(geofence.test_points(points_df), "contained") == inside
    assert values(geofence.areas_containing(points_df), "fix_id") == list(
        np.flatnonzero(inside)
    )
    assert collect_ordered(geofence.test_lines(lines_df), "contained") == [
        starts_inside and not fractions
        for starts_inside, fractions in zip(inside, crossings)
    ]

    def compute_inside_length_m(start, end, starts_inside, fractions) -> float:
        split_points = globe.to_unit_vectors(
            projection.positions(start + np.array([0, *fractions, 1]) * (end - start))
        )
        return globe.great_circle_distance_m(split_points[:-1], split_points[1:])[
            0 if starts_inside else 1 :: 2
        ].sum()

    assert collect_ordered(geofence.clip_lines(lines_df), "inside_m") == pytest.approx(
        list(map(compute_inside_length_m, starts, ends, inside, crossings)), abs=1e-3
    )

    max_distance_m = 0.1 * radius * globe.RADIUS_M
    vertices = [globe.to_unit_vectors(ring) for ring in (outer, hole, island)]
    edge_starts = np.concatenate(vertices)
    edge_ends = np.concatenate([np.roll(ring, 1, axis=0) for ring in vertices])
    min_distances = []
    for p in globe.to_unit_vectors(projection.positions(starts)):
        is_candidate = globe.great_circle_distance_m(
            p, edge_starts
        ) <= max_distance_m + globe.great_circle_distance_m(edge_starts, edge_ends)
        min_distances.append(
            globe.distance_to_arcs_m(
                p, edge_starts[is_candidate], edge_ends[is_candidate]
            ).min(initial=np.inf)
        )
    actual = values(
        geofence.measure_border(points_df, max_distance_m),
        "fix_id",
        "border_m",
        "contained",
    )
    assert [row[1] for row in actual] == pytest.approx(
        [
            distance_m if distance_m <= max_distance_m else None
            for distance_m in min_distances
        ],
        abs=1e-2,
    )
    assert [row[2] for row in actual] == inside


def test_antimeridian_edge_is_border_for_either_longitude_sign(spark):
    boundaries = [make_boundary("park", [[(170, 0), (180, 0), (-180, 10), (170, 10)]])]
    geofence = Geofence(frame(spark, "boundaries", boundaries))
    points = {
        (180, 5): False,
        (-180, 5): False,
        (179.999999, 5): True,
        (-179.999999, 5): False,
    }
    lines = {
        ((175, 5), (-180, 5)): True,
        ((180, 2), (-180, 8)): False,
        ((175, 5), (-179, 5)): False,
    }
    assert collect_ordered(
        geofence.test_points(create_points_df(spark, points)), "contained"
    ) == list(points.values())
    assert collect_ordered(
        geofence.test_lines(create_lines_df(spark, lines)), "contained"
    ) == list(lines.values())


def test_great_circle_edge_curves_towards_pole(spark):
    boundaries_df = frame(
        spark,
        "boundaries",
        [make_boundary("park", [[(-154, 58), (-153, 58), (-153, 58.5), (-154, 58.5)]])],
    )
    points_df = create_points_df(
        spark, [(-153.5, 58.5), (-153.5, 58.5005), (-153.5, 58.0005)]
    )
    assert collect_ordered(
        Geofence(boundaries_df).test_points(points_df), "contained"
    ) == [True, True, False]
    assert collect_ordered(
        Geofence(boundaries_df, "planar").test_points(points_df), "contained"
    ) == [False, False, True]


def test_containment_is_null_for_missing_area_and_false_for_empty_area(spark):
    empty_boundary = {"project_id": "empty", "area": {"polygons": [], "srid": 4326}}
    geofence = Geofence(
        frame(
            spark,
            "boundaries",
            [make_boundary("open"), empty_boundary, make_boundary("park", [SQUARE])],
        )
    )
    fixes_df = frame(
        spark,
        "locations",
        [fix(1, project=project) for project in ("Park", "empty", "open")],
    )
    assert values(
        geofence.test_points(fixes_df), "project_id", "fence", "contained"
    ) == [
        ("Park", "no_row", None),
        ("empty", "area", False),
        ("open", "null_area", None),
    ]


def test_duplicate_project_boundaries_raise_constraint_error(spark):
    boundaries_df = frame(
        spark, "boundaries", [make_boundary("park", [SQUARE]), make_boundary("park")]
    )
    with pytest.raises(ConstraintError, match="repeated project"):
        Geofence(boundaries_df)


def test_index_is_broadcast_only_within_threshold(spark, configure):
    def get_plan() -> str:
        geofence = Geofence(
            frame(spark, "boundaries", [make_boundary("park", [SQUARE])])
        )
        return (
            geofence.test_lines(create_lines_df(spark, LINES))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    assert "SortMergeJoin" not in get_plan()
    configure(BROADCAST_BYTES_CONF, 0)
    assert "Broadcast" not in get_plan()


@pytest.mark.parametrize("dominant", ["park", "unfenced"])
def test_skewed_project_is_spread_across_partitions_when_index_is_not_broadcast(
    spark, configure, dominant
):
    configure(BROADCAST_BYTES_CONF, 1000)
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.enabled", False)
    lines_df = frame(
        spark,
        "movements",
        [make_movement(hour, project=dominant) for hour in range(8000)],
    )
    result_df = Geofence(
        frame(spark, "boundaries", [make_boundary("park", [SQUARE])])
    ).test_lines(lines_df)
    partition_ids_df = result_df.selectExpr("spark_partition_id() AS task", "contained")
    partition_sizes = values(
        partition_ids_df.groupBy("task", "contained").count(), "count"
    )
    assert "SortMergeJoin" in result_df._jdf.queryExecution().executedPlan().toString()
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 3 * 8000 / 16


@pytest.mark.parametrize("north", [1, -1], ids=["north", "south"])
def test_containment_is_independent_of_pole_longitude(spark, north):
    points = [
        (lon, north * lat)
        for lon in (-180, -135, -90, -20, 0, 45, 90, 135, 180)
        for lat in (60, 72, 77, 85, 90)
    ]
    segments = [(a, b) for a, b in product(points[1::7], points[3::5])]
    pole_longitudes = {str(lon): lon for lon in (-180, -90, -30, 0, 45, 90, 180)}
    rings = {
        name: [(0, 80), (lon, 90), (90, 80), (180, 70), (-90, 70)]
        for name, lon in pole_longitudes.items()
    }
    boundaries = [
        make_boundary(name, [[(lon, north * lat) for lon, lat in ring]])
        for name, ring in rings.items()
    ]
    geofence = Geofence(frame(spark, "boundaries", boundaries))
    fixes_df = frame(
        spark,
        "locations",
        [fix(i, xy, project=name) for name in rings for i, xy in enumerate(points)],
    )
    lines_df = frame(
        spark,
        "movements",
        [
            make_movement(i, pair, name)
            for name in rings
            for i, pair in enumerate(segments)
        ],
    )

    point_results = set(values(geofence.test_points(fixes_df), "fix_id", "contained"))
    assert (
        len(point_results) == len(points)
        and (points.index((180, north * 85)), True) in point_results
    )
    line_results_df = geofence.test_lines(lines_df, count_ends=True)
    assert len(
        set(values(line_results_df, "start_date", "contained", "ends_inside"))
    ) == len(segments)


def test_filter_on_contained_does_not_recompute_containment(spark):
    result_df = Geofence(
        frame(spark, "boundaries", [make_boundary("park", [SQUARE])])
    ).test_lines(create_lines_df(spark, LINES))
    plans = [
        df._jdf.queryExecution().optimizedPlan().toString()
        for df in (result_df, result_df.filter("contained"))
    ]
    crossing_sort_expr = "sort_array(concat("
    assert plans[0].count(crossing_sort_expr) == plans[1].count(crossing_sort_expr) == 1

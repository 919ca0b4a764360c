"""Test analytics that SQL cannot express against brute-force results or documented error bounds."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from tests.support import globe
from tests.support.compare import run_duckdb, parse_wkt_rings
from tests.support.tables import (
    at_hour,
    make_boundary,
    fix,
    frame,
    make_movement,
    published,
    values,
)
from trackfence.analytics import grids, hulls, previews, simplify, travel
from trackfence.analytics.centres import compute_range_centres
from trackfence.analytics.contours import compute_kernel_contours
from trackfence.analytics.encounters import find_contact_groups, find_encounters
from trackfence.analytics.hulls import compute_convex_ranges
from trackfence.analytics.simplify import simplify_tracks
from trackfence.analytics.speed_classes import compute_speed_classes
from trackfence.model import LOCATION, MOVEMENT
from trackfence.operators import proximity
from trackfence.operators.geofence import Geofence
from trackfence.queries import maps
from trackfence.runtime.limits import BROADCAST_BYTES_CONF, TASK_ROWS_CONF

parametrize_task_rows = pytest.mark.parametrize(
    "task_rows", [10_000, 60], ids=["whole", "split"]
)


def random_positions(
    seed: int, centre, n: int, std_m: float, walk: bool = False
) -> list:
    steps = (
        np.random.default_rng(seed).normal(size=(n, 2))
        @ [1, 1j]
        * std_m
        / globe.RADIUS_M
    )
    return globe.GnomonicProjection(centre).positions(
        np.cumsum(steps) if walk else steps
    )


TRACKS = {
    "wanderer": random_positions(1, (-153, 58), 150, 400, walk=True)
    + [(0, 0), (153, 58)]
    + random_positions(2, (-153, 58), 100, 900),
    "date line": random_positions(3, (180, -66), 130, 700, walk=True)
    + [(180, -66), (-180, -66)],
    "pole": random_positions(4, (0, 89.99), 40, 2000),
    "dropped collar": random_positions(5, (9, 9), 30, 3000) + [(9.01, 9.01)] * 90,
    "commuter": [(20, 20), (20.1, 20)] * 33 + [(20, 20)],
    "two homes": random_positions(6, (30, 30), 49, 20)
    + random_positions(7, (31, 30), 51, 20),
    "worldwide": globe.positions(np.random.default_rng(8).normal(size=(25, 3))),
    "straight": [(4, 1 + i / 1000) for i in range(70)],
    "single": [(1, 2)],
}


def create_published_tracks(spark, tracks):
    """Build a DataFrame of published locations from the given tracks.

    Each track is preceded by a row with null geometry and followed by a conflicting duplicate of its first fix.
    """
    rows = []
    for track_index, (animal, points) in enumerate(tracks.items()):
        first_id = 100_000 * track_index
        rows += [
            fix(first_id, None, 0, animal=animal),
            *(
                fix(first_id + i, xy, i // 2, animal=animal)
                for i, xy in enumerate(points)
            ),
        ]
        rows.append(fix(first_id, points[-1], 9999, animal=animal))
    return frame(spark, LOCATION.published, published(rows)[::-1])


def douglas_peucker(points: np.ndarray, first: int, last: int) -> set[int]:
    if last - first > 1:
        offsets = globe.distance_to_arcs_m(
            points[first + 1 : last], points[first], points[last]
        )
        if offsets.max() > 500:
            farthest = first + 1 + int(offsets.argmax())
            return douglas_peucker(points, first, farthest) | douglas_peucker(
                points, farthest, last
            )
    return {first, last}


@parametrize_task_rows
def test_simplified_tracks_match_recursive_douglas_peucker(spark, configure, task_rows):
    configure(TASK_ROWS_CONF, task_rows)
    expected = [
        (animal, seq, index)
        for animal, points in TRACKS.items()
        for seq, index in enumerate(
            sorted(douglas_peucker(globe.to_unit_vectors(points), 0, len(points) - 1)),
            1,
        )
    ]
    simplified_df = simplify_tracks(create_published_tracks(spark, TRACKS))
    assert values(simplified_df, "animal_id", "seq", "fix_id % 100000") == sorted(
        expected
    )


def brute_force_min_mean_distance(points: np.ndarray) -> float:
    """Estimate the minimum mean distance by coarse-to-fine grid search around the lowest-cost points."""

    def mean_distance(candidates: np.ndarray) -> np.ndarray:
        return globe.great_circle_distance_m(candidates[:, None], points).mean(axis=1)

    grid = (np.arange(-4, 5) + 1j * np.arange(-4, 5)[:, None]).ravel()
    local_minima = []
    for best in points[np.argsort(mean_distance(points))[:8]]:
        for step_size in 0.2 * 0.7 ** np.arange(45):
            candidates = globe.to_unit_vectors(
                globe.GnomonicProjection(globe.positions(best[None])[0]).positions(
                    step_size * grid
                )
            )
            best = candidates[mean_distance(candidates).argmin()]
        local_minima.append(best)
    return mean_distance(np.array(local_minima)).min()


@parametrize_task_rows
def test_centres_minimize_mean_distance(spark, configure, task_rows):
    configure(TASK_ROWS_CONF, task_rows)
    centres = compute_range_centres(create_published_tracks(spark, TRACKS)).collect()
    assert sorted(row.animal_id for row in centres) == sorted(TRACKS)
    for row in centres:
        points = globe.to_unit_vectors(TRACKS[row.animal_id])
        assert row.n_fixes == len(points)
        assert row.mean_distance_m == pytest.approx(
            globe.great_circle_distance_m(
                globe.to_unit_vectors((row.lon, row.lat)), points
            ).mean(),
            abs=1e-3,
        )
        assert row.mean_distance_m <= 1.001 * brute_force_min_mean_distance(points) + 1


def project_equal_area(points, origin_lon: float) -> np.ndarray:
    lon, lat = np.array(points, dtype=float).T
    return 6371.0088 * (
        np.radians((lon - origin_lon + 180) % 360 - 180) + 1j * np.sin(np.radians(lat))
    )


@parametrize_task_rows
def test_hulls_are_convex_rings_of_input_points_enclosing_the_track(
    spark, configure, task_rows
):
    configure(TASK_ROWS_CONF, task_rows)
    hulls_by_animal = {
        row.animal_id: row
        for row in compute_convex_ranges(
            create_published_tracks(spark, TRACKS)
        ).collect()
    }
    for animal, points in TRACKS.items():
        row = hulls_by_animal[animal]
        assert row.n_points == len(set(points))
        if animal in ("commuter", "straight", "single"):
            assert (row.area_km2, row.hull_wkt) == (0, None)
            continue
        [vertices] = parse_wkt_rings(row.hull_wkt)
        assert vertices[0] == vertices[-1] and set(vertices) <= set(points)
        ring = project_equal_area(vertices, points[0][0])
        projected_points = project_equal_area(points, points[0][0])
        assert (
            np.diff(ring).conj() * (projected_points[:, None] - ring[:-1])
        ).imag.min() > -1e-6
        assert row.area_km2 == pytest.approx(
            ((ring[:-1] - ring[0]).conj() * np.diff(ring)).imag.sum() / 2
        )


def split_cost(log_speeds: np.ndarray, breaks) -> float:
    return sum(
        part.var() * len(part)
        for part in np.split(log_speeds, np.searchsorted(log_speeds, breaks))
    )


def test_speed_class_breaks_are_near_optimal(spark):
    rng = np.random.default_rng(9)
    speeds = {
        "spread": np.repeat(np.exp(rng.normal(4, 2, 18)), rng.integers(1, 30, 18)),
        "tight with an outlier": np.r_[100 + rng.uniform(0, 0.01, 16), 1e30],
        "three speeds": np.array([1, 1, 1.0001, 7]),
        "one row": np.array([1e-30]),
    }
    rows = [
        make_movement(0, None, project, speed=speed)
        for project, project_speeds in speeds.items()
        for speed in [*project_speeds, 0, -1]
    ]
    rows.append(make_movement(0, project="still", speed=0))
    classes = (
        compute_speed_classes(frame(spark, MOVEMENT.published, published(rows)))
        .orderBy("class_no")
        .collect()
    )

    assert {row.project_id for row in classes} == set(speeds)
    for project, project_speeds in speeds.items():
        project_speeds = np.sort(project_speeds.astype(np.float32)).astype(float)
        log_speeds, actual = np.log(project_speeds), [
            row for row in classes if row.project_id == project
        ]
        assert [row.class_no for row in actual] == list(
            range(1, min(5, len(set(project_speeds))) + 1)
        )
        for row, members in zip(
            actual,
            np.split(
                project_speeds,
                np.searchsorted(project_speeds, [row.min_speed for row in actual[1:]]),
            ),
        ):
            assert (row.min_speed, row.max_speed) == (members[0], members[-1])
            assert (row.n_rows, row.project_rows) == (len(members), len(project_speeds))
            assert row.typical_speed == pytest.approx(np.exp(np.log(members).mean()))
        min_cost = min(
            split_cost(log_speeds, breaks)
            for breaks in combinations(np.unique(log_speeds)[1:], len(actual) - 1)
        )
        assert (
            split_cost(log_speeds, np.log([row.min_speed for row in actual[1:]]))
            <= 1.1 * min_cost
        )


def test_contours_cover_expected_fraction_of_held_out_points(spark):
    def sample_two_clusters(seed: int) -> list:
        return random_positions(seed, (179.9, 60), 1000, 2000) + random_positions(
            seed + 1, (-179.9, 60.05), 1000, 2000
        )

    tracks = {
        "bear": [*sample_two_clusters(10), (0, 0)],
        "rarely seen": random_positions(12, (5, 5), 4, 100),
    }
    empty_geofence = Geofence(frame(spark, "boundaries"))
    contours = (
        compute_kernel_contours(create_published_tracks(spark, tracks), empty_geofence)
        .orderBy("pct")
        .collect()
    )

    withheld = [
        (row.animal_id, row.n_fixes, row.contour_wkt, row.withheld)
        for row in contours
        if row.withheld
    ]
    assert withheld == [("rarely seen", 4, None, "too_few_fixes")] * 2
    contours = [row for row in contours if not row.withheld]
    assert [(row.animal_id, row.pct) for row in contours] == [
        ("bear", 50),
        ("bear", 95),
    ]
    projection = globe.GnomonicProjection((180, 60))
    for row in contours:
        rings = [
            projection.project(ring[:-1]) for ring in parse_wkt_rings(row.contour_wkt)
        ]
        coverage = np.mean(
            [
                globe.is_inside(point, rings)
                for point in projection.project(sample_two_clusters(20))
            ]
        )
        # Kernel smoothing widens the range, so coverage is somewhat above the nominal percentage.
        assert row.pct / 100 - 0.03 < coverage < row.pct / 100 + 0.2
        assert row.shown_share == pytest.approx(row.pct / 100, abs=0.02)
        polygon_area_km2 = (
            sum((ring.conj() * np.roll(ring, -1)).imag.sum() / 2 for ring in rings)
            * 6371.0088**2
        )
        assert row.area_km2 == pytest.approx(polygon_area_km2, rel=1e-3)
    assert len(parse_wkt_rings(contours[0].contour_wkt)) == 2


def test_contours_are_clipped_to_boundary_and_exclude_holes(spark):
    exterior = [(4.9, 4.9), (5.04, 4.9), (5.04, 5.1), (4.9, 5.1)]
    hole = [(4.999, 5), (5, 5.001), (5.001, 5)]
    geofence = Geofence(
        frame(spark, "boundaries", [make_boundary("park", [exterior, hole])])
    )
    tracks = {
        "resident": random_positions(13, (5, 5), 2000, 3000),
        "absent": random_positions(14, (8, 8), 50, 500),
    }
    contours = {
        row.animal_id: row
        for row in compute_kernel_contours(
            create_published_tracks(spark, tracks), geofence, [95]
        ).collect()
    }

    assert (
        contours["absent"].contour_wkt,
        contours["absent"].area_km2,
        contours["absent"].shown_share,
    ) == (None, 0, 0)
    assert 0.7 < contours["resident"].shown_share < 0.92
    projection = globe.GnomonicProjection((5, 5))
    boundary = [projection.project(exterior), projection.project(hole)]
    rings = [
        projection.project(ring)
        for ring in parse_wkt_rings(contours["resident"].contour_wkt)
    ]
    assert all(
        globe.is_inside(a, boundary)
        and not globe.find_crossing_fractions(a, b, boundary)
        for ring in rings
        for a, b in zip(ring, ring[1:])
    )
    assert not globe.is_inside(
        projection.project([(5, 5.0005)])[0], [ring[:-1] for ring in rings]
    )


def test_sample_is_uniform_deterministic_and_seed_dependent(spark):
    tracks = {f"animal {i}": [(1, 1)] * 60 for i in range(60)} | {"short": [(2, 2)] * 3}
    df = create_published_tracks(spark, tracks)
    columns = ("animal_id", "draw", "n_candidates", "fix_id % 100000")
    sample = values(previews.sample_per_animal(df), *columns)

    assert [row[:3] for row in sample] == sorted(
        (animal, draw, len(points))
        for animal, points in tracks.items()
        for draw in range(1, min(len(points), 20) + 1)
    )
    assert len({(row[0], row[3]) for row in sample}) == len(sample)
    assert 0.45 < np.mean([row[3] < 30 for row in sample]) < 0.55
    assert values(previews.sample_per_animal(df.repartition(7)), *columns) == sample
    assert values(previews.sample_per_animal(df, seed=1), *columns) != sample


def test_percentiles_are_within_rank_error_bound(spark):
    rng = np.random.default_rng(15)
    speeds = {
        "many": np.round(rng.lognormal(3, 1, 30_000), 1).astype(np.float32),
        "two": np.float32([-1, 4]),
    }
    rows = [
        make_movement(0, None, project, speed=speed)
        for project, project_speeds in speeds.items()
        for speed in project_speeds
    ]
    estimates = travel.estimate_measure_percentiles(
        frame(spark, MOVEMENT.published, published(rows)).repartition(9)
    ).collect()

    assert len(estimates) == 2 * 3 * 6
    for row in (row for row in estimates if row.measure == "speed"):
        project_speeds = speeds[row.project_id]
        assert row.n_rows == len(project_speeds) and row.estimate in project_speeds
        assert (
            np.mean(project_speeds < row.estimate) - 0.002
            <= row.pct / 100
            <= np.mean(project_speeds <= row.estimate) + 0.002
        )


def test_coverage_approximates_exact_counts(spark, sample_folder):
    exact_sql = """
        SELECT project_id, period, count(*), count(DISTINCT animal_id),
               count(DISTINCT (floor(geom.lon * 128), floor(geom.lat * 128)))
        FROM (SELECT *, unnest([strftime(fix_date, '%Y-%m'), 'all']) AS period FROM published_locations)
        WHERE geom IS NOT NULL
        GROUP BY ALL ORDER BY ALL
    """
    expected = [
        tuple(row.values()) for row in run_duckdb(exact_sql, sample_folder).to_pylist()
    ]
    estimated = values(maps.approx_map_coverage(spark, sample_folder), "*")
    assert [row[:3] for row in estimated] == [row[:3] for row in expected]
    assert np.array([row[3:] for row in estimated]) == pytest.approx(
        np.array([row[3:] for row in expected]), rel=0.03
    )


def test_high_cardinality_coverage_is_accurate_and_ignores_duplicates_and_order(spark):
    df = spark.range(50_000).selectExpr(
        "'park' AS project_id",
        "'01' AS animal_id",
        "make_timestamp_ntz(2022, CAST(1 + id % 2 AS INT), 1, 0, 0, 0) AS fix_date",
        "named_struct('lon', id % 250 / 128, 'lat', id DIV 250 / 128) AS geom",
    )
    estimates = values(grids.estimate_coverage(df), "period", "n_cells")
    assert [n_cells for _, n_cells in estimates] == pytest.approx(
        [25_000, 25_000, 50_000], rel=0.05
    )
    assert (
        values(
            grids.estimate_coverage(df.union(df).repartition(3)), "period", "n_cells"
        )
        == estimates
    )


def test_coverage_distinct_counts_include_empty_animal_id_and_ignore_duplicates(spark):
    df = frame(
        spark,
        LOCATION.published,
        published([fix(1, animal=""), fix(1, animal=""), fix(2, None)]),
    )
    assert values(grids.estimate_coverage(df), "*") == [
        ("park", "2022-03", 2, 1, 1),
        ("park", "all", 2, 1, 1),
    ]


@pytest.mark.parametrize("place", [(180, 60), (0, 90), (0, 0)])
def test_encounters_in_dense_cluster_match_brute_force(spark, monkeypatch, place):
    monkeypatch.setattr(proximity, "SPOTS_PER_SHARE", 2)
    monkeypatch.setattr(proximity, "LOTS_PER_TILE", 40)
    rng, points = np.random.default_rng(16), random_positions(17, place, 900, 120)
    points += points[:100]
    seconds = rng.integers(0, 1800, 900)[np.arange(1000) % 900]
    animals = rng.choice(list("aaabbc"), 1000)
    fixes = [
        fix(i, xy, seconds[i] / 3600, animal=animals[i]) for i, xy in enumerate(points)
    ]

    vectors = globe.to_unit_vectors(points)
    expected = []
    is_close = (globe.great_circle_distance_m(vectors[:, None], vectors) <= 200) & (
        np.abs(seconds[:, None] - seconds) <= 600
    )
    for a, b in combinations("abc", 2):
        hours = (
            np.minimum.outer(seconds, seconds)[
                is_close & np.outer(animals == a, animals == b)
            ]
            / 3600
        )
        expected.append(
            (
                "park",
                a,
                "park",
                b,
                len(hours),
                at_hour(hours.min()),
                at_hour(hours.max()),
            )
        )
    assert values(find_encounters(frame(spark, "locations", fixes)), "*") == expected


def test_tight_cluster_is_counted_without_pairwise_comparison(spark):
    cluster_df = spark.range(400_000).selectExpr(
        "'park' AS project_id",
        "IF(id % 2 = 0, 'a', 'b') AS animal_id",
        "TIMESTAMP_NTZ '2022-01-01' + id * INTERVAL 1 MILLISECOND AS fix_date",
        "named_struct('lon', 5 + id * 1e-9, 'lat', 5D) AS geom",
        "CAST(NULL AS STRING) AS status",
    )
    assert values(find_encounters(cluster_df), "n_meetings") == [200_000**2]


def test_encounters_at_time_and_distance_thresholds(spark):
    def offset_north(metres: float) -> tuple[float, float]:
        return 180, 60 + np.degrees(metres / globe.RADIUS_M)

    ten_minutes, microsecond = 1 / 6, 1 / 3.6e9
    fixes = [fix(i, (-180, 60), 0, animal="a") for i in range(3000)] + [
        fix(-1, offset_north(199.99), ten_minutes, animal="just"),
        fix(-2, offset_north(199.99), -ten_minutes, animal="just"),
        fix(-3, offset_north(-200.01), -ten_minutes, animal="too far"),
        fix(-4, offset_north(-100), ten_minutes + microsecond, animal="too late"),
    ]
    assert values(find_encounters(frame(spark, "locations", fixes)), "*") == [
        ("park", "a", "park", "just", 6000, at_hour(-ten_minutes), at_hour(0))
    ]


@pytest.fixture
def loners_and_a_chain(spark):
    """Return fixes for two isolated animals, plus three simultaneous fixes of others in a line, 150 metres apart."""
    isolated = [
        fix(i, (i % 2, 1), i // 2, animal=f"loner {i % 2}") for i in range(1000)
    ]
    chain = [
        fix(-1 - i, (0, np.degrees((i - 1) * 150 / globe.RADIUS_M)), 0, animal="abc"[i])
        for i in range(3)
    ]
    return frame(spark, "locations", isolated + chain)


@pytest.fixture
def rows_put_into_lots(configure, monkeypatch) -> list[int]:
    """Disable broadcasting and record the input row count of each bucket aggregation (`proximity._extents`)."""
    configure(BROADCAST_BYTES_CONF, 0)
    row_counts = []
    original_extents = proximity._extents
    monkeypatch.setattr(
        proximity,
        "_extents",
        lambda df, *keys: row_counts.append(df.count()) or original_extents(df, *keys),
    )
    return row_counts


def test_encounters_prune_isolated_fixes_before_replicating_to_other_cells(
    loners_and_a_chain, rows_put_into_lots
):
    encounters_df = find_encounters(loners_and_a_chain)
    assert values(encounters_df, "animal_a", "animal_b", "n_meetings") == [
        ("a", "b", 1),
        ("b", "c", 1),
    ]
    assert rows_put_into_lots == [3]


def test_contact_groups_prune_isolated_fixes_but_keep_their_animals(
    loners_and_a_chain, rows_put_into_lots
):
    groups_df = find_contact_groups(loners_and_a_chain)
    assert values(
        groups_df, "animal_id", "group_animal_id", "group_size", "n_contacts"
    ) == [
        ("a", "a", 3, 1),
        ("b", "a", 3, 2),
        ("c", "a", 3, 1),
        ("loner 0", "loner 0", 1, 0),
        ("loner 1", "loner 1", 1, 0),
    ]
    assert rows_put_into_lots == [3]


@pytest.mark.parametrize(
    "metres, hours", [(400, 0), (0, 0.25)], ids=["too far", "too late"]
)
def test_contact_groups_prune_nearby_fixes_beyond_thresholds(
    spark, rows_put_into_lots, metres, hours
):
    step = np.degrees(metres / globe.RADIUS_M)
    neighbours = [
        fix(i, (i % 10 * step, i // 10 * step), i * hours, animal=f"neighbour {i}")
        for i in range(100)
    ]
    pair = [fix(-1, (5, 5), 0, animal="a"), fix(-2, (5, 5), 0, animal="b")]
    groups_df = find_contact_groups(frame(spark, "locations", neighbours + pair))
    assert (
        values(groups_df, "group_size", "n_contacts") == [(1, 0)] * 100 + [(2, 1)] * 2
    )
    assert rows_put_into_lots == [2]


def test_dense_region_with_single_animal_is_pruned_early(
    spark, loners_and_a_chain, rows_put_into_lots
):
    collar_df = frame(
        spark,
        "locations",
        [fix(5000 + i, (9, 9), i / 36_000, animal="collar") for i in range(3000)],
    )
    assert values(
        find_encounters(loners_and_a_chain.union(collar_df)), "animal_a", "animal_b"
    ) == [("a", "b"), ("b", "c")]
    assert rows_put_into_lots == [3]


@pytest.mark.parametrize(
    "place, most_fixes",
    [((0, 0), 1000), ((180, 60), 50), ((0, 90), 50), ((45, 35), 50)],
)
def test_finds_all_contacts_across_sparse_and_dense_regions(
    spark, monkeypatch, place, most_fixes
):
    monkeypatch.setattr(proximity, "LOTS_PER_REGION", 16)
    monkeypatch.setattr(proximity, "FIXES_PER_REGION", most_fixes)
    points = random_positions(20, place, 900, 700)
    seconds = np.random.default_rng(21).integers(0, 7200, 900)
    fixes = [
        fix(i, xy, seconds[i] / 3600, animal=f"{i:03}") for i, xy in enumerate(points)
    ]

    vectors = globe.to_unit_vectors(points)
    is_close = (globe.great_circle_distance_m(vectors[:, None], vectors) <= 200) & (
        np.abs(seconds[:, None] - seconds) <= 600
    )
    expected = [(f"{a:03}", f"{b:03}") for a, b in np.argwhere(np.triu(is_close, 1))]
    contacts_df = proximity.find_contacts(frame(spark, "locations", fixes), 200, 600)
    assert (
        len(expected) > 500
        and values(contacts_df, "a.animal_id", "b.animal_id") == expected
    )


def test_candidate_filter_splits_skewed_cell_across_partitions(spark, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    fixes = [
        fix(i, xy, 0, animal=str(i % 2))
        for i, xy in enumerate(random_positions(19, (5, 5), 8000, 0.01))
    ]
    candidates_df = proximity._filter_candidate_fixes(
        proximity._assign_buckets(
            frame(spark, "locations", fixes).repartition(8), 200, 600
        )
    )
    partition_sizes = values(
        candidates_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count(),
        "count",
    )
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 3000


def test_hull_runs_in_linear_time_on_curved_track_with_outlier():
    class ReadCountingArray(np.ndarray):
        n_read = 0

        def __getitem__(self, indices):
            ReadCountingArray.n_read += np.size(indices)
            return np.asarray(self)[indices]

    x = np.arange(20_000.0)
    y = np.append(x[:-1] ** 2, -1e12)
    assert hulls._reduce_to_convex_chain(
        np.arange(len(x)), x.view(ReadCountingArray), y
    ).tolist() == [0, len(x) - 1]
    assert ReadCountingArray.n_read < 20 * len(x)


def test_bucket_pairs_of_loose_cluster_are_balanced_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(proximity, "LOTS_PER_TILE", 50)
    points = random_positions(18, (5, 5), 1000, 100)
    cluster_df = frame(
        spark,
        "locations",
        [fix(i, xy, 0, animal=str(i)) for i, xy in enumerate(points)],
    )
    pairs_df = proximity._pair_neighbouring_buckets(
        proximity._assign_buckets(cluster_df, 200, 600)
    )
    partition_sizes = values(
        pairs_df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        "count",
    )
    assert max(partition_sizes) < 2 * sum(partition_sizes) / 8


def test_long_repetitive_track_is_split_in_few_passes(spark, configure, monkeypatch):
    tracks_df = create_published_tracks(
        spark, {"pacing": [(5, 5), (5.1, 5), (5.05, 5.1)] * 141}
    )
    expected = values(simplify_tracks(tracks_df), "*")
    passes = []
    original_materialize = simplify.materialize_counting
    monkeypatch.setattr(
        simplify,
        "materialize_counting",
        lambda df, **kwargs: passes.extend(kwargs)
        or original_materialize(df, **kwargs),
    )
    configure(TASK_ROWS_CONF, 380)
    assert values(simplify_tracks(tracks_df), "*") == expected
    assert len(passes) <= 3


def test_track_chunks_share_endpoints_and_do_not_span_gaps(spark, monkeypatch):
    monkeypatch.setattr(travel, "MOVEMENTS_PER_STRETCH", 3)
    movements = [
        make_movement(hour, [(hour, 0), (hour + 1, 0)])
        for hour in (0, 1, 2, 3, 4, 5, 8)
    ]
    chunks_df = travel.build_track_lines(
        frame(spark, MOVEMENT.published, published(movements)), in_pieces=True
    )
    actual = [
        (track_no, [lon for lon, _ in parse_wkt_rings(wkt)[0]])
        for track_no, wkt in values(chunks_df, "track_no", "wkt")
    ]
    assert actual == [(1, [0, 1, 2]), (1, [2, 3, 4, 5]), (1, [5, 6]), (2, [8, 9])]

"""Tests for stay detection and hourly position interpolation against plain Python references."""

from __future__ import annotations

import itertools
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import globe
from tests.support.tables import at_hour, fix, frame, make_movement, published, values
from trackfence.analytics.frames import interpolate_hourly_positions
from trackfence.analytics.stays import find_stays
from trackfence.model import LOCATION, MOVEMENT
from trackfence.queries.ecology import stay_sites
from trackfence.runtime.limits import TASK_ROWS_CONF


def brute_force_stays(fixes: list[dict], published_ids: set[int]) -> list[tuple]:
    valid_fixes = [row for row in fixes if row.get("status") is None and row["geom"]]
    valid_fixes.sort(
        key=lambda row: (
            row["project_id"],
            row["animal_id"],
            row["fix_date"],
            row["fix_id"],
        )
    )
    stays = []
    for animal_key, rows in itertools.groupby(
        valid_fixes, lambda row: (row["project_id"], row["animal_id"])
    ):
        track, start = list(rows), 0
        coords = [(row["geom"]["lon"], row["geom"]["lat"]) for row in track]
        points = globe.to_unit_vectors(coords)
        while start < len(track):
            end = (
                start
                + np.append(
                    globe.great_circle_distance_m(points[start:], points[start]) > 100,
                    True,
                ).argmax()
            )
            dates = track[start]["fix_date"], track[end - 1]["fix_date"]
            if is_stay := dates[1] - dates[0] >= timedelta(hours=24):
                n_published = sum(
                    row["fix_id"] in published_ids for row in track[start:end]
                )
                anchor_id = track[start]["fix_id"]
                is_ongoing = end == len(track)
                stays.append(
                    (
                        *animal_key,
                        anchor_id,
                        *dates,
                        *coords[start],
                        end - start,
                        n_published,
                        is_ongoing,
                    )
                )
            start = end if is_stay else start + 1
    return sorted(stays)


@pytest.mark.parametrize("task_rows", [25, 250_000])
def test_stays_are_independent_of_task_size(spark, configure, task_rows):
    configure(TASK_ROWS_CONF, task_rows)
    rng, fixes = np.random.default_rng(5), []
    for animal, step_scale_m in {
        "dropped collar": 0,
        "drifting": 14,
        "restless": 60,
    }.items():
        offsets_m = step_scale_m * rng.normal(size=(400, 2)).cumsum(
            axis=0
        ) + rng.normal(0, 10, (400, 2))
        positions = globe.GnomonicProjection((180, 60)).positions(
            offsets_m @ [1, 1j] / globe.RADIUS_M
        )
        hours = (
            rng.choice([0, 1, 2, 3, 6, 30], 400, p=[0.1, 0.3, 0.2, 0.2, 0.17, 0.03])
            .cumsum()
            .tolist()
        )
        for hour, position in zip(hours, positions):
            status = "H" if rng.random() < 0.05 else None
            fixes.append(
                fix(
                    len(fixes),
                    position if rng.random() > 0.05 else None,
                    hour,
                    animal=animal,
                    status=status,
                )
            )
    published_df = frame(spark, LOCATION.published, published(fixes[::3] + fixes[::6]))
    expected = brute_force_stays(fixes, {row["fix_id"] for row in fixes[::3]})
    assert len(expected) > 15
    assert (
        values(find_stays(frame(spark, "locations", fixes), published_df), "*")
        == expected
    )


def test_stays_match_brute_force_on_sample_tables(spark, sample_folder):
    fixes, published_fixes = (
        pq.read_table(f"{sample_folder}/{table}.parquet")
        for table in ("locations", LOCATION.published)
    )
    expected = brute_force_stays(
        fixes.to_pylist(), set(published_fixes["fix_id"].to_pylist())
    )
    assert values(stay_sites(spark, sample_folder), "*") == expected


def test_frames_use_latest_movement_and_do_not_interpolate_across_gaps(spark):
    rows = [
        make_movement(0, [(178, 0), (-178, 0)], end_date=at_hour(4)),
        make_movement(2.5, [(0, 10), (0, 20)], end_date=at_hour(3.5)),
        make_movement(2.5, [(9, 9), (9, 9)], end_date=at_hour(3.5)),
        make_movement(2.5, [(7, 7), (7, 7)], end_date=at_hour(5)),
        make_movement(6, None),
        make_movement(7, end_date=at_hour(7)),
        make_movement(8.0000001, end_date=at_hour(8.9)),
        make_movement(10, [(0, 80), (180, 70)], end_date=at_hour(12)),
    ]
    positions_df = interpolate_hourly_positions(
        frame(spark, MOVEMENT.published, published(rows))
    )
    actual = values(positions_df, "frame_time", "row_id", "lon", "lat")
    expected = {
        0: (1, 178, 0),
        1: (1, 179, 0),
        2: (1, 180, 0),
        3: (2, 0, 15),
        4: (4, 7, 7),
        5: (4, 7, 7),
    }
    expected |= {10: (8, 0, 80), 11: (8, 180, 85), 12: (8, 180, 70)}
    assert [row[:2] for row in actual] == [
        (at_hour(hour), row[0]) for hour, row in expected.items()
    ]
    unit_vectors = (
        globe.to_unit_vectors([row[-2:] for row in rows])
        for rows in (actual, expected.values())
    )
    assert globe.great_circle_distance_m(*unit_vectors).max() < 0.01

"""Tests for physical query plans and for query behaviour on empty tables."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from tests.support.tables import write_tables
from trackfence.queries import boundaries, checks, maps, previews, steps
from trackfence.queries.catalog import get_all_queries
from trackfence.sources import schemas

QUERIES = get_all_queries()
REPORTS = [
    name
    for module in (previews, boundaries, checks)
    for name in vars(module)
    if name in QUERIES
]

# Row counts for the queries that return rows even on empty input: one row per kind or per table.
EXPECTED_REPORT_ROWS = {
    "sync_run": 2,
    "apply_additions": 2,
    "withdraw_opted_out_projects": 2,
    "published_overview": 2,
    "check_constraints": 7,
    "drop_published_tables": 12,
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", [*REPORTS, "published_track_lines", "daily_travel_summary"]
)
def test_reports_use_only_equi_joins_partitioned_windows_and_built_in_functions(
    spark, sample_folder, name
):
    plan = get_executed_plan(QUERIES[name](spark, sample_folder))
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Arrow|Pandas", plan)
    assert not ("Window" in plan and "SinglePartition" in plan)


def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, sample_folder, configure
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    assert re.search(
        r"PushedFilters: \[[^]]*IsNull\(status\)",
        get_executed_plan(previews.locations_to_add(spark, sample_folder)),
    )
    assert "GreaterThan(distance,0.0)" in get_executed_plan(
        previews.movements_to_add(spark, sample_folder)
    )
    assert "geom" not in get_executed_plan(
        checks.qc_locations_per_animal(spark, sample_folder)
    )
    assert "speed" not in get_executed_plan(
        previews.movements_to_remove(spark, sample_folder)
    )


def test_containment_check_does_not_shuffle_fixes(spark, sample_folder):
    shuffle_keys = re.findall(
        r"Exchange \w+artitioning\((\w*)",
        get_executed_plan(boundaries.points_in_boundary(spark, sample_folder)),
    )
    assert shuffle_keys == ["_strip"]


def test_top_n_and_sample_limits_are_applied_before_shuffle(spark, sample_folder):
    assert "TakeOrderedAndProject" in get_executed_plan(
        maps.earliest_movements(spark, sample_folder)
    )
    assert re.search(
        r"WindowGroupLimit \[project_id.* 20, Partial",
        get_executed_plan(maps.sample_map_preview(spark, sample_folder)),
    )


def test_all_jobs_handle_empty_tables(spark, tmp_path):
    folder = write_tables(tmp_path, **dict.fromkeys(schemas.TABLES, ()))
    names = [name for name in QUERIES if name not in vars(steps)]
    with ThreadPoolExecutor(4) as pool:
        row_counts = dict(
            zip(
                names,
                pool.map(
                    lambda name: len(QUERIES[name](spark, folder).collect()), names
                ),
            )
        )
    assert {
        name: count for name, count in row_counts.items() if count
    } == EXPECTED_REPORT_ROWS

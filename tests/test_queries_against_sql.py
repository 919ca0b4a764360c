"""Tests that each query with reference SQL matches the result of running that SQL in DuckDB."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import write_edge_case_tables
from tests.support.compare import assert_same_rows, run_duckdb
from trackfence.operators.constraints import ConstraintError
from trackfence.queries import steps
from trackfence.queries.catalog import get_all_queries, load_duckdb_sql
from trackfence.runtime.limits import BROADCAST_BYTES_CONF, TASK_ROWS_CONF

QUERIES = get_all_queries()
SQL = load_duckdb_sql()

# Thresholds low enough that small test tables trigger the code paths used for very large inputs.
LOW_THRESHOLD_CONF = {
    TASK_ROWS_CONF: "20",
    BROADCAST_BYTES_CONF: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def run_selected_queries(
    request: pytest.FixtureRequest, spark: SparkSession, folder: str
) -> dict[str, Future]:
    """Run the queries of all selected tests that use the calling fixture in a thread pool."""
    names: Sequence[str] = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, folder).toArrow(), QUERIES[name]
            )
            for name in names
        }


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_folder) -> dict[str, Future]:
    return run_selected_queries(request, spark, sample_folder)


@pytest.fixture(scope="module")
def awkward_folder(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_folder) -> Iterator[dict[str, Future]]:
    for key, value in LOW_THRESHOLD_CONF.items():
        spark.conf.set(key, value)
    yield run_selected_queries(request, spark, awkward_folder)
    for key in LOW_THRESHOLD_CONF:
        spark.conf.unset(key)


@pytest.mark.parametrize("name", SQL)
def test_matches_duckdb_on_sample_tables(name, sample_results, sample_folder):
    expected = run_duckdb(SQL[name], sample_folder)
    assert expected.num_rows > 0
    assert_same_rows(sample_results[name].result(), expected)


@pytest.mark.parametrize(
    "name", [name for name in SQL if name not in vars(steps) and name != "sync_run"]
)
def test_matches_duckdb_on_edge_cases_with_low_thresholds(
    name, awkward_results, awkward_folder
):
    assert_same_rows(
        awkward_results[name].result(), run_duckdb(SQL[name], awkward_folder)
    )


def test_sync_run_rejects_edge_case_tables_until_ledger_is_deduplicated(
    spark, tmp_path
):
    folder = write_edge_case_tables(tmp_path)
    with pytest.raises(ConstraintError, match="movement_ledger"):
        QUERIES["sync_run"](spark, folder)

    pq.write_table(
        run_duckdb("SELECT DISTINCT * FROM movement_ledger", folder),
        tmp_path / "movement_ledger.parquet",
    )
    assert_same_rows(
        QUERIES["sync_run"](spark, folder).toArrow(),
        run_duckdb(SQL["sync_run"], folder),
    )

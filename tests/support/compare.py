"""Compare query results against reference DuckDB SQL run on the same tables."""

from __future__ import annotations

import json
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

# Sums and distances need a tolerance because floating-point rounding depends on evaluation order and algorithm.
APPROXIMATE_COLUMNS = {
    "distance_m",
    "total_m",
    "inside_m",
    "distance_7d",
    "mean_speed",
    "max_late_hours",
    "implied",
}
SUM_COLUMNS_BY_MARKER = {"n_movements": {"distance", "duration"}}
MOVEMENT_VALUE_COLUMNS = [
    "duration",
    "distance",
    "speed",
    "lon1",
    "lat1",
    "lon2",
    "lat2",
]


def run_duckdb(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and number formatting in WKT and JSON."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    approx_columns = APPROXIMATE_COLUMNS.union(
        *(SUM_COLUMNS_BY_MARKER.get(name, ()) for name in actual.column_names)
    ) & set(actual.column_names)
    if actual.column_names[4:] == MOVEMENT_VALUE_COLUMNS:
        approx_columns |= {"duration", "distance", "speed"}
    for actual_row, expected_row in zip(
        _sorted_rows(actual, approx_columns), _sorted_rows(expected, approx_columns)
    ):
        for name in approx_columns:
            if expected_row[name] is not None:
                expected_row[name] = pytest.approx(
                    expected_row[name],
                    rel=1e-7,
                    abs=0.01 if name.endswith("_m") else 1e-12,
                )
        assert actual_row == expected_row


def wkt_tokens(text: str) -> list:
    return [
        token if token[0] in "()," or token.isalpha() else float(token)
        for token in re.findall(r"[(),]|[^ (),]+", text)
    ]


def parse_wkt_rings(text: str) -> list[list[tuple[float, float]]]:
    """Return the vertices of each ring in a WKT polygon or multipolygon."""
    return [
        [tuple(map(float, vertex.split())) for vertex in ring.split(",")]
        for ring in re.findall(r"\(([^()]+)\)", text)
    ]


def _sorted_rows(table: pa.Table, approx_columns: set[str]) -> list[dict]:
    parsers = {"wkt": wkt_tokens, "geojson": json.loads, "feature": json.loads}
    sort_columns = [
        name
        for name in table.column_names
        if name not in approx_columns and name not in parsers
    ]
    rows = table.sort_by([(name, "ascending") for name in sort_columns]).to_pylist()
    return [
        {
            name: parsers[name](value) if value and name in parsers else value
            for name, value in row.items()
        }
        for row in rows
    ]

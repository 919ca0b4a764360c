"""Test label formatting, timestamp parsing, WKT and spherical geometry. Malformed inputs are synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Context, Decimal

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column
from pyspark.sql import functions as F

from tests.support import globe
from tests.support.tables import frame, make_movement
from trackfence.functions import sphere
from trackfence.functions.measures import fits_float32, format_label
from trackfence.functions.times import seconds_between, try_parse_time
from trackfence.functions.wkt import line_to_wkt, parse_vertices, try_parse_vertices


def evaluate(spark, expression: Column, **columns) -> list:
    return (
        spark.createDataFrame(pa.table(columns))
        .select(expression)
        .toArrow()[0]
        .to_pylist()
    )


def reference_label(value: np.float32) -> str:
    six_digits = Context(prec=6, rounding=ROUND_HALF_EVEN).plus(Decimal(float(value)))
    tenths = six_digits.quantize(
        Decimal("0.1"), context=Context(prec=60, rounding=ROUND_HALF_UP)
    )
    return f"{tenths:f}" if tenths else "0.0"


def test_formats_labels_for_known_values(spark):
    labels = {
        24.0: "24.0",
        12.345: "12.3",
        0.456: "0.5",
        0.04: "0.0",
        -0.04: "0.0",
        0.25: "0.3",
        -0.25: "-0.3",
        0.35: "0.4",
        1.15: "1.2",
        1234.549: "1234.6",
        20000.25: "20000.2",
        123456.7: "123457.0",
        999999.5: "1000000.0",
        1234565.0: "1234560.0",
        1e10: "10000000000.0",
        None: None,
        float("inf"): "Infinity",
        float("nan"): "NaN",
    }
    assert evaluate(spark, format_label("x"), x=list(labels)) == list(labels.values())


def test_labels_match_exact_decimal_arithmetic(spark):
    rng = np.random.default_rng(1)
    random_floats = rng.integers(0, 0x7F800000, 20_000, dtype=np.uint32).view(
        np.float32
    )
    ties = (rng.integers(10**5, 10**6, 20_000) + 0.5) * 10.0 ** rng.integers(
        -7, 33, 20_000
    )
    base_values = np.concatenate(
        [random_floats, ties, np.arange(4000) / 20, 10.0 ** np.arange(-3, 39)]
    ).astype(np.float32)
    floats = np.concatenate(
        [
            base_values,
            -np.nextafter(base_values, np.float32(0)),
            np.nextafter(base_values, np.float32(3e38)),
        ]
    )
    assert evaluate(spark, format_label("x"), x=floats) == [
        reference_label(value) for value in floats
    ]


def test_fits_float32_accepts_only_finite_values_in_range(spark):
    measures = [0.0, -3.4e38, 3.5e38, float("inf"), float("nan"), None]
    assert evaluate(spark, fits_float32("x"), x=measures) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_timestamps_are_parsed_strictly_and_truncated_to_microseconds(spark):
    valid = {
        "2015-05-27 23:30:45.0000000": datetime(2015, 5, 27, 23, 30, 45),
        "2022-03-13 02:30:00": datetime(2022, 3, 13, 2, 30),
        "2020-02-29 23:59:59.9999999": datetime(2020, 2, 29, 23, 59, 59, 999999),
        "0001-01-01 00:00:00.5": datetime(1, 1, 1, 0, 0, 0, 500000),
        "1582-10-10 12:00:00": datetime(1582, 10, 10, 12),
    }
    invalid = [
        None,
        "",
        "2021-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2021-13-01 00:00:00",
        "2021-01-01",
        "1/2/2021 11:00",
    ]
    invalid += [
        f"2021-01-01{suffix}"
        for suffix in (
            "T00:00:00",
            " 24:00:00",
            " 00:00:60",
            " 00:00:00.",
            " 00:00:00.12345678",
        )
    ]
    invalid += [
        " 2021-01-01 00:00:00",
        "2021-01-01 00:00:00\n",
        "2021-01-01 00:00:00Z",
        "２０２１-01-01 00:00:00",
    ]
    assert evaluate(spark, try_parse_time("x"), x=[*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_seconds_between_ignores_daylight_saving(spark):
    times = {"a": [datetime(2022, 3, 13, 1)], "b": [datetime(2022, 3, 13, 4, 0, 0, 1)]}
    assert evaluate(spark, F.expr(seconds_between("a", "b")), **times) == [10800.000001]


def test_wkt_parser_accepts_case_whitespace_and_number_format_variants(spark):
    wkt_strings = [
        "LINESTRING (1 2, -3 40)",
        "linestring(1 2,-3 40)",
        "  LineString  ( +1.  2.0 ,  -.3E1  4e+1 ) ",
    ]
    assert (
        evaluate(spark, try_parse_vertices("x"), x=wkt_strings)
        == [[{"lon": 1, "lat": 2}, {"lon": -3, "lat": 40}]] * 3
    )


def test_try_parse_vertices_returns_null_unless_valid_2d_linestring(spark):
    invalid_coords = [
        "1 2",
        "1 2, 3",
        "1 2 3, 4 5 6",
        "1 2, NaN NaN",
        "1 2, 181 0",
        "1 2, 0 -91",
        "1 2, 1e999 0",
        "1 2, 3 4,",
        "1d 2, 3 4",
    ]
    wkt_strings = [
        None,
        "",
        "LINESTRING EMPTY",
        "POINT (1 2)",
        "LINESTRING (1 2, 3 4",
        "LINESTRING Z (1 2, 3 4)",
        "LINESTRING (1 2, 3 4)x",
    ]
    wkt_strings += [f"LINESTRING ({coords})" for coords in invalid_coords]
    assert evaluate(spark, try_parse_vertices("x"), x=wkt_strings) == [None] * len(
        wkt_strings
    )


def test_parse_vertices_raises_on_malformed_wkt_but_not_on_null(spark):
    assert evaluate(spark, parse_vertices("x"), x=pa.array([None], pa.string())) == [
        None
    ]
    with pytest.raises(SparkRuntimeException, match="malformed WKT"):
        spark.createDataFrame(pa.table({"x": ["LINESTRING (1 2"]})).select(
            parse_vertices("x")
        ).collect()


def test_parses_all_vertices_of_large_linestring(spark):
    wkt = "LINESTRING (" + ", ".join(f"{i / 1000} 1" for i in range(100_000)) + ")"
    assert evaluate(spark, F.size(try_parse_vertices("x")), x=[wkt]) == [100_000]


@settings(max_examples=10, deadline=None, database=None)
@given(
    lines=st.lists(
        st.lists(st.tuples(st.floats(-180, 180), st.floats(-90, 90)), min_size=2),
        min_size=20,
    )
)
def test_wkt_round_trip_is_exact(spark, lines):
    wkt_df = frame(
        spark, "movements", [make_movement(0, points) for points in lines]
    ).select(line_to_wkt().alias("wkt"))
    assert [
        [tuple(vertex) for vertex in row[0]]
        for row in wkt_df.select(parse_vertices("wkt")).collect()
    ] == lines


def test_distance_bearing_and_destination_match_vector_reference(spark):
    rng = np.random.default_rng(2)
    starts, ends = (
        np.array(globe.positions(rng.normal(size=(200, 3)))) for _ in range(2)
    )
    columns = {
        "x1": starts[:, 0],
        "y1": starts[:, 1],
        "x2": ends[:, 0],
        "y2": ends[:, 1],
    }
    a = sphere.Position("x1", "y1")
    b = sphere.Position("x2", "y2")
    distance_m = sphere.distance_m(a, b)
    bearing_rad = f"radians({sphere.bearing(a, b)})"
    destination = sphere.destination(
        a, f"{distance_m} * sin({bearing_rad})", f"{distance_m} * cos({bearing_rad})"
    )

    assert evaluate(spark, F.expr(distance_m), **columns) == pytest.approx(
        globe.great_circle_distance_m(
            globe.to_unit_vectors(starts), globe.to_unit_vectors(ends)
        )
    )
    assert (
        max(evaluate(spark, F.expr(sphere.distance_m(destination, b)), **columns))
        < 1e-3
    )

"""Validate and format durations, distances and speeds for storage and display on the map."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackfence.functions.binding import let


def fits_float32(measure: str) -> Column:
    """Check that a measure is non-null and still finite after casting to float32."""
    return F.expr(
        f"coalesce(abs(CAST({measure} AS FLOAT)) < CAST('Infinity' AS FLOAT), false)"
    )


def format_label(measure: str) -> Column:
    """Format a measure as a display label in fixed-point notation with exactly one decimal place.

    The float32 value is first rounded to six significant digits (ties to even) to remove the error
    from downcasting, then to one decimal place (ties away from zero). So 0.35 formats as ``0.4`` although
    the nearest float is 0.34999999. A float times a power of ten up to 10^7 is exact as a double,
    so scaling preserves ties.
    """
    tenths = "sign(value) * floor(rint(abs(value) * pow(10, decimals)) * 10 / pow(10, decimals) + 0.5D)"
    leading_digits = "CAST(rint(value / pow(10, -decimals)) AS BIGINT)"
    label_sql = f"""
        CASE
            WHEN abs(value) < 1e6 THEN CAST(CAST({tenths} AS INT) * 0.1 AS STRING)
            WHEN abs(value) < 1e39 THEN concat({leading_digits}, repeat('0', CAST(-decimals AS INT)), '.0')
            ELSE CAST(value AS STRING)
        END
    """
    decimals = "5 - floor(log10(greatest(abs(value), 0.01D)))"
    return F.expr(
        let(
            "value",
            f"CAST(CAST({measure} AS FLOAT) AS DOUBLE)",
            let("decimals", decimals, label_sql),
        )
    )

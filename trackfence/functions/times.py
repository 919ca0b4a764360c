"""Helpers for TIMESTAMP_NTZ values. All are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
MIN_TIMESTAMP = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,7})?\z"


def try_parse_time(col_name: str) -> Column:
    """Parse ``YYYY-MM-DD hh:mm:ss`` with up to seven fractional digits, truncating to microseconds.

    Returns null for any other format and for invalid calendar dates.
    """
    column = F.col(col_name)
    return F.when(column.rlike(_TIMESTAMP_PATTERN), column.try_cast("timestamp_ntz"))


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the elapsed seconds from ``start`` to ``end``, including fractional seconds."""
    return f"CAST(CAST({end} - {start} AS DECIMAL(18, 6)) AS DOUBLE)"


def whole_seconds(timestamp: str) -> str:
    """Return SQL for the whole seconds from 0001-01-01 00:00:00 to ``timestamp``."""
    return f"CAST({timestamp} - {MIN_TIMESTAMP} AS BIGINT)"

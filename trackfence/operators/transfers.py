"""Validate and parse transfers: rows received as text for loading into the published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.functions.geometry import is_on_globe, line, point
from trackfence.functions.measures import fits_float32
from trackfence.functions.times import try_parse_time
from trackfence.functions.wkt import try_parse_vertices
from trackfence.model import ANIMAL_KEY, LOCATION, MEASURES, RecordKind
from trackfence.operators.ledger import mark_tracked
from trackfence.operators.skew import join_key_summary


def convert_transfers(transfers: DataFrame, kind: RecordKind) -> DataFrame:
    """Deduplicate one kind's transfers by ``transfer_id`` and convert them to the columns of its source table.

    ``fault`` names the first validation check that the row fails, or is null. For an invalid row, ``sent``
    holds the raw input.
    """
    deduplicated = transfers.filter(F.col("kind") == kind.name).dropDuplicates(
        ["transfer_id"]
    )
    with_original = deduplicated.selectExpr("*", "struct(*) AS sent")
    converted = (
        _convert_locations(with_original)
        if kind is LOCATION
        else _convert_movements(with_original)
    )
    return converted.withColumn("sent", F.expr("IF(fault IS NULL, NULL, sent)"))


def assign_outcomes(
    converted: DataFrame, kind: RecordKind, ledger: DataFrame
) -> DataFrame:
    """Replace ``fault`` with ``outcome``, which for valid rows is ``tracked``, ``repeat`` or ``loaded``.

    Among valid rows that share an untracked key, the one with the lowest ``transfer_id`` is loaded.
    """
    valid_rows = converted.filter("fault IS NULL").drop("fault")
    key_summary = mark_tracked(
        valid_rows.groupBy(*kind.key).agg(F.min("transfer_id").alias("first_id")),
        kind,
        ledger,
    )
    outcome = "CASE WHEN tracked THEN 'tracked' WHEN transfer_id = first_id THEN 'loaded' ELSE 'repeat' END"
    return (
        join_key_summary(valid_rows, key_summary, kind.key)
        .selectExpr(*valid_rows.columns, f"{outcome} AS outcome")
        .unionByName(
            converted.filter("fault IS NOT NULL").withColumnRenamed("fault", "outcome")
        )
    )


def _convert_locations(transfers: DataFrame) -> DataFrame:
    error_code = (
        F.when(
            F.expr("project_id IS NULL OR animal_id IS NULL OR fix_id IS NULL"),
            "bad_key",
        )
        .when(F.isnull("fix_date"), "bad_time")
        .when(~is_on_globe(F.col("lon"), F.col("lat")), "bad_point")
    )
    return transfers.withColumn("fix_date", try_parse_time("fix_date")).select(
        "transfer_id",
        *ANIMAL_KEY,
        "fix_id",
        "fix_date",
        point("lon", "lat").alias("geom"),
        error_code.alias("fault"),
        "sent",
    )


def _convert_movements(transfers: DataFrame) -> DataFrame:
    date_cols = ["start_date", "end_date"]
    error_code = (
        F.when(F.expr("project_id IS NULL OR animal_id IS NULL"), "bad_key")
        .when(F.expr("start_date IS NULL OR end_date IS NULL"), "bad_time")
        .when(
            ~(
                fits_float32("duration")
                & fits_float32("distance")
                & fits_float32("speed")
            ),
            "bad_measure",
        )
        .when(F.isnull("coords"), "bad_line")
    )
    parsed_cols = {name: try_parse_time(name) for name in date_cols} | {
        "coords": try_parse_vertices("wkt")
    }
    return transfers.withColumns(parsed_cols).select(
        "transfer_id",
        *ANIMAL_KEY,
        *date_cols,
        *MEASURES,
        line("coords").alias("geom"),
        error_code.alias("fault"),
        "sent",
    )

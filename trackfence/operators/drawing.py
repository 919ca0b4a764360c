"""Derive movements from fixes, so that no movement references a hidden or deleted fix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.functions.geometry import line
from trackfence.functions.sphere import Position, distance_m
from trackfence.functions.times import seconds_between
from trackfence.model import ANIMAL_KEY, MEASURES, MOVEMENT_KEY
from trackfence.operators.rules import VISIBLE
from trackfence.operators.tracks import TrackWindow, nearest_non_null


def derive_movements(locations: DataFrame) -> DataFrame:
    """Return one movement per pair of consecutive visible fixes of an animal, in the source schema.

    Fixes with the same timestamp are deduplicated by keeping the smallest id. If either endpoint is null,
    the line, distance and speed are null.
    """
    deduplicated_fixes = (
        locations.filter(VISIBLE)
        .groupBy(*ANIMAL_KEY, "fix_date")
        .agg(F.min_by("geom", "fix_id").alias("geom"))
    )
    start = Position.of("before.geom")
    end = Position.of("geom")
    return (
        TrackWindow.of(deduplicated_fixes, ["fix_date"], derived_from=locations)
        .with_earlier(before=nearest_non_null("struct(fix_date, geom)"))
        .rows.filter("before IS NOT NULL")
        .selectExpr(
            *ANIMAL_KEY,
            "before.fix_date AS start_date",
            "fix_date AS end_date",
            f"{seconds_between('before.fix_date', 'fix_date')} / 3600 AS duration",
            f"{distance_m(start, end)} AS distance",
            f"IF(before.geom IS NULL OR geom IS NULL, NULL, array({start.struct()}, {end.struct()})) AS coords",
        )
        .withColumns(
            {"speed": F.col("distance") / F.col("duration"), "geom": line("coords")}
        )
        .select(*MOVEMENT_KEY, *MEASURES, "geom")
    )

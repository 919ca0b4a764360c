"""Resample published tracks to hourly positions for an animated map."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackfence.functions.geometry import first_vertex, last_vertex
from trackfence.functions.sphere import (
    Position,
    Vector,
    vector_to_position,
    unit_vector,
)
from trackfence.functions.times import MIN_TIMESTAMP, seconds_between, whole_seconds
from trackfence.model import ANIMAL_KEY, STEP_ORDER

_A, _B = Vector.of("a"), Vector.of("b")


def interpolate_hourly_positions(published_movements: DataFrame) -> DataFrame:
    """Interpolate each animal's position at every full hour covered by one of its published movements.

    Interpolation follows the great circle at constant speed. If movements overlap, the latest start takes precedence,
    then the earliest end, then the lowest ``row_id``. Spark applies this top-1 filter within each task before the
    shuffle, and no task holds a whole track. Uncovered hours produce no row, so withheld data is never interpolated.
    """
    hour_bounds = ", ".join(
        f"{whole_seconds(time_col)} DIV 3600" for time_col in STEP_ORDER
    )
    candidates = (
        published_movements.filter("geom IS NOT NULL AND end_date > start_date")
        .selectExpr(
            "row_id",
            *ANIMAL_KEY,
            *STEP_ORDER,
            f"{first_vertex()} AS tail",
            f"{last_vertex()} AS head",
        )
        .selectExpr("*", f"explode(sequence({hour_bounds})) AS hour")
        .selectExpr(
            "* EXCEPT (hour)", f"{MIN_TIMESTAMP} + hour * INTERVAL 1 HOUR AS frame_time"
        )
        .filter("frame_time >= start_date")
    )
    rank_window = Window.partitionBy(*ANIMAL_KEY, "frame_time").orderBy(
        F.desc("start_date"), "end_date", "row_id"
    )
    endpoint_exprs = (
        f"{unit_vector(Position.of(vertex)).struct()} AS {name}"
        for name, vertex in (("a", "tail"), ("b", "head"))
    )
    interpolated = Vector(
        *(
            f"(sin((1 - share) * angle) * {a} + sin(share * angle) * {b})"
            for a, b in zip(_A, _B)
        )
    )
    return (
        candidates.withColumn("rank", F.row_number().over(rank_window))
        .filter("rank = 1")
        .selectExpr(
            "*",
            *endpoint_exprs,
            f"{seconds_between('start_date', 'frame_time')} / {seconds_between(*STEP_ORDER)} share",
        )
        .selectExpr("*", f"atan2({_A.cross(_B).norm()}, {_A.dot(_B)}) AS angle")
        .selectExpr(
            "*",
            f"IF(angle * share = 0, tail, {vector_to_position(interpolated).struct()}) AS place",
        )
        .select(*ANIMAL_KEY, "frame_time", "row_id", "place.*")
    )

"""Compute distances, speeds and continuous track lines from the published movements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackfence.functions.geometry import first_vertex, last_vertex
from trackfence.functions.wkt import vertex_to_wkt
from trackfence.model import ANIMAL_KEY, MEASURES, MOVEMENT, STEP_ORDER
from trackfence.operators.publishing import deduplicate_published
from trackfence.operators.tracks import TrackWindow, nearest_non_null

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

MOVEMENTS_PER_STRETCH = 4096


def compute_daily_travel(published_movements: DataFrame) -> DataFrame:
    """Return each animal's daily distance and speed, and its rolling 7-day distance."""
    daily_totals = (
        deduplicate_published(published_movements, MOVEMENT)
        .groupBy(*ANIMAL_KEY, F.expr("CAST(start_date AS DATE) AS travel_date"))
        .agg(
            F.expr("count(*) AS n_movements"),
            F.expr("sum(distance) AS distance"),
            F.expr("sum(duration) AS duration"),
            F.expr(
                "IF(sum(duration) > 0, sum(distance) / sum(duration), NULL) AS mean_speed"
            ),
            F.expr("max(speed) AS max_speed"),
        )
    )
    # Each window partition holds one row per calendar day, regardless of the animal's movement count.
    rolling_window = (
        Window.partitionBy(*ANIMAL_KEY)
        .orderBy(F.unix_date("travel_date"))
        .rangeBetween(-6, 0)
    )
    return daily_totals.withColumn(
        "distance_7d", F.sum("distance").over(rolling_window)
    )


def estimate_measure_percentiles(
    published_movements: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of each measure per project, using mergeable quantile sketches of bounded size."""
    quantiles = (
        f"array({', '.join(f'{percentile / 100}D' for percentile in percentiles)})"
    )
    agg_exprs = [
        F.expr(
            f"percentile_approx({name}, {quantiles}, {PERCENTILE_ACCURACY}) AS {name}"
        )
        for name in MEASURES
    ]
    summaries = published_movements.groupBy("project_id").agg(
        F.count("*").alias("n_rows"), *agg_exprs
    )
    return (
        summaries.unpivot(["project_id", "n_rows"], MEASURES, "measure", "estimates")
        .selectExpr(
            "*",
            f"inline(arrays_zip(array({', '.join(map(str, percentiles))}), estimates)) AS (pct, estimate)",
        )
        .select("project_id", "measure", "pct", "n_rows", "estimate")
    )


def build_track_lines(
    published_movements: DataFrame, in_pieces: bool = False
) -> DataFrame:
    """Concatenate movements that start when the previous one ends into numbered WKT linestrings.

    A gap left by withheld movements ends the line, so it is never drawn across. The WKT is assembled in
    chunks of bounded size (``stretch``), which are then merged into one row per line. With ``in_pieces``,
    each chunk is returned as a separate linestring instead, so no value grows with the length of a track.
    """
    movements = published_movements.filter("geom IS NOT NULL").selectExpr(
        "row_id",
        *MOVEMENT.key,
        "distance",
        f"{first_vertex()} AS tail",
        f"{last_vertex()} AS head",
    )
    is_track_start = "NOT (start_date <=> previous_end)"
    is_linestring_start = (
        f"{is_track_start} OR ({in_pieces} AND place % {MOVEMENTS_PER_STRETCH} = 0)"
    )
    wkt_fragment = f"concat_ws(', ', IF({is_linestring_start}, {vertex_to_wkt('tail')}, NULL), {vertex_to_wkt('head')})"
    numbered_movements = (
        TrackWindow.of(
            deduplicate_published(movements, MOVEMENT),
            STEP_ORDER,
            derived_from=published_movements,
        )
        .with_earlier(previous_end=nearest_non_null("end_date"))
        .with_count("track_no", is_track_start)
        .with_count("place")
        .rows.selectExpr(
            "*",
            f"{wkt_fragment} AS text",
            "1L AS n_movements",
            f"place DIV {MOVEMENTS_PER_STRETCH} AS stretch",
        )
    )
    chunks = _merge_line_parts(numbered_movements, [*ANIMAL_KEY, "track_no", "stretch"])
    return (
        chunks if in_pieces else _merge_line_parts(chunks, [*ANIMAL_KEY, "track_no"])
    ).selectExpr(
        *ANIMAL_KEY,
        "CAST(track_no AS INT) AS track_no",
        *STEP_ORDER,
        "n_movements",
        "distance",
        "concat('LINESTRING (', text, ')') AS wkt",
    )


def _merge_line_parts(parts: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Merge each group's line parts in ``place`` order into one row, keeping the columns needed to merge again."""
    return parts.groupBy(*group_keys).agg(
        F.expr("min_by(start_date, place) AS start_date"),
        F.expr("max_by(end_date, place) AS end_date"),
        F.expr("sum(n_movements) AS n_movements"),
        F.expr("sum(distance) AS distance"),
        F.expr(
            "array_join(sort_array(collect_list(struct(place, text))).text, ', ') AS text"
        ),
        F.expr("min(place) AS place"),
    )

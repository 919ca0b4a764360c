"""Audits for issues that a sync cannot detect because it compares only keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.functions.measures import format_label
from trackfence.functions.sphere import length_m
from trackfence.functions.times import seconds_between
from trackfence.model import (
    ANIMAL_KEY,
    LABEL_COLUMN_BY_MEASURE,
    LOCATION,
    MEASURES,
    MOVEMENT,
    MOVEMENT_KEY,
    RecordKind,
)
from trackfence.operators.geofence import EVICTED, Geofence
from trackfence.operators.ledger import mark_tracked
from trackfence.operators.publishing import to_published_layout
from trackfence.operators.rules import HIDDEN, VISIBLE, apply_geofence, mark_opted_in
from trackfence.operators.skew import join_key_summary
from trackfence.operators.tallies import count_by_conditions
from trackfence.operators.tracks import TrackWindow, running_max, nearest_non_null


def find_stale_labels(published_movements: DataFrame) -> DataFrame:
    """Return one row for each stored label that differs from the label recomputed from its measure."""
    labels = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.col(label_column).alias("stored_label"),
            F.col(measure).alias("value"),
        )
        for measure, label_column in LABEL_COLUMN_BY_MEASURE.items()
    ]
    return (
        published_movements.select("row_id", F.inline(F.array(*labels)))
        .select(
            "row_id",
            "measure",
            "stored_label",
            format_label("value").alias("expected_label"),
        )
        .filter("stored_label != expected_label")
    )


def find_stale_movements(
    published_movements: DataFrame, movements: DataFrame
) -> DataFrame:
    """Return one row for each ``field`` in which a published movement differs from its source row.

    A sync treats movements as immutable, so it does not detect edits on either side.
    """
    fields = [*MEASURES, "geom"]
    source = to_published_layout(movements, MOVEMENT).select(
        *MOVEMENT_KEY, F.struct(*fields).alias("source")
    )
    comparisons = ", ".join(f"('{name}', {name} <=> source.{name})" for name in fields)
    return (
        published_movements.join(source, MOVEMENT_KEY)
        .selectExpr(
            "row_id", *MOVEMENT_KEY, f"inline(array({comparisons})) AS (field, is_same)"
        )
        .filter("NOT is_same")
        .drop("is_same")
    )


def find_implausible_measures(
    movements: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Return one row for each source measure that differs from the value derived from the movement.

    Duration is derived from the dates, distance from the line, and speed from the stored distance and duration.
    On top of the relative ``tolerance``, an absolute error of 0.1 is allowed, matching the label precision.
    """
    implied_exprs = {
        "duration": f"{seconds_between('start_date', 'end_date')} / 3600",
        "distance": length_m("geom.coords"),
        "speed": "try_divide(distance, duration)",
    }
    stack_args = ", ".join(
        f"'{measure}', {measure}, {expr}" for measure, expr in implied_exprs.items()
    )
    unpivoted = movements.selectExpr(
        *MOVEMENT_KEY,
        f"stack({len(implied_exprs)}, {stack_args}) AS (measure, stored, implied)",
    )
    return unpivoted.filter(f"abs(stored - implied) > {tolerance} * abs(implied) + 0.1")


def find_exposed_rows(
    kind: RecordKind,
    published: DataFrame,
    source: DataFrame,
    ledger: DataFrame,
    geofence: Geofence,
    projects: DataFrame,
) -> DataFrame:
    """Return the published rows that should not be on the map, based on their published project and geometry.

    ``reason`` is ``not_opted_in``, ``deleted``, ``hidden`` or ``outside``. Rows that are not ``tracked``
    will never be retracted by a sync.
    """
    source_keys = source.selectExpr(
        *kind.key, f"{HIDDEN if kind is LOCATION else 'false'} AS hidden"
    )
    # Join source and ledger first, leaving one skewed join for Spark to split if a key has many duplicates.
    key_status = mark_tracked(source_keys, kind, ledger, "full")
    reason_expr = f"""
        CASE
            WHEN NOT opted_in THEN 'not_opted_in'
            WHEN hidden IS NULL THEN 'deleted'
            WHEN hidden THEN 'hidden'
            WHEN {EVICTED} THEN 'outside'
        END
    """
    return (
        mark_opted_in(apply_geofence(published, kind, geofence), projects)
        .join(key_status, kind.key, "left")
        .selectExpr(
            "row_id",
            "project_id",
            f"{reason_expr} AS reason",
            "tracked <=> true AS tracked",
        )
        .filter("reason IS NOT NULL")
    )


def find_endpoints_at_hidden_fixes(
    published_movements: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return published line endpoints at timestamps where all of the animal's fixes are hidden, with the first such fix."""
    join_key = [*ANIMAL_KEY, "fix_date"]
    hidden_timestamps = (
        locations.groupBy(*join_key)
        .agg(
            F.min("fix_id").alias("fix_id"), F.expr(f"bool_and({HIDDEN}) AS all_hidden")
        )
        .filter("all_hidden")
        .join(locations.filter(HIDDEN).select("fix_id", "status"), "fix_id")
    )
    endpoints = published_movements.filter("geom IS NOT NULL").selectExpr(
        "row_id",
        *ANIMAL_KEY,
        "stack(2, 'start', start_date, 'end', end_date) AS (line_end, fix_date)",
    )
    return join_key_summary(endpoints, hidden_timestamps, join_key).select(
        "row_id", "line_end", "fix_id", "status"
    )


def find_late_arriving_fixes(locations: DataFrame, ledger: DataFrame) -> DataFrame:
    """Summarize, per animal, the fixes that arrived after a newer fix. A date-based incremental load would miss them."""
    fixes = locations.select(*ANIMAL_KEY, "fix_id", "fix_date")
    late_fixes = (
        TrackWindow.of(fixes, order=["fix_id"])
        .with_earlier(newest=running_max("fix_date"))
        .rows.filter("newest > fix_date")
    )
    lateness_stats = (
        mark_tracked(late_fixes, LOCATION, ledger)
        .groupBy(*ANIMAL_KEY)
        .agg(
            F.expr("count(*) AS n_late"),
            F.expr("count_if(NOT tracked) AS n_late_untracked"),
            F.expr(
                f"max({seconds_between('fix_date', 'newest')}) / 3600 AS max_late_hours"
            ),
        )
    )
    return (
        count_by_conditions(fixes, ANIMAL_KEY, n_fixes="true")
        .join(lateness_stats, ANIMAL_KEY, "left")
        .fillna(0, ["n_late", "n_late_untracked"])
    )


def find_movement_mismatches(locations: DataFrame, movements: DataFrame) -> DataFrame:
    """Return the keys that differ between the source movements and those derived from consecutive visible fixes.

    ``problem`` is ``missing`` if the key is absent from the source movements, or ``unexpected`` if it is only there.
    """
    visible_fixes = locations.filter(VISIBLE).selectExpr(
        *ANIMAL_KEY, "fix_date AS end_date"
    )
    expected = (
        TrackWindow.of(
            visible_fixes.distinct(), order=["end_date"], derived_from=visible_fixes
        )
        .with_earlier(start_date=nearest_non_null("end_date"))
        .rows.filter("start_date IS NOT NULL")
    )
    return (
        expected.selectExpr(*MOVEMENT_KEY, "true AS expected")
        .join(
            movements.selectExpr(*MOVEMENT_KEY, "true AS present"), MOVEMENT_KEY, "full"
        )
        .filter("expected IS NULL OR present IS NULL")
        .selectExpr(*MOVEMENT_KEY, "IF(expected, 'missing', 'unexpected') AS problem")
    )

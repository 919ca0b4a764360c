"""Spatial analysis of tracks against project boundaries, including the impact of boundary changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.model import ANIMAL_KEY, RecordKind
from trackfence.operators.geofence import Geofence
from trackfence.operators.rules import (
    RULES,
    VISIBLE,
    apply_geofence,
    classify_fixes_by_side,
)
from trackfence.operators.tallies import count_by_conditions
from trackfence.operators.tracks import TrackWindow, nearest_non_null


def compare_edge_models(
    df: DataFrame, kind: RecordKind, spherical: Geofence, planar: Geofence
) -> DataFrame:
    """Count rows per project by containment under spherical and planar edges, skipping rows that cannot be tested."""
    spherical_df = apply_geofence(df, kind, spherical).selectExpr(
        "project_id", "geom", "contained AS spherical"
    )
    return count_by_conditions(
        apply_geofence(spherical_df.filter("spherical IS NOT NULL"), kind, planar),
        ["project_id"],
        n_both="spherical AND contained",
        n_spherical_only="spherical AND NOT contained",
        n_planar_only="contained AND NOT spherical",
        n_neither="NOT spherical AND NOT contained",
    )


def compute_boundary_change_impact(
    df: DataFrame, kind: RecordKind, current: Geofence, proposed: Geofence
) -> DataFrame:
    """Count the rows that each project's proposed boundary would keep, withhold and release."""
    rules = RULES[kind]
    projects = proposed.boundaries.select("project_id")
    candidates = df.filter(rules.candidate).join(projects, "project_id", "left_semi")
    baseline_df = apply_geofence(candidates, kind, current).selectExpr(
        "project_id", "geom", f"{rules.passes} AS before"
    )
    counts = count_by_conditions(
        apply_geofence(baseline_df, kind, proposed).selectExpr(
            "project_id", "before", f"{rules.passes} AS after"
        ),
        ["project_id"],
        n_kept="before AND after",
        n_withheld="before AND NOT after",
        n_released="after AND NOT before",
        n_neither="NOT before AND NOT after",
    )
    return projects.join(counts, "project_id", "left").fillna(0)


def find_points_near_border(
    df: DataFrame, geofence: Geofence, margin_m: float = 500
) -> DataFrame:
    """Return points within ``margin_m`` of their project's border, on either side, with their ``distance_m``."""
    distances_df = geofence.measure_border(df, margin_m)
    return distances_df.filter("border_m IS NOT NULL").selectExpr(
        *df.columns, "border_m AS distance_m"
    )


def count_visits_to_other_areas(locations: DataFrame, geofence: Geofence) -> DataFrame:
    """Count each animal's visible fixes inside each other project's area, with the first and last fix dates."""
    return (
        geofence.areas_containing(locations.filter(VISIBLE))
        .filter("area_project_id != project_id")
        .groupBy(*ANIMAL_KEY, "area_project_id")
        .agg(
            F.count("*").alias("n_fixes"),
            F.min("fix_date").alias("first_fix_date"),
            F.max("fix_date").alias("last_fix_date"),
        )
    )


def find_excursions(locations: DataFrame, geofence: Geofence) -> DataFrame:
    """Return one row per maximal run of an animal's consecutive visible fixes outside its project's area.

    All fixes of an excursion, including the one where the animal returns, share the same preceding inside fix,
    so that fix's ID is used as the grouping key.
    """
    fixes = (
        TrackWindow.of(
            classify_fixes_by_side(locations, geofence), derived_from=locations
        )
        .with_earlier(
            left_from=nearest_non_null("IF(inside, fix_id, NULL)"),
            was_inside=nearest_non_null("inside"),
        )
        .rows
    )
    return (
        fixes.filter("NOT inside OR NOT was_inside")
        .groupBy(*ANIMAL_KEY, "left_from")
        .agg(
            F.expr("min(struct(fix_date, fix_id)).fix_id AS first_fix_id"),
            F.expr("min(fix_date) AS left_at"),
            F.expr("max(fix_date) FILTER (WHERE NOT inside) AS last_outside_at"),
            F.expr("max(fix_date) FILTER (WHERE inside) AS returned_at"),
            F.expr("count_if(NOT inside) AS n_fixes"),
        )
        .drop("left_from")
    )


def compute_monthly_distance_inside(
    movements: DataFrame, geofence: Geofence
) -> DataFrame:
    """Sum the total distance and the distance inside the project's area per animal and month."""
    return (
        geofence.clip_lines(movements)
        .filter("total_m IS NOT NULL")
        .groupBy(*ANIMAL_KEY, F.trunc("start_date", "month").alias("month_start"))
        .agg(
            F.expr("count(*) AS n_movements"),
            F.expr("sum(total_m) AS total_m"),
            F.expr("least(sum(inside_m), sum(total_m)) AS inside_m"),
        )
    )

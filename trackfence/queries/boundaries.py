"""Spatial queries on tracks and project boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackfence.analytics import boundaries
from trackfence.model import LOCATION, MOVEMENT_KEY
from trackfence.operators.geofence import Geofence
from trackfence.queries.inputs import Folder, union_kinds, open_source_for_read


def points_in_boundary(spark: SparkSession, folder: Folder) -> DataFrame:
    """Test every fix against its project's boundary."""
    tables = open_source_for_read(spark, folder)
    geofenced = Geofence(tables["boundaries"]).test_points(tables["locations"])
    return geofenced.selectExpr("fix_id", "project_id", "fence", "contained AS inside")


def lines_in_boundary(spark: SparkSession, folder: Folder) -> DataFrame:
    """Test whether each movement is fully contained in its project's boundary, and count the endpoints inside."""
    tables = open_source_for_read(spark, folder)
    geofenced = Geofence(tables["boundaries"]).test_lines(
        tables["movements"], count_ends=True
    )
    return geofenced.select(*MOVEMENT_KEY, "contained", "ends_inside")


def planar_edge_comparison(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count, per project, the containment results that match and differ between planar and great-circle edges."""
    tables = open_source_for_read(spark, folder)
    spherical, planar = (
        Geofence(tables["boundaries"], edge_model)
        for edge_model in ("spherical", "planar")
    )
    return union_kinds(
        spark,
        lambda kind: boundaries.compare_edge_models(
            tables[kind.source], kind, spherical, planar
        ),
    )


def boundary_change_impact(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count the fixes and movements that each draft boundary would keep, withhold and release."""
    tables = open_source_for_read(spark, folder)
    current = Geofence(tables["boundaries"])
    proposed = Geofence(tables["boundary_drafts"])
    impact = union_kinds(
        spark,
        lambda kind: boundaries.compute_boundary_change_impact(
            tables[kind.source], kind, current, proposed
        ),
    )
    return impact.select(
        "project_id", "kind", "n_kept", "n_withheld", "n_released", "n_neither"
    )


def near_border_locations(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the published fixes within 500 metres of their project's border."""
    tables = open_source_for_read(spark, folder)
    near_border = boundaries.find_points_near_border(
        tables[LOCATION.published], Geofence(tables["boundaries"])
    )
    return near_border.select("row_id", "project_id", "fix_id", "distance_m")


def locations_in_other_boundaries(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the animals with fixes inside other projects' areas."""
    tables = open_source_for_read(spark, folder)
    return boundaries.count_visits_to_other_areas(
        tables["locations"], Geofence(tables["boundaries"])
    )


def boundary_excursions(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each excursion an animal makes outside its project's area."""
    tables = open_source_for_read(spark, folder)
    return boundaries.find_excursions(
        tables["locations"], Geofence(tables["boundaries"])
    )


def distance_inside_boundary(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute how much of each animal's monthly travel distance is within its project's area."""
    tables = open_source_for_read(spark, folder)
    return boundaries.compute_monthly_distance_inside(
        tables["movements"], Geofence(tables["boundaries"])
    )

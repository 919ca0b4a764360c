"""Data quality checks for the source, ledger and published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackfence.functions.geometry import coordinates
from trackfence.model import ANIMAL_KEY, LOCATION, MOVEMENT, RecordKind
from trackfence.operators.constraints import NATURAL_KEYS, build_constraint_report
from trackfence.operators.geofence import Geofence
from trackfence.quality import audits, counts, reconcile
from trackfence.queries.inputs import (
    Folder,
    union_kinds,
    open_source_for_write,
    open_source_for_read,
)
from trackfence.sources.tables import open_tables


def qc_location_counts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count total and hidden fixes per opted-in project, alongside the location ledger size."""
    tables = open_source_for_read(spark, folder)
    return counts.count_locations(
        tables["locations"], tables[LOCATION.ledger], tables["opted_projects"]
    )


def qc_outside_by_status(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count fixes outside the project boundary, by opted-in project and status."""
    tables = open_source_for_read(spark, folder)
    return counts.count_outside_by_status(
        tables["locations"], Geofence(tables["boundaries"]), tables["opted_projects"]
    )


def qc_movement_counts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count total, degenerate and out-of-bounds movements per opted-in project, alongside the ledger size."""
    tables = open_source_for_read(spark, folder)
    return counts.count_movements(
        tables["movements"],
        tables[MOVEMENT.ledger],
        Geofence(tables["boundaries"]),
        tables["opted_projects"],
    )


def qc_unpublished_locations(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return visible fixes from opted-in projects that are missing from the ledger."""
    tables = open_source_for_read(spark, folder)
    unpublished_df = counts.find_unpublished_locations(
        tables["locations"], tables[LOCATION.ledger], tables["opted_projects"]
    )
    return unpublished_df.select("fix_id", *ANIMAL_KEY, "fix_date", *coordinates())


def qc_locations_per_animal(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count tracked fixes that are still visible per animal, for comparison with the map."""
    tables = open_source_for_read(spark, folder)
    return counts.count_locations_per_animal(
        tables["locations"], tables[LOCATION.ledger], tables["opted_projects"]
    )


def qc_movements_per_animal(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count tracked movements per animal ID, for comparison with the map."""
    return counts.count_movements_per_animal(
        open_source_for_read(spark, folder)[MOVEMENT.ledger]
    )


def qc_reconcile_locations(spark: SparkSession, folder: Folder) -> DataFrame:
    """Reconcile each animal's fixes across the source, ledger and published tables."""
    tables = open_source_for_read(spark, folder)
    return reconcile.reconcile_locations(
        tables["locations"],
        tables[LOCATION.ledger],
        tables[LOCATION.published],
        Geofence(tables["boundaries"]),
    )


def qc_reconcile_movements(spark: SparkSession, folder: Folder) -> DataFrame:
    """Reconcile each animal's movements across the source, ledger and published tables."""
    tables = open_source_for_read(spark, folder)
    return reconcile.reconcile_movements(
        tables["movements"],
        tables[MOVEMENT.ledger],
        tables[MOVEMENT.published],
        Geofence(tables["boundaries"]),
    )


def explain_locations(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report why each source fix is or is not published, and the action the next sync will take."""
    tables = open_source_for_read(spark, folder)
    return reconcile.explain_locations(
        tables["locations"],
        tables[LOCATION.ledger],
        Geofence(tables["boundaries"]),
        tables["opted_projects"],
    )


def check_constraints(spark: SparkSession, folder: Folder) -> DataFrame:
    """Validate the source and state schemas, and count missing values and duplicate keys."""
    return build_constraint_report(
        open_tables(spark, open_source_for_write(spark, folder), NATURAL_KEYS)
    )


def location_ledger_drift(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find fixes that are inconsistent between the ledger and the published table."""
    tables = open_source_for_read(spark, folder)
    return reconcile.find_ledger_drift(
        LOCATION, tables[LOCATION.ledger], tables[LOCATION.published]
    )


def movement_ledger_drift(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find movements that are inconsistent between the ledger and the published table."""
    tables = open_source_for_read(spark, folder)
    return reconcile.find_ledger_drift(
        MOVEMENT, tables[MOVEMENT.ledger], tables[MOVEMENT.published]
    )


def stale_labels(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find display labels that no longer match their measure."""
    return audits.find_stale_labels(
        open_source_for_read(spark, folder)[MOVEMENT.published]
    )


def stale_movements(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find published movement measures and geometries that no longer match the source."""
    tables = open_source_for_read(spark, folder)
    return audits.find_stale_movements(tables[MOVEMENT.published], tables["movements"])


def movement_measure_audit(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find source durations, distances and speeds inconsistent with the movement's timestamps and geometry."""
    return audits.find_implausible_measures(
        open_source_for_read(spark, folder)["movements"]
    )


def exposure_audit(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find rows that should not be published, and flag whether a sync could retract them."""
    tables = open_source_for_read(spark, folder)
    geofence = Geofence(tables["boundaries"])
    projects_df = tables["opted_projects"]

    def audit_kind(kind: RecordKind) -> DataFrame:
        published_df = tables[kind.published]
        source_df = tables[kind.source]
        ledger_df = tables[kind.ledger]
        return audits.find_exposed_rows(
            kind, published_df, source_df, ledger_df, geofence, projects_df
        )

    return union_kinds(spark, audit_kind)


def movements_revealing_hidden_fixes(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find published movement endpoints that expose the position of a hidden fix."""
    tables = open_source_for_read(spark, folder)
    return audits.find_endpoints_at_hidden_fixes(
        tables[MOVEMENT.published], tables["locations"]
    )


def late_fix_report(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report the count and lateness of out-of-order fixes per animal."""
    tables = open_source_for_read(spark, folder)
    return audits.find_late_arriving_fixes(tables["locations"], tables[LOCATION.ledger])


def movement_chain_audit(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find mismatches between source movements and each animal's consecutive visible fixes."""
    tables = open_source_for_read(spark, folder)
    return audits.find_movement_mismatches(tables["locations"], tables["movements"])

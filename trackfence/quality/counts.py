"""Routine row counts for verifying that the expected data is published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.model import ANIMAL_KEY, LOCATION
from trackfence.operators.geofence import EVICTED, Geofence
from trackfence.operators.ledger import filter_tracked, filter_untracked
from trackfence.operators.rules import (
    DEGENERATE,
    HAS_MOVED,
    HIDDEN,
    VISIBLE,
    filter_opted_in,
)
from trackfence.operators.tallies import count_by_conditions


def count_locations(
    locations: DataFrame, ledger: DataFrame, projects: DataFrame
) -> DataFrame:
    """Count total and hidden fixes per opted-in project, and add the total ledger size."""
    counts = count_by_conditions(
        locations, ["project_id"], in_project="true", hidden=HIDDEN
    )
    return _with_ledger_size(counts, ledger, projects)


def count_movements(
    movements: DataFrame, ledger: DataFrame, geofence: Geofence, projects: DataFrame
) -> DataFrame:
    """Count total, degenerate and out-of-area movements per opted-in project, and add the total ledger size."""
    geofenced = geofence.test_lines(
        filter_opted_in(movements, projects), only_if=HAS_MOVED
    )
    is_outside = f"{HAS_MOVED} AND {EVICTED}"
    counts = count_by_conditions(
        geofenced,
        ["project_id"],
        in_project="true",
        degenerate=DEGENERATE,
        outside=is_outside,
    )
    return _with_ledger_size(counts, ledger, projects)


def count_outside_by_status(
    locations: DataFrame, geofence: Geofence, projects: DataFrame
) -> DataFrame:
    """Count the fixes outside each opted-in project's area, by status. Visible fixes have a null status."""
    outside_fixes = geofence.test_points(filter_opted_in(locations, projects)).filter(
        EVICTED
    )
    return count_by_conditions(
        outside_fixes, ["project_id", "status"], n_outside="true"
    )


def find_unpublished_locations(
    locations: DataFrame, ledger: DataFrame, projects: DataFrame
) -> DataFrame:
    """Return the visible, untracked fixes of opted-in projects, whether pending or withheld."""
    return filter_untracked(
        filter_opted_in(locations.filter(VISIBLE), projects), LOCATION, ledger
    )


def count_locations_per_animal(
    locations: DataFrame, ledger: DataFrame, projects: DataFrame
) -> DataFrame:
    """Count the tracked fixes that are still visible for each animal in an opted-in project."""
    return count_by_conditions(
        filter_tracked(
            filter_opted_in(locations.filter(VISIBLE), projects), LOCATION, ledger
        ),
        ANIMAL_KEY,
        n_fixes="true",
    )


def count_movements_per_animal(ledger: DataFrame) -> DataFrame:
    """Count tracked movements per animal id. Animals that share an id across projects are counted together."""
    return count_by_conditions(ledger, ["animal_id"], n_movements="true")


def _with_ledger_size(
    counts: DataFrame, ledger: DataFrame, projects: DataFrame
) -> DataFrame:
    projects_with_total = projects.distinct().withColumn(
        "ledger_total", ledger.select(F.count("*")).scalar()
    )
    return projects_with_total.join(counts, "project_id", "left").fillna(0)

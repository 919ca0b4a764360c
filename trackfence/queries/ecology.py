"""Ecology queries: home ranges, encounters, behaviour states and predictive models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackfence.analytics.centres import compute_range_centres
from trackfence.analytics.contours import compute_kernel_contours
from trackfence.analytics.encounters import find_contact_groups, find_encounters
from trackfence.analytics.hotspots import find_hotspots
from trackfence.analytics.hulls import compute_convex_ranges
from trackfence.analytics.stays import find_stays
from trackfence.model import LOCATION, MOVEMENT
from trackfence.models import behaviour, boundary_exit, classifier, hidden_fixes
from trackfence.operators.geofence import Geofence
from trackfence.queries.inputs import Folder, open_source_for_read
from trackfence.runtime.workspace import new_scratch_path

CUTOFF = "2023-01-01"


def home_range_polygons(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute the minimum convex polygon of each animal's published fixes, with its area."""
    return compute_convex_ranges(
        open_source_for_read(spark, folder)[LOCATION.published]
    )


def home_range_centres(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute the geometric median of each animal's published fixes, for map label placement."""
    return compute_range_centres(
        open_source_for_read(spark, folder)[LOCATION.published]
    )


def kernel_range_contours(spark: SparkSession, folder: Folder) -> DataFrame:
    """Compute 50% and 95% kernel density contours per animal, clipped to the project boundary."""
    tables = open_source_for_read(spark, folder)
    return compute_kernel_contours(
        tables[LOCATION.published], Geofence(tables["boundaries"])
    )


def activity_hotspots(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find clusters of high-density grid cells in each project's published fixes."""
    return find_hotspots(open_source_for_read(spark, folder)[LOCATION.published])


def animal_encounters(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find pairs of animals recorded within 200 metres and ten minutes of each other."""
    return find_encounters(open_source_for_read(spark, folder)["locations"])


def animal_contact_groups(spark: SparkSession, folder: Folder) -> DataFrame:
    """Group animals linked by direct or indirect encounters (connected components)."""
    return find_contact_groups(open_source_for_read(spark, folder)["locations"])


def movement_behaviour_states(spark: SparkSession, folder: Folder) -> DataFrame:
    """Fit the behaviour model and label each published movement as resting, feeding or travelling."""
    bursts = behaviour.make_bursts(
        open_source_for_read(spark, folder)[MOVEMENT.published]
    )
    return behaviour.decode(bursts, behaviour.fit(bursts))


def predict_hidden_fixes(
    spark: SparkSession,
    folder: Folder,
    cutoff: str = CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Train the hidden-fix classifier on fixes before ``cutoff`` and score those on or after it."""
    examples_df = hidden_fixes.examples(
        open_source_for_read(spark, folder)["locations"]
    )
    model_path = model_path or new_scratch_path(spark, "hidden-fix-model")
    return classifier.backtest(
        examples_df,
        hidden_fixes.FEATURES,
        hidden_fixes.LABEL,
        "fix_date",
        cutoff,
        model_path,
    )


def predict_boundary_exit(
    spark: SparkSession,
    folder: Folder,
    cutoff: str = CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Train the boundary-exit classifier on examples before ``cutoff`` and score those on or after it."""
    tables = open_source_for_read(spark, folder)
    examples_df = boundary_exit.build_examples(
        tables["locations"], Geofence(tables["boundaries"])
    )
    model_path = model_path or new_scratch_path(spark, "boundary-exit-model")
    return classifier.backtest(
        examples_df,
        boundary_exit.FEATURES,
        boundary_exit.LABEL,
        "next_date",
        cutoff,
        model_path,
    )


def score_newest_fixes(
    spark: SparkSession,
    folder: Folder,
    cutoff: str = CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Train, save and reload the exit model, then score each animal's latest in-bounds fix as an early warning."""
    tables = open_source_for_read(spark, folder)
    model_path = model_path or new_scratch_path(spark, "boundary-exit-model")
    geofence = Geofence(tables["boundaries"], reuse=True)
    boundary_exit.train_and_save(
        tables["locations"], geofence, model_path, before=cutoff
    )
    return boundary_exit.score_latest_fixes(tables["locations"], geofence, model_path)


def stay_sites(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find sites where an animal stayed within 100 metres for at least a day, with published fix counts."""
    tables = open_source_for_read(spark, folder)
    return find_stays(tables["locations"], tables[LOCATION.published])

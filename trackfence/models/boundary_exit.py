"""Predict whether an animal inside its project's boundary will be outside it at its next fix.

Features use only the boundary and the animal's fixes up to and including the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.functions.sphere import Position, distance_m
from trackfence.functions.times import seconds_between
from trackfence.model import ANIMAL_KEY, TRACK_ORDER
from trackfence.models.classifier import Classifier, Feature, train
from trackfence.operators.geofence import Geofence
from trackfence.operators.rules import VISIBLE
from trackfence.operators.tracks import TrackWindow, nearest_non_null

LABEL = "exits"

# Maximum search radius for the nearest border. Any border beyond it is treated as far away.
BORDER_SEARCH_RADIUS_M = 2000

FEATURES = [
    Feature("border_m", [30, 100, 200, 400, 800, 1400]),
    Feature("step_m", [50, 200, 600, 1500, 4000, 10000]),
    Feature(
        f"step_m / (coalesce(border_m, {2 * BORDER_SEARCH_RADIUS_M}) + 10)",
        [0.03, 0.1, 0.3, 1, 3],
    ),
    Feature("step_hours", [1.5, 3, 5, 10]),
    Feature("CAST(just_entered AS INT)", [1]),
]


def build_examples(locations: DataFrame, geofence: Geofence) -> DataFrame:
    """Return the label, ``next_date`` and features of each visible fix inside the boundary that has a next fix."""
    return build_inside_fix_features(locations, geofence).filter(
        "next_date IS NOT NULL"
    )


def train_and_save(
    locations: DataFrame, geofence: Geofence, model_path: str, before: str | None = None
) -> None:
    """Train and save the model. If ``before`` is set, use only examples whose next fix precedes that date."""
    training_examples = build_examples(locations, geofence)
    if before is not None:
        training_examples = training_examples.filter(
            F.col("next_date") < F.lit(before).cast("timestamp_ntz")
        )
    train(training_examples, FEATURES, LABEL).save(locations.sparkSession, model_path)


def score_latest_fixes(
    locations: DataFrame, geofence: Geofence, model_path: str
) -> DataFrame:
    """Score each animal's latest fix inside the boundary with a saved model. Set ``has_left`` if a later fix exists."""
    scored_fixes = Classifier.load(locations.sparkSession, model_path).score(
        build_inside_fix_features(locations, geofence)
    )
    latest_fix = F.expr(
        "max(struct(fix_date, fix_id, next_date IS NOT NULL AS has_left, score)) AS fix"
    )
    return (
        scored_fixes.groupBy(*ANIMAL_KEY)
        .agg(latest_fix)
        .select(*ANIMAL_KEY, "fix.fix_id", "fix.fix_date", "fix.has_left", "fix.score")
    )


def build_inside_fix_features(locations: DataFrame, geofence: Geofence) -> DataFrame:
    """Build features for visible fixes inside the boundary. A track's last fix has a null label and ``next_date``."""
    fixes = (
        geofence.measure_border(locations.filter(VISIBLE), BORDER_SEARCH_RADIUS_M)
        .filter("contained IS NOT NULL")
        .select(
            *ANIMAL_KEY,
            *TRACK_ORDER,
            "geom.lon",
            "geom.lat",
            "border_m",
            F.col("contained").alias("inside"),
        )
    )
    return (
        TrackWindow.of(fixes, derived_from=locations)
        .with_earlier(before=nearest_non_null("struct(fix_date, lon, lat, inside)"))
        .with_later(after=nearest_non_null("struct(fix_date, inside)"))
        .rows.filter("inside")
        .selectExpr(
            *ANIMAL_KEY,
            *TRACK_ORDER,
            f"NOT after.inside AS {LABEL}",
            "after.fix_date AS next_date",
            "border_m",
            f"{distance_m(Position.of('before'), Position('lon', 'lat'))} AS step_m",
            f"{seconds_between('before.fix_date', 'fix_date')} / 3600 AS step_hours",
            "NOT before.inside AS just_entered",
        )
    )

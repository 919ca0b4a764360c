"""Predict which fixes biologists will hide, so that suspect new fixes can be reviewed before publishing.

The features target two patterns: a spike, where one fix lies far from both of its neighbours, and a dropped
collar, which keeps transmitting from the track's final position. Status is never used as a feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackfence.functions.sphere import Position, distance_m
from trackfence.functions.times import seconds_between
from trackfence.model import ANIMAL_KEY, TRACK_ORDER
from trackfence.models.classifier import Classifier, Feature
from trackfence.operators.rules import HIDDEN
from trackfence.operators.tracks import TrackWindow, running_max, nearest_non_null

LABEL = "hidden"

FEATURES = [
    Feature("least(metres_in, metres_out)", [10, 30, 100, 1e3, 5e3, 15e3, 1e5]),
    Feature("least(speed_in, speed_out)", [30, 300, 1e3, 3e3, 1e4]),
    Feature("(metres_in + metres_out) / (metres_past + 100)", [0.5, 1.5, 3, 10, 30]),
    Feature("metres_to_end", [15, 40, 100, 1e3]),
]


def score_fixes(locations: DataFrame, model_path: str) -> DataFrame:
    """Use a saved model to predict the probability that each fix with a non-null geometry will be hidden."""
    return (
        Classifier.load(locations.sparkSession, model_path)
        .score(examples(locations))
        .select("fix_id", "score")
    )


def examples(locations: DataFrame) -> DataFrame:
    """Return each fix with a non-null geometry, with its label and the input columns for :data:`FEATURES`."""
    fixes = locations.filter("geom IS NOT NULL").selectExpr(
        *ANIMAL_KEY, *TRACK_ORDER, "geom.lon", "geom.lat", f"{HIDDEN} AS {LABEL}"
    )
    fix_struct = "struct(fix_date, fix_id, lon, lat)"
    current_pos = Position("lon", "lat")
    prev_pos = Position.of("before")
    next_pos = Position.of("after")
    return (
        TrackWindow.of(fixes)
        .with_earlier(before=nearest_non_null(fix_struct))
        .with_later(
            after=nearest_non_null(fix_struct), track_end=running_max(fix_struct)
        )
        .rows.selectExpr(
            "*",
            f"{distance_m(prev_pos, current_pos)} AS metres_in",
            f"{distance_m(current_pos, next_pos)} AS metres_out",
            f"{distance_m(prev_pos, next_pos)} AS metres_past",
            f"{distance_m(current_pos, Position.of('track_end'))} AS metres_to_end",
        )
        .selectExpr(
            "*",
            f"3600 * metres_in / ({seconds_between('before.fix_date', 'fix_date')} + 60) AS speed_in",
            f"3600 * metres_out / ({seconds_between('fix_date', 'after.fix_date')} + 60) AS speed_out",
        )
        .drop("before", "after", "track_end")
    )

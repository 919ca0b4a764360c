"""Rules that decide which source rows may be published and which must be retracted.

The two conditions are not complements. A row with null geometry in a project that has an area is neither
added nor retracted, and neither opting out nor a distance of zero retracts anything.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfence.model import ANIMAL_KEY, LOCATION, MOVEMENT, TRACK_ORDER, RecordKind
from trackfence.operators.geofence import ALLOWED, EVICTED, HAS_BOUNDARY_ROW, Geofence

# Any non-null status hides a fix, even an empty string.
VISIBLE = "(status IS NULL)"
HIDDEN = "(status IS NOT NULL)"

# A null distance satisfies neither predicate.
HAS_MOVED = "(distance > 0)"
DEGENERATE = "(distance <= 0)"


@dataclass(frozen=True)
class PublishRules:
    """The publishing rules for one record kind, as SQL expressions over geofence-tested source rows.

    Attributes:
        candidate: whether the row is eligible for publishing, regardless of its location.
        passes: whether the row passes its project's boundary check.
        storable: whether the row has every value that the published table requires.
        retraction: the reason to retract the row, or null.
        place_matters: whether the row's location can affect if it is added or retracted.
    """

    candidate: str
    passes: str
    storable: str
    retraction: str
    place_matters: str = "true"

    @property
    def may_show(self) -> str:
        return f"coalesce({self.candidate} AND {self.passes}, false)"


RULES = {
    LOCATION: PublishRules(
        candidate=VISIBLE,
        passes=ALLOWED,
        storable="true",
        retraction=f"CASE WHEN {HIDDEN} THEN 'hidden' WHEN {EVICTED} THEN 'outside' END",
        place_matters=VISIBLE,
    ),
    # A project without a boundary row publishes its fixes but none of its movements.
    MOVEMENT: PublishRules(
        candidate=HAS_MOVED,
        passes=f"({HAS_BOUNDARY_ROW} AND {ALLOWED})",
        storable="(duration IS NOT NULL AND speed IS NOT NULL)",
        retraction=f"CASE WHEN {EVICTED} THEN 'outside' END",
    ),
}


def apply_geofence(
    rows: DataFrame, kind: RecordKind, geofence: Geofence, only_if: str = "true"
) -> DataFrame:
    """Test rows of either kind against their project's boundary, adding ``fence`` and ``contained``."""
    return (geofence.test_points if kind is LOCATION else geofence.test_lines)(
        rows, only_if=only_if
    )


def filter_publishable(
    rows: DataFrame, kind: RecordKind, geofence: Geofence
) -> DataFrame:
    """Return the source rows that may be published, assuming that their project is opted in."""
    rules = RULES[kind]
    return (
        apply_geofence(rows.filter(rules.candidate), kind, geofence)
        .filter(rules.passes)
        .drop("fence", "contained")
    )


def classify_fixes_by_side(locations: DataFrame, geofence: Geofence) -> DataFrame:
    """Return the visible fixes that have both a point and a project area, flagging those ``inside`` the area."""
    tested = geofence.test_points(locations.filter(VISIBLE))
    return tested.filter("contained IS NOT NULL").selectExpr(
        *ANIMAL_KEY, *TRACK_ORDER, "contained AS inside"
    )


def create_projects_df(spark: SparkSession, project_ids: Collection[str]) -> DataFrame:
    """Create a DataFrame of project ids with the schema of the ``opted_projects`` table."""
    return spark.range(1).select(
        F.explode(F.lit(list(project_ids)).cast("array<string>")).alias("project_id")
    )


def filter_opted_in(rows: DataFrame, projects: DataFrame) -> DataFrame:
    """Keep the rows of the listed projects. Ids must match exactly, and duplicate entries have no effect."""
    return rows.join(projects, "project_id", "left_semi").selectExpr(*rows.columns)


def mark_opted_in(rows: DataFrame, projects: DataFrame) -> DataFrame:
    """Add an ``opted_in`` flag that is true if the row's project is listed."""
    opted_in_projects = projects.selectExpr("project_id", "true AS opted_in").distinct()
    return rows.join(opted_in_projects, "project_id", "left").selectExpr(
        *rows.columns, "opted_in IS NOT NULL AS opted_in"
    )


def unfenced_projects(projects: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return the listed projects that have no area. Their fixes are published regardless of location."""
    return projects.join(
        boundaries.filter("area IS NOT NULL"), "project_id", "left_anti"
    ).distinct()

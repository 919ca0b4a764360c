"""Preview the published tables with summary statistics, top-k rows and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackfence.functions.geojson import line_geometry, point_geometry
from trackfence.model import ANIMAL_KEY, LOCATION, MOVEMENT, RecordKind
from trackfence.operators.publishing import get_published_points
from trackfence.operators.tallies import count_by_conditions

TIME_ORDER = {
    LOCATION: ["fix_date", "fix_id", "row_id"],
    MOVEMENT: ["start_date", *ANIMAL_KEY, "end_date", "row_id"],
}


def summarise_published(published: DataFrame, kind: RecordKind) -> DataFrame:
    """Return a published table's row count and the range of its fix or start dates."""
    date_col = TIME_ORDER[kind][0]
    return published.selectExpr(
        "count(*) AS n_rows",
        f"min({date_col}) AS first_date",
        f"max({date_col}) AS last_date",
    )


def compute_extent_per_animal(
    published_locations: DataFrame, published_movements: DataFrame
) -> DataFrame:
    """Return each animal's published fix and movement counts, and its first and last fix dates."""
    return (
        published_locations.select(*ANIMAL_KEY, "fix_date")
        .unionByName(published_movements.select(*ANIMAL_KEY), allowMissingColumns=True)
        .groupBy(*ANIMAL_KEY)
        .agg(
            F.expr("count(fix_date) AS n_locations"),
            F.expr("count_if(fix_date IS NULL) AS n_movements"),
            F.expr("min(fix_date) AS first_fix_date"),
            F.expr("max(fix_date) AS last_fix_date"),
        )
    )


def get_first_created_rows(published: DataFrame, k: int = 10) -> DataFrame:
    """Return the first ``k`` rows in publication order."""
    return published.orderBy("row_id").limit(k)


def get_earliest_rows(published: DataFrame, kind: RecordKind, k: int = 10) -> DataFrame:
    """Return the ``k`` earliest rows by date, with their rank as ``place`` and their geometry as ``geojson``."""
    sort_cols = TIME_ORDER[kind]
    geometry = point_geometry() if kind is LOCATION else line_geometry()
    # The unpartitioned window is safe because it only sees the k rows left after the limit.
    row_number = F.row_number().over(Window.orderBy(*sort_cols))
    return (
        published.orderBy(*sort_cols)
        .limit(k)
        .withColumns({"place": row_number, "geojson": F.to_json(geometry)})
    )


def sample_per_animal(
    published_locations: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of up to ``size`` fixes per animal, numbered by ``draw``.

    The fixes with the lowest seeded hashes are selected, so the sample doesn't depend on row order. Spark
    limits each task to ``size`` rows per animal before the shuffle.
    """
    fixes = get_published_points(published_locations)
    sample_window = Window.partitionBy(*ANIMAL_KEY).orderBy(
        F.xxhash64(F.lit(seed), "fix_id"), "fix_id"
    )
    sampled = fixes.withColumn("draw", F.row_number().over(sample_window)).filter(
        F.col("draw") <= size
    )
    return sampled.join(
        count_by_conditions(fixes, ANIMAL_KEY, n_candidates="true"), ANIMAL_KEY
    )

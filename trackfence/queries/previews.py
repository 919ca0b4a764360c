"""Dry-run queries that preview the changes the next sync will make."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackfence.functions.wkt import line_to_wkt
from trackfence.model import ANIMAL_KEY, LOCATION, MEASURES, MOVEMENT, MOVEMENT_KEY
from trackfence.queries.inputs import (
    Folder,
    open_source_for_read,
    get_pending_additions,
    get_pending_retractions,
)


def locations_to_add(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the fixes that the next sync will publish."""
    fixes_df = get_pending_additions(open_source_for_read(spark, folder), LOCATION)
    return fixes_df.select(*ANIMAL_KEY, "fix_id", "fix_date", "geom.lat", "geom.lon")


def movements_to_add(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the movements that the next sync will try to publish, with their lines as WKT."""
    movements_df = get_pending_additions(open_source_for_read(spark, folder), MOVEMENT)
    return movements_df.select(*MOVEMENT_KEY, *MEASURES, line_to_wkt().alias("wkt"))


def locations_to_remove(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the tracked fixes that the next sync will retract, with the reason for each."""
    return get_pending_retractions(open_source_for_read(spark, folder), LOCATION)


def movements_to_remove(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the tracked movements that the next sync will retract, with the reason for each."""
    return get_pending_retractions(open_source_for_read(spark, folder), MOVEMENT)

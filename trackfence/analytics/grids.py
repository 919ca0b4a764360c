"""Aggregate published fixes by map tile and by grid cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.model import ANIMAL_KEY
from trackfence.operators.publishing import get_published_points

CELLS_PER_DEGREE = 128

# Theta sketches are exact up to 2^13 distinct values, with a standard error of 1.1 percent beyond that.
SKETCH_BITS = 13


def compute_tile_counts(
    published_locations: DataFrame, max_zoom: int = 14
) -> DataFrame:
    """Return the fix count, animal count and latest fix date per Web Mercator tile at every zoom level.

    Fixes are pre-aggregated once per animal and tile at ``max_zoom``. Tile indices for lower zoom
    levels are derived by bit shifting.
    """
    n_tiles = 2**max_zoom

    def tile_index_sql(fraction: str) -> str:
        return (
            f"CAST(least(greatest({fraction} * {n_tiles}, 0D), {n_tiles - 1}D) AS INT)"
        )

    northing = "sign(lat) * asinh(tan(radians(abs(lat))))"
    x = tile_index_sql("(lon + 180) / 360")
    y = tile_index_sql(f"(1 - {northing} / pi()) / 2")
    max_zoom_counts = (
        get_published_points(published_locations)
        .groupBy(*ANIMAL_KEY, F.expr(f"{x} AS x"), F.expr(f"{y} AS y"))
        .agg(F.count("*").alias("n_fixes"), F.max("fix_date").alias("last_fix_date"))
    )
    return (
        max_zoom_counts.selectExpr("*", f"explode(sequence(0, {max_zoom})) AS zoom")
        .groupBy(
            "zoom",
            *(
                F.expr(f"shiftright({axis}, {max_zoom} - zoom) AS tile_{axis}")
                for axis in "xy"
            ),
        )
        .agg(
            F.sum("n_fixes").alias("n_fixes"),
            F.count_distinct(*ANIMAL_KEY).alias("n_animals"),
            F.max("last_fix_date").alias("last_fix_date"),
        )
    )


def estimate_coverage(published_locations: DataFrame) -> DataFrame:
    """Estimate each project's distinct animals and occupied cells, per month and for the period ``all``.

    Overall estimates merge the monthly sketches, so the table is scanned once. A theta sketch keeps the
    smallest hashes, so estimates are unaffected by duplicates and row order.
    """
    cell_hash = f"xxhash64({cell_index_sql('geom.lon')}, {cell_index_sql('geom.lat')})"
    periods = "array(format_string('%04d-%02d', year(month), month(month)), 'all')"
    monthly_sketches = (
        published_locations.filter("geom IS NOT NULL")
        .groupBy("project_id", F.trunc("fix_date", "month").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            # Hash the ID first because sketches ignore empty strings.
            F.theta_sketch_agg(F.xxhash64("animal_id"), SKETCH_BITS).alias("animals"),
            F.theta_sketch_agg(F.expr(cell_hash), SKETCH_BITS).alias("cells"),
        )
    )
    return (
        monthly_sketches.selectExpr("*", f"explode({periods}) AS period")
        .groupBy("project_id", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.theta_sketch_estimate(F.theta_union_agg("animals", SKETCH_BITS)).alias(
                "n_animals"
            ),
            F.theta_sketch_estimate(F.theta_union_agg("cells", SKETCH_BITS)).alias(
                "n_cells"
            ),
        )
    )


def cell_index_sql(degrees: str) -> str:
    """Return a SQL expression for the grid column of a longitude or the grid row of a latitude."""
    return f"CAST(floor({degrees} * {CELLS_PER_DEGREE}) AS INT)"

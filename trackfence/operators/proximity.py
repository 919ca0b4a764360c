"""Count the pairs of fixes of different animals that are close in both space and time.

Positions are Earth-centred coordinates in metres, so the grid has no discontinuity at the 180th meridian or
the poles. The join finds every pair while avoiding an all-pairs comparison in dense areas:

1. Filter to candidate fixes: those roughly within range of another animal, or in a dense region.
2. Aggregate each animal's fixes into small space-time buckets (the ``lot`` column), each with a count and a
   bounding box.
3. Equi-join buckets of different animals on a much larger grid cell, and drop the pairs that are out of range.
   Dense cells are salted into tiles of bounded size, which go to different tasks.
4. Count a bucket pair that is entirely within range as the product of the two bucket sizes.
5. Expand only the bucket pairs that are partially within range, and compare their fixes in bounded shards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackfence.functions.sphere import EARTH_RADIUS_M, Position, Vector, unit_vector
from trackfence.functions.times import whole_seconds
from trackfence.model import ANIMAL_KEY
from trackfence.operators.skew import join_key_summary
from trackfence.runtime.limits import broadcast_if_small, get_shuffle_partitions
from trackfence.runtime.workspace import materialize, materialize_counting

# Bucket counts along each axis. Cells are large so that few buckets are replicated to neighbouring cells.
BUCKETS_PER_RADIUS = 4
BUCKETS_PER_CELL = 20

# The candidate filter runs on every fix, so it uses even larger cells (regions) and caps the comparisons per fix.
LOTS_PER_REGION = 80
FIXES_PER_REGION = 1000

LOTS_PER_TILE = 256
SPOTS_PER_SHARE = 1000

_SPATIAL_AXES = list(Vector._fields)
_AXES = [*_SPATIAL_AXES, "t"]


def find_meetings(fixes: DataFrame, max_metres: float, max_seconds: int) -> DataFrame:
    """Return ``n_meetings``, ``first_met`` and ``last_met`` for each pair of animals ``a`` < ``b`` that met.

    A meeting is a pair of fixes within both limits, which must be positive. Its time is that of the earlier fix.
    """
    candidates = _filter_candidate_fixes(
        _assign_buckets(fixes, max_metres, max_seconds)
    )
    meetings, partial_pairs = _match_buckets(candidates, max_metres, max_seconds)
    if partial_pairs is not None:
        meetings = meetings.union(
            _aggregate_meetings(
                _expand_bucket_pairs(partial_pairs, candidates).filter(
                    _within_limits_expr("high", "low", max_metres, max_seconds)
                )
            )
        )
    return meetings.groupBy("a", "b").agg(
        F.sum("n_meetings").alias("n_meetings"),
        F.min("first_met").alias("first_met"),
        F.max("last_met").alias("last_met"),
    )


def find_contacts(fixes: DataFrame, max_metres: float, max_seconds: int) -> DataFrame:
    """Return the pairs ``a``, ``b`` of :func:`find_meetings`, skipping bucket expansion for pairs known to have met."""
    candidates = _filter_candidate_fixes(
        _assign_buckets(fixes, max_metres, max_seconds)
    )
    meetings, partial_pairs = _match_buckets(candidates, max_metres, max_seconds)
    if partial_pairs is not None:
        known_contacts = meetings.selectExpr("a AS animal_a", "b AS animal_b")
        unresolved_pairs = partial_pairs.join(
            known_contacts,
            F.expr("a.lot.animal = animal_a AND b.lot.animal = animal_b"),
            "left_anti",
        )
        meetings = meetings.union(
            _aggregate_meetings(
                _expand_bucket_pairs(unresolved_pairs, candidates).filter(
                    _within_limits_expr("high", "low", max_metres, max_seconds)
                )
            )
        )
    return meetings.select("a", "b")


def _match_buckets(
    placed: DataFrame, max_metres: float, max_seconds: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the meetings of bucket pairs entirely within range, and the pairs partially within range, if any.

    The meetings are aggregated before they are materialized.
    """
    pairs = _pair_neighbouring_buckets(placed).filter(
        _within_limits_expr("low", "high", max_metres, max_seconds)
    )
    partial_pair_col = F.expr(
        f"IF({_within_limits_expr('high', 'low', max_metres, max_seconds)}, NULL, struct(a, b)) AS lots"
    )
    aggregated, counts = materialize_counting(
        _aggregate_meetings(pairs, partial_pair_col), partly="lots IS NOT NULL"
    )
    partial_pairs = aggregated.filter("lots IS NOT NULL").select("lots.*")
    return aggregated.filter("lots IS NULL").drop("lots"), (
        partial_pairs if counts["partly"] else None
    )


def _aggregate_meetings(pairs: DataFrame, *extra_group_cols: Column) -> DataFrame:
    return pairs.groupBy(
        F.expr("a.lot.animal AS a"), F.expr("b.lot.animal AS b"), *extra_group_cols
    ).agg(
        F.expr("sum(a.size * b.size) AS n_meetings"),
        F.expr("min(least(a.low.t, b.low.t)) AS first_met"),
        F.expr("max(least(a.high.t, b.high.t)) AS last_met"),
    )


def _within_limits_expr(
    to_corner: str, from_corner: str, max_metres: float, max_seconds: int
) -> str:
    """Build a SQL predicate that tests whether the bounding boxes ``a`` and ``b`` are within both limits.

    Measuring from high corners to low ones gives their minimum separation, and from low to high their maximum.
    """

    def separation_expr(axis: str) -> str:
        return f"greatest(a.{to_corner}.{axis} - b.{from_corner}.{axis}, b.{to_corner}.{axis} - a.{from_corner}.{axis})"

    distance = Vector(
        *(f"greatest({separation_expr(axis)}, 0D)" for axis in _SPATIAL_AXES)
    ).norm()
    max_chord = 2 * EARTH_RADIUS_M * math.sin(max_metres / (2 * EARTH_RADIUS_M))
    return f"({separation_expr('t')} <= INTERVAL {max_seconds} SECONDS AND {distance} <= {max_chord}D)"


def _assign_buckets(fixes: DataFrame, max_metres: float, max_seconds: int) -> DataFrame:
    """Return each fix's four coordinates and its bucket key ``lot``: the animal and the bucket index on each axis."""
    position_m = Vector(
        *(f"{EARTH_RADIUS_M}D * {axis}" for axis in unit_vector(Position.of("geom")))
    )
    bucket_indices = [
        f"floor({axis} * {BUCKETS_PER_RADIUS / max_metres}D) AS {axis}"
        for axis in _SPATIAL_AXES
    ]
    bucket_indices.append(
        f"{whole_seconds('t')} * {BUCKETS_PER_RADIUS} DIV {max_seconds} AS t"
    )
    return (
        fixes.filter("geom IS NOT NULL")
        .selectExpr(
            f"struct({', '.join(ANIMAL_KEY)}) AS animal",
            *position_m.columns(),
            "fix_date AS t",
        )
        .selectExpr(*_AXES, f"struct(animal, {', '.join(bucket_indices)}) AS lot")
    )


def _extents(placed: DataFrame, *group: str) -> DataFrame:
    """Aggregate each group of a bucket's fixes into an ``extent``: ``lot``, ``size``, and corners ``low`` and ``high``."""
    low, high = (
        ", ".join(f"{agg_func}({axis}) AS {axis}" for axis in _AXES)
        for agg_func in ("min", "max")
    )
    extent = f"struct(lot, count(*) AS size, struct({low}) AS low, struct({high}) AS high) AS extent"
    return placed.groupBy(*group).agg(F.expr(extent))


def _cell_index_expr(axis: str, width: int, offset: int = 0) -> str:
    return f"floor((lot.{axis} + {offset}) / {width})"


def _home_cell_expr(width: int) -> str:
    return f"xxhash64({', '.join(_cell_index_expr(axis, width) for axis in _AXES)})"


def _explode_to_cells(rows: DataFrame, width: int) -> DataFrame:
    """Replicate each row to every ``cell`` within range of its bucket.

    Cells are ``width`` buckets wide. ``at_home`` marks the cell that contains the bucket.
    """
    exploded = rows
    for axis in _AXES:
        cell_range = f"sequence({_cell_index_expr(axis, width, -BUCKETS_PER_RADIUS)}, {_cell_index_expr(axis, width, BUCKETS_PER_RADIUS)})"
        exploded = exploded.selectExpr("*", f"explode({cell_range}) AS cell_{axis}")
    cell = f"xxhash64({', '.join(f'cell_{axis}' for axis in _AXES)}) AS cell"
    return exploded.selectExpr(*rows.columns, cell).selectExpr(
        "*", f"cell = {_home_cell_expr(width)} AS at_home"
    )


def _filter_candidate_fixes(placed: DataFrame) -> DataFrame:
    """Keep the fixes whose bucket is within range of another animal's, which holds for both fixes of any meeting.

    Filtering on a shared cell alone is too weak: false positives grow with the number of animals in an area.
    Dense regions skip the range check. All their fixes are kept, unless only one animal is in range of the region.
    """
    bucket_indices = (f"lot.{axis} AS box_{axis}" for axis in _AXES)
    exploded = _explode_to_cells(placed, LOTS_PER_REGION).selectExpr(
        "cell AS region", "xxhash64(lot.animal) AS visitor", *bucket_indices
    )
    region_stats = exploded.groupBy("region").agg(
        F.expr("count(*) AS size"), F.expr("min(visitor) != max(visitor) AS shared")
    )
    dense_regions, counts = materialize_counting(
        region_stats.filter(f"size > {FIXES_PER_REGION}").drop("size")
    )
    dense_regions = broadcast_if_small(dense_regions, counts["rows"])

    fixes = placed.selectExpr("*", f"{_home_cell_expr(LOTS_PER_REGION)} AS region")
    dense_candidates = fixes.join(dense_regions.filter("shared"), "region", "left_semi")

    neighbours = exploded.join(dense_regions, "region", "left_anti").withColumnRenamed(
        "region", "visited"
    )
    bucket_gap = Vector(
        *(f"greatest(abs(lot.{axis} - box_{axis}) - 1, 0)" for axis in _SPATIAL_AXES)
    ).norm()
    in_range = f"abs(lot.t - box_t) <= {BUCKETS_PER_RADIUS} AND {bucket_gap} <= {BUCKETS_PER_RADIUS}"
    join_condition = F.expr(
        f"region = visited AND {in_range} AND xxhash64(lot.animal) != visitor"
    )
    sparse_candidates = fixes.join(dense_regions, "region", "left_anti").join(
        neighbours.hint("merge"), join_condition, "left_semi"
    )
    return materialize(dense_candidates.union(sparse_candidates).drop("region"))


def _pair_neighbouring_buckets(placed: DataFrame) -> DataFrame:
    """Pair each bucket ``a`` with the buckets ``b`` that have a greater animal key, in all cells within range."""
    buckets = _explode_to_cells(materialize(_extents(placed, "lot")), BUCKETS_PER_CELL)
    shard_counts = buckets.groupBy("cell").agg(
        F.expr(f"ceil(count(*) / {LOTS_PER_TILE}) AS n_shares")
    )
    dense_cells, counts = materialize_counting(shard_counts.filter("n_shares > 1"))
    buckets = buckets.join(
        broadcast_if_small(dense_cells, counts["rows"]), "cell", "left"
    ).fillna(1, ["n_shares"])

    def salt_join_side(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        salt_exprs = (
            f"pmod(xxhash64(lot), n_shares) AS share_{side}",
            f"explode(sequence(0, n_shares - 1)) share_{other_side}",
        )
        # Use a fixed partition count, since a tile's size in bytes says little about how many pairs it produces.
        return rows.selectExpr("cell", *salt_exprs, f"extent AS {side}").repartition(
            n_partitions, *tile_key
        )

    tile_key = ["cell", "share_a", "share_b"]
    n_partitions = get_shuffle_partitions(placed.sparkSession)
    left = salt_join_side(buckets, "a", "b")
    right = salt_join_side(buckets.filter("at_home"), "b", "a")
    return (
        left.join(right.hint("merge"), tile_key)
        .filter("a.lot.animal < b.lot.animal")
        .select("a", "b")
    )


def _expand_bucket_pairs(pairs: DataFrame, placed: DataFrame) -> DataFrame:
    """Expand bucket pairs into pairs of points. A point groups a bucket's fixes with the same position and time."""
    bucket_sizes = (
        pairs.selectExpr("inline(array(a, b))").select("lot", "size").distinct()
    )
    points = materialize(
        _extents(join_key_summary(placed, bucket_sizes, ["lot"]), "lot", "size", *_AXES)
    )

    shard_expr = (
        f"pmod(xxhash64({', '.join(_AXES)}), ceil(size / {SPOTS_PER_SHARE})) AS share"
    )
    all_shards_expr = (
        f"explode(sequence(0, ceil(b.size / {SPOTS_PER_SHARE}) - 1)) AS share"
    )
    return (
        pairs.selectExpr("a.lot", "b")
        .join(points, "lot")
        .selectExpr("extent AS a", "b.lot", all_shards_expr)
        .join(points.selectExpr("extent AS b", "lot", shard_expr), ["lot", "share"])
        .select("a", "b")
    )

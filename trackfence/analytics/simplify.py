"""Simplify tracks for zoomed-out maps using the Douglas-Peucker algorithm on the sphere."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.functions.sphere import (
    EARTH_RADIUS_M,
    Position,
    Vector,
    distance_to_arc_m,
    unit_vector,
)
from trackfence.model import ANIMAL_KEY, TRACK_ORDER
from trackfence.operators.publishing import get_published_points
from trackfence.operators.skew import HotKeys
from trackfence.operators.tracks import TrackWindow
from trackfence.runtime.limits import broadcast_if_small, task_rows
from trackfence.runtime.workspace import materialize, materialize_counting

_FIX_COLUMNS = ["fix_id", "fix_date", "lon", "lat"]
_SPAN_KEYS = [*ANIMAL_KEY, "first", "last"]

# Maximum number of recursion levels that a single pass tries to resolve for one span.
LEVELS_PER_PASS = 64

_SIMPLIFIED_SCHEMA = "project_id string, animal_id string, seq int, fix_id bigint, fix_date timestamp_ntz, lon double, lat double"


def simplify_tracks(
    published_locations: DataFrame, tolerance_m: float = 500
) -> DataFrame:
    """Return the fixes that approximate each track to within ``tolerance_m``, numbered by ``seq``.

    Track endpoints are always retained. Between two retained fixes, the fix farthest from the arc joining
    them is also retained if its distance exceeds the tolerance. Ties go to the earliest fix.

    A track that fits in one task is simplified there. Longer tracks are first split by the same rule, using
    aggregations, until their spans fit, so the result doesn't depend on the task row limit.
    """
    fixes = get_published_points(published_locations).drop("row_id")
    hot_keys = HotKeys(published_locations, ANIMAL_KEY)
    if not hot_keys:
        return _simplify_groups(fixes, ANIMAL_KEY, tolerance_m)
    regular_fixes, hot_fixes = hot_keys.split(fixes)
    return _simplify_groups(regular_fixes, ANIMAL_KEY, tolerance_m).unionByName(
        _LongTrackSimplifier(hot_fixes, tolerance_m).thin()
    )


class _LongTrackSimplifier:
    """Simplify tracks too large for one task by splitting them into spans.

    A span runs between the retained fixes ``first`` and ``last``. Both are structs with the same schema as
    a fix's ``at`` column: its row number in the track (``place``) and its unit vector.
    """

    def __init__(self, fixes: DataFrame, tolerance_m: float):
        struct_fields = ", ".join(
            ["place", *unit_vector(Position("lon", "lat")).columns()]
        )
        self._fixes = materialize(
            TrackWindow.of(fixes)
            .with_count("place")
            .rows.selectExpr("*", f"struct({struct_fields}) AS at")
        )
        self._tolerance_m = tolerance_m
        self._limit = max(task_rows(fixes.sparkSession), 2)
        self._too_long = f"last.place - first.place >= {self._limit}"

    def thin(self) -> DataFrame:
        spans = self._divide()
        short_span_fixes = self._fixes_of(
            spans.filter(f"NOT {self._too_long}")
        ).selectExpr("*", "first.place AS span")
        simplified_fixes = _simplify_groups(
            short_span_fixes, [*ANIMAL_KEY, "span"], self._tolerance_m
        ).drop("seq")
        # A long span that is already within the tolerance retains only its endpoints.
        endpoints = spans.selectExpr(
            *ANIMAL_KEY, "explode(array(first, last)) AS first"
        ).selectExpr("*", "first AS last")
        endpoint_fixes = self._fixes_of(endpoints.distinct()).select(
            *ANIMAL_KEY, *_FIX_COLUMNS
        )
        retained_fixes = materialize(
            simplified_fixes.union(endpoint_fixes).dropDuplicates(["fix_id"])
        )
        return (
            TrackWindow.of(retained_fixes)
            .with_count("seq")
            .rows.withColumn("seq", F.col("seq").cast("int"))
        )

    def _divide(self) -> DataFrame:
        """Split the tracks into spans that either fit in one task or are ``flat`` (within the tolerance).

        Repetitive tracks split unevenly, losing only a few fixes at one end per recursion level. Each pass therefore
        predicts a sequence of such splits from a sample, measures all predicted spans against the full data, and
        applies the splits for as long as the predictions hold.
        """
        arc_distance = distance_to_arc_m(
            Vector.of("at"), Vector.of("first"), Vector.of("last")
        )
        max_rows = self._limit
        stride = f"(1 + 2 * (last.place - first.place) DIV {max_rows})"
        in_sample = f"least(place - first.place, last.place - place) <= {max_rows // 4} OR place % {stride} = 0"
        is_pending = f"{self._too_long} AND NOT flat"
        tolerance_m = self._tolerance_m
        resolved_spans = []
        spans = self._fixes.groupBy(*ANIMAL_KEY).agg(
            *map(F.expr, ("min(at) first", "max(at) last", "false flat"))
        )
        while True:
            spans, counts = materialize_counting(
                spans.withColumn("root", F.col("first.place")), open=is_pending
            )
            resolved_spans.append(spans.filter(f"NOT ({is_pending})"))
            if not counts["open"]:
                return reduce(DataFrame.union, resolved_spans).select(*_SPAN_KEYS)
            samples = (
                self._fixes_of(spans.filter(is_pending))
                .filter(in_sample)
                .select(*spans.columns, "at")
            )
            predicted_spans = samples.groupBy(*ANIMAL_KEY, "root").applyInArrow(
                lambda sample: _predict_spans(sample, max_rows), spans.schema
            )
            spans = (
                self._fixes_of(predicted_spans)
                .groupBy(*spans.columns)
                .agg(
                    F.expr(
                        f"max(struct({arc_distance} AS offset, -place, at)) AS farthest"
                    )
                )
                .groupBy(*ANIMAL_KEY, "root")
                .applyInArrow(
                    lambda measured_spans: _split_measured_spans(
                        measured_spans, tolerance_m
                    ),
                    spans.schema,
                )
            )

    def _fixes_of(self, spans: DataFrame) -> DataFrame:
        """Range-join spans to their fixes, using fixed-size blocks of ``place`` as an equi-join key."""
        block_range = (
            f"sequence(first.place DIV {self._limit}, last.place DIV {self._limit})"
        )
        span_blocks, counts = materialize_counting(
            spans.selectExpr("*", f"explode({block_range}) AS block")
        )
        return (
            self._fixes.selectExpr("*", f"place DIV {self._limit} AS block")
            .join(
                broadcast_if_small(span_blocks, counts["rows"]), [*ANIMAL_KEY, "block"]
            )
            .filter("place BETWEEN first.place AND last.place")
        )


def _predict_spans(sample: pa.Table, max_rows: int) -> pa.Table:
    """Return a span and its oversized sub-spans, predicted by splitting its sample while splits fall near either end."""
    sorted_fixes = sample["at"].combine_chunks().sort(by="place")
    row_numbers = sorted_fixes.field("place").to_numpy()
    points = np.column_stack([sorted_fixes.field(axis) for axis in "xyz"])
    spans = [(0, len(sorted_fixes) - 1)]
    for first, last in spans:
        if len(spans) < LEVELS_PER_PASS and last - first > 1:
            interior_points = points[first + 1 : last]
            split_index = (
                first
                + 1
                + _angles_to_arcs(
                    *np.broadcast_arrays(interior_points, points[first], points[last])
                ).argmax()
            )
            if min(split_index, len(sorted_fixes) - 1 - split_index) <= max_rows // 4:
                spans += [
                    (a, b)
                    for a, b in ((first, split_index), (split_index, last))
                    if row_numbers[b] - row_numbers[a] >= max_rows
                ]
    root_span = sample.drop_columns("at")[:1]
    rows = [
        root_span.to_pylist()[0]
        | {"first": sorted_fixes[first].as_py(), "last": sorted_fixes[last].as_py()}
        for first, last in spans
    ]
    return pa.Table.from_pylist(rows, root_span.schema)


def _split_measured_spans(measured_spans: pa.Table, tolerance_m: float) -> pa.Table:
    """Split the longest span at its ``farthest`` fix, and repeat for each sub-span that was also measured."""
    spans_by_bounds = {
        (span["first"]["place"], span["last"]["place"]): span
        for span in measured_spans.to_pylist()
    }
    pending = [
        spans_by_bounds[max(spans_by_bounds, key=lambda bounds: bounds[1] - bounds[0])]
    ]
    leaves = []
    for candidate in pending:
        if (
            span := spans_by_bounds.get(
                (candidate["first"]["place"], candidate["last"]["place"])
            )
        ) is None:
            leaves.append(candidate)
        elif span["farthest"]["offset"] <= tolerance_m:
            leaves.append(span | {"flat": True})
        else:
            pending += [
                span | {"last": span["farthest"]["at"]},
                span | {"first": span["farthest"]["at"]},
            ]
    return pa.Table.from_pylist(leaves, measured_spans.drop_columns("farthest").schema)


def _simplify_groups(
    fixes: DataFrame, group_keys: list[str], tolerance_m: float
) -> DataFrame:
    def simplify_track(track: pa.Table) -> pa.Table:
        track = track.sort_by([(name, "ascending") for name in TRACK_ORDER])
        lon = np.radians(track["lon"].to_numpy())
        lat = np.radians(track["lat"].to_numpy())
        points = np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )
        simplified = track.select([*ANIMAL_KEY, *_FIX_COLUMNS]).filter(
            _douglas_peucker_mask(points, tolerance_m / EARTH_RADIUS_M)
        )
        return simplified.add_column(
            len(ANIMAL_KEY),
            "seq",
            pa.array(np.arange(1, len(simplified) + 1, dtype=np.int32)),
        )

    return (
        fixes.select(*group_keys, *_FIX_COLUMNS)
        .groupBy(*group_keys)
        .applyInArrow(simplify_track, _SIMPLIFIED_SCHEMA)
    )


def _douglas_peucker_mask(points: np.ndarray, tolerance: float) -> np.ndarray:
    """Return a boolean mask of the unit vectors to retain, vectorised over all spans at each recursion level."""
    keep_mask = np.zeros(len(points), dtype=bool)
    keep_mask[[0, -1]] = True
    pending = np.flatnonzero(~keep_mask)
    while len(pending):
        vertices = np.flatnonzero(keep_mask)
        next_vertex = np.searchsorted(vertices, pending)
        distances = _angles_to_arcs(
            points[pending],
            points[vertices[next_vertex - 1]],
            points[vertices[next_vertex]],
        )

        is_span_start = np.diff(next_vertex, prepend=0) > 0
        span_starts = np.flatnonzero(is_span_start)
        span_ids = np.cumsum(is_span_start) - 1
        max_distances = np.maximum.reduceat(distances, span_starts)
        farthest = np.minimum.reduceat(
            np.where(distances == max_distances[span_ids], pending, len(points)),
            span_starts,
        )
        keep_mask[farthest[max_distances > tolerance]] = True
        pending = pending[(max_distances[span_ids] > tolerance) & ~keep_mask[pending]]
    return keep_mask


def _angles_to_arcs(points: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the angular distance from each point to the minor arc between its ``a`` and ``b``."""

    def dot(u: np.ndarray, v: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", u, v)

    from_a = points - a
    from_b = points - b
    normal = np.cross(a, b - a)
    projects_onto_arc = (dot(np.cross(a, from_a), normal) > 0) & (
        dot(np.cross(from_b, b), normal) > 0
    )
    sine = np.abs(dot(from_a, normal)) / np.sqrt(
        np.where(projects_onto_arc, dot(normal, normal), 1)
    )
    chord = np.sqrt(np.minimum(dot(from_a, from_a), dot(from_b, from_b)))
    return np.where(
        projects_onto_arc,
        np.arcsin(np.minimum(sine, 1)),
        2 * np.arcsin(np.minimum(chord / 2, 1)),
    )

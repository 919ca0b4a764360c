"""Places where an animal stays put, such as dens, carcasses and dropped collars.

An anchor's run is the fixes from it up to the first that is out of reach. A run that lasts long enough is a
stay, and the search goes on after it. Otherwise it goes on with the next fix.

That rule is sequential, but no run can span a step of over twice the reach, so tracks fall apart into calm
stretches that are searched on their own. A stretch that outgrows a task is searched in blocks of whole days, and
the anchor of a stay that runs on is handed from block to block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackfence.functions.sphere import EARTH_RADIUS_M, Position, distance_m
from trackfence.functions.times import whole_seconds
from trackfence.model import ANIMAL_KEY, TRACK_ORDER
from trackfence.operators.rules import VISIBLE
from trackfence.operators.skew import join_key_summary
from trackfence.operators.tracks import TrackWindow, nearest_non_null
from trackfence.runtime.limits import task_rows
from trackfence.runtime.workspace import materialize, materialize_counting

_SEGMENT_KEYS = [*ANIMAL_KEY, "stretch"]
_BLOCK_KEYS = [*_SEGMENT_KEYS, "block"]

_ANCHOR_TYPE = (
    "struct<fix_id: bigint, fix_date: timestamp_ntz, lon: double, lat: double>"
)
_ENTRY_SCHEMA = f"project_id string, animal_id string, stretch bigint, block bigint, entry {_ANCHOR_TYPE}"
_PARTIAL_STAY_TYPE = f"struct<anchor: {_ANCHOR_TYPE}, last_seen_at: timestamp_ntz, n_fixes: long, n_published: long, ongoing: boolean>"
# Per block: its partial stays, the anchor of any stay that continues past it, and whether that stay covers the whole block.
_SEARCH_RESULT_SCHEMA = f"{_ENTRY_SCHEMA}, parts array<{_PARTIAL_STAY_TYPE}>, exit {_ANCHOR_TYPE}, filled boolean"


def find_stays(
    locations: DataFrame,
    published_locations: DataFrame,
    radius_m: float = 100,
    min_hours: int = 24,
) -> DataFrame:
    """Return one row per stay in the visible fixes, with its anchor, last date, and total and published fix counts."""
    search = _StaySearch(
        radius_m, min_hours, to_arrow_schema(StructType.fromDDL(_SEARCH_RESULT_SCHEMA))
    )
    fixes = materialize(
        _assign_blocks(
            _find_candidate_segments(locations, published_locations, radius_m),
            min_hours,
        )
    )

    def search_blocks(df: DataFrame) -> DataFrame:
        return df.groupBy(*_BLOCK_KEYS).applyInArrow(
            lambda block: search.through(block), _SEARCH_RESULT_SCHEMA
        )

    initial_results = search_blocks(
        fixes.selectExpr("*", f"CAST(NULL AS {_ANCHOR_TYPE}) AS entry")
    )
    results, counts = materialize_counting(initial_results, cut="block > 0")
    # Each pass finalises at least one more block per segment. Searches converge quickly, typically in two or three passes.
    while counts["cut"]:
        corrections = (
            results.drop("parts")
            .groupBy(*_SEGMENT_KEYS)
            .applyInArrow(_correct_entry_anchors, _ENTRY_SCHEMA)
        )
        corrections, counts = materialize_counting(corrections, cut="true")
        if counts["cut"]:
            results = materialize(
                results.join(corrections, _BLOCK_KEYS, "left_anti").union(
                    search_blocks(fixes.join(corrections, _BLOCK_KEYS))
                )
            )

    grouped_stays = results.selectExpr(*ANIMAL_KEY, "inline(parts)").groupBy(
        *ANIMAL_KEY, "anchor"
    )
    agg_exprs = (
        "max(last_seen_at) last_seen_at",
        "sum(n_fixes) n_fixes",
        "sum(n_published) n_published",
    )
    return grouped_stays.agg(
        *map(F.expr, agg_exprs), F.bool_or("ongoing").alias("ongoing")
    ).selectExpr(
        *ANIMAL_KEY,
        "anchor.fix_id AS first_fix_id",
        "anchor.fix_date AS arrived_at",
        "last_seen_at",
        "anchor.lon",
        "anchor.lat",
        "n_fixes",
        "n_published",
        "ongoing",
    )


def _find_candidate_segments(
    locations: DataFrame, published_locations: DataFrame, radius_m: float
) -> DataFrame:
    published_ids = published_locations.selectExpr(
        "fix_id", "true AS published"
    ).distinct()
    fixes = locations.where(f"{VISIBLE} AND geom IS NOT NULL").select(
        *ANIMAL_KEY, *TRACK_ORDER, "geom.lon", "geom.lat"
    )
    return materialize(
        TrackWindow.of(
            fixes.join(published_ids, "fix_id", "left").fillna(False, ["published"]),
            derived_from=locations,
        )
        .with_earlier(before=nearest_non_null("struct(lon, lat)"))
        .with_count(
            "stretch",
            f"{distance_m(Position.of('before'), Position('lon', 'lat'))} > {2.001 * radius_m}",
        )
        .with_later(next_id=nearest_non_null("fix_id"))
        .rows.selectExpr("* EXCEPT (before, next_id)", "next_id IS NULL AS is_last")
    )


def _assign_blocks(fixes: DataFrame, min_hours: int) -> DataFrame:
    """Partition each segment into blocks of days. A day here lasts ``min_hours``, so no stay fits within a single one.

    Each block also includes the next two non-empty days as lookahead, which is enough to determine which of its own
    fixes start a stay.
    """
    fixes = fixes.selectExpr(
        "*", f"{whole_seconds('fix_date')} DIV {3600 * min_hours} AS day"
    )
    partition_clause = f"PARTITION BY {', '.join(_SEGMENT_KEYS)}"
    preceding_count = f"sum(count) OVER ({partition_clause} ORDER BY day) - count"
    lagged_blocks = ", ".join(
        f"lag(home, {offset}, home) OVER ({partition_clause} ORDER BY day)"
        for offset in (1, 2)
    )
    day_blocks = (
        fixes.groupBy(*_SEGMENT_KEYS, "day")
        .count()
        .selectExpr(
            "*",
            f"({preceding_count}) DIV {task_rows(fixes.sparkSession)} home",
            f"count(*) OVER ({partition_clause}) n",
        )
        .where("n > 1")
        .selectExpr(
            *_SEGMENT_KEYS,
            "day",
            "home",
            f"array_distinct(array(home, {lagged_blocks})) AS blocks",
        )
    )
    assigned_fixes = join_key_summary(fixes, day_blocks, [*_SEGMENT_KEYS, "day"])
    return assigned_fixes.selectExpr(
        "* EXCEPT (day, blocks)", "explode(blocks) AS block"
    )


@dataclass(frozen=True)
class _StaySearch:
    reach_m: float
    min_hours: int
    result_schema: pa.Schema

    def through(self, block: pa.Table) -> pa.Table:
        """Detect stays among a block's own fixes, first continuing the stay of its ``entry`` anchor if it has one."""
        block = block.sort_by([(name, "ascending") for name in TRACK_ORDER])
        points = _to_unit_vectors(block["lon"].to_numpy(), block["lat"].to_numpy())
        dates = block["fix_date"].to_numpy()
        result = block.select([*_BLOCK_KEYS, "entry"])[:1].to_pylist()[0]
        n_own_fixes = int((block["home"].to_numpy() == result["block"]).sum())

        runs, end = [], 0
        if entry := result["entry"]:
            end = self._end_of_run(
                points, _to_unit_vectors(entry["lon"], entry["lat"]), 0
            )
            runs += [(entry, 0, end)] if end else []
        min_duration_indices = np.searchsorted(
            dates, dates[:n_own_fixes] + np.timedelta64(self.min_hours, "h")
        )
        candidates = np.flatnonzero(min_duration_indices < len(dates))
        for start in candidates[
            self._within_reach(
                points[candidates], points[min_duration_indices[candidates]]
            )
        ].tolist():
            if (
                start >= end
                and (run_end := self._end_of_run(points, points[start], start))
                > min_duration_indices[start]
            ):
                end = run_end
                runs.append(
                    (
                        block.select([*TRACK_ORDER, "lon", "lat"])[
                            start : start + 1
                        ].to_pylist()[0],
                        start,
                        end,
                    )
                )

        result["parts"] = [
            _summary(anchor, block[start : min(stop, n_own_fixes)])
            for anchor, start, stop in runs
        ]
        result["exit"], result["filled"] = (
            (runs[-1][0], runs[-1][1] == 0) if end > n_own_fixes else (None, False)
        )
        return pa.Table.from_pylist([result], self.result_schema)

    def _end_of_run(self, points: np.ndarray, anchor: np.ndarray, start: int) -> int:
        """Return the first index from ``start`` outside the anchor's radius, scanning in batches that double in size."""
        batch_size = 16
        while start < len(points):
            if not (
                in_radius := self._within_reach(
                    points[start : start + batch_size], anchor
                )
            ).all():
                return start + int(in_radius.argmin())
            start = start + batch_size
            batch_size = 2 * batch_size
        return len(points)

    def _within_reach(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.linalg.norm(a - b, axis=-1) <= 2 * np.sin(
            self.reach_m / EARTH_RADIUS_M / 2
        )


def _summary(anchor: dict, fixes: pa.Table) -> dict:
    return {
        "anchor": anchor,
        "last_seen_at": fixes["fix_date"][-1].as_py(),
        "n_fixes": len(fixes),
        "n_published": int(fixes["published"].to_numpy().sum()),
        "ongoing": fixes["is_last"][-1].as_py(),
    }


def _correct_entry_anchors(blocks: pa.Table) -> pa.Table:
    """Return the blocks of a segment that were searched with a stale ``entry`` anchor, with the anchor updated.

    A block fully covered by one stay is assumed to propagate whichever anchor it receives.
    """
    corrections, expected_entry = [], None
    for block in blocks.sort_by("block").to_pylist():
        if block["entry"] != expected_entry:
            corrections.append(block | {"entry": expected_entry})
        expected_entry = (
            expected_entry if expected_entry and block["filled"] else block["exit"]
        )
    return pa.Table.from_pylist(
        corrections, blocks.select([*_BLOCK_KEYS, "entry"]).schema
    )


def _to_unit_vectors(lon: np.ndarray | float, lat: np.ndarray | float) -> np.ndarray:
    lon, lat = np.radians(lon), np.radians(lat)
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1
    )

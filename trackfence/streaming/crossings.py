"""Alerts for animals that exit or re-enter their project's area, revised when late fixes arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackfence.model import ANIMAL_KEY, TRACK_ORDER
from trackfence.operators.geofence import Geofence
from trackfence.operators.rules import classify_fixes_by_side
from trackfence.operators.tracks import TrackWindow, nearest_non_null
from trackfence.plans.updates import upsert
from trackfence.runtime.limits import broadcast_if_small
from trackfence.runtime.parallel import run_in_parallel
from trackfence.runtime.workspace import materialize_counting
from trackfence.sources import schemas
from trackfence.sources.store import Snapshot, StateStore, Update
from trackfence.streaming.runner import start_stream

CROSSING_ALERTS = "crossing_alerts"
FIX_HISTORY = "sided_fixes"
MONTH_ENDPOINTS = "month_end_fixes"

# The fix history is sorted by slice. A slice is one month of data for one hash bucket of animals.
ANIMAL_BUCKETS = 256
_MONTHS_PER_BUCKET = 12 * 10_001
_SLICE_EXPR = f"pmod(hash({', '.join(ANIMAL_KEY)}), {ANIMAL_BUCKETS}) * {_MONTHS_PER_BUCKET} + 12 * year(fix_date) + month(fix_date)"

_FIX_COLUMNS = ["slice", *ANIMAL_KEY, *TRACK_ORDER, "inside"]
_ANIMAL_MONTH_KEY = ["slice", *ANIMAL_KEY]


def alert_on_crossings(
    stream_df: DataFrame,
    geofence: Geofence,
    store: StateStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain one alert for each fix that is on the opposite side of the boundary from the previous fix.

    A late fix can fall anywhere in a track, so every fix's inside/outside flag is stored in a table, which
    unlike per-animal streaming state can grow to any size. Each micro-batch reads only the slices its fixes
    belong to. A small table of each month's first and last fix provides the neighbours outside those slices.
    """
    return start_stream(
        CROSSING_ALERTS,
        stream_df,
        store,
        lambda state, batch_df: _revise_alerts(state, batch_df, geofence),
        trigger_interval,
    )


def _revise_alerts(
    state: Snapshot, batch_df: DataFrame, geofence: Geofence
) -> list[Update]:
    incoming_df, counts = materialize_counting(
        classify_fixes_by_side(batch_df, geofence).selectExpr(
            "*", f"{_SLICE_EXPR} AS slice"
        )
    )
    if not counts["rows"]:
        return []
    animal_months_df = broadcast_if_small(
        incoming_df.select(*_ANIMAL_MONTH_KEY).distinct(), counts["rows"]
    )
    combined_df = incoming_df.selectExpr(*_FIX_COLUMNS, "true AS is_new").union(
        read_adjacent_fixes(state, animal_months_df).selectExpr(*_FIX_COLUMNS, "false")
    )
    deduplicated_df = combined_df.groupBy(*_FIX_COLUMNS).agg(
        F.bool_and("is_new").alias("is_new")
    )
    track_window = TrackWindow.of(
        deduplicated_df, derived_from=combined_df
    ).with_earlier(previous=nearest_non_null("struct(fix_id, inside, is_new)"))

    # Only a new fix or the fix immediately after it can gain or lose an alert.
    is_revised = "IF(is_new, inside != previous.inside, previous.is_new)"
    fixes_df, counts = materialize_counting(
        track_window.rows, new="is_new", revised=is_revised
    )
    if not counts["new"]:
        return []
    revised_ids_df = broadcast_if_small(
        fixes_df.filter(is_revised).select("fix_id"), counts["revised"]
    )
    alerts_df = fixes_df.filter(
        f"{is_revised} AND inside != previous.inside"
    ).selectExpr(
        "*",
        "IF(inside, 'entry', 'exit') AS direction",
        "previous.fix_id AS previous_fix_id",
    )
    return run_in_parallel(
        state.store.spark,
        lambda: upsert(state, CROSSING_ALERTS, revised_ids_df, alerts_df),
        lambda: upsert(
            state,
            MONTH_ENDPOINTS,
            animal_months_df,
            _get_month_endpoints(
                fixes_df.join(animal_months_df, _ANIMAL_MONTH_KEY, "left_semi")
            ),
        ),
        lambda: Update(
            append={
                FIX_HISTORY: fixes_df.filter("is_new").orderBy(
                    *schemas.order(FIX_HISTORY)
                )
            }
        ),
    )


def read_adjacent_fixes(state: Snapshot, animal_months_df: DataFrame) -> DataFrame:
    """Read the stored fixes that could be adjacent to a fix in the given animal-months."""
    # Literal slice IDs enable Parquet predicate pushdown. The collected list is bounded by buckets times months.
    slice_ids = [
        slice_id
        for (slice_id,) in animal_months_df.select("slice").distinct().collect()
    ]
    history_df = (
        state.get(FIX_HISTORY)
        .filter(F.col("slice").isin(slice_ids))
        .join(animal_months_df, _ANIMAL_MONTH_KEY, "left_semi")
    )
    return history_df.unionByName(
        state.get(MONTH_ENDPOINTS).join(animal_months_df, ANIMAL_KEY, "left_semi")
    )


def _get_month_endpoints(fixes_df: DataFrame) -> DataFrame:
    fix_struct = "struct(fix_date, fix_id, inside)"
    endpoints_df = fixes_df.groupBy(*_ANIMAL_MONTH_KEY).agg(
        F.expr(f"array_distinct(array(min({fix_struct}), max({fix_struct}))) AS ends")
    )
    return endpoints_df.selectExpr(*_ANIMAL_MONTH_KEY, "inline(ends)")

"""Apply manual corrections to published rows by row id."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.functions.geometry import is_on_globe, point
from trackfence.functions.measures import fits_float32
from trackfence.model import LOCATION, MOVEMENT, RecordKind
from trackfence.plans.updates import apply_edits, append_to_quarantine
from trackfence.runtime.limits import broadcast_if_small
from trackfence.runtime.workspace import materialize_counting
from trackfence.sources.store import StateStore

REJECTED_TABLE = "rejected_corrections"

log = logging.getLogger(__name__)


def correct_points(corrections: DataFrame, store: StateStore) -> DataFrame:
    """Update the positions of published fixes. Project boundaries are not checked.

    Returns the ``row_id`` and ``correction_id`` of each applied correction.
    """
    edits = corrections.withColumns(
        {
            "usable": is_on_globe(F.col("lon"), F.col("lat")),
            "value": point("lon", "lat"),
        }
    )
    return _apply_corrections(edits, store, LOCATION, "geom")


def correct_speeds(corrections: DataFrame, store: StateStore) -> DataFrame:
    """Update the speeds of published movements. Their labels are not recomputed.

    Returns the ``row_id`` and ``correction_id`` of each applied correction.
    """
    edits = corrections.withColumns(
        {"usable": fits_float32("speed"), "value": F.col("speed").cast("float")}
    )
    return _apply_corrections(edits, store, MOVEMENT, "speed")


def _apply_corrections(
    edits: DataFrame, store: StateStore, kind: RecordKind, column: str
) -> DataFrame:
    """Set a column to each row's latest ``usable`` ``value``. Quarantine invalid and unmatched edits with a reason."""
    state = store.snapshot()
    published = state[kind.published]
    kind_edits = edits.filter(F.col("kind") == kind.name)

    latest_edits, counts = materialize_counting(
        kind_edits.filter("usable")
        .groupBy("row_id")
        .agg(
            F.max("correction_id").alias("correction_id"),
            F.max_by("value", "correction_id").alias(column),
        )
    )
    matched, counts = materialize_counting(
        published.select("row_id").join(
            broadcast_if_small(latest_edits, counts["rows"]), "row_id"
        )
    )
    applied = broadcast_if_small(matched, counts["rows"])
    n_applied = counts["rows"]

    invalid = kind_edits.filter("NOT usable").selectExpr("*", "'unusable' AS reason")
    unmatched = (
        kind_edits.filter("usable")
        .join(applied, "row_id", "left_anti")
        .selectExpr("*", "'unmatched' AS reason")
    )
    state.commit(
        *(apply_edits(state, kind, applied.drop("correction_id")) if n_applied else []),
        append_to_quarantine(
            state,
            REJECTED_TABLE,
            invalid.unionByName(unmatched).distinct(),
            ["correction_id"],
        ),
    )
    log.info(
        "%s: corrected %d rows; see %s for unusable and unmatched edits",
        kind.published,
        n_applied,
        REJECTED_TABLE,
    )
    return applied.drop(column)

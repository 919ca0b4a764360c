"""Change detection: find the records to add to or retract from the map.

The diff compares keys only and uses no date watermark. Late-arriving fixes are therefore always published,
and in-place updates to published rows are not propagated.
"""

from __future__ import annotations

from enum import IntEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.model import RecordKind
from trackfence.operators.geofence import Geofence
from trackfence.operators.ledger import join_source_rows, filter_untracked
from trackfence.operators.rules import (
    RULES,
    apply_geofence,
    mark_opted_in,
    filter_opted_in,
    filter_publishable,
)


class SyncAction(IntEnum):
    """The action a sync must take for a key. Integer codes keep rows small when all keys are shuffled."""

    RETRACT = 1
    ADD = 2
    # The row would be added, but is missing a required value.
    QUARANTINE = 3
    # The key is null or duplicated, so the sync must abort.
    BAD_IN_SOURCE = 4
    BAD_IN_LEDGER = 5


def find_additions(
    kind: RecordKind,
    source: DataFrame,
    ledger: DataFrame,
    geofence: Geofence,
    projects: DataFrame,
) -> DataFrame:
    """Return the publishable source rows of opted-in projects that are not yet in the ledger."""
    return filter_publishable(
        filter_untracked(filter_opted_in(source, projects), kind, ledger),
        kind,
        geofence,
    )


def find_retractions(
    kind: RecordKind, source: DataFrame, ledger: DataFrame, geofence: Geofence
) -> DataFrame:
    """Return the ledger keys that must be retracted, regardless of project opt-in.

    ``reason`` is ``deleted``, ``hidden`` or ``outside``. Rules are evaluated before the join to avoid
    shuffling geometries.
    """
    geofenced = apply_geofence(source, kind, geofence, RULES[kind].place_matters)
    retraction_reasons = geofenced.selectExpr(
        *kind.key, f"{RULES[kind].retraction} AS reason"
    )
    return (
        join_source_rows(ledger, kind, retraction_reasons)
        .selectExpr(*kind.key, "IF(in_source, reason, 'deleted') AS reason")
        .filter("reason IS NOT NULL")
        .distinct()
    )


def find_changed_keys(
    kind: RecordKind,
    source: DataFrame,
    ledger: DataFrame,
    geofence: Geofence,
    projects: DataFrame,
    strict: bool = True,
) -> DataFrame:
    """Return each key that requires a :class:`SyncAction`, with its code in ``action``.

    One source scan and one shuffle of keys find the additions, the retractions, and any null or duplicate
    keys in the source or ledger. If ``strict`` is false, duplicate ledger keys are treated as a single entry.
    """
    rules = RULES[kind]
    candidate_action_expr = f"""
        CASE
            WHEN {rules.retraction} IS NOT NULL THEN {SyncAction.RETRACT:d}
            WHEN opted_in AND {rules.may_show} THEN IF({rules.storable}, {SyncAction.ADD:d}, {SyncAction.QUARANTINE:d})
        END
    """
    has_null_key = " OR ".join(f"{name} IS NULL" for name in kind.key)
    action_expr = f"""
        CASE
            WHEN n_source > 1 OR (n_source = 1 AND ({has_null_key})) THEN {SyncAction.BAD_IN_SOURCE:d}
            WHEN (n_ledger > 1 AND {strict}) OR {has_null_key} THEN {SyncAction.BAD_IN_LEDGER:d}
            WHEN n_ledger = 0 THEN nullif(verdict, {SyncAction.RETRACT:d})
            WHEN n_source = 0 OR verdict = {SyncAction.RETRACT:d} THEN {SyncAction.RETRACT:d}
        END
    """
    return (
        mark_opted_in(
            apply_geofence(source, kind, geofence, rules.place_matters), projects
        )
        .selectExpr(
            *kind.key, "true AS in_source", f"{candidate_action_expr} AS verdict"
        )
        .union(ledger.selectExpr(*kind.key, "false", "NULL"))
        .groupBy(*kind.key)
        .agg(
            F.expr("count_if(in_source) AS n_source"),
            F.expr("count_if(NOT in_source) AS n_ledger"),
            F.expr("max(verdict) AS verdict"),
        )
        .selectExpr(*kind.key, f"{action_expr} AS action")
        .filter("action IS NOT NULL")
    )

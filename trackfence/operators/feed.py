"""Process the change data capture (CDC) feed of inserts, updates and deletes of source fixes.

Only the change with the highest ``change_id`` is applied to each fix, so duplicate and out-of-order
delivery are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackfence.model import LOCATION
from trackfence.operators.geofence import Geofence
from trackfence.operators.rules import RULES, mark_opted_in
from trackfence.sources import schemas

IS_DELETE = "(op = 'delete')"

_CHANGE_DATE_EXPR = "CAST(changed_at AS DATE)"
_FIX_VALUE_COLUMNS = [
    name for name in schemas.columns(LOCATION.source) if name != "fix_id"
]


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the change with the highest ``change_id`` for each fix."""
    latest_change = F.max_by(
        F.struct("change_id", "op", *_FIX_VALUE_COLUMNS), "change_id"
    )
    return (
        changes.groupBy("fix_id")
        .agg(latest_change.alias("last"))
        .selectExpr("fix_id", "last.*")
    )


def get_change_dates(changes: DataFrame) -> DataFrame:
    """Return the distinct dates in the change feed as ``run_date``."""
    return changes.selectExpr(f"{_CHANGE_DATE_EXPR} AS run_date").distinct()


def compute_daily_ledger_changes(
    locations: DataFrame,
    changes: DataFrame,
    ledger: DataFrame,
    geofence: Geofence,
    projects: DataFrame,
) -> DataFrame:
    """Replay the feed as end-of-day syncs and return ``run_date``, ``fix_id`` and ``action``.

    Fixes are independent, so all days are computed in one pass instead of one sync per day. Each state
    of a fix forces it into the ledger, forces it out, or leaves it unchanged. An ``add`` or ``retract``
    action is emitted on each day the forced state differs from the previous one. Changes are first
    deduplicated per fix and day, so a window partition never has more rows than the feed has days.
    """
    first_change_date = changes.selectExpr(f"min({_CHANGE_DATE_EXPR})").scalar()
    fix_window = Window.partitionBy("fix_id").orderBy("run_date")
    previous_forced = F.last("forced", ignorenulls=True).over(
        fix_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _build_state_history(locations, changes, ledger, geofence, projects)
        .repartition("fix_id")
        .withColumn("run_date", F.coalesce("run_date", first_change_date))
        .groupBy("fix_id", "run_date")
        .agg(F.max("state").alias("state"), F.expr("count(tracked) > 0 AS tracked"))
        .withColumn("forced", F.max("state").over(fix_window)["forced"])
        .withColumn(
            "before", F.coalesce(previous_forced, F.first("tracked").over(fix_window))
        )
        .filter("forced != before AND run_date IS NOT NULL")
        .selectExpr("run_date", "fix_id", "IF(forced, 'add', 'retract') AS action")
    )


def _build_state_history(
    locations: DataFrame,
    changes: DataFrame,
    ledger: DataFrame,
    geofence: Geofence,
    projects: DataFrame,
) -> DataFrame:
    """Return the state history of each fix, with a null ``run_date`` for initial states.

    The effective state is the running maximum. A change takes precedence over the snapshot, which takes
    precedence over the default state of every ``tracked`` fix: missing from the source.
    """
    rules = RULES[LOCATION]
    forced_expr = f"""
        CASE
            WHEN {IS_DELETE} OR {rules.retraction} IS NOT NULL THEN false
            WHEN opted_in AND {rules.may_show} THEN true
        END
    """

    def add_state(fixes: DataFrame, rank: int) -> DataFrame:
        state_expr = (
            f"struct({rank} AS rank, change_id, {forced_expr} AS forced) AS state"
        )
        return mark_opted_in(geofence.test_points(fixes), projects).selectExpr(
            "*", state_expr
        )

    default_states = ledger.selectExpr(
        "fix_id",
        "struct(0 AS rank, 0L AS change_id, false AS forced) AS state",
        "true AS tracked",
    )
    snapshot_states = add_state(
        locations.selectExpr("*", "'snapshot' AS op", "0L AS change_id"), 1
    ).select("fix_id", "state")
    change_states = (
        add_state(changes, 2)
        .groupBy("fix_id", F.expr(f"{_CHANGE_DATE_EXPR} AS run_date"))
        .agg(F.max("state").alias("state"))
    )
    return default_states.unionByName(
        snapshot_states, allowMissingColumns=True
    ).unionByName(change_states, allowMissingColumns=True)

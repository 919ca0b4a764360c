"""Publish fixes or movements as they arrive, with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackfence.model import RecordKind
from trackfence.operators.geofence import Geofence
from trackfence.operators.ledger import filter_untracked
from trackfence.operators.publishing import prepare_for_publishing
from trackfence.operators.rules import RULES, filter_opted_in, filter_publishable
from trackfence.plans.sync import QUARANTINE
from trackfence.plans.updates import publish, append_to_quarantine
from trackfence.runtime.limits import broadcast_if_small
from trackfence.runtime.workspace import materialize_counting
from trackfence.sources.store import Snapshot, StateStore, Update
from trackfence.streaming.runner import start_stream


def publish_arrivals(
    stream_df: DataFrame,
    kind: RecordKind,
    geofence: Geofence,
    projects: DataFrame,
    store: StateStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append the incoming rows that a batch sync would add. Retractions are left to the sync.

    The ledger is the only state, so duplicates are detected no matter how late they are redelivered. Each
    micro-batch is geofenced like a static table, so a skewed project is salted if the boundaries can't be broadcast.
    """
    storable_condition = RULES[kind].storable

    def plan_batch(snapshot: Snapshot, batch_df: DataFrame) -> list[Update]:
        publishable_df = filter_publishable(
            filter_opted_in(batch_df, projects), kind, geofence
        )
        new_df, counts = materialize_counting(
            _deduplicate_untracked(publishable_df, kind, snapshot[kind.ledger]),
            add=storable_condition,
            refuse=f"NOT {storable_condition}",
        )
        return [
            (
                publish(
                    snapshot,
                    kind,
                    prepare_for_publishing(new_df.filter(storable_condition), kind),
                )
                if counts["add"]
                else Update()
            ),
            (
                append_to_quarantine(
                    snapshot,
                    QUARANTINE,
                    new_df.filter(f"NOT {storable_condition}"),
                    kind.key,
                )
                if counts["refuse"]
                else Update()
            ),
        ]

    return start_stream(kind.published, stream_df, store, plan_batch, trigger_interval)


def _deduplicate_untracked(
    batch_df: DataFrame, kind: RecordKind, ledger: DataFrame
) -> DataFrame:
    """Deduplicate a batch by key and drop keys already in the ledger, without shuffling the much larger ledger.

    For both record kinds, the last key column increases over time, so Parquet data skipping can prune older ledger data.
    """
    deduplicated_df, counts = materialize_counting(batch_df.dropDuplicates(kind.key))
    increasing_column = kind.key[-1]
    recent_ledger_df = ledger.filter(
        F.col(increasing_column)
        >= deduplicated_df.select(F.min(increasing_column)).scalar()
    )
    tracked_df = recent_ledger_df.join(
        broadcast_if_small(deduplicated_df, counts["rows"]), kind.key, "left_semi"
    )
    return filter_untracked(
        deduplicated_df, kind, broadcast_if_small(tracked_df, counts["rows"])
    )

"""Load transferred rows directly into a published table and its ledger."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from trackfence.model import RecordKind
from trackfence.operators.publishing import to_published_layout
from trackfence.operators.transfers import convert_transfers, assign_outcomes
from trackfence.plans.updates import publish, append_to_quarantine
from trackfence.runtime.workspace import materialize, materialize_counting
from trackfence.sources.store import StateStore, Update

QUARANTINE = "quarantined_transfers"

IS_LOADED = "outcome = 'loaded'"
IS_REJECTED = "sent IS NOT NULL"

log = logging.getLogger(__name__)


def load_transfers(
    transfers: DataFrame, kind: RecordKind, store: StateStore
) -> DataFrame:
    """Publish the valid, new rows of one kind, and quarantine the invalid ones in their raw form.

    The sender is responsible for opt-in and boundary checks. Labels are left for the next sync to fill.
    Returns every transfer with its converted values and its ``outcome``.
    """
    state = store.snapshot()
    converted = materialize(convert_transfers(transfers, kind))
    classified, counts = materialize_counting(
        assign_outcomes(converted, kind, state[kind.ledger]),
        loaded=IS_LOADED,
        refused=IS_REJECTED,
    )
    state.commit(
        (
            publish(
                state, kind, to_published_layout(classified.filter(IS_LOADED), kind)
            )
            if counts["loaded"]
            else Update()
        ),
        append_to_quarantine(
            state,
            QUARANTINE,
            classified.filter(IS_REJECTED).selectExpr("sent.*", "outcome"),
            ["transfer_id"],
        ),
    )
    log.info(
        "%s: loaded %d transfers, quarantined %d",
        kind.published,
        counts["loaded"],
        counts["refused"],
    )
    return classified.drop("sent")

"""Helpers for reading documents, deriving their keys and joining operator results back to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.llm.support.stages import CheckpointedStage, checkpoint_stage
from trackfence.runtime.limits import KEY_BYTES, broadcast_if_small

TEXT_EXPR = "make_valid_utf8(coalesce(CAST(text AS string), ''))"

# Composite key that identifies a document even when ids are null or duplicated. Sorts by id with nulls last.
DOCUMENT_KEY_EXPR = (
    "named_struct('unnamed', doc_id IS NULL, 'id', coalesce(CAST(doc_id AS bigint), 0),"
    " 'content', xxhash64(coalesce(CAST(text AS string), '')))"
)
DOCUMENT_KEY_TYPE = "struct<unnamed: boolean, id: bigint, content: bigint>"

# 128-bit text fingerprint. Candidate searches use only ``node``; results are joined back on both columns.
FINGERPRINT_EXPRS = ("xxhash64(text) AS node", "xxhash64(1, text) AS checksum")
TEXT_KEY = ["node", "checksum"]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``document`` key and the ``text``, which is never null."""
    return docs.selectExpr(f"{DOCUMENT_KEY_EXPR} AS document", f"{TEXT_EXPR} AS text")


def attach_texts(docs: DataFrame, requests: CheckpointedStage) -> DataFrame:
    """Join the ``text`` onto ``requests``, which must have at most one row per ``document`` key."""
    return select_keyed_texts(docs).join(_broadcast_if_small(requests), "document")


def join_document_results(docs: DataFrame, results: CheckpointedStage) -> DataFrame:
    """Left-join documents to ``results``, which must have at most one row per ``document`` key.

    The input columns are nested in the ``original`` struct to avoid column name collisions.
    """
    packed = docs.select(
        F.struct("*").alias("original"), F.expr(DOCUMENT_KEY_EXPR).alias("document")
    )
    return packed.join(_broadcast_if_small(results), "document", "left")


def deduplicate_by_group(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Keep ungrouped documents unchanged, plus one row for each member ``document`` where ``stays`` is true."""
    decisions = members.groupBy("document", "stays").count()
    decisions = checkpoint_stage(
        decisions.filter("NOT stays OR count > 1").drop("count"), repeated="int(stays)"
    )
    joined = join_document_results(docs, decisions)
    deduped = joined.filter("stays IS NULL")
    if decisions.totals["repeated"]:
        deduped = deduped.union(joined.filter("stays").dropDuplicates(["document"]))
    return unpack_with_results(deduped)


def unpack_with_results(packed: DataFrame, **result_exprs: str) -> DataFrame:
    """Flatten the ``original`` struct, adding or replacing a column for each named SQL expression."""
    row = F.col("original")
    for name, expression in result_exprs.items():
        row = row.withField(name, F.expr(expression))
    return packed.select(row.alias("row")).select("row.*")


def _broadcast_if_small(stage: CheckpointedStage) -> DataFrame:
    """Broadcast the stage to avoid shuffling the texts if it fits the limit, counting its arrays' ``list_bytes``."""
    row_bytes = KEY_BYTES + stage.totals.get("list_bytes", 0) // max(stage.count, 1)
    return broadcast_if_small(stage.rows, stage.count, row_bytes)

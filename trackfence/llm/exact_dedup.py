"""Exact deduplication using a three-stage salted aggregation, so that large duplicate groups do not skew tasks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackfence.llm.support.documents import DOCUMENT_KEY_EXPR, deduplicate_by_group
from trackfence.llm.support.stages import skew_safe_join, checkpoint_stage
from trackfence.runtime.limits import broadcast_if_small

WHITE_SPACE = " \t\n\x0b\x0c\r"


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame, salts: int = 64, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Map each document to the canonical row of its duplicate group, comparing texts without ASCII whitespace.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``digest`` of the text with whitespace removed.
    The canonical row has the longest original text, with ties broken by smallest id (nulls last). Only one of several
    identical rows is kept. Null, empty and whitespace-only texts form one group. Other columns are ignored.

    Each task first pre-aggregates its duplicates to one candidate. The candidates for a digest are aggregated in up
    to ``salts`` buckets, and the bucket results are then merged. All three stages group by the full content, so hash
    collisions never merge distinct texts.
    """
    return _group_duplicates(docs, salts, digest).selectExpr(
        "if(document.unnamed, NULL, document.id) AS doc_id",
        "if(winner.unnamed, NULL, winner.id) AS keep_id",
        "group_size",
        "kept",
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, salts: int = 64) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, unchanged."""
    duplicates_df = _group_duplicates(docs, salts, sha256).filter("group_size > 1")
    return deduplicate_by_group(
        docs, duplicates_df.selectExpr("document", "document = winner AS stays")
    )


def _group_duplicates(
    docs: DataFrame, salts: int, digest: Callable[[Column], Column]
) -> DataFrame:
    """Return each row's ``document`` key, ``digest`` and ``kept`` flag, with its group's ``winner`` and ``group_size``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    content = text
    for character in WHITE_SPACE:
        content = F.replace(content, F.lit(character))
    sort_key = F.struct(
        (-F.length(text)).alias("shortness"),
        F.expr(DOCUMENT_KEY_EXPR).alias("document"),
    )
    hashed_df = docs.select(
        sort_key.alias("claim"), content.alias("content")
    ).withColumn("digest", digest(F.col("content")))

    # All rows in a partition share a salt, so partial aggregation emits one row per partition and content.
    salted_agg_df = (
        hashed_df.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "content", "salt")
        .agg(F.min("claim").alias("winner"), F.count("*").alias("group_size"))
    )
    canonical_df = (
        salted_agg_df.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("winner").alias("winner"), F.sum("group_size").alias("group_size"))
        .withColumn("collides", F.count("*").over(Window.partitionBy("digest")) > 1)
    )

    # Join documents to their group on digest, including the content in the join key only for hash collisions.
    content_if_collision = F.expr("if(collides, content, '')")
    groups = checkpoint_stage(
        canonical_df.withColumn("content", content_if_collision),
        collisions="int(collides)",
    )
    collisions_df = (
        groups.rows.filter("collides").select("digest", "collides").distinct()
    )
    members = hashed_df.join(
        broadcast_if_small(collisions_df, groups.totals["collisions"]), "digest", "left"
    )
    row_id = F.monotonically_increasing_id().alias("serial")
    members = checkpoint_stage(
        members.select("claim", "digest", content_if_collision.alias("content"), row_id)
    )

    # Identical rows differ only in their checkpointed row ids. Aggregating picks one without shuffling all to one task.
    join_keys = ["digest", "content"]
    kept_ids_df = members.rows.groupBy(*join_keys).agg(
        F.expr("min(struct(claim, serial)).serial AS kept_serial")
    )
    return skew_safe_join(
        members, groups.rows.join(kept_ids_df.hint("merge"), join_keys), join_keys
    ).selectExpr(
        "claim.document",
        "winner.document AS winner",
        "group_size",
        "serial = kept_serial AS kept",
        "digest",
    )

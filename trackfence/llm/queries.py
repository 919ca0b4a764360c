"""Queries that run each corpus operator with production settings, given a Spark session and a folder of tables.

The folder contains ``documents.parquet`` and, where needed, ``benchmark.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfence.llm.decontamination import find_contamination
from trackfence.llm.exact_dedup import find_exact_duplicates
from trackfence.llm.jaccard_join import find_near_duplicates
from trackfence.llm.language import (
    PieceVocabulary,
    identify_languages,
    train_language_model,
)
from trackfence.llm.line_dedup import deduplicate_lines
from trackfence.llm.packing import split_into_pieces, assign_pieces_to_sequences
from trackfence.llm.passage_dedup import deduplicate_passages
from trackfence.llm.sharding import Records, SlotMap
from trackfence.llm.tokens import count_tokens, load_encoder
from trackfence.llm.toxicity import score_toxicity, train_toxicity_model
from trackfence.runtime.workspace import new_scratch_path

N_SHARDS = 24
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on an 80% split of the documents."""
    docs = read_table(spark, folder).withColumn("held_out", _fold_id(5) == 0)
    model = train_language_model(docs.filter("NOT held_out"), PieceVocabulary())
    predictions = identify_languages(docs.select("doc_id", "held_out", "text"), model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, folder)).withColumnRenamed(
        "digest", "text_sha256"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a position in one of 24 size-balanced shards, using a newly saved slot map."""
    records = Records(read_table(spark, folder))
    slot_map_path = new_scratch_path(spark, "slot-maps")
    records.plan(N_SHARDS).save(spark, slot_map_path)
    return records.assign(SlotMap.load(spark, slot_map_path)).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "CAST(NULL AS int) AS grown_shard",
        "virtual_slot",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the 1024-token training sequences."""
    return compute_sequence_layout(read_table(spark, folder))


def compute_sequence_layout(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences, replacing each piece's token ids with their checksum."""
    pieces = split_into_pieces(
        docs, load_encoder(), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those that exceed the training sequence length."""
    counts = count_tokens(read_table(spark, folder), load_encoder())
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {SEQUENCE_TOKENS} AS over_limit"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing for a few substituted words."""
    contamination = find_contamination(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )
    return contamination.select("doc_id", "contaminated", "n_hits", "leaked_item")


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return deduplicate_lines(read_table(spark, folder).select("doc_id", "text"))


def texts_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that occur earlier in the corpus."""
    deduped = deduplicate_passages(read_table(spark, folder).select("doc_id", "text"))
    return deduped.select("doc_id", "has_repeat", "n_removed_bytes", "removed", "text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, using five-word shingles and a Jaccard similarity threshold of 0.75."""
    return find_near_duplicates(read_table(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out 25% of the labels from training."""
    docs = read_table(spark, folder)
    held_out = _fold_id(4) == 2
    model = train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def _fold_id(n_folds: int) -> Column:
    """Assign a deterministic fold by ``doc_id``. Null ids get a null fold and are never used for training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds

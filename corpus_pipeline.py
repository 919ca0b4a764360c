"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every stage except
the last preserves the input columns. See each operator's documentation for how it handles nulls, duplicate rows
and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfence.llm.decontamination import drop_contaminated
from trackfence.llm.jaccard_join import drop_near_duplicates
from trackfence.llm.language import (
    PieceVocabulary,
    filter_by_language_score,
    train_language_model,
)
from trackfence.llm.line_dedup import deduplicate_lines
from trackfence.llm.queries import read_table, compute_sequence_layout
from trackfence.llm.stage_results import StageResultStore
from trackfence.runtime.workspace import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled documents, then drop those with no letters or a low language score."""
    return filter_by_language_score(docs, train_language_model(docs, PieceVocabulary()))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, drop documents that end up blank, and recompute ``n_chars`` if present."""
    deduped_df = deduplicate_lines(docs, count_column=None).filter(
        F.col("text").rlike(r"\S")
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates by five-word shingle similarity, keeping the document with the smallest id per group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece to a position in a training sequence."""
    return compute_sequence_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage's output is written as Parquet under ``output`` and read back. ``output`` defaults to a new directory
    in the cluster's shared storage. Rerunning with the same ``output`` resumes after the last completed stage.
    """
    input_paths = [f"{sf_dir}/{table}.parquet" for table in ("documents", "benchmark")]
    result_store = StageResultStore(
        spark, output or new_scratch_path(spark, "corpus"), input_paths
    )
    docs = read_table(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        if stage_name not in result_store:
            result_store.write(stage_name, stage_fn(spark, docs, sf_dir))
        docs = result_store.read(stage_name)
    return docs

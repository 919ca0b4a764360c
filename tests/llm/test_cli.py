"""End-to-end tests for the corpus CLI, with Parquet input and output. The toxic term used here is made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import create_documents_df, random_text
from trackfence.llm.cli import main
from trackfence.llm.sharding import SlotMap

LONG_TEXT = random_text(random.Random(31), 80)
SHORT_TEXT = random_text(random.Random(32), 20)
ROWS = [(1, LONG_TEXT), (2, LONG_TEXT), (3, f"{LONG_TEXT} end"), (4, SHORT_TEXT)]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command on the ``docs`` table and returns its output directory."""
    create_documents_df(spark, ROWS, lang=["xx"] * len(ROWS)).write.parquet(
        f"{tmp_path}/docs"
    )

    def run_command(command, *options, docs="docs", output=None):
        output_dir = f"{tmp_path}/{output or command}"
        main(
            [command, "--docs", f"{tmp_path}/{docs}", "--output", output_dir, *options]
        )
        return output_dir

    return run_command


def collect_by_doc_id(spark, path, expression):
    return dict(spark.read.parquet(path).selectExpr("doc_id", expression).collect())


@pytest.mark.parametrize(
    ("name", "untouched"),
    [
        ("drop-copies", {1, 3, 4}),
        ("drop-near-copies", {1, 4}),
        ("cut-lines", {1, 4}),
        ("cut-passages", {1, 4}),
    ],
)
def test_dedup_commands_remove_duplicates(spark, run, name, untouched):
    texts = collect_by_doc_id(spark, run(name), "text")
    assert {doc_id for doc_id, text in ROWS if texts.get(doc_id) == text} == untouched


def test_drops_contaminated_documents(spark, run, tmp_path):
    create_documents_df(spark, [(1, SHORT_TEXT)]).withColumnRenamed(
        "doc_id", "item_id"
    ).write.parquet(f"{tmp_path}/items")
    assert set(
        collect_by_doc_id(
            spark, run("drop-leaks", "--benchmark", f"{tmp_path}/items"), "text"
        )
    ) == {1, 2, 3}


def test_saved_models_score_without_retraining(spark, run, tmp_path):
    assert set(
        collect_by_doc_id(
            spark, run("language", "--model", run("train-language")), "lang_pred"
        ).values()
    ) == {"xx"}

    rng = random.Random(33)
    rows = [
        (doc_id, random_text(rng, 5) + " fizzbucket" * (doc_id % 2))
        for doc_id in range(80)
    ]
    create_documents_df(spark, rows).selectExpr(
        "*", "doc_id % 2 AS toxic"
    ).write.parquet(f"{tmp_path}/labelled")
    model_path = run(
        "train-toxicity", "--labels", f"{tmp_path}/labelled", docs="labelled"
    )
    flagged = collect_by_doc_id(
        spark, run("toxicity", "--model", model_path, docs="labelled"), "score > 0.5"
    )
    assert flagged == {doc_id: doc_id % 2 == 1 for doc_id, _ in rows}


def test_packed_sequences_contain_all_tokens_and_one_eos_per_document(spark, run):
    token_counts = collect_by_doc_id(spark, run("count-tokens"), "n_tokens")
    packed_rows = spark.read.parquet(
        run("pack", "--capacity", "64", "--end-id", "50256")
    ).collect()
    sequences = [np.frombuffer(row.ids, "<u4") for row in packed_rows]
    assert max(map(len, sequences)) == 64 and sum(map(len, sequences)) == sum(
        token_counts.values()
    ) + len(ROWS)
    assert (np.concatenate(sequences) == 50256).sum() == len(ROWS)


def test_rebalance_adds_version_and_rejects_existing_output(spark, run, tmp_path):
    maps_args = ("--maps", f"{tmp_path}/maps")
    initial_shards = collect_by_doc_id(
        spark, run("shard", *maps_args, "--shards", "2"), "shard"
    )
    with pytest.raises(AnalysisException):
        run("shard", *maps_args, "--rebalance")
    assert (
        collect_by_doc_id(
            spark, run("shard", *maps_args, "--rebalance", output="again"), "shard"
        )
        == initial_shards
    )
    assert (
        set(initial_shards.values()) == {0, 1}
        and SlotMap.load(spark, maps_args[1]).version == 2
    )

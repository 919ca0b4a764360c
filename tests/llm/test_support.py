from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import brute_force_components
from trackfence.llm.support import linking, postings
from trackfence.llm.support.ragged import item_row_indices
from trackfence.llm.support.stages import skew_safe_join, checkpoint_stage
from trackfence.llm.support.texts import TextBuffer, WordCache
from trackfence.llm.support.union_find import union_find
from trackfence.runtime.limits import TASK_ROWS_CONF


@given(st.lists(st.text("ab \n\0é", max_size=40), min_size=1))
def test_word_hashes_match_only_for_equal_words(texts):
    words = TextBuffer(pa.array(["skipped", *texts])[1:]).split_at_spaces()
    words_per_text = [text.encode().split() for text in texts]
    all_words = [word for text_words in words_per_text for word in text_words]
    assert words.counts.tolist() == list(map(len, words_per_text))
    assert (
        len(set(zip(all_words, words.hashes())))
        == len(set(all_words))
        == len(set(words.hashes()))
    )


def test_word_cache_computes_each_word_once():
    computed_words = []

    def compute_lengths(words):
        computed_words.extend(words.to_pylist())
        return np.array([len(word) for word in words.to_pylist()], float)

    cache = WordCache(compute_lengths)
    for words in (["a", "bb"], ["ccc", "a"], ["bb", "ccc"]):
        assert cache(pa.array(words)).tolist() == list(map(len, words))
    assert computed_words == ["a", "bb", "ccc"]


def test_skew_safe_join_spreads_hot_key_across_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = checkpoint_stage(
        spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    )
    joined_df = skew_safe_join(
        skewed_df,
        spark.range(20_000).selectExpr("id AS key", "-id AS value"),
        ["key"],
        "left",
    )
    rows = joined_df.select("key", "value", F.spark_partition_id()).collect()
    assert len(rows) == 30_000 and all(
        value == (-key if key < 20_000 else None) for key, value, _ in rows
    )
    assert (
        max(Counter(partition_id for _, _, partition_id in rows).values())
        < 2.5 * 30_000 / 32
    )


def post_words(texts):
    words = TextBuffer(texts).split_at_spaces()
    return item_row_indices(words.counts), words.hashes()


@pytest.mark.parametrize("per_bucket", [500, 1_000_000])
def test_hot_key_posting_list_is_complete_and_spread_across_partitions(
    spark, monkeypatch, per_bucket
):
    monkeypatch.setattr(postings, "POSTINGS_PER_BUCKET", per_bucket)
    texts_df = spark.range(4000).selectExpr(
        "xxhash64(id) AS node", "concat('all pair', id DIV 2, ' own', id) AS text"
    )
    postings_df = postings.build_posting_lists(
        texts_df, post_words, 4000, 24_000, lambda df: df.union(df)
    )
    rows = postings_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(Counter(row.list for row in rows).values()) == {4000: 1, 2: 2000}
    assert len({(row.list, row.frequency) for row in rows}) == 2001
    assert max(Counter(row.task for row in rows).values()) < 1.5 * len(rows) / 8


def test_union_find_merges_chains_and_stars_across_partitions(spark, configure):
    configure(TASK_ROWS_CONF, 40)
    rng = random.Random(20)
    nodes = rng.sample(range(-(10**18), 10**18), 700)
    edges = {
        *zip(nodes[:300], nodes[1:300]),
        *((nodes[300], leaf) for leaf in nodes[301:500]),
    }
    edges |= {tuple(rng.sample(nodes[500:], 2)) for _ in range(100)}
    actual = dict(
        union_find(
            spark.createDataFrame(list(edges), "a long, b long"), len(edges)
        ).collect()
    )
    expected = brute_force_components(
        {node for edge in edges for node in edge},
        lambda a, b: (a, b) in edges or (b, a) in edges,
    )
    assert actual == {node: min(component) for node, component in expected.items()}


def test_tiled_comparison_finds_edges_missed_by_pivots(spark, monkeypatch):
    """One long posting list contains two large clusters and many pairs, and its smallest node matches none of them."""
    monkeypatch.setattr(linking, "TILE_TEXTS", 32)
    cluster_expr = (
        "CASE WHEN id = 0 THEN -1 WHEN id <= 200 THEN id % 2 ELSE (id + 1) DIV 2 END"
    )
    texts_df = spark.range(501).selectExpr(
        "id AS node", f"string({cluster_expr}) AS text"
    )
    postings_df = texts_df.selectExpr("7L AS list", "node", "1 AS size", "1 AS reach")
    actual = dict(
        linking.find_similar_components(
            postings_df, texts_df, post_words, 100
        ).collect()
    )
    assert actual == {
        node: 2 - node % 2 if node <= 200 else node - 1 + node % 2
        for node in range(1, 501)
    }

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    id_order,
    random_text,
    words,
)
from trackfence.llm.passage_dedup import PassageSearchConfig, deduplicate_passages
from trackfence.llm.queries import texts_without_repeated_passages
from trackfence.runtime.limits import BROADCAST_BYTES_CONF


def brute_force_passage_dedup(rows, min_words):
    """Deduplicate passages by tracking every ``min_words``-word window of the corpus in memory."""
    tokenized_texts = ((text or "").encode().split() for _, text in set(rows))
    window_counts = Counter(
        b" ".join(tokens[i : i + min_words])
        for tokens in tokenized_texts
        for i in range(len(tokens) - min_words + 1)
    )
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: id_order(row[0])):
        text_bytes, has_repeat = (text or "").encode(), False
        token_matches, tokens, removal_mask = (
            list(re.finditer(rb"\S+", text_bytes)),
            text_bytes.split(),
            bytearray(len(text_bytes)),
        )
        for i in range(len(token_matches) - min_words + 1):
            if (window := b" ".join(tokens[i : i + min_words])) in seen:
                start = token_matches[i].start()
                end = token_matches[i + min_words - 1].end()
                removal_mask[start:end] = b"\1" * (end - start)
            seen.add(window)
            has_repeat |= window_counts[window] > 1
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text_bytes, removal_mask) if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            text and retained_bytes.decode(),
            sum(removal_mask),
            has_repeat,
        )
    return Counter(results[row] for row in rows)


def collect_results(deduped_df):
    return Counter(
        map(
            tuple,
            deduped_df.select(
                "doc_id", "text", "n_removed_bytes", "has_repeat"
            ).collect(),
        )
    )


@pytest.mark.parametrize(
    ("search", "broadcast_bytes"),
    [
        (PassageSearchConfig(10, 3), 2**28),
        (PassageSearchConfig(10, 2, largest_bucket=5), 0),
        (PassageSearchConfig(10, 10), 2**28),
    ],
    ids=["sorted", "crowded", "dense"],
)
def test_removes_exactly_the_duplicate_windows(
    spark, configure, search, broadcast_bytes
):
    configure(BROADCAST_BYTES_CONF, broadcast_bytes)
    rng = random.Random(12)
    passages = [words(rng, 25) for _ in range(4)]
    rows = [*EDGE_CASE_ROWS, (700, "la " * 300), (None, " ".join(passages[0]))]
    for doc_id in range(200):
        excerpt = rng.choice(passages)[rng.randint(0, 10) :][: rng.randint(8, 20)]
        separator = rng.choice([" ", "\n ", "\t"])
        rows.append(
            (
                doc_id,
                separator.join(
                    words(rng, doc_id % 7) + excerpt + words(rng, doc_id % 5)
                ),
            )
        )
        # A two-word vocabulary produces many suffixes that match in one direction and differ in the other.
        rows.append(
            (300 + doc_id, " ".join(rng.choices(["é", "b"], k=rng.randint(5, 20))))
        )
    rows += rows[-3:]
    assert collect_results(
        deduplicate_passages(create_documents_df(spark, rows), search)
    ) == brute_force_passage_dedup(rows, 10)


def test_removes_passage_from_long_text_at_exact_word_boundaries(spark):
    rng = random.Random(13)
    passage = random_text(rng, 50)
    filler = random_text(rng, 300_000)
    rows = [
        (1, passage),
        (2, f"{filler} {passage} end"),
        (3, passage.rpartition(" ")[0]),
    ]
    removed_spans = dict(
        deduplicate_passages(create_documents_df(spark, rows))
        .select("doc_id", "removed")
        .collect()
    )
    start = len(filler.encode()) + 1
    assert removed_spans == {1: [], 2: [(start, start + len(passage.encode()))], 3: []}


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_passages(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_folder):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    ]
    assert collect_results(
        texts_without_repeated_passages(spark, sample_folder)
    ) == brute_force_passage_dedup(rows, 50)

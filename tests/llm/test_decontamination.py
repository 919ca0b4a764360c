from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, random_text, words
from trackfence.llm.decontamination import (
    SeedDesign,
    drop_contaminated,
    find_contamination,
)
from trackfence.runtime.limits import BROADCAST_BYTES_CONF


def benchmark(spark, rows):
    return create_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


def brute_force_is_contaminated(text, item_text):
    """Check the text against a benchmark item by comparing every alignment and window."""
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item_text)
    )
    for shift in {
        i - j
        for i, j in itertools.product(range(len(doc_words)), range(len(item_words)))
        if doc_words[i] == item_words[j]
    }:
        matches = [
            0 <= index + shift < len(doc_words) and doc_words[index + shift] == word
            for index, word in enumerate(item_words)
        ]
        if len(item_words) >= 6 and any(
            sum(matches[start : start + 13]) >= min(11, len(item_words))
            for start in range(len(item_words))
        ):
            return True
    return False


def test_seed_masks_tolerate_any_two_substitutions():
    design = SeedDesign()
    placements = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in design.masks
        for start in range(design.window - len(mask) + 1)
    ]
    for substituted_positions in itertools.combinations(
        range(design.window), design.substitutions
    ):
        assert any(
            placement.isdisjoint(substituted_positions) for placement in placements
        )


@pytest.mark.parametrize("broadcast_bytes", [2**28, 0], ids=["broadcast", "shuffled"])
def test_contamination_matches_brute_force(spark, configure, broadcast_bytes):
    configure(BROADCAST_BYTES_CONF, broadcast_bytes)
    rng = random.Random(8)
    items = [
        (item_id, random_text(rng, n_words))
        for item_id, n_words in enumerate([3, 6, 9, 11, 12, 13, 14, 20, 30, 40])
    ]
    rows = list(EDGE_CASE_ROWS)
    for doc_id in range(400):
        excerpt = rng.choice(items)[1].split()[rng.choice([0, 0, 2]) :][
            : rng.randint(9, 25)
        ]
        excerpt = [
            (
                rng.choice([word, word.upper(), f"{word},"])
                if rng.random() > 0.15
                else "other"
            )
            for word in excerpt
        ]
        rows.append(
            (
                doc_id,
                " ".join(
                    words(rng, rng.randint(0, 4))
                    + excerpt
                    + words(rng, rng.randint(0, 4))
                ),
            )
        )
    items += [(20, None), (21, ""), items[-1]]

    expected = [
        (
            doc_id,
            min(
                (
                    item_id
                    for item_id, item_text in items
                    if brute_force_is_contaminated(text, item_text)
                ),
                default=None,
            ),
        )
        for doc_id, text in rows
    ]
    actual = find_contamination(
        create_documents_df(spark, rows), benchmark(spark, items)
    ).collect()
    assert Counter((row.doc_id, row.leaked_item) for row in actual) == Counter(expected)
    assert all(
        row.contaminated == (row.leaked_item is not None) == (row.n_hits > 0)
        for row in actual
    )
    assert 100 < sum(row.contaminated for row in actual) < 300


def test_detects_match_at_end_of_long_text_but_not_across_documents(spark):
    item_words = words(random.Random(9), 16)
    rows = [
        (1, " ".join(item_words[:8])),
        (2, " ".join(item_words[8:])),
        (None, "filler " * 500_000 + " ".join(item_words)),
        *EDGE_CASE_ROWS,
    ]
    docs = create_documents_df(spark, rows).coalesce(1)
    clean_df = drop_contaminated(docs, benchmark(spark, [(None, " ".join(item_words))]))
    assert clean_df.columns == docs.columns
    assert Counter((row.doc_id, row.text) for row in clean_df.collect()) == Counter(
        rows[:2] + EDGE_CASE_ROWS
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert drop_contaminated(
        create_documents_df(spark, EDGE_CASE_ROWS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        find_contamination(
            create_documents_df(spark, []), benchmark(spark, [(1, "a b c d e f g")])
        ).collect()
        == []
    )

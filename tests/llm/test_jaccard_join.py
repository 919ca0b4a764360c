from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    brute_force_components,
    create_documents_df,
    apply_random_edits,
    id_order,
    is_similar,
    random_text,
)
from trackfence.llm.jaccard_join import (
    ShingleSimilarity,
    drop_near_duplicates,
    find_near_duplicates,
)
from trackfence.llm.support import linking
from trackfence.runtime.limits import BROADCAST_BYTES_CONF


def brute_force_near_duplicates(rows, similarity):
    def get_shingles(text):
        tokens = (text or "").encode().lower().split()
        n = similarity.words
        return {
            tuple(tokens[start : start + n])
            for start in range(max(len(tokens) - n + 1, bool(tokens)))
        }

    shingle_sets = [get_shingles(text) for _, text in rows]
    components = brute_force_components(
        range(len(rows)),
        lambda a, b: is_similar(shingle_sets[a], shingle_sets[b], similarity.percent),
    )
    return Counter(
        (
            rows[index][0],
            len(shingle_sets[index]),
            min((rows[member][0] for member in component), key=id_order),
            len(component),
        )
        for index, component in components.items()
    )


@pytest.fixture(scope="module")
def rows():
    """Generate texts of varying length and successive variants of each, so many pairs are near the threshold."""
    rng, texts = random.Random(14), []
    for n_words in [1, 2, 4, 5, 6, 7, 8, 9, 12, 16, 20, 30, 45, 60, 90, 150, 300] * 2:
        variants = [random_text(rng, n_words)]
        for _ in range(12):
            base_text = rng.choice(variants)
            extended_text = (
                f"{base_text} {random_text(rng, rng.randint(1, 1 + n_words // 3))}"
            )
            variants.append(
                rng.choice(
                    [
                        extended_text,
                        base_text.upper(),
                        *[apply_random_edits(rng, base_text, 1 + n_words // 25)] * 3,
                    ]
                )
            )
        texts += variants
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, texts[0])]


@pytest.mark.parametrize(
    ("similarity", "boundary", "tile_texts"),
    [
        (ShingleSimilarity(), None, 512),
        (ShingleSimilarity(), 0, 1),
        (ShingleSimilarity(), 30, 1),
        (ShingleSimilarity(), 1024, 1),
        (ShingleSimilarity(1, 45), 8, 4),
    ],
)
def test_components_match_brute_force_at_any_boundary(
    spark, monkeypatch, rows, similarity, boundary, tile_texts
):
    monkeypatch.setattr(linking, "TILE_TEXTS", tile_texts)
    actual = find_near_duplicates(
        create_documents_df(spark, rows), similarity, boundary
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_near_duplicates(rows, similarity)


def test_near_duplicates_and_shared_template_need_few_comparisons(spark, monkeypatch):
    tile_counts, original_verify = [], linking._verify

    def verify_spy(tiles, *args):
        tile_counts.append(tiles.count())
        return original_verify(tiles, *args)

    monkeypatch.setattr(linking, "_verify", verify_spy)
    rng = random.Random(15)
    base_text = random_text(rng, 150)
    template = random_text(rng, 84)
    texts = [apply_random_edits(rng, base_text, 2) for _ in range(1500)] + [
        f"{template} {random_text(rng, 20)}" for _ in range(1500)
    ]
    docs = create_documents_df(spark, list(enumerate(texts)))
    component_ids = dict(
        find_near_duplicates(docs).select("doc_id", "component_id").collect()
    )
    assert component_ids == {
        doc_id: 0 if doc_id < 1500 else doc_id for doc_id in range(3000)
    }
    assert sum(tile_counts) < len(texts)


def test_keeps_one_unchanged_row_per_component(spark, configure):
    configure(BROADCAST_BYTES_CONF, 0)
    rng = random.Random(16)
    long_text = random_text(rng, 300_000)
    docs = create_documents_df(
        spark,
        [
            (2, long_text),
            (1, f"{long_text} more"),
            (3, long_text[: len(long_text) // 2]),
            *EDGE_CASE_ROWS,
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = Counter([1, 3, *(doc_id for doc_id, _ in set(EDGE_CASE_ROWS))])
    assert (
        Counter(row.doc_id for row in deduped_df.select("doc_id").collect()) == expected
    )


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []

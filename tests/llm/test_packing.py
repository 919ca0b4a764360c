from __future__ import annotations

import functools
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, random_text
from trackfence.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_pieces_to_sequences,
)
from trackfence.llm.packing_plan import (
    best_fit_decreasing,
    fix_dominant_bins,
    plan_bins,
)
from trackfence.llm.queries import packed_pieces


@functools.cache
def fewest_bins(items: tuple[int, ...], capacity: int) -> int:
    """Return the optimal bin count by recursively trying every feasible bin that contains the first item."""
    if not items:
        return 0
    subsets = itertools.chain.from_iterable(
        itertools.combinations(items[1:], n) for n in range(len(items))
    )
    remainders = (
        Counter(items[1:]) - Counter(subset)
        for subset in set(subsets)
        if items[0] + sum(subset) <= capacity
    )
    return 1 + min(
        fewest_bins(tuple(sorted(remaining.elements())), capacity)
        for remaining in remainders
    )


def expand_patterns(patterns):
    return sorted(
        pattern.lengths for pattern in patterns for _ in range(pattern.n_bins)
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.integers(4, 20), max_size=10) | st.lists(st.integers(1, 30), max_size=9)
)
def test_reduction_preserves_optimal_bin_count(items):
    fixed_patterns, remaining = fix_dominant_bins(Counter(items), 30)
    assert Counter(
        itertools.chain(*expand_patterns(fixed_patterns))
    ) + remaining == Counter(items)
    assert all(sum(lengths) <= 30 for lengths in expand_patterns(fixed_patterns))
    assert len(expand_patterns(fixed_patterns)) + fewest_bins(
        tuple(remaining.elements()), 30
    ) == fewest_bins(tuple(items), 30)


def test_reduction_fixes_single_items_pairs_and_triples():
    fixed_patterns, remaining = fix_dominant_bins(
        Counter([99, 70, 30, 60, 35, 42, 33, 22, 21]), 100
    )
    assert (
        expand_patterns(fixed_patterns)
        == [(21,), (42, 33, 22), (60, 35), (70, 30), (99,)]
        and not remaining
    )


@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(items):
    bins = []
    for item in sorted(items, reverse=True):
        candidate_bins = [lengths for lengths in bins if sum(lengths) + item <= 20]
        (
            max(candidate_bins, key=sum).append(item)
            if candidate_bins
            else bins.append([item])
        )
    assert sorted(
        map(sum, expand_patterns(best_fit_decreasing(Counter(items), 20)))
    ) == sorted(map(sum, bins))


def test_plan_for_trillion_pieces_is_compact_and_near_optimal():
    rng = random.Random(6)
    histogram = {
        length: rng.randint(1, 10**12 // (length + 200)) for length in range(1, 1025)
    }
    patterns = plan_bins(histogram, 1024)
    assert len(patterns) < 4 * 1024
    assert (
        sum(n_bins for _, n_bins in patterns)
        < 1.01 * sum(length * count for length, count in histogram.items()) / 1024
    )


def test_documents_round_trip_through_packed_sequences(spark, encoder, library_ids):
    rng = random.Random(7)
    rows = [(doc_id, random_text(rng, rng.randint(1, 30))) for doc_id in range(300)]
    rows += [
        *EDGE_CASE_ROWS,
        (301, " a" * 63),
        (302, " a" * 64),
        (303, random_text(rng, 20_000)),
    ]
    assigned_df = assign_pieces_to_sequences(
        split_into_pieces(create_documents_df(spark, rows), encoder, 64, 2), 64
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(assigned_df).collect()
    }
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) <= 64
    )

    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*library_ids(text), 2]
        boundaries = [0, *range(len(token_ids) % 64 or 64, len(token_ids) + 1, 64)]
        expected.update(
            (doc_id, piece_index, start, tuple(token_ids[start:end]))
            for piece_index, (start, end) in enumerate(itertools.pairwise(boundaries))
        )
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset : row.offset + row.length]),
        )
        for row in assigned_df.collect()
    )
    assert actual == expected


def test_empty_input_returns_no_sequences(spark, encoder):
    assert (
        assign_pieces_to_sequences(
            split_into_pieces(create_documents_df(spark, []), encoder, 64, 2), 64
        ).collect()
        == []
    )


def test_rejects_oversized_or_null_piece_lengths(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        assign_pieces_to_sequences(
            spark.sql("SELECT explode(array(3, 9, NULL)) AS length"), 8
        )


def test_query_packs_contiguously_and_near_lower_bound(spark, sample_folder):
    sequence_lengths = defaultdict(int)
    for row in packed_pieces(spark, sample_folder).orderBy("offset").collect():
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 1024 and len(
        sequence_lengths
    ) <= 1.005 * math.ceil(sum(sequence_lengths.values()) / 1024)

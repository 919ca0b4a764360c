from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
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
from trackfence.llm.line_dedup import LineSimilarity, deduplicate_lines
from trackfence.runtime.limits import BROADCAST_BYTES_CONF


def shingles(line):
    return {line[start : start + 7] for start in range(len(line) - 6)} or {line}


def brute_force_line_dedup(rows):
    sorted_rows = sorted(set(rows), key=lambda row: id_order(row[0]))
    shingle_sets = {
        line: shingles(line)
        for _, text in sorted_rows
        for line in (text or "").split("\n")
        if line.strip()
    }
    component_by_line = brute_force_components(
        shingle_sets, lambda a, b: is_similar(shingle_sets[a], shingle_sets[b], 75)
    )
    seen, results = set(), {}
    for doc_id, text in sorted_rows:
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            if line not in shingle_sets or component_by_line[line] not in seen:
                retained_lines.append(line)
                seen.add(component_by_line.get(line))
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            len(lines) - len(retained_lines),
        )
    return Counter(results[row] for row in rows)


@pytest.mark.parametrize("broadcast_bytes", [2**28, 0], ids=["broadcast", "shuffled"])
def test_keeps_one_line_per_component(spark, configure, broadcast_bytes):
    configure(BROADCAST_BYTES_CONF, broadcast_bytes)
    rng = random.Random(10)
    base_lines = (
        [random_text(rng, rng.randint(1, 30)) for _ in range(40)]
        + ["", " ", "ab", "é"]
        + [random_text(rng, 14)] * 20
    )
    rows = [
        (
            doc_id,
            "\n".join(
                apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 3))
                for _ in range(rng.randint(1, 5))
            ),
        )
        for doc_id in range(200)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (None, base_lines[0]),
        (500, "again and again\n" * 50_000 + "the end"),
    ]
    docs = create_documents_df(spark, rows)
    deduped_df = deduplicate_lines(docs)
    assert deduped_df.columns == [*docs.columns, "n_removed_lines"]
    assert Counter(
        map(tuple, deduped_df.select("doc_id", "text", "n_removed_lines").collect())
    ) == brute_force_line_dedup(rows)


@pytest.mark.parametrize("n_words", [5, 15, 80])
def test_lsh_bands_have_high_recall_just_above_threshold(n_words):
    rng = random.Random(11)
    similarity = LineSimilarity()
    pairs = []
    while len(pairs) < 500:
        line = random_text(rng, n_words)
        edited_line = apply_random_edits(rng, line, 1 + n_words // 8)
        if is_similar(shingles(line), shingles(edited_line), 75) and not is_similar(
            shingles(line), shingles(edited_line), 80
        ):
            pairs.append((line, edited_line))
    left_bands, right_bands = (
        similarity.post_bands(pa.array(lines))[1].reshape(len(pairs), -1)
        for lines in zip(*pairs)
    )
    assert (left_bands == right_bands).any(axis=1).mean() >= 0.99
    assert (left_bands == np.roll(right_bands, 1, axis=0)).any(axis=1).mean() <= 0.01


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(create_documents_df(spark, [])).collect() == []

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    id_order,
    max_partition_rows,
    random_text,
)
from trackfence.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), id_order(doc_id), doc_id)
        )
    return Counter(
        (member[2], min(group)[2], len(group), rank == 0)
        for group in groups.values()
        for rank, member in enumerate(sorted(group))
    )


@pytest.mark.parametrize(
    "digest",
    [sha256, lambda content: F.length(content) % 3],
    ids=["sha256", "colliding"],
)
def test_groups_by_content_despite_hash_collisions(spark, digest):
    rng = random.Random(4)
    texts = [random_text(rng, 5) for _ in range(200)] + ["the same again"] * 200
    rows = [
        (doc_id, rng.choice(texts).replace(" ", rng.choice(["", " ", "\r\n"])))
        for doc_id in range(900)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (1001, "a\xa0b"),
        (1002, "ab"),
        (1003, "AB"),
        (None, "ab"),
    ]
    rows += [
        (1004, "x " * 500_000 + "y"),
        (1005, "x" * 500_000 + "y"),
        (1006, "x" * 500_000 + "z"),
    ]
    actual = (
        find_exact_duplicates(create_documents_df(spark, rows), salts=2, digest=digest)
        .drop("digest")
        .collect()
    )
    assert Counter(map(tuple, actual)) == brute_force_exact_dedup(rows)


def test_digest_ignores_whitespace(spark):
    digests = dict(
        find_exact_duplicates(create_documents_df(spark, [(1, " é\tb\n"), (2, None)]))
        .select("doc_id", "digest")
        .collect()
    )
    assert digests == {
        1: hashlib.sha256("éb".encode()).hexdigest(),
        2: hashlib.sha256().hexdigest(),
    }


def test_deduplicates_hot_key_without_partition_skew(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    result_df = find_exact_duplicates(
        create_documents_df(
            spark,
            [(doc_id, f"text {doc_id}") for doc_id in range(3000)]
            + [(None, "x")] * 3000,
        )
    )
    assert max_partition_rows(result_df) < 2000
    assert result_df.filter("kept AND doc_id IS NULL").count() == 1


def test_drop_duplicates_leaves_retained_rows_unchanged(spark):
    docs = create_documents_df(
        spark, [*EDGE_CASE_ROWS, (1, "a b"), (2, "a  b"), (3, "a \nb"), (None, "ab")]
    )
    deduped_df = drop_exact_duplicates(docs)
    dropped_rows = [
        (9001, None),
        (9002, ""),
        (None, None),
        (9004, "twice the very same row"),
    ]
    assert deduped_df.dtypes == docs.dtypes
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        [*EDGE_CASE_ROWS, (2, "a  b")]
    ) - Counter(dropped_rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(create_documents_df(spark, [])).collect()
        == drop_exact_duplicates(create_documents_df(spark, [])).collect()
        == []
    )

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, random_text
from trackfence.llm.queries import token_counts
from trackfence.llm.tokens import count_tokens, load_encoder

FRAGMENTS = [
    *"'''  stdmrevlaZ19.!\n\t\x1c\x85\xa0　é́²漢🦊",
    "<|endoftext|>",
    "<|end",
    "oftext|>",
    "'ll",
    "aaa",
]


def encode(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_token_ids_match_reference_tokenizer(encoder, library_ids, texts):
    assert encode(encoder, texts) == list(map(library_ids, texts))


def test_unicode_splitting_matches_reference_tokenizer(encoder, library_ids):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 37),
        *range(0xE000, 0x32400, 11),
    ]
    texts = [
        "".join(
            f"a{chr(code_point)}1 {chr(code_point)}"
            for code_point in code_points[offset::50]
        )
        for offset in range(50)
    ]
    assert encode(encoder, texts) == list(map(library_ids, texts))


def test_very_long_pre_tokens_are_merged_without_chunking(encoder, library_ids):
    texts = [
        "a" * 100_001,
        " " * 5000 + "x",
        "=" * 4097,
        random_text(random.Random(1), 4000).replace(" ", ""),
    ]
    assert encode(encoder, texts) == list(map(library_ids, texts))


def test_count_tokens_handles_edge_case_rows_and_preserves_columns(
    spark, encoder, library_ids
):
    rows = [*EDGE_CASE_ROWS, (1, "a long text. " * 400_000)]
    docs_df = create_documents_df(spark, rows, n_tokens=["replaced"] * len(rows))
    counts_df = count_tokens(docs_df, encoder)
    assert counts_df.columns == [*docs_df.columns, "n_bytes"]
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    actual = counts_df.select("doc_id", "n_bytes", "n_tokens").collect()
    assert Counter(map(tuple, actual)) == Counter(
        [*expected, (1, 5_200_000, 1_600_001)]
    )


def test_invalid_utf8_counts_as_replacement_character(spark, encoder, library_ids):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert count_tokens(docs_df, encoder).select("n_tokens").first()[0] == len(
        library_ids("a�b")
    )


def test_count_tokens_returns_no_rows_for_empty_input(spark, encoder):
    assert count_tokens(create_documents_df(spark, []), encoder).collect() == []


def test_load_encoder_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_encoder("word_bpe_49k.json")


def test_token_counts_query_matches_reference_tokenizer(
    spark, sample_folder, library_ids
):
    documents = pq.read_table(f"{sample_folder}/documents.parquet").to_pylist()
    expected_counts = {
        row["doc_id"]: len(library_ids(row["text"])) for row in documents
    }
    actual = {
        row.doc_id: (row.n_tokens, row.over_limit)
        for row in token_counts(spark, sample_folder).collect()
    }
    assert actual == {doc_id: (n, n > 1024) for doc_id, n in expected_counts.items()}

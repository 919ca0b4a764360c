from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from trackfence.llm import queries, statements


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_copies, statements.EXACT_DUPLICATES_SQL),
        (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["exact copies", "near duplicates"],
)
def test_query_matches_reference_sql(spark, sample_folder, query, statement):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM read_parquet('{sample_folder}/documents.parquet')"
    )
    assert Counter(map(tuple, query(spark, sample_folder).collect())) == Counter(
        connection.sql(statement).fetchall()
    )

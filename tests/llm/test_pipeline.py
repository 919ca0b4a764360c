from __future__ import annotations

import random

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, random_text


def run(spark, data_dir, rows, benchmark_rows):
    docs = create_documents_df(spark, rows, lang=["xx"] * len(rows)).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_documents_df(spark, benchmark_rows).withColumnRenamed(
        "doc_id", "item_id"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    packed_df = corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/stages")
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == docs.dtypes for stage_df in stage_dfs)
    return [stage_df.collect() for stage_df in stage_dfs], packed_df.collect()


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(21)
    clean_texts = [random_text(rng, 120) for _ in range(4)]
    footer = random_text(rng, 12)
    benchmark_text = random_text(rng, 20)
    rewrapped_text = "\n".join(
        " ".join(clean_texts[2].split()[start : start + 10])
        for start in range(0, 120, 10)
    )
    rows = [
        (0, f"{clean_texts[0]}\n{footer}"),
        (1, f"{clean_texts[1]}\n{footer}!"),
        (2, clean_texts[2]),
        (3, "1234 5678"),
        (4, clean_texts[0]),
        (5, rewrapped_text),
        (6, f"{clean_texts[3]} {benchmark_text}"),
    ]
    stage_outputs, packed_rows = run(
        spark, tmp_path, rows + EDGE_CASE_ROWS, [(1, benchmark_text)]
    )
    retained_ids = [
        {row.doc_id for row in stage_rows} & set(range(7))
        for stage_rows in stage_outputs
    ]
    assert retained_ids == [
        {0, 1, 2, 4, 5, 6},
        {0, 1, 2, 5, 6},
        {0, 1, 2, 6},
        {0, 1, 2},
    ]
    assert (1, clean_texts[1], len(clean_texts[1])) in [
        (row.doc_id, row.text, row.n_chars) for row in stage_outputs[-1]
    ]
    assert sum(row.doc_id == 9004 for row in stage_outputs[-1]) == 1
    assert {row.doc_id for row in packed_rows} == {
        row.doc_id for row in stage_outputs[-1]
    }


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert run(spark, tmp_path, [], []) == ([[], [], [], []], [])


def test_resumes_after_last_completed_stage_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    for table in ("documents", "benchmark"):
        create_documents_df(spark, EDGE_CASE_ROWS).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    invoked_conditions = []

    def run_pipeline(second_condition):
        def make_filter_stage(condition):
            return lambda spark, docs, sf_dir: invoked_conditions.append(
                condition
            ) or docs.filter(condition)

        stages = [
            ("first", make_filter_stage("doc_id > 0")),
            ("second", make_filter_stage(second_condition)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")

    with pytest.raises(PySparkException):
        run_pipeline("raise_error(text)")
    assert run_pipeline("doc_id = 9004").count() == run_pipeline("false").count() == 2
    assert invoked_conditions == ["doc_id > 0", "raise_error(text)", "doc_id = 9004"]

    create_documents_df(spark, EDGE_CASE_ROWS).write.mode("append").parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    with pytest.raises(ValueError, match="other input"):
        run_pipeline("true")

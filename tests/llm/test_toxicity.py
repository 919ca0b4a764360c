"""Tests for toxicity scoring. All insults and sentences are synthetic."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
    is_serializable_without_package,
)
from trackfence.llm.queries import read_table, toxicity_scores
from trackfence.llm.string_kernel import Landmarks, SubsequenceKernel
from trackfence.llm.toxicity import (
    TrainingConfig,
    load_toxicity_model,
    score_toxicity,
    train_toxicity_model,
)

INSULTS = ["snarglewit", "dunderchump", "fizzbucket"]
WORDS = ["banana", "bandana", "ananas", "cabaña", "ban", "a", "nabanabanab"]


def brute_force_kernel(kernel, a, b):
    def compute_features(word):
        padded, weights = f" {word} ", Counter()
        for indices in itertools.combinations(range(len(padded)), kernel.length):
            if (
                gaps := indices[-1] - indices[0] + 1 - kernel.length
            ) <= kernel.max_gaps:
                weights["".join(padded[index] for index in indices)] += (
                    kernel.decay**gaps
                )
        return {
            subsequence: weight / math.hypot(*weights.values())
            for subsequence, weight in weights.items()
        }

    b_features = compute_features(b)
    return sum(
        weight * b_features.get(subsequence, 0)
        for subsequence, weight in compute_features(a).items()
    )


@pytest.mark.parametrize("kernel", [SubsequenceKernel(), SubsequenceKernel(3, 4, 0.5)])
def test_kernel_matches_brute_force(kernel):
    landmarks = Landmarks(kernel, WORDS)
    coefficients = np.arange(len(WORDS), dtype=float)
    expected = np.array(
        [[brute_force_kernel(kernel, a, b) for b in WORDS] for a in WORDS]
    )
    assert np.allclose(landmarks.similarities(pa.array(WORDS)), expected, atol=1e-6)
    assert np.allclose(
        landmarks.weighted_similarities(pa.array(WORDS), coefficients),
        expected @ coefficients,
    )
    features = expected @ landmarks.whitening()
    assert np.allclose(features @ features.T, expected, atol=1e-4)


def random_text_with_insults(rng, *insults):
    sentences = [random_text(rng, 6) for _ in range(4)] + [
        f"{random_text(rng, 3)} {word} {random_text(rng, 2)}" for word in insults
    ]
    return ". ".join(rng.sample(sentences, len(sentences)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(17)
    rows = [
        (doc_id, random_text_with_insults(rng, *rng.sample(INSULTS, doc_id % 4 == 0)))
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (None, 1),
        (1, None),
        (0, 1),
        (9001, 1),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    return train_toxicity_model(
        create_documents_df(spark, rows + EDGE_CASE_ROWS),
        labels,
        TrainingConfig(n_landmarks=64),
    )


def collect_scores(spark, model, rows):
    return (
        score_toxicity(create_documents_df(spark, rows), model)
        .select("doc_id", "score")
        .collect()
    )


def test_detects_insults_obfuscated_with_spaces_or_inserted_characters(spark, model):
    rng = random.Random(18)
    obfuscated = [
        "SNARGLEWIT!!",
        "s n a r g l e w i t",
        "dun.der.chump",
        "f*i*z*z*bucket",
    ]
    obfuscated += ["snargxlewit", "dunderchuump"]
    rows = [(1, random_text_with_insults(rng, word)) for word in obfuscated] + [
        (0, random_text_with_insults(rng)) for _ in range(50)
    ]
    assert [
        (label, score)
        for label, score in collect_scores(spark, model, rows)
        if (score >= 0.3) != label
    ] == []


def test_save_load_round_trip_preserves_scores(spark, model, tmp_path):
    rows = [
        (1, random_text_with_insults(random.Random(20), INSULTS[0])),
        *EDGE_CASE_ROWS,
    ]
    untrained_model = train_toxicity_model(
        create_documents_df(spark, []),
        spark.createDataFrame([], "doc_id long, toxic int"),
    )
    for name, original_model in {
        "trained": model,
        "untrained": untrained_model,
    }.items():
        original_model.save(spark, f"{tmp_path}/{name}")
        assert collect_scores(
            spark, load_toxicity_model(spark, f"{tmp_path}/{name}"), rows
        ) == collect_scores(spark, original_model, rows)


def test_model_does_not_require_package_on_executors(model):
    assert is_serializable_without_package(model)


def test_detects_insult_at_end_of_very_long_text(spark, model):
    long_text = (random_text(random.Random(19), 1000) + " ") * 300
    scores = dict(
        collect_scores(spark, model, [(0, long_text), (1, long_text + "fizzbucket")])
    )
    assert scores[0] < 0.3 < scores[1]


def test_edge_case_rows_get_low_scores(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "x" + "é" * 1_000_000), (2, "a " * 500_000)]
    scores = collect_scores(spark, model, rows)
    assert len(scores) == len(rows) and all(0 <= score < 0.3 for _, score in scores)
    assert collect_scores(spark, model, []) == []


@pytest.mark.parametrize("labels", [[], [(9004, 0)]], ids=["no labels", "only clean"])
def test_scores_are_zero_without_toxic_training_examples(spark, labels):
    model = train_toxicity_model(
        create_documents_df(spark, EDGE_CASE_ROWS),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    assert {score for _, score in collect_scores(spark, model, EDGE_CASE_ROWS)} == {0}


def test_held_out_auc_and_accuracy_exceed_thresholds(spark, sample_folder):
    labelled_df = toxicity_scores(spark, sample_folder).join(
        read_table(spark, sample_folder, "labels"), "doc_id"
    )
    held_out_rows = labelled_df.filter("held_out").collect()
    toxic_scores, clean_scores = (
        [row.score for row in held_out_rows if row.toxic == label] for label in (1, 0)
    )
    assert np.mean(np.subtract.outer(toxic_scores, clean_scores) > 0) > 0.85
    assert np.mean([row.predicted == row.toxic for row in held_out_rows]) > 0.9

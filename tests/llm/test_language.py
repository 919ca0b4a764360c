from __future__ import annotations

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
from trackfence.llm.language import (
    Lattice,
    PieceVocabulary,
    identify_languages,
    filter_by_language_score,
    load_language_model,
    train_language_model,
)
from trackfence.llm.queries import document_languages, read_table

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "the ing er on st".split(),
    "bb": "sch ung ei ü en".split(),
    "cc": "да не ко ст ов".split(),
}


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary()


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    rng = random.Random(2)
    languages = [*SYLLABLES] * 10
    rows = [
        (doc_id, random_text(rng, 50, SYLLABLES[language]))
        for doc_id, language in enumerate(languages)
    ]
    rows += [(100, "unlabelled"), (101, None), (None, "12 34")]
    return train_language_model(
        create_documents_df(spark, rows, lang=[*languages, None, "aa", "digits"]),
        vocabulary,
    )


def enumerate_segmentations(
    word: bytes, piece_ids: dict[bytes, int]
) -> list[list[int]]:
    prefixes = (
        word[:length]
        for length in range(1, len(word) + 1)
        if word[:length] in piece_ids
    )
    return [
        [piece_ids[prefix], *rest]
        for prefix in prefixes
        for rest in enumerate_segmentations(word[len(prefix) :], piece_ids)
    ] or [[]]


def test_forward_algorithm_sums_over_all_segmentations(model, vocabulary):
    piece_ids = {
        piece: piece_id for piece_id, piece in enumerate(vocabulary.pieces.to_pylist())
    }
    words = [
        word.encode()
        for word in ("a", "theing", "schüung", "дане", "漢字", "international")
    ]
    expected = [
        np.logaddexp.reduce(
            [
                model.log_probabilities[segmentation].sum(axis=0)
                for segmentation in enumerate_segmentations(b" " + word, piece_ids)
            ]
        )
        for word in words
    ]
    assert np.allclose(model.word_likelihoods(pa.array(words)), expected)


def test_forward_and_backward_sums_match_on_very_long_word(model, vocabulary):
    lattice = Lattice(vocabulary, pa.array([b"theing" * 2000, b"er"]))
    weights = model.log_probabilities[lattice.piece]
    forward = lattice.forward(weights)[lattice.last]
    assert np.isfinite(forward).all() and np.allclose(
        forward, lattice.backward(weights)[lattice.first]
    )


def test_learns_normalised_distribution_for_each_language_with_letters(model):
    assert model.languages == ["aa", "bb", "cc"]
    assert np.allclose(np.exp(model.log_probabilities).sum(axis=0), 1)


def test_saved_model_round_trips_and_rejects_mismatched_vocabulary(
    spark, model, vocabulary, tmp_path
):
    model.save(spark, f"{tmp_path}/model")
    loaded = load_language_model(spark, f"{tmp_path}/model", vocabulary)
    assert loaded.languages == model.languages and np.array_equal(
        loaded.log_priors, model.log_priors
    )
    assert np.array_equal(loaded.log_probabilities, model.log_probabilities)
    with pytest.raises(ValueError, match="vocabulary"):
        load_language_model(
            spark, f"{tmp_path}/model", PieceVocabulary("byte_bpe_50k.tiktoken")
        )


def test_model_deserializes_without_package_on_executors(model):
    assert is_serializable_without_package(model)


def test_empty_model_can_be_saved_and_loaded(spark, vocabulary, tmp_path):
    train_language_model(create_documents_df(spark, [], lang=[]), vocabulary).save(
        spark, f"{tmp_path}/model"
    )
    assert load_language_model(spark, f"{tmp_path}/model", vocabulary).languages == []


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    rng = random.Random(3)
    text = (random_text(rng, 1000, SYLLABLES["aa"]) + " ") * 50 + (
        random_text(rng, 1000, SYLLABLES["bb"]) + " "
    ) * 300
    docs = create_documents_df(
        spark,
        [(1, text), (2, random_text(rng, 3, SYLLABLES["cc"]).upper())],
        lang=["aa", "aa"],
    ).coalesce(1)
    assert dict(
        identify_languages(docs, model).select("doc_id", "lang_pred").collect()
    ) == {1: "bb", 2: "cc"}


def test_trains_and_scores_on_megabytes_of_text_without_whitespace(spark, vocabulary):
    docs = create_documents_df(
        spark, [(1, "x" * 2_000_000), (2, "x" + "漢字" * 300_000)], lang=["aa", "bb"]
    )
    predictions_df = identify_languages(docs, train_language_model(docs, vocabulary))
    assert dict(predictions_df.select("doc_id", "lang_pred").collect()) == {
        1: "aa",
        2: "bb",
    }


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "12 + 3 = 15 🦊")]
    docs = create_documents_df(spark, rows, score=["replaced"] * len(rows))
    predictions = identify_languages(docs, model).collect()
    assert Counter((row.doc_id, row.text) for row in predictions) == Counter(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letter == (0 < row.score <= 1)
    filtered_df = filter_by_language_score(docs, model, min_score=0)
    assert filtered_df.columns == docs.columns
    assert filtered_df.count() == sum(row.lang_pred != "und" for row in predictions)


def test_empty_training_set_predicts_undetermined(spark, vocabulary):
    empty_df = create_documents_df(spark, [], lang=[])
    model = train_language_model(empty_df, vocabulary)
    assert identify_languages(empty_df, model).collect() == []
    assert {
        row.lang_pred
        for row in identify_languages(
            create_documents_df(spark, EDGE_CASE_ROWS), model
        ).collect()
    } == {"und"}


def test_accuracy_on_held_out_documents(spark, sample_folder):
    predictions = (
        document_languages(spark, sample_folder)
        .join(read_table(spark, sample_folder), "doc_id")
        .collect()
    )
    held_out_correct = [
        row.lang == row.lang_pred for row in predictions if row.held_out
    ]
    assert (
        len(held_out_correct) > 0.15 * len(predictions)
        and np.mean(held_out_correct) > 0.98
    )

"""Language identification using unigram models over a fixed public subword vocabulary.

Each language assigns a probability to every subword piece. A word's probability is the product of its piece
probabilities, summed over all segmentations with the forward algorithm. Words are lowercased runs of letters,
each prefixed with a space, and pieces never cross word boundaries. A run longer than a kilobyte, which does not
occur in natural language, is split into several words.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfence.llm.support.documents import TEXT_EXPR, unpack_with_results
from trackfence.llm.support.ragged import item_row_indices, row_sums, run_offsets
from trackfence.llm.support.stages import checkpoint_stage
from trackfence.llm.support.texts import (
    CHUNK_BYTES,
    LETTER,
    MAX_WORD_LENGTH,
    CharacterClasses,
    ColumnBatch,
    TextBuffer,
    WordCache,
    WordSpans,
    character_classes,
    iter_chunks,
    map_batches,
    map_chunks,
    make_text_udf,
)
from trackfence.llm.support.vocabularies import resolve_vocabulary_path

UNDETERMINED = "und"

# Interpolation weights for the mean distribution across languages (backoff) and the uniform distribution (smoothing).
BACKOFF_WEIGHT = 0.01
SMOOTHING_WEIGHT = 0.0001

_WORD_CHUNK_BYTES = 2 * CHUNK_BYTES
_LATTICE_CELLS = 256 * 1024
_MODEL_SCHEMA = (
    "lang string, log_prior double, log_probabilities array<double>, vocabulary string"
)


class PieceVocabulary:
    """A trie of the byte strings in a tiktoken rank file, plus all single bytes so that any word can be segmented."""

    def __init__(self, path: str | os.PathLike = "byte_bpe_multi_50k.tiktoken"):
        file_pieces = (
            base64.b64decode(line.split()[0])
            for line in resolve_vocabulary_path(path).read_bytes().splitlines()
        )
        self.pieces = pa.array(
            sorted(
                {*filter(None, file_pieces), *(bytes([byte]) for byte in range(256))}
            )
        )
        children, terminal_nodes = {}, []
        for piece in self.pieces.to_pylist():
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self._branches = pd.Index(list(children), dtype=np.int64)
        self._piece_at = np.full(len(children) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    def __len__(self) -> int:
        return len(self.pieces)

    def digest(self) -> str:
        """Return a SHA-256 digest that depends only on the set of pieces."""
        return hashlib.sha256(
            b" ".join(map(base64.b64encode, self.pieces.to_pylist()))
        ).hexdigest()

    def occurrences(
        self, data: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every piece found in ``data`` with ``end <= limits[start]``."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        matches = []
        while len(starts):
            nodes = self._branches.get_indexer(nodes << 8 | data[starts + length]) + 1
            length += 1
            piece_ids = self._piece_at[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            matches.append(
                (starts[matched], starts[matched] + length, piece_ids[matched])
            )
            active = np.flatnonzero((nodes > 0) & (starts + length < limits[starts]))
            starts, nodes = starts[active], nodes[active]
        return tuple(map(np.concatenate, zip(*matches)))


class Lattice:
    """Segmentation lattice for a batch of words, with a state per byte boundary and an arc per matching piece."""

    def __init__(self, vocabulary: PieceVocabulary, words: pa.Array):
        buffer = TextBuffer(words)
        data = np.insert(buffer.data, buffer.offsets[:-1], 0x20)
        offsets = buffer.offsets + np.arange(len(words) + 1)
        word_indices = item_row_indices(np.diff(offsets))
        starts, ends, piece_ids = vocabulary.occurrences(
            data, offsets[1:][word_indices]
        )
        end_in_word = ends - offsets[word_indices[starts]]
        order = np.argsort(
            end_in_word.astype(np.min_scalar_type(end_in_word.max())), kind="stable"
        )
        starts, ends = starts[order], ends[order]
        self.piece = piece_ids[order]
        self.word = word_indices[starts]
        self.source, self.target = starts + self.word, ends + self.word
        self.first = offsets[:-1] + np.arange(len(words))
        self.last = offsets[1:] + np.arange(len(words))
        # Arcs with the same length and end offset in their words share no state, so they form one vectorized step.
        bounds = run_offsets(end_in_word[order], ends - starts).tolist()
        self._steps = list(map(slice, bounds, bounds[1:]))

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Return the total log probability of all paths to each state, given the arc log probabilities."""
        return self._sweep(weights, self.first, self.source, self.target, self._steps)

    def backward(self, weights: np.ndarray) -> np.ndarray:
        """Return the total log probability of all paths from each state to the end of its word."""
        return self._sweep(
            weights, self.last, self.target, self.source, self._steps[::-1]
        )

    def _sweep(
        self,
        weights: np.ndarray,
        initial_states: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: list[slice],
    ) -> np.ndarray:
        log_sums = np.full((self.last[-1] + 1, *weights.shape[1:]), -np.inf)
        log_sums[initial_states] = 0
        for arcs in steps:
            incoming = log_sums.take(sources[arcs], axis=0) + weights[arcs]
            log_sums[targets[arcs]] = np.logaddexp(
                log_sums.take(targets[arcs], axis=0), incoming
            )
        return log_sums


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probabilities`` has one row per piece and one column per language."""

    vocabulary: PieceVocabulary
    classes: CharacterClasses
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory, one row per language. Only the vocabulary's digest is stored."""
        columns = {
            "lang": pa.array(self.languages, pa.string()),
            "log_prior": self.log_priors,
            "log_probabilities": pa.array(
                list(self.log_probabilities.T), pa.list_(pa.float64())
            ),
            "vocabulary": pa.repeat(self.vocabulary.digest(), len(self.languages)),
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(path)

    def word_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each word in each language, marginalized over its segmentations."""
        likelihoods = np.empty((len(words), len(self.languages)))
        for chunk in iter_chunks(words, _LATTICE_CELLS // len(self.languages)):
            lattice = Lattice(self.vocabulary, words[chunk])
            likelihoods[chunk] = lattice.forward(
                self.log_probabilities.take(lattice.piece, axis=0)
            )[lattice.last]
        return likelihoods

    def predict(self, texts: pa.Array, word_likelihoods: WordCache) -> pa.Array:
        """Return the most likely language of each text and its posterior probability."""
        best_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            words = _split_words(texts, self.classes)
            word_indices, distinct_words = words.distinct()
            text_likelihoods = [
                row_sums(column[word_indices], words.offsets)
                for column in word_likelihoods(distinct_words).T
            ]
            log_joint = (np.column_stack(text_likelihoods) + self.log_priors)[
                words.counts > 0
            ]
            best_indices[words.counts > 0] = log_joint.argmax(axis=1)
            scores[words.counts > 0] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def train_language_model(
    docs: DataFrame, vocabulary: PieceVocabulary, em_steps: int = 2
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of all documents with a non-null language.

    Spark computes word counts per language once. Starting from a uniform distribution, each of the ``em_steps``
    EM iterations then computes expected piece counts. Only these aggregates, one per piece and language, are
    collected to the driver. Languages whose texts contain no letters are skipped. Rows are not deduplicated.
    """
    classes = character_classes()
    labelled_df = docs.where("lang IS NOT NULL").selectExpr(
        "CAST(lang AS string) AS lang", f"{TEXT_EXPR} AS text"
    )
    partial_counts_df = map_chunks(
        labelled_df,
        lambda batch: _count_words(batch, classes),
        "lang string, word binary, n long",
        _WORD_CHUNK_BYTES,
    )
    word_counts_df = checkpoint_stage(
        partial_counts_df.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    ).rows
    totals_by_language = dict(sorted(word_counts_df.groupBy("lang").sum("n").collect()))
    languages = list(totals_by_language)
    word_totals = np.array(list(totals_by_language.values()), float)

    log_probabilities = np.full(
        (len(vocabulary), len(languages)), -np.log(len(vocabulary))
    )
    for _ in range(em_steps if languages else 0):
        expected_counts = _compute_expected_counts(
            word_counts_df, vocabulary, languages, log_probabilities
        )
        unsmoothed = expected_counts / expected_counts.sum(axis=0)
        smoothing = BACKOFF_WEIGHT * unsmoothed.mean(
            axis=1, keepdims=True
        ) + SMOOTHING_WEIGHT / len(vocabulary)
        log_probabilities = np.log(
            (1 - BACKOFF_WEIGHT - SMOOTHING_WEIGHT) * unsmoothed + smoothing
        )
    return LanguageModel(
        vocabulary,
        classes,
        languages,
        np.log(word_totals / word_totals.sum()),
        log_probabilities,
    )


def load_language_model(
    spark: SparkSession, path: str, vocabulary: PieceVocabulary
) -> LanguageModel:
    """Load a saved model. Raise ``ValueError`` if it was trained on a different vocabulary."""
    table = spark.read.schema(_MODEL_SCHEMA).parquet(path).toArrow().sort_by("lang")
    if set(table["vocabulary"].to_pylist()) - {vocabulary.digest()}:
        raise ValueError(f"{path} holds no language model over this vocabulary")
    log_probabilities = (
        pc.list_flatten(table["log_probabilities"])
        .to_numpy()
        .reshape(len(table), len(vocabulary))
    )
    languages = table["lang"].to_pylist()
    log_priors = table["log_prior"].to_numpy()
    return LanguageModel(
        vocabulary,
        character_classes(),
        languages,
        log_priors,
        log_probabilities.T.copy(),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, based only on each document's full text.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no languages.
    Ties are broken alphabetically by language. No shuffle is needed, and other columns are preserved.
    """
    predictions_df = docs.select(
        F.struct("*").alias("original"), _prediction_column(model).alias("prediction")
    )
    return unpack_with_results(
        predictions_df, lang_pred="prediction.lang_pred", score="prediction.score"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents, unchanged, whose language is identified with a probability of at least ``min_score``."""
    prediction = _prediction_column(model)
    return docs.where(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _prediction_column(model: LanguageModel) -> Column:
    cache = WordCache(model.word_likelihoods)
    return make_text_udf(
        lambda texts: model.predict(texts, cache), "lang_pred string, score double"
    )(F.expr(TEXT_EXPR))


def _split_words(texts: pa.Array, classes: CharacterClasses) -> WordSpans:
    lowercased = TextBuffer(pc.utf8_lower(texts))
    return WordSpans(
        lowercased, classes.of_bytes(lowercased.data) == LETTER, MAX_WORD_LENGTH
    )


def _count_words(batch: pa.RecordBatch, classes: CharacterClasses) -> ColumnBatch:
    words = _split_words(batch["text"], classes)
    languages = batch["lang"].dictionary_encode()
    word_indices, distinct_words = words.distinct()
    language_indices = np.repeat(
        languages.indices.to_numpy().astype(np.int64), words.counts
    )
    pair_keys, counts = np.unique(
        language_indices << 32 | word_indices, return_counts=True
    )
    return {
        "lang": languages.dictionary.take(pair_keys >> 32),
        "word": distinct_words.take(pair_keys & 0xFFFFFFFF),
        "n": counts,
    }


def _compute_expected_counts(
    words: DataFrame,
    vocabulary: PieceVocabulary,
    languages: list[str],
    log_probabilities: np.ndarray,
) -> np.ndarray:
    """Compute the expected count of each piece per language with the forward-backward algorithm (the E-step)."""

    def accumulate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        partial_counts = np.zeros(log_probabilities.size)
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_chunks(batch["word"], _LATTICE_CELLS)
        ):
            lattice = Lattice(vocabulary, rows["word"])
            language_indices = pc.index_in(rows["lang"], pa.array(languages)).to_numpy()
            flat_indices = (
                lattice.piece * len(languages) + language_indices[lattice.word]
            )
            weights = log_probabilities.ravel()[flat_indices]
            log_alpha = lattice.forward(weights)
            log_beta = lattice.backward(weights)
            log_posteriors = (
                log_alpha[lattice.source]
                + weights
                + log_beta[lattice.target]
                - log_alpha[lattice.last][lattice.word]
            )
            np.add.at(
                partial_counts,
                flat_indices,
                np.exp(log_posteriors) * rows["n"].to_numpy()[lattice.word],
            )
        yield {
            "cell": np.flatnonzero(partial_counts),
            "uses": partial_counts[partial_counts != 0],
        }

    totals = (
        map_batches(words, accumulate_counts, "cell long, uses double")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    expected_counts = np.zeros(log_probabilities.size)
    expected_counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return expected_counts.reshape(log_probabilities.shape)

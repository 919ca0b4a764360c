"""Toxicity scoring with a support vector machine (SVM) and a subsequence string kernel.

The kernel of two sentences is the sum of the subsequence kernel over all pairs of their words. A Nystroem
approximation maps it to explicit features for a linear SVM. A text is scored by its two highest-margin sentences.

The kernel tolerates inserted letters. Non-letter characters within a word are stripped and runs of single letters are
merged, so words obfuscated with dots or spaces between their letters are still recognised.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfence.llm.string_kernel import Landmarks, SubsequenceKernel
from trackfence.llm.support.documents import TEXT_EXPR
from trackfence.llm.support.fitting import fit_logistic, fit_svm, sigmoid
from trackfence.llm.support.ragged import (
    run_start_mask,
    lengths_to_offsets,
    item_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
)
from trackfence.llm.support.stages import checkpoint_stage
from trackfence.llm.support.texts import (
    LETTER,
    MAX_WORD_LENGTH,
    SPACE,
    CharacterClasses,
    ColumnBatch,
    TextBuffer,
    WordCache,
    WordSpans,
    character_classes,
    dictionary_encode_slices,
    map_chunks,
    make_text_udf,
)

SENTENCE_ENDS = b".!?"

# Longer sentences are split into chunks of this many words.
SENTENCE_WORDS = 16

# Individual inflected forms are rare, so words are also scored by their prefixes of these lengths.
STEM_LENGTHS = (4, 5, 6, 7, 8, 64)

# A sentence in a toxic text is labelled toxic if its top word score exceeds this fraction of the text's maximum.
ATTRIBUTION_SHARE = 0.92

_RANKED_SCHEMA = "sentence string, word string, value double"
_MODEL_SCHEMA = (
    "kernel struct<length: int, max_gaps: int, decay: double>, landmarks array<string>,"
    " coefficients array<double>, bias double, calibration array<double>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Kernel settings and training set size limits. Sampling is hash-based, so it is deterministic.

    Args:
        max_texts: maximum number of labelled documents to sample.
        max_stems: maximum number of top-scoring stems used to find the toxic sentences in a toxic document.
        max_sentences: maximum number of sentences to fit the SVM on. A quarter are toxic, a quarter are random
            clean sentences, and half are hard negatives (clean sentences that look toxic).
        penalty: the SVM's cost of a margin violation.
    """

    kernel: SubsequenceKernel = SubsequenceKernel()
    n_landmarks: int = 1024
    max_texts: int = 20_000
    max_stems: int = 20_000
    max_sentences: int = 12_000
    penalty: float = 1.0


class Sentences:
    """Texts tokenised into sentences and words. ``words`` holds indices into the ``vocabulary`` of distinct words.

    ``offsets`` holds the sentence boundaries in ``words``, and ``text`` the index of each sentence's source text.
    """

    def __init__(self, texts: pa.Array, classes: CharacterClasses):
        lowercased = TextBuffer(pc.utf8_lower(texts))
        byte_classes = classes.of_bytes(lowercased.data)
        tokens = WordSpans(lowercased, byte_classes != SPACE, MAX_WORD_LENGTH)
        letters = lowercased.data[byte_classes == LETTER]
        non_letter_token_ids = np.searchsorted(
            tokens.ends,
            np.flatnonzero((byte_classes != SPACE) & (byte_classes != LETTER)),
            "right",
        )
        n_bytes = (
            tokens.ends
            - tokens.starts
            - np.bincount(non_letter_token_ids, minlength=len(tokens.ends))
        )

        is_sentence_start = np.zeros(len(n_bytes) + 1, bool)
        is_sentence_start[1:] = np.isin(
            lowercased.data[tokens.ends - 1], list(SENTENCE_ENDS)
        )
        is_sentence_start[tokens.offsets] = is_sentence_start[
            np.searchsorted(tokens.starts, np.flatnonzero(lowercased.data == 0x0A))
        ] = True
        token_ids = np.flatnonzero(n_bytes)
        byte_offsets = lengths_to_offsets(n_bytes[token_ids])
        sentence_ids = np.cumsum(is_sentence_start)[token_ids]
        text_ids = item_row_indices(tokens.counts)[token_ids]

        first_byte = letters[byte_offsets[:-1]]
        is_single_letter = np.diff(byte_offsets) == 1 + np.searchsorted(
            [0xC0, 0xE0, 0xF0], first_byte, "right"
        )
        triple_starts = np.flatnonzero(
            is_single_letter[:-2]
            & is_single_letter[1:-1]
            & is_single_letter[2:]
            & (text_ids[:-2] == text_ids[2:])
        )
        is_word_start = np.ones(len(token_ids), bool)
        is_word_start[triple_starts + 1] = is_word_start[triple_starts + 2] = False
        is_word_start = (
            concat_ranges(
                0, np.diff(np.flatnonzero(is_word_start), append=len(token_ids))
            )
            % MAX_WORD_LENGTH
            == 0
        )

        self.words, vocabulary = dictionary_encode_slices(
            letters, byte_offsets[np.append(is_word_start, True)]
        )
        self.vocabulary = vocabulary.cast(pa.string())
        position_in_sentence = concat_ranges(
            0, np.diff(run_offsets(sentence_ids[is_word_start]))
        )
        self.offsets = np.append(
            np.flatnonzero(position_in_sentence % SENTENCE_WORDS == 0), len(self.words)
        )
        self.text = text_ids[is_word_start][self.offsets[:-1]]

    def by_top_word(self, word_scores: np.ndarray) -> pa.RecordBatch:
        """Return each ``sentence`` as a string, with its top-scoring ``word`` and that word's score as ``value``."""
        max_scores = np.maximum.reduceat(word_scores[self.words], self.offsets[:-1])
        max_positions = np.flatnonzero(
            word_scores[self.words] == np.repeat(max_scores, np.diff(self.offsets))
        )
        top_word_ids = self.words[
            max_positions[np.searchsorted(max_positions, self.offsets[:-1])]
        ]
        sentence_strings = pc.binary_join(
            pa.ListArray.from_arrays(self.offsets, self.vocabulary.take(self.words)),
            " ",
        )
        return pa.record_batch(
            {
                "sentence": sentence_strings,
                "word": self.vocabulary.take(top_word_ids),
                "value": max_scores,
            }
        )


@dataclass(frozen=True)
class SentenceSVM:
    """Sentence-level SVM. The margin is ``bias`` plus the word-landmark similarities weighted by ``coefficients``."""

    classes: CharacterClasses
    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float

    def summariser(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that computes each text's top two sentence margins. A single sentence is used for both."""
        word_margins = WordCache(
            lambda words: self.landmarks.weighted_similarities(words, self.coefficients)
        )

        def compute_top_margins(texts: pa.Array) -> np.ndarray:
            sentences = Sentences(texts, self.classes)
            margins = self.bias + row_sums(
                word_margins(sentences.vocabulary)[sentences.words], sentences.offsets
            )
            margins = margins[np.lexsort((-margins, sentences.text))]
            text_offsets = run_offsets(sentences.text)
            top_idx = text_offsets[:-1]
            second_idx = np.minimum(text_offsets[:-1] + 1, text_offsets[1:] - 1)
            top_margins = np.full((len(texts), 2), self.bias)
            top_margins[sentences.text[top_idx]] = np.column_stack(
                [margins[top_idx], margins[second_idx]]
            )
            return top_margins

        return compute_top_margins


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence SVM and the logistic ``calibration`` that maps a text's top two margins to a probability."""

    machine: SentenceSVM
    calibration: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model parameters to a new Parquet directory."""
        landmarks = self.machine.landmarks
        params = {
            "kernel": asdict(landmarks.kernel),
            "landmarks": landmarks.words,
            "coefficients": self.machine.coefficients.tolist(),
            "bias": self.machine.bias,
            "calibration": self.calibration.tolist(),
        }
        spark.createDataFrame(
            pa.Table.from_pylist([params]), _MODEL_SCHEMA
        ).write.parquet(path)


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a saved model. It produces the same scores as the original."""
    params = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
    if params is None or params.kernel is None:
        raise ValueError(f"{path} holds no toxicity model")
    landmarks = Landmarks(SubsequenceKernel(**params.kernel.asDict()), params.landmarks)
    svm = SentenceSVM(
        character_classes(), landmarks, np.array(params.coefficients), params.bias
    )
    return ToxicityModel(svm, np.array(params.calibration))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, computed from each document's full text and no other input.

    A text that is null or has no letters is scored as one neutral sentence. Rows are scored independently, without
    a shuffle, and other columns are preserved.
    """
    compute_top_margins = model.machine.summariser()
    weights = model.calibration[:-1]
    bias = model.calibration[-1]
    score_udf = make_text_udf(
        lambda texts: pa.array(sigmoid(compute_top_margins(texts) @ weights + bias)),
        "double",
    )
    return docs.withColumn("score", score_udf(F.expr(TEXT_EXPR)))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on documents joined by ``doc_id`` to a binary ``toxic`` label. Documents may be single sentences.

    All sentences of a clean document are labelled clean. In a toxic document, the sentences containing the words most
    strongly associated with toxic documents are labelled toxic. Labels with a null id or value are ignored, conflicting
    labels resolve to toxic, and identical texts are deduplicated. If there are no toxic labels, every score is 0.
    """
    classes = character_classes()
    valid_labels = (
        labels.selectExpr("doc_id", "boolean(toxic) AS toxic").dropna().distinct()
    )
    sampled_labels = valid_labels.orderBy(
        F.xxhash64("doc_id"), "doc_id", "toxic"
    ).limit(config.max_texts)
    labelled_docs = docs.selectExpr("doc_id", f"{TEXT_EXPR} AS text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = checkpoint_stage(
        labelled_docs.groupBy("text").agg(F.max("toxic").alias("toxic"))
    ).rows

    toxic_sentences, toxic_words = _select_toxic_sentences(sample, classes, config)
    clean_sentences, hard_negative_words = _select_clean_sentences(
        sample, classes, Landmarks(config.kernel, toxic_words), config
    )
    landmarks = Landmarks(
        config.kernel,
        list(dict.fromkeys(toxic_words + hard_negative_words))[: config.n_landmarks],
    )
    svm = _fit_sentence_svm(
        toxic_sentences, clean_sentences, classes, landmarks, config.penalty
    )

    compute_top_margins = svm.summariser()
    top_margins_udf = make_text_udf(
        lambda texts: pa.array(compute_top_margins(texts).tolist()), "array<double>"
    )
    calibration_rows = sorted(sample.select(top_margins_udf("text"), "toxic").collect())
    if not any(is_toxic for _, is_toxic in calibration_rows):
        return ToxicityModel(svm, np.array([0, 0, -np.inf]))
    return ToxicityModel(svm, fit_logistic(*map(np.array, zip(*calibration_rows))))


def _select_toxic_sentences(
    sample: DataFrame, classes: CharacterClasses, config: TrainingConfig
) -> tuple[list[str], list[str]]:
    """Return a sample of the sentences that toxicity is attributed to, and their most frequent top-scoring words."""
    partial_counts = map_chunks(
        sample,
        lambda batch: _count_stems(batch, classes),
        "stem string, n long, k double",
    )
    # Lower bound of the Wilson score interval (z = 2.5) for k toxic documents out of n.
    wilson_lower_bound = F.expr(
        "(k + 3.125 - 2.5 * sqrt(k * (n - k) / n + 1.5625)) / (n + 6.25) AS suspicion"
    )
    stem_counts = (
        partial_counts.groupBy("stem")
        .agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        .filter("k > 0")
    )
    top_stems = (
        stem_counts.select("stem", wilson_lower_bound)
        .orderBy(F.desc("suspicion"), "stem")
        .limit(config.max_stems)
        .toArrow()
    )

    def attribute_toxicity(batch: pa.RecordBatch) -> ColumnBatch:
        sentences = Sentences(batch["text"], classes)
        stem_indices = (
            pc.index_in(stems, top_stems["stem"])
            for stems in _extract_stems(sentences.vocabulary)
        )
        scored_sentences = sentences.by_top_word(
            np.max(
                [top_stems["suspicion"].take(idx).fill_null(0) for idx in stem_indices],
                axis=0,
            )
        )
        max_score_by_text = np.zeros(len(batch))
        scores = scored_sentences["value"].to_numpy()
        np.maximum.at(max_score_by_text, sentences.text, scores)
        return scored_sentences.filter(
            scores > ATTRIBUTION_SHARE * max_score_by_text[sentences.text]
        )

    toxic_sentences = checkpoint_stage(
        map_chunks(sample.filter("toxic"), attribute_toxicity, _RANKED_SCHEMA)
    ).rows
    toxic_words = (
        toxic_sentences.groupBy("word")
        .count()
        .orderBy(F.desc("count"), "word")
        .limit(config.n_landmarks // 2)
    )
    return _sample_sentences(toxic_sentences, config.max_sentences // 4), [
        row.word for row in toxic_words.collect()
    ]


def _select_clean_sentences(
    sample: DataFrame,
    classes: CharacterClasses,
    toxic_landmarks: Landmarks,
    config: TrainingConfig,
) -> tuple[list[str], list[str]]:
    """Return clean training sentences and the harmless words that resemble toxic ones.

    The sentences are one hard negative for each of those words, plus a random sample.
    """
    weights = 1 / toxic_landmarks.similarities(
        pa.array(toxic_landmarks.words, pa.string())
    ).sum(axis=1).clip(1)
    word_similarities = WordCache(
        lambda words: toxic_landmarks.weighted_similarities(words, weights)
    )

    def score_sentences(batch: pa.RecordBatch) -> ColumnBatch:
        sentences = Sentences(batch["text"], classes)
        return sentences.by_top_word(word_similarities(sentences.vocabulary))

    scored_sentences = checkpoint_stage(
        map_chunks(sample.filter("NOT toxic"), score_sentences, _RANKED_SCHEMA)
    ).rows
    by_word = scored_sentences.groupBy("word").agg(
        F.expr("min_by(sentence, xxhash64(sentence)) AS sentence"),
        F.expr("max(value) * sqrt(log1p(count(*))) AS confusion"),
    )
    hard_negatives = (
        by_word.orderBy(F.desc("confusion"), "word")
        .limit(config.max_sentences // 2)
        .collect()
    )
    return [row.sentence for row in hard_negatives] + _sample_sentences(
        scored_sentences, config.max_sentences // 4
    ), [row.word for row in hard_negatives]


def _sample_sentences(sentences: DataFrame, n: int) -> list[str]:
    return [
        row.sentence
        for row in sentences.select("sentence")
        .orderBy(F.xxhash64("sentence"))
        .limit(n)
        .collect()
    ]


def _extract_stems(words: pa.Array) -> list[pa.Array]:
    """Return one array of word prefixes per stem length. Short words are padded so they don't match longer ones."""
    return [
        pc.utf8_slice_codeunits(pc.utf8_rpad(words, min(length, 9)), 0, length)
        for length in STEM_LENGTHS
    ]


def _count_stems(batch: pa.RecordBatch, classes: CharacterClasses) -> ColumnBatch:
    """Count the documents that contain each stem (``n``) and how many of them are toxic (``k``)."""
    sentences = Sentences(batch["text"], classes)
    stems = pa.concat_arrays(_extract_stems(sentences.vocabulary)).dictionary_encode()
    stem_ids_by_word = (
        stems.indices.to_numpy()
        .astype(np.int64)
        .reshape(len(STEM_LENGTHS), len(sentences.vocabulary))
    )
    text_id_by_word = np.repeat(sentences.text, np.diff(sentences.offsets))
    packed_pairs = np.sort(
        stem_ids_by_word[:, sentences.words] << 32 | text_id_by_word, axis=None
    )
    packed_pairs = packed_pairs[run_start_mask(packed_pairs)]
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
    stem_ids = packed_pairs >> 32
    text_ids = packed_pairs & 0xFFFFFFFF
    return {
        "stem": stems.dictionary,
        "n": np.bincount(stem_ids),
        "k": np.bincount(stem_ids, is_toxic[text_ids]),
    }


def _fit_sentence_svm(
    toxic_sentences: list[str],
    clean_sentences: list[str],
    classes: CharacterClasses,
    landmarks: Landmarks,
    penalty: float,
) -> SentenceSVM:
    """Fit the SVM on the Nystroem features of labelled sentences."""
    whitening = landmarks.whitening().astype(np.float32)
    sentences = pa.array(toxic_sentences + clean_sentences, pa.string())
    features = np.empty((len(sentences), whitening.shape[1]), np.float32)
    for start in range(0, len(sentences), 256):
        words = pc.split_pattern(sentences[start : start + 256], " ")
        similarities = np.add.reduceat(
            landmarks.similarities(words.flatten()), words.offsets.to_numpy()[:-1]
        )
        features[start : start + 256] = similarities @ whitening
    weights = fit_svm(
        features,
        np.repeat([1.0, -1.0], [len(toxic_sentences), len(clean_sentences)]),
        penalty,
    )
    return SentenceSVM(classes, landmarks, whitening @ weights[:-1], float(weights[-1]))

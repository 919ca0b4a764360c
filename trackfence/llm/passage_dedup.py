"""Remove long passages that occur earlier in the corpus, using a sparse suffix array.

Each window of ``min_words`` consecutive words has a *minimizer*: its n-gram of ``seed_words`` words (a seed) with the
lowest hash. Identical windows share a minimizer, so only suffixes that start at minimizers are needed, about one in
eighteen by default. Suffixes with the same seed are sorted, adjacent ones are compared, and matches are extended
in both directions. This finds every duplicate window, exactly as a full suffix array would.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.functions.binding import let
from trackfence.llm.support.documents import (
    DOCUMENT_KEY_TYPE,
    select_keyed_texts,
    attach_texts,
    unpack_with_results,
    join_document_results,
)
from trackfence.llm.support.ragged import (
    SpanHasher,
    item_row_indices,
    concat_ranges,
    run_offsets,
)
from trackfence.llm.support.stages import (
    CheckpointedStage,
    skew_safe_join,
    checkpoint_stage,
)
from trackfence.llm.support.texts import (
    ColumnBatch,
    TextBuffer,
    WordSpans,
    map_batches,
    map_chunks,
    chunk_by_key,
)
from trackfence.runtime.limits import get_shuffle_partitions

_SPAN_SCHEMA = f"document {DOCUMENT_KEY_TYPE}, start int, end int"
_SEGMENT_SCHEMA = f"{_SPAN_SCHEMA}, seed long, content long"


@dataclass(frozen=True)
class PassageSearchConfig:
    """Passage search settings. Only ``min_words`` affects the result; the other two tune performance.

    Args:
        seed_words: longer seeds select more suffixes but produce fewer chance matches.
        largest_bucket: the maximum number of suffixes with the same seed that are sorted together. Above this
            limit, the seed's windows are partitioned by their full content instead, to avoid skew.
    """

    min_words: int = 50
    seed_words: int = 16
    largest_bucket: int = 2048

    def __post_init__(self):
        if not 0 < self.seed_words <= self.min_words:
            raise ValueError("seed_words must be from 1 to min_words")

    def select_suffixes(self, batch: pa.RecordBatch) -> ColumnBatch:
        """Return one segment per minimizer, covering all its windows and starting ``lead`` words before it."""
        words = TextBuffer(batch["text"]).split_at_spaces()
        hash_span = SpanHasher(words.hashes())
        seeds = hash_span(
            np.arange(len(words.starts) - self.seed_words + 1), self.seed_words
        )
        row_idx, window_starts = self._windows(words)
        window_minimizers = _find_minimizers(
            seeds, self.min_words - self.seed_words + 1
        )[window_starts]
        runs = run_offsets(window_minimizers)
        row_idx = row_idx[runs[:-1]]
        first_word = window_starts[runs[:-1]]
        minimizers = window_minimizers[runs[:-1]]
        n_words = np.diff(runs) + self.min_words - 1
        return _locate_spans(batch, words, row_idx, first_word, n_words) | {
            "seed": seeds[minimizers].view(np.int64),
            "content": hash_span(first_word, n_words).view(np.int64),
            "lead": minimizers - first_word,
        }

    def compare_suffixes(self, batch: pa.RecordBatch) -> ColumnBatch:
        """Return the spans whose windows also occur in other rows, with ``later`` set on all but the first occurrence.

        A window starting ``offset`` words before the minimizer is identical in two rows if they match that far to the
        left and for the rest of the window to the right. Matching rows are contiguous in each of the two sort orders.
        """
        words = TextBuffer(batch["text"]).split_at_spaces()
        word_ids = words.distinct()[0]
        minimizers = words.offsets[:-1] + batch["lead"].to_numpy()
        n_offsets = self.min_words - self.seed_words + 1
        forward = _SuffixArray(
            word_ids, words.offsets, minimizers[:, None] + np.arange(self.min_words)
        )
        backward = _SuffixArray(
            word_ids, words.offsets, minimizers[:, None] - np.arange(n_offsets)
        )
        is_duplicate = np.zeros((2, len(batch), n_offsets), bool)
        rows = np.arange(len(batch))
        for offset in range(n_offsets):
            window_ids = forward.runs(self.min_words - offset) * len(
                batch
            ) + backward.runs(offset + 1)
            _, first, inverse, counts = np.unique(
                window_ids, return_index=True, return_inverse=True, return_counts=True
            )
            is_duplicate[np.sign(rows - first[inverse]), rows, offset] = (
                counts[inverse] > 1
            )

        later, rows = is_duplicate.any(axis=2).nonzero()
        offset_mask = is_duplicate[later, rows]
        min_offset = offset_mask.argmax(axis=1)
        max_offset = n_offsets - 1 - offset_mask[:, ::-1].argmax(axis=1)
        spans = _locate_spans(
            batch,
            words,
            rows,
            minimizers[rows] - max_offset,
            max_offset - min_offset + self.min_words,
        )
        return spans | {"later": later}

    def split_into_windows(self, batch: pa.RecordBatch) -> ColumnBatch:
        """Explode each segment into one segment per window."""
        words = TextBuffer(batch["text"]).split_at_spaces()
        row_idx, window_starts = self._windows(words)
        return _locate_spans(batch, words, row_idx, window_starts, self.min_words) | {
            "seed": batch["seed"].take(row_idx),
            "content": SpanHasher(words.hashes())(window_starts, self.min_words).view(
                np.int64
            ),
        }

    def _windows(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and first word index of every window."""
        counts = np.maximum(words.counts - self.min_words + 1, 0)
        return item_row_indices(counts), concat_ranges(words.offsets[:-1], counts)


def deduplicate_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove duplicate passages from documents, reporting the ``removed`` spans and ``n_removed_bytes``.

    Words are split on ASCII whitespace and compared exactly. A window of ``min_words`` words is removed if it occurs
    earlier, ordered by ``doc_id`` and position, in the same or another document. Each span's ``start`` and ``end`` are
    byte offsets into the original text. ``has_repeat`` is also true for documents that retain the first occurrence.
    Null, empty and short texts are unchanged. Rows with the same id and text are treated as one document and all
    get the same result. Other columns are preserved.
    """
    spans = _merge_spans_by_document(_find_duplicate_spans(docs, config))
    gaps_template = "zip_with(array_prepend(spans.end, 0), array_append(spans.start, length(whole)), (a, b) -> {})"
    fragments_expr = gaps_template.format("string(substring(whole, a + 1, b - a))")
    deduped_expr = let(
        "whole",
        "binary(make_valid_utf8(original.text))",
        f"array_join({fragments_expr}, '')",
    )
    return unpack_with_results(
        join_document_results(docs, spans),
        text=f"if(spans IS NULL, original.text, {deduped_expr})",
        has_repeat="spans IS NOT NULL",
        removed="coalesce(spans, array())",
        n_removed_bytes="coalesce(aggregate(spans, 0L, (total, span) -> total + span.end - span.start), 0)",
    )


def _find_duplicate_spans(docs: DataFrame, config: PassageSearchConfig) -> DataFrame:
    suffixes = checkpoint_stage(
        map_chunks(
            select_keyed_texts(docs),
            config.select_suffixes,
            f"{_SEGMENT_SCHEMA}, lead int",
        )
    )
    distinct, exact_matches = _deduplicate_segments(suffixes)
    buckets = distinct.rows.groupBy("seed").count().filter("count > 1")
    candidates = skew_safe_join(distinct, buckets, ["seed"]).withColumn(
        "crowded", F.col("count") > config.largest_bucket
    )

    requests = candidates.groupBy("document").agg(
        F.expr("collect_list(struct(start, end, seed, lead, crowded)) AS wanted")
    )
    slice_expr = "transform(wanted, one -> struct(one, substring(whole, one.start + 1, one.end - one.start) AS text))"
    with_text = attach_texts(
        docs, checkpoint_stage(requests, list_bytes="64 * size(wanted)")
    )
    with_text = with_text.selectExpr(
        "document", f"inline({let('whole', 'binary(text)', slice_expr)})"
    )
    segments = checkpoint_stage(
        with_text.select("document", "one.*", "text").distinct(), crowded="int(crowded)"
    )

    by_seed = segments.rows.filter("NOT crowded").repartition(
        get_shuffle_partitions(docs.sparkSession), "seed"
    )
    matches = map_batches(
        by_seed.sortWithinPartitions("seed", "document", "start"),
        lambda batches: map(config.compare_suffixes, chunk_by_key(batches, "seed")),
        f"{_SPAN_SCHEMA}, later boolean",
    )
    if segments.totals["crowded"]:
        windows = checkpoint_stage(
            map_chunks(
                segments.rows.filter("crowded"),
                config.split_into_windows,
                _SEGMENT_SCHEMA,
            )
        )
        matches = matches.union(_deduplicate_segments(windows)[1])
    return exact_matches.union(matches)


def _deduplicate_segments(
    segments: CheckpointedStage,
) -> tuple[CheckpointedStage, DataFrame]:
    """Return the first occurrence of each distinct segment, and the spans of all segments that have duplicates."""
    key_cols = ["seed", "content"]
    payload = F.struct(*segments.rows.drop(*key_cols).columns)
    bounds = segments.rows.groupBy(*key_cols).agg(
        F.min(payload).alias("first"), F.max(payload).alias("last")
    )
    distinct = checkpoint_stage(
        bounds.selectExpr(*key_cols, "first.*", "first != last AS is_copied")
    )
    duplicate_keys = distinct.rows.filter("is_copied").selectExpr(
        *key_cols, "struct(document, start) AS first"
    )
    duplicates = skew_safe_join(segments, duplicate_keys, key_cols)
    return distinct, duplicates.selectExpr(
        "document", "start", "end", "struct(document, start) != first AS later"
    )


def _merge_spans_by_document(spans: DataFrame) -> CheckpointedStage:
    """Merge overlapping spans and collect the ``later`` ones for each document that has any duplicate passage."""
    window_prefix = "PARTITION BY document, later ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    merged = (
        spans.withColumn(
            "begins",
            F.expr(
                f"start > coalesce(max(end) OVER ({window_prefix} 1 PRECEDING), -1)"
            ),
        )
        .withColumn(
            "island", F.expr(f"count_if(begins) OVER ({window_prefix} CURRENT ROW)")
        )
        .groupBy("document", "later", "island")
        .agg(F.expr("struct(min(start) AS start, max(end) AS end) AS span"))
    )
    by_document = merged.groupBy("document").agg(
        F.expr("sort_array(collect_list(if(later, span, NULL))) AS spans")
    )
    return checkpoint_stage(by_document, list_bytes="32 * size(spans)")


class _SuffixArray:
    """Lexicographically sorted symbol sequences read from the given ``positions``, one row per text."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, positions: np.ndarray):
        in_bounds = (positions >= offsets[:-1, None]) & (positions < offsets[1:, None])
        # Pad each row with a unique sentinel so that out-of-bounds positions never match.
        rows = np.where(
            in_bounds,
            symbols.take(positions, mode="clip"),
            -1 - np.arange(len(positions))[:, None],
        )
        self._order = np.lexsort(rows.T[::-1])
        matches_previous = rows[self._order[1:]] == rows[self._order[:-1]]
        self._common_with_previous = np.append(
            0, np.logical_and.accumulate(matches_previous, axis=1).sum(axis=1)
        )

    def runs(self, length: int) -> np.ndarray:
        """Return a group id per row. Rows share an id if and only if their first ``length`` symbols match."""
        group_ids = np.empty(len(self._order), np.int64)
        group_ids[self._order] = np.cumsum(self._common_with_previous < length) - 1
        return group_ids


def _find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes, comparing the upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & index_mask).view(np.int64)


def _locate_spans(
    batch: pa.RecordBatch,
    words: WordSpans,
    row_idx: np.ndarray,
    first_word: np.ndarray,
    n_words: np.ndarray | int,
) -> ColumnBatch:
    """Convert word ranges to byte spans in their documents. A ``start`` column gives the offset of each row's text."""
    shift = (
        batch["start"].to_numpy()[row_idx] if "start" in batch.column_names else 0
    ) - words.texts.offsets[row_idx]
    return {
        "document": batch["document"].take(row_idx),
        "start": words.starts[first_word] + shift,
        "end": words.ends[first_word + n_words - 1] + shift,
    }

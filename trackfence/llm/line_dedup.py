"""Remove exact and near-duplicate lines across a corpus with MinHash LSH.

Each line gets a MinHash signature of its character shingles. Lines that share an LSH band become candidate pairs,
which are verified by exact Jaccard similarity and merged into connected components. Only the first line of each
component is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.functions.binding import let
from trackfence.llm.support.copies import DistinctTexts, deduplicate_by_node
from trackfence.llm.support.documents import (
    FINGERPRINT_EXPRS,
    select_keyed_texts,
    attach_texts,
    unpack_with_results,
    join_document_results,
)
from trackfence.llm.support.linking import find_similar_components
from trackfence.llm.support.postings import build_posting_lists
from trackfence.llm.support.ragged import (
    iter_blocks,
    distinct_shingles,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from trackfence.llm.support.stages import CheckpointedStage, checkpoint_stage
from trackfence.llm.support.texts import TextBuffer, decode_code_points

_EMPTY = np.uint32(2**32 - 1)
_BLOCK_ITEMS = 128 * 1024


@dataclass(frozen=True)
class LineSimilarity:
    """Jaccard similarity on shingles of ``shingle`` characters, with an inclusive ``percent`` threshold.

    A pair with similarity s becomes a candidate with a probability of about ``1 - (1 - s**rows)**bands``. With the
    defaults, recall is 99.5% at the threshold and over 99.999% for s >= 0.85. Exact duplicates are always found.
    """

    shingle: int = 7
    percent: int = 75
    bands: int = 20
    rows: int = 5

    def shingles(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the line index and 64-bit hash of each line's distinct shingles. A short line is a single shingle."""
        char_hashes = mix64(decode_code_points(TextBuffer(lines).data) + np.uint64(1))
        return distinct_shingles(
            char_hashes,
            lengths_to_offsets(pc.utf8_length(lines).to_numpy()),
            self.shingle,
        )

    def post_bands(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the line index and hash of every LSH band."""
        n_bins = self.bands * self.rows
        multipliers = mix64(np.arange(1, n_bins + 1, dtype=np.uint64)).reshape(
            self.bands, self.rows
        )
        band_hashes = np.empty((len(lines), self.bands), np.uint64)
        for block in iter_blocks(
            pc.binary_length(lines).to_numpy() + n_bins, _BLOCK_ITEMS
        ):
            banded_signatures = self.signatures(lines[block]).reshape(
                -1, self.bands, self.rows
            )
            band_hashes[block] = np.einsum(
                "lbr,br->lb", banded_signatures.astype(np.uint64), multipliers
            )
        return np.repeat(np.arange(len(lines)), self.bands), band_hashes.ravel()

    def signatures(self, lines: pa.Array) -> np.ndarray:
        """Compute one-permutation MinHash signatures: hash each shingle once into a bin and keep each bin's minimum.

        Empty bins are densified: each copies the first non-empty bin in its own random probe order (Shrivastava,
        2017). The probability that two lines collide in a given bin then equals their Jaccard similarity.
        """
        n_bins = self.bands * self.rows
        padded = pc.utf8_rpad(lines, self.shingle, "\n")
        lengths = pc.utf8_length(padded).to_numpy()
        hashes = self._shingle_hashes(decode_code_points(TextBuffer(padded).data))
        hashes[
            concat_ranges(
                lengths_to_offsets(lengths)[1:] - self.shingle + 1,
                np.full(len(lines), self.shingle - 1),
            )
        ] = _EMPTY
        flat_indices = np.repeat(np.arange(len(lines)) * n_bins, lengths)
        flat_indices += ((hashes >> np.uint32(16)) * np.uint32(n_bins)) >> np.uint32(16)
        min_hashes = np.full(len(lines) * n_bins, _EMPTY)
        np.minimum.at(min_hashes, flat_indices, hashes)

        densified = min_hashes.copy()
        empty_indices = np.flatnonzero(min_hashes == _EMPTY)
        empty_bins = empty_indices % n_bins
        probe_order = (
            mix64(np.arange(n_bins**2, dtype=np.uint64))
            .reshape(n_bins, n_bins)
            .argsort(axis=0)
        )
        for probe_offsets in probe_order - np.arange(n_bins):
            densified[empty_indices] = probed_hashes = min_hashes[
                empty_indices + probe_offsets[empty_bins]
            ]
            still_empty = np.flatnonzero(probed_hashes == _EMPTY)
            empty_indices = empty_indices[still_empty]
            empty_bins = empty_bins[still_empty]
        return densified.reshape(len(lines), n_bins)

    def _shingle_hashes(self, code_points: np.ndarray) -> np.ndarray:
        """Return a 32-bit hash of the shingle starting at each character."""
        hashes = np.zeros(len(code_points), np.uint32)
        for offset in range(self.shingle):
            hashes[: len(hashes) - offset] += code_points[offset:]
            hashes *= np.uint32(0x9E3779B1)
            hashes ^= hashes >> np.uint32(15)
        hashes *= np.uint32(0x85EBCA6B)
        return hashes


def deduplicate_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    count_column: str | None = "n_removed_lines",
) -> DataFrame:
    """Remove duplicate lines from the documents, recording the number removed in ``count_column`` if given.

    Texts are split on line feeds. In each connected component of similar lines, within or across documents, only
    the first by ``doc_id`` and line number is kept. Blank lines and null texts are always preserved. A document
    whose lines are all removed gets an empty text. Rows with the same id and text are treated as one document and
    all get the same result. Other columns are preserved.
    """
    duplicate_lines = _group_lines_by_document(
        _find_duplicate_lines(docs, similarity), "place"
    )
    remaining_lines_expr = "transform(array_except(sequence(0, size(every) - 1), lines), line -> every[line])"
    deduplicated_text_expr = let(
        "every",
        "split(make_valid_utf8(original.text), '\\n')",
        f"array_join({remaining_lines_expr}, '\\n')",
    )
    count_exprs = (
        {count_column: "coalesce(array_size(lines), 0)"} if count_column else {}
    )
    return unpack_with_results(
        join_document_results(docs, duplicate_lines),
        text=f"if(lines IS NULL, original.text, {deduplicated_text_expr})",
        **count_exprs,
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its location (``place``) and fingerprint."""
    return (
        select_keyed_texts(docs)
        .selectExpr("document", "posexplode(split(text, '\\n')) AS (line, text)")
        # Most lines start with a visible character, so the comparison short-circuits the regex.
        .filter((F.col("text") >= "!") | F.col("text").rlike(r"\S"))
        .selectExpr("struct(document, line) AS place", *FINGERPRINT_EXPRS, "text")
    )


def _find_duplicate_lines(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the location (``place``) of every line that is not the first in its component."""
    occurrences = checkpoint_stage(
        _explode_lines(docs).selectExpr(
            "place", "node", "checksum", "octet_length(text) AS size"
        )
    )
    distinct_lines = DistinctTexts(occurrences)
    buckets_df = build_posting_lists(
        docs,
        similarity.post_bands,
        distinct_lines.count,
        occurrences.count * similarity.bands,
        _explode_lines,
    )
    buckets_df = buckets_df.groupBy("node").agg(F.collect_set("list").alias("lists"))
    candidates_df = checkpoint_stage(
        distinct_lines.rows.join(buckets_df.hint("merge"), "node")
    ).rows

    candidate_lines_expr = let(
        "every", "split(text, '\\n')", "transform(lines, line -> every[line])"
    )
    texts_df = attach_texts(
        docs, _group_lines_by_document(candidates_df, "first")
    ).selectExpr(f"explode({candidate_lines_expr}) AS text")
    candidate_texts_df = deduplicate_by_node(
        texts_df.selectExpr(*FINGERPRINT_EXPRS, "text")
    ).rows
    postings_df = candidates_df.selectExpr(
        "explode(lists) AS list", "node", "size", f"{2**31 - 1} AS reach"
    )
    components = find_similar_components(
        postings_df, candidate_texts_df, similarity.shingles, similarity.percent
    )
    return distinct_lines.grouped(candidate_texts_df, components).filter(
        "place != first"
    )


def _group_lines_by_document(df: DataFrame, location_column: str) -> CheckpointedStage:
    line_numbers_df = (
        df.select(f"{location_column}.*")
        .groupBy("document")
        .agg(F.collect_set("line").alias("lines"))
    )
    return checkpoint_stage(line_numbers_df, list_bytes="8 * size(lines)")

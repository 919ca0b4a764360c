"""Cluster near-duplicate documents with an exact, size-aware set similarity join on word shingles.

The join uses prefix filtering: with shingles sorted by ascending corpus frequency, the first common shingles of
two similar sets must fall within short prefixes. Following the size-aware join of Deng, Tao and Li (2018), small
and large sets generate candidates differently:

- A *light* set enumerates the two-element subsets of its prefix and is paired with light sets that share one.
- A *heavy* set has too many subsets, so it scans the posting list of each shingle in its prefix instead.

The size boundary between the two is chosen to minimize the estimated cost. It does not affect the results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.llm.support.copies import DistinctTexts, deduplicate_by_node
from trackfence.llm.support.documents import (
    DOCUMENT_KEY_TYPE,
    FINGERPRINT_EXPRS,
    select_keyed_texts,
    deduplicate_by_group,
    attach_texts,
)
from trackfence.llm.support.linking import find_similar_components
from trackfence.llm.support.postings import build_posting_lists
from trackfence.llm.support.ragged import distinct_shingles
from trackfence.llm.support.stages import CheckpointedStage, checkpoint_stage
from trackfence.llm.support.texts import ColumnBatch, TextBuffer, map_chunks

# Larger sets are always heavy. This bounds the number of subsets per set and the size of the cost histogram.
MAX_LIGHT_SET_SIZE = 1024


@dataclass(frozen=True)
class ShingleSimilarity:
    """Jaccard similarity on word shingles, with ``words`` words per shingle and an inclusive ``percent`` threshold.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than ``words`` words forms
    a single shingle.
    """

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be from 1 to 100 percent"
            )

    def post_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every distinct shingle in each text."""
        words = TextBuffer(pc.ascii_lower(texts)).split_at_spaces()
        return distinct_shingles(words.hashes(), words.offsets, self.words)

    def post_probes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_indices, hashes = self.post_all(texts)
        probe_mask = self.is_probe(hashes)
        return text_indices[probe_mask], hashes[probe_mask]

    def is_probe(self, hashes: np.ndarray) -> np.ndarray:
        """Sample probe shingles by hash, at a rate well above the fraction by which similar sets may differ."""
        return hashes >> np.uint64(54) < 1.6 * 1024 * (100 - self.percent) / 100

    @property
    def least_overlap(self) -> str:
        """SQL expression for the minimum overlap between a set of ``size`` shingles and any similar set."""
        return f"((size * {self.percent} + 99) DIV 100)"

    def reach(self, overlap: str) -> str:
        """Return SQL for the maximum size of a set that is similar to a set of ``size``, given their ``overlap``."""
        return (
            f"least({overlap}, size) * {100 + self.percent} DIV {self.percent} - size"
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    boundary: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each document.

    Documents are grouped into connected components of the similarity graph, each identified by its smallest
    ``doc_id``. No similar pair is missed, and each edge is verified on the full shingle sets. A null or blank text
    has no shingles and forms a singleton component. Duplicate input rows each produce an output row, null ids sort
    last, and other columns are ignored. ``boundary`` overrides the cost-based choice of the maximum light set size.
    """
    return _find_components(docs, similarity, boundary).selectExpr(
        "if(place.unnamed, NULL, place.id) AS doc_id",
        "size AS n_shingles",
        "if(first.unnamed, NULL, first.id) AS component_id",
        "group_size AS component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each component of :func:`find_near_duplicates`."""
    duplicates_df = _find_components(docs, similarity, None).filter("group_size > 1")
    return deduplicate_by_group(
        docs, duplicates_df.selectExpr("place AS document", "place = first AS stays")
    )


def _find_components(
    docs: DataFrame, similarity: ShingleSimilarity, boundary: int | None
) -> DataFrame:
    """Return each document's key (``place``) and ``size``, with its component's ``first`` key and ``group_size``."""

    def count_shingles(batch: pa.RecordBatch) -> ColumnBatch:
        text_indices, hashes = similarity.post_all(batch["text"])
        return {
            "place": batch["document"],
            "node": batch["node"],
            "checksum": batch["checksum"],
            "size": np.bincount(text_indices, minlength=len(batch)),
            "n_probes": np.bincount(
                text_indices[similarity.is_probe(hashes)], minlength=len(batch)
            ),
        }

    counts_schema = (
        f"place {DOCUMENT_KEY_TYPE}, node long, checksum long, size long, n_probes long"
    )
    occurrences = checkpoint_stage(
        map_chunks(_fingerprint_texts(docs), count_shingles, counts_schema),
        probes="n_probes",
    )
    distinct_texts = DistinctTexts(occurrences)

    # Prune on the probes alone: for most texts they already show too many unique shingles for any match to exist.
    probe_postings_df = build_posting_lists(
        docs,
        similarity.post_probes,
        distinct_texts.count,
        occurrences.totals["probes"],
        _fingerprint_texts,
    )
    shared_counts_df = probe_postings_df.groupBy("node").agg(
        F.sum("n_keys").alias("n_shared")
    )
    candidates_df = distinct_texts.rows.join(
        shared_counts_df.hint("merge"), "node", "left"
    ).filter(
        f"size > 0 AND n_probes - coalesce(n_shared, 0) <= size - {similarity.least_overlap}"
    )
    texts_df = attach_texts(
        docs, checkpoint_stage(candidates_df.selectExpr("first AS document", "size"))
    )
    candidate_texts = deduplicate_by_node(
        texts_df.selectExpr(*FINGERPRINT_EXPRS, "size", "text"), shingles="size"
    )

    prefixes_df = _compute_prefixes(candidate_texts, similarity)
    if boundary is None:
        boundary = _choose_size_boundary(prefixes_df, similarity)
    is_light = f"size <= {boundary} AND {similarity.least_overlap} >= 2"
    postings_df = _build_light_postings(prefixes_df.filter(is_light), similarity).union(
        _build_heavy_postings(prefixes_df, similarity, boundary)
    )
    components = find_similar_components(
        postings_df, candidate_texts.rows, similarity.post_all, similarity.percent
    )
    return distinct_texts.grouped(candidate_texts.rows, components).withColumns(
        {
            "first": F.expr("if(size = 0, place, first)"),
            "group_size": F.expr("if(size = 0, 1, group_size)"),
        }
    )


def _fingerprint_texts(docs: DataFrame) -> DataFrame:
    return select_keyed_texts(docs).selectExpr("*", *FINGERPRINT_EXPRS)


def _compute_prefixes(
    candidate_texts: CheckpointedStage, similarity: ShingleSimilarity
) -> DataFrame:
    """Return each set's ``size`` and the ``prefix`` that holds the first two shingles it shares with any similar set.

    Shingles that occur in exactly the same texts are collapsed into one run of ``n_keys`` starting at ``position``.
    Shingles unique to a set sort first. They cannot match anything, so they only offset the positions.
    """
    n_shingles = candidate_texts.totals["shingles"]
    postings_df = build_posting_lists(
        candidate_texts.rows,
        similarity.post_all,
        candidate_texts.count,
        n_shingles,
        lambda df: df,
    )
    runs_df = postings_df.groupBy("node", "list", "frequency").agg(
        F.sum("n_keys").alias("n_keys")
    )
    positioned_df = runs_df.join(
        candidate_texts.rows.select("node", "size").hint("merge"), "node"
    ).withColumn(
        "position",
        F.expr(
            "size - sum(n_keys) OVER (PARTITION BY node ORDER BY frequency DESC, list DESC)"
        ),
    )
    prefix_runs_df = positioned_df.filter(
        f"position < size - {similarity.least_overlap} + 2"
    )
    prefix_col = F.expr(
        "sort_array(collect_list(struct(position, list, frequency, n_keys))) AS prefix"
    )
    return checkpoint_stage(prefix_runs_df.groupBy("node", "size").agg(prefix_col)).rows


def _choose_size_boundary(prefixes_df: DataFrame, similarity: ShingleSimilarity) -> int:
    """Return the light set size limit that saves the most by enumerating subsets instead of scanning posting lists."""
    subset_cost = "size(prefix) * (size(prefix) + 1) DIV 2"
    scan_cost = (
        "aggregate(prefix.frequency, 0L, (total, frequency) -> total + frequency)"
    )
    eligible_df = prefixes_df.filter(
        f"size <= {MAX_LIGHT_SET_SIZE} AND {similarity.least_overlap} >= 2"
    )
    cost_histogram = sorted(
        eligible_df.groupBy("size")
        .agg(F.expr(f"sum(double({subset_cost} - {scan_cost}))"))
        .collect()
    )
    sizes, cost_deltas = zip((0, 0.0), *cost_histogram)
    return sizes[int(np.cumsum(cost_deltas).argmin())]


def _build_light_postings(
    light_df: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Emit a posting for each shingle pair that could be the first two a light set shares with another set."""
    pairs_df = light_df.selectExpr("*", "explode(prefix) AS one").selectExpr(
        "*", "explode(prefix) AS two"
    )
    pairs_df = pairs_df.filter(
        "one.position < two.position AND one.n_keys = 1 OR one = two AND one.n_keys > 1"
    )
    max_match_size = similarity.reach(
        "size - greatest(two.position, one.position + 1) + 1"
    )
    return pairs_df.selectExpr(
        "xxhash64(one.list, two.list) AS list",
        "node",
        "size",
        f"{max_match_size} AS reach",
    )


def _build_heavy_postings(
    prefixes_df: DataFrame, similarity: ShingleSimilarity, boundary: int
) -> DataFrame:
    """Emit single-shingle prefix postings for heavy sets and for the light sets that could match them.

    Sets small enough to match on a single common shingle are treated as heavy.
    """
    entries_df = prefixes_df.selectExpr("node", "size", "inline(prefix)")
    entries_df = entries_df.withColumn(
        "reach", F.expr(similarity.reach("size - position"))
    )
    can_match_tiny_sets = f"{similarity.least_overlap} * {similarity.percent} <= 100"
    return entries_df.filter(
        f"position <= size - {similarity.least_overlap} AND (greatest(size, reach) > {boundary} OR {can_match_tiny_sets})"
    ).select("list", "node", "size", "reach")

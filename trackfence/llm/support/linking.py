"""Cluster similar texts from candidate lists without materializing a row per candidate pair."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.llm.support.postings import PostingFunction
from trackfence.llm.support.ragged import (
    mix64,
    item_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
)
from trackfence.llm.support.stages import (
    CheckpointedStage,
    skew_safe_join,
    checkpoint_stage,
)
from trackfence.llm.support.texts import ColumnBatch, map_batches, chunk_by_key
from trackfence.llm.support.union_find import find_roots, union_find
from trackfence.runtime.limits import get_shuffle_partitions

# A tile is a hash partition of a candidate list. These are approximate limits on its text count and total size.
TILE_TEXTS = 512
TILE_SIZE = 1_000_000

# The first pass shuffles each text once regardless of tile count, so smaller tiles balance load at no extra cost.
INITIAL_TILE_REFINEMENT = 8

_MEMBER_COLUMNS = ["node", "size", "n_tiles", "pivot"]


def find_similar_components(
    members: DataFrame, texts: DataFrame, shingles: PostingFunction, percent: int
) -> DataFrame:
    """Return each linked ``node`` with its connected ``component`` in the graph of similar candidate pairs.

    Each row of ``members`` assigns a ``node`` of a given ``size`` to a candidate ``list``; ``reach`` is the largest
    size it can match. Two nodes are candidates if they share a list and each is within the other's reach. They are
    similar if the distinct ``shingles`` of their ``texts`` have a Jaccard similarity of at least ``percent``.
    Every edge is verified against this threshold.

    A task computes the pairwise overlaps within a tile as one matrix product and returns a spanning forest.
    The smallest member of a long list (the pivot) is replicated to all its tiles, which connects a near-duplicate
    cluster of any size in linear time. Members left outside their list's largest component are *strays*. A second
    pass compares each stray tile with every other tile of its list, so no edge is missed.
    """
    candidate_lists = _merge_overlapping_lists(
        _prune_candidates(checkpoint_stage(members))
    )
    tile_ids_expr = "if(node = pivot, sequence(0L, n_tiles - 1), array(pmod(xxhash64(node), n_tiles)))"
    tiles = candidate_lists.rows.selectExpr(
        "list", "node", f"explode({tile_ids_expr}) AS tile"
    )
    edges = _verify(tiles, texts, shingles, percent)
    components = union_find(edges.rows, edges.count)
    if (
        not candidate_lists.totals["long"]
        or not (
            unresolved := _select_unresolved_lists(
                candidate_lists.rows.filter("n_tiles > 1"), components
            )
        ).count
    ):
        return components
    extra_edges = _verify(
        _explode_tile_pairs(unresolved.rows), texts, shingles, percent
    )
    return (
        union_find(edges.rows.union(extra_edges.rows), edges.count + extra_edges.count)
        if extra_edges.count
        else components
    )


def _tile_count_expr(n_texts: str, size: str, refinement: int = 1) -> str:
    return f"least({n_texts}, ceil(greatest({refinement} * ({n_texts}) / {TILE_TEXTS}, ({size}) / {TILE_SIZE})))"


def _aggregate_member_stats(members: DataFrame, by: str, *extra_aggs: str) -> DataFrame:
    n_tiles_expr = f"{_tile_count_expr('count(*)', 'sum(size)', INITIAL_TILE_REFINEMENT)} AS n_tiles"
    agg_exprs = (
        "count(*) AS n",
        n_tiles_expr,
        "min(size) AS least_size",
        "min(struct(size, node)).node AS pivot",
        *extra_aggs,
    )
    return members.groupBy(by).agg(*map(F.expr, agg_exprs))


def _prune_candidates(members: CheckpointedStage) -> CheckpointedStage:
    """Drop singleton lists and members whose ``reach`` is below the smallest size in their list."""
    with_stats = skew_safe_join(
        members, _aggregate_member_stats(members.rows, "list").filter("n > 1"), ["list"]
    )
    return checkpoint_stage(
        with_stats.filter("reach >= least_size").select("list", *_MEMBER_COLUMNS)
    )


def _merge_overlapping_lists(candidate_lists: CheckpointedStage) -> CheckpointedStage:
    """Merge overlapping lists so that near-duplicates, which share many lists, are shuffled only once.

    Lists are merged only if even an all-pairs tile comparison would shuffle no more texts than the separate lists.
    """
    pivot_edges = checkpoint_stage(
        candidate_lists.rows.filter("node != pivot")
        .selectExpr("pivot AS a", "node AS b")
        .distinct()
    )
    nodes = candidate_lists.rows.groupBy("node", "size").agg(
        F.count("*").alias("n_lists")
    )
    nodes = checkpoint_stage(
        nodes.join(
            union_find(pivot_edges.rows, pivot_edges.count).hint("merge"), "node"
        )
    )
    should_merge_expr = f"count(*) * {_tile_count_expr('count(*)', 'sum(size)')} <= sum(n_lists) AS pays"
    merged = skew_safe_join(
        nodes,
        _aggregate_member_stats(nodes.rows, "component", should_merge_expr).filter(
            "pays"
        ),
        ["component"],
    )
    merged = checkpoint_stage(
        merged.selectExpr("component AS list", *_MEMBER_COLUMNS), long="n_tiles - 1"
    )
    if merged.count == nodes.count:
        return merged
    unmerged = candidate_lists.rows.join(merged.rows.hint("merge"), "node", "left_anti")
    return checkpoint_stage(merged.rows.unionByName(unmerged), long="n_tiles - 1")


def _select_unresolved_lists(
    candidate_lists: DataFrame, components: DataFrame
) -> CheckpointedStage:
    """Return members of multi-component lists, with tile counts for the strays and the largest component."""
    joined = candidate_lists.select("list", "node", "size").join(
        components.hint("merge"), "node", "left"
    )
    labelled = checkpoint_stage(
        joined.withColumn("component", F.coalesce("component", "node"))
    )
    component_stats = labelled.rows.groupBy("list", "component").agg(
        F.count("*").alias("n"), F.sum("size").alias("size")
    )
    list_stats = component_stats.groupBy("list").agg(
        F.expr("max(struct(n, component, size)) AS main"),
        F.sum("n").alias("n"),
        F.sum("size").alias("size"),
    )
    tile_counts = list_stats.filter("n > main.n").selectExpr(
        "list",
        "main.component AS largest",
        f"{_tile_count_expr('n - main.n', 'size - main.size')} AS stray_tiles",
        f"{_tile_count_expr('main.n', 'main.size')} AS main_tiles",
    )
    return checkpoint_stage(skew_safe_join(labelled, tile_counts, ["list"]))


def _explode_tile_pairs(unresolved: DataFrame) -> DataFrame:
    """Replicate each member to every tile pair that includes its own tile and a stray tile (numbered first)."""
    own_tile_expr = "if(component = largest, stray_tiles + pmod(xxhash64(node), main_tiles), pmod(xxhash64(node), stray_tiles))"
    other_tiles_expr = (
        "sequence(0L, stray_tiles + if(component = largest, 0, main_tiles) - 1)"
    )
    tile_pairs = unresolved.selectExpr(
        "list",
        "node",
        f"{own_tile_expr} AS own",
        f"explode({other_tiles_expr}) AS other",
    ).filter("own != other")
    return tile_pairs.selectExpr(
        "list", "node", "struct(least(own, other), greatest(own, other)) AS tile"
    )


def _verify(
    tiles: DataFrame, texts: DataFrame, shingles: PostingFunction, percent: int
) -> CheckpointedStage:
    """Return distinct edges (``a``, ``b``) that connect all similar texts within each ``tile`` of a ``list``."""

    def build_spanning_forest(batch: pa.RecordBatch) -> ColumnBatch:
        text_indices, hashes = shingles(batch["text"])
        hash_offsets = np.searchsorted(text_indices, np.arange(len(batch) + 1))
        roots = np.arange(len(batch))
        for start, end in itertools.pairwise(
            run_offsets(batch["tile"].to_numpy()).tolist()
        ):
            tile_slice = slice(hash_offsets[start], hash_offsets[end])
            overlaps = _count_shared_shingles(
                text_indices[tile_slice] - start, hashes[tile_slice], end - start
            )
            sizes = overlaps.diagonal()
            is_similar = 100 * overlaps >= percent * (sizes[:, None] + sizes - overlaps)
            roots[start:end] = (
                start
                if is_similar[0].all()
                else start + find_roots(end - start, *is_similar.nonzero())
            )
        nodes = batch["node"].to_numpy()
        non_roots = np.flatnonzero(roots != np.arange(len(batch)))
        return {"a": nodes[roots[non_roots]], "b": nodes[non_roots]}

    tile_members = checkpoint_stage(
        tiles.selectExpr("xxhash64(list, tile) AS tile", "node")
    )
    with_text = skew_safe_join(tile_members, texts.select("node", "text"), ["node"])
    partitioned = with_text.repartition(
        get_shuffle_partitions(tiles.sparkSession), "tile"
    ).sortWithinPartitions("tile", "node")
    forests = map_batches(
        partitioned,
        lambda batches: map(build_spanning_forest, chunk_by_key(batches, "tile")),
        "a long, b long",
    )
    return checkpoint_stage(forests.distinct())


def _count_shared_shingles(
    text: np.ndarray, hashes: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count shared shingles per pair of texts. Shingles found in the same set of texts form one weighted column."""
    order = np.argsort(hashes)
    text = text[order]
    offsets = run_offsets(hashes[order])
    text_set_hashes = row_sums(
        mix64(np.arange(1, n_texts + 1, dtype=np.uint64))[text], offsets
    )
    _, columns, weights = np.unique(
        text_set_hashes, return_index=True, return_counts=True
    )
    overlaps = np.zeros((n_texts, n_texts))
    for block in (slice(start, start + 1024) for start in range(0, len(columns), 1024)):
        lengths = offsets[columns[block] + 1] - offsets[columns[block]]
        incidence = np.zeros((n_texts, len(lengths)))
        incidence[
            text[concat_ranges(offsets[columns[block]], lengths)],
            item_row_indices(lengths),
        ] = 1
        overlaps += incidence * weights[block] @ incidence.T
    return overlaps

"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.runtime.limits import task_rows
from trackfence.runtime.workspace import materialize, materialize_counting


def connected_components(links: DataFrame) -> DataFrame:
    """Find the connected components of the edge list ``links``, whose ``a`` and ``b`` are structs of the same type.

    Returns each ``node`` in the edge list with an opaque ``component`` ID. Two nodes share an ID if and
    only if a path connects them.

    Each task contracts its edges into stars around local roots. When tasks assign a node different
    roots, those roots are linked and the smaller graph of roots is solved recursively. Roots are chosen
    in hash order, so even a long chain needs only a logarithmic number of passes. A high-degree node
    has just one root per batch of edges, so it does not cause task skew.
    """
    roots = _find_roots(links.selectExpr("to_json(a) AS a", "to_json(b) AS b"))
    return roots.select(
        F.from_json("node", links.schema["a"].dataType).alias("node"),
        F.col("root").alias("component"),
    )


def _find_roots(links: DataFrame) -> DataFrame:
    max_task_rows = task_rows(links.sparkSession)
    local_roots = (
        # Sort so that a retried task produces identical batches.
        links.sortWithinPartitions("a", "b")
        .selectExpr("a", "b", "xxhash64(a) AS rank_a", "xxhash64(b) AS rank_b")
        .mapInPandas(
            lambda batches: map(
                _contract_links, _coalesce_batches(batches, max_task_rows)
            ),
            "node string, root string",
        )
    )
    candidate_roots, counts = materialize_counting(
        local_roots.groupBy("node").agg(
            F.expr(
                "sort_array(collect_set(struct(xxhash64(root), root))).root AS roots"
            )
        ),
        disputed="size(roots) > 1",
    )
    node_roots = candidate_roots.selectExpr("node", "roots[0] AS root")
    if not counts["disputed"]:
        return node_roots
    root_links = candidate_roots.selectExpr(
        "roots[0] AS a", "explode(slice(roots, 2, size(roots))) AS b"
    ).distinct()
    merged_roots = _find_roots(root_links).selectExpr(
        "node AS root", "root AS merged_root"
    )
    return materialize(
        node_roots.join(merged_roots, "root", "left").selectExpr(
            "node", "coalesce(merged_root, root) AS root"
        )
    )


def _coalesce_batches(
    batches: Iterator[pd.DataFrame], target_rows: int
) -> Iterator[pd.DataFrame]:
    """Concatenate a task's batches into larger ones of about ``target_rows`` rows."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= target_rows:
            yield pd.concat(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pd.concat(buffer)


def _contract_links(links: pd.DataFrame) -> pd.DataFrame:
    """Map each node to the lowest-ranked node in its connected component within this batch."""
    nodes = pd.DataFrame(
        {"rank": np.r_[links.rank_a, links.rank_b], "node": np.r_[links.a, links.b]}
    )
    node_index = pd.Index(
        nodes.drop_duplicates("node").sort_values(["rank", "node"]).node
    )
    a = node_index.get_indexer(links.a)
    b = node_index.get_indexer(links.b)
    root = np.arange(len(node_index))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pd.DataFrame({"node": node_index, "root": node_index[root]})

"""Distributed union-find over 64-bit node IDs."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.llm.support.stages import skew_safe_join, checkpoint_stage
from trackfence.llm.support.texts import ColumnBatch, map_batches
from trackfence.runtime.limits import task_rows

# Edge rows are narrow, so several count as one ordinary row against the per-task row limit.
LINKS_PER_ROW = 4


def union_find(edges: DataFrame, n_edges: int) -> DataFrame:
    """Label each ``node`` with its connected ``component``, identified by the component's smallest node.

    ``edges`` holds at most ``n_edges`` distinct edges (``a``, ``b``). They are hashed evenly into partitions of
    bounded size, regardless of node degree, and each task runs a local union-find. When tasks assign different
    roots to a node, those roots are linked and the smaller graph is solved recursively. If the node IDs are
    hashes, even a long chain shrinks by a constant fraction per level.
    """
    n_partitions = max(
        1, math.ceil(n_edges / (LINKS_PER_ROW * task_rows(edges.sparkSession)))
    )
    partitioned = edges.select("a", "b").repartitionById(
        n_partitions, F.pmod(F.hash("a", "b"), F.lit(n_partitions))
    )
    forests = checkpoint_stage(
        map_batches(partitioned, _union_partition, "node long, root long")
    )
    if n_partitions == 1:
        return forests.rows.withColumnRenamed("root", "component")

    parents = checkpoint_stage(
        forests.rows.groupBy("node").agg(F.min("root").alias("parent"))
    )
    conflicts = skew_safe_join(forests, parents.rows, ["node"]).filter("root != parent")
    root_edges = checkpoint_stage(
        conflicts.selectExpr("parent AS a", "root AS b").distinct()
    )
    root_components = union_find(root_edges.rows, root_edges.count).withColumnRenamed(
        "node", "parent"
    )
    labelled = skew_safe_join(parents, root_components, ["parent"], "left")
    return checkpoint_stage(
        labelled.selectExpr("node", "coalesce(component, parent) AS component")
    ).rows


def find_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return each node's root, hooking larger roots to smaller ones and compressing paths until convergence."""
    parent = np.arange(n_nodes)
    while (unmerged := parent[a] != parent[b]).any():
        a, b = parent[a[unmerged]], parent[b[unmerged]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent


def _union_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    if endpoints := [
        np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
        for batch in batches
    ]:
        nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        yield {
            "node": nodes,
            "root": nodes[find_roots(len(nodes), *node_indices.reshape(-1, 2).T)],
        }

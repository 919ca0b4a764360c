"""An inverted index restricted to keys shared by multiple texts.

Each text produces many 64-bit keys, such as shingle or LSH band hashes, and nearly all are unique to it. Postings
are therefore shuffled as packed arrays, 16 bytes per posting, and only the shared ones are expanded into rows.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.llm.support.ragged import run_start_mask, mix64, row_sums, run_offsets
from trackfence.llm.support.texts import (
    ColumnBatch,
    TextBuffer,
    map_batches,
    map_chunks,
    to_arrow_slices,
)
from trackfence.operators.skew import HOT_KEY_SAMPLE_HITS
from trackfence.runtime.limits import get_shuffle_partitions

# Target number of postings per hash bucket. A task holds one bucket in memory at a time.
POSTINGS_PER_BUCKET = 500_000

# Maps an array of texts to the text index and unsigned 64-bit key of each posting.
PostingFunction = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def build_posting_lists(
    rows: DataFrame,
    posting_fn: PostingFunction,
    n_texts: int,
    n_postings: int,
    select_texts: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build posting lists of two or more nodes from ``select_texts(rows)``, whose ``node`` and ``text`` may repeat.

    Keys that occur in exactly the same nodes share one ``list``. Each output row records that ``node`` belongs
    to that list of ``frequency`` nodes through ``n_keys`` keys. A (node, list) pair may span several rows, whose
    ``n_keys`` must be summed. ``n_texts`` and ``n_postings`` are upper bounds used to size the shuffle.

    A hot key, one that would fill a quarter of a bucket, is salted across all buckets. Its list is still complete,
    but its frequency is an estimate that is identical in all its rows.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    n_buckets = n_partitions * max(
        1, math.ceil(n_postings / n_partitions / POSTINGS_PER_BUCKET)
    )
    hot_key_threshold = max(8 * HOT_KEY_SAMPLE_HITS, n_postings // n_buckets // 4)
    hot_key_counts, sample_factor = (
        pd.Series([], pd.Index([], dtype=np.int64), np.int64),
        hot_key_threshold // HOT_KEY_SAMPLE_HITS,
    )
    if n_texts >= hot_key_threshold:
        hot_key_counts = sample_factor * _find_frequent_keys(
            select_texts(rows.sample(1 / sample_factor, seed=0)), posting_fn
        )

    def pack_postings(batch: pa.RecordBatch) -> ColumnBatch:
        keys, nodes = _extract_postings(batch, posting_fn)
        salted_keys = (
            np.where(hot_key_counts.index.get_indexer(keys) < 0, keys, keys + nodes)
            if len(hot_key_counts)
            else keys
        )
        bucket_ids = (mix64(salted_keys.view(np.uint64)) % np.uint64(n_buckets)).astype(
            np.min_scalar_type(n_buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        offsets = run_offsets(bucket_ids[order])
        packed = np.column_stack([keys[order], nodes[order]]).ravel().view(np.uint8)
        return {
            "bucket": bucket_ids[order[offsets[:-1]]],
            "postings": to_arrow_slices(packed, 16 * offsets),
        }

    packed = map_chunks(
        select_texts(rows).select("node", "text"),
        pack_postings,
        "bucket int, postings binary",
    )
    return map_batches(
        packed.repartitionById(
            n_partitions, F.col("bucket") % n_partitions
        ).sortWithinPartitions("bucket"),
        lambda batches: (
            _group_postings(postings, hot_key_counts)
            for postings in _iter_buckets(batches)
        ),
        "node long, list long, frequency long, n_keys long",
    )


def _extract_postings(
    batch: pa.RecordBatch, posting_fn: PostingFunction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key and node of each posting, after deduplicating the batch by node."""
    nodes, first_indices = np.unique(batch["node"].to_numpy(), return_index=True)
    text_indices, keys = posting_fn(batch["text"].take(first_indices))
    return keys.view(np.int64), nodes[text_indices]


def _find_frequent_keys(sample: DataFrame, posting_fn: PostingFunction) -> pd.Series:
    """Return the node count of each hot key in a sample. There are at most a few such keys per bucket."""
    distinct_texts = sample.select("node", "text").distinct()
    keys = map_chunks(
        distinct_texts,
        lambda batch: {"key": _extract_postings(batch, posting_fn)[0]},
        "key long",
    )
    frequent_keys = (
        keys.groupBy("key")
        .count()
        .where(F.col("count") >= HOT_KEY_SAMPLE_HITS)
        .toArrow()
    )
    return pd.Series(frequent_keys["count"].to_numpy(), frequent_keys["key"].to_numpy())


def _iter_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the postings of one bucket at a time."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in itertools.pairwise(run_offsets(batch["bucket"].to_numpy()))
    )
    return (
        _merge_postings(bucket_runs)
        for _, bucket_runs in itertools.groupby(
            runs, lambda run: run["bucket"][0].as_py()
        )
    )


def _merge_postings(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    """The postings of a much copied text arrive again and again, and are merged as they pile up."""
    buffered = [np.empty((0, 2), np.int64)]
    limit = 2 * POSTINGS_PER_BUCKET
    for batch in batches:
        buffered.append(
            TextBuffer(batch["postings"]).data.view(np.int64).reshape(-1, 2)
        )
        if sum(map(len, buffered)) > limit:
            buffered = [
                np.column_stack(_sort_and_deduplicate(*np.concatenate(buffered).T))
            ]
            limit = max(limit, 2 * len(buffered[0]))
    return np.concatenate(buffered)


def _sort_and_deduplicate(
    keys: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct postings sorted by key."""
    order = np.argsort(mix64(nodes.view(np.uint64)) + keys.view(np.uint64))
    order = order[run_start_mask(keys[order], nodes[order])]
    order = order[np.argsort(keys[order])]
    return keys[order], nodes[order]


def _group_postings(postings: np.ndarray, hot_key_counts: pd.Series) -> ColumnBatch:
    key_index = pd.Index(postings[:, 0])
    keys, nodes = _sort_and_deduplicate(
        *postings[
            key_index.duplicated(keep=False) | key_index.isin(hot_key_counts.index)
        ].T
    )
    offsets = run_offsets(keys)
    sizes = np.diff(offsets)
    distinct_keys = keys[offsets[:-1]]
    hot_indices = hot_key_counts.index.get_indexer(distinct_keys)
    is_shared = (sizes > 1) | (hot_indices >= 0)
    nodes = nodes[np.repeat(is_shared, sizes)]
    sizes = sizes[is_shared]
    distinct_keys = distinct_keys[is_shared]
    hot_indices = hot_indices[is_shared]

    node_set_hashes = row_sums(
        mix64(nodes.view(np.uint64)), np.append(0, sizes.cumsum())
    ).view(np.int64)
    list_ids = np.repeat(
        np.where(hot_indices < 0, node_set_hashes, distinct_keys), sizes
    )
    frequency = np.repeat(
        np.where(
            hot_indices < 0, sizes, np.append(hot_key_counts.to_numpy(), 0)[hot_indices]
        ),
        sizes,
    )
    order = np.argsort(mix64(list_ids.view(np.uint64)) + nodes.view(np.uint64))
    offsets = run_offsets(nodes[order], list_ids[order])
    first_indices = order[offsets[:-1]]
    return {
        "node": nodes[first_indices],
        "list": list_ids[first_indices],
        "frequency": frequency[first_indices],
        "n_keys": np.diff(offsets),
    }

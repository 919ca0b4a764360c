"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Spark tokenizes the documents, splits them into pieces and builds a histogram of piece lengths. The histogram has
at most one row per length and is bin-packed on the driver. Spark then assigns row ids to the pieces and joins them
to the plan, so the result is as tight as single-machine packing and independent of the input partitioning.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.llm.packing_plan import BinAssignment, plan_bin_assignments
from trackfence.llm.support.documents import TEXT_EXPR
from trackfence.llm.support.ragged import (
    lengths_to_offsets,
    item_row_indices,
    concat_ranges,
)
from trackfence.llm.support.stages import checkpoint_stage
from trackfence.llm.support.texts import ColumnBatch, map_chunks, to_arrow_slices
from trackfence.llm.tokens import TOKENIZER_CHUNK_BYTES, BytePairEncoder
from trackfence.operators.row_ids import assign_row_ids


def split_into_pieces(
    docs: DataFrame, encoder: BytePairEncoder, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the result into pieces of ``capacity`` tokens.

    Only a document's first piece may be shorter. Returns ``doc_id``, the ``piece`` index, its ``start`` offset in
    the document, its ``length``, and its token ``ids`` as little-endian 32-bit integers. A null or empty text yields
    only the EOS token. Each row is a separate document, even with a null or duplicate id. Other columns are ignored.
    """

    def tokenize_and_split(batch: pa.RecordBatch) -> ColumnBatch:
        token_ids, offsets = encoder.encode(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], eos_id).astype("<u4")
        n_tokens = np.diff(offsets) + 1
        n_pieces = -(-n_tokens // capacity)
        doc_indices = item_row_indices(n_pieces)
        piece_indices = concat_ranges(0, n_pieces)
        ends = (
            n_tokens[doc_indices]
            - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": ends - lengths,
            "length": lengths,
            "ids": to_arrow_slices(
                token_ids.view(np.uint8), 4 * lengths_to_offsets(lengths)
            ),
        }

    texts_df = docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", f"{TEXT_EXPR} AS text"
    )
    return map_chunks(
        texts_df,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
        TOKENIZER_CHUNK_BYTES,
    )


def assign_pieces_to_sequences(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, both contiguous from 0.

    Requires a ``length`` between 1 and ``capacity``. All other columns are passed through and break ties between
    pieces of equal length. Duplicate pieces are each assigned their own position.
    """
    unassigned_df = pieces_df.drop("sequence_id", "offset")
    checkpointed_df = checkpoint_stage(
        unassigned_df.select(
            F.col("length").cast("long"), F.struct("*").alias("original")
        )
    ).rows
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(checkpointed_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    assignments = np.array(plan_bin_assignments(histogram, capacity), np.int64).reshape(
        -1, len(BinAssignment._fields)
    )
    plan_df = pieces_df.sparkSession.createDataFrame(
        pa.table(dict(zip(BinAssignment._fields, assignments.T)))
    )
    numbered_df, _ = assign_row_ids(checkpointed_df, ["length", "original"], after=-1)
    return (
        numbered_df.join(F.broadcast(plan_df), "length")
        .filter("row_id >= first_item AND row_id < end_item")
        .selectExpr(
            "original.*",
            "first_bin + (row_id - first_item) DIV per_bin AS sequence_id",
            "first_offset + (row_id - first_item) % per_bin * length AS offset",
        )
    )


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its pieces' concatenated token ``ids``, ``doc_ids`` and ``lengths``."""
    grouped_df = assigned_df.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, doc_id, length, ids))) AS parts")
    )
    return grouped_df.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
    )

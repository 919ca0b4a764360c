"""Detect benchmark contamination in training documents, using spaced seeds to tolerate word substitutions.

A document is contaminated if a window of 13 consecutive words aligns with a benchmark item and at least 11 of them
match. Items of 6 to 10 words must match in full, and shorter items are ignored. Words are lowercased runs of Unicode
letters, marks and numbers, so punctuation and whitespace do not affect matching.

A seed is a hash of the words selected by a mask, skipping those in between. Documents and items are joined on
seed, and each candidate match is then verified by comparing the surrounding words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.llm.support.documents import (
    TEXT_EXPR,
    select_keyed_texts,
    unpack_with_results,
    join_document_results,
)
from trackfence.llm.support.ragged import mix64
from trackfence.llm.support.stages import (
    CheckpointedStage,
    skew_safe_join,
    checkpoint_stage,
)
from trackfence.llm.support.texts import (
    OTHER,
    SPACE,
    ColumnBatch,
    TextBuffer,
    WordSpans,
    character_classes,
    map_chunks,
)
from trackfence.runtime.limits import KEY_BYTES, fits_broadcast


@dataclass(frozen=True)
class SeedDesign:
    """Spaced seed masks chosen so that at least one matches any ``window`` with up to ``substitutions`` mismatches."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("111111", "1110111", "1110000111")

    @property
    def surroundings(self) -> range:
        """Word offsets, relative to a seed's first word, that span every window that can contain the seed."""
        return range(min(map(len, self.masks)) - self.window, self.window)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, design: SeedDesign = SeedDesign()
) -> DataFrame:
    """Add ``contaminated``, ``leaked_item`` (smallest matching item id) and ``n_hits`` (verified hit count).

    ``benchmark`` has ``item_id`` and ``text`` columns and may be any size. Null and empty texts never match. An item
    with a null id still counts as contamination, and an empty benchmark flags no documents. Duplicate rows get the
    same result, and other columns are preserved.
    """
    return unpack_with_results(
        join_document_results(docs, _find_contaminated_docs(docs, benchmark, design)),
        contaminated="n_hits IS NOT NULL",
        leaked_item="leaked_item",
        n_hits="coalesce(n_hits, 0)",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, design: SeedDesign = SeedDesign()
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination` and return the rest unchanged."""
    return unpack_with_results(
        join_document_results(
            docs, _find_contaminated_docs(docs, benchmark, design)
        ).filter("n_hits IS NULL")
    )


class SeedBloomFilter:
    """A Bloom filter of benchmark seeds, at most 32 MiB. Prunes most other seeds before the join, with no false negatives."""

    _SHIFTS = (0, 18, 36)

    def __init__(self, seeds: CheckpointedStage):
        self._last_bit = 2 ** min(28, max(22, (128 * seeds.count).bit_length())) - 1
        bit_exprs = ", ".join(
            f"shiftrightunsigned(seed, {shift}) & {self._last_bit}"
            for shift in self._SHIFTS
        )
        set_bits_df = seeds.rows.selectExpr(f"explode(array({bit_exprs})) AS bit")
        cells = (
            set_bits_df.groupBy(F.expr("bit DIV 64"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
            .toArrow()
        )
        self._cells = np.zeros(self._last_bit // 64 + 1, np.int64)
        self._cells[cells[0].to_numpy()] = cells[1].to_numpy()

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that may be in the benchmark."""
        indices = np.arange(len(seeds))
        for shift in self._SHIFTS:
            bit = (seeds >> np.uint64(shift)).view(np.int64) & self._last_bit
            passed = np.flatnonzero(self._cells[bit >> 6] >> (bit & 63) & 1)
            seeds, indices = seeds[passed], indices[passed]
        return indices


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, design: SeedDesign
) -> CheckpointedStage:
    """Return one row per contaminated document."""
    item_seeds = _extract_seeds(
        benchmark.selectExpr("item_id", f"{TEXT_EXPR} AS text"),
        "item_id",
        design,
        padding=1,
    )
    item_seeds = checkpoint_stage(
        item_seeds.withColumn(
            "needed", F.least("n_words", F.lit(design.window - design.substitutions))
        )
        .groupBy("seed", F.col("words").alias("item_words"), "needed")
        .agg(F.min("item_id").alias("item_id"))
    )
    doc_seeds_df = _extract_seeds(
        select_keyed_texts(docs),
        "document",
        design,
        padding=0,
        only=SeedBloomFilter(item_seeds),
    )
    if fits_broadcast(
        docs.sparkSession, item_seeds.count, KEY_BYTES + 8 * len(design.surroundings)
    ):
        candidates_df = doc_seeds_df.join(F.broadcast(item_seeds.rows), "seed")
    else:
        candidates_df = skew_safe_join(
            checkpoint_stage(doc_seeds_df), item_seeds.rows, ["seed"]
        )

    context_size = len(design.surroundings)
    match_bitmask_sql = " + ".join(
        f"if(words[{i}] = item_words[{i}], {1 << i}L, 0L)" for i in range(context_size)
    )
    window_masks = (
        (2**design.window - 1) << start
        for start in range(context_size - design.window + 1)
    )
    verified_df = candidates_df.withColumn("equal", F.expr(match_bitmask_sql)).filter(
        " OR ".join(
            f"bit_count(equal & {window_mask}L) >= needed"
            for window_mask in window_masks
        )
    )
    hits_df = verified_df.groupBy("document", "place").agg(
        F.min("item_id").alias("item_id")
    )
    return checkpoint_stage(
        hits_df.groupBy("document").agg(
            F.min("item_id").alias("leaked_item"), F.count("*").alias("n_hits")
        )
    )


def _extract_seeds(
    texts_df: DataFrame,
    id_col: str,
    design: SeedDesign,
    padding: int,
    only: SeedBloomFilter | None = None,
) -> DataFrame:
    """Return each ``seed`` with its word offset (``place``) and the hashes of its context ``words``.

    Context positions outside the text are filled with ``padding``. If given, ``only`` prefilters the seeds.
    """
    char_classes = character_classes()

    def hash_seeds(batch: pa.RecordBatch) -> ColumnBatch:
        lowercased = TextBuffer(pc.utf8_lower(batch["text"]))
        byte_classes = char_classes.of_bytes(lowercased.data)
        words = WordSpans(lowercased, (byte_classes != OTHER) & (byte_classes != SPACE))
        hashes, mask_results = words.hashes(), []
        for mask in design.masks:
            seeds = _masked_hashes(hashes, mask)
            starts = np.arange(len(seeds)) if only is None else only.passing(seeds)
            text_idx = np.searchsorted(words.offsets, starts, "right") - 1
            fits_in_text = starts + len(mask) <= words.offsets[text_idx + 1]
            mask_results.append(
                (
                    text_idx[fits_in_text],
                    starts[fits_in_text],
                    seeds[starts[fits_in_text]],
                )
            )
        text_idx, starts, seeds = map(np.concatenate, zip(*mask_results))

        context_idx = starts[:, None] + design.surroundings
        in_bounds = (context_idx >= words.offsets[text_idx, None]) & (
            context_idx < words.offsets[text_idx + 1, None]
        )
        context = np.where(
            in_bounds, hashes.view(np.int64).take(context_idx, mode="clip"), padding
        )
        return {
            id_col: batch[id_col].take(text_idx),
            "n_words": words.counts[text_idx],
            "place": starts - words.offsets[text_idx],
            "seed": seeds.view(np.int64),
            "words": pa.FixedSizeListArray.from_arrays(
                context.ravel(), len(design.surroundings)
            ),
        }

    id_type = texts_df.schema[id_col].dataType.simpleString()
    return map_chunks(
        texts_df,
        hash_seeds,
        f"{id_col} {id_type}, n_words int, place int, seed long, words array<long>",
    )


def _masked_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Slide the mask over the word hashes, hashing the mask and the words it selects at each offset."""
    seeds = np.zeros(max(0, len(hashes) - len(mask) + 1), np.uint64)
    multipliers = mix64(
        np.arange(len(mask), dtype=np.uint64) + np.uint64(int(mask, 2) << 8)
    ) | np.uint64(1)
    for offset in (i for i, bit in enumerate(mask) if bit == "1"):
        seeds += hashes[offset : offset + len(seeds)] * multipliers[offset]
    return mix64(seeds)

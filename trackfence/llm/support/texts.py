"""Vectorized processing of text batches as byte and word arrays, avoiding per-word Python overhead."""

from __future__ import annotations

import functools
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Regex, normalizers

from trackfence.llm.support.ragged import (
    iter_blocks,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_offsets,
)

# Bytes of text that a task processes at a time. Intermediate arrays use about twenty times as much memory.
CHUNK_BYTES = 2 * 1024 * 1024

# Arrow batch size in bytes, unless the session sets one. The JVM and Python both retain the memory of their
# largest batches, which at Spark's default of 64 MB amounts to hundreds of megabytes off-heap.
BATCH_BYTES = 3840 * 1024
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# The models split a word longer than this many bytes into several words rather than truncating it.
MAX_WORD_LENGTH = 1024

OTHER, LETTER, NUMBER, SPACE, MARK = range(5)

ColumnBatch = dict[str, np.ndarray | pa.Array] | pa.RecordBatch


class TextBuffer:
    """Non-null strings stored as a flat byte array, ``data``, and their boundary ``offsets``."""

    def __init__(self, strings: pa.Array):
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def split_at_spaces(self) -> WordSpans:
        """Split the texts into words on ASCII whitespace."""
        return WordSpans(
            self, (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )


class WordSpans:
    """Word boundaries, defined as the maximal runs of bytes selected by the ``inside`` mask.

    ``starts`` and ``ends`` are byte positions in the text buffer. ``offsets`` delimits the words of each text.
    If ``max_length`` is set, runs longer than that many bytes are split into several words at character boundaries.
    """

    def __init__(
        self, texts: TextBuffer, inside: np.ndarray, max_length: int | None = None
    ):
        continues_word = np.zeros(len(inside) + 1, bool)
        continues_word[1:-1] = inside[1:] & inside[:-1]
        continues_word[texts.offsets] = False
        self.texts, self._inside = texts, inside
        self.starts = np.flatnonzero(inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(inside & ~continues_word[1:]) + 1
        if max_length and len(
            long_words := np.flatnonzero(self.ends - self.starts > max_length)
        ):
            n_splits = (
                self.ends[long_words] - self.starts[long_words] - 1
            ) // max_length
            splits = find_character_starts(
                texts.data,
                np.repeat(self.starts[long_words], n_splits)
                + max_length * concat_ranges(1, n_splits),
            )
            self.starts, self.ends = np.union1d(self.starts, splits), np.union1d(
                self.ends, splits
            )
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)

    def distinct(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the indices and the distinct words."""
        return dictionary_encode_slices(
            self.texts.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, computed over eight-byte blocks."""
        padded = np.append(self.texts.data, np.zeros(8, np.uint8))
        byte_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        masks = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
        lengths = self.ends - self.starts
        hashes = mix64(
            byte_windows[self.starts] & masks[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)

        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_blocks)
        block_offsets = 8 * concat_ranges(1, n_extra_blocks)
        extra_blocks = (
            byte_windows[self.starts[word_indices] + block_offsets]
            & masks[np.minimum(lengths[word_indices] - block_offsets, 8)]
        )
        hashes[long_words] += row_sums(
            mix64(extra_blocks + mix64(block_offsets.view(np.uint64))),
            lengths_to_offsets(n_extra_blocks),
        )
        return hashes


class WordCache:
    """Memoizes a per-word function for the first words a task sees, which include the frequent ones."""

    MAX_BYTES = 24 * 1024 * 1024

    def __init__(self, compute: Callable[[pa.Array], np.ndarray]):
        self._compute = compute
        self._words: pa.Array | None = None
        self._values = np.empty(0)

    def __call__(self, words: pa.Array) -> np.ndarray:
        """Return the value for each word. The words must be distinct."""
        if self._words is None:
            self._words, self._values = words, self._compute(words)
            return self._values
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        misses = np.delete(np.arange(len(words)), positions[positions >= 0])
        values = np.empty((len(words), *self._values.shape[1:]))
        values[positions[positions >= 0]], values[misses] = self._values[
            positions >= 0
        ], self._compute(words.take(misses))
        if self._words.nbytes + self._values.nbytes < self.MAX_BYTES:
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._values = np.concatenate([self._values, values[misses]])
        return values


class CharacterClasses:
    """Classifies characters as letters, numbers, whitespace, combining marks or other."""

    def __init__(self, by_code_point: np.ndarray):
        self._ascii = by_code_point[:256].tobytes()
        self._firsts = np.flatnonzero(np.diff(by_code_point, prepend=255))
        self._classes = by_code_point[self._firsts]

    def of_bytes(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each UTF-8 byte belongs to."""
        classes = np.frombuffer(bytearray(data).translate(self._ascii), np.uint8)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = decode_code_points(data[non_ascii])
        non_ascii_classes = self._classes[
            np.searchsorted(self._firsts, code_points, "right") - 1
        ]
        classes[non_ascii] = np.repeat(
            non_ascii_classes, 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        )
        return classes


@functools.cache
def character_classes() -> CharacterClasses:
    """Build the character classes using the tokenizers library, whose Unicode version may differ from Python's."""
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    code_points = np.r_[:0xD800, 0xE000 : len(table)].astype("<u4")
    for char_class, pattern in (
        (LETTER, r"\p{L}"),
        (NUMBER, r"\p{N}"),
        (SPACE, r"\s"),
        (MARK, r"\p{M}"),
    ):
        class_filter = normalizers.Replace(Regex(f"[^{pattern}]+"), "")
        for chunk in np.array_split(code_points, 64):
            matched = class_filter.normalize_str(chunk.tobytes().decode("utf-32-le"))
            table[np.frombuffer(matched.encode("utf-32-le"), "<u4")] = char_class
    return CharacterClasses(table)


def find_character_starts(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the start of the UTF-8 character that contains each byte position."""
    while (is_continuation := data[positions] & 0xC0 == 0x80).any():
        positions = positions - is_continuation
    return positions


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def to_arrow_slices(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the byte slices between consecutive offsets as an Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def dictionary_encode_slices(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the byte slices, returning the indices and the distinct slices."""
    encoded = to_arrow_slices(data, offsets).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def iter_chunks(strings: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive strings totalling about ``chunk_bytes`` bytes. A longer string is not split."""
    return iter_blocks(pc.binary_length(strings).to_numpy() + 1, chunk_bytes)


def chunk_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches sorted by ``key`` according to ``text`` size, keeping all rows of a key in one chunk."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        key_offsets = run_offsets(rows[key].to_numpy())
        sizes = row_sums(pc.binary_length(rows["text"]).to_numpy(), key_offsets)
        *complete, last = (
            rows[key_offsets[block.start] : key_offsets[block.stop]]
            for block in iter_blocks(sizes, CHUNK_BYTES // 4)
        )
        yield from complete
        pending = [last]
    yield from pending


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields named columns, casting its output to ``schema``."""
    _set_default_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(columns).cast(arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, spark_schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], ColumnBatch],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of rows whose ``text`` column totals about ``chunk_bytes`` bytes."""
    return map_batches(
        df,
        lambda batches: (
            func(batch[chunk])
            for batch in batches
            for chunk in iter_chunks(batch["text"], chunk_bytes)
        ),
        schema,
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create a scalar Arrow UDF that applies ``func`` to about ``chunk_bytes`` bytes of texts at a time."""
    _set_default_batch_size(SparkSession.active())

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunks(texts, chunk_bytes)]
        )

    return F.arrow_udf(apply_in_chunks, result_type)


def _set_default_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)

"""Token counting with a vectorized byte-level BPE encoder.

Each task splits its texts into pre-tokens and stores the distinct ones as a ragged array of symbols. In each
step, all sequences merge their own lowest-ranked pair at once. The remaining symbols are the tokens.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfence.llm.support.documents import TEXT_EXPR
from trackfence.llm.support.ragged import (
    lengths_to_offsets,
    item_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
)
from trackfence.llm.support.texts import (
    CHUNK_BYTES,
    MARK,
    OTHER,
    SPACE,
    CharacterClasses,
    TextBuffer,
    character_classes,
    find_character_starts,
    iter_chunks,
    dictionary_encode_slices,
    make_text_udf,
)
from trackfence.llm.support.vocabularies import resolve_vocabulary_path

# Suffixes that the byte-level split pattern keeps attached to a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Larger chunks contain more duplicate pre-tokens, and each distinct pre-token is encoded only once.
TOKENIZER_CHUNK_BYTES = 2 * CHUNK_BYTES
_MERGE_BLOCK_BYTES = 128 * 1024


def count_tokens(docs: DataFrame, encoder: BytePairEncoder) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns for each document's full text, without a shuffle.

    BOS and EOS tokens are not added, so a null or empty text has zero tokens. A special token that appears in a
    text counts as one token. Rows are counted independently, and all other columns are preserved.
    """
    count_udf = make_text_udf(
        lambda texts: pa.array(encoder.count(texts)), "long", TOKENIZER_CHUNK_BYTES
    )
    return docs.withColumns(
        {
            "n_bytes": F.expr(f"bigint(octet_length({TEXT_EXPR}))"),
            "n_tokens": count_udf(F.expr(TEXT_EXPR)),
        }
    )


def load_encoder(file: str | os.PathLike = "byte_bpe_50k.json") -> BytePairEncoder:
    """Load a plain GPT-2-style byte-level BPE encoder from a ``tokenizers`` JSON file."""
    config = json.loads(resolve_vocabulary_path(file).read_text(encoding="utf-8"))
    _validate_byte_level_bpe(config)
    vocab = config["model"]["vocab"]
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    ]
    return BytePairEncoder(
        byte_ids=np.array(
            [vocab[character] for character in _byte_to_unicode_table()], np.int64
        ),
        pairs=pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], dtype=np.int64
        ),
        merged_ids=np.array([vocab[left + right] for left, right in merges], np.int32),
        special_ids={
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        },
        classes=character_classes(),
    )


@dataclass(frozen=True)
class BytePairEncoder:
    """Produces the same token IDs as the tokenizers library. ``pairs`` and ``merged_ids`` list the merges by rank."""

    byte_ids: np.ndarray
    pairs: pd.Index
    merged_ids: np.ndarray
    special_ids: dict[bytes, int]
    classes: CharacterClasses

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pre_token_indices, text_offsets, _, lengths = self._encode_distinct(
            TextBuffer(texts)
        )
        return row_sums(lengths[pre_token_indices], text_offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        pre_token_indices, text_offsets, ids, lengths = self._encode_distinct(
            TextBuffer(texts)
        )
        starts = lengths_to_offsets(lengths)[pre_token_indices]
        lengths = lengths[pre_token_indices]
        return (
            ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[text_offsets],
        )

    def _encode_distinct(
        self, texts: TextBuffer
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return pre-token dictionary indices, text offsets, and each distinct pre-token's token IDs and count."""
        boundaries = self._pre_token_offsets(texts)
        pre_token_indices, dictionary = dictionary_encode_slices(texts.data, boundaries)
        merged = [
            self._merge(dictionary[chunk])
            for chunk in iter_chunks(dictionary, _MERGE_BLOCK_BYTES)
        ]
        ids, lengths = map(
            np.concatenate, zip((np.empty(0, np.int32), np.empty(0, np.int64)), *merged)
        )
        return (
            pre_token_indices,
            np.searchsorted(boundaries, texts.offsets),
            ids,
            lengths,
        )

    def _pre_token_offsets(self, texts: TextBuffer) -> np.ndarray:
        """Return the split pattern's boundaries between runs of letters, numbers, other characters and whitespace."""
        data = texts.data
        classes = self.classes.of_bytes(texts.data)
        classes[classes == MARK] = OTHER
        special_spans = self._find_specials(texts)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[texts.offsets] = is_hard_boundary[special_spans.ravel()] = True
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before other text. If it is a space, attach it to that text.
        is_space = classes == SPACE
        last_spaces = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1]
        )
        is_boundary[last_spaces[data[last_spaces] == 0x20] + 1] = False
        is_boundary[find_character_starts(data, last_spaces)] = True

        apostrophes = np.flatnonzero((data == 0x27) & is_boundary[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[~is_hard_boundary[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )

        is_boundary[
            concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        return np.flatnonzero(is_boundary)

    def _find_specials(self, texts: TextBuffer) -> np.ndarray:
        """Return the start and end byte offsets of each special token occurrence."""
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True)))
        )
        data, spans = texts.data.tobytes(), []
        if self.special_ids and pattern.search(data):
            for start, end in zip(texts.offsets, texts.offsets[1:]):
                spans += [match.span() for match in pattern.finditer(data, start, end)]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _merge(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply the BPE merges and return the concatenated token IDs and the token count of each pre-token."""
        symbols, sequence_ids = self._first_symbols(pre_tokens)
        no_merge_rank = len(self.pairs)
        ranks = self._ranks(symbols, sequence_ids, np.arange(len(symbols)))
        finished = []
        while len(symbols):
            offsets = run_offsets(sequence_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks < no_merge_rank
            finished.append((symbols[~is_active], sequence_ids[~is_active]))

            # When a pair overlaps itself, as in "aaa", merge every other occurrence, starting from the left.
            positions = np.flatnonzero((ranks == min_ranks) & is_active)
            positions = positions[
                concat_ranges(
                    0, np.diff(run_offsets(positions - np.arange(len(positions))))
                )
                % 2
                == 0
            ]
            symbols[positions], ranks[positions], is_active[positions + 1] = (
                self.merged_ids[ranks[positions]],
                -1,
                False,
            )
            remaining = np.flatnonzero(is_active)
            symbols = symbols[remaining]
            sequence_ids = sequence_ids[remaining]
            ranks = ranks[remaining]
            merged_positions = np.flatnonzero(ranks < 0)
            stale_positions = np.append(
                merged_positions, np.maximum(merged_positions - 1, 0)
            )
            ranks[stale_positions] = self._ranks(symbols, sequence_ids, stale_positions)
        symbols, sequence_ids = map(np.concatenate, zip(*finished))
        return symbols[np.argsort(sequence_ids, kind="stable")].astype(
            np.int32
        ), np.bincount(sequence_ids)

    def _first_symbols(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbols, one per byte or special token, and the pre-token index of each."""
        buffer = TextBuffer(pre_tokens)
        symbols = self.byte_ids[buffer.data]
        sequence_ids = item_row_indices(np.diff(buffer.offsets))
        for content, special_id in self.special_ids.items():
            if (index := pre_tokens.index(content).as_py()) >= 0:
                symbols[buffer.offsets[index] : buffer.offsets[index + 1]] = -1
                symbols[buffer.offsets[index]] = special_id
        return symbols[symbols >= 0], sequence_ids[symbols >= 0]

    def _ranks(
        self, symbols: np.ndarray, sequence_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position, or ``len(self.pairs)`` if it has none."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        ranks = self.pairs.get_indexer(
            symbols[positions] << 32 | symbols[next_positions]
        )
        is_pair = (
            (ranks >= 0)
            & (next_positions > positions)
            & (sequence_ids[next_positions] == sequence_ids[positions])
        )
        return np.where(is_pair, ranks, len(self.pairs))


def _byte_to_unicode_table() -> list[str]:
    """Map each byte to itself if printable and not a space, otherwise to the next unused character from U+0100."""
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix, suffix or dropout"
        )

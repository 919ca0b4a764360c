"""The gap-weighted subsequence kernel on words, and its Nystroem approximation."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from trackfence.llm.support.ragged import (
    item_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
)
from trackfence.llm.support.texts import TextBuffer, iter_chunks, decode_code_points

_BLOCK_BYTES = 16 * 1024


@dataclass(frozen=True)
class SubsequenceKernel:
    """Word similarity based on shared subsequences of ``length`` characters (Lodhi et al., 2002).

    An occurrence's weight is multiplied by ``decay`` for each skipped character, and is zero beyond ``max_gaps``.
    Words are padded with a space on each side to mark their boundaries. The kernel is normalized to 1 for equal words.
    """

    length: int = 5
    max_gaps: int = 2
    decay: float = 0.7

    def profiles(
        self, words: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield sparse unit vectors per chunk, as (slice, word indices in the chunk, subsequence hashes, weights)."""
        for chunk in iter_chunks(words, _BLOCK_BYTES):
            yield chunk, *self._profile(words[chunk].cast(pa.string()))

    def _profile(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        padded = pc.binary_join_element_wise(" ", words, " ", "")
        lengths = pc.utf8_length(padded).to_numpy()
        code_points = decode_code_points(TextBuffer(padded).data).astype(np.uint64)
        char_to_word = item_row_indices(lengths).astype(np.uint64)

        # Pack each occurrence into a sort key: 16 bits of word index, 44 of subsequence hash and 4 of gap count.
        occurrences = []
        for char_offsets in itertools.combinations(
            range(1, self.length + self.max_gaps), self.length - 1
        ):
            n_starts = max(0, len(code_points) - char_offsets[-1])
            hashes = np.zeros(n_starts, np.uint64)
            for offset in (0, *char_offsets):
                hashes += code_points[offset : offset + n_starts]
                hashes *= np.uint64(0x9E3779B97F4A7C15)
            n_gaps = np.uint64(char_offsets[-1] + 1 - self.length)
            packed = (
                char_to_word[:n_starts] << np.uint64(48)
                | hashes >> np.uint64(20) << np.uint64(4)
                | n_gaps
            )
            occurrences.append(
                packed[char_to_word[:n_starts] == char_to_word[char_offsets[-1] :]]
            )
        packed = np.sort(np.concatenate(occurrences)).view(np.int64)

        entry_offsets = run_offsets(packed >> 4)
        weights = row_sums((self.decay ** np.arange(16))[packed & 15], entry_offsets)
        word_idx = packed[entry_offsets[:-1]] >> 48
        subsequences = packed[entry_offsets[:-1]] >> 4 & 2**44 - 1
        return (
            word_idx,
            subsequences,
            weights / np.sqrt(np.bincount(word_idx, weights**2))[word_idx],
        )


class Landmarks:
    """A small set of landmark words used to approximate the kernel between arbitrary words."""

    def __init__(self, kernel: SubsequenceKernel, words: list[str]):
        self.kernel, self.words = kernel, words
        entries = [
            (chunk.start + word_idx, *rest)
            for chunk, word_idx, *rest in kernel.profiles(pa.array(words, pa.string()))
        ]
        landmark_idx, subsequences, weights = map(
            np.concatenate, zip((np.empty(0, np.int64),) * 3, *entries)
        )
        order = np.argsort(subsequences, kind="stable")
        self._landmark = landmark_idx[order]
        self._weight = weights[order]
        self._offsets = run_offsets(subsequences[order])
        self._subsequences = pd.Index(subsequences[order][self._offsets[:-1]])

    def similarities(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix with one row per word and one column per landmark."""
        matrix = np.zeros((len(words), len(self.words)), np.float32)
        for chunk, word_idx, subsequence_idx, weights in self._shared(words):
            counts = np.diff(self._offsets)[subsequence_idx]
            entry_idx = concat_ranges(self._offsets[subsequence_idx], counts)
            flat_idx = (
                np.repeat(word_idx * len(self.words), counts)
                + self._landmark[entry_idx]
            )
            np.add.at(
                matrix[chunk].ravel(),
                flat_idx,
                (np.repeat(weights, counts) * self._weight[entry_idx]).astype(
                    np.float32
                ),
            )
        return matrix

    def weighted_similarities(
        self, words: pa.Array, coefficients: np.ndarray
    ) -> np.ndarray:
        """Compute ``similarities(words) @ coefficients`` at a per-word cost independent of the number of landmarks."""
        subsequence_scores = row_sums(
            self._weight * coefficients[self._landmark], self._offsets
        )
        sums = np.zeros(len(words))
        for chunk, word_idx, subsequence_idx, weights in self._shared(words):
            np.add.at(
                sums[chunk], word_idx, weights * subsequence_scores[subsequence_idx]
            )
        return sums

    def whitening(self) -> np.ndarray:
        """Return the Nystroem projection from similarities to features whose inner products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.similarities(pa.array(self.words, pa.string())).astype(float)
        )
        above_cutoff = eigenvalues > 1e-4
        return eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])

    def _shared(
        self, words: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield word profiles filtered to landmark subsequences, each given as its position in the landmark index."""
        for chunk, word_idx, subsequences, weights in self.kernel.profiles(words):
            subsequence_idx = self._subsequences.get_indexer(subsequences)
            matched = np.flatnonzero(subsequence_idx >= 0)
            yield chunk, word_idx[matched], subsequence_idx[matched], weights[matched]

"""Compute word n-gram hashes, MinHash bands and exact Jaccard similarities for batches of text."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from heritor.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from heritor.llm.words import NON_SPACE_MASK, split_words

# Fibonacci hashing multiplier: the odd integer nearest to 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MAX_MATRIX_CELLS = 1 << 22
# Small enough that a batch's hashes stay in the CPU cache across all MinHash permutations.
BATCH_BYTES = 1 << 20


class Banding(NamedTuple):
    """LSH parameters that split a MinHash signature into ``bands`` of ``rows`` values each."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity match in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Choose the longest bands that reach ``recall`` at ``threshold``, to limit false positives."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(threshold) >= recall:
                return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


class Ngrams:
    """The n-grams of lower-cased, whitespace-separated words, including duplicates.

    A text with fewer than ``n`` words is padded to one n-gram. The n-grams of text ``i`` span
    offsets ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array, n: int):
        words = split_words(pc.utf8_lower(texts), NON_SPACE_MASK)
        n_words = np.diff(words.bounds)
        padded_lengths = np.maximum(n_words, n)
        pad_positions = np.repeat(words.bounds[1:], padded_lengths - n_words)
        word_ids = np.insert(words.ids, pad_positions, len(words.vocabulary))
        ngram_starts = concat_ranges(
            lengths_to_offsets(padded_lengths)[:-1], padded_lengths - n + 1
        )
        self.bounds = lengths_to_offsets(padded_lengths - n + 1)
        self._vocabulary = words.vocabulary
        self._columns = [word_ids[ngram_starts + offset] for offset in range(n)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each n-gram that is stable across batches."""
        vocabulary = [*self._vocabulary.to_numpy(zero_copy_only=False), b""]
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return _combine_hashes([word_hashes[column] for column in self._columns])

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the n-grams as integer ids that are collision-free within the batch."""
        word_ids = np.column_stack(self._columns)
        packed_ngrams = to_binary_array(
            word_ids.ravel(), np.arange(len(word_ids) + 1) * word_ids.shape[1]
        )
        return packed_ngrams.dictionary_encode().indices.to_numpy().astype(np.int64)


def compute_band_hashes(ngrams: Ngrams, banding: Banding) -> np.ndarray:
    """Compute each text's MinHash signature and reduce it to one hash per band."""
    ngram_hashes = (ngrams.hashes() >> np.uint64(32)).astype(np.uint32)
    permuted = np.empty_like(ngram_hashes)
    min_hashes = []
    for seed in range(banding.bands * banding.rows):
        multiplier, increment = divmod(
            xxhash.xxh3_64_intdigest(b"minhash", seed=seed), 1 << 32
        )
        np.multiply(ngram_hashes, np.uint32(multiplier | 1), out=permuted)
        permuted += np.uint32(increment)
        min_hashes.append(np.minimum.reduceat(permuted, ngrams.bounds[:-1]))
    signatures = np.array(min_hashes, np.uint64).reshape(
        banding.rows, banding.bands, -1
    )
    return _combine_hashes(list(signatures)).T.astype(np.int64)


def compute_jaccard_similarities(
    ngrams: Ngrams, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact Jaccard similarity matrix for the texts at indices ``left`` and ``right``.

    Intersection sizes are computed by multiplying binary incidence matrices, restricted to the
    n-grams that occur in more than one text.
    """
    n_texts = len(ngrams.bounds) - 1
    pair_keys = np.sort(
        ngrams.numbers() * n_texts + offsets_to_row_indices(ngrams.bounds)
    )
    ngram_ids, text_ids = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) != 0], n_texts
    )
    set_sizes = np.bincount(text_ids, minlength=n_texts)
    is_shared = np.bincount(ngram_ids) > 1
    text_ids = text_ids[is_shared[ngram_ids]]
    column_ids = (np.cumsum(is_shared) - 1)[ngram_ids[is_shared[ngram_ids]]]
    n_columns = int(is_shared.sum())
    block_width = max(1, min(n_columns, math.ceil(MAX_MATRIX_CELLS / n_texts)))
    intersection = np.zeros((len(left), len(right)))
    for start in range(0, n_columns, block_width):
        block = slice(*np.searchsorted(column_ids, [start, start + block_width]))
        incidence = np.zeros((n_texts, block_width), np.float32)
        incidence[text_ids[block], column_ids[block] - start] = 1
        intersection += incidence[left] @ incidence[right].T
    return intersection / (set_sizes[left, None] + set_sizes[right] - intersection)


def _combine_hashes(hash_arrays: list[np.ndarray]) -> np.ndarray:
    combined = np.zeros_like(hash_arrays[0])
    for hashes in hash_arrays:
        combined ^= hashes
        combined *= HASH_MULTIPLIER
        combined ^= combined >> np.uint64(29)
    return combined

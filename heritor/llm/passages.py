"""Split texts into passages and extract a fixed-length frequency feature vector for each."""

import numpy as np
import pyarrow as pa
import xxhash

from heritor.llm.ragged import (
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    offsets_to_row_indices,
)
from heritor.llm.words import NON_SPACE_MASK, Words, build_byte_mask, split_words

PASSAGE_BYTES = 512
# Lowercase, uppercase, digits, spaces, other whitespace, punctuation, non-ASCII and everything else.
BYTE_CLASS_PATTERNS = (
    rb"[a-z]",
    rb"[A-Z]",
    rb"\d",
    rb" ",
    rb"\s",
    rb"[.,;:?!]",
    rb"[\x80-\xff]",
    rb"(?s).",
)
BYTE_TO_CLASS = np.argmax(
    [build_byte_mask(pattern) for pattern in BYTE_CLASS_PATTERNS], axis=0
).astype(np.uint8)
N_BYTES = 129
N_KIND_PAIRS = len(BYTE_CLASS_PATTERNS) ** 2
N_WORD_BUCKETS = 64
N_LENGTHS = 16
N_DISTANCES = 8
N_FEATURES = N_BYTES + N_KIND_PAIRS + N_WORD_BUCKETS + N_LENGTHS + N_DISTANCES + 1


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row of ``N_FEATURES`` per passage, and each text's row offsets.

    Each text is split evenly into passages of at most ``PASSAGE_BYTES``; an empty text has one.
    The features are the square roots of the relative frequencies of ASCII characters, byte class
    bigrams, hashed words, word lengths and word reuse distances, plus the passage's size as a
    fraction of ``PASSAGE_BYTES``.
    """
    data, text_offsets = flatten_bytes(texts)
    text_sizes = np.diff(text_offsets)
    n_passages = np.maximum(1, -(-text_sizes // PASSAGE_BYTES))
    row_offsets = lengths_to_offsets(n_passages)
    text_idx = offsets_to_row_indices(row_offsets)
    idx_in_text = concat_ranges(np.zeros_like(n_passages), n_passages)
    passage_offsets = np.append(
        text_offsets[text_idx]
        + idx_in_text * text_sizes[text_idx] // n_passages[text_idx],
        len(data),
    )
    byte_to_passage = offsets_to_row_indices(passage_offsets)

    def compute_sqrt_frequencies(
        passage_idx: np.ndarray, bin_idx: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_idx * n_bins + bin_idx, minlength=len(text_idx) * n_bins
        )
        counts = counts.reshape(-1, n_bins).astype(np.float32)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    byte_classes = BYTE_TO_CLASS[data]
    prev_classes = np.concatenate([np.zeros(1, np.uint8), byte_classes])
    prev_classes[text_offsets] = BYTE_TO_CLASS[ord("\n")]
    words = split_words(texts, NON_SPACE_MASK)
    word_to_passage = byte_to_passage[words.starts]
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, vocabulary), np.int64, len(vocabulary)
    )
    word_lengths = np.diff(flatten_bytes(words.vocabulary)[1])
    feature_blocks = [
        compute_sqrt_frequencies(
            byte_to_passage, np.minimum(data, N_BYTES - 1), N_BYTES
        ),
        compute_sqrt_frequencies(
            byte_to_passage,
            prev_classes[:-1] * len(BYTE_CLASS_PATTERNS) + byte_classes,
            N_KIND_PAIRS,
        ),
        compute_sqrt_frequencies(
            word_to_passage, (word_hashes % N_WORD_BUCKETS)[words.ids], N_WORD_BUCKETS
        ),
        compute_sqrt_frequencies(
            word_to_passage,
            (np.minimum(word_lengths, N_LENGTHS) - 1)[words.ids],
            N_LENGTHS,
        ),
        compute_sqrt_frequencies(
            word_to_passage, _compute_reuse_distances(words), N_DISTANCES
        ),
        np.diff(passage_offsets)[:, None].astype(np.float32) / PASSAGE_BYTES,
    ]
    return np.hstack(feature_blocks), row_offsets


def _compute_reuse_distances(words: Words) -> np.ndarray:
    """Return the capped log2 distance, in words, to each word's previous occurrence in its text."""
    sorted_keys = np.sort(words.ids.astype(np.int64) << 32 | np.arange(len(words.ids)))
    word_ids = sorted_keys >> 32
    positions = sorted_keys & 0xFFFFFFFF
    text_idx = offsets_to_row_indices(words.bounds)[positions]
    repeat_idx = np.flatnonzero(
        (word_ids[1:] == word_ids[:-1]) & (text_idx[1:] == text_idx[:-1])
    )
    buckets = np.full(len(positions), N_DISTANCES - 1)
    distances = positions[repeat_idx + 1] - positions[repeat_idx]
    buckets[positions[repeat_idx + 1]] = np.minimum(np.log2(distances), N_DISTANCES - 1)
    return buckets

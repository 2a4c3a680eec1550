"""Vectorised word splitting for batches of texts."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from heritor.llm.ragged import to_binary_array, lengths_to_offsets, flatten_bytes


def build_byte_mask(pattern: bytes) -> np.ndarray:
    """Return a boolean lookup table of which of the 256 byte values match a regex."""
    return np.array(
        [bool(re.fullmatch(pattern, bytes([value]))) for value in range(256)]
    )


NON_SPACE_MASK = build_byte_mask(rb"[^\x20\x09-\x0D]")
# Matches digits, lower-case letters and all non-ASCII bytes.
LOWER_ALPHANUMERIC_MASK = build_byte_mask(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


class Words(NamedTuple):
    """Dictionary-encoded words of a batch. Text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``.

    ``ids`` are indices into ``vocabulary``; ``starts`` are byte offsets in the concatenated texts.
    """

    ids: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array, word_byte_mask: np.ndarray) -> Words:
    """Split each text into maximal runs of the bytes selected by ``word_byte_mask``."""
    data, text_offsets = flatten_bytes(texts)
    is_word_byte = word_byte_mask[data]
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
    ends = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
    encoded = to_binary_array(
        data[is_word_byte], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    word_offsets = np.searchsorted(starts, text_offsets)
    return Words(encoded.indices.to_numpy(), starts, word_offsets, encoded.dictionary)

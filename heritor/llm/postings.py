"""Phrase and proximity search in the positional postings of one index segment."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from heritor.llm.ragged import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    slice_by_size,
)
from heritor.llm.words import Words

# Positions are below 2**31, so a term and a position fit in one sortable key.
TERM_STRIDE = 1 << 33
MISSING_POSITION = 1 << 32
BATCH_CELLS = 1 << 20


class Matches(NamedTuple):
    """Matched windows, identified by ``query`` and ``offset``, and their positions in the segment."""

    query: np.ndarray
    offset: np.ndarray
    start: np.ndarray
    end: np.ndarray
    gaps: np.ndarray


class Postings:
    """The posting lists of one segment: each term's positions in ascending order."""

    def __init__(self, terms: pa.Array, positions: pa.ListArray):
        self._terms = terms.cast(pa.binary())
        self._counts = positions.value_lengths().to_numpy().astype(np.int64)
        self._bounds = lengths_to_offsets(self._counts)
        keys = (
            offsets_to_row_indices(self._bounds) * TERM_STRIDE
            + positions.flatten().to_numpy()
        )
        self._keys = np.append(keys, len(terms) * TERM_STRIDE)

    def search(self, queries: Words, window: int, slop: int) -> Iterator[Matches]:
        """Yield the in-order matches of every ``window`` consecutive words of each query.

        At most ``slop`` other words may lie between them in total. A shorter query is one window.
        """
        vocab_to_term = (
            pc.index_in(queries.vocabulary, self._terms).fill_null(-1).to_numpy()
        )
        term_ids = vocab_to_term[queries.ids].astype(np.int64)
        n_words = np.diff(queries.bounds)
        window_lengths = np.minimum(n_words, window)
        n_windows = np.where(n_words > 0, n_words - window_lengths + 1, 0)
        query_idx = offsets_to_row_indices(lengths_to_offsets(n_windows))
        window_offsets = concat_ranges(np.zeros_like(n_windows), n_windows)
        max_length = int(window_lengths.max(initial=1))
        for batch in slice_by_size(np.full(len(query_idx), max_length), BATCH_CELLS):
            # Pad short windows by repeating the last word, which adds no extra constraint.
            term_offsets = np.minimum(
                np.arange(max_length), window_lengths[query_idx[batch], None] - 1
            )
            terms = term_ids[
                (queries.bounds[query_idx[batch]] + window_offsets[batch])[:, None]
                + term_offsets
            ]
            candidates = np.flatnonzero((terms >= 0).all(axis=1))
            n_anchors = self._counts[terms[candidates]].min(axis=1)
            for chunk in slice_by_size(n_anchors * (slop + 1), BATCH_CELLS):
                selected = candidates[chunk]
                window_idx, start, end = self._intersect(
                    terms[selected], term_offsets[selected], slop
                )
                matched_idx = batch.start + selected[window_idx]
                gaps = end - start - window_lengths[query_idx[matched_idx]]
                yield Matches(
                    query_idx[matched_idx],
                    window_offsets[matched_idx],
                    start,
                    end,
                    gaps,
                )

    def _intersect(
        self, terms: np.ndarray, term_offsets: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Intersect posting lists and return the window index, start and end of each match.

        Candidate starts are the rarest term's positions minus its offset in the window. The other
        terms filter the candidates in ascending frequency order, to minimise lookups of common words.
        """
        frequency_order = np.argsort(self._counts[terms], axis=1, kind="stable")
        sorted_terms, sorted_offsets = (
            np.take_along_axis(arr, frequency_order, 1) for arr in (terms, term_offsets)
        )
        rarest_terms = sorted_terms[:, 0]
        anchors = (
            self._keys[
                concat_ranges(self._bounds[rarest_terms], self._counts[rarest_terms])
            ]
            % TERM_STRIDE
        )
        window_idx = offsets_to_row_indices(
            lengths_to_offsets(self._counts[rarest_terms])
        )
        candidate_starts = (anchors - sorted_offsets[window_idx, 0])[
            :, None
        ] - np.arange(slop + 1)
        candidate_keys = (window_idx[:, None] * TERM_STRIDE + candidate_starts)[
            candidate_starts >= 0
        ]
        window_idx, start = np.divmod(
            np.unique(candidate_keys) if slop else candidate_keys, TERM_STRIDE
        )
        for rank in range(1, terms.shape[1]):
            expected_pos = start + sorted_offsets[window_idx, rank]
            within_slop = (
                self._next_position(sorted_terms[window_idx, rank], expected_pos)
                <= expected_pos + slop
            )
            window_idx = window_idx[within_slop]
            start = start[within_slop]
        # Match terms greedily from left to right to find the earliest end position.
        last_pos = first_pos = self._next_position(terms[window_idx, 0], start)
        for i in range(1, terms.shape[1]):
            step = term_offsets[window_idx, i] - term_offsets[window_idx, i - 1]
            last_pos = self._next_position(terms[window_idx, i], last_pos + step)
        is_match = (first_pos == start) & (
            last_pos - start - term_offsets[window_idx, -1] <= slop
        )
        return window_idx[is_match], start[is_match], last_pos[is_match] + 1

    def _next_position(self, term_ids: np.ndarray, min_pos: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``min_pos``, or ``MISSING_POSITION``."""
        base = term_ids * TERM_STRIDE
        return np.minimum(
            self._keys[np.searchsorted(self._keys, base + min_pos)] - base,
            MISSING_POSITION,
        )

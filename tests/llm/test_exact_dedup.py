"""Tests for chunk-based exact deduplication, checked against direct text comparison."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from heritor.llm.exact_dedup import (
    ChunkingConfig,
    find_chunk_starts,
    find_exact_duplicates,
    build_chunk_recipes,
)
from heritor.llm.queries import exact_duplicate_groups
from heritor.llm.queries_sql import EXACT_DUPLICATE_GROUPS_SQL
from heritor.llm.ragged import flatten_bytes
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows

TINY_CHUNKING = ChunkingConfig(spacing_bits=3, min_bytes=4, max_bytes=16)


def test_matches_reference_sql_on_sample_corpus(spark, sample):
    expected = run_sql(sample.path, EXACT_DUPLICATE_GROUPS_SQL)
    assert_same_rows(exact_duplicate_groups(spark, sample.path), expected)


@given(st.lists(st.binary(max_size=80), min_size=1))
def test_chunk_boundaries_are_independent_of_batching(texts):
    data, offsets = flatten_bytes(pa.array(texts, pa.binary()))
    per_text_starts = [
        find_chunk_starts(*flatten_bytes(pa.array([text], pa.binary())), TINY_CHUNKING)
        for text in texts
    ]
    batch_starts = find_chunk_starts(data, offsets, TINY_CHUNKING)
    assert batch_starts.tolist() == [
        start + offset
        for starts, offset in zip(per_text_starts, offsets)
        for start in starts
    ]
    assert (
        np.diff(batch_starts, append=len(data)).max(initial=0)
        <= TINY_CHUNKING.max_bytes
    )


def test_insertion_changes_only_nearby_chunks(spark):
    docs_df = documents(spark, [(1, LONG_TEXT), (2, "preface " + LONG_TEXT)])
    first_recipe, second_recipe = (
        row.recipe for row in build_chunk_recipes(docs_df).collect()
    )
    assert len(first_recipe) > 100 and len(set(first_recipe) ^ set(second_recipe)) <= 4


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(fingerprint_digits=1)]
)
def test_handles_edge_case_rows_and_fingerprint_collisions(
    spark, no_broadcast, chunking
):
    rows = EDGE_CASE_ROWS + [
        (100 + i, generate_text(5, i % 60), None) for i in range(90)
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    actual = collect_sorted_rows(find_exact_duplicates(docs_df, chunking=chunking))
    expected, seen_digests = [], set()
    for doc_id, text, _ in rows:
        duplicate_ids = [row[0] for row in rows if (row[1] or "") == (text or "")]
        keep_id = max(set(duplicate_ids) - {None}, default=None)
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        is_kept = doc_id == keep_id and digest not in seen_digests
        seen_digests |= {digest} if is_kept else set()
        expected.append((doc_id, keep_id, len(duplicate_ids), is_kept, digest))
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_case_folding_applies_only_to_ascii(spark):
    docs_df = documents(spark, list(enumerate(["Été Chaud", "Été cHAUD", "été chaud"])))
    for fold_case, keep_ids in ((True, [1, 1, 2]), (False, [0, 1, 2])):
        assert [
            row[1]
            for row in collect_sorted_rows(find_exact_duplicates(docs_df, fold_case))
        ] == keep_ids


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0

"""Test token IDs against the ``tokenizers`` library, and their round trip through shard files."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from heritor.llm import varbyte
from heritor.llm.queries import TOKENIZER, token_file_digests
from heritor.llm.ragged import lengths_to_offsets
from heritor.llm.token_shards import decode_shard, read_token_shards, write_token_shards
from heritor.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows

FRAGMENTS = [
    *" \n\t\r.,'!*|a1é×÷字\xa0\u2003\x85\x1c\x00",
    "'s",
    "the",
    "  ",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text()
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=400, deadline=None)
@given(texts=TEXTS)
def test_piecewise_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, reference_tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == expected


def test_varbyte_stores_control_and_data_bytes_separately():
    values = np.array([1, 256, 65536, 2**32 - 1, 255], np.uint32)
    control, data, offsets = varbyte.encode(values, np.array([0, 5]))
    assert control.tolist() == [0b11_10_01_00, 0] and offsets.tolist() == [0, 11]
    assert data.tolist() == [1, 0, 1, 0, 0, 1, 255, 255, 255, 255, 255]


@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**32 - 1)), min_size=1))
def test_varbyte_round_trip(rows):
    lengths = np.array([len(row) for row in rows])
    values = np.array(sum(rows, []), np.uint32)
    control, data, _ = varbyte.encode(values, lengths_to_offsets(lengths))
    assert varbyte.decode(control, data, lengths).tolist() == values.tolist()


def test_sample_corpus_matches_reference_tokenizer(
    spark, sample, sample_texts, library_ids, tmp_path
):
    doc_ids = sorted(sample_texts)
    token_arrays = [
        np.array([*library_ids(sample_texts[doc_id]), 0], "<u4") for doc_id in doc_ids
    ]
    start_offsets = accumulate(map(len, token_arrays), initial=0)
    expected = list(
        zip(
            doc_ids,
            start_offsets,
            map(len, token_arrays),
            map(zlib.crc32, token_arrays),
        )
    )
    assert (
        collect_sorted_rows(token_file_digests(spark, sample.path, str(tmp_path)))
        == expected
    )

    ids_by_rank = np.fromfile(tmp_path / "ranks.u32", "<u4")
    token_counts = np.bincount(np.concatenate(token_arrays), minlength=len(ids_by_rank))
    assert (np.diff(token_counts[ids_by_rank]) <= 0).all()
    assert (
        sum(shard.stat().st_size for shard in tmp_path.glob("*.tok"))
        < 1.7 * token_counts.sum()
    )


def test_edge_case_rows_across_many_shards(spark, configure, library_ids, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = EDGE_CASE_ROWS + [(9, generate_text(20, i % 3), None) for i in range(200)]
    docs = with_conflicting_columns(documents(spark, rows))
    output_dir = tmp_path / "an output é"
    write_token_shards(
        docs,
        str(output_dir),
        resolve_tokenizer_path(TOKENIZER),
        70_000,
        shard_bytes=1000,
    )
    actual_rows = read_token_shards(spark, str(output_dir)).orderBy("start").collect()

    decoded = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual_rows
    ]
    expected = [(doc_id, [*library_ids(text), 70_000]) for doc_id, text, _ in rows]
    assert sorted(decoded, key=str) == sorted(expected, key=str)
    assert [row.start for row in actual_rows] == lengths_to_offsets(
        [row.n_tokens for row in actual_rows]
    )[:-1].tolist()
    assert [(row.doc_id,) for row in actual_rows] == collect_sorted_rows(
        docs.select("doc_id")
    )
    shard_names = list(dict.fromkeys(row.shard for row in actual_rows))
    assert len(shard_names) > 10 and shard_names == sorted(
        path.name for path in output_dir.glob("*.tok")
    )

    with pytest.raises(ValueError, match="length"):
        list(
            decode_shard(
                (output_dir / shard_names[0]).read_bytes()[:-1], np.arange(70_001)
            )
        )
    with pytest.raises(FileExistsError):
        write_token_shards(docs, str(output_dir), resolve_tokenizer_path(TOKENIZER), 0)


def test_empty_input(spark, tmp_path):
    write_token_shards(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(TOKENIZER), 0
    )
    assert read_token_shards(spark, str(tmp_path)).count() == 0

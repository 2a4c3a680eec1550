"""Read and write tokenised documents as compact binary shards, sorted by ascending ``doc_id``.

Token ids are remapped to their corpus frequency rank, so the most frequent take one byte, and
encoded with ``varbyte``. Binary values are little-endian. An output folder contains:

* ``ranks.u32``: the token id for each rank.
* ``shard-*.tok``: ``MAGIC``, an 8-byte document count, one ``INDEX_ENTRY_DTYPE`` record per
  document, all control bytes, then all data bytes. File names sort in shard order.
* ``manifest``: a Parquet table of the shards. It is written last and acts as the success marker.
"""

import uuid
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    xxhash64,
)

from heritor.llm import varbyte
from heritor.llm.frames import doc_id, text_or_empty
from heritor.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    slice_by_size,
    split_batches_by_bytes,
)
from heritor.llm.tokenizing import TOKEN_ID_DTYPE, SharedTokenizer
from heritor.scratch import scratch_scope, stage
from heritor.sources.storage import Folder

MAGIC = b"TOKSVB01"
INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4"), ("n_bytes", "<u4")]
)
RANKS_FILE, MANIFEST = "ranks.u32", "manifest"
MANIFEST_SCHEMA = "shard string, start long, n_docs long, n_tokens long, n_bytes long"
BATCH_BYTES = 4 << 20
BATCH_TOKENS = 1 << 19


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    shard_bytes: int = 64 << 20,
) -> None:
    """Tokenise each document, append ``eos_id``, and write the shards to a new folder.

    A null or empty text produces only the EOS token. Documents are never truncated or split across
    shards. Duplicate rows are kept; rows that share an id are adjacent and ordered
    deterministically by their tokens, and null ids sort last. Other columns are ignored. Empty
    input produces a manifest with no shards.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    vocab_size = max(tokenizer.n_ids, eos_id + 1)
    id_dtype = np.dtype("<u2") if vocab_size <= 1 << 16 else TOKEN_ID_DTYPE
    with scratch_scope():
        tokens = stage(
            _tokenise_documents(docs, tokenizer, eos_id, id_dtype), compression="zstd"
        )
        rank_to_id = _rank_ids_by_frequency(tokens, vocab_size, id_dtype)
        _write_atomically(f"{folder.uri}/{RANKS_FILE}", [rank_to_id])
        # The tie-breakers also spread a heavily duplicated doc_id across tasks, avoiding skew.
        sort_keys = [asc_nulls_last("doc_id"), col("tie"), col("row")]
        encoded = _encode_tokens(
            tokens, np.argsort(rank_to_id).astype(TOKEN_ID_DTYPE), id_dtype
        )
        shards = stage(
            _write_shards(encoded.orderBy(*sort_keys), folder.uri, shard_bytes)
        )
        _add_start_offsets(shards).write.parquet(folder.path_of(MANIFEST))


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens``, ``ids`` and ``shard``.

    ``start`` is the total token count of all preceding documents. ``ids`` holds the original token
    ids as packed unsigned 32-bit integers, readable with ``numpy.frombuffer``.
    """
    folder = Folder(spark, path)
    uri = folder.uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank_to_id = np.frombuffer(
                _read_bytes(f"{uri}/{RANKS_FILE}"), TOKEN_ID_DTYPE
            )
            for shard in batch.to_pylist():
                content = _read_bytes(f"{uri}/{shard['shard']}")
                for doc_batch in decode_shard(content, rank_to_id, shard["start"]):
                    yield doc_batch.append_column(
                        "shard", pa.repeat(shard["shard"], len(doc_batch))
                    )

    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(folder.path_of(MANIFEST))
    partitioned = manifest.select("shard", "start").repartitionByRange(
        max(1, manifest.count()), "start"
    )
    schema = "doc_id long, start long, n_tokens long, ids binary, shard string"
    return partitioned.mapInArrow(read_partition, schema)


def decode_shard(
    content: bytes, rank_to_id: np.ndarray, start_offset: int = 0
) -> Iterator[pa.RecordBatch]:
    """Decode a shard into batches of documents. Raise ``ValueError`` if its layout is corrupt."""
    if not content.startswith(MAGIC):
        raise ValueError("Not a token shard")
    (n_docs,) = np.frombuffer(content, "<i8", 1, len(MAGIC))
    entries = np.frombuffer(content, INDEX_ENTRY_DTYPE, n_docs, len(MAGIC) + 8)
    body = np.frombuffer(content, np.uint8, offset=len(MAGIC) + 8 + entries.nbytes)
    token_counts = entries["n_tokens"].astype(np.int64)
    control_offsets = lengths_to_offsets(varbyte.count_control_bytes(token_counts))
    data_offsets = control_offsets[-1] + lengths_to_offsets(entries["n_bytes"])
    if data_offsets[-1] != len(body):
        raise ValueError("The shard's length contradicts its entries")
    token_offsets = start_offset + lengths_to_offsets(token_counts)
    for chunk in slice_by_size(token_counts, BATCH_TOKENS):
        control, data = (
            body[offsets[chunk.start] : offsets[chunk.stop]]
            for offsets in (control_offsets, data_offsets)
        )
        ids = rank_to_id.take(varbyte.decode(control, data, token_counts[chunk]))
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    entries["doc_id"][chunk].copy(), mask=~entries["has_id"][chunk]
                ),
                "start": token_offsets[chunk],
                "n_tokens": token_counts[chunk],
                "ids": to_binary_array(ids, lengths_to_offsets(token_counts[chunk])),
            }
        )


def _tokenise_documents(
    docs: DataFrame, tokenizer: SharedTokenizer, eos_id: int, id_dtype: np.dtype
) -> DataFrame:
    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            ids, offsets = tokenizer.encode(batch["text"])
            ids_with_eos = np.insert(ids.astype(id_dtype), offsets[1:], eos_id)
            packed_ids = to_binary_array(
                ids_with_eos, offsets + np.arange(len(offsets))
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": packed_ids})

    tokens = docs.select(doc_id(), text_or_empty()).mapInArrow(
        tokenise_partition, "doc_id long, ids binary"
    )
    return tokens.withColumns(
        {"tie": xxhash64("ids"), "row": monotonically_increasing_id()}
    )


def _rank_ids_by_frequency(
    tokens: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    """Return all token ids by descending frequency. The driver collects only one count per id."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches_by_bytes(batches, "ids", BATCH_BYTES):
            counts += np.bincount(
                flatten_bytes(batch["ids"])[0].view(id_dtype), minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(count_tokens, "id long, uses long")
    ids, totals = partial_counts.groupBy("id").sum("uses").toArrow().columns
    counts = np.zeros(vocab_size, np.int64)
    counts[ids.to_numpy()] = totals.to_numpy()
    return np.argsort(-counts, kind="stable").astype(TOKEN_ID_DTYPE)


def _encode_tokens(
    tokens: DataFrame, id_to_rank: np.ndarray, id_dtype: np.dtype
) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(
            batches, "ids", BATCH_TOKENS * id_dtype.itemsize
        ):
            id_bytes, byte_offsets = flatten_bytes(batch["ids"])
            token_offsets = byte_offsets // id_dtype.itemsize
            control, data, data_offsets = varbyte.encode(
                id_to_rank.take(id_bytes.view(id_dtype)), token_offsets
            )
            control_offsets = lengths_to_offsets(
                varbyte.count_control_bytes(np.diff(token_offsets))
            )
            encoded_cols = {
                "n_tokens": np.diff(token_offsets),
                "control": to_binary_array(control, control_offsets),
                "data": to_binary_array(data, data_offsets),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "tie", "row")} | encoded_cols
            )

    schema = (
        "doc_id long, tie long, row long, n_tokens long, control binary, data binary"
    )
    return tokens.mapInArrow(encode_partition, schema)


def _write_shards(sorted_docs: DataFrame, uri: str, shard_bytes: int) -> DataFrame:
    """Write each partition as shards. Idempotent: a retried task overwrites the same files."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for shard_index, group in groupby(
            _split_batches_by_shard(batches, shard_bytes), key=lambda item: item[0]
        ):
            filename, shard_batches = f"shard-{partition_id:06}-{shard_index:06}.tok", [
                batch for _, batch in group
            ]
            entries = np.concatenate([_entries(batch) for batch in shard_batches])
            body = [
                flatten_bytes(batch[column])[0]
                for column in ("control", "data")
                for batch in shard_batches
            ]
            header = MAGIC + len(entries).to_bytes(8, "little") + entries.tobytes()
            shard_metadata = {
                "shard": filename,
                "part": partition_id,
                "offset": token_offset,
                "n_docs": len(entries),
                "n_tokens": int(entries["n_tokens"].sum()),
                "n_bytes": _write_atomically(f"{uri}/{filename}", [header, *body]),
            }
            yield pa.RecordBatch.from_pylist([shard_metadata])
            token_offset += shard_metadata["n_tokens"]

    schema = (
        "shard string, part long, offset long, n_docs long, n_tokens long, n_bytes long"
    )
    return sorted_docs.mapInArrow(write_partition, schema)


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(shard index, batch slice)`` pairs, assigning documents by starting byte offset."""
    bytes_written = 0
    for batch in batches:
        doc_sizes = sum(
            np.diff(flatten_bytes(batch[column])[1]) for column in ("control", "data")
        )
        byte_offsets = bytes_written + lengths_to_offsets(
            doc_sizes + INDEX_ENTRY_DTYPE.itemsize
        )
        shard_ranges = np.unique(
            byte_offsets[:-1] // shard_bytes, return_index=True, return_counts=True
        )
        for shard_index, first_row, n_rows in zip(*shard_ranges):
            yield int(shard_index), batch.slice(first_row, n_rows)
        bytes_written = byte_offsets[-1]


def _entries(batch: pa.RecordBatch) -> np.ndarray:
    entries = np.zeros(len(batch), INDEX_ENTRY_DTYPE)
    entries["doc_id"] = batch["doc_id"].fill_null(0)
    entries["has_id"] = batch["doc_id"].is_valid()
    entries["n_tokens"] = batch["n_tokens"]
    entries["n_bytes"] = np.diff(flatten_bytes(batch["data"])[1])
    return entries


def _add_start_offsets(shards: DataFrame) -> DataFrame:
    """Build the manifest by adding each shard's global token offset.

    The unpartitioned window sees only one row per task, not one per shard or document.
    """
    preceding_tokens = F.sum("size").over(Window.orderBy("part")) - col("size")
    partition_offsets = (
        shards.groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn("before", preceding_tokens)
    )
    return shards.join(partition_offsets, "part").selectExpr(
        "shard", "before + offset AS start", "n_docs", "n_tokens", "n_bytes"
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-style URI."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_atomically(uri: str, buffers: list) -> int:
    """Write a file atomically via a temporary file, and return its size in bytes."""
    filesystem, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        size = sum(stream.write(pa.py_buffer(buffer)) for buffer in buffers)
    filesystem.move(temp_path, path)
    return size


def _read_bytes(uri: str) -> bytes:
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_file(path) as stream:
        return stream.read()

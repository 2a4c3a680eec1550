"""Exact deduplication based on content-defined chunking.

Each text is split at content-defined boundaries and represented by a *recipe*, the list of its
chunk identifiers. Only distinct chunks are shuffled, once, to check for identifier collisions.
Later stages shuffle only recipes, and equal recipes imply equal texts even if hashes collide.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    substring,
    transform,
)

from heritor.llm.frames import doc_id, lookup_join, stage_and_measure, text_or_empty
from heritor.llm.ngrams import HASH_MULTIPLIER
from heritor.llm.ragged import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    concat_ranges,
    split_batches_by_bytes,
)
from heritor.operators.measuring import Measured
from heritor.scratch import stage

BATCH_BYTES = 2 << 20
WINDOW_BYTES = 8


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking.

    Boundaries occur about every ``2 ** spacing_bits`` bytes, subject to ``min_bytes`` and
    ``max_bytes``. A chunk's base identifier is the first ``fingerprint_digits`` hex digits of
    its MD5.
    """

    spacing_bits: int = 10
    min_bytes: int = 256
    max_bytes: int = 16384
    fingerprint_digits: int = 24

    def fingerprint(self, chunk: Column) -> Column:
        return substring(md5(chunk), 1, self.fingerprint_digits)


def find_exact_duplicates(
    docs: DataFrame,
    fold_case: bool = False,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    Texts are compared byte for byte, after lower-casing A-Z if ``fold_case`` is set. In each group
    of duplicates, the row with the largest id is marked ``kept``, and ``keep_id`` is that id.

    Null text is treated as empty, and texts are never truncated. Null ids rank below all others.
    Among rows with the same text and id, exactly one is kept. Other columns are ignored, and empty
    input produces empty output.
    """
    indexed_recipes = build_chunk_recipes(docs, fold_case, chunking).withColumn(
        "row", monotonically_increasing_id()
    )
    recipes = stage(indexed_recipes)
    duplicate_groups = (
        recipes.groupBy("recipe")
        .agg(F.max(struct("doc_id", "row")).alias("last"), count("*").alias("size"))
        .where("size > 1")
    )
    return lookup_join(recipes, duplicate_groups, ["recipe"], "left").selectExpr(
        "doc_id",
        "coalesce(last.doc_id, doc_id) AS keep_id",
        "coalesce(size, 1) AS group_size",
        "coalesce(last.row = row, true) AS kept",
        "text_sha256",
    )


def build_chunk_recipes(
    docs: DataFrame,
    fold_case: bool = False,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_sha256`` and ``recipe`` of collision-free chunk ids."""
    chunked_docs = chunk_texts(docs, fold_case, chunking)
    distinct_chunks = (
        chunked_docs.select(explode("chunks").alias("chunk"))
        .distinct()
        .withColumn("fingerprint", chunking.fingerprint(col("chunk")))
    )
    collisions = stage_and_measure(
        distinct_chunks.groupBy("fingerprint").count().where("count > 1")
    )
    if collisions.n_rows:
        return _build_recipes_with_collisions(
            chunked_docs, distinct_chunks, collisions, chunking
        )
    recipe = transform("chunks", lambda chunk: chunking.fingerprint(chunk))
    return chunked_docs.select("doc_id", "text_sha256", recipe.alias("recipe"))


def chunk_texts(
    docs: DataFrame,
    fold_case: bool = False,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, its UTF-8 text split into ``chunks``, and ``text_sha256``."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            data, offsets = flatten_bytes(
                pc.ascii_lower(batch["text"]) if fold_case else batch["text"]
            )
            chunk_starts = find_chunk_starts(data, offsets, chunking)
            flat_chunks = to_binary_array(data, np.append(chunk_starts, len(data)))
            digests = [
                hashlib.sha256(text).hexdigest()
                for text in np.split(data, offsets[1:-1])
            ]
            chunks = to_list_array(flat_chunks, np.searchsorted(chunk_starts, offsets))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "chunks": chunks, "text_sha256": digests}
            )

    schema = "doc_id long, chunks array<binary>, text_sha256 string"
    return docs.select(doc_id(), text_or_empty()).mapInArrow(chunk_batches, schema)


def find_chunk_starts(
    data: np.ndarray, offsets: np.ndarray, chunking: ChunkingConfig
) -> np.ndarray:
    """Return the chunk start offsets in a buffer of concatenated texts.

    Each text is chunked independently of its neighbours. A candidate boundary follows each window
    whose hash has enough leading zero bits, and is accepted unless the previous candidate is too
    close. Oversized segments are split at fixed intervals.
    """
    n_windows = max(0, len(data) - WINDOW_BYTES)
    windows = np.ndarray(n_windows, "<u8", data, strides=(1,))
    hashes = (windows ^ HASH_MULTIPLIER) * HASH_MULTIPLIER
    hash_matches = (
        np.flatnonzero(hashes < np.uint64(1 << 64 - chunking.spacing_bits))
        + WINDOW_BYTES
    )
    text_start = offsets[np.searchsorted(offsets, hash_matches, "right") - 1]
    candidates = np.union1d(
        hash_matches[hash_matches - text_start >= WINDOW_BYTES], offsets
    )
    boundaries = np.union1d(
        candidates[np.diff(candidates, prepend=0) >= chunking.min_bytes], offsets
    )
    n_chunks = -(-np.diff(boundaries) // chunking.max_bytes)
    chunk_index = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    return np.repeat(boundaries[:-1], n_chunks) + chunk_index * chunking.max_bytes


def _build_recipes_with_collisions(
    chunked_docs: DataFrame,
    distinct_chunks: DataFrame,
    collisions: Measured,
    chunking: ChunkingConfig,
) -> DataFrame:
    """Build recipes, adding a suffix to disambiguate chunks whose fingerprints collide."""
    colliding_chunks = lookup_join(
        distinct_chunks, collisions, ["fingerprint"], "left_semi"
    ).select(
        "chunk",
        row_number()
        .over(Window.partitionBy("fingerprint").orderBy("chunk"))
        .alias("n"),
    )
    exploded_chunks = stage(
        chunked_docs.withColumn("row", monotonically_increasing_id())
    ).select(
        "row",
        "doc_id",
        "text_sha256",
        posexplode_outer("chunks").alias("place", "chunk"),
    )
    suffix = coalesce(concat(lit("."), col("n").cast("string")), lit(""))
    identifier = concat(chunking.fingerprint(col("chunk")), suffix).alias("identifier")
    ordered_ids = sort_array(collect_list(struct("place", identifier)))["identifier"]
    return (
        lookup_join(exploded_chunks, colliding_chunks, ["chunk"], "left")
        .groupBy("row", "doc_id", "text_sha256")
        .agg(array_compact(ordered_ids).alias("recipe"))
        .drop("row")
    )

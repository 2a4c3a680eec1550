"""A positional inverted index of a corpus, stored as Parquet, for phrase and proximity search.

The index is partitioned by document. A *segment* covers a few megabytes of whole documents and has
one row per term, with the term's positions. This bounds the posting list size even for the most
frequent terms, avoids a shuffle at build time, and lets a search shuffle only the posting lists of
its query terms.

Words are runs of digits, letters and non-ASCII characters, after lowercasing A-Z.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, posexplode, xxhash64

from heritor.llm.frames import lookup_join, stage_and_measure, text_or_empty
from heritor.llm.postings import Matches, Postings
from heritor.llm.ragged import lengths_to_offsets, to_list_array, split_batches_by_bytes
from heritor.llm.words import LOWER_ALPHANUMERIC_MASK, Words, split_words
from heritor.scratch import stage

# Sentinel term for the row holding a segment's document ids and offsets. Real words are never empty.
DOCUMENTS_TERM = ""


def tokenise_for_index(texts: pa.Array) -> Words:
    """Lowercase and tokenise documents or queries into index terms."""
    return split_words(pc.ascii_lower(texts), LOWER_ALPHANUMERIC_MASK)


class PhraseIndex:
    """A persisted phrase index. ``segment`` and ``slot`` identify each indexed row."""

    def __init__(self, spark: SparkSession, path: str):
        self.postings = spark.read.parquet(path)

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = 8 << 20
    ) -> "PhraseIndex":
        """Index every word of ``docs`` and write the index to a new directory.

        ``doc_id`` may have any type. Null and empty texts have no words. A text is never split
        across segments, regardless of length. Rows with null or duplicate ids are indexed
        separately, and other columns are ignored.
        """
        texts_df = docs.select("doc_id", text_or_empty())

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_segment_id = TaskContext.get().partitionId() << 32
            for segment_id, batch in enumerate(
                split_batches_by_bytes(batches, "text", segment_bytes), first_segment_id
            ):
                yield from _build_segment_rows(segment_id, batch)

        doc_id_type = texts_df.schema["doc_id"].dataType.simpleString()
        schema = f"segment long, term string, positions array<int>, doc_ids array<{doc_id_type}>"
        texts_df.mapInArrow(index_partition, schema).write.parquet(
            path, compression="zstd"
        )
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return the ``segment``, ``slot``, ``doc_id`` and ``n_words`` of each indexed row."""
        doc_lengths_sql = "transform(doc_ids, (id, i) -> struct(id, positions[i + 1] - positions[i] AS n))"
        return (
            self.postings.where(col("term") == DOCUMENTS_TERM)
            .select("segment", posexplode(expr(doc_lengths_sql)).alias("slot", "doc"))
            .selectExpr("segment", "bigint(slot)", "doc.id", "bigint(doc.n)")
            .toDF("segment", "slot", "doc_id", "n_words")
        )

    def search(
        self, queries: DataFrame, window: int, slop: int = 0, block_bytes: int = 8 << 20
    ) -> DataFrame:
        """Find every occurrence of ``window`` consecutive words from ``queries`` (``query_id, text``).

        A shorter query is a single window, and a query without words matches nothing. A window's
        words must appear in order, with at most ``slop`` other words between them in total.

        Each row has the document's ``segment, slot, doc_id``, the window's ``query_id, offset``, the
        word positions ``start`` and ``end`` (exclusive) of the shortest match from that start, and
        its number of ``gaps``, which is 0 for an exact phrase. Queries are broadcast in blocks of
        about ``block_bytes``, with one index scan per block.
        """
        if window < 1 or slop < 0:
            raise ValueError(
                "The window must be positive, and the slop must not be negative"
            )
        staged_queries = stage_and_measure(
            queries.select("query_id", text_or_empty()).distinct()
        )
        n_blocks = max(1, math.ceil(staged_queries.n_bytes / block_bytes))
        block_col = pmod(xxhash64("query_id", "text"), lit(n_blocks))
        blocks = (
            staged_queries.table.where(block_col == block_id)
            for block_id in range(n_blocks)
        )
        return reduce(
            DataFrame.union,
            [self._search_block(block, window, slop) for block in blocks],
        )

    def _search_block(self, queries: DataFrame, window: int, slop: int) -> DataFrame:
        spark = queries.sparkSession
        query_ids, texts = (
            column.combine_chunks() for column in queries.toArrow().columns
        )
        words = tokenise_for_index(texts)
        terms = pa.concat_arrays(
            [pa.array([DOCUMENTS_TERM]), words.vocabulary.cast(pa.string())]
        )
        broadcast_queries = spark.sparkContext.broadcast((query_ids, tuple(words)))

        def search_segment(segment_rows: pa.Table) -> pa.Table:
            ids, word_fields = broadcast_queries.value
            return _search_segment(segment_rows, ids, Words(*word_fields), window, slop)

        doc_id_type = self.postings.schema[
            "doc_ids"
        ].dataType.elementType.simpleString()
        query_id_type = queries.schema["query_id"].dataType.simpleString()
        schema = (
            f"segment long, slot long, doc_id {doc_id_type}, query_id {query_id_type}, "
            "offset long, start long, end long, gaps long"
        )
        terms_df = spark.createDataFrame(pa.table({"term": terms}))
        postings_df = lookup_join(self.postings, terms_df, ["term"], "left_semi")
        matches_df = stage(
            postings_df.groupBy("segment").applyInArrow(search_segment, schema)
        )
        broadcast_queries.destroy()
        return matches_df


def _build_segment_rows(
    segment_id: int, docs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield a segment's document metadata row, followed by one posting list row per term."""
    words = tokenise_for_index(docs["text"])
    sorted_keys = np.sort(words.ids.astype(np.int64) << 32 | np.arange(len(words.ids)))
    posting_lists = to_list_array(
        sorted_keys.astype(np.int32), lengths_to_offsets(np.bincount(words.ids))
    )
    doc_offsets = to_list_array(
        words.bounds.astype(np.int32), np.array([0, len(docs) + 1])
    )
    doc_ids = to_list_array(docs["doc_id"], np.array([0, len(docs)]))
    for terms, positions, ids in (
        (pa.array([DOCUMENTS_TERM]), doc_offsets, doc_ids),
        (
            words.vocabulary.cast(pa.string()),
            posting_lists,
            pa.nulls(len(posting_lists), doc_ids.type),
        ),
    ):
        columns = [pa.repeat(segment_id, len(terms)), terms, positions, ids]
        yield pa.record_batch(columns, ["segment", "term", "positions", "doc_ids"])


def _search_segment(
    segment_rows: pa.Table, query_ids: pa.Array, queries: Words, window: int, slop: int
) -> pa.Table:
    """Search one segment, dropping matches that cross a document boundary."""
    doc_metadata = segment_rows.filter(pc.equal(segment_rows["term"], DOCUMENTS_TERM))
    doc_offsets = doc_metadata["positions"][0].values.to_numpy()
    postings = Postings(
        segment_rows["term"].combine_chunks(),
        segment_rows["positions"].combine_chunks(),
    )
    empty_matches = np.zeros((len(Matches._fields), 0), np.int64)
    matches = Matches(
        *np.concatenate(
            [empty_matches, *postings.search(queries, window, slop)], axis=1
        )
    )
    slot = np.searchsorted(doc_offsets, matches.start, "right") - 1
    columns = {
        "segment": pa.repeat(segment_rows["segment"][0], len(slot)),
        "slot": slot,
        "doc_id": doc_metadata["doc_ids"][0].values.take(slot),
        "query_id": query_ids.take(matches.query),
        "offset": matches.offset,
        "start": matches.start - doc_offsets[slot],
        "end": matches.end - doc_offsets[slot],
        "gaps": matches.gaps,
    }
    return pa.table(columns).filter(matches.end <= doc_offsets[slot + 1])

"""Format conversations with typed content parts as training text, with loss spans and attachments.

Messages are rows of ``conv_id, turn, role, parts``. Each part has a ``type`` (``text``, ``image``,
``audio`` or ``document``) and whichever other ``PART_FIELDS`` apply to that type.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    floor,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from heritor.llm.chat_template import (
    PLACEHOLDER_PATTERN,
    AttachmentCosts,
    PartFlattener,
    parse_turns,
    unescape,
)
from heritor.llm.frames import (
    lookup_join,
    stage_and_measure,
    null_safe_key,
    text_or_empty,
)
from heritor.llm.ragged import lengths_to_offsets
from heritor.llm.tokenizing import SharedTokenizer
from heritor.operators.ordering import assign_site_ids, with_rank

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "long",
    "height": "long",
    "seconds": "double",
    "pages": "long",
}
FORMATTED_SCHEMA = (
    "conv_id long, segment long, n_segments long, n_turns long, formatted string, "
    "loss_spans array<struct<start: long, end: long>>, "
    "attachments array<struct<kind: string, uri: string, start: long, n_tokens: long>>, "
    "n_tokens long"
)
AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_attachments long, n_tokens long"
)
TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "parts"]
ROWS_PER_BATCH = 256
CHARACTERS_PER_BATCH = 1 << 20


def wrap_text_as_parts(messages: DataFrame) -> DataFrame:
    """Convert each message's plain ``text`` column to a single-element ``parts`` array."""
    part = struct(lit("text").alias("type"), text_or_empty())
    return messages.select("conv_id", "turn", "role", array(part).alias("parts"))


def format_conversations(
    messages: DataFrame,
    tokenizer_path: str,
    trained_roles: Sequence[str] = ("assistant",),
    costs: AttachmentCosts = AttachmentCosts(),
    segment_turns: int = 1024,
    segment_bytes: int = 8 << 20,
) -> DataFrame:
    """Render each conversation as ``formatted`` text, returning rows of ``FORMATTED_SCHEMA``.

    ``n_tokens`` includes both text and attachment tokens. A conversation with more than
    ``segment_turns`` turns or ``segment_bytes`` bytes is split across tasks into numbered segments
    within both limits; offsets are relative to the start of the segment. Turns are never split, so
    an oversized turn becomes its own segment.

    Turns are sorted by number (nulls last), then by role and content. Duplicate rows are kept. A
    null role, text or list of parts is treated as empty, a part without a type as text, and a part
    of unknown type as a document. Text is never truncated. Rows with a null ``conv_id`` form one
    conversation. Extra columns are ignored, and empty input produces no rows.
    """
    tokenizer = SharedTokenizer(messages.sparkSession, tokenizer_path)
    schema = to_arrow_schema(StructType.fromDDL(FORMATTED_SCHEMA))

    def flatten_segment(segment: dict) -> dict:
        visitor = PartFlattener(trained_roles, costs)
        for turn in segment["turns"]:
            visitor.visit_turn(turn["role"], turn["parts"])
        return segment | {
            "n_turns": len(segment["turns"]),
            "formatted": visitor.formatted,
            "loss_spans": visitor.loss_spans,
            "attachments": visitor.attachments,
        }

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _batch_by_length(map(flatten_segment, _iter_rows(batches))):
            texts = pa.array(
                [PLACEHOLDER_PATTERN.split(row["formatted"]) for row in rows]
            )
            _, offsets = tokenizer.encode(texts.flatten())
            for row, n_text_tokens in zip(
                rows, np.diff(offsets[lengths_to_offsets(texts.value_lengths())])
            ):
                row["n_tokens"] = n_text_tokens + sum(
                    part["n_tokens"] for part in row["attachments"]
                )
            yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        _assign_segments(_normalise_turns(messages), segment_turns, segment_bytes)
        .groupBy("conv_id", "segment", "n_segments")
        .agg(sort_array(collect_list(struct(*TURN_SORT_COLUMNS))).alias("turns"))
        .mapInArrow(format_partition, FORMATTED_SCHEMA)
    )


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and hash their turns and the text in their loss spans.

    ``turns_sha256`` covers each role and text, each followed by a newline. Hashing is
    order-dependent, so the segments of a long conversation are streamed through one task, a batch
    at a time. Single-segment conversations need no shuffle. ``formatted`` is scanned twice.
    """
    schema = to_arrow_schema(StructType.fromDDL(AUDIT_SCHEMA))

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            _iter_rows(batches), key=lambda segment: segment["conv_id"]
        )
        audits = (
            {"conv_id": conv_id} | _compute_digests(rows)
            for conv_id, rows in conversations
        )
        for rows in batched(audits, ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows), schema)

    unsplit_df = formatted.where("n_segments = 1")
    split_df = formatted.where("n_segments > 1").repartition("conv_id")
    sorted_df = split_df.sortWithinPartitions("conv_id", "segment")
    return unsplit_df.mapInArrow(audit_partition, AUDIT_SCHEMA).union(
        sorted_df.mapInArrow(audit_partition, AUDIT_SCHEMA)
    )


def _normalise_turns(messages: DataFrame) -> DataFrame:
    """Select and cast the message columns, filling missing part fields with nulls."""
    input_fields = messages.select("parts").schema[0].dataType.elementType.names

    def normalise_part(part: Column) -> Column:
        fields = (
            (part[name] if name in input_fields else lit(None))
            .cast(data_type)
            .alias(name)
            for name, data_type in PART_FIELDS.items()
        )
        return struct(*fields)

    return messages.select(
        col("conv_id").cast("long").alias("conv_id"),
        isnull("turn").alias("unnumbered"),
        col("turn").cast("long").alias("turn"),
        col("role").cast("string").alias("role"),
        transform("parts", normalise_part).alias("parts"),
    ).withColumn("key", null_safe_key("conv_id"))


def _assign_segments(
    turns: DataFrame, segment_turns: int, segment_bytes: int
) -> DataFrame:
    """Add ``segment`` and ``n_segments``. Only the turns of long conversations are ranked."""
    default_columns = {
        "segment": lit(0).cast("long"),
        "n_segments": lit(1).cast("long"),
    }
    long_convs = stage_and_measure(
        _find_long_conversations(turns, segment_turns, segment_bytes)
    )
    if not long_convs.n_rows:
        return turns.withColumns(default_columns)
    numbered_turns = assign_site_ids(
        lookup_join(turns, long_convs, ["key"]), ["key", *TURN_SORT_COLUMNS]
    )
    split_df = with_rank(numbered_turns.table, ["key"]).select(
        *turns.columns,
        floor(col("rank") / col("per_segment")).alias("segment"),
        ceil(col("n_ranked") / col("per_segment")).alias("n_segments"),
    )
    return (
        lookup_join(turns, long_convs, ["key"], "left_anti")
        .withColumns(default_columns)
        .unionByName(split_df)
    )


def _find_long_conversations(
    turns: DataFrame, segment_turns: int, segment_bytes: int
) -> DataFrame:
    """Return the ``key`` and turn limit (``per_segment``) of each conversation that needs splitting."""
    turn_bytes = octet_length(concat_ws("", "role", "parts.text", "parts.uri"))
    safe_turn_limit = greatest(
        floor(try_divide(lit(segment_bytes), F.max(turn_bytes))), lit(1)
    )
    per_segment = least(
        when(F.sum(turn_bytes) > segment_bytes, safe_turn_limit), lit(segment_turns)
    )
    return (
        turns.groupBy("key")
        .agg(per_segment.alias("per_segment"), count("*").alias("n_turns"))
        .where("n_turns > per_segment")
        .drop("n_turns")
    )


def _batch_by_length(segments: Iterable[dict]) -> Iterator[list[dict]]:
    """Yield batches of formatted segments that exceed ``CHARACTERS_PER_BATCH`` by at most one segment."""
    batch, n_chars = [], 0
    for segment in segments:
        batch.append(segment)
        n_chars += len(segment["formatted"])
        if n_chars >= CHARACTERS_PER_BATCH:
            yield batch
            batch, n_chars = [], 0
    if batch:
        yield batch


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), ROWS_PER_BATCH):
            yield from batch.slice(offset, ROWS_PER_BATCH).to_pylist()


def _compute_digests(segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = Counter(loss_chars=0)
    for segment in segments:
        text = segment["formatted"]
        for role, texts in parse_turns(text):
            turns_hash.update(f"{role}\n{''.join(texts)}\n".encode())
            totals["n_turns"] += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(text[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(text)
        totals["n_attachments"] += len(segment["attachments"])
        totals["n_tokens"] += segment["n_tokens"]
    return {
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }

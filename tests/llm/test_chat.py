"""Round-trip tests for conversation formatting. All turns are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from heritor.llm.chat import (
    PART_FIELDS,
    wrap_text_as_parts,
    audit_conversations,
    format_conversations,
)
from heritor.llm.chat_template import (
    PLACEHOLDER_PATTERN,
    AttachmentCosts,
    PartFlattener,
    parse_turns,
    unescape,
)
from heritor.llm.queries import TOKENIZER
from heritor.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns

TEXT_TURN_SCHEMA = "conv_id long, turn long, role string, text string"
PART_FIELDS_DDL = ", ".join(
    f"{name}: {data_type}" for name, data_type in PART_FIELDS.items()
)
MULTIPART_TURN_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_FIELDS_DDL}>>"
)
FRAGMENTS = [
    *"\\#<|>: \n𝒸",
    "### ",
    "</turn>",
    "</tu",
    "rn>\n",
    "<|image|>",
    "assistant",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def formatted(messages_df, **options):
    return format_conversations(
        messages_df, resolve_tokenizer_path(TOKENIZER), **options
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@given(
    st.lists(
        st.tuples(ADVERSARIAL_TEXT | st.just("assistant"), st.lists(ADVERSARIAL_TEXT))
    )
)
def test_escapes_control_strings_in_text_and_roles(turns):
    visitor = PartFlattener(["assistant"], AttachmentCosts())
    for role, texts in turns:
        visitor.visit_turn(role, [{"type": "text", "text": text} for text in texts])
    rendered = visitor.formatted
    assert list(parse_turns(rendered)) == [
        (role, ["".join(texts)]) for role, texts in turns
    ]
    assert (
        rendered.count("###") == rendered.count("</turn>") == len(turns)
        and "<|" not in rendered
    )
    loss_texts = [
        unescape(rendered[span["start"] : span["end"]]) for span in visitor.loss_spans
    ]
    assert "".join(loss_texts) == "".join(
        "".join(t) for role, t in turns if role == "assistant"
    )


def test_typed_parts_become_ordered_placeholders(spark):
    question = [
        {"type": "text", "text": "Compare "},
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "b.wav", "seconds": 2.5},
        None,
        {"text": " <|image|>"},
        {"type": "document", "uri": "c.pdf", "pages": 3},
    ]
    answer = [
        {"type": "text", "text": "See"},
        {"type": "audio", "seconds": float("nan")},
        {"type": "video", "uri": "d.mp4"},
        {"type": "text", "text": "here"},
    ]
    messages_df = spark.createDataFrame(
        [(1, 1, "assistant", answer), (1, 0, "user", question)], MULTIPART_TURN_SCHEMA
    )
    (row,) = formatted(with_conflicting_columns(messages_df)).collect()
    assert row.formatted == (
        "### user: Compare <|image|><|audio|> <\\|image|><|document|></turn>\n"
        "### assistant: See<|audio|><|document|>here</turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "See",
        "here",
    ]
    assert [(part.uri, part.n_tokens) for part in row.attachments] == [
        ("a.png", 6),
        ("b.wav", 63),
        ("c.pdf", 768),
        (None, 256),
        ("d.mp4", 256),
    ]
    assert all(
        row.formatted.startswith(f"<|{a.kind}|>", a.start) for a in row.attachments
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    n_text_tokens = sum(
        len(tokenizer.encode(text)) for text in PLACEHOLDER_PATTERN.split(row.formatted)
    )
    assert row.n_tokens == n_text_tokens + 6 + 63 + 768 + 256 + 256


@pytest.mark.parametrize("segment_turns", [1024, 7])
def test_handles_edge_case_rows_and_skewed_conversation(
    spark, no_broadcast, segment_turns
):
    ordered_turns = {
        1: [
            (0, None, "x"),
            (0, "user", "a"),
            (0, "user", "a"),
            (0, "user", "b"),
            (None, "u", ""),
        ],
        2: [(-5, "assistant", None), (10**12, "assistant", LONG_TEXT + "\\")],
        None: [(turn // 9, "assistant", f"### {turn:03}") for turn in range(100)],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in ordered_turns.items()
        for turn in reversed(turns)
    ]
    messages_df = with_conflicting_columns(
        spark.createDataFrame(rows, TEXT_TURN_SCHEMA)
    )
    segments_df = formatted(
        wrap_text_as_parts(messages_df), segment_turns=segment_turns
    )
    assert max(row.n_turns for row in segments_df.collect()) == min(segment_turns, 100)
    audits = audit_conversations(segments_df).collect()
    assert len(audits) == len(ordered_turns)
    for audit in audits:
        turns = [
            (role or "", text or "") for _, role, text in ordered_turns[audit.conv_id]
        ]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert audit[1:5] == (
            len(turns),
            sha256(full_text),
            len(loss_text),
            sha256(loss_text),
        )


def test_segments_conversations_by_byte_size(spark):
    turn_sizes = {1: [300] * 10, 2: [5, 5000, 5], 3: [900, 5, 5], 4: [5000]}
    rows = [
        (conv_id, turn, "user", "x" * n)
        for conv_id in turn_sizes
        for turn, n in enumerate(turn_sizes[conv_id])
    ]
    messages_df = wrap_text_as_parts(
        spark.createDataFrame([*rows, (5, 0, None, None)], TEXT_TURN_SCHEMA)
    )
    segments_df = formatted(messages_df, segment_bytes=1000)
    turn_counts = (
        segments_df.orderBy("segment").toPandas().groupby("conv_id").n_turns.agg(list)
    )
    assert turn_counts.to_dict() == {
        1: [3, 3, 3, 1],
        2: [1, 1, 1],
        3: [3],
        4: [1],
        5: [1],
    }
    split_audits, unsplit_audits = (
        audit_conversations(df).collect()
        for df in (segments_df, formatted(messages_df))
    )
    assert sorted(split_audits) == sorted(unsplit_audits)


def test_handles_null_parts_and_empty_input(spark):
    (row,) = formatted(
        spark.createDataFrame([(1, 0, "user", None)], MULTIPART_TURN_SCHEMA)
    ).collect()
    assert row.formatted == "### user: </turn>\n"
    assert (
        audit_conversations(
            formatted(spark.createDataFrame([], MULTIPART_TURN_SCHEMA))
        ).count()
        == 0
    )

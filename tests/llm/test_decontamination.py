"""Tests for decontamination, checking the positional index against a brute-force scan."""

import random

import pytest

from heritor.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    measure_contamination,
)
from heritor.llm.phrase_index import PhraseIndex
from heritor.llm.queries import benchmark_contamination
from heritor.llm.queries_sql import BENCHMARK_CONTAMINATION_SQL
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows


def create_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def brute_force_matches(docs, queries, window, slop):
    for doc_id, words in enumerate(docs):
        for query_id, query in enumerate(queries):
            for offset in range(max(1, len(query) - window + 1) if query else 0):
                first, *rest = phrase = query[offset : offset + window]
                for start in (pos for pos, word in enumerate(words) if word == first):
                    remaining_words = iter(enumerate(words[start + 1 :], start + 1))
                    positions = [
                        next((pos for pos, w in remaining_words if w == term), None)
                        for term in rest
                    ]
                    end = None if None in positions else [start, *positions][-1] + 1
                    if end and end - start - len(phrase) <= slop:
                        yield doc_id, query_id, offset, start, end, end - start - len(
                            phrase
                        )


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_match_brute_force(spark, tmp_path, slop):
    rng = random.Random(slop)
    docs, queries = (
        [
            rng.choices("abcde", [16, 8, 4, 2, 1], k=rng.randrange(length_limit))
            for _ in range(n)
        ]
        for n, length_limit in ((40, 50), (25, 9))
    )
    docs_df = documents(spark, list(enumerate(map(" ".join, docs))))
    index = PhraseIndex.build(docs_df, str(tmp_path / "index"), segment_bytes=400)
    queries_df = spark.createDataFrame(
        list(enumerate(map(", ".join, queries))), ["query_id", "text"]
    )
    matches_df = index.search(queries_df, window=4, slop=slop, block_bytes=600).drop(
        "segment", "slot"
    )
    assert collect_sorted_rows(matches_df) == sorted(
        brute_force_matches(docs, queries, 4, slop)
    )


def test_matches_reference_sql_on_sample_corpus(spark, sample):
    expected = run_sql(sample.path, BENCHMARK_CONTAMINATION_SQL)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_contamination(spark, sample.path), expected)


def test_contamination_rule_boundary_conditions(spark, tmp_path):
    item_words = [f"q{i}" for i in range(14)]
    texts = [
        "-".join(item_words[:13]).upper() + " " + generate_text(247, 1),
        " ".join(item_words[:13]) + " " + generate_text(248, 1),
        " ".join(item_words[:12]),
        " ".join(item_words + item_words[1:]),
        " ".join([*item_words[:6], "um", *item_words[6:13]]),
        "CAFÉ crème, cafÉ Crème! café crème",
    ]
    index = PhraseIndex.build(
        documents(spark, list(enumerate(texts))), str(tmp_path / "index")
    )
    benchmark_df = create_benchmark_df(
        spark,
        [(1, " ".join(item_words)), (2, "CafÉ crème"), (3, " ".join(item_words[1:]))],
    )
    assert collect_sorted_rows(measure_contamination(index, benchmark_df)) == [
        (0, 260, 13, [1], True),
        (1, 261, 13, [1], False),
        (2, 12, 0, [], False),
        (3, 27, 27, [1, 3], True),
        (4, 14, 0, [], False),
        (5, 6, 4, [2], True),
    ]
    slop_report_df = measure_contamination(
        index, benchmark_df, ContaminationRule(slop=1)
    )
    assert collect_sorted_rows(slop_report_df)[4] == (4, 14, 14, [1], True)


def test_handles_edge_case_rows(spark, no_broadcast, tmp_path):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    suffix = " ".join(LONG_TEXT.split()[-12:]) + " tail"
    rows = [
        (1, None),
        (2, "?!"),
        (None, generate_text(30, 1)),
        *[(3, generate_text(40, 3))] * 2,
        (4, suffix),
    ]
    benchmark_df = with_conflicting_columns(create_benchmark_df(spark, rows))
    report_df = measure_contamination(
        PhraseIndex.build(docs_df, str(tmp_path / "index")), benchmark_df
    )
    assert report_df.count() == len(EDGE_CASE_ROWS)
    assert collect_sorted_rows(report_df.where("n_hit > 0")) == [
        *[(5, 40, 40, [3], True)] * 2,
        (8, 120_001, 13, [4], False),
        (None, 30, 30, [], True),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert_extra_columns_preserved(clean_df, docs_df)
    expected_df = documents(
        spark, [row for i, row in enumerate(EDGE_CASE_ROWS) if i not in (3, 6, 7)]
    )
    assert collect_sorted_rows(
        clean_df.select(*expected_df.columns)
    ) == collect_sorted_rows(expected_df)


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            documents(spark, []), create_benchmark_df(spark, [(1, "a")])
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, "a")]), create_benchmark_df(spark, [])
        ).count()
        == 1
    )

"""Test prefiltered joins against plain joins when the filter can be broadcast but its digests cannot."""

import pytest
from pyspark.sql.functions import expr

from heritor.llm import screening
from heritor.llm.frames import stage_and_measure, text_digest
from heritor.llm.screening import prefilter_by_digest, prefiltered_join
from heritor.operators.measuring import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import assert_no_python_udfs, get_executed_plan
from tests.support.compare import collect_sorted_rows

N_ROWS, STEP = 30_000, 20


@pytest.fixture(autouse=True)
def small_broadcasts(configure):
    configure(
        {BROADCAST_LIMIT_SETTING: "20000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


def create_digest_df(spark, step=1, text="string(id)"):
    return (
        spark.range(0, N_ROWS, step)
        .withColumn("text", expr(text))
        .select("id", text_digest())
    )


def test_prefilter_keeps_all_matches_with_few_false_positives_and_no_shuffle(spark):
    lookup = stage_and_measure(create_digest_df(spark, STEP))
    assert not lookup.select("digest").can_broadcast()
    candidates_df = prefilter_by_digest(create_digest_df(spark), lookup)
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert candidate_ids >= set(range(0, N_ROWS, STEP))
    assert len(candidate_ids) < N_ROWS / STEP + 0.02 * N_ROWS
    assert "hashpartitioning" not in get_executed_plan(candidates_df)
    assert_no_python_udfs(candidates_df)


@pytest.mark.parametrize("how", ["left", "left_anti"])
@pytest.mark.parametrize("max_words", [screening.MAX_WORDS, 50, 1])
def test_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, how, max_words
):
    monkeypatch.setattr(screening, "MAX_WORDS", max_words)
    text_with_duplicates_and_nulls = (
        "CASE WHEN id % 3 = 0 THEN '0' WHEN id % 7 > 0 THEN string(id) END"
    )
    left_df = create_digest_df(spark, text=text_with_duplicates_and_nulls)
    right_df = create_digest_df(spark, STEP).withColumnRenamed("id", "value")
    actual_df = prefiltered_join(left_df, right_df, how)
    expected_df = left_df.join(right_df, "digest", how)
    assert collect_sorted_rows(actual_df.drop("digest")) == collect_sorted_rows(
        expected_df.drop("digest")
    )


def test_anti_join_with_empty_right_side_keeps_all_rows(spark, no_broadcast):
    df = create_digest_df(spark)
    assert (
        prefiltered_join(df, df.select("digest").limit(0), "left_anti").count()
        == N_ROWS
    )

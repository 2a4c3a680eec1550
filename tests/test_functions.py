"""Test column expressions against values computed by hand or with the standard library."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, lower, upper

from heritor.functions.normal import normal_sf
from heritor.functions.paths import (
    dataset_study,
    escape_name,
    sumstats_study,
    unescape_name,
)
from heritor.functions.variants import variant_key
from heritor.operators.munging import p_to_z, apply_effect_sign
from tests.support import dense

fast_hypothesis_settings = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


def evaluate(spark, rows, schema, column) -> list:
    return [
        row[0] for row in spark.createDataFrame(rows, schema).select(column).collect()
    ]


def compute_z_scores(spark, p_values) -> list:
    df = spark.createDataFrame([(p,) for p in p_values], "p double")
    return [row.z for row in p_to_z(df).collect()]


def test_p_to_z_is_accurate_across_full_p_range(spark):
    p_values = [
        *np.linspace(0.001, 1, 1000).tolist(),
        *(10.0**-k for k in range(308)),
        1 - 1e-12,
    ]
    assert compute_z_scores(spark, p_values) == pytest.approx(
        list(map(dense.z_of, p_values)), rel=1e-13
    )
    assert compute_z_scores(spark, [5e-324]) == pytest.approx([38.485408], abs=1e-6)


def test_p_to_z_returns_null_for_invalid_p(spark):
    assert (
        compute_z_scores(spark, [0.0, -0.1, 1.5, math.nan, math.inf, None])
        == [None] * 6
    )


def test_apply_effect_sign_never_returns_negative_zero(spark):
    rows = [(0.0, -1.0), (2.0, -1.0), (2.0, 0.0), (2.0, None), (2.0, math.nan)]
    signed_z = evaluate(
        spark, rows, "z double, b double", apply_effect_sign(col("z"), col("b"))
    )
    assert list(map(str, signed_z)) == ["0.0", "-2.0", "2.0", "2.0", "2.0"]


def test_normal_sf_preserves_relative_precision(spark):
    z_scores = np.linspace(-8, 37, 901).tolist()
    tail_probs = evaluate(
        spark, [(z,) for z in z_scores], "z double", normal_sf(col("z"))
    )
    assert tail_probs == pytest.approx(
        list(map(dense.tail_of, z_scores)), rel=1e-11, abs=0
    )


def test_variant_key(spark):
    expected_keys = {
        ("1", 200, "t", "c"): "1_200_C_T",
        ("2", 100, "AT", "A"): "2_100_A_AT",
        ("chr1", 5, "A ", "A"): "chr1_5_A_A ",
        ("1", 100, "A", None): None,
        ("1", None, "A", "G"): None,
        (None, 100, "A", "G"): None,
    }
    schema = "chrom string, pos bigint, ref string, alt string"
    assert evaluate(spark, list(expected_keys), schema, variant_key()) == list(
        expected_keys.values()
    )


@fast_hypothesis_settings
@given(st.lists(st.tuples(st.text("ACGTacgt"), st.text("ACGTacgt")), min_size=1))
def test_variant_key_ignores_allele_order_and_case(spark, pairs):
    locus = lit("1"), lit(7)
    keys_match = variant_key(*locus, "a", "b") == variant_key(
        *locus, lower("b"), upper("a")
    )
    assert all(evaluate(spark, pairs, "a string, b string", keys_match))


@fast_hypothesis_settings
@given(st.lists(st.text(), min_size=1))
def test_escaped_name_round_trips_as_path_segment(spark, names):
    escaped = escape_name(col("name"))
    round_trip = array(escaped, unescape_name(escaped))
    segments, restored = zip(
        *evaluate(spark, [(name,) for name in names], "name string", round_trip)
    )
    assert list(restored) == names
    assert all(segment and "/" not in segment for segment in segments)


def test_extracts_study_id_from_path(spark):
    dataset_cases = {
        "/d/s1.parquet/": "s1",
        "s1.parquet": "s1",
        "/d/s.1.parquet/part-0.parquet": "s.1",
        "/d/s1.parquet.bak/": None,
        "/d/s1.PARQUET": None,
    }
    sumstats_cases = {
        "/d/s1.sumstats.gz": "s1",
        "/d/s%201.sumstats/part-0.tsv.gz": "s 1",
        "/all.sumstats/s1.sumstats.bz2": "s1",
        "/d/s1.txt": "s1.txt",
    }
    for cases, extract_study_id in (
        (dataset_cases, dataset_study),
        (sumstats_cases, sumstats_study),
    ):
        paths = [(path,) for path in cases]
        assert evaluate(spark, paths, "path string", extract_study_id("path")) == list(
            cases.values()
        )

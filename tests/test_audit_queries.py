"""Test sketches, pairwise study comparisons and rsID alias groups against exact results."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from heritor.operators import study_pairs
from heritor.plans import audits, quality
from heritor.plans.common_sql import KEYED_GWAS, RSID_PAIRS, VALID_SNPS, IS_VALID_P
from tests.support import dense
from tests.support.compare import assert_same_rows


def load_keyed_rows(catalogue) -> pd.DataFrame:
    return catalogue.frame(
        f"SELECT study_id, chrom, snpid FROM ({KEYED_GWAS})"
    ).dropna()


def test_approx_lambda_gc(spark, catalogue):
    p_values = catalogue.frame(f"FROM gwas WHERE {IS_VALID_P}").groupby("study_id").pval
    actual = quality.approx_lambda_gc(spark, catalogue.path).collect()
    assert sorted(row.study_id for row in actual) == sorted(p_values.groups)
    for row in actual:
        p = p_values.get_group(row.study_id)
        assert row.n_tests == len(p) and row.median_p in p.to_numpy()
        assert max(sum(p < row.median_p), sum(p > row.median_p)) <= 0.505 * len(p) + 1
        assert row.lambda_gc == pytest.approx(dense.z_of(row.median_p) ** 2 / 0.4549)


def test_approx_qq_quantiles(spark, catalogue):
    chisq_by_study = catalogue.frame(VALID_SNPS).groupby("study_id").chisq
    actual = (
        quality.approx_qq_quantiles(spark, catalogue.path)
        .toPandas()
        .sort_values("permille")
    )
    assert len(actual) == 7 * len(chisq_by_study)
    assert actual.groupby("study_id").observed_chisq.is_monotonic_increasing.all()
    for row in actual.itertuples():
        chisq = chisq_by_study.get_group(row.study_id)
        q = row.permille / 1000
        assert row.n_snps == len(chisq) and row.observed_chisq in chisq.to_numpy()
        assert sum(chisq < row.observed_chisq) <= (q + 0.0005) * len(chisq) + 1
        assert sum(chisq > row.observed_chisq) <= (1 - q + 0.0005) * len(chisq) + 1
        assert row.expected_chisq == pytest.approx(dense.z_of(1 - q) ** 2)


def test_approx_distinct_variants(spark, catalogue):
    rows = (
        load_keyed_rows(catalogue)
        .rename(columns={"study_id": "study"})
        .assign(all="all")
    )
    keys_by_group = {
        (grain, label): keys
        for grain in ("study", "chrom", "all")
        for label, keys in rows.groupby(grain).snpid
    }
    actual = audits.approx_distinct_variants(spark, catalogue.path).collect()
    assert sorted((row.grain, row.label) for row in actual) == sorted(keys_by_group)
    for row in actual:
        keys = keys_by_group[row.grain, row.label]
        assert row.n_rows == len(keys)
        assert row.n_variants == pytest.approx(keys.nunique(), rel=0.05, abs=3)


@pytest.mark.parametrize("studies_per_shard", [128, 5])
def test_approx_study_similarity(spark, catalogue, monkeypatch, studies_per_shard):
    monkeypatch.setattr(study_pairs, "STUDIES_PER_SHARD", studies_per_shard)
    variants = load_keyed_rows(catalogue).groupby("study_id").snpid.agg(set)
    actual = quality.approx_study_similarity(spark, catalogue.path).collect()
    assert sorted(row[:2] for row in actual) == list(combinations(variants.index, 2))
    errors = [
        abs(jaccard - len(variants[a] & variants[b]) / len(variants[a] | variants[b]))
        for a, b, jaccard in actual
    ]
    assert max(errors) <= 0.02


def test_approx_study_similarity_when_studies_exceed_sketch_size(spark):
    pos_ranges = {
        "a": (0, 100_000),
        "b": (50_000, 150_000),
        "c": (0, 20_000),
        "d": (200_000, 200_010),
    }
    gwas_df = spark.createDataFrame(
        [(name, *bounds) for name, bounds in pos_ranges.items()]
    ).selectExpr(
        "_1 AS study_id",
        "'1' AS chrom",
        "explode(sequence(_2, _3 - 1)) AS pos",
        "'A' AS ref",
        "'C' AS alt",
    )
    actual, actual_repartitioned = (
        {
            (a, b): jaccard
            for a, b, jaccard in study_pairs.approx_study_similarity(df).collect()
        }
        for df in (gwas_df, gwas_df.repartition(5))
    )
    disjoint = dict.fromkeys(combinations(pos_ranges, 2), 0.0)
    assert actual == pytest.approx(
        disjoint | {("a", "b"): 1 / 3, ("a", "c"): 0.2}, abs=0.02
    )
    assert actual == actual_repartitioned


@pytest.mark.parametrize("studies_per_shard", [128, 5])
def test_study_pair_overlap(spark, catalogue, monkeypatch, studies_per_shard):
    monkeypatch.setattr(study_pairs, "STUDIES_PER_SHARD", studies_per_shard)
    chisq = catalogue.frame(VALID_SNPS).pivot(
        index="snp", columns="study_id", values="chisq"
    )
    expected = []
    for a, b in combinations(sorted(chisq.columns), 2):
        intersection = chisq[[a, b]].dropna()
        union = chisq[[a, b]].dropna(how="all")
        if len(intersection):
            correlation = (
                np.corrcoef(intersection.T)[0, 1]
                if intersection.nunique().min() > 1
                else math.nan
            )
            expected.append(
                (a, b, len(intersection), len(intersection) / len(union), correlation)
            )
    columns = ["study_a", "study_b", "n_shared", "jaccard", "chisq_corr"]
    actual = quality.study_pair_overlap(spark, catalogue.path)
    assert_same_rows(actual, pd.DataFrame(expected, columns=columns))


def test_rsid_alias_groups(spark, catalogue):
    pairs = catalogue.frame(RSID_PAIRS)
    labels, rsids = pd.factorize(pairs.rs_id, sort=True)
    labels, previous_labels = pd.Series(labels), None
    while not labels.equals(previous_labels):
        previous_labels = labels
        labels = labels.groupby(pairs.snpid).transform("min")
        labels = labels.groupby(pairs.rs_id).transform("min")
    expected = pairs.assign(
        group_id=rsids[labels],
        n_rsids=pairs.groupby(labels).rs_id.transform("nunique"),
        n_variants=pairs.groupby(labels).snpid.transform("nunique"),
    )
    actual = audits.rsid_alias_groups(spark, catalogue.path)
    assert_same_rows(actual, expected.drop(columns="snpid").drop_duplicates())

"""Test the estimators on simulated studies with known true parameters."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from heritor.jobs.heritability import PanelTables, fit_annotations, fit_total
from heritor.operators.merging import merge_with_panel
from heritor.operators.munging import get_valid_snps
from heritor.operators.regression.correlation import genetic_correlation
from heritor.operators.regression.jackknife import annotation_estimates
from heritor.operators.regression.liability import to_liability_scale
from heritor.operators.regression.prediction import predict_chisq
from heritor.scratch import stage
from heritor.operators.study_pairs import study_pair_overlap
from tests.support import dense
from tests.support.compare import read_tsv, collect_sorted_rows

N_SNPS = 20_000
N = 50_000.0
M = {"base": 1e6, "coding": 2e5, "twin": 1e6}


@pytest.fixture(scope="module")
def snps() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    base = 1 + rng.gamma(2.0, 40.0, N_SNPS)
    return pd.DataFrame(
        {
            "snp": [f"rs{i}" for i in range(N_SNPS)],
            "chr": np.arange(N_SNPS, dtype=np.int32) * 22 // N_SNPS + 1,
            "bp": np.arange(N_SNPS),
            "base": base,
            "coding": rng.gamma(0.5, 20.0, N_SNPS),
            "twin": 2 * base,
        }
    )


@pytest.fixture(scope="module")
def tables(spark, snps) -> PanelTables:
    ld_scores = stage(spark.createDataFrame(snps))
    snp_counts = spark.createDataFrame(M.items(), "annot string, m double")
    return PanelTables(
        ld_scores, ld_scores.selectExpr("snp", "1 + base / 20 AS w_ld"), snp_counts
    )


def create_studies_df(spark, snps, **z_scores):
    rows = pd.concat(
        snps[["snp"]].assign(study_id=name, z=z) for name, z in z_scores.items()
    )
    return stage(spark.createDataFrame(rows.assign(n=N, a1="A", a2="G")))


def test_recovers_exact_h2_and_intercept_without_noise(spark, snps, tables):
    z = np.sqrt(1.1 + N * 0.3 * snps.base / M["base"])
    fit = fit_total(
        create_studies_df(spark, snps, plus=z, minus=-z), tables.build(["base"])
    )
    for row in fit.summary().collect():
        assert (row.h2, row.intercept, row.h2_se) == pytest.approx(
            (0.3, 1.1, 0), abs=1e-9
        )


def test_recovers_simulated_annotation_effects(spark, snps, tables):
    true_h2 = {"base": 0.2, "coding": 0.15}
    variance = 1.05 + N * sum(h2 * snps[name] / M[name] for name, h2 in true_h2.items())
    sumstats = create_studies_df(
        spark, snps, trait=np.random.default_rng(4).normal(0, np.sqrt(variance))
    )
    fit = fit_annotations(sumstats, tables.build(list(true_h2)))
    for row in annotation_estimates(fit.solutions).collect():
        assert row.h2_se < 0.02 and abs(row.h2 - true_h2[row.annot]) < 3 * row.h2_se


def test_collinear_annotations_return_nulls_and_log_warning(
    spark, snps, tables, caplog
):
    sumstats = create_studies_df(
        spark, snps, trait=np.random.default_rng(5).normal(size=N_SNPS)
    )
    fit = fit_annotations(sumstats, tables.build(["base", "twin"]))
    assert [row.tau for row in annotation_estimates(fit.solutions).collect()] == [
        None,
        None,
    ]
    assert "nearly collinear: trait" in caplog.text


def test_collinearity_report_lists_all_affected_studies(spark, snps, tables, tmp_path):
    z = {
        f"trait{seed:02}": np.random.default_rng(seed).normal(size=500)
        for seed in range(15)
    }
    sumstats = create_studies_df(spark, snps[:500], **z)
    fit_annotations(sumstats, tables.build(["base", "twin"]), reports=str(tmp_path))
    assert [line[0] for line in read_tsv(tmp_path / "collinear.tsv")[1]] == list(z)


def test_outlier_snp_affects_only_study_pairs_that_share_it(spark, snps, tables):
    z_std = np.sqrt(1 + N * 0.3 * snps.base[:3000].to_numpy() / M["base"])
    a, b, c = np.random.default_rng(7).normal(size=(3, 3000)) * z_std
    clean_df = create_studies_df(spark, snps[:3000], a=a, b=a + b, c=a + c)
    outlier_df = create_studies_df(
        spark, snps[3000:3002], a=np.array([1e80, 1]), c=np.array([1.0, 1])
    )
    combined_df = clean_df.union(
        outlier_df.withColumn("n", expr("if(study_id = 'a' AND z = 1, -n, n)"))
    )
    snp_list = combined_df.select("snp", "a1", "a2")
    panel = tables.build(["base"])

    before, after = (
        collect_sorted_rows(study_pair_overlap(get_valid_snps(df)))
        for df in (clean_df, combined_df)
    )
    assert [pair[-1] for pair in after] == pytest.approx(
        [before[0][-1], None, before[2][-1]]
    )
    before, after, capped = (
        sorted(genetic_correlation(df, snp_list, panel, chisq_max=cap).collect())
        for df, cap in ((clean_df, None), (combined_df, None), (combined_df, 1e9))
    )
    assert [pair.status for pair in after] == ["ok", "bad_values", "ok"]
    assert after[0].rg == pytest.approx(before[0].rg, rel=1e-9)
    assert [pair.n_capped_a for pair in after + capped] == [0, 0, 0, 1, 1, 0]


def test_genetic_correlation(spark, snps, tables):
    rng = np.random.default_rng(6)
    effect_std = np.sqrt(N * 0.3 * snps.base.to_numpy() / M["base"])
    shared_effect, effect_b, effect_c = rng.normal(size=(3, N_SNPS)) * effect_std
    shared_noise, noise_b = rng.normal(size=(2, N_SNPS))
    z = {
        "a": shared_effect + shared_noise,
        "b": -0.6 * shared_effect + 0.8 * effect_b + noise_b,
        "c": effect_c + shared_noise,
    }
    sumstats = create_studies_df(
        spark, snps, **z, unsigned=np.abs(z["a"]), flipped=-z["b"]
    ).selectExpr(
        "* EXCEPT (a1, a2)",
        "if(study_id = 'flipped', a2, a1) AS a1",
        "if(study_id = 'flipped', a1, a2) AS a2",
    )
    snp_list = tables.ld_scores.selectExpr("snp", "'A' AS a1", "'G' AS a2")
    pairs = genetic_correlation(sumstats, snp_list, tables.build(["base"])).collect()
    pairs = {(row.study_a, row.study_b): row for row in pairs}

    correlated = pairs["a", "b"]
    overlapping = pairs["a", "c"]
    assert correlated.rg_se < 0.05 and abs(correlated.rg + 0.6) < 3 * correlated.rg_se
    assert abs(overlapping.rg) < 3 * overlapping.rg_se
    assert overlapping.intercept == pytest.approx(1, abs=3 * overlapping.intercept_se)
    assert pairs["a", "flipped"].rg == pytest.approx(correlated.rg)
    assert pairs["b", "flipped"].rg == pytest.approx(1)
    assert (pairs["a", "unsigned"].status, pairs["a", "unsigned"].rg) == (
        "unsigned",
        None,
    )

    problem_a, problem_b = (
        dense.RegressionProblem(
            snps.assign(n=N, chisq=z[s] ** 2, w_ld=1 + snps.base / 20), pd.Series(M)[:1]
        )
        for s in "ab"
    )
    weights = np.sqrt(
        np.prod(
            [p.last_weights(p.y < 80, None, 1) for p in (problem_a, problem_b)], axis=0
        )
    )

    def compute_rg(mask: np.ndarray) -> float:
        h2_a, h2_b, gencov = (
            dense.solve(problem_a.x[mask], y[mask], weights[mask])[1]
            for y in (problem_a.y, problem_b.y, z["a"] * z["b"])
        )
        return gencov / np.sqrt(h2_a * h2_b)

    block_ids = dense.assign_blocks(N_SNPS, 200)
    expected = dense.estimate_with_se(
        "rg", np.array([compute_rg(block_ids != b) for b in range(-1, 200)])
    )
    assert {"rg": correlated.rg, "rg_se": correlated.rg_se} == pytest.approx(expected)


def test_predictions_are_out_of_fold(spark, snps, tables):
    true_chisq = 1 + N * (
        0.05 * snps.base / M["base"] + 0.3 * snps.coding / M["coding"]
    )
    z = np.random.default_rng(8).normal(0, np.sqrt(true_chisq))
    sumstats = create_studies_df(
        spark, snps, original=z, altered=np.where(snps.chr % 2, z[::-1], z)
    )
    panel = tables.build(list(M))
    merged = merge_with_panel(sumstats, panel, ["chr"])
    predictions = predict_chisq(merged, panel, "base").toPandas()
    predicted = predictions.pivot(
        index="snp", columns="study_id", values="predicted"
    ).loc[snps.snp]

    odd_fold = predicted[snps.chr.to_numpy() % 2 == 1]
    np.testing.assert_allclose(odd_fold.altered, odd_fold.original, rtol=1e-9)
    assert (
        np.mean((predicted.original.to_numpy() - true_chisq) ** 2)
        < 0.05 * true_chisq.var()
    )


def test_liability_factors(spark):
    summary = spark.createDataFrame(
        [("a", 1.0, 0.1), ("b", 1.0, 0.1)], ["study_id", "h2", "h2_se"]
    )
    prevalence_rows = [("a", 0.5, 0.5), ("b", 0.5, 0.01)]
    prevalence = spark.createDataFrame(
        prevalence_rows, ["study_id", "samp_prev", "pop_prev"]
    )
    factors = dict(
        to_liability_scale(summary, prevalence)
        .select("study_id", "h2_scaled")
        .collect()
    )
    assert factors == pytest.approx({"a": np.pi / 2, "b": 0.551907})

"""Test total heritability estimates against dense reference fits."""

import math
from itertools import combinations, product
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from heritor.plans import heritability
from heritor.plans.common_sql import VALID_SNPS
from heritor.plans.ingestion_sql import PARSED_LINES
from heritor.plans.munging_sql import ALIGNED_ALLELES
from heritor.sources.sumstats import read_sumstats
from tests.support import dense
from tests.support.compare import assert_same_rows, list_output_names, read_tsv


def expected_summary(rows: pd.DataFrame, fit: dense.DenseFit) -> dict[str, float]:
    totals = fit.totals()
    mean_chisq = rows.chisq.mean()
    excess_chisq = mean_chisq - 1 if mean_chisq > 1 else math.nan
    return {
        "n_snp": len(rows),
        **totals,
        "mean_chisq": mean_chisq,
        "lambda_gc": rows.chisq.median() / 0.4549,
        "ratio": (totals["intercept"] - 1) / excess_chisq,
        "ratio_se": totals["intercept_se"] / excess_chisq,
    }


def test_uploaded_files_h2(spark, catalogue):
    lines = (
        catalogue.frame(PARSED_LINES)
        .dropna(subset=["snp", "z", "n"])
        .sort_values("line_no")
    )
    snps = lines.drop_duplicates(["file_name", "snp"]).rename(
        columns={"file_name": "study_id"}
    )
    expected = [
        {
            "file_name": name,
            **expected_summary(
                rows, dense.build_base_problem(catalogue, rows).two_step()
            ),
        }
        for name, rows in dense.merge(catalogue, snps).items()
    ]
    assert_same_rows(
        heritability.uploaded_files_h2(spark, catalogue.path), pd.DataFrame(expected)
    )


def test_estimate_h2(spark, catalogue, tmp_path, caplog):
    expected = [
        {
            "study_id": study,
            **expected_summary(rows, dense.two_step_fits(catalogue)[study]),
        }
        for study, rows in dense.studies(catalogue).items()
    ]
    summary_df = heritability.estimate_h2(spark, catalogue.path, str(tmp_path))
    assert_same_rows(summary_df, pd.DataFrame(expected))
    merged_counts = {row["study_id"]: row["n_snp"] for row in expected}
    studies = catalogue.frame("SELECT DISTINCT study_id FROM sumstats").study_id
    assert (
        len(list_output_names(tmp_path, ".summary"))
        == len(studies)
        > len(merged_counts)
    )
    _, warning_rows = read_tsv(tmp_path / "few_snps.tsv")
    assert warning_rows == sorted(
        [study, str(merged_counts.get(study, 0))] for study in studies
    )
    assert "Fewer than 200,000 SNPs" in caplog.text


def test_fit_free_intercept(spark, catalogue):
    expected = [
        {"study_id": study, "n_snp": len(rows)}
        | dense.build_base_problem(catalogue, rows).one_step().totals()
        for study, rows in dense.studies(catalogue).items()
    ]
    assert_same_rows(
        heritability.fit_free_intercept(spark, catalogue.path), pd.DataFrame(expected)
    )


@pytest.mark.parametrize("options", [{}, {"intercept": 1.25}], ids=["default", "given"])
def test_fit_fixed_intercept(spark, catalogue, options):
    expected = []
    for study, rows in dense.studies(catalogue).items():
        fit = dense.build_base_problem(catalogue, rows).one_step(
            held=options.get("intercept", 1.0)
        )
        h2 = dense.estimate_with_se("h2", fit.parts[:, 0]) if len(rows) > 1 else {}
        expected.append({"study_id": study, "n_snp": len(rows), **h2})
    actual = heritability.fit_fixed_intercept(spark, catalogue.path, **options)
    assert_same_rows(actual, pd.DataFrame(expected))


def test_fit_until_converged(spark, catalogue):
    def run_irls(problem: dense.RegressionProblem) -> dict:
        coefs = np.array([1.0, problem.start(problem.everything, 1.0)])
        for iteration in range(1, 26):
            previous_coefs = coefs
            coefs = problem.solve(problem.everything, problem.weights(*coefs))
            if np.isnan(coefs).any():
                return {"status": "singular"}
            if np.abs(coefs - previous_coefs).max() < 1e-6:
                intercept, h2 = coefs
                return {
                    "status": "converged",
                    "rounds": iteration,
                    "h2": h2,
                    "intercept": intercept,
                }
        return {"status": "unsettled"}

    expected = [
        {"study_id": study, **run_irls(dense.build_base_problem(catalogue, rows))}
        for study, rows in dense.studies(catalogue).items()
    ]
    assert_same_rows(
        heritability.fit_until_converged(spark, catalogue.path), pd.DataFrame(expected)
    )


def test_liability_scale_h2(spark, catalogue):
    fits = dense.two_step_fits(catalogue)
    expected = []
    prevalences = catalogue.frame("FROM prevalence").set_index("study_id").reindex(fits)
    for study, samp_prev, pop_prev in prevalences.itertuples():
        scale, factor = "invalid", math.nan
        if math.isnan(samp_prev) or math.isnan(pop_prev):
            scale, factor = "observed", 1.0
        elif 0 < samp_prev < 1 and 0 < pop_prev < 1:
            threshold_density = NormalDist().pdf(NormalDist().inv_cdf(1 - pop_prev))
            numerator = (pop_prev * (1 - pop_prev) / threshold_density) ** 2
            scale = "liability"
            factor = numerator / (samp_prev * (1 - samp_prev))
        h2, h2_se = (fits[study].totals()[name] for name in ("h2", "h2_se"))
        expected.append((study, h2, h2_se, scale, factor, h2 * factor, h2_se * factor))
    columns = [
        "study_id",
        "h2_observed",
        "h2_observed_se",
        "h2_scale",
        "factor",
        "h2",
        "h2_se",
    ]
    actual = heritability.liability_scale_h2(spark, catalogue.path)
    assert_same_rows(actual, pd.DataFrame(expected, columns=columns))


def test_h2_delete_values(spark, catalogue, tmp_path):
    fits = dense.two_step_fits(catalogue)
    expected = [
        (study, block, size, fit.parts[block + 1, 0], fit.intercept[block + 1])
        for study, fit in fits.items()
        for block, size in enumerate(fit.block_sizes)
    ]
    columns = ["study_id", "block", "n_omitted", "h2", "intercept"]
    actual = heritability.h2_delete_values(spark, catalogue.path, str(tmp_path))
    assert_same_rows(actual, pd.DataFrame(expected, columns=columns))
    assert len(list_output_names(tmp_path, ".delete")) == len(fits)


def test_h2_leave_chromosome_out(spark, catalogue):
    expected = []
    for study, rows in dense.studies(catalogue).items():
        h2_all = dense.two_step_fits(catalogue)[study].totals()["h2"]
        for chromosome in rows.chr.unique():
            remaining_rows = rows[rows.chr != chromosome]
            fit = (
                dense.build_base_problem(catalogue, remaining_rows)
                .two_step(n_blocks=1)
                .totals()
            )
            expected.append(
                (
                    study,
                    chromosome,
                    len(remaining_rows),
                    fit["h2"],
                    fit["intercept"],
                    h2_all,
                )
            )
    columns = ["study_id", "chr", "n_snp", "h2", "intercept", "h2_all"]
    actual = heritability.h2_leave_chromosome_out(spark, catalogue.path)
    assert_same_rows(actual, pd.DataFrame(expected, columns=columns))


def test_h2_by_chromosome(spark, catalogue):
    snp_counts = (
        catalogue.frame("FROM snp_counts WHERE annot = 'base'").set_index("chr").m
    )
    expected = []
    for study, rows in dense.studies(catalogue).items():
        intercept = dense.two_step_fits(catalogue)[study].intercept[0]
        for chromosome, chr_rows in rows.groupby("chr"):
            m = snp_counts[chromosome]
            fit = dense.RegressionProblem(chr_rows, pd.Series({"base": m})).one_step(
                intercept, n_blocks=20
            )
            expected.append(
                {"study_id": study, "chr": chromosome, "m": m}
                | {"n_snp": len(chr_rows), "intercept": intercept}
                | dense.estimate_with_se(
                    "h2", fit.parts[:, 0] if len(chr_rows) > 1 else np.array([math.nan])
                )
            )
    assert_same_rows(
        heritability.h2_by_chromosome(spark, catalogue.path), pd.DataFrame(expected)
    )


def test_h2_option_sweep(spark, catalogue):
    expected = [
        {"study_id": study, "cutoff": cutoff, "n_blocks": n_blocks}
        | {"n_step_one": (rows.chisq < cutoff).sum()}
        | dense.build_base_problem(catalogue, rows).two_step(cutoff, n_blocks).totals()
        for study, rows in dense.studies(catalogue).items()
        for cutoff, n_blocks in product((10, 30, 80), (20, 200, 1000))
    ]
    assert_same_rows(
        heritability.h2_option_sweep(spark, catalogue.path), pd.DataFrame(expected)
    )


def test_h2_without_top_loci(spark, catalogue):
    expected = []
    for study, rows in dense.studies(catalogue).items():
        hits = rows[rows.chisq >= 30]
        is_near_hit = np.zeros(len(rows), dtype=bool)
        for hit in hits.itertuples():
            is_near_hit |= (
                (rows.chr == hit.chr) & ((rows.bp - hit.bp).abs() <= 500_000)
            ).to_numpy()
        expected.append(
            {
                "study_id": study,
                "n_hits": len(hits),
                "n_removed": is_near_hit.sum(),
                "n_snp": sum(~is_near_hit),
            }
            | dense.build_base_problem(catalogue, rows[~is_near_hit])
            .one_step()
            .totals()
        )
    assert_same_rows(
        heritability.h2_without_top_loci(spark, catalogue.path), pd.DataFrame(expected)
    )


def test_intercept_corrected_z(spark, catalogue, tmp_path):
    snps = catalogue.frame(f"SELECT study_id, snp, z, n FROM ({VALID_SNPS})")
    intercepts = {
        study: fit.intercept[0] for study, fit in dense.two_step_fits(catalogue).items()
    }
    divisor = snps.study_id.map(intercepts).fillna(1).clip(lower=1)
    expected = snps.assign(divisor=divisor, z_corrected=snps.z / np.sqrt(divisor))
    assert_same_rows(
        heritability.intercept_corrected_z(spark, catalogue.path, str(tmp_path)),
        expected,
    )
    written_df = read_sumstats(spark, str(tmp_path), strict=True).select(*snps.columns)
    # In a munged file, "." marks a missing value and is read back as null.
    snp_ids = snps.snp.mask(snps.snp == ".")
    assert_same_rows(written_df, snps.assign(snp=snp_ids, z=expected.z_corrected))


def test_genetic_correlation_reports_every_study_pair(spark, catalogue):
    aligned = catalogue.frame(
        f"SELECT study_id, snp, aligned_z FROM ({ALIGNED_ALLELES})"
    ).dropna()
    studies = catalogue.frame(
        "SELECT study_id, count(a1) AS n_alleles FROM sumstats GROUP BY ALL"
    )
    snps = {study: set() for study in studies.study_id}
    for study, rows in dense.studies(catalogue).items():
        snps[study] = set(rows.merge(aligned, on=["study_id", "snp"]).snp)
    shared_counts = {
        (a, b): len(snps[a] & snps[b]) for a, b in combinations(sorted(snps), 2)
    }

    pairs = heritability.genetic_correlation(spark, catalogue.path).collect()
    assert (
        len(pairs) == len(shared_counts)
        and {pair[:2]: pair.n_snp for pair in pairs} == shared_counts
    )
    studies_without_alleles = set(studies.study_id[studies.n_alleles == 0])
    for pair in pairs:
        has_valid_rg = pair.rg_se is not None and abs(pair.rg) <= 1.25
        assert (pair.status == "ok") == has_valid_rg
        assert studies_without_alleles.isdisjoint(pair[:2]) or pair.status in (
            "unsigned",
            "no_alleles",
        )

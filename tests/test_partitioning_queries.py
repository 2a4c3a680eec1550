"""Test partitioned heritability queries against the dense reference implementation."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest

from heritor.plans import partitioning, regression_inputs
from tests.support import dense
from tests.support.compare import assert_same_rows, list_output_names, read_tsv
from tests.support.dense import CORE_ANNOTS


def expected_estimates(catalogue, annots) -> pd.DataFrame:
    return pd.DataFrame(
        {"study_id": study, "annot": annot}
        | dense.estimate_with_se("tau", h2 / m)
        | dense.estimate_with_se("h2", h2)
        for study, fit in dense.partitioned_fits(catalogue, annots).items()
        for (annot, m), h2 in zip(dense.sizes(catalogue, annots).items(), fit.parts.T)
    )


def expected_enrichments(catalogue) -> pd.DataFrame:
    """Compute enrichments by summing per-SNP heritability, without using an overlap matrix."""
    m, rows = dense.sizes(catalogue, CORE_ANNOTS), []
    annot_matrix = catalogue.frame("FROM snp_annotations")[m.index].to_numpy()
    for study, fit in dense.partitioned_fits(catalogue, CORE_ANNOTS).items():
        tau = fit.parts / m.to_numpy()
        snp_h2 = tau @ annot_matrix.T
        for index, annot in enumerate(m.index):
            in_annot = annot_matrix[:, index] == 1
            h2_in = snp_h2[:, in_annot].sum(axis=1)
            h2_out = snp_h2[:, ~in_annot].sum(axis=1)
            prop_h2, z = h2_in / (h2_in + h2_out), math.nan
            if not in_annot.all():
                diff = dense.estimate_with_se(
                    "d", h2_in / in_annot.sum() - h2_out / (~in_annot).sum()
                )
                z = diff["d"] / diff["d_se"]
            rows.append(
                {"study_id": study, "annot": annot, "prop_snps": in_annot.mean()}
                | dense.estimate_with_se("prop_h2", prop_h2)
                | dense.estimate_with_se("enrichment", prop_h2 / in_annot.mean())
                | {"enrichment_z": z, "enrichment_p": 2 * dense.tail_of(abs(z))}
                | dense.estimate_with_se("tau", tau[:, index])
            )
    return pd.DataFrame(rows)


def test_partitioned_h2(spark, catalogue, tmp_path, caplog):
    expected = expected_estimates(catalogue, CORE_ANNOTS)
    assert_same_rows(
        partitioning.partitioned_h2(spark, catalogue.path, str(tmp_path)), expected
    )
    assert len(list_output_names(tmp_path, ".estimates")) == expected.study_id.nunique()
    assert "never varies: flat" in caplog.text
    header, lines = read_tsv(tmp_path / "chisq_cap.tsv")
    capped_counts = {line[0]: int(line[header.index("n_capped")]) for line in lines}
    assert capped_counts == {
        study: (rows.chisq >= dense.default_chisq_cap(rows)).sum()
        for study, rows in dense.studies(catalogue).items()
    }


def test_full_panel_h2(spark, catalogue):
    assert_same_rows(
        partitioning.full_panel_h2(spark, catalogue.path),
        expected_estimates(catalogue, None),
    )


def test_partitioned_h2_summary(spark, catalogue):
    expected = []
    for study, rows in dense.get_chisq_filtered_studies(catalogue).items():
        totals = dense.partitioned_fits(catalogue, CORE_ANNOTS)[study].totals()
        mean_chisq = rows.chisq.mean()
        expected.append(
            {
                "study_id": study,
                "n_annot": len(dense.sizes(catalogue, CORE_ANNOTS)),
                "chisq_cap": dense.default_chisq_cap(dense.studies(catalogue)[study]),
                "n_snp": len(rows),
                **totals,
                "mean_chisq": mean_chisq,
                "lambda_gc": rows.chisq.median() / 0.4549,
                "ratio": (
                    (totals["intercept"] - 1) / (mean_chisq - 1)
                    if mean_chisq > 1
                    else math.nan
                ),
            }
        )
    actual = partitioning.partitioned_h2_summary(spark, catalogue.path)
    assert_same_rows(actual, pd.DataFrame(expected))


def test_partitioned_delete_values(spark, catalogue, tmp_path):
    fits = dense.partitioned_fits(catalogue, CORE_ANNOTS)
    expected = [
        {"study_id": study, "block": block, "annot": annot, "tau": h2 / m, "h2": h2}
        for study, fit in fits.items()
        for block, delete_values in enumerate(fit.parts[1:])
        for (annot, m), h2 in zip(
            dense.sizes(catalogue, CORE_ANNOTS).items(), delete_values
        )
    ]
    actual = partitioning.partitioned_delete_values(
        spark, catalogue.path, str(tmp_path)
    )
    assert_same_rows(actual, pd.DataFrame(expected))
    assert len(list_output_names(tmp_path, ".part_delete")) == len(fits)


def test_coefficient_covariance(spark, catalogue, tmp_path):
    m = dense.sizes(catalogue, CORE_ANNOTS)
    fits = dense.partitioned_fits(catalogue, CORE_ANNOTS)
    expected = []
    for study, fit in fits.items():
        covariance = (len(fit.block_sizes) - 1) * np.cov(fit.parts[1:].T, bias=True)
        for (i, j), value in zip(product(m.index, repeat=2), covariance.ravel()):
            expected.append((study, i, j, value / m[i] / m[j], value))
    columns = ["study_id", "annot_i", "annot_j", "cov_tau", "cov_h2"]
    actual = partitioning.coefficient_covariance(spark, catalogue.path, str(tmp_path))
    assert_same_rows(actual, pd.DataFrame(expected, columns=columns))
    assert len(list_output_names(tmp_path, ".cov")) == len(fits)


def test_overlap_enrichment(spark, catalogue, tmp_path):
    actual = partitioning.overlap_enrichment(
        spark, catalogue.path, str(tmp_path), coefficients=False
    )
    assert_same_rows(actual, expected_enrichments(catalogue))
    base_df = actual.where("annot = 'base' AND tau_se IS NOT NULL")
    base_stats = base_df.select(
        "prop_h2", "enrichment", "prop_h2_se", "enrichment_se", "enrichment_z"
    )
    assert set(base_stats.collect()) == {(1, 1, 0, 0, None)}
    assert read_tsv(next(tmp_path.glob("*.results")))[0] == actual.columns[1:-2]


def test_enrichment_across_studies(spark, catalogue):
    expected = []
    for annot, rows in (
        expected_enrichments(catalogue).query("enrichment_se > 0").groupby("annot")
    ):
        weights = rows.enrichment_se**-2
        mean = np.average(rows.enrichment, weights=weights)
        expected.append(
            {
                "annot": annot,
                "n_studies": len(rows),
                "enrichment": mean,
                "enrichment_se": weights.sum() ** -0.5,
                "heterogeneity_q": (weights * (rows.enrichment - mean) ** 2).sum(),
                "n_enriched": len(rows.query("enrichment > 1 and enrichment_p < 0.05")),
            }
        )
    actual = partitioning.enrichment_across_studies(spark, catalogue.path)
    assert_same_rows(actual, pd.DataFrame(expected))


def test_per_snp_h2(spark, catalogue, tmp_path):
    annotations = catalogue.frame("FROM snp_annotations").set_index("snp")
    expected = []
    for study, model in (
        expected_estimates(catalogue, CORE_ANNOTS)
        .dropna(subset="tau")
        .groupby("study_id")
    ):
        h2_by_snp = (annotations[model.annot] @ model.tau.to_numpy()).groupby("snp")
        snps = h2_by_snp.agg(n_rows="size", snp_h2="sum").reset_index()
        clipped_h2 = snps.snp_h2.clip(lower=0)
        snps.insert(0, "study_id", study)
        expected.append(snps.assign(prior=clipped_h2 / clipped_h2.sum()))
    assert_same_rows(
        partitioning.per_snp_h2(spark, catalogue.path, str(tmp_path)),
        pd.concat(expected),
    )
    assert len(list_output_names(tmp_path, ".snp_h2")) == len(expected)
    coefficients_df = spark.read.parquet(str(tmp_path / "coefficients.parquet"))
    assert_same_rows(coefficients_df, expected_estimates(catalogue, CORE_ANNOTS))


def test_tissue_scan(spark, catalogue):
    tissues = [
        name for name in dense.sizes(catalogue).index if name.startswith("tissue_")
    ]
    fits = [expected_estimates(catalogue, (*CORE_ANNOTS, tissue)) for tissue in tissues]
    scan = pd.concat(fits, ignore_index=True).rename(columns={"annot": "tissue"})
    scan = scan[scan.tissue.isin(tissues)].drop(columns=["h2", "h2_se"])
    z = scan.tau / scan.tau_se
    ranks = z.groupby(scan.study_id).rank(ascending=False, method="first")
    expected = scan.assign(z=z, p=z.map(dense.tail_of), tissue_rank=ranks)
    assert_same_rows(partitioning.tissue_scan(spark, catalogue.path), expected)


def test_nonnegative_h2_satisfies_kkt_conditions(spark, catalogue):
    """The loss gradient is zero for free coefficients and non-negative for those bound at zero."""
    m = dense.sizes(catalogue)
    studies = dense.get_chisq_filtered_studies(catalogue)
    actual = partitioning.nonnegative_h2(spark, catalogue.path).toPandas()
    assert len(actual) == len(studies) * len(m)
    for study, rows in studies.items():
        fitted = actual[actual.study_id == study].set_index("annot").loc[m.index]
        problem = dense.RegressionProblem(rows, m)
        weights = problem.last_weights(problem.everything, None, 1)
        if np.isnan(problem.solve(problem.everything, weights)).any():
            assert fitted[["h2", "h2_share", "intercept"]].isna().all(axis=None)
            continue
        h2 = fitted.h2.to_numpy()
        design = np.c_[np.ones(len(rows)), problem.x]
        residuals = problem.y - design @ np.r_[fitted.intercept.iloc[0], h2]
        neg_gradient = (
            design.T
            @ (weights * residuals)
            / (np.abs(design).T @ (weights * problem.y))
        )
        assert h2.min() >= 0 and neg_gradient.max() < 1e-8
        assert neg_gradient[np.r_[True, h2 > 0]] == pytest.approx(0, abs=1e-8)
        np.testing.assert_allclose(fitted.h2_share, fitted.h2 / fitted.h2.sum())


def test_holdout_model_comparison(spark, catalogue):
    models = {"base": ("base",), "core": CORE_ANNOTS, "full": None}
    expected = []
    for (study, rows), model in product(
        dense.get_chisq_filtered_studies(catalogue).items(), models
    ):
        m = dense.sizes(catalogue, models[model])
        for fold, is_test in (("odd", rows.chr % 2 == 1), ("even", rows.chr % 2 == 0)):
            if is_test.any():
                test = dense.RegressionProblem(rows[is_test], m)
                train = dense.RegressionProblem(rows[~is_test], m)
                coefs = train.solve(
                    train.everything, train.last_weights(train.everything, None, 1)
                )
                residuals = test.y - coefs[0] - test.x @ coefs[1:]
                error = np.average(residuals**2, weights=1 / np.maximum(test.w_ld, 1))
                expected.append(
                    (study, model, fold, sum(~is_test), sum(is_test), error)
                )
    columns = ["study_id", "model", "fold", "n_train", "n_test", "test_error"]
    actual = partitioning.holdout_model_comparison(spark, catalogue.path)
    assert_same_rows(actual, pd.DataFrame(expected, columns=columns))


def test_predictions_are_no_worse_than_linear_baseline(spark, catalogue):
    predictions = partitioning.predict_chisq(spark, catalogue.path).toPandas()
    assert np.isfinite(predictions.predicted).all()
    merged = pd.concat(dense.studies(catalogue).values()).query("chisq < 30")
    rows = merged.merge(predictions, on=["study_id", "snp", "chisq"], validate="1:1")
    assert len(rows) == len(merged) == len(predictions)
    assert ((rows.fold == "odd") == (rows.chr % 2 == 1)).all()

    model_error = baseline_error = 0.0
    for _, study in rows.assign(x=rows.n * rows.base, w=1 / rows.w_ld.clip(1)).groupby(
        "study_id"
    ):
        odd = study[study.fold == "odd"]
        even = study[study.fold == "even"]
        if min(len(odd), len(even)) >= 250:
            for test, train in ((odd, even), (even, odd)):
                coefs = np.polyfit(train.x, train.chisq, 1, w=np.sqrt(train.w))
                baseline_error += (
                    test.w * (test.chisq - np.polyval(coefs, test.x)) ** 2
                ).sum()
                model_error += (test.w * (test.chisq - test.predicted) ** 2).sum()
    assert 0 < model_error <= 1.005 * baseline_error


def test_ld_condition_number(spark, catalogue):
    expected = []
    for study, rows in dense.studies(catalogue).items():
        for panel, annots in (("core", CORE_ANNOTS), ("full", None)):
            scores = rows[dense.sizes(catalogue, annots).index].to_numpy()
            cond = (
                np.linalg.cond(scores) if len(scores) >= scores.shape[1] else math.inf
            )
            ill_conditioned = cond > 100_000
            expected.append(
                (
                    study,
                    panel,
                    *scores.shape,
                    math.nan if ill_conditioned else cond,
                    ill_conditioned,
                )
            )
    columns = [
        "study_id",
        "panel",
        "n_snp",
        "n_annot",
        "condition_number",
        "ill_conditioned",
    ]
    actual = regression_inputs.ld_condition_number(spark, catalogue.path)
    assert_same_rows(actual, pd.DataFrame(expected, columns=columns))


def test_annotation_overlap(spark, catalogue):
    in_annot = (
        catalogue.frame("SELECT * EXCLUDE (snp, chr, bp) FROM snp_annotations") == 1
    )
    expected = [
        (i, j, (in_annot[i] & in_annot[j]).sum(), len(in_annot))
        for i, j in product(in_annot, repeat=2)
    ]
    actual = regression_inputs.annotation_overlap(spark, catalogue.path)
    assert_same_rows(
        actual,
        pd.DataFrame(expected, columns=["annot_i", "annot_j", "n_shared", "m_tot"]),
    )

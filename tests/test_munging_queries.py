"""Test queries that derive Z-scores from p-values against Python's normal quantile function."""

import numpy as np
import pandas as pd

from heritor.plans import heritability, munging, quality
from heritor.plans.common_sql import MANIFEST_ENTRIES
from heritor.plans.conversion_sql import LISTED_EXPORTS
from heritor.sources.sumstats import read_sumstats
from tests.support import dense
from tests.support.compare import assert_same_rows, read_tsv


def expected_munged_rows(catalogue) -> pd.DataFrame:
    exports = catalogue.frame(LISTED_EXPORTS).sort_values(["p", "a1", "a2", "n"])
    deduped = exports.drop_duplicates(["study_id", "snp"])
    munged = deduped.assign(z=deduped.p.map(dense.z_of)).dropna(subset="z")
    return munged[["study_id", "snp", "z", "n", "a1", "a2"]]


def test_p_to_z(spark, catalogue):
    gwas = catalogue.frame(
        "SELECT study_id, chrom, pos, ref, alt, pval AS p, beta FROM gwas"
    )
    z = gwas.p.map(dense.z_of)
    expected = gwas.assign(z=z, signed_z=z.mask(gwas.beta < 0, -z), chisq=z**2)
    assert_same_rows(
        munging.p_to_z(spark, catalogue.path), expected.drop(columns="beta"), 1e-12
    )


def test_munge_studies_returns_and_writes_munged_rows(spark, catalogue, tmp_path):
    expected = expected_munged_rows(catalogue)
    assert_same_rows(
        munging.munge_studies(spark, catalogue.path, str(tmp_path)), expected, 1e-12
    )
    written = read_sumstats(spark, str(tmp_path), alleles=True, strict=True)
    assert_same_rows(written.drop("line_id"), expected, 1e-12)


def test_munge_qc_report(spark, catalogue, tmp_path):
    munged = expected_munged_rows(catalogue)
    expected = []
    for study, exports in catalogue.frame(LISTED_EXPORTS).groupby("study_id"):
        chisq = munged.z[munged.study_id == study] ** 2
        expected.append(
            {
                "study_id": study,
                "n_exported": len(exports),
                "n_duplicate": exports.snp.duplicated().sum(),
                "n_bad_p": exports.snp.nunique() - len(chisq),
                "n_snps": len(chisq),
                "mean_chisq": chisq.mean(),
                "lambda_gc": chisq.median() / 0.4549,
                "max_chisq": chisq.max(),
                "low_mean_warning": bool(chisq.mean() < 1.02) if len(chisq) else None,
            }
        )
    report = munging.munge_qc_report(spark, catalogue.path, str(tmp_path))
    assert_same_rows(report, pd.DataFrame(expected))
    header, lines = read_tsv(tmp_path / "munge_qc.tsv")
    assert (header, len(lines)) == (report.columns, len(expected))


def test_p_z_consistency(spark, catalogue):
    expected = []
    for study, rows in catalogue.frame("FROM gwas").groupby("study_id"):
        z_from_p = rows.pval.map(dense.z_of)
        testable = (
            z_from_p.notna()
            & np.isfinite(rows.beta)
            & np.isfinite(rows.se)
            & (rows.se > 0)
        )
        z_from_p = z_from_p[testable]
        z_from_effect = (rows.beta / rows.se).abs()[testable]
        expected.append(
            {
                "study_id": study,
                "n_rows": len(rows),
                "n_testable": testable.sum(),
                "n_discordant": ((z_from_p - z_from_effect).abs() > 0.1).sum(),
                "mean_chisq_p": (z_from_p**2).mean(),
                "mean_chisq_effect": (z_from_effect**2).mean(),
            }
        )
    assert_same_rows(
        quality.p_z_consistency(spark, catalogue.path), pd.DataFrame(expected)
    )


def test_raw_studies_to_h2(spark, catalogue, tmp_path):
    munged = expected_munged_rows(catalogue)
    merged = dense.merge(catalogue, munged)
    expected = []
    studies_sql = (
        f"SELECT study_id FROM gwas INTERSECT SELECT study_id FROM ({MANIFEST_ENTRIES})"
    )
    for study in catalogue.frame(studies_sql).study_id:
        row = {
            "study_id": study,
            "n_munged": (munged.study_id == study).sum(),
            "n_snp": 0,
        }
        if study in merged:
            rows = merged[study]
            fit = dense.build_base_problem(catalogue, rows).two_step()
            row |= {"n_snp": len(rows), "mean_chisq": rows.chisq.mean(), **fit.totals()}
        expected.append(row)
    estimates = heritability.raw_studies_to_h2(spark, catalogue.path, str(tmp_path))
    assert_same_rows(estimates, pd.DataFrame(expected))
    assert len(read_tsv(tmp_path / "estimates.tsv")[1]) == len(expected)
    assert len(list(tmp_path.glob("*.sumstats"))) == len(expected)

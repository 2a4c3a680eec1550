"""Test batched heritability requests against a reference that resolves and fits each separately."""

import math

import numpy as np
import pandas as pd

from heritor.operators import ordering
from heritor.operators.measuring import BROADCAST_LIMIT_SETTING
from heritor.operators.merging import merge_with_panel
from heritor.operators.regression.requests import build_request_rows, resolve_requests
from heritor.plans import heritability
from heritor.plans.common import load_varying_panel
from heritor.plans.regression_inputs_sql import SNPS_PER_STAGE
from heritor.scratch import checkpoint
from heritor.sources.tables import read_tables
from tests.support import dense
from tests.support.compare import assert_same_rows, list_output_names, read_tsv

SETTING_COLUMNS = [
    "estimator",
    "n_annot",
    "held_intercept",
    "cutoff",
    "chisq_cap",
    "n_snp",
    "blocks",
]
ESTIMATE_COLUMNS = ["h2", "h2_se", "intercept", "intercept_se"]


def first_non_missing(*values):
    return next((v for v in values if v is not None and not math.isnan(v)), None)


def compute_expected_outcome(catalogue, run: dict) -> dict:
    known_annots = catalogue.arrow(
        "SELECT * EXCLUDE (snp, chr, bp) FROM ld_scores LIMIT 0"
    ).column_names
    if not run["annots"] or not set(run["annots"]) <= set(known_annots):
        return {"status": "bad_annots"}
    m = dense.sizes(catalogue, tuple(dict.fromkeys(run["annots"])))
    if m.empty:
        return {"status": "no_variance"}
    fixed_intercept = (
        1.0 if run["no_intercept"] else first_non_missing(run["intercept_h2"])
    )
    estimator = (
        "partitioned"
        if len(m) > 1
        else "two_step" if fixed_intercept is None else "fixed"
    )
    n_blocks = first_non_missing(run["n_blocks"], 200)
    cutoff = first_non_missing(run["two_step"])
    if n_blocks < 2 or (cutoff is not None and estimator != "two_step"):
        return {"status": "bad_options"}
    rows = dense.studies(catalogue).get(run["study_id"])
    if rows is None:
        return {"status": "no_snps"}

    cutoff = first_non_missing(cutoff, 30) if estimator == "two_step" else None
    cap = first_non_missing(
        run["chisq_max"], dense.default_chisq_cap(rows) if len(m) > 1 else None
    )
    rows = rows if cap is None else rows[rows.chisq < cap]
    settings = (
        estimator,
        len(m),
        fixed_intercept,
        cutoff,
        cap,
        len(rows),
        min(len(rows), n_blocks),
    )
    outcome = {"status": "ok", **dict(zip(SETTING_COLUMNS, settings))}
    if len(rows) < 2:
        return outcome
    problem = dense.RegressionProblem(rows, m)
    if estimator == "two_step":
        return outcome | problem.two_step(cutoff, n_blocks).totals()
    fit = problem.one_step(fixed_intercept, 3 if estimator == "fixed" else 1, n_blocks)
    return (
        outcome
        | fit.totals()
        | ({} if fixed_intercept is None else {"intercept_se": None})
    )


def expected_outcomes(catalogue) -> pd.DataFrame:
    runs = catalogue.arrow("FROM h2_runs").to_pylist()
    return pd.DataFrame(run | compute_expected_outcome(catalogue, run) for run in runs)


def test_estimator_choice(spark, catalogue):
    expected = expected_outcomes(catalogue)[["run_id", "status", *SETTING_COLUMNS]]
    assert_same_rows(heritability.estimator_choice(spark, catalogue.path), expected)


def is_ill_conditioned(catalogue, run) -> bool | None:
    if run.status != "ok":
        return None
    annots = dense.sizes(catalogue, tuple(dict.fromkeys(run.annots))).index
    scores = dense.studies(catalogue)[run.study_id][annots].to_numpy()
    return len(scores) < len(annots) or bool(np.linalg.cond(scores) > 100_000)


def test_run_report_includes_all_requests(spark, catalogue, tmp_path):
    stage_cols = ["n_read", "n_incomplete", "n_duplicate", "n_with_ld", "n_merged"]
    counts = catalogue.frame(SNPS_PER_STAGE)[["study_id", *stage_cols]]
    runs = (
        expected_outcomes(catalogue)
        .merge(counts, "left", "study_id")
        .fillna(dict.fromkeys(stage_cols, 0))
    )
    runs["few_snps"], runs["n_capped"] = (
        runs.n_merged < 200_000,
        runs.n_merged - runs.n_snp,
    )
    runs["ill_conditioned"] = [
        is_ill_conditioned(catalogue, run) for run in runs.itertuples()
    ]
    diagnostic_cols = [
        *stage_cols,
        "few_snps",
        "chisq_cap",
        "n_capped",
        "n_snp",
        "ill_conditioned",
    ]
    report = heritability.h2_run_report(spark, catalogue.path, str(tmp_path))
    assert_same_rows(
        report, runs[["run_id", "study_id", "status", *diagnostic_cols, "h2", "h2_se"]]
    )

    assert set(diagnostic_cols) <= set(
        read_tsv(tmp_path / f"{runs.run_id[0]}.summary")[0]
    )
    flags = {
        "few_snps": runs.few_snps,
        "collinear": runs.ill_conditioned.eq(True),
        "refused_requests": runs.status != "ok",
    }
    for name, is_flagged in flags.items():
        _, flagged_lines = read_tsv(tmp_path / f"{name}.tsv")
        assert {int(line[0]) for line in flagged_lines} == set(runs.run_id[is_flagged])


def test_runs_return_estimates_and_write_only_requested_outputs(
    spark, catalogue, tmp_path
):
    runs = expected_outcomes(catalogue)
    stale_outputs = {
        f"{run}{suffix}" for run in runs.run_id for suffix in (".cov", ".results")
    }
    for name in stale_outputs:
        (tmp_path / name).mkdir()
    actual = heritability.estimate_h2_runs(spark, catalogue.path, str(tmp_path))
    assert_same_rows(
        actual,
        runs[["run_id", "study_id", "status", "estimator", "n_snp", *ESTIMATE_COLUMNS]],
    )

    def get_run_ids_with(option: str) -> set[str]:
        return {
            str(run) for run in runs.run_id[runs[option].eq(True) & (runs.n_snp >= 2)]
        }

    assert {path.name for path in tmp_path.glob("_superseded-*/*")} == stale_outputs
    assert list_output_names(tmp_path, ".summary") == set(map(str, runs.run_id))
    assert list_output_names(tmp_path, ".cov") == get_run_ids_with("print_cov")
    assert list_output_names(tmp_path, ".delete") == get_run_ids_with(
        "print_delete_vals"
    )
    assert list_output_names(tmp_path, ".part_delete") == get_run_ids_with(
        "print_delete_vals"
    )
    assert list_output_names(tmp_path, ".results") == get_run_ids_with("overlap_annot")
    for run in get_run_ids_with("overlap_annot"):
        header, _ = read_tsv(tmp_path / f"{run}.results")
        assert ("tau" in header) == (run in get_run_ids_with("print_coefficients"))

    summaries = [read_tsv(path) for path in tmp_path.glob("*.summary")]
    summaries = pd.DataFrame(dict(zip(header, line)) for header, (line,) in summaries)
    scaled = summaries.query("h2_scale == 'liability' and h2 != ''")
    h2, factor, h2_scaled = (
        scaled[name].astype(float) for name in ("h2", "factor", "h2_scaled")
    )
    assert len(scaled) and (h2 * factor == h2_scaled).all()


def test_request_rows_match_when_panel_exceeds_broadcast_limit(
    spark, odd, configure, monkeypatch
):
    requests, sumstats = read_tables(spark, odd.path, "h2_runs", "sumstats")
    panel = load_varying_panel(spark, odd.path)
    merged = merge_with_panel(sumstats, panel)
    resolved = checkpoint(
        resolve_requests(requests, merged, panel.annots, panel.annots)
    )
    joined = build_request_rows(resolved, merged, panel)
    expected = joined.named(joined.table).toArrow()
    assert len(set(expected["estimator"].to_pylist())) == 3

    configure({BROADCAST_LIMIT_SETTING: "-1"})
    monkeypatch.setattr(ordering, "TILE_SIZE", 64)
    tiled = build_request_rows(resolved, merged, panel)
    assert_same_rows(tiled.named(tiled.table), expected)

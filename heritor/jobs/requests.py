"""Run a table of heritability requests, each with its own options and output files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, forall

from heritor.jobs import fit_outputs
from heritor.jobs.heritability import PanelTables
from heritor.operators.joins import skew_safe_join
from heritor.operators.measuring import Measured, checkpoint_and_measure
from heritor.operators.merging import STAGE_COUNT_EXPRESSIONS, merge_and_count
from heritor.operators.panel import get_varying_annotations
from heritor.operators.regression.enrichment import (
    annotation_overlap,
    overlap_enrichment,
)
from heritor.operators.regression.requests import (
    RUN_KEY,
    SETTING_COLUMNS,
    fit_requests,
    check_request_conditioning,
    build_request_rows,
    get_requested_annotations,
    resolve_requests,
)
from heritor.operators.regression.total import h2_summary
from heritor.operators.selection import filter_by_studies, get_distinct_studies
from heritor.reporting import report_problem
from heritor.scratch import checkpoint
from heritor.sources.schemas import get_annotation_names
from heritor.sources.sinks import archive_outputs

OPTIONAL_FILES = (".cov", ".delete", ".part_delete", ".results")


def run_requests(
    requests: DataFrame,
    sumstats: DataFrame,
    tables: PanelTables,
    output: str,
    prevalence: DataFrame | None = None,
    annotations: DataFrame | None = None,
) -> DataFrame:
    """Fit every valid request and write its files as ``<output>/<run_id>.*``.

    Returns one summary row per request, with its study's SNP counts and its warnings. A rejected
    request has its reason in ``status`` and one that cannot be fitted has null estimates; neither
    affects other requests. Reports in the output directory list all requests that were rejected or
    raised warnings. Rerunning a request supersedes all of its previous files, including optional
    files that the new run does not produce.
    """
    known_annots = get_annotation_names(tables.ld_scores)
    varying_annots = get_varying_annotations(
        tables.ld_scores, get_requested_annotations(requests, known_annots)
    )
    panel = tables.build(varying_annots)
    requested_sumstats = filter_by_studies(sumstats, get_distinct_studies(requests))
    merged = merge_and_count(
        requested_sumstats, tables.ld_scores, tables.weight_ld, panel
    )
    runs = checkpoint_and_measure(
        resolve_requests(requests, merged, known_annots, varying_annots)
    )
    rejected_df = runs.table.where("status != 'ok'").select("run_id", "status")
    report_problem(rejected_df, "refused_requests", "Requests were refused", output)
    conditioning = checkpoint(check_request_conditioning(runs.table, merged, panel))
    fit_outputs.report_collinear(
        conditioning.where("ill_conditioned").select(*RUN_KEY), output
    )

    rows = build_request_rows(runs.table, merged, panel)
    solutions = checkpoint(fit_requests(rows, panel))
    archive_outputs(runs.table, output, "run_id", OPTIONAL_FILES)
    _write_jackknife_files(runs, solutions, output)
    _write_enrichment(runs, solutions, annotations, output)

    summary = (
        runs.table.select(
            "run_id", "study_id", "status", *STAGE_COUNT_EXPRESSIONS, *SETTING_COLUMNS
        )
        .fillna(0, list(STAGE_COUNT_EXPRESSIONS))
        .withColumn("n_capped", col("n_merged") - col("n_snp"))
        .join(conditioning, "run_id", "left")
        .join(h2_summary(solutions, rows).drop("n_snp"), "run_id", "left")
    )
    return fit_outputs.write_summary(summary, output, "run_id", prevalence)


def _write_jackknife_files(runs: Measured, solutions: DataFrame, output: str) -> None:
    fit_outputs.write_covariance(
        _filter_to_runs(runs.where("print_cov"), solutions), output, "run_id"
    )
    jackknife_df = _filter_to_runs(runs.where("print_delete_vals"), solutions)
    fit_outputs.write_delete_values(jackknife_df, output, "run_id")
    fit_outputs.write_part_delete_values(jackknife_df, output, "run_id")


def _write_enrichment(
    runs: Measured, solutions: DataFrame, annotations: DataFrame | None, output: str
) -> None:
    available_annots = [] if annotations is None else get_annotation_names(annotations)
    has_all_annots = forall("annots", lambda name: name.isin(available_annots))
    overlap_runs = runs.where("overlap_annot AND status = 'ok'")
    skipped_df = overlap_runs.table.where(~has_all_annots).select(*RUN_KEY)
    report_problem(
        skipped_df, "no_enrichment", "No memberships to compute enrichment from", output
    )
    eligible_runs = overlap_runs.where(has_all_annots)
    if annots := get_requested_annotations(eligible_runs.table, available_annots):
        overlap = annotation_overlap(annotations, annots)
        enrichment = checkpoint(
            overlap_enrichment(
                _filter_to_runs(eligible_runs, solutions), overlap, RUN_KEY
            )
        )
        for print_coefs in (True, False):
            run_group = eligible_runs.where(
                f"(print_coefficients IS TRUE) = {print_coefs}"
            )
            fit_outputs.write_enrichment(
                _filter_to_runs(run_group, enrichment), output, "run_id", print_coefs
            )


def _filter_to_runs(runs: Measured, results: DataFrame) -> DataFrame:
    return skew_safe_join(results, runs, RUN_KEY, "left_semi")

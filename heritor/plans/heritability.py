"""Queries for each study's total SNP heritability and downstream analyses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from heritor.jobs import fit_outputs
from heritor.jobs import heritability as jobs
from heritor.jobs.munging import publish_munged
from heritor.jobs.requests import run_requests
from heritor.operators.fit_rows import FitRows
from heritor.operators.merging import STAGE_COUNT_EXPRESSIONS, merge_with_panel
from heritor.operators.munging import get_valid_snps
from heritor.operators.panel import build_panel, get_varying_annotations
from heritor.operators.regression import correlation, requests, sensitivity, total
from heritor.operators.regression.jackknife import ESTIMATE_COLUMNS, summarise_fits
from heritor.operators.regression.liability import to_liability_scale
from heritor.operators.regression.weights import NULL_INTERCEPT
from heritor.operators.selection import get_distinct_studies
from heritor.plans.common import (
    BASE_ANNOTATION,
    load_base_panel,
    load_manifest_gwas,
    load_listed_lookup,
    resolve_output_folder,
    load_panel_tables,
)
from heritor.scratch import stage
from heritor.sources.schemas import get_annotation_names
from heritor.sources.sumstats import parse_lines
from heritor.sources.tables import read_table, read_tables


def estimate_h2(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each study's heritability and confounding in two steps; write its ``.summary``.

    ``commands.estimate_h2`` does the same from munged files and per-chromosome panel files.
    """
    rows = _load_fit_rows(spark, data_dir)
    summary = total.h2_summary(total.fit_two_step(rows), rows)
    # Left join: a study with no merged SNPs has no estimate, but still needs a file and a warning.
    all_studies = rows.fits.table.select("study_id").join(summary, "study_id", "left")
    with_counts = all_studies.withColumn("n_merged", zeroifnull("n_snp"))
    written = fit_outputs.write_summary(
        with_counts, resolve_output_folder(spark, output)
    )
    return written.where("n_merged > 0").select(*summary.columns)


def uploaded_files_h2(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate heritability directly from each well-formed uploaded text file."""
    lines = parse_lines(read_table(spark, data_dir, "sumstats_lines"), reports=output)
    sumstats = lines.withColumnsRenamed({"file_name": "study_id", "line_no": "line_id"})
    rows = merge_with_panel(sumstats, load_base_panel(spark, data_dir))
    summary = total.h2_summary(total.fit_two_step(rows), rows)
    return summary.withColumnRenamed("study_id", "file_name")


def fit_free_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate heritability and the intercept from all SNPs in a single step."""
    solutions = total.fit_free_intercept(_load_fit_rows(spark, data_dir))
    return summarise_fits(solutions).select("study_id", "n_snp", *ESTIMATE_COLUMNS)


def fit_fixed_intercept(
    spark: SparkSession, data_dir: str, intercept: float = NULL_INTERCEPT
) -> DataFrame:
    """Estimate heritability with a fixed intercept, for studies assumed to be unconfounded."""
    solutions = total.fit_fixed_intercept(
        _load_fit_rows(spark, data_dir), intercept=intercept
    )
    return summarise_fits(solutions).select("study_id", "n_snp", "h2", "h2_se")


def fit_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight each study's fit until convergence, to show where three iterations are too few."""
    return total.fit_until_converged(_load_fit_rows(spark, data_dir))


def liability_scale_h2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the heritability of case-control studies to the liability scale."""
    observed = summarise_fits(total.fit_two_step(_load_fit_rows(spark, data_dir)))
    return to_liability_scale(
        observed, read_table(spark, data_dir, "prevalence")
    ).selectExpr(
        "study_id",
        "h2 AS h2_observed",
        "h2_se AS h2_observed_se",
        "h2_scale",
        "factor",
        "h2_scaled AS h2",
        "h2_scaled_se AS h2_se",
    )


def h2_delete_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each study's leave-one-block-out estimates and write them to its ``.delete`` file."""
    fit = jobs.fit_total(
        read_table(spark, data_dir, "sumstats"), load_base_panel(spark, data_dir)
    )
    return fit_outputs.write_delete_values(
        fit.solutions, resolve_output_folder(spark, output)
    )


def h2_leave_chromosome_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each study's heritability changes when one chromosome is left out."""
    return sensitivity.leave_chromosome_out(_load_fit_rows(spark, data_dir, ["chr"]))


def h2_by_chromosome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each chromosome's heritability, which for a polygenic trait grows with its size."""
    snp_counts = read_table(spark, data_dir, "snp_counts").where(
        col("annot") == BASE_ANNOTATION
    )
    return sensitivity.h2_by_chromosome(
        _load_fit_rows(spark, data_dir, ["chr"]), snp_counts
    )


def h2_option_sweep(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[int] = (10, 30, 80),
    block_counts: Sequence[int] = (20, 200, 1000),
) -> DataFrame:
    """Compute estimates and standard errors across first-step cutoffs and block counts."""
    return sensitivity.sweep_options(
        _load_fit_rows(spark, data_dir), cutoffs, block_counts
    )


def h2_without_top_loci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate heritability after excluding the regions around strong associations."""
    return sensitivity.fit_without_top_loci(
        _load_fit_rows(spark, data_dir, ["chr", "bp"])
    )


def intercept_corrected_z(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Correct each study's Z-scores using its intercept, and write them as munged files."""
    sumstats = read_table(spark, data_dir, "sumstats")
    snps = stage(get_valid_snps(sumstats, alleles=True).drop("chisq"))
    rows = merge_with_panel(snps, load_base_panel(spark, data_dir))
    corrected = total.apply_intercept_correction(snps, total.estimate_intercept(rows))
    munged = corrected.withColumn("z", col("z_corrected"))
    publish_munged(
        munged, get_distinct_studies(sumstats), resolve_output_folder(spark, output)
    )
    return corrected.select("study_id", "snp", "z", "n", "divisor", "z_corrected")


def genetic_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the genetic correlation of each pair of studies, with standard errors."""
    sumstats, snp_list = read_tables(spark, data_dir, "sumstats", "snp_list")
    return correlation.genetic_correlation(
        sumstats, snp_list, load_base_panel(spark, data_dir)
    )


def raw_studies_to_h2(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the manifest's raw studies to munged files and estimate heritability for each.

    ``commands.raw_to_h2`` does the same from input files.
    """
    return jobs.estimate_h2_from_raw_studies(
        load_manifest_gwas(spark, data_dir),
        load_listed_lookup(spark, data_dir),
        load_base_panel(spark, data_dir),
        resolve_output_folder(spark, output),
    )


def estimator_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each heritability request and resolve its estimator, cutoff, cap and block count."""
    runs, sumstats, ld_scores, weight_ld = read_tables(
        spark, data_dir, "h2_runs", "sumstats", "ld_scores", "weight_ld"
    )
    rows = merge_with_panel(sumstats, build_panel(ld_scores, weight_ld, annots=[]))
    available_annots = get_annotation_names(ld_scores)
    varying_annots = get_varying_annotations(
        ld_scores, requests.get_requested_annotations(runs, available_annots)
    )
    resolved = requests.resolve_requests(runs, rows, available_annots, varying_annots)
    return resolved.select("run_id", "status", *requests.SETTING_COLUMNS)


def estimate_h2_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run every heritability request with its own options, estimator and output files."""
    summary = _execute_requests(spark, data_dir, output)
    return summary.select(
        "run_id", "study_id", "status", "estimator", "n_snp", *ESTIMATE_COLUMNS
    )


def h2_run_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each request's estimate, warnings, and counts of SNPs read, dropped and capped.

    ``commands.estimate_requests`` writes the same metrics to each request's ``.summary``.
    """
    cap_cols = ["chisq_cap", "n_capped", "n_snp"]
    diagnostic_cols = [
        *STAGE_COUNT_EXPRESSIONS,
        "few_snps",
        *cap_cols,
        "ill_conditioned",
    ]
    summary = _execute_requests(spark, data_dir, output)
    return summary.select(
        "run_id", "study_id", "status", *diagnostic_cols, "h2", "h2_se"
    )


def _execute_requests(
    spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    runs, sumstats, annotations, prevalence = read_tables(
        spark, data_dir, "h2_runs", "sumstats", "snp_annotations", "prevalence"
    )
    tables = load_panel_tables(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    return run_requests(runs, sumstats, tables, folder, prevalence, annotations)


def _load_fit_rows(
    spark: SparkSession, data_dir: str, extra: Sequence[str] = ()
) -> FitRows:
    sumstats = read_table(spark, data_dir, "sumstats")
    return merge_with_panel(sumstats, load_base_panel(spark, data_dir), extra)

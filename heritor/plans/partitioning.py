"""Queries for partitioned heritability, and for model selection and prediction based on it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from heritor.jobs import fit_outputs
from heritor.jobs.heritability import (
    FitResult,
    fit_annotations,
    write_annotation_estimates,
)
from heritor.operators.fit_rows import FIT_KEY, FitRows
from heritor.operators.merging import merge_with_panel
from heritor.operators.outliers import filter_chisq, with_chisq_cap
from heritor.operators.panel import Panel, build_panel, get_varying_annotations
from heritor.operators.regression import enrichment, partitioned, prediction
from heritor.operators.regression.jackknife import (
    ESTIMATE_COLUMNS,
    annotation_estimates,
)
from heritor.operators.regression.total import DEFAULT_CUTOFF
from heritor.plans.common import (
    BASE_ANNOTATION,
    CORE_ANNOTATIONS,
    resolve_output_folder,
    load_panel_tables,
    get_standard_models,
    load_varying_panel,
)
from heritor.scratch import checkpoint
from heritor.sources import sinks
from heritor.sources.schemas import get_annotation_names
from heritor.sources.tables import read_table, read_tables

TISSUE_PREFIX = "tissue_"


def partitioned_h2(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Partition each study's heritability by core annotation and write its ``.estimates`` file."""
    fit = _fit_catalogue_studies(spark, data_dir, CORE_ANNOTATIONS, output)
    return write_annotation_estimates(fit, resolve_output_folder(spark, output))


def full_panel_h2(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Partition each study's heritability across all panel annotations in a joint fit."""
    fit = _fit_catalogue_studies(spark, data_dir, None, output)
    return write_annotation_estimates(fit, resolve_output_folder(spark, output))


def partitioned_h2_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each study's core model fit: total heritability, intercept and inflation."""
    fit = _fit_catalogue_studies(spark, data_dir, CORE_ANNOTATIONS)
    n_annot = lit(len(fit.panel.annots)).alias("n_annot")
    summary = fit.summary().join(fit.caps(), "study_id")
    return summary.select(
        "study_id",
        n_annot,
        "chisq_cap",
        "n_snp",
        *ESTIMATE_COLUMNS,
        "mean_chisq",
        "lambda_gc",
        "ratio"
    )


def partitioned_delete_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Give, and write as ``.part_delete``, the core coefficients with each block left out."""
    solutions = _fit_catalogue_studies(
        spark, data_dir, CORE_ANNOTATIONS, output
    ).solutions
    return fit_outputs.write_part_delete_values(
        solutions, resolve_output_folder(spark, output)
    )


def coefficient_covariance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the jackknife covariance of each study's core coefficients and write it as ``.cov``."""
    solutions = _fit_catalogue_studies(
        spark, data_dir, CORE_ANNOTATIONS, output
    ).solutions
    return fit_outputs.write_covariance(solutions, resolve_output_folder(spark, output))


def overlap_enrichment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    coefficients: bool = True,
) -> DataFrame:
    """Test each core annotation for heritability enrichment.

    Each study's table is written as ``.results``, with ``tau`` only if ``coefficients`` is set.
    """
    enrichment_df = checkpoint(_compute_core_enrichment(spark, data_dir, output))
    fit_outputs.write_enrichment(
        enrichment_df, resolve_output_folder(spark, output), coefficients=coefficients
    )
    return enrichment_df


def enrichment_across_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool each core annotation's enrichment across studies and measure heterogeneity."""
    return enrichment.pool_enrichment(_compute_core_enrichment(spark, data_dir))


def per_snp_h2(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute per-SNP heritability under each study's core model, as priors for follow-up analyses.

    Writes ``coefficients.parquet``, and each study's scores as Parquet in ``.snp_h2``.
    """
    fit = _fit_catalogue_studies(spark, data_dir, CORE_ANNOTATIONS, output)
    folder = resolve_output_folder(spark, output)
    coefficients = sinks.write_table(
        annotation_estimates(fit.solutions), folder, "coefficients"
    )
    annotations = read_table(spark, data_dir, "snp_annotations")
    scores = enrichment.per_snp_h2(coefficients, annotations, fit.panel.annots)
    sinks.write_rows(scores, folder, "study_id", ".snp_h2", sinks.parquet)
    return scores


def tissue_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tissues by relevance to each trait, adding one at a time to the core model."""
    tables = load_panel_tables(spark, data_dir)
    tissues = [
        name for name in tables.ld_scores.columns if name.startswith(TISSUE_PREFIX)
    ]
    panel = tables.build(
        get_varying_annotations(tables.ld_scores, [*CORE_ANNOTATIONS, *tissues])
    )
    candidates = [name for name in tissues if name in panel.annots]
    scan_results = partitioned.scan_annotations(
        _load_rows_below_cap(spark, data_dir, panel), panel, candidates
    )
    return scan_results.withColumnsRenamed({"annot": "tissue", "rank": "tissue_rank"})


def nonnegative_h2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition heritability over the full panel with non-negative coefficients, for sparsity."""
    panel = load_varying_panel(spark, data_dir)
    return partitioned.fit_nonnegative(
        _load_rows_below_cap(spark, data_dir, panel), panel
    )


def holdout_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the base, core and full models by their error on held-out chromosomes."""
    panel = load_varying_panel(spark, data_dir)
    fit_rows = _load_rows_below_cap(spark, data_dir, panel, ["chr"])
    return prediction.compare_models(fit_rows, panel, get_standard_models(panel))


def predict_chisq(
    spark: SparkSession, data_dir: str, cap: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each chi-square below ``cap`` from all LD scores, training on other chromosomes."""
    ld_scores, weight_ld = read_tables(spark, data_dir, "ld_scores", "weight_ld")
    panel = build_panel(ld_scores, weight_ld, get_annotation_names(ld_scores))
    return prediction.predict_chisq(
        _load_rows_below_cap(spark, data_dir, panel, ["chr"], cap),
        panel,
        BASE_ANNOTATION,
    )


def _fit_catalogue_studies(
    spark: SparkSession,
    data_dir: str,
    annots: Sequence[str] | None,
    reports: str | None = None,
) -> FitResult:
    sumstats = read_table(spark, data_dir, "sumstats")
    return fit_annotations(
        sumstats, load_varying_panel(spark, data_dir, annots), reports=reports
    )


def _compute_core_enrichment(
    spark: SparkSession, data_dir: str, reports: str | None = None
) -> DataFrame:
    fit = _fit_catalogue_studies(spark, data_dir, CORE_ANNOTATIONS, reports)
    return fit.enrichment(read_table(spark, data_dir, "snp_annotations"))


def _load_rows_below_cap(
    spark: SparkSession,
    data_dir: str,
    panel: Panel,
    extra: Sequence[str] = (),
    cap: float | None = None,
) -> FitRows:
    merged = merge_with_panel(read_table(spark, data_dir, "sumstats"), panel, extra)
    return merged.transform(with_chisq_cap, FIT_KEY, cap).transform(filter_chisq)

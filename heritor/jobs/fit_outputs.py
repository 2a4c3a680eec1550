"""Write result files and warnings for regression fits, keyed by study or by request.

Each writer creates one TSV, ``<output>/<key value>.<kind>``, per fit and returns the full table.
Keys in ``expected`` that could not be fitted get a header-only file, overwriting any existing one.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from heritor.operators.merging import MIN_SNPS
from heritor.operators.regression.jackknife import (
    annotation_estimates,
    explode_annotations,
    coefficient_covariance,
    delete_values,
)
from heritor.operators.regression.liability import to_liability_scale
from heritor.reporting import report_problem
from heritor.scratch import checkpoint
from heritor.sources.sinks import write_results


def write_summary(
    summary: DataFrame,
    output: str,
    key: str = "study_id",
    prevalence: DataFrame | None = None,
) -> DataFrame:
    """Write fit totals to ``.summary``, flagging and reporting fits with too few merged SNPs.

    If ``prevalence`` is given, liability-scale heritability is also included.
    """
    scaled_df = (
        summary if prevalence is None else to_liability_scale(summary, prevalence)
    )
    flagged_df = checkpoint(
        scaled_df.withColumn("few_snps", col("n_merged") < MIN_SNPS)
    )
    write_results(flagged_df, output, ".summary", key)
    report_few_snps(flagged_df, output, key)
    return flagged_df


def write_estimates(
    solutions: DataFrame,
    output: str,
    key: str = "study_id",
    expected: DataFrame | None = None,
) -> DataFrame:
    """Write per-annotation coefficients, heritability and standard errors to ``.estimates``."""
    estimates = checkpoint(annotation_estimates(solutions, [key]))
    return _write(estimates, output, ".estimates", key, expected)


def write_covariance(
    solutions: DataFrame,
    output: str,
    key: str = "study_id",
    expected: DataFrame | None = None,
) -> DataFrame:
    """Write the jackknife covariance of the coefficients to ``.cov``."""
    covariance = checkpoint(coefficient_covariance(solutions, [key]))
    return _write(covariance, output, ".cov", key, expected)


def write_delete_values(
    solutions: DataFrame,
    output: str,
    key: str = "study_id",
    expected: DataFrame | None = None,
) -> DataFrame:
    """Write the leave-one-block-out total heritability and intercept to ``.delete``."""
    totals = delete_values(solutions).select(
        key, "block", "n_omitted", "h2", "intercept"
    )
    return _write(totals, output, ".delete", key, expected)


def write_part_delete_values(
    solutions: DataFrame,
    output: str,
    key: str = "study_id",
    expected: DataFrame | None = None,
) -> DataFrame:
    """``.part_delete``: every annotation's coefficient with each block left out."""
    per_annotation_df = explode_annotations(delete_values(solutions), [key])
    return _write(per_annotation_df, output, ".part_delete", key, expected)


def write_enrichment(
    enrichment: DataFrame,
    output: str,
    key: str = "study_id",
    coefficients: bool = False,
    expected: DataFrame | None = None,
) -> DataFrame:
    """Write enrichment to ``.results``, with ``tau`` and ``tau_se`` if ``coefficients`` is set."""
    results_df = enrichment if coefficients else enrichment.drop("tau", "tau_se")
    return _write(results_df, output, ".results", key, expected)


def report_few_snps(counts: DataFrame, output: str, key: str = "study_id") -> None:
    """``few_snps.tsv``: the fits whose ``n_merged`` is too small for a reliable estimate."""
    few_snps_df = counts.where(col("n_merged") < MIN_SNPS).select(key, "n_merged")
    report_problem(
        few_snps_df, "few_snps", f"Fewer than {MIN_SNPS:,} SNPs were merged", output
    )


def report_collinear(collinear_fits: DataFrame, output: str | None) -> None:
    """``collinear.tsv``: these fits, whose coefficients cannot be told apart reliably."""
    report_problem(
        collinear_fits, "collinear", "LD scores are nearly collinear", output
    )


def _write(
    results: DataFrame, output: str, suffix: str, key: str, expected: DataFrame | None
) -> DataFrame:
    write_results(results, output, suffix, key, expected)
    return results

"""Estimate the heritability of many studies under one set of options."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit

from heritor.jobs import fit_outputs
from heritor.jobs.munging import munge_raw_studies
from heritor.operators.conversion import Lookup
from heritor.operators.fit_rows import FIT_KEY, STUDY_KEY, FitRows
from heritor.operators.merging import merge_and_count, merge_with_panel
from heritor.operators.outliers import summarise_chisq_cap, filter_chisq, with_chisq_cap
from heritor.operators.panel import Panel, build_panel, get_varying_annotations
from heritor.operators.regression import total
from heritor.operators.regression.enrichment import (
    annotation_overlap,
    overlap_enrichment,
)
from heritor.operators.regression.jackknife import (
    DEFAULT_BLOCKS,
    ESTIMATE_COLUMNS,
    summarise_fits,
)
from heritor.operators.regression.partitioned import (
    MAX_CONDITION_NUMBER,
    fit_partitioned,
)
from heritor.operators.regression.weights import NULL_INTERCEPT
from heritor.scratch import checkpoint
from heritor.sources.schemas import get_annotation_names
from heritor.sources.sinks import write_report

# Conventional name of the annotation that contains all SNPs.
BASE_ANNOTATION = "base"


class PanelTables(NamedTuple):
    """Source tables of an LD panel: per-annotation LD scores, regression weights and SNP counts."""

    ld_scores: DataFrame
    weight_ld: DataFrame
    snp_counts: DataFrame

    def build(self, annots: Sequence[str]) -> Panel:
        """Build and stage a panel for the given annotations."""
        return build_panel(self.ld_scores, self.weight_ld, annots, self.snp_counts)

    def build_total(self, annot: str | None = None) -> Panel:
        """Build a panel for the annotation that contains all SNPs.

        ``annot`` defaults to the only annotation if there is just one, and to ``base`` otherwise.
        """
        names = get_annotation_names(self.ld_scores)
        annot = annot or (names[0] if len(names) == 1 else BASE_ANNOTATION)
        if annot not in names:
            raise ValueError(
                f"There is no annotation {annot}; name the one that holds every SNP"
            )
        if not get_varying_annotations(self.ld_scores, [annot]):
            raise ValueError(f"The LD scores of {annot} never vary")
        return self.build([annot])


@dataclass(frozen=True)
class FitOptions:
    """Options for the heritability regression.

    ``intercept_h2`` fixes the intercept at the given value. ``no_intercept`` fixes it at 1 and takes
    precedence. ``chisq_max`` drops SNPs with a chi-square at or above that value. ``two_step`` is
    the chi-square cutoff below which SNPs are used to estimate the intercept.
    """

    intercept_h2: float | None = None
    no_intercept: bool = False
    n_blocks: int = DEFAULT_BLOCKS
    chisq_max: float | None = None
    two_step: float | None = None

    def __post_init__(self) -> None:
        if self.n_blocks < 2:
            raise ValueError("The jackknife needs at least two blocks")
        if self.two_step is not None and self.held_intercept is not None:
            raise ValueError(
                "two_step estimates the intercept, so it cannot also be held"
            )

    @property
    def held_intercept(self) -> float | None:
        """The fixed intercept, or None if the intercept is estimated."""
        return NULL_INTERCEPT if self.no_intercept else self.intercept_h2

    def require_one_step(self) -> None:
        """Raise ``ValueError`` if ``two_step`` is set, as multi-annotation fits do not support it."""
        if self.two_step is not None:
            raise ValueError("two_step applies to a single annotation only")


DEFAULT_OPTIONS = FitOptions()


@dataclass(frozen=True)
class FitResult:
    """Fit results for all studies: the ``merged`` rows with their ``chisq_cap``, and the ``solutions``."""

    panel: Panel
    merged: FitRows
    solutions: DataFrame

    def summary(self) -> DataFrame:
        """Return one row per study with its total estimates and inflation statistics."""
        return total.h2_summary(self.solutions, self.merged.transform(filter_chisq))

    def caps(self) -> DataFrame:
        """Return one row per study with its ``chisq_cap`` and counts of removed and retained SNPs."""
        return self.merged.named(summarise_chisq_cap(self.merged.table, FIT_KEY))

    def row_counts(self) -> DataFrame:
        """Return the SNP counts at each stage for every input study, even one with no merged rows."""
        joined_df = self.merged.fits.table.join(
            summarise_chisq_cap(self.merged.table, FIT_KEY), "fit", "left"
        )
        counts = joined_df.drop("fit").fillna({"n_capped": 0, "n_left": 0})
        return counts.withColumn("n_merged", col("n_capped") + col("n_left"))

    def enrichment(self, annotations: DataFrame) -> DataFrame:
        """Return the enrichment per study and annotation, adjusted for overlap in ``annotations``."""
        overlap = annotation_overlap(annotations, self.panel.annots)
        return overlap_enrichment(self.solutions, overlap)


def estimate_h2(
    sumstats: DataFrame,
    tables: PanelTables,
    annots: Sequence[str] | None = None,
    options: FitOptions = DEFAULT_OPTIONS,
    reports: str | None = None,
) -> FitResult:
    """Fit every study, choosing the estimator by how many of ``annots`` have varying LD scores.

    The result includes each study's SNP counts at every stage. ``reports`` is the output directory
    for warning reports.
    """
    varying_annots = get_varying_annotations(tables.ld_scores, annots)
    if not varying_annots:
        raise ValueError("No annotation has LD scores that vary")
    if len(varying_annots) > 1:
        options.require_one_step()
    panel = tables.build(varying_annots)
    merged = merge_and_count(sumstats, tables.ld_scores, tables.weight_ld, panel)
    if len(varying_annots) == 1:
        return _fit_total(merged, panel, options)
    return _fit_annotations(merged, panel, options, reports)


def fit_total(
    sumstats: DataFrame, panel: Panel, options: FitOptions = DEFAULT_OPTIONS
) -> FitResult:
    """Fit a single-annotation panel, using the two-step estimator unless the intercept is fixed.

    No chi-square cap is applied by default.
    """
    return _fit_total(merge_with_panel(sumstats, panel), panel, options)


def fit_annotations(
    sumstats: DataFrame,
    panel: Panel,
    options: FitOptions = DEFAULT_OPTIONS,
    reports: str | None = None,
) -> FitResult:
    """Fit all annotations jointly, using each study's default chi-square cap unless one is given."""
    options.require_one_step()
    return _fit_annotations(merge_with_panel(sumstats, panel), panel, options, reports)


def _fit_total(merged: FitRows, panel: Panel, options: FitOptions) -> FitResult:
    chisq_cap = lit(options.chisq_max).cast("double")
    merged = merged.transform(lambda df: df.withColumn("chisq_cap", chisq_cap))
    rows = merged.transform(filter_chisq)
    if options.held_intercept is None:
        cutoff = total.DEFAULT_CUTOFF if options.two_step is None else options.two_step
        solutions = total.fit_two_step(rows, cutoff, options.n_blocks)
    else:
        solutions = total.fit_fixed_intercept(
            rows, options.held_intercept, options.n_blocks
        )
    annots = lit(list(panel.annots))
    m = array(panel.total_m())
    return FitResult(
        panel, merged, checkpoint(total.with_coefficient_arrays(solutions, annots, m))
    )


def _fit_annotations(
    merged: FitRows, panel: Panel, options: FitOptions, reports: str | None
) -> FitResult:
    merged = merged.transform(with_chisq_cap, FIT_KEY, options.chisq_max)
    rows = merged.transform(filter_chisq)
    solutions = checkpoint(
        fit_partitioned(rows, panel, options.held_intercept, options.n_blocks)
    )
    collinear_df = solutions.where(
        f"block IS NULL AND condition_number > {MAX_CONDITION_NUMBER}D"
    )
    fit_outputs.report_collinear(
        collinear_df.select(*STUDY_KEY, "condition_number"), reports
    )
    return FitResult(panel, merged, solutions)


def write_annotation_estimates(fit: FitResult, output: str) -> DataFrame:
    """Write and return a fit's ``.estimates``, with ``chisq_cap.tsv`` on the SNPs it left out."""
    write_report(fit.caps(), output, "chisq_cap")
    return fit_outputs.write_estimates(fit.solutions, output)


def write_fit(
    fit: FitResult,
    output: str,
    prevalence: DataFrame | None = None,
    annotations: DataFrame | None = None,
    print_cov: bool = False,
    print_delete_vals: bool = False,
    print_coefficients: bool = False,
    expected_studies: DataFrame | None = None,
) -> None:
    """Write ``row_counts.tsv``, each study's summary and whichever further files are asked for.

    ``prevalence`` adds the liability scale to the summary, and ``annotations`` the enrichment.
    ``delivered`` names further studies to account for, such as those whose file gave no lines.
    """
    counts = fit.row_counts()
    if expected_studies is not None:
        count_columns = [name for name in counts.columns if name.startswith("n_")]
        counts = counts.join(expected_studies, "study_id", "full").fillna(
            0, count_columns
        )
    counts = checkpoint(counts)
    write_report(counts, output, "row_counts")
    summary = counts.join(fit.summary(), "study_id", "left")
    fit_outputs.write_summary(summary, output, prevalence=prevalence)
    if len(fit.panel.annots) > 1:
        fit_outputs.write_estimates(fit.solutions, output, expected=counts)
    if print_cov:
        fit_outputs.write_covariance(fit.solutions, output, expected=counts)
    if print_delete_vals:
        fit_outputs.write_delete_values(fit.solutions, output, expected=counts)
        fit_outputs.write_part_delete_values(fit.solutions, output, expected=counts)
    if annotations is not None:
        enrichment = fit.enrichment(annotations)
        fit_outputs.write_enrichment(
            enrichment, output, "study_id", print_coefficients, counts
        )


def estimate_h2_from_raw_studies(
    gwas: DataFrame, lookup: Lookup, panel: Panel, output: str
) -> DataFrame:
    """Convert, munge and fit raw studies, writing the munged files and ``estimates.tsv``.

    Every study gets a row, with null estimates if too little of it survives.
    """
    munged = munge_raw_studies(gwas, lookup, output)
    rows = merge_with_panel(munged, panel)
    metric_dfs = [
        munged.groupBy(*STUDY_KEY).agg(count("*").alias("n_munged")),
        rows.named(rows.table.groupBy("fit").agg(avg("chisq").alias("mean_chisq"))),
        summarise_fits(total.fit_two_step(rows)),
    ]
    studies = gwas.select(*STUDY_KEY).distinct()
    for metric_df in metric_dfs:
        studies = studies.join(metric_df, "study_id", "left")
    filled_df = studies.fillna({"n_munged": 0, "n_snp": 0})
    estimates = checkpoint(
        filled_df.select(
            *STUDY_KEY, "n_munged", "n_snp", "mean_chisq", *ESTIMATE_COLUMNS
        )
    )
    write_report(estimates, output, "estimates")
    fit_outputs.report_few_snps(
        estimates.withColumnRenamed("n_snp", "n_merged"), output
    )
    return estimates

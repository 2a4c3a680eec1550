"""Merge studies with the LD panel and count the SNPs dropped at each stage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from heritor.functions.columns import quoted
from heritor.operators.fit_rows import STUDY_KEY, FitRows, assign_fit_ids
from heritor.operators.joins import skew_safe_join
from heritor.operators.measuring import checkpoint_and_measure
from heritor.operators.munging import (
    dedup_snps,
    drop_incomplete,
    is_complete,
    get_valid_snps,
    with_chisq,
)
from heritor.operators.outliers import (
    MIN_CHISQ_CAP,
    summarise_chisq_cap,
    default_chisq_cap,
)
from heritor.operators.panel import GENOME_ORDER, Panel
from heritor.scratch import stage

# Estimates from fewer merged SNPs than this are too noisy to rely on.
MIN_SNPS = 200_000
# Per-study row counts at each merge stage, as SQL aggregates over the output of ``trace_snps``.
STAGE_COUNT_EXPRESSIONS = {
    "n_read": "sum(n_lines)",
    "n_incomplete": "sum(if(snp IS NULL, n_lines, 0))",
    "n_duplicate": "sum(if(snp IS NULL, 0, n_lines - 1))",
    "n_with_ld": "count(weighted)",
    "n_merged": "count_if(weighted)",
}


def build_regression_input(
    sumstats: DataFrame,
    ld_scores: DataFrame,
    weight_ld: DataFrame,
    annots: Sequence[str] = (),
) -> DataFrame:
    """Return each study's valid SNPs with ``chr``, ``bp``, ``w_ld`` and the scores of ``annots``.

    Rows are deduplicated before the join, so each rsID has at most one row per study.
    """
    scores = ld_scores.selectExpr(*GENOME_ORDER, *map(quoted, annots))
    panel = scores.join(weight_ld.select("snp", "w_ld"), "snp")
    return skew_safe_join(get_valid_snps(sumstats), panel, ["snp"], balanced=True)


def merge_with_panel(
    sumstats: DataFrame,
    panel: Panel,
    extra_cols: Sequence[str] = (),
    studies: DataFrame | None = None,
) -> FitRows:
    """Stage the rows of ``build_regression_input`` as estimator input, with one fit per study.

    Rows stay narrow regardless of the panel's width, because per-annotation scores are looked up by
    ``site`` when needed. ``extra_cols`` lists additional columns of ``panel.sites`` to keep.
    ``studies``, a table with one row per ``study_id``, restricts the merge to those studies.
    """
    studies = sumstats.select(*STUDY_KEY).distinct() if studies is None else studies
    fits = assign_fit_ids(studies)
    complete_rows = skew_safe_join(
        drop_incomplete(sumstats), fits.select("study_id", "fit"), STUDY_KEY
    )
    panel_cols = ["site", "ld", "w_ld", *extra_cols]
    sites = panel.sites.select(*dict.fromkeys(["snp", *panel_cols]))
    if "line_id" not in sumstats.columns:
        merged = skew_safe_join(complete_rows, sites, ["snp"], balanced=True)
    elif sites.can_broadcast():
        # Join first to drop SNPs missing from the panel before the only shuffle.
        merged = dedup_snps(
            skew_safe_join(complete_rows, sites, ["snp"]), ["fit", *panel_cols]
        )
    else:
        # Deduplicate first so that a hot rsID cannot skew the shuffle join.
        merged = skew_safe_join(
            dedup_snps(complete_rows, ["fit", "snp"]), sites, ["snp"], balanced=True
        )
    staged = stage(merged.select("fit", "z", "n", *panel_cols))
    return FitRows(with_chisq(staged).withColumn("m", panel.total_m()), fits)


def trace_snps(
    sumstats: DataFrame, ld_scores: DataFrame, weight_ld: DataFrame
) -> DataFrame:
    """Stage an audit table with ``n_lines`` and the first ``z, n`` for each study and ``snp``.

    A study's incomplete rows are counted together under a null ``snp``. ``weighted`` indicates
    whether the SNP has a regression weight, and is null if the SNP has no LD scores.
    """
    panel = (
        ld_scores.select("snp")
        .join(weight_ld.select("snp", "w_ld"), "snp", "left")
        .selectExpr("snp", "w_ld IS NOT NULL AS weighted")
    )
    with_line_id = (
        sumstats
        if "line_id" in sumstats.columns
        else sumstats.withColumn("line_id", lit(0))
    )
    snps = dedup_snps(with_line_id.withColumn("snp", when(is_complete(), col("snp"))))
    return stage(
        skew_safe_join(snps.drop("line_id"), panel, ["snp"], "left", balanced=True)
    )


def count_snps_by_stage(traced_snps: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``trace_snps`` output by study with ``STAGE_COUNT_EXPRESSIONS`` and ``extra_aggs``."""
    counts = (
        expr(f"{agg_sql} AS {name}")
        for name, agg_sql in STAGE_COUNT_EXPRESSIONS.items()
    )
    return traced_snps.groupBy(*STUDY_KEY).agg(*counts, *extra_aggs)


def merge_and_count(
    sumstats: DataFrame, ld_scores: DataFrame, weight_ld: DataFrame, panel: Panel
) -> FitRows:
    """Run ``merge_with_panel`` and add each study's stage counts as columns of the fits table.

    The merge and the counts read the same staged table, so the input is still shuffled only once.
    """
    traced_snps = trace_snps(sumstats, ld_scores, weight_ld)
    return merge_with_panel(
        traced_snps.where("weighted"), panel, studies=count_snps_by_stage(traced_snps)
    )


def row_accounting(traced_snps: DataFrame, min_snps: int = MIN_SNPS) -> DataFrame:
    """Count ``trace_snps`` output by study and stage, and flag studies with too few merged SNPs."""
    cap = default_chisq_cap(expr("max(n) FILTER (WHERE weighted)")).alias("chisq_cap")
    stage_counts = checkpoint_and_measure(count_snps_by_stage(traced_snps, cap))
    outlier_candidates = with_chisq(traced_snps).where(
        col("weighted") & (col("chisq") >= MIN_CHISQ_CAP)
    )
    capped_counts = summarise_chisq_cap(
        skew_safe_join(outlier_candidates, stage_counts, STUDY_KEY)
    ).select("study_id", "n_capped")
    return (
        stage_counts.table.drop("chisq_cap")
        .join(capped_counts, "study_id", "left")
        .fillna({"n_capped": 0})
        .withColumn("n_left", col("n_merged") - col("n_capped"))
        .withColumn("few_snps", col("n_merged") < min_snps)
    )

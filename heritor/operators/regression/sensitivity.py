"""Sensitivity of total heritability estimates to genomic regions and estimator options.

Each analysis treats every configuration of every study as a separate fit, so they all share the
same passes over the data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from heritor.operators.fit_rows import FIT_KEY, FitRows, fan_out
from heritor.operators.ordering import equal_size_bucket, with_rank
from heritor.operators.outliers import flag_top_loci
from heritor.operators.regression.jackknife import ESTIMATE_COLUMNS, summarise_fits
from heritor.operators.regression.reweighting import FREE_STEP, FIXED_STEP, reweight
from heritor.operators.regression.total import (
    DEFAULT_CUTOFF,
    estimate_intercept,
    fit_fixed_intercept,
    fit_free_intercept,
)
from heritor.scratch import checkpoint, stage

HIT_CHISQ_THRESHOLD = 30.0
LOCUS_RADIUS = 500_000

# With more blocks on a single chromosome, they would be too short to be independent.
BLOCKS_PER_CHROMOSOME = 20


def leave_chromosome_out(rows: FitRows) -> DataFrame:
    """Rerun the two-step fit with each ``chr`` left out. ``h2_all`` is the full-data estimate."""
    # A null ``left_out`` marks the fit that uses all chromosomes.
    exclusions = (
        _get_fit_chromosomes(rows)
        .selectExpr("fit", *rows.keys, "explode(array(chr, NULL)) AS left_out")
        .distinct()
    )
    remaining_rows = rows.vary(exclusions, [*rows.keys, "left_out"]).where(
        "NOT chr <=> left_out"
    )
    estimates = reweight(
        remaining_rows, [FREE_STEP, FIXED_STEP], DEFAULT_CUTOFF
    ).point_estimates()
    h2_all = F.max(expr("if(left_out IS NULL, h2, NULL)")).over(
        Window.partitionBy(*rows.keys)
    )
    return (
        remaining_rows.fits.table.join(estimates, "fit", "left")
        .fillna({"n_snp": 0})
        .withColumn("h2_all", h2_all)
        .where("left_out IS NOT NULL")
        .selectExpr(*rows.keys, "left_out AS chr", "n_snp", "h2", "intercept", "h2_all")
    )


def h2_by_chromosome(rows: FitRows, sizes: DataFrame) -> DataFrame:
    """Estimate heritability per ``chr``, taking its SNP count from column ``m`` of ``sizes``.

    A single chromosome carries little information about confounding, so the intercept is fixed at
    the genome-wide estimate. Estimates are null if that intercept or the SNP count is missing.
    """
    keys = [*rows.keys, "chr"]
    chromosomes = checkpoint(
        rows.table.groupBy("fit", "chr")
        .agg(count("*").alias("n_on_chr"))
        .join(rows.fits.table, "fit")
        .join(estimate_intercept(rows), list(rows.keys), "left")
        .join(sizes.groupBy("chr").agg(F.sum("m").alias("m")), "chr", "left")
        .withColumnRenamed("intercept", "genome_intercept")
    )
    chr_rows = rows.vary(
        chromosomes.dropna(subset=["genome_intercept", "m"]), keys, on=["chr"]
    )
    solutions = fit_fixed_intercept(
        chr_rows, col("genome_intercept"), BLOCKS_PER_CHROMOSOME
    )
    estimates = summarise_fits(solutions, keys).select(*keys, "h2", "h2_se")
    return chromosomes.join(estimates, keys, "left").selectExpr(
        *keys, "m", "n_on_chr AS n_snp", "genome_intercept AS intercept", "h2", "h2_se"
    )


def sweep_options(
    rows: FitRows, cutoffs: Sequence[int], block_counts: Sequence[int]
) -> DataFrame:
    """Compute two-step estimates for each ``cutoff`` and ``n_blocks``, ranking the rows once."""
    keys = [*rows.keys, "cutoff"]
    cutoff_rows = rows.vary(
        rows.fits.table.withColumn("cutoff", explode(lit(list(cutoffs)))), keys
    )
    reweighted = reweight(cutoff_rows, [FREE_STEP, FIXED_STEP], col("cutoff"))
    blocked_df = (
        with_rank(rows.table, FIT_KEY)
        .withColumn("n_blocks", explode(lit(list(block_counts))))
        .withColumn("block", equal_size_bucket(col("n_blocks")))
    )
    solutions = reweighted.solve_blocked(
        fan_out(blocked_df, cutoff_rows.fits), ["n_blocks"]
    )
    step_one_counts = cutoff_rows.named(
        reweighted.state.table.selectExpr("fit", "n_free AS n_step_one")
    )
    return (
        summarise_fits(solutions, [*keys, "n_blocks"])
        .join(step_one_counts, keys)
        .select(*keys, "n_blocks", "n_step_one", *ESTIMATE_COLUMNS)
    )


def fit_without_top_loci(
    rows: FitRows, threshold: float = HIT_CHISQ_THRESHOLD, distance: int = LOCUS_RADIUS
) -> DataFrame:
    """Run a free-intercept fit excluding SNPs near top hits. Rows must have ``chr`` and ``bp``."""

    def flag_and_stage(df: DataFrame) -> DataFrame:
        return stage(
            flag_top_loci(df, FIT_KEY, threshold, distance).drop("chr", "bp", "z")
        )

    flagged_rows = rows.transform(flag_and_stage)
    counts = flagged_rows.table.groupBy("fit").agg(
        expr("count_if(is_hit) AS n_hits"),
        expr("count_if(near_hit) AS n_removed"),
        expr("count_if(NOT near_hit) AS n_snp"),
    )
    estimates = summarise_fits(
        fit_free_intercept(flagged_rows.where("NOT near_hit")), rows.keys
    )
    return rows.named(counts).join(
        estimates.drop("n_snp", "held"), list(rows.keys), "left"
    )


def _get_fit_chromosomes(rows: FitRows) -> DataFrame:
    """Return the distinct ``(fit, chr)`` pairs in the rows, joined to each fit's keys."""
    return rows.table.select("fit", "chr").distinct().join(rows.fits.table, "fit")

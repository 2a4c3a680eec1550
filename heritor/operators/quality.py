"""Quality control checks on a study's signal and consistency, run before regression."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    when,
)

from heritor.functions.columns import typed_literal
from heritor.functions.normal import with_two_sided_z
from heritor.functions.numeric import is_finite, is_p_value, replace_nans_with_null
from heritor.functions.variants import has_variant_key
from heritor.operators.fit_rows import FIT_KEY, STUDY_KEY, FitRows
from heritor.operators.joins import skew_safe_join
from heritor.operators.measuring import collect_with_limit, measure_as_parquet
from heritor.operators.munging import (
    is_complete,
    p_to_z,
    filter_by_snp_list,
    to_munged,
    with_chisq,
)
from heritor.operators.ordering import compute_group_stats, equal_size_bucket, with_rank
from heritor.operators.outliers import default_chisq_cap

# The median of chi-square with one degree of freedom, and the mean below which a study is too
# weak for LD score regression.
NULL_MEDIAN_CHISQ = 0.4549
MIN_MEAN_CHISQ = 1.02

MAX_Z_DISAGREEMENT = 0.1
QQ_PERMILLES = (100, 250, 500, 750, 900, 990, 999)
QUANTILE_ACCURACY = 10000
MAX_CHROMOSOMES = 10000


def chisq_qc(
    df: DataFrame, keys: Sequence[str] = STUDY_KEY, max_groups: int | None = None
) -> DataFrame:
    """Compute ``chisq`` summary statistics and genomic inflation for each group of staged rows.

    ``lambda_gc`` is the exact median divided by the expected median under the null hypothesis.
    """
    return compute_group_stats(df, keys, "chisq", max_groups).select(
        *keys,
        col("count").alias("n_snps"),
        col("mean").alias("mean_chisq"),
        col("median").alias("median_chisq"),
        (col("median") / NULL_MEDIAN_CHISQ).alias("lambda_gc"),
        col("max").alias("max_chisq"),
        (col("mean") < MIN_MEAN_CHISQ).alias("low_mean_warning"),
    )


def munge_report(exports: DataFrame, deduped: DataFrame) -> DataFrame:
    """Report the rows dropped by each munging step and the chi-square statistics, per study.

    ``deduped`` is the staged output of ``dedup_by_min_p``.
    """
    export_counts = exports.groupBy(*STUDY_KEY).agg(count("*").alias("n_exported"))
    distinct_counts = deduped.groupBy(*STUDY_KEY).agg(count("*").alias("n_distinct"))
    chisq_stats = chisq_qc(with_chisq(to_munged(deduped)))
    metrics = export_counts.join(distinct_counts, "study_id").join(
        chisq_stats, "study_id", "left"
    )
    return metrics.selectExpr(
        "study_id",
        "n_exported",
        "n_exported - n_distinct AS n_duplicate",
        "n_distinct - zeroifnull(n_snps) AS n_bad_p",
        "zeroifnull(n_snps) AS n_snps",
        "mean_chisq",
        "lambda_gc",
        "max_chisq",
        "low_mean_warning",
    )


def running_chisq_stats(sumstats: DataFrame) -> DataFrame:
    """Compute running chi-square statistics per study. Streaming state is one row per study."""
    is_usable = is_complete()
    chisq = when(is_usable, col("z") * col("z"))
    return sumstats.groupBy("study_id").agg(
        count("*").alias("n_lines"),
        count_if(is_usable).alias("n_usable"),
        avg(chisq).alias("mean_chisq"),
        F.max(chisq).alias("max_chisq"),
        default_chisq_cap(F.max(when(is_usable, col("n")))).alias("chisq_cap"),
        (avg(chisq) < MIN_MEAN_CHISQ).alias("low_mean_warning"),
    )


def count_missing_by_study(gwas: DataFrame) -> DataFrame:
    """Count each raw study's total rows and those with missing or invalid required fields."""
    info = col("info") if "info" in gwas.columns else lit(None)
    return (
        replace_nans_with_null(gwas)
        .groupBy("study_id")
        .agg(
            *_invalid_row_counts(),
            expr("count_if(n_total IS NULL) AS n_no_size"),
            expr("count_if(eaf IS NULL OR eaf NOT BETWEEN 0 AND 1) AS n_bad_eaf"),
            count(info).alias("n_info"),
        )
    )


def summarise_daily_releases(gwas: DataFrame) -> DataFrame:
    """Compute total and invalid row counts and the minimum p-value by study and release date."""
    return gwas.groupBy(
        "study_id", col("released_at").cast("date").alias("release_day")
    ).agg(
        *_invalid_row_counts(),
        F.min(when(is_p_value("pval"), col("pval"))).alias("min_p"),
    )


def p_z_consistency(gwas: DataFrame) -> DataFrame:
    """Compare the Z score implied by the p-value with ``abs(beta / se)`` for each raw study."""
    is_testable = (
        is_p_value("pval") & is_finite("beta") & is_finite("se") & (col("se") > 0)
    )
    test_stats = gwas.select(
        "study_id",
        when(is_testable, col("pval")).alias("p"),
        when(is_testable, F.abs(col("beta") / col("se"))).alias("z_effect"),
    )
    z_diff = F.abs(col("z") - col("z_effect"))
    return (
        p_to_z(test_stats)
        .groupBy("study_id")
        .agg(
            count("*").alias("n_rows"),
            count("p").alias("n_testable"),
            count_if(z_diff > MAX_Z_DISAGREEMENT).alias("n_discordant"),
            expr("avg(z * z) AS mean_chisq_p"),
            expr("avg(z_effect * z_effect) AS mean_chisq_effect"),
        )
    )


def approx_lambda_gc(gwas: DataFrame) -> DataFrame:
    """Estimate each raw study's genomic inflation from its approximate median p, in one pass.

    Chi-square decreases monotonically with p, so only the median p needs converting.
    """
    medians = (
        gwas.where(is_p_value("pval"))
        .groupBy("study_id")
        .agg(
            count("*").alias("n_tests"),
            percentile_approx("pval", 0.5, QUANTILE_ACCURACY).alias("median_p"),
        )
    )
    return with_chisq(p_to_z(medians, "median_p")).select(
        "study_id",
        "n_tests",
        "median_p",
        (col("chisq") / NULL_MEDIAN_CHISQ).alias("lambda_gc"),
    )


def qq_quantiles(snps: DataFrame, permilles: Sequence[int] = QQ_PERMILLES) -> DataFrame:
    """Return each study's approximate ``chisq`` quantiles and those expected under the null."""
    probabilities = [permille / 1000 for permille in permilles]
    observed = percentile_approx("chisq", probabilities, QUANTILE_ACCURACY)
    points = (
        snps.groupBy("study_id")
        .agg(
            count("*").alias("n_snps"),
            map_from_arrays(lit(list(permilles)), observed).alias("curve"),
        )
        .select(
            "study_id", "n_snps", explode("curve").alias("permille", "observed_chisq")
        )
    )
    return with_two_sided_z(points, (1000 - col("permille")) / 1000, "z").selectExpr(
        "study_id", "permille", "n_snps", "z * z AS expected_chisq", "observed_chisq"
    )


def top_snps(snps: DataFrame, n_top: int) -> DataFrame:
    """Return each study's top ``n_top`` SNPs by ``chisq``, with their ``hit_rank``.

    Each task applies the limit before the shuffle.
    """
    rank_window = Window.partitionBy("study_id").orderBy(desc("chisq"), "snp")
    ranked = snps.withColumn("hit_rank", row_number().over(rank_window))
    return ranked.where(col("hit_rank") <= n_top)


def find_duplicate_rsids(sumstats: DataFrame) -> DataFrame:
    """Find duplicate rsIDs within each study and flag those whose complete rows conflict."""
    is_complete_row = is_complete()
    masked = sumstats.where("snp IS NOT NULL").withColumns(
        {name: when(is_complete_row, col(name)) for name in ("line_id", "z", "n")}
    )
    return (
        masked.groupBy("study_id", "snp")
        .agg(
            count("*").alias("n_lines"),
            count("line_id").alias("n_complete"),
            F.min("line_id").alias("kept_line_id"),
            F.min("z").alias("min_z"),
            F.max("z").alias("max_z"),
            expr("(min(z) < max(z) OR min(n) < max(n)) IS TRUE").alias("conflicting"),
        )
        .where("n_lines > 1")
    )


def snp_list_coverage(
    sumstats: DataFrame, snp_list: DataFrame, ld_scores: DataFrame
) -> DataFrame:
    """Compute the fraction of allow-listed panel SNPs with a complete row, by study and chromosome."""
    targets = measure_as_parquet(
        filter_by_snp_list(ld_scores.select("snp", "chr"), snp_list)
    )
    target_counts = targets.table.groupBy("chr").agg(count("*").alias("n_target"))
    chromosomes = [
        row.asDict()
        for row in collect_with_limit(target_counts, MAX_CHROMOSOMES, "chromosomes")
    ]
    exploded_chromosomes = inline(
        typed_literal(chromosomes, "array<struct<chr int, n_target bigint>>")
    )
    tested_snps = sumstats.where(is_complete()).select("study_id", "snp").distinct()
    covered_counts = (
        skew_safe_join(tested_snps, targets, ["snp"], balanced=True)
        .groupBy("study_id", "chr")
        .count()
    )
    return (
        sumstats.select("study_id")
        .distinct()
        .select("study_id", exploded_chromosomes)
        .join(covered_counts, ["study_id", "chr"], "left")
        .selectExpr("study_id", "chr", "n_target", "zeroifnull(count) AS n_covered")
        .withColumn("coverage", col("n_covered") / col("n_target"))
    )


def mean_chisq_by_ld_bin(rows: FitRows, n_bins: int) -> DataFrame:
    """Compute the mean chi-square in near-equal-size bins of each fit's rows.

    The rows must come from a panel ordered by LD score.
    """
    return rows.named(
        with_rank(rows.table, FIT_KEY)
        .groupBy("fit", equal_size_bucket(n_bins).alias("ld_bin"))
        .agg(
            count("*").alias("n_snps"),
            F.min("ld").alias("min_ld"),
            F.max("ld").alias("max_ld"),
            avg("ld").alias("mean_ld"),
            avg("n").alias("mean_n"),
            avg("chisq").alias("mean_chisq"),
        )
    )


def _invalid_row_counts() -> list[Column]:
    return [
        count("*").alias("n_rows"),
        count_if(~has_variant_key()).alias("n_null_key"),
        count_if(~is_p_value("pval")).alias("n_bad_p"),
    ]

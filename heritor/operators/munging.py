"""Prepare summary statistics for regression: one row per SNP, with a Z score."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    isnotnull,
    struct,
    upper,
    when,
)

from heritor.functions.normal import with_two_sided_z
from heritor.functions.numeric import is_finite, is_p_value
from heritor.functions.variants import complement
from heritor.operators.joins import skew_safe_join
from heritor.operators.ordering import first_per_key

ALLELES = ("a1", "a2")
SNP_KEY = ("study_id", "snp")


def p_to_z(df: DataFrame, p_col: str = "p") -> DataFrame:
    """Add ``z``, the unsigned Z score for a two-sided p-value, or null if the p-value is invalid."""
    return with_two_sided_z(df, col(p_col), "z")


def apply_effect_sign(z: Column, effect: Column) -> Column:
    """Negate ``z`` where the effect is negative, without producing negative zero."""
    return when(effect < 0, 0.0 - z).otherwise(z)


def with_chisq(df: DataFrame) -> DataFrame:
    """Add ``chisq``, the square of ``z``."""
    return df.withColumn("chisq", col("z") * col("z"))


def is_complete() -> Column:
    """Return a predicate for rows with a SNP ID, a finite Z score and a finite sample size."""
    return col("snp").isNotNull() & is_finite("z") & is_finite("n")


def drop_incomplete(sumstats: DataFrame, alleles: bool = False) -> DataFrame:
    """Drop incomplete rows. If ``alleles`` is set, also drop rows missing either allele."""
    complete_rows = sumstats.where(is_complete())
    return (
        complete_rows.where("a1 IS NOT NULL AND a2 IS NOT NULL")
        if alleles
        else complete_rows
    )


def dedup_snps(
    sumstats: DataFrame, keys: Sequence[str] = SNP_KEY, count: str | None = None
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row's ``line_id, z, n`` and counting ``n_lines``.

    This is a hash aggregate, so duplicates are combined before the shuffle and no sort is needed.
    For pre-aggregated input, ``count`` names the column holding each row's line count.
    """
    return sumstats.groupBy(*keys).agg(
        expr("min(line_id) AS line_id"),
        expr("min_by(z, line_id) AS z"),
        expr("min_by(n, line_id) AS n"),
        expr(f"sum({count or 1}) AS n_lines"),
    )


def dedup_full_rows(sumstats: DataFrame) -> DataFrame:
    """Deduplicate by study and SNP, keeping all columns of the first row.

    Uses a window because a hash aggregate cannot buffer string columns.
    """
    return first_per_key(sumstats, SNP_KEY, [col("line_id")])


def get_valid_snps(sumstats: DataFrame, alleles: bool = False) -> DataFrame:
    """Return the first complete row per study and SNP as ``study_id, snp, z, n, chisq``.

    If ``alleles`` is set, that row's ``a1`` and ``a2`` are included, even if null. Input without
    ``line_id``, such as the output of ``munge``, is assumed to be deduplicated already.
    """
    snps = drop_incomplete(sumstats)
    if "line_id" in sumstats.columns:
        snps = dedup_full_rows(snps) if alleles else dedup_snps(snps)
    return with_chisq(snps.select(*SNP_KEY, "z", "n", *(ALLELES if alleles else ())))


def filter_by_snp_list(sumstats: DataFrame, snp_list: DataFrame) -> DataFrame:
    """Keep the rows whose ``snp`` is on the allow-list."""
    allowed_snps = snp_list.select("snp").distinct()
    return skew_safe_join(sumstats, allowed_snps, ["snp"], "left_semi").select(
        *sumstats.columns
    )


def munge(exports: DataFrame, signed: bool = False) -> DataFrame:
    """Convert export rows to ``study_id, snp, z, n, a1, a2``, with one row per study and SNP."""
    return to_munged(dedup_by_min_p(exports, signed), signed)


def dedup_by_min_p(exports: DataFrame, signed: bool = False) -> DataFrame:
    """Keep the row with the smallest p-value per study and SNP, with only the munging columns."""
    sort_cols = ["p", *ALLELES, "n", *(["b"] if signed else [])]
    projected = exports.select(*SNP_KEY, *sort_cols)
    return first_per_key(
        projected, SNP_KEY, [asc_nulls_last(name) for name in sort_cols]
    )


def to_munged(deduped: DataFrame, signed: bool = False) -> DataFrame:
    """Derive ``z`` for the output of ``dedup_by_min_p``.

    A SNP with an invalid p-value is dropped, as its other rows cannot be trusted either.
    By default ``z`` is unsigned, which is sufficient for heritability. If ``signed`` is set, it
    takes the sign of the effect of ``a1``.
    """
    # An export's b is the effect of a2, while munged statistics are signed for a1.
    z = apply_effect_sign(col("z"), -col("b")) if signed else col("z")
    return p_to_z(deduped.where(is_p_value("p"))).select(
        *SNP_KEY, z.alias("z"), col("n").cast("double"), *ALLELES
    )


def align_alleles(snps: DataFrame, snp_list: DataFrame) -> DataFrame:
    """Align the alleles of SNPs in ``snp_list`` to that list, adding ``verdict`` and ``aligned_z``.

    ``aligned_z`` is signed for the list's first allele. It is null if the alleles are missing or
    mismatched, or if the reference pair is strand-ambiguous (palindromic).
    """
    allele_pair = struct(upper("a1").alias("listed_1"), upper("a2").alias("listed_2"))
    min_pair = F.min(when(isnotnull("a1") & isnotnull("a2"), allele_pair)).alias("pair")
    reference = snp_list.groupBy("snp").agg(min_pair).select("snp", "pair.*")
    reference = reference.withColumns(
        {f"other_{i}": complement(col(f"listed_{i}")) for i in (1, 2)}
    )
    verdict_sql = """
        CASE WHEN listed_1 IS NULL OR own_1 IS NULL OR own_2 IS NULL THEN 'missing'
             WHEN other_1 = listed_2 THEN 'ambiguous'
             WHEN own_1 = listed_1 AND own_2 = listed_2 THEN 'same'
             WHEN own_2 = listed_1 AND own_1 = listed_2 THEN 'swapped'
             WHEN own_1 = other_1 AND own_2 = other_2 THEN 'strand'
             WHEN own_2 = other_1 AND own_1 = other_2 THEN 'strand_swapped'
             ELSE 'mismatch' END"""
    aligned_z_sql = """
        CASE WHEN verdict IN ('same', 'strand') THEN z
             WHEN verdict IN ('swapped', 'strand_swapped') THEN 0D - z END"""
    upper_cased = snps.withColumns({"own_1": upper("a1"), "own_2": upper("a2")})
    return (
        skew_safe_join(upper_cased, reference, ["snp"], balanced=True)
        .select(*snps.columns, expr(verdict_sql).alias("verdict"))
        .withColumn("aligned_z", expr(aligned_z_sql))
    )

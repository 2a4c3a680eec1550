"""Queries that clean and deduplicate exported and uploaded summary statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from heritor.functions.numeric import replace_nans_with_null
from heritor.jobs import munging as jobs
from heritor.operators import munging
from heritor.operators.conversion import convert
from heritor.operators.selection import get_distinct_studies
from heritor.plans.common import (
    load_manifest_gwas,
    load_listed_lookup,
    resolve_output_folder,
)
from heritor.scratch import stage
from heritor.sources.tables import read_table, read_tables

LINE_COLUMNS = ("line_id", "study_id", "snp", "z", "n")


def munge_studies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each manifest study as a munged file: one row per allow-listed rsID, with Z from P.

    ``commands.munge`` does the same from exported files, plain or compressed.
    """
    gwas = load_manifest_gwas(spark, data_dir)
    lookup = load_listed_lookup(spark, data_dir)
    return jobs.munge_raw_studies(gwas, lookup, resolve_output_folder(spark, output))


def munge_qc_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Munge the manifest's studies and report dropped rows, signal and inflation per study."""
    gwas = load_manifest_gwas(spark, data_dir)
    exports = convert(gwas, load_listed_lookup(spark, data_dir))
    munge_input = exports.select("study_id", "snp", "p", "n", *munging.ALLELES)
    return jobs.munge_exports(
        stage(munge_input),
        get_distinct_studies(gwas),
        resolve_output_folder(spark, output),
    )


def p_to_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw p-value to an unsigned Z score, an effect-signed Z score and a chi-square."""
    gwas = replace_nans_with_null(
        read_table(spark, data_dir, "gwas")
    ).withColumnRenamed("pval", "p")
    signed_z = munging.apply_effect_sign(col("z"), col("beta")).alias("signed_z")
    return munging.with_chisq(munging.p_to_z(gwas)).select(
        "study_id", "chrom", "pos", "ref", "alt", "p", "z", signed_z, "chisq"
    )


def dedup_snps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first line per study and rsID, even if incomplete, and count dropped duplicates."""
    deduped = munging.dedup_snps(
        replace_nans_with_null(read_table(spark, data_dir, "sumstats"))
    )
    return deduped.selectExpr(*LINE_COLUMNS, "n_lines - 1 AS n_dropped")


def complete_sumstats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first line per study and SNP that has a Z score, a sample size and both alleles."""
    complete = munging.drop_incomplete(
        read_table(spark, data_dir, "sumstats"), alleles=True
    )
    return munging.dedup_full_rows(complete).select(*LINE_COLUMNS, *munging.ALLELES)


def restrict_sumstats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the munged lines whose rsID is on the allow-list."""
    filtered = munging.filter_by_snp_list(
        *read_tables(spark, data_dir, "sumstats", "snp_list")
    )
    return replace_nans_with_null(filtered).select(*LINE_COLUMNS, *munging.ALLELES)


def align_alleles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the sign of each Z score to the allow-list's alleles, so studies are comparable."""
    sumstats, snp_list = read_tables(spark, data_dir, "sumstats", "snp_list")
    aligned = munging.align_alleles(
        munging.get_valid_snps(sumstats, alleles=True), snp_list
    )
    return aligned.select("study_id", "snp", "verdict", "aligned_z")

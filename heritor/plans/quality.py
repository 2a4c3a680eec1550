"""Data quality reports for raw and munged studies."""

from pyspark.sql import DataFrame, SparkSession

from heritor.operators import quality, study_pairs
from heritor.operators.munging import get_valid_snps
from heritor.plans.common import BASE_ANNOTATION
from heritor.scratch import stage
from heritor.sources.tables import read_table, read_tables


def chisq_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report chi-square statistics and genomic inflation for every pre-munged study."""
    sumstats = read_table(spark, data_dir, "sumstats")
    report = quality.chisq_qc(
        stage(get_valid_snps(sumstats).select("study_id", "chisq"))
    )
    studies = sumstats.select("study_id").distinct()
    return studies.join(report, "study_id", "left").fillna({"n_snps": 0})


def duplicate_rsid_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rsIDs and flag conflicting values, where the choice of line matters."""
    return quality.find_duplicate_rsids(read_table(spark, data_dir, "sumstats"))


def snp_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage of the allow-listed panel SNPs per study and chromosome."""
    tables = read_tables(spark, data_dir, "sumstats", "snp_list", "ld_scores")
    return quality.snp_list_coverage(*tables)


def p_z_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw p-values for consistency with effect estimates, before Z is derived from P."""
    return quality.p_z_consistency(read_table(spark, data_dir, "gwas"))


def top_chisq_snps(spark: SparkSession, data_dir: str, n_top: int = 20) -> DataFrame:
    """Return each study's top SNPs by chi-square, with position and LD score if in the panel."""
    sumstats, ld_scores = read_tables(spark, data_dir, "sumstats", "ld_scores")
    return (
        quality.top_snps(get_valid_snps(sumstats), n_top)
        .join(ld_scores.select("snp", "chr", "bp", BASE_ANNOTATION), "snp", "left")
        .select("study_id", "hit_rank", "snp", "chisq", "chr", "bp", BASE_ANNOTATION)
    )


def approx_lambda_gc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw study's genomic inflation from an approximate median, before conversion."""
    return quality.approx_lambda_gc(read_table(spark, data_dir, "gwas"))


def approx_qq_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed and expected chi-square quantiles for each munged study's Q-Q plot."""
    return quality.qq_quantiles(get_valid_snps(read_table(spark, data_dir, "sumstats")))


def study_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare munged studies by SNP overlap and signal similarity, to detect related studies."""
    return study_pairs.study_pair_overlap(
        get_valid_snps(read_table(spark, data_dir, "sumstats"))
    )


def approx_study_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate raw studies' variant set similarity, to find shared panels and wrong genome builds."""
    return study_pairs.approx_study_similarity(read_table(spark, data_dir, "gwas"))

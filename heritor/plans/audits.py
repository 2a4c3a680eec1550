"""Audits of variants and rsIDs across the whole catalogue."""

from pyspark.sql import DataFrame, SparkSession

from heritor.operators import audits
from heritor.operators.conversion import build_rsid_lookup
from heritor.sources.tables import read_table


def variant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the variants tested in any study, using a key that ignores allele order and case."""
    return audits.build_variant_catalogue(read_table(spark, data_dir, "gwas"))


def approx_distinct_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct variants per study, per chromosome and overall."""
    return audits.approx_distinct_variants(read_table(spark, data_dir, "gwas"))


def index_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ambiguous variant index mappings that cause join fan-out or duplicate rsIDs."""
    return audits.find_index_conflicts(
        build_rsid_lookup(read_table(spark, data_dir, "variant_index"))
    )


def rsid_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rsIDs linked by shared variants. Deduplicating by rsID misses these aliases."""
    return audits.group_rsid_aliases(
        build_rsid_lookup(read_table(spark, data_dir, "variant_index"))
    )


def panel_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rsIDs by their membership in the allow-list, variant index and panel tables."""
    id_columns = {
        "in_list": ("snp_list", "snp"),
        "in_index": ("variant_index", "rs_id"),
        "in_ld": ("ld_scores", "snp"),
        "in_weights": ("weight_ld", "snp"),
        "in_annotations": ("snp_annotations", "snp"),
    }
    return audits.count_id_membership(
        {
            flag: read_table(spark, data_dir, table).select(column)
            for flag, (table, column) in id_columns.items()
        }
    )

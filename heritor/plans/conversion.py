"""Queries that convert raw studies to exports annotated with rsIDs."""

from pyspark.sql import DataFrame, SparkSession

from heritor.jobs import conversion as jobs
from heritor.operators import conversion
from heritor.operators.selection import filter_by_studies
from heritor.plans.common import load_listed_lookup, resolve_output_folder
from heritor.scratch import checkpoint
from heritor.sources import schemas
from heritor.sources.manifest import (
    get_manifest_studies,
    parse_manifest_entries,
    slice_manifest,
)
from heritor.sources.sinks import write_table
from heritor.sources.tables import read_table, read_tables


def convert_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Annotate every study's results with all known rsIDs; write one uncompressed TSV per study.

    ``commands.convert_study`` does the same for a single input dataset.
    """
    gwas, index = read_tables(spark, data_dir, "gwas", "variant_index")
    lookup = conversion.build_rsid_lookup(index, keep_b37=True)
    folder = resolve_output_folder(spark, output)
    return jobs.export_studies(gwas, lookup, folder, compression="none", keep=True)


def convert_studies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the allow-listed SNPs of every study in the manifest, one gzip TSV per study.

    Manifest studies with no rows are reported in ``studies_without_data.tsv``.
    ``commands.convert_studies`` does the same from a manifest CSV and an allow-list TSV.
    """
    gwas, manifest = read_tables(spark, data_dir, "gwas", "study_manifest")
    manifest_studies = get_manifest_studies(manifest)
    folder = resolve_output_folder(spark, output)
    study_rows = filter_by_studies(gwas, manifest_studies)
    jobs.report_studies_without_data(study_rows, manifest_studies, folder)
    return jobs.export_studies(
        study_rows, load_listed_lookup(spark, data_dir), folder, keep=True
    )


def convert_manifest_slice(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: int = 1,
    stop: int = 100,
) -> DataFrame:
    """Export the studies in manifest entries ``start`` to ``stop - 1`` and return their row counts.

    Other studies' exports in ``output`` are not overwritten, so slices can share a folder.
    """
    gwas, manifest = read_tables(spark, data_dir, "gwas", "study_manifest")
    entries = checkpoint(slice_manifest(parse_manifest_entries(manifest), start, stop))
    study_rows = filter_by_studies(gwas, get_manifest_studies(entries))
    lookup = load_listed_lookup(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    exports = jobs.export_studies(study_rows, lookup, folder, keep=True)
    return (
        entries.join(conversion.summarise_exports(exports), "study_id", "left")
        .select("ordinal", "study_path", "study_id", "n_rows", "n_snps")
        .fillna({"n_rows": 0, "n_snps": 0})
    )


def conversion_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped at each conversion stage for each raw study."""
    tables = read_tables(spark, data_dir, "gwas", "variant_index", "snp_list")
    return conversion.conversion_accounting(*tables)


def unmatched_variants(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Set aside the variants that conversion drops, with causes, in ``quarantine.parquet``."""
    gwas, index = read_tables(spark, data_dir, "gwas", "variant_index")
    unmatched = conversion.find_unmatched_variants(gwas, index)
    return write_table(unmatched, resolve_output_folder(spark, output), "quarantine")


def rsid_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the variant-to-rsID lookup, with build 37 coordinates, for later conversions."""
    lookup = conversion.build_rsid_lookup(
        read_table(spark, data_dir, "variant_index"), keep_b37=True
    )
    return write_table(lookup, resolve_output_folder(spark, output), "lookup")


def restrict_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the lookup restricted to allow-listed rsIDs, for use in batch conversions.

    ``commands.build_lookup`` does the same from an allow-list TSV.
    """
    lookup = load_listed_lookup(spark, data_dir).select("rs_id", "snpid")
    return write_table(lookup, resolve_output_folder(spark, output), "lookup")


def harmonise_studies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Align raw studies with the index's genome build, chromosome names, strand and allele order.

    Writes each study's matched rows as a dataset ready for conversion, and unmatched rows to a
    quarantine table. ``commands.harmonise`` does the same for a manifest's datasets.
    """
    gwas, index = read_tables(spark, data_dir, "gwas", "variant_index")
    harmonised = jobs.harmonise_studies(
        gwas, index, resolve_output_folder(spark, output)
    )
    return harmonised.select("study_id", "build", "action", *schemas.STUDY_SCHEMA)

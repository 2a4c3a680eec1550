"""Queries that read and validate input data in its source file formats."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from heritor.operators.panel import profile_scores
from heritor.operators.quality import count_missing_by_study
from heritor.plans.common import resolve_output_folder
from heritor.sources import panel_files, studies
from heritor.sources.manifest import parse_manifest_entries
from heritor.sources.schemas import get_annotation_names
from heritor.sources.sumstats import parse_lines, validate_lines
from heritor.sources.tables import read_table, read_tables


def read_sumstats_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the uploaded munged files into one typed table, skipping malformed files.

    All skipped files are listed in ``malformed_files.tsv``.
    ``sources.sumstats.read_sumstats`` does the same from plain, gzip or bzip2 files.
    """
    return parse_lines(read_table(spark, data_dir, "sumstats_lines"), reports=output)


def validate_sumstats_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and error details of each uploaded munged file."""
    return validate_lines(read_table(spark, data_dir, "sumstats_lines"))


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manifest entry with its ordinal, a duplicate flag and its raw row count.

    ``sources.manifest.read_manifest`` converts a manifest CSV into the table that is read here.
    """
    gwas, manifest = read_tables(spark, data_dir, "gwas", "study_manifest")
    entries = parse_manifest_entries(manifest)
    first_ordinals = entries.groupBy("study_id").agg(F.min("ordinal").alias("first"))
    return (
        entries.join(first_ordinals, "study_id", "left")
        .join(gwas.groupBy("study_id").count(), "study_id", "left")
        .selectExpr(
            "ordinal",
            "study_path",
            "study_id",
            "(ordinal > first) IS TRUE AS is_repeat",
            "zeroifnull(count) AS n_rows",
        )
    )


def read_study_folders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one Parquet dataset per raw study, then read them back and count missing values."""
    folder = resolve_output_folder(spark, output)
    studies.write_study_folders(read_table(spark, data_dir, "gwas"), folder)
    return count_missing_by_study(studies.read_study_folders(spark, folder))


def read_panel_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the LD panel as per-chromosome files, then read them back and profile every column."""
    folder = resolve_output_folder(spark, output)
    file_formats = {
        "ld_scores": (panel_files.LD_SCORE_SUFFIX, panel_files.read_ld_scores),
        "weight_ld": (panel_files.WEIGHT_SUFFIX, panel_files.read_weight_ld),
        "snp_annotations": (
            panel_files.ANNOTATION_SUFFIX,
            panel_files.read_annotations,
        ),
    }
    panel_tables = {}
    for name, (suffix, reader) in file_formats.items():
        panel_files.write_scores(read_table(spark, data_dir, name), folder, suffix)
        panel_tables[name] = reader(spark, f"{folder}/*{suffix}")
    profiles = {name: profile_scores(scores) for name, scores in panel_tables.items()}

    annots = get_annotation_names(panel_tables["ld_scores"])
    panel_files.write_snp_counts(
        read_table(spark, data_dir, "snp_counts"), folder, annots
    )
    counts = panel_files.read_snp_counts(
        spark, f"{folder}/*{panel_files.COUNT_SUFFIX}", annots
    )
    profiles["snp_counts"] = counts.selectExpr(
        "chr",
        "annot AS column_name",
        "1L AS n_rows",
        *(f"m AS {stat}_value" for stat in ("min", "max", "sum")),
    )
    labelled_profiles = [
        profile.select(lit(name).alias("source_name"), "*")
        for name, profile in profiles.items()
    ]
    return reduce(DataFrame.unionByName, labelled_profiles)

"""Read and parse the manifest, an ordered list of the study datasets to process."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, lit, min_by

from heritor.functions.paths import dataset_root, dataset_study
from heritor.operators.measuring import collect_with_limit
from heritor.operators.ordering import with_rank
from heritor.sources.text import read_lines

MAX_STUDIES_PER_JOB = 1_000_000


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless CSV as ``line_no, study_path``, taking the path from the first field."""
    parsed_line = from_csv("line_text", lit("study_path STRING"))
    return read_lines(spark, path).select(
        "line_no", parsed_line["study_path"].alias("study_path")
    )


def parse_manifest_entries(manifest_df: DataFrame) -> DataFrame:
    """Return ``ordinal, study_path, study_id`` for each line with a path, numbered from 0."""
    lines_df = manifest_df.where("study_path IS NOT NULL").withColumn(
        "site", col("line_no")
    )
    return with_rank(lines_df, []).select(
        col("rank").alias("ordinal"),
        "study_path",
        dataset_study("study_path").alias("study_id"),
    )


def slice_manifest(
    entries_df: DataFrame, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Return the entries from ordinal ``start`` (inclusive) to ``stop`` (exclusive)."""
    from_start_df = entries_df.where(col("ordinal") >= start)
    return from_start_df if stop is None else from_start_df.where(col("ordinal") < stop)


def get_manifest_studies(manifest_df: DataFrame) -> DataFrame:
    """Return the distinct ``study_id`` values in a manifest or a subset of its entries."""
    return (
        manifest_df.select(dataset_study("study_path").alias("study_id"))
        .dropna()
        .distinct()
    )


def get_dataset_paths(entries_df: DataFrame) -> dict[str, str]:
    """Map each study ID to its dataset path, using the first entry if a study is duplicated."""
    dataset_paths_df = (
        entries_df.where("study_id IS NOT NULL")
        .groupBy("study_id")
        .agg(min_by(dataset_root("study_path"), "ordinal"))
    )
    return dict(
        collect_with_limit(
            dataset_paths_df, MAX_STUDIES_PER_JOB, "studies; slice the manifest"
        )
    )

"""Queries that backfill the streaming jobs from the catalogue's tables and return the final state.

A backfill starts from empty state, so each query uses a new output folder.
"""

from pyspark.sql import DataFrame, SparkSession

from heritor.operators.fit_rows import STUDY_KEY
from heritor.plans.common import (
    load_base_panel,
    load_listed_lookup,
    resolve_output_folder,
)
from heritor.sources.schemas import conform_to_schema
from heritor.sources.tables import TABLE_SCHEMAS, read_table, get_table_path
from heritor.streaming import conversion, heritability, monitors, munging
from heritor.streaming.feeds import run_available_now, replay_as_stream


def stream_convert_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw rows to allow-listed export rows in micro-batches, dropping late duplicates."""
    folder = resolve_output_folder(spark)
    lookup = load_listed_lookup(spark, data_dir)
    run_available_now(
        conversion.append_exports(
            _read_table_stream(spark, data_dir, "gwas"), lookup, folder
        )
    )
    return conversion.read_appended_exports(spark, folder)


def upsert_study_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert revised and late rows, keeping the latest release per study and allow-listed SNP."""
    folder = resolve_output_folder(spark)
    lookup = load_listed_lookup(spark, data_dir)
    run_available_now(
        conversion.upsert_revisions(
            _read_table_stream(spark, data_dir, "gwas"), lookup, folder
        )
    )
    latest_revisions = conversion.get_revision_table(spark, folder).read()
    return latest_revisions.selectExpr(
        "* EXCEPT (released_at)", "CAST(released_at AS DATE) AS released_on"
    )


def stream_first_snps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate out-of-order munged lines to the first valid one per study and allow-listed SNP."""
    folder = resolve_output_folder(spark)
    snp_list = read_table(spark, data_dir, "snp_list")
    run_available_now(
        munging.upsert_first_snps(
            _read_table_stream(spark, data_dir, "sumstats"), snp_list, folder
        )
    )
    return munging.get_first_snps_table(spark, folder).read()


def stream_chisq_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running chi-square QC metrics per study from the stream of munged lines."""
    folder = resolve_output_folder(spark)
    run_available_now(
        monitors.chisq_monitor(_read_table_stream(spark, data_dir, "sumstats"), folder)
    )
    return monitors.get_metrics_table(spark, folder, STUDY_KEY).read()


def stream_daily_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and invalid raw rows by study and release day, including late-arriving rows."""
    folder = resolve_output_folder(spark)
    run_available_now(
        monitors.release_monitor(_read_table_stream(spark, data_dir, "gwas"), folder)
    )
    return monitors.get_metrics_table(spark, folder, monitors.RELEASE_KEYS).read()


def stream_h2_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each study's two-step heritability estimate as new lines arrive."""
    folder = resolve_output_folder(spark)
    panel = load_base_panel(spark, data_dir)
    run_available_now(
        heritability.refresh_h2(
            _read_table_stream(spark, data_dir, "sumstats"), panel, folder
        )
    )
    return heritability.get_estimates_table(spark, folder).read()


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = get_table_path(data_dir, name)
    return conform_to_schema(replay_as_stream(spark, path), TABLE_SCHEMAS[name], path)

"""Streaming conversion of raw study rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, bool_or, desc, lit, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from heritor.operators.conversion import join_rsids, to_export_columns
from heritor.operators.joins import skew_safe_join
from heritor.operators.measuring import measure_as_parquet
from heritor.operators.munging import SNP_KEY
from heritor.operators.ordering import first_per_key
from heritor.scratch import stage
from heritor.sources import schemas
from heritor.sources.keyed_table import KeyedTable, keep_first
from heritor.sources.sinks import append_rows, read_appended
from heritor.streaming.batches import for_each_batch

# When a SNP has several rows with the same release time, keep the first in this sort order.
TIEBREAK_COLUMNS = ("p", "a1", "a2", "n", "b")


def append_exports(
    gwas_df: DataFrame, lookup_df: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Append rows with their rsID to ``<output_dir>/exports``, as Parquet partitioned by study.

    Each batch is deduplicated against the stored rows of its own studies, so neither late
    duplicates nor a batch replayed after a restart add any rows.
    """
    staged_lookup = measure_as_parquet(lookup_df)
    exports_path = f"{output_dir}/exports"

    def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
        incoming_df = stage(join_rsids(batch_df, staged_lookup))
        existing_df = read_appended(
            batch_df.sparkSession,
            exports_path,
            "study_id",
            incoming_df.schema,
            incoming_df,
        )
        append_rows(find_new_rows(incoming_df, existing_df), exports_path, "study_id")

    return for_each_batch(gwas_df, output_dir, append_batch)


def read_appended_exports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the export rows that ``append_exports`` has written so far."""
    column_types = {**schemas.STUDY_SCHEMA, "rs_id": "string", "study_id": "string"}
    stored_df = read_appended(
        spark, f"{output_dir}/exports", "study_id", schemas.to_ddl(column_types)
    )
    return to_export_columns(stored_df)


def get_revision_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of the latest release per study and SNP.

    Ties are broken by value, never by arrival order.
    """
    return KeyedTable(
        spark, f"{output_dir}/current", keep_first(SNP_KEY, _latest_first_ordering())
    )


def upsert_revisions(
    gwas_df: DataFrame, lookup_df: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Upsert revised and late-arriving rows into the revision table in ``output_dir``."""
    table = get_revision_table(gwas_df.sparkSession, output_dir)
    staged_lookup = measure_as_parquet(lookup_df)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        exports_df = to_export_columns(
            join_rsids(batch_df, staged_lookup), "released_at"
        )
        revisions_df = exports_df.select(*SNP_KEY, *TIEBREAK_COLUMNS, "released_at")
        table.upsert(first_per_key(revisions_df, SNP_KEY, _latest_first_ordering()))

    return for_each_batch(gwas_df, output_dir, upsert_batch)


def find_new_rows(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return distinct incoming rows not already stored, using one shuffle with null-safe equality.

    Existing rows are first filtered to the batch's SNPs, so the shuffle does not grow with history.
    """
    snp_hash = xxhash64("study_id", "rs_id")
    incoming_hashes = measure_as_parquet(
        incoming_df.select(snp_hash.alias("snp_hash")).distinct()
    )
    hashed_df = existing_df.withColumn("snp_hash", snp_hash)
    candidates_df = skew_safe_join(
        hashed_df, incoming_hashes, ["snp_hash"], "left_semi", balanced=True
    )
    return (
        incoming_df.withColumn("is_stored", lit(False))
        .unionByName(candidates_df.drop("snp_hash").withColumn("is_stored", lit(True)))
        .groupBy(*incoming_df.columns)
        .agg(bool_or("is_stored").alias("is_stored"))
        .where("NOT is_stored")
        .drop("is_stored")
    )


def _latest_first_ordering() -> list[Column]:
    return [desc("released_at"), *map(asc_nulls_last, TIEBREAK_COLUMNS)]

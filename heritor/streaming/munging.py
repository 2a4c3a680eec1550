"""Filter and deduplicate an out-of-order stream of munged lines to one per study and listed SNP."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from heritor.operators.joins import skew_safe_join
from heritor.operators.measuring import measure_as_parquet
from heritor.operators.munging import dedup_snps, drop_incomplete
from heritor.sources.keyed_table import KeyedTable
from heritor.streaming.batches import for_each_batch


def get_first_snps_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of each SNP's earliest line, regardless of arrival order.

    ``n_lines`` counts the SNP's lines across all batches.
    """
    return KeyedTable(
        spark, f"{output_dir}/current", lambda df: dedup_snps(df, count="n_lines")
    )


def upsert_first_snps(
    lines_df: DataFrame, snp_list_df: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Upsert the complete lines of listed SNPs into the table from ``get_first_snps_table``."""
    table = get_first_snps_table(lines_df.sparkSession, output_dir)
    listed_snps = measure_as_parquet(snp_list_df.select("snp").distinct())

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            dedup_snps(skew_safe_join(batch_df, listed_snps, ["snp"], "left_semi")),
            batch_id,
        )

    return for_each_batch(drop_incomplete(lines_df), output_dir, upsert_batch)

"""Running data quality metrics, published after every micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from heritor.operators import quality
from heritor.operators.fit_rows import STUDY_KEY
from heritor.sources.keyed_table import KeyedTable, keep_first
from heritor.streaming.batches import for_each_batch

RELEASE_KEYS = ("study_id", "release_day")


def chisq_monitor(lines: DataFrame, output: str) -> DataStreamWriter:
    """Track the mean and maximum chi-square of munged lines, grouped by ``STUDY_KEY``."""
    return _upsert_metrics(quality.running_chisq_stats(lines), output, STUDY_KEY)


def release_monitor(gwas: DataFrame, output: str) -> DataStreamWriter:
    """Track the volume and defects of raw rows, grouped by ``RELEASE_KEYS``."""
    return _upsert_metrics(quality.summarise_daily_releases(gwas), output, RELEASE_KEYS)


def get_metrics_table(
    spark: SparkSession, output: str, keys: Sequence[str]
) -> KeyedTable:
    """Return the metrics table that a monitor maintains in ``output``."""
    return KeyedTable(spark, f"{output}/current", keep_first(keys))


def _upsert_metrics(
    metrics_df: DataFrame, output: str, keys: Sequence[str]
) -> DataStreamWriter:
    """Upsert each batch's updated rows. They hold running totals, so replays are idempotent."""
    table = get_metrics_table(metrics_df.sparkSession, output, keys)
    return for_each_batch(
        metrics_df, output, lambda updates_df, _: table.upsert(updates_df)
    )

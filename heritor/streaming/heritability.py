"""Update heritability estimates from a stream of munged lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from heritor.operators.fit_rows import STUDY_KEY
from heritor.operators.merging import merge_with_panel
from heritor.operators.munging import SNP_KEY, drop_incomplete
from heritor.operators.panel import Panel
from heritor.operators.regression.jackknife import summarise_fits
from heritor.operators.regression.total import fit_two_step
from heritor.operators.selection import get_distinct_studies
from heritor.scratch import checkpoint
from heritor.sources.keyed_table import KeyedTable, keep_first
from heritor.sources.sinks import append_rows, read_appended
from heritor.streaming.batches import for_each_batch


def get_estimates_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of two-step estimates per study, based on all lines received so far."""
    return KeyedTable(spark, f"{output_dir}/current", keep_first(STUDY_KEY))


def refresh_h2(lines_df: DataFrame, panel: Panel, output_dir: str) -> DataStreamWriter:
    """Refit the studies affected by each batch and upsert the results into the estimates table.

    One new line changes a study's weights and blocks, so running sums cannot replace its full
    history. Lines are stored in ``<output_dir>/lines``, partitioned by study, and a batch reads
    only its own studies' partitions. Lines from a replayed batch are treated like any other
    duplicates.
    """
    estimates_table = get_estimates_table(lines_df.sparkSession, output_dir)
    lines_path = f"{output_dir}/lines"

    def refresh_estimates(batch_df: DataFrame, _batch_id: int) -> None:
        valid_df = drop_incomplete(batch_df).select("line_id", *SNP_KEY, "z", "n")
        append_rows(valid_df, lines_path, "study_id")
        affected_studies_df = checkpoint(get_distinct_studies(valid_df))
        history_df = read_appended(
            batch_df.sparkSession,
            lines_path,
            "study_id",
            valid_df.schema,
            affected_studies_df,
        )
        fit_rows = merge_with_panel(history_df, panel, studies=affected_studies_df)
        estimates_table.upsert(summarise_fits(fit_two_step(fit_rows)).drop("held"))

    return for_each_batch(lines_df, output_dir, refresh_estimates)

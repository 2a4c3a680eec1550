"""Shared micro-batch handling for the streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from heritor.scratch import scratch_scope


def for_each_batch(
    stream_df: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Call ``process_batch`` with each micro-batch's new or updated rows and its batch ID.

    The last batch may be replayed after a restart, so ``process_batch`` must be idempotent.
    """

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .foreachBatch(process_in_scratch_scope)
    )

"""Streaming sources, and a helper to run a job over all available data."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from heritor.scratch import temporary_path

DEFAULT_REPLAY_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def replay_as_stream(
    spark: SparkSession, path: str, n_batches: int = DEFAULT_REPLAY_BATCHES
) -> DataFrame:
    """Replay a Parquet table as at least ``n_batches`` micro-batches, to backfill a streaming job.

    Batches consist of whole files, so a table with too few is first copied into smaller files.
    """
    df = spark.read.parquet(path)
    if len(df.inputFiles()) < n_batches:
        path = temporary_path(spark)
        n_files = n_batches * spark.sparkContext.defaultParallelism
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_files)).parquet(
            path
        )
        df = spark.read.schema(df.schema).parquet(path)
    n_files = len(df.inputFiles())
    # Cap the batch size so that rounding up does not leave the last batch empty.
    files_per_batch = min(
        math.ceil(n_files / n_batches), (n_files - 1) // max(1, n_batches - 1)
    )
    return read_parquet_stream(spark, path, df.schema, max(1, files_per_batch))


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a streaming job over all currently available data and wait for it to finish."""
    writer.trigger(availableNow=True).start().awaitTermination()

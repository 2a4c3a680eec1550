"""Column expressions and join helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    sha2,
    transform,
    unhex,
    xxhash64,
)

from heritor.operators.joins import skew_safe_join
from heritor.operators.measuring import Measured, measure_as_parquet

# Tables that grow with the corpus are broadcast only up to this size.
BROADCAST_THRESHOLD_BYTES = 16 * 1024 * 1024


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_digest() -> Column:
    """Return the text's SHA-256 as ``digest``, a key that works even with null or duplicate ids."""
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def null_safe_key(column: str) -> Column:
    """Return a join key for which nulls compare equal."""
    return array(column)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even in higher-order functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def stage_and_measure(df: DataFrame) -> Measured:
    """Stage a DataFrame and measure its size against ``BROADCAST_THRESHOLD_BYTES``."""
    return replace(measure_as_parquet(df), broadcast_limit=BROADCAST_THRESHOLD_BYTES)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | Measured,
    on: Sequence[str],
    how: str = "inner",
    balanced: bool = False,
) -> DataFrame:
    """Join a lookup table to ``df``, broadcasting it if small and salting hot keys otherwise.

    Set ``balanced`` to skip skew detection when there are known to be no hot keys.
    """
    measured_lookup = (
        stage_and_measure(lookup) if isinstance(lookup, DataFrame) else lookup
    )
    return skew_safe_join(df, measured_lookup, on, how, balanced)


def group_evenly(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group rows so that row counts are balanced across tasks to within about one group.

    Hash partitioning can assign several of the largest groups to one task. Range partitioning on
    the key hash instead orders the groups pseudo-randomly and splits them into equal-sized
    partitions. This costs one extra scan of ``df`` to sample the range boundaries.
    """
    partitioned_df = df.withColumn("group_hash", xxhash64(*keys)).repartitionByRange(
        "group_hash"
    )
    return partitioned_df.groupBy("group_hash", *keys)

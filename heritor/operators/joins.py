"""Skew-safe joins that distribute work across the cluster even when a key is hot.

All broadcast hints in this package are applied here, after checking the table's size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from heritor.functions.columns import as_column
from heritor.operators.measuring import Measured, measure_as_parquet

# A key is hot if its row count exceeds this fraction of the average rows per task.
HOT_KEY_TASK_FRACTION = 0.25
MAX_HOT_KEYS = 1000
N_SALT_BUCKETS = 1024
# Per-task targets for a shuffle hash join: build-side bytes and probe-side rows.
VALUE_BYTES_PER_TASK = 32 * 1024 * 1024
ROWS_PER_TASK = 1_000_000


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame | Measured,
    on: Sequence[str],
    how: str = "inner",
    balanced: bool = False,
) -> DataFrame:
    """Join a lookup table to a DataFrame whose join keys may be arbitrarily skewed.

    If ``lookup`` can be broadcast, ``df`` is not shuffled. Otherwise one pass over ``df`` detects
    hot keys, which are then salted. Set ``balanced`` to skip that pass when there can be no hot
    keys, e.g. with one row per study and SNP. An unmeasured ``lookup`` is staged first.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    lookup = ensure_measured(lookup)
    if lookup.can_broadcast():
        return df.join(broadcast(lookup.table), list(on), how)
    return _shuffle_join(df, lookup.table, on, how, balanced).drop("key_hash", "salt")


def join_distinct(df: DataFrame, lookup: DataFrame | Measured, key: str) -> DataFrame:
    """Run an inner ``skew_safe_join``, drop ``key`` and return the distinct rows.

    The remaining columns must determine ``key``. A shuffle join co-locates duplicate rows, so
    deduplication needs no second shuffle unless a key was salted.
    """
    lookup = ensure_measured(lookup)
    if lookup.can_broadcast():
        return skew_safe_join(df, lookup, [key]).drop(key).distinct()
    joined = _shuffle_join(df, lookup.table, [key], "inner", balanced=False)
    if "salt" in joined.columns:
        return joined.drop("key_hash", "salt", key).distinct()
    return joined.distinct().drop("key_hash", key)


def join_on_computed_key(
    df: DataFrame,
    lookup: Measured,
    on: str,
    key_expr: Column,
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join like ``skew_safe_join``, computing the join column ``on`` of ``df`` from ``key_expr``.

    A lookup table too large to broadcast is split into partitions whose hash tables fit in a task.
    ``df`` is the probe side of ``shuffle_join_on_computed_key``, so it is not sorted or spilled.
    """
    if lookup.can_broadcast():
        return skew_safe_join(df.withColumn(on, key_expr), lookup, [on], how)
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(lookup.n_bytes / VALUE_BYTES_PER_TASK),
        math.ceil(df.count() / rows_per_task),
    )
    return shuffle_join_on_computed_key(
        df, lookup.table.hint("shuffle_hash"), on, key_expr, how, n_partitions
    )


def shuffle_join_on_computed_key(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    key_expr: Column,
    how: str = "inner",
    n_partitions: int | None = None,
) -> DataFrame:
    """Shuffle join ``df`` to ``lookup``, matching ``key_expr`` to the lookup column ``on``.

    The key and its hash can be larger than a narrow row, so ``df`` is shuffled without them and
    ``on`` is added afterwards. Hot keys are salted. If there are none, the result can be grouped by
    ``on`` and other columns without another shuffle. By default Spark chooses ``n_partitions``.
    """
    left = df.withColumn("key_hash", xxhash64(key_expr))
    right = lookup.withColumn("key_hash", xxhash64(on))
    salt_cols = []
    if hot_hashes := find_hot_key_hashes(left):
        (left, right), salt_cols = _salt_hot_keys(
            left, right, col("key_hash").isin(hot_hashes)
        ), ["salt"]
    left = left.drop("key_hash")
    right = right.drop("key_hash")
    if n_partitions is None:
        left = left.repartition(key_expr, *salt_cols)
    else:
        left = left.repartition(n_partitions, key_expr, *salt_cols)
        right = right.repartition(n_partitions, on, *salt_cols)
    return (
        left.withColumn(on, key_expr)
        .join(right, [on, *salt_cols], how)
        .drop(*salt_cols)
    )


def ensure_measured(table: DataFrame | Measured) -> Measured:
    """Return the table as ``Measured``, staging it to compute its size if necessary."""
    return measure_as_parquet(table) if isinstance(table, DataFrame) else table


def _shuffle_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, balanced: bool
) -> DataFrame:
    """Sort-merge join on ``key_hash``, the join key and, if any key is hot, ``salt``.

    Hashes sort faster than strings. Once the hash is dropped, no downstream step can reuse the
    partitioning, so adaptive query execution is free to split any remaining skewed partitions.
    """
    left, right = (side.withColumn("key_hash", xxhash64(*on)) for side in (df, lookup))
    join_keys = ["key_hash", *on]
    if not balanced and (hot_hashes := find_hot_key_hashes(left)):
        left, right = _salt_hot_keys(left, right, col("key_hash").isin(hot_hashes))
        join_keys.append("salt")
    return left.join(right.hint("merge"), join_keys, how)


def find_hot_key_hashes(df: DataFrame) -> list[int]:
    """Return the ``key_hash`` of each hot key, estimated with a top-k sketch.

    Estimation errors affect only performance, not correctness.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_rows, top_keys = df.selectExpr(
        "count(*)", f"approx_top_k(key_hash, {MAX_HOT_KEYS})"
    ).first()
    return [
        key_hash
        for key_hash, count in top_keys
        if count > HOT_KEY_TASK_FRACTION * n_rows / n_partitions
    ]


def _salt_hot_keys(
    df: DataFrame, lookup: DataFrame, is_hot: Column
) -> tuple[DataFrame, DataFrame]:
    """Assign a salt to each hot-key row and replicate its lookup rows across all salts.

    The salt must be deterministic across task retries, so it excludes floating-point columns,
    which may be order-dependent sums. It includes the partition ID to spread exact duplicates too.
    """
    stable_cols = [
        f.name for f in df.schema if isinstance(f.dataType, IntegralType | StringType)
    ]
    row_salt = pmod(
        F.hash(spark_partition_id(), *map(as_column, stable_cols)), lit(N_SALT_BUCKETS)
    )
    all_salts = explode(sequence(lit(0), when(is_hot, N_SALT_BUCKETS - 1).otherwise(0)))
    salted_df = df.withColumn("salt", when(is_hot, row_salt).otherwise(0))
    return salted_df, lookup.withColumn("salt", all_salts)

"""Compute first rows, exact ranks and medians for groups too large to sort in one task.

All studies share the same SNP order, so only the panel is sorted. This assigns each SNP a ``site``
ID, and consecutive sites are bucketed into *tiles*. A study has at most one row per site, so its
row count per tile is bounded regardless of skew. A row's rank is its rank within the tile plus the
number of rows in preceding tiles.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    expr,
    first,
    least,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    when,
    xxhash64,
)

from heritor.operators.joins import skew_safe_join
from heritor.operators.measuring import (
    Measured,
    measure_with_row_bound,
    measure_as_parquet,
)

TILE_SIZE = 8192
MEDIAN_BOUNDS_ACCURACY = 10000


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Keep the first row for each key in the given sort order.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles one row per task.
    Leading with the key hash avoids most string comparisons in both sorts.
    """
    row_number = F.row_number().over(
        Window.partitionBy("key_hash", *keys).orderBy(*order)
    )
    return (
        rows.withColumn("key_hash", xxhash64(*keys))
        .withColumn("place", row_number)
        .where("place = 1")
        .drop("key_hash", "place")
    )


def assign_site_ids(snps: DataFrame, order: Sequence[str]) -> Measured:
    """Add ``site``, a unique ID that increases with ``order`` but may have gaps.

    The result is staged so that the IDs are stable across later passes.
    """
    return measure_as_parquet(
        snps.orderBy(*order).withColumn("site", monotonically_increasing_id())
    )


def with_tile(rows: DataFrame) -> DataFrame:
    """Add ``tile``, a bucket ID shared by at most ``TILE_SIZE`` consecutive sites."""
    return rows.withColumn(
        "tile", expr(f"(site - pmod(site, {TILE_SIZE})) div {TILE_SIZE}")
    )


def count_tiles(n_sites: int) -> int:
    """Return the minimum number of tiles needed for ``n_sites`` sites, and at least one."""
    return max(1, math.ceil(n_sites / TILE_SIZE))


def compute_tile_offsets(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute row counts and offsets per group and ``tile``.

    ``n_in_tile`` counts the tile's rows, ``offset`` those in preceding tiles and ``n_ranked`` those
    in the whole group.
    """
    cumulative_window = Window.partitionBy(*keys).orderBy("tile")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        with_tile(rows)
        .groupBy("tile", *keys)
        .agg(count("*").alias("n_in_tile"))
        .withColumns(
            {
                "offset": F.sum("n_in_tile").over(cumulative_window) - col("n_in_tile"),
                "n_ranked": F.sum("n_in_tile").over(group_window),
            }
        )
    )


def with_rank(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each row's 0-based ``rank`` by ``site`` within its group of ``n_ranked`` rows."""
    offsets = compute_tile_offsets(rows, keys).drop("n_in_tile")
    rank_in_tile = F.row_number().over(
        Window.partitionBy("tile", *keys).orderBy("site")
    )
    # The join and the window share one shuffle.
    return (
        with_tile(rows)
        .join(offsets.hint("shuffle_hash"), ["tile", *keys])
        .withColumn("rank", col("offset") + rank_in_tile - 1)
        .drop("offset")
    )


def equal_size_bucket(n_buckets: Column | int) -> Column:
    """Assign each row to one of ``n_buckets`` contiguous, near-equal buckets within its group.

    Requires the columns added by ``with_rank``. A group with fewer than ``n_buckets`` rows gets one
    bucket per row, so no bucket is empty.
    """
    effective_buckets = least(col("n_ranked"), lit(n_buckets))
    return call_function(
        "div", (col("rank") + 1) * effective_buckets - 1, col("n_ranked")
    ).cast("int")


def compute_group_stats(
    rows: DataFrame, keys: Sequence[str], column: str, max_groups: int | None = None
) -> DataFrame:
    """Compute ``count``, ``mean``, ``max`` and exact ``median`` of a non-null column per group.

    Spark's built-in exact median holds all of a group's values in one task. Instead, a first pass
    bounds the median with a quantile sketch, and a second counts each value within the bounds while
    collapsing those outside. ``rows`` is read twice, so it should be staged. Passing ``max_groups``
    can avoid materialising the bounds to measure their size.
    """
    value = col(column)
    margin = 3 / MEDIAN_BOUNDS_ACCURACY
    median_bounds = percentile_approx(
        value, [0.5 - margin, 0.5 + margin], MEDIAN_BOUNDS_ACCURACY
    )
    aggs = {"count": count(value), "mean": avg(value), "max": F.max(value)}
    group_summary = measure_with_row_bound(
        rows.groupBy(*keys).agg(
            *(agg.alias(name) for name, agg in aggs.items()),
            median_bounds[0].alias("low"),
            median_bounds[1].alias("high"),
        ),
        max_groups,
    )
    tail_sentinel = when(value < col("low"), -math.inf).when(
        value > col("high"), math.inf
    )
    value_counts = (
        skew_safe_join(rows.select(*keys, column), group_summary, keys)
        .groupBy(*keys, tail_sentinel.otherwise(value).alias("value"))
        .agg(count("*").alias("tally"), *(first(name).alias(name) for name in aggs))
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("value")
    return (
        value_counts.withColumn("through", F.sum("tally").over(cumulative_window))
        .where("2 * through >= count AND 2 * (through - tally) <= count")
        .groupBy(*keys)
        .agg(*(first(name).alias(name) for name in aggs), avg("value").alias("median"))
    )

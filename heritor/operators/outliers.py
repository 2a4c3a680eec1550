"""Flag and filter outlier SNPs and loci whose statistics would dominate a regression."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, greatest, lit, when

from heritor.operators.fit_rows import STUDY_KEY
from heritor.operators.joins import skew_safe_join
from heritor.operators.measuring import checkpoint_and_measure

# The default chi-square cap is this fraction of the maximum sample size, but at least MIN_CHISQ_CAP.
CHISQ_CAP_PER_SAMPLE = 0.001
MIN_CHISQ_CAP = 80.0


def default_chisq_cap(max_n: Column) -> Column:
    """Return the default chi-square outlier threshold, or null if the sample size is null."""
    return when(
        max_n.isNotNull(), greatest(CHISQ_CAP_PER_SAMPLE * max_n, lit(MIN_CHISQ_CAP))
    )


def with_chisq_cap(
    rows: DataFrame, keys: Sequence[str] = STUDY_KEY, cap: float | None = None
) -> DataFrame:
    """Add ``chisq_cap`` to staged rows, using ``cap`` if given and otherwise the group's default."""
    if cap is not None:
        return rows.withColumn("chisq_cap", lit(float(cap)))
    group_caps = rows.groupBy(*keys).agg(
        default_chisq_cap(F.max("n")).alias("chisq_cap")
    )
    return skew_safe_join(rows, checkpoint_and_measure(group_caps), keys)


def filter_chisq(rows: DataFrame) -> DataFrame:
    """Keep rows whose ``chisq`` is strictly below ``chisq_cap`` or whose cap is null."""
    return rows.where("chisq_cap IS NULL OR chisq < chisq_cap")


def summarise_chisq_cap(rows: DataFrame, keys: Sequence[str] = STUDY_KEY) -> DataFrame:
    """Return each group's ``chisq_cap`` and the number of rows it removes and retains."""
    return rows.groupBy(*keys).agg(
        expr("first(chisq_cap) AS chisq_cap"),
        expr("count_if(chisq >= chisq_cap) AS n_capped"),
        expr("count_if(chisq_cap IS NULL OR chisq < chisq_cap) AS n_left"),
    )


def flag_top_loci(
    rows: DataFrame, keys: Sequence[str], threshold: float, distance: int
) -> DataFrame:
    """Add ``is_hit`` (chi-square >= ``threshold``) and ``near_hit`` (within ``distance`` of a hit).

    Positions are grouped into bins of width ``distance``. A hit covers its own bin and part of the
    two adjacent bins, so each bin only needs to record how far coverage extends from either side.
    Each row then joins to at most one summary row, regardless of how many hits a locus has.
    """
    bin_keys = [*keys, "chr", "stretch"]
    binned = rows.withColumns(
        {"stretch": floor(col("bp") / distance), "is_hit": col("chisq") >= threshold}
    )
    bin_coverage = (
        binned.where("is_hit")
        .withColumn("step", explode(lit([-1, 0, 1])))
        .withColumn("stretch", col("stretch") + col("step"))
        .groupBy(*bin_keys)
        .agg(
            (expr("max(bp) FILTER (WHERE step >= 0)") + distance).alias("covered_to"),
            (expr("min(bp) FILTER (WHERE step < 0)") - distance).alias("covered_from"),
        )
    )
    return (
        skew_safe_join(binned, checkpoint_and_measure(bin_coverage), bin_keys, "left")
        .withColumn(
            "near_hit", expr("(bp <= covered_to OR bp >= covered_from) IS TRUE")
        )
        .drop("stretch", "covered_to", "covered_from")
    )

"""Block jackknife standard errors, which account for correlation between neighbouring SNPs.

Every estimator returns a table of *solutions*: per fit, one row for each ``block`` left out, and
one with a null ``block`` for the full sample. Each has ``n_snp`` (rows used), ``n_omitted``,
``held`` (whether the intercept was fixed), ``intercept`` and ``h2``. Multi-annotation fits add the
parallel arrays ``annots``, ``m`` and ``tau``. To get the standard error of a derived quantity,
compute it on every row and aggregate with ``full_estimate`` and ``standard_error``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, explode, expr, inline, sqrt

from heritor.operators.fit_rows import STUDY_KEY
from heritor.operators.ordering import equal_size_bucket, with_rank

DEFAULT_BLOCKS = 200
ESTIMATE_COLUMNS = ("h2", "h2_se", "intercept", "intercept_se")


def assign_blocks(
    df: DataFrame,
    keys: Sequence[str] = STUDY_KEY,
    n_blocks: Column | int = DEFAULT_BLOCKS,
) -> DataFrame:
    """Add ``rank`` and ``block``, splitting each fit into contiguous blocks of near-equal size."""
    return with_rank(df, keys).withColumn("block", equal_size_bucket(n_blocks))


def leave_one_out(
    block_sums: DataFrame,
    keys: Sequence[str],
    sum_cols: Sequence[str],
    carried: Sequence[str] = (),
) -> DataFrame:
    """Replace each block's ``n_snp`` and ``sum_cols`` with leave-one-out sums; add a totals row.

    This adds prefix and suffix sums instead of subtracting the block from the total, which would
    leave rounding error when zero or one row remains. ``carried`` columns are passed through.
    """
    value_cols = ["n_snp", *sum_cols]
    window_exprs = [
        f"sum({name}) OVER (PARTITION BY {', '.join(keys)} ORDER BY block {direction}"
        f" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS {name}_{side}"
        for side, direction in (("before", "ASC"), ("after", "DESC"))
        for name in value_cols
    ]
    sum_exprs = [
        f"coalesce({name}_before, 0) + coalesce({name}_after, 0)"
        f" + if(is_total, coalesce({name}, 0), 0) AS {name}"
        for name in value_cols
    ]
    # Emit the first block's row twice: once for its leave-one-out sums and once for the totals.
    is_total_flags = expr("if(n_snp_before IS NULL, array(false, true), array(false))")
    return (
        block_sums.selectExpr("*", *window_exprs)
        .withColumn("is_total", explode(is_total_flags))
        .selectExpr(
            *keys,
            *carried,
            "if(is_total, NULL, block) AS block",
            "if(is_total, 0, n_snp) AS n_omitted",
            *sum_exprs,
        )
    )


def delete_values(solutions: DataFrame) -> DataFrame:
    """Return the jackknife delete values, i.e. the leave-one-block-out solutions."""
    return solutions.where("block IS NOT NULL")


def full_estimate(name: str) -> Column:
    """Return an aggregate for a column's full-sample value, with no block left out."""
    return expr(f"max({name}) FILTER (WHERE block IS NULL)")


def covariance(x_col: str, y_col: str) -> Column:
    """Return a jackknife covariance aggregate; null if either column is null in any replicate."""
    replicate_filter = "FILTER (WHERE block IS NOT NULL)"
    return expr(
        f"if(count({x_col} + {y_col}) {replicate_filter} = count(block),"
        f" (count(block) - 1) * covar_pop({x_col}, {y_col}) {replicate_filter}, NULL)"
    )


def standard_error(name: str) -> Column:
    """Return a jackknife standard error aggregate; null if the column is null in any replicate."""
    return sqrt(covariance(name, name))


def estimates_with_se(*names: str) -> list[Column]:
    """Return the ``<name>`` and ``<name>_se`` aggregates for each named column."""
    return [
        column
        for name in names
        for column in (
            full_estimate(name).alias(name),
            standard_error(name).alias(f"{name}_se"),
        )
    ]


def summarise_fits(solutions: DataFrame, keys: Sequence[str] = STUDY_KEY) -> DataFrame:
    """Return ``n_snp``, ``held``, and total ``h2`` and ``intercept`` with standard errors, per fit."""
    return (
        solutions.groupBy(*keys, "held")
        .agg(
            full_estimate("n_snp").alias("n_snp"), *estimates_with_se("h2", "intercept")
        )
        .withColumn("intercept_se", expr("if(held, NULL, intercept_se)"))
    )


def explode_annotations(
    solutions: DataFrame, keys: Sequence[str] = STUDY_KEY
) -> DataFrame:
    """Explode solutions to one row per annotation, with ``block, annot, tau`` and its ``h2``."""
    terms = inline(arrays_zip("annots", "m", "tau"))
    return solutions.select(*keys, "block", terms).selectExpr(
        *keys, "block", "annots AS annot", "tau", "m * tau AS h2"
    )


def annotation_estimates(
    solutions: DataFrame, keys: Sequence[str] = STUDY_KEY
) -> DataFrame:
    """Return ``tau`` and ``h2`` with their standard errors, per fit and annotation."""
    return (
        explode_annotations(solutions, keys)
        .groupBy(*keys, "annot")
        .agg(*estimates_with_se("tau", "h2"))
    )


def explode_matrix_entries(
    solutions: DataFrame, keys: Sequence[str] = STUDY_KEY
) -> DataFrame:
    """Explode solutions to one row per entry ``(i, j)`` of the annotation-by-annotation matrix."""

    def explode_terms(suffix: str) -> Column:
        return inline("terms").alias(f"annot_{suffix}", f"m_{suffix}", f"tau_{suffix}")

    zipped = solutions.select(
        *keys, "block", arrays_zip("annots", "m", "tau").alias("terms")
    )
    return (
        zipped.select("*", explode_terms("i"))
        .select("*", explode_terms("j"))
        .drop("terms")
    )


def coefficient_covariance(
    solutions: DataFrame, keys: Sequence[str] = STUDY_KEY
) -> DataFrame:
    """Return each fit's covariance matrices of annotation ``tau`` and ``h2`` in long format."""
    return (
        explode_matrix_entries(solutions, keys)
        .groupBy(*keys, "annot_i", "annot_j", "m_i", "m_j")
        .agg(covariance("tau_i", "tau_j").alias("cov_tau"))
        .selectExpr(
            *keys, "annot_i", "annot_j", "cov_tau", "cov_tau * m_i * m_j AS cov_h2"
        )
    )

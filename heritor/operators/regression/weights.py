"""Regression weights that correct for heteroskedasticity and for overcounting SNPs in LD."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, expr, first, lit, try_divide

from heritor.functions.numeric import clip
from heritor.operators.fit_rows import FIT_KEY
from heritor.operators.joins import skew_safe_join
from heritor.operators.measuring import checkpoint_and_measure

# The intercept of a study without confounding. "No intercept" means fixing it at this value.
NULL_INTERCEPT = 1.0


def moment_h2(
    mean_chisq: Column, mean_n_ld: Column, m: Column, intercept: Column
) -> Column:
    """Estimate heritability by equating the model's mean chi-square with the observed mean."""
    return try_divide(m * (mean_chisq - intercept), mean_n_ld)


def h2_per_snp(h2: Column, m: Column) -> Column:
    """Return the slope used for weighting. This is the only place ``h2`` is clipped to [0, 1]."""
    return try_divide(clip(h2, 0.0, 1.0), m)


def regression_weight(intercept_col: str, slope_col: str) -> Column:
    """Return the row weight ``1 / (w_ld * Var(chisq))`` for the given intercept and slope columns.

    The variance of a chi-square statistic is twice the square of its expected value.
    """
    expected_chisq = f"({intercept_col} + {slope_col} * n * greatest(ld, 1D))"
    return expr(
        f"try_divide(0.5D, {expected_chisq} * {expected_chisq} * greatest(w_ld, 1D))"
    )


def with_initial_weight(
    rows: DataFrame, row_filter: Column | str = "true"
) -> DataFrame:
    """Add the method-of-moments estimate ``h_start`` per ``fit``, and the resulting ``weight``.

    The estimate uses only rows matching ``row_filter``; fits with no such rows get null weights.
    """
    intercept = lit(NULL_INTERCEPT)
    initial_h2 = moment_h2(avg("chisq"), expr("avg(n * ld)"), first("m"), intercept)
    initial_estimates = (
        rows.where(row_filter)
        .groupBy("fit")
        .agg(
            initial_h2.alias("h_start"),
            intercept.alias("intercept"),
            h2_per_snp(initial_h2, first("m")).alias("slope"),
        )
    )
    return (
        skew_safe_join(rows, checkpoint_and_measure(initial_estimates), FIT_KEY, "left")
        .withColumn("weight", regression_weight("intercept", "slope"))
        .drop("intercept", "slope")
    )

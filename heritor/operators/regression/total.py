"""Estimate total heritability from the LD scores of a single annotation.

The estimators return solutions in the format documented in ``jackknife``. Each option is either
a scalar or a column of the input rows, which allows per-fit values.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, sqrt, when

from heritor.operators.fit_rows import FIT_KEY, STUDY_KEY, FitRows
from heritor.operators.joins import skew_safe_join
from heritor.operators.measuring import checkpoint_and_measure
from heritor.operators.quality import chisq_qc
from heritor.operators.regression.jackknife import (
    DEFAULT_BLOCKS,
    ESTIMATE_COLUMNS,
    summarise_fits,
)
from heritor.operators.regression.reweighting import (
    FREE_STEP,
    FIXED_STEP,
    reweight,
    build_initial_state,
    with_step_sums,
)
from heritor.operators.regression.weights import NULL_INTERCEPT
from heritor.scratch import stage

DEFAULT_CUTOFF = 30.0


def fit_free_intercept(
    rows: FitRows, n_blocks: Column | int = DEFAULT_BLOCKS
) -> DataFrame:
    """Jointly estimate heritability and the intercept from all rows."""
    return reweight(rows, [FREE_STEP]).solutions(n_blocks)


def fit_fixed_intercept(
    rows: FitRows,
    intercept: Column | float = NULL_INTERCEPT,
    n_blocks: Column | int = DEFAULT_BLOCKS,
) -> DataFrame:
    """Estimate heritability with a fixed intercept: more precise, but biased if it is wrong."""
    return reweight(rows, [FIXED_STEP], intercept=intercept).solutions(n_blocks)


def fit_two_step(
    rows: FitRows,
    cutoff: Column | float = DEFAULT_CUTOFF,
    n_blocks: Column | int = DEFAULT_BLOCKS,
) -> DataFrame:
    """Fit the intercept on rows with chi-square below ``cutoff``, then the slope on all rows.

    This lets strong associations contribute to heritability without affecting the intercept.
    """
    return reweight(rows, [FREE_STEP, FIXED_STEP], cutoff).solutions(n_blocks)


def estimate_intercept(rows: FitRows, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Compute only the ``intercept`` of ``fit_two_step``, at half the cost."""
    return rows.named(
        reweight(rows, [FREE_STEP], cutoff).point_estimates().select("fit", "intercept")
    )


def fit_until_converged(
    rows: FitRows, tolerance: float = 1e-6, max_solves: int = 25
) -> DataFrame:
    """Reweight each free-intercept fit until both estimates change by less than ``tolerance``.

    Returns ``status`` (``converged``, ``singular`` or ``unsettled``) and, for converged fits, the
    iteration count ``rounds``, ``h2`` and ``intercept``. Finished fits are excluded from later
    iterations, and their rows are pruned whenever they exceed 90% of the staged rows.
    """
    estimates = {"intercept": FREE_STEP.sums.intercept(), "h2": FREE_STEP.sums.slope()}
    next_weights = FREE_STEP.weighted_by(col("intercept"), col("h2"))
    max_delta = greatest(
        *(F.abs(value - col(name)) for name, value in estimates.items())
    )
    status = when(estimates["h2"].isNull(), "singular").when(
        max_delta < tolerance, "converged"
    )
    active_row_count = expr("zeroifnull(sum(if(status IS NULL, n_snp, 0)))")

    table, finished_dfs = rows.table, []
    initial_state = build_initial_state(table).selectExpr(
        "*", "free_intercept AS intercept", "h_start AS h2", "string(NULL) AS status"
    )
    state = checkpoint_and_measure(initial_state, open_rows=active_row_count)
    n_staged = state.figures["open_rows"]
    for iteration in range(1, max_solves + 1):
        next_status = (
            status.otherwise("unsettled") if iteration == max_solves else status
        )
        solved = with_step_sums(
            table, state.where("status IS NULL"), FREE_STEP
        ).withColumns({**estimates, "status": next_status})
        state = checkpoint_and_measure(
            solved.withColumns(next_weights).drop(*FREE_STEP.sums),
            open_rows=active_row_count,
        )
        finished_dfs.append(
            state.table.where("status IS NOT NULL").withColumn("rounds", lit(iteration))
        )
        if state.figures["open_rows"] == 0:
            break
        if state.figures["open_rows"] < n_staged / 10:
            table = stage(
                skew_safe_join(
                    table, state.where("status IS NULL"), FIT_KEY, "left_semi"
                )
            )
            n_staged = state.figures["open_rows"]
    result_exprs = (
        f"if(status = 'converged', {name}, NULL) AS {name}"
        for name in ("rounds", "h2", "intercept")
    )
    return rows.named(
        reduce(DataFrame.unionByName, finished_dfs).selectExpr(
            "fit", "status", *result_exprs
        )
    )


def with_coefficient_arrays(
    solutions: DataFrame, annots: Column, m: Column
) -> DataFrame:
    """Add ``annots, m, tau`` arrays so single-annotation solutions match the partitioned schema."""
    return solutions.withColumns({"annots": annots, "m": m}).withColumn(
        "tau", expr("array(try_divide(h2, m[0]))")
    )


def h2_summary(solutions: DataFrame, rows: FitRows) -> DataFrame:
    """Return one row per fit with its estimates and inflation statistics, for any estimator.

    ``ratio`` is the proportion of the inflation that the intercept attributes to confounding.
    """
    qc_stats = chisq_qc(rows.table, FIT_KEY, rows.fits.n_rows)
    inflation = rows.named(qc_stats.select("fit", "mean_chisq", "lambda_gc"))
    excess_chisq = "if(mean_chisq > 1 AND NOT held, mean_chisq - 1, NULL)"
    return (
        summarise_fits(solutions, rows.keys)
        .join(inflation, list(rows.keys))
        .selectExpr(
            *rows.keys,
            "n_snp",
            *ESTIMATE_COLUMNS,
            "mean_chisq",
            "lambda_gc",
            f"(intercept - 1) / {excess_chisq} AS ratio",
            f"intercept_se / {excess_chisq} AS ratio_se",
        )
    )


def apply_intercept_correction(snps: DataFrame, intercepts: DataFrame) -> DataFrame:
    """Add ``z_corrected = z / sqrt(divisor)``; ``divisor`` is the study's intercept, floored at 1.

    Dividing by the median-based inflation instead would also remove true polygenic signal.
    """
    return (
        skew_safe_join(
            snps,
            checkpoint_and_measure(intercepts.select(*STUDY_KEY, "intercept")),
            STUDY_KEY,
            "left",
        )
        .withColumn("divisor", greatest("intercept", lit(NULL_INTERCEPT)))
        .withColumn("z_corrected", col("z") / sqrt("divisor"))
        .drop("intercept")
    )

"""Partitioned heritability across multiple annotations (Finucane et al. 2015).

Unlike the single-annotation estimators, these solve once using weights from a moment estimate,
and rely on a chi-square cap to exclude outliers.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    expr,
    isnotnull,
    lit,
    row_number,
    size,
    transform,
    try_divide,
    when,
    zip_with,
)

from heritor.functions.columns import typed_literal
from heritor.functions.normal import normal_sf
from heritor.functions.numeric import array_sum
from heritor.operators.fit_rows import FitRows
from heritor.operators.joins import skew_safe_join
from heritor.operators.panel import Panel
from heritor.operators.regression import solvers
from heritor.operators.regression.cross_products import (
    CrossProducts,
    model,
    solve_models,
)
from heritor.operators.regression.jackknife import DEFAULT_BLOCKS, estimates_with_se
from heritor.operators.regression.weights import NULL_INTERCEPT, h2_per_snp, moment_h2

# LD scores with a larger condition number are too collinear for stable coefficients.
MAX_CONDITION_NUMBER = 100_000.0

ModelSets = Mapping[str, Sequence[str]]


def fit_partitioned(
    rows: FitRows,
    panel: Panel,
    intercept: float | None = None,
    n_blocks: int = DEFAULT_BLOCKS,
) -> DataFrame:
    """Fit all panel annotations jointly, with a fixed intercept if one is given."""
    return fit_models(
        rows, panel, build_initial_models(rows, panel, None, intercept, n_blocks)
    )


def fit_models(rows: FitRows, panel: Panel, models: DataFrame) -> DataFrame:
    """Return the solutions for every ``model`` of every fit, in the ``jackknife`` format.

    The result also includes the ``condition_number`` of the fit's weighted regressors.
    """
    schema = (
        "block int, n_snp bigint, n_omitted bigint, intercept double, h2 double,"
        " tau array<double>, condition_number double"
    )
    solutions = solve_models(rows, panel, models, _jackknife, schema)
    return solutions.withColumn("held", isnotnull("given_intercept")).drop(
        "given_intercept"
    )


def build_initial_models(
    rows: FitRows,
    panel: Panel,
    model_sets: ModelSets | None = None,
    fixed_intercept: float | None = None,
    n_blocks: int = 1,
) -> DataFrame:
    """Build a moment-weighted model per fit and annotation set (default: the whole panel)."""
    df = rows.table
    if model_sets is None:
        model_sets, ld_columns = {"panel": panel.annots}, ["ld"]
    else:
        ld_columns = [f"ld_{index}" for index in range(len(model_sets))]
        ld_sums = (
            panel.summed_scores(a).alias(name)
            for a, name in zip(model_sets.values(), ld_columns)
        )
        df = skew_safe_join(
            df, panel.sites.select("site", *ld_sums), ["site"], balanced=True
        )
    means_sql = ", ".join(
        f"sum(n * {ld_column}) / count(*)" for ld_column in ld_columns
    )
    moments = df.groupBy("fit").agg(
        expr("avg(chisq) AS mean_chisq"),
        expr(f"CAST(array({means_sql}) AS ARRAY<DOUBLE>) AS means"),
    )
    models = zip_with(
        _model_sets_literal(panel, model_sets),
        "means",
        lambda s, mean: moment_weighted_model(
            s["name"], s["annots"], s["m"], mean, fixed_intercept
        ),
    )
    return moments.select(
        "fit", lit(n_blocks).alias("n_blocks"), models.alias("models")
    )


def build_ld_weighted_models(
    rows: FitRows, panel: Panel, model_sets: ModelSets, n_blocks: int = 1
) -> DataFrame:
    """Like ``build_initial_models``, but weighted only by ``w_ld``, so no row scan is needed."""
    sets = _model_sets_literal(panel, model_sets)
    models = transform(sets, lambda s: model(s["name"], s["annots"], s["m"]))
    return rows.fits.table.select(
        "fit", lit(n_blocks).alias("n_blocks"), models.alias("models")
    )


def moment_weighted_model(
    name: Column | str,
    annots: Column,
    m: Column,
    mean_n_ld: Column,
    fixed_intercept: Column | float | None,
) -> Column:
    """Build a ``model`` weighted by its moment estimate, using the ``mean_chisq`` column."""
    intercept = coalesce(lit(fixed_intercept), lit(NULL_INTERCEPT))
    total_m = array_sum(m)
    slope = h2_per_snp(
        moment_h2(col("mean_chisq"), mean_n_ld, total_m, intercept), total_m
    )
    return model(name, annots, m, (intercept, slope), fixed_intercept)


def fit_nonnegative(rows: FitRows, panel: Panel) -> DataFrame:
    """Estimate ``h2`` and ``h2_share`` per fit and annotation, subject to non-negative ``tau``."""
    schema = "annot string, h2 double, total double, intercept double"
    fits = solve_models(
        rows, panel, build_initial_models(rows, panel), _solve_nonnegative, schema
    )
    share_expr = "try_divide(h2, total) AS h2_share"
    return fits.selectExpr(*rows.keys, "annot", "h2", share_expr, "intercept")


def scan_annotations(
    rows: FitRows,
    panel: Panel,
    candidates: Sequence[str],
    n_blocks: int = DEFAULT_BLOCKS,
) -> DataFrame:
    """Fit each candidate with the panel's non-candidate annotations, and rank them per fit.

    Returns each candidate's ``tau``, ``tau_se``, ``z``, one-sided ``p`` and ``rank``. All
    candidates share the same passes over the rows.
    """
    baseline_annots = [name for name in panel.annots if name not in candidates]
    model_sets = {name: [*baseline_annots, name] for name in candidates}
    rank_window = Window.partitionBy(*rows.keys).orderBy(desc_nulls_last("z"), "annot")
    return (
        fit_models(
            rows,
            panel,
            build_initial_models(rows, panel, model_sets, n_blocks=n_blocks),
        )
        .selectExpr(*rows.keys, "model AS annot", "block", "element_at(tau, -1) AS tau")
        .groupBy(*rows.keys, "annot")
        .agg(*estimates_with_se("tau"))
        .withColumn("z", try_divide("tau", "tau_se"))
        .withColumn("p", normal_sf(col("z")))
        .withColumn("rank", when(isnotnull("z"), row_number().over(rank_window)))
    )


def ld_condition_number(
    rows: FitRows,
    panel: Panel,
    model_sets: ModelSets,
    limit: float = MAX_CONDITION_NUMBER,
) -> DataFrame:
    """Measure the collinearity of the unweighted LD scores per fit and ``model``.

    Above ``limit``, ``condition_number`` is null and ``ill_conditioned`` is true.
    """
    models = build_ld_weighted_models(rows, panel, model_sets)
    return compute_condition_numbers(rows, panel, models, limit).drop("annots")


def compute_condition_numbers(
    rows: FitRows, panel: Panel, models: DataFrame, limit: float = MAX_CONDITION_NUMBER
) -> DataFrame:
    """Like ``ld_condition_number``, but takes per-fit ``models`` and also returns ``annots``."""
    # Setting every sample size and weight to 1 makes the regressors equal to the raw LD scores.
    unscaled_rows = rows.transform(lambda df: df.withColumn("n", lit(1.0)))
    sites = panel.sites.select("site", "snp", "scores", lit(1.0).alias("w_ld"))
    condition_numbers = solve_models(
        unscaled_rows,
        replace(panel, sites=sites),
        models,
        _compute_conditioning,
        "n_snp bigint, condition_number double",
    )
    is_ill_conditioned = col("condition_number") > limit
    return condition_numbers.select(
        *rows.keys,
        "model",
        "annots",
        "n_snp",
        size("annots").alias("n_annot"),
        when(~is_ill_conditioned, col("condition_number")).alias("condition_number"),
        is_ill_conditioned.alias("ill_conditioned"),
    )


def _model_sets_literal(panel: Panel, model_sets: ModelSets) -> Column:
    sets = [
        {"name": name, "annots": list(annots), "m": panel.sizes(annots)}
        for name, annots in model_sets.items()
    ]
    return typed_literal(
        sets, "array<struct<name string, annots array<string>, m array<double>>>"
    )


def _jackknife(products: CrossProducts) -> dict[str, Sequence]:
    total = products.matrices.sum(axis=0)
    n_rows = products.counts.sum()
    matrices = np.concatenate(
        [total[None], solvers.leave_one_out_sums(products.matrices)]
    )
    n_omitted = np.r_[0, products.counts]
    coefficients = solvers.least_squares(
        matrices, n_rows - n_omitted, products.held_intercept
    )
    return {
        "block": [None, *range(len(products.counts))],
        "n_snp": n_rows - n_omitted,
        "n_omitted": n_omitted,
        "intercept": coefficients[:, 0],
        "h2": coefficients @ np.r_[0.0, products.m],
        "tau": coefficients[:, 1:],
        "condition_number": np.full(
            len(n_omitted), solvers.condition_number(total, n_rows)
        ),
    }


def _solve_nonnegative(products: CrossProducts) -> dict[str, Sequence]:
    (coefficients,) = solvers.least_squares(products.matrices, products.counts)
    if np.isfinite(coefficients).all():
        coefficients = solvers.nonnegative_least_squares(products.matrices[0])
    h2 = products.m * coefficients[1:]
    return {
        "annot": products.annots,
        "h2": h2,
        "total": np.full(len(h2), h2.sum()),
        "intercept": np.full(len(h2), coefficients[0]),
    }


def _compute_conditioning(products: CrossProducts) -> dict[str, Sequence]:
    condition_number = solvers.condition_number(
        products.matrices[0], products.counts[0]
    )
    return {"n_snp": products.counts, "condition_number": [condition_number]}

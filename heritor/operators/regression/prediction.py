"""Predict chi-square on held-out chromosomes.

Linkage does not cross chromosomes, so odd and even chromosomes form two independent
cross-validation folds. The input rows must include a ``chr`` column.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    lit,
    map_from_arrays,
    transform,
    zeroifnull,
)

from heritor.functions.columns import typed_literal
from heritor.functions.numeric import array_sum
from heritor.operators.fit_rows import FitRows
from heritor.operators.panel import Panel
from heritor.operators.regression import solvers
from heritor.operators.regression.cross_products import CrossProducts, solve_models
from heritor.operators.regression.partitioned import (
    ModelSets,
    build_ld_weighted_models,
    build_initial_models,
)
from heritor.operators.regression.tiles import TileRows, map_tiles
from heritor.operators.regression.weights import NULL_INTERCEPT
from heritor.scratch import checkpoint

# This model's cross products are only used to evaluate coefficients trained on the other fold.
TEST_MODEL = "(test)"

# Ordered from full shrinkage (the anchor-only baseline) to almost none.
RIDGE_PENALTIES = (np.inf, 100.0, 30.0, 10.0, 3.0, 1.0, 0.3, 0.1, 0.03, 0.01, 0.001)
TUNING_BLOCKS = 10


def compare_models(rows: FitRows, panel: Panel, model_sets: ModelSets) -> DataFrame:
    """Compute the weighted mean squared error per fit, model and fold, training on the other fold.

    The error is a quadratic form in the fold's cross products, so a single pass both trains and
    evaluates the models, without computing row-level predictions.
    """
    folds = _split_by_fold(rows)
    test_model = build_ld_weighted_models(folds, panel, {TEST_MODEL: panel.annots})
    models = (
        build_initial_models(folds, panel, model_sets)
        .join(test_model.selectExpr("fit", "models AS test_model"), "fit")
        .select("fit", "n_blocks", concat("models", "test_model").alias("models"))
    )
    schema = (
        "n_rows bigint, intercept double, tau array<double>, products array<double>"
    )
    solutions = checkpoint(
        solve_models(folds, panel, models, _solve_least_squares, schema)
    )

    trained_models = _assign_to_holdout_fold(
        solutions.where(col("model") != TEST_MODEL), panel
    ).selectExpr(
        *folds.keys,
        "model",
        "n_rows AS n_train",
        "concat(array(intercept), tau, array(-1D)) AS b",
    )
    terms = expr(
        "transform(products, (sum, at) -> sum * b[at div size(b)] * b[at % size(b)])"
    )
    return (
        solutions.where(col("model") == TEST_MODEL)
        .select(
            *folds.keys,
            "n_rows",
            "products",
            explode(lit([*model_sets])).alias("model"),
        )
        .join(trained_models, [*folds.keys, "model"], "left")
        .select(
            *rows.keys,
            "model",
            "fold",
            zeroifnull("n_train").alias("n_train"),
            col("n_rows").alias("n_test"),
            (F.abs(array_sum(terms)) / col("products")[0]).alias("test_error"),
        )
    )


def predict_chisq(rows: FitRows, panel: Panel, anchor: str) -> DataFrame:
    """Return each SNP's ``fold``, observed ``chisq`` and out-of-fold ``predicted`` chi-square.

    The model has an unpenalised linear term for the ``anchor`` annotation and ridge terms for the
    others. The penalty is tuned by leave-one-block-out cross-validation within the training fold.
    Without usable training data, the prediction is 1, the expected value for a SNP with no effect.
    """
    folds = _split_by_fold(rows)
    models = build_ld_weighted_models(
        folds, panel, {"ridge": panel.annots}, TUNING_BLOCKS
    )
    solver = partial(_solve_tuned_ridge, anchor=anchor)
    trained_models = solve_models(
        folds, panel, models, solver, "intercept double, tau array<double>"
    )
    coefficients = folds.fits.table.join(
        _assign_to_holdout_fold(trained_models, panel), list(folds.keys), "left"
    )
    settings = coefficients.select("fit", "intercept", "tau")
    schema = "snp string, chisq double, predicted double"
    predictions = folds.named(map_tiles(folds, panel, settings, _predict, schema))
    return predictions.select(*rows.keys, "snp", "fold", "chisq", "predicted")


def _split_by_fold(rows: FitRows) -> FitRows:
    folds = rows.fits.table.selectExpr(
        "*", "stack(2, 0, 'even', 1, 'odd') AS (parity, fold)"
    )
    with_parity = rows.transform(
        lambda df: df.selectExpr("*", "pmod(chr, 2) AS parity")
    )
    return with_parity.vary(folds, [*rows.keys, "fold"], on=["parity"])


def _assign_to_holdout_fold(trained_models: DataFrame, panel: Panel) -> DataFrame:
    """Relabel coefficients with their holdout fold and zero-fill ``tau`` to match the panel."""
    tau_by_annot = map_from_arrays("annots", "tau")
    annots = typed_literal(list(panel.annots), "array<string>")
    return trained_models.withColumns(
        {
            "fold": expr("if(fold = 'odd', 'even', 'odd')"),
            "tau": transform(annots, lambda name: zeroifnull(tau_by_annot[name])),
        }
    )


def _predict(rows: TileRows) -> dict[str, Sequence]:
    predicted = np.full(len(rows.n), np.nan)
    if rows.settings["intercept"] is not None:
        tau = np.array(rows.settings["tau"])
        predicted = rows.settings["intercept"] + rows.n * (tau @ rows.scores)
    predicted = np.where(np.isfinite(predicted), predicted, NULL_INTERCEPT)
    return {"snp": rows.snp, "chisq": rows.chisq, "predicted": predicted}


def _solve_least_squares(products: CrossProducts) -> dict[str, Sequence]:
    (coefficients,) = solvers.least_squares(products.matrices, products.counts)
    flattened = products.matrices.reshape(1, -1)
    return {
        "n_rows": products.counts,
        **_coefficients_to_columns(coefficients),
        "products": flattened,
    }


def _solve_tuned_ridge(products: CrossProducts, anchor: str) -> dict[str, Sequence]:
    """Fit the ridge penalty that maximises mean gain over the baseline minus one standard error."""
    total = products.matrices.sum(axis=0)
    penalties = np.array(RIDGE_PENALTIES)
    if not np.isfinite(total).all():
        return _coefficients_to_columns(np.full(len(total) - 1, np.nan))
    unpenalised = [0, 1 + products.annots.index(anchor)]
    best_index = 0
    if len(products.counts) > 2:
        train_matrices = solvers.leave_one_out_sums(products.matrices)
        errors = np.array(
            [
                solvers.squared_error(
                    holdout, solvers.ridge_path(train, unpenalised, penalties)
                )
                for holdout, train in zip(products.matrices, train_matrices)
            ]
        )
        gains = errors[:, :1] - errors
        best_index = np.argmax(
            gains.mean(axis=0) - gains.std(axis=0, ddof=1) / np.sqrt(len(gains))
        )
    return _coefficients_to_columns(
        solvers.ridge_path(total, unpenalised, penalties)[best_index]
    )


def _coefficients_to_columns(coefficients: np.ndarray) -> dict[str, Sequence]:
    return {"intercept": coefficients[:1], "tau": [coefficients[1:]]}

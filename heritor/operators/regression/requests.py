"""Batch processing of heritability requests, each with its own study, annotations and options.

Requests stay in a DataFrame throughout. Each becomes a separate fit with its options stored as
columns on its rows, so a batch takes the same number of passes as a single request.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_position,
    col,
    collect_set,
    explode,
    expr,
    lit,
    size,
    to_json,
    transform,
    zeroifnull,
)

from heritor.functions.columns import typed_literal
from heritor.functions.numeric import array_sum, replace_nans_with_null
from heritor.operators.fit_rows import FIT_KEY, STUDY_KEY, FitRows
from heritor.operators.joins import skew_safe_join
from heritor.operators.measuring import checkpoint_and_measure
from heritor.operators.outliers import default_chisq_cap, filter_chisq
from heritor.operators.panel import Panel
from heritor.operators.regression.cross_products import model
from heritor.operators.regression.jackknife import DEFAULT_BLOCKS
from heritor.operators.regression.partitioned import (
    compute_condition_numbers,
    fit_models,
    moment_weighted_model,
)
from heritor.operators.regression.reweighting import FREE_STEP, FIXED_STEP, reweight
from heritor.operators.regression.tiles import TileRows, map_tiles
from heritor.operators.regression.total import DEFAULT_CUTOFF, with_coefficient_arrays
from heritor.operators.regression.weights import NULL_INTERCEPT
from heritor.scratch import stage

RUN_KEY = ("run_id",)
SETTING_COLUMNS = (
    "estimator",
    "n_annot",
    "held_intercept",
    "cutoff",
    "chisq_cap",
    "n_snp",
    "blocks",
)
ROW_OPTION_COLUMNS = ("estimator", "asked_intercept", "cutoff", "blocks")

ESTIMATOR_EXPR = """
    CASE WHEN size(annots) > 1 THEN 'partitioned'
         WHEN held_intercept IS NOT NULL THEN 'fixed'
         ELSE 'two_step' END"""
STATUS_EXPR = """
    CASE WHEN all_known IS NOT TRUE THEN 'bad_annots'
         WHEN size(annots) = 0 THEN 'no_variance'
         WHEN n_blocks < 2 THEN 'bad_options'
         WHEN two_step IS NOT NULL AND estimator != 'two_step' THEN 'bad_options'
         WHEN default_cap IS NULL THEN 'no_snps'
         ELSE 'ok' END"""


def get_requested_annotations(
    requests: DataFrame, available: Sequence[str]
) -> list[str]:
    """Return the ``available`` annotations that appear in at least one request."""
    annots_df = requests.select(explode("annots").alias("annot"))
    requested = {
        row.annot
        for row in annots_df.where(col("annot").isin(*available)).distinct().collect()
    }
    return [name for name in available if name in requested]


def resolve_requests(
    requests: DataFrame,
    rows: FitRows,
    known_annots: Sequence[str],
    varying_annots: Sequence[str],
) -> DataFrame:
    """Validate each request against the merged study rows and fill in its defaults.

    Adds ``status``, the columns of the study's fit and the ``SETTING_COLUMNS``, which are null
    unless the status is ``ok``. ``annots`` is deduplicated and restricted to ``varying_annots``.
    Rejected requests have the status ``bad_annots`` (empty, or not all in ``known_annots``),
    ``no_variance``, ``bad_options`` or ``no_snps``.
    """
    known_names, varying_names = (
        typed_literal(list(n), "array<string>") for n in (known_annots, varying_annots)
    )
    all_known = (size("annots") > 0) & (size(array_except("annots", known_names)) == 0)
    default_caps = rows.table.groupBy("fit").agg(
        default_chisq_cap(F.max("n")).alias("default_cap")
    )
    studies = checkpoint_and_measure(rows.fits.table.join(default_caps, "fit", "left"))
    options = checkpoint_and_measure(
        skew_safe_join(replace_nans_with_null(requests), studies, STUDY_KEY, "left")
        .withColumns(
            {
                "all_known": all_known,
                "annots": array_intersect("annots", varying_names),
                "held_intercept": expr(
                    f"if(no_intercept, {NULL_INTERCEPT}D, intercept_h2)"
                ),
            }
        )
        .withColumn("estimator", expr(ESTIMATOR_EXPR))
        .selectExpr(
            "*",
            f"{STATUS_EXPR} AS status",
            "size(annots) AS n_annot",
            f"if(estimator = 'two_step', coalesce(two_step, {DEFAULT_CUTOFF}D), NULL) AS cutoff",
            "coalesce(chisq_max, if(estimator = 'partitioned', default_cap, NULL)) AS chisq_cap",
        )
        .drop("all_known", "default_cap")
    )
    valid_requests = options.where("status = 'ok'").select("fit", "run_id", "chisq_cap")
    snp_counts = (
        filter_chisq(skew_safe_join(rows.table, valid_requests, FIT_KEY))
        .groupBy(*RUN_KEY)
        .count()
    )
    return (
        options.table.join(snp_counts, "run_id", "left")
        .withColumn("n_snp", zeroifnull("count"))
        .withColumn(
            "blocks", expr(f"int(least(n_snp, coalesce(n_blocks, {DEFAULT_BLOCKS})))")
        )
        .withColumns(
            {name: expr(f"if(status = 'ok', {name}, NULL)") for name in SETTING_COLUMNS}
        )
        .drop("count")
    )


def build_request_rows(
    resolved_requests: DataFrame, rows: FitRows, panel: Panel
) -> FitRows:
    """Stage one fit per valid request with enough SNPs, from its study's rows below its cap.

    ``ld`` and ``m`` are summed over the request's annotations.
    """
    annot_names = typed_literal(list(panel.annots), "array<string>")
    annot_sizes = typed_literal(panel.sizes(panel.annots), "array<double>")
    runs = (
        resolved_requests.where("status = 'ok' AND n_snp >= 2")
        .withColumnRenamed("held_intercept", "asked_intercept")
        .select("fit", "run_id", "annots", "chisq_cap", *ROW_OPTION_COLUMNS)
        .withColumn(
            "positions",
            transform("annots", lambda a: array_position(annot_names, a) - 1),
        )
        .withColumn(
            "sizes", transform("positions", lambda position: annot_sizes[position])
        )
        .withColumn("m", array_sum("sizes"))
    )
    filtered_rows = rows.vary(runs, RUN_KEY).transform(filter_chisq)
    columns = ["fit", "site", "chisq", "n", "w_ld", "ld", "m", *ROW_OPTION_COLUMNS]
    projected_df = _with_request_ld(filtered_rows, panel).select(*columns)
    return replace(filtered_rows, table=stage(projected_df, split_by=["estimator"]))


def fit_requests(runs: FitRows, panel: Panel) -> DataFrame:
    """Fit the output of ``build_request_rows``. Solutions of every estimator have coefficients."""
    single_annot_df = _fit_single_annotation(runs.where("estimator != 'partitioned'"))
    multi_annot_df = _fit_multi_annotation(
        runs.where("estimator = 'partitioned'"), panel
    )
    return multi_annot_df.unionByName(single_annot_df, allowMissingColumns=True)


def check_request_conditioning(
    resolved_requests: DataFrame, rows: FitRows, panel: Panel
) -> DataFrame:
    """Return whether the unweighted LD scores of each valid ``run_id`` are ``ill_conditioned``.

    The check ignores the chi-square cap, and runs once per distinct study and annotation list.
    """
    valid_requests = resolved_requests.where("status = 'ok'").select(
        "run_id", "study_id", "fit", "annots"
    )
    unweighted_model = model(
        to_json("annots"), col("annots"), array().cast("array<double>")
    )
    models = valid_requests.groupBy("fit").agg(
        collect_set(unweighted_model).alias("models")
    )
    condition_numbers = compute_condition_numbers(
        rows, panel, models.withColumn("n_blocks", lit(1))
    )
    flags = condition_numbers.select("study_id", "annots", "ill_conditioned")
    return skew_safe_join(valid_requests, flags, ["study_id", "annots"]).select(
        *RUN_KEY, "ill_conditioned"
    )


def _with_request_ld(runs: FitRows, panel: Panel) -> DataFrame:
    """Set each row's ``ld`` to the sum of the scores at its request's ``positions``.

    If the scores are too large to broadcast, the narrow rows are cogrouped with them by tile.
    """
    scores = panel.sites.select("site", "scores")
    if scores.can_broadcast():
        request_ld = expr(
            "aggregate(positions, 0D, (total, position) -> total + scores[position])"
        )
        return skew_safe_join(runs.table, scores, ["site"]).withColumn("ld", request_ld)

    def sum_scores(tile: TileRows) -> dict[str, Sequence]:
        ld = tile.scores[tile.settings["positions"]].sum(axis=0)
        return {
            "site": tile.site,
            "chisq": tile.chisq,
            "n": tile.n,
            "w_ld": tile.w_ld,
            "ld": ld,
        }

    schema = "site bigint, chisq double, n double, w_ld double, ld double"
    rows = map_tiles(
        runs, panel, runs.fits.table.select("fit", "positions"), sum_scores, schema
    )
    return skew_safe_join(
        rows, runs.fits.select("fit", "m", *ROW_OPTION_COLUMNS), FIT_KEY
    )


def _fit_single_annotation(runs: FitRows) -> DataFrame:
    """Run the two-step estimator. Fixed-intercept fits ignore the result of the first step."""
    reweighted = reweight(
        runs, [FREE_STEP, FIXED_STEP], col("cutoff"), col("asked_intercept")
    )
    annotations = runs.fits.select("run_id", "annots", "sizes")
    solutions = skew_safe_join(
        reweighted.solutions(col("blocks")), annotations, RUN_KEY
    )
    return with_coefficient_arrays(solutions, col("annots"), col("sizes")).drop("sizes")


def _fit_multi_annotation(runs: FitRows, panel: Panel) -> DataFrame:
    moments = runs.table.groupBy("fit").agg(
        expr("avg(chisq) AS mean_chisq"), expr("avg(n * ld) AS mean_n_ld")
    )
    request_model = moment_weighted_model(
        "request", col("annots"), col("sizes"), col("mean_n_ld"), col("asked_intercept")
    )
    models = skew_safe_join(moments, runs.fits, FIT_KEY).select(
        "fit", col("blocks").alias("n_blocks"), array(request_model).alias("models")
    )
    return fit_models(runs, panel, models).drop("model")

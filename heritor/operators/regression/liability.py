"""Conversion of case-control heritability from the observed scale to the liability scale."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, try_divide, when

from heritor.functions.normal import normal_pdf, with_two_sided_z
from heritor.functions.numeric import replace_nans_with_null


def to_liability_scale(summary: DataFrame, prevalence: DataFrame) -> DataFrame:
    """Add ``h2_scale``, ``factor``, ``h2_scaled`` and ``h2_scaled_se`` (Lee et al. 2011).

    The observed scale depends on population and sample prevalence, so it is not comparable across
    studies. ``h2_scale`` is ``liability`` if both prevalences are valid, ``observed`` (factor 1)
    if either is missing, and otherwise ``invalid`` (factor null).
    """
    scale = expr("""CASE WHEN samp_prev IS NULL OR pop_prev IS NULL THEN 'observed'
                WHEN least(samp_prev, pop_prev) > 0 AND greatest(samp_prev, pop_prev) < 1
                THEN 'liability' ELSE 'invalid' END""")
    clean_prevalence = replace_nans_with_null(
        prevalence.select("study_id", "samp_prev", "pop_prev")
    )
    # The normal density is symmetric, so the smaller tail gives the threshold's absolute value.
    two_sided_p = expr("2 * least(pop_prev, 1 - pop_prev)")
    variance_over_pdf = try_divide(
        expr("pop_prev * (1 - pop_prev)"), normal_pdf(col("threshold"))
    )
    factor = when(scale == "observed", 1.0).when(
        scale == "liability",
        variance_over_pdf * variance_over_pdf / expr("samp_prev * (1 - samp_prev)"),
    )
    return (
        summary.join(
            with_two_sided_z(clean_prevalence, two_sided_p, "threshold"),
            "study_id",
            "left",
        )
        .select(*summary.columns, scale.alias("h2_scale"), factor.alias("factor"))
        .selectExpr("*", "h2 * factor AS h2_scaled", "h2_se * factor AS h2_scaled_se")
    )

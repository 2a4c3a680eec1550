"""Standard normal distribution functions missing from Spark, accurate in the extreme tails."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, exp, expr, lit, log, sequence, sqrt, when

# Numerators and denominators, highest power first, of the three rational approximations to the
# normal quantile in Wichura (1988), Algorithm AS 241, Applied Statistics 37:477.
CENTRAL_COEFFICIENTS = (
    (
        2.5090809287301226727e3,
        3.3430575583588128105e4,
        6.7265770927008700853e4,
        4.5921953931549871457e4,
        1.3731693765509461125e4,
        1.9715909503065514427e3,
        1.3314166789178437745e2,
        3.3871328727963666080e0,
    ),
    (
        5.2264952788528545610e3,
        2.8729085735721942674e4,
        3.9307895800092710610e4,
        2.1213794301586595867e4,
        5.3941960214247511077e3,
        6.8718700749205790830e2,
        4.2313330701600911252e1,
        1.0,
    ),
)
NEAR_TAIL_COEFFICIENTS = (
    (
        7.74545014278341407640e-4,
        2.27238449892691845833e-2,
        2.41780725177450611770e-1,
        1.27045825245236838258e0,
        3.64784832476320460504e0,
        5.76949722146069140550e0,
        4.63033784615654529590e0,
        1.42343711074968357734e0,
    ),
    (
        1.05075007164441684324e-9,
        5.47593808499534494600e-4,
        1.51986665636164571966e-2,
        1.48103976427480074590e-1,
        6.89767334985100004550e-1,
        1.67638483018380384940e0,
        2.05319162663775882187e0,
        1.0,
    ),
)
FAR_TAIL_COEFFICIENTS = (
    (
        2.01033439929228813265e-7,
        2.71155556874348757815e-5,
        1.24266094738807843860e-3,
        2.65321895265761230930e-2,
        2.96560571828504891230e-1,
        1.78482653991729133580e0,
        5.46378491116411436990e0,
        6.65790464350110377720e0,
    ),
    (
        2.04426310338993978564e-15,
        1.42151175831644588870e-7,
        1.84631831751005468180e-5,
        7.86869131145613259100e-4,
        1.48753612908506148525e-2,
        1.36929880922735805310e-1,
        5.99832206555887937690e-1,
        1.0,
    ),
)

# Enough terms for both tail expansions to reach full precision at TAIL_THRESHOLD.
TAIL_TERMS = 60
TAIL_THRESHOLD = 3.0


def with_two_sided_z(df: DataFrame, p: Column, output_col: str) -> DataFrame:
    """Add the absolute z-score for the two-sided p-value ``p``, or null if ``p`` is not in (0, 1].

    The tail approximations use ``ln p`` rather than ``1 - p`` to preserve precision for very small
    p-values. Polynomial arguments are stored in temporary columns so they are evaluated only once.
    """
    quantile_sql = f"""
        CASE WHEN _depth IS NULL THEN NULL
             WHEN _offset <= 0.425D THEN _offset * {_build_rational_sql(CENTRAL_COEFFICIENTS, "_centre")}
             WHEN _depth <= 5D THEN {_build_rational_sql(NEAR_TAIL_COEFFICIENTS, "_near")}
             ELSE {_build_rational_sql(FAR_TAIL_COEFFICIENTS, "_far")} END"""
    tail_argument = sqrt(math.log(2) - log(when((p > 0.0) & (p <= 1.0), p)))
    return (
        df.withColumns({"_offset": (1.0 - p) / 2.0, "_depth": tail_argument})
        .selectExpr(
            "*",
            "0.180625D - _offset * _offset AS _centre",
            "_depth - 1.6D AS _near",
            "_depth - 5D AS _far",
        )
        .withColumn(output_col, expr(quantile_sql))
        .drop("_offset", "_depth", "_centre", "_near", "_far")
    )


def normal_pdf(z: Column) -> Column:
    """Return the standard normal probability density at ``z``."""
    return exp(z * z * -0.5) / math.sqrt(2 * math.pi)


def normal_sf(z: Column) -> Column:
    """Return the standard normal survival function, ``P(Z > z)``.

    Uses a power series near zero and Laplace's continued fraction in the tails.
    """
    x = F.abs(z)
    term_indices = sequence(lit(TAIL_TERMS), lit(1))
    series = aggregate(
        term_indices, lit(1.0), lambda acc, k: 1.0 + acc * x * x / (2 * k + 1)
    )
    fraction = aggregate(term_indices, x, lambda acc, k: x + k / acc)
    tail = when(x < TAIL_THRESHOLD, 0.5 - normal_pdf(x) * x * series).otherwise(
        normal_pdf(x) / fraction
    )
    return when(z < 0, 1.0 - tail).otherwise(tail)


def _build_rational_sql(coefficients: Sequence[Sequence[float]], argument: str) -> str:
    numerator, denominator = (
        _build_polynomial_sql(terms, argument) for terms in coefficients
    )
    return f"{numerator} / {denominator}"


def _build_polynomial_sql(coefficients: Sequence[float], argument: str) -> str:
    sql = f"{coefficients[0]!r}D"
    for coefficient in coefficients[1:]:
        sql = f"({sql} * {argument} + {coefficient!r}D)"
    return sql

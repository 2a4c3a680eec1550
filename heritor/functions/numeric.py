"""Validation and cleaning helpers for floating-point columns."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, nanvl, when

from heritor.functions.columns import as_column


def is_finite(column: Column | str) -> Column:
    """Check that a value is not null, NaN or infinite. Never returns null."""
    value = as_column(column)
    return value.isNotNull() & (F.abs(value) < math.inf)


def is_p_value(column: Column | str) -> Column:
    """Check that a value is in (0, 1]. Never returns null."""
    value = as_column(column)
    return value.isNotNull() & (value > 0.0) & (value <= 1.0)


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every other number."""
    return nanvl(as_column(column), lit(None))


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(F.abs(value) < math.inf, value)


def replace_nans_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {
            name: nan_to_null(name)
            for name, dtype in df.dtypes
            if dtype in ("float", "double")
        }
    )


def array_sum(values: Column | str) -> Column:
    """Sum an array of doubles, returning null if any element is null."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)

"""Weighted simple linear regression as column expressions over five sufficient statistics."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

from heritor.functions.numeric import finite_or_null

# Below this fraction of its raw second moment, the variance of x is only rounding error.
SINGULAR_VARIANCE_TOLERANCE = 1e-12


class LineSums(NamedTuple):
    """The names of the columns that hold the weighted sums of 1, x, y, x * x and x * y."""

    w: str
    x: str
    y: str
    xx: str
    xy: str

    @classmethod
    def named(cls, prefix: str) -> "LineSums":
        """Build the five column names from a common prefix."""
        return cls(*(f"{prefix}_{term}" for term in cls._fields))

    def aggregates(self, weight: str, x: str, y: str) -> list[Column]:
        """Return the weighted sum aggregates for the given columns, ignoring null-weight rows."""
        terms = ("1D", x, y, f"{x} * {x}", f"{x} * {y}")
        return [
            expr(f"sum({weight} * {term}) AS {name}") for name, term in zip(self, terms)
        ]

    def intercept(self) -> Column:
        """Return the fitted intercept, or null if there is no unique solution."""
        return self._over_determinant(f"{self.xx} * {self.y} - {self.x} * {self.xy}")

    def slope(self) -> Column:
        """Return the fitted slope, or null if there is no unique solution."""
        return self._over_determinant(f"{self.w} * {self.xy} - {self.x} * {self.y}")

    def slope_through(self, intercept: str) -> Column:
        """Return the fitted slope with the intercept fixed at the value of the named column."""
        return finite_or_null(
            expr(f"try_divide({self.xy} - {intercept} * {self.x}, {self.xx})")
        )

    def _over_determinant(self, numerator: str) -> Column:
        determinant = f"({self.w} * {self.xx} - {self.x} * {self.x})"
        is_nonsingular = (
            f"{determinant} > {SINGULAR_VARIANCE_TOLERANCE}D * {self.w} * {self.xx}"
        )
        return finite_or_null(
            expr(f"if({is_nonsingular}, ({numerator}) / {determinant}, NULL)")
        )

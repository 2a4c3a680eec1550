"""SNP rows for many regressions, batched so that each pass over the data serves all of them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from heritor.operators.joins import skew_safe_join
from heritor.operators.measuring import Measured, checkpoint_and_measure

FIT_KEY = ("fit",)
STUDY_KEY = ("study_id",)


@dataclass(frozen=True)
class FitRows:
    """Regression input rows keyed by an integer ``fit`` id, plus a lookup table for those ids.

    ``table`` has ``fit, site, z, chisq, n, ld, w_ld, m``, with at most one row per fit and site.
    It omits the natural keys, since joining and grouping on an integer takes half the time.
    ``fits`` has one row per ``fit``, with the ``keys`` columns that results are reported under.
    """

    table: DataFrame
    fits: Measured
    keys: Sequence[str] = STUDY_KEY

    def transform(self, func: Callable[..., DataFrame], *args: object) -> "FitRows":
        """Return a copy with ``table`` replaced by ``func(table, *args)``."""
        return replace(self, table=func(self.table, *args))

    def where(self, condition: Column | str) -> "FitRows":
        """Return a copy with ``table`` filtered by ``condition`` and ``fits`` unchanged."""
        return replace(self, table=self.table.where(condition))

    def named(self, results: DataFrame) -> DataFrame:
        """Replace the ``fit`` id in ``results`` with the corresponding ``keys`` columns."""
        value_cols = [name for name in results.columns if name != "fit"]
        fit_lookup = self.fits.select("fit", *self.keys)
        return skew_safe_join(results, fit_lookup, FIT_KEY).select(
            *self.keys, *value_cols
        )

    def vary(
        self, fit_specs: DataFrame, keys: Sequence[str], on: Sequence[str] = ()
    ) -> "FitRows":
        """Derive a new fit, identified by ``keys``, from each row of ``fit_specs``.

        Each new fit inherits the rows of the parent in its ``fit`` column. With ``on``, it inherits
        only the rows that also match on those columns.
        """
        child_fits = assign_fit_ids(fit_specs.withColumnRenamed("fit", "parent"))
        return FitRows(fan_out(self.table, child_fits, on), child_fits, keys)


def assign_fit_ids(fits: DataFrame) -> Measured:
    """Add a monotonically increasing ``fit`` id in row order and checkpoint the table."""
    return checkpoint_and_measure(fits.withColumn("fit", monotonically_increasing_id()))


def fan_out(rows: DataFrame, child_fits: Measured, on: Sequence[str] = ()) -> DataFrame:
    """Replicate each row for every child of its fit, taking the child's ``fit`` id and columns.

    Rows are replicated during the scan, so the copies are neither materialised nor shuffled.
    """
    overridden_cols = [
        name for name in child_fits.table.columns if name not in ("fit", *on)
    ]
    parent_rows = rows.drop(*overridden_cols).withColumnRenamed("fit", "parent")
    return skew_safe_join(parent_rows, child_fits, ["parent", *on]).drop("parent")

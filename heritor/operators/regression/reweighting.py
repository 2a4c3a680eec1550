"""Iteratively reweighted simple linear regression, batched over any number of fits.

Each iteration solves all fits in one scan: the current coefficients are joined to each fit's rows,
which are then aggregated into five sums per fit. The *state* has one row per fit and holds
everything needed by the next iteration. As long as it is small enough to broadcast, only the final
state is checkpointed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, first, isnotnull, lit, when

from heritor.operators.fit_rows import FIT_KEY, FitRows
from heritor.operators.joins import skew_safe_join
from heritor.operators.measuring import (
    Measured,
    measure_with_row_bound,
    checkpoint_and_measure,
)
from heritor.operators.regression.jackknife import assign_blocks, leave_one_out
from heritor.operators.regression.lines import LineSums
from heritor.operators.regression.weights import (
    NULL_INTERCEPT,
    h2_per_snp,
    moment_h2,
    regression_weight,
)

SOLVES_PER_STEP = 3


@dataclass(frozen=True)
class RegressionStep:
    """One regression within an estimator, over the rows matching the SQL predicate ``uses``.

    The state columns ``<name>_intercept`` and ``<name>_slope`` hold the coefficients used to
    weight the step's next iteration.
    """

    name: str
    uses: str

    @property
    def sums(self) -> LineSums:
        """The column names of this step's sums."""
        return LineSums.named(self.name)

    def weight(self) -> Column:
        """Return a row's weight for the next iteration, or null if the step excludes the row."""
        weight = regression_weight(f"{self.name}_intercept", f"{self.name}_slope")
        return when(expr(self.uses), weight)

    def weighted_by(self, intercept: Column, h2: Column) -> dict[str, Column]:
        """Return the state columns that weight the next iteration by these estimates."""
        slope = h2_per_snp(h2, col("fit_m"))
        return {f"{self.name}_intercept": intercept, f"{self.name}_slope": slope}


# The free step estimates an intercept and a slope; the fixed step estimates only a slope.
FREE_STEP = RegressionStep("free", uses="fit_cutoff IS NULL OR chisq < fit_cutoff")
FIXED_STEP = RegressionStep("held", uses="true")


@dataclass(frozen=True)
class ReweightedFits:
    """Fits with final weights, ready for the last solve."""

    rows: FitRows
    steps: Sequence[RegressionStep]
    state: Measured

    def point_estimates(self) -> DataFrame:
        """Return ``fit, n_snp, intercept, h2``. Omitting standard errors avoids a row shuffle."""
        sums = with_step_sums(self.rows.table, self.state, self.steps[-1])
        intercept = (
            col("held_intercept")
            if FIXED_STEP in self.steps
            else FREE_STEP.sums.intercept()
        )
        return sums.withColumn("intercept", intercept).select(
            "fit", "n_snp", "intercept", self._h2().alias("h2")
        )

    def solutions(self, n_blocks: Column | int) -> DataFrame:
        """Solve on all rows and with each of ``n_blocks`` blocks left out (see ``jackknife``)."""
        return self.solve_blocked(assign_blocks(self.rows.table, FIT_KEY, n_blocks))

    def solve_blocked(
        self, blocked_df: DataFrame, blocking_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Compute ``solutions`` from rows with a ``block``, per value of ``blocking_keys``.

        Each jackknife replicate uses its own intercept to estimate its slope, so the uncertainty
        of the first step propagates to the standard error of the second.
        """
        block_sums = self.rows.named(
            _with_step_weights(blocked_df, self.state, self.steps)
            .groupBy("fit", *blocking_keys, "block")
            .agg(
                expr("count(*) AS n_snp"),
                *_passthrough_aggregates(["given_intercept"]),
                *_sum_aggregates(self.steps),
            )
        )
        keys = [*self.rows.keys, *blocking_keys]
        sum_columns = [name for step in self.steps for name in step.sums]
        return (
            leave_one_out(block_sums, keys, sum_columns, carried=["given_intercept"])
            .withColumn("intercept", _resolve_intercept(self.steps))
            .select(
                *keys,
                "block",
                "n_snp",
                "n_omitted",
                isnotnull("given_intercept").alias("held"),
                "intercept",
                when(expr("n_snp + n_omitted > 1"), self._h2()).alias("h2"),
            )
        )

    def _h2(self) -> Column:
        return (
            FIXED_STEP.sums.slope_through("intercept")
            if FIXED_STEP in self.steps
            else FREE_STEP.sums.slope()
        )


def reweight(
    rows: FitRows,
    steps: Sequence[RegressionStep],
    cutoff: Column | float | None = None,
    intercept: Column | float | None = None,
) -> ReweightedFits:
    """Run ``FREE_STEP``, ``FIXED_STEP`` or both in order, stopping before the last solve.

    The free step only uses rows with chi-square below ``cutoff``. The fixed step uses
    ``intercept`` where given, and otherwise the free step's estimate.
    """
    state = build_initial_state(rows.table, cutoff, intercept)
    if FREE_STEP in steps:
        state = _iterate_step(
            rows, state, FREE_STEP, FREE_STEP.sums.intercept(), FREE_STEP.sums.slope()
        )
    if FIXED_STEP in steps:
        if FREE_STEP in steps:
            state = _aggregate_step(rows, state, FREE_STEP)
        fixed_intercept = col("held_intercept")
        initial_h2 = moment_h2(
            col("mean_chisq"), col("mean_n_ld"), col("fit_m"), fixed_intercept
        )
        state = state.withColumn("held_intercept", _resolve_intercept(steps)).drop(
            *FREE_STEP.sums
        )
        state = state.withColumns(FIXED_STEP.weighted_by(fixed_intercept, initial_h2))
        state = _iterate_step(
            rows,
            state,
            FIXED_STEP,
            fixed_intercept,
            FIXED_STEP.sums.slope_through("held_intercept"),
        )
    return ReweightedFits(rows, steps, checkpoint_and_measure(state))


def build_initial_state(
    rows: DataFrame,
    cutoff: Column | float | None = None,
    intercept: Column | float | None = None,
) -> DataFrame:
    """Compute per-fit options, means and ``h_start``, the moment estimate for ``FREE_STEP``."""
    options = {
        "fit_m": col("m"),
        "fit_cutoff": lit(cutoff),
        "given_intercept": lit(intercept),
    }
    n_free, *free_means = (
        expr(f"{aggregate} FILTER (WHERE {FREE_STEP.uses})")
        for aggregate in ("count(*)", "avg(chisq)", "avg(n * ld)")
    )
    null_intercept = lit(NULL_INTERCEPT)
    return (
        rows.withColumns(
            {name: value.cast("double") for name, value in options.items()}
        )
        .groupBy("fit")
        .agg(
            *_passthrough_aggregates(options),
            expr("count(*) AS n_snp"),
            expr("avg(chisq) AS mean_chisq"),
            expr("avg(n * ld) AS mean_n_ld"),
            n_free.alias("n_free"),
            moment_h2(*free_means, first("fit_m"), null_intercept).alias("h_start"),
        )
        .withColumns(FREE_STEP.weighted_by(null_intercept, col("h_start")))
    )


def with_step_sums(rows: DataFrame, state: Measured, step: RegressionStep) -> DataFrame:
    """Return each fit's numeric state columns plus the step's sums under the current weights."""
    numeric_columns = [
        name
        for name, dtype in state.table.dtypes
        if name != "fit" and dtype != "string"
    ]
    return (
        _with_step_weights(rows, state, [step])
        .groupBy("fit")
        .agg(*_sum_aggregates([step]), *_passthrough_aggregates(numeric_columns))
    )


def _aggregate_step(rows: FitRows, state: DataFrame, step: RegressionStep) -> DataFrame:
    return with_step_sums(
        rows.table, measure_with_row_bound(state, rows.fits.n_rows), step
    )


def _iterate_step(
    rows: FitRows, state: DataFrame, step: RegressionStep, intercept: Column, h2: Column
) -> DataFrame:
    """Run all but the last iteration of a step, each weighted by the previous estimates."""
    state_updates = step.weighted_by(intercept, h2)
    for _ in range(SOLVES_PER_STEP - 1):
        state = (
            _aggregate_step(rows, state, step)
            .withColumns(state_updates)
            .drop(*step.sums)
        )
    return state


def _resolve_intercept(steps: Sequence[RegressionStep]) -> Column:
    given_intercept = col("given_intercept")
    return (
        coalesce(given_intercept, FREE_STEP.sums.intercept())
        if FREE_STEP in steps
        else given_intercept
    )


def _with_step_weights(
    rows: DataFrame, state: Measured, steps: Sequence[RegressionStep]
) -> DataFrame:
    """Add the regressor ``x``, scaled so that its slope is heritability, and each step's weight."""
    weights = {f"{step.name}_weight": step.weight() for step in steps}
    return skew_safe_join(rows, state, FIT_KEY).withColumns(
        {"x": expr("try_divide(n * ld, m)"), **weights}
    )


def _sum_aggregates(steps: Sequence[RegressionStep]) -> list[Column]:
    return [
        agg
        for step in steps
        for agg in step.sums.aggregates(f"{step.name}_weight", "x", "chisq")
    ]


def _passthrough_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return ``first`` aggregates for columns that are constant within a group."""
    return [expr(f"first({name}) AS {name}") for name in columns]

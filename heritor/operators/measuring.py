"""Measure table sizes so that every broadcast and collect is guarded by a size check."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, BooleanType, DataType, NumericType, StructField

from heritor.functions.columns import quoted
from heritor.scratch import checkpoint, stage

BROADCAST_LIMIT_SETTING = "spark.heritor.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024

BYTES_PER_FIELD = 8
BYTES_PER_ROW = 16


@dataclass(frozen=True)
class Measured:
    """A DataFrame with its size statistics and any additional observed metrics (``figures``).

    ``column_bytes`` holds the total size of each variable-width column.
    ``broadcast_limit`` can set a lower broadcast threshold for this table than the session's.
    """

    table: DataFrame
    n_rows: int
    column_bytes: Mapping[str, int]
    figures: Mapping[str, Any]
    broadcast_limit: float = math.inf

    @property
    def n_bytes(self) -> int:
        """The estimated in-memory size of the table in bytes."""
        fields = self.table.schema.fields
        variable_bytes = (
            self.column_bytes[f.name]
            for f in fields
            if not _has_fixed_width(f.dataType)
        )
        return self.n_rows * (BYTES_PER_ROW + BYTES_PER_FIELD * len(fields)) + sum(
            variable_bytes
        )

    def can_broadcast(self) -> bool:
        """Return whether the table is within both its own and the session's broadcast limit."""
        conf = self.table.sparkSession.conf
        session_limit = conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
        return self.n_bytes <= min(int(session_limit), self.broadcast_limit)

    def where(self, condition: Column | str) -> "Measured":
        """Filter the rows. The recorded sizes become upper bounds."""
        return replace(self, table=self.table.where(condition))

    def select(self, *columns: Column | str) -> "Measured":
        """Select existing columns or numeric expressions derived from them."""
        return replace(self, table=self.table.select(*columns))


def checkpoint_and_measure(df: DataFrame, **metrics: Column) -> Measured:
    """Checkpoint a DataFrame, computing its size and the aggregate ``metrics`` in the same job."""
    return _store_and_measure(df, checkpoint, metrics)


def measure_as_parquet(df: DataFrame) -> Measured:
    """Stage a DataFrame as Parquet and measure it. Suited to tables with one row per variant."""
    return _store_and_measure(df, stage, {})


def measure_with_row_bound(numeric_df: DataFrame, max_rows: int | None) -> Measured:
    """Measure a numeric table that is joined only once and has at most ``max_rows`` rows.

    If that bound makes it small enough to broadcast, it is not materialised but computed lazily by
    the join. This requires adaptive query execution, without which a slow broadcast would time out.
    """
    aqe_enabled = (
        numeric_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    )
    if max_rows is not None and aqe_enabled:
        estimated = Measured(numeric_df, max_rows, column_bytes={}, figures={})
        if estimated.can_broadcast():
            return estimated
    return checkpoint_and_measure(numeric_df)


def collect_with_limit(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a metadata table, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows


def _store_and_measure(
    df: DataFrame,
    materialise: Callable[[DataFrame], DataFrame],
    metrics: Mapping[str, Column],
) -> Measured:
    variable_width_fields = [
        field for field in df.schema if not _has_fixed_width(field.dataType)
    ]
    fields_by_alias = {
        f"length_{index}": field for index, field in enumerate(variable_width_fields)
    }
    observation = Observation()
    materialised = materialise(
        df.observe(
            observation,
            expr("count(*) AS n_rows"),
            *(
                expr(f"sum({_build_field_size_sql(field)}) AS {name}")
                for name, field in fields_by_alias.items()
            ),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    observed = observation.get
    column_bytes = {
        field.name: observed[name] or 0 for name, field in fields_by_alias.items()
    }
    return Measured(
        materialised,
        observed["n_rows"],
        column_bytes,
        {name: observed[name] for name in metrics},
    )


def _has_fixed_width(data_type: DataType) -> bool:
    return isinstance(data_type, NumericType | BooleanType)


def _build_field_size_sql(field: StructField) -> str:
    name = quoted(field.name)
    data_type = field.dataType
    if isinstance(data_type, ArrayType) and _has_fixed_width(data_type.elementType):
        return f"{BYTES_PER_FIELD} * (array_size({name}) + 2)"
    return f"octet_length(CAST({name} AS STRING)) + {BYTES_PER_FIELD}"

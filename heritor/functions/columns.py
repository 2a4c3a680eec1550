"""Helpers for quoting column names and building literals of nested types."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, from_json, lit


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, treating dots literally. Columns are returned as is."""
    return col(quoted(column)) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_double_array(column_names: Sequence[str]) -> Column:
    """Combine zero or more columns into an array of doubles."""
    return expr(f"CAST(array({', '.join(map(quoted, column_names))}) AS ARRAY<DOUBLE>)")


def typed_literal(values: list, data_type: str) -> Column:
    """Build a single literal of SQL type ``data_type`` from a possibly empty or nested list."""
    return from_json(lit(json.dumps(values)), data_type)

"""Helpers for comparing results and reading output files without Spark."""

import gzip
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def assert_same_rows(
    actual: DataFrame, expected: pd.DataFrame | pa.Table, rtol: float = 1e-6
) -> None:
    """Assert equal columns and rows, ignoring row order. Missing numbers must be null, not NaN.

    A true zero can appear as floating-point noise on either side, so the absolute tolerance is
    scaled by the column's median magnitude.
    """
    actual_table = actual.toArrow()
    float_cols = [
        field.name for field in actual_table.schema if pa.types.is_floating(field.type)
    ]
    assert not [
        name for name in float_cols if pc.any(pc.is_nan(actual_table[name])).as_py()
    ]
    if isinstance(expected, pd.DataFrame):
        expected = pa.Table.from_pandas(expected, preserve_index=False)
    assert actual_table.column_names == expected.column_names

    nullable_schema = pa.schema(
        [(field.name, field.type) for field in actual_table.schema]
    )
    sort_cols = [
        name for name in actual_table.column_names if name not in float_cols
    ] + float_cols
    actual_pdf, expected_pdf = (
        table.cast(nullable_schema)
        .to_pandas()
        .sort_values(sort_cols)
        .reset_index(drop=True)
        for table in (actual_table, expected)
    )
    pd.testing.assert_frame_equal(
        actual_pdf.drop(columns=float_cols),
        expected_pdf.drop(columns=float_cols),
        rtol=0,
    )
    for name in float_cols:
        median_magnitude = expected_pdf[name].abs().fillna(0).median()
        np.testing.assert_allclose(
            actual_pdf[name],
            expected_pdf[name],
            rtol,
            rtol * median_magnitude / 1e4,
            err_msg=name,
        )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def read_tsv(directory: Path) -> tuple[list[str], list[list[str]]]:
    """Return the header shared by all part files and their sorted data rows, split into fields."""
    headers, rows = set(), []
    for part_file in directory.glob("part-*"):
        raw = (
            gzip.decompress(part_file.read_bytes())
            if part_file.suffix == ".gz"
            else part_file.read_bytes()
        )
        header, *data_lines = raw.decode().splitlines()
        headers.add(header)
        rows += [line.split("\t") for line in data_lines]
    (header,) = headers
    return header.split("\t"), sorted(rows)


def list_output_names(directory: Path, suffix: str) -> set[str]:
    """Return the names of the outputs ending in ``suffix``, with the suffix removed."""
    return {path.name.removesuffix(suffix) for path in directory.glob(f"*{suffix}")}


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }

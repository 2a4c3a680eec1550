"""Cross-product matrices for regressions on many annotations.

A model of k annotations needs the weighted cross products of the columns
``1, n * ld_1, ..., n * ld_k, chisq``. That is about 1,500 sums for a wide panel: too many for SQL
aggregates, but one matrix product in NumPy. Each genome tile produces one small matrix per fit,
model and jackknife block, and only these matrices are shuffled to the solver.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heritor.operators.fit_rows import FitRows
from heritor.operators.panel import Panel
from heritor.operators.regression.tiles import TileRows, map_tiles

MODEL_COLUMNS = (
    "model string, annots array<string>, m array<double>, given_intercept double"
)
PRODUCT_COLUMNS = "blocks array<int>, counts array<bigint>, triangles binary"


@dataclass(frozen=True)
class CrossProducts:
    """Per-block row counts and cross-product matrices for one model of one fit."""

    annots: list[str]
    m: np.ndarray
    held_intercept: float | None
    counts: np.ndarray
    matrices: np.ndarray


Solver = Callable[[CrossProducts], Mapping[str, Sequence]]


def model(
    name: Column | str,
    annots: Column,
    m: Column,
    weighting: tuple[Column, Column] | None = None,
    held_intercept: Column | float | None = None,
) -> Column:
    """Build a model specification struct from arrays of annotation names and sizes.

    ``weighting`` is the intercept and per-SNP slope used to compute ``regression_weight``.
    If omitted, rows are weighted by ``1 / max(w_ld, 1)`` alone.
    """
    intercept, slope = weighting or (lit(1.0), lit(0.0))
    return struct(
        lit(name).alias("model"),
        annots.alias("annots"),
        m.alias("m"),
        lit(held_intercept).cast("double").alias("given_intercept"),
        intercept.alias("intercept"),
        slope.alias("slope"),
    )


def solve_models(
    rows: FitRows, panel: Panel, models: DataFrame, solver: Solver, output_ddl: str
) -> DataFrame:
    """Sum the cross products for each fit and model, and pass the totals to ``solver``.

    ``models`` holds ``n_blocks`` and an array ``models`` for each ``fit``. The solver returns the
    columns in ``output_ddl`` as equal-length sequences, with NaN for null. Every output row also
    includes the fit's keys, ``model, annots, m`` and ``given_intercept``.
    """
    schema = StructType.fromDDL(f"fit bigint, {MODEL_COLUMNS}, {output_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def solve_group(partials: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        metadata_row, totals = _sum_partials(partials)
        solution = solver(totals)
        repeat_indices = np.zeros(len(next(iter(solution.values()))), dtype=np.int64)
        arrays = [
            (
                _to_arrow(solution[field.name], field.type)
                if field.name in solution
                else metadata_row[field.name].take(repeat_indices)
            )
            for field in arrow_schema
        ]
        yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    compute_products = partial(
        _compute_tile_products,
        position={name: i for i, name in enumerate(panel.annots)},
    )
    products = map_tiles(
        rows, panel, models, compute_products, f"{MODEL_COLUMNS}, {PRODUCT_COLUMNS}"
    )
    return rows.named(
        products.groupBy("fit", "model").applyInArrow(solve_group, schema)
    )


def _compute_tile_products(
    rows: TileRows, position: Mapping[str, int]
) -> dict[str, list]:
    """Compute the upper triangle of a tile's cross-product matrix for each model and block."""
    specs = rows.settings["models"]
    blocks, starts, counts = np.unique(
        _get_block_ids(rows), return_index=True, return_counts=True
    )
    triangles = []
    for spec in specs:
        with np.errstate(all="ignore"):
            design = _build_weighted_design(
                rows, spec, [position[name] for name in spec["annots"]]
            )
            matrices = np.array(
                [block @ block.T for block in np.split(design, starts[1:], axis=1)]
            )
        triangles.append(matrices[:, *np.triu_indices(len(design))].tobytes())
    metadata_fields = ("model", "annots", "m", "given_intercept")
    return {
        **{name: [spec[name] for spec in specs] for name in metadata_fields},
        "blocks": [blocks.tolist()] * len(specs),
        "counts": [counts.tolist()] * len(specs),
        "triangles": triangles,
    }


def _get_block_ids(rows: TileRows) -> np.ndarray:
    """Return each row's jackknife block, using the same formula as ``equal_size_bucket``."""
    ranks = rows.settings["offset"] + np.arange(len(rows.n))
    n_ranked = rows.settings["n_ranked"]
    return ((ranks + 1) * min(n_ranked, rows.settings["n_blocks"]) - 1) // n_ranked


def _build_weighted_design(
    rows: TileRows, spec: Mapping, annot_indices: list[int]
) -> np.ndarray:
    """Stack the constant, regressors and response, scaled by the square root of the weights."""
    ld = rows.scores[annot_indices]
    slope = math.nan if spec["slope"] is None else spec["slope"]
    expected_chisq = spec["intercept"] + slope * rows.n * np.maximum(
        ld.sum(axis=0), 1.0
    )
    sqrt_weight = 1.0 / (expected_chisq * np.sqrt(np.maximum(rows.w_ld, 1.0)))
    return np.vstack(
        [sqrt_weight, ld * (rows.n * sqrt_weight), rows.chisq * sqrt_weight]
    )


def _sum_partials(
    partials: Iterator[pa.RecordBatch],
) -> tuple[pa.RecordBatch, CrossProducts]:
    """Sum a model's partial matrices batch by batch; return one metadata row and the totals."""
    counts, sums = Counter(), defaultdict(float)
    for batch in partials:
        metadata_row = batch.slice(0, 1)
        for row in batch.select(["blocks", "counts", "triangles"]).to_pylist():
            triangles = np.frombuffer(row["triangles"]).reshape(len(row["blocks"]), -1)
            for block, count, triangle in zip(row["blocks"], row["counts"], triangles):
                counts[block] += count
                sums[block] += triangle
    annots, m, intercept = (
        metadata_row[name][0].as_py() for name in ("annots", "m", "given_intercept")
    )
    blocks, dim = range(len(sums)), len(annots) + 2
    row_idx, col_idx = np.triu_indices(dim)
    matrices = np.empty((len(blocks), dim, dim))
    matrices[:, row_idx, col_idx] = matrices[:, col_idx, row_idx] = np.array(
        [sums[b] for b in blocks]
    )
    block_sizes = np.array([counts[block] for block in blocks])
    return metadata_row, CrossProducts(
        annots, np.array(m), intercept, block_sizes, matrices
    )


def _to_arrow(values: Sequence, data_type: pa.DataType) -> pa.Array:
    if not pa.types.is_list(data_type):
        return pa.array(values, data_type, from_pandas=True)
    n_rows, width = np.shape(values)
    elements = pa.array(np.ravel(values), data_type.value_type, from_pandas=True)
    return pa.ListArray.from_arrays(np.arange(n_rows + 1) * width, elements, data_type)

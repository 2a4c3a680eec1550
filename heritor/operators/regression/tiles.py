"""Cogroup the rows of many fits with the per-annotation LD scores of a wide panel.

Joining a SNP's scores onto its row in every study would increase the data volume tenfold. Instead,
the narrow rows are shuffled to the scores: each task receives one panel tile and that tile's rows
for a bounded number of fits. This bounds the task size regardless of study or panel size.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heritor.operators.fit_rows import FIT_KEY, FitRows
from heritor.operators.ordering import count_tiles, compute_tile_offsets, with_tile
from heritor.operators.panel import Panel

FITS_PER_TASK = 128
TASKS_PER_CORE = 4


@dataclass(frozen=True)
class TileRows:
    """One fit's rows in one tile, in genome order. ``scores`` has one row per annotation.

    ``settings`` holds the per-fit columns and those from ``compute_tile_offsets``.
    """

    settings: Mapping[str, Any]
    site: np.ndarray
    snp: pa.ChunkedArray
    chisq: np.ndarray
    n: np.ndarray
    w_ld: np.ndarray
    scores: np.ndarray


Kernel = Callable[[TileRows], Mapping[str, Sequence]]


def map_tiles(
    rows: FitRows, panel: Panel, settings: DataFrame, kernel: Kernel, schema_ddl: str
) -> DataFrame:
    """Apply ``kernel`` to each fit's rows in each tile.

    ``settings`` has one row per ``fit``. ``kernel`` must return a sequence for each column in
    ``schema_ddl``. The result contains ``fit`` followed by those columns.
    """
    n_tasks = _tasks_per_tile(rows, panel)
    first_task_id = col("tile") * n_tasks
    task_id = first_task_id + pmod(xxhash64("fit"), lit(n_tasks))
    tile_task_ids = explode(sequence(first_task_id, first_task_id + (n_tasks - 1)))

    snps = with_tile(rows.table).select(
        task_id.alias("task"), "fit", "site", "chisq", "n"
    )
    sites = with_tile(panel.sites.table).select(
        tile_task_ids.alias("for_task"), "site", "snp", "w_ld", "scores"
    )
    fits = (
        compute_tile_offsets(rows.table, FIT_KEY)
        .join(settings, "fit")
        .withColumn("for_task", task_id)
    )
    # A cogroup takes only two inputs, so union the sites and fits into one DataFrame.
    context = sites.unionByName(fits.drop("tile"), allowMissingColumns=True)

    schema = StructType.fromDDL(f"fit bigint, {schema_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(task_snps: pa.Table, task_context: pa.Table) -> pa.Table:
        tables = [arrow_schema.empty_table()]
        for tile_rows in _split_by_fit(task_snps, task_context):
            result = kernel(tile_rows)
            fit_ids = np.full(
                len(next(iter(result.values()))), tile_rows.settings["fit"]
            )
            tables.append(pa.table({"fit": fit_ids, **result}, schema=arrow_schema))
        return pa.concat_tables(tables).combine_chunks()

    return (
        snps.groupBy("task")
        .cogroup(context.groupBy("for_task"))
        .applyInArrow(apply_kernel, schema)
    )


def _tasks_per_tile(rows: FitRows, panel: Panel) -> int:
    """Choose a task count that bounds the fits per task and uses every core on a small panel."""
    n_cores = rows.table.sparkSession.sparkContext.defaultParallelism
    parallelism_target = TASKS_PER_CORE * n_cores // count_tiles(panel.sites.n_rows)
    return max(
        1,
        math.ceil(rows.fits.n_rows / FITS_PER_TASK),
        min(parallelism_target, rows.fits.n_rows),
    )


def _split_by_fit(snps: pa.Table, context: pa.Table) -> Iterator[TileRows]:
    sites = context.filter(context["site"].is_valid()).sort_by("site")
    scores = sites["scores"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    scores = np.ascontiguousarray(scores.reshape(len(sites), -1).T)

    remaining = snps.sort_by([("fit", "ascending"), ("site", "ascending")])
    for settings in (
        context.filter(context["fit"].is_valid()).sort_by("fit").to_pylist()
    ):
        fit_snps = remaining[: settings["n_in_tile"]]
        remaining = remaining[settings["n_in_tile"] :]
        site = fit_snps["site"].to_numpy()
        site_indices = np.searchsorted(sites["site"].to_numpy(), site)
        yield TileRows(
            settings,
            site=site,
            snp=sites["snp"].take(site_indices),
            chisq=fit_snps["chisq"].to_numpy(),
            n=fit_snps["n"].to_numpy(),
            w_ld=sites["w_ld"].to_numpy()[site_indices],
            scores=scores.take(site_indices, axis=1),
        )

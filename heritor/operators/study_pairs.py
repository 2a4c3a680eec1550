"""Pairwise study comparisons using block matrix multiplication.

A self-join on SNP would produce one row per study pair per SNP. Instead, studies are
hash-partitioned into shards. Each task processes two shards over a bounded set of SNPs and
computes the sums for all of their study pairs with a matrix product.
"""

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, collect_set

from heritor.functions.variants import with_variant_key
from heritor.operators.fit_rows import FIT_KEY, STUDY_KEY, assign_fit_ids
from heritor.operators.joins import skew_safe_join
from heritor.operators.measuring import Measured, checkpoint_and_measure
from heritor.scratch import stage

PAIR_KEY = ("fit_a", "fit_b")

STUDIES_PER_SHARD = 128
SNPS_PER_BUCKET = 8192
SKETCH_SIZE = 8192

# A variance below this fraction of the raw second moment is treated as rounding error.
ZERO_VARIANCE_TOLERANCE = 1e-12

# Sums needed for the Pearson correlation, as (first study's factor, second study's factor).
CORRELATION_SUMS = {
    "a": ("x", "one"),
    "b": ("one", "x"),
    "aa": ("xx", "one"),
    "bb": ("one", "xx"),
    "ab": ("x", "x"),
}

FactorFunction = Callable[[pd.DataFrame], Mapping[str, pd.Series]]


def compute_pairwise_sums(
    rows: DataFrame,
    n_studies: int,
    bucket_cols: Sequence[str],
    item_col: str,
    factor_fn: FactorFunction,
    sum_specs: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Compute ``n_shared`` and the requested sums per bucket and study pair with shared items.

    Studies are identified by ``fit`` and have at most one row per ``item_col`` value. The integer
    ``bucket_cols`` must group a bounded number of items. Each entry of ``sum_specs`` names two
    factors from ``factor_fn`` to multiply: the first from the study with the lower ID, the second
    from the other. The constant factor ``one`` is always available.

    Rows with a non-finite factor are excluded from the sums, since NaN would propagate even to
    pairs that do not share the item. ``n_sound`` counts the shared items that were included.
    """
    sum_specs = {"n_shared": ("one", "one"), "n_sound": ("sound", "sound"), **sum_specs}

    def compute_block_sums(cells: pd.DataFrame) -> pd.DataFrame:
        fit_ids, first_idx, col_idx = np.unique(
            cells["fit"], return_index=True, return_inverse=True
        )
        row_idx, items = pd.factorize(cells[item_col])
        factors = pd.DataFrame(factor_fn(cells))
        is_finite = np.isfinite(factors).all(axis=1)
        factors.loc[~is_finite] = 0.0
        matrices = {}
        for name, values in factors.assign(one=1.0, sound=is_finite).items():
            matrices[name] = np.zeros((len(items), len(fit_ids)))
            matrices[name][row_idx, col_idx] = values
        a, b = _get_task_pairs(cells["side"].to_numpy()[first_idx])
        totals = {
            name: (matrices[left].T @ matrices[right])[a, b]
            for name, (left, right) in sum_specs.items()
        }
        bucket_values = {name: cells[name].iat[0] for name in bucket_cols}
        pairs = pd.DataFrame(
            {**bucket_values, "fit_a": fit_ids[a], "fit_b": fit_ids[b], **totals}
        )
        return pairs[totals["n_shared"] > 0]

    schema = [f"{name} bigint" for name in (*bucket_cols, *PAIR_KEY)] + [
        f"{name} double" for name in sum_specs
    ]
    return (
        _replicate_to_shard_pairs(rows, "fit", n_studies)
        .groupBy(*bucket_cols, "shard_pair")
        .applyInPandas(compute_block_sums, ", ".join(schema))
        .withColumn("n_shared", col("n_shared").cast("bigint"))
    )


def generate_study_pairs(studies: Measured) -> DataFrame:
    """Return the ``PAIR_KEY`` of each unordered study pair, via a self-join on shard pair."""
    replicated = _replicate_to_shard_pairs(
        studies.table.select("fit"), "fit", studies.n_rows
    )
    left, right = (
        replicated.toDF(f"fit_{side}", "shard_pair", f"side_{side}") for side in "ab"
    )
    pairs = left.join(right, "shard_pair").where("fit_a < fit_b AND side_a = -side_b")
    return pairs.select(*PAIR_KEY)


def join_study_columns(pairs: DataFrame, studies: Measured) -> DataFrame:
    """Join ``study_a``, ``study_b`` and the other study columns, suffixed ``_a`` and ``_b``."""
    columns = [name for name in studies.table.columns if name != "fit"]
    for side in "ab":
        rename_map = {name: f"{name.removesuffix('_id')}_{side}" for name in columns}
        pairs = skew_safe_join(
            pairs.withColumnRenamed(f"fit_{side}", "fit"), studies, FIT_KEY
        )
        pairs = pairs.drop("fit").withColumnsRenamed(rename_map)
    return pairs


def study_pair_overlap(snps: DataFrame) -> DataFrame:
    """Compute ``n_shared``, ``jaccard`` and ``chisq_corr`` for each study pair that shares SNPs.

    A resubmitted study has a correlation near 1. ``snps`` must have one row per study and SNP.
    """
    staged = stage(snps.select("study_id", "snp", "chisq"))
    studies = assign_fit_ids(staged.groupBy(*STUDY_KEY).count().orderBy(*STUDY_KEY))
    (n_snps,) = staged.agg(approx_count_distinct("snp")).first()
    parallelism = staged.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(parallelism, math.ceil(n_snps / SNPS_PER_BUCKET))
    rows = skew_safe_join(staged, studies, STUDY_KEY).selectExpr(
        "fit", f"pmod(xxhash64(snp), {n_buckets}) AS bucket", "snp", "chisq"
    )
    pairs = (
        compute_pairwise_sums(
            rows, studies.n_rows, ["bucket"], "snp", _chisq_factors, CORRELATION_SUMS
        )
        .groupBy(*PAIR_KEY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_shared", "n_sound", *CORRELATION_SUMS)
            )
        )
        .selectExpr(
            "*",
            "aa - a * a / n_shared AS spread_a",
            "bb - b * b / n_shared AS spread_b",
        )
    )
    has_variance = f"spread_a > {ZERO_VARIANCE_TOLERANCE}D * aa AND spread_b > {ZERO_VARIANCE_TOLERANCE}D * bb"
    is_defined = f"n_sound = n_shared AND {has_variance}"
    correlation = "(ab - a * b / n_shared) / sqrt(spread_a) / sqrt(spread_b)"
    return join_study_columns(pairs, studies).selectExpr(
        "study_a",
        "study_b",
        "n_shared",
        "n_shared / (count_a + count_b - n_shared) AS jaccard",
        f"if({is_defined}, greatest(-1, least(1, {correlation})), NULL) AS chisq_corr",
    )


def approx_study_similarity(
    gwas: DataFrame, sketch_size: int = SKETCH_SIZE
) -> DataFrame:
    """Estimate the ``jaccard`` similarity of the variants tested by every pair of raw studies.

    Each study's sketch holds the variant hashes below a per-study threshold, chosen to retain
    about ``sketch_size`` hashes. Both sketches of a pair are complete below the lower threshold,
    and that range is a uniform sample of the variants. Studies that fit in a sketch are compared
    exactly; for larger ones the standard error is at most ``0.5 / sqrt(sketch_size)``.
    """
    hashed = with_variant_key(gwas).selectExpr(
        "study_id", "shiftrightunsigned(xxhash64(snpid), 11) / pow(2, 53) AS hash"
    )
    hash_limit = sketch_size / approx_count_distinct("hash")
    limits = checkpoint_and_measure(
        hashed.groupBy(*STUDY_KEY).agg(hash_limit.alias("hash_limit"))
    )
    sketches = (
        skew_safe_join(hashed, limits, STUDY_KEY)
        .where("hash < hash_limit")
        .groupBy("study_id", "hash_limit")
        .agg(collect_set("hash").alias("hashes"))
    )
    return (
        _replicate_to_shard_pairs(sketches, "study_id", limits.n_rows)
        .groupBy("shard_pair")
        .applyInPandas(
            _compare_sketches, "study_a string, study_b string, jaccard double"
        )
    )


def _replicate_to_shard_pairs(rows: DataFrame, study: str, n_studies: int) -> DataFrame:
    """Replicate each row to every ``shard_pair`` that includes its study's shard.

    ``side`` distinguishes the two shards of a pair, and is 0 when a shard is paired with itself.
    """
    n_shards = max(1, math.ceil(n_studies / STUDIES_PER_SHARD))
    return rows.selectExpr(
        "*",
        f"pmod(xxhash64({study}), {n_shards}) AS shard",
        f"explode(sequence(0, {n_shards - 1})) AS other",
    ).selectExpr(
        *rows.columns,
        f"least(shard, other) * {n_shards} + greatest(shard, other) AS shard_pair",
        "tinyint(sign(shard - other)) AS side",
    )


def _get_task_pairs(sides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the study index pairs ``a < b`` assigned to this task; each pair has one task."""
    a, b = np.triu_indices(len(sides), 1)
    is_assigned = sides[a] == -sides[b]
    return a[is_assigned], b[is_assigned]


def _chisq_factors(cells: pd.DataFrame) -> dict[str, pd.Series]:
    return {"x": cells["chisq"], "xx": cells["chisq"] ** 2}


def _compare_sketches(sketches: pd.DataFrame) -> pd.DataFrame:
    sketches = sketches.sort_values("study_id")
    hashes = [np.sort(sketch) for sketch in sketches["hashes"]]
    # n_below[i, j] counts the hashes of study i that are also below the threshold of study j.
    n_below = np.stack(
        [np.searchsorted(sketch, sketches["hash_limit"]) for sketch in hashes]
    )
    n_shared = _count_intersections(hashes)
    a, b = _get_task_pairs(sketches["side"].to_numpy())
    study_ids = sketches["study_id"].to_numpy()
    jaccard = n_shared[a, b] / (n_below[a, b] + n_below[b, a] - n_shared[a, b])
    return pd.DataFrame(
        {"study_a": study_ids[a], "study_b": study_ids[b], "jaccard": jaccard}
    )


def _count_intersections(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes, processing the sets' union in chunks."""
    set_idx = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    chunk_ids, col_idx = np.divmod(
        pd.factorize(np.concatenate(sets))[0], SNPS_PER_BUCKET
    )
    counts = np.zeros((len(sets), len(sets)))
    for chunk_id in range(chunk_ids.max() + 1):
        membership = np.zeros((len(sets), SNPS_PER_BUCKET), np.float32)
        in_chunk = chunk_ids == chunk_id
        membership[set_idx[in_chunk], col_idx[in_chunk]] = 1
        counts += membership @ membership.T
    return counts

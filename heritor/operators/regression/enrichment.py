"""Enrichment of overlapping annotations and per-SNP heritability from a partitioned fit."""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    posexplode,
    try_divide,
    zip_with,
)

from heritor.functions.columns import to_double_array, typed_literal, quoted
from heritor.functions.normal import normal_sf
from heritor.functions.numeric import array_sum
from heritor.operators.fit_rows import STUDY_KEY
from heritor.operators.joins import skew_safe_join
from heritor.operators.measuring import (
    Measured,
    checkpoint_and_measure,
    measure_as_parquet,
)
from heritor.operators.regression.jackknife import estimates_with_se
from heritor.scratch import checkpoint
from heritor.sources.schemas import to_ddl, require_columns

SIGNIFICANCE_LEVEL = 0.05
SCORES_PER_TASK = 5_000_000


def annotation_overlap(annotations: DataFrame, annots: Sequence[str]) -> DataFrame:
    """Compute ``n_shared`` SNPs, ``size_i``, ``size_j`` and ``m_tot`` per ordered annotation pair.

    Each task computes the Gram matrix of its partition's membership matrix, so only these partial
    sums are shuffled.
    """
    require_columns(annotations, annots, "The table of annotations")
    # Append a column of ones so the same product also gives the annotation sizes and row count.
    memberships = annotations.select(
        array_append(to_double_array(annots), 1.0).alias("members")
    )
    # Add a row of zeros so empty input still produces a matrix; it does not affect the totals.
    one_row = annotations.sparkSession.range(1, numPartitions=1)
    zero_row = one_row.select(array_repeat(lit(0.0), len(annots) + 1))
    count_cols = ("n_shared", "size_i", "size_j", "m_tot")
    schema = "annot_i string, annot_j string, " + to_ddl(
        dict.fromkeys(count_cols, "double")
    )
    return (
        memberships.union(zero_row)
        .mapInArrow(partial(_count_overlap, annots=list(annots)), schema)
        .groupBy("annot_i", "annot_j")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )


def overlap_enrichment(
    solutions: DataFrame, overlap: DataFrame, keys: Sequence[str] = STUDY_KEY
) -> DataFrame:
    """Compute enrichment, the proportion of heritability over that of SNPs, per fit and annotation.

    A SNP's heritability is the sum of ``tau`` over all its annotations, so an annotation's
    heritability includes every other's ``tau``, weighted by their overlap. The test uses the
    difference in per-SNP heritability inside and outside the annotation, which is closer to
    normally distributed than the ratio is.
    """
    block_enrichment = (
        skew_safe_join(solutions, _build_overlap_rows(solutions, overlap), ["annots"])
        .select(
            *keys,
            "block",
            "annot",
            "size",
            "m_tot",
            array_sum(zip_with("n_inside", "tau", lambda n, tau: n * tau)).alias(
                "inside"
            ),
            array_sum(zip_with("n_outside", "tau", lambda n, tau: n * tau)).alias(
                "outside"
            ),
            col("tau")[col("i")].alias("tau"),
        )
        .selectExpr(
            "*",
            "try_divide(size, m_tot) AS prop_snps",
            "try_divide(inside, inside + outside) AS prop_h2",
            "try_divide(inside, size) - try_divide(outside, m_tot - size) AS excess",
        )
        .withColumn("enrichment", try_divide("prop_h2", "prop_snps"))
    )
    return (
        block_enrichment.groupBy(*keys, "annot", "prop_snps")
        .agg(*estimates_with_se("prop_h2", "enrichment", "excess", "tau"))
        .withColumn("enrichment_z", try_divide("excess", "excess_se"))
        .select(
            *keys,
            "annot",
            "prop_snps",
            "prop_h2",
            "prop_h2_se",
            "enrichment",
            "enrichment_se",
            "enrichment_z",
            (2 * normal_sf(F.abs("enrichment_z"))).alias("enrichment_p"),
            "tau",
            "tau_se",
        )
    )


def pool_enrichment(enrichment: DataFrame) -> DataFrame:
    """Compute each annotation's inverse-variance mean enrichment across studies and Cochran's Q."""
    study_estimates = checkpoint(
        enrichment.where("enrichment IS NOT NULL AND enrichment_se > 0").selectExpr(
            "annot",
            "enrichment AS own",
            "pow(enrichment_se, -2) AS weight",
            f"enrichment > 1 AND enrichment_p < {SIGNIFICANCE_LEVEL}D AS enriched",
        )
    )
    pooled = study_estimates.groupBy("annot").agg(
        expr("sum(weight * own) / sum(weight) AS pooled")
    )
    return (
        skew_safe_join(study_estimates, checkpoint_and_measure(pooled), ["annot"])
        .groupBy("annot")
        .agg(
            expr("count(*) AS n_studies"),
            expr("first(pooled) AS enrichment"),
            expr("pow(sum(weight), -0.5) AS enrichment_se"),
            expr(
                "if(count(*) = 1, 0, sum(weight * pow(own - pooled, 2))) AS heterogeneity_q"
            ),
            expr("count_if(enriched) AS n_enriched"),
        )
    )


def per_snp_h2(
    coefficients: DataFrame, annotations: DataFrame, annots: Sequence[str]
) -> DataFrame:
    """Compute per-SNP heritability from the ``study_id, annot, tau`` coefficients for ``annots``.

    Returns ``n_rows``, ``snp_h2`` and ``prior``, the SNP's fraction of the study's total positive
    score. SNPs with the same memberships get the same score, so scoring and normalising run on the
    distinct membership patterns, and only the final join produces the large result.
    """
    require_columns(annotations, annots, "The table of annotations")
    membership_sums = ", ".join(f"sum({quoted(name)})" for name in annots)
    snps = measure_as_parquet(
        annotations.groupBy("snp").agg(
            count("*").alias("n_rows"),
            expr(f"CAST(array({membership_sums}) AS ARRAY<DOUBLE>) AS pattern"),
        )
    )
    membership_map = map_from_arrays(
        typed_literal(list(annots), "array<string>"), "pattern"
    )
    patterns = snps.table.groupBy("pattern").count()
    terms = patterns.select("*", explode(membership_map).alias("annot", "member"))
    valid_coefs = checkpoint_and_measure(
        coefficients.select("study_id", "annot", "tau").where("tau IS NOT NULL")
    )
    scores = checkpoint(
        skew_safe_join(terms, valid_coefs, ["annot"])
        .groupBy("study_id", "pattern", "count")
        .agg(expr("sum(member * tau) AS snp_h2"))
        .withColumn("positive", expr("greatest(snp_h2, 0D)"))
    )
    totals = checkpoint_and_measure(
        scores.groupBy(*STUDY_KEY).agg(expr("sum(count * positive) AS total"))
    )
    priors = skew_safe_join(scores, totals, STUDY_KEY).selectExpr(
        "study_id", "pattern", "snp_h2", "try_divide(positive, total) AS prior"
    )
    # The final join fans out to one row per SNP and study, so size partitions by its output.
    parallelism = annotations.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        parallelism, math.ceil(snps.n_rows * totals.n_rows / SCORES_PER_TASK)
    )
    return skew_safe_join(
        snps.table.repartition(n_partitions, "snp"),
        checkpoint_and_measure(priors),
        ["pattern"],
    ).select("study_id", "snp", "n_rows", "snp_h2", "prior")


def _build_overlap_rows(solutions: DataFrame, overlap: DataFrame) -> Measured:
    """Build one overlap matrix row per distinct ``annots`` array and its ``i``-th ``annot``.

    The arrays ``n_inside`` and ``n_outside`` follow the order of ``annots`` and count each
    annotation's SNPs inside and outside ``annot``.
    """
    entries = (
        solutions.select("annots")
        .distinct()
        .select("annots", posexplode("annots").alias("i", "annot_i"))
        .select("*", posexplode("annots").alias("j", "annot_j"))
        .join(overlap, ["annot_i", "annot_j"])
    )
    matrix_row = expr(
        "sort_array(collect_list(struct(j, n_shared, size_j - n_shared AS n_other)))"
    )
    return checkpoint_and_measure(
        entries.withColumnsRenamed({"annot_i": "annot", "size_i": "size"})
        .groupBy("annots", "i", "annot", "size", "m_tot")
        .agg(
            matrix_row["n_shared"].alias("n_inside"),
            matrix_row["n_other"].alias("n_outside"),
        )
    )


def _count_overlap(
    batches: Iterator[pa.RecordBatch], annots: list[str]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((len(annots) + 1, len(annots) + 1))
    for batch in batches:
        memberships = (
            batch[0].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(totals))
        )
        totals += memberships.T @ memberships
    i, j = np.indices((len(annots), len(annots))).reshape(2, -1)
    names = pa.array(annots, pa.string())
    yield pa.record_batch(
        {
            "annot_i": names.take(i),
            "annot_j": names.take(j),
            "n_shared": totals[i, j],
            "size_i": totals[i, -1],
            "size_j": totals[j, -1],
            "m_tot": np.full(len(i), totals[-1, -1]),
        }
    )

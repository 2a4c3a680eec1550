"""Audits of the variants and rsIDs across studies, the variant index and the reference panel."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from heritor.functions.variants import (
    STUDY_VARIANT_COLUMNS,
    has_variant_key,
    with_variant_key,
)
from heritor.operators.components import connected_components
from heritor.operators.joins import skew_safe_join
from heritor.operators.measuring import checkpoint_and_measure, measure_as_parquet
from heritor.scratch import stage

# HyperLogLog sketches with 2**14 registers have a relative error of about 0.8%.
SKETCH_PRECISION = 14


def build_variant_catalogue(gwas: DataFrame) -> DataFrame:
    """Count the rows, distinct studies and distinct allele representations per variant key.

    A direct distinct count would shuffle one row per study and variant. Encoding studies as a
    bitmap lets a task shuffle a single row for up to 64 of them.
    """
    indexed_studies = (
        gwas.select("study_id")
        .distinct()
        .withColumn("id", monotonically_increasing_id())
    )
    study_bits = checkpoint_and_measure(
        indexed_studies.selectExpr(
            "study_id", "id div 64 AS word", "shiftleft(1L, id % 64) AS bit"
        )
    )
    variant_bitmaps = (
        skew_safe_join(gwas.where(has_variant_key()), study_bits, ["study_id"])
        .groupBy(*STUDY_VARIANT_COLUMNS, "word")
        .agg(count("*").alias("n_rows"), bit_or("bit").alias("bits"))
    )
    # Emit each row twice, to aggregate once by bitmap word and once by allele representation.
    stack_expr = """
        stack(2, word, NULL, NULL, n_rows, bits,
                 NULL, ref,  alt,  0L,     0L) AS (word, ref, alt, n_rows, bits)"""
    return (
        with_variant_key(variant_bitmaps)
        .repartition("snpid")
        .selectExpr("snpid", stack_expr)
        .groupBy("snpid", "word", "ref", "alt")
        .agg(
            expr("sum(n_rows) AS n_rows"), expr("bit_count(bit_or(bits)) AS n_studies")
        )
        .groupBy("snpid")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_studies").alias("n_studies"),
            count("ref").alias("n_spellings"),
        )
    )


def approx_distinct_variants(gwas: DataFrame) -> DataFrame:
    """Estimate the number of distinct variants per study, per chromosome and overall.

    Builds one HyperLogLog sketch per study and chromosome, then merges the sketches for each of
    the three ``grain`` levels.
    """
    sketches = (
        with_variant_key(gwas)
        .select("study_id", "chrom", xxhash64("snpid").alias("variant"))
        .groupBy("study_id", "chrom")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("variant", SKETCH_PRECISION).alias("sketch"),
        )
    )
    grains_expr = (
        "stack(3, 'study', study_id, 'chrom', chrom, 'all', 'all') AS (grain, label)"
    )
    return (
        sketches.selectExpr(grains_expr, "n_rows", "sketch")
        .groupBy("grain", "label")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_variants"),
        )
    )


def find_index_conflicts(lookup: DataFrame) -> DataFrame:
    """Find variants with multiple rsIDs, and rsIDs with multiple variants, in an rsID lookup."""
    bidirectional_expr = (
        "stack(2, 'many_rsids', snpid, rs_id, 'many_variants', rs_id, snpid)"
        " AS (kind, ambiguous_id, partner)"
    )
    return (
        lookup.selectExpr(bidirectional_expr)
        .groupBy("kind", "ambiguous_id")
        .agg(
            count("*").alias("n_partners"),
            F.min("partner").alias("first_partner"),
            F.max("partner").alias("last_partner"),
        )
        .where("n_partners > 1")
    )


def group_rsid_aliases(lookup: DataFrame) -> DataFrame:
    """Group the rsIDs of a lookup into connected components linked by shared variants.

    ``group_id`` is the group's smallest rsID. Each rsID of a variant is linked only to that
    variant's smallest rsID, so the edge count grows linearly rather than quadratically.
    """
    staged_lookup = stage(lookup)
    variants = measure_as_parquet(
        staged_lookup.groupBy("snpid").agg(
            F.min("rs_id").alias("hub"), count("*").alias("n_names")
        )
    )
    aliases = skew_safe_join(staged_lookup, variants.where("n_names > 1"), ["snpid"])
    components = connected_components(aliases.selectExpr("rs_id AS a", "hub AS b"))
    # Attribute each variant to its smallest rsID so that it is counted once per group.
    canonical_rsids = variants.table.selectExpr("hub AS node", "1 AS owned")
    variant_counts = (
        canonical_rsids.union(staged_lookup.selectExpr("rs_id", "0"))
        .groupBy("node")
        .sum("owned")
    )
    members = stage(
        skew_safe_join(
            variant_counts.toDF("node", "owned"), components, ["node"], "left"
        ).selectExpr("node AS rs_id", "owned", "coalesce(component, node) AS component")
    )
    groups = members.groupBy("component").agg(
        F.min("rs_id").alias("group_id"),
        count("*").alias("n_rsids"),
        F.sum("owned").alias("n_variants"),
    )
    return skew_safe_join(members, groups, ["component"]).select(
        "rs_id", *groups.columns[1:]
    )


def count_id_membership(id_sets: Mapping[str, DataFrame]) -> DataFrame:
    """Count distinct ids, as ``n_snps``, grouped by which single-column tables contain them."""
    tagged_ids = [
        ids.toDF("id").dropna().withColumn("bit", lit(1 << index))
        for index, ids in enumerate(id_sets.values())
    ]
    membership_flags = [
        f"bit_get(holders, {index}) = 1 AS {name}" for index, name in enumerate(id_sets)
    ]
    return (
        reduce(DataFrame.union, tagged_ids)
        .groupBy("id")
        .agg(bit_or("bit").alias("holders"))
        .groupBy("holders")
        .count()
        .selectExpr(*membership_flags, "count AS n_snps")
    )

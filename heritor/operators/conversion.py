"""Annotate raw association results with rsIDs, and diagnose unmatched rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    pmod,
    struct,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from heritor.functions.numeric import replace_nans_with_null
from heritor.functions.variants import (
    INDEX_VARIANT_COLUMNS,
    STUDY_VARIANT_COLUMNS,
    allele_key,
    complement,
    non_null_variant_key,
    has_variant_key,
    strand_agnostic_allele_key,
    normalise_chromosome,
    variant_key,
    with_variant_key,
)
from heritor.operators.joins import (
    ensure_measured,
    skew_safe_join,
    join_on_computed_key,
    join_distinct,
    find_hot_key_hashes,
    shuffle_join_on_computed_key,
)
from heritor.operators.measuring import Measured, checkpoint_and_measure
from heritor.scratch import stage

# Maps each export column, in output order, to its source column in an annotated study.
EXPORT_COLUMN_MAPPING = {
    "snp": "rs_id",
    "p": "pval",
    "a1": "ref",
    "a2": "alt",
    "n": "n_total",
    "n_cases": "n_cases",
    "b": "beta",
    "se": "se",
    "eaf": "eaf",
}
BUILD_37_SITE_COLUMNS = ("chr_id_b37", "position_b37")
ROWS_PER_PART = 1_000_000
# Each task writes one file per study, so more studies than this would produce small files.
MAX_STUDIES_PER_TASK = 256

Lookup = DataFrame | Measured


def build_rsid_lookup(index: DataFrame, keep_b37: bool = False) -> DataFrame:
    """Return the index's distinct ``snpid, rs_id`` pairs, optionally with build-37 coordinates.

    A stored lookup can be passed instead of the index, in which case its keys are reused.
    """
    keyed_index = (
        index
        if "snpid" in index.columns
        else with_variant_key(index, INDEX_VARIANT_COLUMNS)
    )
    pairs = keyed_index.select(
        "snpid", "rs_id", *(BUILD_37_SITE_COLUMNS if keep_b37 else ())
    )
    return pairs.where("rs_id IS NOT NULL").distinct()


def build_restricted_lookup(index: DataFrame, snp_list: DataFrame) -> DataFrame:
    """Build the lookup for allow-listed rsIDs only, filtering the index before computing keys."""
    return build_rsid_lookup(
        skew_safe_join(index, _select_allowed_rsids(snp_list), ["rs_id"], "left_semi")
    )


def join_rsids(gwas: DataFrame, lookup: Lookup) -> DataFrame:
    """Inner join to the lookup on the variant key, producing one row per matching rsID.

    An allow-list's lookup is usually small enough to broadcast, so most of a study's rows are
    filtered out during the scan.
    """
    return skew_safe_join(_prepare_for_lookup(gwas), lookup, ["snpid"]).drop("snpid")


def to_export_columns(annotated: DataFrame, *extra_cols: str) -> DataFrame:
    """Project to the export schema. Alleles, effect signs and frequencies are left as reported."""
    export_exprs = (
        f"{source} AS {target}" for target, source in EXPORT_COLUMN_MAPPING.items()
    )
    return annotated.selectExpr("study_id", *export_exprs, *extra_cols)


def convert(gwas: DataFrame, lookup: Lookup) -> DataFrame:
    """Convert raw rows to export rows.

    Only exact duplicates are removed. Rows that differ in any column, even one that is not
    exported, are separate results, and choosing among them is left to munging.
    """
    return to_export_columns(join_distinct(_prepare_for_lookup(gwas), lookup, "snpid"))


def compute_study_sizes(gwas: DataFrame) -> Measured:
    """Return the raw row ``count`` per study, with the maximum in ``figures["largest"]``."""
    return checkpoint_and_measure(
        gwas.groupBy("study_id").count(), largest=zeroifnull(F.max("count"))
    )


def can_share_tasks(studies: Measured) -> bool:
    """Check that there are few enough studies (one per row) for every task to write a file each."""
    return studies.n_rows <= MAX_STUDIES_PER_TASK


def convert_by_study(
    gwas: DataFrame,
    lookup: Lookup,
    study_sizes: Measured,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Return the rows of ``convert``, partitioned for writing, given ``compute_study_sizes`` output.

    Each study is hash-partitioned by position. Duplicates land in the same partition, so a single
    shuffle both partitions and deduplicates. Only rows at hot sites are deduplicated beforehand.

    If the lookup is too large to broadcast, the join shuffles rows by variant, which also
    co-locates duplicates. That partitioning is reused for the output, unless there are too many
    studies per task, in which case the rows are rebalanced by study.
    """
    lookup = ensure_measured(lookup)
    if not lookup.can_broadcast():
        rows = _prepare_for_lookup(gwas).drop("snpid")
        join_key = non_null_variant_key()
        annotated = join_on_computed_key(
            rows, lookup, "snpid", join_key, rows_per_task=rows_per_part
        )
        exports = to_export_columns(annotated.distinct())
        return (
            exports
            if can_share_tasks(study_sizes)
            else exports.hint("rebalance", "study_id")
        )
    site_hash = xxhash64("study_id", "chrom", "pos")
    key_hashes = gwas.where(has_variant_key()).select(site_hash.alias("key_hash"))
    if study_sizes.figures["largest"] > rows_per_part and (
        hot_hashes := find_hot_key_hashes(key_hashes)
    ):
        gwas = gwas.where(~site_hash.isin(hot_hashes)).union(
            gwas.where(site_hash.isin(hot_hashes)).distinct()
        )
    partition_counts = study_sizes.select(
        "study_id", ceil(col("count") / rows_per_part).alias("n_parts")
    )
    return to_export_columns(
        skew_safe_join(join_rsids(gwas, lookup), partition_counts, ["study_id"])
        .withColumn("export_part", pmod(site_hash, "n_parts"))
        .drop("n_parts")
        .repartition("study_id", "export_part")
        .distinct()
    )


def diff_exports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two sets of exports per study: row counts, and the number of SNPs gained and lost."""
    combined = before.selectExpr("study_id", "snp", "true AS is_old").union(
        after.selectExpr("study_id", "snp", "false")
    )
    return (
        combined.groupBy("study_id", "snp")
        .agg(expr("count_if(is_old) AS old"), expr("count_if(NOT is_old) AS new"))
        .groupBy("study_id")
        .agg(
            expr("sum(old) AS n_before"),
            expr("sum(new) AS n_after"),
            expr("count_if(old = 0) AS n_gained"),
            expr("count_if(new = 0) AS n_lost"),
        )
    )


def summarise_exports(exports: DataFrame) -> DataFrame:
    """Return each study's row, SNP and null p-value counts, min p-value and max sample size."""
    return exports.groupBy("study_id").agg(
        count("*").alias("n_rows"),
        count_distinct("snp").alias("n_snps"),
        count_if(isnull("p")).alias("n_missing_p"),
        F.min("p").alias("min_p"),
        F.max("n").cast("bigint").alias("max_n"),
    )


def conversion_accounting(
    gwas: DataFrame, index: DataFrame, snp_list: DataFrame
) -> DataFrame:
    """Count each study's rows by the first conversion check that they fail, if any."""
    index_entries = with_variant_key(index, INDEX_VARIANT_COLUMNS).select(
        "snpid", "rs_id"
    )
    allowed_rsids = _select_allowed_rsids(snp_list).withColumn("listed", lit(True))
    variant_flags = (
        skew_safe_join(index_entries, allowed_rsids, ["rs_id"], "left")
        .groupBy("snpid")
        .agg(expr("count(rs_id) > 0 AS named"), expr("count(listed) > 0 AS listed"))
    )
    outcome_conditions = {
        "n_null_key": "snpid IS NULL",
        "n_unmatched": "snpid IS NOT NULL AND named IS NULL",
        "n_no_rsid": "NOT named",
        "n_unlisted": "named AND NOT listed",
        "n_listed": "listed",
    }
    return (
        skew_safe_join(
            gwas.select("study_id", variant_key().alias("snpid")),
            variant_flags,
            ["snpid"],
            "left",
        )
        .groupBy("study_id")
        .agg(
            count("*").alias("n_rows"),
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in outcome_conditions.items()
            ),
        )
        .withColumn("listed_share", col("n_listed") / col("n_rows"))
    )


def find_unmatched_variants(gwas: DataFrame, index: DataFrame) -> DataFrame:
    """Find each study's variants missing from the index, with the first correction that matches.

    A single join attaches every index representation that a row could match, as is or after a
    correction. Only unmatched rows are shuffled again, to be counted and checked against the
    index's sites.
    """
    variant_cols = ["study_id", *STUDY_VARIANT_COLUMNS]
    variants = gwas.select(*variant_cols)
    match_key = _build_match_key("pos", "ref", "alt")
    candidates = shuffle_join_on_computed_key(
        variants.where(has_variant_key()),
        _collect_variant_representations(index),
        "key",
        match_key,
        "left",
    )

    original_key = _build_chrom_allele_key("chrom", "ref", "alt")
    normalised_chrom_key = _build_chrom_allele_key(
        normalise_chromosome("chrom"), "ref", "alt"
    )
    flipped_strand_key = _build_chrom_allele_key(
        "chrom", complement(upper("ref")), complement(upper("alt"))
    )
    mismatch_reason = (
        when(array_contains("current", normalised_chrom_key), "chrom_name")
        .when(array_contains("current", flipped_strand_key), "other_strand")
        .when(array_contains("build_37", original_key), "old_build")
    )
    unmatched = stage(
        candidates.where(~array_contains("current", original_key).eqNullSafe(True))
        .select(*variant_cols, mismatch_reason.alias("reason"))
        .union(variants.where(~has_variant_key()).withColumn("reason", lit("null_key")))
    )

    index_sites = (
        index.select(_build_locus_key("chr_id", "position").alias("site"))
        .dropna()
        .distinct()
    )
    known_sites = index_sites.withColumn("is_known", lit(True))
    fallback_reason = when(col("is_known"), "other_alleles").otherwise("unknown_site")
    return (
        shuffle_join_on_computed_key(
            unmatched, known_sites, "site", _build_locus_key("chrom", "pos"), "left"
        )
        .withColumn("reason", coalesce("reason", fallback_reason))
        .groupBy("site", *variant_cols, "reason")
        .agg(count("*").alias("n_rows"))
        .drop("site")
    )


def _prepare_for_lookup(gwas: DataFrame) -> DataFrame:
    """Replace NaNs with nulls, drop the columns the lookup supplies, and add the ``snpid`` key."""
    return with_variant_key(
        replace_nans_with_null(gwas).drop("rs_id", *BUILD_37_SITE_COLUMNS)
    )


def _select_allowed_rsids(snp_list: DataFrame) -> DataFrame:
    return snp_list.selectExpr("snp AS rs_id").distinct()


def _collect_variant_representations(index: DataFrame) -> DataFrame:
    """Collect the index's ``current`` and ``build_37`` representations per match ``key``."""
    allele_cols = "ref_allele", "alt_allele"
    site_cols_by_build = {
        "current": ("chr_id", "position"),
        "build_37": BUILD_37_SITE_COLUMNS,
    }
    representations = (
        struct(
            lit(build).alias("build"),
            _build_match_key(pos, *allele_cols).alias("key"),
            _build_chrom_allele_key(chrom, *allele_cols).alias("spelling"),
        )
        for build, (chrom, pos) in site_cols_by_build.items()
    )
    agg_template = "collect_set(spelling) FILTER (WHERE build = '{0}') AS {0}"
    return (
        index.select(inline(array(*representations)))
        .dropna()
        .groupBy("key")
        .agg(*(expr(agg_template.format(build)) for build in site_cols_by_build))
    )


def _build_match_key(pos: str, ref: str, alt: str) -> Column:
    """Build a join key that is independent of chromosome naming and strand.

    Combined with ``_build_chrom_allele_key``, it uniquely identifies a variant.
    """
    return concat(pos, lit("_"), strand_agnostic_allele_key(ref, alt))


def _build_chrom_allele_key(
    chrom: Column | str, ref: Column | str, alt: Column | str
) -> Column:
    return concat(chrom, lit("_"), allele_key(ref, alt))


def _build_locus_key(chrom: str, pos: str) -> Column:
    return concat(chrom, lit("_"), pos)

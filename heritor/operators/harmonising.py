"""Harmonise raw studies to the variant index's genome build, chromosomes, strand and alleles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    lit,
    map_from_arrays,
    struct,
    transform,
    upper,
    when,
)

from heritor.functions.numeric import replace_nans_with_null
from heritor.functions.variants import (
    STUDY_VARIANT_COLUMNS,
    complement,
    strand_agnostic_allele_key,
    normalise_chromosome,
)
from heritor.operators.fit_rows import STUDY_KEY
from heritor.operators.joins import skew_safe_join, join_on_computed_key
from heritor.operators.measuring import (
    Measured,
    checkpoint_and_measure,
    measure_as_parquet,
)
from heritor.scratch import stage

# Index columns holding a variant's chromosome and position on each genome build.
SITE_COLUMNS_BY_BUILD = {
    "current": ("chr_id", "position"),
    "b37": ("chr_id_b37", "position_b37"),
}
# Transformations that map a study's alleles to the index's, in order of preference.
ACTIONS = ("same", "swapped", "strand", "strand_swapped")


def harmonise(gwas: DataFrame, index: DataFrame | Measured) -> DataFrame:
    """Harmonise raw rows to the index, adding the study's ``build`` and the ``action`` applied.

    A study is assigned build ``b37`` if more of its rows match there than on ``current``. Matched
    rows take the index's current site and alleles, with ties broken by the smallest variant. If
    the alleles were swapped, ``beta`` is negated and a valid ``eaf`` becomes ``1 - eaf``. Rows
    that are ``unmatched`` are kept unchanged. NaN values are replaced with null.

    A single join finds the candidates on both builds, using a key that ignores allele order and
    strand. ``index`` may also be the precomputed output of ``build_site_candidates``.
    """
    ref, alt = upper("ref"), upper("alt")
    candidates = index if isinstance(index, Measured) else build_site_candidates(index)
    join_key = _site_key(normalise_chromosome("chrom"), "pos", "ref", "alt")
    matched = stage(
        join_on_computed_key(
            replace_nans_with_null(gwas), candidates, "site_key", join_key, "left"
        )
        .withColumns(
            {
                f"on_{build}": _select_best_match(build, ref, alt)
                for build in SITE_COLUMNS_BY_BUILD
            }
        )
        .drop("site_key", "candidates")
    )
    is_b37 = expr("count(on_b37.action) > count(on_current.action)")
    builds = matched.groupBy(*STUDY_KEY).agg(
        when(is_b37, "b37").otherwise("current").alias("build")
    )
    match = expr("if(build = 'b37', on_b37, on_current)")
    action = coalesce(get(lit(list(ACTIONS)), match["action"]), lit("unmatched"))
    is_swapped = action.endswith("swapped")
    beta = col("beta")
    eaf = col("eaf")
    harmonised_cols = {
        **{name: coalesce(match[name], name) for name in STUDY_VARIANT_COLUMNS},
        "beta": when(is_swapped, 0.0 - beta).otherwise(beta),
        "eaf": when(is_swapped & eaf.between(0, 1), 1 - eaf).otherwise(eaf),
        "action": action,
    }
    with_build = skew_safe_join(
        matched.drop("build"), checkpoint_and_measure(builds), STUDY_KEY
    )
    return with_build.withColumns(harmonised_cols).drop("on_current", "on_b37")


def build_site_candidates(index: DataFrame) -> Measured:
    """Collect the ``candidates`` for each ``site_key``, one per build and ref/alt pair."""
    ref = upper("ref_allele").alias("ref")
    alt = upper("alt_allele").alias("alt")
    site_keys = array(
        *(
            _site_key(*site, "ref_allele", "alt_allele")
            for site in SITE_COLUMNS_BY_BUILD.values()
        )
    )
    key_by_build = explode(
        map_from_arrays(lit(list(SITE_COLUMNS_BY_BUILD)), site_keys)
    ).alias("build", "site_key")
    current_site = struct(col("chr_id").alias("chrom"), col("position").alias("pos"))
    return measure_as_parquet(
        index.dropna(subset=SITE_COLUMNS_BY_BUILD["current"])
        .select(key_by_build, current_site.alias("site"), ref, alt)
        .where("site_key IS NOT NULL")
        .groupBy("site_key", "build", "ref", "alt")
        .agg(F.min("site").alias("site"))
        .groupBy("site_key")
        .agg(collect_list(struct("build", "site.*", "ref", "alt")).alias("candidates"))
    )


def _site_key(chrom: Column | str, pos: str, ref: str, alt: str) -> Column:
    """Build a variant join key that ignores allele order, case and strand."""
    return concat(chrom, lit("_"), pos, lit("_"), strand_agnostic_allele_key(ref, alt))


def _select_best_match(build: str, ref: Column, alt: Column) -> Column:
    """Select a row's best candidate on one build, ordered by ``action`` index and then variant."""
    ref_complement = complement(ref)
    alt_complement = complement(alt)
    orientations = (
        (ref, alt),
        (alt, ref),
        (ref_complement, alt_complement),
        (alt_complement, ref_complement),
    )

    def to_match_struct(candidate: Column) -> Column:
        variant_cols = [candidate[name].alias(name) for name in STUDY_VARIANT_COLUMNS]
        action_cases = (
            when(
                (candidate["ref"] == oriented_ref) & (candidate["alt"] == oriented_alt),
                action_index,
            )
            for action_index, (oriented_ref, oriented_alt) in enumerate(orientations)
        )
        return struct(coalesce(*action_cases).alias("action"), *variant_cols)

    build_candidates = F.filter(
        "candidates", lambda candidate: candidate["build"] == build
    )
    return array_min(
        F.filter(
            transform(build_candidates, to_match_struct),
            lambda m: m["action"].isNotNull(),
        )
    )

"""Joins on ``digest`` that use a Bloom filter to shuffle only the rows likely to match.

A digest table quickly exceeds the broadcast threshold, and a plain join would then shuffle the
whole corpus to match a few rows. A Bloom filter of the digests has a bounded size, so it can be
broadcast. It has no false negatives, and the subsequent join removes its false positives.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr, lit, pmod, xxhash64

from heritor.llm.frames import BROADCAST_THRESHOLD_BYTES, lookup_join, stage_and_measure
from heritor.operators.measuring import BYTES_PER_FIELD, BYTES_PER_ROW, Measured

# The Bloom filter is a table of indexed 64-bit words. Each digest sets a few bits in one word.
MAX_WORDS = BROADCAST_THRESHOLD_BYTES // (BYTES_PER_ROW + 2 * BYTES_PER_FIELD)
BITS_PER_DIGEST = 3
# Digests per word. The false positive rate is about 1% at USUAL_LOAD and 50% at MAX_LOAD.
USUAL_LOAD, MAX_LOAD = 4, 32


def prefilter_by_digest(rows: DataFrame, lookup: Measured) -> DataFrame:
    """Keep rows whose ``digest`` is in ``lookup``, plus any false positives, without shuffling them."""
    digests = lookup.select("digest")
    if digests.can_broadcast():
        return lookup_join(rows, digests, ["digest"], "left_semi")
    candidates_df, _ = _split_by_membership(rows, digests)
    return candidates_df


def prefiltered_join(rows: DataFrame, values: DataFrame, how: str) -> DataFrame:
    """Run a ``left`` or ``left_anti`` join on ``digest``, shuffling only the candidate rows."""
    lookup = stage_and_measure(values)
    candidates_df, unmatched_df = (
        (rows, None) if lookup.can_broadcast() else _split_by_membership(rows, lookup)
    )
    joined_df = lookup_join(candidates_df, lookup, ["digest"], how)
    return (
        joined_df
        if unmatched_df is None
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def apply_bloom_filter(rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Like ``prefilter_by_digest``, but Bloom filter only, so ``digest`` may be text of any length."""
    candidates_df, _ = _split_by_membership(rows, stage_and_measure(lookup_df))
    return candidates_df


def prefiltered_distinct(rows: DataFrame) -> DataFrame:
    """Deduplicate rows exactly, shuffling only row hashes and candidate duplicates."""
    hashed_df = rows.withColumn("digest", xxhash64(*rows.columns))
    duplicate_digests_df = (
        hashed_df.groupBy("digest").count().where("count > 1").select("digest")
    )
    candidates_df, unique_df = _split_by_membership(
        hashed_df, stage_and_measure(duplicate_digests_df)
    )
    deduplicated_df = candidates_df.drop("digest").distinct()
    return (
        deduplicated_df
        if unique_df is None
        else deduplicated_df.union(unique_df.drop("digest"))
    )


def _split_by_membership(
    rows: DataFrame, lookup: Measured
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into possible matches and definite non-matches using a Bloom filter of ``lookup``.

    Return ``(rows, None)`` if the filter would be saturated or too large to broadcast.
    """
    if lookup.n_rows > MAX_LOAD * MAX_WORDS:
        return rows, None
    word_idx = pmod(
        xxhash64("digest"), lit(min(lookup.n_rows // USUAL_LOAD + 1, MAX_WORDS))
    )
    bit_exprs = (
        f"shiftleft(1L, hash({seed}, digest) & 63)" for seed in range(BITS_PER_DIGEST)
    )
    bitmask = expr(" | ".join(bit_exprs))
    bloom = stage_and_measure(
        lookup.table.groupBy(word_idx.alias("word")).agg(bit_or(bitmask).alias("bits"))
    )
    if not bloom.can_broadcast():
        return rows, None
    probed_df = lookup_join(rows.withColumn("word", word_idx), bloom, ["word"], "left")
    might_contain = col("bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed_df.where(might_contain).select(rows.columns), probed_df.where(
        ~might_contain
    ).select(rows.columns)

"""Join keys and normalisation helpers for genetic variants and alleles."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    concat_ws,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    regexp_replace,
    upper,
    when,
)

# Chromosome, position and allele column names in raw studies and in the variant index.
STUDY_VARIANT_COLUMNS = ("chrom", "pos", "ref", "alt")
INDEX_VARIANT_COLUMNS = ("chr_id", "position", "ref_allele", "alt_allele")


def allele_key(ref: Column | str, alt: Column | str) -> Column:
    """Build a key from the sorted, upper-cased alleles, e.g. ``C_T``; null if either is null."""
    return when(
        isnotnull(ref) & isnotnull(alt), concat_ws("_", *_sort_alleles(ref, alt))
    )


def strand_agnostic_allele_key(ref: Column | str, alt: Column | str) -> Column:
    """Build a strand-agnostic ``allele_key`` by mapping all single-base pairs to the same key."""
    is_snv = (length(upper(ref)) == 1) & (length(upper(alt)) == 1)
    return when(is_snv, "").otherwise(allele_key(ref, alt))


def variant_key(
    chrom: Column | str = "chrom",
    pos: Column | str = "pos",
    ref: Column | str = "ref",
    alt: Column | str = "alt",
) -> Column:
    """Build a join key such as ``1_200_C_T`` that ignores allele order and case.

    The key is null if any component is null, since a partial key could match the wrong variant.
    Chromosome names and strands are not normalised.
    """
    return concat(chrom, lit("_"), pos, lit("_"), allele_key(ref, alt))


def has_variant_key(key_columns: Sequence[str] = STUDY_VARIANT_COLUMNS) -> Column:
    """Check that the chromosome, position and both alleles are non-null."""
    return reduce(and_, map(isnotnull, key_columns))


def with_variant_key(
    df: DataFrame, key_columns: Sequence[str] = STUDY_VARIANT_COLUMNS
) -> DataFrame:
    """Drop rows with a null key column and add the ``variant_key`` as ``snpid``.

    Filtering on the key columns allows predicate pushdown, whereas filtering on the key itself
    would compute it twice.
    """
    return df.where(has_variant_key(key_columns)).withColumn(
        "snpid", non_null_variant_key(key_columns)
    )


def non_null_variant_key(key_columns: Sequence[str] = STUDY_VARIANT_COLUMNS) -> Column:
    """Build a non-nullable ``variant_key`` so that joins can skip the null check.

    Assumes that all key columns are non-null.
    """
    chrom, pos, ref, alt = key_columns
    return concat_ws("_", chrom, pos, *_sort_alleles(ref, alt))


def normalise_chromosome(chrom: Column | str) -> Column:
    """Normalise a chromosome name to match the index: strip ``chr`` and map ``23`` to ``X``."""
    return regexp_replace(regexp_replace(chrom, "^chr", ""), r"^23\z", "X")


def complement(allele: Column) -> Column:
    """Return the complement of a single upper-case base, or null for any other allele."""
    return (
        when(allele == "A", "T")
        .when(allele == "C", "G")
        .when(allele == "G", "C")
        .when(allele == "T", "A")
    )


def _sort_alleles(ref: Column | str, alt: Column | str) -> tuple[Column, Column]:
    alleles = upper(ref), upper(alt)
    return least(*alleles), greatest(*alleles)

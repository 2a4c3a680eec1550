"""Shared fragments for the ``*_sql`` modules, the DuckDB reference queries used by the tests."""

IS_COMPLETE = "(snp IS NOT NULL AND isfinite(z) AND isfinite(n)) IS TRUE"
HAS_NULL_KEY = "(chrom IS NULL OR pos IS NULL OR ref IS NULL OR alt IS NULL)"
IS_VALID_P = "(pval > 0 AND pval <= 1) IS TRUE"


def variant_key_sql(chrom: str, pos: str, ref: str, alt: str) -> str:
    """Build the variant key from SQL expressions for the chromosome, position and alleles."""
    ref, alt = f"upper({ref})", f"upper({alt})"
    sorted_alleles = f"if({ref} <= {alt}, {ref} || '_' || {alt}, {alt} || '_' || {ref})"
    return f"({chrom} || '_' || {pos} || '_' || {sorted_alleles})"


def nan_to_null_sql(*columns: str) -> str:
    """Build a select list of all columns that replaces NaN with null in ``columns``."""
    return (
        "* REPLACE ("
        + ", ".join(f"if(isnan({c}), NULL, {c}) AS {c}" for c in columns)
        + ")"
    )


KEYED_GWAS = f"""
SELECT {nan_to_null_sql("beta", "se", "pval", "eaf", "info")},
       {variant_key_sql("chrom", "pos", "ref", "alt")} AS snpid
FROM gwas
"""

KEYED_INDEX = f"""
SELECT *, {variant_key_sql("chr_id", "position", "ref_allele", "alt_allele")} AS snpid FROM variant_index
"""

RSID_PAIRS = f"""
SELECT DISTINCT rs_id, snpid FROM ({KEYED_INDEX}) WHERE rs_id IS NOT NULL AND snpid IS NOT NULL
"""

MANIFEST_ENTRIES = """
SELECT row_number() OVER (ORDER BY line_no) - 1 AS ordinal, study_path,
       [s[:-9] FOR s IN string_split(study_path, '/') IF ends_with(s, '.parquet')][1] AS study_id
FROM study_manifest WHERE study_path IS NOT NULL
"""

VALID_SNPS = f"""
SELECT *, z * z AS chisq FROM sumstats WHERE {IS_COMPLETE}
QUALIFY row_number() OVER (PARTITION BY study_id, snp ORDER BY line_id) = 1
"""

MERGED_SNPS = f"""
SELECT study_id, z, n, chisq, ld_scores.*, w_ld,
       greatest(0.001::DOUBLE * max(n) OVER (PARTITION BY study_id), 80) AS chisq_cap,
       count(*) OVER (PARTITION BY study_id) AS n_merged
FROM ({VALID_SNPS}) JOIN ld_scores USING (snp) JOIN weight_ld USING (snp)
"""

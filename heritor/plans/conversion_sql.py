"""DuckDB SQL reference implementations of the conversion queries, used by the tests."""

from heritor.plans.common_sql import (
    KEYED_GWAS,
    KEYED_INDEX,
    MANIFEST_ENTRIES,
    HAS_NULL_KEY,
    RSID_PAIRS,
    variant_key_sql,
    nan_to_null_sql,
)

EXPORT_COLUMNS = """
study_id, rs_id AS snp, pval AS p, ref AS a1, alt AS a2, n_total AS n, n_cases, beta AS b, se, eaf
"""

LOOKUP_WITH_SITES = f"""
SELECT DISTINCT snpid, rs_id, chr_id_b37, position_b37 FROM ({KEYED_INDEX})
WHERE snpid IS NOT NULL AND rs_id IS NOT NULL
"""

LISTED_LOOKUP = (
    f"SELECT * FROM ({RSID_PAIRS}) WHERE rs_id IN (SELECT snp FROM snp_list)"
)

LISTED_MATCHES = (
    f"SELECT DISTINCT * FROM ({KEYED_GWAS}) JOIN ({LISTED_LOOKUP}) USING (snpid)"
)

ALL_EXPORTS = f"""
SELECT {EXPORT_COLUMNS}
FROM (SELECT DISTINCT * FROM ({KEYED_GWAS}) JOIN ({LOOKUP_WITH_SITES}) USING (snpid))
"""

LISTED_EXPORTS = f"""
SELECT {EXPORT_COLUMNS} FROM ({LISTED_MATCHES})
WHERE study_id IN (SELECT study_id FROM ({MANIFEST_ENTRIES}))
"""

SLICE_COUNTS = f"""
SELECT ordinal, study_path, study_id, count(snp) AS n_rows, count(DISTINCT snp) AS n_snps
FROM ({MANIFEST_ENTRIES}) LEFT JOIN ({LISTED_EXPORTS}) USING (study_id)
WHERE ordinal >= 1 AND ordinal < 100 GROUP BY ALL
"""

DROPPED_ROW_COUNTS = f"""
WITH known AS ({KEYED_INDEX}), classed AS (
    SELECT study_id, CASE
        WHEN {HAS_NULL_KEY} THEN 'null_key'
        WHEN snpid IN (SELECT snpid FROM ({LISTED_LOOKUP})) THEN 'listed'
        WHEN snpid IN (SELECT snpid FROM known WHERE rs_id IS NOT NULL) THEN 'unlisted'
        WHEN snpid IN (SELECT snpid FROM known) THEN 'no_rsid'
        ELSE 'unmatched' END AS fate
    FROM ({KEYED_GWAS})
)
SELECT study_id, count(*) AS n_rows,
       count(*) FILTER (fate = 'null_key') AS n_null_key,
       count(*) FILTER (fate = 'unmatched') AS n_unmatched,
       count(*) FILTER (fate = 'no_rsid') AS n_no_rsid,
       count(*) FILTER (fate = 'unlisted') AS n_unlisted,
       count(*) FILTER (fate = 'listed') AS n_listed,
       n_listed / n_rows AS listed_share
FROM classed GROUP BY study_id
"""

UNMATCHED_VARIANTS = f"""
WITH known AS ({KEYED_INDEX}), lost AS (
    SELECT study_id, chrom, pos, ref, alt, snpid, count(*) AS n_rows
    FROM ({KEYED_GWAS}) ANTI JOIN known USING (snpid) GROUP BY ALL
), repaired AS (
    SELECT *, if(starts_with(chrom, 'chr'), chrom[4:], chrom) AS bare,
           translate(upper(ref), 'ACGT', 'TGCA') AS other_ref,
           translate(upper(alt), 'ACGT', 'TGCA') AS other_alt
    FROM lost
)
SELECT study_id, chrom, pos, ref, alt, CASE
    WHEN {HAS_NULL_KEY} THEN 'null_key'
    WHEN {variant_key_sql("if(bare = '23', 'X', bare)", "pos", "ref", "alt")}
         IN (SELECT snpid FROM known) THEN 'chrom_name'
    WHEN other_ref IN ('A', 'C', 'G', 'T') AND other_alt IN ('A', 'C', 'G', 'T')
         AND {variant_key_sql("chrom", "pos", "other_ref", "other_alt")}
         IN (SELECT snpid FROM known) THEN 'other_strand'
    WHEN snpid IN (SELECT {variant_key_sql("chr_id_b37", "position_b37", "ref_allele", "alt_allele")}
                   FROM known) THEN 'old_build'
    WHEN EXISTS (FROM known WHERE chr_id = chrom AND position = pos) THEN 'other_alleles'
    ELSE 'unknown_site' END AS reason, n_rows
FROM repaired
"""

HARMONISED_ROWS = f"""
WITH raw AS MATERIALIZED (
    SELECT row_number() OVER () AS id, {nan_to_null_sql("beta", "se", "pval", "eaf")},
           regexp_replace(regexp_replace(chrom, '^chr', ''), '^23$', 'X') AS bare,
           upper(ref) AS a, upper(alt) AS b,
           if(a IN ('A', 'C', 'G', 'T'), translate(a, 'ACGT', 'TGCA'), NULL) AS other_a,
           if(b IN ('A', 'C', 'G', 'T'), translate(b, 'ACGT', 'TGCA'), NULL) AS other_b
    FROM gwas
), spellings AS (
    SELECT id, study_id, bare, pos, unnest([1, 2, 3, 4]) AS rank,
           unnest([a, b, other_a, other_b]) AS first, unnest([b, a, other_b, other_a]) AS second
    FROM raw
), sites AS (
    SELECT chr_id, position, upper(ref_allele) AS first, upper(alt_allele) AS second,
           unnest(['current', 'b37']) AS build, unnest([chr_id, chr_id_b37]) AS bare,
           unnest([position, position_b37]) AS pos
    FROM variant_index WHERE chr_id IS NOT NULL AND position IS NOT NULL
), matches AS (
    SELECT id, study_id, build, rank, chr_id, position, first, second
    FROM spellings JOIN sites USING (bare, pos, first, second)
    QUALIFY row_number() OVER (PARTITION BY id, build ORDER BY rank, chr_id, position) = 1
), old AS (
    SELECT study_id FROM matches GROUP BY ALL HAVING 2 * count(*) FILTER (build = 'b37') > count(*)
)
SELECT raw.study_id, build,
       coalesce(['same', 'swapped', 'strand', 'strand_swapped'][rank], 'unmatched') AS action,
       coalesce(chr_id, chrom) AS chrom, coalesce(position, pos) AS pos,
       coalesce(first, ref) AS ref, coalesce(second, alt) AS alt,
       if(rank % 2 = 0, -beta, beta) AS beta, se, pval, n_total, n_cases,
       if(rank % 2 = 0 AND eaf BETWEEN 0 AND 1, 1 - eaf, eaf) AS eaf
FROM (SELECT *, if(study_id IN (FROM old), 'b37', 'current') AS build FROM raw) AS raw
LEFT JOIN matches USING (id, build)
"""

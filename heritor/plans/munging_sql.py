"""DuckDB SQL reference implementations of the munging queries, used in tests."""

from heritor.plans.common_sql import IS_COMPLETE, VALID_SNPS, nan_to_null_sql

DEDUPED_LINES = f"""
SELECT line_id, study_id, snp, z, n, count(*) OVER (PARTITION BY study_id, snp) - 1 AS n_dropped
FROM (SELECT {nan_to_null_sql("z", "n")} FROM sumstats)
QUALIFY row_number() OVER (PARTITION BY study_id, snp ORDER BY line_id) = 1
"""

DEDUPED_LINES_WITH_ALLELES = f"""
SELECT * FROM sumstats WHERE {IS_COMPLETE} AND a1 IS NOT NULL AND a2 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY study_id, snp ORDER BY line_id) = 1
"""

LISTED_LINES = f"SELECT {nan_to_null_sql('z', 'n')} FROM sumstats WHERE snp IN (SELECT snp FROM snp_list)"

ALIGNED_ALLELES = f"""
WITH listed AS (
    SELECT snp, min([upper(a1), upper(a2)]) FILTER (a1 IS NOT NULL AND a2 IS NOT NULL) AS pair
    FROM snp_list GROUP BY snp
), compared AS (
    SELECT *, [upper(a1), upper(a2)] AS own,
           [MAP {{'A': 'T', 'T': 'A', 'C': 'G', 'G': 'C'}}[a] FOR a IN own] AS other
    FROM ({VALID_SNPS}) JOIN listed USING (snp)
)
SELECT study_id, snp, CASE
        WHEN pair IS NULL OR a1 IS NULL OR a2 IS NULL THEN 'missing'
        WHEN list_sort(pair) IN (['A', 'T'], ['C', 'G']) THEN 'ambiguous'
        WHEN own = pair THEN 'same'
        WHEN list_reverse(own) = pair THEN 'swapped'
        WHEN other = pair THEN 'strand'
        WHEN list_reverse(other) = pair THEN 'strand_swapped'
        ELSE 'mismatch' END AS verdict,
    CASE WHEN verdict IN ('same', 'strand') THEN z
         WHEN ends_with(verdict, 'swapped') THEN -z END AS aligned_z
FROM compared
"""

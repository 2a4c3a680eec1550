"""DuckDB SQL reference implementations of the regression input queries, used in tests."""

from heritor.plans.common import CORE_ANNOTATIONS
from heritor.plans.common_sql import IS_COMPLETE, MERGED_SNPS, VALID_SNPS

_VARYING_SCORES = ", ".join(
    f"if((SELECT count(DISTINCT {name}) FROM ld_scores) > 1, {name}, NULL) AS {name}"
    for name in CORE_ANNOTATIONS
)

MERGED_CORE_SCORES = f"""
SELECT study_id, snp, chr, bp, z, n, {_VARYING_SCORES}, w_ld FROM ({MERGED_SNPS})
"""

SNPS_PER_STAGE = f"""
WITH lines AS (
    SELECT study_id, count(*) AS n_read, count(*) FILTER ({IS_COMPLETE}) AS n_complete
    FROM sumstats GROUP BY study_id
), kept AS (
    SELECT study_id, count(*) AS n_kept, count(chr) AS n_ld
    FROM ({VALID_SNPS}) LEFT JOIN ld_scores USING (snp) GROUP BY study_id
), merged AS (
    SELECT study_id, count(*) AS n_rows, count(*) FILTER (chisq >= chisq_cap) AS n_over
    FROM ({MERGED_SNPS}) GROUP BY study_id
)
SELECT study_id, n_read, n_read - n_complete AS n_incomplete,
       n_complete - coalesce(n_kept, 0) AS n_duplicate, coalesce(n_ld, 0) AS n_with_ld,
       coalesce(n_rows, 0) AS n_merged, coalesce(n_over, 0) AS n_capped,
       n_merged - n_capped AS n_left, n_merged < 200000 AS few_snps
FROM lines LEFT JOIN kept USING (study_id) LEFT JOIN merged USING (study_id)
"""

ROWS_BELOW_CAP = f"""
SELECT study_id, snp, z, n, chisq, chisq_cap FROM ({MERGED_SNPS}) WHERE chisq < chisq_cap
"""

JACKKNIFE_BLOCKS = f"""
SELECT study_id, snp, chr, bp,
       row_number() OVER (PARTITION BY study_id ORDER BY chr, bp, snp) - 1 AS snp_rank,
       (((snp_rank + 1) * least(n_merged, 200) - 1) // n_merged)::INT AS block
FROM ({MERGED_SNPS})
"""

INITIAL_WEIGHTS = f"""
WITH started AS (
    SELECT *, (SELECT sum(m) FROM snp_counts WHERE annot = 'base') AS m,
           (avg(chisq) OVER study - 1) / nullif(avg(n * base) OVER study, 0) AS per_snp
    FROM ({MERGED_SNPS}) WINDOW study AS (PARTITION BY study_id)
)
SELECT study_id, snp, m * per_snp AS h_start,
       if(per_snp IS NULL, NULL, 0.5 / greatest(w_ld, 1)
          / (1 + least(greatest(m * per_snp, 0), 1) * n * greatest(base, 1) / nullif(m, 0)) ** 2)
       AS weight
FROM started
"""

CHISQ_BY_LD_BIN = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY study_id ORDER BY base, snp) AS place
    FROM ({MERGED_SNPS})
)
SELECT study_id, ((place * least(n_merged, 50) - 1) // n_merged)::INT AS ld_bin, count(*) AS n_snps,
       min(base) AS min_ld, max(base) AS max_ld, avg(base) AS mean_ld, avg(n) AS mean_n,
       avg(chisq) AS mean_chisq
FROM ranked GROUP BY ALL
"""

ANNOTATION_RANGES = """
WITH ranges AS (
    SELECT name AS annot, min(value) AS min_score, max(value) AS max_score,
           min_score = max_score AS dropped,
           (SELECT coalesce(sum(m), 0) FROM snp_counts WHERE snp_counts.annot = name) AS m
    FROM (UNPIVOT ld_scores ON COLUMNS(* EXCLUDE (snp, chr, bp))) GROUP BY name
)
SELECT *, if(dropped, NULL, m / nullif(sum(m) FILTER (NOT dropped) OVER (), 0)) AS m_share
FROM ranges
"""

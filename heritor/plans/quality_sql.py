"""DuckDB SQL reference implementations of the data quality queries, used in tests."""

from heritor.plans.common_sql import IS_COMPLETE, VALID_SNPS

CHISQ_QC = f"""
SELECT study_id, count(chisq) AS n_snps, avg(chisq) AS mean_chisq, median(chisq) AS median_chisq,
       median_chisq / 0.4549 AS lambda_gc, max(chisq) AS max_chisq,
       mean_chisq < 1.02 AS low_mean_warning
FROM (SELECT DISTINCT study_id FROM sumstats) LEFT JOIN ({VALID_SNPS}) USING (study_id)
GROUP BY study_id
"""

DUPLICATE_RSIDS = f"""
SELECT study_id, snp, count(*) AS n_lines, count(*) FILTER (complete) AS n_complete,
       min(line_id) FILTER (complete) AS kept_line_id, min(z) FILTER (complete) AS min_z,
       max(z) FILTER (complete) AS max_z,
       count(DISTINCT (z, n)) FILTER (complete) > 1 AS conflicting
FROM (SELECT *, {IS_COMPLETE} AS complete FROM sumstats WHERE snp IS NOT NULL)
GROUP BY study_id, snp HAVING n_lines > 1
"""

SNP_LIST_COVERAGE = f"""
WITH targets AS (
    SELECT snp, chr, unnest((SELECT list(DISTINCT study_id) FROM sumstats)) AS study_id
    FROM ld_scores WHERE snp IN (SELECT snp FROM snp_list)
)
SELECT study_id, chr, count(*) AS n_target, count(z) AS n_covered, n_covered / n_target AS coverage
FROM targets LEFT JOIN ({VALID_SNPS}) USING (study_id, snp) GROUP BY study_id, chr
"""

TOP_SNPS = f"""
SELECT study_id,
       row_number() OVER (PARTITION BY study_id ORDER BY chisq DESC, snp)::INT AS hit_rank,
       snp, chisq, chr, bp, base
FROM ({VALID_SNPS}) LEFT JOIN ld_scores USING (snp) QUALIFY hit_rank <= 20
"""

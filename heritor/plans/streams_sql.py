"""DuckDB SQL reference queries for the final results of the streaming jobs, used in tests."""

from heritor.plans.common_sql import IS_COMPLETE, HAS_NULL_KEY, IS_VALID_P
from heritor.plans.conversion_sql import EXPORT_COLUMNS, LISTED_MATCHES

ALL_STUDY_EXPORTS = f"SELECT {EXPORT_COLUMNS} FROM ({LISTED_MATCHES})"

LATEST_REVISIONS = f"""
SELECT study_id, rs_id AS snp, pval AS p, ref AS a1, alt AS a2, n_total AS n, beta AS b,
       released_at::DATE AS released_on
FROM ({LISTED_MATCHES})
QUALIFY row_number() OVER (
    PARTITION BY study_id, rs_id ORDER BY released_at DESC, pval, ref, alt, n_total, beta
) = 1
"""

DEDUPED_LISTED_LINES = f"""
SELECT study_id, snp, line_id, z, n, count(*) OVER (PARTITION BY study_id, snp) AS n_lines
FROM sumstats WHERE {IS_COMPLETE} AND snp IN (SELECT snp FROM snp_list)
QUALIFY row_number() OVER (PARTITION BY study_id, snp ORDER BY line_id) = 1
"""

RUNNING_CHISQ_STATS = f"""
SELECT study_id, count(*) AS n_lines, count(*) FILTER (usable) AS n_usable,
       avg(z * z) FILTER (usable) AS mean_chisq, max(z * z) FILTER (usable) AS max_chisq,
       max(greatest(0.001::DOUBLE * n, 80)) FILTER (usable) AS chisq_cap,
       mean_chisq < 1.02 AS low_mean_warning
FROM (SELECT *, {IS_COMPLETE} AS usable FROM sumstats) GROUP BY study_id
"""

RELEASES_PER_DAY = f"""
SELECT study_id, released_at::DATE AS release_day, count(*) AS n_rows,
       count(*) FILTER ({HAS_NULL_KEY}) AS n_null_key, count(*) FILTER (NOT {IS_VALID_P}) AS n_bad_p,
       min(pval) FILTER ({IS_VALID_P}) AS min_p
FROM gwas GROUP BY ALL
"""

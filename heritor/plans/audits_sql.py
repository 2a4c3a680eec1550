"""DuckDB SQL reference implementations of the catalogue audits, used by the tests."""

from heritor.plans.common_sql import KEYED_GWAS, RSID_PAIRS

TESTED_VARIANTS = f"""
SELECT snpid, count(*) AS n_rows, count(DISTINCT study_id) AS n_studies,
       count(DISTINCT (ref, alt)) AS n_spellings
FROM ({KEYED_GWAS}) WHERE snpid IS NOT NULL GROUP BY snpid
"""

AMBIGUOUS_IDS = f"""
SELECT 'many_rsids' AS kind, snpid AS ambiguous_id, count(*) AS n_partners,
       min(rs_id) AS first_partner, max(rs_id) AS last_partner
FROM ({RSID_PAIRS}) GROUP BY snpid HAVING count(*) > 1
UNION ALL
SELECT 'many_variants', rs_id, count(*), min(snpid), max(snpid)
FROM ({RSID_PAIRS}) GROUP BY rs_id HAVING count(*) > 1
"""

ID_MEMBERSHIP = """
WITH ids AS (
    SELECT snp, 1 AS holder FROM snp_list
    UNION SELECT rs_id, 2 FROM variant_index
    UNION SELECT snp, 3 FROM ld_scores
    UNION SELECT snp, 4 FROM weight_ld
    UNION SELECT snp, 5 FROM snp_annotations
)
SELECT *, count(*) AS n_snps FROM (
    SELECT bool_or(holder = 1) AS in_list, bool_or(holder = 2) AS in_index,
           bool_or(holder = 3) AS in_ld, bool_or(holder = 4) AS in_weights,
           bool_or(holder = 5) AS in_annotations
    FROM ids WHERE snp IS NOT NULL GROUP BY snp
) GROUP BY ALL
"""

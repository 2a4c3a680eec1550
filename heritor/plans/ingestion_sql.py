"""DuckDB SQL reference implementations of the ingestion queries, used in tests."""

from heritor.plans.common_sql import (
    KEYED_GWAS,
    MANIFEST_ENTRIES,
    HAS_NULL_KEY,
    IS_VALID_P,
)

_NUMBER_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"
_FIELDS = ", ".join(
    f"[c FOR c IN [cells[list_position(header, '{name.upper()}')]]"
    f" IF c NOT IN ('', '.', 'NA', 'NaN', 'nan')][1] AS {name}"
    for name in ("snp", "z", "n", "a1", "a2")
)
_HEADERS = """
SELECT file_name, min(line_no) FILTER (line_text != '') AS header_no,
       string_split(arg_min(line_text, line_no) FILTER (line_text != ''), chr(9)) AS header
FROM sumstats_lines GROUP BY file_name
"""
_DATA_LINES = f"""
SELECT file_name, line_no, {_FIELDS},
       NOT (regexp_full_match(z, {_NUMBER_PATTERN}) AND regexp_full_match(n, {_NUMBER_PATTERN})) AS bad
FROM (SELECT *, string_split(line_text, chr(9)) AS cells FROM sumstats_lines)
JOIN ({_HEADERS}) USING (file_name) WHERE line_text != '' AND line_no > header_no
"""

FILE_VALIDATION_RESULTS = f"""
WITH files AS (
    SELECT file_name, header, count(line_no) AS n_lines, count(*) FILTER (bad) AS n_bad,
           min(line_no) FILTER (bad) AS first_bad_line,
           [c FOR c IN ['SNP', 'Z', 'N'] IF list_contains(header, c) IS NOT TRUE] AS missing
    FROM ({_HEADERS}) LEFT JOIN ({_DATA_LINES}) USING (file_name) GROUP BY file_name, header
)
SELECT file_name,
       CASE WHEN len(missing) > 0 THEN 'missing_column' WHEN n_bad > 0 THEN 'bad_number'
            WHEN n_lines = 0 THEN 'empty' ELSE 'ok' END AS status,
       coalesce(array_to_string(missing, ','), '') AS missing_columns,
       list_has_all(header, ['A1', 'A2']) IS TRUE AS has_alleles, n_lines, n_bad, first_bad_line
FROM files
"""

PARSED_LINES = f"""
SELECT file_name, line_no, snp, TRY_CAST(z AS DOUBLE) AS z, TRY_CAST(n AS DOUBLE) AS n, a1, a2
FROM ({_DATA_LINES})
WHERE file_name IN (SELECT file_name FROM ({FILE_VALIDATION_RESULTS}) WHERE status = 'ok')
"""

MANIFEST_OVERVIEW = f"""
SELECT *, study_id IS NOT NULL AND ordinal > min(ordinal) OVER (PARTITION BY study_id) AS is_repeat,
       (SELECT count(*) FROM gwas WHERE gwas.study_id = entries.study_id) AS n_rows
FROM ({MANIFEST_ENTRIES}) AS entries
"""

MISSING_COUNTS_BY_STUDY = f"""
SELECT study_id, count(*) AS n_rows, count(*) FILTER ({HAS_NULL_KEY}) AS n_null_key,
       count(*) FILTER (NOT {IS_VALID_P}) AS n_bad_p, count(*) - count(n_total) AS n_no_size,
       count(*) - count(*) FILTER (eaf BETWEEN 0 AND 1) AS n_bad_eaf, count(info) AS n_info
FROM ({KEYED_GWAS}) GROUP BY study_id
"""

PANEL_PROFILE = """
WITH scores AS (UNPIVOT ld_scores ON COLUMNS(* EXCLUDE (snp, chr, bp))), cells AS (
    SELECT 'ld_scores' AS source_name, chr, name, value FROM scores
    UNION ALL SELECT 'weight_ld', chr, 'w_ld', w_ld FROM weight_ld
    UNION ALL SELECT 'snp_annotations', chr, name, value
    FROM (UNPIVOT snp_annotations ON COLUMNS(* EXCLUDE (snp, chr, bp)))
    UNION ALL SELECT 'snp_counts', chr, annot, coalesce(m, 0)
    FROM (SELECT DISTINCT chr, unnest((SELECT list(DISTINCT name) FROM scores)) AS annot
          FROM snp_counts)
    LEFT JOIN snp_counts USING (chr, annot)
)
SELECT source_name, chr, name AS column_name, count(*) AS n_rows, min(value) AS min_value,
       max(value) AS max_value, sum(value) AS sum_value
FROM cells GROUP BY ALL
"""

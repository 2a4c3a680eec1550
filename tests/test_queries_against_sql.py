"""Test named queries against their reference SQL implementations."""

import pytest

from heritor.plans import (
    audits,
    audits_sql,
    conversion,
    conversion_sql,
    ingestion,
    ingestion_sql,
    munging,
    munging_sql,
    quality,
    quality_sql,
    regression_inputs,
    regression_inputs_sql,
    streams,
    streams_sql,
)
from tests.support.compare import assert_same_rows

REFERENCE_SQL = {
    conversion.convert_study: conversion_sql.ALL_EXPORTS,
    conversion.convert_studies: conversion_sql.LISTED_EXPORTS,
    conversion.convert_manifest_slice: conversion_sql.SLICE_COUNTS,
    conversion.harmonise_studies: conversion_sql.HARMONISED_ROWS,
    conversion.conversion_accounting: conversion_sql.DROPPED_ROW_COUNTS,
    conversion.unmatched_variants: conversion_sql.UNMATCHED_VARIANTS,
    conversion.rsid_lookup: conversion_sql.LOOKUP_WITH_SITES,
    conversion.restrict_lookup: conversion_sql.LISTED_LOOKUP,
    ingestion.read_sumstats_files: ingestion_sql.PARSED_LINES,
    ingestion.validate_sumstats_files: ingestion_sql.FILE_VALIDATION_RESULTS,
    ingestion.read_manifest: ingestion_sql.MANIFEST_OVERVIEW,
    ingestion.read_study_folders: ingestion_sql.MISSING_COUNTS_BY_STUDY,
    ingestion.read_panel_files: ingestion_sql.PANEL_PROFILE,
    munging.dedup_snps: munging_sql.DEDUPED_LINES,
    munging.complete_sumstats: munging_sql.DEDUPED_LINES_WITH_ALLELES,
    munging.restrict_sumstats: munging_sql.LISTED_LINES,
    munging.align_alleles: munging_sql.ALIGNED_ALLELES,
    quality.chisq_qc: quality_sql.CHISQ_QC,
    quality.duplicate_rsid_report: quality_sql.DUPLICATE_RSIDS,
    quality.snp_list_coverage: quality_sql.SNP_LIST_COVERAGE,
    quality.top_chisq_snps: quality_sql.TOP_SNPS,
    audits.variant_keys: audits_sql.TESTED_VARIANTS,
    audits.index_conflicts: audits_sql.AMBIGUOUS_IDS,
    audits.panel_consistency: audits_sql.ID_MEMBERSHIP,
    regression_inputs.regression_input: regression_inputs_sql.MERGED_CORE_SCORES,
    regression_inputs.row_accounting: regression_inputs_sql.SNPS_PER_STAGE,
    regression_inputs.filter_chisq: regression_inputs_sql.ROWS_BELOW_CAP,
    regression_inputs.assign_blocks: regression_inputs_sql.JACKKNIFE_BLOCKS,
    regression_inputs.regression_weights: regression_inputs_sql.INITIAL_WEIGHTS,
    regression_inputs.ld_bin_chisq: regression_inputs_sql.CHISQ_BY_LD_BIN,
    regression_inputs.drop_constant_annotations: regression_inputs_sql.ANNOTATION_RANGES,
    streams.stream_convert_studies: streams_sql.ALL_STUDY_EXPORTS,
    streams.upsert_study_revisions: streams_sql.LATEST_REVISIONS,
    streams.stream_first_snps: streams_sql.DEDUPED_LISTED_LINES,
    streams.stream_chisq_qc: streams_sql.RUNNING_CHISQ_STATS,
    streams.stream_daily_releases: streams_sql.RELEASES_PER_DAY,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, catalogue, query):
    expected = catalogue.arrow(REFERENCE_SQL[query])
    assert expected.num_rows > 0
    assert_same_rows(query(spark, catalogue.path), expected, rtol=1e-9)

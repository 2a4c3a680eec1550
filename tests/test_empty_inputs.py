"""Test that queries return empty results, rather than fail, on a catalogue with no studies."""

import pyarrow.parquet as pq
import pytest

from heritor.plans.registry import get_named_queries
from heritor.sources.tables import TABLE_SCHEMAS

STUDY_TABLES = ("gwas", "sumstats", "sumstats_lines", "h2_runs")


@pytest.fixture(scope="module")
def no_studies(odd, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{odd.path}/{name}.parquet")
        pq.write_table(
            table[:0] if name in STUDY_TABLES else table, folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize(
    "name",
    [
        "read_study_folders",
        "convert_study",
        "harmonise_studies",
        "munge_qc_report",
        "study_pair_overlap",
        "approx_study_similarity",
        "uploaded_files_h2",
        "fit_until_converged",
        "estimate_h2_runs",
        "per_snp_h2",
        "predict_chisq",
        "stream_convert_studies",
        "stream_first_snps",
        "stream_chisq_qc",
    ],
)
def test_query_without_studies_returns_no_rows(spark, no_studies, name):
    assert get_named_queries()[name](spark, no_studies).collect() == []

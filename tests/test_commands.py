"""End-to-end tests of the CLI commands, from input files to results."""

import shutil

import pandas as pd
import pyarrow.parquet as pq
import pytest

from heritor.__main__ import main
from heritor.jobs.conversion import read_completed_studies, resume_conversion
from heritor.operators.measuring import measure_as_parquet
from heritor.plans import ingestion, streams_sql
from heritor.plans.common import load_listed_lookup, load_panel_tables
from heritor.plans.common_sql import VALID_SNPS
from heritor.plans.conversion_sql import (
    ALL_EXPORTS,
    HARMONISED_ROWS,
    LISTED_EXPORTS,
    DROPPED_ROW_COUNTS,
)
from heritor.sources.studies import read_study_folders
from heritor.sources.sumstats import read_exports, read_sumstats, read_written_exports
from heritor.sources.tables import read_table
from heritor.streaming.conversion import read_appended_exports
from heritor.streaming.heritability import get_estimates_table
from heritor.streaming.munging import get_first_snps_table
from tests.support import dense
from tests.support.compare import (
    assert_same_rows,
    get_file_mtimes,
    list_output_names,
    read_tsv,
    collect_sorted_rows,
)

RAW_STUDIES = ("007", "a b%41+c", "large")
MUNGED_STUDIES = ("007", "strong")


@pytest.fixture(scope="module")
def files(spark, odd, tmp_path_factory) -> dict[str, str]:
    """Write part of the edge-case catalogue as input files and return their paths by CLI option."""
    root = tmp_path_factory.mktemp("delivery")
    for study in RAW_STUDIES:
        (root / f"{study}.parquet").mkdir()
        rows = odd.frame(
            f"SELECT * EXCLUDE (study_id) FROM gwas WHERE study_id = '{study}'"
        )
        rows.to_parquet(
            root / f"{study}.parquet" / "data-0.parquet", coerce_timestamps="us"
        )
    entries = ["", *(f"{study}.parquet/" for study in (*RAW_STUDIES, "absent", "007"))]
    (root / "manifest.csv").write_text(
        "".join(f"{root}/{entry}\n" for entry in entries)
    )
    allow_list = odd.frame('SELECT a1, snp AS "SNP" FROM snp_list')
    allow_list.to_csv(root / "list.tsv", sep="\t", index=False)
    for study in MUNGED_STUDIES:
        rows = odd.frame(
            f"SELECT n, z, snp FROM ({VALID_SNPS}) WHERE study_id = '{study}'"
        )
        rows.rename(columns=str.upper).to_csv(
            root / f"{study}.sumstats.gz", sep="\t", index=False
        )
    ingestion.read_panel_files(spark, odd.path, str(root))
    return {
        "study": f"{root}/large.parquet",
        "manifest": f"{root}/manifest.csv",
        "snp-list": f"{root}/list.tsv",
        "sumstats": str(root),
        "ld-scores": f"{root}/*.ldscore",
        "weights": f"{root}/*.weights",
        "snp-counts": f"{root}/*.M",
        "annotations": f"{root}/*.annot",
        "index": f"{odd.path}/variant_index.parquet",
        "prevalence": f"{odd.path}/prevalence.parquet",
        "requests": f"{odd.path}/h2_runs.parquet",
    }


@pytest.fixture
def run(files, tmp_path):
    def run_command(command: str, inputs: str, *options: str, output=tmp_path) -> None:
        input_args = [f"--{name}={files[name]}" for name in inputs.split()]
        main([command, *input_args, *options, f"--output={output}"])

    return run_command


def assert_exported(spark, folder, odd, sql, studies):
    expected = odd.arrow(f"FROM ({sql}) WHERE study_id IN {list(studies)}")
    parsed_df = read_exports(spark, str(folder), strict=True)
    assert_same_rows(parsed_df.drop("line_id"), expected, rtol=0)
    assert_same_rows(
        read_written_exports(spark, str(folder)).select(expected.column_names),
        expected,
        0,
    )


def read_tsv_as_pandas(path) -> pd.DataFrame:
    header, rows = read_tsv(path)
    return pd.DataFrame(rows, columns=header)


def assert_totals(path, fit: dense.DenseFit, columns=("h2", "h2_se", "intercept")):
    summary = read_tsv_as_pandas(path).iloc[0]
    assert [float(summary[column]) for column in columns] == pytest.approx(
        [fit.totals()[column] for column in columns]
    )


def test_convert_study_with_prebuilt_lookup(spark, odd, run, tmp_path):
    run("build-lookup", "index")
    run("convert-study", "study", f"--index={tmp_path}/lookup.parquet")
    assert {part.suffix for part in (tmp_path / "large.sumstats").glob("part-*")} == {
        ".tsv"
    }
    assert_exported(spark, tmp_path, odd, ALL_EXPORTS, ["large"])


def test_study_with_no_matches_overwrites_previous_export(odd, run, tmp_path, caplog):
    run("convert-study", "study index")
    unmatched_sql = "SELECT * EXCLUDE (study_id) REPLACE ('Y' AS chrom) FROM gwas"
    pq.write_table(odd.arrow(unmatched_sql), tmp_path / "large.parquet")
    run("convert-study", "index", f"--study={tmp_path}/large.parquet")
    assert read_tsv(tmp_path / "large.sumstats") == (
        "SNP P A1 A2 N N_CASES B SE EAF".split(),
        [],
    )
    assert read_tsv(tmp_path / "empty_exports.tsv")[1] == [["large"]]
    assert "No rows were left to write: large" in caplog.text
    run("munge", "", f"--exports={tmp_path}", output=tmp_path / "munged")
    assert read_tsv(tmp_path / "munged" / "large.sumstats") == (
        "SNP Z N A1 A2".split(),
        [],
    )


def test_reconvert_reports_changes(spark, odd, run, tmp_path):
    run("reconvert", "manifest index snp-list")
    first_report = read_tsv_as_pandas(tmp_path / "changes.tsv")
    assert list(first_report.study_id) == list(RAW_STUDIES) and set(
        first_report.status
    ) == {"exported"}
    unmatched_index = odd.arrow("SELECT * REPLACE ('Y' AS chr_id) FROM variant_index")
    pq.write_table(unmatched_index, tmp_path / "moved")
    run("reconvert", "manifest snp-list", f"--index={tmp_path}/moved")
    second_report = read_tsv_as_pandas(tmp_path / "changes.tsv")
    assert (
        set(second_report.status) == {"emptied"}
        and read_written_exports(spark, str(tmp_path)).isEmpty()
    )
    assert second_report.n_before.equals(
        first_report.n_after
    ) and second_report.n_lost.equals(first_report.n_gained)


def test_harmonise_output_is_valid_conversion_input(spark, odd, run, tmp_path):
    run("harmonise", "manifest index")
    rows = odd.frame(f"FROM ({HARMONISED_ROWS}) WHERE study_id IN {list(RAW_STUDIES)}")
    matched = rows.query("action != 'unmatched'").drop(columns=["build", "action"])
    assert_same_rows(
        read_study_folders(spark, str(tmp_path)).select(*matched.columns), matched
    )
    quarantine = pq.read_table(tmp_path / "unmatched" / "quarantine.parquet")
    assert len(quarantine) == len(rows) - len(matched) > 0


def test_total_heritability_uses_base_regardless_of_column_order(spark, odd):
    def load_panel(*annots):
        tables = load_panel_tables(spark, odd.path)
        return tables._replace(
            ld_scores=tables.ld_scores.select("chr", "snp", "bp", *annots)
        )

    assert load_panel("coding", "base").build_total().annots == ("base",)
    with pytest.raises(ValueError, match="name the one that holds every SNP"):
        load_panel("coding", "flat").build_total()
    with pytest.raises(ValueError, match="flat never vary"):
        load_panel("coding", "flat").build_total("flat")


def test_converting_manifest_in_slices_exports_all_studies(spark, odd, run, tmp_path):
    run("convert-studies", "manifest index snp-list", "--stop=3")
    assert_exported(spark, tmp_path, odd, LISTED_EXPORTS, RAW_STUDIES[:2])
    run("convert-studies", "manifest index snp-list", "--start=3")
    assert_exported(spark, tmp_path, odd, LISTED_EXPORTS, RAW_STUDIES)
    assert read_tsv(tmp_path / "studies_without_data.tsv") == (
        ["study_id"],
        [["absent"]],
    )


def test_resume_after_interruption(spark, odd, run, tmp_path):
    def load_until_interrupted(studies):
        if studies != RAW_STUDIES[:1]:
            raise KeyboardInterrupt
        return read_table(spark, odd.path, "gwas").where("study_id = '007'")

    with pytest.raises(KeyboardInterrupt):
        lookup = measure_as_parquet(load_listed_lookup(spark, odd.path))
        resume_conversion(
            load_until_interrupted,
            RAW_STUDIES,
            lookup,
            str(tmp_path),
            studies_per_wave=1,
        )
    (tmp_path / "large.sumstats").mkdir()
    # Simulate a partial write with a synthetic export that is truncated mid-line.
    (tmp_path / "large.sumstats" / "part-0.tsv").write_text(
        "SNP\tP\tA1\tA2\tN\nrs50\t0."
    )
    assert read_completed_studies(spark, str(tmp_path)) == {"007"}

    def get_export_mtimes():
        return {
            path: mtime
            for path, mtime in get_file_mtimes(tmp_path).items()
            if ".sumstats" in str(path)
        }

    completed_study_mtimes = get_file_mtimes(tmp_path / "007.sumstats")
    run("convert-studies", "manifest index snp-list", "--resume")
    assert_exported(spark, tmp_path, odd, LISTED_EXPORTS, RAW_STUDIES)
    assert get_file_mtimes(tmp_path / "007.sumstats") == completed_study_mtimes
    # The manifest entry without data is not marked complete, as its data may arrive later.
    assert read_completed_studies(spark, str(tmp_path)) == set(RAW_STUDIES)
    export_mtimes = get_export_mtimes()
    run("convert-studies", "manifest index snp-list", "--resume")
    assert get_export_mtimes() == export_mtimes


def test_stepwise_commands_match_raw_to_h2(run, tmp_path):
    panel_inputs = "ld-scores weights snp-counts"
    run("convert-studies", "manifest index snp-list", output=tmp_path / "exports")
    run(
        "munge", "snp-list", f"--exports={tmp_path}/exports", output=tmp_path / "munged"
    )
    run(
        "estimate-h2",
        panel_inputs,
        f"--sumstats={tmp_path}/munged",
        "--annots",
        "base",
        "flat",
    )
    run(
        "raw-to-h2",
        f"manifest index snp-list {panel_inputs}",
        output=tmp_path / "direct",
    )

    assert len(read_tsv_as_pandas(tmp_path / "munged" / "munge_qc.tsv")) == len(
        RAW_STUDIES
    )
    direct = (
        read_tsv_as_pandas(tmp_path / "direct" / "estimates.tsv")
        .set_index("study_id")
        .loc["large"]
    )
    stepwise = read_tsv_as_pandas(tmp_path / "large.summary").iloc[0]
    for column in ("n_snp", "h2", "h2_se", "intercept"):
        assert float(stepwise[column]) == pytest.approx(float(direct[column]))


def test_signed_z_follows_a1_effect_direction(spark, run, tmp_path):
    lines = [
        "B\tSNP\tP\tA1\tA2\tN",
        "0.3\trs1\t0.05\tA\tG\t10",
        "-0.3\trs2\t0.05\tA\tG\t10",
    ]
    (tmp_path / "s.txt").write_text("\n".join(lines))
    run("munge", "", f"--exports={tmp_path}/s.txt", "--signed")
    munged_df = read_sumstats(spark, str(tmp_path)).selectExpr("snp", "round(z, 6)")
    assert collect_sorted_rows(munged_df) == [("rs1", -1.959964), ("rs2", 1.959964)]


def test_validate(run, tmp_path):
    run("validate", "sumstats")
    assert list(read_tsv_as_pandas(tmp_path / "validation.tsv").status) == ["ok", "ok"]


def test_partitioned_estimate_with_all_outputs(odd, run, tmp_path):
    inputs = "sumstats ld-scores weights snp-counts annotations prevalence"
    run(
        "estimate-h2",
        inputs,
        "--print-cov",
        "--print-delete-vals",
        "--print-coefficients",
    )
    for suffix in (
        ".summary",
        ".estimates",
        ".cov",
        ".delete",
        ".part_delete",
        ".results",
    ):
        assert list_output_names(tmp_path, suffix) == set(MUNGED_STUDIES)
    assert_totals(
        tmp_path / "strong.summary", dense.partitioned_fits(odd, None)["strong"]
    )
    assert read_tsv_as_pandas(tmp_path / "strong.summary").h2_scale[0] == "liability"
    assert "tau_se" in read_tsv_as_pandas(tmp_path / "strong.results")


def test_empty_study_overwrites_stale_estimates(run, files, tmp_path):
    shutil.copy(f"{files['sumstats']}/strong.sumstats.gz", tmp_path)
    (tmp_path / "hollow.sumstats").write_text("SNP\tZ\tN\n")
    (tmp_path / "hollow.estimates").mkdir()
    options = [f"--sumstats={tmp_path}", "--annots", "base", "coding"]
    run("estimate-h2", "ld-scores weights snp-counts", *options)
    assert read_tsv_as_pandas(tmp_path / "hollow.estimates").empty
    assert read_tsv_as_pandas(tmp_path / "hollow.summary").loc[
        0, ["n_read", "h2"]
    ].tolist() == ["0", ""]
    assert ["hollow", "0"] in read_tsv(tmp_path / "few_snps.tsv")[1]


def test_no_intercept_overrides_intercept_h2(odd, run, tmp_path):
    options = [
        "--annots=base",
        "--no-intercept",
        "--intercept-h2=1.2",
        "--chisq-max=36",
        "--n-blocks=9",
    ]
    run("estimate-h2", "sumstats ld-scores weights snp-counts", *options)
    problem = dense.build_base_problem(
        odd, dense.studies(odd)["strong"].query("chisq < 36")
    )
    assert_totals(tmp_path / "strong.summary", problem.one_step(held=1.0, n_blocks=9))
    assert read_tsv_as_pandas(tmp_path / "strong.summary").intercept_se[0] == ""
    counts = (
        read_tsv_as_pandas(tmp_path / "row_counts.tsv")
        .set_index("study_id")
        .astype(float)
    )
    n_read = len(odd.frame(f"FROM ({VALID_SNPS}) WHERE study_id = 'strong'"))
    n_merged = len(dense.studies(odd)["strong"])
    assert list(counts.index) == list(MUNGED_STUDIES) and n_merged > len(problem.y)
    assert counts.loc["strong", ["n_read", "n_merged", "n_capped"]].tolist() == [
        n_read,
        n_merged,
        n_merged - len(problem.y),
    ]


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        (["--two-step=20", "--no-intercept"], "cannot also be held"),
        (["--two-step=20"], "single annotation"),
        (["--n-blocks=1"], "two blocks"),
        (["--weights=nowhere/*.weights"], "Nothing matches nowhere"),
        (["--annots=flat"], "No annotation"),
        (["--annots=unknown"], "lacks required columns: unknown"),
    ],
)
def test_invalid_options_are_rejected(run, options, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run("estimate-h2", "sumstats ld-scores weights snp-counts", *options)


def test_estimate_requests_without_annotation_files(odd, run, tmp_path, caplog):
    run("estimate-requests", "requests sumstats ld-scores weights snp-counts")
    assert_totals(tmp_path / "0.summary", dense.two_step_fits(odd)["strong"])
    assert "No memberships to compute enrichment from: 1, 2" in caplog.text


def test_follow_raw_ingests_incrementally(spark, odd, run, tmp_path):
    gwas = pq.read_table(f"{odd.path}/gwas.parquet")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, batch in (("first", gwas[:1000]), ("second", gwas[1000:])):
        pq.write_table(batch, landing_dir / f"{name}.parquet")
        run("follow-raw", "index snp-list", f"--landing={landing_dir}")
    exports_df = read_appended_exports(spark, f"{tmp_path}/converted")
    assert_same_rows(exports_df, odd.arrow(streams_sql.ALL_STUDY_EXPORTS))


def test_follow_munged_deduplicates_snps_and_estimates_h2(spark, odd, run, tmp_path):
    landing_dir = tmp_path / "landing"
    read_table(spark, odd.path, "sumstats").write.parquet(str(landing_dir))
    run(
        "follow-munged",
        "snp-list ld-scores weights snp-counts",
        f"--landing={landing_dir}",
    )
    snps_df = get_first_snps_table(spark, f"{tmp_path}/snps").read()
    assert_same_rows(snps_df, odd.arrow(streams_sql.DEDUPED_LISTED_LINES))
    estimate_df = (
        get_estimates_table(spark, f"{tmp_path}/heritability")
        .read()
        .where("study_id = 'strong'")
    )
    assert estimate_df.first().h2 == pytest.approx(
        dense.two_step_fits(odd)["strong"].totals()["h2"]
    )


def test_named_queries_write_results_and_exports_to_output_dir(
    spark, odd, run, tmp_path
):
    for name, sql in {
        "conversion_accounting": DROPPED_ROW_COUNTS,
        "convert_study": ALL_EXPORTS,
    }.items():
        run("query", "", f"--name={name}", f"--catalogue={odd.path}")
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{name}.parquet"), odd.arrow(sql)
        )
    exported = list_output_names(tmp_path, ".sumstats")
    assert (
        "large" in exported
        and len(exported) == odd.frame("FROM gwas").study_id.nunique()
    )

"""Tests for readers and writers using files on disk. The malformed files are synthetic."""

import bz2
import gzip
import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, lit, spark_partition_id

from heritor.sources import keyed_table, panel_files, sinks
from heritor.sources.keyed_table import KeyedTable, keep_first
from heritor.sources.manifest import (
    get_dataset_paths,
    parse_manifest_entries,
    read_manifest,
    slice_manifest,
)
from heritor.sources.storage import Folder
from heritor.sources.studies import (
    read_gwas,
    read_snp_list,
    read_studies,
    write_study_folders,
)
from heritor.sources.sumstats import read_exports, read_sumstats
from heritor.sources.tables import read_table
from heritor.sources.text import read_lines
from tests.support.compare import (
    get_file_mtimes,
    list_output_names,
    read_tsv,
    collect_sorted_rows,
)

RAW_ROW = {
    "chrom": "1",
    "pos": 5,
    "ref": "A",
    "alt": "G",
    "beta": 0.1,
    "se": 0.2,
    "pval": 0.3,
}
RAW_ROW |= {"n_total": 100, "n_cases": 40, "eaf": 0.5}
EXPORT_SCHEMA = (
    "study_id string, snp string, p double, a1 string, a2 string,"
    " n bigint, n_cases bigint, b double, se double, eaf double"
)


def write_dataset(folder, row, subfolder=""):
    (folder / subfolder).mkdir(parents=True)
    pq.write_table(pa.Table.from_pylist([row]), folder / subfolder / "data-0.parquet")
    return str(folder)


def drop_key(row, name):
    return {key: value for key, value in row.items() if key != name}


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "plain.sumstats").write_text("SNP\tZ\tN\nrs1\t1\t10\n")
    (tmp_path / "01.sumstats.gz").write_bytes(
        gzip.compress(b"SNP\tN\tZ\r\nrs2\t20\t2\r\n")
    )
    (tmp_path / "b.sumstats.bz2").write_bytes(
        bz2.compress(b"A2\tZ\tN\tSNP\n\nG\t3\tNA\trs3\n")
    )
    assert collect_sorted_rows(read_sumstats(spark, str(tmp_path)).drop("line_id")) == [
        ("01", "rs2", 2.0, 20.0, None, None),
        ("b", "rs3", 3.0, None, None, "G"),
        ("plain", "rs1", 1.0, 10.0, None, None),
    ]


def test_malformed_files_are_logged_and_skipped_or_raise_in_strict_mode(
    spark, tmp_path, caplog
):
    (tmp_path / "good.sumstats").write_text("SNP\tZ\tN\nrs1\t1\t10\n")
    (tmp_path / "no_z.sumstats").write_text("SNP\tN\nrs1\t10\n")
    (tmp_path / "comma.sumstats").write_text("SNP\tZ\tN\nrs1\t1\t10\nrs2\t1,5\t10\n")
    assert collect_sorted_rows(
        read_sumstats(spark, str(tmp_path)).select("study_id")
    ) == [("good",)]
    assert "no_z.sumstats" in caplog.text and "comma.sumstats" in caplog.text
    with pytest.raises(ValueError, match="no_z.sumstats"):
        read_sumstats(spark, str(tmp_path / "no_z.sumstats"), strict=True)
    with pytest.raises(ValueError, match="A1,A2"):
        read_sumstats(spark, str(tmp_path / "good.sumstats"), alleles=True, strict=True)


def test_report_lists_every_malformed_file(spark, tmp_path, caplog):
    malformed_files = [tmp_path / f"bad{i}.sumstats" for i in range(25)]
    for file in malformed_files:
        file.write_text("SNP\tN\nrs1\t10\n")
    read_sumstats(spark, str(tmp_path), reports=str(tmp_path))
    _, report_rows = read_tsv(tmp_path / "malformed_files.tsv")
    assert {row[0].rpartition("/")[2] for row in report_rows} == {
        file.name for file in malformed_files
    }
    assert f"{tmp_path}/malformed_files.tsv" in caplog.text


def test_line_order_is_preserved_across_file_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    (tmp_path / "long.txt").write_text("".join(f"{i}\n" for i in range(3000)))
    lines = read_lines(spark, str(tmp_path / "long.txt"))
    assert collect_sorted_rows(lines.drop("file_name")) == [
        (i, str(i)) for i in range(3000)
    ]


def test_manifest_order_is_preserved(spark, tmp_path):
    text = '/d/\n/d/b.parquet/,note\n\n"/x,y/a.parquet/part-0.parquet"\n/e/b.parquet\n'
    (tmp_path / "manifest.csv").write_text(text)
    entries = parse_manifest_entries(
        read_manifest(spark, str(tmp_path / "manifest.csv"))
    )
    assert collect_sorted_rows(entries.drop("study_path")) == [
        (0, None),
        (1, "b"),
        (2, "a"),
        (3, "b"),
    ]
    assert collect_sorted_rows(slice_manifest(entries, 1, 3).select("ordinal")) == [
        (1,),
        (2,),
    ]
    assert get_dataset_paths(entries) == {"a": "/x,y/a.parquet", "b": "/d/b.parquet"}


def test_snp_list_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "list.tsv").write_text("A1\tSNP\nA\trs1\n")
    assert read_snp_list(spark, str(tmp_path / "list.tsv")).first().asDict() == {
        "snp": "rs1"
    }
    with pytest.raises(ValueError, match="lacks required columns: A2"):
        read_snp_list(spark, str(tmp_path / "list.tsv"), alleles=True)


def test_read_studies_unions_datasets_with_different_schemas_and_partitioning(
    spark, tmp_path, caplog
):
    paths = [
        write_dataset(tmp_path / "a.parquet", RAW_ROW),
        write_dataset(tmp_path / "b.parquet", RAW_ROW),
        write_dataset(tmp_path / "007.parquet", RAW_ROW | {"chrom": 2, "info": 0.9}),
        write_dataset(
            tmp_path / "split.parquet", drop_key(RAW_ROW, "chrom"), "chrom=3"
        ),
        str(tmp_path / "absent.parquet"),
        str(tmp_path / "empty.parquet"),
    ]
    (tmp_path / "empty.parquet").mkdir()
    assert collect_sorted_rows(
        read_studies(spark, paths).select("study_id", "chrom", "info")
    ) == [
        ("007", "2", 0.9),
        ("a", "1", None),
        ("b", "1", None),
        ("split", "3", None),
    ]
    assert "absent.parquet" in caplog.text and "empty.parquet" in caplog.text


def test_study_output_omits_all_null_optional_columns(spark, odd, tmp_path):
    write_study_folders(read_table(spark, odd.path, "gwas"), str(tmp_path))
    without_info, with_info = (
        pq.read_table(tmp_path / f"{study}.parquet") for study in ("007", "large")
    )
    assert without_info.column_names == [*RAW_ROW, "released_at"]
    assert with_info.column_names == [*RAW_ROW, "info", "released_at"]


def test_missing_required_column_error_names_the_dataset(spark, tmp_path):
    valid_path = write_dataset(tmp_path / "whole.parquet", RAW_ROW)
    invalid_path = write_dataset(
        tmp_path / "lacking.parquet", drop_key(RAW_ROW, "pval")
    )
    with pytest.raises(
        ValueError, match="lacking.parquet lacks required columns: pval"
    ):
        read_studies(spark, [valid_path, invalid_path])
    with pytest.raises(
        ValueError, match="lacking.parquet lacks required columns: pval"
    ):
        read_gwas(spark, invalid_path)


def test_schema_is_merged_and_validated_across_part_files(spark, tmp_path):
    dataset = write_dataset(tmp_path / "s.parquet", RAW_ROW)
    pq.write_table(
        pa.Table.from_pylist([RAW_ROW | {"info": 0.9}]), f"{dataset}/data-1.parquet"
    )
    assert collect_sorted_rows(read_gwas(spark, dataset).select("info")) == [
        (0.9,),
        (None,),
    ]
    pq.write_table(
        pa.Table.from_pylist([drop_key(RAW_ROW, "pval")]), f"{dataset}/data-2.parquet"
    )
    with pytest.raises(
        ValueError, match="s.parquet/data-2.parquet lacks required columns: pval"
    ):
        read_studies(spark, [dataset])


def test_same_schema_datasets_share_one_scan_on_hadoop_only_filesystem(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.delivery.link./in"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    for i in range(200):
        write_dataset(tmp_path / f"s{i}.parquet", drop_key(RAW_ROW, "chrom"), "chrom=X")
    studies = read_studies(
        spark, [f"viewfs://delivery/in/s{n}.parquet" for n in range(201)]
    )
    assert collect_sorted_rows(
        studies.groupBy("chrom").agg(count_distinct("study_id"))
    ) == [("X", 200)]
    assert "Union" not in studies._jdf.queryExecution().optimizedPlan().toString()


def test_write_exports_handles_long_and_special_study_names(spark, tmp_path):
    names = [
        "身長の全ゲノム関連解析メタアナリシス結果",
        "字" * 90,
        "字" * 91,
        "a*b",
        "",
    ]
    rows = [(name, "rs1", 0.5, "A", "G", 1, 1, 0.1, 0.1, 0.1) for name in names]
    exports = spark.createDataFrame(rows, EXPORT_SCHEMA)
    assert sinks.write_exports(exports, str(tmp_path), studies=exports) == []
    stored_names = {
        row.study_id for row in read_exports(spark, str(tmp_path)).collect()
    }
    truncated_names = stored_names - {names[0], "a*b", ""}
    assert (
        len(stored_names) == 5
        and [name[:22] for name in truncated_names] == ["字" * 22] * 2
    )


def test_export_format(spark, tmp_path):
    row = ("007", " rs1", 5e-8, '"a', "G\tT", 100, None, -0.1, None, 0.25)
    sinks.write_exports(spark.createDataFrame([row], EXPORT_SCHEMA), str(tmp_path))
    assert [part.suffix for part in (tmp_path / "007.sumstats").glob("part-*")] == [
        ".gz"
    ]
    assert read_tsv(tmp_path / "007.sumstats") == (
        ["SNP", "P", "A1", "A2", "N", "N_CASES", "B", "SE", "EAF"],
        [[" rs1", "5.0E-8", '"a', "G T", "100", "", "-0.1", "", "0.25"]],
    )
    stored = read_exports(spark, str(tmp_path)).drop("line_id")
    assert collect_sorted_rows(stored) == [(*row[:4], "G T", *row[5:])]


def test_export_round_trips_infinite_values(spark, tmp_path):
    row = ("s", "rs1", 0.5, "A", "G", 100, 40, -math.inf, math.inf, 0.25)
    sinks.write_exports(spark.createDataFrame([row], EXPORT_SCHEMA), str(tmp_path))
    assert collect_sorted_rows(
        read_exports(spark, str(tmp_path), strict=True).drop("line_id")
    ) == [row]


def test_overwrite_archives_old_output_and_leaves_other_studies_unchanged(
    spark, tmp_path
):
    def write(rows):
        sinks.write_results(
            spark.createDataFrame(rows, "study_id string, h2 int"), str(tmp_path), ".x"
        )

    write([("a", 1), ("b", 2)])
    original_mtimes = get_file_mtimes(tmp_path / "a.x")
    write([("b", 3), ("../c", 4)])
    assert list_output_names(tmp_path, ".x") == {"a", "b", "%2E.%2Fc"}
    assert get_file_mtimes(tmp_path / "a.x") == original_mtimes
    assert read_tsv(tmp_path / "b.x") == (["h2"], [["3"]])
    assert [read_tsv(path) for path in tmp_path.glob("_superseded-*/b.x")] == [
        (["h2"], [["2"]])
    ]
    assert not list(tmp_path.glob("_staging*"))


def test_panel_files_are_validated(spark, tmp_path):
    (tmp_path / "1.ldscore").write_text(
        "CHR\tSNP\tBP\tbase\tcoding.500\n1\trs1\t10\t2.5\t0.5\n"
    )
    (tmp_path / "model.21.l2.M_5_50").write_text("100 20\n")
    scores_glob = str(tmp_path / "*.ldscore")
    counts_glob = str(tmp_path / "*.M_5_50")
    assert panel_files.read_ld_scores(spark, scores_glob).columns[3:] == [
        "base",
        "coding.500",
    ]
    assert collect_sorted_rows(
        panel_files.read_snp_counts(spark, counts_glob, ["a", "b"])
    ) == [
        ("a", 21, 100.0),
        ("b", 21, 20.0),
    ]
    with pytest.raises(ValueError, match="M_5_50 must hold one number for each of 3"):
        panel_files.read_snp_counts(spark, counts_glob, ["a", "b", "c"])
    with pytest.raises(ValueError, match="exactly one score column"):
        panel_files.read_weight_ld(spark, scores_glob)


def test_keyed_table_ignores_duplicate_and_uncommitted_upserts(spark, tmp_path):
    keep_latest = keep_first(["key"], [desc("release")])
    table = KeyedTable(
        spark, str(tmp_path), keep_latest, compact_after=2, split_by="key"
    )

    def create_batch(*rows):
        return spark.createDataFrame(rows, "key string, release int, value string")

    assert not table.exists()
    table.upsert(create_batch(("a", 2, "new"), ("b", 1, "old")))
    late_batch = create_batch(("a", 1, "old"), ("b", 2, None))
    table.upsert(late_batch)
    expected = [("a", 2, "new"), ("b", 2, None)]
    assert collect_sorted_rows(table.read()) == expected

    staging_dir = tmp_path / "_staging-stopped" / "study=a"
    staging_dir.mkdir(parents=True)
    (staging_dir / "part-0.parquet").write_bytes(b"cut short")
    assert collect_sorted_rows(table.read()) == expected
    table.upsert(late_batch)
    assert (
        list(tmp_path.glob("*/*-rewrite"))
        and collect_sorted_rows(table.read()) == expected
    )
    table.upsert(create_batch(("c", 1, "first")))
    assert collect_sorted_rows(table.read()) == [*expected, ("c", 1, "first")]


def test_keyed_table_compacts_only_updated_studies(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), keep_first(["study_id", "id"]), compact_after=3
    )
    for key, study in enumerate(["quiet", *["busy"] * 6]):
        table.upsert(spark.range(key, key + 1, 1, 1).withColumn("study_id", lit(study)))
    compacted_versions = [
        pq.read_table(path) for path in sorted(tmp_path.glob("*/*-rewrite"))
    ]
    assert [sorted(version["id"].to_pylist()) for version in compacted_versions] == [
        [1, 2, 3],
        [1, 2, 3, 4, 5, 6],
    ]
    assert len(list(tmp_path.glob("study=quiet/*"))) == 1
    assert collect_sorted_rows(table.candidates().select("id")) == [
        (key,) for key in range(7)
    ]


def test_large_keyed_table_is_sorted_in_bounded_partitions(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(keyed_table, "ROWS_PER_SORT", 200)
    table = KeyedTable(spark, str(tmp_path), keep_first(["study_id", "id"]))
    for release in (1, 2):
        table.upsert(
            spark.range(2000).selectExpr(
                "id", "'s' AS study_id", f"{release} AS release"
            )
        )
    snapshot = table.read()
    assert collect_sorted_rows(snapshot) == [(key, "s", 2) for key in range(2000)]
    snapshot.explain()
    assert (
        capsys.readouterr().out.partition("== Initial Plan ==")[0].count("Sort [") == 1
    )
    partition_sizes = [
        row["count"] for row in snapshot.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 20 and max(partition_sizes) < 150


def test_keyed_table_handles_special_study_names_and_empty_batches(spark, tmp_path):
    names = [None, "", "007", "7", "a/b*[c]", "a b", "a+b", "50%", "ñ" * 300]
    df = spark.createDataFrame(list(enumerate(names)), "id long, study_id string")
    table = KeyedTable(spark, str(tmp_path), keep_first(["study_id"]))
    table.upsert(df.limit(0))
    assert table.read().columns == df.columns and table.read().isEmpty()
    df = df.union(spark.sql("VALUES (20L, 'a*'), (21L, 'ab')"))
    table.upsert(df)
    assert collect_sorted_rows(
        table.candidates().drop("version")
    ) == collect_sorted_rows(df)


def test_keyed_table_completes_partially_committed_batch_on_retry(
    spark, tmp_path, monkeypatch
):
    def fail_on_study_b(folder, destinations, move=Folder.move):
        if "study=b" in destinations:
            raise OSError("cut short")
        move(folder, destinations)

    table = KeyedTable(spark, str(tmp_path), lambda df: df.groupBy("study_id").count())
    batch_df = spark.sql("VALUES ('a'), ('b') AS batch(study_id)")
    table.upsert(batch_df, 0)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="cut short"):
        patch.setattr(Folder, "move", fail_on_study_b)
        table.upsert(batch_df, 1)
    table.upsert(batch_df, 1)
    assert collect_sorted_rows(table.read()) == [("a", 2), ("b", 2)]


def test_keyed_table_rejects_versions_not_partitioned_by_study(spark, tmp_path):
    (tmp_path / "version=0000000001-update").mkdir()
    with pytest.raises(ValueError, match="not split by study"):
        KeyedTable(spark, str(tmp_path), keep_first(["study_id"])).exists()


def test_aggregating_keyed_table_skips_replayed_batches(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = KeyedTable(
        spark, str(tmp_path), sum_by_key, compact_after=1, split_by="key"
    )
    for batch_id in (0, 0, 1, 1, 2):
        table.upsert(
            spark.range(1, numPartitions=1).selectExpr("'a' AS key", "1L AS n"),
            batch_id,
        )
    assert collect_sorted_rows(table.read()) == [("a", 3)]


def test_failed_append_commits_no_rows(spark, tmp_path):
    df = spark.range(4, numPartitions=2).selectExpr("string(id % 2) AS name", "id")
    with pytest.raises(Exception, match="cut short"):
        failing_df = df.where("id < 3 OR raise_error('cut short') IS NULL")
        sinks.append_rows(failing_df, str(tmp_path), "name")
    for _ in range(2):
        sinks.append_rows(df, str(tmp_path), "name")
    stored = spark.read.schema(df.schema).parquet(str(tmp_path)).select("name", "id")
    assert collect_sorted_rows(stored) == collect_sorted_rows(df.union(df))

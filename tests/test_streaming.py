"""Tests for streaming jobs, including checkpoint recovery and micro-batch replay."""

import re
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from heritor.operators.fit_rows import STUDY_KEY
from heritor.plans import streams, streams_sql
from heritor.plans.common import load_base_panel, load_listed_lookup
from heritor.scratch import stage
from heritor.sources.tables import read_table
from heritor.streaming import batches, conversion, monitors, munging
from heritor.streaming.feeds import (
    run_available_now,
    replay_as_stream,
    read_parquet_stream,
)
from heritor.streaming.heritability import get_estimates_table, refresh_h2
from tests.support import dense
from tests.support.compare import assert_same_rows


@pytest.fixture
def interrupted(spark, odd, tmp_path):
    """Stream a table to a job in two batches, simulating a crash just before the first commit."""

    def run_with_restart(table_name: str, job) -> str:
        table = pq.read_table(f"{odd.path}/{table_name}.parquet")
        landing = tmp_path / "landing"
        output = tmp_path / "output"
        landing.mkdir()
        schema = read_table(spark, odd.path, table_name).schema

        pq.write_table(table[: len(table) // 2], landing / "first.parquet")
        run_available_now(
            job(read_parquet_stream(spark, str(landing), schema, 1), str(output))
        )
        for commit_file in (output / "checkpoint" / "commits").iterdir():
            commit_file.unlink()
        pq.write_table(table[len(table) // 2 :], landing / "second.parquet")
        run_available_now(
            job(read_parquet_stream(spark, str(landing), schema, 1), str(output))
        )
        return str(output)

    return run_with_restart


def test_exports(spark, odd, interrupted):
    lookup = load_listed_lookup(spark, odd.path)
    output = interrupted(
        "gwas", lambda stream, path: conversion.append_exports(stream, lookup, path)
    )
    exports = conversion.read_appended_exports(spark, output)
    assert_same_rows(exports, odd.arrow(streams_sql.ALL_STUDY_EXPORTS))
    assert Path(output, "exports", "study_id=007").is_dir()


def test_only_stored_rows_matching_batch_snps_are_shuffled(spark, capsys):
    def create_snps(n_snps):
        return stage(
            spark.range(n_snps).selectExpr("'s' AS study_id", "string(id) AS rs_id")
        )

    def get_shuffle_row_counts(n_stored):
        new_rows = conversion.find_new_rows(create_snps(10), create_snps(n_stored))
        assert new_rows.collect() == []
        new_rows.explain("formatted")
        return re.findall(
            r"ShuffleQueryStage .*rowCount=([^)]+)", capsys.readouterr().out
        )

    assert get_shuffle_row_counts(10) == get_shuffle_row_counts(50_000) == ["20"]


def test_revisions(spark, odd, interrupted):
    lookup = load_listed_lookup(spark, odd.path)
    output = interrupted(
        "gwas", lambda stream, path: conversion.upsert_revisions(stream, lookup, path)
    )
    stored = conversion.get_revision_table(spark, output).read().drop("released_at")
    assert_same_rows(
        stored, odd.arrow(streams_sql.LATEST_REVISIONS).drop_columns("released_on")
    )


def test_first_snps(spark, odd, interrupted):
    snp_list = read_table(spark, odd.path, "snp_list")
    output = interrupted(
        "sumstats",
        lambda stream, path: munging.upsert_first_snps(stream, snp_list, path),
    )
    stored = munging.get_first_snps_table(spark, output).read()
    assert_same_rows(stored, odd.arrow(streams_sql.DEDUPED_LISTED_LINES))


def test_chisq_monitor(spark, odd, interrupted):
    output = interrupted("sumstats", monitors.chisq_monitor)
    stored = monitors.get_metrics_table(spark, output, STUDY_KEY).read()
    assert_same_rows(stored, odd.arrow(streams_sql.RUNNING_CHISQ_STATS))


def test_release_monitor(spark, odd, interrupted, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    output = interrupted("gwas", monitors.release_monitor)
    stored = monitors.get_metrics_table(spark, output, monitors.RELEASE_KEYS).read()
    assert_same_rows(stored, odd.arrow(streams_sql.RELEASES_PER_DAY))


def test_heritability(spark, odd, interrupted):
    panel = load_base_panel(spark, odd.path)
    output = interrupted(
        "sumstats", lambda stream, path: refresh_h2(stream, panel, path)
    )
    assert_same_rows(get_estimates_table(spark, output).read(), expected_estimates(odd))


def test_refit_does_not_read_files_of_other_studies(spark, odd, tmp_path):
    landing = str(tmp_path / "landing")
    output = tmp_path / "output"
    sumstats = read_table(spark, odd.path, "sumstats")
    panel = load_base_panel(spark, odd.path)
    for study in ("007", "strong"):
        for part_file in output.glob("lines/*/*/part-*"):
            part_file.write_text("Corrupted for the test: reading this would fail.")
        sumstats.where(f"study_id = '{study}'").write.mode("append").parquet(landing)
        run_available_now(
            refresh_h2(
                read_parquet_stream(spark, landing, sumstats.schema, 99),
                panel,
                str(output),
            )
        )
    expected = expected_estimates(odd).query("study_id in ('007', 'strong')")
    assert_same_rows(get_estimates_table(spark, str(output)).read(), expected)


def test_backfilled_heritability_matches_batch_estimate(spark, sample):
    assert_same_rows(
        streams.stream_h2_refresh(spark, sample.path), expected_estimates(sample)
    )


@pytest.mark.parametrize(("n_rows", "n_files"), [(4, 1), (25, 2), (1000, 1), (1000, 4)])
def test_replay_delivers_every_row_in_at_least_three_batches(
    spark, tmp_path, n_rows, n_files
):
    table_path = str(tmp_path / "table.parquet")
    collected_batches = []
    spark.range(n_rows, numPartitions=n_files).write.parquet(table_path)
    run_available_now(
        batches.for_each_batch(
            replay_as_stream(spark, table_path),
            str(tmp_path),
            lambda df, _: collected_batches.append(df.collect()),
        )
    )
    assert len(collected_batches) >= 3
    assert sorted(row.id for batch in collected_batches for row in batch) == list(
        range(n_rows)
    )


def expected_estimates(catalogue) -> pd.DataFrame:
    return pd.DataFrame(
        {"study_id": study, "n_snp": fit.block_sizes.sum(), **fit.totals()}
        for study, fit in dense.two_step_fits(catalogue).items()
    )

"""Tests for query plan shapes and for large-data code paths, forced to run on small inputs."""

import re
import threading
import uuid
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lower, spark_partition_id

from heritor import scratch
from heritor.functions.variants import with_variant_key
from heritor.jobs.conversion import harmonise_studies
from heritor.operators import conversion, ordering, selection
from heritor.operators.components import connected_components
from heritor.operators.conversion import (
    join_rsids,
    convert,
    convert_by_study,
    build_rsid_lookup,
    compute_study_sizes,
    find_unmatched_variants,
)
from heritor.operators.harmonising import harmonise
from heritor.operators.joins import skew_safe_join, shuffle_join_on_computed_key
from heritor.operators.measuring import (
    BROADCAST_LIMIT_SETTING,
    measure_with_row_bound,
    collect_with_limit,
    checkpoint_and_measure,
    measure_as_parquet,
)
from heritor.operators.merging import merge_with_panel
from heritor.operators.munging import munge
from heritor.operators.regression.jackknife import assign_blocks
from heritor.operators.regression.tiles import map_tiles
from heritor.plans import heritability, partitioning, quality, regression_inputs
from heritor.plans.common import load_varying_panel
from heritor.sources import sinks
from heritor.sources.tables import read_table, read_tables
from tests.support.compare import assert_same_rows, collect_sorted_rows

NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def count_shuffled_rows(spark, action) -> int:
    """Run `action` and return the total number of shuffle records it writes."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    tracked_stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in tracked_stage_ids
    )


def create_studies_and_index(spark, n_studies: int = 20, n_variants: int = 1000):
    """Create studies that share the same variants, and an index missing every tenth variant."""
    gwas = spark.range(n_studies * n_variants).selectExpr(
        f"concat('s', id div {n_variants}) AS study_id",
        "'1' AS chrom",
        f"1000 * (id % {n_variants}) AS pos",
        "'A' AS ref",
        "'G' AS alt",
        *(f"1D / (id + 1) AS {name}" for name in ("beta", "se", "pval", "eaf")),
        *(f"1000L AS {name}" for name in ("n_total", "n_cases")),
    )
    indexed_variants = spark.range(n_variants).where("id % 10 > 0")
    return gwas, indexed_variants.selectExpr(
        "'1' AS chr_id",
        "1000 * id AS position",
        "'G' AS ref_allele",
        "'A' AS alt_allele",
        "concat('rs', id) AS rs_id",
        "'1' AS chr_id_b37",
        "1000 * id + 7 AS position_b37",
    )


@pytest.mark.parametrize(
    "query",
    [
        regression_inputs.assign_blocks,
        heritability.estimate_h2,
        heritability.h2_without_top_loci,
        heritability.genetic_correlation,
        partitioning.overlap_enrichment,
        partitioning.per_snp_h2,
        partitioning.predict_chisq,
    ],
    ids=lambda query: query.__name__,
)
def test_same_results_with_many_tiles_and_no_broadcasts(
    spark, odd, configure, monkeypatch, query
):
    expected = query(spark, odd.path).toArrow()
    configure(
        {**NO_BROADCAST_CONF, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    monkeypatch.setattr(ordering, "TILE_SIZE", 16)
    assert_same_rows(query(spark, odd.path), expected)


def test_same_results_after_repeated_shuffle_output_loss(spark, odd, configure):
    """Simulate executor loss, which makes Spark discard shuffle output and rerun the map tasks."""
    expected = heritability.raw_studies_to_h2(spark, odd.path).toArrow()
    configure(
        {BROADCAST_LIMIT_SETTING: "5000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    executor_id = spark._jvm.org.apache.spark.SparkEnv.get().executorId()
    finished = threading.Event()

    def drop_shuffle_outputs() -> None:
        for _ in range(40):
            if not finished.wait(0.3):
                map_output_tracker.removeOutputsOnExecutor(executor_id)

    fault_injector = threading.Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    try:
        estimates = heritability.raw_studies_to_h2(spark, odd.path)
    finally:
        finished.set()
        fault_injector.join()
    assert_same_rows(estimates, expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_is_salted_when_lookup_is_too_large_to_broadcast(
    spark, configure, capsys, how
):
    configure(
        {**NO_BROADCAST_CONF, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    df = spark.range(8000).selectExpr(
        "id", "array('hot', 'hot', 'cold', NULL)[id % 4] AS key"
    )
    lookup = spark.createDataFrame([("hot", 1), ("unused", 2)], "key string, value int")
    joined = skew_safe_join(df, checkpoint_and_measure(lookup), ["key"], how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        df.join(lookup, "key", how)
    )
    assert "Broadcast" not in get_final_plan(joined, capsys)
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 5


@pytest.mark.parametrize("n_tasks", [None, 8])
def test_computed_key_join_distributes_hot_and_null_keys(spark, configure, n_tasks):
    configure(
        {**NO_BROADCAST_CONF, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    df = spark.range(8000).selectExpr(
        "id", "array('HOT', 'Hot', 'cold', NULL)[id % 4] AS name"
    )
    lookup = spark.createDataFrame([("hot", 1), (None, 2)], "key string, value int")
    joined = shuffle_join_on_computed_key(
        df, lookup, "key", lower("name"), "left", n_tasks
    )
    expected = df.withColumn("key", lower("name")).join(lookup, "key", "left")
    assert collect_sorted_rows(joined) == collect_sorted_rows(expected)
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_unmatched_variant_repairs_shuffle_no_extra_rows(spark, configure):
    configure(NO_BROADCAST_CONF)
    gwas, index = create_studies_and_index(spark)
    unmatched = []
    n_shuffled = count_shuffled_rows(
        spark, lambda: unmatched.extend(find_unmatched_variants(gwas, index).collect())
    )
    assert [(row.reason, row.n_rows) for row in unmatched] == [
        ("unknown_site", 1)
    ] * 2000
    # Upper bound: raw rows + unmatched rows (reshuffled) + 3 keys per index row + a few sketches.
    assert 20_000 < n_shuffled < 20_000 + 2000 + 3 * 900 + 100


def test_salting_distributes_exact_duplicate_rows(spark, configure):
    configure(
        {**NO_BROADCAST_CONF, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    duplicates = spark.range(8000, numPartitions=200).selectExpr(
        "string(id > 7990) AS key"
    )
    joined = skew_safe_join(duplicates, duplicates.distinct(), ["key"])
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 8000 and max(partition_sizes) < sum(partition_sizes) / 5
    )


def test_broadcast_limit_counts_only_selected_columns(spark, configure):
    configure({BROADCAST_LIMIT_SETTING: "50000"})
    df = spark.range(100).selectExpr(
        "id", "repeat('x', 1000) AS text", "array_repeat(1D, 100) AS scores"
    )
    for measured in (checkpoint_and_measure(df), measure_as_parquet(df)):
        assert measured.n_rows == 100 and measured.select("id").can_broadcast()
        assert not measured.select("text").can_broadcast()
        assert not measured.select("scores").can_broadcast()


def test_hot_variant_is_split_across_partitions(spark, odd, configure, capsys):
    configure(
        {**NO_BROADCAST_CONF, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    gwas, index = read_tables(spark, odd.path, "gwas", "variant_index")
    joined = join_rsids(gwas, build_rsid_lookup(index))
    hot_counts_df = joined.groupBy(spark_partition_id()).agg(
        expr("count_if(pos = 1050) AS n")
    )
    hot_counts = [row.n for row in hot_counts_df.collect()]
    assert max(hot_counts) < sum(hot_counts) / 5
    assert "Python" not in get_final_plan(joined, capsys)


def test_aqe_splits_skewed_partitions_of_unsalted_join(spark, odd, configure, capsys):
    configure({**NO_BROADCAST_CONF, **SMALL_PARTITION_CONF})
    gwas, index = read_tables(spark, odd.path, "gwas", "variant_index")
    keyed_gwas = with_variant_key(scratch.stage(gwas.repartition(8)))
    joined = skew_safe_join(
        keyed_gwas, build_rsid_lookup(index), ["snpid"], balanced=True
    )
    assert "skew=true" in get_final_plan(joined.distinct(), capsys)


def test_conversion_with_small_lookup_shuffles_once(spark, odd, capsys):
    gwas, index = read_tables(spark, odd.path, "gwas", "variant_index")
    plan = get_final_plan(convert(gwas, build_rsid_lookup(index)), capsys)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [IsNotNull(chrom), IsNotNull(pos)" in plan


@pytest.mark.parametrize(("condition", "n_shuffles"), [("pos != 1050", 2), ("true", 3)])
def test_conversion_with_large_lookup_reshuffles_only_when_salted(
    spark, odd, configure, capsys, condition, n_shuffles
):
    gwas, index = read_tables(spark, odd.path, "gwas", "variant_index")
    expected = convert(gwas.where(condition), build_rsid_lookup(index)).toArrow()
    configure(NO_BROADCAST_CONF)
    exports = convert(gwas.where(condition), build_rsid_lookup(index))
    assert_same_rows(exports, expected, rtol=0)
    assert (
        get_final_plan(exports, capsys).count("Exchange hashpartitioning") == n_shuffles
    )


def test_exports_shuffle_once_and_split_large_study_across_tasks(
    spark, sample, configure, capsys, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    gwas, index = read_tables(spark, sample.path, "gwas", "variant_index")
    gwas = gwas.withColumn("study_id", expr("if(pos % 100 = 0, 'small', 'large')"))
    exports = convert_by_study(
        gwas, build_rsid_lookup(index), compute_study_sizes(gwas), rows_per_part=3000
    )
    assert get_final_plan(exports, capsys).count("Exchange hashpartitioning") == 1
    assert_same_rows(exports, convert(gwas, build_rsid_lookup(index)).toArrow(), rtol=0)
    sinks.write_exports(exports, str(tmp_path), grouped=True)
    assert len(list(tmp_path.glob("large.sumstats/part-*"))) > 2
    assert len(list(tmp_path.glob("small.sumstats/part-*"))) == 1


@pytest.mark.parametrize(("max_studies", "n_shuffles"), [(20, 2), (19, 3)])
def test_exports_with_large_lookup_repartition_only_above_study_limit(
    spark, configure, monkeypatch, capsys, max_studies, n_shuffles
):
    gwas, index = create_studies_and_index(spark)
    gwas = scratch.stage(gwas.union(gwas))
    expected = convert(gwas, build_rsid_lookup(index)).toArrow()
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(conversion, "MAX_STUDIES_PER_TASK", max_studies)
    exports = convert_by_study(
        gwas, build_rsid_lookup(index), compute_study_sizes(gwas)
    )
    plan = get_final_plan(exports, capsys)
    assert plan.count("Exchange hashpartitioning") == n_shuffles and "Sort" not in plan
    assert_same_rows(exports, expected, rtol=0)


def test_exports_with_large_lookup_deduplicate_salted_rows(spark, odd, configure):
    gwas, index = read_tables(spark, odd.path, "gwas", "variant_index")
    gwas = scratch.stage(gwas.repartition(8))
    lookup = build_rsid_lookup(index, keep_b37=True)
    expected = convert(gwas, lookup).toArrow()
    configure(NO_BROADCAST_CONF)
    assert_same_rows(
        convert_by_study(gwas, lookup, compute_study_sizes(gwas)), expected, rtol=0
    )


def test_hot_site_rows_are_deduplicated_before_repartitioning(spark, odd, capsys):
    gwas, index = read_tables(spark, odd.path, "gwas", "variant_index")
    exports = convert_by_study(
        gwas, build_rsid_lookup(index), compute_study_sizes(gwas), rows_per_part=50
    )
    assert "Union" in get_final_plan(exports, capsys)
    assert_same_rows(exports, convert(gwas, build_rsid_lookup(index)).toArrow(), rtol=0)


@pytest.mark.parametrize(
    "limit", ["1000000", "10000"], ids=["small index", "large index"]
)
def test_harmonisation_shuffles_rows_once(spark, configure, tmp_path, limit):
    configure({**NO_BROADCAST_CONF, BROADCAST_LIMIT_SETTING: limit})
    gwas, index = create_studies_and_index(spark)
    n_shuffled = count_shuffled_rows(
        spark, lambda: harmonise_studies(gwas, index, str(tmp_path))
    )
    # Upper bound: raw rows + 3 x index sites on both genome builds + per-task study counts.
    assert 18_000 < n_shuffled <= 20_000 + 3 * 1800 + 200
    written = spark.read.parquet(str(tmp_path / "s7.parquet")).select(
        "pos", "ref", "alt"
    )
    assert collect_sorted_rows(written) == collect_sorted_rows(
        index.select("position", "ref_allele", "alt_allele")
    )


def test_harmonisation_returns_same_rows_with_large_index(spark, odd, configure):
    gwas, index = read_tables(spark, odd.path, "gwas", "variant_index")
    expected = harmonise(gwas, index).toArrow()
    configure(NO_BROADCAST_CONF)
    assert_same_rows(harmonise(gwas, index), expected, rtol=0)


def test_study_filter_is_pushed_down_and_matches_join_fallback(
    spark, odd, monkeypatch, capsys
):
    gwas = read_table(spark, odd.path, "gwas")
    study_ids = spark.createDataFrame([("007",), ("large",)], ["study_id"])
    filtered = selection.filter_by_studies(gwas, study_ids).select("study_id", "pos")
    assert "PushedFilters: [In(study_id, [007,large])]" in get_final_plan(
        filtered, capsys
    )
    monkeypatch.setattr(selection, "MAX_NAMES_IN_FILTER", 1)
    joined = selection.filter_by_studies(gwas, study_ids).select("study_id", "pos")
    assert collect_sorted_rows(joined) == collect_sorted_rows(filtered)


def test_map_tiles_processes_one_tile_of_a_study_at_a_time(spark, odd, monkeypatch):
    monkeypatch.setattr(ordering, "TILE_SIZE", 16)
    panel = load_varying_panel(spark, odd.path)
    merged = merge_with_panel(read_table(spark, odd.path, "sumstats"), panel)
    settings = merged.fits.table.select("fit")
    tile_sizes = map_tiles(
        merged, panel, settings, lambda tile: {"size": [len(tile.n)]}, "size int"
    )
    assert tile_sizes.agg(F.max("size"), F.sum("size")).first() == (
        16,
        merged.table.count(),
    )


def test_skewed_study_is_written_by_multiple_tasks(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"})
    df = spark.range(50_000, numPartitions=8).selectExpr(
        "if(id < 5, 'small', 'hot') AS name", "id"
    )
    sinks.write_rows(df, str(tmp_path), "name", ".x", sinks.tsv_format())
    assert len(list(tmp_path.glob("hot.x/part-*"))) > 2
    assert len(list(tmp_path.glob("small.x/part-*"))) == 1


def test_ranking_windows_apply_group_limit_before_shuffle(spark, odd, capsys):
    gwas, index = read_tables(spark, odd.path, "gwas", "variant_index")
    munged = munge(convert(gwas, build_rsid_lookup(index)))
    for df in (munged, quality.top_chisq_snps(spark, odd.path)):
        assert re.search(r"WindowGroupLimit .*Partial", get_final_plan(df, capsys))


@pytest.mark.parametrize(
    ("n_rows", "n_blocks", "blocks"),
    [(10, 4, [0, 0, 1, 1, 1, 2, 2, 3, 3, 3]), (3, 200, [0, 1, 2])],
)
def test_blocks_are_evenly_sized_across_tiles(spark, n_rows, n_blocks, blocks):
    df = spark.range(n_rows).selectExpr("'s' AS study_id", "5000 * id - 9000 AS site")
    with_blocks = assign_blocks(df, n_blocks=n_blocks).orderBy("site")
    assert [row.block for row in with_blocks.collect()] == blocks


def test_median_is_exact_when_quantile_sketch_is_approximate(spark):
    rng = np.random.default_rng(1)
    groups = {
        "even": rng.chisquare(1, 200_000),
        "odd": rng.chisquare(1, 100_001),
        "mostly tied": np.r_[np.ones(50_000), rng.chisquare(1, 20_000)],
        "two halves": np.repeat([0.0, 9.0], 30_000),
        **{f"{size} rows": rng.chisquare(1, size) for size in (1, 2, 3, 4, 3334, 9999)},
    }
    pdf = pd.concat(pd.DataFrame({"name": name, "x": x}) for name, x in groups.items())
    medians = ordering.compute_group_stats(
        scratch.stage(spark.createDataFrame(pdf)), ["name"], "x"
    )
    assert dict(medians.select("name", "median").collect()) == {
        name: np.median(x) for name, x in groups.items()
    }


def test_long_chain_forms_one_connected_component(spark):
    edges = spark.range(3000).where("id != 999").selectExpr("id AS a", "id + 1 AS b")
    components = connected_components(edges).table
    component_stats = components.groupBy("component").agg(F.min("node"), count("node"))
    assert collect_sorted_rows(component_stats.drop("component")) == [
        (0, 1000),
        (1000, 2001),
    ]


def test_collect_with_limit_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_with_limit(spark.range(4), 3, "things")


def test_staged_tables_are_kept_in_scratch_folder_until_scope_exits(spark):
    with scratch.scratch_scope():
        staged_file = Path(urlparse(scratch.stage(spark.range(3)).inputFiles()[0]).path)
        assert staged_file.exists() and staged_file.is_relative_to(
            urlparse(scratch.get_scratch_folder(spark)).path
        )
    assert not staged_file.exists()


def test_cluster_requires_shared_scratch_folder(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.some.unset.dir")
    with pytest.raises(ValueError, match="all executors share"):
        scratch.get_scratch_folder(spark)


def test_table_is_materialised_unless_row_bound_allows_broadcast(spark, configure):
    configure({BROADCAST_LIMIT_SETTING: "1000"})
    df = spark.range(10)
    assert measure_with_row_bound(df, 20).table is df
    for max_rows in (None, 1000):
        measured = measure_with_row_bound(df, max_rows)
        assert measured.table is not df and measured.n_rows == 10

"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from heritor.llm.crowds import prune_hot_buckets
from heritor.llm.frames import group_evenly, stage_and_measure
from heritor.llm.jaccard import (
    JaccardJoinConfig,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from heritor.llm.ngrams import Banding, Ngrams, compute_band_hashes, choose_banding
from heritor.llm.queries import near_duplicate_classes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows


def ngram_set(text, n=5):
    words = (text or "").lower().encode().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))}


def brute_force_similar_pairs(texts):
    ngram_sets = [{hash(gram) for gram in ngram_set(text)} for text in texts]
    for (i, a), (j, b) in combinations(enumerate(ngram_sets), 2):
        if 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)):
            n_shared = len(a & b)
            if 5 * n_shared >= 4 * (len(a) + len(b) - n_shared):
                yield i, j, n_shared / len(a | b)


def expected_classes(rows):
    clusters = [{i} for i in range(len(rows))]
    n_links = [0] * len(rows)
    for i, j, _ in brute_force_similar_pairs([row[1] for row in rows]):
        n_links[i] += 1
        n_links[j] += 1
        merged = clusters[i] | clusters[j]
        for member in merged:
            clusters[member] = merged
    cluster_ids = [
        min({rows[i][0] for i in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    expected_rows = zip(
        (row[0] for row in rows), cluster_ids, map(len, clusters), n_links
    )
    return sorted(expected_rows, key=lambda row: [(v is None, v) for v in row])


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_chooses_strictest_banding_that_meets_recall():
    banding = choose_banding(0.8, 0.9999, 128)
    assert banding == Banding(bands=24, rows=5)
    assert Banding(23, 5).recall(0.8) < 0.9999 > Banding(128 // 6, 6).recall(0.8)
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(0.1, 0.9999, 8)


def test_band_collision_rate_matches_theory():
    originals = [generate_text(94, seed) for seed in range(2000)]
    near_duplicates = [
        f"{t.split(' ', 10)[-1]} {generate_text(10, 5000 + i)}"
        for i, t in enumerate(originals)
    ]
    original_hashes, duplicate_hashes = (
        compute_band_hashes(Ngrams(pa.array(texts), 5), Banding(24, 5))
        for texts in (originals, near_duplicates)
    )
    assert (original_hashes == duplicate_hashes).mean() == pytest.approx(
        0.8**5, abs=0.01
    )
    assert (original_hashes == duplicate_hashes).any(axis=1).mean() >= 0.999


def test_sample_corpus_matches_brute_force(spark, sample, sample_texts):
    expected = expected_classes(list(sample_texts.items()))
    assert collect_sorted_rows(near_duplicate_classes(spark, sample.path)) == expected


def test_tiled_hot_buckets_count_each_link_once(spark, no_broadcast):
    base = generate_text(120, 7)
    passage = generate_text(150, 8)
    texts = [apply_random_edits(base, 1 + seed % 3, seed) for seed in range(70)] + [
        base
    ] * 40
    texts += [
        f"{passage} {generate_text(10 + 3 * seed, 100 + seed)}" for seed in range(40)
    ]
    # Template variants that match each other, and variants that match only the text they all extend.
    texts += [f"{base} order{number % 25}" for number in range(30)]
    texts += [
        passage + "".join(f" own{number}-{i}" for i in range(30))
        for number in range(20)
    ]
    texts += [passage]
    chain_words = generate_text(300, 9).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)]
    rows = list(enumerate(texts))
    config = JaccardJoinConfig(block_texts=8, crowded_blocks=2)
    assert collect_sorted_rows(
        cluster_near_duplicates(documents(spark, rows), config)
    ) == expected_classes(rows)


def test_large_tiles_do_not_skew_partitions(spark, configure):
    configure(
        {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.enabled": "false"}
    )
    df = spark.range(14_000).selectExpr("if(id < 10000, id % 20, id) AS tile")
    tile_sizes_df = group_evenly(df, ["tile"]).count()
    assert get_executed_plan(tile_sizes_df).count("Exchange") == 1
    partition_sizes = (
        tile_sizes_df.groupBy(spark_partition_id())
        .agg(F.sum("count").alias("n_rows"))
        .collect()
    )
    assert (
        sum(row.n_rows for row in partition_sizes) == 14_000
        and max(row.n_rows for row in partition_sizes) < 1000
    )


def test_template_variants_are_verified_once(spark):
    template = generate_text(60, 1)
    rows = [(node, 2, [0], f"{template} order{node}") for node in range(500)]
    rows += [
        (node, 1, [0], f"{template} {generate_text(60, node)}")
        for node in range(500, 600)
    ]
    members_df = spark.createDataFrame(
        rows, "node long, copies long, groups array<long>, text string"
    )
    hot_buckets = stage_and_measure(spark.range(1).toDF("leader"))
    remaining_df, variants_df = prune_hot_buckets(
        members_df, hot_buckets, 5, 0.8, merge_twins=True
    )
    assert (
        collect_sorted_rows(remaining_df.select("node", "copies")) == [(0, 1000)]
        and variants_df.count() == 500
    )


def test_pairs_use_distinct_texts_and_inclusive_threshold(spark):
    words = generate_text(14, 1).split()
    texts = [
        " ".join(words),
        " ".join(words[:12]),
        " ".join(words[:11]),
        " ".join(words).upper(),
    ]
    docs = documents(spark, [*enumerate(texts), (9, texts[0])])
    pairs = collect_sorted_rows(
        find_similar_pairs(docs, JaccardJoinConfig(block_texts=2, crowded_blocks=2))
    )
    assert pairs == list(brute_force_similar_pairs(texts))
    assert (0, 1, 0.8) in pairs


def test_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    assert collect_sorted_rows(cluster_near_duplicates(docs)) == expected_classes(
        EDGE_CASE_ROWS
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_near_duplicates(docs)
    assert_extra_columns_preserved(deduplicated_df, docs)
    expected_df = documents(
        spark, [EDGE_CASE_ROWS[i] for i in (0, 3, 5, 6, 8, 9, 10, 12)]
    )
    assert collect_sorted_rows(
        deduplicated_df.select(*expected_df.columns)
    ) == collect_sorted_rows(expected_df)


def test_deduplication_shuffles_rows_once(spark, no_broadcast):
    text = generate_text(100, 1)
    rows = [(1, text), (2, text), (3, f"{text} more"), (4, generate_text(100, 2))]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    # One exchange for the input rows and one for the digests of the rows to drop.
    assert get_executed_plan(deduplicated_df).count("Exchange hashpartitioning") == 2
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [(1,), (4,)]


def test_empty_and_single_document_inputs(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0
    assert collect_sorted_rows(
        cluster_near_duplicates(documents(spark, [(1, "alone")]))
    ) == [(1, 1, 1, 0)]

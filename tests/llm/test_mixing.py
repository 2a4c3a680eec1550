"""Test source targets against a reference allocation, and copy counts against sampling rates."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from heritor.llm.mixing import MixtureConfig, compute_copy_counts, mix_sources
from heritor.llm.queries import MIXTURE, source_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    documents,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows


def expected_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    source_names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(source_names)}
    targets = {}
    while weights:
        remaining_budget = 1.5 * sizes.total() - sum(targets.values())
        shares = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        targets |= capped or shares
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return targets


def test_sample_corpus_matches_expected_targets(spark, sample):
    docs_pdf = pq.read_table(f"{sample.path}/documents.parquet").to_pandas()
    targets = expected_targets(docs_pdf[["doc_id", "text", "source"]].values.tolist())
    mix_pdf = source_mix(spark, sample.path).toPandas().merge(docs_pdf, on="doc_id")
    assert (
        len(mix_pdf) == len(docs_pdf) and (mix_pdf.taken <= 2 * mix_pdf["size"]).all()
    )
    for source, group in mix_pdf.groupby("source"):
        assert group.source_size.unique().tolist() == [group["size"].sum()]
        assert group.target.unique().tolist() == [pytest.approx(targets[source])]
        assert abs(group.taken.sum() - targets[source]) <= 2 * math.hypot(
            *group["size"]
        )


def test_copy_counts_depend_on_rate_and_seed_but_not_partitioning(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "'x' AS text", "string(id % 3) AS source"
    )
    config = MixtureConfig({"0": 2.7, "1": 0.3})
    token_count = lit(10)
    copies_by_source = (
        compute_copy_counts(docs, config, token_count)
        .toPandas()
        .groupby("source")
        .copies
    )
    assert copies_by_source.agg(set).tolist() == [{2, 3}, {0, 1}, {0}]
    assert copies_by_source.mean().tolist() == pytest.approx([2.7, 0.3, 0], abs=0.03)
    mixed_df = mix_sources(docs, config)
    assert collect_sorted_rows(mixed_df) == collect_sorted_rows(
        mix_sources(docs.repartition(7), config)
    )
    assert collect_sorted_rows(mixed_df) != collect_sorted_rows(
        mix_sources(docs, MixtureConfig(config.weights, seed=1))
    )
    assert_no_python_udfs(mixed_df)


def test_oversized_budget_is_capped_at_max_rate(spark):
    docs = documents(spark, [(1, "a b", "x"), (2, "c", "y")])
    counts_df = compute_copy_counts(docs, MixtureConfig([1, 9], budget=10, max_rate=3))
    assert collect_sorted_rows(counts_df.select("doc_id", "target", "copies")) == [
        (1, 6.0, 3),
        (2, 3.0, 3),
    ]


def test_edge_case_rows(spark, no_broadcast):
    rows = [*EDGE_CASE_ROWS, (9, "", "hollow")]
    docs = with_conflicting_columns(documents(spark, rows))
    copy_counts = compute_copy_counts(docs, MIXTURE).collect()
    assert len(copy_counts) == len(rows)
    assert {row.source: row.target for row in copy_counts} == pytest.approx(
        expected_targets(rows)
    )
    mixed_df = mix_sources(docs, MIXTURE)
    assert_extra_columns_preserved(mixed_df, docs)
    expected = Counter(
        (row.doc_id, row.source) for row in copy_counts for _ in range(row.copies)
    )
    assert Counter((row.doc_id, row.source) for row in mixed_df.collect()) == expected


def test_accepts_empty_input_and_rejects_negative_weights(spark):
    assert compute_copy_counts(documents(spark, []), MIXTURE).count() == 0
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig([1, -1])

"""Test the quality model's gradients, attention weights and accuracy on held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from heritor.llm import quality
from heritor.llm.attention import TrainingConfig, fit_attention
from heritor.llm.passages import PASSAGE_BYTES, extract_passage_features
from heritor.llm.quality import (
    SamplingConfig,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from heritor.llm.queries import fit_quality, quality_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Synthetic corrupted text.
JUNK_TEXT = "BUY$$$ NOW!!! " * 80


def create_labelled_docs(spark, n_docs=120):
    """Return documents and labels, where each low-quality document has a single span of junk."""
    texts = [
        f"{generate_text(500, i)} {JUNK_TEXT * (i % 2)}{generate_text(300, -i)}"
        for i in range(n_docs)
    ]
    labels = spark.range(n_docs).selectExpr("id AS doc_id", "1 - id % 2 AS label")
    return documents(spark, list(enumerate(texts))), labels


@pytest.fixture(scope="module")
def model(spark):
    return train_quality_model(*create_labelled_docs(spark))


def test_gradients_match_finite_differences():
    features = np.random.default_rng(0).normal(size=(9, 5))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1.0, 0.0, 1.0])
    model = fit_attention(features, offsets, labels, TrainingConfig(4, 3, steps=50))
    model.weights = {
        name: weights.astype(float) for name, weights in model.weights.items()
    }

    def compute_perturbed_loss(weights, index, step):
        weights[index] += step
        scores, _ = model.predict(features, offsets)
        weights[index] -= step
        return -np.log(np.where(labels == 1, scores, 1 - scores)).mean()

    for name, gradients in model.gradients(features, offsets, labels).items():
        for index, gradient in np.ndenumerate(gradients):
            loss_plus, loss_minus = (
                compute_perturbed_loss(model.weights[name], index, step)
                for step in (1e-6, -1e-6)
            )
            assert gradient == pytest.approx((loss_plus - loss_minus) / 2e-6, abs=1e-8)


def test_held_out_accuracy_on_sample_corpus(spark, sample, sample_texts):
    scores = quality_scores(spark, sample.path).toPandas()
    assert (
        sorted(scores.doc_id) == sorted(sample_texts)
        and scores.score.between(0, 1).all()
    )
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % i) % 5 == 0 for i in scores.doc_id
    ]
    labels = pq.read_table(f"{sample.path}/labels.parquet").to_pandas()
    holdout = scores[scores.held_out].merge(labels, on="doc_id")
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark):
    docs, labels = create_labelled_docs(spark, 40)
    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - label, label)")
    baseline_model = fit_quality(docs, labels.withColumn("quality", labels.label))
    flipped_model = fit_quality(docs, labels.withColumn("quality", flipped_label))
    assert all(
        (baseline_model.weights[name] == flipped_model.weights[name]).all()
        for name in baseline_model.weights
    )


def test_attention_detects_junk_at_end_of_long_text(spark, model):
    docs = documents(
        spark,
        [(1, generate_text(1500, 777)), (2, f"{generate_text(1500, 777)} {JUNK_TEXT}")],
    )
    clean, corrupted = score_quality(docs, model).orderBy("doc_id").collect()
    assert clean.score > 0.9 and corrupted.score < 0.3
    assert (
        sum(corrupted.attention) == pytest.approx(1)
        and sum(corrupted.attention[-3:]) > 0.5
    )


def test_passage_features_are_independent_of_batching():
    texts = [text or "" for _, text, _ in EDGE_CASE_ROWS]
    batch_features, offsets = extract_passage_features(pa.array(texts))
    per_text_features = [
        extract_passage_features(pa.array([text]))[0] for text in texts
    ]
    np.testing.assert_array_equal(batch_features, np.concatenate(per_text_features))
    assert np.diff(offsets).tolist() == [
        -(-len(t.encode()) // PASSAGE_BYTES) or 1 for t in texts
    ]


def test_training_sample_respects_size_limits(spark, monkeypatch):
    monkeypatch.setattr(quality, "fit_attention", lambda features, offsets, *_: offsets)
    assert (
        len(
            train_quality_model(
                *create_labelled_docs(spark), SamplingConfig(max_documents=10)
            )
        )
        == 10 + 1
    )
    assert (
        40
        < train_quality_model(
            *create_labelled_docs(spark), SamplingConfig(max_passages=50)
        )[-1]
        <= 50
    )


def test_edge_case_rows(spark, no_broadcast, model):
    docs = with_conflicting_columns(documents(spark, [*EDGE_CASE_ROWS, (5, JUNK_TEXT)]))
    label_rows = [(1, 0), (2, None), (None, 1), (5, 0), (5, 1), (6, 1), (99, 0)]
    labels = with_conflicting_columns(
        spark.createDataFrame(label_rows, "doc_id long, label int")
    )
    scores = score_quality(docs, train_quality_model(docs, labels)).collect()
    assert len(scores) == docs.count() and all(0 <= row.score <= 1 for row in scores)
    assert len({row.score for row in scores if row.doc_id in (1, 2)}) == 1
    filtered_df = drop_low_quality(docs, model, 0.3)
    assert_extra_columns_preserved(filtered_df, docs)
    assert (
        sorted(
            row.text == JUNK_TEXT for row in filtered_df.where("doc_id = 5").collect()
        )
        == [False] * 3
    )


def test_empty_labels_and_documents(spark):
    empty_df = documents(spark, [])
    untrained_model = train_quality_model(
        empty_df, spark.createDataFrame([], "doc_id long, label int")
    )
    assert score_quality(empty_df, untrained_model).count() == 0
    assert (
        score_quality(documents(spark, [(1, "a")]), untrained_model).first().score
        == 0.5
    )

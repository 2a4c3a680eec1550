"""A document quality classifier that uses attention to weight all passages of a document.

Executors extract passage features from a bounded sample of labelled documents, a small attention
model is fitted to them, and the corpus is then scored in one pass without a shuffle. A score
depends only on the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    ceil,
    col,
    greatest,
    lit,
    octet_length,
    xxhash64,
)

from heritor.llm.attention import AttentionModel, TrainingConfig, fit_attention
from heritor.llm.frames import doc_id, lookup_join, text_or_empty
from heritor.llm.passages import N_FEATURES, PASSAGE_BYTES, extract_passage_features
from heritor.llm.ragged import (
    to_binary_array,
    slice_by_bytes,
    flatten_bytes,
    to_list_array,
    split_batches_by_bytes,
)

BATCH_BYTES = 1 << 20
FEATURE_DTYPE = np.dtype("<f2")


@dataclass(frozen=True)
class SamplingConfig:
    """Size limits for the training sample. Whole labelled documents are sampled in hash order.

    A document is skipped if it would take the total over ``max_passages``. Each passage uses about
    1 kB of memory during training.
    """

    max_documents: int = 6000
    max_passages: int = 40_000


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sampling: SamplingConfig = SamplingConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> AttentionModel:
    """Train a model on the documents listed in ``labels`` (``doc_id``, ``label`` 0 or 1).

    Null labels, null ids and labels without a document are ignored. Multiple labels for an id are
    averaged, and each row with that id is a training example. Without examples every score is 0.5.
    """
    texts = docs.select(doc_id(), text_or_empty())

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            features, offsets = extract_passage_features(batch["text"])
            bags = to_binary_array(
                features.astype(FEATURE_DTYPE).ravel(), offsets * N_FEATURES
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "label": batch["label"], "bag": bags}
            )

    examples = (
        lookup_join(
            texts, _sample_training_examples(texts, labels, sampling), ["doc_id"]
        )
        .mapInArrow(extract_features, "doc_id long, label double, bag binary")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("bag", "ascending")])
    )
    feature_bytes, byte_offsets = flatten_bytes(examples["bag"].combine_chunks())
    features = (
        feature_bytes.view(FEATURE_DTYPE).reshape(-1, N_FEATURES).astype(np.float32)
    )
    offsets = byte_offsets // (N_FEATURES * FEATURE_DTYPE.itemsize)
    return fit_attention(features, offsets, examples["label"].to_numpy(), training)


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, and per-passage ``attention`` weights.

    A null text is scored as an empty string, which has a single passage. Texts are never truncated.
    Null or duplicate ids pass through, other columns are ignored, and empty input returns no rows.
    """
    return docs.select(doc_id(), _predict_quality(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_low_quality(
    docs: DataFrame, model: AttentionModel, min_score: float
) -> DataFrame:
    """Keep rows whose ``score_quality`` score is at least ``min_score``, preserving all columns."""
    return docs.where(_predict_quality(model)["score"] >= min_score)


def _predict_quality(model: AttentionModel) -> Column:
    def predict_batch(texts: pa.Array) -> pa.Array:
        features, offsets = extract_passage_features(texts)
        # Use double precision so that scores do not depend on how rows are batched.
        score, attention = model.predict(features.astype(np.float64), offsets)
        fields = [
            pa.array(score.round(9)),
            to_list_array(attention.astype(np.float32), offsets),
        ]
        return pa.StructArray.from_arrays(fields, ["score", "attention"])

    @arrow_udf("struct<score: double, attention: array<float>>")
    def predict_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                predict_batch(texts[chunk])
                for chunk in slice_by_bytes(texts, BATCH_BYTES)
            ]
        )

    return predict_udf(text_or_empty())


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, sampling: SamplingConfig
) -> DataFrame:
    """Return the sampled ``doc_id`` and ``label`` rows, applying limits before collecting any text."""
    mean_labels_df = labels.groupBy(doc_id()).agg(
        avg(col("label").cast("double")).alias("label")
    )
    n_passages = greatest(ceil(octet_length("text") / PASSAGE_BYTES), lit(1))
    candidates = (
        texts.groupBy("doc_id")
        .agg(F.sum(n_passages).alias("n_passages"))
        .join(mean_labels_df.dropna(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .take(sampling.max_documents)
    )
    sampled_rows = []
    remaining_passages = sampling.max_passages
    for row in candidates:
        if row.n_passages <= remaining_passages:
            remaining_passages -= row.n_passages
            sampled_rows.append({"doc_id": row.doc_id, "label": row.label})
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.float64()})
    return texts.sparkSession.createDataFrame(
        pa.Table.from_pylist(sampled_rows, schema)
    )

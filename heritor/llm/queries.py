"""Run the corpus operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (``doc_id text source``), ``benchmark`` (``item_id text``) and
``labels`` (``doc_id quality``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    sha2,
    size,
    sort_array,
    transform,
)

from heritor.llm.attention import AttentionModel
from heritor.llm.decontamination import measure_contamination
from heritor.llm.exact_dedup import find_exact_duplicates
from heritor.llm.jaccard import cluster_near_duplicates
from heritor.llm.mixing import MixtureConfig, compute_copy_counts
from heritor.llm.phrase_index import PhraseIndex
from heritor.llm.quality import score_quality, train_quality_model
from heritor.llm.secret_scan import scan_history
from heritor.llm.surrogates import replace_personal_data
from heritor.llm.token_shards import read_token_shards, write_token_shards
from heritor.llm.tokenizing import resolve_tokenizer_path
from heritor.scratch import new_scratch_path, stage_result, temporary_path
from heritor.sources.tables import get_table_path

TOKENIZER, END_ID = "byte_bpe_50k.json", 0
MIXTURE = MixtureConfig(weights=(5, 2, 1), budget=1.5, max_rate=2)
MIN_QUALITY = 0.3
BASE_SECRET_KINDS = ["assign", "access", "hex"]

SURROGATE_KEY_SETTING = "spark.heritor.surrogateSecret"
# Makes trial runs reproducible. This key is public, so configure your own for real data.
TRIAL_SURROGATE_KEY = "trial"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a 5-gram Jaccard threshold of 0.8."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir))


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Locate credentials in each document. With a ``ledger`` path, reruns are incremental."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    versions = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return scan_history(versions, ledger or temporary_path(spark)).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ),
        sha2(_format_spans(filter_findings(*BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("findings")).alias("spans"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal data with surrogates, and return each text with the surrogate spans."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_SURROGATE_KEY).encode()
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return replace_personal_data(docs, key).select(
        "doc_id",
        "text",
        size("surrogates").cast("long").alias("n_replaced"),
        _format_spans(col("surrogates")).alias("spans"),
    )


def token_file_digests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write token shards, then read them back and return each document's offset and checksum.

    Without an ``output`` directory, the shards are temporary and are deleted after being read.
    """
    docs = read_corpus_table(spark, data_dir)
    return stage_result(
        spark, lambda: export_tokens(docs, output or temporary_path(spark))
    )


def export_tokens(docs: DataFrame, output: str | None = None) -> DataFrame:
    """Write token shards, by default to a new shared directory, and summarise the written files."""
    spark = docs.sparkSession
    output = output or new_scratch_path(spark, "tokens")
    write_token_shards(docs, output, resolve_tokenizer_path(TOKENIZER), END_ID)
    return read_token_shards(spark, output).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and report the matched items."""

    def compute_contamination() -> DataFrame:
        index = PhraseIndex.build(
            read_corpus_table(spark, data_dir), temporary_path(spark)
        )
        return measure_contamination(
            index, read_corpus_table(spark, data_dir, "benchmark")
        )

    items_csv = array_join(sort_array(col("items").cast("array<string>")), ",")
    return stage_result(spark, compute_contamination).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(items_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out of training."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_quality(docs, read_corpus_table(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def fit_quality(docs: DataFrame, labels: DataFrame) -> AttentionModel:
    """Train on 80% of the ``quality`` labels, holding out the rest for evaluation."""
    train_labels = labels.where(~_is_held_out()).select(
        "doc_id", col("quality").alias("label")
    )
    return train_quality_model(docs, train_labels)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the mixture, with its source's size and target."""
    return compute_copy_counts(read_corpus_table(spark, data_dir), MIXTURE).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact duplicate group, ignoring ASCII case."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir), fold_case=True)


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda s: format_string("%s:%d:%d", s.kind, s.start, s.end)
    )
    return array_join(formatted, ",")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0

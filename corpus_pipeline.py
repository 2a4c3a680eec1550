"""Build token shards from raw documents: filter, deduplicate, decontaminate, mix and tokenise.

Each stage consumes the previous stage's output. Results are materialised as Parquet in the shared
directory, so an executor failure recomputes at most one stage's tasks. All stages but the last
preserve their input columns, regardless of name. Null text is treated as empty, long text is never
truncated, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from heritor.llm.decontamination import drop_contaminated
from heritor.llm.jaccard import drop_near_duplicates
from heritor.llm.mixing import mix_sources
from heritor.llm.quality import drop_low_quality
from heritor.llm.queries import (
    MIN_QUALITY,
    MIXTURE,
    export_tokens,
    fit_quality,
    read_corpus_table,
)
from heritor.scratch import stage, stage_result

OUTPUT_SETTING = "spark.heritor.tokenOutput"


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a text classifier trained on the ``labels`` table."""
    model = fit_quality(docs, read_corpus_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, model, MIN_QUALITY)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group (nulls last)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with ``benchmark`` passages."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target weight."""
    return mix_sources(docs, MIXTURE)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, as token shards and return their location and checksum.

    Shards are written to the directory set in ``OUTPUT_SETTING``, or to a new shared one if unset.
    """
    return export_tokens(docs, spark.conf.get(OUTPUT_SETTING, None))


PIPELINE_STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("token_output", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table and return the final stage's result."""

    def apply_stages() -> DataFrame:
        docs = read_corpus_table(spark, sf_dir)
        for _, transform in PIPELINE_STAGES:
            docs = stage(transform(spark, docs, sf_dir))
        return docs

    return stage_result(spark, apply_stages)

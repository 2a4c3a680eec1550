"""Measure benchmark contamination and drop contaminated documents using a positional index."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    struct,
)

from heritor.llm.frames import text_digest, text_or_empty
from heritor.llm.phrase_index import PhraseIndex
from heritor.llm.screening import prefiltered_join
from heritor.scratch import stage_result, temporary_path

DOCUMENT_KEY = ["segment", "slot"]


@dataclass(frozen=True)
class ContaminationRule:
    """Criteria for flagging a document as contaminated.

    A word is a *hit* if it is part of a match of ``window`` consecutive words from a benchmark item.
    ``slop`` is the number of extra words allowed within a match; these also count as hits. A
    document is contaminated if it has hits and they make up at least ``min_share`` of its words.
    """

    window: int = 13
    slop: int = 0
    min_share: Fraction = Fraction(1, 20)


def measure_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``contaminated`` for each indexed row.

    ``benchmark`` has ``item_id`` and ``text`` columns, and ``items`` holds the sorted ids of matched
    items. An item shorter than the window is treated as a single window. Null and empty texts never
    match, on either side. Duplicate items count once; an item with a null id contributes hits but is
    not listed. Duplicate documents each get a row, extra columns are ignored, and an empty benchmark
    flags no documents.
    """
    queries = benchmark.select(col("item_id").alias("query_id"), "text")
    matches = index.search(queries, rule.window, rule.slop)
    preceding_window = (
        Window.partitionBy(*DOCUMENT_KEY)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_hits = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_window)), lit(0)
    )
    hits = (
        matches.withColumn("n_hit", n_new_hits)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sum("n_hit").alias("n_hit"),
            sort_array(collect_set("query_id")).alias("items"),
        )
    )
    n_hit = coalesce("n_hit", lit(0))
    threshold = Fraction(rule.min_share).limit_denominator()
    meets_threshold = (
        n_hit * threshold.denominator >= col("n_words") * threshold.numerator
    )
    return (
        index.documents()
        .join(hits, DOCUMENT_KEY, "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("items", array()).alias("items"),
            ((n_hit > 0) & meets_threshold).alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that ``measure_contamination`` flags, preserving all input columns.

    Each row is evaluated on its text, regardless of its id. The temporary index is deleted afterwards.
    """
    spark = docs.sparkSession

    def find_contaminated() -> DataFrame:
        docs_by_digest = docs.select(text_digest().alias("doc_id"), text_or_empty())
        index = PhraseIndex.build(docs_by_digest, temporary_path(spark))
        report = measure_contamination(index, benchmark, rule)
        return (
            report.where("contaminated")
            .select(col("doc_id").alias("digest"))
            .distinct()
        )

    keyed_df = docs.select(struct("*").alias("row"), text_digest())
    contaminated_digests = stage_result(spark, find_contaminated)
    return prefiltered_join(keyed_df, contaminated_digests, "left_anti").select("row.*")

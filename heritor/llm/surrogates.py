"""Replace personal data by plausible surrogates, in built-in functions only.

Across the whole corpus, one entity gets one surrogate however it is written, different entities
get different ones, and no surrogate is a real entity that was found. Surrogates follow from a
secret key, so a rerun repeats them and nobody without the key can test a guess.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    isnull,
    length,
    posexplode,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from heritor.llm.entities import (
    build_mention_pattern,
    extract_mentions,
    extract_name_parts,
)
from heritor.llm.frames import (
    let,
    lookup_join,
    stage_and_measure,
    text_digest,
    text_or_empty,
)
from heritor.llm.lookalikes import generate_surrogate, format_like_original
from heritor.llm.names import SCRIPTS, Script
from heritor.llm.regex_spans import interleave, compute_match_ends
from heritor.llm.screening import prefiltered_join
from heritor.scratch import stage, stage_result

ENTITY_KEY = ["kind", "gender", "value"]
SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
MAX_ATTEMPTS = 48


def replace_personal_data(
    docs: DataFrame, key: bytes, scripts: Sequence[Script] = SCRIPTS
) -> DataFrame:
    """The rows of ``docs`` with surrogates in ``text``, and their spans in ``surrogates``.

    It replaces e-mail addresses, phone, card and social security numbers, IPv4 addresses, and
    names. Spans give ``kind, start, end`` in code points of the new text.

    Null and empty texts, and those without personal data, stay as they are and have no spans.
    Texts of any length are treated whole. The result depends on the text alone, so null or
    repeated ids and repeated rows need no care. Other columns pass through, except that one named
    ``surrogates`` is replaced. An empty table gives no rows.
    """
    if not key:
        raise ValueError("Surrogates need a secret key")
    edits = stage_result(docs.sparkSession, lambda: _build_edits(docs, key, scripts))
    rows = docs.select(struct("*").alias("row"), text_digest())
    text = col("row.text").cast("string")
    new = col("edits.new")

    def span(edit: Column, end: Column) -> Column:
        return struct(edit["kind"], end - length(edit["new"]), end)

    def rewrite(gaps: Column) -> Column:
        spans = zip_with("edits", compute_match_ends(gaps, new), span).cast(SPANS_TYPE)
        return struct(interleave(gaps, new).alias("text"), spans.alias("spans"))

    untouched = struct(text.alias("text"), array().cast(SPANS_TYPE).alias("spans"))
    rewritten = let(split(text, build_mention_pattern(col("parts"))), rewrite)
    outcome = when(isnull("edits"), untouched).otherwise(rewritten)
    updated = (
        col("row").withField("text", col("text")).withField("surrogates", col("spans"))
    )
    return (
        prefiltered_join(rows, edits, "left")
        .select("row", inline(array(outcome)))
        .select(updated.alias("row"))
        .select("row.*")
    )


def assign_surrogates(
    entities: DataFrame, key: bytes, scripts: Sequence[Script] = SCRIPTS
) -> DataFrame:
    """Give each distinct ``kind, gender, value`` a ``surrogate`` that is neither real nor shared.

    All entities propose at once. A proposal that is taken fails, and of equal proposals the
    smallest entity's wins. The losers, who are few, propose again.
    """
    waiting = stage_and_measure(entities.select(*ENTITY_KEY).distinct())
    taken = waiting.table.select(col("value").alias("surrogate"))
    settled = []
    for attempt in range(MAX_ATTEMPTS):
        won = stage(
            waiting.table.withColumn(
                "surrogate", generate_surrogate(key, attempt, scripts)
            )
            .groupBy("surrogate")
            .agg(F.min(struct(*ENTITY_KEY)).alias("entity"))
            .join(taken, "surrogate", "left_anti")
            .select("entity.*", "surrogate")
        )
        settled.append(won)
        taken = taken.union(won.select("surrogate"))
        waiting = stage_and_measure(waiting.table.join(won, ENTITY_KEY, "left_anti"))
        if not waiting.n_rows:
            return reduce(DataFrame.union, settled)
    raise ValueError(f"No free surrogate is left for {waiting.n_rows} entities")


def _build_edits(docs: DataFrame, key: bytes, scripts: Sequence[Script]) -> DataFrame:
    """Per ``digest`` with personal data: its name ``parts``, and its ``edits`` in order."""

    def detect(parts: Column) -> Column:
        return struct(
            parts.alias("parts"), extract_mentions(col("text"), parts).alias("mentions")
        )

    # A generator keeps the filter from being pushed below it, which would scan each text twice.
    detected = inline(array(let(extract_name_parts(col("text"), scripts), detect)))
    found = stage(
        docs.select(text_or_empty())
        .select("text", detected)
        .where("size(mentions) > 0")
        .select(text_digest(), "parts", "mentions")
        .distinct()
    )
    each = found.select("digest", posexplode("mentions")).select(
        "digest", "pos", "col.*"
    )
    new = format_like_original(col("written"), col("kind"), col("surrogate")).alias(
        "new"
    )
    return (
        lookup_join(each, assign_surrogates(each, key, scripts), ENTITY_KEY)
        .groupBy("digest")
        .agg(sort_array(collect_list(struct("pos", "kind", new))).alias("edits"))
        .join(found.select("digest", "parts"), "digest")
    )

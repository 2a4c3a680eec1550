"""Mix sources to target weights by upsampling and downsampling, using only built-in functions.

Each source gets a sampling ``rate``: its target size divided by its total size. A document is
emitted ``floor(rate)`` times, plus once more with probability equal to the fractional part. The
random draw is a hash of the document, so results are deterministic across reruns and task retries.
Documents are not shuffled by source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from heritor.llm.frames import doc_id, lookup_join, null_safe_key, text_or_empty
from heritor.operators.ordering import assign_site_ids, with_rank
from heritor.scratch import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixtureConfig:
    """Settings that allocate ``budget`` times the corpus size to sources by their ``weights``.

    ``weights`` maps sources to weights, with 0 for unlisted sources. It may also be a sequence,
    which is cycled over the sources in code point order, nulls last. Each target is capped at
    ``max_rate`` times its source's size, and the excess is redistributed to the other sources
    by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_rate: float = 4.0
    seed: int = 0

    def __post_init__(self):
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.budget, self.max_rate) < 0:
            raise ValueError(
                "A mixture needs weights, and none of its numbers may be negative"
            )


def word_count() -> Column:
    """Return the number of whitespace-separated words, the default measure of document size."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN))


def mix_sources(
    docs: DataFrame, config: MixtureConfig, size: Column | None = None
) -> DataFrame:
    """Resample ``docs`` to the copy counts from ``compute_copy_counts``, keeping all columns."""
    keyed_docs = docs.select(
        struct("*").alias("row"), *_build_mixing_columns(config, size)
    )
    docs_with_rates = lookup_join(
        keyed_docs, _compute_sampling_rates(keyed_docs, config), ["key"]
    )
    return docs_with_rates.select(
        "row", explode(array_repeat(lit(0), _sample_copy_count()))
    ).select("row.*")


def compute_copy_counts(
    docs: DataFrame, config: MixtureConfig, size: Column | None = None
) -> DataFrame:
    """Compute how many times each input row appears in the mixture.

    The output has each row's ``doc_id``, ``source``, ``size`` and ``copies``, and its source's
    ``source_size``, ``target`` and ``rate``.

    Pass ``size`` to use token counts instead of word counts. A null size counts as 0, as does null
    or empty text. A null source is treated as a separate source. A source of size 0 has rate 0.
    Rows with the same id and text are counted separately but get the same random draw. Other
    columns are ignored, and empty input produces empty output.
    """
    keyed_docs = stage(docs.select(doc_id(), *_build_mixing_columns(config, size)))
    return lookup_join(
        keyed_docs, _compute_sampling_rates(keyed_docs, config), ["key"]
    ).select(
        "doc_id",
        col("key")[0].alias("source"),
        "size",
        "source_size",
        "target",
        "rate",
        _sample_copy_count().alias("copies"),
    )


def _build_mixing_columns(config: MixtureConfig, size: Column | None) -> list[Column]:
    """Return columns for a row's source join ``key``, ``size`` and uniform ``draw`` in [0, 1)."""
    hash_bits = shiftrightunsigned(
        xxhash64(lit(config.seed), doc_id(), text_or_empty()), 11
    )
    return [
        null_safe_key("source").cast("array<string>").alias("key"),
        coalesce(word_count() if size is None else size, lit(0))
        .cast("long")
        .alias("size"),
        (hash_bits / 2.0**53).alias("draw"),
    ]


def _sample_copy_count() -> Column:
    return expr("CAST(floor(rate) + if(draw < rate - floor(rate), 1, 0) AS INT)")


def _compute_sampling_rates(keyed_docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return ``source_size``, ``target`` and ``rate`` for each source ``key``."""
    source_sizes = stage(
        keyed_docs.groupBy("key").agg(F.sum("size").alias("source_size"))
    )
    sources = _assign_weights(source_sizes, config.weights)
    max_target = float(config.max_rate) * col("source_size")
    budget_per_weight = _solve_budget_per_weight(
        sources.withColumn("ceiling", max_target), config.budget
    )
    target = least(budget_per_weight * col("weight"), max_target)
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.select(
        "key", "source_size", target.alias("target"), rate.alias("rate")
    )


def _assign_weights(source_sizes: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    source = col("key")[0]
    if isinstance(weights, Mapping):
        weight_cases = [
            when(source.eqNullSafe(name), float(w)) for name, w in weights.items()
        ]
        return source_sizes.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    ranked_sources = with_rank(
        assign_site_ids(source_sizes, [source.asc_nulls_last()]).table, []
    )
    cycled_weight = lit([float(w) for w in weights])[
        (col("rank") % len(weights)).cast("int")
    ]
    return stage(
        ranked_sources.select("key", "source_size", cycled_weight.alias("weight"))
    )


def _solve_budget_per_weight(sources: DataFrame, budget: float) -> float:
    """Return the budget per unit of weight after redistributing the excess over each ``ceiling``.

    The estimate increases monotonically, and each iteration is a single aggregation, so the sources
    are never collected to the driver.
    """
    estimate = 0.0
    while True:
        is_capped = estimate * col("weight") > col("ceiling")
        remaining_budget = budget * F.sum("source_size") - F.sum(
            when(is_capped, col("ceiling")).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        (next_estimate,) = sources.agg(
            try_divide(remaining_budget, uncapped_weight)
        ).first()
        if next_estimate is None or next_estimate <= estimate * (1 + 1e-12):
            return estimate
        estimate = next_estimate

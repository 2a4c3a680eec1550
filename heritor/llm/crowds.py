"""Prune hot buckets (very large candidate groups) of a Jaccard join in linear time, losing no links.

Hot buckets arise when many texts quote the same passage or use the same template. An n-gram that
is unique to one text contributes to no intersection, so a text's similarity to any other depends
only on its *shared* n-grams and its size. This allows two optimisations:

* A text with too few shared n-grams cannot have any links and is dropped.
* *Equivalent* texts, which have the same shared n-grams and size, have the same links, so one can
  represent them all. A million instances of a template are then verified only once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr

from heritor.llm.frames import lookup_join
from heritor.llm.ngrams import BATCH_BYTES, Ngrams
from heritor.llm.ragged import offsets_to_row_indices, split_batches_by_bytes
from heritor.operators.measuring import Measured
from heritor.scratch import stage

PROFILE_COLUMNS = ["n_grams", "n_shared", "shared_low", "shared_high"]


def explode_groups(candidates: DataFrame) -> DataFrame:
    """Explode ``groups`` into one row per candidate and group ``leader``."""
    return candidates.withColumn("leader", explode("groups")).drop("groups")


def prune_hot_buckets(
    candidates: DataFrame,
    hot_buckets: Measured,
    n: int,
    threshold: float,
    merge_twins: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return the candidates left to verify and the equivalence table for ``expand_equivalent_links``.

    ``hot_buckets`` lists the ``leader`` of each hot bucket. With ``merge_twins``, equivalent texts
    are collapsed into one representative whose ``copies`` is the total for its equivalence class.
    """
    profiles = stage(_build_overlap_profiles(candidates, hot_buckets, n))
    eligible_df = profiles.where(col("n_shared") / col("n_grams") >= threshold)
    key = PROFILE_COLUMNS if merge_twins else ["node"]
    classes_df = eligible_df.groupBy(*key).agg(
        F.min("node").alias("stand_in"), F.sum("copies").alias("all_copies")
    )
    are_linked = expr("n_shared / (2 * n_grams - n_shared)") >= threshold
    equivalents = stage(
        lookup_join(eligible_df, classes_df, key)
        .withColumn("are_linked", are_linked)
        .drop(*PROFILE_COLUMNS)
    )
    representatives = equivalents.where("node = stand_in").selectExpr(
        "node", "all_copies AS copies"
    )
    non_hot_df = candidates.join(profiles, "node", "left_anti")
    return (
        stage(
            non_hot_df.unionByName(
                candidates.drop("copies").join(representatives, "node")
            )
        ),
        equivalents,
    )


def expand_equivalent_links(links: DataFrame, equivalents: DataFrame) -> DataFrame:
    """Return extra ``node, hub, n_links`` rows that extend each representative's links to its class."""
    external_counts = links.groupBy(col("node").alias("stand_in")).agg(
        F.sum("n_links").alias("outside")
    )
    return (
        lookup_join(equivalents, external_counts, ["stand_in"], "left")
        .selectExpr("*", "if(are_linked, all_copies - copies, 0) AS inside")
        .where("inside > 0 OR outside > 0")
        .selectExpr(
            "node",
            "stand_in AS hub",
            "inside + if(node = stand_in, 0, zeroifnull(outside)) AS n_links",
        )
    )


def _build_overlap_profiles(
    candidates: DataFrame, hot_buckets: Measured, n: int
) -> DataFrame:
    """Return each hot bucket member's ``node``, ``copies``, n-gram counts and shared n-gram digest.

    An n-gram is shared if it also occurs in another text that is in any group with a hot bucket
    member, since those are the only texts that members are compared with.
    """
    memberships = explode_groups(candidates.select("node", "groups"))
    hot_memberships = lookup_join(memberships, hot_buckets, ["leader"], "left_semi")
    hot_nodes = stage(
        candidates.select("node", "copies", "groups").join(
            hot_memberships, "node", "left_semi"
        )
    )
    neighbours = lookup_join(
        memberships,
        explode_groups(hot_nodes).select("leader").distinct(),
        ["leader"],
        "left_semi",
    )
    ngrams_df = _explode_distinct_ngrams(
        candidates.select("node", "text").join(neighbours, "node", "left_semi"), n
    )
    unshared_df = (
        ngrams_df.groupBy("gram")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .where("holders = 1")
    )
    # Unshared n-grams appear twice after the union, so they cancel out of the XOR.
    return (
        ngrams_df.unionByName(unshared_df, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            expr("count(*) - count(holders) AS n_grams"),
            expr("count(*) - 2 * count(holders) AS n_shared"),
            expr("bit_xor(gram) AS shared_low"),
            expr("bit_xor(xxhash64(gram)) AS shared_high"),
        )
        .join(hot_nodes.drop("groups"), "node")
    )


def _explode_distinct_ngrams(texts: DataFrame, n: int) -> DataFrame:
    def explode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            ngrams = Ngrams(batch["text"], n)
            nodes = batch["node"].take(offsets_to_row_indices(ngrams.bounds))
            ngram_table = pa.table(
                {"node": nodes, "gram": ngrams.hashes().astype(np.int64)}
            )
            yield from ngram_table.group_by(
                ["node", "gram"], use_threads=False
            ).aggregate([]).to_batches()

    return texts.mapInArrow(explode_partition, "node long, gram long")

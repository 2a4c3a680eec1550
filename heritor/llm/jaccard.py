"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Identical texts are deduplicated into one *node*, so exact copies add no comparison cost.
2. Nodes are shuffled by band hash. Each bucket is identified by its smallest node, the *leader*.
3. Buckets with the same leader are verified as one group, so a text is shuffled once per leader
   rather than once per band or pair. Large groups are split into blocks, and each pair of blocks
   forms a *tile*.
4. Each tile uses full n-gram sets to verify the pairs whose first shared bucket belongs to its
   leader. Every candidate pair is therefore verified exactly once, without being materialised as
   a row.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    map_from_entries,
    map_values,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    xxhash64,
)

from heritor.llm.crowds import (
    explode_groups,
    prune_hot_buckets,
    expand_equivalent_links,
)
from heritor.llm.frames import (
    doc_id,
    group_evenly,
    lookup_join,
    stage_and_measure,
    text_digest,
    text_or_empty,
)
from heritor.llm.ngrams import (
    BATCH_BYTES,
    Banding,
    Ngrams,
    compute_band_hashes,
    choose_banding,
    compute_jaccard_similarities,
)
from heritor.llm.ragged import slice_by_bytes, matrix_to_list_array
from heritor.llm.screening import prefilter_by_digest
from heritor.operators.components import connected_components
from heritor.operators.measuring import Measured
from heritor.scratch import stage, stage_result

TILE_KEY = ("leader", "low", "high")


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Settings for the Jaccard similarity join.

    Two texts are linked if their sets of ``n``-word n-grams have a similarity of at least
    ``threshold``. ``recall`` is the probability of finding a link exactly at the threshold; it is
    higher for more similar pairs. There are no false positives.

    The remaining settings only tune performance. A block holds about ``block_texts`` texts or
    ``block_bytes`` bytes, and groups of at least ``crowded_blocks`` blocks are pruned first (see
    the ``crowds`` module).
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_texts: int = 256
    block_bytes: int = 2 << 20
    crowded_blocks: int = 16

    @property
    def banding(self) -> Banding:
        return choose_banding(self.threshold, self.recall, self.max_hashes)


def find_similar_pairs(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``similarity`` for each similar pair of distinct texts.

    Each text is identified by its smallest document id. The output can be quadratic in the size of
    a near-duplicate group; ``cluster_near_duplicates`` counts the same links without listing them.
    """

    def emit_pairs(
        tile: pa.Table, left: np.ndarray, right: np.ndarray, scores: np.ndarray
    ) -> pa.Table:
        ids = tile["doc_id"]
        return pa.table(
            {"a": ids.take(left), "b": ids.take(right), "similarity": scores}
        )

    tiles, _ = _build_tiles(
        docs, _build_nodes(_compute_signatures(docs, config)), config, merge_twins=False
    )
    return _verify_candidates(
        tiles, config, emit_pairs, "a long, b long, similarity double"
    ).selectExpr(
        "if(a <= b OR b IS NULL, a, b) AS doc_id",
        "if(a <= b OR b IS NULL, b, a) AS other_id",
        "similarity",
    )


def cluster_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each input row.

    A cluster is a connected component of the similarity graph, and ``class_id`` is its smallest
    id. ``n_links`` counts the other rows directly similar to a row, including exact duplicates.

    A text with fewer than ``n`` words forms a single n-gram, so it only matches texts with the same
    words; null, empty and blank texts all match each other. Texts are never truncated. Rows with
    null or duplicate ids are treated as ordinary documents. Other columns are ignored, and empty
    input produces empty output.
    """

    def assign_clusters() -> DataFrame:
        signatures = stage(_compute_signatures(docs, config))
        clusters = _build_clusters(docs, _build_nodes(signatures), config)
        return lookup_join(
            signatures.drop("bands"), clusters, ["digest"], "left"
        ).select(
            "doc_id",
            coalesce("class_id", "doc_id").alias("class_id"),
            coalesce("class_size", lit(1)).alias("class_size"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )

    return stage_result(docs.sparkSession, assign_clusters)


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by ``cluster_near_duplicates``.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken arbitrarily.
    """

    def find_digests_to_drop() -> DataFrame:
        return (
            _build_clusters(
                docs, _build_nodes(_compute_signatures(docs, config)), config
            )
            .where("NOT leads")
            .select("digest")
        )

    digests_to_drop = stage_result(docs.sparkSession, find_digests_to_drop)
    distinct_docs = (
        docs.select(struct("*").alias("row"), text_digest(), doc_id())
        .groupBy("digest")
        .agg(min_by("row", _dedup_sort_key()).alias("row"))
    )
    # Digests are now unique, so the join needs no salting and reuses the aggregation's shuffle.
    return distinct_docs.join(digests_to_drop, "digest", "left_anti").select("row.*")


def _dedup_sort_key() -> Column:
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest")


def _compute_signatures(docs: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``digest`` and MinHash band hashes as ``bands``."""
    n, banding = config.n, config.banding

    @arrow_udf("array<long>")
    def hash_bands(texts: pa.Array) -> pa.Array:
        ngram_batches = (
            Ngrams(texts[batch_slice], n)
            for batch_slice in slice_by_bytes(texts, BATCH_BYTES)
        )
        return matrix_to_list_array(
            np.concatenate(
                [compute_band_hashes(batch, banding) for batch in ngram_batches]
            )
        )

    return docs.select(
        doc_id(), text_digest(), hash_bands(text_or_empty()).alias("bands")
    )


def _build_nodes(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct text, staged to keep ``node`` ids stable across later passes."""
    distinct_texts = signatures.groupBy("digest", "bands").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    return stage(distinct_texts.withColumn("node", monotonically_increasing_id()))


def _find_candidates(
    docs: DataFrame, nodes: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Return the nodes that share a bucket, with their ``text`` and per-band ``leaders``.

    A node in a singleton bucket is its own leader for that band. ``groups`` lists the distinct
    leaders of its shared buckets.
    """
    node_buckets = nodes.select("node", posexplode("bands").alias("band", "bucket"))
    shared_buckets = (
        node_buckets.groupBy("band", "bucket")
        .agg(F.min("node").alias("leader"), count("*").alias("size"))
        .where("size > 1")
        .drop("size")
    )
    band_indices = sequence(lit(0), lit(config.banding.bands - 1))
    leaders = transform(band_indices, lambda band: coalesce(col("led")[band], "node"))
    candidates = stage(
        lookup_join(node_buckets, shared_buckets, ["band", "bucket"])
        .groupBy("node")
        .agg(map_from_entries(collect_list(struct("band", "leader"))).alias("led"))
        .select("node", leaders.alias("leaders"), array_distinct(map_values("led")))
        .toDF("node", "leaders", "groups")
        .join(nodes.drop("bands"), "node")
    )
    candidate_digests = stage_and_measure(candidates.select("digest"))
    texts = prefilter_by_digest(
        docs.select(text_digest(), text_or_empty()), candidate_digests
    )
    return stage(
        texts.dropDuplicates(["digest"]).join(candidates, "digest").drop("digest")
    )


def _build_tiles(
    docs: DataFrame, nodes: DataFrame, config: JaccardJoinConfig, merge_twins: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Replicate each candidate to every tile ``(leader, low, high)`` that includes its ``block``.

    Also return the table of equivalent nodes from hot bucket pruning, or ``None`` if there is none.
    """
    candidates = _find_candidates(docs, nodes, config)
    equivalent_nodes = None
    large_groups = _split_large_groups(candidates, config)
    hot_groups = large_groups.where(col("n_blocks") >= config.crowded_blocks)
    if large_groups.n_rows and not hot_groups.table.isEmpty():
        candidates, equivalent_nodes = prune_hot_buckets(
            candidates, hot_groups, config.n, config.threshold, merge_twins
        )
        large_groups = _split_large_groups(candidates, config)
    n_blocks = coalesce("n_blocks", lit(1))
    tiles = (
        lookup_join(explode_groups(candidates), large_groups, ["leader"], "left")
        .withColumn("block", pmod(xxhash64("node"), n_blocks))
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("n_blocks", "other")
    )
    return tiles, equivalent_nodes


def _split_large_groups(candidates: DataFrame, config: JaccardJoinConfig) -> Measured:
    """Return the ``leader`` and ``n_blocks`` of each group that is too large for one block."""
    n_texts = count("*")
    n_bytes = F.sum(octet_length("text"))
    required_blocks = ceil(
        greatest(n_texts / config.block_texts, n_bytes / config.block_bytes)
    )
    groups = (
        explode_groups(candidates)
        .groupBy("leader")
        .agg(least(required_blocks, n_texts).alias("n_blocks"))
    )
    return stage_and_measure(groups.where("n_blocks > 1"))


def _verify_candidates(
    tiles: DataFrame,
    config: JaccardJoinConfig,
    emit: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Verify each tile's candidate pairs and pass the matches to ``emit``.

    ``emit`` receives the tile, the left row indices, the right row indices and the similarities.
    """
    n, threshold = config.n, config.threshold

    def verify_tile(rows: pa.Table) -> pa.Table:
        tile = rows.sort_by("node")
        leader, low, high = (tile[name][0].as_py() for name in TILE_KEY)
        left, right = (
            np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
        )
        leaders = (
            tile["leaders"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        shares_bucket = leaders[left, None] == leaders[right]
        first_leader = np.take_along_axis(
            leaders[left], shares_bucket.argmax(axis=2), axis=1
        )
        should_verify = shares_bucket.any(axis=2) & (first_leader == leader)
        if low == high:
            should_verify = np.triu(should_verify, 1)
        scores = np.zeros(should_verify.shape)
        if should_verify.any():
            scores = compute_jaccard_similarities(
                Ngrams(tile["text"].combine_chunks(), n), left, right
            )
        i, j = np.nonzero(should_verify & (scores >= threshold))
        return emit(tile, left[i], right[j], scores[i, j])

    return group_evenly(tiles, TILE_KEY).applyInArrow(verify_tile, schema)


def _summarise_links(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, _: np.ndarray
) -> pa.Table:
    """Return ``n_links`` and ``hub`` for each linked node of a tile.

    ``n_links`` counts the rows the node links to, and ``hub`` is the smallest node in its connected
    component within the tile.
    """
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    labels = np.arange(len(tile))
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, src, tile["copies"].to_numpy()[dst])
    summary = pa.table(
        {"node": tile["node"], "hub": tile["node"].take(labels), "n_links": n_links}
    )
    return summary.filter(n_links > 0)


def _assign_components(links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``n_links`` and ``component``.

    Most nodes have the same hub in all their tiles, so connected components only has to merge the
    hubs that share a node, which form a much smaller graph.
    """
    linked_nodes = links.groupBy(col("node").alias("member")).agg(
        F.sum("n_links").alias("n_links"),
        F.min("hub").alias("node"),
        collect_set("hub").alias("hubs"),
    )
    components = connected_components(
        linked_nodes.selectExpr("node AS a", "explode(hubs) AS b")
    )
    return lookup_join(linked_nodes, components, ["node"], "left").selectExpr(
        "member AS node", "n_links", "coalesce(component, node) AS component"
    )


def _build_clusters(
    docs: DataFrame, nodes: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Return the cluster and ``n_links`` of each ``digest`` that has exact or near duplicates.

    ``leads`` marks the representative of each cluster.
    """
    tiles, equivalent_nodes = _build_tiles(docs, nodes, config, merge_twins=True)
    links = stage(
        _verify_candidates(
            tiles, config, _summarise_links, "node long, hub long, n_links long"
        )
    )
    if equivalent_nodes is not None:
        links = stage(
            links.unionByName(expand_equivalent_links(links, equivalent_nodes))
        )
    linked_texts = stage(
        nodes.join(_assign_components(links), "node", "left")
        .selectExpr(
            "digest",
            "doc_id",
            "copies",
            "coalesce(component, node) AS component",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
        )
        .where("n_links > 0")
    )
    clusters = linked_texts.groupBy("component").agg(
        F.min(_dedup_sort_key()).alias("first"), F.sum("copies").alias("class_size")
    )
    return lookup_join(linked_texts, clusters, ["component"]).selectExpr(
        "digest",
        "first.doc_id AS class_id",
        "class_size",
        "n_links",
        "digest = first.digest AS leads",
    )

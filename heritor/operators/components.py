"""Distributed connected components for graphs that are too large for one machine."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from heritor.operators.joins import skew_safe_join
from heritor.operators.measuring import Measured, checkpoint_and_measure


def connected_components(input_edges: DataFrame) -> Measured:
    """Map each non-isolated ``node`` of the edges ``a, b`` to its ``component`` representative.

    Uses randomised contraction (Bögeholz, Brand and Todor 2020): each node merges into the node
    with the lowest hash among itself and its neighbours, and the step repeats on the contracted
    graph with a new hash seed. The iteration count is logarithmic in the longest path length.
    """
    symmetric_edges = input_edges.where("a != b").selectExpr(
        "stack(2, a, b, b, a) AS (a, b)"
    )
    edges = checkpoint_and_measure(symmetric_edges.distinct())
    mappings = []
    for seed in count():
        node_key, neighbour_key = (
            f"struct(xxhash64({seed}, {endpoint}), {endpoint} AS id)"
            for endpoint in "ab"
        )
        representative = expr(
            f"min(least({node_key}, {neighbour_key})).id AS component"
        )
        mappings.append(
            checkpoint_and_measure(
                edges.table.groupBy(col("a").alias("node")).agg(representative)
            )
        )
        contracted = _relabel(
            _relabel(edges.table, "a", mappings[-1]), "b", mappings[-1]
        )
        edges = checkpoint_and_measure(contracted.where("a != b").distinct())
        if edges.n_rows == 0:
            break
    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = _relabel(mapping.table.toDF("member", "final"), "final", components)
        components = checkpoint_and_measure(resolved.toDF("node", "component"))
    return components


def _relabel(df: DataFrame, column: str, mapping: Measured) -> DataFrame:
    """Replace each node in ``column`` with its ``component``, leaving unmapped nodes unchanged."""
    joined = skew_safe_join(
        df.withColumn("node", col(column)), mapping, ["node"], "left"
    )
    return joined.withColumn(column, coalesce("component", "node")).select(*df.columns)

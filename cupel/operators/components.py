"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from cupel.frames import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a component ``label`` for each non-isolated ``node`` in the edges (``a``, ``b``).

    The label is one of the component's nodes. Each iteration merges every node into the neighbour
    with the smallest hash, which may be the node itself. The graph shrinks by a constant fraction
    regardless of topology, so a chain of n nodes takes about log n iterations rather than n.
    """
    edges = materialize(_simplify_edges(edges))
    label_stack = []
    while not edges.isEmpty():
        labels = materialize(_elect_local_leaders(edges, seed=len(label_stack)))
        label_stack.append(labels)
        edges = materialize(
            _simplify_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", labels), "b", labels)
            )
        )

    labels = label_stack.pop() if label_stack else edges.toDF("node", "label")
    while label_stack:
        labels = _relabel_nodes(label_stack.pop(), "label", labels)
    return labels.select("node", "label")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _elect_local_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hash_a, hash_b = (xxhash64(lit(seed), endpoint) for endpoint in "ab")
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a <= hash_b, col("a")).otherwise(col("b")).alias("leader"),
        least(hash_a, hash_b).alias("draw"),
    )
    return candidates.groupBy("node").agg(min_by("leader", "draw").alias("label"))


def _relabel_nodes(rows: DataFrame, name: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in column ``name`` with their labels. AQE handles skew from hub nodes."""
    lookup = labels.select(col("node").alias(name), col("label").alias("merged_into"))
    joined = rows.join(lookup, name, "left")
    return joined.withColumn(name, coalesce("merged_into", name)).drop("merged_into")

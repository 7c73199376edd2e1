"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    min_by,
    struct,
    xxhash64,
)

from rowferry.llm.corpus import lookup
from rowferry.workspace import ScratchSpace


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each `node` with its `component`, identified by the component's smallest node id.

    Edges are (`node`, `other`) pairs; self-loops are ignored. Each iteration maps every node to the
    lowest-priority node among itself and its neighbours. The first iteration ranks by node id,
    which resolves star graphs immediately. Later ones rank by a new hash, which shrinks any graph
    by a constant factor, so even a chain needs only O(log n) iterations.
    """
    edges = edges.select("node", "other").filter("node != other")
    mappings = []
    while not mappings or not edges.isEmpty():
        priority = xxhash64("other", lit(len(mappings))) if mappings else col("other")
        mapping = (
            _symmetrise_with_self_loops(edges)
            .groupBy("node")
            .agg(min_by("other", priority).alias("to"))
        )
        mappings.append(scratch.table(mapping))
        partly_relabelled = scratch.table(_relabel_nodes(edges, "node", mappings[-1]))
        contracted = _relabel_nodes(partly_relabelled, "other", mappings[-1]).filter(
            "node != other"
        )
        edges = scratch.table(contracted.distinct())

    roots = mappings.pop()
    while mappings:
        roots = scratch.table(_relabel_nodes(mappings.pop(), "to", roots))
    component_ids = scratch.table(
        roots.groupBy("to").agg(F.min("node").alias("component"))
    )
    return lookup(component_ids, "to").join(roots).select("node", "component")


def _symmetrise_with_self_loops(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, plus a self-loop for each endpoint."""
    endpoints = ("node", "other")
    pairs = (
        struct(col(src).alias("node"), col(dst).alias("other"))
        for src in endpoints
        for dst in endpoints
    )
    return edges.select(inline(array(*pairs)))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the node ids in `column` using `mapping`, leaving unmapped nodes unchanged."""
    successors = mapping.select(col("node").alias(column), col("to").alias("successor"))
    joined = lookup(successors, column).attach(df)
    return joined.withColumn(column, coalesce("successor", column)).drop("successor")

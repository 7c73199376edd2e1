"""Ancestor traversal for parent-child hierarchies, such as replies to posts.

`nodes` is always a DataFrame with a unique `id` and a nullable `parent_id`. Hierarchies may be of
any depth and may contain cycles. They are traversed by pointer jumping: each iteration doubles the
number of levels covered, and its result is written to shared storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rowferry.operators.lookup import Lookup
from rowferry.workspace import ScratchSpace, materialise


def find_nearest_marked_ancestor(nodes: DataFrame, marker_column: str) -> DataFrame:
    """Return `id`, `depth` and the nearest `marked_id` for marked nodes and their descendants.

    A node is marked if its `marker_column` is true.
    """
    is_marked = col(marker_column)
    paths = nodes.select(
        "id",
        when(is_marked, col("id")).otherwise(col("parent_id")).alias("ancestor"),
        when(is_marked, 0).otherwise(1).alias("depth"),
        is_marked.alias("found"),
    ).dropna(subset="ancestor")
    is_found, searched_depth = col("found"), 0
    depth_if_found = when(is_found, col("depth"))
    with ScratchSpace(nodes.sparkSession) as scratch:
        while True:
            paths = scratch.table(paths)
            max_depth, has_unresolved = paths.agg(
                F.max(depth_if_found), F.max(~is_found)
            ).first()
            # No match at the maximum searched depth means none is deeper: the rest are cycles.
            if not has_unresolved or max_depth != searched_depth:
                break
            next_hop = Lookup(
                paths.toDF("ancestor", "next", "further", "arrives"), ["ancestor"]
            )
            extended = (
                next_hop.attach(paths.filter(~is_found))
                .dropna(subset="next")
                .select("id", "next", col("depth") + col("further"), "arrives")
            )
            paths, searched_depth = (
                paths.filter(is_found).union(extended),
                2 * searched_depth + 1,
            )
        return materialise(
            paths.filter(is_found).selectExpr("id", "depth", "ancestor AS marked_id")
        )


def with_ancestors(ids: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the distinct input `id`s together with the ids of all their ancestors."""
    with ScratchSpace(nodes.sparkSession) as scratch:
        visited = scratch.table(ids.distinct())
        edges = nodes.select("id", "parent_id").dropna()
        while True:
            ancestors = edges.join(visited, "id", "left_semi").select(
                col("parent_id").alias("id")
            )
            new_ids = scratch.table(
                ancestors.distinct().join(visited, "id", "left_anti")
            )
            if new_ids.isEmpty():
                return materialise(visited)
            visited = visited.union(new_ids)
            next_hop = Lookup(edges.toDF("parent_id", "next"), ["parent_id"])
            edges = scratch.table(
                next_hop.join(edges).selectExpr("id", "next AS parent_id")
            )

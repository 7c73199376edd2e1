"""The foreign key dependency graph of a catalog's tables, across all its databases.

Each iteration is a distributed join materialised to shared storage. Iterations use path doubling
instead of traversing one edge at a time, so a chain of n tables takes O(log n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
    least,
    lit,
    struct,
    when,
)

from rowferry.operators.lookup import Lookup, salted_join
from rowferry.operators.schema import TABLE_KEY, in_source
from rowferry.workspace import ScratchSpace, materialise

PATHS_PER_GROUP = 256

_PARENT_KEY = ["db_name", "parent"]


def get_dependency_edges(tables_df: DataFrame) -> DataFrame:
    """Return an edge from each replicated table to each existing parent, except self-references."""
    source_tables_df = tables_df.filter(in_source())
    parent = explode(array_distinct("key_usage.ref_table"))
    edges_df = source_tables_df.select(*TABLE_KEY, parent.alias("parent"))
    parent_lookup = Lookup(
        source_tables_df.select(*TABLE_KEY).toDF(*_PARENT_KEY), _PARENT_KEY
    )
    return parent_lookup.matching(edges_df.filter(col("parent") != col("table_name")))


def compute_load_levels(tables_df: DataFrame) -> DataFrame:
    """Compute each table's `load_level`: its highest parent's plus one, or null if a cycle blocks it.

    A table's level is the maximum of its lower bounds. Each bound is `steps` plus the level of its
    `parent`, or just `steps` if the parent is null. A table with at most one unresolved parent is
    substituted into its children's bounds. When an iteration resolves no new table, the rest are
    blocked by cycles. Steps double per iteration in a cycle, so they are capped above any valid level.
    """
    table_keys_df = tables_df.filter(in_source()).select(*TABLE_KEY)
    max_steps = table_keys_df.count() + 1
    with ScratchSpace(tables_df.sparkSession) as scratch:
        edges_df = scratch.table(get_dependency_edges(tables_df))
        bounds_df = edges_df.unionByName(
            table_keys_df, allowMissingColumns=True
        ).selectExpr("*", "1L AS steps")
        unresolved_count = None
        while True:
            summary_df = scratch.table(_summarise_bounds(bounds_df))
            previous_count, unresolved_count = (
                unresolved_count,
                summary_df.filter(col("parents") > 0).count(),
            )
            if unresolved_count in (0, previous_count):
                break
            bounds_df = scratch.table(
                _substitute_parent_bounds(bounds_df, summary_df, max_steps)
            )
        parent_counts_df = edges_df.groupBy(*TABLE_KEY).agg(
            count_distinct("parent").alias("direct")
        )
        is_blocked = col("parents") > 0
        levels_df = summary_df.join(parent_counts_df, TABLE_KEY, "left").select(
            *TABLE_KEY,
            coalesce("direct", lit(0)).cast("int").alias("parent_count"),
            when(~is_blocked, col("floor").cast("int")).alias("load_level"),
            is_blocked.alias("is_blocked"),
        )
        return materialise(levels_df)


def find_cascaded_tables(tables_df: DataFrame) -> DataFrame:
    """Pair each table with every other `emptied_table` its truncate cascades to, and the `distance`.

    Computes the transitive closure by path doubling: once all paths up to some distance are known,
    joining those at exactly that distance to all known paths covers twice the distance. The join
    is salted to spread the paths through a hub table across many tasks.
    """
    path_key = ["db_name", "table_name", "emptied_table"]
    children_df = (
        get_dependency_edges(tables_df)
        .select("db_name", "parent", "table_name")
        .toDF(*path_key)
    )
    min_distance = F.min("distance").alias("distance")
    with ScratchSpace(tables_df.sparkSession) as scratch:
        paths_df, depth = scratch.table(children_df.withColumn("distance", lit(1))), 1
        while not (frontier_df := paths_df.filter(col("distance") == depth)).isEmpty():
            incoming_df = frontier_df.withColumnRenamed("emptied_table", "via")
            outgoing_df = paths_df.toDF("db_name", "via", "emptied_table", "further")
            extended_df = (
                salted_join(
                    incoming_df, outgoing_df, ["db_name", "via"], PATHS_PER_GROUP
                )
                .filter(col("table_name") != col("emptied_table"))
                .select(*path_key, (col("further") + depth).alias("distance"))
            )
            paths_df = scratch.table(
                paths_df.union(extended_df).groupBy(*path_key).agg(min_distance)
            )
            depth *= 2
        return materialise(paths_df)


def _summarise_bounds(bounds_df: DataFrame) -> DataFrame:
    has_parent = col("parent").isNotNull()
    return bounds_df.groupBy(*TABLE_KEY).agg(
        count("parent").alias("parents"),
        F.max(when(~has_parent, col("steps"))).alias("floor"),
        F.max("parent").alias("onward"),
        F.max(when(has_parent, col("steps"))).alias("onward_steps"),
    )


def _substitute_parent_bounds(
    bounds_df: DataFrame, summary_df: DataFrame, max_steps: int
) -> DataFrame:
    substitutable_df = summary_df.filter(col("parents") <= 1).withColumnRenamed(
        "table_name", "parent"
    )
    steps = col("steps")
    is_substitutable = col("floor").isNotNull()
    floor_bound = struct(
        lit(None).cast("string").alias("parent"), (steps + col("floor")).alias("steps")
    )
    parent_bound = struct(
        when(is_substitutable, col("onward")).otherwise(col("parent")).alias("parent"),
        when(is_substitutable, steps + col("onward_steps"))
        .otherwise(steps)
        .alias("steps"),
    )
    return (
        Lookup(substitutable_df, _PARENT_KEY)
        .attach(bounds_df)
        .select(*TABLE_KEY, inline(array(floor_bound, parent_bound)))
        .dropna(subset="steps")
        .groupBy(*TABLE_KEY, "parent")
        .agg(least(F.max("steps"), lit(max_steps)).alias("steps"))
    )

"""Referential integrity jobs: detect and quarantine orphans, and extract consistent subsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from rowferry.frames import union_table_results, run_concurrently, union_all
from rowferry.jobs.forum import (
    BADGES,
    COMMENTS,
    FOREIGN_KEYS,
    LARGE_TABLES,
    LINKS,
    NULLABLE_FOREIGN_KEYS,
    POSTS,
    COMBINED_LOOKUPS,
    TABLES,
    USERS,
    VOTES,
    ForumSource,
    new_target,
)
from rowferry.operators.ancestry import find_nearest_marked_ancestor, with_ancestors
from rowferry.operators.constraints import count_orphans, flag_orphans
from rowferry.operators.copy import copy_without_orphans
from rowferry.operators.lookup import Lookup
from rowferry.operators.references import load_with_referential_integrity
from rowferry.workspace import materialise


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows for each foreign key after a load that did not enforce foreign keys."""
    return count_orphans(ForumSource(spark, data_dir).read_all(TABLES), FOREIGN_KEYS)


def quarantine_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the votes that have valid foreign keys, and return the quarantined orphans."""
    tables = ForumSource(spark, data_dir).read_all((VOTES, POSTS, USERS, "vote_types"))
    fk_checks = {
        "missing_post": ("post_id", tables[POSTS].select("id")),
        "missing_user": ("user_id", tables[USERS].select("id")),
        "missing_type": ("vote_type_id", tables["vote_types"].select("id")),
    }
    target = new_target(spark)
    quarantine = target.table("quarantined_votes")
    copy_without_orphans(tables[VOTES], fk_checks, target.table(VOTES), quarantine)
    return quarantine.read()


def restore_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate all nine tables, repairing foreign key violations, and return the repair log.

    A dangling reference is set to null if its column is nullable. Otherwise the row is quarantined.
    """
    tables = ForumSource(spark, data_dir).read_all(TABLES)
    target = new_target(spark)
    quarantine = new_target(spark)
    repair_log = target.table("repair_log")
    load_with_referential_integrity(
        tables, FOREIGN_KEYS, NULLABLE_FOREIGN_KEYS, target, quarantine, repair_log
    )
    return repair_log.read()


def find_cascading_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the posts to delete before enforcing foreign keys, with their comment and vote counts.

    A post is orphaned if its parent or author does not exist. This cascades to all its replies.
    """
    tables = ForumSource(spark, data_dir).read_all((POSTS, USERS, COMMENTS, VOTES))
    posts = tables[POSTS].select("id", "parent_id", "user_id")
    fk_checks = {
        "no_parent": ("parent_id", posts.select("id")),
        "no_author": ("user_id", tables[USERS].select("id")),
    }
    flagged = flag_orphans(posts, fk_checks).withColumn(
        "broken", expr("no_parent OR no_author")
    )
    orphans = find_nearest_marked_ancestor(flagged, "broken").withColumnRenamed(
        "marked_id", "broken_id"
    )
    orphan_lookup = Lookup(orphans.select("id"), ["id"])
    for name, count_col in ((COMMENTS, "comment_rows"), (VOTES, "vote_rows")):
        child_rows = orphan_lookup.matching(
            tables[name].select(col("post_id").alias("id"))
        )
        child_counts = child_rows.groupBy("id").agg(count("*").alias(count_col))
        orphans = orphans.join(child_counts, "id", "left").fillna(0, count_col)
    return orphans


def replicate_test_subset(
    spark: SparkSession, data_dir: str, sample_every: int = 20
) -> DataFrame:
    """Replicate a test subset of the posts (1 in 20 by default) with every row it references.

    Includes the seed posts' comments, votes and links, the linked posts, and the ancestors of all
    those posts at any depth. Users referenced by these rows are included along with their badges.
    """
    tables = ForumSource(spark, data_dir).read_all((*LARGE_TABLES, COMBINED_LOOKUPS))
    seed_ids = tables[POSTS].filter(col("id") % sample_every == 0).select("id")
    seed_lookup = Lookup(seed_ids.toDF("post_id"), ["post_id"])
    target = new_target(spark)

    def write_subsets(subsets: dict[str, DataFrame]) -> None:
        run_concurrently(
            spark, lambda name: target.table(name).replace(subsets[name]), subsets
        )

    def read_ids(name: str, column: str) -> DataFrame:
        return target.table(name).read().select(column).toDF("id")

    child_subsets = {
        name: seed_lookup.matching(tables[name]) for name in (COMMENTS, VOTES, LINKS)
    }
    write_subsets({**child_subsets, COMBINED_LOOKUPS: tables[COMBINED_LOOKUPS]})

    post_ids = with_ancestors(
        seed_ids.union(read_ids(LINKS, "related_post_id")), tables[POSTS]
    )
    write_subsets({POSTS: Lookup(post_ids, ["id"]).matching(tables[POSTS])})

    user_refs = union_all(
        read_ids(name, "user_id") for name in (POSTS, COMMENTS, VOTES)
    ).distinct()
    user_ids = materialise(user_refs.join(tables[USERS], "id", "left_semi"))
    write_subsets(
        {
            USERS: Lookup(user_ids, ["id"]).matching(tables[USERS]),
            BADGES: Lookup(user_ids.toDF("user_id"), ["user_id"]).matching(
                tables[BADGES]
            ),
        }
    )
    return union_table_results({name: read_ids(name, "id") for name in LARGE_TABLES})

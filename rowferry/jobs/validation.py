"""Jobs that validate source tables before a load and replicas after it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowferry.frames import union_table_results, for_each_table
from rowferry.jobs.forum import (
    BADGES,
    CATALOG_COLUMNS,
    CATALOG_TABLES,
    COMMENTS,
    DB_NAME,
    LARGE_TABLES,
    LINKS,
    POSTS,
    REPLICA,
    TABLES,
    USERS,
    VOTES,
    ForumSource,
    new_target,
)
from rowferry.operators import compare, constraints, profile
from rowferry.operators.identity import store_counters
from rowferry.operators.lookup import Lookup
from rowferry.operators.quality_gate import Rule, load_passing_tables
from rowferry.operators.schema import in_target
from rowferry.operators.statistics import compare_counts_to_statistics


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get exact row counts for posts and its replica, as a load does before export and after commit."""
    return profile.row_counts(ForumSource(spark, data_dir).read_all((POSTS, REPLICA)))


def count_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exact row counts for all nine tables with the catalog statistics."""
    forum = ForumSource(spark, data_dir)
    counts = profile.row_counts(forum.read_all(TABLES))
    return compare_counts_to_statistics(counts, forum.read(CATALOG_TABLES), DB_NAME)


def reseed_identity_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each table's next id, so that new rows cannot collide with copied ones.

    The optional history table is skipped if it does not exist in the source.
    """
    counters = new_target(spark).table("identity_counters")
    store_counters(
        ForumSource(spark, data_dir), (*TABLES, "forum_history"), "id", counters
    )
    return counters.read()


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null keys that would violate a primary key constraint."""
    keys = {REPLICA: ["id"], VOTES: ["post_id", "user_id", "vote_type_id"]}
    tables = ForumSource(spark, data_dir).read_all(keys)
    return union_table_results(
        {
            name: constraints.find_key_violations(tables[name], keys[name])
            for name in keys
        }
    )


def find_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows duplicated under a new id by a retried insert, which key checks cannot detect."""
    tables = ForumSource(spark, data_dir).read_all((COMMENTS, VOTES, BADGES, LINKS))
    return union_table_results(
        {name: compare.repeated_content(df, "id") for name, df in tables.items()}
    )


def check_column_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source values that violate the target's column constraints, ahead of a reload."""
    forum = ForumSource(spark, data_dir)
    return constraints.count_constraint_violations(
        forum.read_all(LARGE_TABLES), _read_target_columns(forum), "id"
    )


def widen_target_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the narrowest target column definitions that fit currently rejected source values."""
    forum = ForumSource(spark, data_dir)
    return constraints.widen_column_definitions(
        forum.read_all(LARGE_TABLES), _read_target_columns(forum)
    )


def load_with_quality_checks(
    spark: SparkSession, data_dir: str, max_failure_rate: float = 0.02
) -> DataFrame:
    """Run quality checks on posts, comments and votes, load passing tables and return the results.

    Bodies must not be blank, review states must be known and bounties must be positive. An edit
    must not precede its post's creation time, nor a comment or vote its post's creation date.
    """
    tables = ForumSource(spark, data_dir).read_all((POSTS, COMMENTS, VOTES))
    target = new_target(spark)
    created_date = col("created_at").cast("date")
    post_lookup = Lookup(
        tables[POSTS].select("id", created_date).toDF("post_id", "post_day"),
        ["post_id"],
    )
    has_body = col("body").rlike(r"[^ \t\r\n]")
    rules = [
        Rule(POSTS, "body_filled", has_body),
        Rule(
            POSTS, "state_known", col("review_state").isin("approved", "open", "held")
        ),
        Rule(POSTS, "edit_order", col("modified_at") >= col("created_at")),
        Rule(COMMENTS, "body_filled", has_body),
        Rule(
            COMMENTS, "after_post", created_date >= col("post_day"), parent=post_lookup
        ),
        Rule(VOTES, "bounty_positive", col("bounty") > 0),
        Rule(VOTES, "after_post", created_date >= col("post_day"), parent=post_lookup),
    ]
    results = target.table("rule_results")
    load_passing_tables(tables, rules, target, results, allowed_share=max_failure_rate)
    return results.read()


def top_users_by_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by reputation to spot-check a loaded table."""
    users = (
        ForumSource(spark, data_dir)
        .read(USERS)
        .select("id", "display_name", "reputation")
    )
    return profile.get_top_rows(users, "reputation", "id")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the large tables: nulls, distinct values, ranges and text lengths."""
    tables = ForumSource(spark, data_dir).read_all(LARGE_TABLES)
    return for_each_table(
        spark, lambda name: profile.profile_columns(tables[name]), tables
    )


def measure_normalisation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what normalisation would change in each column compared with a lossless copy."""
    tables = ForumSource(spark, data_dir).read_all(LARGE_TABLES)
    return union_table_results(
        {
            name: profile.count_normalisation_changes(df, "id")
            for name, df in tables.items()
        }
    )


def verify_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run post-load checks on the replica: row counts, keys, columns and top ten rows by score."""
    forum = ForumSource(spark, data_dir)
    return compare.checklist(
        forum.read(POSTS), forum.read(REPLICA), "id", rank_by="score"
    )


def replica_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the replica's missing, extra, duplicate and changed ids, with the columns that differ."""
    return compare.row_differences(*_read_posts_and_replica(spark, data_dir), "id")


def compare_range_checksums(
    spark: SparkSession, data_dir: str, keys_per_block: int = 100
) -> DataFrame:
    """Locate replica mismatches with a checksum per key block, without shuffling long text."""
    source_and_replica = _read_posts_and_replica(spark, data_dir)
    return compare.compare_checksums(
        *(
            compare.block_checksums(df, "id", keys_per_block)
            for df in source_and_replica
        )
    )


def verify_replica_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the replica's mismatch rate from a 10% sample of ids, as a routine check."""
    return compare.sampled_fault_rate(*_read_posts_and_replica(spark, data_dir), "id")


def find_missing_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the rows missing from the replica into the fewest key ranges to recopy."""
    forum = ForumSource(spark, data_dir)
    return compare.missing_runs(forum.read(POSTS), forum.read(REPLICA), "id")


def _read_target_columns(forum: ForumSource) -> DataFrame:
    return forum.read(CATALOG_COLUMNS).filter(in_target() & (col("db_name") == DB_NAME))


def _read_posts_and_replica(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return compare.as_loaded(
        *ForumSource(spark, data_dir).read_all((POSTS, REPLICA)).values()
    )

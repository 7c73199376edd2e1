"""Jobs that keep a replica in sync without a full reload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from rowferry.jobs.forum import (
    COMMENT_LAYOUT,
    COMMENTS,
    STAGED_FILES,
    POSTS,
    REPLICA,
    TRACKED_USER_COLUMNS,
    USER_CHANGES,
    USERS,
    ForumSource,
    new_target,
    seed_table,
)
from rowferry.operators import changes, merge
from rowferry.operators.compaction import TARGET_FILE_BYTES, compact
from rowferry.operators.deliveries import upsert_sound_files
from rowferry.operators.project import align_to_schema, normalise
from rowferry.sources.parquet import SLICE_LABEL, ParquetTable


def dedupe_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the replica, keeping each post's latest version, so a primary key can be added."""
    table = new_target(spark).table(POSTS)
    merge.deduplicate(
        ForumSource(spark, data_dir).read(REPLICA), table, "id", version="modified_at"
    )
    return table.read()


def repair_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the replica with its source by inserting, updating and deleting rows."""
    posts, table = _prepare_posts_and_replica(spark, data_dir)
    return merge.with_merge_actions(table, merge.repair(table, posts, "id"), "id")


def recopy_mismatched_blocks(
    spark: SparkSession, data_dir: str, keys_per_block: int = 100
) -> DataFrame:
    """Repair the replica by recopying only the key blocks whose checksums differ."""
    posts, table = _prepare_posts_and_replica(spark, data_dir)
    merge.recopy_blocks(table, posts, "id", keys_per_block)
    return table.read()


def incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the posts created or modified since the replica's watermark."""
    posts, table = _prepare_posts_and_replica(spark, data_dir)
    actions = merge.sync_since_watermark(
        table, posts, "id", ["created_at", "modified_at"]
    )
    return merge.with_merge_actions(table, actions, "id")


def compact_replica(
    spark: SparkSession,
    data_dir: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
    num_appends: int = 12,
) -> DataFrame:
    """Compact the small files left by a replica's appends and merges, without changing its data.

    The replica is written in `num_appends` commits. One merge then removes deleted posts and
    another upserts modified ones. Files made obsolete by compaction are listed for a retention job.
    """
    posts, replica = ForumSource(spark, data_dir).read_all((POSTS, REPLICA)).values()
    target = new_target(spark)
    table = target.table(POSTS)
    batched_replica = replica.withColumn(
        SLICE_LABEL, pmod(F.hash("id"), lit(num_appends))
    )
    staged_batches = table.stage(
        batched_replica, [SLICE_LABEL], partition_by=SLICE_LABEL
    )
    for batch_id in range(num_appends):
        table.commit_added(staged_batches.partition(batch_id), appends=batch_id + 1)
    merge.delete_missing_from_source(table, posts, "id")
    modified_posts = posts.filter(col("modified_at").isNotNull())
    merge.upsert(table, normalise(align_to_schema(modified_posts, table.schema)), "id")

    compact(target.table(POSTS), target_file_bytes)
    target.table("retired_files").replace(table.unused_files())
    return table.read()


def append_with_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append posts above the replica's maximum id, adding the source's new column to its schema."""
    posts, table = _prepare_posts_and_replica(spark, data_dir)
    previous_max_id = merge.append_new_rows(table, posts, "id")
    is_appended = lit(True) if previous_max_id is None else col("id") > previous_max_id
    return table.read().withColumn("is_appended", is_appended)


def upsert_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged files into the loaded comments, keeping the latest version of each id."""
    forum = ForumSource(spark, data_dir)
    target = new_target(spark)
    table = seed_table(target, COMMENTS, normalise(forum.read(COMMENTS)))
    rejected_files = target.table("rejected_files")
    actions = upsert_sound_files(
        forum.read(STAGED_FILES), COMMENT_LAYOUT, table, rejected_files, "id"
    )
    return merge.with_merge_actions(table, actions, "id")


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the users snapshot from a CDC feed that contains late and duplicate events."""
    forum = ForumSource(spark, data_dir)
    table = new_target(spark).table(USERS)
    snapshot = forum.read(USERS).select("id", *TRACKED_USER_COLUMNS)
    changes.store_snapshot(table, snapshot, keep_deleted=False)
    changes.merge_changes(
        table, forum.read(USER_CHANGES).withColumnRenamed("user_id", "id"), "id"
    )
    return table.read()


def build_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 user history, with validity periods, from the snapshot and the CDC feed."""
    forum = ForumSource(spark, data_dir)
    table = new_target(spark).table("user_history")
    snapshot = forum.read(USERS).withColumnRenamed("id", "user_id")
    feed = forum.read(USER_CHANGES)
    history = changes.build_version_history(
        snapshot, feed, "user_id", TRACKED_USER_COLUMNS, "created_at"
    )
    table.replace(history)
    return table.read()


def _prepare_posts_and_replica(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ParquetTable]:
    posts, replica = ForumSource(spark, data_dir).read_all((POSTS, REPLICA)).values()
    return posts, seed_table(new_target(spark), POSTS, replica)

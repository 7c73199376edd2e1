"""Streaming jobs, each replaying a full table in micro-batches with a stop and a restart."""

from pyspark.sql import DataFrame, SparkSession

from rowferry.jobs.forum import (
    COMMENT_LAYOUT,
    COMMENTS,
    STAGED_FILES,
    POST_RANGES,
    POSTS,
    REPLICA,
    TRACKED_USER_COLUMNS,
    USER_CHANGES,
    USERS,
    VOTES,
    ForumSource,
    new_target,
)
from rowferry.operators.changes import store_snapshot
from rowferry.operators.project import normalise
from rowferry.operators.ranges import compute_balanced_ranges
from rowferry.streaming.monitors import track_lag, track_progress
from rowferry.streaming.replicate import append_rows, load_deliveries, merge_feed
from rowferry.streaming.running import replay_as_stream
from rowferry.workspace import new_folder


def stream_replicate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the append-only votes table with exactly-once semantics across a restart."""
    table = new_target(spark).table(VOTES)
    replay_as_stream(
        ForumSource(spark, data_dir).read(VOTES),
        new_folder(spark, "stream"),
        lambda votes: append_rows(normalise(votes), table, identity="id"),
    )
    return table.read()


def stream_load_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files as they arrive; a valid redelivery replaces the file's earlier rows."""
    target = new_target(spark)
    table, accepted_files, rejected_files = map(
        target.table, (COMMENTS, "accepted_files", "rejected_files")
    )
    replay_as_stream(
        ForumSource(spark, data_dir).read(STAGED_FILES),
        new_folder(spark, "stream"),
        lambda staged_files: load_deliveries(
            staged_files, COMMENT_LAYOUT, table, accepted_files, rejected_files
        ),
    )
    return table.read()


def stream_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a streaming CDC feed to users without letting late changes overwrite newer ones."""
    forum = ForumSource(spark, data_dir)
    table = new_target(spark).table(USERS)
    store_snapshot(
        table, forum.read(USERS).select("id", *TRACKED_USER_COLUMNS), keep_deleted=True
    )
    replay_as_stream(
        forum.read(USER_CHANGES),
        new_folder(spark, "stream"),
        lambda feed: merge_feed(feed.withColumnRenamed("user_id", "id"), table, "id"),
    )
    return table.read()


def stream_replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor a CDC feed's hourly volume and capture lag, and alert when it falls behind."""
    metrics = new_target(spark).table("replication_lag")
    replay_as_stream(
        ForumSource(spark, data_dir).read(USER_CHANGES),
        new_folder(spark, "stream"),
        lambda feed: track_lag(feed, metrics),
    )
    return metrics.read().select(
        "hour_start",
        "changes",
        "late_changes",
        "mean_lag_seconds",
        "max_lag_seconds",
        "alert",
    )


def stream_load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the percentage of posts loaded per planned key range as rows arrive."""
    forum = ForumSource(spark, data_dir)
    progress = new_target(spark).table("load_progress")
    posts = forum.read(POSTS)
    key_ranges = compute_balanced_ranges(posts, "id", POST_RANGES)
    replay_as_stream(
        forum.read(REPLICA).select("id"),
        new_folder(spark, "stream"),
        lambda loaded_ids: track_progress(
            loaded_ids, posts, "id", key_ranges, progress
        ),
    )
    return progress.read()

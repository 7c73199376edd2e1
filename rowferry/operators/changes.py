"""Merge a change data capture (CDC) feed into a table, or build SCD Type 2 history from it.

A feed has the table's key and value columns, plus `change_seq` (the order of changes) and `op`.
Changes may arrive out of order, and rows with the same `change_seq` are duplicates.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from rowferry.functions.names import column
from rowferry.operators.key_order import estimate_split_points, with_bucket
from rowferry.operators.lookup import Lookup
from rowferry.operators.merge import rewrite_keys
from rowferry.sources.parquet import ParquetTable
from rowferry.workspace import cached, materialise

DELETE_OP = "D"
SEQUENCE_COLUMN = "last_change_seq"
DELETED_COLUMN = "is_deleted"


def store_snapshot(
    table: ParquetTable, snapshot: DataFrame, keep_deleted: bool
) -> None:
    """Initialise a table from a snapshot so that changes can be merged into it.

    With `keep_deleted`, a deleted row is retained as a tombstone, so that an older update arriving
    in a later merge cannot restore it.
    """
    if keep_deleted:
        snapshot = snapshot.withColumn(DELETED_COLUMN, lit(False))
    table.replace(
        snapshot.withColumn(SEQUENCE_COLUMN, lit(None).cast("bigint")), recreate=True
    )


def merge_changes(table: ParquetTable, feed: DataFrame, key: str, **facts: Any) -> None:
    """Apply the latest change for each key, unless the table already has a newer one."""
    column_names = table.schema.names
    is_delete = col("op") == DELETE_OP
    value_columns = (
        name
        for name in column_names
        if name not in (key, DELETED_COLUMN, SEQUENCE_COLUMN)
    )
    change_rows = feed.select(
        column(key),
        *(when(~is_delete, column(name)).alias(name) for name in value_columns),
        is_delete.alias(DELETED_COLUMN),
        col("change_seq").alias(SEQUENCE_COLUMN),
    )
    high_watermark = greatest(
        F.max(SEQUENCE_COLUMN), lit(table.facts.get(SEQUENCE_COLUMN)).cast("bigint")
    )
    with cached(_get_latest_records(change_rows, key)) as changes:

        def apply_changes(existing: DataFrame) -> DataFrame:
            merged = _get_latest_records(
                existing.unionByName(changes, allowMissingColumns=True), key
            )
            return (
                merged
                if DELETED_COLUMN in column_names
                else merged.filter(~col(DELETED_COLUMN).eqNullSafe(True))
            )

        facts[SEQUENCE_COLUMN] = changes.agg(high_watermark).first()[0]
        rewrite_keys(
            table, Lookup(changes.select(column(key)), [key]), apply_changes, **facts
        )


def build_version_history(
    snapshot: DataFrame,
    feed: DataFrame,
    key: str,
    value_columns: Sequence[str],
    valid_from_column: str,
) -> DataFrame:
    """Return each key's versions with `version_no`, `valid_from`, `valid_to` and `is_current`.

    A snapshot row is valid from its `valid_from_column`, and a change from its `committed_at`.
    No-op changes are ignored; a delete closes a version without opening a new one.

    The feed may be heavily skewed, so no window spans all of a key's events. The feed is split into
    segments by `change_seq` and each key is windowed within a segment. A second window over one
    summary row per segment carries state, version count and next change across the boundaries.
    """
    state = struct(*(column(name) for name in value_columns))
    snapshot_events = snapshot.select(
        column(key).alias("key"),
        lit(None).cast("bigint").alias("change_seq"),
        state.alias("state"),
        column(valid_from_column).alias("at"),
        lit(-1).alias("stretch"),
    )
    changes = feed.select(
        column(key).alias("key"),
        "change_seq",
        when(col("op") != DELETE_OP, state).alias("state"),
        col("committed_at").alias("at"),
    ).distinct()
    splits = estimate_split_points(feed, "change_seq")
    events = snapshot_events.unionByName(
        with_bucket(changes, "change_seq", splits, "stretch")
    )
    events = materialise(_find_changes_within_segments(events))
    opens_version = col("state").isNotNull() & (col("is_inner") | col("first_changes"))
    valid_to = coalesce("next_inner_at", "next_outer_at")
    return (
        events.join(_resolve_segment_boundaries(events), ["key", "stretch"])
        .filter(opens_version)
        .select(
            col("key").alias(key),
            (col("opened_outside") + col("opened_inside"))
            .cast("int")
            .alias("version_no"),
            "state.*",
            col("at").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def _get_latest_records(df: DataFrame, key: str) -> DataFrame:
    """Return the row with the highest sequence number per key; null (a snapshot row) is lowest."""
    payload = struct(*(column(name) for name in df.columns if name != key))
    latest = max_by(payload, struct(SEQUENCE_COLUMN)).alias("__newest")
    return df.groupBy(column(key)).agg(latest).select(column(key), "__newest.*")


def _find_changes_within_segments(events: DataFrame) -> DataFrame:
    """Return the first event and all subsequent state changes for each key and segment.

    The first event is always kept, because the state that precedes it is not known yet.
    """
    segment_window = Window.partitionBy("key", "stretch").orderBy("change_seq")
    state_changed = ~col("state").eqNullSafe(lag("state").over(segment_window))
    opens_inner_version = col("is_inner") & col("state").isNotNull()
    return (
        events.withColumns(
            {
                "is_inner": row_number().over(segment_window) > 1,
                "differs": state_changed,
            }
        )
        .filter(~col("is_inner") | col("differs"))
        .withColumns(
            {
                "opened_inside": count_if(opens_inner_version).over(segment_window),
                "next_inner_at": lead("at").over(segment_window),
            }
        )
    )


def _resolve_segment_boundaries(events: DataFrame) -> DataFrame:
    """Compute the values that depend on other segments, for each key and segment.

    These are whether the segment's first event changes the state, the version number offset, and
    the time of the next change in a later segment.
    """

    def first_event_value(name: str) -> Column:
        return F.max(when(~col("is_inner"), col(name)))

    summaries = events.groupBy("key", "stretch").agg(
        first_event_value("state").alias("first_state"),
        first_event_value("at").alias("first_at"),
        first_event_value("next_inner_at").alias("inner_at"),
        F.max(when(col("next_inner_at").isNull(), col("state"))).alias("last_state"),
        F.max("opened_inside").alias("inner_versions"),
    )
    key_window = Window.partitionBy("key").orderBy("stretch")
    lookahead_window = Window.partitionBy("key").orderBy(desc("stretch"))
    lookahead_window = lookahead_window.rowsBetween(Window.unboundedPreceding, -1)
    first_changes_state = ~col("first_state").eqNullSafe(
        lag("last_state").over(key_window)
    )
    first_opens_version = (col("first_changes") & col("first_state").isNotNull()).cast(
        "int"
    )
    cumulative_versions = F.sum(first_opens_version + col("inner_versions")).over(
        key_window
    )
    changed_at = when(col("first_changes"), col("first_at")).otherwise(col("inner_at"))
    return summaries.withColumn("first_changes", first_changes_state).select(
        "key",
        "stretch",
        "first_changes",
        (cumulative_versions - col("inner_versions")).alias("opened_outside"),
        last(changed_at, ignorenulls=True)
        .over(lookahead_window)
        .alias("next_outer_at"),
    )

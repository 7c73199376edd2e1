"""Read-only previews of each scan and transformation step in a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import BooleanType, StringType

from rowferry.functions.csv_encode import csv_record
from rowferry.functions.values import TIMESTAMP_TYPES
from rowferry.jobs.forum import (
    BADGES,
    COMMENTS,
    POSTS,
    REPLICA,
    USERS,
    VOTES,
    ForumSource,
)
from rowferry.operators import project
from rowferry.operators.chunks import CHUNK_ROWS
from rowferry.operators.key_order import KeyOrder
from rowferry.operators.ranges import compute_balanced_ranges


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all badges using the discovered, quoted column list, as a full-table copy does."""
    badges = ForumSource(spark, data_dir).read(BADGES)
    return project.select_columns(badges, badges.columns)


def scan_key_range(
    spark: SparkSession, data_dir: str, number: int = 2, of: int = 4
) -> DataFrame:
    """Read one balanced key range of comments with inclusive bounds, as a single copy task does."""
    comments = ForumSource(spark, data_dir).read(COMMENTS)
    key_ranges = compute_balanced_ranges(comments, "id", of)
    if number > len(key_ranges):
        return comments.filter(lit(False))
    key_range = key_ranges[number - 1]
    return project.scan_key_range(
        comments, comments.columns, "id", key_range.min_id, key_range.max_id
    )


def scan_offset_page(
    spark: SparkSession, data_dir: str, page_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Read the page starting halfway through votes, ordered by id for deterministic pagination."""
    key_order = KeyOrder(ForumSource(spark, data_dir).read(VOTES), "id")
    offset = key_order.total // 2
    return key_order.between(offset, offset + page_rows, "row_offset")


def align_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview posts aligned to the existing replica's schema, as a refresh would load them."""
    forum = ForumSource(spark, data_dir)
    return project.align_to_schema(forum.read(POSTS), forum.read(REPLICA).schema)


def empty_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview posts with only empty strings converted to null; whitespace-only strings are kept."""
    return project.normalise(ForumSource(spark, data_dir).read(POSTS), only=StringType)


def truncate_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview posts with only timestamp normalisation applied, which drops fractional seconds."""
    return project.normalise(
        ForumSource(spark, data_dir).read(POSTS), only=TIMESTAMP_TYPES
    )


def encode_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview comments with booleans encoded as `t` and `f` for a bulk loader."""
    return project.stringify(
        ForumSource(spark, data_dir).read(COMMENTS), only=BooleanType
    )


def stringify_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview users with every column except `id` formatted as a string for a bulk loader."""
    return project.stringify(ForumSource(spark, data_dir).read(USERS), keep=["id"])


def encode_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the CSV record that an export would write for each comment."""
    comments = ForumSource(spark, data_dir).read(COMMENTS)
    return comments.select("id", csv_record(comments.schema).alias("record"))

"""The forum database: its tables, their keys and relationships, and the layout of its CSV files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, translate
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from rowferry.frames import run_concurrently
from rowferry.functions.csv_decode import RecordLayout
from rowferry.operators.constraints import ForeignKey
from rowferry.plans.preflight import TableSpec
from rowferry.sources.parquet import (
    SLICE_LABEL,
    ParquetFiles,
    ParquetSource,
    ParquetTable,
    ParquetTarget,
)
from rowferry.sources.tables import SourceTable
from rowferry.workspace import new_folder

USERS = "forum_users"
POSTS = "forum_posts"
COMMENTS = "forum_comments"
VOTES = "forum_votes"
BADGES = "forum_badges"
LINKS = "forum_links"
LARGE_TABLES = (USERS, POSTS, COMMENTS, VOTES, BADGES, LINKS)
LOOKUPS = ("vote_types", "post_types", "link_types")
TABLES = (*LARGE_TABLES, *LOOKUPS)

COMBINED_LOOKUPS = "forum_lookups"
REPLICA = "replica_posts"
STAGED_FILES = "staged_files"
USER_CHANGES = "user_changes"
CATALOG_COLUMNS = "catalog_columns"
CATALOG_TABLES = "catalog_tables"

DB_NAME = "forum"
POST_RANGES = 4
TRACKED_USER_COLUMNS = ("display_name", "reputation", "location")

_REQUIRED_COLUMNS = {
    USERS: ("display_name", "reputation", "trust_level", "created_at"),
    POSTS: ("post_type_id", "body", "score", "view_count", "created_at"),
    COMMENTS: ("post_id", "body", "created_at"),
    VOTES: ("post_id", "vote_type_id", "created_at"),
    BADGES: ("user_id", "name", "created_at"),
    LINKS: ("post_id", "related_post_id", "link_type_id", "created_at"),
    **dict.fromkeys(LOOKUPS, ("name",)),
}
SPECS = {
    name: TableSpec(
        name, ("id",), "id", required, ranges=POST_RANGES if name == POSTS else 1
    )
    for name, required in _REQUIRED_COLUMNS.items()
}

LOAD_LEVELS = (LOOKUPS, (USERS,), (BADGES, POSTS), (LINKS, COMMENTS, VOTES))

FOREIGN_KEYS = (
    ForeignKey(POSTS, "user_id", USERS),
    ForeignKey(POSTS, "parent_id", POSTS),
    ForeignKey(POSTS, "post_type_id", "post_types"),
    ForeignKey(COMMENTS, "user_id", USERS),
    ForeignKey(COMMENTS, "post_id", POSTS),
    ForeignKey(VOTES, "user_id", USERS),
    ForeignKey(VOTES, "post_id", POSTS),
    ForeignKey(VOTES, "vote_type_id", "vote_types"),
    ForeignKey(BADGES, "user_id", USERS),
    ForeignKey(LINKS, "post_id", POSTS),
    ForeignKey(LINKS, "related_post_id", POSTS),
    ForeignKey(LINKS, "link_type_id", "link_types"),
)
NULLABLE_FOREIGN_KEYS = tuple(
    key
    for key in FOREIGN_KEYS
    if key.child_column not in _REQUIRED_COLUMNS[key.child_table]
)

COMMENT_LAYOUT = RecordLayout(
    schema=StructType()
    .add("id", LongType())
    .add("post_id", LongType())
    .add("user_id", LongType())
    .add("score", IntegerType())
    .add("body", StringType())
    .add("is_flagged", BooleanType())
    .add("created_at", TimestampNTZType()),
    required=("id", "post_id", "created_at"),
    max_lengths={"body": 700},
)


class ForumSource(ParquetSource):
    """Parquet source for the forum database, whose three lookup tables share one file."""

    def table(self, name: str) -> SourceTable:
        if name in LOOKUPS:
            return _LookupTable(
                self.spark, f"{self.folder}/{COMBINED_LOOKUPS}.parquet", name
            )
        return super().table(name)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        names = list(names)
        return dict(
            zip(names, run_concurrently(self.spark, self.read, names), strict=True)
        )


class _LookupTable(ParquetFiles):
    def __init__(self, spark: SparkSession, path: str, kind: str):
        super().__init__(spark, path)
        self._kind = kind

    def read(self) -> DataFrame:
        return super().read().filter(col("kind") == self._kind).select("id", "name")


def new_target(spark: SparkSession) -> ParquetTarget:
    """Create an empty target in the shared workspace."""
    return ParquetTarget(spark, new_folder(spark, "target"))


def seed_table(target: ParquetTarget, name: str, df: DataFrame) -> ParquetTable:
    """Initialise a target table with the rows of `df` and return it."""
    table = target.table(name)
    table.replace(df)
    return table


def with_partition_num(table: ParquetTable) -> DataFrame:
    """Read a range-partitioned copy, adding each row's range number as `partition_num`."""
    return table.read(SLICE_LABEL).withColumnRenamed(SLICE_LABEL, "partition_num")


def with_avatar_as_hex(users: DataFrame) -> DataFrame:
    """Replace the binary `avatar` column with `avatar_hex` so that any client can display it."""
    avatar_hex = translate(F.hex("avatar"), "ABCDEF", "abcdef")
    return users.withColumn("avatar", avatar_hex).withColumnRenamed(
        "avatar", "avatar_hex"
    )

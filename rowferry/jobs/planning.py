"""Jobs for key range planning, load size estimation and table growth forecasting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, octet_length

from rowferry.frames import union_table_results, for_each_table, create_small_df
from rowferry.jobs.forum import (
    BADGES,
    COMMENTS,
    LARGE_TABLES,
    LINKS,
    POST_RANGES,
    POSTS,
    VOTES,
    ForumSource,
)
from rowferry.operators import growth, profile, ranges

_ACTIVITY_TABLES = (POSTS, COMMENTS, VOTES, BADGES, LINKS)


def plan_balanced_key_ranges(
    spark: SparkSession, data_dir: str, num_ranges: int = 4
) -> DataFrame:
    """Split each large table into key ranges of equal row count, regardless of id distribution."""
    forum = ForumSource(spark, data_dir)

    def plan_table_ranges(name: str) -> DataFrame:
        key_ranges = ranges.compute_balanced_ranges(forum.read(name), "id", num_ranges)
        return create_small_df(spark, key_ranges, ranges.KEY_RANGE_SCHEMA)

    return for_each_table(spark, plan_table_ranges, LARGE_TABLES)


def plan_byte_balanced_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split posts into key ranges of equal text size, since bytes dominate their load time."""
    weight = octet_length(concat_ws("", "title", "body", "tags")).cast("bigint") + 1
    posts = ForumSource(spark, data_dir).read(POSTS)
    return ranges.compute_weighted_ranges(posts, "id", weight, POST_RANGES)


def plan_approx_key_ranges(
    spark: SparkSession, data_dir: str, num_ranges: int = 16
) -> DataFrame:
    """Plan approximately balanced key ranges for votes, avoiding the cost of ranking rows."""
    return ranges.compute_approximate_ranges(
        ForumSource(spark, data_dir).read(VOTES), "id", num_ranges
    )


def estimate_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each key column to help choose split columns and indexes."""

    def estimate_cardinality(df: DataFrame) -> DataFrame:
        keys = [name for name in df.columns if name == "id" or name.endswith("_id")]
        return profile.estimate_distinct(df, keys)

    tables = ForumSource(spark, data_dir).read_all(LARGE_TABLES)
    return union_table_results(
        {name: estimate_cardinality(df) for name, df in tables.items()}
    )


def find_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot foreign key values that would skew a range-based copy or an integrity check."""
    keys = {
        VOTES: ("post_id", "user_id"),
        COMMENTS: ("post_id", "user_id"),
        POSTS: ("user_id",),
    }
    tables = ForumSource(spark, data_dir).read_all(keys)
    return union_table_results(
        {name: profile.hot_keys(df, keys[name]) for name, df in tables.items()}
    )


def report_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a load's row count and CSV byte size per table, or per key range for posts."""
    tables = ForumSource(spark, data_dir).read_all(_ACTIVITY_TABLES)
    upper_bounds = [
        key_range.max_id
        for key_range in ranges.compute_balanced_ranges(
            tables[POSTS], "id", POST_RANGES
        )
    ]
    partition_exprs = {
        **dict.fromkeys(tables, lit(1)),
        POSTS: ranges.range_number("id", upper_bounds),
    }
    return union_table_results(
        {
            name: profile.measure_csv_partitions(df, partition_exprs[name])
            for name, df in tables.items()
        }
    )


def estimate_staging_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an export's staging space and typical record sizes, for sizing chunks and disks."""
    tables = ForumSource(spark, data_dir).read_all(_ACTIVITY_TABLES)
    return union_table_results(
        {name: profile.measure_staging_size(df) for name, df in tables.items()}
    )


def forecast_table_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each table's size for a year to keep expected counts and chunk plans up to date."""
    tables = ForumSource(spark, data_dir).read_all(LARGE_TABLES)
    return growth.forecast_growth(growth.get_arrivals(tables, "created_at"))


def detect_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recent daily volumes to a baseline and flag likely missing or duplicate loads."""
    tables = ForumSource(spark, data_dir).read_all((VOTES, COMMENTS, POSTS))
    return growth.volume_alerts(growth.get_arrivals(tables, "created_at"))

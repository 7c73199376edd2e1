"""Balanced range partitioning of a table, regardless of its key distribution."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import IntegralType

from rowferry.frames import ceil_div, create_small_df
from rowferry.functions.names import column, quote_spark_identifier
from rowferry.operators.key_order import BUCKET_ROWS, KeyOrder, count_bounds_below
from rowferry.workspace import materialise


class KeyRange(NamedTuple):
    """A range partition of a table, with inclusive key bounds."""

    partition_num: int
    min_id: int
    max_id: int
    row_count: int


KEY_RANGE_SCHEMA = "partition_num int, min_id bigint, max_id bigint, row_count bigint"


def compute_balanced_ranges(df: DataFrame, key: str, num_ranges: int) -> list[KeyRange]:
    """Split the non-null keys like `ntile(num_ranges)`, with no task sorting more than a bucket.

    Remainder rows go to the first ranges, and fewer ranges are returned if there are too few rows.
    Duplicate keys can make adjacent ranges share a bound; `range_number` still assigns each row to
    exactly one range.
    """
    if num_ranges < 1:
        raise ValueError("a table needs at least one range")
    keys_df = df.select(column(key)).filter(column(key).isNotNull())
    row_count = keys_df.count()
    if (
        isinstance(keys_df.schema[0].dataType, IntegralType)
        and row_count <= BUCKET_ROWS
    ):
        return _compute_single_bucket_ranges(keys_df.toDF("key"), num_ranges)
    key_order = KeyOrder(keys_df, key, row_count=row_count)
    base_size, remainder = divmod(key_order.total, num_ranges)
    sizes = [
        base_size + (i < remainder) for i in range(min(num_ranges, key_order.total))
    ]
    end_offsets = list(accumulate(sizes))
    start_offsets = [end - size for end, size in zip(end_offsets, sizes, strict=True)]
    bounds = key_order.keys_at(start_offsets + [end - 1 for end in end_offsets])
    ranges = zip(bounds[: len(sizes)], bounds[len(sizes) :], sizes, strict=True)
    return [
        KeyRange(partition_num, *values)
        for partition_num, values in enumerate(ranges, 1)
    ]


def range_number(key: str, upper_bounds: Sequence[int]) -> Column:
    """Return the 1-based number of the first range whose upper bound is at least the row's key.

    Null keys go to the first range, and keys above every bound go to the last.
    """
    return count_bounds_below(quote_spark_identifier(key), upper_bounds[:-1]) + 1


def compute_weighted_ranges(
    df: DataFrame, key: str, weight: Column, num_ranges: int
) -> DataFrame:
    """Split a unique key into ranges balanced by a positive weight, such as text bytes.

    Each row is assigned by the cumulative weight of all preceding rows, so a very large weight
    can cause a range number to be skipped.
    """
    # Computing weights may read long strings, so materialise them once for all later passes.
    weighted_df = materialise(
        df.select(column(key).alias("key"), weight.alias("weight"))
    )
    key_order = KeyOrder(weighted_df, "key", "weight")
    end_offsets = [
        ceil_div(i * key_order.total, num_ranges) - 1 for i in range(1, num_ranges + 1)
    ]
    upper_bounds = key_order.keys_at(end_offsets if key_order.total else [])
    return weighted_df.groupBy(
        range_number("key", upper_bounds).alias("partition_num")
    ).agg(
        F.min("key").alias("min_id"),
        F.max("key").alias("max_id"),
        count("*").alias("row_count"),
        F.sum("weight").alias("weight"),
    )


def compute_approximate_ranges(
    df: DataFrame, key: str, num_ranges: int, relative_error: float = 0.001
) -> DataFrame:
    """Split a unique key into exactly `num_ranges` near-equal ranges using approximate quantiles.

    Each `upper_id` is within `relative_error` of its ideal rank and each `row_count` is exact.
    One counting pass validates the quantile sketch, which cannot distinguish adjacent keys beyond
    2**53. Falls back to exact bounds if validation fails.
    """
    keys_df = df.select(column(key).alias("key")).dropna()
    probabilities = [i / num_ranges for i in range(1, num_ranges + 1)]
    approx_bounds = keys_df.approxQuantile("key", probabilities, relative_error / 4)
    ranges = _measured(keys_df, [int(bound) for bound in approx_bounds])
    ranks = list(accumulate(row_count for _, _, row_count in ranges))
    total_rows = ranks[-1] if ranks else 0
    rank_errors = [abs(rank - p * total_rows) for rank, p in zip(ranks, probabilities)]
    if 0 in ranks or max(rank_errors, default=0) > relative_error * total_rows + 1:
        end_offsets = [
            ceil_div(i * total_rows, num_ranges) - 1 for i in range(1, num_ranges + 1)
        ]
        ranges = _measured(keys_df, KeyOrder(keys_df, "key").keys_at(end_offsets))
    return create_small_df(
        df.sparkSession, ranges, "partition_num int, upper_id bigint, row_count bigint"
    )


def _compute_single_bucket_ranges(
    keys_df: DataFrame, num_ranges: int
) -> list[KeyRange]:
    ntile_df = keys_df.coalesce(1).selectExpr(
        "key", f"ntile({num_ranges:d}) OVER (ORDER BY key) AS tile"
    )
    ranges_df = ntile_df.groupBy("tile").agg(F.min("key"), F.max("key"), count("*"))
    return sorted(KeyRange(*row) for row in ranges_df.collect())


def _measured(
    keys_df: DataFrame, upper_bounds: Sequence[int]
) -> list[tuple[int, int | None, int]]:
    """Return the partition number, maximum key and row count of each range.

    An empty range reuses the previous range's maximum key.
    """
    stats_df = keys_df.groupBy(range_number("key", upper_bounds)).agg(
        F.max("key"), count("*")
    )
    range_stats = {
        partition_num: (max_key, row_count)
        for partition_num, max_key, row_count in stats_df.collect()
    }
    ranges, max_key = [], None
    for partition_num in range(1, len(upper_bounds) + 1):
        max_key, row_count = range_stats.get(partition_num, (max_key, 0))
        ranges.append((partition_num, max_key, row_count))
    return ranges

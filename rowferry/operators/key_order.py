"""Exact row positions in key order without a single-partition sort.

A small sample splits the keys into ordered buckets, and one aggregation counts each bucket. A
row's position is the total size of the preceding buckets plus its offset within its own, so only
the buckets a query needs are shuffled and sorted. Sampling affects only bucket balance; results
are always exact. The number of buckets scales with the row count.
"""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    row_number,
    size,
)
from pyspark.sql.types import IntegralType

from rowferry.errors import UnsupportedTypeError
from rowferry.frames import ceil_div
from rowferry.functions.names import column, quote_spark_identifier
from rowferry.operators.lookup import Lookup
from rowferry.workspace import materialise

BUCKET_ROWS = 250_000
SAMPLES_PER_BUCKET = 64
MAX_BUCKETS = 65_536
MAX_INLINE_SPLITS = 32
MAX_PUSHED_RANGES = 128

_BUCKET = "__bucket"
_WEIGHT = "__weight"
_OFFSET = "__offset"
_CUTS = "__cuts"


@dataclass(frozen=True)
class Bucket:
    """A contiguous key range. `offset` is the total weight of all preceding rows."""

    index: int
    min_key: int
    max_key: int
    rows: int
    weight: int
    offset: int

    @property
    def end(self) -> int:
        return self.offset + self.weight


def count_bounds_below(value_sql: str, bounds: Sequence[int]) -> Column:
    """Count the ascending bounds below a SQL expression by binary search. Null values yield 0."""

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        middle = (low + high) // 2
        upper_sql = build_search_sql(middle + 1, high)
        lower_sql = build_search_sql(low, middle)
        return f"if({value_sql} > {bounds[middle]:d}, {upper_sql}, {lower_sql})"

    return expr(build_search_sql(0, len(bounds)))


def get_bucket_count(spark: SparkSession, row_count: int) -> int:
    """Return the sort task count: one per `BUCKET_ROWS`, at least one per core, up to `MAX_BUCKETS`."""
    num_buckets = max(
        ceil_div(row_count, BUCKET_ROWS), spark.sparkContext.defaultParallelism
    )
    return min(num_buckets, MAX_BUCKETS)


def estimate_split_points(
    df: DataFrame, key: str, row_count: int | None = None
) -> list[float]:
    """Estimate the values that split a numeric key into `get_bucket_count` roughly equal buckets.

    Samples about `SAMPLES_PER_BUCKET` keys per bucket, regardless of the input partition count.
    """
    keys_df = df.select(column(key).cast("double").alias("key"))
    total_rows = keys_df.count() if row_count is None else row_count
    num_buckets = get_bucket_count(df.sparkSession, total_rows)
    fraction = min(1.0, SAMPLES_PER_BUCKET * num_buckets / max(total_rows, 1))
    sample = np.sort(
        keys_df.sample(fraction, seed=0).dropna().toArrow()["key"].to_numpy()
    )
    parts = np.array_split(sample, num_buckets)
    return sorted({float(part[0]) for part in parts[1:] if len(part)}) or [0.0]


def with_bucket(
    df: DataFrame, key: str, splits: Sequence[float], bucket_col: str
) -> DataFrame:
    """Add each row's bucket index, which is non-decreasing in the key."""
    # Very large keys lose precision as doubles, which merges adjacent keys but never reorders them.
    if len(splits) <= MAX_INLINE_SPLITS:
        key_sql = f"double({quote_spark_identifier(key)})"
        return df.withColumn(
            bucket_col,
            expr(" + ".join(f"int({key_sql} >= {split}D)" for split in splits)),
        )
    double_key_col = f"{bucket_col}_key"
    bucketizer = Bucketizer(
        splits=[-inf, *splits, inf], inputCol=double_key_col, outputCol=bucket_col
    )
    bucketed_df = bucketizer.transform(
        df.withColumn(double_key_col, column(key).cast("double"))
    )
    return bucketed_df.withColumn(bucket_col, col(bucket_col).cast("int")).drop(
        double_key_col
    )


class KeyOrder:
    """A global ordering of a table by an integer key. Rows with a null key are excluded.

    Each row occupies one position, or as many as its `weight` column specifies. The input is scanned
    several times and must not change between scans. Passing `row_count` saves one scan.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        weight: str | None = None,
        row_count: int | None = None,
    ):
        if not isinstance(df.schema[key].dataType, IntegralType):
            raise UnsupportedTypeError(
                f"{key} must be an integer column to order a table by it"
            )
        self._rows = df.filter(column(key).isNotNull())
        self._key = key
        self._weight = weight
        self._splits = estimate_split_points(self._rows, key, row_count)
        self.buckets = self._count_buckets()
        self.total = self.buckets[-1].end if self.buckets else 0

    def keys_at(self, positions: Sequence[int]) -> list[int]:
        """Return the keys at a few zero-based positions. Hot keys are aggregated before the shuffle."""
        sorted_positions = sorted(set(positions))
        if not sorted_positions:
            return []
        matching_buckets = [
            bucket
            for bucket in self.buckets
            if bisect_left(sorted_positions, bucket.offset)
            < bisect_left(sorted_positions, bucket.end)
        ]
        keys_df = (
            self._within(matching_buckets)
            .groupBy(column(self._key))
            .agg(self._summed().alias(_WEIGHT))
        )
        end_sql = f"{_OFFSET} + {_WEIGHT}"
        matches = sorted(
            self._positioned(self._bucketed(keys_df), _OFFSET, _WEIGHT)
            .filter(
                count_bounds_below(_OFFSET, sorted_positions)
                < count_bounds_below(end_sql, sorted_positions)
            )
            .selectExpr(end_sql, quote_spark_identifier(self._key))
            .collect()
        )
        end_offsets = [row[0] for row in matches]
        return [
            matches[bisect_left(end_offsets, position + 1)][1] for position in positions
        ]

    def between(self, start: int, stop: int, offset_col: str) -> DataFrame:
        """Return the rows at positions `[start, stop)`, with their position. Keys must be unique.

        Each bucket is sorted in its own partition, and the partitions are in key order.
        """
        overlapping = [b for b in self.buckets if b.offset < stop and b.end > start]
        is_in_range = column(offset_col).between(start, stop - 1)
        indexes = [bucket.index for bucket in overlapping] or [0]
        bucketed_df = (
            self._bucketed(self._within(overlapping))
            .withColumn(_BUCKET, col(_BUCKET) - indexes[0])
            .repartitionById(indexes[-1] - indexes[0] + 1, _BUCKET)
        )
        return self._positioned(
            bucketed_df, offset_col, self._weight, indexes[0]
        ).filter(is_in_range)

    def with_cuts_before(self, boundaries_df: DataFrame, output_col: str) -> DataFrame:
        """Add the number of stored boundary keys at or below each row's key, without sorting rows."""
        key = column(self._key)
        range_df = self._rows.sparkSession.range(len(self._splits) + 1)
        buckets_df = range_df.select(col("id").cast("int").alias(_BUCKET))
        # An unpartitioned window is safe here because there is only one row per bucket.
        preceding_window = Window.orderBy(_BUCKET).rowsBetween(
            Window.unboundedPreceding, -1
        )
        lookup_df = (
            buckets_df.join(self._bucketed(boundaries_df), _BUCKET, "left")
            .groupBy(_BUCKET)
            .agg(collect_list(key).alias(_CUTS))
            .withColumn(
                _OFFSET, coalesce(F.sum(size(_CUTS)).over(preceding_window), lit(0))
            )
        )
        joined_df = Lookup(materialise(lookup_df), [_BUCKET]).join(
            self._bucketed(self._rows)
        )
        boundary_count = col(_OFFSET) + size(
            F.filter(_CUTS, lambda boundary: boundary <= key)
        )
        return joined_df.withColumn(output_col, boundary_count).drop(
            _BUCKET, _CUTS, _OFFSET
        )

    def with_offsets(self, buckets: Sequence[Bucket], offset_col: str) -> DataFrame:
        """Return at least the rows in `buckets`, each with the total weight of all preceding rows."""
        return self._positioned(
            self._bucketed(self._within(buckets)), offset_col, self._weight
        )

    def _count_buckets(self) -> list[Bucket]:
        key = column(self._key)
        stats_df = (
            self._bucketed(self._rows)
            .groupBy(_BUCKET)
            .agg(F.min(key), F.max(key), count("*"), self._summed())
        )
        buckets, offset = [], 0
        for row in sorted(stats_df.collect()):
            buckets.append(Bucket(*row, offset))
            offset = buckets[-1].end
        return buckets

    def _summed(self) -> Column:
        return F.sum(column(self._weight)) if self._weight else count("*")

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return with_bucket(df, self._key, self._splits, _BUCKET)

    def _within(self, selected_buckets: Sequence[Bucket]) -> DataFrame:
        """Filter to whole buckets covering the selection, using key ranges for predicate pushdown."""
        indexes = {bucket.index for bucket in selected_buckets}
        ranges, previous_selected = [], False
        for bucket in self.buckets:
            if bucket.index in indexes:
                low = ranges.pop()[0] if previous_selected else bucket.min_key
                ranges.append((low, bucket.max_key))
            previous_selected = bucket.index in indexes
        if len(ranges) > MAX_PUSHED_RANGES:
            ranges = [(ranges[0][0], ranges[-1][1])]
        key = quote_spark_identifier(self._key)
        predicates = [
            f"({key} >= {low:d} AND {key} <= {high:d})" for low, high in ranges
        ]
        return self._rows.filter(" OR ".join(predicates) or "false")

    def _positioned(
        self,
        bucketed_df: DataFrame,
        offset_col: str,
        weight: str | None,
        first_bucket: int = 0,
    ) -> DataFrame:
        """Add global offsets to rows whose bucket indexes are relative to `first_bucket`."""
        offsets = ["0L"] * (len(self._splits) + 1)
        for bucket in self.buckets:
            offsets[bucket.index] = f"{bucket.offset}L"
        bucket_offset = expr(f"array({', '.join(offsets[first_bucket:])})[{_BUCKET}]")
        bucket_window = Window.partitionBy(_BUCKET).orderBy(column(self._key))
        if weight:
            cumulative_window = bucket_window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            local_offset = F.sum(column(weight)).over(cumulative_window) - column(
                weight
            )
        else:
            local_offset = row_number().over(bucket_window) - 1
        return bucketed_df.withColumn(offset_col, bucket_offset + local_offset).drop(
            _BUCKET
        )

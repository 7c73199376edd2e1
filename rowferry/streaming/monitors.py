"""Streaming queries that maintain small metrics tables. Each returns a writer for `running.start`.

Duplicates can arrive arbitrarily late, so there is no watermark and the state store retains every
key. Deduplication uses aggregation rather than `dropDuplicates`, which would shuffle every
duplicate of a hot key to one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, greatest, grouping, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rowferry.frames import create_small_df, union_mixed_schemas
from rowferry.functions.names import column
from rowferry.functions.values import floor_timestamp_ntz
from rowferry.operators.lookup import Lookup
from rowferry.operators.ranges import KeyRange, range_number
from rowferry.sources.parquet import ParquetTable
from rowferry.sources.tables import Facts
from rowferry.streaming.running import foreach_batch_idempotent
from rowferry.workspace import cached

LATE_SECONDS = 600
ALERT_ONE_IN = 20

_HOUR_SECONDS = 3_600
_SECONDS = "decimal(38,6)"
_LAG_SCHEMA = (
    f"hour_start timestamp_ntz, changes bigint, late_changes bigint, total_lag_seconds {_SECONDS}, "
    "max_lag_seconds double, mean_lag_seconds double, alert boolean"
)


def track_lag(feed: DataFrame, metrics: ParquetTable) -> DataStreamWriter:
    """Track the volume and capture lag of a change feed for each hour of `committed_at`.

    A change is late if its capture lag exceeds `LATE_SECONDS`. `alert` is set for an hour if more
    than one in `ALERT_ONE_IN` of its changes is late. Changes are deduplicated by `change_seq`.
    """
    metrics.create_if_missing(StructType.fromDDL(_LAG_SCHEMA))
    lag_seconds = (col("captured_at") - col("committed_at")).cast("decimal(18,6)")
    grouped = _with_batch_timestamp(feed).groupBy("change_seq")
    changes_df = grouped.agg(
        F.min(floor_timestamp_ntz(col("committed_at"), _HOUR_SECONDS)).alias(
            "hour_start"
        ),
        F.min(greatest(lag_seconds, lit(0))).alias("lag"),
        _is_first_seen().alias("is_new"),
    )

    def write_batch(batch_df: DataFrame, batch_metadata: Facts) -> None:
        new_changes_df = batch_df.filter("is_new").select(
            "hour_start",
            lit(1).alias("changes"),
            (col("lag") > LATE_SECONDS).cast("int").alias("late_changes"),
            col("lag").alias("total_lag_seconds"),
            col("lag").cast("double").alias("max_lag_seconds"),
        )
        count = F.sum("changes")
        late_count = F.sum("late_changes")
        total_lag = F.sum("total_lag_seconds")
        hourly_df = (
            union_mixed_schemas(metrics.read(), new_changes_df)
            .groupBy("hour_start")
            .agg(
                count.alias("changes"),
                late_count.alias("late_changes"),
                total_lag.alias("total_lag_seconds"),
                F.max("max_lag_seconds").alias("max_lag_seconds"),
                (total_lag.cast("double") / count).alias("mean_lag_seconds"),
                (late_count * ALERT_ONE_IN > count).alias("alert"),
            )
        )
        metrics.commit(metrics.stage(hourly_df), **batch_metadata)

    return foreach_batch_idempotent(changes_df, metrics, write_batch)


def track_progress(
    stream: DataFrame,
    source_df: DataFrame,
    key: str,
    plan: Sequence[KeyRange],
    progress: ParquetTable,
) -> DataStreamWriter:
    """Track the number of rows received and source keys loaded for each planned key range."""
    upper_bounds = [key_range.max_id for key_range in plan]
    source_keys_df = source_df.select(column(key).alias("key"))
    if not progress.exists():
        progress.replace(
            create_small_df(
                source_df.sparkSession,
                [
                    (key_range.partition_num, key_range.row_count, 0, 0, 0.0)
                    for key_range in plan
                ],
                "partition_num int, expected_rows bigint, arrived_rows bigint, loaded_ids bigint, "
                "percent_loaded double",
            )
        )
    range_keys_df = stream.select(
        range_number(key, upper_bounds).alias("partition_num"), column(key)
    )
    counts_df = (
        _with_batch_timestamp(range_keys_df.toDF("partition_num", "key"))
        .groupingSets(
            [["partition_num", "key"], ["partition_num"]], "partition_num", "key"
        )
        .agg(
            (grouping("key") == 1).alias("is_range"),
            F.count("*").alias("arrived_rows"),
            _is_first_seen().alias("is_new"),
        )
    )

    def compute_progress(batch_df: DataFrame) -> DataFrame:
        new_keys = Lookup(
            batch_df.filter("is_new AND NOT is_range").select("key"), ["key"]
        )
        loaded_df = new_keys.matching(source_keys_df).select(
            range_number("key", upper_bounds).alias("partition_num"),
            lit(1).alias("loaded_ids"),
        )
        arrived_df = batch_df.filter("is_range").select("partition_num", "arrived_rows")
        return (
            union_mixed_schemas(progress.read(), loaded_df, arrived_df)
            .groupBy("partition_num")
            .agg(
                F.max("expected_rows").alias("expected_rows"),
                F.max("arrived_rows").alias("arrived_rows"),
                F.sum("loaded_ids").alias("loaded_ids"),
                (100.0 * F.sum("loaded_ids") / F.max("expected_rows")).alias(
                    "percent_loaded"
                ),
            )
            .dropna(subset="expected_rows")
        )

    def write_batch(batch_df: DataFrame, batch_metadata: Facts) -> None:
        with cached(batch_df):
            progress.commit(
                progress.stage(compute_progress(batch_df)), **batch_metadata
            )

    return foreach_batch_idempotent(counts_df, progress, write_batch)


def _with_batch_timestamp(stream: DataFrame) -> DataFrame:
    """Add the micro-batch start time, which is restored from the checkpoint on replay."""
    return stream.withColumn("batch_at", current_timestamp())


def _is_first_seen() -> Column:
    """Check whether a group first appeared in this batch. Requires `_with_batch_timestamp`."""
    return F.min("batch_at") == F.max("batch_at")

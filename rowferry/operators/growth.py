"""Least-squares models of table growth, fitted to monthly or daily row counts.

`arrivals_df` has one row per stored row, with its `table_name` and the `day` it was created. The
first aggregation reduces it to one row per table and period, regardless of table size.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    dayofweek,
    explode,
    greatest,
    lead,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    when,
    year,
)

from rowferry.frames import union_table_results
from rowferry.functions.names import column

MIN_TRAINING_DAYS = 28
ALERT_FACTOR = 2
ALERT_SLACK_ROWS = 5


def get_arrivals(tables: Mapping[str, DataFrame], time_col: str) -> DataFrame:
    """Return `table_name` and `day` for each row with a non-null date or timestamp in `time_col`."""
    day = column(time_col).cast("date").alias("day")
    return union_table_results(
        {name: df.select(day).dropna() for name, df in tables.items()}
    )


def forecast_growth(arrivals_df: DataFrame, months: int = 12) -> DataFrame:
    """Forecast each table's `new_rows` and `total_rows` past its last month by linear regression.

    Months without rows count as zero. They add nothing to the sums, so the fit needs only the
    non-empty months and the closed-form sums for consecutive integers.
    """
    month = (year("day") * 12 + F.month("day")).alias("month")
    monthly_df = arrivals_df.groupBy("table_name", month).count()
    x = col("month") - F.min("month").over(Window.partitionBy("table_name"))
    stats_df = (
        monthly_df.withColumn("x", x.cast("double"))
        .groupBy("table_name")
        .agg(
            (F.max("x") + 1).alias("n"),
            F.sum("count").alias("rows"),
            F.sum(col("x") * col("count")).alias("moment"),
        )
    )
    n, row_count = col("n"), col("rows")
    x_mean = (n - 1) / 2
    slope = when(
        n > 1, (col("moment") - x_mean * row_count) / (n * (n * n - 1) / 12)
    ).otherwise(0)
    predicted = row_count / n + slope * (x_mean + col("months_ahead"))
    cumulative_window = Window.partitionBy("table_name").orderBy("months_ahead")
    return (
        stats_df.withColumn("months_ahead", explode(sequence(lit(1), lit(months))))
        .withColumn("new_rows", greatest(predicted, lit(0.0)))
        .withColumn("total_rows", row_count + F.sum("new_rows").over(cumulative_window))
        .select("table_name", "months_ahead", "new_rows", "total_rows")
    )


def volume_alerts(arrivals_df: DataFrame, held_out_days: int = 180) -> DataFrame:
    """Compare each table's latest daily counts with a forecast, setting `alert` to low, high or ok.

    One regression per weekday is fitted to the earlier days, capturing trend and weekly seasonality.
    """
    counts_df = arrivals_df.groupBy("table_name", "day").agg(
        count("*").alias("actual_rows")
    )
    table_window = Window.partitionBy("table_name")
    day, load_day = col("day"), col("load_day")
    gap_end = coalesce(date_sub(lead("day").over(table_window.orderBy("day")), 1), day)
    daily_df = (
        counts_df.withColumns(
            {"until": gap_end, "last": F.max("day").over(table_window)}
        )
        .withColumn("days", datediff("last", F.min("day").over(table_window)) + 1)
        .filter(col("days") >= held_out_days + MIN_TRAINING_DAYS)
        .withColumn("load_day", explode(sequence("day", "until")))
        .withColumn(
            "actual_rows", when(load_day == day, col("actual_rows")).otherwise(0)
        )
        .withColumn("x", datediff("load_day", "last"))
    )
    actual = col("actual_rows")
    expected = col("expected_rows")
    is_held_out = col("x") > -held_out_days
    y_train = when(~is_held_out, actual)
    weekday_window = Window.partitionBy("table_name", dayofweek("load_day")).orderBy(
        "x"
    )
    weekday_window = weekday_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slope = regr_slope(y_train, "x").over(weekday_window)
    predicted = regr_intercept(y_train, "x").over(weekday_window) + slope * col("x")
    alert = (
        when(actual < expected / ALERT_FACTOR - ALERT_SLACK_ROWS, "low")
        .when(actual > expected * ALERT_FACTOR + ALERT_SLACK_ROWS, "high")
        .otherwise("ok")
    )
    return (
        daily_df.withColumn("expected_rows", greatest(predicted, lit(0.0)))
        .filter(is_held_out)
        .select(
            "table_name",
            "load_day",
            "actual_rows",
            "expected_rows",
            alert.alias("alert"),
        )
    )

"""Data profiling metrics, most of them computed in a single table scan."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BinaryType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from rowferry.frames import (
    union_table_results,
    aggregate_to_rows,
    create_small_df,
    union_mixed_schemas,
)
from rowferry.functions.csv_encode import csv_record_bytes
from rowferry.functions.digests import comparable
from rowferry.functions.names import column, quote_spark_identifier
from rowferry.functions.values import TIMESTAMP_TYPES, normalise_value
from rowferry.operators.grouping import aggregate_by

# 2**14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# Quantile and frequent-item errors stay below 0.1% of the row count.
QUANTILE_PRECISION = 4_000
MAX_TRACKED_KEYS = 3_000
MERGE_GROUPS = 512


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact `row_count` of each table."""
    return union_table_results(
        {name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()}
    )


def build_content_aggregates(schema: StructType) -> list[Column]:
    """Build the `null_values` and UTF-8 `text_bytes` aggregate expressions for a schema."""
    zero = lit(0).cast("bigint")
    null_counts = (count_if(column(name).isNull()) for name in schema.names)
    string_cols = (
        column(field.name) for field in schema if isinstance(field.dataType, StringType)
    )
    byte_counts = (coalesce(F.sum(octet_length(col)), zero) for col in string_cols)
    return [
        sum(null_counts, zero).alias("null_values"),
        sum(byte_counts, zero).alias("text_bytes"),
    ]


def get_top_rows(
    df: DataFrame, metric_col: str, key: str, count: int = 10
) -> DataFrame:
    """Return the top `count` rows by `metric_col`, with their rank in `place`.

    Ties are broken by ascending key.
    """
    sort_order = [column(metric_col).desc_nulls_first(), column(key)]
    # The unpartitioned window only processes the `count` rows left by the distributed top-k.
    rank = row_number().over(Window.orderBy(*sort_order))
    return df.orderBy(*sort_order).limit(count).select(rank.alias("place"), "*")


def summarise_tables(tables: Mapping[str, DataFrame], timestamp_col: str) -> DataFrame:
    """Return per-table metrics for detecting lost rows, values, text or recent data after a load.

    All tables share one aggregation, so adding tables does not add Spark jobs.
    """

    def compute_row_metrics(df: DataFrame) -> DataFrame:
        string_cols = [
            quote_spark_identifier(f.name)
            for f in df.schema
            if isinstance(f.dataType, StringType)
        ]
        metric_terms = {
            "target_rows": ["1"],
            "null_values": [
                f"int({quote_spark_identifier(name)} IS NULL)" for name in df.columns
            ],
            "text_bytes": [f"nvl(octet_length({col}), 0)" for col in string_cols],
            "empty_strings": [f"int({col} <=> '')" for col in string_cols],
        }
        timestamp_expr = (
            quote_spark_identifier(timestamp_col)
            if timestamp_col in df.columns
            else "CAST(NULL AS timestamp_ntz)"
        )
        sum_exprs = (
            f"{' + '.join(['0L', *terms])} AS {name}"
            for name, terms in metric_terms.items()
        )
        return df.selectExpr(*sum_exprs, f"{timestamp_expr} AS latest")

    metrics_df = union_table_results(
        {name: compute_row_metrics(df) for name, df in tables.items()}
    )
    count_cols = metrics_df.drop("table_name", "latest").columns
    column_counts = [(name, len(df.columns)) for name, df in tables.items()]
    metadata_df = create_small_df(
        metrics_df.sparkSession, column_counts, "table_name string, column_count int"
    )
    return (
        union_mixed_schemas(metadata_df, metrics_df)
        .groupBy("table_name")
        .agg(
            F.max("column_count").alias("column_count"),
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols),
            F.max("latest").alias(f"latest_{timestamp_col}"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, integer min/max and string lengths.

    Columns are unpivoted into narrow rows, with one slot per data type and long strings hashed.
    Rows are then counted per value, with parallelism that scales with the table size.
    """
    slot_types = sorted({_slot_type(field) for field in df.schema} | {"bigint"})
    slot_names = {slot_type: f"slot_{i}" for i, slot_type in enumerate(slot_types)}
    null_lit = lit(None)
    null_slots = {
        slot_type: null_lit.cast(slot_type).alias(name)
        for slot_type, name in slot_names.items()
    }

    def build_cell_struct(index: int, field: StructField) -> Column:
        value = column(field.name)
        slot_type = _slot_type(field)
        length = (
            F.length(value)
            if isinstance(field.dataType, StringType)
            else null_lit.cast("int")
        )
        slots = {
            **null_slots,
            slot_type: comparable(value, field.dataType)
            .cast(slot_type)
            .alias(slot_names[slot_type]),
        }
        metadata_cols = (
            lit(index).alias("at"),
            value.isNull().alias("is_null"),
            length.alias("length"),
        )
        return struct(*metadata_cols, *slots.values())

    unpivoted_df = df.select(
        inline(array(*(build_cell_struct(*item) for item in enumerate(df.schema))))
    )
    count, is_null = F.col("count"), F.col("is_null")
    stats_df = (
        aggregate_by(unpivoted_df, unpivoted_df.columns, F.count("*").alias("count"))
        .groupBy("at")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(is_null, count)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.min(slot_names["bigint"]).alias("min_int"),
            F.max(slot_names["bigint"]).alias("max_int"),
            F.sum(when(F.col("length") == 0, count)).alias("empty_count"),
            F.max("length").alias("max_length"),
        )
    )
    metadata_df = create_small_df(
        df.sparkSession,
        [
            (i, f.name, isinstance(f.dataType, StringType))
            for i, f in enumerate(df.schema)
        ],
        "at int, column_name string, is_text boolean",
    )
    return (
        metadata_df.join(stats_df, "at", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count", "empty_count"])
        .withColumn("empty_count", when(F.col("is_text"), F.col("empty_count")))
        .drop("at", "is_text")
    )


def count_normalisation_changes(df: DataFrame, key: str) -> DataFrame:
    """Count the values in each string and timestamp column that a bulk load would change."""

    def build_change_stats(field: StructField) -> Column:
        value = column(field.name)
        is_changed = ~value.eqNullSafe(normalise_value(value, field.dataType))
        rule = (
            "empty_to_null"
            if isinstance(field.dataType, StringType)
            else "fraction_cut"
        )
        return struct(
            lit(field.name).alias("column_name"),
            lit(rule).alias("rule"),
            F.count(value).alias("filled_values"),
            count_if(is_changed).alias("changed_values"),
            F.min(when(is_changed, column(key))).alias("first_changed_id"),
        )

    affected_fields = (
        f for f in df.schema if isinstance(f.dataType, (StringType, *TIMESTAMP_TYPES))
    )
    return aggregate_to_rows(df, map(build_change_stats, affected_fields))


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-null count and HyperLogLog distinct count estimate for each of `columns`."""

    def build_sketch(value: Column) -> Column:
        return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), HLL_PRECISION)

    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return _build_sketches(df, columns, build_sketch).agg(
        F.sum("filled").alias("filled_rows"),
        least(estimate, F.sum("filled")).alias("distinct_estimate"),
    )


def hot_keys(
    df: DataFrame, columns: Sequence[str], min_fraction: float = 0.015
) -> DataFrame:
    """Find values that make up roughly `min_fraction` or more of an integer column's non-null rows.

    Uses a frequent-items sketch to avoid shuffling the keys.
    """

    def build_sketch(value: Column) -> Column:
        return call_function(
            "approx_top_k_accumulate", value.cast("bigint"), lit(MAX_TRACKED_KEYS)
        )

    # Request more items than can meet the threshold, because the sketch counts null as an item.
    k = int(1 / min_fraction) + 2
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {MAX_TRACKED_KEYS}), {k})"
    )
    return (
        _build_sketches(df, columns, build_sketch)
        .agg(F.sum("filled").alias("filled_rows"), top_k.alias("top"))
        .select(
            "column_name",
            "filled_rows",
            inline("top").alias("key_value", "estimated_rows"),
        )
        .filter(F.col("key_value").isNotNull())
        .filter(F.col("estimated_rows") >= min_fraction * F.col("filled_rows"))
        .select("column_name", "key_value", "filled_rows", "estimated_rows")
    )


def measure_csv_partitions(df: DataFrame, partition_expr: Column) -> DataFrame:
    """Return the row count, CSV bytes and maximum record size for each `partition_expr` value."""
    sizes_df = df.select(
        partition_expr.alias("partition_num"), csv_record_bytes(df.schema).alias("size")
    )
    return sizes_df.groupBy("partition_num").agg(
        F.count("*").alias("row_count"),
        F.sum("size").alias("csv_bytes"),
        F.max("size").alias("max_record_bytes"),
    )


def measure_staging_size(df: DataFrame) -> DataFrame:
    """Estimate an export's total bytes and its median and 99th-percentile record sizes.

    Every row is measured, since a sample would miss the large outliers that dominate the total.
    """
    sizes_df = df.select(csv_record_bytes(df.schema).alias("size"))
    partial_stats_df = _group_by_input_splits(sizes_df).agg(
        F.count("*").alias("rows"),
        F.sum("size").alias("bytes"),
        kll_sketch_agg_bigint("size", QUANTILE_PRECISION).alias("sketch"),
    )

    def estimate_quantile(probability: float) -> Column:
        size = kll_sketch_get_quantile_bigint(
            kll_merge_agg_bigint("sketch"), lit(probability)
        )
        return when(F.count("*") > 0, size)

    return partial_stats_df.agg(
        coalesce(F.sum("rows"), lit(0)).alias("row_count"),
        coalesce(F.sum("bytes"), lit(0)).alias("estimated_bytes"),
        estimate_quantile(0.5).alias("median_bytes"),
        estimate_quantile(0.99).alias("p99_bytes"),
    )


def _group_by_input_splits(df: DataFrame) -> GroupedData:
    """Group rows by input split so that no single task has to merge every split's sketch."""
    return df.groupBy(spark_partition_id() % MERGE_GROUPS)


def _build_sketches(
    df: DataFrame, columns: Sequence[str], build_sketch: Callable[[Column], Column]
) -> GroupedData:
    """Build each merge group's `sketch` and non-null count (`filled`), grouped by `column_name`."""
    # An all-null row ensures an empty table still produces a group, without affecting the counts.
    null_row_df = df.sparkSession.range(1, numPartitions=1).select()
    padded_df = df.unionByName(null_row_df, allowMissingColumns=True)
    agg_exprs = (
        struct(
            lit(name).alias("column_name"),
            F.count(column(name)).alias("filled"),
            build_sketch(column(name)).alias("sketch"),
        )
        for name in columns
    )
    return aggregate_to_rows(_group_by_input_splits(padded_df), agg_exprs).groupBy(
        "column_name"
    )


def _slot_type(field: StructField) -> str:
    if isinstance(field.dataType, IntegralType):
        return "bigint"
    if isinstance(field.dataType, (StringType, BinaryType)):
        return "binary"
    return field.dataType.simpleString()

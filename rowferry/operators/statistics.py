"""Table sizes, chunk plans and row count reconciliation from catalog partition statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from rowferry.functions.names import chunk_file_name
from rowferry.operators.chunks import CHUNK_ROWS
from rowferry.operators.schema import TABLE_KEY, in_source, in_target

# The heap (0) and clustered index (1) hold the table data; other indexes would double-count rows.
TABLE_INDEX_IDS = (0, 1)
CHUNKS_PER_BLOCK = 4_096


def table_size() -> Column:
    """Return a table's row count from its partition statistics, or null if unavailable."""

    def add_row_count(acc: Column, entry: Column) -> Column:
        row_count = when(entry["index_id"].isin(*TABLE_INDEX_IDS), entry["row_count"])
        return coalesce(acc + row_count, acc, row_count)

    return aggregate("partition_stats", lit(None).cast("bigint"), add_row_count)


def get_source_table_sizes(tables_df: DataFrame) -> DataFrame:
    """Return each replicated table's row count as `size`."""
    return tables_df.filter(in_source()).select(*TABLE_KEY, table_size().alias("size"))


def get_database_sizes(tables_df: DataFrame) -> DataFrame:
    """Return each source database's table counts, total row count and largest table."""
    largest_first = when(col("size").isNotNull(), struct(-col("size"), "table_name"))
    return (
        get_source_table_sizes(tables_df)
        .groupBy("db_name")
        .agg(
            count("*").alias("table_count"),
            count("size").alias("sized_tables"),
            coalesce(F.sum("size"), lit(0)).alias("total_rows"),
            F.min(largest_first)["table_name"].alias("largest_table"),
        )
    )


def plan_export_chunks(tables_df: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Return one row per export chunk of each source table. An empty table gets one chunk."""
    chunk_count = expr(f"greatest(1, (size - 1) div {chunk_rows:d} + 1)")
    last_chunk_in_block = least(col("block") + CHUNKS_PER_BLOCK, col("chunks")) - 1
    row_offset = col("chunk_no") * chunk_rows
    # Explode into blocks first so that a very large table's chunks are spread across many tasks.
    return (
        get_source_table_sizes(tables_df)
        .withColumn("size", greatest("size", lit(0)))
        .withColumn("chunks", chunk_count)
        .withColumn(
            "block", explode(expr(f"sequence(0L, chunks - 1, {CHUNKS_PER_BLOCK})"))
        )
        .repartition(
            tables_df.sparkSession.sparkContext.defaultParallelism, *TABLE_KEY, "block"
        )
        .withColumn("chunk_no", explode(sequence("block", last_chunk_in_block)))
        .select(
            *TABLE_KEY,
            col("chunk_no").cast("int"),
            row_offset.alias("row_offset"),
            least(lit(chunk_rows), col("size") - row_offset).alias("row_count"),
            chunk_file_name(col("table_name"), col("chunk_no"), col("chunks")).alias(
                "file_name"
            ),
        )
    )


def reconcile_row_counts(tables_df: DataFrame) -> DataFrame:
    """Return source and target row counts with `difference`, `percent_loaded` and `status`."""
    counts_df = (
        tables_df.filter(in_source() | in_target())
        .groupBy(*TABLE_KEY)
        .agg(
            bool_or(in_source()).alias("in_source"),
            bool_or(in_target()).alias("in_target"),
            F.sum(when(in_source(), table_size())).alias("source_rows"),
            F.sum(when(in_target(), table_size())).alias("target_rows"),
        )
    )
    difference = col("target_rows") - col("source_rows")
    status = (
        when(~col("in_target"), "missing")
        .when(~col("in_source"), "extra")
        .when(difference.isNull(), "unknown")
        .when(difference == 0, "match")
        .when(difference < 0, "short")
        .otherwise("over")
    )
    return counts_df.select(
        *TABLE_KEY,
        "source_rows",
        "target_rows",
        difference.alias("difference"),
        try_divide(100.0 * col("target_rows"), "source_rows").alias("percent_loaded"),
        status.alias("status"),
    )


def compare_counts_to_statistics(
    counts_df: DataFrame, tables_df: DataFrame, db_name: str
) -> DataFrame:
    """Compare the exact `row_count` per `table_name` with one source database's statistics."""
    sizes_df = get_source_table_sizes(tables_df).filter(col("db_name") == db_name)
    expected_df = sizes_df.select("table_name", col("size").alias("expected_rows"))
    return counts_df.join(expected_df, "table_name", "left").withColumns(
        {
            "difference": col("row_count") - col("expected_rows"),
            "ratio": try_divide("row_count", "expected_rows"),
        }
    )

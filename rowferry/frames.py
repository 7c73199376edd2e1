"""Small helpers for combining DataFrames and submitting their jobs."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import array, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_JOBS = 12
MAX_REPARTITION_TASKS = 64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_mixed_schemas(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames with different columns so that a single aggregation can combine them."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_table_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table results into one report, adding a `table_name` column."""
    return union_all(
        result.select(lit(name).alias("table_name"), "*")
        for name, result in results.items()
    )


def aggregate_to_rows(
    data: DataFrame | GroupedData, aggregates: Iterable[Column]
) -> DataFrame:
    """Compute structs of aggregates in one scan, and return each as a row."""
    return data.agg(array(*aggregates).alias("results")).select(inline("results"))


def count_each(*dfs: DataFrame) -> tuple[int, ...]:
    """Return the row count of each DataFrame using a single query."""
    tagged_df = union_all(df.selectExpr(f"{i} AS frame") for i, df in enumerate(dfs))
    count_exprs = (f"count_if(frame = {i})" for i in range(len(dfs)))
    return tuple(tagged_df.selectExpr(*count_exprs).first())


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local values, such as table names, without a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for a small input."""
    return min(spark.sparkContext.defaultParallelism, MAX_REPARTITION_TASKS)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work, but only if it has too few partitions."""
    min_partitions = get_target_parallelism(df.sparkSession)
    return (
        df
        if df.rdd.getNumPartitions() >= min_partitions
        else df.repartition(min_partitions)
    )


def run_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Submit Spark jobs for independent items concurrently and return the results in input order.

    Waits for every item to finish, then raises the first error with any others attached as notes.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    errors = [error for future in futures if (error := future.exception())]
    for other_error in errors[1:]:
        errors[0].add_note(f"also failed: {other_error}")
    return [future.result() for future in futures]


def for_each_table(
    spark: SparkSession, func: Callable[[str], DataFrame], names: Iterable[str]
) -> DataFrame:
    """Run `func` on each table concurrently and union the results, tagged with `table_name`."""
    names = list(names)
    return union_table_results(
        dict(zip(names, run_concurrently(spark, func, names), strict=True))
    )


def ceil_div(dividend: int, divisor: int) -> int:
    """Exact integer division, rounded up."""
    return -(-dividend // divisor)

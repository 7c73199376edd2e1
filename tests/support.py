"""Helpers for building small tables and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from rowferry.frames import create_small_df
from rowferry.sources.parquet import ROW_POSITION_COLUMNS, ParquetTable


def make_comment_record(
    id, score="", body="text", flag="f", created_at="2025-01-01 00:00:00"
) -> str:
    """Build a synthetic CSV record matching the forum comments schema."""
    return f"{id},1,,{score},{body},{flag},{created_at}\r\n"


def make_deliveries_df(spark: SparkSession, files: Iterable[tuple]) -> DataFrame:
    schema = "file_id bigint, export_id bigint, file_name string, content string"
    return create_small_df(spark, files, schema)


def collect_rows(frame: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    columns = [column.to_pylist() for column in frame.toArrow().columns]
    return sort_rows(zip(*columns, strict=True))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their values, nulls first."""
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def assert_rows(frame: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match exactly in any order, including duplicates and signed zeros."""
    assert Counter(map(repr, collect_rows(frame))) == Counter(
        repr(tuple(row)) for row in expected
    )


def assert_close(frame: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match as multisets, tolerating float error from summation order."""
    actual = collect_rows(frame)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected, strict=True):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} is not {expected_row}"


def get_physical_plan(frame: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return frame._jdf.queryExecution().executedPlan().toString()


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def get_data_files(table: ParquetTable, condition: str = "true") -> set[str]:
    """Return the table's data files that contain rows matching the condition."""
    file_column, _ = ROW_POSITION_COLUMNS
    return {
        name
        for (name,) in collect_rows(
            table.read(file_column).filter(condition)[[file_column]].distinct()
        )
    }


def connect_duckdb(folder: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for file in folder.glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS FROM read_parquet('{file}')")
    return connection


def _is_close(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted

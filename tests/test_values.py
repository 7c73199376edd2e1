from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, col, lit, unix_micros
from pyspark.sql.types import StructType

from rowferry.errors import SchemaMismatchError, UnsupportedTypeError
from rowferry.frames import create_small_df
from rowferry.functions.names import chunk_file_name
from rowferry.functions.values import calendar_month, floor_timestamp_ntz
from rowferry.operators.project import (
    align_to_schema,
    normalise,
    scan_key_range,
    select_columns,
    stringify,
)
from tests.support import assert_rows

# New York's clocks skipped from 02:00 to 03:00 on this day.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 997_000)


def test_only_empty_strings_become_null(spark):
    df = create_small_df(
        spark, [("",), (" ",), ("NULL",), (None,), ("\t",)], "`a.b` string"
    )
    assert_rows(normalise(df), [(None,), (" ",), ("NULL",), (None,), ("\t",)])


def test_fractional_seconds_are_truncated(spark):
    timestamps = [
        DST_GAP_TIMESTAMP,
        datetime(1969, 12, 31, 23, 59, 59, 5),
        datetime.min,
        datetime.max,
    ]
    df = create_small_df(
        spark, [(ts,) for ts in timestamps] + [(None,)], "at timestamp_ntz"
    )
    assert_rows(
        normalise(df), [(ts.replace(microsecond=0),) for ts in timestamps] + [(None,)]
    )


def test_timezone_aware_timestamps_preserve_utc_instant(spark):
    df = create_small_df(
        spark, [(DST_GAP_TIMESTAMP.replace(tzinfo=UTC),)], "at timestamp"
    )
    assert_rows(normalise(df).select(unix_micros("at")), [(1_710_037_800_000_000,)])
    assert_rows(stringify(df), [("2024-03-10 02:30:00",)])


def test_hour_and_month_truncation_ignore_session_time_zone(spark):
    df = create_small_df(
        spark, [(DST_GAP_TIMESTAMP,), (datetime(987, 1, 1),)], "at timestamp_ntz"
    )
    assert_rows(
        df.select(floor_timestamp_ntz(col("at"), 3600), calendar_month(col("at"))),
        [(datetime(2024, 3, 10, 2), "2024-03"), (datetime(987, 1, 1), "0987-01")],
    )


def test_stringify_formats_each_type_for_loader(spark):
    time_str = "12:00:00.5"
    df = create_small_df(
        spark,
        [
            (
                1,
                True,
                -7,
                Decimal("-1.50"),
                date(1900, 1, 1),
                DST_GAP_TIMESTAMP,
                b"\x00\xff",
                time_str,
            ),
            (2, False, None, None, None, None, b"", ""),
            (3, None, 0, None, None, None, None, None),
        ],
        "id int, flag boolean, small smallint, amount decimal(5,2), day date, at timestamp_ntz, "
        "blob binary, clock string",
    )
    assert_rows(
        stringify(df, keep=["id"]),
        [
            (
                1,
                "t",
                "-7",
                "-1.50",
                "1900-01-01",
                "2024-03-10 02:30:00",
                "\\x00ff",
                time_str,
            ),
            (2, "f", None, None, None, None, "\\x", None),
            (3, None, "0", None, None, None, None, None),
        ],
    )


def test_stringify_rejects_nested_types(spark):
    with pytest.raises(UnsupportedTypeError):
        stringify(spark.range(1).select(array("id").alias("ids")))


def test_align_to_schema_matches_by_name_and_casts_to_target_types(spark):
    source_df = create_small_df(
        spark, [(1, "x", "new")], "id int, `a ``b``` string, gained string"
    )
    aligned_df = align_to_schema(
        source_df, StructType.fromDDL("`a ``b``` string, id bigint")
    )
    assert aligned_df.dtypes == [("a `b`", "string"), ("id", "bigint")]
    assert_rows(aligned_df, [("x", 1)])


def test_align_to_schema_raises_on_overflow_with_ansi_disabled(spark):
    non_ansi_session = spark.newSession()
    non_ansi_session.conf.set("spark.sql.ansi.enabled", "false")
    with pytest.raises(PySparkException, match="no smallint"):
        align_to_schema(
            non_ansi_session.range(40_000), StructType.fromDDL("id smallint")
        ).collect()


@pytest.mark.parametrize("names", [[], ["lost"], ["ID"], ["note"]])
def test_select_columns_rejects_invalid_column_lists(spark, names):
    with pytest.raises(SchemaMismatchError):
        select_columns(spark.sql("SELECT 1 AS id, 'a' AS note, 'b' AS Note"), names)


def test_key_range_bounds_are_inclusive(spark):
    df = spark.range(10).withColumn("twice", col("id") * 2)
    assert_rows(scan_key_range(df, ["twice"], "id", 3, 5), [(6,), (8,), (10,)])


def test_chunk_file_names_support_more_than_three_digits(spark):
    chunks_df = create_small_df(
        spark, [(0, 1), (0, 2), (999, 2000), (1234, 2000)], "no int, chunks int"
    )
    assert_rows(
        chunks_df.select(chunk_file_name(lit("t"), col("no"), col("chunks"))),
        [("t.csv",), ("t_part000.csv",), ("t_part999.csv",), ("t_part1234.csv",)],
    )

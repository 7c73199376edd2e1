from pyspark.sql.functions import expr

from rowferry.frames import create_small_df
from rowferry.operators import profile
from tests.support import assert_rows, collect_rows


def test_column_profiles_distinguish_similar_values(spark):
    long_text = "x" * 5_000
    rows = [
        (-1, "", 0.0),
        (7, "a", -0.0),
        (7, "A", None),
        (None, long_text, 1.0),
        (0, long_text + " ", 1.0),
    ]
    assert_rows(
        profile.profile_columns(
            create_small_df(spark, rows, "count smallint, at string, x double")
        ),
        [
            ("count", 5, 1, 3, -1, 7, None, None),
            ("at", 5, 0, 5, None, None, 1, 5_001),
            ("x", 5, 1, 2, None, None, None, None),
        ],
    )


def test_top_rows_breaks_ties_by_smallest_key(spark):
    df = create_small_df(
        spark, [(4, 9), (3, 9), (2, 9), (1, 0), (5, 10)], "id int, score int"
    )
    assert_rows(
        profile.get_top_rows(df, "score", "id", 3), [(1, 5, 10), (2, 2, 9), (3, 3, 9)]
    )


def test_sketches_merge_across_partitions_within_error_bounds(spark, monkeypatch):
    monkeypatch.setattr(profile, "MERGE_GROUPS", 7)
    # Half the rows have a null key. Of the rest, one key accounts for a third, one 2% and one just under 1%.
    key_expr = (
        "CASE WHEN id < 50000 THEN -1 WHEN id < 53000 THEN -2 WHEN id < 54400 THEN -3 "
    )
    key_expr += "WHEN id < 150000 THEN id END"
    df = spark.range(300_000).repartition(40).withColumn("key", expr(key_expr))

    ((_, non_null_count, distinct_count),) = collect_rows(
        profile.estimate_distinct(df, ["key"])
    )
    assert non_null_count == 150_000 and abs(distinct_count - 95_603) <= 0.05 * 95_603

    hot_key_counts = dict(
        row[1::2] for row in collect_rows(profile.hot_keys(df, ["key"]))
    )
    assert set(hot_key_counts) == {-1, -2}
    assert (
        abs(hot_key_counts[-1] - 50_000) <= 150
        and abs(hot_key_counts[-2] - 3_000) <= 150
    )

    text_df = df.select(expr("repeat('x', int(id div 300) + 1)").alias("text"))
    ((row_count, total_size, median, p99),) = collect_rows(
        profile.measure_staging_size(text_df)
    )
    assert (row_count, total_size) == (300_000, 300 * sum(range(3, 1_003)))
    assert abs(median - 502) <= 5 and abs(p99 - 992) <= 5

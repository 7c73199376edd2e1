from bisect import bisect_right
from itertools import accumulate, groupby

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ntile

from rowferry.errors import UnsupportedTypeError
from rowferry.frames import create_small_df
from rowferry.operators.key_order import KeyOrder
from rowferry.operators.ranges import (
    compute_approximate_ranges,
    compute_balanced_ranges,
    range_number,
    compute_weighted_ranges,
)
from tests.support import assert_rows, collect_rows

EXTREMES = [-(2**63), -(2**63) + 1, 2**63 - 2, 2**63 - 1]
KEYS = st.integers(-20, 20) | st.integers(-(2**63), 2**63 - 1)


@pytest.fixture(autouse=True)
def as_if_large(monkeypatch):
    """Force the bucketed ranking used for large tables, regardless of input size."""
    monkeypatch.setattr("rowferry.operators.ranges.BUCKET_ROWS", -1)


def make_keys_df(spark, keys):
    return create_small_df(spark, [(key,) for key in keys], "id bigint")


def test_remainder_rows_are_assigned_to_first_ranges(spark):
    df = make_keys_df(spark, [90000, 1, 2, 3, 4, 5, 100, 101, 5000, 5001])
    assert compute_balanced_ranges(df, "id", 4) == [
        (1, 1, 3, 3),
        (2, 4, 100, 3),
        (3, 101, 5000, 2),
        (4, 5001, 90000, 2),
    ]


@given(
    keys=st.lists(st.none() | KEYS, min_size=30, max_size=200), count=st.integers(1, 40)
)
@example(keys=[], count=4)
@example(keys=[None, None], count=4)
@example(keys=[7, -7], count=4)
@example(keys=EXTREMES, count=3)
@example(keys=[5] * 100 + list(range(200)), count=32)
def test_balanced_ranges_match_ntile(spark, keys, count):
    df = make_keys_df(spark, keys)
    ntile_df = df.dropna().withColumn("tile", ntile(count).over(Window.orderBy("id")))
    expected_df = ntile_df.groupBy("tile").agg(F.min("id"), F.max("id"), F.count("*"))
    assert compute_balanced_ranges(df, "id", count) == collect_rows(expected_df)


def test_keys_at_handles_more_buckets_than_pushdown_limit(spark, monkeypatch):
    monkeypatch.setattr("rowferry.operators.key_order.MAX_PUSHED_RANGES", 1)
    assert KeyOrder(spark.range(0, 3000, 3), "id").keys_at([999, 0, 500, 0]) == [
        2997,
        0,
        1500,
        0,
    ]


@given(
    keys=st.lists(KEYS, unique=True, min_size=10, max_size=200),
    start=st.integers(0, 30),
)
@example(keys=[], start=0)
@example(keys=EXTREMES, start=1)
def test_page_matches_slice_of_sorted_keys(spark, keys, start):
    page_df = KeyOrder(make_keys_df(spark, keys), "id").between(
        start, start + 25, "row_offset"
    )
    assert_rows(
        page_df.select("row_offset", "id"),
        list(enumerate(sorted(keys)))[start : start + 25],
    )


def test_every_row_has_a_range_number(spark):
    df = make_keys_df(spark, [None, -9, 3, 4, 8, 99])
    assert_rows(
        df.select("id", range_number("id", [3, 3, 7, 8])),
        [(None, 1), (-9, 1), (3, 1), (4, 3), (8, 4), (99, 4)],
    )


@given(weights=st.dictionaries(KEYS, st.integers(1, 50) | st.just(10**6), min_size=5))
@example(weights={})
@example(weights={4: 1})
def test_weighted_ranges_split_on_cumulative_weight(spark, weights):
    keys = sorted(weights)
    total_weight = sum(weights.values())
    preceding_weight = dict(
        zip(keys, accumulate((weights[key] for key in keys), initial=0))
    )
    expected = []
    for range_id, range_keys in groupby(
        keys, lambda key: 1 + 4 * preceding_weight[key] // total_weight
    ):
        ids = list(range_keys)
        expected.append(
            (range_id, ids[0], ids[-1], len(ids), sum(map(weights.get, ids)))
        )
    df = create_small_df(spark, weights.items(), "id bigint, size bigint")
    assert_rows(compute_weighted_ranges(df, "id", col("size"), 4), expected)


@pytest.mark.parametrize(
    "keys",
    [
        [5],
        [3, -8, 2**40],
        EXTREMES,
        [n**3 for n in range(-9_000, 11_000)],
        [2**62 + 1 + n for n in range(5_000)],
    ],
    ids=["one", "few", "extremes", "gaps", "beyond_doubles"],
)
def test_approximate_ranges_stay_within_error_bounds(spark, keys):
    keys = sorted(keys)
    range_ids, upper_bounds, sizes = zip(
        *collect_rows(compute_approximate_ranges(make_keys_df(spark, keys), "id", 16))
    )
    assert range_ids == tuple(range(1, 17))
    assert set(upper_bounds) <= set(keys) and upper_bounds[-1] == keys[-1]
    assert list(accumulate(sizes)) == [
        bisect_right(keys, bound) for bound in upper_bounds
    ]
    for range_id, rank in zip(range_ids, accumulate(sizes)):
        assert abs(rank - range_id * len(keys) / 16) <= 0.001 * len(keys) + 1


def test_empty_table_has_no_approximate_ranges(spark):
    assert compute_approximate_ranges(make_keys_df(spark, []), "id", 16).count() == 0


def test_balanced_ranges_reject_invalid_arguments(spark):
    with pytest.raises(UnsupportedTypeError):
        compute_balanced_ranges(create_small_df(spark, [("a",)], "id string"), "id", 4)
    with pytest.raises(ValueError):
        compute_balanced_ranges(spark.range(3), "id", 0)

"""Check jobs with no exact SQL equivalent against brute-force results and their error bounds."""

import csv
import io
from datetime import datetime
from math import sqrt

import numpy as np
import pyarrow.parquet as pq

from rowferry.jobs import load_expected_sql, validation
from tests.support import connect_duckdb, collect_rows


def as_text(value):
    match value:
        case None | "":
            return None
        case bool():
            return "t" if value else "f"
        case bytes():
            return "\\x" + value.hex()
        case datetime():
            return value.isoformat(" ", "seconds")
    return str(value)


def test_sampled_mismatch_rate_approximates_true_rate(spark, data_root):
    data_dir = data_root / "sf0.01"
    diffs = (
        connect_duckdb(data_dir)
        .execute(load_expected_sql()["replica_row_diff"])
        .fetchall()
    )
    ((total_rows, sample_size, _, sampled_rate),) = collect_rows(
        validation.verify_replica_sample(spark, str(data_dir))
    )
    true_rate = sum(diff[1] != "extra" for diff in diffs) / total_rows
    assert abs(sample_size - total_rows / 10) <= 1.5 * sqrt(total_rows) + 1
    assert abs(sampled_rate - true_rate) <= 5 * sqrt(
        true_rate * (1 - true_rate) / sample_size
    )

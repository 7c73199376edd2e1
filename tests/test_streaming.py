from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from rowferry.frames import create_small_df
from rowferry.jobs.forum import COMMENT_LAYOUT
from rowferry.operators.changes import store_snapshot
from rowferry.operators.ranges import compute_balanced_ranges
from rowferry.streaming.monitors import track_lag, track_progress
from rowferry.streaming.replicate import append_rows, load_deliveries, merge_feed
from rowferry.streaming.running import start
from tests.support import assert_rows, make_comment_record, make_deliveries_df


@pytest.fixture(params=["before_commit", "after_commit"])
def feed_with_crash(request, spark, tmp_path, monkeypatch):
    """Stream one batch per run, failing the second run at the table commit and then retrying it."""

    def feed_batches(batches, consumer, table):
        original_commit = table.commit

        def failing_commit(contents, **metadata):
            if request.param == "after_commit":
                original_commit(contents, **metadata)
            raise InterruptedError

        def run_query():
            stream_df = spark.readStream.schema(batches[0].schema).parquet(
                f"{tmp_path}/inbox"
            )
            checkpoint = f"{tmp_path}/checkpoint"
            start(
                spark, consumer(stream_df), checkpoint, availableNow=True
            ).awaitTermination()

        for batch_index, batch_df in enumerate(batches):
            batch_df.write.mode("append").parquet(f"{tmp_path}/inbox")
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(table, "commit", failing_commit)
                    run_query()
            run_query()

    return feed_batches


def test_rows_are_appended_exactly_once(spark, target, feed_with_crash):
    table = target.table("t")
    batches = [spark.range(5, 7), spark.range(9, 10), spark.range(1)]
    feed_with_crash(
        batches, lambda stream_df: append_rows(stream_df, table, "id"), table
    )
    assert_rows(table.read(), [(0,), (5,), (6,), (9,)])
    assert table.facts["next_id"] == 10


def test_late_changes_do_not_overwrite_newer_changes(spark, target, feed_with_crash):
    table = target.table("t")
    store_snapshot(
        table,
        create_small_df(spark, [(1, "a")], "id int, name string"),
        keep_deleted=True,
    )
    changes = [
        [(5, "D", 1, None), (1, "I", 2, "b")],
        [(4, "U", 1, "late"), (6, "U", 2, "c")],
    ]
    schema = "change_seq bigint, op string, id int, name string"
    batches = [create_small_df(spark, batch, schema) for batch in changes]
    feed_with_crash(
        batches, lambda stream_df: merge_feed(stream_df, table, "id"), table
    )
    assert_rows(table.read(), [(1, None, True, 5), (2, "c", False, 6)])


def test_keeps_latest_valid_delivery_per_file(spark, target, feed_with_crash):
    table, accepted_table, rejects_table = map(
        target.table, ("rows", "accepted", "rejects")
    )
    duplicate = (1, 1, "repeated", make_comment_record(1))
    delivery_batches = [
        [
            duplicate,
            (2, 1, "emptied", make_comment_record(2)),
            (9, 1, "empty", ""),
            (3, 1, "mended", make_comment_record(3)),
        ],
        [
            duplicate,
            duplicate,
            (6, 1, "emptied", ""),
            (7, 1, "mended", make_comment_record(7)),
            (11, 1, "x", '"'),
        ],
        [
            (4, 1, "empty", make_comment_record(4)),
            (8, 1, "mended", make_comment_record("x")),
        ],
    ]
    feed_with_crash(
        [make_deliveries_df(spark, files) for files in delivery_batches],
        lambda stream_df: load_deliveries(
            stream_df, COMMENT_LAYOUT, table, accepted_table, rejects_table
        ),
        table,
    )
    assert_rows(table.read().select("file_id", "id"), [(1, 1), (7, 7)])
    assert_rows(rejects_table.read().select("file_id"), [(8,), (11,)])


def test_lag_metrics_ignore_duplicate_changes(spark, target, feed_with_crash):
    hour = datetime(2024, 3, 10, 2)
    metrics_table = target.table("lag")
    lag_seconds = {1: -3, 2: 600, 3: 600.5, 4: 1.5}
    batches = [
        create_small_df(
            spark,
            [
                (seq, hour, hour + timedelta(seconds=lag_seconds[seq]))
                for seq in change_seqs
            ],
            "change_seq bigint, committed_at timestamp_ntz, captured_at timestamp_ntz",
        )
        for change_seqs in ([1, 1, 2], [2, 3], [1, 3, 4])
    ]
    feed_with_crash(
        batches, lambda stream_df: track_lag(stream_df, metrics_table), metrics_table
    )
    assert_rows(
        metrics_table.read().drop("total_lag_seconds"),
        [(hour, 4, 1, 600.5, 300.5, True)],
    )


def test_progress_counts_only_distinct_source_keys(spark, target, feed_with_crash):
    source_df = spark.range(0, 8, 2)
    progress_table = target.table("progress")
    key_ranges = compute_balanced_ranges(source_df, "id", 2)
    id_batches = [[0, 0, -9], [0, 2, 3], [2, 6, 99]]
    feed_with_crash(
        [
            create_small_df(spark, [(n,) for n in ids], "id bigint")
            for ids in id_batches
        ],
        lambda stream_df: track_progress(
            stream_df, source_df, "id", key_ranges, progress_table
        ),
        progress_table,
    )
    assert_rows(progress_table.read(), [(1, 2, 6, 2, 100.0), (2, 2, 3, 1, 50.0)])

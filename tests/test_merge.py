from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from rowferry.errors import (
    ConcurrentCommitError,
    ConstraintViolationError,
    SchemaMismatchError,
)
from rowferry.frames import create_small_df
from rowferry.operators import merge
from rowferry.operators.compaction import compact
from rowferry.operators.copy import copy_by_month
from rowferry.operators.lookup import Lookup
from tests.support import assert_rows, get_data_files

NOTES_SCHEMA = "id bigint, note string"


def make_target_table(spark, target, rows, schema=NOTES_SCHEMA):
    table = target.table("t")
    table.replace(create_small_df(spark, rows, schema))
    return table


def day(day_of_month, microsecond=0):
    return datetime(2024, 3, day_of_month, 2, 30, 0, microsecond)


@pytest.mark.parametrize("broadcast_markers", [1_000, 0])
def test_upsert_writes_only_changed_rows(spark, target, monkeypatch, broadcast_markers):
    monkeypatch.setattr("rowferry.sources.parquet.BROADCAST_MARKERS", broadcast_markers)
    table = target.table("t")
    table.replace(spark.range(200_000).withColumn("note", lit("old")))
    for note in ("new", "newer"):
        merge.upsert(
            table, spark.range(0, 200_000, 5_000).withColumn("note", lit(note)), "id"
        )
    raw_reader = spark.read.schema(NOTES_SCHEMA).option("recursiveFileLookup", True)
    assert raw_reader.parquet(f"{table.location}/data").count() == 200_000 + 2 * (
        40 + 40
    )
    expected_counts = [("old", 199_960), ("newer", 40)]
    assert_rows(table.read().groupBy("note").count(), expected_counts)

    assert not table.unused_folders() and table.contents.deleted_rows == 80
    compact(table)
    assert len(table.unused_folders()) == 5 and table.contents.deleted_rows == 0
    assert_rows(table.read().groupBy("note").count(), expected_counts)


def test_upsert_distinguishes_partitions_from_same_load(spark, target):
    schema = "id int, at timestamp_ntz"
    table = target.table("t")
    april_row = (2, datetime(2024, 4, 1))
    partitioned_schema = f"{schema}, load_month string"
    copy_by_month(create_small_df(spark, [(1, day(1)), april_row], schema), table, "at")
    merge.upsert(
        table,
        create_small_df(spark, [(1, day(2), "2024-03")], partitioned_schema),
        "id",
    )
    assert_rows(table.read(), [(1, day(2)), april_row])


def test_merge_fails_on_concurrent_commit(spark, target):
    table = make_target_table(spark, target, [(1, "a")])

    def rewrite_with_concurrent_append(df):
        target.table("t").append(create_small_df(spark, [(2, "b")], NOTES_SCHEMA))
        return df.withColumn("note", lit("lost"))

    with pytest.raises(ConcurrentCommitError):
        merge.rewrite_keys(
            table, Lookup(spark.range(1, 2), ["id"]), rewrite_with_concurrent_append
        )
    assert_rows(table.read(), [(1, "a"), (2, "b")])


def test_schema_mismatch_leaves_table_unchanged(spark, target):
    table = target.table("t")
    df = create_small_df(spark, [(1, day(1))], "id int, at timestamp_ntz")
    copy_by_month(df, table, "at")
    with pytest.raises(SchemaMismatchError):
        merge.upsert(table, df.drop("at"), "id")
    assert_rows(table.read(), [(1, day(1))])


def test_repair_reconciles_target_and_is_idempotent(spark, target, join_strategy):
    source_df = create_small_df(
        spark, [(1, "same"), (2, ""), (3, "new"), (4, "twice"), (5, "x")], NOTES_SCHEMA
    )
    target_rows = [
        (1, "same"),
        (2, ""),
        (4, "twice"),
        (4, "twice"),
        (5, "x "),
        (6, "gone"),
        (6, None),
    ]
    table = make_target_table(spark, target, target_rows)
    assert_rows(
        merge.with_merge_actions(table, merge.repair(table, source_df, "id"), "id"),
        [
            (1, "same", "kept"),
            (2, None, "replaced"),
            (3, "new", "inserted"),
            (4, "twice", "replaced"),
            (5, "x", "replaced"),
        ],
    )
    assert table.facts["last_repair"] == {
        "inserted": 1,
        "replaced": 3,
        "deleted": 1,
        "kept": 1,
    }
    assert merge.repair(table, source_df, "id").count() == 0


def test_recopies_only_blocks_with_checksum_mismatch(spark, target):
    source_rows = [(1, "intact"), (11, "right"), (12, "neighbour"), (21, "lost")]
    table = make_target_table(spark, target, source_rows[:1])
    intact_files = get_data_files(table)
    table.append(
        create_small_df(
            spark, [(11, "wrong"), (12, "neighbour"), (-1, "deleted")], NOTES_SCHEMA
        )
    )
    recopied_df = merge.recopy_blocks(
        table, create_small_df(spark, source_rows, NOTES_SCHEMA), "id", 10
    )
    assert_rows(recopied_df, [(-10, 0, 1), (10, 2, 2), (20, 1, 0)])
    assert_rows(table.read(), source_rows)
    assert intact_files < get_data_files(table)


def test_sync_upserts_rows_at_or_after_watermark(spark, target):
    schema = "id int, made timestamp_ntz, edited timestamp_ntz"
    timestamp_cols = ["made", "edited"]
    target_rows = [
        (1, day(1), None),
        (1, day(1), None),
        (2, day(2), day(10)),
        (3, day(3), None),
    ]
    table = make_target_table(spark, target, [*target_rows, target_rows[-1]], schema)
    source_rows = [
        (2, day(2), day(10)),
        (3, day(3), day(11, 9)),
        (4, day(9), None),
        (5, day(12), day(1)),
    ]
    expected_rows = [*target_rows[:3], (3, day(3), day(11)), source_rows[-1]]
    for expected_actions in (
        [(2, "updated"), (3, "updated"), (5, "inserted")],
        [(5, "updated")],
    ):
        actions_df = merge.sync_since_watermark(
            table, create_small_df(spark, source_rows, schema), "id", timestamp_cols
        )
        assert_rows(actions_df, expected_actions)
        assert_rows(table.read(), expected_rows)
        assert table.facts["watermark"] == "2024-03-12 02:30:00"


def test_appends_new_rows_and_columns_without_rewriting_files(spark, target):
    table = make_target_table(spark, target, [(2, "old"), (2, "old")])
    old_files = get_data_files(table)
    rows = [("s", "lost", 1), ("s", "", 3)]
    source_df = create_small_df(spark, rows, "state string, note string, id bigint")
    assert merge.append_new_rows(table, source_df, "id") == 2
    assert merge.append_new_rows(table, source_df, "id") == 3
    assert_rows(table.read(), [(2, "old", None), (2, "old", None), (3, None, "s")])
    assert old_files < get_data_files(table)
    assert table.facts["max_id"] == 3


def test_deduplicate_keeps_one_whole_row_per_key(spark, target):
    rows = [
        (1, "z", True, None),
        (1, "a", False, day(1)),
        (2, None, True, None),
        (2, "\uffff", True, None),
        (2, "\U0001f600", None, None),
        (2, "\U0001f600", False, None),
    ]
    df = create_small_df(
        spark, rows, "id int, note string, flag boolean, edited timestamp_ntz"
    )
    table = target.table("t")
    merge.deduplicate(df, table, "id", "edited")
    assert_rows(table.read(), [(*rows[1], 2), (*rows[-1], 4)])
    assert table.facts["primary_key"] == ["id"]
    with pytest.raises(ConstraintViolationError):
        merge.deduplicate(df, table, "note", "edited")

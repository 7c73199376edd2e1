import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, md5

from rowferry.errors import ConcurrentCommitError, CountMismatchError
from rowferry.operators import merge
from rowferry.operators.compaction import compact
from tests.support import assert_rows, get_data_files, local_path, collect_rows


def make_notes_df(spark, start, end, tasks=1):
    return spark.range(start, end, 1, tasks).withColumn(
        "note", md5(col("id").cast("string"))
    )


def get_file_sizes(table):
    return [
        size for (size,) in collect_rows(table.files(table.contents.folders)[["bytes"]])
    ]


def test_compacts_small_table_into_single_file_of_live_rows(spark, target):
    table = target.table("t")
    for _ in range(2):
        table.append(make_notes_df(spark, 0, 12, tasks=12))
    merge.delete_missing_from_source(table, spark.range(10), "id")
    expected = 2 * collect_rows(make_notes_df(spark, 0, 10))

    result = compact(table, file_bytes=3_000)
    assert result.bytes_before > 3 * 3_000 and result.files_after == 1
    assert table.facts["compaction"] == result._asdict()
    assert_rows(table.read(), expected)
    (file,) = table.read().inputFiles()
    assert pq.read_metadata(local_path(file)).num_rows == result.rewritten_rows == 20
    unused_files = {
        local_path(path) for (path,) in collect_rows(table.unused_files()[["path"]])
    }
    assert unused_files == set(local_path(table.location).rglob("*.parquet")) - {
        local_path(file)
    }

    assert compact(target.table("t"), file_bytes=3_000).rewritten_rows == 0
    assert table.read().inputFiles() == [file]


def test_target_size_files_are_rewritten_only_after_row_deletion(spark, target):
    table = target.table("t")
    table.replace(make_notes_df(spark, 0, 20_000))
    compact(table, file_bytes=100_000)
    assert len(get_file_sizes(table)) > 4 and all(
        66_000 < size < 150_000 for size in get_file_sizes(table)
    )
    compacted_files = get_data_files(table)

    table.append(make_notes_df(spark, -3, 0, tasks=3))
    assert compact(table, file_bytes=100_000).rewritten_rows == 3
    assert (
        compacted_files < get_data_files(table)
        and len(get_data_files(table)) == len(compacted_files) + 1
    )

    merge.delete_missing_from_source(table, spark.range(-3, 19_999), "id")
    assert compact(table, file_bytes=100_000).rewritten_rows == 20_002
    assert_rows(table.read(), collect_rows(make_notes_df(spark, -3, 19_999)))


def test_preserves_partitions_and_map_columns(spark, target):
    table = target.table("t")
    df = spark.range(8).selectExpr("id", "map('a', id) AS tags", "int(id % 2) AS half")
    table.commit(table.stage(df, ["half"], partition_by="half"))
    assert compact(table).files_after == 2
    assert_rows(table.read("half"), collect_rows(df))


def test_leaves_no_data_files_when_all_rows_are_deleted(spark, target):
    table = target.table("t")
    table.replace(make_notes_df(spark, 0, 3))
    merge.delete_missing_from_source(table, spark.range(0), "id")
    assert compact(table).files_after == 0
    assert table.read().isEmpty() and table.schema.names == ["id", "note"]


def test_does_not_overwrite_concurrent_commit(spark, target, monkeypatch):
    table = target.table("t")
    table.replace(spark.range(2))
    original_stage = table.stage

    def stage_after_concurrent_append(*args):
        target.table("t").append(spark.range(2, 3))
        return original_stage(*args)

    monkeypatch.setattr(table, "stage", stage_after_concurrent_append)
    with pytest.raises(ConcurrentCommitError):
        compact(table)
    assert_rows(table.read(), [(0,), (1,), (2,)])


def test_does_not_commit_files_with_changed_values(spark, target, monkeypatch):
    table = target.table("t")
    table.replace(spark.range(2))
    original_stage = table.stage
    monkeypatch.setattr(
        table, "stage", lambda df, *args: original_stage(spark.range(1, 3), *args)
    )
    with pytest.raises(CountMismatchError):
        compact(table)
    assert_rows(table.read(), [(0,), (1,)])

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from rowferry.errors import (
    ConcurrentCommitError,
    TableNotFoundError,
    SameTableError,
    SchemaMismatchError,
)
from rowferry.frames import run_concurrently
from rowferry.operators.compaction import TARGET_FILE_BYTES, compact
from rowferry.sources.files import Folder, VersionedManifest
from rowferry.sources.parquet import ParquetFiles, ParquetTable
from rowferry.sources.tables import check_no_overlap
from tests.support import assert_rows, local_path


def test_table_exists_only_after_first_commit(spark, target):
    table = target.table("t")
    staged = table.stage(spark.range(2))
    assert not table.exists() and table.facts == {}
    with pytest.raises(TableNotFoundError):
        table.read()
    table.commit(staged, origin="test")
    assert_rows(target.table("t").read(), [(0,), (1,)])
    assert target.table("t").facts == {"origin": "test"}


def test_failed_write_preserves_existing_rows(spark, target):
    table = target.table("t")
    table.replace(spark.range(1))
    fail_on_last_row = when(col("id") < 99, col("id")).otherwise(
        raise_error("broken source")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(spark.range(100).select(fail_on_last_row.alias("id")))
    assert_rows(table.read(), [(0,)])


def test_reader_keeps_snapshot_when_table_is_replaced(spark, target):
    table = target.table("t")
    table.replace(spark.range(1))
    table.record(watermark="old")
    snapshot_df = table.read()
    target.table("t").replace(snapshot_df.select((col("id") + 5).alias("id")))
    assert_rows(snapshot_df, [(0,)])
    assert_rows(table.read(), [(5,)])
    assert table.facts == {}
    (unused_folder,) = table.unused_folders()
    assert {local_path(file).parent for file in snapshot_df.inputFiles()} == {
        local_path(unused_folder)
    }


def test_append_adds_new_columns_but_rejects_type_changes(spark, target):
    table = target.table("t")
    table.append(spark.range(1))
    table.append(spark.sql("SELECT 'new' AS note, 7L AS id"))
    assert_rows(table.read(), [(0, None), (7, "new")])
    with pytest.raises(SchemaMismatchError):
        table.append(spark.sql("SELECT 'seven' AS id"))
    with pytest.raises(SchemaMismatchError):
        table.replace(spark.range(1))


def test_commit_added_is_idempotent(spark, target):
    table = target.table("t")
    staged = table.stage(spark.range(1))
    table.commit_added(staged)
    table.commit_added(staged)
    assert_rows(table.read(), [(0,)])


def test_concurrent_appends_all_commit_and_can_be_compacted(spark, target):
    table = target.table("t")
    run_concurrently(spark, lambda n: table.append(spark.range(n, n + 1)), range(6))
    table.record(watermark="kept")
    result = compact(table)
    assert_rows(table.read(), [(n,) for n in range(6)])
    (folder,) = table.contents.folders
    compaction_metadata = {
        "compaction": result._asdict(),
        "compacted": [TARGET_FILE_BYTES, folder],
    }
    assert table.facts == {"watermark": "kept", **compaction_metadata}


def test_manifest_write_fails_on_concurrent_commit(spark, tmp_path, monkeypatch):
    folder = Folder(spark, str(tmp_path))
    original_create = folder.create

    def create_after_concurrent_write(name, text):
        VersionedManifest(Folder(spark, str(tmp_path))).write({"writer": "other"})
        original_create(name, text)

    monkeypatch.setattr(folder, "create", create_after_concurrent_write)
    with pytest.raises(ConcurrentCommitError):
        VersionedManifest(folder).write({"writer": "this"})
    assert VersionedManifest(folder).read() == {"writer": "other"}


@pytest.mark.parametrize(
    "name", ["..", "a/b", "Order Details", "[x]*?{y}", "_hidden", "größe=1"]
)
def test_table_name_cannot_escape_target_directory(spark, target, name):
    table = target.table(name)
    table.replace(spark.range(1))
    assert_rows(table.read(), [(0,)])
    assert local_path(table.location).parent == local_path(target.folder)


def test_rejects_overlapping_source_and_target_paths(spark, tmp_path):
    source = ParquetFiles(spark, f"{tmp_path}/posts")
    for overlapping_path in (
        f"file:{tmp_path}/x/../posts",
        f"{tmp_path}/posts/copy",
        str(tmp_path),
    ):
        with pytest.raises(SameTableError):
            check_no_overlap(source, ParquetTable(spark, overlapping_path))
    check_no_overlap(source, ParquetTable(spark, f"{tmp_path}/posts_copy"))

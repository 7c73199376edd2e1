"""File compaction, which restores read performance after repeated appends and merges."""

import dataclasses
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit, struct, to_json, xxhash64

from rowferry.errors import CountMismatchError
from rowferry.functions.digests import row_hash
from rowferry.functions.names import column
from rowferry.sources.parquet import TableSnapshot, ParquetTable

TARGET_FILE_BYTES = 128 << 20
# The average file size is acceptable if it is within this factor of the target size.
SIZE_TOLERANCE = 1.5

_MAX_SIZING_PASSES = 5


class CompactionResult(NamedTuple):
    """File counts and sizes before and after compaction, including delete marker files."""

    files_before: int
    bytes_before: int
    files_after: int
    bytes_after: int
    rewritten_rows: int


def compact(
    table: ParquetTable, file_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Rewrite a table into files of about `file_bytes`, keeping only its live rows.

    Loads whose files already have that size and no deleted rows are skipped, so the cost scales
    with the amount of change. Once their checksum is verified, the new files replace the old in one
    commit, and the result is recorded in `table.facts` under `compaction`. If another writer
    commits concurrently, its commit is preserved and `ConcurrentCommitError` is raised.
    """
    if file_bytes < 1:
        raise ValueError("a file must hold at least one byte")
    snapshot = table.contents
    stats_before = _get_file_stats(table, snapshot.folders + snapshot.deletions)
    all_rows_live = not (snapshot.deletions or snapshot.discarded)
    if all_rows_live and table.facts.get("compacted") == [
        file_bytes,
        *snapshot.folders,
    ]:
        return CompactionResult(*stats_before, *stats_before, 0)

    retained_folders = _find_compacted_folders(table, snapshot, file_bytes)
    folders_to_rewrite = tuple(
        folder for folder in snapshot.folders if folder not in retained_folders
    )
    if all_rows_live and not folders_to_rewrite:
        return CompactionResult(*stats_before, *stats_before, 0)
    staged, row_count = _rewrite(
        table, dataclasses.replace(snapshot, folders=folders_to_rewrite), file_bytes
    )
    compacted = dataclasses.replace(
        staged, folders=(*sorted(retained_folders), *staged.folders)
    )
    result = CompactionResult(
        *stats_before, *_get_file_stats(table, compacted.folders), row_count
    )
    facts = {
        "compaction": result._asdict(),
        "compacted": [file_bytes, *compacted.folders],
    }
    table.commit(compacted, based_on=snapshot, **facts)
    return result


def _find_compacted_folders(
    table: ParquetTable, snapshot: TableSnapshot, file_bytes: int
) -> set[str]:
    """Return the folders of the loads that need no compaction.

    Such a load totals at least `file_bytes`, has files near that size, and has no deleted rows.
    """
    if snapshot.discarded:
        return set()
    files_with_deletes = table.marked_files(snapshot).withColumn("is_marked", lit(True))
    is_near_target = avg("bytes").between(
        file_bytes / SIZE_TOLERANCE, file_bytes * SIZE_TOLERANCE
    )
    is_compacted = (
        is_near_target & (F.sum("bytes") >= file_bytes) & (count("is_marked") == 0)
    )
    files_by_load = (
        table.files(snapshot.folders)
        .join(files_with_deletes, "file_name", "left")
        .groupBy("load")
    )
    compacted_loads = {
        row.load
        for row in files_by_load.agg(is_compacted.alias("keep"))
        .filter("keep")
        .collect()
    }
    return {
        folder for folder in snapshot.folders if folder.split("/")[1] in compacted_loads
    }


def _rewrite(
    table: ParquetTable, snapshot: TableSnapshot, file_bytes: int
) -> tuple[TableSnapshot, int]:
    """Stage the rows in files of the target size; return the staged snapshot and row count."""
    df = table.open(snapshot, *snapshot.labels)
    expected = _checksum(df)
    if not expected.rows:
        return TableSnapshot(df.schema, (), snapshot.labels, snapshot.partition_by), 0
    _, stored_bytes = _get_file_stats(table, snapshot.folders)
    output_bytes = (
        stored_bytes * expected.rows / (expected.rows + snapshot.deleted_rows)
    )
    # Small files compress poorly, so the first estimate can be far off; retry with the actual size.
    for _ in range(_MAX_SIZING_PASSES):
        num_files = max(round(output_bytes / file_bytes), 1)
        repartitioned = _repartition_evenly(df, num_files, snapshot.partition_by)
        staged = table.stage(repartitioned, snapshot.labels, snapshot.partition_by)
        _, output_bytes = _get_file_stats(table, staged.folders)
        fill_ratio = max(output_bytes, file_bytes) / (num_files * file_bytes)
        if 1 / SIZE_TOLERANCE <= fill_ratio <= SIZE_TOLERANCE:
            break
    if _checksum(table.open(staged, *staged.labels)) != expected:
        raise CountMismatchError(
            f"the compacted files of {table.location} hold other rows"
        )
    return staged, expected.rows


def _repartition_evenly(
    df: DataFrame, num_files: int, partition_by: str | None
) -> DataFrame:
    """Repartition rows evenly, spreading each table partition over as few tasks as possible."""
    if partition_by:
        return df.repartitionByRange(num_files, column(partition_by), _hash(df))
    return df.repartition(num_files)


def _hash(df: DataFrame) -> Column:
    if any("map<" in dtype or "variant" in dtype for _, dtype in df.dtypes):
        # Spark cannot hash map or variant columns.
        return xxhash64(to_json(struct(*map(column, df.columns))))
    return row_hash(df.columns)


def _checksum(df: DataFrame) -> Row:
    """Return the row count (`rows`) and a hash sum to detect lost, duplicated or modified rows."""
    return df.agg(
        count("*").alias("rows"), F.sum(_hash(df).cast("decimal(28,0)"))
    ).first()


def _get_file_stats(table: ParquetTable, folders: tuple[str, ...]) -> tuple[int, int]:
    return tuple(
        table.files(folders).selectExpr("count(*)", "nvl(sum(bytes), 0)").first()
    )

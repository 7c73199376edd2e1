"""Streaming queries that keep a target table in sync. Each returns a writer for `running.start`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rowferry.functions.csv_decode import RecordLayout
from rowferry.operators.changes import merge_changes
from rowferry.operators.deliveries import ParsedFiles, parsed_files
from rowferry.operators.identity import get_counter_update, align_identity
from rowferry.operators.lookup import Lookup
from rowferry.operators.merge import rewrite_keys
from rowferry.sources.csv_records import FILE
from rowferry.sources.parquet import ParquetTable
from rowferry.sources.tables import Facts
from rowferry.streaming.running import foreach_batch_idempotent
from rowferry.workspace import cached


def append_rows(
    stream: DataFrame, target: ParquetTable, identity: str
) -> DataStreamWriter:
    """Append every row exactly once and advance the identity counter in the same commit."""
    target.create_if_missing(stream.schema)
    if "identity" not in target.facts:
        align_identity(target, identity)

    def write_batch(batch_df: DataFrame, batch_metadata: Facts) -> None:
        staged = target.stage(batch_df)
        target.commit_added(
            staged, **batch_metadata, **get_counter_update(target, target.open(staged))
        )

    return foreach_batch_idempotent(stream, target, write_batch)


def merge_feed(feed: DataFrame, target: ParquetTable, key: str) -> DataStreamWriter:
    """Merge a change feed into a table initialised by `store_snapshot` with tombstones."""

    def write_batch(batch_df: DataFrame, batch_metadata: Facts) -> None:
        merge_changes(target, batch_df, key, **batch_metadata)

    return foreach_batch_idempotent(feed, target, write_batch)


def load_deliveries(
    deliveries: DataFrame,
    layout: RecordLayout,
    target: ParquetTable,
    accepted: ParquetTable,
    rejects: ParquetTable,
) -> DataStreamWriter:
    """Sync the target to contain exactly the records of each file's latest valid delivery.

    `accepted` tracks valid deliveries, since an empty one supersedes earlier ones without leaving
    a row in the target. Replays are safe because the target commits last and appends to the other
    two tables are idempotent.
    """
    target.create_if_missing(ParsedFiles.of(deliveries, layout).valid_rows().schema)
    accepted.create_if_missing(deliveries.select("file_id", *FILE).schema)

    def write_batch(batch_df: DataFrame, batch_metadata: Facts) -> None:
        with parsed_files(batch_df, layout) as parsed:
            valid_files_df = parsed.sound().files()
            for table, df in ((rejects, parsed.rejected()), (accepted, valid_files_df)):
                if not batch_metadata.items() <= table.facts.items():
                    table.append(df, **batch_metadata)
            # All valid deliveries to date for the files in this batch.
            history_df = Lookup(valid_files_df.select(*FILE).distinct(), FILE).matching(
                accepted.read()
            )
            latest_df = history_df.groupBy(*FILE).agg(F.max("file_id").alias("file_id"))
            unchanged_df = latest_df.join(valid_files_df, "file_id", "left_anti")
            stale_ids_df = history_df.select("file_id").subtract(
                unchanged_df.select("file_id")
            )
            new_files_df = (
                valid_files_df.join(latest_df, "file_id", "left_semi")
                .groupBy("file_id")
                .count()
            )
            with cached(stale_ids_df), cached(new_files_df):
                new_rows_df = _deduplicate_file_rows(parsed.valid_rows(), new_files_df)
                rewrite_keys(
                    target,
                    Lookup(stale_ids_df, ["file_id"]),
                    lambda _: new_rows_df,
                    **batch_metadata
                )

    return foreach_batch_idempotent(deliveries, target, write_batch)


def _deduplicate_file_rows(df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return deduplicated rows for the given files, shuffling only files with `count` above 1."""
    unique_df, duplicated_df = (
        Lookup(files_df.filter(condition).select("file_id"), ["file_id"]).matching(df)
        for condition in ("count = 1", "count > 1")
    )
    return unique_df.union(duplicated_df.dropDuplicates(["file_id", "record_no"]))

"""Full-refresh copies that overwrite a target and validate its row count."""

import logging
from collections import Counter
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, col, element_at, lit, pmod

from rowferry.errors import CountMismatchError, check_counts_match
from rowferry.frames import count_each
from rowferry.functions.digests import row_hash
from rowferry.functions.names import column
from rowferry.functions.values import calendar_month
from rowferry.operators.chunks import CHUNK_ROWS, chunks_as_scanned
from rowferry.operators.constraints import flag_orphans
from rowferry.operators.project import align_to_schema, normalise
from rowferry.operators.ranges import compute_balanced_ranges, range_number
from rowferry.sources.csv_stage import CsvStage, Export
from rowferry.sources.jdbc import JdbcTable
from rowferry.sources.parquet import SLICE_LABEL, TableSnapshot, ParquetTable
from rowferry.sources.tables import (
    Audit,
    Facts,
    TargetTable,
    noop_audit,
    build_key_slices,
    check_no_overlap,
)

log = logging.getLogger(__name__)

MAX_RETRIES = 2
MONTH_LABEL = "load_month"


def copy_rows(
    df: DataFrame,
    target: TargetTable,
    *,
    recreate: bool = False,
    source_rows: int | None = None,
    audit: Audit = noop_audit,
) -> int:
    """Overwrite the target with `df`, values unchanged, and return the stored row count.

    Parquet targets are replaced atomically, and database targets are loaded with batched inserts.
    The stored count must equal `source_rows`, which is computed here if not provided. The copy is
    retried on a mismatch: if an executor is lost just after its task commits, the database keeps
    the inserts and Spark reruns the task, creating duplicates. An `audit` that already scans the
    stored rows can return `rows_stored` to avoid a separate count.
    """
    rows_read = df.count() if source_rows is None else source_rows

    def audit_with_count_check(stored_df: DataFrame) -> Facts:
        facts = audit(stored_df) or {}
        rows_stored = (
            facts["rows_stored"] if "rows_stored" in facts else stored_df.count()
        )
        check_counts_match(f"rows stored in {target.location}", rows_read, rows_stored)
        return {**facts, "rows_read": rows_read, "rows_stored": rows_stored}

    for _ in range(MAX_RETRIES):
        try:
            target.replace(df, recreate=recreate, audit=audit_with_count_check)
            return rows_read
        except CountMismatchError as mismatch:
            log.warning("copying again, because of %s", mismatch)
    target.replace(df, recreate=recreate, audit=audit_with_count_check)
    return rows_read


def copy_through_csv(
    df: DataFrame,
    stage: CsvStage,
    target: TargetTable,
    *,
    chunk_rows: int = CHUNK_ROWS,
    compression: str | None = None,
    source_rows: int | None = None,
    audit: Audit = noop_audit,
) -> Export:
    """Export a table as CSV chunks and rebuild the target from those files."""
    export = stage.export(chunks_as_scanned(df, chunk_rows), compression)
    log.info(
        "%s: %d chunks, %d bytes staged",
        stage.table,
        export.chunks,
        export.staged_bytes,
    )

    def audit_with_staged_bytes(stored_df: DataFrame) -> Facts:
        return {"staged_bytes": export.staged_bytes, **(audit(stored_df) or {})}

    expected_rows = export.row_count if source_rows is None else source_rows
    copy_rows(
        export.load(),
        target,
        recreate=True,
        source_rows=expected_rows,
        audit=audit_with_staged_bytes,
    )
    return export


def copy_between_databases(
    source: JdbcTable, target: JdbcTable, key: str, num_ranges: int = 4
) -> int:
    """Overwrite a JDBC table with normalised source rows, using one reader per balanced key range."""
    check_no_overlap(source, target)
    keys_df = source.read_keys(key)
    key_ranges = compute_balanced_ranges(keys_df, key, num_ranges)
    df = source.read_slices(
        key, build_key_slices([key_range.max_id for key_range in key_ranges])
    )
    if target.exists():
        df = align_to_schema(df, target.schema)
    return copy_rows(normalise(df), target, source_rows=keys_df.count())


def copy_by_value_ranges(
    df: DataFrame, target: ParquetTable, key: str, num_ranges: int
) -> list[int]:
    """Copy a table, range-partitioned by a column that may be skewed, non-unique or nullable.

    Equal keys share a range, and null keys go to the first. Returns each range's upper bound.
    """
    upper_keys = [
        key_range.max_id for key_range in compute_balanced_ranges(df, key, num_ranges)
    ]
    labelled_df = df.select("*", range_number(key, upper_keys).alias(SLICE_LABEL))
    # A hot key collapses several quantiles into one range, so salt it with one writer per quantile.
    quantile_counts = Counter(upper_keys)
    writer_counts = lit(
        [quantile_counts[upper_key] for upper_key in upper_keys] or [num_ranges]
    )
    salt = pmod(row_hash(df.columns), element_at(writer_counts, col(SLICE_LABEL)))
    target.commit(
        _stage_partitions(labelled_df, target, SLICE_LABEL, salt), upper_keys=upper_keys
    )
    return upper_keys


def copy_by_month(df: DataFrame, target: ParquetTable, time_col: str) -> list[str]:
    """Normalise and copy a table, partitioned by the month of `time_col`, and return the months."""
    staged = _stage_months(df, target, time_col)
    target.commit(staged)
    return sorted(month for month in staged.partition_values() if month[0].isdigit())


def reload_month(
    df: DataFrame, target: ParquetTable, time_col: str, month: str
) -> None:
    """Overwrite one `yyyy-MM` partition, leaving the files of all other months untouched."""
    first_day = lit(f"{month}-01").cast("date")
    time_type = df.schema[time_col].dataType
    start = first_day.cast(time_type)
    end = add_months(first_day, 1).cast(time_type)
    month_df = df.filter((column(time_col) >= start) & (column(time_col) < end))
    target.replace_partitions(_stage_months(month_df, target, time_col), [month])


def copy_without_orphans(
    df: DataFrame,
    orphan_checks: Mapping[str, tuple[str, DataFrame]],
    target: ParquetTable,
    quarantine: TargetTable,
) -> None:
    """Load rows with valid foreign keys and quarantine the rest with their `flag_orphans` flags.

    A single pass writes valid and orphan rows to separate partitions. Only the orphans are rewritten.
    """
    is_orphan = reduce(or_, (column(flag) for flag in orphan_checks)).cast("int")
    flagged_df = flag_orphans(df, orphan_checks).withColumn("__orphan", is_orphan)
    staged = target.stage(
        flagged_df, [*orphan_checks, "__orphan"], partition_by="__orphan"
    )
    valid_partition = staged.partition(0)
    orphan_partition = staged.partition(1)
    quarantine.replace(target.open(orphan_partition, *orphan_checks))
    rows_read, rows_loaded, rows_quarantined = count_each(
        df, target.open(valid_partition), quarantine.read()
    )
    check_counts_match(
        f"rows loaded or quarantined for {target.location}",
        rows_read,
        rows_loaded + rows_quarantined,
    )
    target.commit(valid_partition)


def _stage_months(df: DataFrame, target: ParquetTable, time_col: str) -> TableSnapshot:
    labelled_df = normalise(df).select(
        "*", calendar_month(column(time_col)).alias(MONTH_LABEL)
    )
    return _stage_partitions(labelled_df, target, MONTH_LABEL, salt=lit(0))


def _stage_partitions(
    df: DataFrame, target: ParquetTable, partition_col: str, salt: Column
) -> TableSnapshot:
    # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    rebalanced_df = (
        df.withColumn("__salt", salt)
        .hint("rebalance", partition_col, "__salt")
        .drop("__salt")
    )
    staged = target.stage(rebalanced_df, [partition_col], partition_by=partition_col)
    check_counts_match(
        f"rows stored in {target.location}", *count_each(df, target.open(staged))
    )
    return staged

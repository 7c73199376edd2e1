"""Atomic merge operations that write only the changed rows of a table."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
    xxhash64,
)

from rowferry.errors import ConstraintViolationError
from rowferry.functions.names import column
from rowferry.operators.compare import (
    block_checksums,
    block_start,
    compare_checksums,
    faulty_keys,
)
from rowferry.operators.constraints import check_key
from rowferry.operators.identity import get_counter_update
from rowferry.operators.lookup import Lookup
from rowferry.operators.project import align_to_schema, normalise, select_columns
from rowferry.sources.parquet import ROW_POSITION_COLUMNS, ParquetTable
from rowferry.sources.tables import Facts, TargetTable
from rowferry.workspace import materialise


def rewrite_keys(
    table: ParquetTable,
    keys: Lookup,
    transform: Callable[[DataFrame], DataFrame],
    **facts: Any,
) -> None:
    """Replace the rows matching `keys` with the result of applying `transform` to them.

    Uses merge-on-read, so no file is rewritten: new rows are appended and old rows get deletion
    markers, which readers apply until the table is compacted. Raises `ConcurrentCommitError` if
    another writer commits in the meantime.
    """
    snapshot = table.contents
    partition_cols = (
        [snapshot.partition_by] if snapshot.partition_by in snapshot.labels else []
    )
    matched_df = keys.matching(
        table.open(snapshot, *partition_cols, *ROW_POSITION_COLUMNS)
    )
    old_df = matched_df.drop(*ROW_POSITION_COLUMNS)
    new_df = select_columns(transform(old_df), old_df.columns)
    # The union upcasts narrower types to match the table schema.
    staged = table.stage(
        old_df.limit(0).union(new_df), partition_cols, snapshot.partition_by
    )
    merged = table.stage_deletion(snapshot, matched_df).plus(staged)
    counter_update = get_counter_update(table, table.open(staged))
    table.commit(merged, based_on=snapshot, **facts, **counter_update)


def upsert(
    table: ParquetTable, source_df: DataFrame, key: str, **facts: Any
) -> DataFrame:
    """Upsert `source_df`, replacing all existing rows for matching keys and inserting new keys.

    `key` must be unique in `source_df`. Returns each key's `action` (`inserted` or `updated`)
    along with any source columns that are not in the table.
    """
    target_df = table.read()
    changes_df = materialise(source_df)
    keys = Lookup(changes_df.select(column(key)), [key])
    rewrite_keys(table, keys, lambda _: changes_df, **facts)
    updated_df = (
        keys.matching(target_df)
        .select(column(key), lit("updated").alias("action"))
        .distinct()
    )
    extra_cols = [
        column(name) for name in changes_df.columns if name not in target_df.columns
    ]
    actions_df = changes_df.select(column(key), *extra_cols).join(
        updated_df, [key], "left"
    )
    return actions_df.fillna("inserted", "action").select(
        column(key), "action", *extra_cols
    )


def delete_missing_from_source(
    table: ParquetTable, source_df: DataFrame, key: str
) -> None:
    """Delete rows whose key is missing from the source. Rows with a null key are retained."""
    missing_keys_df = (
        table.read().select(column(key)).distinct().join(source_df, [key], "left_anti")
    )
    rewrite_keys(
        table, Lookup(materialise(missing_keys_df), [key]), lambda df: df.limit(0)
    )


def with_merge_actions(
    table: ParquetTable, actions_df: DataFrame, key: str
) -> DataFrame:
    """Return the table's rows with their merge `action`, defaulting to `kept` if unchanged."""
    return (
        Lookup(materialise(actions_df), [key])
        .attach(table.read())
        .fillna("kept", "action")
    )


def repair(table: ParquetTable, source_df: DataFrame, key: str) -> DataFrame:
    """Reconcile the table with its normalised source, writing only the rows that differ.

    Records how many keys were inserted, replaced, deleted and kept, and returns the `action` for
    each changed key.
    """
    target_df = table.read()
    expected_df = normalise(align_to_schema(source_df, target_df.schema))
    status = col("status")
    action = when(status == "missing", "inserted").when(status == "extra", "deleted")
    diff_df = faulty_keys(expected_df, target_df, key)
    actions_df = materialise(
        diff_df.select(column(key), action.otherwise("replaced").alias("action"))
    )
    counts = {"inserted": 0, "replaced": 0, "deleted": 0}
    counts.update(actions_df.groupBy("action").count().collect())
    counts["kept"] = source_df.count() - counts["inserted"] - counts["replaced"]
    keys = Lookup(actions_df.select(column(key)), [key])
    rewrite_keys(table, keys, lambda _: keys.matching(expected_df), last_repair=counts)
    return actions_df


def recopy_blocks(
    table: ParquetTable, source_df: DataFrame, key: str, block_size: int
) -> DataFrame:
    """Recopy every key block whose checksum differs from the normalised source.

    Unlike `repair`, this shuffles one row per block instead of one per key, which suits a replica
    with few differences. Returns the recopied blocks with their source and replica row counts.
    """
    target_df = table.read()
    expected_df = normalise(align_to_schema(source_df, target_df.schema))
    comparison_df = compare_checksums(
        *(block_checksums(df, key, block_size) for df in (expected_df, target_df))
    )
    mismatched_df = comparison_df.filter("NOT matches").select(
        "block_start", "source_rows", "replica_rows"
    )
    mismatched_df = materialise(mismatched_df)
    blocks = Lookup(
        mismatched_df.select(col("block_start").alias("__block")), ["__block"]
    )

    def filter_to_mismatched_blocks(df: DataFrame) -> DataFrame:
        return blocks.matching(df.withColumn("__block", block_start(key, block_size)))

    keys_df = materialise(
        filter_to_mismatched_blocks(target_df).select(column(key)).distinct()
    )
    rewrite_keys(
        table,
        Lookup(keys_df, [key]),
        lambda _: filter_to_mismatched_blocks(expected_df),
    )
    return mismatched_df


def sync_since_watermark(
    table: ParquetTable, source_df: DataFrame, key: str, timestamp_cols: Sequence[str]
) -> DataFrame:
    """Upsert the normalised source rows that changed at or after the table's watermark.

    A row's change time is the latest of its `timestamp_cols`, and the watermark is the table's
    latest change time.
    """
    watermark = table.facts.get("watermark") or _get_watermark(table, timestamp_cols)
    if watermark is not None:
        # Compare each column separately so the source can use its statistics for data skipping.
        predicates = (
            column(name) >= lit(watermark).cast(source_df.schema[name].dataType)
            for name in timestamp_cols
        )
        source_df = source_df.filter(reduce(or_, predicates))
    actions_df = upsert(table, normalise(align_to_schema(source_df, table.schema)), key)
    table.record(watermark=_get_watermark(table, timestamp_cols))
    return actions_df


def append_new_rows(table: ParquetTable, source_df: DataFrame, key: str) -> int | None:
    """Append normalised source rows above the table's maximum key and return the previous maximum.

    New source columns are added to the end of the schema as nullable, without rewriting old rows.
    """
    target_df = table.read()
    new_cols = [name for name in source_df.columns if name not in target_df.columns]
    incoming_df = select_columns(source_df, [*target_df.columns, *new_cols])
    (previous_max_id,) = target_df.agg(F.max(column(key))).first()
    if previous_max_id is not None:
        incoming_df = incoming_df.filter(column(key) > previous_max_id)
    staged = table.stage(normalise(incoming_df))
    appended_df = table.open(staged)
    (max_id,) = appended_df.agg(
        coalesce(F.max(column(key)), lit(previous_max_id))
    ).first()
    table.commit_added(staged, max_id=max_id, **get_counter_update(table, appended_df))
    return previous_max_id


def get_latest_per_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """Return the latest row for each key, with the key's original row count in `copies`.

    Selects the highest `version`, with nulls ranked lowest. Ties are broken by the greater value
    in the first column that differs. Duplicates are detected from the key alone, and only those
    rows are ranked, using partial aggregation to reduce hot keys before the shuffle.
    """
    hashed_df = df.withColumn("__hash", xxhash64(column(key)))
    counts_df = hashed_df.select("__hash").groupBy("__hash").count()
    duplicate_hashes = Lookup(
        materialise(counts_df.filter("count > 1").drop("count")), ["__hash"]
    )
    order_cols = [version, *(name for name in df.columns if name not in (key, version))]
    latest_df = (
        duplicate_hashes.matching(hashed_df)
        .groupBy(column(key))
        .agg(
            F.max(struct(*map(column, order_cols))).alias("__best"),
            count("*").alias("copies"),
        )
    )
    output_cols = (
        column(c) if c == key else col("__best")[c].alias(c) for c in df.columns
    )
    unique_df = duplicate_hashes.others(hashed_df).select(
        *map(column, df.columns), lit(1)
    )
    return latest_df.select(*output_cols, "copies").union(unique_df)


def deduplicate(df: DataFrame, target: TargetTable, key: str, version: str) -> None:
    """Write the result of `get_latest_per_key`, then add the primary key once it is validated."""

    def validate_primary_key(written_df: DataFrame) -> Facts:
        result = check_key(written_df, [key])
        if not result.key_holds:
            raise ConstraintViolationError(
                f"{target.location}: {', '.join(result.problems())}"
            )
        return {"rows_stored": result.rows}

    target.replace(
        get_latest_per_key(df, key, version), recreate=True, audit=validate_primary_key
    )
    target.add_primary_key([key])


def _get_watermark(table: ParquetTable, timestamp_cols: Sequence[str]) -> str | None:
    """Return the table's latest change time as a string.

    A string can be stored in table metadata and is unaffected by Python's local time zone.
    """
    max_timestamp = array_max(array(*(F.max(column(name)) for name in timestamp_cols)))
    return table.read().agg(max_timestamp.cast("string")).first()[0]

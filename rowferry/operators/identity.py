"""Reseed identity counters above the copied ids to prevent key collisions on new rows."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from rowferry.frames import for_each_table
from rowferry.functions.names import column
from rowferry.sources.parquet import ParquetTable
from rowferry.sources.tables import Database, Facts, SourceTable, TargetTable


def get_high_water_mark(df: DataFrame, identity_col: str) -> DataFrame:
    """Return one row with `max_id`, `counter_set` and `next_id`, which is 1 if no id is positive."""
    max_id = coalesce(F.max(column(identity_col)), lit(0)).cast("bigint")
    return df.agg(
        max_id.alias("max_id"),
        (max_id > 0).alias("counter_set"),
        (greatest(max_id, lit(0)) + 1).alias("next_id"),
    )


def align_identity(
    table: TargetTable, identity_col: str, max_id: int | None = None
) -> int:
    """Reseed a loaded table's counter above `max_id` (computed if omitted) and return the next id."""
    if max_id is None:
        max_id = get_high_water_mark(table.read(), identity_col).first()["max_id"]
    next_id = max(max_id, 0) + 1
    table.restart_identity(identity_col, next_id)
    return next_id


def get_counter_update(table: TargetTable, new_rows_df: DataFrame) -> Facts:
    """Return the metadata update that advances a table's counter, if any, past the new rows."""
    facts = table.facts
    if "identity" not in facts:
        return {}
    next_id = get_high_water_mark(new_rows_df, facts["identity"]).first()["next_id"]
    return {"next_id": max(next_id, facts["next_id"])}


def store_counters(
    database: Database[SourceTable],
    table_names: Iterable[str],
    identity_col: str,
    counters_table: ParquetTable,
) -> None:
    """Upsert high-water marks into `counters_table` for tables that cannot store their own counter.

    Tables that do not exist are skipped.
    """
    existing_names = [name for name in table_names if database.table(name).exists()]
    if not existing_names:
        return
    counters_df = for_each_table(
        database.spark,
        lambda name: get_high_water_mark(database.table(name).read(), identity_col),
        existing_names,
    )
    if counters_table.exists():
        counters_df = counters_df.unionByName(
            counters_table.read().filter(~col("table_name").isin(existing_names))
        )
    counters_table.replace(counters_df)

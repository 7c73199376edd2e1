"""Row-level verification of a full replica against its source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit

from rowferry.frames import for_each_table
from rowferry.operators.compare import as_loaded, count_sides
from rowferry.operators.project import align_to_schema
from rowferry.plans.preflight import TableSpec
from rowferry.sources.tables import Database, SourceTable


def verify_tables(
    source: Database[SourceTable],
    target: Database[SourceTable],
    tables: Sequence[TableSpec],
    *,
    lossless: bool = False,
) -> DataFrame:
    """Return each table's source, target, missing and extra row counts, and whether it passed.

    Rows are compared on the target's columns, and normalised unless the load was `lossless`. A
    changed row counts as both missing and extra. A table missing from the target always fails.
    """
    specs = {spec.name: spec for spec in tables}
    source_count = col("__source")
    target_count = col("__target")

    def verify_table(name: str) -> DataFrame:
        source_df = specs[name].scan(source.table(name))
        target_table = target.table(name)
        target_df = (
            specs[name].scan(target_table)
            if target_table.exists()
            else source_df.limit(0)
        )
        aligned_dfs = (
            (align_to_schema(source_df, target_df.schema), target_df)
            if lossless
            else as_loaded(source_df, target_df)
        )
        return count_sides(
            {"__source": aligned_dfs[0], "__target": aligned_dfs[1]}
        ).agg(
            F.sum(source_count).alias("source_rows"),
            F.sum(target_count).alias("target_rows"),
            F.sum(greatest(source_count - target_count, lit(0))).alias("missing_rows"),
            F.sum(greatest(target_count - source_count, lit(0))).alias("extra_rows"),
            (
                lit(target_table.exists())
                & (count_if(source_count != target_count) == 0)
            ).alias("passed"),
        )

    return for_each_table(source.spark, verify_table, specs).fillna(0)

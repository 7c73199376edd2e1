"""Schema analysis of SQL Server source and PostgreSQL target catalogs across many databases.

The inputs are two DataFrames that cover both sides. `columns_df` has one row per column, with the
fields of `INFORMATION_SCHEMA.COLUMNS` and `is_identity`. `tables_df` has one row per table, with
`key_usage` and `partition_stats` arrays. Both identify a table by an exact match on `db_name`,
`side`, `table_schema` and `table_name`. Arrays built here hold at most one table's columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    exists,
    greatest,
    inline,
    lit,
    lower,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rowferry.functions import type_map
from rowferry.functions.names import quote_sqlserver_identifier, quote_ansi_identifier

SOURCE_SCHEMA = "dbo"
TARGET_SCHEMA = "public"

TABLE_KEY = ["db_name", "table_name"]
_SOURCE_COLUMN_KEY = ["db_name", "table_schema", "table_name", "column_name"]


def in_source() -> Column:
    """Return a predicate matching catalog rows in the replicated source schema."""
    return (col("side") == "source") & (col("table_schema") == SOURCE_SCHEMA)


def in_target() -> Column:
    """Return a predicate matching catalog rows in the target schema."""
    return (col("side") == "target") & (col("table_schema") == TARGET_SCHEMA)


def collect_in_column_order(**fields: Column) -> Column:
    """Aggregate a table's columns into structs with `fields`, sorted by position and then name."""
    aliased = (field.alias(name) for name, field in fields.items())
    return sort_array(collect_list(struct("ordinal_position", "column_name", *aliased)))


def build_column_lists(columns_df: DataFrame) -> DataFrame:
    """Build each table's ordered lists of dialect-quoted column names and declared types."""
    name = col("column_name")
    quoted = when(col("side") == "source", quote_sqlserver_identifier(name)).otherwise(
        quote_ansi_identifier(name)
    )
    length_suffix = concat(
        lit("("), col("character_maximum_length").cast("string"), lit(")")
    )
    declared_type = concat_ws("", "data_type", length_suffix)
    group_keys = ["db_name", "side", "table_schema", "table_name"]
    return (
        columns_df.groupBy(*group_keys)
        .agg(
            collect_in_column_order(quoted=quoted, declared=declared_type).alias(
                "columns"
            )
        )
        .select(
            *group_keys,
            size("columns").alias("column_count"),
            array_join("columns.quoted", ", ").alias("column_list"),
            array_join("columns.declared", ", ").alias("type_list"),
        )
    )


def mapped_types(columns_df: DataFrame) -> DataFrame:
    """Return each source column's `target_type` and `is_fallback` flag."""
    return columns_df.filter(col("side") == "source").select(
        *_SOURCE_COLUMN_KEY,
        type_map.target_type().alias("target_type"),
        type_map.is_fallback().alias("is_fallback"),
    )


def map_nullability(columns_df: DataFrame) -> DataFrame:
    """Return each source column's NOT NULL constraint before and after translation."""
    source_not_null = type_map.is_not_null()
    target_not_null = type_map.keeps_not_null()
    return columns_df.filter(col("side") == "source").select(
        *_SOURCE_COLUMN_KEY,
        source_not_null.alias("source_not_null"),
        target_not_null.alias("target_not_null"),
        (source_not_null & ~target_not_null).alias("is_relaxed"),
    )


def flag_generated_columns(columns_df: DataFrame) -> DataFrame:
    """Return all columns, flagging identity and sequence-backed ones."""
    identity_kind = when(type_map.is_identity(), "identity").when(
        col("column_default").startswith("nextval"), "sequence"
    )
    return columns_df.select(
        "db_name",
        "side",
        *_SOURCE_COLUMN_KEY[1:],
        identity_kind.alias("identity_kind"),
        identity_kind.isNotNull().alias("is_generated"),
    )


def plan_setup_actions(tables_df: DataFrame) -> DataFrame:
    """Determine whether a refresh would truncate, create or skip each table."""
    action = when(col("in_target"), "truncate").when(col("in_source"), "create")
    return (
        tables_df.groupBy(*TABLE_KEY)
        .agg(
            bool_or(in_source()).alias("in_source"),
            bool_or(in_target()).alias("in_target"),
        )
        .withColumn("action", action.otherwise("skip"))
    )


def get_primary_keys(tables_df: DataFrame) -> DataFrame:
    """Return each source table's `key_size` and ordered, quoted `key_columns` (null if no key)."""
    pk_entries = F.filter(
        "key_usage",
        lambda entry: entry["column_name"].isNotNull() & _is_primary_key(entry),
    )
    key_size = coalesce(array_size(pk_entries), lit(0))
    return tables_df.filter(col("side") == "source").select(
        *_SOURCE_COLUMN_KEY[:3],
        key_size.alias("key_size"),
        when(key_size > 0, _key_list(pk_entries)).alias("key_columns"),
    )


def get_foreign_keys(tables_df: DataFrame) -> DataFrame:
    """Return each replicated table's foreign keys as `ref_table` and quoted `key_columns`."""
    return (
        tables_df.filter(in_source())
        .select(*TABLE_KEY, inline("key_usage"))
        .dropna(subset=["column_name", "ref_table"])
        .groupBy(*TABLE_KEY, "constraint_name", "ref_table")
        .agg(collect_list(struct("ordinal_position", "column_name")).alias("entries"))
        .select(*TABLE_KEY, "ref_table", _key_list(col("entries")).alias("key_columns"))
    )


def drifted_columns(columns_df: DataFrame) -> DataFrame:
    """Return the columns with schema drift, for tables present in both source and target.

    `drift` is the first match among added, dropped, type, size and stricter. `wanted_type` is the
    mapped source type. `is_stricter` flags a nullable source column that is NOT NULL in the
    target, even when another kind of drift takes precedence.
    """

    def select_side(predicate: Column, alias: str, catalog_type: Column) -> DataFrame:
        definition = struct(
            catalog_type.alias("type"),
            col("character_maximum_length").alias("length"),
            struct("numeric_precision", coalesce("numeric_scale", lit(0))).alias(
                "digits"
            ),
            type_map.is_not_null().alias("not_null"),
            type_map.target_type().alias("mapped"),
        )
        return columns_df.filter(predicate).select(
            *TABLE_KEY, "column_name", definition.alias(alias)
        )

    source, target = col("source"), col("target")
    length_differs = ~source["length"].eqNullSafe(target["length"])
    is_stricter = target["not_null"] & ~source["not_null"]
    drift = (
        when(target.isNull(), "added")
        .when(source.isNull(), "dropped")
        .when(source["type"] != target["type"], "type")
        .when((source["type"] == "character varying") & length_differs, "size")
        .when(
            (source["type"] == "numeric") & (source["digits"] != target["digits"]),
            "size",
        )
        .when(is_stricter, "stricter")
    )
    common_tables_df = plan_setup_actions(columns_df).filter(
        col("in_source") & col("in_target")
    )
    return (
        select_side(in_source(), "source", type_map.target_catalog_type())
        .join(
            select_side(in_target(), "target", lower("data_type")),
            [*TABLE_KEY, "column_name"],
            "full",
        )
        .withColumns(
            {
                "drift": drift,
                "wanted_type": source["mapped"],
                "is_stricter": is_stricter,
            }
        )
        .drop("source", "target")
        .dropna(subset="drift")
        .join(common_tables_df, TABLE_KEY, "left_semi")
    )


def assess_replication_readiness(
    columns_df: DataFrame, tables_df: DataFrame, max_name_bytes: int = 63
) -> DataFrame:
    """Count the schema issues that prevent each source database from being replicated as is."""
    name_counts_df = (
        columns_df.filter(in_source())
        .groupBy(*TABLE_KEY, lower("column_name"))
        .agg(
            count("*").alias("columns"),
            count_if(type_map.is_fallback()).alias("fallbacks"),
            count_if(octet_length("column_name") > max_name_bytes).alias("long"),
        )
        .withColumn("clashing", when(col("columns") > 1, col("columns")).otherwise(0))
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in ("columns", "fallbacks", "long", "clashing")
    )
    pk_tables_df = tables_df.filter(in_source() & exists("key_usage", _is_primary_key))
    summary_df = (
        name_counts_df.groupBy(*TABLE_KEY)
        .agg(*sum_exprs)
        .join(
            pk_tables_df.select(*TABLE_KEY, lit(True).alias("has_key")).distinct(),
            TABLE_KEY,
            "left",
        )
        .groupBy("db_name")
        .agg(
            count("*").alias("table_count"),
            F.sum("columns").alias("column_count"),
            F.sum("fallbacks").alias("fallback_columns"),
            count_if(col("has_key").isNull()).alias("keyless_tables"),
            F.sum("long").alias("long_names"),
            F.sum("clashing").alias("case_clashes"),
        )
    )
    max_issue_count = greatest(
        "fallback_columns", "keyless_tables", "long_names", "case_clashes"
    )
    return summary_df.withColumn("is_ready", max_issue_count == 0)


def _is_primary_key(entry: Column) -> Column:
    """Detect a primary key by constraint type, falling back to its name if the type is null."""
    has_pk_prefix = entry["constraint_name"].startswith("PK") & (
        entry["constraint_name"] != "PK"
    )
    return coalesce(
        entry["constraint_type"] == "PRIMARY KEY", has_pk_prefix, lit(False)
    )


def _key_list(entries: Column) -> Column:
    """Join the quoted column names with commas, sorted by position (nulls last) and then name."""

    def build_sort_key(entry: Column) -> Column:
        position = entry["ordinal_position"]
        name = entry["column_name"]
        return struct(
            position.isNull().alias("last"), position.alias("at"), name.alias("name")
        )

    sorted_entries = sort_array(transform(entries, build_sort_key))
    return array_join(
        transform(sorted_entries, lambda entry: quote_ansi_identifier(entry["name"])),
        ", ",
    )

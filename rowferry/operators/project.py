"""Whole-table projections based on column type. None of them requires a shuffle."""

import logging
from collections import Counter
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, raise_error, to_json, when
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from rowferry.errors import SchemaMismatchError
from rowferry.functions.csv_encode import format_value, unsupported_columns
from rowferry.functions.names import column
from rowferry.functions.values import normalise_value

log = logging.getLogger(__name__)

type TypeFilter = type[DataType] | tuple[type[DataType], ...]


def normalise(df: DataFrame, only: TypeFilter = DataType) -> DataFrame:
    """Convert empty strings to null and truncate timestamps to seconds, as a bulk load does."""
    return _convert_columns(df, normalise_value, only, keep=())


def stringify(
    df: DataFrame, only: TypeFilter = DataType, keep: Collection[str] = ()
) -> DataFrame:
    """Format values as unquoted strings for a bulk loader, leaving `keep` columns unchanged."""
    return _convert_columns(df, format_value, only, keep)


def with_relational_types(df: DataFrame, table_name: str) -> DataFrame:
    """Convert columns with no portable database type to strings, logging a warning for each.

    Arrays, maps and structs are serialised as JSON. Time values retain their fractional seconds.
    """
    string_exprs = {}
    for name in unsupported_columns(df.schema):
        data_type = df.schema[name].dataType
        log.warning(
            "%s.%s: type %s falls back to text",
            table_name,
            name,
            data_type.simpleString(),
        )
        is_nested = isinstance(data_type, (ArrayType, MapType, StructType))
        string_exprs[name] = (
            to_json(column(name)) if is_nested else column(name).cast("string")
        )
    return df.withColumns(string_exprs)


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` in the given order, matching names case-sensitively."""
    if not columns:
        raise SchemaMismatchError("a table needs at least one column")
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise SchemaMismatchError(f"the source has no column {', '.join(missing_cols)}")
    name_counts = Counter(name.lower() for name in df.columns)
    ambiguous_cols = [name for name in columns if name_counts[name.lower()] > 1]
    if ambiguous_cols and df.sparkSession.conf.get("spark.sql.caseSensitive") != "true":
        raise SchemaMismatchError(
            f"set spark.sql.caseSensitive to tell {', '.join(ambiguous_cols)} apart"
        )
    return df.select(*(column(name) for name in columns))


def align_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match `target_schema`. An invalid cast fails the job."""
    aligned_df = select_columns(df, target_schema.names)
    cast_exprs = {
        target_field.name: _strict_cast(target_field)
        for target_field, source_field in zip(
            target_schema, aligned_df.schema, strict=True
        )
        if target_field.dataType != source_field.dataType
    }
    return aligned_df.withColumns(cast_exprs) if cast_exprs else aligned_df


def scan_key_range(
    df: DataFrame, columns: Sequence[str], key: str, lower_bound: int, upper_bound: int
) -> DataFrame:
    """Select `columns` for an inclusive key range. The filter is pushed down to the source."""
    return select_columns(
        df.filter(column(key).between(lower_bound, upper_bound)), columns
    )


def _strict_cast(target_field: StructField) -> Column:
    """Build a cast that raises instead of wrapping or returning null, even with ANSI mode off."""
    value = column(target_field.name)
    error_message = f"column {target_field.name} has a value that is no {target_field.dataType.simpleString()}"
    error_expr = when(value.isNotNull(), raise_error(error_message))
    return coalesce(value.try_cast(target_field.dataType), error_expr)


def _convert_columns(
    df: DataFrame,
    convert: Callable[[Column, DataType], Column],
    only: TypeFilter,
    keep: Collection[str],
) -> DataFrame:
    return df.select(
        *(
            (
                convert(column(field.name), field.dataType).alias(field.name)
                if isinstance(field.dataType, only) and field.name not in keep
                else column(field.name)
            )
            for field in df.schema
        )
    )

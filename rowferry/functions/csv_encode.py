"""Encode rows as CSV text for a database bulk loader.

Records are built as expressions and written as plain text, because Spark's CSV writer rewrites
line breaks inside values when records end with CRLF.
"""

from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    expr,
    lit,
    octet_length,
    replace,
    substring_index,
    translate,
    unix_seconds,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rowferry.errors import UnsupportedTypeError
from rowferry.functions.names import column
from rowferry.functions.values import TIMESTAMP_TYPES, empty_to_null

# Staging file format: delimiters, characters that require quoting, and the encoding of boolean
# and binary values.
FIELD_SEPARATOR = ","
RECORD_END = "\r\n"
QUOTE = '"'
NEEDS_QUOTES = (",", '"', "\r", "\n")
TRUE_TEXT = "t"
FALSE_TEXT = "f"
BYTES_PREFIX = "\\x"
TIMESTAMP_WIDTH = len("yyyy-MM-dd HH:mm:ss")

FLAT_TYPES = (
    StringType,
    BooleanType,
    BinaryType,
    NumericType,
    DateType,
    *TIMESTAMP_TYPES,
)


def unsupported_columns(schema: StructType) -> list[str]:
    """Return the names of columns that CSV cannot represent, such as arrays, maps and structs."""
    return [
        field.name for field in schema if not isinstance(field.dataType, FLAT_TYPES)
    ]


def format_value(value: Column, data_type: DataType) -> Column:
    """Format a value as unquoted text, returning null for nulls and empty strings.

    Numbers round-trip exactly. Time-zone-aware timestamps are written in UTC.
    """
    match data_type:
        case StringType():
            return empty_to_null(value)
        case BooleanType():
            return when(value, TRUE_TEXT).when(~value, FALSE_TEXT)
        case BinaryType():
            return concat(
                lit(BYTES_PREFIX), translate(F.hex(value), "ABCDEF", "abcdef")
            )
        case TimestampNTZType():
            return substring_index(value.cast("string"), ".", 1)
        case TimestampType():
            since_epoch = unix_seconds(value).cast("interval second")
            return format_value(
                expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch, TimestampNTZType()
            )
        case NumericType() | DateType():
            return value.cast("string")
    raise UnsupportedTypeError(f"{data_type.simpleString()} has no CSV form")


def csv_record(schema: StructType) -> Column:
    """Encode a row as a CSV record without a line terminator. Nulls become empty fields."""
    fields = [_encode_field(field, is_first=i == 0) for i, field in enumerate(schema)]
    if len(fields) == 1:
        # Readers skip empty lines, which would drop the row.
        return coalesce(fields[0], lit(QUOTE * 2))
    empty_string = lit("")
    return concat_ws(
        FIELD_SEPARATOR, *(coalesce(field, empty_string) for field in fields)
    )


def csv_record_bytes(schema: StructType) -> Column:
    """Compute the UTF-8 size of `csv_record` plus its terminator, without building the record."""
    if len(schema) == 1:
        return octet_length(csv_record(schema)).cast("bigint") + len(RECORD_END)
    field_sizes = (
        _field_bytes(field, is_first=i == 0) for i, field in enumerate(schema)
    )
    delimiter_bytes = lit(len(schema) - 1 + len(RECORD_END)).cast("bigint")
    return reduce(
        add, (coalesce(size, lit(0)) for size in field_sizes), delimiter_bytes
    )


def _encode_field(field: StructField, is_first: bool) -> Column:
    """Encode a value as a CSV field, quoting only when needed and doubling embedded quotes."""
    value = column(field.name)
    if not isinstance(field.dataType, StringType):
        return format_value(value, field.dataType)
    needs_quotes = reduce(or_, (value.contains(char) for char in NEEDS_QUOTES))
    if is_first:
        # Readers strip a byte order mark at the start of a file, so quote it to preserve it.
        needs_quotes |= value.startswith("\N{BYTE ORDER MARK}")
    escaped = replace(value, lit(QUOTE), lit(QUOTE * 2))
    quoted = concat(lit(QUOTE), escaped, lit(QUOTE))
    return when(needs_quotes, quoted).when(value != "", value)


def _field_bytes(field: StructField, is_first: bool) -> Column:
    if isinstance(field.dataType, TIMESTAMP_TYPES):
        return when(column(field.name).isNotNull(), TIMESTAMP_WIDTH)
    return octet_length(_encode_field(field, is_first))

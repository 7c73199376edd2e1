"""Parse CSV text into typed values as strictly as a database bulk loader.

All unbounded regex quantifiers are possessive, so the patterns run in linear time and constant
stack space on values of any length.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    replace,
    split,
    struct,
    substr,
    substring,
    unhex,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rowferry.errors import UnsupportedTypeError
from rowferry.functions.csv_encode import (
    BYTES_PREFIX,
    FALSE_TEXT,
    FIELD_SEPARATOR,
    QUOTE,
    RECORD_END,
    TRUE_TEXT,
)

# A record ends at the first CRLF outside quotes; an unclosed quote consumes the rest of the file.
_RECORD_PATTERN = r'\G(?!\z)((?:[^"\r]++|"[^"]*+"?+|\r(?!\n))*+)(?:\r\n|\z)'
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_VALID_QUOTING_PATTERN = rf"\A(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+\z"

_YMD_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE_PATTERN = rf"\A{_YMD_PATTERN}\z"
_TIMESTAMP_PATTERN = rf"\A{_YMD_PATTERN} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\z"
_BYTES_PATTERN = r"\A\\x(?:[0-9a-fA-F]{2})*+\z"


@dataclass(frozen=True)
class RecordLayout:
    """A table's expected record format: ordered schema, required columns and max string lengths."""

    schema: StructType
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)


def try_parse(text: Column, data_type: DataType) -> Column:
    """Parse unquoted text as `data_type`, returning null if it is malformed or out of range."""
    match data_type:
        case StringType():
            return text
        case BooleanType():
            return when(text == TRUE_TEXT, True).when(text == FALSE_TEXT, False)
        case BinaryType():
            return when(
                text.rlike(_BYTES_PATTERN),
                unhex(substr(text, lit(len(BYTES_PREFIX) + 1))),
            )
        case IntegralType():
            # The cast alone would also accept a plus sign and surrounding whitespace.
            has_valid_ends = text.between("-", ":") & substring(text, -1, 1).between(
                "0", "9"
            )
            return when(has_valid_ends, text.try_cast(data_type))
        case DateType():
            return when(text.rlike(_DATE_PATTERN), text.try_cast(data_type))
        case TimestampNTZType():
            return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(data_type))
        case TimestampType():
            return when(
                text.rlike(_TIMESTAMP_PATTERN),
                concat(text, lit("Z")).try_cast(data_type),
            )
        case DecimalType():
            return text.try_cast(data_type)
        case FloatType() | DoubleType():
            number = text.try_cast(data_type)
            return when(
                (F.abs(number) != float("inf")) | text.endswith("Infinity"), number
            )
    raise UnsupportedTypeError(f"{data_type.simpleString()} has no CSV form")


def parse_or_fail(text: Column, target: StructField) -> Column:
    """Like `try_parse`, but fail the job on an invalid value and report the column name."""
    if isinstance(target.dataType, StringType):
        return text
    error_prefix = (
        f"column {target.name} cannot take this as {target.dataType.simpleString()}: "
    )
    error_expr = when(text.isNotNull(), raise_error(concat(lit(error_prefix), text)))
    return coalesce(try_parse(text, target.dataType), error_expr)


def split_records(content: Column) -> Column:
    """Split a file into raw records without line terminators. The final terminator is optional."""
    return regexp_extract_all(content, lit(_RECORD_PATTERN), 1)


def with_fields(records: DataFrame, num_fields: int) -> DataFrame:
    """Split each `record`, adding `field_count` and its first `num_fields` values as `fields`.

    `field_count` is null if the quoting is malformed. Fields are returned unquoted. An unquoted
    empty field becomes null, while `""` becomes an empty string.
    """
    record = col("record")
    terminated = concat(record, lit(FIELD_SEPARATOR))
    raw_fields = regexp_extract_all(terminated, lit(rf"\G({_FIELD_PATTERN}),"), 1)
    fields = array(*(_unquote(get("fields", i)) for i in range(num_fields)))
    is_plain = ~_any(record.contains(char) for char in QUOTE + RECORD_END)
    fast_path = when(is_plain, split(record, FIELD_SEPARATOR))
    split_df = records.withColumn(
        "fields", fast_path.when(record.rlike(_VALID_QUOTING_PATTERN), raw_fields)
    )
    return split_df.withColumns({"field_count": array_size("fields"), "fields": fields})


def parse_records(records: DataFrame, layout: RecordLayout) -> DataFrame:
    """Parse each `record` into a typed `row` struct and add a rejection `reason`.

    `reason` is null for a valid record, and otherwise the first of `quoting`, `field_count`,
    `bad_value`, `null_value` and `too_long` that applies.
    """
    values = (
        try_parse(get("fields", i), target.dataType).alias(target.name)
        for i, target in enumerate(layout.schema)
    )
    # Each step is a separate projection so that the next one can reuse its result.
    return (
        with_fields(records, len(layout.schema))
        .withColumn("row", struct(*values))
        .withColumn(
            "reason", when(col("record").isNotNull(), _rejection_reason(layout))
        )
        .drop("fields", "field_count")
    )


def _unquote(raw: Column) -> Column:
    inner = replace(substr(raw, lit(2), length(raw) - 2), lit(QUOTE * 2), lit(QUOTE))
    return when(raw.startswith(QUOTE), inner).when(raw != "", raw)


def _rejection_reason(layout: RecordLayout) -> Column:
    fields = col("fields")
    field_count = col("field_count")
    row = col("row")
    parse_failed = (
        get(fields, i).isNotNull() & row[name].isNull()
        for i, name in enumerate(layout.schema.names)
    )
    too_long = (length(row[name]) > limit for name, limit in layout.max_lengths.items())
    return (
        when(field_count.isNull(), "quoting")
        .when(field_count != len(layout.schema), "field_count")
        .when(_any(parse_failed), "bad_value")
        .when(_any(row[name].isNull() for name in layout.required), "null_value")
        .when(_any(too_long), "too_long")
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))

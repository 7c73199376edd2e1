"""Database constraint checks, run as Spark jobs that count violations instead of failing."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    greatest,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField

from rowferry.frames import (
    union_table_results,
    run_concurrently,
    aggregate_to_rows,
    create_small_df,
    union_all,
)
from rowferry.functions.names import column, quote_spark_identifier
from rowferry.operators.lookup import Lookup
from rowferry.workspace import materialise

# Bit widths of the target's signed integer types that can overflow.
INTEGER_BITS = {"smallint": 16, "integer": 32}

_RULES_SCHEMA = "column_name string, rule string, violations bigint, first_id bigint"
_WIDENED_SCHEMA = "column_name string, refused_rows bigint, new_type string, new_length int, new_nullable string"


class ForeignKey(NamedTuple):
    """A child column whose non-null values should be keys of a parent table."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str = "id"


@dataclass(frozen=True)
class KeyCheckResult:
    """Counts of a table's primary key and required column violations."""

    rows: int
    null_keys: int
    surplus_rows: int
    incomplete_rows: int
    max_identity: int | None = None

    @property
    def key_holds(self) -> bool:
        return not (self.null_keys or self.surplus_rows)

    def problems(self) -> list[str]:
        counts = {
            "rows with a null key": self.null_keys,
            "rows that repeat a key": self.surplus_rows,
            "rows without a required value": self.incomplete_rows,
        }
        return [f"{count:,} {problem}" for problem, count in counts.items() if count]


def check_key(
    df: DataFrame,
    key_columns: Sequence[str],
    required_columns: Sequence[str] = (),
    identity_column: str | None = None,
) -> KeyCheckResult:
    """Count rows, null and duplicate keys and missing values, and get the max identity in one pass.

    An integer key is shuffled as 64-bit bitmaps of adjacent values, so a dense identity column
    shuffles about one record per 64 rows. The result is exact for any key type.
    """
    has_null_key = _any_null(key_columns)
    count_exprs = [
        F.count("*").alias("rows"),
        count_if(has_null_key).alias("null_keys"),
        count_if(_any_null(required_columns)).alias("incomplete"),
    ]
    if len(key_columns) == 1 and isinstance(
        df.schema[key_columns[0]].dataType, IntegralType
    ):
        key_sql = f"bigint({quote_spark_identifier(key_columns[0])})"
        group_exprs = [expr(f"shiftright({key_sql}, 6)")]
        key_count = expr(f"bit_count(bit_or(shiftleft(1L, int({key_sql} & 63))))")
    else:
        group_exprs = [
            column(name).alias(f"part_{i}") for i, name in enumerate(key_columns)
        ]
        key_count = F.max((~has_null_key).cast("int")) if key_columns else F.count("*")
    max_identity_expr = F.max(
        column(identity_column) if identity_column else lit(None).cast("bigint")
    ).alias("top")
    grouped = df.groupBy(*group_exprs).agg(
        *count_exprs, key_count.alias("keys"), max_identity_expr
    )
    sum_exprs = (
        f"nvl(sum({name}), 0)" for name in ("rows", "null_keys", "keys", "incomplete")
    )
    total, null_keys, distinct_keys, incomplete, max_identity = grouped.selectExpr(
        *sum_exprs, "max(top)"
    ).first()
    return KeyCheckResult(
        total, null_keys, total - null_keys - distinct_keys, incomplete, max_identity
    )


def find_key_violations(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return `key_value`, `row_count` and `violation` for duplicate keys and keys with a null."""
    key_aliases = [f"part_{i}" for i in range(len(key_columns))]
    key_strings = (
        coalesce(col(alias).cast("string"), lit("")) for alias in key_aliases
    )
    has_null = _any_null(key_aliases)
    return (
        df.select(*(column(name) for name in key_columns))
        .toDF(*key_aliases)
        .groupBy(*key_aliases)
        .agg(F.count("*").alias("row_count"))
        .filter(has_null | (col("row_count") > 1))
        .select(
            concat_ws(",", *key_strings).alias("key_value"),
            "row_count",
            when(has_null, "null_part").otherwise("duplicate").alias("violation"),
        )
    )


def count_constraint_violations(
    tables: Mapping[str, DataFrame], definitions: DataFrame, key: str
) -> DataFrame:
    """Return the violation count and lowest violating key for each target column constraint.

    `definitions` are the catalog rows of one target schema. Only those matching the given tables
    and columns are collected, and each table is then scanned once for all its constraints.
    """
    column_defs = _collect_column_definitions(tables, definitions)

    def count_violations(table: str, df: DataFrame) -> DataFrame:
        agg_exprs = [
            struct(
                lit(field.name).alias("column_name"),
                lit(rule).alias("rule"),
                count_if(is_violation).alias("violations"),
                F.min(when(is_violation, column(key))).cast("bigint").alias("first_id"),
            )
            for field in df.schema
            if (table, field.name) in column_defs
            for rule, is_violation in _build_violation_conditions(
                field, column_defs[table, field.name]
            ).items()
        ]
        if not agg_exprs:
            return create_small_df(df.sparkSession, [], _RULES_SCHEMA)
        return aggregate_to_rows(df, agg_exprs)

    return union_table_results(
        {table: count_violations(table, df) for table, df in tables.items()}
    )


def widen_column_definitions(
    tables: Mapping[str, DataFrame], definitions: DataFrame
) -> DataFrame:
    """Return the narrowest definition that fits all values, for each column with violations.

    Only the violated type, length or nullability is changed. Each table is scanned once. The
    constraints are the same as in `count_constraint_violations`.
    """
    column_defs = _collect_column_definitions(tables, definitions)

    def widen_columns(table: str, df: DataFrame) -> DataFrame:
        fields = [field for field in df.schema if (table, field.name) in column_defs]
        if not fields:
            return create_small_df(df.sparkSession, [], _WIDENED_SCHEMA)
        agg_exprs = (
            _widened_definition_expr(field, column_defs[table, field.name])
            for field in fields
        )
        return aggregate_to_rows(df, agg_exprs).filter("refused_rows > 0")

    return union_table_results(
        {table: widen_columns(table, df) for table, df in tables.items()}
    )


def count_orphans(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count non-null rows, orphan rows and distinct orphan values for each integer foreign key.

    Each child table is scanned once for all its foreign keys. Rows are pre-aggregated by value
    before the shuffle, so a hot key contributes only one row to the join.
    """
    spark = tables[foreign_keys[0].child_table].sparkSession
    parents = sorted({(fk.parent_table, fk.parent_column) for fk in foreign_keys})

    def build_reference(index: int, fk: ForeignKey) -> Column:
        return struct(
            lit(index).alias("link"),
            lit(parents.index((fk.parent_table, fk.parent_column))).alias("parent"),
            column(fk.child_column).cast("bigint").alias("value"),
        )

    def get_child_table(indexed_fk: tuple[int, ForeignKey]) -> str:
        return indexed_fk[1].child_table

    references = union_all(
        tables[child].select(
            inline(array(*(build_reference(*indexed_fk) for indexed_fk in child_fks)))
        )
        for child, child_fks in groupby(
            sorted(enumerate(foreign_keys), key=get_child_table), get_child_table
        )
    )
    parent_keys = union_all(
        tables[table].select(
            lit(index).alias("parent"),
            column(name).cast("bigint").alias("value"),
            lit(True).alias("found"),
        )
        for index, (table, name) in enumerate(parents)
    )
    is_orphan = col("found").isNull()
    orphan_counts = (
        references.dropna()
        .groupBy("link", "parent", "value")
        .count()
        .join(
            parent_keys.dropDuplicates(["parent", "value"]), ["parent", "value"], "left"
        )
        .groupBy("link")
        .agg(
            F.sum("count").alias("checked_rows"),
            F.sum(when(is_orphan, col("count"))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )
    foreign_keys_df = create_small_df(
        spark,
        [(index, *fk[:3]) for index, fk in enumerate(foreign_keys)],
        "link int, child_table string, child_column string, parent_table string",
    )
    return foreign_keys_df.join(orphan_counts, "link", "left").fillna(0).drop("link")


def flag_orphans(
    df: DataFrame, flags: Mapping[str, tuple[str, DataFrame]]
) -> DataFrame:
    """Add a non-null flag for each `flag: (column, parent keys)`, true if the parent is missing.

    Only the distinct values are joined to the parent keys. The full rows are then joined to just
    the orphan values, which are usually few enough to broadcast.
    """

    def build_orphan_lookup(flag: str) -> Lookup:
        fk_column, parent_keys = flags[flag]
        fk_values = (
            df.select(column(fk_column))
            .filter(column(fk_column).isNotNull())
            .distinct()
        )
        orphan_keys = fk_values.join(
            parent_keys.toDF(fk_column), [fk_column], "left_anti"
        )
        return Lookup(materialise(orphan_keys).withColumn(flag, lit(True)), [fk_column])

    flagged, was_shuffled = df, False
    for lookup in run_concurrently(df.sparkSession, build_orphan_lookup, flags):
        if was_shuffled and not lookup.fits_broadcast:
            # This join reads its input more than once; avoid recomputing the earlier shuffle join.
            flagged = materialise(flagged)
        flagged = lookup.attach(flagged)
        was_shuffled |= not lookup.fits_broadcast
    return flagged.withColumns({flag: column(flag).isNotNull() for flag in flags})


def _any_null(column_names: Sequence[str]) -> Column:
    return reduce(or_, (column(name).isNull() for name in column_names), lit(False))


def _collect_column_definitions(
    tables: Mapping[str, DataFrame], definitions: DataFrame
) -> dict[tuple[str, str], Row]:
    column_names = {name for df in tables.values() for name in df.columns}
    matching_defs = definitions.filter(
        col("table_name").isin(*tables) & col("column_name").isin(*column_names)
    )
    return {(row.table_name, row.column_name): row for row in matching_defs.collect()}


def _widened_definition_expr(field: StructField, definition: Row) -> Column:
    value = column(field.name)
    violations = _build_violation_conditions(field, definition)
    new_type = lit(definition.data_type)
    new_length = lit(definition.character_maximum_length).cast("int")
    new_nullable = lit(definition.is_nullable)
    if "int_range" in violations:
        needs_bigint = bool_or(_overflows(value, INTEGER_BITS["integer"]))
        wider_type = when(needs_bigint, "bigint").when(
            bool_or(violations["int_range"]), "integer"
        )
        new_type = wider_type.otherwise(new_type)
    if "max_length" in violations:
        new_length = greatest(new_length, F.max(length(value)))
    if "not_null" in violations:
        new_nullable = when(bool_or(violations["not_null"]), "YES").otherwise(
            new_nullable
        )
    return struct(
        lit(field.name).alias("column_name"),
        count_if(reduce(or_, violations.values(), lit(False))).alias("refused_rows"),
        new_type.alias("new_type"),
        new_length.alias("new_length"),
        new_nullable.alias("new_nullable"),
    )


def _overflows(value: Column, bits: int) -> Column:
    return ~value.between(-(1 << (bits - 1)), (1 << (bits - 1)) - 1)


def _build_violation_conditions(
    field: StructField, definition: Row
) -> dict[str, Column]:
    value = column(field.name)
    is_string = isinstance(field.dataType, StringType)
    max_length = definition.character_maximum_length or 0
    bits = INTEGER_BITS.get(definition.data_type.lower())
    conditions = {}
    if definition.is_nullable == "NO":
        conditions["not_null"] = (
            value.isNull() | (value == "") if is_string else value.isNull()
        )
    if is_string and max_length > 0:
        conditions["max_length"] = length(value) > max_length
    if isinstance(field.dataType, IntegralType) and bits:
        conditions["int_range"] = _overflows(value, bits)
    return conditions

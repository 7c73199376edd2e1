"""Load related tables while enforcing referential integrity."""

from collections import deque
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from rowferry.errors import ConstraintViolationError, check_counts_match
from rowferry.frames import union_table_results, run_concurrently, count_each
from rowferry.functions.names import column
from rowferry.operators.constraints import ForeignKey, count_orphans, flag_orphans
from rowferry.sources.parquet import TableSnapshot, ParquetTarget
from rowferry.sources.tables import Database, TargetTable
from rowferry.workspace import ScratchSpace

_QUARANTINED = "__quarantined"

type _Flags = Mapping[str, ForeignKey]
"""Mapping of orphan flag column names to their foreign keys, for a single table."""


def load_with_referential_integrity(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
    optional_fks: Collection[ForeignKey],
    target: ParquetTarget,
    quarantine: Database[TargetTable],
    repair_log: TargetTable,
) -> None:
    """Load tables, enforcing referential integrity on their integer `foreign_keys`.

    Orphan rows are quarantined unchanged, which cascades to the rows that reference them. A row
    that only violates `optional_fks` is loaded with those columns set to null instead.
    `repair_log` receives one row per violation: `table_name`, the row's `id`, `column_name`,
    `old_value` and `action`. No table is published until all staged tables have been validated.
    """
    spark = target.spark
    required_fks = [fk for fk in foreign_keys if fk not in optional_fks]
    flags = {name: _build_orphan_flags(name, foreign_keys) for name in tables}
    target_tables = {name: target.table(name) for name in tables}

    with ScratchSpace(spark) as scratch:
        parent_dfs = _surviving_parents(tables, foreign_keys, required_fks, scratch)

        def stage_table(name: str) -> TableSnapshot:
            df = _resolve_broken_references(
                _flag_broken_references(tables[name], flags[name], parent_dfs),
                flags[name],
                required_fks,
            )
            return target_tables[name].stage(
                df, [*flags[name], _QUARANTINED], _QUARANTINED
            )

        staged = dict(
            zip(tables, run_concurrently(spark, stage_table, tables), strict=True)
        )
    valid_dfs = {
        name: target_tables[name].open(staged[name].partition(0)) for name in tables
    }

    def quarantine_orphans(name: str) -> None:
        table = quarantine.table(name)
        table.replace(
            target_tables[name].open(staged[name].partition(1)), recreate=True
        )
        source_count, *written_counts = count_each(
            tables[name], valid_dfs[name], table.read()
        )
        check_counts_match(
            f"rows of {name} loaded or quarantined", source_count, sum(written_counts)
        )

    def get_repairs(name: str) -> DataFrame:
        return _build_repair_log(
            target_tables[name].open(staged[name], *staged[name].labels), flags[name]
        )

    run_concurrently(spark, quarantine_orphans, tables)
    if (
        violations := count_orphans(valid_dfs, foreign_keys)
        .filter("orphan_rows > 0")
        .collect()
    ):
        column_names = ", ".join(
            f"{row.child_table}.{row.child_column}" for row in violations
        )
        raise ConstraintViolationError(f"orphans remain in {column_names}")
    repair_log.replace(
        union_table_results({name: get_repairs(name) for name in tables if flags[name]})
    )
    for name, table in target_tables.items():
        table.commit(staged[name].partition(0))


def _surviving_parents(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
    required_fks: Sequence[ForeignKey],
    scratch: ScratchSpace,
) -> dict[str, DataFrame]:
    """Return the key columns of each parent table after cascading orphan removal.

    A table is rechecked whenever a required parent loses rows, so a cycle of required foreign
    keys costs one pass over its keys for each step in its longest chain of orphans.
    """

    def select_key_columns(name: str) -> DataFrame:
        referenced_cols = {
            fk.parent_column for fk in foreign_keys if fk.parent_table == name
        }
        fk_cols = {fk.child_column for fk in required_fks if fk.child_table == name}
        return tables[name].select(*map(column, sorted(referenced_cols | fk_cols)))

    parent_dfs = {
        fk.parent_table: select_key_columns(fk.parent_table) for fk in foreign_keys
    }
    parent_fks = [fk for fk in required_fks if fk.child_table in parent_dfs]
    pending = deque(dict.fromkeys(fk.child_table for fk in parent_fks))
    while pending:
        name = pending.popleft()
        flags = _build_orphan_flags(name, required_fks)
        flagged_df = _flag_broken_references(parent_dfs[name], flags, parent_dfs)
        if flagged_df.filter(_any_flag_set(flags)).isEmpty():
            continue
        parent_dfs[name] = scratch.table(
            flagged_df.filter(~_any_flag_set(flags)).drop(*flags)
        )
        for fk in parent_fks:
            if fk.parent_table == name and fk.child_table not in pending:
                pending.append(fk.child_table)
    return parent_dfs


def _build_orphan_flags(table_name: str, foreign_keys: Sequence[ForeignKey]) -> _Flags:
    return {
        f"__broken_{i}": fk
        for i, fk in enumerate(foreign_keys)
        if fk.child_table == table_name
    }


def _flag_broken_references(
    df: DataFrame, flags: _Flags, parent_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    lookups = {
        flag: (
            fk.child_column,
            parent_dfs[fk.parent_table].select(column(fk.parent_column)),
        )
        for flag, fk in flags.items()
    }
    return flag_orphans(df, lookups)


def _resolve_broken_references(
    flagged_df: DataFrame, flags: _Flags, required_fks: Sequence[ForeignKey]
) -> DataFrame:
    """Mark rows violating `required_fks` for quarantine and null out orphaned keys in other rows.

    Each flag is replaced by the orphaned key value, or by null if there is no violation.
    """
    is_quarantined = _any_flag_set(
        [flag for flag, fk in flags.items() if fk in required_fks]
    )

    def nullify_orphaned_key(name: str) -> Column:
        is_orphan = _any_flag_set(
            [flag for flag, fk in flags.items() if fk.child_column == name]
        )
        return when(is_quarantined | ~is_orphan, column(name))

    repaired_values = {
        fk.child_column: nullify_orphaned_key(fk.child_column) for fk in flags.values()
    }
    orphaned_values = {
        flag: when(col(flag), column(fk.child_column)) for flag, fk in flags.items()
    }
    return flagged_df.withColumns(
        {**repaired_values, **orphaned_values, _QUARANTINED: is_quarantined.cast("int")}
    )


def _build_repair_log(staged_df: DataFrame, flags: _Flags) -> DataFrame:
    entries = (
        struct(
            lit(fk.child_column).alias("column_name"),
            col(flag).cast("bigint").alias("old_value"),
        )
        for flag, fk in flags.items()
    )
    action = when(col(_QUARANTINED) == 1, "quarantined").otherwise("cleared")
    return (
        staged_df.filter(reduce(or_, (col(flag).isNotNull() for flag in flags)))
        .select("id", inline(array(*entries)), action.alias("action"))
        .dropna(subset="old_value")
    )


def _any_flag_set(flags: Collection[str]) -> Column:
    return reduce(or_, map(col, flags), lit(False))

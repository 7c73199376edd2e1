"""Quality gate that publishes a table only if it passes its data quality rules."""

import logging
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from rowferry.errors import TableNotFoundError
from rowferry.frames import run_concurrently, aggregate_to_rows, create_small_df
from rowferry.functions.names import column
from rowferry.operators.copy import copy_rows
from rowferry.operators.lookup import Lookup
from rowferry.sources.tables import Database, TargetTable

log = logging.getLogger(__name__)

_RESULT_SCHEMA = (
    "table_name string, rule string, checked_rows bigint, failed_rows bigint, first_id bigint, "
    "passed boolean, target_rows bigint"
)


class Rule(NamedTuple):
    """A row-level data quality rule. Rows where the condition evaluates to null are skipped.

    A cross-table rule specifies a `parent` lookup whose columns the condition can reference.
    Those columns are null for rows with no matching parent.
    """

    table: str
    name: str
    holds: Column
    parent: Lookup | None = None


def check_rules(df: DataFrame, rules: Sequence[Rule], key: str) -> DataFrame:
    """Return `checked_rows`, `failed_rows` and the smallest failing key (`first_id`) per `rule`.

    All rules are counted in one aggregation. Single-table rules are evaluated before any join, so
    the string columns they read are never shuffled.
    """
    rules_by_col = {f"__holds_{i}": rule for i, rule in enumerate(rules)}
    evaluated_df = df
    for parent in dict.fromkeys([None, *(rule.parent for rule in rules)]):
        conditions = {
            name: rule.holds
            for name, rule in rules_by_col.items()
            if rule.parent is parent
        }
        joined_df = parent.attach(evaluated_df) if parent else evaluated_df
        evaluated_df = joined_df.withColumns(conditions).select(
            *map(column, evaluated_df.columns), *conditions
        )

    def build_rule_stats(result_col: str, rule: Rule) -> Column:
        is_violation = ~col(result_col)
        return struct(
            lit(rule.name).alias("rule"),
            count(result_col).alias("checked_rows"),
            count_if(is_violation).alias("failed_rows"),
            F.min(when(is_violation, column(key))).cast("bigint").alias("first_id"),
        )

    return aggregate_to_rows(
        evaluated_df, (build_rule_stats(*item) for item in rules_by_col.items())
    )


def load_passing_tables(
    tables: Mapping[str, DataFrame],
    rules: Sequence[Rule],
    target: Database[TargetTable],
    results_table: TargetTable,
    *,
    allowed_share: float = 0.0,
    key: str = "id",
) -> None:
    """Copy each table in full unless a rule fails for more than `allowed_share` of checked rows.

    Rejected tables are logged and their targets are left unchanged. `results_table` receives each
    rule's counts, whether it `passed`, and the table's `target_rows` (null if rejected).
    """
    if unknown_tables := sorted({rule.table for rule in rules} - set(tables)):
        raise TableNotFoundError(
            f"rules name {', '.join(unknown_tables)}, which the load does not include"
        )
    # Floating-point rounding would reject some counts exactly at the threshold, such as 29 of 100.
    max_failure_rate = Fraction(str(allowed_share))

    def validate_and_load(name: str) -> list[tuple]:
        table_rules = [rule for rule in rules if rule.table == name]
        results = (
            check_rules(tables[name], table_rules, key).collect() if table_rules else []
        )
        failures = [
            result
            for result in results
            if result.failed_rows > max_failure_rate * result.checked_rows
        ]
        for result in failures:
            log.warning(
                "%s is refused: %d rows fail %s", name, result.failed_rows, result.rule
            )
        rows_written = None if failures else copy_rows(tables[name], target.table(name))
        return [
            (name, *result, result not in failures, rows_written) for result in results
        ]

    report_rows = [
        row
        for rows in run_concurrently(target.spark, validate_and_load, tables)
        for row in rows
    ]
    results_table.replace(create_small_df(target.spark, report_rows, _RESULT_SCHEMA))

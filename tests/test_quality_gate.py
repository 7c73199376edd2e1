import pytest
from pyspark.sql.functions import col, lit

from rowferry.errors import TableNotFoundError
from rowferry.frames import create_small_df
from rowferry.operators.lookup import Lookup
from rowferry.operators.quality_gate import Rule, check_rules, load_passing_tables
from tests.support import assert_rows


def test_loads_table_at_violation_threshold_and_skips_table_above_it(spark, target):
    tables = dict.fromkeys(["on", "beyond", "unruled"], spark.range(100))
    tables["empty"] = spark.range(0)
    rules = [
        Rule("on", "large", col("id") >= 29),
        Rule("beyond", "large", col("id") >= 30),
        Rule("beyond", "natural", col("id") >= 0),
        Rule("empty", "never", lit(False)),
    ]
    target.table("beyond").replace(spark.range(1))
    load_passing_tables(
        tables, rules, target, target.table("results"), allowed_share=0.29
    )
    assert_rows(
        target.table("results").read(),
        [
            ("on", "large", 100, 29, 0, True, 100),
            ("beyond", "large", 100, 30, 0, False, None),
            ("beyond", "natural", 100, 0, None, True, None),
            ("empty", "never", 0, 0, None, True, 0),
        ],
    )
    assert [target.table(name).read().count() for name in tables] == [100, 1, 100, 0]


def test_rules_skip_rows_with_null_value_or_missing_parent(spark, join_strategy):
    child_rows = [
        (1, 7, 5),
        (2, 7, 50),
        (3, 7, None),
        (4, 8, 50),
        (5, None, -1),
        (6, 7, 11),
    ]
    child_df = create_small_df(spark, child_rows, "id int, owner int, amount int")
    owner_lookup = Lookup(
        create_small_df(spark, [(7, 10)], "owner int, most int"), ["owner"]
    )
    rules = [
        Rule("t", "covered", col("amount") <= col("most"), parent=owner_lookup),
        Rule("t", "positive", col("amount") > 0),
    ]
    assert_rows(
        check_rules(child_df, rules, "id"),
        [("covered", 3, 2, 2), ("positive", 5, 1, 5)],
    )


def test_rule_for_unknown_table_aborts_load(spark, target):
    rules = [Rule("T", "never", lit(False))]
    with pytest.raises(TableNotFoundError):
        load_passing_tables(
            {"t": spark.range(1)}, rules, target, target.table("results")
        )
    assert not target.table("t").exists()

from hypothesis import example, given
from hypothesis import strategies as st

from rowferry.frames import create_small_df
from rowferry.operators.constraints import (
    ForeignKey,
    KeyCheckResult,
    check_key,
    count_orphans,
    find_key_violations,
    count_constraint_violations,
    widen_column_definitions,
)
from rowferry.operators.identity import store_counters
from tests.support import assert_rows


@given(
    keys=st.lists(st.none() | st.integers(-130, 130) | st.integers(-(2**63), 2**63 - 1))
)
@example(keys=[-(2**63), 2**63 - 1, *range(-200, 200)])
@example(keys=[63, 63, -1, -1, None, None])
def test_check_key_returns_exact_counts(spark, keys):
    non_null_keys = [key for key in keys if key is not None]
    expected = KeyCheckResult(
        len(keys), keys.count(None), len(non_null_keys) - len(set(non_null_keys)), 0
    )
    df = create_small_df(spark, [(key, "x") for key in keys], "id bigint, rows string")
    assert check_key(df, ["id"]) == expected
    assert check_key(df, ["rows", "id"]) == expected


def test_checks_only_required_columns_when_table_has_no_key(spark):
    df = create_small_df(
        spark, [(1, None), (1, ""), (None, None)], "id int, note string"
    )
    assert check_key(df, [], ["id", "note"]) == KeyCheckResult(3, 0, 0, 2)


def test_violations_report_composite_key_values(spark):
    rows = [
        (7, None, 2),
        (1, 1, 1),
        (1, 1, 1),
        (1, 1, 2),
        (None, None, None),
        (None, None, None),
    ]
    assert_rows(
        find_key_violations(
            create_small_df(spark, rows, "a int, b int, c int"), ["a", "b", "c"]
        ),
        [("7,,2", 1, "null_part"), ("1,1,1", 2, "duplicate"), (",,", 2, "null_part")],
    )


def test_counts_constraint_violations_by_rule(spark):
    rows = [
        (1, " ", 32767),
        (2, "", -32768),
        (3, None, 32768),
        (4, "ab ", None),
        (5, "éé", -32769),
    ]
    definitions = [
        ("t", "id", "bigint", 1, "YES"),
        ("t", "note", "integer", 2, "NO"),
        ("t", "size", "SmallInt", None, "YES"),
        ("t", "Size", "smallint", None, "NO"),
        ("T", "id", "bigint", None, "NO"),
    ]
    df = create_small_df(spark, rows, "id int, note string, size bigint")
    definitions_df = create_small_df(
        spark,
        definitions,
        "table_name string, column_name string, data_type string, character_maximum_length int, "
        "is_nullable string",
    )
    assert_rows(
        count_constraint_violations({"t": df, "unknown": df}, definitions_df, "id"),
        [
            ("t", "note", "not_null", 2, 2),
            ("t", "note", "max_length", 1, 4),
            ("t", "size", "int_range", 2, 3),
        ],
    )


def test_null_foreign_keys_are_not_counted_as_orphans(spark):
    posts_df = create_small_df(
        spark, [(1, None), (2, 9), (3, 9), (4, 2), (4, 8)], "id int, parent bigint"
    )
    tables = {"posts": posts_df, "drafts": posts_df.limit(0)}
    foreign_keys = [
        ForeignKey("posts", "parent", "posts"),
        ForeignKey("drafts", "parent", "posts"),
    ]
    assert_rows(
        count_orphans(tables, [*foreign_keys, ForeignKey("posts", "id", "drafts")]),
        [
            ("posts", "parent", "posts", 4, 3, 2),
            ("drafts", "parent", "posts", 0, 0, 0),
            ("posts", "id", "drafts", 5, 5, 4),
        ],
    )


def test_identity_counters_resume_after_max_positive_id(spark, target):
    for name, ids in {"empty": [], "negative": [-3], "gaps": [2, 41]}.items():
        target.table(name).replace(
            create_small_df(spark, [(n,) for n in ids], "id int")
        )
    counters = target.table("counters")
    store_counters(target, ["empty", "negative", "gaps", "absent"], "id", counters)
    target.table("gaps").append(create_small_df(spark, [(2**31 - 1,)], "id int"))
    store_counters(target, ["gaps"], "id", counters)
    assert_rows(
        counters.read(),
        [
            ("empty", 0, False, 1),
            ("negative", -3, False, 1),
            ("gaps", 2**31 - 1, True, 2**31),
        ],
    )


def test_widens_columns_only_as_needed_to_fit_values(spark):
    rows = [
        (32_768, -(2**31) - 1, 2**31 - 1, "\U0001f600b ", " "),
        (None, 1, 0, "", "a"),
    ]
    df = create_small_df(spark, rows, "a int, b bigint, c bigint, d string, e string")
    definitions_df = create_small_df(
        spark,
        [
            ("t", "a", "SmallInt", None, "NO"),
            ("t", "b", "smallint", None, "NO"),
            ("t", "c", "integer", None, "NO"),
            ("t", "d", "character varying", 2, "NO"),
            ("t", "e", "text", -1, "NO"),
            ("t", "A", "smallint", None, "NO"),
        ],
        "table_name string, column_name string, data_type string, character_maximum_length int, "
        "is_nullable string",
    )
    assert_rows(
        widen_column_definitions({"t": df, "unknown": df}, definitions_df),
        [
            ("t", "a", 2, "integer", None, "YES"),
            ("t", "b", 1, "bigint", None, "NO"),
            ("t", "d", 2, "character varying", 3, "YES"),
        ],
    )
    assert widen_column_definitions({"t": df.limit(0)}, definitions_df).isEmpty()

import random
import re

import pytest
from pyspark.sql.types import StringType, StructType
from rowferry.jobs.forum import COMMENT_LAYOUT
from rowferry.operators.ledger import IdempotentFileLoader
from tests.support import (
    assert_rows,
    make_comment_record,
    make_deliveries_df,
    collect_rows,
)


def reference_parse_csv(content):
    """Parse a two-column CSV character by character, yielding (record, error, *values)."""
    records, start, quote_count = [], 0, 0
    for offset, character in enumerate(content):
        quote_count += character == '"'
        if content.startswith("\r\n", offset) and quote_count % 2 == 0:
            records.append(content[start:offset])
            start = offset + 2
    for record in records + [content[start:]] * bool(content[start:]):
        fields = [""]
        for character in record:
            if character == "," and fields[-1].count('"') % 2 == 0:
                fields.append("")
            else:
                fields[-1] += character
        if not all(re.fullmatch(r'[^"\r\n]*|"([^"]|"")*"', field) for field in fields):
            yield record, "quoting", None, None
        elif len(fields) != 2:
            yield record, "field_count", None, None
        else:
            values = (
                f[1:-1].replace('""', '"') if '"' in f else f or None for f in fields
            )
            yield record, None, *values


FILES = [
    (1, 1, "a.csv", make_comment_record(1)),
    (2, 1, "b.csv", make_comment_record(2) + make_comment_record(2)),
    (3, 1, "a.csv", make_comment_record(3)),
    (4, 2, "a.csv", make_comment_record("x")),
    (5, 2, "b.csv", ""),
]


def make_loader(target):
    return IdempotentFileLoader(
        COMMENT_LAYOUT, target.table("rows"), target.table("ledger")
    )


def get_load_outcomes(target, files_df):
    return [row[3:] for row in collect_rows(make_loader(target).report(files_df))]


@pytest.mark.parametrize("stop", [0, 2, 4])
def test_restarts_load_each_file_once(spark, target, stop):
    files_df = make_deliveries_df(spark, FILES)
    make_loader(target).run(files_df, last_file_id=stop)
    assert get_load_outcomes(target, files_df)[-1] == ("pending", 0)
    make_loader(target).run(files_df)
    make_loader(target).run(files_df)
    expected = [
        ("replaced", 0),
        ("loaded", 2),
        ("loaded", 1),
        ("rejected", 0),
        ("loaded", 0),
    ]
    assert get_load_outcomes(target, files_df) == expected


def test_crash_between_target_and_ledger_commits_does_not_duplicate_rows(
    spark, target, monkeypatch
):
    def interrupt_commit(*args):
        raise InterruptedError

    files_df = make_deliveries_df(spark, FILES)
    ledger = target.table("ledger")
    monkeypatch.setattr("rowferry.operators.ledger.FILES_PER_BATCH", 1)
    monkeypatch.setattr(ledger, "commit_added", interrupt_commit)
    with pytest.raises(InterruptedError):
        IdempotentFileLoader(COMMENT_LAYOUT, target.table("rows"), ledger).run(files_df)
    assert_rows(target.table("rows").read().select("id"), [(2,), (2,)])
    make_loader(target).run(files_df)
    assert_rows(target.table("rows").read().select("id"), [(2,), (2,), (3,)])


def test_batch_size_is_bounded_regardless_of_file_count(spark, target, monkeypatch):
    batch_sizes = []
    monkeypatch.setattr("rowferry.operators.ledger.FILES_PER_BATCH", 10)
    monkeypatch.setattr(
        IdempotentFileLoader,
        "_load",
        lambda *args: batch_sizes.append(args[-1].count()),
    )
    make_loader(target).run(
        make_deliveries_df(spark, [(n, 1, f"{n}.csv", "") for n in range(200)])
    )
    assert len(batch_sizes) == 20 and sum(batch_sizes) == 200 and max(batch_sizes) <= 12


def test_redelivered_file_replaces_previously_loaded_rows(spark, target):
    make_loader(target).run(make_deliveries_df(spark, FILES[:2]))
    make_loader(target).run(make_deliveries_df(spark, FILES))
    assert_rows(target.table("rows").read().select("id"), [(2,), (2,), (3,)])

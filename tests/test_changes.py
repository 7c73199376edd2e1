import random
from datetime import datetime, timedelta

import pytest

from rowferry.frames import create_small_df
from rowferry.operators.changes import (
    merge_changes,
    store_snapshot,
    build_version_history,
)
from tests.support import assert_rows

FEED_SCHEMA = (
    "change_seq bigint, op string, id bigint, name string, committed_at timestamp_ntz"
)
START = datetime(2024, 3, 10)


def reference_history(snapshot, feed):
    versions_by_key = {
        key: [[key, 1, name, valid_from, None, True]]
        for key, name, valid_from in snapshot
    }
    for _, op, key, name, committed_at in sorted(set(feed)):
        versions = versions_by_key.setdefault(key, [])
        current = versions[-1] if versions and versions[-1][5] else None
        if op != "D" and current and current[2] == name:
            continue
        if current:
            current[4:] = [committed_at, False]
        if op != "D":
            versions.append([key, len(versions) + 1, name, committed_at, None, True])
    return [version for versions in versions_by_key.values() for version in versions]


@pytest.mark.parametrize("seed, changes", [(1, 0), (2, 40), (3, 400), (4, 3_000)])
def test_version_history_matches_per_key_change_replay(spark, seed, changes):
    rng = random.Random(seed)
    names = ["a", "a", "a", "b", None]
    snapshot = [(key, rng.choice(names), START) for key in range(0, 20, 2)]
    feed = [
        (
            3 * i - 50,
            rng.choice("IUUUDDd"),
            rng.choice([0, 1, rng.randrange(20)]),
            rng.choice(names),
            START + timedelta(minutes=rng.randrange(600)),
        )
        for i in range(changes)
    ]
    feed += rng.choices(feed, k=changes // 5)
    rng.shuffle(feed)
    history_df = build_version_history(
        create_small_df(spark, snapshot, "id bigint, name string, since timestamp_ntz"),
        create_small_df(spark, feed, FEED_SCHEMA),
        "id",
        ["name"],
        "since",
    )
    assert_rows(history_df, reference_history(snapshot, feed))


def test_merge_applies_latest_change_and_is_idempotent(spark, target, join_strategy):
    table = target.table("t")
    snapshot_df = create_small_df(
        spark, [(1, "a"), (2, "b"), (3, "c")], "id bigint, name string"
    )
    store_snapshot(table, snapshot_df, keep_deleted=False)
    feed = [(9, "U", 1, None), (-4, "D", 1, None), (5, "D", 2, None)]
    feed += [(6, "D", 7, None), (7, "U", 8, "")]
    for changes in (feed, feed, feed[1:2], []):
        merge_changes(
            table,
            create_small_df(spark, [(*c, START) for c in changes], FEED_SCHEMA),
            "id",
        )
        assert_rows(table.read(), [(1, None, 9), (3, "c", None), (8, "", 7)])
        assert table.facts["last_change_seq"] == 9


def test_late_update_does_not_restore_soft_deleted_row(spark, target):
    table = target.table("t")
    store_snapshot(
        table, create_small_df(spark, [], "id bigint, name string"), keep_deleted=True
    )
    for change in ((5, "D", 1, "ignored", START), (4, "U", 1, "late", START)):
        merge_changes(table, create_small_df(spark, [change], FEED_SCHEMA), "id")
    assert_rows(table.read(), [(1, None, True, 5)])

import pytest

from rowferry.errors import ConstraintViolationError
from rowferry.frames import create_small_df
from rowferry.operators.constraints import ForeignKey
from rowferry.operators.references import load_with_referential_integrity
from rowferry.sources.parquet import ParquetTarget
from tests.support import assert_rows

KIND_FK = ForeignKey("posts", "kind", "kinds")
PARENT_FK = ForeignKey("posts", "parent", "posts")
POST_FK = ForeignKey("votes", "post", "posts")
# Post 1 has no valid kind or parent, 2 and 3 are its descendants, and 4 and 5 form a cycle.
POSTS = [(1, 9, 99), (2, 0, 1), (3, 0, 2), (4, 0, 5), (5, 0, 4), (6, 0, None)]
VOTES = [(10, 1), (11, 3), (12, 4)]


@pytest.fixture
def quarantine(spark, tmp_path):
    return ParquetTarget(spark, str(tmp_path / "quarantine"))


def load(spark, target, quarantine, optional):
    tables = {
        "votes": create_small_df(spark, VOTES, "id int, post int"),
        "posts": create_small_df(spark, POSTS, "id int, kind int, parent int"),
        "kinds": spark.range(1),
    }
    repairs_table = target.table("repairs")
    load_with_referential_integrity(
        tables,
        [POST_FK, PARENT_FK, KIND_FK],
        optional,
        target,
        quarantine,
        repairs_table,
    )


def test_nulls_invalid_optional_fks_and_quarantines_required_fk_violations(
    spark, target, quarantine, join_strategy
):
    load(spark, target, quarantine, optional=[PARENT_FK])
    assert_rows(target.table("posts").read(), [(2, 0, None), *POSTS[2:]])
    assert_rows(target.table("votes").read(), VOTES[1:])
    assert_rows(quarantine.table("posts").read(), POSTS[:1])
    assert_rows(quarantine.table("votes").read(), VOTES[:1])
    assert_rows(quarantine.table("kinds").read(), [])
    assert_rows(
        target.table("repairs").read(),
        [
            ("posts", 1, "kind", 9, "quarantined"),
            ("posts", 1, "parent", 99, "quarantined"),
            ("posts", 2, "parent", 1, "cleared"),
            ("votes", 10, "post", 1, "quarantined"),
        ],
    )


def test_required_self_reference_quarantines_descendants_but_keeps_cycles(
    spark, target, quarantine
):
    load(spark, target, quarantine, optional=[])
    assert_rows(target.table("posts").read(), POSTS[3:])
    assert_rows(quarantine.table("posts").read(), POSTS[:3])
    assert_rows(target.table("votes").read(), VOTES[2:])


def test_nothing_is_published_if_an_orphan_remains(
    spark, target, quarantine, monkeypatch
):
    patch_path = "rowferry.operators.references._surviving_parents"
    monkeypatch.setattr(patch_path, lambda tables, *_: tables)
    with pytest.raises(ConstraintViolationError, match="votes.post"):
        load(spark, target, quarantine, optional=[PARENT_FK])
    assert not any(target.table(name).exists() for name in ("posts", "votes", "kinds"))

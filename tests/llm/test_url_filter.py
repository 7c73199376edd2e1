"""Tests for URL rule mining and classification. All URLs are synthetic."""

import random
import re
from itertools import combinations

import pytest

from rowferry.frames import create_small_df
from rowferry.llm.jobs import SITE_RULES, read_table, classify_page_urls
from rowferry.llm.url_filter import RuleMiningConfig, classify_urls, mine_rules
from tests.support import assert_rows, get_physical_plan, collect_rows


def generate_labelled_urls(seed: int) -> list[tuple[str, bool]]:
    """Generate URLs, blocking "casino" hosts and "free" hosts at /prize, with 4% label noise."""
    rng, rows = random.Random(seed), []
    for i in range(900):
        host = rng.choice(["casino", "free", "news", "shop"])
        path = rng.choice(["prize", "help", "sport"])
        is_blocked = host == "casino" or (host, path) == ("free", "prize")
        rows.append(
            (f"http://{host}.test/{path}/{i}", is_blocked != (rng.random() < 0.04))
        )
    return rows


def make_pages_df(spark, rows):
    return create_small_df(spark, rows, "page_id long, url string").selectExpr(
        "*", "1 host", "2 rule"
    )


@pytest.fixture(scope="module")
def mined(spark):
    rows = [*generate_labelled_urls(1), (None, True), ("http://news.test/", None)]
    return mine_rules(create_small_df(spark, rows, "url string, blocked boolean"))


def mine_rules_brute_force(
    labelled_urls: list[tuple[str, bool]],
) -> dict[frozenset, tuple]:
    labels_by_itemset, config = {}, RuleMiningConfig()
    for url, is_blocked in labelled_urls:
        host, *path = re.sub("[0-9]+", "0", url).split("/")[2:]
        tokens = {f"host:{word}" for word in host.split(".")} | {
            f"path:{word}" for word in path
        }
        for size in range(1, len(tokens) + 1):
            for itemset in combinations(tokens, size):
                labels_by_itemset.setdefault(frozenset(itemset), []).append(is_blocked)
    rules = {
        tokens: (sum(labels), sum(labels) / len(labels))
        for tokens, labels in labels_by_itemset.items()
        if sum(labels) >= config.min_urls
        and sum(labels) / len(labels) >= config.min_confidence
    }
    return {a: metrics for a, metrics in rules.items() if not any(b < a for b in rules)}


def collect_rules(rules_df) -> dict[frozenset, tuple]:
    return {
        frozenset(tokens): tuple(metrics) for tokens, *metrics in collect_rows(rules_df)
    }


def test_mined_rules_match_brute_force_reference(mined):
    minimal_rules = mine_rules_brute_force(generate_labelled_urls(1))
    assert collect_rules(mined) == minimal_rules
    assert set(minimal_rules) == {
        frozenset(["host:casino"]),
        frozenset(["host:free", "path:prize"]),
    }


def test_mining_uses_all_tokens_of_long_urls(spark, without_broadcasts):
    rng, labelled_urls = random.Random(3), []
    for _ in range(400):
        path = rng.sample("abcdefghijklmn", rng.randint(3, 11))
        is_blocked = {"a", "b", "c"} <= set(path) or rng.random() < 0.45
        labelled_urls.append((f"http://site.test/{'/'.join(path)}", is_blocked))
    # This pair has just enough support, half of it from short URLs and half from long ones.
    for path in ("x/y", "x/y/d/e/f/g/h/i/j"):
        labelled_urls += [(f"http://site.test/{path}", True)] * 5
    labelled_urls += [("http://site.test/x", False), ("http://site.test/y", False)] * 90
    expected = mine_rules_brute_force(labelled_urls)
    assert expected[frozenset(["path:x", "path:y"])] == (10, 1.0)
    rules_df = mine_rules(
        create_small_df(spark, labelled_urls, "url string, blocked boolean")
    )
    assert collect_rules(rules_df) == expected


@pytest.mark.parametrize("padding", [0, 40])
def test_mines_rule_requiring_many_tokens(spark, padding):
    common_tokens = ["".join(letters) for letters in combinations("klmnopqrst", 2)][
        :padding
    ]
    paths = [("abcde", True), *((subset, False) for subset in combinations("abcde", 4))]
    labelled_urls = [
        (f"http://site.test/{'/'.join([*path, *common_tokens])}", is_blocked)
        for path, is_blocked in paths
    ]
    rules_df = mine_rules(
        create_small_df(spark, labelled_urls * 10, "url string, blocked boolean")
    )
    assert collect_rules(rules_df) == {
        frozenset(f"path:{word}" for word in "abcde"): (10, 1.0)
    }


def test_held_out_accuracy(spark, mined, without_broadcasts):
    urls, labels = zip(*generate_labelled_urls(2))
    pages_df = make_pages_df(spark, enumerate(urls))
    predictions = collect_rows(
        classify_urls(pages_df, [], mined).select("page_id", "verdict")
    )
    assert sum(
        (verdict == "block") == labels[page_id] for page_id, verdict in predictions
    ) > 0.94 * len(urls)


def test_longest_site_rule_takes_precedence_over_mined_rules(spark, mined):
    cases = {
        "HTTP://A.Example.ORG/es/x?y#z": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://casino.org/ES/": ("casino.org", "/ES/", "org/", "allow"),
        "http://casino.org?to=/a": ("casino.org", "", None, "block"),
        "a://com/de/b://c\nd": ("com", "/de/b://c\nd", "com/de/", "block"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "://" + "x" * 50_000: ("x" * 50_000, "", None, "allow"),
        "casino.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        make_pages_df(spark, [(None, url) for url in cases] * 2), SITE_RULES, mined
    )
    assert_rows(
        classified_df.select("host", "path", "rule", "verdict"), [*cases.values()] * 2
    )


def test_classifies_all_sample_pages_without_python_udfs(spark, sample_dir):
    classified_df = classify_page_urls(spark, sample_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(classified_df))
    assert_rows(
        classified_df[["page_id"]],
        collect_rows(read_table(spark, sample_dir, "pages")[["page_id"]]),
    )


def test_empty_inputs_return_no_rows(spark):
    rules_df = mine_rules(create_small_df(spark, [], "url string, blocked boolean"))
    assert (
        rules_df.isEmpty()
        and classify_urls(make_pages_df(spark, []), SITE_RULES, rules_df).isEmpty()
    )

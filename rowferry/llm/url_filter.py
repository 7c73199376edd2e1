"""URL filtering by site rules and by association rules mined from labelled URLs.

Spark's FP-growth finds the frequent itemsets of tokens in blocked URLs. Those that meet the
confidence threshold over all labelled URLs become rules, which are matched through an inverted
index. All of it is DataFrame code that runs in the JVM.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from rowferry.frames import ceil_div, count_each, union_all
from rowferry.llm.corpus import lookup, scratch_storage
from rowferry.operators.lookup import salted_join
from rowferry.workspace import ScratchSpace, materialise

ALLOW, BLOCK = "allow", "block"

# FP-growth enumerates frequent itemsets of every size, which is up to 2 ** n for n tokens.
TREE_DEPTH = 8
URLS_PER_TASK = 100_000

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


class SiteRule(NamedTuple):
    """An allow or block rule for a `path` prefix on a `host` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class RuleMiningConfig:
    """Support and confidence thresholds for rule mining.

    An itemset of any size becomes a rule if it occurs in at least a `min_support` fraction of the
    blocked URLs and in at least `min_urls` of them, and at least a `min_confidence` fraction of the
    labelled URLs that contain it are blocked.
    """

    min_support: float = 0.005
    min_urls: int = 10
    min_confidence: float = 0.8


def mine_rules(
    labelled_urls: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine blocking rules from `url` and boolean `blocked` columns, skipping rows with nulls.

    Each rule has `tokens` (rarest first), `support` (a count of blocked rows) and `confidence`.
    A rule that is a superset of another is dropped, since it would block no additional URLs.
    """
    valid_urls = labelled_urls.filter("url IS NOT NULL AND blocked IS NOT NULL")
    with scratch_storage(labelled_urls) as scratch:
        baskets = valid_urls.select(url_tokens(col("url")).alias("held"), "blocked")
        baskets = scratch.table(
            baskets.withColumn("basket", monotonically_increasing_id())
        )
        blocked_count = baskets.filter("blocked").count()
        min_count = max(
            config.min_urls, math.ceil(config.min_support * blocked_count), 1
        )
        candidates = _mine_candidate_itemsets(baskets, min_count, config, scratch)
        rules = scratch.table(
            _join_matching_rules(baskets, candidates)
            .groupBy("tokens")
            .agg(*_support_and_confidence())
            .filter(
                (col("support") >= min_count)
                & (col("confidence") >= config.min_confidence)
            )
        )
        subset_pairs = _join_matching_rules(rules.selectExpr("tokens AS held"), rules)
        redundant = subset_pairs.filter("size(tokens) < size(held)").selectExpr(
            "held AS tokens"
        )
        return materialise(rules.join(redundant, "tokens", "left_anti"))


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], mined_rules: DataFrame
) -> DataFrame:
    """Return each row's `page_id`, the `host` and `path` of its `url`, and a `verdict`.

    The longest matching site rule takes precedence and is named in `rule`; ties go to the first.
    If none matches, the URL is blocked when a mined rule matches. The highest-confidence match is
    reported in `mined_rule` and `confidence`. A null URL, or one without `://`, has an empty host
    and path and no tokens, and is allowed. Duplicate rows and null ids are classified as usual.
    """
    urls = pages.select("page_id", coalesce(col("url"), lit("")).alias("url"))
    best_rule = F.max(
        struct("confidence", array_join("tokens", " & ").alias("mined_rule"))
    )
    matches = _join_matching_rules(
        urls.select("url", url_tokens(col("url")).alias("held")), mined_rules
    )
    matches = materialise(
        matches.groupBy("url").agg(best_rule.alias("best")).select("url", "best.*")
    )

    host = translate(
        regexp_extract("url", _URL_PARTS_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )
    url_parts = {"host": host, "path": regexp_extract("url", _URL_PARTS_PATTERN, 2)}
    parsed_urls = lookup(matches, "url").attach(urls).withColumns(url_parts)
    mined_verdict = when(col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    return parsed_urls.withColumn("site", _match_site_rule(site_rules)).select(
        "page_id",
        "host",
        "path",
        "site.rule",
        coalesce("site.verdict", mined_verdict).alias("verdict"),
        "mined_rule",
        "confidence",
    )


def url_tokens(url: Column) -> Column:
    """Split a URL into distinct lowercase tokens such as `host:casino`; numbers normalise to 0."""

    def extract_tokens(prefix: str, group: int) -> Column:
        text = regexp_replace(
            lower(regexp_extract(url, _URL_PARTS_PATTERN, group)), r"\d+", "0"
        )
        words = regexp_extract_all(text, lit(r"\p{L}+|0"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(
            extract_tokens("host", 1),
            extract_tokens("path", 2),
            extract_tokens("query", 3),
        )
    )


def _support_and_confidence() -> list[Column]:
    support = count_if("blocked")
    return [support.alias("support"), (support / count("*")).alias("confidence")]


def _mine_candidate_itemsets(
    baskets: DataFrame, min_count: int, config: RuleMiningConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return itemsets (`tokens`, rarest first) that include every rule with `min_count` support.

    URLs too long for the FP-tree are mined level-wise. A globally frequent itemset must be frequent
    among either the short URLs or the long ones (Savasere, Omiecinski and Navathe, 1995).
    """
    basket_tokens = baskets.select("basket", explode("held").alias("token"), "blocked")
    token_stats = basket_tokens.groupBy("token").agg(*_support_and_confidence())
    frequent_tokens = scratch.table(token_stats.filter(col("support") >= min_count))
    # A token that is a rule by itself would make any longer rule redundant.
    is_rule = col("confidence") >= config.min_confidence
    item = struct(F.round(col("support") / col("confidence")).alias("urls"), "token")
    transactions = scratch.table(
        lookup(frequent_tokens.filter(~is_rule), "token")
        .join(basket_tokens)
        .groupBy("basket", "blocked")
        .agg(sort_array(collect_list(item)).alias("items"))
    )
    is_long = col("blocked") & (size("items") > TREE_DEPTH)
    transactions = transactions.withColumn("is_long", is_long)
    short_transactions = transactions.filter("blocked AND NOT is_long")
    n_short, n_long = count_each(short_transactions, transactions.filter("is_long"))
    min_long_count = ceil_div(min_count, 2)
    min_short_count = min_count - min(n_long, min_long_count - 1)

    min_support = (min_short_count - 0.5) / max(n_short, min_short_count)
    itemsets = FPGrowth(minSupport=min_support).fit(short_transactions).freqItemsets
    candidates = [
        frequent_tokens.filter(is_rule).select(array("token").alias("tokens")),
        itemsets.select(sort_array("items")["token"].alias("tokens")),
    ]
    if n_long >= min_long_count:
        candidates += _mine_levelwise(
            transactions, min_count, min_long_count, config.min_confidence, scratch
        )
    return scratch.table(union_all(candidates).distinct())


def _mine_levelwise(
    transactions: DataFrame,
    min_count: int,
    min_long_count: int,
    min_confidence: float,
    scratch: ScratchSpace,
) -> Iterator[DataFrame]:
    """Yield, per size, the `tokens` of rules found in at least `min_long_count` long blocked URLs.

    Frequent prefixes are extended by one subsequent token until none remain. A prefix is not
    extended if it is already a rule, or if its last token excluded no allowed URL: any rule with
    that token would also be a rule without it.
    """
    grouped = transactions.groupBy(
        col("items")["token"].alias("later"), "blocked", "is_long"
    )
    empty_prefix = {
        "tokens": array().cast("array<string>"),
        "stem_allowed": lit(math.inf),
    }
    prefixes = grouped.count().withColumns(empty_prefix)
    join_key = xxhash64("tokens").alias("key")
    is_rule = col("support") / (col("support") + col("allowed")) >= min_confidence
    predicates = {
        "support": "blocked",
        "allowed": "NOT blocked",
        "long_support": "is_long",
    }
    count_exprs = [
        expr(f"sum(if({predicate}, count, 0))").alias(name)
        for name, predicate in predicates.items()
    ]
    while not prefixes.isEmpty():
        candidates = prefixes.select(
            "*", posexplode("later").alias("at", "token")
        ).select(
            array_append("tokens", col("token")).alias("tokens"),
            F.slice("later", col("at") + 2, size("later")).alias("later"),
            "blocked",
            "is_long",
            "count",
            "stem_allowed",
        )
        frequent_itemsets = scratch.table(
            candidates.groupBy("tokens", "stem_allowed")
            .agg(*count_exprs)
            .filter(
                (col("support") >= min_count) & (col("long_support") >= min_long_count)
            )
            .filter("allowed < stem_allowed")
        )
        yield frequent_itemsets.filter(is_rule).select("tokens")
        extendable = lookup(
            frequent_itemsets.filter(~is_rule).select(join_key, "allowed"), "key"
        )
        prefixes = extendable.join(
            candidates.filter("size(later) > 0").select("*", join_key)
        )
        prefixes = scratch.table(prefixes.withColumn("stem_allowed", col("allowed")))


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose `tokens` are a subset of its `held` array.

    Duplicate rows may be deduplicated. The inverted index keys each rule by its rarest token only,
    and is broadcast if its measured size is small enough.
    """
    index = rules.withColumn("token", col("tokens")[0])
    exploded = df.withColumn("token", explode("held"))
    if lookup(index.withColumn("tokens", to_json("tokens")), "tokens").fits_broadcast:
        candidates = exploded.join(broadcast(index), "token")
    else:
        candidates = salted_join(exploded.distinct(), index, ["token"], URLS_PER_TASK)
    return candidates.filter(size(array_except("tokens", "held")) == 0)


def _match_site_rule(site_rules: Sequence[SiteRule]) -> Column:
    dot_prefixed_host = concat(lit("."), col("host"))
    match_exprs = (
        when(
            dot_prefixed_host.endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(site_rules, key=lambda rule: -len(rule.name))
    )
    return coalesce(*match_exprs, lit(None).cast("struct<rule string, verdict string>"))

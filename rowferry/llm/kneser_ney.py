"""Per-language byte n-gram models with interpolated modified Kneser-Ney smoothing.

Tokens are UTF-8 bytes. They need no tokenizer, suit scripts without spaces, and are too coarse for
a model to memorise the documents it later scores. Spark counts every n-gram in the corpus and
estimates the model following Chen and Goodman (1999), without pruning.

The model is stored as shards of sorted hash arrays. A size-limited head of the most frequent
n-grams is sent to every task. All other n-grams are shuffled to their shards for lookup, so scores
are exact regardless of model size.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    floor,
    least,
    lit,
    ln,
    log2,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from rowferry.frames import union_mixed_schemas, union_all
from rowferry.llm.arrays import distinct, to_list_array, mix64, run_starts
from rowferry.llm.corpus import lookup, scratch_storage, text_bytes
from rowferry.llm.tasks import (
    Batches,
    map_texts,
    map_groups,
    map_partitions,
    text_batches,
)
from rowferry.llm.text import Texts
from rowferry.workspace import ScratchSpace, materialise

MAX_ORDER = 5
HEAD_ENTRIES = 1_000_000
SHARD_ENTRIES = 250_000

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# N-gram key layout, from the least significant bit: the bytes (last byte lowest), the n-gram order,
# a context flag and the language ID. The padding byte never occurs in valid UTF-8.
_ORDER_SHIFT = 40
_CONTEXT_FLAG = 1 << 43
_LANGUAGE_SHIFT = 44
_MAX_LANGUAGES = (1 << 19) - 1
_PADDING = 0xFF
_LOG_UNIFORM = -math.log(256)
_MAX_BUFFERED_COUNTS = 2_000_000


@dataclass(frozen=True)
class NgramModel:
    """A trained model, with `shard_count` rows in `shards` and `head` as (hashes, weights).

    A weight is the log probability of an n-gram's last byte, or a context's log back-off weight.
    """

    order: int
    languages: list[str | None]
    shards: DataFrame
    shard_count: int
    head: tuple[np.ndarray, np.ndarray]


def train(docs: DataFrame, order: int = MAX_ORDER) -> NgramModel:
    """Train a smoothed n-gram model per `lang`. Null is treated as a separate language."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    languages = [
        row.lang for row in docs.select("lang").distinct().head(_MAX_LANGUAGES + 1)
    ]
    if len(languages) > _MAX_LANGUAGES:
        raise ValueError(f"the documents name more than {_MAX_LANGUAGES} languages")
    with scratch_storage(docs) as scratch:
        count_fn = partial(_count_ngrams, order, languages)
        partial_counts = map_partitions(
            docs.select("lang", text_bytes()), count_fn, "key long, n long"
        )
        counts = scratch.table(partial_counts.groupBy("key").agg(F.sum("n").alias("n")))
        entries = _estimate_weights(counts, order, scratch)
        min_shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        shard_count = max(min_shards, entries.count() // SHARD_ENTRIES)
        by_shard = entries.withColumn("shard", _shard_id(shard_count)).groupBy("shard")
        shards = map_groups(
            by_shard, _pack_shard, "shard long, hashes binary, weights binary"
        )
        head = entries.join(_most_frequent(counts), "key", "left_semi").toArrow()
        return NgramModel(
            order, languages, materialise(shards), shard_count, _sorted_arrays(head)
        )


def log_likelihoods(
    df: DataFrame,
    model: NgramModel,
    also: tuple[Callable[[Texts], list], str] | None = None,
) -> DataFrame:
    """Replace each row's `text` with its `n_bytes` and `log_likelihood` (base e) under its `lang`.

    Both are 0 for empty or null text. Languages missing from the model use a uniform distribution
    over bytes. Unseen n-grams back off, which takes one extra pass per order over just those
    n-grams. `also` is a (function, schema) pair for extra columns to compute in the same text pass.
    """
    passthrough = struct(*(df[name] for name in df.columns if name != "text")).alias(
        "row"
    )
    score_fn = partial(_score_by_head, model.order, model.languages, model.head)
    extra_fn, extra_schema = also or (lambda _: [], "")
    with scratch_storage(df) as scratch:
        scored = map_texts(
            df.select(passthrough, text_bytes(), "lang"),
            lambda texts, names: [*score_fn(texts, names), *extra_fn(texts)],
            f"n_bytes long, in_head double, others array<long>, {extra_schema}".rstrip(
                ", "
            ),
            using=["lang"],
        )
        scored = scratch.table(
            scored.withColumn("row_no", monotonically_increasing_id())
        )
        head_misses = scored.select("row_no", explode("others").alias("key"))
        shard_scores = _score_by_shards(head_misses, model, scratch)
        total = col("in_head") + coalesce("in_shards", lit(0.0))
        scored = scored.join(shard_scores, "row_no", "left")
        added_cols = scored.drop(
            "row", "row_no", "in_head", "others", "in_shards"
        ).columns
        return materialise(
            scored.select("row.*", *added_cols, total.alias("log_likelihood"))
        )


def _backoff_key(order: int) -> Column:
    """Return the key of the n-gram with its first byte removed."""
    return col("key").bitwiseAND(~(0xFF << 8 * (order - 1))) - (1 << _ORDER_SHIFT)


def _context_key() -> Column:
    """Return the key of the n-gram's context (all bytes except the last)."""
    ngram_bytes = col("key").bitwiseAND((1 << _ORDER_SHIFT) - 1)
    return (
        col("key")
        - ngram_bytes
        + shiftright(ngram_bytes, 8)
        + _CONTEXT_FLAG
        - (1 << _ORDER_SHIFT)
    )


def _shard_id(shard_count: int) -> Column:
    return pmod(xxhash64("key"), lit(shard_count))


def _estimate_weights(
    counts: DataFrame, order: int, scratch: ScratchSpace
) -> DataFrame:
    """Estimate the `weight` of every n-gram and context. Skew is limited to 256 rows per key."""
    counts_by_order = [counts]
    for length in range(order, 1, -1):
        # Lower orders use continuation counts, unless only padding can precede the n-gram.
        at_text_start = shiftright("key", 8 * (length - 2)).bitwiseAND(0xFF) == _PADDING
        adjusted_count = F.sum(when(at_text_start, col("n")).otherwise(1)).alias("n")
        counts_by_order.append(
            counts_by_order[-1]
            .groupBy(_backoff_key(length).alias("key"))
            .agg(adjusted_count)
        )
    lang_order = shiftright("key", _ORDER_SHIFT)
    adjusted_counts = scratch.table(union_all(counts_by_order)).withColumn(
        "kind", lang_order
    )

    discount = element_at("discounts", least("n", lit(3)).cast("int"))
    context_window = Window.partitionBy("context")
    context_total = F.sum("n").over(context_window)
    discounted = scratch.table(
        lookup(scratch.table(_estimate_discounts(adjusted_counts)), "kind")
        .join(adjusted_counts.withColumn("context", _context_key()))
        .select(
            "key",
            "context",
            ((col("n") - discount) / context_total).alias("own"),
            (F.sum(discount).over(context_window) / context_total).alias("back_off"),
        )
    )

    probabilities: list[DataFrame] = []
    for length in range(1, order + 1):
        ngrams = discounted.filter(lang_order % 8 == length).withColumn(
            "shorter", _backoff_key(length)
        )
        if probabilities:
            ngrams = ngrams.join(probabilities[-1].toDF("shorter", "lower"), "shorter")
        lower_order_prob = col("lower") if probabilities else math.exp(_LOG_UNIFORM)
        probability = col("own") + col("back_off") * lower_order_prob
        probabilities.append(
            scratch.table(ngrams.select("key", probability.alias("value")))
        )
    contexts = discounted.groupBy("context").agg(F.max("back_off")).toDF("key", "value")
    entries = union_all([*probabilities, scratch.table(contexts)])
    return entries.select("key", ln("value").cast("float").alias("weight"))


def _estimate_discounts(adjusted_counts: DataFrame) -> DataFrame:
    """Estimate the three `discounts` per language and order (`kind`) from counts of counts."""
    count_of_counts = {n: count_if(col("n") == n) for n in range(1, 5)}
    ratio = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])
    discounts = []
    for n, fallback in enumerate(FALLBACK_DISCOUNTS, 1):
        estimate = n - (n + 1) * ratio * try_divide(
            count_of_counts[n + 1], count_of_counts[n]
        )
        discounts.append(
            when((estimate > 0) & (estimate < n), estimate).otherwise(fallback)
        )
    return adjusted_counts.groupBy("kind").agg(F.array(*discounts).alias("discounts"))


def _most_frequent(counts: DataFrame) -> DataFrame:
    """Return the keys in the highest frequency buckets that together fit in `HEAD_ENTRIES`."""
    bucket = floor(4 * log2("n"))
    cumulative_size, min_bucket = 0, math.inf
    for bucket_id, size in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        if (cumulative_size := cumulative_size + size) <= HEAD_ENTRIES:
            min_bucket = bucket_id
    return counts.filter(bucket >= min_bucket).select("key")


def _score_by_shards(
    ngrams: DataFrame, model: NgramModel, scratch: ScratchSpace
) -> DataFrame:
    """Look up n-gram keys in the shards and sum log probabilities per `row_no` as `in_shards`."""
    is_ngram = col("key").bitwiseAND(_CONTEXT_FLAG) == 0
    queries, results = ngrams, []
    for length in range(model.order, -1, -1):
        combined = union_mixed_schemas(
            model.shards, queries.withColumn("shard", _shard_id(model.shard_count))
        )
        partitioned = combined.repartition("shard").sortWithinPartitions("shard", "key")
        weights = map_partitions(
            partitioned, _lookup_in_shards, "row_no long, key long, weight double"
        )
        results.append(scratch.table(weights))
        unseen = results[-1].filter(col("weight").isNull() & is_ngram)
        if not length or unseen.isEmpty():
            break
        backoff_keys = explode(F.array(_context_key(), _backoff_key(length)))
        queries = unseen.select("row_no", backoff_keys.alias("key"))
    results.append(unseen.withColumn("weight", lit(_LOG_UNIFORM)))
    return union_all(results).groupBy("row_no").agg(F.sum("weight").alias("in_shards"))


def _ngram_keys(
    order: int, languages: list, texts: Texts, names: pa.Array
) -> np.ndarray:
    """Return the key of the n-gram ending at each byte. Unknown languages get ID 0."""
    padded = Texts(
        pc.binary_replace_slice(texts.column, 0, 0, bytes([_PADDING]) * (order - 1))
    )
    is_ngram_start = np.ones(len(padded.data), bool)
    is_ngram_start[padded.bounds[1:, None] - np.arange(1, order)] = False
    ngrams = padded.octets.byteswap()[is_ngram_start] >> 8 * (8 - order)
    language_ids = (
        pc.index_in(names, pa.array(languages, names.type)).fill_null(-1).to_numpy() + 1
    )
    key_prefixes = (
        language_ids.astype(np.uint64) << _LANGUAGE_SHIFT | order << _ORDER_SHIFT
    )
    return ngrams | np.repeat(key_prefixes, np.diff(texts.bounds))


def _count_ngrams(order: int, languages: list, batches: Batches) -> Iterator[tuple]:
    """Yield a partition's n-gram counts, pre-aggregated map-side in a bounded buffer."""

    def merge_counts(
        buffer: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*buffer, strict=True))
        sort_idx = np.argsort(keys, kind="stable")
        group_starts = run_starts(keys[sort_idx])
        return keys[sort_idx[group_starts]], np.add.reduceat(
            counts[sort_idx], group_starts
        )

    buffer = []
    for batch in text_batches(batches):
        keys = _ngram_keys(order, languages, Texts(batch["text"]), batch["lang"])
        buffer.append(np.unique(keys.view(np.int64), return_counts=True))
        if sum(len(keys) for keys, _ in buffer) > _MAX_BUFFERED_COUNTS:
            buffer = [merge_counts(buffer)]
            if len(buffer[0][0]) > _MAX_BUFFERED_COUNTS // 2:
                yield buffer.pop()
    if buffer:
        yield merge_counts(buffer)


def _sorted_arrays(entries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted key hashes and their weights. The hash is collision-free."""
    hashes = mix64(entries["key"].to_numpy().view(np.uint64))
    sort_idx = np.argsort(hashes)
    return hashes[sort_idx], entries["weight"].to_numpy()[sort_idx]


def _pack_shard(shard: pa.Table) -> list:
    return [shard["shard"][:1], *([array.tobytes()] for array in _sorted_arrays(shard))]


def _search(hashes: np.ndarray, weights: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up each key's weight by binary search, returning NaN for missing keys."""
    if not len(hashes):
        return np.full(len(keys), np.nan)
    query_hashes = mix64(keys.view(np.uint64))
    sort_idx = np.argsort(query_hashes)
    positions = np.empty(len(keys), np.int64)
    positions[sort_idx] = np.searchsorted(hashes[:-1], query_hashes[sort_idx])
    return np.where(
        hashes[positions] == query_hashes, weights[positions], np.nan
    ).astype(np.float64)


def _score_by_head(
    order: int, languages: list, head: tuple, texts: Texts, names: pa.Array
) -> list:
    keys = _ngram_keys(order, languages, texts, names)
    unique_idx, inverse_idx = distinct(keys)
    weights = _search(*head, keys[unique_idx])[inverse_idx]
    missing = np.flatnonzero(np.isnan(weights))
    weights[missing] = 0
    sizes = np.diff(texts.bounds)
    totals = np.zeros(len(texts))
    totals[sizes > 0] = np.add.reduceat(weights, texts.bounds[:-1][sizes > 0])
    text_idx = np.searchsorted(texts.bounds, missing, side="right") - 1
    return [sizes, totals, to_list_array(keys[missing], text_idx, len(texts))]


def _lookup_in_shards(batches: Batches) -> Iterator[list]:
    """Look up keys in the shard row sorted before them, so a task loads one shard at a time."""
    shard_arrays = np.empty(0, np.uint64), np.empty(0, np.float32)
    for batch in batches:
        shard_starts = run_starts(batch["shard"].to_numpy())
        for start, size in zip(
            shard_starts, np.diff(shard_starts, append=len(batch)), strict=True
        ):
            rows = batch.slice(start, size)
            if rows["hashes"][0].is_valid:
                hashes, weights = (
                    rows[name][0].as_py() for name in ("hashes", "weights")
                )
                shard_arrays = np.frombuffer(hashes, np.uint64), np.frombuffer(
                    weights, np.float32
                )
                rows = rows.slice(1)
            key_weights = _search(*shard_arrays, rows["key"].to_numpy())
            yield [
                rows["row_no"],
                rows["key"],
                pa.array(key_weights, mask=np.isnan(key_weights)),
            ]

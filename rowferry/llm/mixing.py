"""Weighted source mixing by Poisson resampling.

Each source gets the sampling rate needed to reach its target share of the output. A document's
copy count is drawn from a Poisson distribution with that mean, by applying the inverse CDF to a
hash of the document. The same input and seed therefore produce the same rows in the same order,
regardless of partitioning or task retries.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from rowferry.llm.corpus import pack_rows_with_keys, lookup, null_safe_key
from rowferry.workspace import materialise

COPIES_PER_ROW = 256
CHARS_PER_TASK = 128 << 20

# Beyond this many standard deviations from the mean, probabilities fall below double precision.
_POISSON_TAIL_SIGMAS = 9


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each `source` to its target share of the output characters.

    Target shares are proportional to `weights`, where unlisted sources have weight 0. By default
    they are proportional to size ** (1 / `temperature`). The expected character count is `epochs`
    times that of the input. The output adds a zero-based `copy_no` and a `shuffle_key`, overwriting
    any input columns with those names, and is globally sorted by `shuffle_key`.

    Null is treated as a separate source, and sources with no characters are dropped. Null and empty
    texts are sampled at their source's rate. Duplicate rows each get the same copy count.
    """
    rates = compute_sampling_rates(docs, weights, temperature, epochs)
    max_rate, expected_chars = rates.selectExpr("max(rate)", "sum(rate * size)").first()
    doc_hash = xxhash64(lit(seed), "doc_id", "text").alias("identity")
    source_key = null_safe_key("source")
    source_params = rates.select(source_key, "rate", *_poisson_terms(col("rate")))
    joined = lookup(source_params, "source_key").join(
        pack_rows_with_keys(docs, source_key, doc_hash)
    )
    uniform = shiftrightunsigned("identity", 11) / float(1 << 53)
    copy_counts = joined.select(
        "row", "identity", _poisson_quantile(uniform).alias("copies")
    )

    chunks = copy_counts.withColumn(
        "first", explode(_sequence_until("copies", lit(0), COPIES_PER_ROW))
    )
    if (max_rate or 0) > COPIES_PER_ROW:
        # Spread heavily replicated documents across tasks to avoid skew.
        chunks = chunks.repartition(
            docs.sparkSession.sparkContext.defaultParallelism * 4
        )
    chunk_end = least("copies", col("first") + COPIES_PER_ROW)
    copies = chunks.withColumn(
        "copy_no", explode(_sequence_until(chunk_end, col("first"), 1))
    )
    row = col("row").withField("copy_no", col("copy_no"))
    row = row.withField("shuffle_key", xxhash64("identity", "copy_no"))
    return _sort_by_shuffle_key(
        copies.select(row.alias("row")).select("row.*"), expected_chars or 0
    )


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return `size`, target `share` and sampling `rate` for each `source` `mix_sources` keeps."""
    if min(temperature, epochs) <= 0 or any(
        weight < 0 for weight in (weights or {}).values()
    ):
        raise ValueError(
            "temperature and epochs must be positive, and no weight negative"
        )
    weight = F.pow("size", 1 / temperature)
    if weights is not None:
        weight_cases = (
            when(col("source").eqNullSafe(name), w) for name, w in weights.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    sizes = docs.groupBy("source").agg(F.sum(length("text")).alias("size"))
    sources = materialise(sizes.withColumn("weight", weight).filter("size > 0"))
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * epochs * (total_size or 0) / col("size")
    included_sources = sources.filter("weight > 0")
    return included_sources.select(
        "source", "size", share.alias("share"), rate.alias("rate")
    )


def _sort_by_shuffle_key(df: DataFrame, expected_chars: float) -> DataFrame:
    """Sort globally by `shuffle_key`, scaling the partition count with `expected_chars`.

    The key is uniformly distributed, so equal-width ranges give balanced partitions. `orderBy`
    would evaluate the input twice, the first time only to sample range boundaries.
    """
    min_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(min_partitions, math.ceil(expected_chars / CHARS_PER_TASK))
    high_bits = shiftright("shuffle_key", 32) + (1 << 31)
    partition_id = shiftright(high_bits * num_partitions, 32).cast("int")
    return df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def _sequence_until(end: Column | str, start: Column, step: int) -> Column:
    """Return the sequence from `start` to `end` (exclusive) by `step`, or null if it is empty."""
    end = col(end) if isinstance(end, str) else end
    return when(
        start < end, sequence(start.cast("long"), end - 1, lit(step).cast("long"))
    )


def _poisson_terms(rate: Column) -> list[Column]:
    """Return the truncation bounds `low` and `high`, and the total `mass` relative to P(`low`)."""
    margin = _POISSON_TAIL_SIGMAS * (sqrt(rate) + 1)
    low = greatest(floor(rate - margin), lit(0))
    high = ceil(rate + margin)
    mass = _accumulate_poisson_mass(rate, low, high, lit(float("inf")))["mass"]
    return [low.alias("low"), high.alias("high"), mass.alias("mass")]


def _poisson_quantile(uniform: Column) -> Column:
    return _accumulate_poisson_mass(
        col("rate"), col("low"), col("high"), uniform * col("mass")
    )["count"]


def _accumulate_poisson_mass(
    rate: Column, low: Column, high: Column, target_mass: Column
) -> Column:
    """Sum Poisson weights from `low` up to the first `count` where `mass` exceeds `target_mass`.

    Weights are relative to that of `low`, so they neither underflow nor overflow for any `rate`.
    """

    def make_state(count: Column, weight: Column, mass: Column) -> Column:
        return struct(count.alias("count"), weight.alias("weight"), mass.alias("mass"))

    def update_state(acc: Column, count: Column) -> Column:
        weight = acc["weight"] * rate / count
        return when(acc["mass"] > target_mass, acc).otherwise(
            make_state(count, weight, acc["mass"] + weight)
        )

    return aggregate(
        sequence(low + 1, high), make_state(low, lit(1.0), lit(1.0)), update_state
    )

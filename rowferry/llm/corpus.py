"""Helpers for identifying documents by content hash and joining results back to them."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    unhex,
)

from rowferry.llm.tasks import map_texts
from rowferry.llm.text import Texts
from rowferry.operators.lookup import Lookup
from rowferry.workspace import (
    ScratchSpace,
    eager_shuffle_cleanup,
    temporary_default_conf,
)

BROADCAST_BYTES = 8 << 20


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text"), lit("")).cast("binary").alias("text")


def text_key() -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, for use as a join or grouping key."""
    return substring(unhex(sha2(text_bytes(), 256)), 1, 16).alias("text_key")


def null_safe_key(column: str) -> Column:
    """Encode a string column as a non-null join key that distinguishes null from every string."""
    return coalesce(concat(lit("="), col(column)), lit("")).alias(f"{column}_key")


def pack_rows_with_keys(docs: DataFrame, *keys: Column) -> DataFrame:
    """Pack the input columns into a `row` struct alongside `keys` to avoid name collisions."""
    return docs.select(struct("*").alias("row"), *keys)


def lookup(entries: DataFrame, *join_keys: str) -> Lookup:
    """Build a lookup for skewed joins, broadcast only if its measured size is small enough."""
    return Lookup(entries, join_keys, BROADCAST_BYTES)


@contextmanager
def scratch_storage(rows: DataFrame) -> Iterator[ScratchSpace]:
    """Yield an operator's shared scratch space, with small Arrow batches and eager shuffle cleanup."""
    spark = rows.sparkSession
    arrow_batch_limit = temporary_default_conf(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", "8m"
    )
    with arrow_batch_limit, eager_shuffle_cleanup(spark), ScratchSpace(
        spark
    ) as scratch:
        yield scratch


class DistinctTexts:
    """The deduplicated texts of a corpus, so that exact duplicates add no downstream cost.

    `catalogue` has one row per distinct text: its `text_key`, its occurrence count as `copies`, its
    minimum doc_id as `first_id`, and a unique `text_no` increasing with that id. Null ids sort last.
    """

    def __init__(self, docs: DataFrame, scratch: ScratchSpace):
        self._texts = docs.select(text_key(), text_bytes())
        self.catalogue = scratch.table(
            docs.groupBy(text_key())
            .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
            .orderBy(asc_nulls_last("first_id"), "text_key")
            .withColumn("text_no", monotonically_increasing_id())
        )

    def describe(
        self, compute_features: Callable[[Texts], Sequence], schema: str
    ) -> DataFrame:
        """Return the catalogue with feature columns, computed at scan time to avoid shuffling text."""
        features = map_texts(self._texts, compute_features, schema).dropDuplicates(
            ["text_key"]
        )
        return features.join(self.catalogue, "text_key")

    def fetch(self, df: DataFrame) -> DataFrame:
        """Join `text` onto `df`, which must be materialised and unique on `text_no`."""
        keyed_rows = df.join(self.catalogue.select("text_no", "text_key"), "text_no")
        matched_texts = lookup(keyed_rows.select("text_key"), "text_key").matching(
            self._texts
        )
        return (
            matched_texts.dropDuplicates(["text_key"])
            .join(keyed_rows, "text_key")
            .drop("text_key")
        )

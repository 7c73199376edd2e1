"""Skew-resistant joins for data with hot keys."""

from collections.abc import Sequence
from functools import cached_property, reduce
from operator import add

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from rowferry.functions.names import column

BROADCAST_BYTES = 64 << 20
HOT_SHARE = 0.001

_ENTRY_BYTES = 24
_FIELD_BYTES = 8


class Lookup:
    """A lookup table for many-to-one joins. Its entries must be unique on `join_keys`.

    Its size is estimated once, and it is broadcast if it fits within `broadcast_bytes` (default
    `BROADCAST_BYTES`). Otherwise, a sketch finds the hot keys on the other side: those rows are
    broadcast-joined to their few entries without a shuffle, and the rest use a regular join.
    Materialise `lookup_df` first if it is expensive to compute.
    """

    def __init__(
        self,
        lookup_df: DataFrame,
        join_keys: Sequence[str],
        broadcast_bytes: int | None = None,
    ):
        self._entries = lookup_df
        self._on = list(join_keys)
        self._limit = BROADCAST_BYTES if broadcast_bytes is None else broadcast_bytes

    @property
    def size(self) -> int:
        """The number of entries."""
        return self._measured["entries"]

    @property
    def fits_broadcast(self) -> bool:
        """Whether the lookup is small enough to broadcast. False if its size cannot be estimated."""
        is_measurable = all(
            _variable_length_bytes(field) is not None for field in self._entries.schema
        )
        return is_measurable and self._measured["bytes"] <= self._limit

    def attach(self, df: DataFrame) -> DataFrame:
        """Return all rows with the lookup's columns added, null where unmatched (left join)."""
        return self._join(df, "left")

    def join(self, df: DataFrame) -> DataFrame:
        """Return the matched rows with the lookup's columns added (inner join)."""
        return self._join(df, "inner")

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the matched rows (semi join), pruning files outside the lookup's integer key range."""
        if self._measured["low"] is not None:
            min_key = self._measured["low"]
            max_key = self._measured["high"]
            df = df.filter(column(self._on[0]).between(min_key, max_key))
        return self._join(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the unmatched rows (anti join)."""
        return self._join(df, "left_anti")

    @cached_property
    def _measured(self) -> Row:
        schema = self._entries.schema
        variable_bytes = (
            size for size in map(_variable_length_bytes, schema) if size is not None
        )
        fixed_bytes = lit(_ENTRY_BYTES + _FIELD_BYTES * len(schema)).cast("bigint")
        is_integer = isinstance(schema[self._on[0]].dataType, IntegralType)
        key = column(self._on[0]) if is_integer else lit(None)
        return self._entries.agg(
            F.count("*").alias("entries"),
            coalesce(F.sum(reduce(add, variable_bytes, fixed_bytes)), lit(0)).alias(
                "bytes"
            ),
            F.min(key).alias("low"),
            F.max(key).alias("high"),
        ).first()

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        lookup_df, join_keys = self._entries, self._on
        if self.fits_broadcast:
            joined_df = df.join(broadcast(lookup_df), join_keys, how)
        elif hot_hashes := self._hot_hashes(df):
            is_hot = self._key_hash().isin(hot_hashes)
            hot_df = df.filter(is_hot).join(
                broadcast(lookup_df.filter(is_hot)), join_keys, how
            )
            joined_df = hot_df.unionByName(
                df.filter(~is_hot).join(lookup_df, join_keys, how)
            )
        else:
            joined_df = df.join(lookup_df, join_keys, how)
        ordered_cols = dict.fromkeys([*df.columns, *joined_df.columns])
        return joined_df.select(*(column(name) for name in ordered_cols))

    def _key_hash(self) -> Column:
        """Hash the join keys, cast to the lookup's types so equal keys match across type widths."""
        schema = self._entries.schema
        return xxhash64(
            *(column(name).try_cast(schema[name].dataType) for name in self._on)
        )

    def _hot_hashes(self, df: DataFrame) -> list[int]:
        """Return the hashes of the few keys that each account for at least `HOT_SHARE` of the rows."""
        max_hot_keys = round(1 / HOT_SHARE)
        total_rows, top_hashes = (
            df.select(self._key_hash().alias("hash"))
            .selectExpr(
                "count(*)", f"approx_top_k(hash, {max_hot_keys}, {10 * max_hot_keys})"
            )
            .first()
        )
        return [
            key_hash
            for key_hash, count in top_hashes
            if count >= HOT_SHARE * total_rows
        ]


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    rows_per_salt: int,
) -> DataFrame:
    """Run a many-to-many inner join with at most about `rows_per_salt` left rows per salted key.

    Keys with more rows are spread over several salts, and their right rows are replicated to each.
    `left_df` must have no duplicate rows and is scanned several times.
    """
    salt_counts_df = left_df.groupBy(*join_keys).agg(
        ceil(F.count("*") / rows_per_salt).alias("__salts")
    )
    hot_key_lookup = Lookup(salt_counts_df.filter("__salts > 1"), join_keys)
    if not hot_key_lookup.size:
        return left_df.join(right_df, list(join_keys))
    num_salts = coalesce("__salts", lit(1))
    salted_df = hot_key_lookup.attach(left_df).withColumn(
        "__salts", pmod(xxhash64(*left_df.columns), num_salts)
    )
    all_salts = explode(sequence(lit(0), num_salts - 1))
    replicated_df = hot_key_lookup.attach(right_df).withColumn("__salts", all_salts)
    return salted_df.join(replicated_df, [*join_keys, "__salts"]).drop("__salts")


def _variable_length_bytes(field: StructField) -> Column | None:
    """Return a value's bytes beyond its fixed slot, or None for nested types except numeric arrays."""
    data_type = field.dataType
    value = column(field.name)
    if isinstance(data_type, (StringType, BinaryType)):
        return coalesce(octet_length(value), lit(0))
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return coalesce((array_size(value).cast("bigint") + 2) * _FIELD_BYTES, lit(0))
    return lit(0) if isinstance(data_type, AtomicType) else None

"""A lossless, restartable copy of a table that has no key and may contain duplicate rows."""

from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, pmod
from pyspark.sql.types import DoubleType, FloatType

from rowferry.errors import ReplicationError, check_counts_match
from rowferry.frames import ceil_div, count_each
from rowferry.functions.digests import row_hash
from rowferry.functions.names import column
from rowferry.operators.chunk_ledger import (
    CHUNK_COLUMN,
    RESTART_CHUNK_ROWS,
    ChunkLedger,
)
from rowferry.operators.key_order import KeyOrder, get_bucket_count
from rowferry.operators.lookup import Lookup
from rowferry.sources.parquet import ParquetTable
from rowferry.workspace import materialise

TARGET_FILL_RATIO = 0.8
HEAVY_HITTER_FRACTION = 0.001

_COPIES = "__copies"
_HASH = "__hash"
_TURN = "__turn"


class KeylessCopy:
    """Copies rows in hash-partitioned chunks, so restarts do not depend on read order.

    A row's hash determines its chunk. If duplicates would overflow a chunk, heavy hitters are spread
    round-robin over the following chunks. No chunk exceeds `chunk_rows`. Chunk sizes are planned
    once and persisted, and each run then assigns and writes its rows in one job.
    """

    def __init__(
        self, df: DataFrame, target: ParquetTable, chunk_rows: int = RESTART_CHUNK_ROWS
    ):
        self._rows = df
        self._hashed = df.withColumn(_HASH, row_hash(df.columns))
        self._target = target
        self._chunk_rows = chunk_rows
        self._plan = ParquetTable(target.spark, f"{target.location}/plan")
        self.ledger = ChunkLedger(target)
        if not target.exists():
            self._start()
        if "deals_copies" not in target.facts:
            raise ReplicationError(
                f"{target.location} was not started as a copy without a key"
            )
        self.ledger.settle(self._plan.read())
        self.chunks: int = target.facts["chunks"]

    def copy(self, max_chunks: int | None = None) -> None:
        """Write and commit the uncommitted chunks, up to `max_chunks` if given."""
        target = self._target
        chunks_copied = self._target.facts["chunks_copied"]
        stop = (
            self.chunks
            if max_chunks is None
            else min(self.chunks, chunks_copied + max_chunks)
        )
        if stop > chunks_copied:
            self.ledger.write(self._chunks(chunks_copied, stop))
            self.ledger.settle(self._plan.read().filter(col("chunk_no") < stop), stop)
        if stop == self.chunks:
            check_counts_match(
                f"rows stored in {target.location}",
                *count_each(self._rows, target.read()),
            )

    def _chunks(self, start: int, stop: int) -> DataFrame:
        """Return the rows of chunks `[start, stop)`, partitioned in chunk order."""
        spread_duplicates = self._target.facts["deals_copies"]
        num_chunks = stop - start
        df = self._assigned(self.chunks, spread_duplicates)
        df = df.filter(col(CHUNK_COLUMN).between(start, stop - 1))
        chunks_per_task = ceil_div(
            num_chunks, get_bucket_count(df.sparkSession, num_chunks * self._chunk_rows)
        )
        partition_id = expr(f"int(({CHUNK_COLUMN} - {start}) div {chunks_per_task})")
        df = df.repartitionById(ceil_div(num_chunks, chunks_per_task), partition_id)
        return (self._repeated(df) if spread_duplicates else df).drop(_COPIES)

    def _start(self) -> None:
        total_rows = self._rows.count()
        spread_duplicates = False
        num_chunks = max(2, ceil(total_rows / TARGET_FILL_RATIO / self._chunk_rows))
        is_oversized = col("row_count") > self._chunk_rows
        while (
            not (sizes_df := self._sizes(num_chunks, spread_duplicates))
            .filter(is_oversized)
            .isEmpty()
        ):
            num_chunks = num_chunks * (2 if spread_duplicates else 1)
            spread_duplicates = True
        order = KeyOrder(sizes_df, "chunk_no", weight="row_count")
        plan_df = order.with_offsets(order.buckets, "rows_copied")
        self._plan.replace(
            plan_df.withColumn("rows_copied", expr("rows_copied + row_count"))
        )
        facts = {
            "chunks": num_chunks,
            "deals_copies": spread_duplicates,
            "total_rows": total_rows,
        }
        self.ledger.start(self._rows.schema, **facts)

    def _sizes(self, num_chunks: int, spread_duplicates: bool) -> DataFrame:
        empty_chunks_df = self._target.spark.range(num_chunks).selectExpr(
            "int(id) AS chunk_no", "0L AS copies"
        )
        assigned_df = empty_chunks_df.union(
            self._assigned(num_chunks, spread_duplicates).select(CHUNK_COLUMN, _COPIES)
        )
        return materialise(
            assigned_df.groupBy("chunk_no").agg(F.sum("copies").alias("row_count"))
        )

    def _assigned(self, num_chunks: int, spread_duplicates: bool) -> DataFrame:
        """Return each row with its assigned chunk and its number of copies in that chunk."""
        base_chunk = pmod(_HASH, lit(num_chunks)).cast("int")
        assigned_df = self._hashed.withColumns(
            {CHUNK_COLUMN: base_chunk, _COPIES: lit(1)}
        )
        if not spread_duplicates:
            return assigned_df.drop(_HASH)
        heavy_hitter_lookup, heavy_hitters_df = self._frequent
        chunk_offsets = expr(f"sequence(0, int(least({_COPIES}, {num_chunks})) - 1)")
        round_robin_df = (
            heavy_hitters_df.withColumn(_TURN, explode(chunk_offsets))
            .withColumn(CHUNK_COLUMN, (base_chunk + col(_TURN)) % num_chunks)
            .withColumn(
                _COPIES,
                expr(f"({_COPIES} - {_TURN} + {num_chunks - 1}) div {num_chunks}"),
            )
        )
        return (
            heavy_hitter_lookup.others(assigned_df)
            .unionByName(round_robin_df.drop(_TURN))
            .drop(_HASH)
        )

    @cached_property
    def _frequent(self) -> tuple[Lookup, DataFrame]:
        """The heavy-hitter hashes that could skew chunks, and their distinct rows with counts."""
        hash_counts_df = self._hashed.select(_HASH).groupBy(_HASH).count()
        is_heavy_hitter = col("count") > max(
            1, HEAVY_HITTER_FRACTION * self._chunk_rows
        )
        heavy_hitter_lookup = Lookup(
            materialise(hash_counts_df.filter(is_heavy_hitter).select(_HASH)), [_HASH]
        )
        # Group floats as strings, because grouping would otherwise normalise -0.0 to 0.0.
        float_fields = [
            f
            for f in self._rows.schema
            if isinstance(f.dataType, (FloatType, DoubleType))
        ]
        heavy_hitters_df = (
            heavy_hitter_lookup.matching(self._hashed)
            .withColumns({f.name: column(f.name).cast("string") for f in float_fields})
            .groupBy(*(column(name) for name in self._hashed.columns))
            .agg(count("*").alias(_COPIES))
            .withColumns(
                {f.name: column(f.name).cast(f.dataType) for f in float_fields}
            )
        )
        return heavy_hitter_lookup, materialise(heavy_hitters_df)

    def _repeated(self, df: DataFrame) -> DataFrame:
        """Repeat each row by its copy count, exploding in two stages to limit array size."""
        batch_size = self._chunk_rows
        batch_starts = expr(f"sequence(0L, {_COPIES} - 1, {batch_size})")
        copy_numbers = expr(f"sequence(1L, least({_COPIES} - {_TURN}, {batch_size}))")
        batches_df = df.withColumn(_TURN, explode(batch_starts))
        return batches_df.withColumn(_TURN, explode(copy_numbers)).drop(_TURN)

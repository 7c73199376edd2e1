"""A lossless copy in key order that resumes after the last committed key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowferry.errors import ReplicationError, check_counts_match
from rowferry.frames import ceil_div, count_each
from rowferry.functions.names import column
from rowferry.operators.chunk_ledger import (
    CHUNK_COLUMN,
    RESTART_CHUNK_ROWS,
    ChunkLedger,
)
from rowferry.operators.key_order import KeyOrder
from rowferry.sources.parquet import ParquetTable

_OFFSET = "__row_offset"


class KeysetRun:
    """One run of a chunked copy that uses keyset pagination on a unique integer key.

    It first recovers any interrupted run, then reads only the keys above the last committed one.
    Its `ledger` records each chunk's last key, row count and percent complete.
    """

    def __init__(
        self,
        df: DataFrame,
        target: ParquetTable,
        key: str,
        chunk_rows: int = RESTART_CHUNK_ROWS,
    ):
        self._rows = df
        self._target = target
        self._chunk_rows = chunk_rows
        self.ledger = ChunkLedger(target, key)
        if not target.exists():
            self.ledger.start(df.schema, chunk_rows=chunk_rows, total_rows=0)
        if target.facts.get("chunk_rows") != chunk_rows:
            raise ReplicationError(
                f"{target.location} is no copy in chunks of {chunk_rows} rows"
            )
        self.ledger.settle(self._plan())

        facts = target.facts
        remaining_df = (
            df.filter(column(key) > facts["last_key"]) if "last_key" in facts else df
        )
        self._order = KeyOrder(remaining_df, key)
        self._chunks_before = facts["chunks_copied"]
        self._total_rows = facts["rows_copied"] + self._order.total
        self.chunks = ceil_div(self._order.total, chunk_rows)

    def copy(self, max_chunks: int | None = None) -> None:
        """Write and commit the remaining chunks, up to `max_chunks` if given."""
        target = self._target
        stop = self.chunks if max_chunks is None else min(max_chunks, self.chunks)
        if stop:
            self.ledger.write(self._chunks(0, stop), total_rows=self._total_rows)
            self.ledger.settle(self._plan(), self._chunks_before + stop)
        if stop == self.chunks:
            check_counts_match(
                f"rows stored in {target.location}",
                *count_each(self._rows, target.read()),
            )
        elif not stop:
            target.record(runs=target.facts["runs"] + 1)

    def write(self, start: int, stop: int) -> None:
        """Write this run's chunks `[start, stop)` without committing them."""
        self.ledger.write(self._chunks(start, stop), register=False)

    def _chunks(self, start: int, stop: int) -> DataFrame:
        chunk_rows = self._chunk_rows
        chunk_no = expr(f"int({self._chunks_before} + {_OFFSET} div {chunk_rows})")
        df = self._order.between(start * chunk_rows, stop * chunk_rows, _OFFSET)
        return df.withColumn(CHUNK_COLUMN, chunk_no).drop(_OFFSET)

    def _plan(self) -> DataFrame:
        """Plan the remaining chunks from the total row count recorded by the latest run."""
        facts = self._target.facts
        chunk_rows = self._chunk_rows
        rows_copied = facts["rows_copied"]
        total_rows = facts["total_rows"]
        return self._target.spark.range(rows_copied, total_rows, chunk_rows).selectExpr(
            f"int({facts['chunks_copied']} + (id - {rows_copied}) div {chunk_rows}) AS chunk_no",
            f"least({chunk_rows}, {total_rows} - id) AS row_count",
            f"least(id + {chunk_rows}, {total_rows}) AS rows_copied",
        )

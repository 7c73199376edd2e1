"""Resumable loads that commit and restart at chunk granularity, for any number of chunks.

One Spark job writes all the chunks of a run, each to separate files. Its tasks run in chunk order
and commit their files as they finish, so completed chunks survive a job failure. A run is finalised
by `settle`, at its end or on the next start: row counts are validated against the plan, and the
chunks before the first incomplete one are committed, each with a ledger row. The rest is discarded.
"""

import dataclasses
import logging
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, try_divide, when
from pyspark.sql.types import StructType

from rowferry.errors import check_counts_match
from rowferry.functions.names import column
from rowferry.sources.parquet import TableSnapshot, ParquetTable
from rowferry.workspace import cached

log = logging.getLogger(__name__)

RESTART_CHUNK_ROWS = 100_000
CHUNK_COLUMN = "__chunk"
RUN_COLUMN = "__run"

_TRACKING_COLUMNS = (CHUNK_COLUMN, RUN_COLUMN)
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
_LEDGER_SCHEMA = (
    "chunk_no int, run_no int, row_count bigint, last_key bigint, rows_copied bigint,"
    " percent_done double"
)


class ChunkLedger:
    """Tracks a chunked copy's progress, stored with the target and committed with the data.

    A plan lists each `chunk_no`, its `row_count` and the cumulative `rows_copied`. If `key` is
    given, its maximum value in each chunk is recorded.
    """

    def __init__(self, target: ParquetTable, key: str | None = None):
        self._target = target
        self._key = key

    def start(self, schema: StructType, **facts: Any) -> None:
        """Create an empty target table."""
        target_schema = (
            StructType([*schema])
            .add(CHUNK_COLUMN, "integer")
            .add(RUN_COLUMN, "integer")
        )
        initial_state = {
            "runs": 0,
            "chunks_copied": 0,
            "rows_copied": 0,
            "open_run": None,
        }
        ledger = TableSnapshot(StructType.fromDDL(_LEDGER_SCHEMA)).to_json()
        self._target.commit(
            TableSnapshot(target_schema, labels=_TRACKING_COLUMNS),
            ledger=ledger,
            **initial_state,
            **facts,
        )

    def entries(self) -> DataFrame:
        """Return each committed chunk's run number, row count, last key and cumulative progress."""
        return self._store().open(TableSnapshot.from_json(self._target.facts["ledger"]))

    def write(self, chunks: DataFrame, *, register: bool = True, **facts: Any) -> None:
        """Write rows with `CHUNK_COLUMN` as a new run. An unregistered run is never committed."""
        target = self._target
        run_no = self._target.facts["runs"] + 1
        run_df = chunks.withColumn(RUN_COLUMN, lit(run_no))
        run = target.reserve(run_df.schema, _TRACKING_COLUMNS)
        if register:
            target.record(runs=run_no, open_run=run.to_json(), **facts)
        writer = run_df.withColumn("__files", col(CHUNK_COLUMN)).write.partitionBy(
            "__files"
        )
        writer.options(**_COMMITTER_V2_OPTIONS).parquet(
            f"{target.location}/{run.folders[0]}", "append"
        )

    def settle(self, plan: DataFrame, expected_chunks: int | None = None) -> None:
        """Commit the open run's chunks up to the first incomplete one, if a run is open."""
        target, facts = self._target, self._target.facts
        if not facts["open_run"]:
            return
        run = TableSnapshot.from_json(facts["open_run"])
        with cached(self._measured(run, plan)) as chunk_stats:
            first_incomplete = F.min(
                when(~expr("stored_rows = row_count"), col("chunk_no"))
            )
            next_chunk_expr = coalesce(
                first_incomplete, F.max("chunk_no") + 1, lit(facts["chunks_copied"])
            )
            (next_chunk,) = chunk_stats.agg(next_chunk_expr).first()
            complete_chunks = chunk_stats.filter(col("chunk_no") < next_chunk)
            entries = self._store().stage(
                complete_chunks.to(StructType.fromDDL(_LEDGER_SCHEMA))
            )
            progress_exprs = (
                F.max(name).alias(name) for name in ("rows_copied", "last_key")
            )
            progress = complete_chunks.agg(*progress_exprs).first()
        discard_predicate = (
            f"{RUN_COLUMN} = {facts['runs']} AND {CHUNK_COLUMN} >= {next_chunk}"
        )
        target.commit_added(
            dataclasses.replace(
                run,
                discarded=() if next_chunk == expected_chunks else (discard_predicate,),
            ),
            ledger=TableSnapshot.from_json(facts["ledger"]).plus(entries).to_json(),
            open_run=None,
            chunks_copied=next_chunk,
            **{
                name: value
                for name, value in progress.asDict().items()
                if value is not None
            },
        )
        log.info("%s: %d chunks committed", target.location, next_chunk)
        if expected_chunks is not None:
            check_counts_match(
                f"chunks stored as planned in {target.location}",
                expected_chunks,
                next_chunk,
            )

    def _measured(self, run: TableSnapshot, plan: DataFrame) -> DataFrame:
        """Return ledger rows for uncommitted chunks, with actual row counts in `stored_rows`."""
        facts = self._target.facts
        key = column(self._key) if self._key else lit(None)
        stored_stats = (
            self._target.open(run, CHUNK_COLUMN)
            .groupBy(col(CHUNK_COLUMN).alias("chunk_no"))
            .agg(
                count("*").alias("stored_rows"),
                F.max(key.cast("bigint")).alias("last_key"),
            )
        )
        percent_done = try_divide(100.0 * col("rows_copied"), lit(facts["total_rows"]))
        return (
            plan.filter(col("chunk_no") >= facts["chunks_copied"])
            .join(stored_stats, "chunk_no", "left")
            .fillna(0, "stored_rows")
            .withColumn("run_no", lit(facts["runs"]))
            .withColumn("percent_done", coalesce(percent_done, lit(100.0)))
        )

    def _store(self) -> ParquetTable:
        return ParquetTable(self._target.spark, f"{self._target.location}/ledger")

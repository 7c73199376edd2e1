"""A restartable load of delivered CSV files that tracks processed files in a ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from rowferry.frames import ceil_div
from rowferry.functions.csv_decode import RecordLayout
from rowferry.operators.deliveries import ParsedFiles, parsed_files
from rowferry.operators.lookup import Lookup
from rowferry.operators.merge import rewrite_keys
from rowferry.sources.csv_records import FILE
from rowferry.sources.parquet import TableSnapshot, ParquetTable
from rowferry.sources.tables import estimate_key_slices
from rowferry.workspace import materialise

FILES_PER_BATCH = 10_000


class IdempotentFileLoader:
    """Loads the latest delivery of each file exactly once, even across interruptions and reruns.

    Whole files are loaded in parallel and committed in `file_id` order, in batches of about
    `FILES_PER_BATCH`. The ledger lists processed deliveries. New entries are staged first and
    referenced in the target's commit, so the next run recovers from a failure between the two commits.
    """

    def __init__(
        self, layout: RecordLayout, target: ParquetTable, ledger: ParquetTable
    ):
        self._layout = layout
        self._target = target
        self._ledger = ledger

    def run(self, deliveries_df: DataFrame, last_file_id: int | None = None) -> None:
        """Load each file's latest delivery unless already processed, up to `last_file_id` if given."""
        schema_source = ParsedFiles.of(deliveries_df, self._layout)
        self._target.create_if_missing(schema_source.valid_rows().schema)
        self._ledger.create_if_missing(schema_source.verdicts().schema)
        self._catch_up_ledger()
        pending_df = _get_latest_deliveries(deliveries_df).join(
            self._ledger.read(), "file_id", "left_anti"
        )
        if last_file_id is not None:
            pending_df = pending_df.filter(col("file_id") <= last_file_id)
        processed_df = _get_latest_deliveries(self._ledger.read()).withColumnRenamed(
            "file_id", "replaces"
        )
        pending_df = materialise(pending_df.join(processed_df, FILE, "left"))
        if num_batches := ceil_div(pending_df.count(), FILES_PER_BATCH):
            for batch in estimate_key_slices(pending_df, "file_id", num_batches):
                self._load(deliveries_df, pending_df.filter(batch.predicate("file_id")))

    def report(self, deliveries_df: DataFrame) -> DataFrame:
        """Return each delivery's `status` (replaced, loaded, rejected or pending) and `loaded_rows`."""
        latest_df = _get_latest_deliveries(deliveries_df).select(
            "file_id", lit(True).alias("counts")
        )
        row_counts_df = (
            self._target.read().groupBy("file_id").agg(count("*").alias("loaded_rows"))
        )
        status = (
            when(col("counts").isNull(), "replaced")
            .when(col("bad_records") == 0, "loaded")
            .when(col("bad_records") > 0, "rejected")
            .otherwise("pending")
        )
        return (
            deliveries_df.join(latest_df, "file_id", "left")
            .join(
                self._ledger.read().select("file_id", "bad_records"), "file_id", "left"
            )
            .join(row_counts_df, "file_id", "left")
            .select("file_id", *FILE, status.alias("status"), "loaded_rows")
            .fillna(0, "loaded_rows")
        )

    def _load(self, deliveries_df: DataFrame, batch_df: DataFrame) -> None:
        batch_lookup = Lookup(batch_df.select("file_id"), ["file_id"])
        superseded_lookup = Lookup(
            batch_df.selectExpr("replaces AS file_id").dropna(), ["file_id"]
        )
        with parsed_files(batch_lookup.matching(deliveries_df), self._layout) as parsed:
            snapshot_json = self._ledger.stage(parsed.verdicts()).to_json()
            valid_df = parsed.sound().valid_rows()
            if superseded_lookup.size:
                rewrite_keys(
                    self._target,
                    superseded_lookup,
                    lambda existing_df: valid_df,
                    ledger=snapshot_json,
                )
            else:
                self._target.append(valid_df, ledger=snapshot_json)
        self._catch_up_ledger()

    def _catch_up_ledger(self) -> None:
        if snapshot_json := self._target.facts.get("ledger"):
            self._ledger.commit_added(TableSnapshot.from_json(snapshot_json))


def _get_latest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    return deliveries_df.groupBy(*FILE).agg(F.max("file_id").alias("file_id"))

"""Tables stored as Parquet folders.

Loads follow write-audit-publish and never overwrite data visible to readers. Spark writes a new
folder, the load audits it, and a small manifest file publishes it along with the load's progress.
Files are never deleted here: `ParquetTable.unused_folders` lists what a retention job may remove.
"""

import dataclasses
import threading
import uuid
from collections.abc import Collection, Sequence
from functools import cached_property
from typing import Any, Self
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, regexp_extract, substring_index
from pyspark.sql.types import IntegerType, StructField, StructType

from rowferry.errors import (
    ConcurrentCommitError,
    TableNotFoundError,
    SchemaMismatchError,
)
from rowferry.functions.names import quote_spark_identifier
from rowferry.sources.files import Folder, VersionedManifest
from rowferry.sources.tables import (
    Audit,
    Facts,
    KeySlice,
    SourceTable,
    TargetTable,
    noop_audit,
)
from rowferry.workspace import temporary_default_conf

SLICE_LABEL = "__slice"
ROW_POSITION_COLUMNS = ("__file", "__row")
BROADCAST_MARKERS = 400_000

_LOAD = "__load"
_MARKER_SCHEMA = "__file string, __row bigint"


class ParquetFiles(SourceTable):
    """An externally written Parquet file or folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.location = self._folder.uri

    def exists(self) -> bool:
        return self._folder.exists()

    def read(self) -> DataFrame:
        return self._rows

    @cached_property
    def _rows(self) -> DataFrame:
        if not self.exists():
            raise TableNotFoundError(self.location)
        return self.spark.read.parquet(self.location)


class ParquetSource:
    """A folder that holds each table as `<name>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> SourceTable:
        return ParquetFiles(self.spark, f"{self.folder}/{name}.parquet")


@dataclasses.dataclass(frozen=True)
class TableSnapshot:
    """A set of data folders and the metadata needed to read them.

    `labels` are stored internal columns, such as a row's chunk number, that are not part of the
    table definition. Reads exclude rows that match a `discarded` predicate on those columns, or
    whose `ROW_POSITION_COLUMNS` match a delete marker. `deletions` lists the folders of delete
    markers, and `deleted_rows` is the marker count.
    """

    schema: StructType
    folders: tuple[str, ...] = ()
    labels: tuple[str, ...] = ()
    partition_by: str | None = None
    discarded: tuple[str, ...] = ()
    deletions: tuple[str, ...] = ()
    deleted_rows: int = 0

    def partition_values(self) -> set[str]:
        """Return the values of non-empty partitions, as encoded in their folder names."""
        return {folder.rpartition("=")[2] for folder in self.folders}

    def partition(self, value: int) -> Self:
        """Return a snapshot of a single partition, without the partition column."""
        suffix = f"/{self.partition_by}={value}"
        return TableSnapshot(
            StructType(
                [field for field in self.schema if field.name != self.partition_by]
            ),
            tuple(folder for folder in self.folders if folder.endswith(suffix)),
            tuple(label for label in self.labels if label != self.partition_by),
        )

    def plus(self, other: Self) -> Self:
        """Merge in another snapshot's folders. New columns go last and are null in older files."""
        if other.partition_by != self.partition_by:
            raise SchemaMismatchError(
                f"rows must be partitioned by {self.partition_by}"
            )
        existing_types = {field.name: field.dataType for field in self.schema}
        for field in other.schema:
            if existing_types.get(field.name, field.dataType) != field.dataType:
                raise SchemaMismatchError(
                    f"column {field.name} is stored with another type"
                )
        return dataclasses.replace(
            self,
            schema=StructType(
                [
                    *self.schema,
                    *(f for f in other.schema if f.name not in existing_types),
                ]
            ),
            folders=tuple(dict.fromkeys(self.folders + other.folders)),
            labels=tuple(dict.fromkeys(self.labels + other.labels)),
            discarded=tuple(dict.fromkeys(self.discarded + other.discarded)),
        )

    def to_json(self) -> dict:
        return {**vars(self), "schema": self.schema.jsonValue()}

    @classmethod
    def from_json(cls, data: dict) -> Self:
        fields = {
            name: tuple(v) if isinstance(v, list) else v for name, v in data.items()
        }
        return cls(**{**fields, "schema": StructType.fromJson(data["schema"])})


_EMPTY_SNAPSHOT = TableSnapshot(StructType())


class ParquetTable(TargetTable):
    """A Parquet target table with atomic commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._pointer = VersionedManifest(self._folder)
        self._lock = threading.RLock()
        self.location = self._folder.uri

    def exists(self) -> bool:
        return self._current()[0] is not _EMPTY_SNAPSHOT

    @property
    def facts(self) -> Facts:
        return self._current()[1]

    @property
    def contents(self) -> TableSnapshot:
        current, _ = self._current()
        if current is _EMPTY_SNAPSHOT:
            raise TableNotFoundError(self.location)
        return current

    def read(self, *labels: str) -> DataFrame:
        """Read the current snapshot plus the given label columns, isolated from later commits."""
        return self.open(self.contents, *labels)

    def open(self, contents: TableSnapshot, *labels: str) -> DataFrame:
        """Read a staged or committed snapshot. `labels` may include `ROW_POSITION_COLUMNS`."""
        reader = self.spark.read.schema(contents.schema)
        if contents.partition_by and contents.folders:
            reader = reader.option("basePath", f"{self.location}/data")
        else:
            reader = reader.option("recursiveFileLookup", True)
        df = reader.parquet(*self._paths(contents.folders))
        if contents.deletions or set(ROW_POSITION_COLUMNS) & set(labels):
            file_metadata = df.metadataColumn("_metadata")
            position = (
                substring_index(file_metadata["file_path"], "/", -2),
                file_metadata["row_index"],
            )
            df = df.withColumns(dict(zip(ROW_POSITION_COLUMNS, position, strict=True)))
        for condition in contents.discarded:
            df = df.filter(f"({condition}) IS NOT TRUE")
        if contents.deletions:
            markers_df = self._markers(contents)
            if contents.deleted_rows <= BROADCAST_MARKERS:
                markers_df = broadcast(markers_df)
            df = df.join(markers_df, list(ROW_POSITION_COLUMNS), "left_anti")
        data_columns = [
            name for name in contents.schema.names if name not in contents.labels
        ]
        return df.selectExpr(
            *(quote_spark_identifier(name) for name in (*data_columns, *labels))
        )

    def stage(
        self, df: DataFrame, labels: Sequence[str] = (), partition_by: str | None = None
    ) -> TableSnapshot:
        """Write rows to a new folder that is invisible to readers until committed.

        Each task writes to several partitions concurrently to avoid sorting its rows in memory.
        """
        folder = _new_folder()
        with temporary_default_conf(
            self.spark, "spark.sql.maxConcurrentOutputFileWriters", "8"
        ):
            df.write.parquet(f"{self.location}/{folder}", partitionBy=partition_by)
        folders = [folder]
        if partition_by:
            folders = [
                f"{folder}/{name}" for name in self._folder.names(folder) if "=" in name
            ]
        return TableSnapshot(df.schema, tuple(folders), tuple(labels), partition_by)

    def stage_deletion(
        self, contents: TableSnapshot, positions_df: DataFrame
    ) -> TableSnapshot:
        """Return a snapshot that excludes the rows at the given `ROW_POSITION_COLUMNS`.

        Only delete markers are written; data files are not rewritten.
        """
        staged = self.stage(positions_df.select(*ROW_POSITION_COLUMNS))
        if not (marker_count := self.open(staged).count()):
            return contents
        deletions = contents.deletions + staged.folders
        total_deleted = contents.deleted_rows + marker_count
        return dataclasses.replace(
            contents, deletions=deletions, deleted_rows=total_deleted
        )

    def reserve(self, schema: StructType, labels: Sequence[str]) -> TableSnapshot:
        """Reserve a new, empty folder so that a load's output can be found if it is interrupted."""
        folder = _new_folder()
        self._folder.create(f"{folder}/_reserved")
        return TableSnapshot(schema, (folder,), tuple(labels))

    def commit(
        self,
        contents: TableSnapshot,
        based_on: TableSnapshot | None = None,
        **facts: Any,
    ) -> None:
        """Atomically make `contents` the current snapshot and update the table metadata.

        Raises `ConcurrentCommitError` if `based_on` is given and is no longer the current snapshot.
        """
        with self._lock:
            current, metadata = self._current()
            if based_on is not None and based_on != current:
                raise ConcurrentCommitError(
                    f"{self.location} was changed by another writer"
                )
            self._pointer.write(
                {"contents": contents.to_json(), "facts": {**metadata, **facts}}
            )

    def commit_added(self, staged: TableSnapshot, **facts: Any) -> None:
        """Commit staged rows as an append. Appending the same folders is idempotent."""
        with self._lock:
            current, _ = self._current()
            merged = staged if current is _EMPTY_SNAPSHOT else current.plus(staged)
            self.commit(merged, based_on=current, **facts)

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        with self._lock:
            if not self.exists():
                self.commit(TableSnapshot(schema), based_on=_EMPTY_SNAPSHOT)

    def record(self, **facts: Any) -> None:
        with self._lock:
            current = self.contents
            self.commit(current, based_on=current, **facts)

    def append(self, df: DataFrame, **facts: Any) -> None:
        """Append rows, adding any new columns to the schema, without rewriting existing data."""
        self.commit_added(self.stage(df), **facts)

    def replace(
        self, df: DataFrame, *, recreate: bool = False, audit: Audit = noop_audit
    ) -> None:
        if not recreate and self.exists() and df.dtypes != self.read().dtypes:
            raise SchemaMismatchError(
                f"{self.location} has other columns than the new rows"
            )
        staged = self.stage(df)
        self._publish(staged, audit(self.open(staged)) or {})

    def truncate(self, schema: StructType, **facts: Any) -> None:
        labelled_schema = StructType([*schema, StructField(SLICE_LABEL, IntegerType())])
        self._publish(TableSnapshot(labelled_schema, labels=(SLICE_LABEL,)), facts)

    def load_slice(
        self, df: DataFrame, key: str, key_slice: KeySlice, audit: Audit
    ) -> None:
        labelled_df = df.select("*", lit(key_slice.number).alias(SLICE_LABEL))
        staged = self.stage(labelled_df, [SLICE_LABEL])
        self.commit_added(staged, **(audit(self.open(staged)) or {}))

    def replace_partitions(
        self, staged: TableSnapshot, values: Collection[str]
    ) -> None:
        """Replace the partitions in `values` with staged data, leaving other files untouched."""
        with self._lock:
            current = self.contents
            suffixes = tuple(f"/{current.partition_by}={value}" for value in values)
            retained_folders = tuple(
                folder for folder in current.folders if not folder.endswith(suffixes)
            )
            self.commit(
                dataclasses.replace(current, folders=retained_folders).plus(staged),
                based_on=current,
            )

    def files(self, folders: Sequence[str]) -> DataFrame:
        """Return the `path`, `file_name`, `bytes` and `load` of each file in the given folders."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load(self._paths(folders)).select(
            "path",
            substring_index("path", "/", -1).alias("file_name"),
            col("length").alias("bytes"),
            regexp_extract("path", f".*/data/({_LOAD}=[^/]+)/", 1).alias("load"),
        )

    def marked_files(self, contents: TableSnapshot) -> DataFrame:
        """Return the `file_name` of each file that contains a deleted row."""
        file_column, _ = ROW_POSITION_COLUMNS
        file_name = substring_index(file_column, "/", -1).alias("file_name")
        return self._markers(contents).select(file_name).distinct()

    def unused_folders(self) -> list[str]:
        """List unreferenced folders: those of superseded, failed and still-running loads."""
        return self._paths(self._unused())

    def unused_files(self) -> DataFrame:
        """Return the `files` listing for `unused_folders`."""
        return self.files(self._unused())

    def _unused(self) -> list[str]:
        current, _ = self._current()
        referenced_loads = {
            folder.split("/")[1] for folder in current.folders + current.deletions
        }
        return [
            f"data/{name}"
            for name in self._folder.names("data")
            if name not in referenced_loads
        ]

    def _markers(self, contents: TableSnapshot) -> DataFrame:
        return self.spark.read.schema(_MARKER_SCHEMA).parquet(
            *self._paths(contents.deletions)
        )

    def _paths(self, folders: Sequence[str]) -> list[str]:
        return [f"{self.location}/{folder}" for folder in folders]

    def _current(self) -> tuple[TableSnapshot, Facts]:
        with self._lock:
            manifest = self._pointer.read()
        if manifest is None:
            return _EMPTY_SNAPSHOT, {}
        return TableSnapshot.from_json(manifest["contents"]), dict(manifest["facts"])

    def _publish(self, contents: TableSnapshot, facts: Facts) -> None:
        """Overwrite the current snapshot and all table metadata."""
        with self._lock:
            self._pointer.read()
            self._pointer.write({"contents": contents.to_json(), "facts": dict(facts)})


class ParquetTarget:
    """A folder with one `ParquetTable` for each table name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.folder}/{encode_folder_name(name)}")


def encode_folder_name(table_name: str) -> str:
    """Percent-encode a table name as a single path segment, preventing path traversal."""
    return quote(table_name, safe="").replace(".", "%2E")


def _new_folder() -> str:
    return f"data/{_LOAD}=x{uuid.uuid4().hex}"

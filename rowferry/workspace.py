"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from rowferry.errors import ReplicationError

_ROOT_LOCK = threading.Lock()
_SETTINGS_LOCK = threading.Lock()
_SETTING_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory configured by `spark.checkpoint.dir`.

    It may be unset only in local mode, which falls back to a temporary directory that is removed
    on process exit.
    """
    sc = spark.sparkContext
    with _ROOT_LOCK:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if root:
            return root.rstrip("/")
        if not sc.master.startswith("local"):
            raise ReplicationError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="rowferry-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage and read them back.

    This truncates lineage, survives executor loss and gives the planner accurate size statistics.
    """
    return _write_and_read_back(rows, new_folder(rows.sparkSession, "rows"))


class ScratchSpace:
    """Context manager that stores intermediate tables in a new directory and deletes it on exit.

    Use `materialise` instead for results that are read after the block exits.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_folder(spark, "scratch")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        scratch_path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
            self._folder
        )
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        scratch_path.getFileSystem(hadoop_conf).delete(scratch_path, True)

    def table(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to shared storage and read them back."""
        return _write_and_read_back(rows, f"{self._folder}/{uuid.uuid4().hex}")


@contextmanager
def temporary_default_conf(
    spark: SparkSession, name: str, value: str
) -> Iterator[None]:
    """Set a config value for the duration of a block, unless the session already sets it.

    Overlapping blocks (e.g. across threads) share the first block's value until the last exits.
    """
    with _SETTINGS_LOCK:
        if was_unset := spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
        if is_managed := was_unset or (spark, name) in _SETTING_REF_COUNTS:
            _SETTING_REF_COUNTS[spark, name] += 1
    try:
        yield
    finally:
        if is_managed:
            with _SETTINGS_LOCK:
                _SETTING_REF_COUNTS[spark, name] -= 1
                if not _SETTING_REF_COUNTS[spark, name]:
                    del _SETTING_REF_COUNTS[spark, name]
                    spark.conf.unset(name)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files when each query ends rather than on garbage collection."""
    return temporary_default_conf(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions. Spark recomputes cached blocks on executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

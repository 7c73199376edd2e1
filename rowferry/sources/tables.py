"""Storage-agnostic interfaces for replication sources and targets."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowferry.errors import SameTableError
from rowferry.functions.names import column

type Facts = Mapping[str, Any]
"""JSON metadata stored with a table, such as a watermark or the last key copied."""

type Audit = Callable[[DataFrame], Facts | None]
"""A callback that validates stored rows. It raises to reject them or returns metadata to record."""


def noop_audit(stored: DataFrame) -> None:
    """Accept all rows without validation."""


@dataclass(frozen=True)
class KeySlice:
    """The key range from `after` (exclusive) to `upto` (inclusive); None means unbounded.

    The slice without a lower bound also includes null keys, so consecutive slices cover every row
    exactly once, even with duplicate keys.
    """

    number: int
    after: int | None
    upto: int | None

    def predicate(self, quoted_key: str) -> str:
        """Return the slice as a SQL predicate that both Spark and databases can push down."""
        if self.after is None and self.upto is None:
            return "1 = 1"
        if self.after is None:
            return f"({quoted_key} <= {self.upto:d} OR {quoted_key} IS NULL)"
        if self.upto is None:
            return f"{quoted_key} > {self.after:d}"
        return f"{quoted_key} > {self.after:d} AND {quoted_key} <= {self.upto:d}"


def build_key_slices(upper_bounds: Sequence[int]) -> list[KeySlice]:
    """Build slices, numbered from 1, from ascending upper bounds. The last slice is open-ended."""
    split_points = list(upper_bounds[:-1])
    bounds = zip([None, *split_points], [*split_points, None], strict=True)
    return [
        KeySlice(number, lower, upper)
        for number, (lower, upper) in enumerate(bounds, 1)
    ]


def estimate_key_slices(df: DataFrame, key: str, num_slices: int) -> list[KeySlice]:
    """Build up to `num_slices` similarly sized slices from approximate quantiles, in one pass."""
    probabilities = [i / num_slices for i in range(1, num_slices + 1)]
    quantiles = df.select(column(key).alias("key")).approxQuantile(
        "key", probabilities, 0.1 / num_slices
    )
    return build_key_slices(sorted({int(quantile) for quantile in quantiles}))


class SourceTable(ABC):
    """A readable table."""

    spark: SparkSession
    location: str

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows using the table's current schema."""

    @property
    def schema(self) -> StructType:
        return self.read().schema

    def scan(self, key: str) -> DataFrame:
        """Read all rows in balanced partitions. Backends without native splits use `key`."""
        return self.read()


class TargetTable(SourceTable):
    """A table that can be loaded in full or one key range at a time."""

    @property
    @abstractmethod
    def facts(self) -> Facts:
        """The metadata recorded by loads since the rows were last replaced."""

    @abstractmethod
    def record(self, **facts: Any) -> None:
        """Add or update table metadata without modifying any rows."""

    @abstractmethod
    def replace(
        self, df: DataFrame, *, recreate: bool = False, audit: Audit = noop_audit
    ) -> None:
        """Replace all rows, creating the table if needed. `recreate` also drops its definition."""

    @abstractmethod
    def truncate(self, schema: StructType, **facts: Any) -> None:
        """Remove all rows, creating the table with `schema` if needed."""

    @abstractmethod
    def load_slice(
        self, df: DataFrame, key: str, key_slice: KeySlice, audit: Audit
    ) -> None:
        """Append the rows of one key slice. Safe to retry after a failure."""

    def add_primary_key(self, columns: Sequence[str]) -> None:
        """Declare a primary key. The rows must already have been validated against it."""
        self.record(primary_key=list(columns))

    def restart_identity(self, identity_column: str, next_id: int) -> None:
        """Set the next value that the identity column generates."""
        self.record(identity=identity_column, next_id=next_id)


class Database[T: SourceTable](Protocol):
    """A collection of tables, looked up by name."""

    spark: SparkSession

    def table(self, name: str) -> T:
        """Return a handle to the named table, whether or not it exists yet."""


def check_no_overlap(source: SourceTable, target: SourceTable) -> None:
    """Raise if the source and target locations are the same or one contains the other."""
    shorter_path, longer_path = sorted(
        (f"{source.location}/", f"{target.location}/"), key=len
    )
    if longer_path.startswith(shorter_path):
        raise SameTableError(
            f"{target.location} cannot be loaded from {source.location}"
        )

"""Exceptions raised during replication."""


class ReplicationError(Exception):
    """Base class for all errors explicitly raised by this library."""


class BadConfiguration(ReplicationError):
    """The replication configuration is unreadable or invalid."""


class TableNotFoundError(ReplicationError):
    """A requested table does not exist."""


class SameTableError(ReplicationError):
    """The source and target of a load are the same table."""


class SchemaMismatchError(ReplicationError):
    """Rows do not match the target table's schema."""


class UnsupportedTypeError(ReplicationError):
    """A column's type cannot be used for the requested operation."""


class ConstraintViolationError(ReplicationError):
    """Rows violate a primary key or NOT NULL constraint."""


class CountMismatchError(ReplicationError):
    """The count written by a load differs from the count read."""


class ConcurrentCommitError(ReplicationError):
    """Another writer committed to the same table first."""


class RetriesExhaustedError(ReplicationError):
    """A key range still failed after the maximum number of attempts."""


def check_counts_match(label: str, expected: int, actual: int) -> None:
    """Raise `CountMismatchError` if the counts differ."""
    if actual != expected:
        raise CountMismatchError(f"{label}: expected {expected:,}, found {actual:,}")

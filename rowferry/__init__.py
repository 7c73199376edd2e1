"""Replicate relational tables with Spark, keep the replica in sync and verify its contents."""

__version__ = "0.1.0"

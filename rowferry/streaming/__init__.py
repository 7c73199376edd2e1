"""Continuous replication and monitoring with Structured Streaming."""

"""A Spark session tuned for replication. Jobs can also run in any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows arrive grouped by chunk, so a few concurrent writers let partitioned writes skip a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # A source table is often a single file, whose row groups should still be read in parallel.
    "spark.sql.files.openCostInBytes": "1m",
    # Replication runs many short query plans; cache their generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM won't JIT-compile larger methods, which parsing a wide table would otherwise generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for each expression dominates planning time on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave `master` unset under `spark-submit`."""
    builder = SparkSession.builder.appName("rowferry").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()

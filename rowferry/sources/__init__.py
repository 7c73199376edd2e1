"""Sources and sinks: Parquet folders, catalog tables, databases and CSV staging areas."""

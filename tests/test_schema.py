from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from rowferry.frames import create_small_df
from rowferry.operators import schema, statistics
from tests.support import assert_rows

# (source type, length, precision, scale, target type, whether NOT NULL is preserved)
MAPPINGS = [
    ("varchar", 10, None, None, "VARCHAR(10)", False),
    ("NVarChar", -1, None, None, "TEXT", False),
    ("char", 1, None, None, "VARCHAR(1)", False),
    ("nchar", None, None, None, "TEXT", False),
    ("decimal", None, 18, 2, "NUMERIC(18,2)", True),
    ("numeric", None, 5, None, "NUMERIC(5,0)", True),
    ("NUMERIC", None, None, 3, "NUMERIC", True),
    ("int", None, 10, 0, "INTEGER", True),
    ("integer", None, 10, 0, "INTEGER", True),
    ("bigint", None, 19, 0, "BIGINT", True),
    ("smallint", None, 5, 0, "SMALLINT", True),
    ("tinyint", None, 3, 0, "SMALLINT", True),
    ("bit", None, None, None, "BOOLEAN", True),
    ("float", None, 53, None, "DOUBLE PRECISION", True),
    ("real", None, 24, None, "REAL", True),
    ("datetime", None, None, None, "TIMESTAMP", True),
    ("datetime2", None, None, None, "TIMESTAMP", True),
    ("smalldatetime", None, None, None, "TIMESTAMP", True),
    ("date", None, None, None, "DATE", True),
    ("time", None, None, None, "TIME", True),
    ("varbinary", -1, None, None, "BYTEA", True),
    ("binary", 16, None, None, "BYTEA", True),
    ("text", 2**31 - 1, None, None, "TEXT", False),
    ("ntext", 2**30 - 1, None, None, "TEXT", False),
    ("xml", -1, None, None, "XML", True),
    ("uniqueidentifier", None, None, None, "UUID", True),
]
UNMAPPED = [
    (name, None, None, None, "TEXT", False) for name in ("money", "timestamp", "int ")
]
CATALOG_LOCATIONS = {
    "source": ("source", "dbo"),
    "target": ("target", "public"),
    "other": ("source", "old"),
}


def make_column_row(
    location, name, data_type, length=None, precision=None, scale=None, **overrides
):
    attributes = {"position": 1, "nullable": "YES", "identity": 0, **overrides}
    return (
        "db",
        *CATALOG_LOCATIONS[location],
        "t",
        name,
        data_type,
        length,
        precision,
        scale,
        *attributes.values(),
    )


def make_columns_df(spark, rows):
    return create_small_df(
        spark,
        rows,
        "db_name string, side string, table_schema string, table_name string, column_name string, "
        "data_type string, character_maximum_length int, numeric_precision int, numeric_scale int, "
        "ordinal_position int, is_nullable string, is_identity int",
    )


def make_tables_df(spark, key_usage=None, partition_stats=None):
    return create_small_df(
        spark,
        [("db", "source", "dbo", "t", key_usage, partition_stats)],
        "db_name string, side string, table_schema string, table_name string, "
        "key_usage array<struct<constraint_name: string, constraint_type: string, "
        "column_name: string, ordinal_position: int, ref_table: string>>, "
        "partition_stats array<struct<index_id: int, row_count: bigint>>",
    )


def test_export_chunks_sum_to_row_count_excluding_secondary_indexes(spark):
    tables_df = make_tables_df(
        spark, partition_stats=[(1, 50_000), (0, 3), (2, 999), (1, None), None]
    )
    chunks_df = statistics.plan_export_chunks(tables_df, chunk_rows=5)
    totals_df = chunks_df.agg(
        count_distinct("chunk_no"), F.sum("row_count"), F.max("row_offset")
    )
    assert_rows(totals_df, [(10_001, 50_003, 50_000)])

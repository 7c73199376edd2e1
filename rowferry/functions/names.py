"""Quoting for identifiers that may contain spaces, dots, quotes or brackets."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, lpad, replace, when


def quote_spark_identifier(name: str) -> str:
    """Quote a column or table name for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this literal name."""
    return col(quote_spark_identifier(name))


def quote_ansi_identifier(name: Column) -> Column:
    """Quote a name as an ANSI SQL identifier, as used by PostgreSQL."""
    return concat(lit('"'), replace(name, lit('"'), lit('""')), lit('"'))


def quote_sqlserver_identifier(name: Column) -> Column:
    """Quote a name as a SQL Server identifier."""
    return concat(lit("["), replace(name, lit("]"), lit("]]")), lit("]"))


def chunk_file_name(table_name: Column, chunk_no: Column, num_chunks: Column) -> Column:
    """`t.csv` for a table's only chunk, otherwise `t_part000.csv` and up."""
    digits = chunk_no.cast("string")
    padded = when(chunk_no < 1000, lpad(digits, 3, "0")).otherwise(digits)
    suffix = when(num_chunks > 1, concat(lit("_part"), padded)).otherwise("")
    return concat(table_name, suffix, lit(".csv"))

"""Schema translation and planning from the catalogs of all source and target databases."""

from pyspark.sql import DataFrame, SparkSession

from rowferry.jobs.forum import CATALOG_COLUMNS, CATALOG_TABLES, ForumSource
from rowferry.operators import ddl, dependencies, schema, statistics


def inspect_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each table's ordered, quoted column list for use in scans and loads."""
    return schema.build_column_lists(_read_catalog_columns(spark, data_dir))


def map_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source column to its target type, and flag unmapped types that fall back to text."""
    return schema.mapped_types(_read_catalog_columns(spark, data_dir))


def relax_nullability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide which columns keep NOT NULL, and which drop it because empty strings load as null."""
    return schema.map_nullability(_read_catalog_columns(spark, data_dir))


def flag_identity_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag generated columns, for which a load must preserve values and advance sequences."""
    return schema.flag_generated_columns(_read_catalog_columns(spark, data_dir))


def classify_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide which tables to truncate, create or skip before a refresh."""
    return schema.plan_setup_actions(_read_catalog_tables(spark, data_dir))


def list_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source table's primary key in key order, including composite and missing keys."""
    return schema.get_primary_keys(_read_catalog_tables(spark, data_dir))


def translate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate target DDL for each source table, with and without identity and primary key."""
    return ddl.table_definitions(
        _read_catalog_columns(spark, data_dir), _read_catalog_tables(spark, data_dir)
    )


def generate_constraint_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate DDL to add keys and identity to unconstrained tables after a bulk load."""
    return ddl.constraint_statements(
        _read_catalog_columns(spark, data_dir), _read_catalog_tables(spark, data_dir)
    )


def generate_foreign_key_index_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate DDL to index foreign keys after a load, so that joins stay fast."""
    return ddl.index_statements(_read_catalog_tables(spark, data_dir))


def detect_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find target columns that have drifted from the source schema and could break a reload."""
    return schema.drifted_columns(_read_catalog_columns(spark, data_dir)).drop(
        "wanted_type", "is_stricter"
    )


def generate_schema_drift_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate DDL to align drifted target columns with the source schema."""
    return ddl.drift_statements(_read_catalog_columns(spark, data_dir))


def assess_migration_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each database's unmapped types, keyless tables, overlong names and name collisions."""
    return schema.assess_replication_readiness(
        _read_catalog_columns(spark, data_dir), _read_catalog_tables(spark, data_dir)
    )


def estimate_database_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source database's size from partition statistics, without scanning tables."""
    return statistics.get_database_sizes(_read_catalog_tables(spark, data_dir))


def build_chunk_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the export chunks for each source table from its statistics."""
    return statistics.plan_export_chunks(_read_catalog_tables(spark, data_dir))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every table's source and target row counts: difference, percent loaded and status."""
    return statistics.reconcile_row_counts(_read_catalog_tables(spark, data_dir))


def plan_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables into load levels, parents first, and report dependency cycles."""
    return dependencies.compute_load_levels(_read_catalog_tables(spark, data_dir))


def find_truncate_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables that would need reloading after a cascading truncate of each table."""
    return dependencies.find_cascaded_tables(_read_catalog_tables(spark, data_dir))


def _read_catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ForumSource(spark, data_dir).read(CATALOG_COLUMNS)


def _read_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return ForumSource(spark, data_dir).read(CATALOG_TABLES)

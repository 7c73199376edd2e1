"""TOML replication configuration: source, target, tables and load options."""

import dataclasses
import inspect
import os
import tomllib
from collections.abc import Callable, Mapping
from pathlib import Path
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from rowferry.errors import BadConfiguration
from rowferry.plans.preflight import TableSpec, declared_spec
from rowferry.plans.replicate import (
    TableLoad,
    load_report,
    refresh_directly,
    refresh_through_csv,
)
from rowferry.plans.translate import translate_table_definitions
from rowferry.plans.verify import verify_tables
from rowferry.sources.jdbc import JdbcDatabase
from rowferry.sources.parquet import ParquetSource, ParquetTarget
from rowferry.sources.spark_catalog import CatalogDatabase
from rowferry.sources.tables import Database

DATABASE_TYPES = {
    "files": ParquetSource,
    "parquet": ParquetTarget,
    "catalog": CatalogDatabase,
    "jdbc": JdbcDatabase,
}


@dataclasses.dataclass(frozen=True)
class ReplicationConfig:
    """Settings for replicating tables from a source to a target.

    `options` are passed to `refresh_through_csv` if they include `staging_folder`, and otherwise
    to `refresh_directly`.
    """

    source: Database
    target: Database
    tables: list[TableSpec]
    options: Mapping[str, Any]

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Self:
        try:
            return cls.from_settings(
                spark, **tomllib.loads(Path(path).read_text(encoding="utf-8"))
            )
        except (OSError, tomllib.TOMLDecodeError, TypeError) as error:
            # Settings are passed as keyword arguments, so missing or misspelt ones raise TypeError.
            raise BadConfiguration(f"{path}: {error}") from error

    @classmethod
    def from_settings(
        cls,
        spark: SparkSession,
        source: Mapping[str, Any],
        target: Mapping[str, Any],
        tables: Mapping[str, Mapping[str, Any]],
        load: Mapping[str, Any] | None = None,
        translate_schema: bool = False,
    ) -> Self:
        source_db, target_db = _create_database(spark, **source), _create_database(
            spark, **target
        )
        if isinstance(target_db, ParquetSource):
            raise BadConfiguration("files can only be read; use parquet for a target")
        specs = [
            _build_table_spec(source_db, name, settings)
            for name, settings in tables.items()
        ]
        if translate_schema:
            if not all(isinstance(db, JdbcDatabase) for db in (source_db, target_db)):
                raise BadConfiguration("translate_schema needs a database at both ends")
            definitions = translate_table_definitions(source_db, specs)
            target_db = dataclasses.replace(target_db, definitions=definitions)
        config = cls(source_db, target_db, specs, load or {})
        inspect.signature(config._refresh).bind_partial(**config.options)
        return config

    @property
    def _refresh(self) -> Callable[..., list[TableLoad]]:
        return (
            refresh_through_csv
            if "staging_folder" in self.options
            else refresh_directly
        )

    def run(self) -> DataFrame:
        """Refresh the target and return a per-table load report."""
        loads = self._refresh(
            self.source, target=self.target, tables=self.tables, **self.options
        )
        return load_report(self.source.spark, loads)

    def verify(self) -> DataFrame:
        """Compare every row of the target with the source."""
        tables, lossless = self.tables, self.options.get("lossless", False)
        if self.options.get("skip_unloadable"):
            tables = [spec for spec in tables if self.source.table(spec.name).exists()]
        return verify_tables(self.source, self.target, tables, lossless=lossless)


def _create_database(spark: SparkSession, kind: str, **kwargs: Any) -> Database:
    if kind not in DATABASE_TYPES:
        raise BadConfiguration(
            f"kind must be one of {', '.join(DATABASE_TYPES)}, not {kind}"
        )
    if env_var := kwargs.pop("password_variable", None):
        if env_var not in os.environ:
            raise BadConfiguration(f"the environment variable {env_var} is not set")
        credentials = {"password": os.environ[env_var]}
        kwargs["properties"] = {**kwargs.get("properties", {}), **credentials}
    return DATABASE_TYPES[kind](spark, **kwargs)


def _build_table_spec(
    source: Database, name: str, settings: Mapping[str, Any]
) -> TableSpec:
    spec = (
        declared_spec(source, name)
        if isinstance(source, JdbcDatabase)
        else TableSpec(name)
    )
    overrides = {
        field: tuple(v) if isinstance(v, list) else v for field, v in settings.items()
    }
    return dataclasses.replace(spec, **overrides)

"""Tables in one of the Spark session's catalogs, such as a Hive metastore."""

import json
import threading
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowferry.errors import TableNotFoundError, check_counts_match
from rowferry.frames import count_each, create_small_df
from rowferry.functions.names import quote_spark_identifier
from rowferry.sources.tables import Audit, Facts, KeySlice, TargetTable, noop_audit
from rowferry.workspace import materialise

_FACTS_PROPERTY = "rowferry.facts"


class CatalogDatabase:
    """A namespace in the session's catalog, given as a SQL identifier."""

    def __init__(self, spark: SparkSession, namespace: str):
        self.spark = spark
        self.namespace = namespace

    def table(self, name: str) -> "CatalogTable":
        return CatalogTable(
            self.spark, f"{self.namespace}.{quote_spark_identifier(name)}"
        )


class CatalogTable(TargetTable):
    """A catalog table that stores its metadata (`facts`) in a table property.

    Rows are staged in shared scratch space and audited there, so rejected rows never reach the
    table. Whether the final insert is atomic depends on the table format.
    """

    def __init__(self, spark: SparkSession, sql_name: str):
        self.spark = spark
        self._sql_name = sql_name
        self._lock = threading.RLock()

    @cached_property
    def location(self) -> str:
        """The storage path, which is the same under any alias, or the SQL name if there is none."""
        if not self.exists():
            return self._sql_name
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self._sql_name}").collect()
        return {name: value for name, value, _ in details}.get(
            "Location", self._sql_name
        )

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self._sql_name)

    def read(self) -> DataFrame:
        if not self.exists():
            raise TableNotFoundError(self._sql_name)
        return self.spark.table(self._sql_name)

    @property
    def facts(self) -> Facts:
        if not self.exists():
            return {}
        properties_df = self.spark.sql(f"SHOW TBLPROPERTIES {self._sql_name}")
        property_row = properties_df.filter(
            properties_df["key"] == _FACTS_PROPERTY
        ).first()
        return json.loads(property_row["value"]) if property_row else {}

    def record(self, **facts: Any) -> None:
        with self._lock:
            self._set_facts({**self.facts, **facts})

    def replace(
        self, df: DataFrame, *, recreate: bool = False, audit: Audit = noop_audit
    ) -> None:
        staged_df = materialise(df)
        facts = audit(staged_df) or {}
        if recreate or not self.exists():
            staged_df.write.saveAsTable(self._sql_name, mode="overwrite")
        else:
            self._insert(staged_df, overwrite=True)
        check_counts_match(
            f"rows stored in {self._sql_name}", *count_each(staged_df, self.read())
        )
        self._set_facts(facts)

    def truncate(self, schema: StructType, **facts: Any) -> None:
        if self.exists():
            self.spark.sql(f"TRUNCATE TABLE {self._sql_name}")
        else:
            create_small_df(self.spark, [], schema).write.saveAsTable(self._sql_name)
        self._set_facts(facts)

    def load_slice(
        self, df: DataFrame, key: str, key_slice: KeySlice, audit: Audit
    ) -> None:
        staged_df = materialise(df)
        facts = audit(staged_df) or {}
        # Concurrent inserts into one file-based table would share a temporary folder.
        with self._lock:
            self._insert(staged_df, overwrite=False)
            self.record(**facts)

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        aligned_df = df.selectExpr(
            *(quote_spark_identifier(name) for name in self.read().columns)
        )
        aligned_df.write.insertInto(self._sql_name, overwrite)

    def _set_facts(self, facts: Facts) -> None:
        escaped_json = json.dumps(dict(facts)).replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"ALTER TABLE {self._sql_name} SET TBLPROPERTIES ('{_FACTS_PROPERTY}' = '{escaped_json}')"
        )

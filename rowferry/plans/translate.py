"""Target table definitions translated from a live source catalog."""

import logging
from collections.abc import Sequence

from rowferry.frames import create_small_df
from rowferry.functions.type_map import is_fallback
from rowferry.operators.ddl import column_definitions
from rowferry.plans.preflight import TableSpec
from rowferry.sources.jdbc import JdbcDatabase

log = logging.getLogger(__name__)


def translate_table_definitions(
    source: JdbcDatabase, tables: Sequence[TableSpec]
) -> dict[str, str]:
    """Return each table's target column DDL, for use as the `definitions` of a `JdbcDatabase`.

    Without these, a load creates tables from Spark types, which lack lengths, UUID and XML.
    Identity columns accept the copied ids, and primary keys are deferred until after the load.
    Unmapped types fall back to TEXT with a warning.
    """
    table_identities = [(spec.name, spec.identity) for spec in tables]
    columns_df = (
        source.catalog_columns()
        .join(
            create_small_df(
                source.spark, table_identities, "table_name string, identity string"
            ),
            "table_name",
        )
        .selectExpr("*", "int(column_name = identity) AS is_identity")
    )
    fallback_df = columns_df.filter(is_fallback()).select(
        "table_name", "column_name", "data_type"
    )
    for row in fallback_df.collect():
        log.warning("%s.%s: type %s has no translation and becomes TEXT", *row)
    definitions_df = column_definitions(
        columns_df, "GENERATED BY DEFAULT AS IDENTITY", nullable=None
    )
    return dict(definitions_df.select("table_name", "definition").collect())

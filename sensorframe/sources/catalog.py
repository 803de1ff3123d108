"""Catalog registration for Parquet tables and views over them."""

import json

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from sensorframe import storage
from sensorframe.errors import SettingsError


def register_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    """Point the external table ``name`` at ``path``, (re)creating it if it is missing or its schema differs."""
    location = storage.qualify_path(spark, path)
    if (
        _get_table_type(spark, name) == "EXTERNAL"
        and spark.table(name).schema.simpleString() == schema.simpleString()
    ):
        spark.sql(
            "ALTER TABLE IDENTIFIER({name}) SET LOCATION {location}",
            name=name,
            location=location,
        )
        spark.catalog.refreshTable(name)
    else:
        _drop_view_or_external_table(spark, name)
        spark.catalog.createTable(name, path=location, source="parquet", schema=schema)


def register_view(spark: SparkSession, name: str, query: str, source_path: str) -> None:
    """Create or replace the view ``name``, storing ``source_path`` in its comment for ``registered_source``."""
    if _get_table_type(spark, name) != "VIEW":
        _drop_view_or_external_table(spark, name)
    escaped = query.replace("{", "{{").replace("}", "}}")
    spark.sql(
        "CREATE OR REPLACE VIEW IDENTIFIER({name}) COMMENT {source} AS " + escaped,
        name=name,
        source=source_path,
    )


def registered_source(spark: SparkSession, name: str) -> str:
    """Return a catalog table's location, or the source path that a view was registered with."""
    description = json.loads(
        spark.sql("DESCRIBE EXTENDED IDENTIFIER({name}) AS JSON", name=name).first()[0]
    )
    return description.get("location") or description["comment"]


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    return (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )


def _drop_view_or_external_table(spark: SparkSession, name: str) -> None:
    """Drop a view or external table without deleting data files. Raise ``SettingsError`` for a managed table."""
    table_type = _get_table_type(spark, name)
    if table_type not in (None, "EXTERNAL", "VIEW"):
        raise SettingsError(
            f"the name {name} is taken by a table that this library did not register"
        )
    if table_type:
        spark.sql(
            f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} IDENTIFIER({{name}})",
            name=name,
        )

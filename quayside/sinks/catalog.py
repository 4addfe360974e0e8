"""Catalog and DDL helpers for publishing tables."""

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.errors import UnmanagedTableError
from quayside.functions.columns import quoted
from quayside.storage import get_shared_folder

# Table property that identifies tables created by this library. Other tables are never replaced or dropped.
OWNED_PROPERTY = "quayside.owned"


@dataclass(frozen=True)
class TableInfo:
    """Catalog metadata for a table. `location` is empty for a view."""

    location: str
    properties: Mapping[str, str]


def validate_table_name(table: str) -> str:
    """Return `table` after checking that it has one to three plain identifiers and is safe to interpolate into SQL."""
    if not re.fullmatch(r"\w+(\.\w+){0,2}", table, re.ASCII):
        raise ValueError(f"Not a table name: {table!r}")
    return table


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty database in the shared folder, for loads that do not specify one."""
    name = f"quayside_{uuid.uuid4().hex[:16]}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {_text(f'{get_shared_folder(spark)}/{name}')}"
    )
    return name


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a table, refreshing its cached metadata first in case another session has replaced it."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def describe_owned_table(spark: SparkSession, table: str) -> TableInfo | None:
    """Return metadata for a table created by this library, or None if the table does not exist."""
    if not spark.catalog.tableExists(validate_table_name(table)):
        return None
    (row,) = spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").collect()
    description = json.loads(row[0])
    properties = description.get("table_properties", {})
    if properties.get(OWNED_PROPERTY) != "true":
        raise UnmanagedTableError(
            f"{table} was not created by a load; to append to it, use Target(..., existing=True)"
        )
    return TableInfo(description.get("location", ""), properties)


def create_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    *,
    partition_by: Sequence[str] = (),
    location: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Create an empty Parquet table. Partitioned tables use dynamic partition overwrite."""
    clauses = [
        f"CREATE TABLE {validate_table_name(table)} ({schema.toNullable().toDDL()}) USING parquet"
    ]
    if partition_by:
        columns = ", ".join(map(quoted, partition_by))
        clauses.append(
            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({columns})"
        )
    if location:
        clauses.append(f"LOCATION {_text(location)}")
    clauses.append(_properties_clause({OWNED_PROPERTY: "true", **(properties or {})}))
    spark.sql(" ".join(clauses))


def create_view(spark: SparkSession, view: str, query: str) -> None:
    spark.sql(
        f"CREATE VIEW {validate_table_name(view)} {_properties_clause({OWNED_PROPERTY: 'true'})} AS {query}"
    )


def add_columns(spark: SparkSession, table: str, columns: StructType) -> None:
    """Add columns without rewriting data files. Existing rows read as null in the new columns."""
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({columns.toNullable().toDDL()})")


def set_properties(
    spark: SparkSession, table: str, properties: Mapping[str, str]
) -> None:
    spark.sql(f"ALTER TABLE {table} SET {_properties_clause(properties)}")


def rename_table(spark: SparkSession, table: str, new_name: str) -> None:
    """Rename a table within its database. `RENAME TO` expects the new name without the catalog prefix."""
    spark.sql(f"ALTER TABLE {table} RENAME TO {'.'.join(new_name.split('.')[-2:])}")


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Recover a renamed table's partitions, which the in-memory catalog loses if their path needs URI escaping."""
    location = describe_owned_table(spark, table).location
    if quote(location, safe="/:=") != location:
        spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop and purge a table, so that data erased from its replacement is not retained in a trash folder."""
    spark.sql(f"DROP TABLE IF EXISTS {table} PURGE")


def list_partition_values(spark: SparkSession, table: str) -> list[str]:
    """Return the registered partition values of a table with a single partition column."""
    return [
        row[0].partition("=")[2]
        for row in spark.sql(f"SHOW PARTITIONS {table}").collect()
    ]


def add_partition(spark: SparkSession, table: str, column: str, value: str) -> None:
    """Register a partition, making its files visible atomically. The operation is idempotent."""
    spark.sql(
        f"ALTER TABLE {validate_table_name(table)} ADD IF NOT EXISTS {_partition_clause(column, value)}"
    )


def drop_partitions(
    spark: SparkSession, table: str, column: str, values: list[str]
) -> None:
    if values and describe_owned_table(spark, table):
        partitions = ", ".join(_partition_clause(column, value) for value in values)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {partitions}")


def _text(value: str) -> str:
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def _partition_clause(column: str, value: str) -> str:
    return f"PARTITION ({quoted(column)} = {_text(value)})"


def _properties_clause(properties: Mapping[str, str]) -> str:
    pairs = ", ".join(
        f"{_text(key)} = {_text(value)}" for key, value in properties.items()
    )
    return f"TBLPROPERTIES ({pairs})"

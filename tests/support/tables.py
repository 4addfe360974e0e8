"""Helpers for building small test tables and comparing results regardless of row order."""

import json
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.jobs.warehouse import SOURCE_SCHEMAS


def frame(spark, columns, rows):
    """Create a DataFrame from a DDL schema string and tuples, or scalars for a single column."""
    schema = StructType.fromDDL(columns)
    records = [
        dict(zip(schema.names, row if isinstance(row, tuple) else (row,)))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(folder, **rows_by_table):
    """Write every source table as Parquet with small row groups. Rows are dicts; missing columns become null."""
    for name, columns in SOURCE_SCHEMAS.items():
        duckdb_ddl = (
            columns.replace("timestamp_ntz", "timestamp")
            .replace("binary", "blob")
            .replace(":", "")
        )
        duckdb_ddl = duckdb_ddl.replace("array<string>", "string[]").replace(
            "array<struct<", "struct("
        )
        connection = duckdb.connect().execute(
            f"CREATE TABLE t ({duckdb_ddl.replace('>>', ')[]')})"
        )
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), connection.table("t").to_arrow_table().schema
        )
        pq.write_table(table, Path(folder) / f"{name}.parquet", row_group_size=100)
    return str(folder)


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query over the source tables and return the result as an Arrow table."""
    connection = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql).to_arrow_table()


def dicts(result):
    return result.toArrow().to_pylist()


def count_row_tuples(result):
    """Return the rows of a DataFrame as a multiset of tuples."""
    return Counter(tuple(row.values()) for row in dicts(result))


def values(result):
    """Return the values of a DataFrame's first column, sorted with nulls first."""
    return sorted(
        result.toArrow().column(0).to_pylist(),
        key=lambda value: (value is not None, value),
    )


def canonical_json(value):
    """Convert a JSON value to a hashable canonical form that ignores key order and distinguishes true from 1."""
    if isinstance(value, dict):
        return "object", tuple(
            sorted((key, canonical_json(member)) for key, member in value.items())
        )
    if isinstance(value, list):
        return "array", tuple(map(canonical_json, value))
    return ("flag", value) if isinstance(value, bool) else ("scalar", value)


def assert_same_rows(actual, expected):
    """Compare lists of dicts as multisets. The `raw` column is compared as JSON, doubles to 12 significant digits."""

    def normalize_value(name, value):
        if name == "raw" and isinstance(value, str):
            return canonical_json(json.loads(value, parse_float=Decimal))
        if name == "scan_score" and isinstance(value, str):
            value = float(value)
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else float(f"{value:.12g}")
        return value

    actual_counts, expected_counts = (
        Counter(
            tuple((name, normalize_value(name, value)) for name, value in row.items())
            for row in rows
        )
        for rows in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:2]}\n{len(missing)} missing: {missing[:2]}"


def assert_matches_sql(result, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert result.columns == expected.column_names
    assert_same_rows(dicts(result), expected.to_pylist())

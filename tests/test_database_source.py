"""Tests for the JDBC source, using the embedded Derby bundled with Spark. It runs in-process and needs no server."""

import uuid
from dataclasses import replace
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayside import (
    ORACLE,
    SQL_SERVER,
    Audit,
    Database,
    LoadSpec,
    Slices,
    extract_after_mark,
    load_incrementally,
    marks_from_database,
    mssql_mapper,
    oracle_mapper,
    read_query,
    read_where,
    run_batch,
)
from quayside.errors import MappingError, WatermarkError
from quayside.operators.conform import conform
from quayside.sources import jdbc
from quayside.sources.sql_dialects import DERBY
from tests.support.plans import get_formatted_plan
from tests.support.tables import dicts, frame, count_row_tuples, values

ROWS = [
    (1, " it's å ", Decimal("-0.50"), datetime(2024, 1, 1, 0, 0, 0, 1)),
    (2, "", Decimal("2.00"), datetime(2024, 7, 1, 12)),
    (1000, None, None, None),
    (None, "🙂", Decimal("7.00"), datetime(2024, 12, 31)),
]
GREATER_THAN_QUERY = "SELECT a FROM t WHERE a > :a"


@pytest.fixture(scope="module")
def database(spark):
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex}"
    frame(spark, "A int, S string, D decimal(18,2), TS timestamp_ntz", ROWS).write.jdbc(
        f"{url};create=true", "t"
    )
    return Database(url, DERBY)


def test_read_query_preserves_source_rows_and_types(spark, database):
    df = read_query(spark, database, "SELECT * FROM t -- all of it")
    assert df.dtypes == [
        ("A", "int"),
        ("S", "string"),
        ("D", "decimal(18,2)"),
        ("TS", "timestamp_ntz"),
    ]
    assert set(count_row_tuples(df)) == set(ROWS)


def test_jvm_time_zone_does_not_shift_timestamps(spark, database):
    time_zone_class = spark._jvm.java.util.TimeZone
    original_zone = time_zone_class.getDefault()
    time_zone_class.setDefault(time_zone_class.getTimeZone("America/Los_Angeles"))
    try:
        actual = values(
            read_query(
                spark,
                database,
                "SELECT TIMESTAMP('2024-07-01 12:00:00') AS ts FROM t WHERE a = 1",
            )
        )
    finally:
        time_zone_class.setDefault(original_zone)
    assert actual == [datetime(2024, 7, 1, 12)]


@pytest.mark.parametrize(
    "slices",
    [
        Slices("a", 1),
        Slices("a", 7),
        Slices("d", 3),
        Slices("ts", 4),
        Slices("a", boundaries=[2, 2, 1]),
    ],
)
def test_partitioned_read_returns_each_row_exactly_once(spark, database, slices):
    assert count_row_tuples(
        read_query(spark, database, "SELECT * FROM t", slices=slices)
    ) == dict.fromkeys(ROWS, 1)


def test_each_slice_maps_to_one_partition(spark, database):
    df = read_query(
        spark, database, "SELECT a FROM t", slices=Slices("a", boundaries=[2, 3])
    )
    assert values(df.select(F.spark_partition_id())) == [0, 0, 1, 2]


def test_query_runs_once_per_watermark(spark, database):
    watermarks = [{"A": 1}, {"a": 2}, {"a": -5}]
    assert values(read_query(spark, database, GREATER_THAN_QUERY, watermarks)) == [
        1,
        2,
        2,
        1000,
        1000,
        1000,
    ]
    assert values(
        read_where(spark, database, "SELECT a FROM t", "a > :a", watermarks)
    ) == [1, 2, 2, 1000, 1000, 1000]
    assert values(
        read_query(
            spark, database, "SELECT COUNT(*) AS n FROM t WHERE a > :a", watermarks
        )
    ) == [1, 2, 3]


def test_watermarks_are_bound_in_prepare_query(spark, database):
    prefixed_database = replace(
        database,
        options={"prepareQuery": "SELECT -a AS a FROM t WHERE a = :a UNION ALL "},
    )
    assert values(
        read_query(spark, prefixed_database, GREATER_THAN_QUERY, [{"a": 2}])
    ) == [-2, 1000]


def test_reads_watermarks_from_source_database(spark, database):
    watermarks_df = marks_from_database(
        spark, database, "SELECT MIN(ts) AS since FROM t"
    )
    assert dicts(watermarks_df) == [{"SINCE": ROWS[0][3]}]
    assert values(
        read_query(spark, database, "SELECT a FROM t WHERE ts > :since", watermarks_df)
    ) == [None, 2]


def test_empty_watermarks_return_no_rows_or_raise(spark, database):
    empty_df = read_query(
        spark, database, GREATER_THAN_QUERY, frame(spark, "a int", [])
    )
    assert (empty_df.columns, empty_df.count()) == (["A"], 0)
    assert read_where(spark, database, "SELECT a FROM t", "a > :a", []).count() == 0
    with pytest.raises(WatermarkError, match="empty"):
        read_query(spark, replace(database, dialect=SQL_SERVER), GREATER_THAN_QUERY, [])


def test_watermark_values_are_escaped_against_sql_injection(spark, database):
    sql = "SELECT a FROM t WHERE CAST(s AS VARCHAR(20)) = :s"
    assert values(
        read_query(spark, database, sql, [{"s": " it's å "}, {"s": "' OR ''='"}])
    ) == [1]


def test_incremental_load_pushes_down_watermark_filter(spark, database, target):
    df = read_query(spark, database, "SELECT a, d FROM t")
    assert "*GreaterThan(A,1)" in get_formatted_plan(extract_after_mark(df, "A", 1))
    for source_df in (df.filter("a = 1"), df):
        load_incrementally(source_df, target, "A", mapper=oracle_mapper)
    assert target.history().dtypes == [("a", "decimal(10,0)"), ("d", "decimal(18,2)")]
    assert (values(target.history()), values(target.latest())) == (
        [1, 2, 1000],
        [2, 1000],
    )


def test_load_spec_supports_database_source(spark, database, target):
    source = {
        "dialect": "derby",
        "url": database.url,
        "query": "SELECT * FROM t",
        "slice_column": "a",
        "slices": "2",
    }
    (outcome,) = run_batch(
        spark, [LoadSpec("t", source, target.name)], Audit("test", "run", "batch")
    )
    assert outcome.n_rows == len(ROWS) and set(
        count_row_tuples(target.latest().select("A", "S", "D", "TS"))
    ) == set(ROWS)


def test_binds_only_parameters_outside_quotes_and_comments():
    sql = (
        """SELECT 'HH24:MI', "a:b", [c:d], x::y /* :e */ FROM t WHERE a = 1-:n -- :f"""
    )
    assert ORACLE.bind(sql, {"N": -1}) == sql.replace("1-:n", "1-(-1)")
    with pytest.raises(WatermarkError, match="'n'"):
        ORACLE.bind(sql, {"m": 1})


@pytest.mark.parametrize(
    "value, oracle, sql_server",
    [
        ("o'k", "'o''k'", "N'o''k'"),
        (True, "1", "1"),
        (Decimal("1E-7"), "(0.0000001)", "(0.0000001)"),
        (date(2024, 1, 2), "DATE '2024-01-02'", "CAST('2024-01-02' AS DATE)"),
        (
            datetime(2024, 1, 2),
            "TIMESTAMP '2024-01-02 00:00:00.000000'",
            "CAST('2024-01-02 00:00:00.000000' AS DATETIME2(6))",
        ),
    ],
)
def test_sql_literals_preserve_types(value, oracle, sql_server):
    assert (ORACLE.literal(value), SQL_SERVER.literal(value)) == (oracle, sql_server)


@pytest.mark.parametrize(
    "value", [b"bytes", float("nan"), datetime(2024, 1, 2, tzinfo=UTC), [1]]
)
def test_rejects_values_without_safe_sql_literal(value):
    with pytest.raises(WatermarkError):
        ORACLE.literal(value)


def test_mssql_mapper_rejects_time_type(spark, database):
    with pytest.raises(MappingError, match="'OPENS' has the unmapped type time"):
        conform(
            read_query(spark, database, "SELECT ts, TIME('10:11:12') AS opens FROM t"),
            mssql_mapper,
        )


def test_watermarks_are_paginated(spark, database, monkeypatch):
    monkeypatch.setattr(jdbc, "MARKS_PER_PAGE", 2)
    watermarks_df = frame(spark, "a int", [0, 1, 1, 2, 1000])
    filtered_df = read_where(
        spark, database, "SELECT a FROM t", "a > :a", watermarks_df
    )
    for df in (
        read_query(spark, database, GREATER_THAN_QUERY, watermarks_df),
        filtered_df,
    ):
        assert count_row_tuples(df) == {(1,): 1, (2,): 3, (1000,): 4}

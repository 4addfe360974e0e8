"""Run SQL queries against a source database over JDBC, with partitioned reads and watermark binding."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from quayside.errors import WatermarkError
from quayside.functions.columns import named
from quayside.operators.small_tables import union_balanced, map_pages
from quayside.sources.sql_dialects import SqlDialect

Marks = DataFrame | Sequence[Mapping[str, object]]

JDBC_FETCH_SIZE = 10_000
MARKS_PER_PAGE = 1000

_ALWAYS_TRUE_PREDICATE = "1 = 1"
_PREPARE_QUERY_OPTION = "prepareQuery"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. `options` go to Spark's JDBC reader, e.g. user, password and prepareQuery."""

    url: str = field(repr=False)
    dialect: SqlDialect
    options: Mapping[str, str] = field(default_factory=dict, repr=False)


@dataclass(frozen=True)
class Slices:
    """Partitioning for a read over `count` parallel connections, split on a numeric, date or timestamp column.

    The column's range is divided into equal-width intervals unless `boundaries` are given. Use
    `compute_split_points` to get balanced boundaries for a key with gaps.
    """

    column: str
    count: int = 8
    boundaries: Sequence[object] | None = None


def read_query(
    spark: SparkSession,
    database: Database,
    sql: str,
    marks: Marks | None = None,
    *,
    slices: Slices | None = None,
) -> DataFrame:
    """Run `sql` in the source database and return the result, with the schema taken from the database metadata.

    Without `marks`, the SQL is sent unchanged. Otherwise it runs once per watermark, with each `:name` bound to
    that watermark's field, and the results are unioned: overlapping watermarks produce duplicate rows, and
    aggregations apply per watermark. An empty list returns no rows, or raises if the dialect requires watermarks.

    The SQL is sent as a subquery. SQL Server does not allow WITH in a subquery, so put CTEs in the database's
    prepareQuery option, where watermarks are also bound.
    """
    if marks is None:
        return _read(
            spark,
            database,
            sql,
            _build_partition_predicates(spark, database, sql, slices),
        )

    def read_batch(watermarks: Sequence[Mapping]) -> DataFrame:
        if not watermarks:
            schema = marks.schema if isinstance(marks, DataFrame) else None
            bind = partial(database.dialect.bind_placeholders, schema=schema)
            return _read(spark, _bind_prepare_query(database, bind), bind(sql), [])
        binders = (
            partial(database.dialect.bind, mark=watermark) for watermark in watermarks
        )
        return union_balanced(
            [
                read_query(
                    spark, _bind_prepare_query(database, bind), bind(sql), slices=slices
                )
                for bind in binders
            ]
        )

    return _read_with_watermarks(database, marks, read_batch)


def read_where(
    spark: SparkSession, database: Database, sql: str, condition: str, marks: Marks
) -> DataFrame:
    """Read the rows of `sql` that match `condition` for each watermark, and union the results.

    Prefer this to `read_query` when many watermarks are used only as filters: it plans one scan with a task for each.
    """

    def read_batch(watermarks: Sequence[Mapping]) -> DataFrame:
        return _read(
            spark,
            database,
            sql,
            [database.dialect.bind(condition, watermark) for watermark in watermarks],
        )

    return _read_with_watermarks(database, marks, read_batch)


def marks_from_database(spark: SparkSession, database: Database, sql: str) -> DataFrame:
    """Query the source database for watermarks, one per result row, e.g. the available periods."""
    if database is None or not sql or not sql.strip():
        raise WatermarkError("Marks need a database and a query")
    return read_query(spark, database, sql)


def _read_with_watermarks(
    database: Database,
    marks: Marks,
    read_batch: Callable[[Sequence[Mapping]], DataFrame],
) -> DataFrame:
    """Apply `read_batch` to all watermarks. A DataFrame of watermarks is processed in pages."""

    def read_page(watermarks: Sequence[Mapping]) -> DataFrame:
        if not watermarks and database.dialect.needs_marks:
            raise WatermarkError("The list of marks is empty")
        return read_batch(watermarks)

    return (
        map_pages(marks, read_page, MARKS_PER_PAGE)
        if isinstance(marks, DataFrame)
        else read_page(marks)
    )


def _bind_prepare_query(database: Database, bind: Callable[[str], str]) -> Database:
    if _PREPARE_QUERY_OPTION not in database.options:
        return database
    return replace(
        database,
        options={
            **database.options,
            _PREPARE_QUERY_OPTION: bind(database.options[_PREPARE_QUERY_OPTION]),
        },
    )


def _read(
    spark: SparkSession, database: Database, sql: str, conditions: list[str]
) -> DataFrame:
    properties = {
        "fetchsize": str(JDBC_FETCH_SIZE),
        "preferTimestampNTZ": "true",
        **database.options,
    }
    rows = spark.read.jdbc(
        database.url,
        f"({sql}\n) source_query",
        predicates=conditions,
        properties=properties,
    )
    return _undo_timezone_shift(rows)


def _undo_timezone_shift(rows: DataFrame) -> DataFrame:
    """Restore wall-clock timestamps, which JDBC interprets in the JVM time zone and Spark then renders in UTC."""
    jvm_timezone = (
        rows.sparkSession._jvm.java.time.ZoneId.systemDefault().normalized().getId()
    )
    timestamp_columns = [
        column
        for column in rows.schema
        if isinstance(column.dataType, TimestampNTZType)
    ]
    if jvm_timezone == "Z":
        return rows
    for column in timestamp_columns:
        local_timestamp = F.convert_timezone(
            F.lit("UTC"), F.lit(jvm_timezone), named(column.name)
        )
        rows = rows.withColumn(column.name, local_timestamp).withMetadata(
            column.name, column.metadata
        )
    return rows


def _build_partition_predicates(
    spark: SparkSession, database: Database, sql: str, slices: Slices | None
) -> list[str]:
    """Build JDBC partition predicates such that every row matches exactly one."""
    if slices is None:
        return [_ALWAYS_TRUE_PREDICATE]
    boundaries = (
        _equal_width_boundaries(spark, database, sql, slices)
        if slices.boundaries is None
        else slices.boundaries
    )
    column = slices.column
    bounds = [database.dialect.literal(value) for value in sorted(set(boundaries))]
    if not bounds:
        return [_ALWAYS_TRUE_PREDICATE]
    range_predicates = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    ]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *range_predicates,
        f"{column} >= {bounds[-1]}",
    ]


def _equal_width_boundaries(
    spark: SparkSession, database: Database, sql: str, slices: Slices
) -> list[object]:
    bounds_query = f"SELECT MIN({slices.column}) AS low, MAX({slices.column}) AS high FROM ({sql}\n) sliced"
    low, high = _read(
        spark, database, bounds_query, [_ALWAYS_TRUE_PREDICATE]
    ).collect()[0]
    if low is None:
        return []
    return [
        low + (high - low) * step // slices.count for step in range(1, slices.count)
    ]

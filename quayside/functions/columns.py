"""Column helpers for quoting identifiers and building typed literals from Python values."""

import operator
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def quoted(name: str) -> str:
    """Quote `name` as a Spark SQL identifier so that dots, spaces and special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column with the literal name `name`."""
    return F.col(quoted(name))


def constant(value: object, data_type: DataType | None = None) -> Column:
    """Build a literal that supports predicate pushdown. Naive datetimes become TIMESTAMP_NTZ in any time zone."""
    if isinstance(value, datetime) and value.tzinfo is None:
        literal = F.lit(value.isoformat(" ")).cast("timestamp_ntz")
    else:
        literal = F.lit(value)
    return literal if data_type is None else literal.cast(data_type)


def interval(duration: timedelta) -> Column:
    """Convert a timedelta to an interval literal."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if referenced repeatedly or inside a lambda."""
    return F.get(F.transform(F.array(value), func), 0)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def coalesce_zero(column: Column | str) -> Column:
    """Replace nulls in `column` with 0."""
    return F.coalesce(column, F.lit(0))


def total(column: Column | str) -> Column:
    """Sum `column`, returning 0 instead of null for empty or all-null input."""
    return coalesce_zero(F.sum(column))


def elapsed(
    start: Column, end: Column, unit: timedelta = timedelta(microseconds=1)
) -> Column:
    """Count whole units between two wall-clock timestamps. Avoids `timestamp_diff`, which applies daylight saving."""
    return F.call_function("div", end - start, interval(unit))

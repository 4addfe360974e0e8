"""Bind watermark values into SQL as typed literals, since Spark's JDBC reader does not support bind variables."""

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
)

from quayside.errors import WatermarkError

# Match string literals, quoted identifiers and comments first, so colons inside them are not treated as parameters.
_PARAMETER_PATTERN = re.compile(
    r"""'[^']*'|"[^"]*"|\[[^\]]*\]|--[^\n]*|/\*.*?\*/|::|:([^\W\d]\w*)""", re.DOTALL
)
_PLACEHOLDER_VALUES = {
    BooleanType: False,
    NumericType: 0,
    StringType: "",
    DateType: date(2000, 1, 1),
    TimestampNTZType: datetime(2000, 1, 1),
}


@dataclass(frozen=True)
class SqlDialect:
    """A database's literal syntax, and whether an empty watermark list is an error."""

    text: str
    date: str
    timestamp: str
    true: str = "1"
    false: str = "0"
    needs_marks: bool = False

    def literal(self, value: object) -> str:
        """Render `value` as a typed SQL literal. Raise `WatermarkError` if it cannot be rendered safely."""
        match value:
            case None:
                return "NULL"
            case bool():
                return self.true if value else self.false
            case int():
                return f"({value:d})"
            case Decimal() if value.is_finite():
                return f"({value:f})"
            case float() if math.isfinite(value):
                return f"({value:.17e})"
            case str():
                return self.text.format(value.replace("'", "''"))
            case datetime(tzinfo=None):
                return self.timestamp.format(value.isoformat(" ", "microseconds"))
            case date() if not isinstance(value, datetime):
                return self.date.format(value.isoformat())
        raise WatermarkError(f"Cannot bind the mark value {value!r}")

    def bind(self, sql: str, mark: Mapping[str, object]) -> str:
        """Replace each `:name` in `sql` with the corresponding watermark field, matched case-insensitively."""
        values = {name.lower(): value for name, value in mark.items()}

        def substitute_parameter(match: re.Match) -> str:
            if match[1] is None:
                return match[0]
            if match[1].lower() not in values:
                raise WatermarkError(f"The mark lacks the field {match[1]!r}")
            return self.literal(values[match[1].lower()])

        return _PARAMETER_PATTERN.sub(substitute_parameter, sql)

    def bind_placeholders(self, sql: str, schema: StructType | None) -> str:
        """Bind placeholder values so the database can resolve the query's schema when there are no watermarks.

        Each parameter gets a dummy value of its type if the watermark `schema` is known, and NULL otherwise.
        """
        placeholders = {
            match[1]: None for match in _PARAMETER_PATTERN.finditer(sql) if match[1]
        }
        for column in schema or ():
            candidates = (
                value
                for data_type, value in _PLACEHOLDER_VALUES.items()
                if isinstance(column.dataType, data_type)
            )
            placeholders[column.name] = next(candidates, None)
        return self.bind(sql, placeholders)


ORACLE = SqlDialect(text="'{}'", date="DATE '{}'", timestamp="TIMESTAMP '{}'")
SQL_SERVER = SqlDialect(
    text="N'{}'",
    date="CAST('{}' AS DATE)",
    timestamp="CAST('{}' AS DATETIME2(6))",
    needs_marks=True,
)
DERBY = SqlDialect(
    text="'{}'",
    date="DATE('{}')",
    timestamp="TIMESTAMP('{}')",
    true="TRUE",
    false="FALSE",
)

DIALECTS = {"oracle": ORACLE, "mssql": SQL_SERVER, "derby": DERBY}

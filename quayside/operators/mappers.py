"""Column mappers that translate a source column definition into a target column definition.

A mapper is any function from `StructField` to `StructField`. It only maps the schema; `conform` casts the values.
"""

from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from quayside.errors import MappingError
from quayside.functions.names import normalize_name

Mapper = Callable[[StructField], StructField]

# Precision and scale for numeric columns whose source does not declare them.
DEFAULT_PRECISION = 38
DEFAULT_SCALE = 5
MAX_PRECISION = 38

# Source-to-target type mappings. Unmapped Oracle types become text; unmapped SQL Server types raise an error.
TEXT_TYPE = "varchar"
ORACLE_TYPES = {"NUMBER": "number", "VARCHAR": "varchar", "DATE": "datetime"}
MSSQL_TYPES = {
    "bit": "boolean",
    "bool": "boolean",
    "datetime": "datetime",
    "Decimal": "number",
    "int": "number",
    "str": "varchar",
}

_SOURCE_TYPE_METADATA_KEY = "source_type"
_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_SPARK_TYPES = {
    "varchar": StringType(),
    "datetime": TimestampNTZType(),
    "boolean": BooleanType(),
}

# Source type names, keyed by the Spark type they are read as.
_ORACLE_TYPE_NAMES = {
    NumericType: "NUMBER",
    DateType: "DATE",
    TimestampNTZType: "DATE",
    TimestampType: "DATE",
}
_MSSQL_TYPE_NAMES = {
    BooleanType: "bool",
    TimestampNTZType: "datetime",
    TimestampType: "datetime",
    DecimalType: "Decimal",
    IntegralType: "int",
    StringType: "str",
}


@dataclass(frozen=True)
class SourceType:
    """A column's native type in the source system."""

    name: str
    precision: int | None = None
    scale: int | None = None


def with_source_type(column: Column, name: str, source_type: SourceType) -> Column:
    """Alias `column` to its source name and attach its source type as metadata, for readers that omit them."""
    return column.alias(name, metadata={_SOURCE_TYPE_METADATA_KEY: asdict(source_type)})


def resolve_decimal_type(precision: int | None, scale: int | None) -> DecimalType:
    """Return the decimal type for a declared precision and scale, using the defaults for missing values.

    A negative scale is also replaced by the default, and the precision is increased to preserve the integer digits.
    """
    precision = precision or DEFAULT_PRECISION
    if scale is None or scale < 0:
        integer_digits = precision - (scale or 0)
        scale = DEFAULT_SCALE
    else:
        integer_digits = max(precision - scale, 0)
        scale = min(scale, MAX_PRECISION)
    return DecimalType(min(integer_digits + scale, MAX_PRECISION), scale)


def folded_names(field: StructField) -> StructField:
    """Normalize the name to a lowercase ASCII identifier and keep the type."""
    return StructField(normalize_name(field.name), field.dataType, field.nullable)


def oracle_mapper(field: StructField) -> StructField:
    """Normalize the name and map NUMBER to decimal, DATE to timestamp and all other types to string."""
    type_name = field.metadata.get("jdbcClientType", "").upper()
    if not type_name.startswith(("TIMESTAMP", "BINARY_")):
        # Infer from the Spark type, except for TIMESTAMP and binary floats, which would look like DATE and NUMBER.
        type_name = _lookup_type_name(field.dataType, _ORACLE_TYPE_NAMES)
    source_type = _resolve_source_type(field, type_name)
    target_type = _to_spark_type(
        ORACLE_TYPES.get(source_type.name, TEXT_TYPE), source_type
    )
    return StructField(normalize_name(field.name), target_type, field.nullable)


def mssql_mapper(field: StructField) -> StructField:
    """Keep the name, map integers to decimals and raise `MappingError` for unmapped types."""
    # Spark reads TIME as a timestamp in 1970, so it can only be detected from the source type name.
    is_time_of_day = (
        field.metadata.get("jdbcClientType", "").upper().partition("(")[0] == "TIME"
    )
    source_type = _resolve_source_type(
        field,
        (
            "time"
            if is_time_of_day
            else _lookup_type_name(field.dataType, _MSSQL_TYPE_NAMES)
        ),
    )
    if source_type.name not in MSSQL_TYPES:
        raise MappingError(f"{field.name!r} has the unmapped type {source_type.name}")
    return StructField(
        field.name,
        _to_spark_type(MSSQL_TYPES[source_type.name], source_type),
        field.nullable,
    )


def text_mapper(field: StructField) -> StructField:
    """Keep the name and map every type to string."""
    return StructField(field.name, StringType(), field.nullable)


MAPPERS: dict[str, Mapper] = {
    "oracle": oracle_mapper,
    "mssql": mssql_mapper,
    "text": text_mapper,
    "folded_names": folded_names,
}


def _lookup_type_name(data_type: DataType, type_names: dict[type, str]) -> str:
    matches = (
        type_name
        for spark_type, type_name in type_names.items()
        if isinstance(data_type, spark_type)
    )
    return next(matches, data_type.simpleString())


def _resolve_source_type(field: StructField, type_name: str) -> SourceType:
    """Return the type set by `with_source_type`, or else `type_name` with the precision and scale Spark read."""
    if _SOURCE_TYPE_METADATA_KEY in field.metadata:
        return SourceType(**field.metadata[_SOURCE_TYPE_METADATA_KEY])
    data_type = field.dataType
    if data_type in _INTEGER_DIGITS:
        return SourceType(type_name, _INTEGER_DIGITS[data_type], 0)
    # The JDBC reader fills in an undeclared precision and scale, but keeps the original scale in the metadata.
    if (
        isinstance(data_type, DecimalType)
        and field.metadata.get("scale", data_type.scale) == data_type.scale
    ):
        return SourceType(type_name, data_type.precision, data_type.scale)
    return SourceType(type_name)


def _to_spark_type(target: str, source_type: SourceType) -> DataType:
    return (
        resolve_decimal_type(source_type.precision, source_type.scale)
        if target == "number"
        else _SPARK_TYPES[target]
    )

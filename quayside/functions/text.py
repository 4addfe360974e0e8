"""Format typed values as strings and parse strings into typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIMESTAMP_PATTERN = DATE_PATTERN + r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
BOOLEAN_PATTERN = r"(?i:true|false)"
INTEGER_PATTERN = r"-?\d+"
FLOAT_PATTERN = r"-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?"


def to_canonical_string(value: Column, data_type: DataType) -> Column:
    """Format a value as the canonical string used in string columns, raw copies and CSV files.

    Booleans become True or False, decimals keep their scale and have no exponent, and timestamps have either six
    fractional digits or none. Binary values are hex-encoded and nested values are serialized as JSON.
    """
    if isinstance(data_type, StringType):
        return value
    if isinstance(data_type, BooleanType):
        return F.when(value, "True").when(~value, "False")
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        text = value.cast("string")
        point_position = F.instr(text, ".")
        return F.when(
            point_position > 0, F.rpad(text, point_position + 6, "0")
        ).otherwise(text)
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, (VariantType, StructType, ArrayType, MapType)):
        return F.to_json(
            value,
            {
                "ignoreNullFields": "false",
                "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
            },
        )
    return value.try_cast("string")


def parse_with_pattern(text: Column, pattern: str, data_type: DataType | str) -> Column:
    """Cast `text` to `data_type`. Return null unless it fully matches the regex `pattern` and the cast succeeds."""
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def parse_strict(text: Column, data_type: DataType) -> Column:
    """Parse `text` as `data_type`, returning null if invalid. Unlike a cast, this never trims, rounds or guesses."""
    if isinstance(data_type, StringType):
        return text
    return parse_with_pattern(text, _get_strict_pattern(data_type), data_type)


def _get_strict_pattern(data_type: DataType) -> str:
    match data_type:
        case DecimalType(precision=precision, scale=0):
            return rf"-?\d{{1,{precision}}}"
        case DecimalType(precision=precision, scale=scale):
            return rf"-?\d{{1,{max(precision - scale, 1)}}}(?:\.\d{{1,{scale}}})?"
        case IntegralType():
            return INTEGER_PATTERN
        case FractionalType():
            return FLOAT_PATTERN
        case BooleanType():
            return BOOLEAN_PATTERN
        case DateType():
            return DATE_PATTERN
        case TimestampNTZType() | TimestampType():
            return TIMESTAMP_PATTERN
    raise ValueError(f"No text form is defined for {data_type.simpleString()}")

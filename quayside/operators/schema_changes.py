"""Schema validation and evolution. Compatibility is based on types alone, so no stored value is ever rounded."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
)

from quayside.errors import SchemaMismatchError
from quayside.operators.mappers import MAX_PRECISION

_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_DOUBLE_PRECISION_DIGITS = 15


@dataclass(frozen=True)
class SchemaChange:
    """The differences between an incoming schema and the target table's. `widened` maps columns to their new types."""

    added: list[str]
    absent: list[str]
    widened: dict[str, str]

    @classmethod
    def between(
        cls, existing: StructType, incoming: StructType, evolved: StructType
    ) -> "SchemaChange":
        incoming_names = {name.lower() for name in incoming.names}
        return cls(
            added=evolved.names[len(existing) :],
            absent=[
                name for name in existing.names if name.lower() not in incoming_names
            ],
            widened={
                new.name: _format_type(new)
                for old, new in zip(existing, evolved)
                if _format_type(old) != _format_type(new)
            },
        )


def common_type(left: DataType, right: DataType) -> DataType | None:
    """Return the narrowest type that represents both types losslessly, or None if there is none."""
    type_pair = {left, right}
    if left.simpleString() == right.simpleString() or right == NullType():
        return left
    if type_pair <= _INTEGER_DIGITS.keys():
        return max(type_pair, key=_INTEGER_DIGITS.get)
    if type_pair == {DateType(), TimestampNTZType()}:
        return TimestampNTZType()
    if DoubleType() in type_pair:
        (other,) = type_pair - {DoubleType()}
        fits_in_double = (
            other == FloatType()
            or _INTEGER_DIGITS.get(other, MAX_PRECISION) <= _DOUBLE_PRECISION_DIGITS
        )
        return DoubleType() if fits_in_double else None
    promoted_types = [
        DecimalType(_INTEGER_DIGITS[dtype], 0) if dtype in _INTEGER_DIGITS else dtype
        for dtype in type_pair
    ]
    if all(isinstance(dtype, DecimalType) for dtype in promoted_types):
        scale = max(dtype.scale for dtype in promoted_types)
        precision = (
            max(dtype.precision - dtype.scale for dtype in promoted_types) + scale
        )
        return DecimalType(precision, scale) if precision <= MAX_PRECISION else None
    return None


def validate_lossless_cast(
    incoming: StructType, existing: StructType, table: str
) -> None:
    """Raise `SchemaMismatchError` if casting a column to its existing type could round, truncate or reinterpret it."""
    field_pairs = _match_fields_by_name(incoming, existing)
    _raise_on_type_conflicts(
        [
            (new, old)
            for new, old in field_pairs
            if common_type(old.dataType, new.dataType) != old.dataType
        ],
        table,
    )


def evolve_schema(incoming: StructType, existing: StructType, table: str) -> StructType:
    """Return the existing columns, widened as needed, followed by any new ones. Names match case-insensitively."""
    common_types = {
        old.name: common_type(old.dataType, new.dataType)
        for new, old in _match_fields_by_name(incoming, existing)
    }
    _raise_on_type_conflicts(
        [
            (new, old)
            for new, old in _match_fields_by_name(incoming, existing)
            if common_types[old.name] is None
        ],
        table,
    )
    existing_fields = [
        StructField(
            old.name, common_types.get(old.name, old.dataType), metadata=old.metadata
        )
        for old in existing
    ]
    existing_names = {name.lower() for name in existing.names}
    return StructType(
        [
            *existing_fields,
            *(new for new in incoming if new.name.lower() not in existing_names),
        ]
    ).toNullable()


def _match_fields_by_name(
    incoming: StructType, existing: StructType
) -> list[tuple[StructField, StructField]]:
    existing_by_name = {old.name.lower(): old for old in existing}
    return [
        (new, existing_by_name[new.name.lower()])
        for new in incoming
        if new.name.lower() in existing_by_name
    ]


def _raise_on_type_conflicts(
    conflicts: list[tuple[StructField, StructField]], table: str
) -> None:
    if conflicts:
        details = ", ".join(
            f"{old.name!r} is {_format_type(new)} but stored as {_format_type(old)}"
            for new, old in conflicts
        )
        raise SchemaMismatchError(
            f"{table} cannot hold the load without loss: {details}"
        )


def _format_type(field: StructField) -> str:
    return field.dataType.simpleString()

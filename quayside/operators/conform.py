"""Rename and cast columns to match a target schema in a single projection."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    CharType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    VarcharType,
    VariantType,
)

from quayside.errors import MappingError, SchemaMismatchError
from quayside.functions.columns import named
from quayside.functions.text import to_canonical_string
from quayside.operators.mappers import Mapper


def as_schema(schema: StructType | str) -> StructType:
    """Return `schema` as a StructType, parsing it if it is a DDL string like `id BIGINT, name STRING`."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def map_schema(schema: StructType, mapper: Mapper) -> StructType:
    """Return the target schema, or raise a single error listing all unmappable columns and name collisions."""
    fields = []
    errors = []
    sources_by_target = defaultdict(list)
    for field in schema:
        try:
            fields.append(mapper(field))
        except MappingError as error:
            errors.append(str(error))
        else:
            sources_by_target[fields[-1].name.lower()].append(field.name)
    errors += [
        f"{' and '.join(map(repr, sources))} all map to {target!r}"
        for target, sources in sources_by_target.items()
        if len(sources) > 1
    ]
    if errors:
        raise MappingError("Cannot map the columns: " + "; ".join(errors))
    return StructType(fields)


def conform(df: DataFrame, mapper: Mapper) -> DataFrame:
    """Rename and cast every column according to `mapper`."""
    target_schema = map_schema(df.schema, mapper)
    return fit_to_schema(df.toDF(*target_schema.names), target_schema)


def fit_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Align `df` with the column names, order and types of `schema`, matching names case-insensitively.

    Extra columns are dropped and missing nullable columns are filled with null. A value that violates its
    declared type or nullability fails the job, regardless of the session's ANSI setting.
    """
    fields_by_name = defaultdict(list)
    for field in df.schema:
        fields_by_name[field.name.lower()].append(field)

    def resolve_column(target: StructField) -> Column:
        match fields_by_name[target.name.lower()]:
            case [] if target.nullable:
                return F.lit(None).cast(target.dataType)
            case [source] if target.nullable or not source.nullable:
                return _cast_or_raise(source, target.dataType)
            case [source]:
                return F.coalesce(
                    _cast_or_raise(source, target.dataType),
                    F.raise_error(f"{source.name!r} holds a null"),
                )
            case matches:
                raise SchemaMismatchError(
                    f"{len(matches)} columns match {target.name!r}"
                )

    return df.select(
        *(resolve_column(target).alias(target.name) for target in as_schema(schema))
    )


def validate_column_names(df: DataFrame, schema: StructType, table: str) -> None:
    """Raise an error listing the extra and missing columns if the column names of `df` do not match `schema`."""
    actual, expected = (
        {name.lower() for name in names} for names in (df.columns, schema.names)
    )
    if actual != expected:
        extra = sorted(actual - expected)
        missing = sorted(expected - actual)
        raise SchemaMismatchError(
            f"The load does not match {table}: extra columns {extra}, missing {missing}"
        )


def _cast_or_raise(source: StructField, target_type: DataType) -> Column:
    value = named(source.name)
    if source.dataType.simpleString() == target_type.simpleString():
        return value
    if isinstance(target_type, StringType):
        return to_canonical_string(value, source.dataType)
    if isinstance(target_type, (VarcharType, CharType)):
        text = to_canonical_string(value, source.dataType)
        cast_value = F.when(F.length(text) <= target_type.length, text)
    elif isinstance(target_type, VariantType) and isinstance(
        source.dataType, StringType
    ):
        cast_value = F.try_parse_json(value)
    elif isinstance(target_type, IntegralType) and isinstance(
        source.dataType, FractionalType
    ):
        cast_value = F.round(value).try_cast(target_type)
    else:
        cast_value = value.try_cast(target_type)
    error_message = (
        f"A value of {source.name!r} does not fit {target_type.simpleString()}"
    )
    return F.coalesce(
        cast_value, F.when(value.isNotNull(), F.raise_error(error_message))
    )

"""Row-level lineage columns: the raw copy and the five audit columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from quayside.errors import SchemaMismatchError
from quayside.functions import json_values as J
from quayside.functions.columns import constant, named
from quayside.functions.text import to_canonical_string
from quayside.session import apply_exact_json_settings
from quayside.version import VERSION

PREFIX = "_load__"
AUDIT_FIELDS = ("source_env", "run_id", "job_name", "version", "load_time")
AUDIT_COLUMNS = SOURCE_ENV, RUN_ID, JOB_NAME, LOADER_VERSION, LOAD_TIME = tuple(
    PREFIX + name for name in AUDIT_FIELDS
)
RAW = PREFIX + "raw"

_JSON_NATIVE_TYPES = (
    IntegralType,
    FloatType,
    DoubleType,
    BooleanType,
    VariantType,
    ArrayType,
    StructType,
)


@dataclass(frozen=True)
class Audit:
    """Audit metadata for one load run. The load time is set once here, so every task writes the same timestamp."""

    source_env: str
    run_id: str
    job_name: str
    version: str = VERSION
    load_time: datetime = field(default_factory=datetime.now)
    prefix: str = PREFIX


def add_audit_columns(df: DataFrame, audit: Audit, **from_columns: str) -> DataFrame:
    """Append the audit columns.

    Rows from multiple fetches can supply per-row values: `load_time="fetched_at"` takes the load time from
    that column and then drops it.
    """
    if unknown := set(from_columns) - set(AUDIT_FIELDS):
        raise TypeError(f"No such audit fields: {sorted(unknown)}")
    values = {name: constant(getattr(audit, name)) for name in AUDIT_FIELDS}
    values |= {name: named(column) for name, column in from_columns.items()}
    columns = {
        audit.prefix
        + name: value.cast("timestamp_ntz" if name == "load_time" else "string")
        for name, value in values.items()
    }
    return _with_new_columns(df, columns).drop(*from_columns.values())


def with_raw_copy(
    df: DataFrame, prefix: str = PREFIX, *, as_variant: bool = True
) -> DataFrame:
    """Append a JSON copy of each row, so that columns can be rebuilt without re-reading the source.

    Nulls are preserved. Decimals, dates and times are serialized as strings so that JSON readers cannot lose
    precision. The column is a VARIANT, or a JSON string if `as_variant` is false.
    """
    apply_exact_json_settings(df.sparkSession)

    def to_raw_value(column: StructField) -> Column:
        value = named(column.name)
        data_type = column.dataType
        is_object = isinstance(data_type, MapType) and data_type.keyType == StringType()
        return (
            value
            if is_object or isinstance(data_type, _JSON_NATIVE_TYPES)
            else to_canonical_string(value, data_type)
        )

    row = F.struct(*(to_raw_value(column).alias(column.name) for column in df.schema))
    raw_copy = (
        F.to_variant_object(row)
        if as_variant
        else to_canonical_string(row, StructType())
    )
    return _with_new_columns(df, {prefix + "raw": raw_copy})


def extract_raw_fields(history_df: DataFrame, *keys: str) -> Column:
    """Extract `keys` from the raw copy (VARIANT or string) as a struct; null if it is not a JSON object."""
    apply_exact_json_settings(history_df.sparkSession)
    extract_fields = (
        J.members
        if isinstance(history_df.schema[RAW].dataType, VariantType)
        else J.parse_members
    )
    return extract_fields(F.col(RAW), *keys)


def drop_raw_fields(history_df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the raw copy (VARIANT or string) without the top-level `keys`; null if it is not a JSON object."""
    if not isinstance(history_df.schema[RAW].dataType, VariantType):
        return J.drop_members(F.col(RAW), keys)
    return F.to_variant_object(
        F.map_filter(
            J.get_all_members(F.col(RAW)), lambda key, _: ~key.isin(list(keys))
        )
    )


def _with_new_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    if conflicts := sorted(
        {name.lower() for name in columns} & {name.lower() for name in df.columns}
    ):
        raise SchemaMismatchError(f"The source already has the columns {conflicts}")
    return df.withColumns(dict(columns))

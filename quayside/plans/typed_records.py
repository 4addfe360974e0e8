"""Load raw JSON records into a typed table, with schema inference and schema evolution."""

import hashlib
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from itertools import chain, count
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
    VariantType,
)

from quayside.functions import json_values as J
from quayside.functions.columns import named
from quayside.functions.names import TRANSLITERATIONS
from quayside.functions.text import parse_strict
from quayside.operators.mappers import MAX_PRECISION
from quayside.sinks import catalog
from quayside.sinks.staging import BATCH_COLUMN
from quayside.sinks.target import Target

_KEY_COMMENT = "json_key="
_BIGINT_AS_DECIMAL = DecimalType(19, 0)


@dataclass(frozen=True)
class TypedColumn:
    """A table column and the top-level JSON key that populates it."""

    key: str
    name: str
    data_type: DataType

    def value(self, variant_col: Column) -> Column:
        if isinstance(self.data_type, VariantType):
            typed_col = F.when(~F.is_variant_null(variant_col), variant_col)
        else:
            typed_col = F.variant_get(variant_col, "$", self.data_type.simpleString())
        return typed_col.alias(
            self.name, metadata={"comment": _KEY_COMMENT + quote(self.key)}
        )


def get_typed_columns(table: DataFrame | None) -> list[TypedColumn]:
    """Return a table's inferred columns, identified by the JSON key stored in each column comment."""
    comments = (
        (column, column.metadata.get("comment", ""))
        for column in (() if table is None else table.schema)
    )
    return [
        TypedColumn(
            unquote(comment.removeprefix(_KEY_COMMENT)), column.name, column.dataType
        )
        for column, comment in comments
        if comment.startswith(_KEY_COMMENT)
    ]


def append_typed(
    records_df: DataFrame, target: Target, observed_df: DataFrame | None = None
) -> list[TypedColumn]:
    """Append records with one typed column per top-level JSON key, alongside `raw` and the other input columns.

    Each column gets the narrowest type that fits every value seen so far. A new key only adds a column. When a type
    must be widened, existing rows are re-parsed from `raw`, so no value is cast twice. A key that is always null
    appears only in `raw`. Pass the result of `observed_types` as `observed_df` to avoid an extra scan.
    """
    target.recover()
    history_df = target.history(with_batch=True)
    existing_columns = get_typed_columns(history_df)
    columns = _widen_columns(
        existing_columns,
        _infer_key_types(
            observed_types(records_df) if observed_df is None else observed_df
        ),
        records_df.columns,
    )

    def extract_typed_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
        parsed_df = df.withColumn("_members", J.get_all_members(F.col("raw")))
        typed_cols = (
            column.value(F.try_element_at("_members", F.lit(column.key)))
            for column in columns
        )
        return parsed_df.select(
            *map(named, records_df.columns), *typed_cols, *extra_columns
        )

    typed_df = extract_typed_columns(records_df)
    if columns[: len(existing_columns)] != existing_columns:
        target.rewrite_history(extract_typed_columns(history_df, BATCH_COLUMN))
    elif history_df is not None and (new_columns := columns[len(existing_columns) :]):
        catalog.add_columns(
            target.spark, target.name, typed_df.schema[-len(new_columns) :]
        )
    target.append(typed_df)
    return columns


def table_name(prefix: str, label: str) -> str:
    """Build a valid table name from any label. If sanitizing changes the label, append a hash to avoid collisions."""
    sanitized = re.sub(r"[^a-z0-9]+", "_", label.lower()).strip("_")[:64]
    return prefix + (
        sanitized
        if sanitized == label
        else f"{sanitized}_{hashlib.sha256(label.encode()).hexdigest()[:12]}"
    )


def wider_type(left: DataType, right: DataType) -> DataType:
    """Return the narrowest common type. Numbers widen to decimal or double, and mixed scalar types to string."""
    if left == right:
        return left
    if VariantType() in (left, right):
        return VariantType()
    if not (isinstance(left, NumericType) and isinstance(right, NumericType)):
        return StringType()
    if DoubleType() in (left, right):
        return DoubleType()
    decimal_types = [
        _BIGINT_AS_DECIMAL if dtype == LongType() else dtype for dtype in (left, right)
    ]
    scale = max(dtype.scale for dtype in decimal_types)
    precision = max(dtype.precision - dtype.scale for dtype in decimal_types) + scale
    return DecimalType(precision, scale) if precision <= MAX_PRECISION else DoubleType()


def observed_types(records_df: DataFrame, *group_columns: str) -> DataFrame:
    """Return the distinct `key` and `type_name` pairs of non-null top-level JSON fields, per `group_columns`."""
    value = F.col("value")
    string_value = J.as_string(value)
    type_name = (
        F.when(J.json_type(value).isin("array", "object"), "VARIANT")
        .when(parse_strict(string_value, DateType()).isNotNull(), "DATE")
        .when(
            parse_strict(string_value, TimestampNTZType()).isNotNull(), "TIMESTAMP_NTZ"
        )
        .otherwise(F.schema_of_variant(value))
    )
    fields_df = records_df.select(
        *group_columns, F.explode(J.get_all_members(F.col("raw")))
    ).filter(~F.is_variant_null(value))
    return fields_df.select(
        *group_columns, "key", type_name.alias("type_name")
    ).distinct()


def _infer_key_types(observed_df: DataFrame) -> dict[str, DataType]:
    """Infer the type of each JSON key. Only one row per table column is collected to the driver."""
    key_types_df = observed_df.groupBy("key").agg(
        F.sort_array(F.collect_set("type_name"))
    )
    return {
        key: reduce(wider_type, map(_parse_type, type_names))
        for key, type_names in key_types_df.collect()
    }


@cache
def _parse_type(type_name: str) -> DataType:
    return DataType.fromDDL(type_name)


def _widen_columns(
    existing_columns: Sequence[TypedColumn],
    key_types: dict,
    reserved_names: Iterable[str],
) -> list[TypedColumn]:
    columns = [
        TypedColumn(
            column.key,
            column.name,
            wider_type(column.data_type, key_types.get(column.key, column.data_type)),
        )
        for column in existing_columns
    ]
    used_names = {name.lower() for name in reserved_names} | {
        column.name for column in existing_columns
    }
    for key in sorted(key_types.keys() - {column.key for column in existing_columns}):
        columns.append(
            TypedColumn(key, _unique_column_name(key, used_names), key_types[key])
        )
        used_names.add(columns[-1].name)
    return columns


def _unique_column_name(key: str, used_names: set[str]) -> str:
    """Convert the key to snake case, adding a numeric suffix on a name collision (e.g. `note` after `Note`)."""
    normalized = (
        re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", key)
        .lower()
        .translate(str.maketrans(TRANSLITERATIONS))
    )
    name = re.sub(r"[^a-z0-9]+", "_", normalized).strip("_")
    if not name or name[0].isdigit():
        name = f"field_{name}".rstrip("_")
    return next(
        candidate
        for candidate in chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        if candidate not in used_names
    )

"""Type-strict access to JSON stored as VARIANT, avoiding casts that would coerce "7" to 7 or 7 to "7".

Call `quayside.session.apply_exact_json_settings` on the session that parses or stores the values.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from quayside.functions.columns import bind_once, quoted

# Random sentinel, so that it cannot collide with input data.
_MARKER = f"m{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_JSON_TOKEN_PATTERN = rf'{_STRING_PATTERN}|-?\d[-+.\deE]*+|[^"\d-]++'
# VARIANT stores numbers with an exponent or more than 38 digits as doubles.
_INEXACT_NUMBER_PATTERN = r"(?=-?[\d.]*+[eE]|-?[\d.]{39})-?\d[-+.\deE]*+"
_UP_TO_INEXACT_NUMBER_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^"\d-]++|(?!{_INEXACT_NUMBER_PATTERN})-?\d[\d.]*+)*+)({_INEXACT_NUMBER_PATTERN})'


def parse_members(text: Column, *keys: str, **typed_keys: str) -> Column:
    """Parse the given keys into a struct, like `members`. Return null unless `text` is exactly one JSON object.

    `typed_keys` are parsed as the given Spark types instead of VARIANT, which avoids the VARIANT size limit.
    """
    return _parse_object(text, {**dict.fromkeys(keys, "variant"), **typed_keys})


def parse_array_elements(text: Column, key: str) -> Column:
    """Parse the array under `key`. Return null unless `text` is exactly one JSON object containing such an array.

    The array can be any size, but an element that exceeds the VARIANT size limit fails the job.
    """
    # Parse each element as a separate variant. This fails for a duplicate key whose first value is not an array.
    parsed_elements = _parse_object(text, {key: "array<variant>"})[key]
    is_array = _parse_object(text, {key: "array<string>"})[key].isNotNull()
    size_error = F.when(
        is_array, F.raise_error(f"An element of {key!r} is too large for a VARIANT")
    )
    return F.coalesce(
        parsed_elements, size_error, elements(parse_members(text, key)[key])
    )


def has_inexact_number(text: Column) -> Column:
    """Check whether valid JSON text contains a number that would lose precision as a VARIANT."""
    return text.rlike(_UP_TO_INEXACT_NUMBER_PATTERN.replace(r"\G", r"\A"))


def escape_inexact_numbers(text: Column) -> Column:
    """Escape inexact numbers in valid JSON text as sentinel-prefixed strings, which `exact_text` restores."""
    return F.regexp_replace(text, _UP_TO_INEXACT_NUMBER_PATTERN, f'$1"{_MARKER}$2"')


def exact_text(value: Column) -> Column:
    """Serialize a value parsed from `escape_inexact_numbers` output to JSON, restoring the original numbers."""
    return F.regexp_replace(F.to_json(value), f'"{_MARKER}([^"]++)"', "$1")


def drop_members(text: Column, keys: Sequence[str]) -> Column:
    """Drop top-level keys from a JSON object string, preserving other values exactly. Return null for non-objects."""
    remaining = F.map_filter(
        get_all_members(F.parse_json(escape_inexact_numbers(text))),
        lambda key, _: ~key.isin(list(keys)),
    )
    return F.when(
        parse_members(text).isNotNull(), exact_text(F.to_variant_object(remaining))
    )


def members(value: Column, *keys: str) -> Column:
    """Extract the given keys, matched exactly, into a struct. Return null if `value` is not a JSON object."""
    return F.try_variant_get(value, "$", _variant_struct_ddl(keys))


def get_member(value: Column, key: str) -> Column:
    """Return the value for `key`, or null if the key is missing or `value` is not a JSON object."""
    return (
        F.try_variant_get(value, f"$.{key}", "variant")
        if key.isidentifier()
        else members(value, key).getField(key)
    )


def get_all_members(value: Column) -> Column:
    """Return all members of a JSON object as a map, or null if `value` is not an object."""
    return F.try_variant_get(value, "$", "map<string, variant>")


def elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null if `value` is not an array."""
    return F.try_variant_get(value, "$", "array<variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type name: null, boolean, number, string, array or object."""
    type_names = {
        "VOID": "null",
        "BOOL": "boolean",
        "STRI": "string",
        "ARRA": "array",
        "OBJE": "object",
    }
    type_by_prefix = F.map_from_arrays(
        F.lit(list(type_names)), F.lit(list(type_names.values()))
    )
    type_name = F.try_element_at(
        type_by_prefix, F.substring(F.schema_of_variant(value), 1, 4)
    )
    return F.when(value.isNotNull(), F.coalesce(type_name, F.lit("number")))


def as_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return _get_if_type(value, "STRING")


def as_boolean(value: Column) -> Column:
    """Return the value if it is a JSON boolean, otherwise null."""
    return _get_if_type(value, "BOOLEAN")


def as_integer(value: Column) -> Column:
    """Return the value if it is a 64-bit JSON integer with no decimal point or exponent, otherwise null."""
    return _get_if_type(value, "BIGINT")


def as_decimal(value: Column, decimal_type: DecimalType) -> Column:
    """Cast a JSON number to `decimal_type`, rounding half away from zero. Return null for non-numbers or overflow."""
    return F.to_json(value).try_cast(decimal_type)


def json_equals(left: Column, right: Column) -> Column:
    """Compare two variants serialized with `to_json` for null-safe JSON equality.

    Key order, whitespace and escapes are already canonical, so only numbers need normalizing (1200 vs. 1.2E3).
    """
    return F.when(left.eqNullSafe(right), True).otherwise(
        _tokenize_json(left).eqNullSafe(_tokenize_json(right))
    )


def _parse_object(text: Column, field_types: Mapping[str, str]) -> Column:
    """Parse exactly one JSON object, rejecting the trailing content that Spark's parser would ignore.

    The input is wrapped in a two-element array ending in a sentinel, so trailing content becomes an error. The
    input cannot close the array and inject another one, because the array's key is random.
    """
    fields_ddl = ", ".join(
        f"{quoted(key)}: {data_type}"
        for key, data_type in {**field_types, _MARKER: "boolean"}.items()
    )
    wrapped = F.concat(
        F.lit(f'{{"{_MARKER}":['), text, F.lit(f',{{"{_MARKER}":true}}]}}')
    )
    parsed = F.from_json(
        wrapped,
        f"{_MARKER} array<struct<{fields_ddl}>>, damage string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_object(document: Column) -> Column:
        values = document[_MARKER]
        is_valid = (
            document["damage"].isNull()
            & (F.array_size(values) == 2)
            & F.get(values, 1)[_MARKER]
        )
        return F.when(is_valid, F.get(values, 0))

    return bind_once(parsed, unwrap_object)


def _variant_struct_ddl(keys: Sequence[str]) -> str:
    return f"struct<{', '.join(f'{quoted(key)}: variant' for key in keys)}>"


def _get_if_type(value: Column, type_name: str) -> Column:
    return F.when(
        F.schema_of_variant(value) == type_name,
        F.try_variant_get(value, "$", type_name),
    )


def _tokenize_json(text: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(text, F.lit(_JSON_TOKEN_PATTERN), 0),
        lambda token: F.when(
            token.rlike(r"\A-?\d"), _normalize_number(token)
        ).otherwise(token),
    )


def _normalize_number(token: Column) -> Column:
    """Normalize a number to its sign, significant digits and decimal point position, so that equal numbers match."""
    mantissa = F.regexp_extract(token, r"[\d.]+", 0)
    digits = F.ltrim(F.replace(mantissa, F.lit(".")), F.lit("0"))
    exponent = F.coalesce(
        F.regexp_extract(token, r"[eE](.+)", 1).try_cast("int"), F.lit(0)
    )
    point_position = (
        F.length(digits)
        - F.length(F.split_part(mantissa, F.lit("."), F.lit(2)))
        + exponent
    )
    sign = F.when(token.startswith("-"), "-").otherwise("+")
    normalized = F.concat(
        sign, F.rtrim(digits, F.lit("0")), F.lit("e"), point_position.cast("string")
    )
    return F.when(digits == "", "0").otherwise(normalized)

"""Tests for schema mappers and for casting values to the mapped schema."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    TimestampNTZType,
)

from quayside import folded_names, mssql_mapper, oracle_mapper, text_mapper
from quayside.errors import MappingError, SchemaMismatchError
from quayside.functions.columns import elapsed
from quayside.functions.names import normalize_name, normalize_name_expr
from quayside.operators.conform import conform, fit_to_schema
from quayside.operators.mappers import (
    SourceType,
    resolve_decimal_type,
    with_source_type,
)
from tests.support.tables import dicts, frame, count_row_tuples

NORMALIZED_NAMES = {
    "FOO": "foo",
    "føø": "foo",
    "fææ": "faeae",
    "fåå": "faa",
    "BELØP_2": "belop_2",
    "_x": "_x",
}
INVALID_NAMES = [
    "ö",
    "a b",
    "a.b",
    "a$",
    "a#",
    "1a",
    "",
    "a\n",
    "a\N{COMBINING RING ABOVE}",
]


@pytest.mark.parametrize("name, folded", NORMALIZED_NAMES.items())
def test_normalizes_names_to_ascii(name, folded):
    assert normalize_name(name) == folded == normalize_name(folded)


@pytest.mark.parametrize("name", INVALID_NAMES)
def test_rejects_invalid_names(name):
    with pytest.raises(MappingError):
        normalize_name(name)


def test_normalize_name_expr_matches_normalize_name(spark):
    names_df = frame(spark, "name string", [*NORMALIZED_NAMES, *INVALID_NAMES])
    assert dict(
        names_df.select("name", normalize_name_expr(F.col("name"))).collect()
    ) == NORMALIZED_NAMES | dict.fromkeys(INVALID_NAMES)


def test_mapping_error_lists_all_invalid_and_colliding_columns(spark):
    with pytest.raises(MappingError, match="'ö'.*'a b'.*'får' and 'FAR'"):
        conform(
            frame(spark, "`ö` int, `a b` int, `får` int, FAR int, fine int", []),
            folded_names,
        )


@pytest.mark.parametrize(
    "shape, expected",
    [
        ((None, None), (38, 5)),
        ((0, -127), (38, 5)),
        ((126, -127), (38, 5)),
        ((0, 0), (38, 0)),
        ((10, 2), (10, 2)),
        ((3, -2), (10, 5)),
        ((2, 4), (4, 4)),
    ],
)
def test_default_precision_and_scale_preserve_integer_digits(shape, expected):
    assert resolve_decimal_type(*shape) == DecimalType(*expected)


@pytest.mark.parametrize(
    "read_as, metadata, expected",
    [
        (
            DecimalType(12, 2),
            {"jdbcClientType": "NUMBER", "scale": 2},
            DecimalType(12, 2),
        ),
        (
            DecimalType(38, 10),
            {"jdbcClientType": "NUMBER", "scale": 10},
            DecimalType(38, 10),
        ),
        (
            DecimalType(38, 10),
            {"jdbcClientType": "NUMBER", "scale": -127},
            DecimalType(38, 5),
        ),
        (
            DecimalType(38, 10),
            {"jdbcClientType": "NUMBER", "scale": 0},
            DecimalType(38, 5),
        ),
        (TimestampNTZType(), {"jdbcClientType": "DATE"}, TimestampNTZType()),
        (TimestampNTZType(), {"jdbcClientType": "TIMESTAMP"}, StringType()),
        (DoubleType(), {"jdbcClientType": "BINARY_DOUBLE"}, StringType()),
        (StringType(), {"jdbcClientType": "CHAR"}, StringType()),
        (BinaryType(), {"jdbcClientType": "RAW"}, StringType()),
        (LongType(), {}, DecimalType(19, 0)),
    ],
)
def test_oracle_mapper_uses_jdbc_metadata(read_as, metadata, expected):
    assert oracle_mapper(StructField("FØØ", read_as, False, metadata)) == StructField(
        "foo", expected, False
    )


def test_declared_source_type_takes_precedence_and_rounds_half_away_from_zero(spark):
    df = frame(
        spark, "x decimal(28,8)", [Decimal("0.000005"), Decimal("-0.000005"), None]
    )
    mapped_df = conform(
        df.select(with_source_type(F.col("x"), "X", SourceType("NUMBER"))),
        oracle_mapper,
    )
    assert mapped_df.dtypes == [("x", "decimal(38,5)")]
    assert set(count_row_tuples(mapped_df)) == {
        (Decimal("0.00001"),),
        (Decimal("-0.00001"),),
        (None,),
    }


def test_mssql_mapper_preserves_names_and_rejects_unmapped_types(spark):
    supported_df = frame(
        spark,
        "Id bigint, n int, ok boolean, at timestamp_ntz, `Full Name` string, sum decimal(9,3)",
        [],
    )
    expected_types = [
        "decimal(19,0)",
        "decimal(10,0)",
        "boolean",
        "timestamp_ntz",
        "string",
        "decimal(9,3)",
    ]
    assert conform(supported_df, mssql_mapper).dtypes == list(
        zip(supported_df.columns, expected_types)
    )
    with pytest.raises(MappingError, match="'due'.*'score'"):
        conform(frame(spark, "due date, id int, score double", []), mssql_mapper)


def test_text_mapper_formats_each_type_as_canonical_string(spark):
    cases = {
        "boolean": (True, "True"),
        "decimal(28,8)": (Decimal(0), "0.00000000"),
        "timestamp_ntz": (
            datetime(2024, 3, 31, 2, 30, 0, 120000),
            "2024-03-31 02:30:00.120000",
        ),
        "date": (date(2024, 2, 9), "2024-02-09"),
        "binary": (b"\x00\xff", "00FF"),
        "struct<a: int>": ({"a": None}, '{"a":null}'),
    }
    schema = ", ".join(f"c{index} {data_type}" for index, data_type in enumerate(cases))
    inputs, expected = zip(*cases.values())
    text_df = conform(
        frame(spark, schema, [inputs, (None,) * len(inputs)]), text_mapper
    )
    assert (
        set(count_row_tuples(text_df))
        == set(count_row_tuples(conform(text_df, text_mapper)))
        == {expected, (None,) * len(inputs)}
    )


def test_fit_to_schema_reorders_casts_adds_and_drops_columns(spark):
    df = frame(
        spark,
        "EXTRA int, `A.B` decimal(3,1), DOC string",
        [(1, Decimal("-2.5"), '{"k": 1}')],
    )
    conformed_df = fit_to_schema(df, "note string, doc variant, `a.b` int")
    assert dicts(conformed_df.withColumn("doc", F.to_json("doc"))) == [
        {"note": None, "doc": '{"k":1}', "a.b": -3}
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cast_overflow_raises_with_column_name(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(Exception, match="'amount' does not fit decimal"):
        fit_to_schema(
            frame(spark, "amount int", [1000]), "amount decimal(3,0)"
        ).collect()


def test_columns_differing_only_in_case_are_ambiguous(spark):
    with pytest.raises(SchemaMismatchError):
        fit_to_schema(frame(spark, "a int, A int", []), "a int")


@pytest.mark.parametrize(
    "declaration, complaint",
    [("varchar(2)", "does not fit"), ("string not null", "a null")],
)
def test_enforces_length_and_not_null_constraints(spark, declaration, complaint):
    assert dicts(fit_to_schema(frame(spark, "n int", [12]), f"n {declaration}")) == [
        {"n": "12"}
    ]
    with pytest.raises(Exception, match=complaint):
        fit_to_schema(frame(spark, "n int", [123, None]), f"n {declaration}").collect()


def test_elapsed_time_ignores_daylight_saving(spark):
    dst_df = frame(
        spark,
        "start timestamp_ntz, stop timestamp_ntz",
        [(datetime(2024, 3, 31), datetime(2024, 4, 1))],
    )
    assert (
        dst_df.select(
            elapsed(dst_df["start"], dst_df["stop"], timedelta(hours=1))
        ).first()[0]
        == 24
    )

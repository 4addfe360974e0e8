"""Tests for a single load run: the raw column, audit columns, user-defined stages and the load report."""

import json
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayside import Audit, oracle_mapper, run_load
from quayside.errors import SchemaMismatchError
from quayside.operators.audit import (
    AUDIT_COLUMNS,
    RAW,
    extract_raw_fields,
    add_audit_columns,
)
from quayside.operators.mappers import SourceType, with_source_type
from quayside.plans.load import transform_rows
from tests.support.tables import dicts, frame

AUDIT = Audit("env", "run", "job", "7", datetime(2024, 3, 31, 2, 30))


def test_default_load_passes_source_rows_to_sink_unchanged(spark):
    report = run_load(frame(spark, "n int", [1, 1]), dicts)
    assert (report.source, report.sink, report.columns) == ("DataFrame", "dicts", ["n"])
    assert report.result == [{"n": 1}, {"n": 1}] and report.start <= report.stop


def test_audit_appends_columns_and_sets_report_start_time(spark):
    report = run_load(frame(spark, "n int", [1]), dicts, audit=AUDIT)
    assert report.columns == ["n", *AUDIT_COLUMNS]
    assert list(report.result[0].values()) == [
        1,
        "env",
        "run",
        "job",
        "7",
        AUDIT.load_time,
    ]
    assert report.start == AUDIT.load_time


def test_raw_column_follows_data_columns_and_precedes_any_audit_columns(spark):
    df = frame(spark, "n int", [1])
    assert transform_rows(df, audit=AUDIT, raw=True).columns == [
        "n",
        RAW,
        *AUDIT_COLUMNS,
    ]
    assert transform_rows(df, raw=True).dtypes == [("n", "int"), (RAW, "variant")]
    assert transform_rows(df, audit=replace(AUDIT, prefix="x_"), raw=True).columns[
        1:3
    ] == ["x_raw", "x_source_env"]


def test_raw_column_has_mapped_names_and_unconverted_values(spark):
    schema = "x decimal(28,8), AT timestamp_ntz, N int, T string"
    df = frame(spark, schema, [(Decimal("1.2345678"), datetime(2024, 1, 2), 5, None)])
    annotated_df = df.select(
        with_source_type(F.col("x"), "BELØP", SourceType("NUMBER")), "AT", "N", "T"
    )
    amount, raw_json = (
        transform_rows(annotated_df, mapper=oracle_mapper, raw=True)
        .select("belop", F.to_json(RAW))
        .first()
    )
    assert amount == Decimal("1.23457")
    assert json.loads(raw_json) == {
        "belop": "1.23456780",
        "at": "2024-01-02 00:00:00",
        "n": 5,
        "t": None,
    }


@pytest.mark.parametrize("as_variant", [True, False])
def test_raw_fields_match_for_variant_and_string_formats(spark, as_variant):
    df = transform_rows(
        frame(spark, "n int, t string", [(1, None)]),
        raw=True,
        raw_as_variant=as_variant,
    )
    assert (
        df.select(F.to_json(extract_raw_fields(df, "n", "t"))).first()[0]
        == '{"n":1,"t":null}'
    )


def test_raw_column_preserves_nested_values(spark):
    row = {"tags": ["a"], "sizes": {"w": 1}, "owner": {"name": None}}
    df = frame(
        spark,
        "tags array<string>, sizes map<string, int>, owner struct<name: string>",
        [(*row.values(),)],
    )
    assert (
        json.loads(transform_rows(df, raw=True).select(F.to_json(RAW)).first()[0])
        == row
    )


def test_audit_values_can_come_from_source_columns(spark):
    audited_df = add_audit_columns(
        frame(spark, "n int, view string", [(1, "rooms")]), AUDIT, job_name="view"
    )
    assert (
        audited_df.columns == ["n", *AUDIT_COLUMNS]
        and audited_df.first()["_load__job_name"] == "rooms"
    )


def test_existing_audit_column_raises_schema_mismatch(spark):
    with pytest.raises(SchemaMismatchError, match="_load__run_id"):
        add_audit_columns(frame(spark, "_LOAD__RUN_ID string", []), AUDIT)


def test_watermarks_are_recomputed_per_run_and_passed_to_source(spark):
    watermarks = iter([1, 2])

    def above(watermark):
        return frame(spark, "n int", [1, 2, 3]).filter(F.col("n") > watermark)

    reports = [
        run_load(above, lambda df: df.count(), marks=lambda: next(watermarks))
        for _ in range(2)
    ]
    assert [(report.source, report.result) for report in reports] == [
        ("above", 2),
        ("above", 1),
    ]

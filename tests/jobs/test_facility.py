"""Test the facility jobs against a plain Python reference implementation that parses each response."""

import json
import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from quayside.jobs.facility import loads, structure
from tests.support.plain_parsers import (
    get_typed_field,
    read_parsed_responses,
    parse_time,
)
from tests.support.tables import assert_same_rows, canonical_json, dicts, write_tables

JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    str: "string",
    list: "array",
    dict: "object",
}


def select_fields(row, *names):
    return {name: row[name] for name in names}


def flatten_records(responses):
    """Return one dict per record, combining the response columns with the fields that the jobs extract."""
    return [
        response
        | {
            "record_no": record_no,
            "record": record,
            "raw": canonical_json(record),
            "record_id": get_typed_field(record, "Id", int),
            "building": get_typed_field(record, "Building", str),
        }
        for response in responses
        for record_no, record in enumerate(response["records"] or [], start=1)
    ]


def verdict(response):
    envelope = response["envelope"]
    records = response["records"]
    if records is not None:
        declared_count = get_typed_field(envelope, "TotalNumberOfRecords", int)
        result = (
            "ok" if declared_count in (None, len(records)) else "miscount",
            None,
            len(records),
            declared_count,
        )
    elif not isinstance(envelope, dict):
        result = "bad_body", None, None, None
    elif envelope.get("Success") is not True:
        result = "refused", get_typed_field(envelope, "Message", str), None, None
    else:
        result = "bad_table", None, None, None
    return dict(zip(("outcome", "message", "n_records", "n_announced"), result))


def test_scan_classifies_every_response(spark, data_dir):
    expected = [
        select_fields(row, "response_id", "view_name") | verdict(row)
        for row in read_parsed_responses(data_dir)
    ]
    assert_same_rows(dicts(loads.scan_json_view(spark, data_dir)), expected)


def test_explode_returns_one_record_per_array_element(spark, data_dir):
    expected = [
        select_fields(row, "response_id", "record_no")
        | {
            "json_type": JSON_TYPES.get(type(row["record"]), "number"),
            "record_id": row["record_id"],
        }
        | {"n_keys": len(row["record"]) if isinstance(row["record"], dict) else None}
        for row in flatten_records(read_parsed_responses(data_dir))
    ]
    assert_same_rows(dicts(loads.explode_json_records(spark, data_dir)), expected)


def test_history_load_appends_valid_records_and_logs_failed_responses(
    spark, data_dir, database
):
    responses = read_parsed_responses(data_dir)
    expected = [
        select_fields(row, "response_id", "record_no", "raw", "record_id", "building")
        | {"_load__job_name": row["view_name"], "_load__load_time": row["fetched_at"]}
        for row in flatten_records(responses)
    ]
    assert_same_rows(
        dicts(loads.facility_view_load(spark, data_dir, database)), expected
    )
    columns = ("response_id", "outcome", "message")
    failures = [
        select_fields(row | verdict(row), *columns)
        for row in responses
        if row["records"] is None
    ]
    assert_same_rows(
        dicts(spark.table(f"{database}.facility_history__failed").select(*columns)),
        failures,
    )


def test_snapshot_contains_latest_successful_response_per_view(spark, data_dir):
    successful = (
        row for row in read_parsed_responses(data_dir) if row["records"] is not None
    )
    latest_by_view = {(row["site_id"], row["view_name"]): row for row in successful}
    columns = (
        "site_id",
        "view_name",
        "response_id",
        "record_no",
        "raw",
        "record_id",
        "building",
    )
    expected = [
        select_fields(row, *columns) for row in flatten_records(latest_by_view.values())
    ]
    assert_same_rows(dicts(loads.facility_view_snapshot(spark, data_dir)), expected)


def test_work_order_json_round_trips_through_csv(spark, data_dir):
    expected = [
        select_fields(row, "response_id", "raw", "record_id")
        | {"order_text": get_typed_field(row["record"], "Text", str)}
        for row in flatten_records(read_parsed_responses(data_dir))
        if row["view_name"] == "work_orders"
    ]
    assert_same_rows(dicts(loads.facility_view_to_csv(spark, data_dir)), expected)


def test_stream_keeps_latest_version_of_each_record(spark, data_dir):
    versions_by_key = defaultdict(list)
    for row in flatten_records(read_parsed_responses(data_dir)):
        if row["record_id"] is not None:
            versions_by_key[row["site_id"], row["view_name"], row["record_id"]].append(
                row
            )
    expected = [
        select_fields(
            rows[-1],
            "site_id",
            "view_name",
            "record_id",
            "response_id",
            "raw",
            "building",
        )
        | {"first_seen": rows[0]["fetched_at"], "last_seen": rows[-1]["fetched_at"]}
        | {"n_responses": len({row["response_id"] for row in rows})}
        for rows in versions_by_key.values()
    ]
    assert_same_rows(dicts(loads.stream_facility_records(spark, data_dir)), expected)


def test_profile_counts_keys_by_type(spark, data_dir):
    objects = [
        row
        for row in flatten_records(read_parsed_responses(data_dir))
        if isinstance(row["record"], dict)
    ]
    view_counts = Counter(row["view_name"] for row in objects)
    fetch_times = defaultdict(list)
    for row in objects:
        for key, value in row["record"].items():
            fetch_times[
                row["view_name"], key, JSON_TYPES.get(type(value), "number")
            ].append(row["fetched_at"])
    expected = [
        {
            "view_name": view,
            "field_name": key,
            "json_type": json_type,
            "n_records": len(timestamps),
        }
        | {
            "view_records": view_counts[view],
            "first_seen": min(timestamps),
            "last_seen": max(timestamps),
        }
        for (view, key, json_type), timestamps in fetch_times.items()
    ]
    assert_same_rows(dicts(structure.facility_field_profile(spark, data_dir)), expected)


def expected_changes(data_dir):
    snapshots, expected = defaultdict(dict), []
    for response in (
        row for row in read_parsed_responses(data_dir) if row["records"] is not None
    ):
        view_key = response["site_id"], response["view_name"]
        old = snapshots[view_key]
        new = snapshots[view_key] = {
            row["record_id"]: row["raw"][1] for row in flatten_records([response])
        }
        for record_id in (old.keys() | new.keys()) - {None}:
            row = select_fields(response, "site_id", "view_name", "response_id") | {
                "record_id": record_id
            }
            if record_id not in old or record_id not in new:
                expected.append(
                    row
                    | {
                        "change_kind": "insert" if record_id in new else "delete",
                        "changed_keys": None,
                    }
                )
            elif changed_keys := {
                key for key, _ in set(old[record_id]) ^ set(new[record_id])
            }:
                expected.append(
                    row
                    | {
                        "change_kind": "update",
                        "changed_keys": ",".join(sorted(changed_keys)),
                    }
                )
    return expected


def test_detects_changes_between_consecutive_snapshots(spark, data_dir):
    assert_same_rows(
        dicts(structure.facility_snapshot_changes(spark, data_dir)),
        expected_changes(data_dir),
    )


def test_detects_same_changes_when_skewed_views_are_split(
    spark, awkward_dir, small_groups_are_hot
):
    assert_same_rows(
        dicts(structure.facility_snapshot_changes(spark, awkward_dir)),
        expected_changes(awkward_dir),
    )


def test_lease_fields_are_cast_and_invalid_values_become_null(spark, data_dir):
    def parse_amount(value):
        if type(value) not in (int, Decimal) or abs(value) >= Decimal(
            "9999999999999999.995"
        ):
            return None
        return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)

    def parse_lease(lease):
        rent = lease.get("AnnualRent")
        charges = get_typed_field(lease, "Charges", list) or []
        is_numeric_string = isinstance(rent, str) and re.fullmatch(
            r"-?\d+(\.\d+)?", rent, re.ASCII
        )
        valid_from = parse_time(lease.get("ValidFrom"), "%Y-%m-%d")
        return {
            "lease_id": get_typed_field(lease, "Id", int),
            "cost_centre": get_typed_field(lease, "CostCentre", str),
            "landlord": get_typed_field(lease.get("Landlord"), "Name", str),
            "annual_rent": parse_amount(Decimal(rent) if is_numeric_string else rent),
            "valid_from": valid_from and valid_from.date(),
            "is_active": get_typed_field(lease, "Active", bool),
            "n_charges": len(charges),
            "charges": sum(
                parse_amount(charge.get("Amount")) or 0
                for charge in charges
                if isinstance(charge, dict)
            ),
        }

    expected = [
        select_fields(row, "response_id", "record_no") | parse_lease(row["record"])
        for row in flatten_records(read_parsed_responses(data_dir))
        if row["view_name"] == "leases" and isinstance(row["record"], dict)
    ]
    assert_same_rows(dicts(structure.facility_leases_typed(spark, data_dir)), expected)


def test_schema_inference_preserves_all_records_and_values(spark, data_dir):
    records = flatten_records(read_parsed_responses(data_dir))
    view_counts = Counter(row["view_name"] for row in records)
    non_null_counts = Counter(
        (row["view_name"], key)
        for row in records
        if isinstance(row["record"], dict)
        for key, value in row["record"].items()
        if value is not None
    )
    expected = [
        {
            "view_name": view,
            "json_key": key,
            "n_values": n_values,
            "n_rows": view_counts[view],
        }
        for (view, key), n_values in non_null_counts.items()
    ]
    summary_df = structure.facility_auto_tables(spark, data_dir)
    assert_same_rows(
        dicts(summary_df.select("view_name", "json_key", "n_values", "n_rows")),
        expected,
    )


def test_numbers_beyond_double_precision_are_preserved_and_compared_exactly(
    spark, tmp_path
):
    records = [
        f'{{"Id":1,"long":{"1234567890" * 4}{digit},"huge":[1e400],"text":"1e5 \\"2e3"}}'
        for digit in (1, 2)
    ]
    responses = [
        {
            "response_id": index,
            "site_id": 1,
            "view_name": "work_orders",
            "fetched_at": datetime(2024, 1, 1 + index),
        }
        | {
            "body": json.dumps(
                {"Success": True, "DataTable": f'{{"table":[{record}]}}'}
            )
        }
        for index, record in enumerate(records)
    ]
    data_dir = write_tables(tmp_path, view_responses=responses)
    expected = [{"raw": record} for record in records]
    for job in (loads.facility_view_load, loads.facility_view_to_csv):
        assert_same_rows(dicts(job(spark, data_dir).select("raw")), expected)
    for job in (loads.facility_view_snapshot, loads.stream_facility_records):
        assert_same_rows(dicts(job(spark, data_dir).select("raw")), expected[1:])
    changes_df = structure.facility_snapshot_changes(spark, data_dir).select(
        "change_kind", "changed_keys"
    )
    assert dict(changes_df.collect()) == {"insert": None, "update": "long"}

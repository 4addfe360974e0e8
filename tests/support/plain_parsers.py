"""Simple whole-file reference parsers used to verify the distributed readers."""

import json
import re
from datetime import datetime
from decimal import Decimal

from tests.support.tables import read_rows

PAYMENT_FIELD_NAMES = [
    "payment_ref",
    "invoice_no",
    "paid_at",
    "amount",
    "is_reversal",
    "note",
]


def parse_csv(text):
    """Parse RFC 4180 text into records, character by character. Return None if the quoting is malformed."""
    text = text.removeprefix("\ufeff")
    records = []
    record = []
    field = ""
    state = "start"
    for position, char in enumerate(text + "\n"):
        if state == "quoted":
            state, field = ("closed", field) if char == '"' else (state, field + char)
        elif char == '"' and state != "plain":
            state, field = "quoted", field + '"' * (state == "closed")
        elif char == "\r" and text[position + 1 : position + 2] == "\n":
            continue
        elif char in ",\n":
            if char == "," or record or state != "start":
                record.append(field)
            if char == "\n" and record:
                records.append(record)
                record = []
            field, state = "", "start"
        elif char in '"\r' or state == "closed":
            return None
        else:
            field, state = field + char, "plain"
    return None if state == "quoted" else records


def parse_money(text):
    return (
        Decimal(text)
        if isinstance(text, str) and re.fullmatch(r"-?\d{1,16}(\.\d{1,2})?", text, re.A)
        else None
    )


def parse_time(text, pattern="%Y-%m-%d %H:%M:%S"):
    try:
        timestamp = datetime.strptime(text, pattern)
    except (TypeError, ValueError):
        return None
    return (
        timestamp
        if timestamp.isoformat(" ").startswith(text) and len(text) >= 10
        else None
    )


def parse_json(text):
    """Parse JSON, reading floats as Decimal to preserve precision. Return None if the text is invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_float=Decimal, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None


def get_typed_field(obj, key, expected_type, bits=64):
    """Return a JSON object's field if it has exactly the expected type (and fits in `bits`, for ints), else None."""
    value = obj.get(key) if isinstance(obj, dict) else None
    is_valid = type(value) is expected_type and (
        expected_type is not int or -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
    )
    return value if is_valid else None


def validate_payment_file(content):
    """Return a payment file's valid records as dicts and its rejects as (record_no, reason, bad_value) tuples."""
    records = parse_csv(content or "")
    if records is None:
        return [], [(0, "bad_csv", None)]
    header = [name.lower() for name in records[0]] if records else []
    parsers = {
        "paid_at": parse_time,
        "amount": parse_money,
        "is_reversal": lambda text: {"true": True, "false": False}.get(text.lower()),
    }
    valid_records, rejects = [], []
    for record_no, record in enumerate(records[1:], start=1):
        if len(record) != len(header):
            rejects.append((record_no, "ragged", None))
            continue
        raw_values = {
            name: record[header.index(name)] or None if name in header else None
            for name in PAYMENT_FIELD_NAMES
        }
        parsed_values = {
            name: parse(raw_values[name])
            for name, parse in parsers.items()
            if raw_values[name]
        }
        if invalid_fields := [
            name for name, value in parsed_values.items() if value is None
        ]:
            rejects.append(
                (record_no, invalid_fields[0], raw_values[invalid_fields[0]])
            )
        else:
            valid_records.append(raw_values | parsed_values)
    return valid_records, rejects


def validate_export(task, chunks):
    """Return (outcome, n_bytes, data records) for one export. `chunks` maps (task_id, chunk_id) to bytes."""
    if task["task_state"] != "COMPLETE":
        return "not_complete", None, None
    if task["header_names"] is None or task["data_types"] is None:
        return "no_metadata", None, None
    try:
        data = b"".join(
            chunks[task["task_id"], chunk_id] for chunk_id in task["chunk_ids"] or ["0"]
        )
        records = parse_csv(data.decode())
    except KeyError:
        return "missing_chunk", None, None
    except UnicodeDecodeError:
        return "bad_encoding", len(data), None
    if records is None:
        return "bad_csv", len(data), None
    if any(len(record) != len(task["header_names"]) for record in records[1:]):
        return "wrong_width", len(data), None
    return "ok", len(data), records[1:]


def read_stored_chunks(data_dir):
    return {
        (row["task_id"], row["chunk_id"]): row["content"]
        for row in read_rows(data_dir, "export_chunks")
    }


def read_validated_exports(data_dir):
    """Return every export task with its outcome, n_bytes and records."""
    chunks = read_stored_chunks(data_dir)
    return [
        task
        | dict(zip(("outcome", "n_bytes", "records"), validate_export(task, chunks)))
        for task in read_rows(data_dir, "export_tasks")
    ]


def read_parsed_responses(data_dir):
    """Return all responses in fetch order, each with its parsed envelope and, if successful, its records."""
    responses = read_rows(data_dir, "view_responses")
    for response in responses:
        envelope = response["envelope"] = parse_json(response["body"])
        table = get_typed_field(
            parse_json(get_typed_field(envelope, "DataTable", str)), "table", list
        )
        response["records"] = (
            table if get_typed_field(envelope, "Success", bool) else None
        )
    return sorted(
        responses,
        key=lambda response: (response["fetched_at"], response["response_id"]),
    )

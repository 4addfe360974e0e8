"""Test jobs whose expected results are easier to express in plain Python than in SQL."""

import csv
import io
from collections import Counter
from datetime import datetime
from decimal import Decimal

from quayside.jobs.invoices.history_upkeep import history_erasure
from quayside.jobs.journals.deliveries import csv_delivery_with_manifest
from quayside.jobs.ledger import checks
from quayside.jobs.planning.loads import plan_export_load
from tests.support.plain_parsers import get_typed_field, parse_json
from tests.support.tables import (
    assert_same_rows,
    canonical_json,
    dicts,
    read_rows,
    count_row_tuples,
    write_tables,
)


def test_erasure_removes_only_specified_fields_of_deleted_invoices(spark, data_dir):
    active_ids = {row["invoice_id"] for row in read_rows(data_dir, "invoices")}
    result_df = history_erasure(spark, data_dir)

    def apply_erasure(row):
        payload, row["is_erased"] = (
            parse_json(row["_load__raw"]),
            row["invoice_id"] not in active_ids,
        )
        if row["is_erased"]:
            erased_fields = ("invoice_no", "supplier_id", "cost_centre")
            payload = (
                {
                    key: value
                    for key, value in payload.items()
                    if key not in erased_fields
                }
                if isinstance(payload, dict)
                else None
            )
            row |= {
                "invoice_no": None,
                "supplier_id": None,
                "_load__raw": canonical_json(payload),
            }
        row["raw_cost_centre"] = get_typed_field(payload, "cost_centre", str)
        return {name: row[name] for name in result_df.columns}

    actual = [
        (
            row | {"_load__raw": canonical_json(parse_json(row["_load__raw"]))}
            if row["is_erased"]
            else row
        )
        for row in dicts(result_df)
    ]
    assert_same_rows(
        actual, [apply_erasure(row) for row in read_rows(data_dir, "invoice_history")]
    )


def test_csv_delivery_matches_python_csv_writer_and_manifest_matches_files(
    spark, data_dir, database, tmp_path
):
    def encode_record_as_hex(row, encoding, **options):
        buffer = io.StringIO()
        csv.writer(buffer, **options).writerow(
            [row[name] for name in ("journal_id", "origin", "title", "control_total")]
        )
        return buffer.getvalue().encode(encoding, "replace").hex().upper()

    receivers = {
        "quoted": {"encoding": "utf-16le", "quoting": csv.QUOTE_NONNUMERIC},
        "escaped": {
            "encoding": "latin-1",
            "quoting": csv.QUOTE_NONE,
            "escapechar": "\\",
        }
        | {"delimiter": "\t", "lineterminator": "\n"},
    }
    journals = read_rows(data_dir, "ledger_journals")
    actual = dicts(
        csv_delivery_with_manifest(
            spark, data_dir, database, str(tmp_path), max_file_bytes=9000
        )
    )
    assert Counter(
        (row["receiver"], row["journal_id"], row["record_hex"]) for row in actual
    ) == Counter(
        (name, row["journal_id"], encode_record_as_hex(row, **options))
        for row in journals
        for name, options in receivers.items()
    )
    n_records = Counter((row["receiver"], row["file_no"]) for row in actual)
    expected_entries = {
        (name, file_no, n_records[name, file_no], path.stat().st_size)
        for name in receivers
        for file_no, path in enumerate(sorted((tmp_path / name).glob("part-*")))
    }
    manifest_df = spark.table(f"{database}.journal_manifest")
    assert (
        set(
            count_row_tuples(
                manifest_df.select("receiver", "file_no", "n_rows", "size_bytes")
            )
        )
        == expected_entries
    )
    assert {
        (row["receiver"], row["file_no"], row["file_rows"], row["file_bytes"])
        for row in actual
    } <= expected_entries


def test_changed_debit_marks_only_its_period_as_stale(spark, tmp_path):
    defaults = {"revision": 1, "ledger_code": "L", "debit": Decimal("1.000004")}
    lines = [{"line_id": n, "period_name": f"P{n % 3}", **defaults} for n in range(9)]
    replica = [
        line | {"debit": Decimal("1.00001" if line["line_id"] == 4 else "1")}
        for line in lines
    ]
    stale_df = checks.ledger_stale_periods(
        spark, write_tables(tmp_path, ledger_lines=lines, ledger_replica=replica)
    )
    assert count_row_tuples(stale_df) == {("L", "P1", 3, 3, "changed"): 1}


def test_lookback_tradeoff_accounts_for_every_missed_row(spark, awkward_dir):
    totals_df = (
        checks.lookback_tradeoff(spark, awkward_dir)
        .groupBy("lookback_days")
        .sum("n_caught", "n_still_missed")
    )
    n_missed = checks.ledger_missed_rows(spark, awkward_dir).count()
    assert {caught + missed for _, caught, missed in totals_df.collect()} == {n_missed}


def test_budget_history_preserves_all_columns_across_export_schemas(
    spark, tmp_path, database
):
    headers = [["Account", "Unit.Code"], ["account", "task_id"]]
    tasks = [
        {
            "task_id": n,
            "export_name": "budget",
            "requested_at": datetime(2024, 1, 1),
            "task_state": "COMPLETE",
        }
        | {"header_names": names, "data_types": ["TEXT"] * 2}
        for n, names in enumerate(headers)
    ]
    chunks = [
        {"task_id": n, "chunk_id": "0", "content": f"h,h\na{n},b{n}".encode()}
        for n in range(2)
    ]
    plan_export_load(
        spark,
        write_tables(tmp_path, export_tasks=tasks, export_chunks=chunks),
        database,
    )
    stored_df = spark.sql(
        f"SELECT Account, `Unit.Code`, `account (2)`, `task_id (2)` FROM {database}.budget_history"
    )
    assert set(count_row_tuples(stored_df)) == {
        ("a0", "b0", None, None),
        (None, None, "a1", "b1"),
    }

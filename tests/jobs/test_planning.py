"""Test the planning jobs against exports reassembled and parsed in plain Python."""

import hashlib
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, localcontext

from quayside.jobs.planning import loads, reports
from tests.support.plain_parsers import (
    read_validated_exports,
    parse_money,
    parse_time,
    read_stored_chunks,
)
from tests.support.tables import assert_same_rows, dicts, read_rows, run_sql

BUDGET_FIELDS = {
    "cost_centre": "Cost Centre",
    "account": "Account",
    "period_name": "Period",
    "amount": "Beløp",
}


def sound(data_dir, export_name):
    return [
        task
        for task in read_validated_exports(data_dir)
        if (task["outcome"], task["export_name"]) == ("ok", export_name)
    ]


def fields(task, record, field_mapping, absent=None):
    header = task["header_names"]
    return {
        alias: record[header.index(name)] if name in header else absent
        for alias, name in field_mapping.items()
    }


def expected_current_budget(data_dir):
    sorted_tasks = sorted(
        sound(data_dir, "budget"),
        key=lambda task: (task["requested_at"], task["task_id"]),
    )
    return [
        {
            "model_id": task["model_id"],
            "task_id": task["task_id"],
            **fields(task, record, BUDGET_FIELDS),
        }
        for task in {task["model_id"]: task for task in sorted_tasks}.values()
        for record in task["records"]
    ]


def test_audit_reports_first_error_per_export(spark, data_dir):
    expected = [
        {name: task[name] for name in ("task_id", "outcome", "n_bytes")}
        | {"n_records": len(task["records"]) if task["outcome"] == "ok" else None}
        for task in read_validated_exports(data_dir)
    ]
    assert_same_rows(dicts(loads.plan_export_audit(spark, data_dir)), expected)


def test_scan_returns_position_and_name_of_every_field(spark, data_dir):
    expected = [
        {
            "task_id": task["task_id"],
            "record_no": record_no,
            "field_no": index + 1,
            "field_name": task["header_names"][index],
            "declared_type": dict(enumerate(task["data_types"])).get(index),
            "field_value": value,
        }
        for task in read_validated_exports(data_dir)
        for record_no, record in enumerate(task["records"] or [], start=1)
        for index, value in enumerate(record)
    ]
    assert_same_rows(dicts(loads.scan_chunked_csv_export(spark, data_dir)), expected)


def test_history_contains_all_valid_budget_exports(spark, data_dir):
    field_mapping = BUDGET_FIELDS | {"locked": "Locked?", "remark": "Comment"}
    expected = [
        {
            "task_id": task["task_id"],
            **fields(task, record, field_mapping),
            "_load__load_time": task["requested_at"],
        }
        for task in sound(data_dir, "budget")
        for record in task["records"]
    ]
    assert_same_rows(dicts(loads.plan_export_load(spark, data_dir)), expected)


def test_history_preserves_column_names_and_records_rejected_exports(
    spark, awkward_dir, database
):
    loads.plan_export_load(spark, awkward_dir, database)
    stored_df = spark.table(f"{database}.budget_history__transient")
    assert stored_df.dtypes[1:7] == [
        (name, "string") for name in [*BUDGET_FIELDS.values(), "Locked?", "Comment"]
    ]
    expected = [
        {"task_id": task["task_id"], "reason": task["outcome"]}
        for task in read_validated_exports(awkward_dir)
        if task["export_name"] == "budget" and task["outcome"] != "ok"
    ]
    assert_same_rows(
        dicts(
            spark.table(f"{database}.budget_history__rejected").select(
                "task_id", "reason"
            )
        ),
        expected,
    )


def test_snapshot_contains_latest_valid_budget_per_model(spark, data_dir):
    assert_same_rows(
        dicts(loads.plan_export_snapshot(spark, data_dir)),
        expected_current_budget(data_dir),
    )


def test_staffing_export_round_trips_through_csv(spark, data_dir):
    field_mapping = {
        "cost_centre": "Cost Centre",
        "role_grade": "Role, grade",
        "work_years": "Årsverk",
    }
    expected = [
        {
            "task_id": task["task_id"],
            **fields(
                task, record, field_mapping | {"start_date": "Start date"}, absent=""
            ),
        }
        for task in sound(data_dir, "staffing")
        for record in task["records"]
    ]
    assert_same_rows(dicts(loads.plan_export_to_csv(spark, data_dir)), expected)


def test_type_check_counts_declared_type_mismatches(spark, data_dir):
    validators = {
        "NUMBER": lambda text: re.fullmatch(
            r"-?\d+(\.\d+)?([eE][-+]?\d+)?", text, re.ASCII
        ),
        "BOOLEAN": lambda text: text.lower() in ("true", "false"),
        "DATE": lambda text: parse_time(text, "%Y-%m-%d"),
    }
    columns = defaultdict(list)
    for task in read_validated_exports(data_dir):
        for record in task["records"] or []:
            for name, data_type, text in zip(
                task["header_names"], task["data_types"] + [None] * len(record), record
            ):
                columns[task["export_name"], name, data_type].append(
                    (task["task_id"], text)
                )
    expected = []
    for (export_name, name, data_type), cells in columns.items():
        mismatch_task_ids = [
            task_id
            for task_id, text in cells
            if text and not validators.get(data_type, bool)(text)
        ]
        expected.append(
            {
                "export_name": export_name,
                "field_name": name,
                "declared_type": data_type,
                "n_values": len(cells),
            }
            | {
                "n_empty": sum(not text for _, text in cells),
                "n_misfits": len(mismatch_task_ids),
            }
            | {"misfit_task_id": max(mismatch_task_ids, default=None)}
        )
    assert_same_rows(dicts(reports.plan_export_type_check(spark, data_dir)), expected)


def test_forecast_unpivots_to_one_row_per_record_and_month(spark, data_dir):
    def parse_amount(text):
        is_number = re.fullmatch(r"-?\d{1,20}(\.\d+)?", text, re.ASCII)
        with localcontext(prec=100):
            return (
                Decimal(text).quantize(Decimal("0.00001"), ROUND_HALF_UP)
                if is_number
                else None
            )

    expected = [
        {"task_id": task["task_id"]}
        | fields(task, record, {"cost_centre": "Cost Centre", "account": "Account"})
        | {"period_name": name, "amount_text": text, "amount": parse_amount(text)}
        for task in sound(data_dir, "forecast")
        for record in task["records"]
        for name, text in zip(task["header_names"], record)
        if re.fullmatch(r"\d{4}-\d\d", name or "", re.ASCII)
    ]
    assert_same_rows(dicts(reports.plan_forecast_unpivot(spark, data_dir)), expected)


def test_budget_vs_actual_uses_latest_ledger_line_revisions(spark, data_dir):
    actuals_sql = """
        SELECT account_code, period_name, sum(coalesce(debit, 0) - coalesce(credit, 0)) AS actual
        FROM (SELECT * FROM ledger_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY revision DESC) = 1)
        JOIN ledger_accounts USING (account_id) GROUP BY ALL"""
    totals = defaultdict(lambda: {"budget": 0, "actual": 0})
    with localcontext(prec=100):
        for row in run_sql(data_dir, actuals_sql).to_pylist():
            totals[row["account_code"], row["period_name"]]["actual"] = row["actual"]
        for row in expected_current_budget(data_dir):
            if (amount := parse_money(row["amount"])) is not None:
                totals[row["account"], row["period_name"]]["budget"] += amount
        expected = [
            {
                "account_code": code,
                "period_name": period,
                **amounts,
                "difference": amounts["actual"] - amounts["budget"],
            }
            for (code, period), amounts in totals.items()
            if code and period
        ]
    assert_same_rows(dicts(reports.budget_vs_actual(spark, data_dir)), expected)


def test_stream_assembles_all_complete_exports(spark, data_dir):
    chunks = read_stored_chunks(data_dir)
    expected = []
    for task in read_rows(data_dir, "export_tasks"):
        parts = [
            chunks.get((task["task_id"], chunk_id))
            for chunk_id in task["chunk_ids"] or ["0"]
        ]
        if task["task_state"] == "COMPLETE" and None not in parts:
            file_stats = {
                "n_bytes": sum(map(len, parts)),
                "sha256": hashlib.sha256(b"".join(parts)).hexdigest(),
            }
            expected.append(
                {"task_id": task["task_id"], "n_chunks": len(parts), **file_stats}
            )
    assert_same_rows(dicts(loads.stream_export_assembly(spark, data_dir)), expected)

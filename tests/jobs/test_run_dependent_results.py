"""Test jobs whose output is partly nondeterministic or cannot be expressed in SQL."""

from collections import defaultdict
from datetime import datetime

from quayside.jobs.invoices.history_upkeep import history_raw_replay
from quayside.jobs.ledger.deliveries import write_bounded_files
from quayside.jobs.ledger.refreshes import load_file_stats
from quayside.jobs.ledger.streams import stream_ledger_append
from quayside.jobs.operations.nightly import nightly_load_batch
from quayside.jobs.warehouse import read_source
from quayside.operators.audit import AUDIT_COLUMNS
from tests.support.plain_parsers import get_typed_field, parse_json, parse_money
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    dicts,
    read_rows,
    values,
)


def test_size_bounded_files_contain_all_rows(spark, data_dir, tmp_path):
    max_bytes, output_dir = 50_000, tmp_path / "parts"
    result_df = write_bounded_files(spark, data_dir, str(output_dir), max_bytes)
    expected_sql = "SELECT line_id, revision, debit, nullif(description, '') AS description FROM ledger_lines"
    assert_matches_sql(result_df.drop("file_no", "file_bytes"), data_dir, expected_sql)
    sizes = [path.stat().st_size for path in sorted(output_dir.glob("part-*"))]
    if reported_sizes := sorted(
        result_df.select("file_no", "file_bytes").distinct().collect()
    ):
        assert (
            reported_sizes == list(enumerate(sizes))
            and sum(sizes) / len(sizes) >= max_bytes / 4
        )
    else:
        assert len(sizes) == 1


def test_file_stats_match_load_totals(spark, data_dir):
    n_lines = len(read_rows(data_dir, "ledger_lines"))
    files_by_load = defaultdict(list)
    for file in load_file_stats(spark, data_dir).collect():
        files_by_load[file.load_name].append(file)
    for name, n_rows in (("full", n_lines), ("empty", 0)):
        files = sorted(files_by_load[name])
        assert [file.file_no for file in files] == list(
            range(len(files) if n_rows else 1)
        )
        assert sum(file.n_rows for file in files) == n_rows
        for file in files:
            assert file.load_rows == n_rows and file.started_at <= file.stopped_at
            assert (file.n_rows > 0) == (file.size_bytes > 0) == (n_rows > 0)


def test_stream_appends_each_row_exactly_once_with_batch_metadata(spark, data_dir):
    history_df = stream_ledger_append(spark, data_dir)
    expected_sql = """
        SELECT line_id, revision, account_id, description, updated_at, round(debit, 5) AS debit,
               round(credit, 5) AS credit, 'prod' AS _load__source_env, 'ledger_stream' AS _load__job_name,
               '1' AS _load__version
        FROM ledger_lines"""
    assert_matches_sql(
        history_df.drop("_load__run_id", "_load__load_time"), data_dir, expected_sql
    )
    batches = (
        history_df.select("_load__run_id", "_load__load_time").distinct().collect()
    )
    assert len(batches) == len(
        {run_id for run_id, load_time in batches if run_id and load_time}
    )
    assert len(batches) == (0 if history_df.isEmpty() else 3)


def test_nightly_batch_publishes_all_loads_except_the_failed_one(
    spark, data_dir, database
):
    outcomes = {
        row.job_name: row
        for row in nightly_load_batch(spark, data_dir, database).collect()
    }
    failed_load = outcomes.pop("invoices_all")
    assert failed_load[1:5] == ("error", datetime(2025, 3, 1), None, None)
    assert (
        "due_date" in failed_load.error_message
        and "scan_score" in failed_load.error_message
    )
    for name, outcome in outcomes.items():
        source_df = read_source(
            spark, data_dir, name if name == "invoices" else f"ledger_{name}"
        )
        columns = [
            *source_df.drop("due_date", "scan_score").columns,
            *["_load__raw"] * (name == "lines"),
            *AUDIT_COLUMNS,
        ]
        assert outcome[1:] == (
            "done",
            datetime(2025, 3, 1),
            source_df.count(),
            ",".join(columns),
            None,
        )
    published_tables = values(
        spark.sql(f"SHOW TABLES IN {database} LIKE 'nightly*'").select("tableName")
    )
    assert published_tables == [
        f"nightly_{name}" for name in ("accounts", "invoices", "journals", "lines")
    ]
    run_log_df = spark.table(f"{database}.load_runs").select(
        "job_name", "error_message"
    )
    assert dict(run_log_df.collect()) == dict.fromkeys(outcomes) | {
        "invoices_all": failed_load.error_message
    }


def test_raw_replay_extracts_only_correctly_typed_values(spark, data_dir):
    def parse_raw_fields(raw_json):
        payload = parse_json(raw_json)
        return {
            "raw_state": (
                "missing"
                if raw_json is None
                else "ok" if isinstance(payload, dict) else "invalid"
            ),
            "cost_centre": get_typed_field(payload, "cost_centre", str),
            "is_credit_note": get_typed_field(payload, "is_credit_note", bool),
            "terms_days": get_typed_field(payload, "terms_days", int, bits=32),
            "amount": parse_money(get_typed_field(payload, "amount", str)),
        }

    expected = [
        {
            "invoice_id": row["invoice_id"],
            "_load__load_time": row["_load__load_time"],
            **parse_raw_fields(row["_load__raw"]),
        }
        for row in read_rows(data_dir, "invoice_history")
    ]
    assert_same_rows(dicts(history_raw_replay(spark, data_dir)), expected)

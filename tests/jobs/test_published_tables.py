"""Test which tables jobs publish and that reruns are idempotent."""

import pytest

from quayside.jobs.listing import discover_jobs
from quayside.operators.audit import AUDIT_COLUMNS, RAW
from tests.support.tables import assert_same_rows, dicts, values

JOBS = discover_jobs()


@pytest.mark.parametrize(
    "name, tables",
    [
        ("ledger_full_refresh", ["ledger"]),
        ("ledger_open_periods_load", ["ledger_open_periods__transient"]),
        ("replace_snapshot", ["journal_states", "journal_states__transient"]),
    ],
)
def test_only_published_tables_remain(spark, sample_dir, database, name, tables):
    JOBS[name](spark, sample_dir, database)
    assert values(spark.sql(f"SHOW TABLES IN {database}").select("tableName")) == tables


@pytest.mark.parametrize(
    "name",
    [
        "invoice_incremental_load",
        "invoice_upsert",
        "history_compaction",
        "history_erasure",
        "ledger_lookback_load",
    ],
)
def test_rerun_is_idempotent(spark, sample_dir, database, name):
    first_run_rows = dicts(JOBS[name](spark, sample_dir, database))
    assert_same_rows(dicts(JOBS[name](spark, sample_dir, database)), first_run_rows)


def test_incremental_load_writes_raw_and_audit_columns_and_empty_last_batch(
    spark, sample_dir, database
):
    JOBS["ledger_incremental_load"](spark, sample_dir, database)
    last_batch_df = spark.table(f"{database}.ledger_history__transient")
    assert (
        last_batch_df.columns[-7:] == ["committed_at", RAW, *AUDIT_COLUMNS]
        and last_batch_df.isEmpty()
    )

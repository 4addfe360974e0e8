"""The nightly batch of full refreshes."""

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs.invoices.inputs import UNMAPPED_COLUMNS
from quayside.jobs.warehouse import make_prod_audit, source_path, make_target
from quayside.operators.small_tables import from_records
from quayside.plans.batch import LoadSpec, run_batch
from quayside.plans.run_log import build_run_log
from quayside.sinks.catalog import create_scratch_database

OUTCOME_SCHEMA = """
    job_name string, status string, started_at timestamp_ntz, n_rows bigint, column_names string,
    error_message string"""


def build_nightly_load_specs(data_dir: str, database: str) -> list[LoadSpec]:
    """Build the nightly load specs. invoices_all includes two columns that the strict type mapping rejects."""

    def build_refresh_spec(name: str, table: str, **options: object) -> LoadSpec:
        source = {"format": "parquet", "path": source_path(data_dir, table)}
        return LoadSpec(
            name,
            source,
            f"{database}.nightly_{name}",
            mode="snapshot",
            postfix="",
            **options,
        )

    return [
        build_refresh_spec("accounts", "ledger_accounts"),
        build_refresh_spec("journals", "ledger_journals"),
        build_refresh_spec("invoices_all", "invoices", mapping="mssql"),
        build_refresh_spec(
            "invoices", "invoices", mapping="mssql", leave_out=UNMAPPED_COLUMNS
        ),
        build_refresh_spec("lines", "ledger_lines", raw=True),
    ]


def nightly_load_batch(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Run the nightly loads concurrently and return their outcomes. A failed load does not stop the others.

    Run reports and error messages are also appended to the load_runs table.
    """
    database = database or create_scratch_database(spark)
    audit = make_prod_audit("nightly")
    outcomes = run_batch(
        spark, build_nightly_load_specs(data_dir, database), audit, at_once=5
    )
    make_target(spark, database, "load_runs").append(
        build_run_log(spark, outcomes, audit)
    )
    summaries = [
        {
            "job_name": outcome.spec.name,
            "status": outcome.status,
            "started_at": audit.load_time,
            "n_rows": outcome.n_rows,
            "column_names": (
                ",".join(outcome.report.columns) if outcome.report else None
            ),
            "error_message": outcome.error_message,
        }
        for outcome in outcomes
    ]
    return from_records(spark, summaries, OUTCOME_SCHEMA)

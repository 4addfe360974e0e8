"""Shared readers and column mappings for the planning service's exports."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.jobs.warehouse import read_source
from quayside.operators.joins import latest_per_key
from quayside.sources.export_files import ValidatedExports, export_field, read_exports

# Mappings from the service's column names to report column names.
BUDGET_FACT_COLUMNS = {
    "Cost Centre": "cost_centre",
    "Account": "account",
    "Period": "period_name",
    "Beløp": "amount",
}
BUDGET_COLUMNS = {**BUDGET_FACT_COLUMNS, "Locked?": "locked", "Comment": "remark"}
STAFFING_COLUMNS = {
    "Cost Centre": "cost_centre",
    "Role, grade": "role_grade",
    "Årsverk": "work_years",
    "Start date": "start_date",
}


def exports_named(
    spark: SparkSession, data_dir: str, export_name: str
) -> ValidatedExports:
    """Read and parse all downloaded exports with the given name."""
    tasks = read_source(spark, data_dir, "export_tasks").filter(
        F.col("export_name") == export_name
    )
    return read_exports(tasks, read_source(spark, data_dir, "export_chunks"))


def read_current_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of the latest valid budget export for each planning model."""
    exports = exports_named(spark, data_dir, "budget")
    latest_exports = latest_per_key(
        exports.sound(), ["model_id"], ["requested_at", "task_id"]
    )
    fields = (
        export_field(name).alias(alias) for name, alias in BUDGET_FACT_COLUMNS.items()
    )
    return (
        replace(exports, verdicts=latest_exports)
        .records(numbered=False)
        .select("model_id", "task_id", *fields)
    )

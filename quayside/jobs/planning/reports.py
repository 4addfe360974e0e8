"""Reports built from typed values in the planning exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DecimalType, DoubleType

from quayside.functions.columns import any_of, coalesce_zero, total
from quayside.functions.text import parse_with_pattern, parse_strict
from quayside.jobs.ledger.inputs import read_account_codes, get_latest_lines
from quayside.jobs.planning.inputs import read_current_budget, exports_named
from quayside.jobs.warehouse import read_source
from quayside.operators.mappers import resolve_decimal_type
from quayside.sources.export_files import export_field, read_exports

# Spark types for the service's non-string types.
DECLARED_TYPES = {"NUMBER": DoubleType(), "BOOLEAN": BooleanType(), "DATE": DateType()}

MONTH_COLUMN_PATTERN = r"\A\d{4}-\d\d\z"
FORECAST_VALUE_PATTERN = r"-?\d{1,20}(?:\.\d+)?"


def plan_export_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each export column that do not match its declared type and would fail a typed load."""
    tasks, chunks = (
        read_source(spark, data_dir, name) for name in ("export_tasks", "export_chunks")
    )
    value = F.col("field_value")
    is_type_mismatch = (value != "") & any_of(
        F.col("declared_type").eqNullSafe(declared_type)
        & parse_strict(value, data_type).isNull()
        for declared_type, data_type in DECLARED_TYPES.items()
    )
    return (
        read_exports(tasks, chunks)
        .fields()
        .groupBy("export_name", "field_name", "declared_type")
        .agg(
            F.count("*").alias("n_values"),
            F.count_if(value == "").alias("n_empty"),
            F.count_if(is_type_mismatch).alias("n_misfits"),
            F.max(F.when(is_type_mismatch, F.col("task_id"))).alias("misfit_task_id"),
        )
    )


def plan_forecast_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot rolling forecasts to one row per record and month. The month columns vary between files."""
    cells = F.arrays_zip(
        F.col("header_names").alias("period_name"), F.col("fields").alias("amount_text")
    )
    return (
        exports_named(spark, data_dir, "forecast")
        .records()
        .withColumns(
            {
                "cost_centre": export_field("Cost Centre"),
                "account": export_field("Account"),
            }
        )
        .select("task_id", "cost_centre", "account", F.inline(cells))
        .filter(F.col("period_name").rlike(MONTH_COLUMN_PATTERN))
        .withColumn(
            "amount",
            parse_with_pattern(
                F.col("amount_text"),
                FORECAST_VALUE_PATTERN,
                resolve_decimal_type(None, None),
            ),
        )
    )


def budget_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current budget with actuals from the latest ledger lines, per account code and period."""
    budget_df = read_current_budget(spark, data_dir).select(
        F.col("account").alias("account_code"),
        "period_name",
        parse_strict(F.col("amount"), DecimalType(18, 2)).alias("budget"),
    )
    actuals_df = (
        get_latest_lines(
            read_source(spark, data_dir, "ledger_lines"),
            "account_id",
            "period_name",
            "debit",
            "credit",
        )
        .join(read_account_codes(spark, data_dir), "account_id")
        .select(
            "account_code",
            "period_name",
            (coalesce_zero("debit") - coalesce_zero("credit")).alias("actual"),
        )
    )
    # Compute the difference per row: Spark would reduce the scale when subtracting two precision-38 sums.
    return (
        budget_df.filter(F.col("budget").isNotNull())
        .unionByName(actuals_df, allowMissingColumns=True)
        .filter((F.col("account_code") != "") & (F.col("period_name") != ""))
        .groupBy("account_code", "period_name")
        .agg(
            total("budget").cast("decimal(38,2)").alias("budget"),
            total("actual").cast("decimal(38,8)").alias("actual"),
            F.sum(coalesce_zero("actual") - coalesce_zero("budget"))
            .cast("decimal(38,8)")
            .alias("difference"),
        )
    )

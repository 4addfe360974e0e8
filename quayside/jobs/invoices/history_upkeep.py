"""Maintenance jobs that rewrite the invoice history: compaction, rollback, erasure and column backfill."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from quayside.functions import json_values as J
from quayside.functions.columns import coalesce_zero
from quayside.functions.text import parse_strict
from quayside.jobs.invoices.inputs import get_history_target
from quayside.jobs.warehouse import read_source, make_target
from quayside.operators.audit import (
    AUDIT_COLUMNS,
    LOAD_TIME,
    RAW,
    RUN_ID,
    SOURCE_ENV,
    extract_raw_fields,
)
from quayside.operators.joins import latest_per_key
from quayside.plans.maintenance import compact_history, erase_values, roll_back_runs


def history_compaction(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    retention: timedelta = timedelta(days=90),
) -> DataFrame:
    """Deduplicate the history and keep only each invoice's latest row from before the `retention` window."""
    target = get_history_target(spark, data_dir, database)
    compact_history(target, "invoice_id", retention)
    return target.history().select(
        "invoice_id", LOAD_TIME, SOURCE_ENV, RUN_ID, "status", "amount", "modified_at"
    )


def history_rollback(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Roll back runs sourced from the test environment and return each affected invoice's latest remaining state."""
    target = get_history_target(spark, data_dir, database)
    removal_stats = roll_back_runs(target, F.col(SOURCE_ENV) == "test", "invoice_id")
    remaining = target.history().join(removal_stats, "invoice_id", "left_semi")
    state_columns = ("status", "amount", RUN_ID)
    latest_remaining = latest_per_key(
        remaining.select("invoice_id", LOAD_TIME, *state_columns),
        ["invoice_id"],
        [LOAD_TIME],
        n_left=F.count("*"),
    )
    was_current = F.col(LOAD_TIME).isNull() | (
        F.col("last_removed_at") > F.col(LOAD_TIME)
    )
    return removal_stats.join(latest_remaining, "invoice_id", "left").select(
        "invoice_id",
        "n_removed",
        coalesce_zero("n_left").alias("n_left"),
        was_current.alias("was_current"),
        *state_columns,
    )


def history_erasure(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Erase the number, supplier and cost centre of invoices deleted from the source, keeping rows and amounts."""
    target = get_history_target(spark, data_dir, database)
    source_ids = read_source(spark, data_dir, "invoices").select("invoice_id")
    deleted_ids = (
        target.history()
        .select("invoice_id")
        .join(source_ids, "invoice_id", "left_anti")
    )
    erase_values(
        target,
        deleted_ids,
        ["invoice_no", "supplier_id"],
        ["invoice_no", "supplier_id", "cost_centre"],
    )
    history = target.history().join(
        source_ids.withColumn("is_present", F.lit(True)), "invoice_id", "left"
    )
    return history.select(
        "invoice_id",
        LOAD_TIME,
        RUN_ID,
        "invoice_no",
        "supplier_id",
        "amount",
        RAW,
        F.isnull("is_present").alias("is_erased"),
        J.as_string(extract_raw_fields(history, "cost_centre")["cost_centre"]).alias(
            "raw_cost_centre"
        ),
    )


def history_raw_replay(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Rebuild the history with additional columns parsed from the raw payload, without re-reading the source."""
    history = read_source(spark, data_dir, "invoice_history")
    raw_fields = extract_raw_fields(
        history, "cost_centre", "is_credit_note", "terms_days", "amount"
    )
    replayed_columns = {
        "raw_state": F.when(F.isnull(RAW), "missing")
        .when(F.isnull("copy"), "invalid")
        .otherwise("ok"),
        "cost_centre": J.as_string(F.col("copy.cost_centre")),
        "is_credit_note": J.as_boolean(F.col("copy.is_credit_note")),
        "terms_days": J.as_integer(F.col("copy.terms_days")).try_cast("int"),
        "amount": parse_strict(J.as_string(F.col("copy.amount")), DecimalType(18, 2)),
    }
    passthrough_columns = [
        name
        for name in history.columns
        if name not in (*replayed_columns, RAW, *AUDIT_COLUMNS)
    ]
    rebuilt = history.withColumn("copy", raw_fields).select(
        *passthrough_columns,
        F.col("amount").alias("loaded_amount"),
        *(value.alias(name) for name, value in replayed_columns.items()),
        RAW,
        *AUDIT_COLUMNS,
    )
    target = make_target(spark, database, "invoice_history_wide")
    target.rewrite_history(rebuilt)
    return target.history().select("invoice_id", LOAD_TIME, *replayed_columns)

"""Data quality checks for rows that ledger loads miss, duplicate or alter."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.columns import interval, coalesce_zero, total
from quayside.jobs.ledger.inputs import (
    BACKFILL_WATERMARK_RULE,
    PERIOD_KEY,
    get_latest_lines,
    mark_set,
    shapeless_amounts,
)
from quayside.jobs.warehouse import read_source, make_target
from quayside.operators.audit import RUN_ID
from quayside.operators.changes import diff_slices
from quayside.operators.conform import conform
from quayside.operators.mappers import DEFAULT_SCALE
from quayside.operators.marks import (
    MarkRule,
    count_matching_watermarks,
    extract_per_mark,
)


def ledger_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that a daily midnight load with an exclusive watermark would miss, with the reason for each."""
    lines = read_source(spark, data_dir, "ledger_lines").select(
        "line_id", "revision", "ledger_code", "updated_at", "committed_at"
    )
    dated_lines = lines.withColumn("commit_date", F.col("committed_at").cast("date"))
    # This unpartitioned window only processes one row per calendar day.
    prior_days_window = Window.orderBy("commit_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    nightly_watermarks = (
        dated_lines.groupBy("commit_date")
        .agg(F.max("updated_at").alias("greatest"))
        .withColumn("mark_ts", F.max("greatest").over(prior_days_window))
        .filter(F.col("mark_ts").isNotNull())
    )
    updated_at = F.col("updated_at")
    watermark = F.col("mark_ts")
    reason = (
        F.when(updated_at.isNull(), "no_stamp")
        .when(updated_at == watermark, "tie")
        .when(updated_at < watermark, "late")
    )
    return (
        extract_per_mark(
            dated_lines,
            nightly_watermarks,
            MarkRule(keys=["commit_date"]),
            carry=["mark_ts"],
        )
        .select(*lines.columns, watermark, reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .distinct()
    )


def lookback_tradeoff(
    spark: SparkSession,
    data_dir: str,
    lookback_days: Sequence[int] = (0, 1, 3, 7, 30, 90),
) -> DataFrame:
    """Count, per ledger, how many rows missed by an exclusive watermark each lookback window would capture.

    A lookback load always reads rows with a null timestamp, so every window captures those.
    """
    missed_rows = ledger_missed_rows(spark, data_dir)
    updated_at = F.col("updated_at")

    def build_lookback_stats(n_days: int) -> Column:
        is_captured = updated_at.isNull() | (
            updated_at >= F.col("mark_ts") - interval(timedelta(days=n_days))
        )
        return F.struct(
            F.lit(n_days).alias("lookback_days"),
            F.count("*").alias("n_late"),
            F.count_if(is_captured).alias("n_caught"),
            F.count_if(~is_captured).alias("n_still_missed"),
        )

    lookback_stats = F.array(*map(build_lookback_stats, lookback_days)).alias(
        "outcomes"
    )
    return (
        missed_rows.groupBy("ledger_code")
        .agg(lookback_stats)
        .select("ledger_code", F.inline("outcomes"))
    )


def ledger_stale_periods(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Return the periods where the replica differs from the source, for use as watermarks in a selective reload.

    Checksums cover every loaded column, with source amounts rounded the same way as in a load. If the replica
    does not exist, it is seeded with the rows from earlier loads.
    """
    target = make_target(spark, database, "ledger_replica", postfix="")
    target.recover()
    if target.latest() is None:
        target.replace(read_source(spark, data_dir, "ledger_replica"))
    replica = target.latest().drop(RUN_ID)
    source = conform(
        read_source(spark, data_dir, "ledger_lines").select(*replica.columns),
        shapeless_amounts,
    )
    return diff_slices(replica, source, PERIOD_KEY)


def mark_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per ledger and month, the rows that the backfill watermarks would skip, extract once or duplicate."""
    lines = read_source(spark, data_dir, "ledger_lines").select(
        "ledger_code", "updated_at"
    )
    n_matches = F.col("n_marks")
    return (
        count_matching_watermarks(
            lines,
            mark_set(spark, data_dir, "backfill"),
            BACKFILL_WATERMARK_RULE,
            "n_marks",
        )
        .groupBy(
            "ledger_code",
            F.trunc(F.col("updated_at").cast("date"), "month").alias("month_start"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(n_matches == 0).alias("n_skipped"),
            F.count_if(n_matches == 1).alias("n_once"),
            F.count_if(n_matches > 1).alias("n_repeated"),
            F.sum(n_matches).alias("n_extracted"),
        )
    )


def ledger_rounding_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how rounding to the default scale affects the amounts and balance of each period and currency."""
    lines = get_latest_lines(
        read_source(spark, data_dir, "ledger_lines"),
        *PERIOD_KEY,
        "currency",
        "debit",
        "credit"
    )
    debit = coalesce_zero("debit")
    credit = coalesce_zero("credit")
    rounded_debit = F.round(debit, DEFAULT_SCALE)
    rounded_credit = F.round(credit, DEFAULT_SCALE)
    rounding_error = F.greatest(
        F.abs(debit - rounded_debit), F.abs(credit - rounded_credit)
    )
    return lines.groupBy(*PERIOD_KEY, "currency").agg(
        (F.count("debit") + F.count("credit")).alias("n_amounts"),
        (
            F.count_if(debit != rounded_debit) + F.count_if(credit != rounded_credit)
        ).alias("n_changed"),
        F.max(rounding_error).cast("decimal(38,8)").alias("max_change"),
        F.sum(debit - credit).cast("decimal(38,8)").alias("source_balance"),
        F.sum(rounded_debit - rounded_credit)
        .cast("decimal(38,5)")
        .alias("loaded_balance"),
    )


def journal_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the journals that have no header or no lines, are unbalanced, or do not match their control total."""
    headers = read_source(spark, data_dir, "ledger_journals").select(
        "journal_id", "control_total", F.lit(True).alias("has_header")
    )
    line_totals = (
        get_latest_lines(
            read_source(spark, data_dir, "ledger_lines"),
            "journal_id",
            "debit",
            "credit",
        )
        .groupBy("journal_id")
        .agg(
            F.count("*").alias("n_lines"),
            total("debit").alias("debit"),
            total("credit").alias("credit"),
        )
    )
    finding = (
        F.when(F.col("has_header").isNull(), "no_header")
        .when(F.col("n_lines").isNull(), "no_lines")
        .when(F.col("debit") != F.col("credit"), "unbalanced")
        .when(F.col("debit") != F.col("control_total"), "wrong_total")
    )
    metric_columns = (
        coalesce_zero(name).alias(name) for name in ("n_lines", "debit", "credit")
    )
    return (
        headers.join(line_totals, "journal_id", "full")
        .select(
            "journal_id", finding.alias("finding"), *metric_columns, "control_total"
        )
        .filter(F.col("finding").isNotNull())
    )

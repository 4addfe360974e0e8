"""Ledger streaming jobs. Each replays stored rows as a stream, with restarts, and returns its target table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.columns import coalesce_zero
from quayside.jobs.ledger.inputs import read_account_codes, shapeless_amounts
from quayside.jobs.warehouse import make_prod_audit, read_source, make_target
from quayside.sinks.merged_table import MergedTable, MergeRule
from quayside.streaming.batches import (
    StreamConfig,
    start_foreach_batch,
    stream_append,
    stream_merge,
)
from quayside.streaming.memory import StateTable, range_buckets
from quayside.streaming.parent_join import stream_join_to_parents
from quayside.streaming.replay import replay

DAILY_TOTALS_MERGE_RULE = MergeRule(
    ["ledger_code", "commit_date"],
    reduce={
        "n_rows": "sum",
        "debit": "sum",
        "credit": "sum",
        "n_late": "sum",
        "mark_ts": "max",
    },
)


def stream_ledger_append(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Append each micro-batch to the history table exactly once, with mapped types and audit columns."""
    lines = read_source(spark, data_dir, "ledger_lines").select(
        "line_id",
        "revision",
        "account_id",
        "description",
        "updated_at",
        "debit",
        "credit",
    )
    target = make_target(spark, database, "ledger_stream")
    replay(
        partial(
            stream_append,
            target=target,
            mapper=shapeless_amounts,
            audit=make_prod_audit("ledger_stream"),
        ),
        lines,
    )
    return target.history()


def stream_ledger_upsert(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Upsert the highest revision of each line, handling out-of-order and duplicate deliveries."""
    lines = read_source(spark, data_dir, "ledger_lines").drop(
        "ledger_code", "currency", "description", "committed_at"
    )
    table = MergedTable(
        make_target(spark, database, "ledger_current"),
        MergeRule(["line_id"], latest_by=["revision"]),
    )
    replay(partial(stream_merge, table=table), lines)
    return table.read()


def stream_ledger_daily_totals(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Maintain control totals and the high-water mark per ledger and commit date, deduplicating redelivered rows."""
    lines = read_source(spark, data_dir, "ledger_lines").select(
        "line_id",
        "revision",
        "ledger_code",
        "debit",
        "credit",
        "updated_at",
        "committed_at",
    )
    table = MergedTable(
        make_target(spark, database, "ledger_daily_totals"), DAILY_TOTALS_MERGE_RULE
    )
    replay(partial(start_daily_totals, table=table), lines)
    return table.read()


def start_daily_totals(
    lines: DataFrame, table: MergedTable, progress: StreamConfig
) -> StreamingQuery:
    """Start a query that merges each micro-batch into the daily totals, skipping previously delivered rows."""
    commit_date = F.col("committed_at").cast("date")
    dedup_state = StateTable(
        table.target.beside("counted"),
        "committed_at",
        range_buckets(F.unix_date(commit_date), width=28),
    )
    is_late = F.col("committed_at") > F.col("updated_at") + F.expr("INTERVAL 1 HOUR")

    def merge_batch(batch_df: DataFrame, run_id: str) -> bool:
        # Duplicates share a commit time, so only the state buckets covering this batch's dates are checked.
        increments = dedup_state.first_deliveries(
            batch_df, run_id, ["committed_at", "line_id", "revision"]
        ).select(
            "ledger_code",
            commit_date.alias("commit_date"),
            F.lit(1).alias("n_rows"),
            coalesce_zero("debit").alias("debit"),
            coalesce_zero("credit").alias("credit"),
            coalesce_zero(is_late.cast("int")).alias("n_late"),
            F.col("updated_at").alias("mark_ts"),
        )
        return table.merge(increments, run_id)

    return start_foreach_batch(lines, progress, merge_batch)


def stream_lines_with_journals(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Enrich lines committed from 1 hour before to 30 days after their journal's creation, in any arrival order."""
    lines = read_source(spark, data_dir, "ledger_lines").select(
        "line_id", "revision", "journal_id", "account_id", "committed_at"
    )
    journals = read_source(spark, data_dir, "ledger_journals").select(
        "journal_id", "origin", "created_at"
    )

    def enrich(joined_df: DataFrame) -> DataFrame:
        return (
            joined_df.filter(
                "committed_at BETWEEN created_at - INTERVAL 1 HOUR AND created_at + INTERVAL 30 DAYS"
            )
            .join(read_account_codes(spark, data_dir), "account_id", "left")
            .select(
                "line_id",
                "revision",
                "journal_id",
                "committed_at",
                "origin",
                "created_at",
                "account_code",
            )
        )

    target = make_target(spark, database, "ledger_enriched")
    bucket = range_buckets(F.col("journal_id"), width=2**16)
    start_query = partial(
        stream_join_to_parents,
        key="journal_id",
        finish=enrich,
        target=target,
        bucket=bucket,
    )
    replay(start_query, lines, journals)
    return target.history()

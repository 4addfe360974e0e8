"""Append-only ledger loads, each with a different strategy for selecting new rows."""

import logging
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import SchemaMismatchError
from quayside.jobs.ledger.inputs import (
    BACKFILL_WATERMARK_RULE,
    mark_set,
    shapeless_amounts,
)
from quayside.jobs.warehouse import (
    APRIL,
    JULY,
    LOAD_DATE,
    OCTOBER,
    before,
    make_prod_audit,
    read_source,
    make_target,
)
from quayside.operators.audit import AUDIT_COLUMNS, RAW, RUN_ID
from quayside.operators.marks import extract_per_mark
from quayside.plans.incremental import catch_up, load_incrementally, load_with_lookback
from quayside.plans.load import run_load
from quayside.sinks.tables import TableSink
from quayside.storage import materialize

logger = logging.getLogger(__name__)

# (run ID, cutoff) pairs. Each run sees only the rows committed before its cutoff.
INCREMENTAL_RUNS = (("r1", APRIL), ("r2", OCTOBER), ("r3", None))


def ledger_incremental_load(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Return the history after four standard incremental runs, with the unrounded debit from each raw payload.

    The watermark is exclusive, so rows that commit late, equal the watermark or have a null timestamp are missed.
    """
    lines = read_source(spark, data_dir, "ledger_lines")
    target = make_target(spark, database, "ledger_history")
    runs = (
        ("r1", APRIL, APRIL),
        ("r2", OCTOBER, OCTOBER),
        ("r3", LOAD_DATE, None),
        ("r4", LOAD_DATE + timedelta(days=1), None),
    )
    for run_id, load_time, cutoff in runs:
        visible_rows = lines.filter(before("committed_at", cutoff))
        audit = make_prod_audit("ledger", run_id, load_time)
        load_incrementally(
            visible_rows,
            target,
            "updated_at",
            mapper=shapeless_amounts,
            audit=audit,
            raw=True,
        )
    raw_debit = F.variant_get(RAW, "$.debit", "decimal(28,8)").alias("raw_debit")
    return target.history().select(
        "line_id",
        "revision",
        "account_id",
        "description",
        "updated_at",
        "debit",
        "credit",
        raw_debit,
        *AUDIT_COLUMNS
    )


def ledger_keyed_incremental_load(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Return the history after three runs with one watermark per ledger, so that a new ledger is loaded in full."""
    lines = read_source(spark, data_dir, "ledger_lines")
    target = make_target(spark, database, "ledger_by_code")
    columns = ("line_id", "revision", "ledger_code", "account_id", "updated_at")
    for run_id, cutoff in INCREMENTAL_RUNS:
        visible_rows = lines.filter(before("committed_at", cutoff)).select(*columns)
        audit = make_prod_audit("ledger_by_code", run_id, cutoff or LOAD_DATE)
        load_incrementally(
            visible_rows, target, "updated_at", keys=["ledger_code"], audit=audit
        )
    return target.history().select(*columns, RUN_ID)


def ledger_lookback_load(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    lookback: timedelta = timedelta(days=7),
) -> DataFrame:
    """Return the history after three runs that re-read a lookback window to capture late-arriving rows."""
    lines = read_source(spark, data_dir, "ledger_lines")
    target = make_target(spark, database, "ledger_lookback")
    columns = ("line_id", "revision", "account_id", "updated_at")
    for run_id, cutoff in INCREMENTAL_RUNS:
        visible_rows = lines.filter(before("committed_at", cutoff)).select(*columns)
        audit = make_prod_audit("ledger_lookback", run_id, cutoff or LOAD_DATE)
        load_with_lookback(
            visible_rows,
            target,
            "updated_at",
            ["line_id", "revision"],
            lookback,
            audit=audit,
        )
    return target.history().select(*columns, RUN_ID, "was_late")


def ledger_backfill_load(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    run_id: str = "backfill",
) -> DataFrame:
    """Append the extracts of all backfill windows as one load. Overlapping windows produce duplicate rows."""
    columns = ("line_id", "revision", "ledger_code", "account_id", "updated_at")
    lines = read_source(spark, data_dir, "ledger_lines").select(*columns)
    target = make_target(spark, database, "ledger_backfill")
    run_load(
        partial(
            extract_per_mark, lines, rule=BACKFILL_WATERMARK_RULE, carry=["mark_id"]
        ),
        TableSink(target),
        marks=partial(mark_set, spark, data_dir, "backfill"),
        audit=make_prod_audit("ledger_backfill", run_id),
    )
    return target.history().select("mark_id", *columns, RUN_ID)


def ledger_catch_up_load(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    window: timedelta = timedelta(days=90),
) -> DataFrame:
    """Load the whole ledger one `window` of `updated_at` at a time, so that no single run is too large."""
    lines = read_source(spark, data_dir, "ledger_lines").select(
        "line_id", "revision", "updated_at"
    )
    target = make_target(spark, database, "ledger_catch_up")
    catch_up(
        lines,
        target,
        "updated_at",
        window,
        audit=make_prod_audit("ledger_catch_up", "catch-up"),
    )
    return target.history().drop(*AUDIT_COLUMNS)


def history_schema_evolution(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Return the history after the source widens, adds and drops columns. A type change to string is rejected."""
    lines = read_source(spark, data_dir, "ledger_lines")
    target = make_target(spark, database, "ledger_evolving")
    before_may, before_september = (
        before("committed_at", datetime(2024, month, 1)) for month in (5, 9)
    )
    debit = F.col("debit")
    revision = F.col("revision")
    extracts = {
        "r1": lines.filter(before_may).select(
            "line_id", revision, "cost_centre", debit.cast("decimal(26,5)")
        ),
        "r2": lines.filter(~before_may & before_september).select(
            "line_id", revision.cast("bigint"), "cost_centre", debit, "currency"
        ),
        "r3": lines.filter(~before_september).select(
            "line_id", revision, debit, "currency"
        ),
        "r4": lines.select(
            "line_id", revision, debit.cast("string"), "currency", "description"
        ),
    }
    for run_id, extract in extracts.items():
        try:
            run_load(
                extract,
                TableSink(target, evolve=True),
                audit=make_prod_audit("ledger_evolving", run_id),
            )
        except SchemaMismatchError as exc:
            logger.info("Run %s was refused: %s", run_id, exc)
    return target.history().select(
        "line_id", revision, "cost_centre", debit, "currency", RUN_ID
    )


def publish_latest_load(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Return the contents of the latest-load table after each of three runs. The last run has no new rows."""
    lines = read_source(spark, data_dir, "ledger_lines").select(
        "line_id", "revision", "committed_at"
    )
    target = make_target(spark, database, "ledger_commits")
    run_results = []
    for run_id, cutoff in (("r1", JULY), ("r2", None), ("r3", None)):
        audit = make_prod_audit("ledger_commits", run_id, cutoff or LOAD_DATE)
        load_incrementally(
            lines.filter(before("committed_at", cutoff)),
            target,
            "committed_at",
            audit=audit,
        )
        run_result = target.latest().select(
            F.lit(run_id).alias("after_run"), *lines.columns, RUN_ID
        )
        run_results.append(materialize(run_result, "latest-load"))
    return reduce(DataFrame.union, run_results)

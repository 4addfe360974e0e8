"""Crash recovery drill that verifies a load can restart from any publish step on the configured catalog and storage."""

from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import total
from quayside.jobs.journals.loads import both_tables
from quayside.jobs.warehouse import (
    JULY,
    before,
    make_prod_audit,
    read_source,
    make_target,
)
from quayside.operators.audit import RUN_ID
from quayside.plans.concurrency import map_concurrently
from quayside.plans.load import run_load
from quayside.sinks.tables import TableSink

CRASH_POINTS = ("staged", "appended", "set_aside", "swapped")


class SimulatedCrash(Exception):
    """Raised to simulate a process crash between two publish steps."""


def load_restart_after_stop(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Crash an append at each publish step, restart it, and return the resulting counts and totals per table.

    The counts are the same for every crash point: no journal is lost or duplicated.
    """
    journals = read_source(spark, data_dir, "ledger_journals").select(
        "journal_id", "ledger_code", "control_total", "created_at"
    )
    results = map_concurrently(
        spark, partial(_crash_and_restart, journals, database), CRASH_POINTS
    )
    return (
        reduce(DataFrame.union, results)
        .groupBy("stop_point", "table_role", RUN_ID, "ledger_code")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("journal_id").alias("n_journals"),
            total("control_total").cast("decimal(38,2)").alias("control_sum"),
        )
    )


def _crash_and_restart(
    journals: DataFrame, database: str | None, stop_point: str
) -> DataFrame:
    def inject_crash(table: str, step: str) -> None:
        if step == stop_point:
            raise SimulatedCrash(f"{table} was stopped at {step}")

    target = make_target(journals.sparkSession, database, f"journal_drill_{stop_point}")
    in_first_run = before("created_at", JULY)
    second_run_audit = make_prod_audit("journal_drill", "r2")
    run_load(
        journals.filter(in_first_run),
        TableSink(target),
        audit=make_prod_audit("journal_drill", "r1", JULY),
    )
    with suppress(SimulatedCrash):
        run_load(
            journals.filter(~in_first_run),
            TableSink(target, on_step=inject_crash),
            audit=second_run_audit,
        )
        raise AssertionError(f"Publishing never came to the step {stop_point}")
    run_load(journals.filter(~in_first_run), TableSink(target), audit=second_run_audit)
    return both_tables(target).withColumn("stop_point", F.lit(stop_point))

"""Load jobs for journal headers."""

import logging
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import SchemaMismatchError
from quayside.functions.columns import total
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
from quayside.operators.audit import RUN_ID
from quayside.operators.conform import fit_to_schema
from quayside.operators.mappers import oracle_mapper
from quayside.plans.incremental import load_incrementally, load_with_details
from quayside.plans.load import run_load
from quayside.sinks.csv_files import CsvSink
from quayside.sinks.tables import TableSink
from quayside.sinks.target import Target
from quayside.sources.csv_folders import read_csv
from quayside.storage import materialize, new_scratch_path

logger = logging.getLogger(__name__)


def incremental_load(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load the journals in three incremental runs and summarize the loaded rows by run and ledger."""
    journals = read_source(spark, data_dir, "ledger_journals")
    target = make_target(spark, database, "journal_history")
    runs = (
        ("r1", JULY, JULY),
        ("r2", LOAD_DATE, None),
        ("r3", LOAD_DATE + timedelta(days=1), None),
    )
    for run_id, load_time, cutoff in runs:
        visible_rows = journals.filter(before("created_at", cutoff))
        audit = make_prod_audit("journals", run_id, load_time)
        load_incrementally(
            visible_rows,
            target,
            "created_at",
            mapper=oracle_mapper,
            audit=audit,
            raw=True,
        )
    return (
        target.history()
        .groupBy(RUN_ID, "ledger_code")
        .agg(
            F.count("*").alias("n_journals"),
            total("control_total").cast("decimal(38,2)").alias("control_sum"),
            F.max("created_at").alias("last_created"),
        )
    )


def journals_then_lines_load(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Run three header-detail loads, each appending the newly posted journals and then only their lines."""
    journals = (
        read_source(spark, data_dir, "ledger_journals")
        .select("journal_id", "posted_at")
        .dropna()
    )
    lines = read_source(spark, data_dir, "ledger_lines")
    journal_target, line_target = (
        make_target(spark, database, name)
        for name in ("posted_journals", "posted_lines")
    )
    line_columns = ("journal_id", "line_id", "revision", "debit", "credit")
    for run_id, cutoff in (("r1", APRIL), ("r2", OCTOBER), ("r3", None)):
        load_with_details(
            journals.filter(before("posted_at", cutoff)),
            journal_target,
            "posted_at",
            lines.filter(before("committed_at", cutoff)).select(*line_columns),
            line_target,
            ["journal_id"],
            make_prod_audit("posted_journals", run_id, cutoff or LOAD_DATE),
        )
    headers = journal_target.history().select(*journals.columns, RUN_ID)
    return headers.join(
        line_target.history().select(*line_columns), "journal_id", "left"
    )


def append_history(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Return the history after four loads. Columns are matched by name; extra or missing columns reject the load."""
    journals = read_source(spark, data_dir, "ledger_journals")
    target = make_target(spark, database, "journal_titles")
    columns = ["journal_id", "ledger_code", "period_name", "status", "title"]
    columns_by_run = {
        "r1": columns,
        "r2": columns[::-1],
        "r3": [*columns, "origin"],
        "r4": columns[:-1],
    }
    for run_id, run_columns in columns_by_run.items():
        try:
            run_load(
                journals.select(*run_columns),
                TableSink(target),
                audit=make_prod_audit("journal_titles", run_id),
            )
        except SchemaMismatchError as exc:
            logger.info("Run %s was refused: %s", run_id, exc)
    return target.history().select(*columns, RUN_ID)


def replace_snapshot(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load a wider snapshot, then an empty one, and return both tables after each. Neither changes the history."""
    journals = read_source(spark, data_dir, "ledger_journals")
    target = make_target(spark, database, "journal_states")
    run_results = []
    initial_extract = journals.filter(before("created_at", JULY)).select(
        "journal_id", "status"
    )
    run_load(
        initial_extract,
        TableSink(target),
        audit=make_prod_audit("journal_states", "r1", JULY),
    )
    wide_extract = journals.select("journal_id", "status", "title")
    for run_id, extract in (
        ("r2", wide_extract),
        ("r3", wide_extract.filter(F.lit(False))),
    ):
        run_load(
            extract,
            TableSink(target, "snapshot"),
            audit=make_prod_audit("journal_states", run_id),
        )
        run_result = both_tables(target, "snapshot").select(
            F.lit(run_id).alias("after_run"),
            "table_role",
            *wide_extract.columns,
            RUN_ID
        )
        run_results.append(materialize(run_result, "both-tables"))
    return reduce(DataFrame.union, run_results)


def load_typed_table(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load the journals into a table created from their schema, preserving column names and types exactly."""
    journals = read_source(spark, data_dir, "ledger_journals").select(
        "journal_id",
        F.col("title").alias("Journal Title"),
        F.col("control_total").alias("Beløp NOK"),
        "posted_at",
    )
    target = make_target(spark, database, "journal_report")
    run_load(journals, TableSink(target))
    return target.history()


def journals_to_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the journals as plain CSV and read the files back. Empty strings are read back as null."""
    journals = read_source(spark, data_dir, "ledger_journals")
    report = run_load(
        journals, CsvSink(folder or new_scratch_path(spark, "journals-csv"))
    )
    return fit_to_schema(
        read_csv(spark, report.result, report.columns), journals.schema
    )


def both_tables(target: Target, latest_role: str = "latest") -> DataFrame:
    """Union a target's history and latest tables, labeling each row's table in `table_role`."""
    history = target.history().withColumn("table_role", F.lit("history"))
    return history.unionByName(
        target.latest().withColumn("table_role", F.lit(latest_role)),
        allowMissingColumns=True,
    )

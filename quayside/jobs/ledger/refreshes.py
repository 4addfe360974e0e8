"""Ledger loads that overwrite a whole table or selected partitions."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.jobs.ledger.inputs import (
    PERIOD_KEY,
    read_account_codes,
    get_latest_lines,
    mark_set,
    shapeless_amounts,
)
from quayside.jobs.warehouse import (
    JULY,
    OCTOBER,
    before,
    make_prod_audit,
    read_source,
    make_target,
)
from quayside.operators.audit import RUN_ID, add_audit_columns
from quayside.operators.conform import conform
from quayside.operators.mappers import SourceType, with_source_type, oracle_mapper
from quayside.operators.marks import MarkRule, extract_per_mark
from quayside.plans.load import run_load
from quayside.sinks.sliced_table import HashPartitionedTable
from quayside.sinks.tables import TableSink

# Column names and types as declared in the source ledger database.
SOURCE_COLUMNS = {
    "line_id": ("LINJE_ID", SourceType("NUMBER", 19, 0)),
    "revision": ("REVISJON", SourceType("NUMBER", 10, 0)),
    "period_name": ("MÅNED", SourceType("VARCHAR")),
    "cost_centre": ("BÆRER", SourceType("VARCHAR")),
    "description": ("TEKST", SourceType("VARCHAR")),
    "debit": ("DEBETBELØP", SourceType("NUMBER")),
    "credit": ("KREDITBELØP", SourceType("NUMBER")),
    "currency": ("VALUTA", SourceType("CHAR")),
    "updated_at": ("ENDRET", SourceType("DATE")),
    "committed_at": ("OVERFØRT", SourceType("TIMESTAMP")),
}


def ledger_full_refresh(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Refresh and return the ledger table using the Oracle mapper, first as of July and then with all rows."""
    lines = read_source(spark, data_dir, "ledger_lines")
    columns = [
        with_source_type(F.col(column), *source_spec)
        for column, source_spec in SOURCE_COLUMNS.items()
    ]
    target = make_target(spark, database, "ledger", postfix="")
    for cutoff in (JULY, None):
        source_df = lines.filter(before("committed_at", cutoff)).select(*columns)
        run_load(source_df, TableSink(target, "snapshot"), mapper=oracle_mapper)
    return target.latest()


def default_decimal_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the ledger's numeric columns from source types with unspecified precision, scale, or both."""
    annotated_df = read_source(spark, data_dir, "ledger_lines").select(
        with_source_type(F.col("line_id"), "line_id", SourceType("NUMBER", 0, 0)),
        with_source_type(F.col("revision"), "revision", SourceType("NUMBER", 10, None)),
        with_source_type(F.col("debit"), "debit", SourceType("NUMBER")),
        with_source_type(F.col("credit"), "credit", SourceType("NUMBER", 0, -127)),
    )
    return conform(annotated_df, oracle_mapper)


def ledger_open_periods_load(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish a snapshot of all lines in periods that still have unposted journals in the source."""
    lines = read_source(spark, data_dir, "ledger_lines").select(
        "line_id", "revision", "journal_id", *PERIOD_KEY, "debit", "credit"
    )

    def get_open_periods() -> DataFrame:
        journals = read_source(spark, data_dir, "ledger_journals")
        return journals.filter(F.col("status") == "U").select(*PERIOD_KEY).distinct()

    target = make_target(spark, database, "ledger_open_periods")
    run_load(
        partial(extract_per_mark, lines, rule=MarkRule(keys=PERIOD_KEY)),
        TableSink(target, "snapshot"),
        marks=get_open_periods,
        mapper=shapeless_amounts,
        audit=make_prod_audit("open_periods"),
    )
    return target.latest()


def ledger_balance_load(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish account balances for each reopened period. Sums are exact and rounded only during type mapping."""
    lines = get_latest_lines(
        read_source(spark, data_dir, "ledger_lines"),
        *PERIOD_KEY,
        "account_id",
        "debit",
        "credit"
    )

    def compute_balances(marks: DataFrame) -> DataFrame:
        # Marks only select whole groups, so a single aggregation before the join covers every mark.
        account_totals = lines.groupBy(*PERIOD_KEY, "account_id").agg(
            F.count("*").alias("n_lines"),
            F.sum("debit").alias("debit"),
            F.sum("credit").alias("credit"),
        )
        return (
            extract_per_mark(
                account_totals, marks, MarkRule(keys=PERIOD_KEY), carry=["mark_id"]
            )
            .join(read_account_codes(spark, data_dir), "account_id", "left")
            .select(
                "mark_id",
                *PERIOD_KEY,
                "account_id",
                "account_code",
                "n_lines",
                "debit",
                "credit"
            )
        )

    target = make_target(spark, database, "ledger_balances")
    get_reopened_periods = partial(mark_set, spark, data_dir, "reopen")
    run_load(
        compute_balances,
        TableSink(target, "snapshot"),
        marks=get_reopened_periods,
        mapper=shapeless_amounts,
    )
    return target.latest()


def ledger_period_replace(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load the latest revision of each line as of October, then overwrite only the reopened periods."""
    lines = read_source(spark, data_dir, "ledger_lines")
    columns = (*PERIOD_KEY, "debit", "credit")
    table = HashPartitionedTable(
        spark, make_target(spark, database, "ledger_by_period").name, PERIOD_KEY
    )
    october_snapshot = get_latest_lines(
        lines.filter(before("committed_at", OCTOBER)), *columns
    )
    table.replace_all(
        add_audit_columns(october_snapshot, make_prod_audit("periods", "r1", OCTOBER))
    )
    table.replace_slices(
        add_audit_columns(
            get_latest_lines(lines, *columns), make_prod_audit("periods", "r2")
        ),
        mark_set(spark, data_dir, "reopen"),
    )
    return table.read().select("line_id", RUN_ID, "revision", *columns)


def load_file_stats(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Return the reported file statistics and extracted row counts for a full load and an empty load."""
    lines = read_source(spark, data_dir, "ledger_lines")
    sink = TableSink(make_target(spark, database, "ledger_copy"))

    def load_and_get_stats(load_name: str, source_df: DataFrame) -> DataFrame:
        observation = Observation()
        report = run_load(source_df.observe(observation, F.count("*").alias("n")), sink)
        stat_columns = ("file_no", "n_rows", "size_bytes", "started_at", "stopped_at")
        load_rows = F.lit(observation.get["n"]).cast("bigint").alias("load_rows")
        return report.files.select(
            F.lit(load_name).alias("load_name"), *stat_columns, load_rows
        )

    return load_and_get_stats("full", lines).union(
        load_and_get_stats("empty", lines.filter(F.lit(False)))
    )

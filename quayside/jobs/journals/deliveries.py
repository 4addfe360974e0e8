"""CSV exports of the journals, with a separate dialect for each receiver."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.csv_text import CsvDialect, encode_text
from quayside.jobs.warehouse import read_source, make_target
from quayside.operators.small_tables import union_balanced
from quayside.plans.load import run_load
from quayside.sinks.csv_files import CsvReceivers, CsvSink
from quayside.sources.csv_folders import read_csv_records
from quayside.storage import new_scratch_path

RECEIVER_DIALECTS = {
    "quoted": CsvDialect(
        line_ending="\r\n", quoting="non_numbers", encoding="UTF-16LE"
    ),
    "escaped": CsvDialect(
        "\t", quoting="none", escape="\\", encoding="ISO-8859-1", replacement="?"
    ),
}


def csv_delivery_with_manifest(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    folder: str | None = None,
    receivers: Mapping[str, CsvDialect] = RECEIVER_DIALECTS,
    max_file_bytes: int = 1024**2,
) -> DataFrame:
    """Export the journals to every receiver and return each record's bytes (as hex) with its file's manifest entry."""
    journals = read_source(spark, data_dir, "ledger_journals").select(
        "journal_id", "origin", "title", "control_total"
    )
    folder = folder or new_scratch_path(spark, "journal-deliveries")
    sinks = {
        name: CsvSink(f"{folder}/{name}", dialect, max_file_bytes)
        for name, dialect in receivers.items()
    }
    report = run_load(
        journals,
        CsvReceivers(
            sinks, make_target(spark, database, "journal_manifest", postfix="")
        ),
    )

    def read_exported_records(name: str) -> DataFrame:
        dialect = receivers[name]
        return read_csv_records(spark, report.result[name], dialect).select(
            F.lit(name).alias("receiver"),
            "file_name",
            F.regexp_extract("record", r"-?\d+", 0).cast("bigint").alias("journal_id"),
            F.hex(
                encode_text(F.concat("record", F.lit(dialect.line_ending)), dialect)
            ).alias("record_hex"),
        )

    manifest_columns = (
        "file_no",
        F.col("n_rows").alias("file_rows"),
        F.col("size_bytes").alias("file_bytes"),
    )
    records = union_balanced([read_exported_records(name) for name in receivers])
    return records.join(report.files, ["receiver", "file_name"]).select(
        "receiver", "journal_id", "record_hex", *manifest_columns
    )

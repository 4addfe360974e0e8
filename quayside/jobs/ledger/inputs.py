"""Shared inputs for the ledger jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from quayside.jobs.warehouse import read_source
from quayside.operators.joins import latest_per_key
from quayside.operators.mappers import resolve_decimal_type
from quayside.operators.marks import MarkRule

PERIOD_KEY = ["ledger_code", "period_name"]
BACKFILL_WATERMARK_RULE = MarkRule(
    keys=["ledger_code"], column="updated_at", after="after_ts", until="until_ts"
)


def get_latest_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate to the latest revision of each line, returning `line_id`, `revision` and `columns`."""
    return latest_per_key(
        lines.select("line_id", "revision", *columns), ["line_id"], ["revision"]
    )


def mark_set(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a manually maintained set of watermarks by name: "backfill" or "reopen"."""
    return read_source(spark, data_dir, "load_marks").filter(F.col("mark_set") == name)


def read_account_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "ledger_accounts").select(
        "account_id", "account_code"
    )


def shapeless_amounts(field: StructField) -> StructField:
    """Map debit and credit to the default decimal precision and scale, since the source declares neither."""
    return (
        StructField(field.name, resolve_decimal_type(None, None))
        if field.name in ("debit", "credit")
        else field
    )

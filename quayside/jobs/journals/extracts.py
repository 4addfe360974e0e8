"""Individual load steps applied to journal headers: name normalization, type mapping, raw payload, audit columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import json_values as J
from quayside.jobs.warehouse import make_prod_audit, read_source
from quayside.operators.audit import RAW, add_audit_columns
from quayside.operators.conform import conform
from quayside.operators.mappers import (
    SourceType,
    with_source_type,
    folded_names,
    oracle_mapper,
)
from quayside.plans.load import transform_rows

# Name and declared type of each journal column in the source ledger database.
SOURCE_COLUMNS = {
    "journal_id": ("JOURNAL_ID", SourceType("NUMBER", 19, 0)),
    "period_name": ("MÅNED", SourceType("VARCHAR")),
    "status": ("STATUS", SourceType("CHAR")),
    "title": ("TITLE", SourceType("VARCHAR")),
    "control_total": ("BELØP", SourceType("NUMBER", 18, 2)),
    "created_at": ("FØRT", SourceType("DATE")),
    "posted_at": ("POSTED_AT", SourceType("TIMESTAMP")),
}


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the journal column names to ASCII identifiers, leaving values unchanged."""
    return conform(_read_with_source_names(spark, data_dir), folded_names)


def conform_oracle_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the Oracle type mapping to the journals: NUMBER to decimal, DATE to timestamp, the rest to string."""
    return conform(_read_with_source_names(spark, data_dir), oracle_mapper)


def stamp_load_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the five audit columns for a single run to the journals."""
    return add_audit_columns(
        read_source(spark, data_dir, "ledger_journals"), make_prod_audit("journals")
    )


def capture_raw_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each journal's raw payload, selected fields extracted from it, and the keys whose value is null."""
    extract = _read_with_source_names(spark, data_dir).drop("STATUS", "FØRT")
    null_fields = F.map_filter(
        J.get_all_members(F.col(RAW)), lambda _, value: F.is_variant_null(value)
    )
    return transform_rows(extract, mapper=oracle_mapper, raw=True).select(
        F.variant_get(RAW, "$.journal_id", "bigint").alias("journal_id"),
        F.to_json(RAW).alias("raw"),
        *(
            F.variant_get(RAW, f"$.{key}", "string").alias(f"raw_{key}")
            for key in ("title", "belop", "posted_at")
        ),
        F.array_join(F.sort_array(F.map_keys(null_fields)), ",").alias("null_keys"),
    )


def _read_with_source_names(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = (
        with_source_type(F.col(column), *source_spec)
        for column, source_spec in SOURCE_COLUMNS.items()
    )
    return read_source(spark, data_dir, "ledger_journals").select(*columns)

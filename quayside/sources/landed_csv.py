"""Validate landed CSV files, each with its own header, and parse them into typed columns.

`files` is any DataFrame with a file's text in `content`, such as the output of `read_landed_files`. Header names
are matched case-insensitively and in any order; the first occurrence of a duplicate name is used. Columns not in
the schema are ignored. Missing columns and empty fields become null, and values are not trimmed.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from quayside.errors import SchemaMismatchError
from quayside.functions.columns import named
from quayside.functions.csv_text import (
    is_well_formed,
    split_fields,
    split_records,
    strip_byte_order_mark,
)
from quayside.functions.text import parse_strict
from quayside.operators.conform import as_schema
from quayside.operators.joins import join_group_stats
from quayside.storage import escape_glob_path, materialize

BAD_CSV = "bad_csv"
RAGGED = "ragged"


@dataclass(frozen=True)
class CheckedFiles:
    """Record-level validation results for a set of files.

    `records` has the `keys` that identify a file, a 1-based record_no, the typed columns of `schema`, and reason
    and bad_value for invalid records. The reason is either ragged (wrong field count) or the name of the first
    column that fails to parse. A file with malformed quoting yields only a record 0 with the reason bad_csv.
    """

    records: DataFrame
    keys: Sequence[str]
    schema: StructType

    def stored(self) -> "CheckedFiles":
        """Return a copy with `records` materialized, so the files are parsed once rather than for each result."""
        return replace(self, records=materialize(self.records, "checked-records"))

    def good_records(self) -> DataFrame:
        """Return the valid records, including those from files that also contain invalid ones."""
        return self.records.filter(F.col("reason").isNull()).select(
            *self.keys, *map(named, self.schema.names)
        )

    def bad_records(self) -> DataFrame:
        """Return the records that failed validation."""
        invalid_records = self.records.filter(F.col("reason").isNotNull())
        return invalid_records.select(*self.keys, "record_no", "reason", "bad_value")

    def accepted_records(self) -> DataFrame:
        """Return the records of files that contain no invalid records."""
        rejected_keys = self.bad_records().select(*self.keys).distinct()
        return join_group_stats(
            self.good_records(), rejected_keys, self.keys, "left_anti"
        )

    def rejected_files(self) -> DataFrame:
        """Return one row per rejected file, with its first invalid record and its invalid record count."""
        first_error = F.min_by(
            F.struct("record_no", "reason", "bad_value"), "record_no"
        ).alias("first")
        file_errors = (
            self.bad_records()
            .groupBy(*self.keys)
            .agg(first_error, F.count("*").alias("n_bad_records"))
        )
        return file_errors.select(*self.keys, "first.*", "n_bad_records")


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a landing folder as one row per file: file_name, landed_at, content. See `read_csv_by_name` for huge files."""
    return spark.read.text(escape_glob_path(folder), wholetext=True).select(
        "_metadata.file_name",
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("landed_at"),
        F.col("value").alias("content"),
    )


def validate_files(
    files: DataFrame, schema: StructType | str, keys: Sequence[str]
) -> CheckedFiles:
    """Split, parse and validate every record. Records are rebalanced after splitting to avoid skew from large files."""
    schema = as_schema(schema)
    if conflicting_names := sorted(
        {name.lower() for name in schema.names}
        & {*keys, "record_no", "reason", "bad_value"}
    ):
        raise SchemaMismatchError(
            f"The column names {conflicting_names} are needed for the verdicts"
        )
    records = (
        _split_into_records(files, schema, keys)
        .hint("rebalance")
        .withColumn("_fields", split_fields(F.col("_record")))
    )
    fields = F.col("_fields")
    raw_values = {
        column.name: F.nullif(F.get(fields, F.get("_positions", index)), F.lit(""))
        for index, column in enumerate(schema)
    }
    parsed_values = [
        parse_strict(raw_values[column.name], column.dataType).alias(column.name)
        for column in schema
    ]

    def build_error(reason: str, bad_value: Column | None = None) -> Column:
        return F.struct(
            F.lit(reason).alias("reason"),
            F.lit(bad_value).cast("string").alias("bad_value"),
        )

    error = F.when(F.col("record_no") == 0, build_error(BAD_CSV))
    error = error.when(F.array_size(fields) != F.col("_width"), build_error(RAGGED))
    for column in schema:
        if not isinstance(column.dataType, StringType):
            parse_failed = (
                named(column.name).isNull() & raw_values[column.name].isNotNull()
            )
            error = error.when(
                parse_failed, build_error(column.name, raw_values[column.name])
            )
    # Emit the error through a generator so that it is evaluated once, regardless of downstream filters.
    validated_records = records.select("*", *parsed_values).select(
        *keys, "record_no", *map(named, schema.names), F.inline(F.array(error))
    )
    return CheckedFiles(validated_records, keys, schema)


def _split_into_records(
    files: DataFrame, schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """Return one row per data record, with the header's field count and the header position of each `schema` column."""
    text = F.col("_text")
    is_readable = F.col("_is_readable")
    header = F.transform(split_fields(F.get("_records", 0)), F.lower)
    positions = F.array(
        *(
            F.array_position("_header", name.lower()).cast("int") - 1
            for name in schema.names
        )
    )
    return (
        files.select(*keys, strip_byte_order_mark(F.col("content")).alias("_text"))
        .withColumn("_is_readable", is_well_formed(text))
        .withColumn(
            "_records",
            F.when(is_readable, split_records(text)).otherwise(F.array(F.lit(None))),
        )
        .withColumn("_header", header)
        .withColumns({"_width": F.array_size("_header"), "_positions": positions})
        .select("*", F.posexplode_outer("_records").alias("record_no", "_record"))
        .filter(~is_readable | (F.col("record_no") > 0))
        .select(*keys, "_width", "_positions", "record_no", "_record")
    )

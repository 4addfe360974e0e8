"""Shared readers and column expressions for facility service responses and records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import json_values as J
from quayside.jobs.warehouse import read_source
from quayside.sources.view_envelopes import open_envelopes, record_text

VIEW_KEY = ["site_id", "view_name"]
FETCH_ORDER = ["fetched_at", "response_id"]


def read_envelopes(
    spark: SparkSession, data_dir: str, view_name: str | None = None
) -> DataFrame:
    """Read and parse the response envelopes, optionally filtered to one view."""
    responses = read_source(spark, data_dir, "view_responses")
    return open_envelopes(
        responses
        if view_name is None
        else responses.filter(F.col("view_name") == view_name)
    )


def record_id() -> Column:
    """Extract the record's `Id` field, or null if it is not an integer."""
    return J.as_integer(J.get_member(F.col("raw"), "Id")).alias("record_id")


def building() -> Column:
    """Extract the record's `Building` field, or null if it is not a string."""
    return J.as_string(J.get_member(F.col("raw"), "Building")).alias("building")


def raw_record_column() -> Column:
    return record_text().alias("raw")

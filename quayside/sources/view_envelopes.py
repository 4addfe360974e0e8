"""Parse the JSON response envelopes in which a facility service returns a view.

An envelope is an object with Success, Message, TotalNumberOfRecords and DataTable. DataTable is a string containing
a nested JSON document, whose `table` array holds the records. `responses` is any DataFrame with the envelope text
in `body`; its other columns are passed through. Parsing does not shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import json_values as J
from quayside.operators.joins import join_group_stats, latest_per_key
from quayside.session import apply_exact_json_settings
from quayside.storage import materialize


def open_envelopes(responses: DataFrame) -> DataFrame:
    """Parse each response into one row with `records`, `outcome`, `message`, `n_records` and `n_announced`.

    The outcome is the first match among bad_body, refused, bad_table, miscount and ok. Only the last two count
    as *successful* and have records. A malformed response never fails the job or affects other responses.
    """
    apply_exact_json_settings(responses.sparkSession)
    passthrough_columns = [name for name in responses.columns if name != "body"]
    envelope = J.parse_members(
        F.col("body"), "Success", "Message", "TotalNumberOfRecords", DataTable="string"
    )
    succeeded = J.as_boolean(F.col("_envelope.Success")).eqNullSafe(True)
    table = F.col("_table")
    n_records = F.array_size("records")
    parsed = _with_column_evaluated_once(responses, "_envelope", envelope)
    parsed = _with_column_evaluated_once(
        parsed,
        "_table",
        F.when(succeeded & ~_has_unquoted_table(), F.col("_envelope.DataTable")),
    )
    parsed = parsed.withColumn("_envelope", F.col("_envelope").dropFields("DataTable"))
    parsed = _with_column_evaluated_once(
        parsed, "records", J.parse_array_elements(table, "table")
    )
    exact_texts = F.transform(
        J.parse_array_elements(J.escape_inexact_numbers(table), "table"), J.exact_text
    )
    reported_count = F.when(
        n_records.isNotNull(), J.as_integer(F.col("_envelope.TotalNumberOfRecords"))
    )
    outcome = (
        F.when(F.col("_envelope").isNull(), "bad_body")
        .when(~succeeded, "refused")
        .when(n_records.isNull(), "bad_table")
        .when(reported_count != n_records, "miscount")
        .otherwise("ok")
    )
    return parsed.select(
        *passthrough_columns,
        outcome.alias("outcome"),
        F.when(~succeeded, J.as_string(F.col("_envelope.Message"))).alias("message"),
        n_records.cast("bigint").alias("n_records"),
        reported_count.alias("n_announced"),
        "records",
        F.when(n_records.isNotNull() & J.has_inexact_number(table), exact_texts).alias(
            "exact_texts"
        ),
    )


def good_responses(envelopes: DataFrame) -> DataFrame:
    """Return the parsed envelopes that contain a table of records, even an empty one."""
    return envelopes.filter(F.col("n_records").isNotNull())


def get_failed_responses(envelopes: DataFrame) -> DataFrame:
    """Return the parsed envelopes that have no table of records, with their outcome and any service message."""
    return envelopes.filter(F.col("n_records").isNull()).drop(
        "n_records", "n_announced", "records", "exact_texts"
    )


def get_latest_successful_responses(
    responses: DataFrame, view_keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the parsed envelope of each view's latest successful response by `order_by`, which must have no ties.

    Earlier responses are parsed only for views whose latest response failed. No response is parsed twice.
    """
    latest_keys = materialize(
        latest_per_key(responses.select(*view_keys, *order_by), view_keys, order_by),
        "last-responses",
    )
    latest_envelopes = materialize(
        open_envelopes(
            join_group_stats(responses, latest_keys, latest_keys.columns, "left_semi")
        ),
        "last-envelopes",
    )
    failed_views = materialize(
        get_failed_responses(latest_envelopes).select(
            *view_keys, F.struct(*order_by).alias("_failed")
        ),
        "failed-views",
    )
    earlier_responses = (
        join_group_stats(responses, failed_views, view_keys, "inner")
        .filter(F.struct(*order_by) < F.col("_failed"))
        .drop("_failed")
    )
    return good_responses(latest_envelopes).unionByName(
        latest_per_key(
            good_responses(open_envelopes(earlier_responses)), view_keys, order_by
        )
    )


def explode_records(envelopes: DataFrame) -> DataFrame:
    """Explode parsed envelopes into one row per record, with a 1-based `record_no` and the VARIANT column `raw`.

    VARIANT rounds numbers that have an exponent or more than 38 digits. Records with such numbers also keep their
    exact text in `raw_exact`, which is null otherwise. Use `record_text` to get the lossless text of any record.
    """
    envelope_columns = (
        "outcome",
        "message",
        "n_records",
        "n_announced",
        "records",
        "exact_texts",
    )
    passthrough_columns = [
        name for name in envelopes.columns if name not in envelope_columns
    ]
    records_with_text = F.arrays_zip(
        "records", F.coalesce("exact_texts", F.array()).alias("text")
    )
    records = envelopes.select(
        *passthrough_columns,
        F.posexplode(records_with_text).alias("_position", "_record"),
    )
    text = F.col("_record.text")
    return records.select(
        *passthrough_columns,
        (F.col("_position") + 1).alias("record_no"),
        F.col("_record.records").alias("raw"),
        F.when(J.has_inexact_number(text), text).alias("raw_exact"),
    )


def get_responses_without_records(
    responses: DataFrame, records: DataFrame, key: str
) -> DataFrame:
    """Return the parsed envelopes of the responses whose `key` has no match in the stored `records`.

    This small subset includes every failed or empty response, so they can be found without re-parsing the rest.
    """
    unmatched_keys = materialize(
        responses.select(key).subtract(records.select(key)), "barren-responses"
    )
    return open_envelopes(responses.join(unmatched_keys, key))


def record_text() -> Column:
    """Return the JSON text of a record from `explode_records`, preserving full numeric precision."""
    return F.coalesce("raw_exact", F.to_json("raw"))


def _has_unquoted_table() -> Column:
    """Check whether DataTable is a JSON object, which is indistinguishable from a JSON-encoded string once read as text."""
    body = F.col("body")
    is_object = J.parse_members(body, DataTable="struct<table: string>")[
        "DataTable"
    ].isNotNull()
    return F.when(body.rlike(r'"(?<!\\")\s*+:\s*+\{'), is_object).otherwise(False)


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator, so that predicate pushdown does not re-evaluate it."""
    return df.withColumn(name, F.explode(F.array(value)))

"""Load the facility service's views as raw JSON records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions import json_values as J
from quayside.jobs.facility.inputs import (
    FETCH_ORDER,
    VIEW_KEY,
    building,
    read_envelopes,
    raw_record_column,
    record_id,
)
from quayside.jobs.warehouse import make_prod_audit, read_source, make_target
from quayside.operators.audit import JOB_NAME, LOAD_TIME, add_audit_columns
from quayside.operators.joins import latest_per_key
from quayside.plans.load import run_load
from quayside.sinks.csv_files import CsvSink
from quayside.sinks.merged_table import MergedTable, MergeRule
from quayside.sinks.tables import TableSink
from quayside.sources.csv_folders import read_csv
from quayside.sources.view_envelopes import (
    explode_records,
    get_failed_responses,
    get_latest_successful_responses,
    open_envelopes,
    get_responses_without_records,
)
from quayside.sources.view_service import RecordedViewService, fetch_views
from quayside.storage import materialize, new_scratch_path
from quayside.streaming.batches import (
    StreamConfig,
    append_idempotent,
    start_foreach_batch,
)
from quayside.streaming.replay import replay

# Keep the latest version of each record, with its first-seen timestamp and the number of responses containing it.
LATEST_VERSION_MERGE_RULE = MergeRule(
    [*VIEW_KEY, "record_id"],
    latest_by=["last_seen", "response_id"],
    reduce={"first_seen": "min", "n_responses": "sum"},
)


def scan_json_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every view and classify each response envelope as unreadable, refused, miscounted or ok."""
    views = (
        read_source(spark, data_dir, "view_responses").select("view_name").distinct()
    )
    envelopes = fetch_views(
        RecordedViewService(read_source(spark, data_dir, "view_responses")), views
    )
    return envelopes.select(
        "response_id", "view_name", "outcome", "message", "n_records", "n_announced"
    )


def explode_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode successful responses into one row per record, with its JSON type, ID and key count."""
    return explode_records(read_envelopes(spark, data_dir)).select(
        "response_id",
        "record_no",
        J.json_type(F.col("raw")).alias("json_type"),
        record_id(),
        F.array_size(F.map_keys(J.get_all_members(F.col("raw")))).alias("n_keys"),
    )


def facility_view_load(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Append the records of all successful responses, with the view name and fetch time as audit columns.

    Failed responses are written to a side table along with the service's error message.
    """
    responses = read_source(spark, data_dir, "view_responses")
    target = make_target(spark, database, "facility_history")
    records = explode_records(open_envelopes(responses))
    run_load(
        add_audit_columns(
            records,
            make_prod_audit("facility"),
            job_name="view_name",
            load_time="fetched_at",
        ),
        TableSink(target),
    )
    target.beside("failed").append(
        get_failed_responses(
            get_responses_without_records(responses, target.latest(), "response_id")
        )
    )
    return target.history().select(
        "response_id",
        "record_no",
        raw_record_column(),
        record_id(),
        building(),
        JOB_NAME,
        LOAD_TIME,
    )


def facility_view_snapshot(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish a snapshot of the latest successful response per site and view, even if that response is empty."""
    latest_responses = get_latest_successful_responses(
        read_source(spark, data_dir, "view_responses"), VIEW_KEY, FETCH_ORDER
    )
    target = make_target(spark, database, "facility_current")
    run_load(explode_records(latest_responses), TableSink(target, "snapshot"))
    return target.latest().select(
        *VIEW_KEY,
        "response_id",
        "record_no",
        raw_record_column(),
        record_id(),
        building()
    )


def facility_view_to_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export work orders to CSV with one JSON record per row, then read back each order's text."""
    records = explode_records(read_envelopes(spark, data_dir, "work_orders")).select(
        "response_id", raw_record_column()
    )
    report = run_load(
        records, CsvSink(folder or new_scratch_path(spark, "work-orders-csv"))
    )
    exported_df = read_csv(spark, report.result, report.columns)
    return exported_df.withColumn(
        "order", J.members(F.parse_json("raw"), "Id", "Text")
    ).select(
        F.col("response_id").cast("bigint"),
        "raw",
        J.as_integer(F.col("order.Id")).alias("record_id"),
        J.as_string(F.col("order.Text")).alias("order_text"),
    )


def stream_facility_records(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Replay the stored responses as a stream and upsert the latest version of each record."""
    table = MergedTable(
        make_target(spark, database, "facility_records"), LATEST_VERSION_MERGE_RULE
    )
    replay(
        partial(start_last_versions, table=table),
        read_source(spark, data_dir, "view_responses"),
    )
    return table.read().select(
        *VIEW_KEY,
        "record_id",
        "response_id",
        raw_record_column(),
        building(),
        "first_seen",
        "last_seen",
        "n_responses"
    )


def start_last_versions(
    responses: DataFrame, table: MergedTable, progress: StreamConfig
) -> StreamingQuery:
    """Start a stream that upserts each micro-batch's records into `table` and quarantines failed responses."""

    def merge_batch(batch_df: DataFrame, run_id: str) -> bool:
        envelopes = open_envelopes(batch_df).persist()
        try:
            append_idempotent(
                table.target.beside("failed"), get_failed_responses(envelopes), run_id
            )
            return table.merge(deduplicate_response_records(envelopes), run_id)
        finally:
            envelopes.unpersist()

    return start_foreach_batch(responses, progress, merge_batch)


def deduplicate_response_records(envelopes: DataFrame) -> DataFrame:
    """Keep the last record per ID in each successful response, counting it as a single occurrence."""
    records = (
        explode_records(envelopes)
        .select("*", record_id())
        .filter(F.col("record_id").isNotNull())
    )
    tracking_columns = {
        "first_seen": F.col("fetched_at"),
        "last_seen": F.col("fetched_at"),
        "n_responses": F.lit(1),
    }
    deduplicated_df = latest_per_key(
        records, ["response_id", "record_id"], ["record_no"]
    )
    return deduplicated_df.withColumns(tracking_columns).drop("fetched_at")

"""Build a run log from batch outcomes, using the schema that the monitoring jobs expect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import constant
from quayside.operators.audit import Audit
from quayside.operators.conform import fit_to_schema
from quayside.operators.small_tables import union_balanced, from_records
from quayside.plans.batch import LoadOutcome
from quayside.sinks.base import FILE_STATS_COLUMNS

RUN_LOG_COLUMNS = """
    run_id string, job_name string, source_env string, source_kind string, sink_kind string, status string,
    created_at timestamp_ntz, started_at timestamp_ntz, stopped_at timestamp_ntz, error_message string,
    batches array<struct<
        file_no: int, started_at: timestamp_ntz, stopped_at: timestamp_ntz, n_rows: bigint, size_bytes: bigint>>"""


def build_run_log(
    spark: SparkSession, outcomes: Sequence[LoadOutcome], audit: Audit
) -> DataFrame:
    """Return one row per load with its file statistics or error message. `source_kind` is the load's mapping name."""

    def build_log_entry(outcome: LoadOutcome) -> DataFrame:
        record = {
            "run_id": f"{audit.run_id}/{outcome.spec.name}",
            "job_name": outcome.spec.name,
            "source_env": audit.source_env,
            "source_kind": outcome.spec.mapping,
            "sink_kind": "table",
            "status": outcome.status,
            "created_at": audit.load_time,
            "started_at": outcome.started_at,
            "stopped_at": outcome.stopped_at,
            "error_message": outcome.error_message,
        }
        if outcome.files is None:
            return from_records(spark, [record], RUN_LOG_COLUMNS)
        stats_df = outcome.files.agg(
            F.sort_array(F.collect_list(F.struct(*FILE_STATS_COLUMNS))).alias("batches")
        )
        return fit_to_schema(
            stats_df.withColumns(
                {name: constant(value) for name, value in record.items()}
            ),
            RUN_LOG_COLUMNS,
        )

    return union_balanced(
        [from_records(spark, [], RUN_LOG_COLUMNS), *map(build_log_entry, outcomes)]
    )

"""Atomic maintenance operations on history tables: compaction, rollback and erasure."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import named
from quayside.operators.audit import LOAD_TIME, RAW, RUN_ID, drop_raw_fields
from quayside.operators.history import compact_records
from quayside.session import apply_exact_json_settings
from quayside.sinks import catalog
from quayside.sinks.staging import BATCH_COLUMN
from quayside.sinks.target import Target
from quayside.storage import materialize


def compact_history(target: Target, key: str, retention: timedelta) -> None:
    """Deduplicate the history and compact old rows.

    Of the rows loaded more than `retention` before the last load, only the latest per `key` is kept.
    """
    target.recover()
    target.rewrite_history(
        compact_records(target.history(with_batch=True), key, retention)
    )


def roll_back_runs(target: Target, is_bad: Column, key: str) -> DataFrame:
    """Remove every run containing a row that matches `is_bad` from the history and latest-load tables.

    If those runs have their own partitions, as append loads do, a single catalog command drops them. Otherwise the
    history is rewritten. Returns one row per affected `key`, with the number of removed rows in n_removed and their
    latest load time in last_removed_at. A removed run is still recorded as published, so reloading needs a new run ID.
    """
    target.recover()
    history_df = target.history(with_batch=True)
    bad_runs_df = materialize(
        history_df.filter(is_bad).select(F.col(RUN_ID).alias("_bad_run")).distinct(),
        "bad-runs",
    )
    join_condition = F.col(RUN_ID) == F.col("_bad_run")
    removal_stats_df = (
        history_df.join(bad_runs_df, join_condition, "left_semi")
        .groupBy(key)
        .agg(F.count("*").alias("n_removed"), F.max(LOAD_TIME).alias("last_removed_at"))
    )
    removal_stats_df = materialize(removal_stats_df, "removed")
    affected_batches = (
        history_df.join(bad_runs_df, join_condition, "left")
        .groupBy(BATCH_COLUMN)
        .agg(F.count("_bad_run").alias("n_bad"), F.count("*").alias("n_rows"))
        .filter(F.col("n_bad") > 0)
        .collect()
    )
    # Update the history last, so that a retry after a failure finds the same runs and completes the rollback.
    if affected_batches and (latest_df := target.latest()) is not None:
        target.replace(
            latest_df.join(bad_runs_df, join_condition, "left_anti"),
            target.last_run_id(),
        )
    if all(batch.n_bad == batch.n_rows for batch in affected_batches):
        catalog.drop_partitions(
            target.spark,
            target.name,
            BATCH_COLUMN,
            [str(batch[BATCH_COLUMN]) for batch in affected_batches],
        )
    else:
        target.rewrite_history(
            history_df.join(bad_runs_df, join_condition, "left_anti")
        )
    return removal_stats_df


def erase_values(
    target: Target,
    keys: DataFrame,
    columns: Sequence[str],
    raw_keys: Sequence[str] = (),
) -> None:
    """Set `columns` to null and remove `raw_keys` from the raw copy in every row that matches `keys`.

    In those rows, a raw copy that is not a JSON object is set to null, since it may still contain the data. The
    latest-load table and then the history are each replaced atomically, and their old files are deleted. The
    operation is idempotent.
    """
    target.recover()
    apply_exact_json_settings(target.spark)
    erasure_keys_df = materialize(
        keys.distinct().withColumn("_is_erased", F.lit(True)), "erased-keys"
    )

    def redact(df: DataFrame) -> DataFrame:
        replacements = dict.fromkeys(columns, F.lit(None)) | (
            {RAW: drop_raw_fields(df, raw_keys)} if raw_keys else {}
        )
        updates = {
            name: F.when(F.col("_is_erased"), value).otherwise(named(name))
            for name, value in replacements.items()
        }
        return (
            df.join(erasure_keys_df, keys.columns, "left")
            .withColumns(updates)
            .select(*map(named, df.columns))
        )

    if (latest_df := target.latest()) is not None:
        target.replace(redact(latest_df), target.last_run_id())
    if target.postfix and (history_df := target.history(with_batch=True)) is not None:
        target.rewrite_history(redact(history_df))

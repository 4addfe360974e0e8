"""Atomic table replacement with recovery from interrupted runs.

Data is written to `<table>__stage`, which is marked complete once the write finishes. The remaining steps are catalog
operations, and their progress can be inferred from which tables exist:

    staged     the staging table is complete
    appended   the staged rows have been added to the history table (append loads only)
    set_aside  the old table has been renamed to `<table>__backup`
    swapped    the staging table has been renamed to `<table>`; the backup is dropped next

`recover` drops an incomplete staging table and rolls a complete one forward through the remaining steps.
Concurrent writers to the same table are not supported.
"""

import hashlib
import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.errors import LoadError
from quayside.operators.conform import fit_to_schema
from quayside.sinks import catalog

logger = logging.getLogger(__name__)

STAGING_SUFFIX = "__stage"
BACKUP_SUFFIX = "__backup"
BATCH_COLUMN = "_load__batch"
# Sized so that the run ID digests fit the Hive metastore's 4,000-character limit on a table property.
MAX_RECENT_RUNS = 200

_COMPLETE_PROPERTY = "quayside.complete"
_RUN_ID_PROPERTY = "quayside.run_id"
_RECENT_RUNS_PROPERTY = "quayside.recent_runs"
_APPEND_PROPERTY = "quayside.append"

StepListener = Callable[[str, str], None]


@dataclass(frozen=True)
class PendingAppend:
    """An idempotent plan for appending a staged load to a history table, stored in the staging table's properties.

    register  the load is already in the directory of partition `number`; register it and add any new columns
    rewrite   the load widens column types; rewrite the history table with the load as partition `number`
    insert    the history table is user-managed and had `number` rows before the append; insert the load into it
    """

    history: str
    method: Literal["register", "rewrite", "insert"]
    number: int
    adds_columns: bool = False

    def apply(self, spark: SparkSession, staging_table: str) -> None:
        {"register": self._register, "rewrite": self._rewrite, "insert": self._insert}[
            self.method
        ](spark, staging_table)

    def _register(self, spark: SparkSession, staging_table: str) -> None:
        if self.adds_columns:
            num_existing_columns = len(
                catalog.read_table(spark, self.history).drop(BATCH_COLUMN).columns
            )
            if new_columns := catalog.read_table(spark, staging_table).schema[
                num_existing_columns:
            ]:
                catalog.add_columns(spark, self.history, new_columns)
        catalog.add_partition(spark, self.history, BATCH_COLUMN, str(self.number))

    def _rewrite(self, spark: SparkSession, staging_table: str) -> None:
        recover(spark, self.history)
        staged_df = catalog.read_table(spark, staging_table).withColumn(
            BATCH_COLUMN, F.lit(self.number)
        )
        history_df = catalog.read_table(spark, self.history)
        if history_df.dtypes != staged_df.dtypes:
            schema = staged_df.schema.toNullable()
            replace_table(
                fit_to_schema(history_df, schema).union(staged_df),
                self.history,
                schema=schema,
                partition_by=BATCH_COLUMN,
            )

    def _insert(self, spark: SparkSession, staging_table: str) -> None:
        staged_df = catalog.read_table(spark, staging_table)
        row_count_delta = catalog.read_table(spark, self.history).count() - self.number
        if row_count_delta == 0:
            staged_df.write.insertInto(self.history)
        elif row_count_delta != staged_df.count():
            raise LoadError(
                f"{self.history} changed by {row_count_delta} rows while {staging_table} was being appended"
            )


def log_step(table: str, step: str) -> None:
    logger.info("%s: %s", table, step)


def replace_table(
    df: DataFrame,
    table: str,
    *,
    run_id: str | None = None,
    schema: StructType | None = None,
    partition_by: str | None = None,
    location: str | None = None,
    append: PendingAppend | None = None,
    on_step: StepListener = log_step,
) -> None:
    """Write `df` to a staging table and swap it in as `table`. `df` may itself read from `table`.

    The table is created with `schema`, defaulting to that of `df`. `on_step` is called after each completed step.
    """
    spark = df.sparkSession
    staging_table = table + STAGING_SUFFIX
    recover(spark, table)
    table_info = catalog.describe_owned_table(spark, table)
    recent_runs = _get_recent_run_ids(table_info)
    properties = {}
    if run_id is not None:
        recent_runs = list(dict.fromkeys([*recent_runs, _digest(run_id)]))
        properties[_RUN_ID_PROPERTY] = run_id
    if append:
        properties[_APPEND_PROPERTY] = json.dumps(asdict(append))
    properties[_RECENT_RUNS_PROPERTY] = " ".join(recent_runs[-MAX_RECENT_RUNS:])
    partition_columns = [partition_by] if partition_by else []
    catalog.create_table(
        spark,
        staging_table,
        schema or df.schema,
        partition_by=partition_columns,
        location=location,
        properties=properties,
    )
    # Overwrite an explicit location, which may contain files from a failed attempt. On failure, the staging table is
    # left for the next run to drop, because cancelled tasks may still be writing to it.
    df.write.insertInto(staging_table, overwrite=location is not None)
    catalog.set_properties(spark, staging_table, {_COMPLETE_PROPERTY: "true"})
    on_step(table, "staged")
    _publish(spark, table, properties, table_info is not None, on_step)
    if partition_by:
        catalog.recover_partitions(spark, table)


def recover(spark: SparkSession, table: str) -> bool:
    """Complete or roll back an interrupted replacement of `table`. Return True if a load was completed."""
    staging_table = table + STAGING_SUFFIX
    backup_table = table + BACKUP_SUFFIX
    if staging_info := catalog.describe_owned_table(spark, staging_table):
        if _COMPLETE_PROPERTY in staging_info.properties:
            _publish(
                spark,
                table,
                staging_info.properties,
                catalog.describe_owned_table(spark, table) is not None,
                log_step,
            )
            return True
        catalog.drop_table(spark, staging_table)
    if catalog.describe_owned_table(spark, backup_table):
        if spark.catalog.tableExists(table):
            catalog.drop_table(spark, backup_table)
            return True
        catalog.rename_table(spark, backup_table, table)
    return False


def get_published_run_id(spark: SparkSession, table: str) -> str | None:
    """Return the ID of the run that published the table's current data, or None if no ID was recorded."""
    table_info = catalog.describe_owned_table(spark, table)
    return table_info.properties.get(_RUN_ID_PROPERTY) if table_info else None


def has_published(spark: SparkSession, table: str, run_id: str) -> bool:
    """Return whether `run_id` is among the last `MAX_RECENT_RUNS` runs that replaced the table."""
    return _digest(run_id) in _get_recent_run_ids(
        catalog.describe_owned_table(spark, table)
    )


def _get_recent_run_ids(table: catalog.TableInfo | None) -> list[str]:
    return table.properties.get(_RECENT_RUNS_PROPERTY, "").split() if table else []


def _digest(run_id: str) -> str:
    return hashlib.sha256(run_id.encode()).hexdigest()[:16]


def _publish(
    spark: SparkSession,
    table: str,
    properties: Mapping,
    table_exists: bool,
    on_step: StepListener,
) -> None:
    if _APPEND_PROPERTY in properties:
        PendingAppend(**json.loads(properties[_APPEND_PROPERTY])).apply(
            spark, table + STAGING_SUFFIX
        )
        on_step(table, "appended")
    if table_exists:
        catalog.rename_table(spark, table, table + BACKUP_SUFFIX)
        on_step(table, "set_aside")
    catalog.rename_table(spark, table + STAGING_SUFFIX, table)
    on_step(table, "swapped")
    catalog.drop_table(spark, table + BACKUP_SUFFIX)

"""A load target: an append-only history table and a companion table holding the latest load.

The history table is partitioned by `_load__batch`, with one partition per load. Each load is staged directly in its
partition directory and is invisible to readers until the partition is registered. An append is therefore a single
atomic catalog operation, and data is written only once because the latest-load table shares the same files.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from quayside.errors import UnmanagedTableError, SchemaMismatchError
from quayside.functions.columns import named
from quayside.operators.conform import fit_to_schema, validate_column_names
from quayside.operators.schema_changes import (
    SchemaChange,
    evolve_schema,
    validate_lossless_cast,
)
from quayside.sinks import catalog, staging
from quayside.sinks.staging import BATCH_COLUMN, PendingAppend, StepListener, log_step

LATEST_SUFFIX = "__transient"


@dataclass(frozen=True)
class Target:
    """The history table `name` and the latest-load or snapshot table `name + postfix`.

    If `existing` is set, the history table is a regular, user-managed table. Staged loads are inserted into it, and
    its schema, location and existing rows are never modified.
    """

    spark: SparkSession
    name: str
    postfix: str = LATEST_SUFFIX
    existing: bool = False

    def __post_init__(self) -> None:
        catalog.validate_table_name(self.name)
        catalog.validate_table_name(self.latest_name)
        if self.postfix.lower() in (staging.STAGING_SUFFIX, staging.BACKUP_SUFFIX):
            raise ValueError(f"The postfix {self.postfix!r} is reserved for publishing")

    @property
    def latest_name(self) -> str:
        return self.name + self.postfix

    def beside(self, suffix: str) -> "Target":
        """Return the companion target `<name>__<suffix>`, for example to store rejected records."""
        return Target(self.spark, f"{self.name}__{suffix}")

    def history(self, *, with_batch: bool = False) -> DataFrame | None:
        """Return all appended rows, or None if the history table does not exist yet."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        df = catalog.read_table(self.spark, self.name)
        return df if with_batch else df.drop(BATCH_COLUMN)

    def latest(self) -> DataFrame | None:
        """Return the most recent load (append or snapshot), or None if nothing has been loaded yet."""
        if not self.spark.catalog.tableExists(self.latest_name):
            return None
        return catalog.read_table(self.spark, self.latest_name)

    def batch_numbers(self) -> list[int]:
        """Return the sorted batch numbers of the history partitions, or an empty list if `existing` is set."""
        return (
            []
            if self.existing
            else sorted(map(int, catalog.list_partition_values(self.spark, self.name)))
        )

    def batch_location(self, batch_number: int) -> str:
        return f"{catalog.describe_owned_table(self.spark, self.name).location}/{BATCH_COLUMN}={batch_number}"

    def recover(self) -> bool:
        """Complete or roll back an interrupted run. Return True if a load was completed."""
        if self.postfix:
            staging.recover(self.spark, self.name)
        return staging.recover(self.spark, self.latest_name)

    def last_run_id(self) -> str | None:
        return staging.get_published_run_id(self.spark, self.latest_name)

    def has_published(self, run_id: str) -> bool:
        """Recover any interrupted run, then return whether the load for `run_id` has been published."""
        self.recover()
        return staging.has_published(self.spark, self.latest_name, run_id)

    def append(
        self,
        df: DataFrame,
        run_id: str | None = None,
        *,
        schema: StructType | None = None,
        evolve: bool = False,
        on_step: StepListener = log_step,
    ) -> SchemaChange:
        """Append `df` to the history table by column name, without deduplication, and publish it as the latest load.

        The first load creates the history table. Later loads are rejected if their column names differ or their types
        cannot be cast losslessly to the table's. With `evolve`, columns are instead added or widened in the same step
        that publishes the data. Only type widening rewrites the table.
        """
        if not self.postfix:
            raise ValueError(
                "Appending needs a postfix: the latest load would replace the history"
            )
        if evolve and self.existing:
            raise UnmanagedTableError(
                f"The columns of {self.name} are not a load's to change"
            )
        self.recover()
        target_schema = current_schema = self._stored_columns(schema or df.schema)
        if evolve:
            target_schema = evolve_schema(df.schema, current_schema, self.name)
        else:
            validate_column_names(df, current_schema, self.name)
            validate_lossless_cast(df.schema, current_schema, self.name)
        schema_change = SchemaChange.between(current_schema, df.schema, target_schema)
        append_plan = self._plan_append(schema_change)
        location = (
            self.batch_location(append_plan.number)
            if append_plan.method == "register"
            else None
        )
        conformed_df = fit_to_schema(df, target_schema)
        staging.replace_table(
            conformed_df,
            self.latest_name,
            run_id=run_id,
            schema=target_schema,
            location=location,
            append=append_plan,
            on_step=on_step,
        )
        self._refresh(df, self.name, self.latest_name)
        return schema_change

    def replace(
        self,
        df: DataFrame,
        run_id: str | None = None,
        *,
        schema: StructType | None = None,
        on_step: StepListener = log_step,
    ) -> None:
        """Overwrite the snapshot's data and schema with `df`, even if it is empty. The history table is unchanged."""
        staging.replace_table(
            df, self.latest_name, run_id=run_id, schema=schema, on_step=on_step
        )
        self._refresh(df, self.latest_name)

    def rewrite_history(self, df: DataFrame, run_id: str | None = None) -> None:
        """Overwrite the history table with `df`. Rows keep their partitions if `df` includes the batch column."""
        self.recover()
        self._detach_latest()
        batch_number = F.col(BATCH_COLUMN) if BATCH_COLUMN in df.columns else F.lit(1)
        data_columns = [named(name) for name in df.columns if name != BATCH_COLUMN]
        history_df = df.select(*data_columns, batch_number.alias(BATCH_COLUMN))
        staging.replace_table(
            history_df, self.name, run_id=run_id, partition_by=BATCH_COLUMN
        )
        self._refresh(df, self.name)

    def _stored_columns(self, initial_schema: StructType) -> StructType:
        if self.existing:
            return catalog.read_table(self.spark, self.name).schema
        if not self.spark.catalog.tableExists(self.name):
            table_schema = StructType(
                [*initial_schema, StructField(BATCH_COLUMN, IntegerType())]
            )
            catalog.create_table(
                self.spark, self.name, table_schema, partition_by=[BATCH_COLUMN]
            )
        table_schema = catalog.read_table(self.spark, self.name).schema
        if table_schema.names[-1] != BATCH_COLUMN:
            raise SchemaMismatchError(
                f"{self.name} is no history table; to append to it, use Target(..., existing=True)"
            )
        return table_schema[:-1]

    def _plan_append(self, schema_change: SchemaChange) -> PendingAppend:
        if self.existing:
            return PendingAppend(self.name, "insert", self.history().count())
        batch_number = max(self.batch_numbers(), default=0) + 1
        if schema_change.widened:
            self._detach_latest()
            return PendingAppend(self.name, "rewrite", batch_number)
        return PendingAppend(
            self.name, "register", batch_number, adds_columns=bool(schema_change.added)
        )

    def _detach_latest(self) -> None:
        """Copy the latest load to its own files if it shares them with the history table about to be replaced."""
        history_info, latest_info = (
            catalog.describe_owned_table(self.spark, name)
            for name in (self.name, self.latest_name)
        )
        if (
            history_info
            and latest_info
            and latest_info.location.startswith(history_info.location + "/")
        ):
            self.replace(self.latest(), self.last_run_id())

    def _refresh(self, written_df: DataFrame, *tables: str) -> None:
        """Refresh cached file listings, which go stale when another session (such as a streaming query's) writes."""
        if written_df.sparkSession is not self.spark:
            for table in tables:
                self.spark.catalog.refreshTable(table)

"""Sink that publishes a load to catalog tables."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quayside.operators.conform import as_schema, fit_to_schema
from quayside.operators.schema_changes import SchemaChange
from quayside.sinks.base import WriteResult, Sink, file_stats, get_parquet_file_stats
from quayside.sinks.staging import StepListener, log_step
from quayside.sinks.target import Target
from quayside.storage import materialize

Mode = Literal["append", "snapshot"]


@dataclass(frozen=True)
class TableSink(Sink):
    """Sink that fully stages a load, then appends it to the target's history table or replaces its snapshot.

    If `schema` is set, its column names, order and types override the source's. `evolve` enables schema evolution
    on the history table. For appends, the result in the run report is the `SchemaChange`. Retrying with the same job
    name and run ID completes an interrupted run and never appends the load twice.
    """

    target: Target
    mode: Mode = "append"
    schema: StructType | str | None = None
    on_step: StepListener = log_step
    evolve: bool = False

    def __post_init__(self) -> None:
        if self.mode not in ("append", "snapshot"):
            raise ValueError(f"The mode is 'append' or 'snapshot', not {self.mode!r}")
        if self.mode == "append" and not self.target.postfix:
            raise ValueError(
                "Appending needs a postfix: the latest load would replace the history"
            )

    def resume(self, run_id: str | None) -> WriteResult | None:
        started_at = datetime.now()
        if run_id is None or self.mode == "snapshot":
            # Rerunning a completed snapshot is safe and may be intentional, so only a recovered run is skipped.
            is_complete = (
                self.target.recover()
                and run_id is not None
                and self.target.last_run_id() == run_id
            )
        else:
            is_complete = self.target.has_published(run_id)
        if not is_complete:
            return None
        if self.target.last_run_id() == run_id:
            return self._delivery(None, started_at)
        return WriteResult(self.target.latest().columns, None)

    def write(self, df: DataFrame, run_id: str | None) -> WriteResult:
        started_at = datetime.now()
        schema = as_schema(self.schema) if self.schema else None
        publish = (
            partial(self.target.append, evolve=self.evolve)
            if self.mode == "append"
            else self.target.replace
        )
        schema_change = publish(
            fit_to_schema(df, schema) if schema else df,
            run_id,
            schema=schema,
            on_step=self.on_step,
        )
        return self._delivery(schema_change, started_at)

    def _delivery(
        self, schema_change: SchemaChange | None, started_at: datetime
    ) -> WriteResult:
        published_df = self.target.latest()
        finished_at = datetime.now()

        def compute_file_stats() -> DataFrame:
            return file_stats(
                get_parquet_file_stats(published_df), started_at, finished_at
            )

        # Files shared with the history table persist, so their footers can be read lazily. The next run deletes the rest.
        if (
            self.mode == "append"
            and not self.target.existing
            and not (schema_change and schema_change.widened)
        ):
            return WriteResult(published_df.columns, schema_change, compute_file_stats)
        file_stats_df = materialize(compute_file_stats(), "file-stats")
        return WriteResult(published_df.columns, schema_change, lambda: file_stats_df)

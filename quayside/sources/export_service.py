"""Fetch exports from a planning service: log in, describe, start, poll, list chunks and download."""

import time
from dataclasses import dataclass
from datetime import timedelta
from itertools import zip_longest
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.errors import ServiceError
from quayside.operators.mappers import SourceType, with_source_type
from quayside.sources.export_files import (
    COMPLETE,
    OK,
    ValidatedExports,
    list_expected_chunks,
    read_exports,
)

FINAL_STATES = (COMPLETE, "CANCELLED")


class ExportService(Protocol):
    """Transport interface. Each call handles a DataFrame of requests and appends the responses as columns."""

    def log_in(self) -> None:
        """Raise `AuthenticationError` if the service rejects the credentials."""

    def describe(self, exports: DataFrame) -> DataFrame:
        """Add header_names and data_types, which are null if the service has no metadata."""

    def start(self, exports: DataFrame) -> DataFrame:
        """Start the exports and add task_id and requested_at. Re-evaluating the result must not restart them."""

    def poll(self, tasks: DataFrame) -> DataFrame:
        """Add the current task_state."""

    def list_chunks(self, tasks: DataFrame) -> DataFrame:
        """Add chunk_ids."""

    def download(self, tasks: DataFrame, expected_chunks: DataFrame) -> DataFrame:
        """Return task_id, chunk_id and content for the available `expected_chunks`. May include other chunks."""


@dataclass(frozen=True)
class RecordedExportService:
    """An `ExportService` that replays recorded responses from tables. Exports are identified by task_id."""

    tasks: DataFrame
    chunks: DataFrame

    def log_in(self) -> None:
        return None

    def describe(self, exports: DataFrame) -> DataFrame:
        return self._answer(exports, "header_names", "data_types")

    def start(self, exports: DataFrame) -> DataFrame:
        return self._answer(exports, "requested_at")

    def poll(self, tasks: DataFrame) -> DataFrame:
        return self._answer(tasks, "task_state")

    def list_chunks(self, tasks: DataFrame) -> DataFrame:
        return self._answer(tasks, "chunk_ids")

    def download(self, tasks: DataFrame, expected_chunks: DataFrame) -> DataFrame:
        return self.chunks

    def _answer(self, requests: DataFrame, *columns: str) -> DataFrame:
        return requests.join(self.tasks.select("task_id", *columns), "task_id", "left")


def fetch_exports(
    service: ExportService,
    exports: DataFrame,
    *,
    deadline: timedelta = timedelta(hours=1),
    poll_every: timedelta = timedelta(seconds=1),
) -> ValidatedExports:
    """Start each export once, poll until all have finished, and read their chunks.

    An export that is still running at the deadline gets the outcome not_complete and does not block the others.
    """
    service.log_in()
    started_tasks = service.start(service.describe(exports))
    timeout_at = time.monotonic() + deadline.total_seconds()
    is_running = ~F.coalesce(F.col("task_state").isin(*FINAL_STATES), F.lit(False))
    polled_tasks = service.poll(started_tasks)
    while (
        time.monotonic() < timeout_at and not polled_tasks.filter(is_running).isEmpty()
    ):
        time.sleep(poll_every.total_seconds())
        polled_tasks = service.poll(started_tasks)
    tasks = service.list_chunks(polled_tasks)
    return read_exports(tasks, service.download(tasks, list_expected_chunks(tasks)))


def export_as_table(exports: ValidatedExports) -> DataFrame:
    """Convert a single export into a source DataFrame for a load, with one string column per metadata entry.

    Raises `ServiceError` if the export failed validation, so that the load is all-or-nothing.
    """
    results = exports.verdicts.select("outcome", "header_names", "data_types").take(2)
    if len(results) != 1:
        raise ValueError("Exactly one export can be read as a table")
    outcome, names, types = results[0]
    if outcome != OK:
        raise ServiceError(f"The export cannot be loaded: {outcome}")
    columns = zip_longest(names, types[: len(names)], fillvalue="TEXT")
    return exports.records(numbered=False).select(
        *(
            with_source_type(F.get("fields", index), name, SourceType(type_name))
            for index, (name, type_name) in enumerate(columns)
        )
    )

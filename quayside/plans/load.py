"""Run a single load: get watermarks, extract, map the schema, add the raw copy and audit columns, and write."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quayside.operators.audit import PREFIX, Audit, add_audit_columns, with_raw_copy
from quayside.operators.conform import fit_to_schema, map_schema
from quayside.operators.mappers import Mapper
from quayside.sinks.base import WriteResult, Sink

logger = logging.getLogger(__name__)

Source = DataFrame | Callable[..., DataFrame]


@dataclass(frozen=True)
class LoadReport:
    """Summary of a run. `start` is the load time, and `result` is the value returned by the sink."""

    source: str
    sink: str
    start: datetime
    stop: datetime
    columns: list[str]
    result: object
    list_files: Callable[[], DataFrame] | None = field(default=None, repr=False)

    @property
    def files(self) -> DataFrame | None:
        """File statistics from a built-in sink: file_no, started_at, stopped_at, n_rows, size_bytes and file_name."""
        return self.list_files() if self.list_files else None


@dataclass(frozen=True)
class _FunctionSink(Sink):
    function: Callable[[DataFrame], object]

    def write(self, df: DataFrame, run_id: str | None) -> WriteResult:
        return WriteResult(df.columns, self.function(df))


def transform_rows(
    df: DataFrame,
    *,
    mapper: Mapper | None = None,
    audit: Audit | None = None,
    raw: bool = False,
    raw_as_variant: bool = True,
) -> DataFrame:
    """Transform extracted rows to the target layout: data columns, then the raw copy, then the audit columns.

    The raw copy is taken after renaming and before casting, so it has target column names and source
    values. The whole transformation is a single projection with no shuffle.
    """
    mapped_schema = map_schema(df.schema, mapper) if mapper else None
    if mapped_schema:
        df = df.toDF(*mapped_schema.names)
    if raw:
        df = with_raw_copy(
            df, audit.prefix if audit else PREFIX, as_variant=raw_as_variant
        )
    if mapped_schema:
        df = fit_to_schema(
            df, StructType([*mapped_schema, *df.schema[len(mapped_schema) :]])
        )
    return add_audit_columns(df, audit) if audit else df


def run_load(
    source: Source,
    sink: Sink | Callable[[DataFrame], object],
    *,
    marks: Callable[[], object] | None = None,
    mapper: Mapper | None = None,
    audit: Audit | None = None,
    raw: bool = False,
) -> LoadReport:
    """Run a load, then log and return its report.

    Built-in and custom stages are passed the same way, and errors propagate to the caller.
    `source` is a DataFrame or a function that returns one. `marks` is an optional watermark provider. It is called
    at the start of the run, after the sink has recovered from any interrupted run, and its result is passed to `source`.
    """
    if marks and isinstance(source, DataFrame):
        raise TypeError("A load with marks needs a source function that takes them")
    start = audit.load_time if audit else datetime.now()
    run_id = f"{audit.job_name}/{audit.run_id}" if audit else None
    writer = sink if isinstance(sink, Sink) else _FunctionSink(sink)
    write_result = writer.resume(run_id)
    if write_result is None:
        source_df = _extract(source, marks)
        output_df = transform_rows(
            source_df,
            mapper=mapper,
            audit=audit,
            raw=raw,
            raw_as_variant=writer.stores_variants,
        )
        write_result = writer.write(output_df, run_id)
    report = LoadReport(
        _get_stage_name(source),
        _get_stage_name(sink),
        start,
        datetime.now(),
        **vars(write_result),
    )
    logger.info("Run %s: %.4000s", run_id, report)
    return report


def _extract(source: Source, marks: Callable[[], object] | None) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    return source(marks()) if marks else source()


def _get_stage_name(stage: object) -> str:
    if isinstance(stage, partial):
        return _get_stage_name(stage.func)
    return getattr(stage, "__name__", type(stage).__name__)

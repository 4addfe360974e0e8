"""Run a batch of configured loads, isolating failures so the remaining loads still run."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.audit import Audit
from quayside.operators.mappers import MAPPERS
from quayside.operators.marks import (
    MarkRule,
    aggregate_per_mark,
    extract_per_mark,
    marks_from_query,
)
from quayside.operators.small_tables import collect_aggregates
from quayside.plans.concurrency import map_concurrently
from quayside.plans.incremental import load_incrementally
from quayside.plans.load import LoadReport, run_load
from quayside.sinks.tables import Mode, TableSink
from quayside.sinks.target import LATEST_SUFFIX, Target
from quayside.sources.jdbc import Database, Slices, read_query
from quayside.sources.sql_dialects import DIALECTS

logger = logging.getLogger(__name__)

SourceSpec = Mapping[str, str] | Callable[[], DataFrame]


@dataclass(frozen=True)
class LoadSpec:
    """Declarative configuration for a single load.

    `source` holds the `format` and options of a Spark reader. For a database it holds a `dialect`, `url` and `query`,
    optionally `slice_column` and `slices`, and JDBC options. It can also be a callable, such as one that fetches an
    export. `mapping` is a key of `MAPPERS`. Setting `mark_column` makes an append load incremental, with a separate
    watermark per key if `mark_keys` is given.

    `mark_query` is a warehouse SQL query that returns watermarks, and the source is extracted once per result row.
    The watermark is either bound into a database query or applied to any source through `mark_rule`, which holds the
    arguments of a `MarkRule`. `aggregates` then reduces the result to one row per watermark. `existing` and `evolve`
    are passed to `Target` and `TableSink` respectively.
    """

    name: str
    source: SourceSpec = field(repr=False)
    target: str
    mode: Mode = "snapshot"
    mapping: str | None = None
    raw: bool = False
    leave_out: Sequence[str] = ()
    postfix: str = LATEST_SUFFIX
    mark_column: str | None = None
    mark_keys: Sequence[str] = ()
    mark_query: str | None = None
    mark_rule: Mapping[str, object] | None = None
    aggregates: Mapping[str, str] | None = None
    existing: bool = False
    evolve: bool = False

    def __post_init__(self) -> None:
        if self.mapping is not None and self.mapping not in MAPPERS:
            raise ValueError(
                f"{self.name}: the mapping must be one of {sorted(MAPPERS)}"
            )
        if self.mark_column and self.mode != "append":
            raise ValueError(f"{self.name}: only an append load can have a mark")
        if self.mark_query and (
            self.mark_column or not (self.mark_rule or _is_database_source(self.source))
        ):
            raise ValueError(
                f"{self.name}: a mark query needs a mark rule or a database source, and no mark column"
            )
        if (self.mark_rule and not self.mark_query) or (
            self.aggregates and not self.mark_rule
        ):
            raise ValueError(
                f"{self.name}: aggregates need a mark rule, and a mark rule a mark query"
            )


@dataclass(frozen=True)
class LoadOutcome:
    """The result of one load in a batch: a report on success, or an error message on failure."""

    spec: LoadSpec
    started_at: datetime
    stopped_at: datetime
    report: LoadReport | None = None
    error_message: str | None = None

    @property
    def status(self) -> str:
        return "done" if self.report else "error"

    @property
    def files(self) -> DataFrame | None:
        """Statistics for the files that the load published."""
        return self.report.files if self.report else None

    @property
    def n_rows(self) -> int | None:
        return (
            None
            if self.files is None
            else collect_aggregates(self.files, F.sum("n_rows"))[0]
        )

    def summary(self) -> dict[str, object]:
        """Return the outcome as a dict of plain Python values."""
        summary = {
            "name": self.spec.name,
            "status": self.status,
            "start": self.started_at,
            "stop": self.stopped_at,
        }
        if self.report is None:
            return {**summary, "error_message": self.error_message}
        return {**summary, "columns": self.report.columns, "n_rows": self.n_rows}


def run_spec(spark: SparkSession, spec: LoadSpec, audit: Audit) -> LoadReport:
    """Run one configured load, using the spec's name as the audit job name."""

    def read_source() -> DataFrame:
        return _open_source(spark, spec.source).drop(*spec.leave_out)

    def read_source_per_watermark(watermarks_df: DataFrame) -> DataFrame:
        if spec.mark_rule is None:
            return _open_source(spark, spec.source, watermarks_df).drop(*spec.leave_out)
        if spec.aggregates:
            return aggregate_per_mark(
                read_source(),
                watermarks_df,
                MarkRule(**spec.mark_rule),
                spec.aggregates,
            )
        return extract_per_mark(
            read_source(), watermarks_df, MarkRule(**spec.mark_rule)
        )

    target = Target(spark, spec.target, spec.postfix, spec.existing)
    sink = TableSink(target, spec.mode, evolve=spec.evolve)
    load_kwargs = {
        "mapper": MAPPERS.get(spec.mapping),
        "audit": replace(audit, job_name=spec.name),
        "raw": spec.raw,
    }
    if spec.mark_column:
        df = read_source()
        return load_incrementally(
            df,
            target,
            spec.mark_column,
            keys=spec.mark_keys,
            evolve=spec.evolve,
            **load_kwargs,
        )
    if spec.mark_query:
        return run_load(
            read_source_per_watermark,
            sink,
            marks=partial(marks_from_query, spark, spec.mark_query),
            **load_kwargs,
        )
    return run_load(read_source, sink, **load_kwargs)


def run_batch(
    spark: SparkSession, specs: Sequence[LoadSpec], audit: Audit, at_once: int = 1
) -> list[LoadOutcome]:
    """Run every load and return the outcomes in input order. A failed load publishes nothing.

    When `at_once` is greater than 1, loads run concurrently and must have distinct targets.
    """
    if at_once > 1 and len({spec.target.lower() for spec in specs}) < len(specs):
        raise ValueError("Loads that run at once cannot share a target")

    def try_run_spec(spec: LoadSpec) -> LoadOutcome:
        started_at = datetime.now()
        try:
            report = run_spec(spark, spec, audit)
        except Exception as error:
            logger.info("The load %s failed", spec.name, exc_info=True)
            return LoadOutcome(
                spec,
                started_at,
                datetime.now(),
                error_message=str(error) or type(error).__name__,
            )
        return LoadOutcome(spec, started_at, report.stop, report)

    return map_concurrently(spark, try_run_spec, specs, at_once)


def _is_database_source(source: SourceSpec) -> bool:
    return not callable(source) and "dialect" in source


def _open_source(
    spark: SparkSession, source: SourceSpec, watermarks_df: DataFrame | None = None
) -> DataFrame:
    if callable(source):
        return source()
    options = dict(source)
    if not _is_database_source(source):
        return spark.read.load(**options)
    dialect, url, query = (options.pop(name) for name in ("dialect", "url", "query"))
    slice_column = options.pop("slice_column", None)
    num_slices = int(options.pop("slices", Slices.count))
    slices = Slices(slice_column, num_slices) if slice_column else None
    return read_query(
        spark,
        Database(url, DIALECTS[dialect], options),
        query,
        watermarks_df,
        slices=slices,
    )

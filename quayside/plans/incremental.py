"""Incremental append loads that derive their watermarks from the history table."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.columns import constant, elapsed, interval, named, coalesce_zero
from quayside.operators.audit import AUDIT_FIELDS, Audit
from quayside.operators.conform import fit_to_schema, map_schema
from quayside.operators.joins import get_new_records
from quayside.operators.mappers import Mapper
from quayside.operators.marks import (
    MARK,
    MarkRule,
    extract_after_mark,
    extract_per_mark,
    get_high_watermark,
    get_watermarks_per_key,
)
from quayside.operators.small_tables import collect_aggregates
from quayside.plans.load import LoadReport, run_load, transform_rows
from quayside.sinks.staging import BATCH_COLUMN
from quayside.sinks.tables import TableSink
from quayside.sinks.target import Target
from quayside.storage import materialize

RECENT_LOADS = 7
_SLOT = "_load__slot"

View = Callable[[DataFrame], DataFrame]


def history_mark(target: Target, column: str, view: View = lambda rows: rows) -> object:
    """Return the maximum of `column` in a `view` of the history, or None if there is no value.

    The maximum is almost always in a recent load. Older loads are only queried for greater values, so Parquet
    statistics let Spark skip their data and the cost does not grow with the total number of rows loaded.
    """
    recent_df, older_df = _split_history_by_recency(target, view)
    recent_max = get_high_watermark(recent_df, column)
    older_max = (
        None
        if older_df is None
        else get_high_watermark(
            extract_after_mark(older_df, column, recent_max), column
        )
    )
    return recent_max if older_max is None else older_max


def get_history_watermarks_per_key(
    source: DataFrame,
    target: Target,
    keys: Sequence[str],
    column: str,
    view: View = lambda rows: rows,
) -> DataFrame:
    """Apply `get_watermarks_per_key` to a `view` of the history.

    Older loads are only queried for values above the watermarks found in recent loads.
    """
    recent_df, older_df = _split_history_by_recency(target, view)
    watermarks_df = get_watermarks_per_key(source, recent_df, keys, column)
    if older_df is None:
        return watermarks_df
    watermarks_df = materialize(watermarks_df, "recent-marks")
    above_watermark_df = extract_per_mark(
        older_df, watermarks_df, MarkRule(keys, column, after=MARK)
    ).select(*map(named, [*keys, column]))
    return (
        watermarks_df.union(above_watermark_df)
        .groupBy(*map(named, keys))
        .agg(F.max(MARK).alias(MARK))
    )


def _split_history_by_recency(
    target: Target, view: View
) -> tuple[DataFrame | None, DataFrame | None]:
    history_df = target.history(with_batch=True)
    if history_df is None:
        return None, None
    older_batches = target.batch_numbers()[:-RECENT_LOADS]
    if not older_batches:
        return view(history_df), None
    # Use arithmetic so Spark does the partition pruning; some Hive metastores cannot compare integer partition values.
    is_recent = F.col(BATCH_COLUMN) - older_batches[-1] > 0
    return view(history_df.filter(is_recent)), view(history_df.filter(~is_recent))


def load_incrementally(
    rows: DataFrame,
    target: Target,
    column: str,
    *,
    keys: Sequence[str] = (),
    trusted: Column | None = None,
    schema: StructType | str | None = None,
    evolve: bool = False,
    mapper: Mapper | None = None,
    audit: Audit | None = None,
    raw: bool = False,
) -> LoadReport:
    """Append rows whose `column` is strictly above the history's high watermark, or all rows if there is none.

    With `keys`, each source key has its own watermark, so a new key is loaded in full; rows with a null key are
    never loaded. `column` and `keys` are source column names. Only history rows that satisfy `trusted` count
    toward the watermarks.
    """
    watermark_columns_df = rows.select(*map(named, [*keys, column]))
    target_columns = (
        map_schema(watermark_columns_df.schema, mapper)
        if mapper
        else watermark_columns_df.schema
    ).names

    def to_source_schema(history_df: DataFrame) -> DataFrame:
        trusted_df = history_df if trusted is None else history_df.filter(trusted)
        return fit_to_schema(
            trusted_df.select(*map(named, target_columns)).toDF(*keys, column),
            watermark_columns_df.schema.toNullable(),
        )

    def get_watermarks() -> object:
        if not keys:
            return history_mark(target, column, to_source_schema)
        return get_history_watermarks_per_key(
            watermark_columns_df, target, keys, column, to_source_schema
        )

    if keys:
        source = partial(
            extract_per_mark, rows, rule=MarkRule(keys, column, after=MARK)
        )
    else:
        source = partial(extract_after_mark, rows, column)
    sink = TableSink(target, schema=schema, evolve=evolve)
    return run_load(
        source, sink, marks=get_watermarks, mapper=mapper, audit=audit, raw=raw
    )


def load_with_lookback(
    rows: DataFrame,
    target: Target,
    column: str,
    dedup_keys: Sequence[str],
    lookback: timedelta,
    *,
    audit: Audit | None = None,
) -> LoadReport:
    """Re-read from `lookback` before the watermark and append the deduplicated rows missing from the history.

    Rows with equal `dedup_keys` are assumed to be duplicates with the same timestamp, so only the history within the
    lookback window is compared. Rows with a null timestamp are always read. The added `was_late` column flags rows at
    or below the watermark. The load is idempotent.
    """
    timestamp_col = named(column)

    def extract_new_records(watermark: datetime | None) -> DataFrame:
        watermark_lit = constant(watermark, rows.schema[column].dataType)
        in_lookback = (
            watermark_lit.isNull()
            | timestamp_col.isNull()
            | (timestamp_col >= watermark_lit - interval(lookback))
        )
        history_df = target.history()
        new_df = get_new_records(
            rows.filter(in_lookback),
            None if history_df is None else history_df.filter(in_lookback),
            dedup_keys,
        )
        return new_df.withColumn(
            "was_late", F.coalesce(timestamp_col <= watermark_lit, F.lit(False))
        )

    return run_load(
        extract_new_records,
        TableSink(target),
        marks=partial(history_mark, target, column),
        audit=audit,
    )


def catch_up(
    rows: DataFrame,
    target: Target,
    column: str,
    window: timedelta,
    *,
    audit: Audit | None = None,
) -> list[LoadReport]:
    """Backfill the history in runs that each cover at most `window`, until it is up to date.

    Each run starts at the first timestamp above the high watermark, so gaps produce no empty runs and rows with equal
    timestamps load together. The first run also includes rows with a null timestamp. Adds `run_no` and `window_start`
    columns. Progress is derived from the stored tables, so repeating the call resumes an interrupted backfill.

    The backlog is read from the source once and partitioned into `window`-sized time slots, so each run reads two.
    """
    if window <= timedelta(0):
        raise ValueError("The window must be longer than zero")
    target.recover()
    timestamp_col = named(column)
    timestamp_type = rows.schema[column].dataType
    history_df = target.history()
    watermark, last_run_no = (
        (None, 0)
        if history_df is None
        else collect_aggregates(
            history_df, F.max(timestamp_col), coalesce_zero(F.max("run_no"))
        )
    )

    def get_slot(timestamp: Column) -> Column:
        return elapsed(constant(datetime.min, timestamp_type), timestamp, window)

    backlog_df = (
        extract_after_mark(rows.filter(timestamp_col.isNotNull()), column, watermark)
        if last_run_no
        else rows
    )
    backlog_df = materialize(
        backlog_df.withColumn(_SLOT, get_slot(timestamp_col)).hint("rebalance", _SLOT),
        "backlog",
        _SLOT,
    )
    slot_col, reports = F.col(_SLOT), []
    slots = [row[0] for row in backlog_df.select(slot_col).distinct().collect()]

    def load_window(start: datetime | None) -> None:
        run_no = last_run_no + len(reports) + 1
        window_start = constant(start, timestamp_type)
        window_end = window_start + interval(window)
        in_slot_range = slot_col.between(
            get_slot(window_start), get_slot(window_start) + 1
        )
        in_window = (
            in_slot_range
            & (timestamp_col >= window_start)
            & (timestamp_col < window_end)
        )
        window_df = backlog_df.filter(
            in_window | slot_col.isNull() if run_no == 1 else in_window
        ).drop(_SLOT)
        run_df = window_df.withColumns(
            {"run_no": F.lit(run_no), "window_start": window_start}
        )
        run_audit = audit and replace(audit, run_id=f"{audit.run_id}-{run_no}")
        # Do not pass the run ID to the sink: the watermark alone determines whether a run is complete.
        reports.append(
            run_load(transform_rows(run_df, audit=run_audit), TableSink(target))
        )

    # A run covers the rest of the slot it starts in, so at most one run starts per slot.
    for slot in sorted(slot for slot in slots if slot is not None):
        (start,) = collect_aggregates(
            extract_after_mark(backlog_df.filter(slot_col == slot), column, watermark),
            F.min(timestamp_col),
        )
        if start is not None:
            load_window(start)
            watermark = get_high_watermark(target.latest(), column)
    if not reports and (slots or history_df is None):
        load_window(None)
    return reports


def load_with_details(
    parent_df: DataFrame,
    parent_target: Target,
    column: str,
    detail_df: DataFrame,
    detail_target: Target,
    keys: Sequence[str],
    audit: Audit,
) -> tuple[LoadReport, LoadReport]:
    """Load parent rows incrementally, then append the detail rows that match the newly loaded parents on `keys`.

    The parent keys and the audit values shared by both loads are read from the parent's latest-load table.
    If a previous run was interrupted between the two loads, its detail load is completed first, exactly once.
    """

    def load_details(run_audit: Audit) -> LoadReport:
        source = partial(extract_per_mark, detail_df, rule=MarkRule(keys))
        return run_load(
            source,
            TableSink(detail_target),
            marks=parent_target.latest,
            audit=run_audit,
        )

    def get_latest_audit() -> Audit | None:
        latest_df = parent_target.latest()
        audit_row = (
            latest_df is not None
            and latest_df.select(
                *(audit.prefix + name for name in AUDIT_FIELDS)
            ).first()
        )
        return Audit(*audit_row, audit.prefix) if audit_row else None

    parent_target.recover()
    if previous_audit := get_latest_audit():
        load_details(previous_audit)
    return load_incrementally(
        parent_df, parent_target, column, audit=audit
    ), load_details(get_latest_audit() or audit)

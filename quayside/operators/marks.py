"""Compute high watermarks and use them for incremental extraction.

A watermark (`mark`) is a row of parameters for one extract. It is unrelated to streaming event-time watermarks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.errors import WatermarkError
from quayside.functions.columns import all_of, any_of, constant, named, coalesce_zero
from quayside.operators.range_bins import RangeBins
from quayside.operators.small_tables import (
    MAX_BROADCAST_ROWS,
    collect_bounded,
    collect_aggregates,
)
from quayside.storage import materialize, materialize_with_metrics

MARK = "mark"

_MAX_INLINE_WATERMARKS = 16
_MAX_IN_LIST_SIZE = 250
_MAX_UNBINNED_WINDOWS = 64


@dataclass(frozen=True)
class MarkRule:
    """The conditions under which a row matches a watermark.

    A row must equal the watermark on all `keys`; null keys never match. Its `column` must be greater than the
    watermark field `after` (or equal to it, if `inclusive`) and at most the field `until`; a null bound is ignored.
    It must also satisfy `condition`, a SQL expression over its columns and the `mark` struct, such as
    `amount >= mark.least_amount`. Keys and bounds limit the watermarks that each row is compared with; a
    condition alone compares it with all of them. Watermark field names are matched case-insensitively.
    """

    keys: Sequence[str] = ()
    column: str | None = None
    after: str | None = None
    until: str | None = None
    inclusive: bool = False
    condition: str | None = None

    def __post_init__(self) -> None:
        if bool(self.column) != bool(self.after or self.until):
            raise WatermarkError(
                "A column to compare and a bound must be given together"
            )
        if not (self.keys or self.column or self.condition):
            raise WatermarkError(
                "A mark must select by keys, by bounds or by a condition"
            )

    def is_past(self, value: Column, lower_bound: Column) -> Column:
        return value >= lower_bound if self.inclusive else value > lower_bound


def marks_from_query(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run a warehouse query and return one watermark per result row. `{name}` refers to one of `tables`."""
    if spark is None or not sql or not sql.strip():
        raise WatermarkError("Marks need a session and a query")
    return spark.sql(sql, **tables)


def get_high_watermark(history_df: DataFrame | None, column: str) -> object:
    """Return the maximum of `column` in the history, or None (meaning a full load) if there is none."""
    return (
        None
        if history_df is None
        else collect_aggregates(history_df, F.max(named(column)))[0]
    )


def get_watermarks_per_key(
    source_df: DataFrame, history_df: DataFrame | None, keys: Sequence[str], column: str
) -> DataFrame:
    """Return one watermark per source key: the maximum of `column` in the history, or null for a new key."""
    null_mark = F.lit(None).cast(source_df.schema[column].dataType)
    combined_df = source_df.select(
        *map(named, keys), null_mark.alias(MARK), F.lit(True).alias("_in_source")
    )
    if history_df is not None:
        combined_df = combined_df.union(
            history_df.select(*map(named, keys), named(column), F.lit(False))
        )
    return (
        combined_df.filter(all_of(named(key).isNotNull() for key in keys))
        .groupBy(*map(named, keys))
        .agg(F.max(MARK).alias(MARK), F.bool_or("_in_source").alias("_in_source"))
        .filter("_in_source")
        .drop("_in_source")
    )


def extract_after_mark(rows: DataFrame, column: str, mark: object) -> DataFrame:
    """Return the rows strictly above the watermark, or all rows if it is None. The filter is pushed down.

    Late-arriving rows at or below the watermark are never extracted; see `load_with_lookback`.
    """
    if mark is None:
        return rows
    return rows.filter(
        named(column) > constant(mark, rows.select(named(column)).schema[0].dataType)
    )


def extract_per_mark(
    rows: DataFrame,
    marks: DataFrame,
    rule: MarkRule,
    *,
    carry: Sequence[str] = (),
    require_marks: bool = False,
    max_broadcast_marks: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Extract the rows matching each watermark in a single scan, appending the watermark's `carry` fields.

    Overlapping watermarks produce duplicate rows. Empty `marks` returns no rows, or raises with `require_marks`.
    Up to `max_broadcast_marks` watermarks are broadcast and also pushed down as a scan filter. Larger sets are
    materialized and shuffle-joined, where adaptive query execution splits skewed keys.
    """
    marks = _normalize_watermarks(rows, marks, rule, carry)
    collected_marks, can_broadcast = collect_bounded(marks, max_broadcast_marks)
    if require_marks and not collected_marks.num_rows:
        raise WatermarkError("There are no marks to extract by")
    if can_broadcast:
        rows = rows.filter(_build_pushdown_filter(collected_marks, rule))
    return _join_watermarks(
        rows, marks, collected_marks, can_broadcast, rule, "inner"
    ).select(*map(named, [*rows.columns, *carry]))


def aggregate_per_mark(
    rows: DataFrame, marks: DataFrame, rule: MarkRule, aggregates: Mapping[str, str]
) -> DataFrame:
    """Return each watermark with the named SQL `aggregates` over its matching rows, computed in a single scan.

    A watermark with no matching rows gets each aggregate's result for empty input: 0 for count, null for sum.
    """
    numbered_marks = materialize(
        marks.withColumn("_mark_no", F.monotonically_increasing_id()), "marks"
    )
    agg_struct = F.struct(
        *(F.expr(sql).alias(name) for name, sql in aggregates.items())
    )
    matched_df = extract_per_mark(rows, numbered_marks, rule, carry=["_mark_no"])
    per_mark_df = numbered_marks.join(
        matched_df.groupBy("_mark_no").agg(agg_struct.alias("_figures")),
        "_mark_no",
        "left",
    )
    filled_df = per_mark_df.withColumn(
        "_figures", F.coalesce("_figures", rows.limit(0).agg(agg_struct).scalar())
    )
    return filled_df.select(*map(named, marks.columns), "_figures.*")


def count_matching_watermarks(
    rows: DataFrame, marks: DataFrame, rule: MarkRule, output_column: str
) -> DataFrame:
    """Add a column with the number of watermarks that match each row, without duplicating rows.

    Each key's windows are first split into disjoint intervals, so a row joins at most one of them.
    """
    if (
        not (rule.keys and rule.after and rule.until)
        or rule.inclusive
        or rule.condition
    ):
        raise WatermarkError(
            "Coverage is counted for marks with just keys and both bounds"
        )
    keys = _key_fields(rule)
    after, until = F.col("_after"), F.col("_until")
    windows_df = _normalize_watermarks(rows, marks, rule, ()).filter(
        after.isNull() | until.isNull() | (after < until)
    )
    is_unbounded = (after.isNull() & until.isNull()).cast("int")
    starts_df = windows_df.select(
        *keys, after, F.lit(1).alias("_step"), is_unbounded.alias("_unbounded")
    )
    ends_df = windows_df.filter(until.isNotNull()).select(
        *keys, until, F.lit(-1), F.lit(0)
    )
    key_window = Window.partitionBy(*keys).orderBy(after.asc_nulls_first())
    intervals_df = (
        starts_df.union(ends_df)
        .groupBy(*keys, after)
        .agg(F.sum("_step").alias("_step"), F.sum("_unbounded").alias("_unbounded"))
        .withColumns(
            {
                "_until": F.lead(after).over(key_window),
                "_depth": F.sum("_step").over(key_window),
            }
        )
    )
    collected_intervals, can_broadcast = collect_bounded(intervals_df)
    # A row with a null `rule.column` joins its key's first interval, which holds the count of unbounded watermarks.
    is_null_value = named(rule.column).isNull()
    joined_df = _join_watermarks(
        rows,
        intervals_df,
        collected_intervals,
        can_broadcast,
        rule,
        "left",
        is_null_value & after.isNull(),
    )
    match_count = F.when(is_null_value, F.col("_unbounded")).otherwise(F.col("_depth"))
    return joined_df.select(
        *map(named, rows.columns), coalesce_zero(match_count).alias(output_column)
    )


def _key_fields(rule: MarkRule) -> list[str]:
    return [f"_key_{position}" for position in range(len(rule.keys))]


def _normalize_watermarks(
    rows: DataFrame, marks: DataFrame, rule: MarkRule, carry: Sequence[str]
) -> DataFrame:
    """Select the watermark fields that the rule needs, aliased to avoid collisions with source columns."""
    required = [
        *zip(_key_fields(rule), rule.keys),
        ("_after", rule.after),
        ("_until", rule.until),
    ]
    required = [
        (alias, field) for alias, field in [*required, *zip(carry, carry)] if field
    ]
    available = {name.lower(): name for name in marks.columns}
    if missing := sorted(
        {field for _, field in required if field.lower() not in available}
    ):
        raise WatermarkError(f"The marks lack the fields {missing}")
    mark_struct = [F.struct("*").alias(MARK)] if rule.condition else []
    marks = marks.select(
        *(named(available[field.lower()]).alias(alias) for alias, field in required),
        *mark_struct,
    )
    # Strings are compared as the source column's type, so cast them to group and sort the same way.
    for field, column in [
        *zip(_key_fields(rule), rule.keys),
        ("_after", rule.column),
        ("_until", rule.column),
    ]:
        if (field, "string") in marks.dtypes:
            marks = marks.withColumn(
                field, F.col(field).cast(rows.select(named(column)).schema[0].dataType)
            )
    return marks


def _build_pushdown_filter(marks: pa.Table, rule: MarkRule) -> Column:
    """Build a predicate on literals that every extracted row satisfies, to enable data skipping in the scan."""

    def build_range_filter(after: object, until: object) -> Column:
        predicates = (
            [] if after is None else [rule.is_past(named(rule.column), constant(after))]
        )
        return all_of(
            predicates
            if until is None
            else [*predicates, named(rule.column) <= constant(until)]
        )

    def get_overall_bound(field: str, agg_func) -> object:
        is_unbounded = field not in marks.column_names or marks[field].null_count
        return None if is_unbounded else agg_func(marks[field]).as_py()

    keys = list(zip(rule.keys, _key_fields(rule)))
    if marks.num_rows <= _MAX_INLINE_WATERMARKS:
        return any_of(
            all_of(named(key) == constant(mark[field]) for key, field in keys)
            & build_range_filter(mark.get("_after"), mark.get("_until"))
            for mark in marks.to_pylist()
        )
    if rule.after and 0 < marks["_after"].null_count < marks.num_rows:
        # New keys have no lower bound yet. Filter them separately so the other keys keep theirs.
        is_unbounded = marks["_after"].is_null()
        return any_of(
            _build_pushdown_filter(marks.filter(mask), rule)
            for mask in (is_unbounded, pc.invert(is_unbounded))
        )
    key_values = (
        (key, pc.unique(marks[field]).drop_null().to_pylist()) for key, field in keys
    )
    in_filters = (
        named(key).isin(*map(constant, values))
        for key, values in key_values
        if len(values) <= _MAX_IN_LIST_SIZE
    )
    return all_of(in_filters) & build_range_filter(
        get_overall_bound("_after", pc.min), get_overall_bound("_until", pc.max)
    )


def _join_watermarks(
    rows: DataFrame,
    marks: DataFrame,
    collected_marks: pa.Table,
    can_broadcast: bool,
    rule: MarkRule,
    how: str,
    range_override: Column | None = None,
) -> DataFrame:
    if can_broadcast:
        marks = rows.sparkSession.createDataFrame(collected_marks, marks.schema)
        n_marks = collected_marks.num_rows
    else:
        marks, metrics = materialize_with_metrics(marks, "marks", n_marks=F.count("*"))
        n_marks = metrics["n_marks"]
    equi_conditions = [
        named(key) == F.col(field) for key, field in zip(rule.keys, _key_fields(rule))
    ]
    in_range = F.lit(True)
    if rule.after:
        in_range &= F.col("_after").isNull() | rule.is_past(
            named(rule.column), F.col("_after")
        )
    if rule.until:
        in_range &= F.col("_until").isNull() | (named(rule.column) <= F.col("_until"))
    if range_override is not None:
        in_range |= range_override
    skip_binning = rule.keys and (
        not rule.until
        or (
            can_broadcast
            and _max_watermarks_per_key(collected_marks, rule) <= _MAX_UNBINNED_WINDOWS
        )
    )
    if rule.column and not skip_binning:
        rows, marks = _assign_range_bins(rows, marks, n_marks, rule)
        equi_conditions.append(F.col("_row_bin") == F.col("_mark_bin"))
    try:
        join_condition = (
            all_of(equi_conditions) & in_range & F.expr(rule.condition or "true")
        )
        return rows.join(
            F.broadcast(marks) if can_broadcast else marks, join_condition, how
        )
    except AnalysisException as error:
        raise WatermarkError(
            f"The rule does not fit the rows and marks: {error.getMessage()}"
        ) from error


def _max_watermarks_per_key(marks: pa.Table, rule: MarkRule) -> int:
    return (
        pc.max(
            marks.group_by(_key_fields(rule)).aggregate([([], "count_all")])[
                "count_all"
            ]
        ).as_py()
        or 0
    )


def _assign_range_bins(
    rows: DataFrame, marks: DataFrame, n_marks: int, rule: MarkRule
) -> tuple[DataFrame, DataFrame]:
    """Assign each row to a bin, and explode each watermark into one row per bin that its window overlaps."""
    mark_keys = _key_fields(rule)
    null_bound = F.lit(None).cast(
        marks.schema["_after" if rule.after else "_until"].dataType
    )
    low = F.col("_after") if rule.after else null_bound
    high = F.col("_until") if rule.until else null_bound
    marks = marks.filter(~(low > high).eqNullSafe(True))
    bins = RangeBins.of(marks, mark_keys, low, high, n_marks)
    binned_rows = bins.with_bin(rows, "_row_bin", rule.keys, named(rule.column))
    return binned_rows, bins.with_bins_between(marks, "_mark_bin", mark_keys, low, high)

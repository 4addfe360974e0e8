"""Queries over an append-only history table, based on its audit columns.

`key` is the column that identifies an entity. Rows with the same key and load time are duplicates.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import constant, interval
from quayside.operators.audit import LOAD_TIME, RUN_ID, SOURCE_ENV
from quayside.operators.joins import latest_per_key
from quayside.operators.marks import get_high_watermark
from quayside.operators.sequences import GroupOrder

# 2^14 buckets: 8 KiB per sketch and a standard error under 1%.
_SKETCH_LOG_BUCKETS = 14


def get_current_records(history_df: DataFrame, key: str) -> DataFrame:
    """Return the most recently loaded record for each entity."""
    return latest_per_key(history_df, [key], [LOAD_TIME])


def known_at(history_df: DataFrame, key: str, cutoffs: Sequence[datetime]) -> DataFrame:
    """Return a point-in-time snapshot per cutoff (`known_at`): each entity's latest row loaded strictly before it.

    Only the latest row between consecutive cutoffs is kept, so each window partition has at most one row per cutoff.
    """
    cutoff_times = [constant(cutoff) for cutoff in sorted(set(cutoffs))]
    cutoff_index = sum((F.col(LOAD_TIME) >= time).cast("int") for time in cutoff_times)
    eligible_df = history_df.filter(F.col(LOAD_TIME) < cutoff_times[-1]).withColumn(
        "_passed", cutoff_index
    )
    next_cutoff_index = F.lead("_passed", 1, len(cutoff_times)).over(
        Window.partitionBy(key).orderBy("_passed")
    )
    return (
        latest_per_key(eligible_df, [key, "_passed"], [LOAD_TIME])
        .withColumn(
            "_valid_at",
            F.slice(
                F.array(*cutoff_times),
                F.col("_passed") + 1,
                next_cutoff_index - F.col("_passed"),
            ),
        )
        .select(F.explode("_valid_at").alias("known_at"), *history_df.columns)
    )


def build_version_ranges(
    history_df: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 versions: one row per entity and sequence of consecutive loads with unchanged `tracked_cols`.

    Each row has version_no (from 1), the tracked values, valid_from, valid_to (null if current) and n_loads.
    """
    load_order = GroupOrder.measure(history_df, [key], [LOAD_TIME])
    return load_order.stretches(
        history_df.select(key, LOAD_TIME, *tracked_cols).distinct(), tracked_cols
    ).select(
        key,
        F.col("stretch_no").cast("int").alias("version_no"),
        *tracked_cols,
        F.col(LOAD_TIME).alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        F.col("n_rows").alias("n_loads"),
    )


def audit_loads(
    history_df: DataFrame, key: str, tracked_cols: Sequence[str], watermark_col: str
) -> DataFrame:
    """Return each load's total, duplicate, new, changed and unchanged row counts, and the resulting watermark."""
    load_order = GroupOrder.measure(history_df, [key], [LOAD_TIME])
    value_cols = dict.fromkeys([*tracked_cols, watermark_col])
    deduped_df = history_df.groupBy(key, LOAD_TIME, RUN_ID, *value_cols).agg(
        F.count("*").alias("_copies")
    )
    is_new = F.col("previous").isNull()
    is_unchanged = F.col("previous").eqNullSafe(F.struct(*tracked_cols))
    loads_df = (
        load_order.number(deduped_df, carry=tracked_cols)
        .groupBy(RUN_ID, LOAD_TIME)
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.sum(F.col("_copies") - 1).alias("n_copies"),
            F.count_if(is_new).alias("n_new"),
            F.count_if(~is_new & ~is_unchanged).alias("n_changed"),
            F.count_if(is_unchanged).alias("n_same"),
            F.max(watermark_col).alias("mark_after"),
        )
    )
    # The unpartitioned window is safe because there is only one small row per load at this point.
    return loads_df.withColumn(
        "mark_after", F.max("mark_after").over(Window.orderBy(LOAD_TIME))
    )


def compact_records(history_df: DataFrame, key: str, retention: timedelta) -> DataFrame:
    """Deduplicate the history, keeping all rows within `retention` of the last load and each entity's latest before.

    Environments are compacted separately. Point-in-time queries within `retention` are unaffected.
    """
    last_load_time = get_high_watermark(history_df, LOAD_TIME)
    if last_load_time is None:
        return history_df
    retained_load_time = F.when(
        F.col(LOAD_TIME) >= constant(last_load_time) - interval(retention),
        F.col(LOAD_TIME),
    )
    return latest_per_key(
        history_df.withColumn("_slot", retained_load_time),
        [key, SOURCE_ENV, "_slot"],
        [LOAD_TIME],
    ).drop("_slot")


def summarize_by_day(history_df: DataFrame, key: str) -> DataFrame:
    """Return the row count, a mergeable HyperLogLog sketch of entity keys and the last load time per load_date."""
    return history_df.groupBy(F.col(LOAD_TIME).cast("date").alias("load_date")).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64(key), _SKETCH_LOG_BUCKETS).alias("sketch"),
        F.max(LOAD_TIME).alias("last_load_time"),
    )


def compute_daily_growth(summaries_df: DataFrame) -> DataFrame:
    """Compute daily and cumulative row counts and approximate entity counts from the output of `summarize_by_day`.

    A day may have multiple partial summaries. The window runs over one row per calendar day.
    """
    daily_df = summaries_df.groupBy("load_date").agg(
        F.sum("n_rows").alias("day_rows"), F.hll_union_agg("sketch").alias("sketch")
    )
    cumulative_window = Window.orderBy("load_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_df.select(
        "load_date",
        "day_rows",
        F.sum("day_rows").over(cumulative_window).alias("total_rows"),
        F.hll_sketch_estimate("sketch").alias("day_entities"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "total_entities"
        ),
    )

"""Joins and aggregations that stay parallel under data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import all_of, named


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key according to `order_by`. Per-key `aggregates` add or replace columns.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    latest_row = F.max_by(
        F.struct(*map(named, value_cols)), F.struct(*map(named, order_by))
    ).alias("_last")
    agg_exprs = [value.alias(name) for name, value in aggregates.items()]
    latest_df = (
        df.groupBy(*map(named, keys)).agg(latest_row, *agg_exprs).select("*", "_last.*")
    )
    return latest_df.select(*map(named, dict.fromkeys([*df.columns, *aggregates])))


def join_group_stats(
    df: DataFrame, stats_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join per-group statistics back to each group's rows using a null-safe join on `keys`.

    Adaptive query execution broadcasts `stats_df` if it is small, and otherwise splits skewed partitions.
    Splitting requires both sides to come directly from a shuffle. A plain join on the grouping keys of
    `stats_df` would reuse the aggregation's partitioning; the null-safe comparison forces a new shuffle.
    """
    key_aliases = {key: f"_fact_{position}" for position, key in enumerate(keys)}
    join_condition = all_of(
        named(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    return df.join(stats_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def get_new_records(
    df: DataFrame, existing_df: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate `df` on `keys` and return the rows not in `existing_df`. Key comparison is null-safe."""
    # A struct key makes the comparison null-safe and lets the deduplication and anti join share a shuffle.
    key_struct = F.struct(*map(named, keys)).alias("_identity")
    deduped_df = df.select("*", key_struct).dropDuplicates(["_identity"])
    return (
        deduped_df
        if existing_df is None
        else deduped_df.join(existing_df.select(key_struct), "_identity", "left_anti")
    ).drop("_identity")

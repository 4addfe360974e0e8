"""Change detection between a target and its source, or between consecutive snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import named
from quayside.operators.audit import RUN_ID
from quayside.operators.joins import join_group_stats
from quayside.operators.sequences import GroupOrder

ACTION = "last_action"


def full_outer_join_as_structs(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join on `keys`, with each side's non-key columns packed into the structs `old` and `new`.

    The struct is null for a side that lacks the key. Keys must be unique on each side.
    """

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *keys, F.struct(*(c for c in df.columns if c not in keys)).alias(name)
        )

    return pack_values(old_df, "old").join(
        pack_values(new_df, "new"), list(keys), "full"
    )


def diff_slices(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the slices that differ between two tables with the same columns.

    Each has target_rows, source_rows and a finding: new, gone or changed. Both sides are aggregated to a count and a
    sum of 64-bit row hashes per slice, so full rows are never shuffled. Row order is ignored, but duplicates count.
    """
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = F.xxhash64(
        *(
            part
            for name in target.columns
            for part in (named(name), named(name).isNull())
        )
    )

    def hash_rows(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            *keys,
            F.lit(sign).alias("_side"),
            (row_hash.cast("decimal(20,0)") * sign).alias("_hash"),
        )

    n_target = F.col("target_rows")
    n_source = F.col("source_rows")
    return (
        hash_rows(target, -1)
        .union(hash_rows(source, 1))
        .groupBy(*keys)
        .agg(
            F.count_if(F.col("_side") < 0).alias("target_rows"),
            F.count_if(F.col("_side") > 0).alias("source_rows"),
            F.sum("_hash").alias("_hash"),
        )
        .filter((n_target != n_source) | (F.col("_hash") != 0))
        .withColumn(
            "finding",
            F.when(n_target == 0, "new")
            .when(n_source == 0, "gone")
            .otherwise("changed"),
        )
        .drop("_hash")
    )


def merge_full_extract(
    target: DataFrame, extract: DataFrame, keys: Sequence[str], run_id: str
) -> DataFrame:
    """Upsert a full extract into the target and soft-delete rows that are no longer in the source.

    The target has the extract's columns, `last_action` and the run ID. Inserted, updated and deleted rows
    are tagged with that action and `run_id`. All other rows are unchanged, so the merge is idempotent.
    A deleted row that reappears counts as an insert.
    """
    value_cols = [name for name in extract.columns if name not in keys]
    old, new = F.col("old"), F.col("new")
    old_values = F.struct(*(old[name].alias(name) for name in value_cols))
    is_active = old.isNotNull() & (old[ACTION] != "delete")
    action = (
        F.when(new.isNotNull() & ~is_active, "insert")
        .when(new.isNull() & is_active, "delete")
        .when(new != old_values, "update")
    )
    return full_outer_join_as_structs(target, extract, keys).select(
        *keys,
        *(
            F.when(new.isNull(), old[name]).otherwise(new[name]).alias(name)
            for name in value_cols
        ),
        F.coalesce(action, old[ACTION]).alias(ACTION),
        F.when(action.isNull(), old[RUN_ID]).otherwise(run_id).alias(RUN_ID),
    )


def join_previous_snapshot(
    items_df: DataFrame,
    snapshots_df: DataFrame,
    series_keys: Sequence[str],
    order_by: Sequence[str],
    key: str,
    priority_col: str,
) -> DataFrame:
    """Join each item in a snapshot to the same item in the previous snapshot of its series.

    `snapshots_df` lists all snapshots, including empty ones, by `series_keys` and `order_by`. `items_df` has those
    columns, `key` and the value columns. For duplicate keys in a snapshot, the item with the highest `priority_col`
    is kept. The result has one row per snapshot and key present in it or its predecessor, with the values in the
    structs `old` and `new`, and `is_first` marking the first snapshot of a series.

    Each item is emitted for both its own snapshot and the next, so one aggregation deduplicates and pairs them.
    """
    snapshot_keys = [*series_keys, *order_by]
    snapshot_keys_df = snapshots_df.select(*snapshot_keys)
    numbered_df = GroupOrder.measure(snapshot_keys_df, series_keys, order_by).number(
        snapshot_keys_df.distinct()
    )
    values = F.struct(
        *(
            name
            for name in items_df.columns
            if name not in (*snapshot_keys, key, priority_col)
        )
    )

    def build_entry(target_snapshot: Column, is_new: bool, is_first: Column) -> Column:
        fields = {
            "_to": target_snapshot,
            "_is_new": F.lit(is_new),
            "is_first": is_first,
            "_values": values,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def select_values(is_new: bool) -> Column:
        return F.max_by(
            "_values", F.when(F.col("_is_new") == is_new, F.col(priority_col))
        )

    current_entry = build_entry(F.struct(*order_by), True, F.isnull("previous"))
    next_entry = build_entry(F.col("following"), False, F.lit(False))
    return (
        join_group_stats(
            items_df,
            numbered_df.select(*snapshot_keys, "previous", "following"),
            snapshot_keys,
        )
        .select(
            *series_keys,
            key,
            priority_col,
            F.inline(F.array(current_entry, next_entry)),
        )
        .filter(F.col("_to").isNotNull())
        .groupBy(
            key,
            *series_keys,
            *(F.col("_to")[name].alias(name) for name in order_by),
            "is_first",
        )
        .agg(select_values(False).alias("old"), select_values(True).alias("new"))
    )

"""Operators for raw JSON records, stored in a VARIANT column named `raw` alongside `raw_exact`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import json_values as J
from quayside.operators.changes import join_previous_snapshot
from quayside.operators.joins import join_group_stats
from quayside.sources.view_envelopes import record_text
from quayside.storage import materialize


def profile_fields(
    records_df: DataFrame, group_column: str, time_column: str
) -> DataFrame:
    """Compute n_records, first_seen, last_seen and group_records per group, top-level field_name and json_type.

    Only JSON objects are counted; `group_records` is the number of objects in the group.
    """
    # Append a null entry to each object so that the objects are counted in the same pass.
    entries = F.array_append(
        F.map_entries(J.get_all_members(F.col("raw"))), F.lit(None)
    )
    counts_df = (
        records_df.select(group_column, time_column, F.inline(entries))
        .groupBy(
            group_column,
            F.col("key").alias("field_name"),
            J.json_type(F.col("value")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("n_records"),
            F.min(time_column).alias("first_seen"),
            F.max(time_column).alias("last_seen"),
        )
    )
    counts_df = materialize(counts_df, "field-counts")
    is_field = F.col("field_name").isNotNull()
    object_counts_df = counts_df.filter(~is_field).select(
        group_column, F.col("n_records").alias("group_records")
    )
    return join_group_stats(
        counts_df.filter(is_field), object_counts_df, [group_column], "inner"
    )


def detect_record_changes(
    records_df: DataFrame,
    snapshots_df: DataFrame,
    series_keys: Sequence[str],
    order_by: Sequence[str],
    record_id: Column,
) -> DataFrame:
    """Detect inserts, updates and deletes between consecutive full snapshots; the first is compared with an empty one.

    `snapshots_df` lists the snapshots by `series_keys` and `order_by`. Records with a null `record_id` are dropped,
    and duplicates keep the highest record_no. An update lists its changed top-level keys. Values are compared as
    JSON, so key order, whitespace, escaping and number formatting are ignored.
    """
    keyed_df = records_df.select(
        *series_keys,
        *order_by,
        "record_no",
        record_id.alias("record_id"),
        record_text().alias("text"),
    )
    keyed_df = keyed_df.filter(F.col("record_id").isNotNull())
    old, new = F.col("old.text"), F.col("new.text")
    pairs_df = join_previous_snapshot(
        keyed_df, snapshots_df, series_keys, order_by, "record_id", "record_no"
    )
    # Most records have identical text, so only parse those that differ.
    diff_df = pairs_df.filter(~old.eqNullSafe(new)).select(
        *series_keys,
        *order_by,
        "record_id",
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .otherwise("update")
        .alias("change_kind"),
        F.when(
            new.isNotNull(),
            J.get_all_members(F.parse_json(J.escape_inexact_numbers(old))),
        ).alias("_before"),
        F.when(
            old.isNotNull(),
            J.get_all_members(F.parse_json(J.escape_inexact_numbers(new))),
        ).alias("_after"),
    )

    def has_changed(key: Column) -> Column:
        return ~J.json_equals(
            *(
                J.exact_text(F.try_element_at(side, key))
                for side in ("_before", "_after")
            )
        )

    changed_keys = F.array_sort(
        F.filter(
            F.array_union(F.map_keys("_before"), F.map_keys("_after")), has_changed
        )
    )
    return (
        diff_df.select("*", F.explode(F.array(changed_keys)).alias("changed_keys"))
        .filter(F.col("changed_keys").isNull() | (F.array_size("changed_keys") > 0))
        .withColumn("changed_keys", F.array_join("changed_keys", ","))
        .drop("_before", "_after")
    )

"""Skew-aware row numbering and lag/lead within groups. Hot groups are split across multiple tasks."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import coalesce_zero
from quayside.operators.joins import join_group_stats
from quayside.storage import materialize, materialize_with_metrics

HOT_GROUP_ROWS = 200_000

_BLOCK_BITS = 8
_NUM_BLOCKS = 2**_BLOCK_BITS


@dataclass(frozen=True)
class GroupOrder:
    """A window partitioned by `keys` and sorted by `order`, whose first column is numeric or temporal. Nulls sort first.

    `cuts` holds the quantiles of that column at which each hot group is split into blocks. It is a
    materialized table, which Spark broadcasts only if it is small.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None

    @classmethod
    def measure(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        hot_rows: int | None = None,
    ) -> "GroupOrder":
        """Detect hot groups by row count. The result can be reused for DataFrames derived from `rows`."""
        sizes_df = (
            rows.groupBy(*keys)
            .count()
            .filter(F.col("count") > (hot_rows or HOT_GROUP_ROWS))
        )
        hot_groups_df, metrics = materialize_with_metrics(
            sizes_df.toDF(*keys, "_size"), "hot-groups", n_groups=F.count("*")
        )
        if not metrics["n_groups"]:
            return cls(keys, order_by)
        fractions = [block / _NUM_BLOCKS for block in range(1, _NUM_BLOCKS)]
        quantiles = F.percentile_approx(order_by[0], fractions, 1000).alias("_cuts")
        return cls(
            keys,
            order_by,
            materialize(
                join_group_stats(rows, hot_groups_df, keys, "left_semi")
                .groupBy(*keys)
                .agg(quantiles),
                "cuts",
            ),
        )

    def number(
        self, rows: DataFrame, carry: Sequence[str] = (), weight: Column | None = None
    ) -> DataFrame:
        """Add a 1-based `position`, `group_size`, and the `carry` columns of the `previous` and `following` rows.

        The two structs are null at group boundaries. With `weight`, `position` is the running total of the weights
        and `group_size` is their sum. `order` must have no ties within a group.
        """
        weight = F.lit(1) if weight is None else weight
        carry_struct = F.struct(*(carry or self.order))
        if self.cuts is None:
            return rows.withColumns(
                _build_window_columns(
                    self.keys, self.order, weight, carry_struct, carry_struct
                )
            )

        block_keys = [*self.keys, "_block"]
        sort_key = F.struct(*self.order)
        block_stats_df = (
            self._with_blocks(rows, "inner")
            .groupBy(*block_keys)
            .agg(
                F.sum(weight).alias("_weight"),
                F.min_by(carry_struct, sort_key).alias("_first"),
                F.max_by(carry_struct, sort_key).alias("_last"),
            )
        )
        cross_block_columns = _build_window_columns(
            self.keys, ["_block"], F.col("_weight"), F.col("_first"), F.col("_last")
        )
        block_stats_df = block_stats_df.select(
            *block_keys,
            "_weight",
            *(value.alias(f"_{name}") for name, value in cross_block_columns.items()),
        )
        within_block_df = self._with_blocks(rows, "left").withColumns(
            _build_window_columns(
                block_keys, self.order, weight, carry_struct, carry_struct
            )
        )
        return join_group_stats(within_block_df, block_stats_df, block_keys).select(
            *rows.columns,
            (
                F.col("position") + coalesce_zero(F.col("_position") - F.col("_weight"))
            ).alias("position"),
            F.coalesce("_group_size", "group_size").alias("group_size"),
            F.coalesce("previous", "_previous").alias("previous"),
            F.coalesce("following", "_following").alias("following"),
        )

    def stretches(self, rows: DataFrame, tracked_columns: Sequence[str]) -> DataFrame:
        """Return the first row of each run of consecutive rows with equal `tracked_columns` (null-safe comparison).

        Adds a 1-based `stretch_no`, the run's `n_rows`, and `next_start`: the first `order` column of the next
        run, or null for the last run.
        """
        run_starts_df = self.number(rows, carry=tracked_columns).filter(
            ~F.col("previous").eqNullSafe(F.struct(*tracked_columns))
        )
        run_starts_df = run_starts_df.select(
            *rows.columns,
            F.col("position").alias("_row_no"),
            F.col("group_size").alias("_last_no"),
        )
        return self.number(run_starts_df, carry=[self.order[0], "_row_no"]).select(
            *rows.columns,
            F.col("position").alias("stretch_no"),
            (
                F.coalesce("following._row_no", F.col("_last_no") + 1)
                - F.col("_row_no")
            ).alias("n_rows"),
            F.col("following").getField(self.order[0]).alias("next_start"),
        )

    def _with_blocks(self, rows: DataFrame, how: str) -> DataFrame:
        """Add `_block`: the count of the group's split points below the row, by binary search; 0 outside hot groups."""
        blocks_df = join_group_stats(rows, self.cuts, self.keys, how).withColumn(
            "_block", F.lit(0)
        )
        for step in reversed([2**bit for bit in range(_BLOCK_BITS)]):
            is_above = F.col(self.order[0]) > F.get("_cuts", F.col("_block") + step - 1)
            blocks_df = blocks_df.withColumn(
                "_block", F.col("_block") + F.when(is_above, step).otherwise(0)
            )
        return blocks_df.drop("_cuts")


def exact_median(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the exact `median` and `n_values` of a numeric column per group.

    Spark's built-in median buffers a group's values in one task's memory; this version only sorts and counts.
    """
    values_df = rows.filter(F.col(column).isNotNull()).select(*keys, column)
    counts_df = values_df.groupBy(*keys, column).agg(F.count("*").alias("_count"))
    ranked_df = GroupOrder.measure(values_df, keys, [column]).number(
        counts_df, weight=F.col("_count")
    )

    def get_value_at_rank(rank: Column) -> Column:
        contains_rank = rank.between(
            F.col("position") - F.col("_count") + 1, F.col("position")
        )
        return F.max(F.when(contains_rank, F.col(column).cast("double")))

    lower, upper = (
        get_value_at_rank(F.shiftright(F.col("group_size") + offset, 1))
        for offset in (1, 2)
    )
    return ranked_df.groupBy(*keys).agg(
        ((lower + upper) / 2).alias("median"), F.sum("_count").alias("n_values")
    )


def _build_window_columns(
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    first: Column,
    last: Column,
) -> dict:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return {
        "position": F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        "group_size": F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        "previous": F.lag(last).over(window),
        "following": F.lead(first).over(window),
    }

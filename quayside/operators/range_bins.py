"""Turning a join of values with ranges into an equality join on bins that are cut from all the ranges, per key.

A bin ends after `BOUNDS_PER_BIN` range bounds, so a value meets few ranges that do not hold it, however many there
are. Where many ranges overlap, bins take more bounds in proportion, so a range is copied into few bins on average.
A key's cuts are looked up in levels of at most 1,023, each by one join and a few comparisons.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from quayside.functions.columns import all_of, named
from quayside.operators import sequences
from quayside.operators.sequences import GroupOrder
from quayside.operators.small_tables import MAX_BROADCAST_ROWS
from quayside.storage import materialize

BOUNDS_PER_BIN = 32
LEVEL_BITS = 10

_STEP_BITS = 2
_BIN_RESOLUTION = 2**24
_OVERLAPS_PER_BOUND = 4


@dataclass(frozen=True)
class RangeBins:
    """`levels`, from the coarsest, have their number of bits and the sorted `_cuts` per key and `_node`."""

    levels: Sequence[tuple[int, DataFrame]]

    @classmethod
    def of(
        cls,
        ranges: DataFrame,
        keys: Sequence[str],
        low: Column,
        high: Column,
        n_ranges: int,
    ) -> "RangeBins":
        """Cut bins for at most `n_ranges` ranges, none of them inverted. A null bound is open."""
        cut_keys = _boundary_key_names(keys)
        opening = ranges.select(*map(named, keys), low, F.lit(1)).toDF(
            *cut_keys, "bound", "step"
        )
        closing = ranges.filter(high.isNotNull()).select(
            *map(named, keys), high, F.lit(-1)
        )
        bounds = opening.union(closing).groupBy(*cut_keys, "bound")
        bounds = bounds.agg(F.sum("step").alias("step"), F.count("bound").alias("n"))
        has_quantiles = not isinstance(
            bounds.schema["bound"].dataType, (StringType, BinaryType)
        )
        along = GroupOrder(cut_keys, ["bound"])
        if has_quantiles and 2 * n_ranges > sequences.HOT_GROUP_ROWS:
            along = GroupOrder.measure(bounds, along.keys, along.order)

        # Each bound fills a share of a bin, at most all of it; the bound that completes a bin is a cut.
        room = F.greatest(
            F.lit(BOUNDS_PER_BIN), F.col("position") / _OVERLAPS_PER_BOUND
        )
        share = F.ceil(F.least(F.col("n") / room, F.lit(1)) * _BIN_RESOLUTION).alias(
            "share"
        )
        shares = along.number(bounds, weight=F.col("step")).select(
            *cut_keys, "bound", share
        )
        filled = along.number(shares, weight=F.col("share"))
        cuts = filled.filter(F.col("position") % _BIN_RESOLUTION < F.col("share"))
        cuts = cuts.select(
            *cut_keys,
            "bound",
            F.floor(F.col("position") / _BIN_RESOLUTION).alias("number"),
        )

        def level(shift: int) -> DataFrame:
            number = F.col("number")
            own = cuts.filter(
                (number % 2**shift == 0) & (number % 2 ** (shift + LEVEL_BITS) != 0)
            )
            nodes = own.groupBy(
                *cut_keys, F.shiftright(number, shift + LEVEL_BITS).alias("_node")
            )
            nodes = nodes.agg(F.sort_array(F.collect_list("bound")).alias("_cuts"))
            return (
                F.broadcast(nodes)
                if n_ranges <= MAX_BROADCAST_ROWS
                else materialize(nodes, "range-cuts")
            )

        n_bits = (2 * n_ranges // BOUNDS_PER_BIN + 1).bit_length()
        return cls(
            [
                (min(n_bits - shift, LEVEL_BITS), level(shift))
                for shift in range(0, n_bits, LEVEL_BITS)
            ][::-1]
        )

    def with_bin(
        self,
        rows: DataFrame,
        name: str,
        keys: Sequence[str],
        value: Column,
        *,
        null_is_last: bool = False,
    ) -> DataFrame:
        """Add the number of the key's cuts below `value`. Null has bin -1, or the last one with `null_is_last`."""
        found = F.col(name)
        same_key = all_of(
            named(key) == F.col(cut_key)
            for key, cut_key in zip(keys, _boundary_key_names(keys))
        )
        rows = rows.withColumn(
            name,
            F.when(value.isNull() & F.lit(not null_is_last), -1)
            .otherwise(0)
            .cast("bigint"),
        )
        rows = rows.withColumn("_value", value)
        for n_bits, level in self.levels:
            rows = rows.join(
                level, same_key & (found == F.col("_node")), "left"
            ).withColumn("_below", F.lit(0))
            for shift in reversed(range(0, n_bits, _STEP_BITS)):
                probed = (
                    f"get(_cuts, _below + {(probe << shift) - 1})"
                    for probe in range(1, 2**_STEP_BITS)
                )
                n_passed = " + ".join(
                    f"int(coalesce(_value > {cut}, {cut} IS NOT NULL))"
                    for cut in probed
                )
                rows = rows.withColumn(
                    "_below", F.expr(f"_below + shiftleft({n_passed}, {shift})")
                )
            descended = F.when(found < 0, found).otherwise(
                found * 2**LEVEL_BITS + F.col("_below")
            )
            # As the output of a generator, the bin is not worked out again for a filter that a later join implies.
            rows = rows.withColumn(name, F.explode(F.array(descended))).drop(
                *level.columns, "_below"
            )
        return rows.drop("_value")

    def with_bins_between(
        self,
        ranges: DataFrame,
        name: str,
        keys: Sequence[str],
        low: Column,
        high: Column,
    ) -> DataFrame:
        """One row per range and bin that it reaches."""
        ends = self.with_bin(
            self.with_bin(ranges, "_first_bin", keys, low),
            "_last_bin",
            keys,
            high,
            null_is_last=True,
        )
        return ends.withColumn(
            name, F.explode(F.sequence("_first_bin", "_last_bin"))
        ).drop("_first_bin", "_last_bin")


def _boundary_key_names(keys: Sequence[str]) -> list[str]:
    return [f"_cut_key_{position}" for position in range(len(keys))]

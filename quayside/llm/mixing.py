"""Mix sources to target weights with capped water-filling, using only DataFrame operations.

`plan_mix` aggregates the corpus to one row per source. `with_copies` and `apply_mix` then sample each document using
its source's row and a seeded hash of its id, so the texts are never sorted or grouped by source.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import coalesce_zero, total
from quayside.llm.frames import unique_column_name, with_exclusive_prefix_sum
from quayside.llm.text import WORD_PATTERN, count_matches, document_text
from quayside.operators.joins import join_group_stats
from quayside.operators.small_tables import from_records, collect_aggregates
from quayside.storage import materialize

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds a `weight` column to a DataFrame with `source` and `source_size` columns."""


def fixed_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign a fixed weight to each listed source. Unlisted sources are excluded from the mix."""
    records = [
        {"source": source, "weight": float(weight)}
        for source, weight in weights.items()
    ]

    def add_weights(sources: DataFrame) -> DataFrame:
        return join_group_stats(
            sources,
            from_records(sources.sparkSession, records, "source string, weight double"),
            ["source"],
        )

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign the weights in `cycle` round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        indexed = with_exclusive_prefix_sum(
            sources, [F.col("source").asc_nulls_last()], F.lit(1), "number"
        )
        weight = F.lit([float(weight) for weight in cycle])[
            (F.col("number") % len(cycle)).cast("int")
        ]
        return indexed.withColumn("weight", weight).drop("number")

    return add_weights


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    *,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    lane_bits: int = 12,
) -> DataFrame:
    """Build a sampling plan with one row per source, including its `weight` and its `source_size` and `target` in words.

    A budget of `volume` times the corpus word count is allocated by weight, with each source capped at `max_epochs`
    times its own size. Every document of a source is included `whole_epochs` times. The rest of the target is filled
    with documents in seeded hash order up to the `last_draw` cutoff, which misses the target by at most half a
    document. The hash range is split into `2 ** lane_bits` buckets per source, so a large source is summed across
    many tasks; the bucket count does not affect the result.

    A null source is treated like any other, and null text has zero words. Null or negative weights count as 0. Rows
    of a source that share an id, including null, all count towards its size and are sampled together.
    """
    if volume < 0 or max_epochs < 0:
        raise ValueError("volume and max_epochs cannot be negative")
    hashed_docs = docs.groupBy("source", _sampling_hash(F.lit(seed)).alias("draw")).agg(
        F.sum(_size()).alias("size")
    )
    hashed_docs = materialize(
        hashed_docs.withColumn("lane", F.shiftright("draw", 64 - lane_bits)), "draws"
    )
    sources = materialize(
        hashed_docs.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )
    weighted = weights(sources).select(
        "source", "source_size", F.greatest("weight", F.lit(0.0)).alias("weight")
    )
    targets = allocate_targets(materialize(weighted, "weights"), volume, max_epochs)
    targets = targets.withColumn(
        "whole_epochs", coalesce_zero(F.floor(F.try_divide("target", "source_size")))
    )
    plan = join_group_stats(
        targets, _compute_sampling_cutoffs(hashed_docs, targets), ["source"]
    ).withColumn("seed", F.lit(seed))
    return materialize(plan, "mix-plan")


def allocate_targets(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Add a `target` word count to each source, based on its `source_size` and `weight`.

    Each iteration caps the sources that would exceed their limit at the current level (words per unit of weight) and
    redistributes the remaining budget among the others. If all sources are capped, the mix is smaller than requested.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level > cap
        corpus_size, capped_size, uncapped_weight = collect_aggregates(
            sources,
            total("source_size"),
            total(F.when(is_capped, cap)),
            total(F.when(~is_capped, weight)),
        )
        next_level = (
            (volume * corpus_size - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if not next_level > level:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = next_level


def _compute_sampling_cutoffs(hashed_docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each source's hash cutoff for the fractional epoch. Only the bucket containing the cutoff is sorted."""
    size = F.col("size")
    needed = F.col("wanted")
    offset = F.col("before")
    remainder = F.col("target") - F.col("whole_epochs") * F.col("source_size")
    remainders = targets.select("source", remainder.alias("wanted"))
    buckets = hashed_docs.groupBy("source", "lane").agg(F.sum(size).alias("size"))
    buckets = buckets.withColumn(
        "before", F.sum(size).over(Window.partitionBy("source").orderBy("lane")) - size
    )
    cutoff_buckets = join_group_stats(buckets, remainders, ["source"]).filter(
        (offset < needed) & (needed <= offset + size)
    )
    candidates = join_group_stats(
        hashed_docs,
        materialize(cutoff_buckets.drop("size"), "last-lanes"),
        ["source", "lane"],
        "inner",
    )
    midpoint = (
        offset
        + F.sum(size).over(Window.partitionBy("source", "lane").orderBy("draw"))
        - size / 2
    )
    max_sampled_hash = F.max(F.when(F.col("taken"), F.col("draw")))
    flagged = candidates.withColumn("taken", midpoint <= needed)
    fallback_cutoff = F.try_subtract(F.min("draw"), F.lit(1))
    return flagged.groupBy("source").agg(
        F.coalesce(max_sampled_hash, fallback_cutoff).alias("last_draw")
    )


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each row's `size`, its source's `source_size` and `target`, and its number of `copies` in the mix.

    Sources missing from the plan get zero copies. Spark broadcasts a materialized plan only if it is small, and
    otherwise splits the skewed partitions of large sources.
    """
    plan_col_name = unique_column_name(docs, "plan")
    source_plan = F.col(plan_col_name)
    joined = docs.join(
        plan.select(F.struct("*").alias(plan_col_name)),
        F.col("source").eqNullSafe(source_plan["source"]),
        "left",
    )
    extra_copy = F.when(
        _sampling_hash(source_plan["seed"]) <= source_plan["last_draw"], 1
    ).otherwise(0)
    new_columns = {
        "size": _size(),
        "source_size": source_plan["source_size"],
        "target": source_plan["target"],
        "copies": coalesce_zero(source_plan["whole_epochs"]) + extra_copy,
    }
    return joined.withColumns(new_columns).drop(plan_col_name)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed corpus: each row of `docs`, unchanged, repeated as many times as the plan specifies."""
    packed = docs.select("doc_id", "source", "text", F.struct("*").alias("row"))
    repetitions = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return with_copies(packed, plan).select("row", repetitions).select("row.*")


def _size() -> Column:
    return count_matches(document_text(), WORD_PATTERN)


def _sampling_hash(seed: Column) -> Column:
    return F.xxhash64(seed.cast("long"), F.col("doc_id").cast("long"))

"""Profile a source to plan its extraction. Only sketches and counts are shuffled."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from quayside.functions.columns import named
from quayside.operators.joins import join_group_stats
from quayside.storage import materialize_with_metrics

# 2^14 buckets: 8 KiB per sketch and a standard error under 1%.
_SKETCH_LOG_BUCKETS = 14
_MAX_EXACT_DOUBLE_INT = 2**53


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute n_rows, n_null, max_bytes (strings only) and approximate n_distinct per column_name in one scan."""

    def build_column_stats(column: StructField) -> Column:
        value = named(column.name)
        max_bytes = (
            F.max(F.octet_length(value))
            if isinstance(column.dataType, StringType)
            else F.lit(None)
        )
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_LOG_BUCKETS
        )
        return F.struct(
            F.lit(column.name).alias("column_name"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(value)).alias("n_null"),
            max_bytes.cast("bigint").alias("max_bytes"),
            F.hll_sketch_estimate(sketch).alias("n_distinct"),
        )

    return df.agg(F.array(*map(build_column_stats, df.schema)).alias("columns")).select(
        F.inline("columns")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], inverse_support: int = 100
) -> DataFrame:
    """Return each column's non-null values found in at least 1 in `inverse_support` rows, with their exact n_rows.

    A frequent-items sketch finds a bounded set of candidates, and a second scan counts only those.
    """
    strings_df = df.select(
        *(
            named(name).cast("string").alias(f"_{index}")
            for index, name in enumerate(columns)
        )
    )
    candidates = strings_df.freqItems(
        strings_df.columns, support=0.5 / inverse_support
    ).first()
    entries = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(F.col(alias).isin(values), F.col(alias)).alias("key_value"),
        )
        for name, alias, values in zip(columns, strings_df.columns, candidates)
    )
    return (
        strings_df.select(F.inline(F.array(*entries)))
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("n_rows"))
        .withColumn(
            "total_rows", F.sum("n_rows").over(Window.partitionBy("column_name"))
        )
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("n_rows") * inverse_support >= F.col("total_rows"))
        )
    )


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    fractions: Mapping[int, float],
    rank_error: float,
) -> DataFrame:
    """Compute approximate quantiles per group and `label` in `fractions`: an integer `value` from the data, and n_rows."""
    values_df = df.filter(named(column).isNotNull()).select(
        *keys, named(column).cast("bigint").alias("_value")
    )
    sketch = F.percentile_approx(
        "_value", list(fractions.values()), round(2 / rank_error)
    )
    entries = F.arrays_zip(
        F.lit(list(fractions)).alias("label"),
        F.lit(list(fractions.values())).alias("fraction"),
        F.col("value"),
    )
    estimates_df = values_df.groupBy(*keys).agg(
        sketch.alias("value"), F.count("*").alias("n_rows")
    )
    estimates_df = estimates_df.filter(F.col("n_rows") > 0).select(
        *keys, "n_rows", F.inline(entries)
    )
    is_rounded = ~F.col("value").between(
        1 - _MAX_EXACT_DOUBLE_INT, _MAX_EXACT_DOUBLE_INT - 1
    )
    estimates_df, metrics = materialize_with_metrics(
        estimates_df, "quantiles", n_rounded=F.count_if(is_rounded)
    )
    if metrics.get("n_rounded"):
        estimates_df = estimates_df.filter(~is_rounded).unionByName(
            _recover_exact_boundaries(values_df, keys, estimates_df.filter(is_rounded))
        )
    return estimates_df.select(*keys, "label", "value", "n_rows")


def compute_split_points(
    df: DataFrame, column: str, n_slices: int, rank_error: float = 0.001
) -> DataFrame:
    """Return cut_no, boundary and total_rows for the integer key values that split `df` into evenly sized slices."""
    fractions = {split_no: split_no / n_slices for split_no in range(1, n_slices)}
    return quantiles(df, [], column, fractions, rank_error).toDF(
        "cut_no", "boundary", "total_rows"
    )


def _recover_exact_boundaries(
    values_df: DataFrame, keys: Sequence[str], estimates_df: DataFrame
) -> DataFrame:
    """Replace each estimate with an actual value that rounds to it, since the sketch rounds large integers to doubles.

    At most 2,048 integers round to the same double, so each estimate has few candidates to count.
    """
    estimate = F.struct(
        "n_rows", "label", "fraction", F.col("value").cast("double").alias("_rounded")
    )
    group_estimates_df = estimates_df.groupBy(*keys).agg(
        F.collect_list(estimate).alias("_estimates")
    )
    rounded = F.col("_value").cast("double")
    candidate = F.when(rounded == F.col("_rounded"), F.col("_value"))
    counts_df = (
        join_group_stats(values_df, group_estimates_df, keys, "inner")
        .select(*keys, "_value", F.inline("_estimates"))
        .filter(rounded <= F.col("_rounded"))
        .groupBy(*keys, "n_rows", "label", "fraction", candidate.alias("value"))
        .count()
    )
    rank = F.sum("count").over(
        Window.partitionBy(*keys, "label").orderBy(F.asc_nulls_first("value"))
    )
    qualifying_value = F.when(
        F.col("_rank") >= F.col("fraction") * F.col("n_rows"), F.col("value")
    )
    return (
        counts_df.withColumn("_rank", rank)
        .groupBy(*keys, "n_rows", "label", "fraction")
        .agg(F.coalesce(F.min(qualifying_value), F.max("value")).alias("value"))
    )

"""Ledger profiling jobs for choosing keys, partition boundaries and the lookback window."""

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.columns import elapsed
from quayside.jobs.warehouse import read_source
from quayside.operators.profile import (
    find_heavy_hitters,
    profile_columns,
    quantiles,
    compute_split_points,
)


def ledger_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts, string sizes and approximate distinct counts for every column."""
    return profile_columns(read_source(spark, data_dir, "ledger_lines"))


def extract_split_points(
    spark: SparkSession, data_dir: str, n_partitions: int = 32
) -> DataFrame:
    """Return the line IDs that partition the ledger evenly for a parallel extract, despite gaps in the key."""
    return compute_split_points(
        read_source(spark, data_dir, "ledger_lines"), "line_id", n_partitions
    )


def ledger_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key values that account for at least 1% of the rows and would skew a partitioned extract."""
    keys = ["account_id", "journal_id", "cost_centre", "ledger_code"]
    return find_heavy_hitters(
        read_source(spark, data_dir, "ledger_lines"), keys
    ).withColumnRenamed("n_rows", "est_rows")


def commit_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the p50, p95, p99 and p99.9 lag between `updated_at` and `committed_at` for each ledger."""
    lines = read_source(spark, data_dir, "ledger_lines")
    lags = lines.withColumn("lag", elapsed(lines["updated_at"], lines["committed_at"]))
    probabilities = {per_mille: per_mille / 1000 for per_mille in (500, 950, 990, 999)}
    lag_quantiles = quantiles(
        lags, ["ledger_code"], "lag", probabilities, rank_error=0.0002
    )
    return lag_quantiles.toDF("ledger_code", "per_mille", "lag_micros", "n_rows")

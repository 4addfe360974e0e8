"""Roll up ledger amounts to every level of the chart of accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import total
from quayside.jobs.ledger.inputs import read_account_codes, get_latest_lines
from quayside.jobs.warehouse import read_source
from quayside.operators.hierarchy import ancestors


def account_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the latest lines per account and period, including descendants. Cycles do not cause double counting.

    Lines are pre-aggregated per account, so only the totals fan out by the depth of the hierarchy.
    """
    account_totals = (
        get_latest_lines(
            read_source(spark, data_dir, "ledger_lines"),
            "account_id",
            "period_name",
            "debit",
            "credit",
        )
        .groupBy(F.col("account_id").alias("node"), "period_name")
        .agg(
            F.count("*").alias("n_lines"),
            F.sum("debit").alias("debit"),
            F.sum("credit").alias("credit"),
        )
    )
    account_ancestors = ancestors(
        read_source(spark, data_dir, "ledger_accounts"), "account_id", "parent_id"
    )
    return (
        account_totals.join(account_ancestors, "node")
        .groupBy(F.col("ancestor").alias("account_id"), "period_name")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            total(F.when(F.col("distance") == 0, F.col("n_lines"))).alias("n_own"),
            total("debit").alias("debit"),
            total("credit").alias("credit"),
        )
        .join(read_account_codes(spark, data_dir), "account_id")
        .select(
            "account_id",
            "period_name",
            "account_code",
            "n_lines",
            "n_own",
            "debit",
            "credit",
        )
    )

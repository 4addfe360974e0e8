"""Resolve journal correction chains back to the original journal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import coalesce_zero
from quayside.jobs.warehouse import read_source
from quayside.operators.hierarchy import DANGLING, LOOP, ROOT, find_terminal_nodes
from quayside.operators.joins import join_group_stats


def journal_correction_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each journal's original, its depth in the correction chain, and the journal count for that original."""
    end_type = F.col("ending")
    chains = find_terminal_nodes(
        read_source(spark, data_dir, "ledger_journals"), "journal_id", "corrects_id"
    ).select(
        F.col("node").alias("journal_id"),
        F.col("last_node").alias("original_id"),
        F.col("depth").cast("int"),
        F.when(end_type == ROOT, "original")
        .when(end_type == DANGLING, "purged")
        .otherwise(LOOP)
        .alias("chain_end"),
    )
    correction_counts = chains.filter(F.col("depth") > 0).groupBy("original_id").count()
    chain_size = F.when(F.col("original_id").isNotNull(), coalesce_zero("count") + 1)
    return join_group_stats(chains, correction_counts, ["original_id"]).select(
        *chains.columns, chain_size.alias("chain_size")
    )

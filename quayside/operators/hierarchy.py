"""Hierarchy traversal to any depth by pointer jumping. Each iteration multiplies the depth and is materialized."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import coalesce_zero
from quayside.storage import materialize_with_metrics

ROOT = "root"
DANGLING = "dangling"
LOOP = "loop"

# Three joins against the same materialized paths quadruple the path length.
_JUMPS_PER_PASS = 3


def ancestors(nodes_df: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return the transitive closure: each `node` and `ancestor` (including itself) with the shortest `distance`.

    Traversal stops at a null or unknown parent, or when it reaches a node it has already visited.
    """
    node_ids_df = nodes_df.select(F.col(node_col).alias("ancestor"))
    edges_df = nodes_df.select(
        F.col(node_col).alias("node"),
        F.col(parent_col).alias("ancestor"),
        F.lit(1).alias("distance"),
    )
    closure_df = edges_df.join(node_ids_df, "ancestor", "left_semi").unionByName(
        node_ids_df.withColumns({"node": F.col("ancestor"), "distance": F.lit(0)})
    )
    max_distance = 1
    while True:
        frontier_df = closure_df.filter(F.col("distance") == max_distance).select(
            "node", F.col("ancestor").alias("via")
        )
        next_hops_df = closure_df.filter(F.col("distance") > 0).withColumnRenamed(
            "node", "via"
        )
        extended_df = frontier_df.join(next_hops_df, "via").select(
            "node", "ancestor", (F.col("distance") + max_distance).alias("distance")
        )
        shortest_df = (
            closure_df.unionByName(extended_df)
            .groupBy("node", "ancestor")
            .agg(F.min("distance").alias("distance"))
        )
        closure_df, metrics = materialize_with_metrics(
            shortest_df, "ancestors", longest=F.max("distance")
        )
        max_distance *= 2
        if (metrics.get("longest") or 0) < max_distance:
            return closure_df


def find_terminal_nodes(
    nodes_df: DataFrame, node_col: str, parent_col: str
) -> DataFrame:
    """Return the terminal node (`last_node`), `depth` in edges and `ending` of each `node`'s parent chain.

    `ending` is root if the terminal node has no parent and dangling if its parent is unknown. It is loop,
    with `last_node` and `depth` null, if the path enters a cycle. Only nodes with a parent are iterated over.
    """
    edges_df = nodes_df.select(
        F.col(node_col).alias("node"), F.col(parent_col).alias("last_node")
    )
    parents_df = nodes_df.select(
        F.col(node_col).alias("last_node"), F.col(parent_col).isNull().alias("is_root")
    )
    is_dangling = F.col("is_root").isNull()
    is_unresolved = F.col("ending").isNull()
    paths_df = (
        edges_df.filter(F.col("last_node").isNotNull())
        .join(parents_df, "last_node", "left")
        .select(
            "node",
            F.when(is_dangling, F.col("node"))
            .otherwise(F.col("last_node"))
            .alias("last_node"),
            F.when(is_dangling, 0).otherwise(1).cast("bigint").alias("depth"),
            F.when(is_dangling, DANGLING).when(F.col("is_root"), ROOT).alias("ending"),
        )
    )
    resolved_dfs = []
    while True:
        paths_df, metrics = materialize_with_metrics(
            paths_df,
            "chains",
            n_ended=F.count("ending"),
            n_open=F.count_if(is_unresolved),
        )
        resolved_dfs.append(paths_df.filter(~is_unresolved))
        paths_df = paths_df.filter(is_unresolved)
        # The path closest to a terminal node always resolves, so if an iteration resolves none, only cycles remain.
        if not metrics.get("n_ended") or not metrics.get("n_open"):
            break
        all_paths_df = reduce(DataFrame.union, resolved_dfs, paths_df)
        for _ in range(_JUMPS_PER_PASS):
            paths_df = _extend_paths(paths_df, all_paths_df)
    roots_df = edges_df.filter(F.col("last_node").isNull()).select(
        "node", "node", F.lit(0), F.lit(ROOT)
    )
    cycles_df = paths_df.select("node", F.lit(None), F.lit(None), F.lit(LOOP))
    return reduce(DataFrame.union, [*resolved_dfs, roots_df, cycles_df])


def _extend_paths(paths_df: DataFrame, all_paths_df: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its `last_node`."""
    next_hops_df = all_paths_df.toDF("_from", "_to", "_further", "_ending")
    return paths_df.join(
        next_hops_df,
        (F.col("last_node") == F.col("_from")) & F.col("ending").isNull(),
        "left",
    ).select(
        "node",
        F.coalesce("_to", "last_node").alias("last_node"),
        (F.col("depth") + coalesce_zero("_further")).alias("depth"),
        F.coalesce("ending", "_ending").alias("ending"),
    )

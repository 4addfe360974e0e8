"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import join_group_stats
from quayside.storage import materialize, materialize_with_metrics


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its connected component.

    `links` is an edge list with columns `high` and `low`, where `high > low`. The edge count never grows, and the
    number of steps is logarithmic in component size. Neighbours are aggregated to their minimum, never collected, so
    high-degree nodes are cheap. Each step is materialized to shared storage to limit recomputation on executor loss.
    """
    links = materialize(links.distinct(), "links")
    unchanged_steps = 0
    step, next_step = _small_star, _large_star
    while unchanged_steps < 2:
        deduped_links = (
            step(links).groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        links, metrics = materialize_with_metrics(
            deduped_links, "links", moved=F.count_if("moved")
        )
        unchanged_steps = 0 if metrics["moved"] else unchanged_steps + 1
        step, next_step = next_step, step
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _with_min_neighbour(links: DataFrame, endpoint_col: str) -> DataFrame:
    """Add `least`, the minimum neighbour smaller than the node in `endpoint_col`, or null if there is none."""
    min_neighbours = links.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("least")
    )
    return join_group_stats(
        links.select("high", "low"),
        min_neighbours.withColumnRenamed("node", endpoint_col),
        [endpoint_col],
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour = F.col("least")
    joined_df = _with_min_neighbour(links, "low")
    return joined_df.select(
        "high",
        F.coalesce(min_neighbour, "low").alias("low"),
        min_neighbour.isNotNull().alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_moved = F.col("low") != F.col("least")
    high = F.when(is_moved, F.col("low")).otherwise(F.col("high"))
    joined_df = _with_min_neighbour(links, "high")
    return joined_df.select(
        high.alias("high"), F.col("least").alias("low"), is_moved.alias("moved")
    )


def build_spanning_stars(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of stars as (high, low) arrays: the same components, with fewer edges than nodes.

    `nodes` must be sorted, and `src` and `dst` are indices into it. Tasks use this to reduce their edges locally.
    """
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]

"""Exact top-k inner-product search using branch and bound on column-major vectors (de Vries et al., 2002).

Queries and candidates are hash-partitioned into blocks, and each pair of blocks (a tile) is searched in one call
with bounded memory. Within a tile, candidates are stored by dimension. Scores are accumulated a few dimensions at
a time, starting with the query's largest magnitudes. After each step, candidates whose score upper bound cannot
reach the top k are pruned.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.workers import prepare_workers

_HITS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)
_ROUNDING_TOLERANCE = 1e-12


def quantize(embeddings: DataFrame, scale: float = 256.0) -> DataFrame:
    """Return `vec_id` and an integer `vector` containing floor(scale * x) for each x in `embedding`.

    Rows whose embedding is null or contains a null, NaN or infinity are dropped.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_own: bool = False,
    query_block: int = 4096,
    candidate_block: int = 8192,
    step_dimensions: int = 16,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's `k` largest inner products.

    Both inputs need a `vec_id` and an integer `vector`. Ties are broken by ascending id. With `exclude_own`,
    candidates with the query's own id are skipped. Rows with a null id, vector or component are ignored, and
    shorter vectors are zero-padded. Duplicate candidates are ranked separately, while queries are deduplicated by
    id, keeping the lexicographically smallest vector. Vectors whose norms could overflow a 64-bit score raise an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    prepare_workers(queries.sparkSession)
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    candidates = _filter_valid_vectors(candidates)
    n_query_blocks = _count_blocks(queries, query_block)
    n_candidate_blocks = _count_blocks(candidates, candidate_block)
    candidates = candidates.groupBy("vec_id", "vector").agg(
        F.least(F.count("*"), F.lit(k)).alias("copies")
    )

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not (query_table.num_rows and candidate_table.num_rows):
            return _HITS_SCHEMA.empty_table()
        candidate_table = candidate_table.take(
            np.repeat(
                np.arange(candidate_table.num_rows),
                candidate_table["copies"].to_numpy(),
            )
        )
        matrix = _to_padded_matrix(
            pa.chunked_array(
                [*query_table["vector"].chunks, *candidate_table["vector"].chunks]
            ).combine_chunks()
        )
        block = ColumnarBlock(
            candidate_table["vec_id"].to_numpy(), matrix[query_table.num_rows :]
        )
        hits = []
        for query_id, query in zip(query_table["vec_id"].to_pylist(), matrix):
            ids, scores = block.search(
                query, k, step_dimensions, query_id if exclude_own else None
            )
            hits.append((np.full(len(ids), query_id), ids, scores))
        return pa.table([np.concatenate(column) for column in zip(*hits)], _HITS_SCHEMA)

    grouped_queries = _group_by_tile(
        queries, "row", n_query_blocks, "column", n_candidate_blocks
    )
    tiles = grouped_queries.cogroup(
        _group_by_tile(candidates, "column", n_candidate_blocks, "row", n_query_blocks)
    )
    hits = tiles.applyInArrow(search_tile, "query_id long, vec_id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class ColumnarBlock:
    """Candidate vectors stored as one contiguous row per dimension, with their squared L2 norms in `masses`."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.columns = np.ascontiguousarray(vectors.T)
        self.masses = np.einsum("dn,dn->n", self.columns, self.columns)

    def search(
        self, query: np.ndarray, k: int, step: int, excluded_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` candidates, sorted by descending score and then by id."""
        active, scores = self.survivors(query, k, step, excluded_id)
        top_indices = np.lexsort((self.ids[active], -scores))[:k]
        return self.ids[active[top_indices]], scores[top_indices].astype(np.int64)

    def survivors(
        self, query: np.ndarray, k: int, step: int, excluded_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and exact scores of the candidates that remain after pruning.

        After each step, the top k candidates by partial score are scored in full, and their minimum is a lower
        bound on the k-th best score. By Cauchy-Schwarz, a candidate's score can increase by at most the product of
        its norm and the query's norm over the remaining dimensions.
        """
        active = (
            np.flatnonzero(self.ids != excluded_id)
            if excluded_id is not None
            else np.arange(len(self.ids))
        )
        scores = np.zeros(len(active), self.columns.dtype)
        residual_sq_norms = self.masses[active]
        dim_order = np.argsort(-np.abs(query))
        threshold = -math.inf
        for end in range(step, len(dim_order) + step, step):
            dimensions = dim_order[end - step : end]
            query_residual = query[dim_order[end:]]
            values = self.columns[dimensions].take(active, axis=1)
            scores += np.einsum("d,dn->n", query[dimensions], values)
            residual_sq_norms -= np.einsum("dn,dn->n", values, values)
            if len(active) > k:
                top_indices = active[np.argpartition(scores, -k)[-k:]]
                threshold = max(
                    threshold, int((query @ self.columns[:, top_indices]).min())
                )
                max_gains = np.sqrt(
                    residual_sq_norms
                    * (
                        float(query_residual @ query_residual)
                        * (1 + _ROUNDING_TOLERANCE)
                    )
                )
                unpruned = np.flatnonzero(max_gains >= threshold - scores)
                active = active[unpruned]
                scores = scores[unpruned]
                residual_sq_norms = residual_sq_norms[unpruned]
        return active, scores


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = F.col("vec_id").isNotNull() & F.forall(
        "vector", lambda component: component.isNotNull()
    )
    return vectors.filter(is_valid).select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )


def _count_blocks(vectors: DataFrame, block_size: int) -> int:
    return max(math.ceil(vectors.count() / block_size), 1)


def _group_by_tile(
    vectors: DataFrame,
    hash_axis: str,
    n_blocks: int,
    replica_axis: str,
    n_replicas: int,
):
    """Group vectors by tile, hashing each to one block on `hash_axis` and replicating it along `replica_axis`."""
    block_id = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_blocks)).cast("int")
    replica_id = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    return vectors.select(
        "*", block_id.alias(hash_axis), replica_id.alias(replica_axis)
    ).groupBy("row", "column")


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack vectors into a zero-padded matrix, using int32 if any score difference fits and int64 otherwise."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    max_sq_norm = np.square(matrix, dtype=np.float64).sum(axis=1).max()
    if max_sq_norm >= 2.0**62:
        raise OverflowError(
            "These vectors' inner products may not fit 64 bits; quantize them on a coarser scale"
        )
    return matrix.astype(np.int32) if max_sq_norm < 2.0**30 else matrix

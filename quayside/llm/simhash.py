"""Near-duplicate detection with SimHash, indexed by deletion-variant signatures.

Fingerprints are split into `d // 2 + 1` segments, so any two within Hamming distance `d` differ by at most one bit
in some segment. Each segment is indexed once per bit, with that bit as a wildcard. Near-duplicate fingerprints
therefore share a signature: an equi-join generates candidate pairs, which are verified by exact Hamming distance.
There are no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from quayside.llm.components import find_component_roots, build_spanning_stars
from quayside.llm.frames import document_key, unique_column_name
from quayside.llm.text import document_text
from quayside.llm.workers import prepare_workers, make_scalar_udf
from quayside.operators.joins import join_group_stats
from quayside.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_SIZE = 1024
_HASH_SEED = 42
_SMALL_TILE_THRESHOLD = 1024


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text, the bitwise strict majority of its shingle hashes, as a signed 64-bit integer.

    Only ASCII letters are lowercased. Text shorter than one shingle is hashed as a single shingle, and text with
    no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = b"".join(map(xxh64_digest, shingles, repeat(_HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.int32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Null, empty and blank texts have fingerprint 0 and are matched like any other text. Duplicate rows are
    preserved. Null ids are ignored when labeling components, so `component_id` is null only if all members' ids are.
    """
    fingerprint_udf = make_scalar_udf(
        docs.sparkSession, partial(fingerprint, shingle_words=shingle_words), "long"
    )
    fingerprints = docs.select(
        "doc_id", fingerprint_udf(document_text().cast("binary")).alias("fingerprint")
    )
    return group_fingerprints(materialize(fingerprints, "fingerprints"), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, preserving all columns.

    Null ids sort last, and ties on id are broken by text hash. Among rows with identical id and text, an arbitrary
    one is kept. Only those rows go through `dropDuplicates`; the rest are just anti-joined against the keys to remove.
    """
    key_col = unique_column_name(docs, "document")
    keyed_docs = docs.withColumn(
        key_col,
        F.struct(
            F.isnull("doc_id").alias("lacks_id"), document_key().alias("document")
        ),
    )
    texts = keyed_docs.select(F.col(key_col).alias("doc_id"), "text")
    groups = find_near_duplicate_groups(
        texts, shingle_words=shingle_words, max_distance=max_distance
    )
    is_canonical = (F.col("doc_id") == F.col("component_id")).alias("leads")
    key_counts = groups.groupBy(F.col("doc_id").alias(key_col), is_canonical).count()
    duplicate_keys = materialize(
        key_counts.filter(~F.col("leads") | (F.col("count") > 1)), "near-duplicates"
    )
    duplicate_canonical_keys = materialize(
        duplicate_keys.filter("leads").select(key_col), "repeated-leaders"
    )
    deduped_canonical_docs = join_group_stats(
        keyed_docs, duplicate_canonical_keys, [key_col], "left_semi"
    ).dropDuplicates([key_col])
    return (
        join_group_stats(
            keyed_docs, duplicate_keys.select(key_col), [key_col], "left_anti"
        )
        .union(deduped_canonical_docs)
        .drop(key_col)
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add `component_id` to rows of `doc_id` and `fingerprint`. Fingerprints are deduplicated before the search."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct-prints",
    )
    roots = find_component_roots(
        find_near_duplicate_edges(distinct_fingerprints, max_distance, block_size)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    with_roots = materialize(with_roots, "rooted-prints")
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = join_group_stats(with_roots, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return join_group_stats(fingerprints, component_lookup, ["fingerprint"])


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges (`high`, `low`) with the same connected components as the graph of all near-duplicate pairs.

    Each join tile emits fewer edges than it has fingerprints, which avoids a quadratic blowup on dense clusters.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    prepare_workers(distinct_fingerprints.sparkSession)
    blocks, skewed_segments = _salt_into_blocks(
        _split_into_segments(distinct_fingerprints, max_distance // 2 + 1), block_size
    )
    variants = _expand_signatures(blocks, skewed_segments)
    masked_bit = F.col("value").bitwiseAND(F.col("wildcard"))
    signature_cols = ["start", "wildcard", "rest"]

    def select_join_side(
        condition: Column, members_alias: str, row_key: str, column_key: str
    ) -> DataFrame:
        return (
            variants.filter(condition)
            .select(*signature_cols, row_key, column_key, "members")
            .toDF(*signature_cols, "row", "column", members_alias)
        )

    def is_near_duplicate(left: Column, right: Column) -> Column:
        return F.bit_count(left.bitwiseXOR(right)).between(1, max_distance)

    right_df = select_join_side(
        masked_bit == F.col("wildcard"), "theirs", "partner", "block"
    )
    left_df = select_join_side(masked_bit == 0, "ours", "block", "partner")
    left_df = left_df.filter(
        (F.col("wildcard") != 0) | (F.col("row") <= F.col("column"))
    )
    tiles = left_df.join(
        right_df.hint("merge"), [*signature_cols, "row", "column"]
    ).select("ours", "theirs")
    # Most tiles are chance collisions of a few fingerprints, which can be filtered out in the join itself.
    is_large = F.size("ours") * F.size("theirs") > _SMALL_TILE_THRESHOLD
    has_match = F.exists(
        "ours",
        lambda left: F.exists("theirs", lambda right: is_near_duplicate(left, right)),
    )
    candidate_tiles = tiles.filter(is_large | has_match)
    return candidate_tiles.mapInArrow(
        partial(_verify_tiles, max_distance=max_distance), "high long, low long"
    )


def _split_into_segments(
    distinct_fingerprints: DataFrame, n_segments: int
) -> DataFrame:
    """Explode each fingerprint into one row per segment, with the segment's `start` bit, `width` and `value`."""

    def extract_segment(start: int, end: int) -> Column:
        value = F.shiftrightunsigned(
            F.shiftleft("fingerprint", 64 - end), 64 - end + start
        )
        return F.struct(
            F.lit(start).alias("start"),
            F.lit(end - start).alias("width"),
            value.alias("value"),
        )

    bounds = pairwise(64 * i // n_segments for i in range(n_segments + 1))
    return distinct_fingerprints.select(
        "fingerprint", F.inline(F.array(*starmap(extract_segment, bounds)))
    )


def _salt_into_blocks(
    segments: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each segment value's fingerprints into blocks of about `block_size` `members`.

    Return the blocks and the skewed segment values, which span more than one block.
    """
    block_counts = segments.groupBy("start", "value").agg(
        F.ceil(F.count("*") / block_size).alias("n_blocks")
    )
    skewed_segments = materialize(
        block_counts.filter(F.col("n_blocks") > 1), "crowded-segments"
    )
    salt = F.pmod(F.xxhash64("fingerprint"), F.coalesce("n_blocks", F.lit(1))).cast(
        "int"
    )
    salted = segments.join(skewed_segments, ["start", "value"], "left").withColumn(
        "block", salt
    )
    group_keys = ["start", "width", "value", "block"]
    # An explicit partition count stops AQE from coalescing these small partitions just before a roughly 20x explode.
    repartitioned = salted.repartition(
        int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions")), *group_keys
    )
    return (
        repartitioned.groupBy(*group_keys).agg(
            F.collect_list("fingerprint").alias("members")
        ),
        skewed_segments,
    )


def _expand_signatures(blocks: DataFrame, skewed_segments: DataFrame) -> DataFrame:
    """Explode each block into one row per signature: a `wildcard` bit (0 for none) and the remaining bits in `rest`.

    A signature matches only two segment values, or one value with itself. Each block is replicated per `partner`
    block of the other value, so every block pair has its own join key and skewed values spread across the cluster.
    """
    value = F.col("value")
    wildcard = F.col("wildcard")
    wildcard_masks = np.array([0, *(1 << bit for bit in range(64))], np.uint64).view(
        np.int64
    )
    variants = blocks.withColumn(
        "wildcard", F.explode(F.slice(F.lit(wildcard_masks), 1, F.col("width") + 1))
    )
    variants = variants.withColumns(
        {"rest": value.bitwiseOR(wildcard), "other": value.bitwiseXOR(wildcard)}
    )
    with_block_counts = variants.join(
        skewed_segments.withColumnRenamed("value", "other"), ["start", "other"], "left"
    )
    n_partners = F.coalesce("n_blocks", F.lit(1)).cast("int")
    return with_block_counts.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compute pairwise Hamming distances in each tile and reduce matches to spanning stars per tile, then per batch."""
    for batch in batches:
        edges = []
        for tile in zip(batch["ours"], batch["theirs"]):
            left, right = (side.values.to_numpy() for side in tile)
            rows, columns = np.nonzero(
                np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                <= max_distance
            )
            nodes = np.union1d(left, right)
            edges.append(
                build_spanning_stars(
                    nodes,
                    nodes.searchsorted(left)[rows],
                    nodes.searchsorted(right)[columns],
                )
            )
        if edges:
            nodes, endpoints = np.unique(
                np.concatenate(edges, axis=1), return_inverse=True
            )
            yield pa.record_batch(
                list(build_spanning_stars(nodes, *endpoints.reshape(2, -1))),
                names=["high", "low"],
            )

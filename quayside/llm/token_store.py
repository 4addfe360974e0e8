"""Sharded on-disk storage for a tokenized corpus, supporting random access and search without decoding whole shards.

`<folder>/shards` contains one zstd-compressed Parquet file per shard, each with a single `SHARD_SCHEMA` row: whole
documents in ascending `doc_id` order, with token ids stored as the bit planes of a wavelet matrix. Each shard records
its offset within its `part`, the partition written by one task. `<folder>/manifest` is written last and records each
part's offset in the global token stream. Both writes use Spark's commit protocol, so failed or retried tasks leave
no orphaned shards.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.llm.piecewise_tokenizer import PiecewiseTokenizer
from quayside.llm.text import valid_utf8_text
from quayside.llm.wavelet import BitPlane, WaveletMatrix
from quayside.llm.workers import lengths_to_offsets, prepare_workers
from quayside.operators.small_tables import collect_aggregates
from quayside.storage import escape_glob_path

SHARD_TOKENS = 1 << 23
SHARD_SCHEMA = """
    part int, shard_offset long, shard_size long, doc_ids array<long>, doc_offsets array<long>,
    planes array<struct<bits: binary, ones_before: binary, n_zeros: long>>"""
_MANIFEST_SCHEMA = "part int, part_size long, part_start long"


@dataclass(frozen=True)
class Shard:
    """A run of consecutive documents: their ids, their start offsets plus a final end offset, and their tokens."""

    doc_ids: pa.Array
    doc_offsets: np.ndarray
    tokens: WaveletMatrix

    @classmethod
    def of(
        cls, doc_ids: Sequence[int | None], documents: Sequence[np.ndarray]
    ) -> "Shard":
        offsets = lengths_to_offsets([len(token_ids) for token_ids in documents])
        return cls(
            pa.array(doc_ids, pa.int64()),
            offsets,
            WaveletMatrix.of(np.concatenate(documents)),
        )

    @classmethod
    def from_record(cls, record: dict) -> "Shard":
        tokens = WaveletMatrix(
            record["shard_size"],
            [BitPlane.from_record(plane) for plane in record["planes"]],
        )
        return cls(
            pa.array(record["doc_ids"], pa.int64()),
            np.array(record["doc_offsets"]),
            tokens,
        )

    def to_record(self) -> dict:
        return {
            "shard_size": self.tokens.size,
            "doc_ids": self.doc_ids.to_pylist(),
            "doc_offsets": self.doc_offsets,
            "planes": [plane.to_record() for plane in self.tokens.planes],
        }


@dataclass(frozen=True)
class TokenStore:
    """Reader for a directory written by `write_tokens`. Positions are zero-based token offsets into the corpus."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        return self._read("manifest", _MANIFEST_SCHEMA)

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and `ids` (token ids packed as little-endian uint32)."""
        return self._scan(
            _read_shard_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return `position` and `token_id` for the range [`start`, `end`), reading only the overlapping parts."""

        def overlaps_range(start_col: str, size_col: str) -> Column:
            return (F.col(start_col) < end) & (
                F.col(start_col) + F.col(size_col) > start
            )

        part_bounds = collect_aggregates(
            self.manifest().where(overlaps_range("part_start", "part_size")),
            F.min("part"),
            F.max("part"),
        )
        shard_filter = F.col("part").between(*part_bounds) & overlaps_range(
            "shard_start", "shard_size"
        )
        return self._scan(
            partial(_read_token_range, start, end),
            "position long, token_id long",
            shard_filter,
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return `token_id` and `n_occurrences` per given id, using only rank queries. An empty store gives no rows."""
        shard_counts = self._scan(
            partial(_count_token_ids, sorted(set(token_ids))), "token_id long, n long"
        )
        return shard_counts.groupBy("token_id").agg(F.sum("n").alias("n_occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the corpus `position`, `doc_id` and in-document `offset` of every occurrence of `token_id`."""
        return self._scan(
            partial(_find_occurrences, token_id),
            "position long, doc_id long, offset long",
        )

    def _read(self, table: str, schema_ddl: str) -> DataFrame:
        return self.spark.read.schema(schema_ddl).parquet(
            escape_glob_path(f"{self.folder}/{table}")
        )

    def _scan(
        self,
        read_shard: Callable[[Shard, int], list],
        schema_ddl: str,
        shard_filter: Column | str = "true",
    ) -> DataFrame:
        """Build a DataFrame by calling `read_shard(shard, shard_start)` on each shard matching `shard_filter`."""
        prepare_workers(self.spark)
        schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for record in batch.to_pylist():
                    yield pa.record_batch(
                        read_shard(Shard.from_record(record), record["shard_start"]),
                        schema,
                    )

        # The manifest has only one row per write task, so broadcast it to avoid shuffling the shards.
        shards = self._read("shards", SHARD_SCHEMA).join(
            F.broadcast(self.manifest()), "part"
        )
        shards_with_start = shards.withColumn(
            "shard_start", F.col("part_start") + F.col("shard_offset")
        )
        return shards_with_start.where(shard_filter).mapInArrow(read_shards, schema_ddl)


def write_tokens(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str | Path,
    *,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenStore:
    """Tokenize each document, append `end_id`, and write the token ids to a new directory in ascending `doc_id` order.

    A shard is flushed at the first document boundary where it has at least `shard_tokens` tokens. Null or empty
    text is encoded as just `end_id`. Null ids sort first, rows with duplicate ids are all stored and ordered by
    text hash, and other columns are ignored. Empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    tokenizer = spark.sparkContext.broadcast(
        PiecewiseTokenizer(Path(tokenizer_file).read_text(encoding="utf-8"))
    )
    schema = to_arrow_schema(StructType.fromDDL(SHARD_SCHEMA))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for shard in _build_shards(batches, tokenizer.value, end_id, shard_tokens):
            yield pa.RecordBatch.from_pylist(
                [{"part": partition_id, "shard_offset": offset, **shard.to_record()}],
                schema,
            )
            offset += shard.tokens.size

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    shards = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_partition, SHARD_SCHEMA)
    )
    options = {
        "compression": "zstd",
        "maxRecordsPerFile": 1,
        "parquet.enable.dictionary": False,
    }
    shards.write.options(**options).parquet(f"{output_dir}/shards")
    written_shards = spark.read.schema(SHARD_SCHEMA).parquet(
        escape_glob_path(f"{output_dir}/shards")
    )
    part_sizes = written_shards.groupBy("part").agg(
        F.sum("shard_size").alias("part_size")
    )
    part_start = F.sum("part_size").over(Window.orderBy("part")) - F.col("part_size")
    part_sizes.withColumn("part_start", part_start).write.parquet(
        f"{output_dir}/manifest"
    )
    return TokenStore(spark, output_dir)


def _build_shards(
    batches: Iterator[pa.RecordBatch],
    tokenizer: PiecewiseTokenizer,
    end_id: int,
    shard_tokens: int,
) -> Iterator[Shard]:
    doc_ids, documents, n_tokens = [], [], 0
    for batch in batches:
        encoded = tokenizer.encode(batch["text"])
        token_ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()
        terminated_docs = np.split(
            np.insert(token_ids, offsets[1:], end_id),
            offsets[1:] + np.arange(1, len(offsets)),
        )
        for doc_id, document in zip(batch["doc_id"].to_pylist(), terminated_docs):
            doc_ids.append(doc_id)
            documents.append(document)
            n_tokens += len(document)
            if n_tokens >= shard_tokens:
                yield Shard.of(doc_ids, documents)
                doc_ids, documents, n_tokens = [], [], 0
    if documents:
        yield Shard.of(doc_ids, documents)


def _read_shard_documents(shard: Shard, shard_start: int) -> list:
    token_ids = shard.tokens.to_array().astype("<u4")
    offsets = shard.doc_offsets
    packed_docs = [
        document.tobytes() for document in np.split(token_ids, offsets[1:-1])
    ]
    return [shard.doc_ids, shard_start + offsets[:-1], np.diff(offsets), packed_docs]


def _read_token_range(start: int, end: int, shard: Shard, shard_start: int) -> list:
    positions = np.arange(
        max(start - shard_start, 0), min(end - shard_start, shard.tokens.size)
    )
    return [shard_start + positions, shard.tokens.access(positions)]


def _count_token_ids(token_ids: list[int], shard: Shard, _: int) -> list:
    return [token_ids, [shard.tokens.count(token_id) for token_id in token_ids]]


def _find_occurrences(token_id: int, shard: Shard, shard_start: int) -> list:
    positions = shard.tokens.locate(token_id)
    doc_indices = shard.doc_offsets.searchsorted(positions, side="right") - 1
    return [
        shard_start + positions,
        shard.doc_ids.take(doc_indices),
        positions - shard.doc_offsets[doc_indices],
    ]

"""Corpus jobs. Each applies one operator to a full table in `data_dir` and returns per-row results."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (
    bpe,
    language,
    licenses,
    line_dedup,
    mixing,
    pii,
    quality,
    search,
    simhash,
    token_store,
)
from quayside.llm.pii_mentions import CANDIDATE_FORMAT, KNOWN_FORMATS
from quayside.storage import new_scratch_path

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5x the corpus size, with source weights cycling through 5, 2, 1 and at most two epochs."""
    return mixing.plan_mix(
        docs, mixing.cyclic_weights([5, 2, 1]), volume=1.5, max_epochs=2
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quality table and evaluate each document against the base policy and the stricter prose policy."""
    quality_df = quality.write_quality_table(
        read_documents(spark, data_dir), new_scratch_path(spark, "quality-ledger")
    )
    base_failed = ~quality.BASE_POLICY.keeps(
        F.col("failures"), quality.get_rule_bits(quality_df)
    )
    return quality.apply_policy(quality_df, quality.PROSE_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        "policy_version",
        "failures",
        "decisive",
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each policy and quality rule, count the documents and words rejected by that rule alone."""
    return quality.compute_ablations(
        quality.build_quality_table(read_documents(spark, data_dir))
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning digests of the token ids and decoded bytes for comparing runs."""
    vocabulary = bpe.Vocabulary.from_file(tokenizer_path(RANK_FILE, tokenizer_dir))
    return bpe.encode_and_decode(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    docs = read_documents(spark, data_dir)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    mix_df = mixing.with_copies(docs, plan_training_mix(docs))
    return mix_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, whose templates recur across documents, from each text."""
    cleaned_df = line_dedup.drop_recurring_lines(read_documents(spark, data_dir))
    return cleaned_df.select(
        "doc_id", "text", F.size("dropped_lines").cast("long").alias("n_dropped_lines")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses in each document, with the most restrictive category and the highest containment score."""
    matches = F.col("licenses")
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        F.size(matches).cast("long").alias("n_licenses"),
        F.array_join(matches["license"], ",").alias("licenses"),
        "terms",
        F.array_max(matches["containment"]).alias("containment"),
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token shards and read back each document's offset, token count and checksum."""
    docs = read_documents(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    store = token_store.write_tokens(
        docs, output_dir, tokenizer_path(TOKENIZER_FILE, tokenizer_dir), end_id=0
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate component."""
    fingerprint_hex = F.format_string("%016x", F.col("fingerprint")).alias(
        "fingerprint"
    )
    return simhash.find_near_duplicate_groups(read_documents(spark, data_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training to measure accuracy."""
    docs = read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train_language_model(docs.filter(~is_held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the PII spans in each document, with a digest of the spans that match known formats."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    return pii.find_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(pii_format.kind) for pii_format in KNOWN_FORMATS),
        F.sha2(
            format_spans(
                F.filter("spans", lambda span: span["kind"] != CANDIDATE_FORMAT.kind)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding, excluding self-matches."""
    vectors = search.quantize(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return search.top_k(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, 5, exclude_own=True
    )

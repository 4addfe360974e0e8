"""Convert raw documents to training token IDs: filter by language, remove boilerplate, deduplicate, mix, tokenize.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the
last preserve the document columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import bpe, jobs, language, line_dedup, mixing, simhash
from quayside.llm.frames import unique_column_name
from quayside.storage import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language model on the `lang` labels and drop texts that are null, letterless or match no language."""
    return language.filter_by_language(docs, language.train_language_model(docs))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines and recompute `n_chars`. Drop a document only if the removal leaves it blank."""
    dropped_col = unique_column_name(docs, "dropped")
    cleaned_df = line_dedup.drop_recurring_lines(docs, report_as=dropped_col)
    text = F.col("text")
    filtered_df = cleaned_df.filter(
        (F.size(dropped_col) == 0) | text.rlike(r"\S")
    ).drop(dropped_col)
    return filtered_df.withColumn("n_chars", F.length(text).cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the document with the smallest ID in each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source meets its target. Repeated documents keep their ID."""
    return mixing.apply_mix(docs, jobs.plan_training_mix(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether the token IDs decode to the original text. Null text yields no tokens."""
    vocabulary = bpe.Vocabulary.from_file(jobs.tokenizer_path(jobs.RANK_FILE))
    round_trips = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return bpe.encode_and_decode(docs, vocabulary).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        round_trips.alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("simhash_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encode", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

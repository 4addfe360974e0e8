"""License detection: MinHash LSH generates candidate windows, which are verified by exact shingle containment.

Only candidate generation runs in Python, against a broadcast index of the templates. Verification, overlap
resolution and aggregation are DataFrame operations on the few candidate windows, so they shuffle no document text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.frames import document_key, join_findings
from quayside.llm.license_templates import (
    LICENSE_TEMPLATES,
    LICENSE_CATEGORIES,
    LicenseTemplate,
)
from quayside.llm.text import WORD_PATTERN, document_text, extract_matches
from quayside.llm.window_index import WindowIndex
from quayside.llm.workers import make_scalar_udf
from quayside.operators.small_tables import MAX_BROADCAST_BYTES, from_records
from quayside.storage import materialize


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    *,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Add the `licenses` detected in each text and `terms`, the most restrictive of their categories.

    A template matches if a window contains at least `min_containment` of its shingles, ignoring case and punctuation.
    LSH misses such a window with probability at most `miss_rate`. Overlapping matches, such as two versions of one
    license, are ranked by shared shingle count and then by containment; the best is kept, including all ties.

    `licenses` is a sorted array of the best match per license: `license`, `terms`, `containment`, and the offsets
    `first_word` and `end_word`, where a word is a run of letters and digits. All input rows are preserved. Null, empty
    or unmatched text gets an empty array and null `terms`, and duplicate rows get the same result.
    """
    if not (0 < min_containment <= 1 and 0 < miss_rate < 1):
        raise ValueError("min_containment and miss_rate must lie between 0 and 1")
    spark = docs.sparkSession
    templates_df = _build_templates_df(spark, templates, shingle_words)
    template_words = [
        [word.encode() for word in row.words]
        for row in sorted(templates_df.select("template", "words").collect())
    ]
    if not all(template_words):
        raise ValueError("Every template needs a word")
    candidates_df = _find_candidate_windows(
        docs, WindowIndex(template_words, shingle_words, min_containment, miss_rate)
    )
    matches_df = _verify_candidates(
        candidates_df.join(F.broadcast(templates_df), "template"), min_containment
    )
    scanned_df = join_findings(
        docs,
        materialize(_select_best_matches(matches_df), "license-matches"),
        "licenses",
    )
    matched_categories = F.array_intersect(
        F.lit(list(LICENSE_CATEGORIES)), F.col("licenses")["terms"]
    )
    return scanned_df.withColumn("terms", F.get(matched_categories, 0))


def _normalize_text(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, r"[^ \p{L}\p{N}]+", " "))


def _shingles(words: Column, length: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - length + 1)
    return F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, length), " ")
    )


def _build_templates_df(
    spark: SparkSession, templates: Sequence[LicenseTemplate], shingle_words: int
) -> DataFrame:
    """Return one row per template with its index, `words`, shingle `length` and distinct shingles (`wanted`)."""
    if (
        sum(len(template.text) for template in templates) * shingle_words
        > MAX_BROADCAST_BYTES
    ):
        raise ValueError(
            "The templates are too large to broadcast; scan for them in several sets"
        )
    if unknown_categories := {template.terms for template in templates} - set(
        LICENSE_CATEGORIES
    ):
        raise ValueError(f"Unknown terms: {', '.join(sorted(unknown_categories))}")
    records = [
        {"template": template_id, **vars(template)}
        for template_id, template in enumerate(templates)
    ]
    df = from_records(
        spark, records, "template int, license string, terms string, text string"
    )
    df = df.withColumn(
        "words", extract_matches(_normalize_text(F.col("text")), WORD_PATTERN)
    ).drop("text")
    df = df.withColumn("length", F.least(F.size("words"), F.lit(shingle_words)))
    return df.withColumn(
        "wanted", F.array_distinct(_shingles(F.col("words"), F.col("length")))
    )


def _find_candidate_windows(docs: DataFrame, index: WindowIndex) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

    def find_windows(text: bytes) -> list[tuple[int, int, bytes]]:
        words = text.split()
        candidates = broadcast_index.value.candidates(words)
        return [
            (template_id, start, b" ".join(words[start:end]))
            for template_id, start, end in candidates
        ]

    windows_udf = make_scalar_udf(
        docs.sparkSession,
        find_windows,
        "array<struct<template: int, start: long, passage: string>>",
    )
    return docs.select(
        document_key().alias("document"),
        F.inline(windows_udf(_normalize_text(document_text()).cast("binary"))),
    )


def _verify_candidates(candidates_df: DataFrame, min_containment: float) -> DataFrame:
    """Keep the candidate windows that reach `min_containment` and add the word span of their shared shingles."""
    window_shingles = F.col("present")
    template_shingles = F.col("wanted")
    match_positions = F.col("places")
    shingled_df = candidates_df.withColumn("words", F.split("passage", " "))
    shingled_df = shingled_df.withColumn(
        "present", _shingles(F.col("words"), F.col("length"))
    )
    compared_df = shingled_df.withColumns(
        {
            "n_shared": F.size(F.array_intersect(window_shingles, template_shingles)),
            "places": F.transform(
                window_shingles,
                lambda shingle, i: F.when(
                    F.array_contains(template_shingles, shingle), i
                ),
            ),
        }
    )
    scored_df = compared_df.withColumns(
        {
            "containment": F.col("n_shared") / F.size(template_shingles),
            "first_word": F.col("start") + F.array_min(match_positions),
            "end_word": F.col("start") + F.array_max(match_positions) + F.col("length"),
        }
    )
    return scored_df.filter(F.col("containment") >= min_containment)


def _select_best_matches(matches_df: DataFrame) -> DataFrame:
    """Aggregate `licenses` per `document`, keeping the best match per license before resolving overlaps."""
    fields = ("license", "terms", "containment", "first_word", "end_word")
    match_score = F.struct("n_shared", "containment").alias("strength")
    best_match = F.max_by(
        F.struct(*fields, match_score),
        F.struct(match_score, -F.col("first_word"), -F.col("end_word")),
    )
    per_license_df = matches_df.groupBy("document", "license").agg(
        best_match.alias("match")
    )
    per_document_df = per_license_df.groupBy("document").agg(
        F.sort_array(F.collect_list("match")).alias("rivals")
    )

    def is_superseded_by(match: Column, other: Column) -> Column:
        overlaps = (other["first_word"] < match["end_word"]) & (
            match["first_word"] < other["end_word"]
        )
        return overlaps & (other["strength"] > match["strength"])

    retained_matches = F.filter(
        "rivals",
        lambda match: ~F.exists("rivals", lambda other: is_superseded_by(match, other)),
    )
    licenses = F.transform(retained_matches, lambda match: match.dropFields("strength"))
    return per_document_df.select("document", licenses.alias("licenses"))

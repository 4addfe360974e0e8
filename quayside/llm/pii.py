"""Detect PII by bootstrapping from known formats, using only DataFrame operations.

Emails, IP addresses, card numbers and phone numbers are the seeds. The surrounding words form context patterns, and
patterns and the values they match form a bipartite graph. A pattern is trusted if most of its distinct values are
known PII. Its other values are then labelled as PII wherever they occur, and provide evidence for further patterns in
the next iteration (Brin, 1998; Agichtein and Gravano, 2000).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import total
from quayside.llm.frames import join_findings
from quayside.llm.pii_mentions import (
    CANDIDATE_FORMAT,
    PII_KINDS,
    LABELLED_VALUE_FORMAT,
    find_mentions,
    resolve_overlaps,
    is_distinctive_identifier,
    is_quantity,
    is_unlike_a_word,
)
from quayside.operators.joins import join_group_stats
from quayside.storage import materialize, materialize_with_metrics

_WORD, _GAP = r"\p{L}++", r"[^\p{L}\p{N}\n]*+"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that control how far confidence propagates from the seeds.

    A pattern's confidence is the mean score of its distinct values minus `caution` standard errors, so several values
    are needed to reach `min_confidence`. Seeds score 1. A discovered value gets the confidence of its best pattern,
    which is always lower, so confidence decays with distance from the seeds. An identifier that directly follows one
    of the `labels` is also a seed, as is any value assigned to one.

    Weak values, such as names and short codes, are easily confused with ordinary text. A pattern discovers them only
    if it still meets the threshold with all of them counted. They do not lower its confidence for distinctive values.
    """

    iterations: int = 3
    min_confidence: float = 0.6
    caution: float = 1.64
    labels: tuple[str, ...] = ("iban", "passport", "password", "secret", "ssn", "token")

    def confidence(self, score_sum: Column, n_values: Column) -> Column:
        """Return the lower bound of the Wilson score interval for the proportion of values that are PII."""
        z_squared = self.caution**2
        margin = (
            F.sqrt(score_sum * (1 - score_sum / n_values) + z_squared / 4)
            * self.caution
        )
        return (score_sum + z_squared / 2 - margin) / (n_values + z_squared)


def find_pii(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Add `spans` to `docs`: structs of `kind`, `start`, `end` and `score`, sorted by start and then `PII_KINDS` order.

    Offsets are in code points, and `end` is exclusive. Discovered spans have the kind `identifier` and never overlap
    other spans. `seeds` can supply additional known identifiers, such as customer numbers, in a `value` column. Every
    row is returned; null or empty text has no spans, and duplicate rows get the same spans and are counted once.
    """
    kind, value = F.col("kind"), F.col("value")
    label = F.lower(F.regexp_extract("before", rf"(?<!\p{{L}})({_WORD}){_GAP}\z", 1))
    has_known_format = ~kind.isin(CANDIDATE_FORMAT.kind, LABELLED_VALUE_FORMAT.kind)
    # Key plain words by their label too: a word can be a secret after one label and harmless after another.
    is_context_independent = (
        has_known_format | is_unlike_a_word(value) | value.startswith("@")
    )
    instance = F.when(is_context_independent, _instance_key()).otherwise(
        F.xxhash64(_instance_key(), label)
    )
    mentions = find_mentions(docs).withColumns(
        {
            "instance": instance,
            "weak": ~(has_known_format | is_distinctive_identifier(value)),
        }
    )
    mentions = materialize(mentions, "mentions")
    seed_instances = mentions.filter(
        has_known_format | label.isin(list(config.labels))
    ).select("instance")
    if seeds is not None:
        seed_keys = seeds.select(_instance_key().alias("listed"))
        seed_instances = seed_instances.union(
            mentions.join(
                seed_keys, _instance_key() == F.col("listed"), "left_semi"
            ).select("instance")
        )
    scores = propagate_confidence(
        pattern_graph(mentions.filter(~is_quantity(value))), seed_instances, config
    )
    scored = mentions.join(scores, "instance").select(
        "document", "kind", "start", "end", "score"
    )
    scored = resolve_overlaps(scored, kind != CANDIDATE_FORMAT.kind).replace(
        LABELLED_VALUE_FORMAT.kind, CANDIDATE_FORMAT.kind, "kind"
    )
    kind_order = F.array_position(F.lit(list(PII_KINDS)), kind).alias("order")
    sortable_span = F.struct(
        "start", kind_order, "end", "kind", F.col("score").cast("double").alias("score")
    )
    spans = F.transform(
        F.sort_array(F.collect_list(sortable_span)),
        lambda span: F.struct(
            *(span[field].alias(field) for field in ("kind", "start", "end", "score"))
        ),
    )
    findings = scored.groupBy("document").agg(spans.alias("spans"))
    return join_findings(docs, materialize(findings, "personal-spans"), "spans")


def pattern_graph(mentions: DataFrame) -> DataFrame:
    """Return the distinct edges between each `pattern` and `instance`, with the instance's `weak` flag.

    A mention has up to three patterns: the preceding word, the two preceding words, and one word on either side, each
    including the punctuation in between. Patterns never span a line break or a number.
    """

    def extract_context(column: str, pattern: str) -> Column:
        words = F.regexp_replace(
            F.lower(F.regexp_extract(column, pattern, 0)), r"\s+", " "
        )
        return F.nullif(words, F.lit(""))

    one_before = extract_context("before", rf"(?<!\p{{L}}){_WORD}{_GAP}\z")
    two_before = extract_context("before", rf"(?<!\p{{L}}){_WORD}{_GAP}{_WORD}{_GAP}\z")
    one_after = extract_context("after", rf"^{_GAP}{_WORD}")
    wildcard = F.lit("<*>")
    patterns = F.array(
        F.concat(one_before, wildcard),
        F.concat(two_before, wildcard),
        F.concat(one_before, wildcard, one_after),
    )
    return mentions.select(
        F.explode(F.array_compact(patterns)).alias("pattern"), "instance", "weak"
    ).distinct()


def propagate_confidence(
    graph: DataFrame, seeds: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return `instance` and `score` for the seeds and for every instance discovered by a trusted pattern.

    Scores are decimals so that their sums do not depend on row order.
    """
    graph = materialize(graph, "pattern-graph")
    scores = materialize(
        seeds.distinct().withColumn("score", _as_score(F.lit(1))), "seed-scores"
    )
    is_weak = F.col("weak")

    def compute_confidence(is_counted: Column) -> Column:
        n_values = F.count_if(is_counted)
        return F.when(
            n_values > 0,
            _as_score(config.confidence(total("score").cast("double"), n_values)),
        )

    for _ in range(config.iterations):
        patterns = graph.join(scores, "instance", "left").groupBy("pattern")
        patterns = patterns.agg(
            compute_confidence(~is_weak | F.col("score").isNotNull()).alias(
                "confidence"
            ),
            compute_confidence(F.lit(True)).alias("weak_confidence"),
        )
        trusted_edges = join_group_stats(
            graph,
            patterns.filter(F.col("confidence") >= config.min_confidence),
            ["pattern"],
            "inner",
        )
        score = F.when(is_weak, F.col("weak_confidence")).otherwise(F.col("confidence"))
        best_scores = (
            trusted_edges.filter(score >= config.min_confidence)
            .groupBy("instance")
            .agg(F.max(score).alias("score"))
        )
        new_scores = best_scores.join(scores, "instance", "left_anti")
        new_scores, metrics = materialize_with_metrics(
            new_scores, "found-scores", n=F.count("*")
        )
        if not metrics["n"]:
            break
        scores = scores.union(new_scores)
    return scores


def redact(annotated_docs: DataFrame) -> DataFrame:
    """Replace each span found by `find_pii` in `text` with a placeholder for its kind, such as `<email>`.

    Overlapping spans are merged into one placeholder that uses the kind of the first.
    """
    text, spans = F.col("text"), F.col("spans")

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = F.substring(text, acc["end"] + 1, span["start"] - acc["end"])
        chunk = F.when(
            span["start"] >= acc["end"],
            F.concat(preceding_text, F.lit("<"), span["kind"], F.lit(">")),
        )
        end = F.greatest(acc["end"], span["end"])
        return F.struct(
            F.concat_ws("", acc["text"], chunk).alias("text"), end.alias("end")
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(text, acc["end"] + 1))

    initial = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end"))
    return annotated_docs.withColumn(
        "text", F.aggregate(spans, initial, redact_span, append_remainder)
    )


def _instance_key() -> Column:
    return F.xxhash64(F.lower("value"))


def _as_score(value: Column) -> Column:
    return value.cast("decimal(7,6)")

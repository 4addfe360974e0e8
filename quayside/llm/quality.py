"""Document quality filtering: compute text metrics once and store rule failures as a bitmask in a quality table.

Policies and ablations read only the bitmask, so evaluating a new policy never rescans the text.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import total
from quayside.llm.text import WORD_PATTERN, count_matches, document_text, split_lines
from quayside.llm.workers import make_scalar_udf
from quayside.storage import escape_glob_path


@dataclass(frozen=True)
class QualityRule:
    """A named SQL predicate over the columns returned by `measure`. A document fails the rule when it is true."""

    name: str
    fails_when: str


@dataclass(frozen=True)
class Policy:
    """A filter policy that keeps documents failing no `fatal` rules and at most `tolerated` `minor` rules."""

    version: str
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failures: Column, rule_bits: Mapping[str, int]) -> Column:
        if unknown_rules := sorted({*self.fatal, *self.minor} - rule_bits.keys()):
            raise ValueError(
                f"Policy {self.version} needs rules that the ledger lacks: {', '.join(unknown_rules)}"
            )
        fatal_mask, minor_mask = (
            sum(rule_bits[name] for name in set(names))
            for names in (self.fatal, self.minor)
        )
        return (failures.bitwiseAND(fatal_mask) == 0) & (
            F.bit_count(failures.bitwiseAND(minor_mask)) <= self.tolerated
        )


QUALITY_RULES = (
    QualityRule("too_short", "n_words < 50"),
    QualityRule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    QualityRule("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    QualityRule("many_symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule(
        "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"
    ),
    QualityRule("few_letters", "100 * n_letterless_words > 30 * n_words"),
    QualityRule("shouting", "100 * n_capitals > 40 * word_chars"),
    QualityRule("garbled", "100 * n_garbled > word_chars"),
    QualityRule("mostly_bullets", "100 * n_bullet_lines > 90 * n_lines"),
    QualityRule("trailing_off", "100 * n_ellipsis_lines > 30 * n_lines"),
)

BASE_POLICY = Policy("1", fatal=("too_short", "repeated_phrases"))
PROSE_POLICY = Policy(
    "2",
    fatal=(
        *BASE_POLICY.fatal,
        "many_symbols",
        "odd_word_length",
        "few_letters",
        "shouting",
        "garbled",
    ),
    minor=("repeated_lines", "mostly_bullets", "trailing_off"),
    tolerated=1,
)
POLICIES = (BASE_POLICY, PROSE_POLICY)

_MAX_RULES = 63


def repeated_words(text: bytes) -> int:
    """Count the words covered by a word trigram that occurs more than once in the text."""
    words = text.split()
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    return len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )


def measure(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the text metrics used by the rules for every row. Null or empty text yields all zeros.

    Lengths are in code points, and blank lines are not counted.
    """
    text, lines = document_text(), F.col("lines")
    repeated_words_udf = make_scalar_udf(docs.sparkSession, repeated_words, "long")

    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    metrics = {
        "n_words": count_matches(text, WORD_PATTERN),
        "word_chars": F.length(F.regexp_replace(text, r"\s+", "")),
        "n_symbols": count_matches(text, "[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": repeated_words_udf(text.cast("binary")),
        "n_lines": F.size(lines),
        "n_letterless_words": count_matches(text, r"(?<!\S)[^\s\p{L}]++(?!\S)"),
        "n_capitals": count_matches(text, r"\p{Lu}"),
        "n_garbled": count_matches(text, r"[\x00-\x08\x0E-\x1F�]"),
        "n_bullet_lines": count_matching_lines(r"^\s*+[-*•‣◦]\s"),
        "n_ellipsis_lines": count_matching_lines(r"[.…](?<=\.\.\.|…)\s*+\z"),
    }
    lines_df = docs.select(
        "doc_id",
        "text",
        F.filter(split_lines(text), lambda line: line.rlike(r"\S")).alias("lines"),
    )
    return lines_df.select(
        "doc_id", *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )


def build_quality_table(
    docs: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Return the `measure` columns plus a `failures` bitmask, where bit i is set if the document fails `rules[i]`.

    The rules are stored in that column's metadata, so a persisted table is self-describing. Duplicate rows and
    null ids are preserved, other input columns are ignored, and a predicate that evaluates to null is not a failure.
    """
    names = [rule.name for rule in rules]
    if not 0 < len(set(names)) == len(names) <= _MAX_RULES:
        raise ValueError(f"A ledger takes 1 to {_MAX_RULES} rules with distinct names")
    failures = _bit_mask(
        {1 << position: F.expr(rule.fails_when) for position, rule in enumerate(rules)}
    )
    rule_metadata = {"rules": names, "conditions": [rule.fails_when for rule in rules]}
    return measure(docs).select("*", failures.alias("failures", metadata=rule_metadata))


def write_quality_table(
    docs: DataFrame, output_dir: str, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Write the result of `build_quality_table` as Parquet to a new directory and read it back."""
    build_quality_table(docs, rules).write.parquet(output_dir)
    return docs.sparkSession.read.parquet(escape_glob_path(output_dir))


def get_rule_bits(quality_df: DataFrame) -> dict[str, int]:
    """Map each rule name to its bit value in the quality table's `failures` column."""
    return {
        name: 1 << position
        for position, name in enumerate(quality_df.schema["failures"].metadata["rules"])
    }


def apply_policy(quality_df: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add `policy_version`, `kept` and `decisive` columns to the quality table.

    `decisive` is a bitmask of the rules that, if individually disabled, would let a rejected row pass.
    """
    rule_bits = get_rule_bits(quality_df)
    failures = F.col("failures")
    is_kept = policy.keeps(failures, rule_bits)
    decisive = _bit_mask(
        {
            bit: ~is_kept & policy.keeps(failures.bitwiseAND(~bit), rule_bits)
            for bit in rule_bits.values()
        }
    )
    return quality_df.withColumns(
        {"policy_version": F.lit(policy.version), "kept": is_kept, "decisive": decisive}
    )


def compute_ablations(
    quality_df: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """For each policy and rule, count the failing documents and the documents and words recovered by disabling it.

    `always_with` and `ever_with` are bitmasks of the rules failed by all and by any of the failing documents,
    respectively. The input is pre-aggregated to one row per distinct bitmask. Empty input returns no rows.
    """
    rule_bits = get_rule_bits(quality_df)
    failures = F.col("failures")
    mask_counts = quality_df.groupBy("failures").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(name).alias("rule"),
            (failures.bitwiseAND(bit) != 0).alias("fails"),
            policy.keeps(failures, rule_bits).alias("kept"),
            policy.keeps(failures.bitwiseAND(~bit), rule_bits).alias("kept_without"),
        )
        for policy in policies
        for name, bit in rule_bits.items()
    ]
    fails_rule = F.col("fails")
    is_recovered = F.col("kept_without") & ~F.col("kept")
    return (
        mask_counts.select("*", F.inline(F.array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            total(F.when(F.col("kept"), F.col("n_docs"))).alias("n_kept"),
            total(F.when(fails_rule, F.col("n_docs"))).alias("n_failing"),
            total(F.when(is_recovered, F.col("n_docs"))).alias("n_regained"),
            total(F.when(is_recovered, F.col("n_words"))).alias("words_regained"),
            F.bit_and(F.when(fails_rule, failures)).alias("always_with"),
            F.bit_or(F.when(fails_rule, failures)).alias("ever_with"),
        )
    )


def _bit_mask(conditions: Mapping[int, Column]) -> Column:
    set_bits = (
        F.when(condition, bit).otherwise(0).cast("long")
        for bit, condition in conditions.items()
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), set_bits)

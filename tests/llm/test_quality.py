"""Tests for the document quality table, filter policies and rule ablations."""

import pytest

from quayside.llm import jobs, quality
from quayside.llm.quality import Policy, QualityRule
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    prose,
    make_dirty_documents,
    words_of,
)
from tests.support.tables import dicts, values


def reference_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    starts_by_trigram = {}
    for start in range(len(words) - 2):
        starts_by_trigram.setdefault(tuple(words[start : start + 3]), []).append(start)
    repeated_positions = {
        start + offset
        for starts in starts_by_trigram.values()
        if len(starts) > 1
        for start in starts
        for offset in (0, 1, 2)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_metrics_match_python_reference(spark, corpus_dir, texts):
    rows_by_id = collect_by_doc_id(jobs.quality_verdicts(spark, corpus_dir))
    assert rows_by_id.keys() == texts.keys()
    for doc_id, row in rows_by_id.items():
        assert reference_metrics(texts[doc_id]).items() <= row.items()
        assert not (row["base_failed"] and row["kept"])


def test_each_rule_sets_its_own_failure_bit(spark):
    lines = [prose(seed, 20) for seed in range(5)]
    # Synthetic low-quality texts, one per rule.
    failing_texts = {
        "too_short": prose(1, 49),
        "repeated_phrases": " ".join([prose(1, 30)] * 2),
        "repeated_lines": "\n".join(part for line in lines for part in (line, "again")),
        "many_symbols": prose(1).replace(" ", "# "),
        "odd_word_length": " ".join(word * 4 for word in prose(1).split()),
        "few_letters": prose(1) + "".join(f" {number}" for number in range(1000, 1040)),
        "shouting": prose(1).upper(),
        "garbled": prose(1).replace("e", "�"),
        "mostly_bullets": "\n".join(f"- {line}" for line in lines),
        "trailing_off": "\n".join(f"{line}... " for line in lines),
    }
    quality_df = quality.build_quality_table(
        documents(spark, [*failing_texts.values(), prose(1)])
    )
    rows_by_id = collect_by_doc_id(quality.apply_policy(quality_df))
    assert [rows_by_id[doc_id]["failures"] for doc_id in range(11)] == [
        *map(quality.get_rule_bits(quality_df).get, failing_texts),
        0,
    ]
    assert [
        name for doc_id, name in enumerate(failing_texts) if rows_by_id[doc_id]["kept"]
    ] == list(quality.PROSE_POLICY.minor)
    assert all(
        row["decisive"] == (0 if row["kept"] else row["failures"])
        for row in rows_by_id.values()
    )


def test_ablations_match_applying_each_policy_without_the_rule(spark, corpus_dir):
    quality_rows = dicts(
        quality.build_quality_table(jobs.read_documents(spark, corpus_dir))
    )
    rule_names = [rule.name for rule in quality.QUALITY_RULES]

    def passes_policy(policy, row, ignored_rule=None):
        failed_rules = {
            name for bit, name in enumerate(rule_names) if row["failures"] >> bit & 1
        } - {ignored_rule}
        return (
            not failed_rules & set(policy.fatal)
            and len(failed_rules & set(policy.minor)) <= policy.tolerated
        )

    ablations = dicts(jobs.quality_rule_ablations(spark, corpus_dir))
    assert len(ablations) == (
        len(rule_names) * len(quality.POLICIES) if quality_rows else 0
    )
    for row in ablations:
        (policy,) = (
            policy
            for policy in quality.POLICIES
            if policy.version == row["policy_version"]
        )
        regained_word_counts = [
            doc["n_words"]
            for doc in quality_rows
            if passes_policy(policy, doc, row["rule"])
            and not passes_policy(policy, doc)
        ]
        assert (row["n_regained"], row["words_regained"]) == (
            len(regained_word_counts),
            sum(regained_word_counts),
        )
        assert row["n_kept"] == sum(passes_policy(policy, doc) for doc in quality_rows)
        assert row["n_failing"] == sum(
            doc["failures"] >> rule_names.index(row["rule"]) & 1 for doc in quality_rows
        )


def test_persisted_quality_table_supports_new_policies_and_rejects_unknown_rules(
    spark, tmp_path
):
    docs_df = make_dirty_documents(
        spark, ["a b", None, "a b c d"], "lines", "failures", "n_words"
    )
    quality.write_quality_table(
        docs_df,
        f"{tmp_path}/ledger",
        [QualityRule("empty", "n_words = 0"), QualityRule("long", "n_words > 3")],
    )
    quality_df = spark.read.parquet(f"{tmp_path}/ledger")
    assert values(
        quality.apply_policy(quality_df, Policy("a", ("empty",))).filter("kept")
    ) == [None, 0, 0, 2]
    assert values(
        quality.apply_policy(quality_df, Policy("b", ("long",))).filter("kept")
    ) == [0, 0, 1]
    with pytest.raises(ValueError, match="too_short"):
        quality.apply_policy(quality_df, quality.BASE_POLICY)

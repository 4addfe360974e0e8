"""Test template-based line deduplication."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from quayside.llm import jobs, line_dedup
from quayside.llm.line_dedup import (
    TemplateTree,
    drop_recurring_lines,
    find_recurring_lines,
)
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    prose,
    make_dirty_documents,
    words_of,
)
from tests.support.plans import get_formatted_plan
from tests.support.tables import dicts, frame, count_row_tuples

# Fictional names for synthetic boilerplate.
NAMES = ["ada", "bo", "cy", "dag", "eli", "fay"]


def make_boilerplate_lines(index):
    return [
        "Accept all cookies",
        f"Page {index} of 12 at https://site.example/{NAMES[index]}",
        f"Posted by {NAMES[index]} in the forum about {NAMES[-index]}ware yesterday",
    ]


def replace_words(line, positions, seed):
    return " ".join(
        prose(f"{seed}/{pos}", 1) if pos in positions else word
        for pos, word in enumerate(line.split())
    )


def cleaned_texts(spark, texts):
    return [
        row["text"]
        for _, row in sorted(
            collect_by_doc_id(drop_recurring_lines(documents(spark, texts))).items()
        )
    ]


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_masked_and_learned_fields_become_wildcards(
    spark, monkeypatch, settings, most_broadcast
):
    monkeypatch.setattr(line_dedup, "_BROADCAST_EXAMPLES", most_broadcast)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = documents(
        spark,
        [
            "\n".join([prose(n), *make_boilerplate_lines(n), "", prose(-n - 1, 8)])
            for n in range(6)
        ],
    )
    templates_df, lines_df = find_recurring_lines(docs_df)
    assert set(count_row_tuples(templates_df.select("template", "n_documents"))) == {
        ("Accept all cookies", 6),
        ("Page <*> of <*> at <*>", 6),
        ("Posted by <*> in the forum about <*> yesterday", 6),
    }
    assert count_row_tuples(lines_df.select("line_no")) == {(1,): 6, (2,): 6, (3,): 6}
    cleaned_df = drop_recurring_lines(docs_df, keep_first=False)
    expected = {n: f"{prose(n)}\n\n{prose(-n - 1, 8)}" for n in range(6)}
    assert {
        n: row["text"] for n, row in collect_by_doc_id(cleaned_df).items()
    } == expected
    assert not any(
        operator in get_formatted_plan(cleaned_df)
        for operator in ("Python", "Arrow", "NestedLoop")
    )


def test_template_allows_one_variable_word_per_four_tokens(spark):
    variable_positions = [range(3, 40, 10), range(3, 40, 4), [2, *range(3, 40, 4)]]
    texts = [
        replace_words(prose(seed, 40), positions, n)
        for seed, positions in enumerate(variable_positions)
        for n in range(6)
    ]
    assert cleaned_texts(spark, texts) == [
        texts[0],
        *[""] * 5,
        texts[6],
        *[""] * 5,
        *texts[12:],
    ]


def test_variants_within_mismatch_threshold_match_recurring_template(spark):
    line = prose(1, 48)
    texts = [line] * 20 + [replace_words(line, [7], n) for n in range(5)]
    texts += [replace_words(line, range(2 + n, 2 + 2 * n), n) for n in (1, 4, 12, 13)]
    assert cleaned_texts(spark, texts) == [line, *[""] * 27, texts[-1]]


def test_variant_matches_template_when_more_frequent_lines_share_every_segment(spark):
    line = prose(1, 40)
    same_prefix = replace_words(line, range(24, 40), 1)
    same_suffix = replace_words(line, range(2, 18), 2)
    texts = (
        [same_prefix] * 7
        + [same_suffix] * 7
        + [line] * 5
        + [replace_words(line, range(3, 40, 8), 3)]
    )
    assert cleaned_texts(spark, texts) == [
        same_prefix,
        *[""] * 6,
        same_suffix,
        *[""] * 6,
        line,
        *[""] * 5,
    ]


def test_lines_over_fifty_words_need_only_two_documents_to_be_deduplicated(spark):
    short_line = prose(1, 50)
    in_two_docs = prose(2, 51)
    in_four_docs = prose(3, 120)
    in_one_doc = prose(4, 60)
    passages = (
        [short_line] * 4
        + [in_two_docs] * 2
        + [in_four_docs] * 4
        + [f"{in_one_doc}\n{in_one_doc}"]
    )
    texts = [f"{prose(100 + n)}\n{passage}" for n, passage in enumerate(passages)]
    assert cleaned_texts(spark, texts) == [
        prose(100 + n) if n in (5, 7, 8, 9) else texts[n] for n in range(11)
    ]


def test_tokens_constant_within_a_leaf_are_not_counted_individually(spark, monkeypatch):
    row_counts = []
    original_materialize = line_dedup.materialize

    def materialize_spy(df, label):
        materialized_df = original_materialize(df, label)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(line_dedup, "materialize", materialize_spy)
    exact_dup, near_dup = prose(1, 400), prose(2, 400)
    assert cleaned_texts(
        spark, [exact_dup, exact_dup, near_dup, replace_words(near_dup, [399], 1)]
    ) == [exact_dup, "", near_dup, ""]
    assert max(row_counts) < 400


def test_template_matching_ignores_ascii_whitespace_and_leading_masked_values(spark):
    texts = [
        "1 new posts",
        " 22 new posts ",
        "3\tnew  posts\r",
        "a@b\vnew\fposts",
        "x://y new posts",
        " \t\r",
    ]
    texts += ["6 new\N{NO-BREAK SPACE}posts"]
    assert cleaned_texts(spark, texts) == [texts[0], *[""] * 4, *texts[5:]]


def test_handles_very_long_line(spark):
    texts = [prose(1, 100_000)]
    assert cleaned_texts(spark, texts) == texts


def test_keeps_lines_with_only_a_shared_prefix_or_low_document_frequency(spark):
    texts = [
        f"I think {prose(n, 6)}\n{n} {n + 1} {n * 7}.5\nWe all know {prose(-n - 1, 5)}"
        for n in range(30)
    ]
    texts += [f"{prose(n)}\n" + "chorus line here\n" * 50 for n in range(4)]
    assert [
        row["text"]
        for _, row in sorted(
            collect_by_doc_id(drop_recurring_lines(documents(spark, texts))).items()
        )
    ] == texts


def test_dirty_rows_are_counted_once_and_preserve_columns(spark):
    texts = ["a\nshared", "shared\nb", "shared", None, "", "rare\nrare"]
    docs_df = make_dirty_documents(
        spark, texts, "document", "_document", "dropped_lines"
    )
    rows = dicts(drop_recurring_lines(docs_df, TemplateTree(min_documents=3)))
    expected = ["a\nshared", "a\nshared", "b", "", None, "", "rare\nrare", "rare\nrare"]
    assert Counter(row["text"] for row in rows) == Counter(expected)
    assert all(
        (row["document"], row["_document"]) == ("document", "_document") for row in rows
    )


def test_distinguishes_null_id_documents_despite_32_bit_hash_collision(spark):
    def generate_texts(pattern, column_name):
        return spark.range(200_000).select(
            F.format_string(pattern, F.hex(F.xxhash64("id"))).alias(column_name)
        )

    collisions_df = generate_texts("menu\n%s", "framed").join(
        generate_texts("story\n%s", "clean"), F.hash("framed") == F.hash("clean")
    )
    boilerplate_text, clean_text = collisions_df.first()
    docs_df = frame(
        spark,
        "doc_id long, text string",
        [(1, "menu"), (None, boilerplate_text), (None, clean_text)],
    )
    cleaned_df = drop_recurring_lines(
        docs_df, TemplateTree(min_documents=2), keep_first=False
    )
    assert {row["text"] for row in dicts(cleaned_df)} == {
        "",
        boilerplate_text.removeprefix("menu\n"),
        clean_text,
    }


def test_recurring_lines_are_kept_only_in_first_document(spark, corpus_dir, texts):
    actual = collect_by_doc_id(jobs.texts_without_boilerplate(spark, corpus_dir))
    doc_ids_by_line = {}
    for doc_id, text in texts.items():
        for line in filter(words_of, (text or "").split("\n")):
            doc_ids_by_line.setdefault(line, set()).add(doc_id)

    leaves = {}
    for line in doc_ids_by_line:
        leaves.setdefault((len(words_of(line)), *words_of(line)[:2]), []).append(line)
    for (n_words, *_), lines in leaves.items():
        for left, right in combinations(lines, 2):
            if (
                sum(a != b for a, b in zip(words_of(left), words_of(right)))
                <= n_words // 4
            ):
                doc_ids_by_line[left] = doc_ids_by_line[right] = (
                    doc_ids_by_line[left] | doc_ids_by_line[right]
                )

    def should_keep(line, doc_id):
        min_documents = 2 if len(words_of(line)) > 50 else 5
        return len(doc_ids_by_line.get(line, ())) < min_documents or doc_id == min(
            doc_ids_by_line[line]
        )

    expected = {
        n: text and "\n".join(line for line in text.split("\n") if should_keep(line, n))
        for n, text in texts.items()
    }
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == expected


def test_handles_document_with_many_lines(spark):
    long_text = "".join(f"menu\n{prose(n, 3)}\n" for n in range(20_000))
    actual = collect_by_doc_id(
        drop_recurring_lines(
            documents(spark, ["menu", long_text]), TemplateTree(min_documents=2)
        )
    )
    assert actual[1]["text"] == "\n".join(
        line for line in long_text.split("\n") if line != "menu"
    )

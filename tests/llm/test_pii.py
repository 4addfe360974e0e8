"""Tests for PII detection. All addresses, numbers and identifiers are synthetic."""

import hashlib
import random
import re

from quayside.llm import jobs, pii
from tests.llm.corpus import collect_by_doc_id, documents, prose, make_dirty_documents
from tests.support.plans import get_formatted_plan
from tests.support.tables import dicts, frame, values

NO_BOOTSTRAP = pii.BootstrapConfig(iterations=0)


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        % 10
        == 0
    )


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    required_chars = {"email": "@", "ip": "."}
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        if required_chars.get(kind, "") in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_span_values(result_df):
    return {
        doc_id: [row["text"][span["start"] : span["end"]] for span in row["spans"]]
        for doc_id, row in collect_by_doc_id(result_df).items()
    }


def test_counts_and_digests_match_regex_reference(spark, corpus_dir, texts):
    rows_by_id = collect_by_doc_id(jobs.personal_data_spans(spark, corpus_dir))
    assert rows_by_id.keys() == texts.keys()
    for doc_id, row in rows_by_id.items():
        spans = reference_spans(texts[doc_id] or "")
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_FORMATS
        )
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert (
            ",".join(
                span
                for span in row["spans"].split(",")
                if not span.startswith("identifier")
            )
            == serialized_spans
        )


def test_known_formats_match_reference_on_fuzzed_text(spark):
    rng = random.Random(5)
    numbers = [
        "0",
        "25",
        "256",
        "1.2",
        "0000000000001",
        "4111 1111 1111 1111",
        "+47 22 33 44 55",
    ]
    fragments = [*"@@..  --+_(\n😀é", "a", "b.c", *numbers]
    texts = [
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=40)) for _ in range(1500)),
    ]
    rows_by_id = collect_by_doc_id(pii.find_pii(documents(spark, texts), NO_BOOTSTRAP))
    for doc_id, text in enumerate(texts):
        spans = [
            (span["kind"], span["start"], span["end"])
            for span in rows_by_id[doc_id]["spans"]
        ]
        assert [
            span for span in spans if span[0] in REFERENCE_FORMATS
        ] == reference_spans(text), text


def test_pathological_inputs_do_not_overflow_stack_or_hang(spark):
    texts = [
        "1 " * 200_000,
        "a" * 400_000 + "@",
        "a@b" + ".c" * 100_000,
        "10.0.0.1 and " * 10_000,
    ]
    rows_by_id = collect_by_doc_id(pii.find_pii(documents(spark, texts), NO_BOOTSTRAP))
    assert [len(rows_by_id[doc_id]["spans"]) for doc_id in range(4)] == [
        0,
        0,
        1,
        10_000,
    ]


def test_bootstrap_propagates_confidence_from_seeds_one_hop_per_iteration(spark):
    texts = [
        *(f"Please contact: user{n}@mail.example" for n in range(40)),
        *(f"Please contact: KX-{n}0417" for n in range(10)),
        *(f"{prose(n, 1)} badge KX-{n}0417" for n in range(10)),
        "Her badge ZQ77/1234",
        "It says KX-30417 there",
        *(f"See part AB-{n}5555" for n in range(20)),
        "See part user1@mail.example",
        "Please contact: 2024-05-17",
    ]
    docs_df = documents(spark, texts)
    relaxed_options = {"min_confidence": 0.5, "caution": 0.5}
    spans_iter1 = collect_span_values(
        pii.find_pii(docs_df, pii.BootstrapConfig(iterations=1, **relaxed_options))
    )
    result_df = pii.find_pii(
        docs_df, pii.BootstrapConfig(iterations=3, **relaxed_options)
    )
    spans_iter3 = collect_span_values(result_df)
    assert (spans_iter1[40], spans_iter1[60], spans_iter1[61]) == (
        ["KX-00417"],
        [],
        ["KX-30417"],
    )
    assert spans_iter3 == {**spans_iter1, 60: ["ZQ77/1234"]}
    assert not any(spans_iter3[doc_id] for doc_id in [*range(62, 82), 83])
    assert not re.search("Python|Arrow|NestedLoop", get_formatted_plan(result_df))


def test_uses_labelled_and_custom_seeds_but_learns_no_pattern_from_one_repeated_seed(
    spark,
):
    texts = [
        *(f"Patient no. P{n}00991" for n in range(21)),
        *["Mail me@here.example"] * 50,
        "Mail X1234567",
    ]
    texts.append('PASSWORD = "hunter2024"')
    seeds_df = frame(spark, "value string", [f"p{n}00991" for n in range(20)])
    span_values = collect_span_values(
        pii.find_pii(documents(spark, texts), seeds=seeds_df)
    )
    assert (span_values[20], span_values[71], span_values[72]) == (
        ["P2000991"],
        [],
        ["hunter2024"],
    )


def test_detects_labelled_values_regardless_of_digit_count(spark):
    # Fake credentials.
    cases = {
        '😀 password = "hunter2"': ["hunter2"],
        "Note: password: correcthorse.": ["correcthorse"],
        '{"user": "ada", "secret": "blå horse staple"}': ["blå horse staple"],
        "url=https://site.example/?token=p!ng&page=two": ["p!ng"],
        "Try hunter2 or password abc1": ["hunter2", "abc1"],
        "password: dragon, animal: dragon": ["dragon"],
        "A secret garden is a token of love": [],
    }
    assert collect_span_values(pii.find_pii(documents(spark, list(cases)))) == dict(
        enumerate(cases.values())
    )


def test_detects_names_and_handles_unless_pattern_also_matches_ordinary_words(spark):
    texts = ["Contact: Ada", "Contact: @bo_b", "Ask @bo_b", "Note: KX-10417"]
    texts += [f"Note: {prose(n, 1)}" for n in range(30)]
    texts += [
        f"{label}: user{n}@mail.example"
        for n in range(30)
        for label in ("Contact", "Note")
    ]
    span_values = collect_span_values(pii.find_pii(documents(spark, texts)))
    assert [span_values[doc_id] for doc_id in range(34)] == [
        ["Ada"],
        ["@bo_b"],
        ["@bo_b"],
        ["KX-10417"],
        *[[]] * 30,
    ]


def test_redacts_dirty_rows_and_preserves_input_columns(spark):
    texts = ["😀 a@b.c, 1.2.3.4@d.e!", None, "", "call +4 111 111 111 now"]
    pii_df = pii.find_pii(make_dirty_documents(spark, texts, "spans", "kind", "start"))
    assert all(
        (row["kind"], row["start"]) == ("kind", "start") for row in dicts(pii_df)
    )
    expected = [None, "", *["call <phone> now"] * 2, *["😀 <email>, <email>!"] * 2]
    assert values(pii.redact(pii_df).select("text")) == expected

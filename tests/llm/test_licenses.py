"""Test license scanning against a brute-force search for every template at every position."""

import random
import re

import pytest

from quayside.llm import jobs
from quayside.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from quayside.llm.licenses import scan_licenses
from quayside.llm.window_index import WindowIndex, min_bands_for_similarity
from tests.llm.corpus import collect_by_doc_id, documents, prose, make_dirty_documents
from tests.support.tables import dicts


def longest_template_text(license_id):
    return max(
        (
            template.text
            for template in LICENSE_TEMPLATES
            if template.license == license_id
        ),
        key=len,
    )


def detect_license_ids(spark, texts, *templates):
    rows_by_id = collect_by_doc_id(scan_licenses(documents(spark, texts), *templates))
    return [
        [match["license"] for match in rows_by_id[doc_id]["licenses"]]
        for doc_id in range(len(texts))
    ]


def test_findings_match_brute_force_template_search(spark, corpus_dir, texts):
    def normalise(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    expected = {
        doc_id: ",".join(
            sorted(
                {
                    template.license
                    for template in LICENSE_TEMPLATES
                    if normalise(template.text) in normalised
                }
            )
        )
        for doc_id, normalised in (
            (doc_id, normalise(text or "")) for doc_id, text in texts.items()
        )
    }
    assert {
        n: row["licenses"]
        for n, row in collect_by_doc_id(
            jobs.license_findings(spark, corpus_dir)
        ).items()
    } == expected


def test_each_template_matches_only_its_license_at_any_offset(spark):
    texts = [
        f"{prose(n, 37 * n)}\n{template.text.upper()}\n{prose(-n, n % 3 * 50)}"
        for n, template in enumerate(LICENSE_TEMPLATES)
    ]
    assert detect_license_ids(spark, texts) == [
        [template.license] for template in LICENSE_TEMPLATES
    ]


def test_matches_small_edits_but_not_partial_or_fragmented_text(spark):
    words = longest_template_text("MIT").split()
    edited = " ".join([*words[:30], "gadget", *words[31:]])
    fragmented = " ".join([*words[:35], prose(1, 500), *words[30:]])
    texts = [edited, " ".join(words[:35]), fragmented, "I like the MIT License"]
    assert detect_license_ids(spark, texts) == [["MIT"], [], [], []]


def test_reports_most_restrictive_terms_for_dirty_rows(spark):
    texts = [
        f"Released under the MIT License. {prose(1)} Licensed under CC BY-NC 4.0.",
        None,
        "All rights reserved.",
    ]
    rows = dicts(
        scan_licenses(
            make_dirty_documents(
                spark, texts, "licenses", "terms", "template", "document"
            )
        )
    )
    assert sorted(
        (str(row["doc_id"]), row["terms"], len(row["licenses"]), row["template"])
        for row in rows
    ) == [
        ("0", "non-commercial", 2, "template"),
        ("0", "non-commercial", 2, "template"),
        ("1", None, 0, "template"),
        ("2", "reserved", 1, "template"),
        ("None", "reserved", 1, "template"),
    ]


def test_custom_templates_replace_defaults(spark):
    custom_templates = [LicenseTemplate("House-1", "reserved", "For members only")]
    assert detect_license_ids(
        spark, ["Strictly for members only!", "All rights reserved."], custom_templates
    ) == [["House-1"], []]
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(
            documents(spark, []), [LicenseTemplate("Blank", "reserved", "...")]
        )


@pytest.mark.parametrize("n_words", [9, 13, 21, 37, 69, 300, 2500])
def test_lsh_retrieves_candidates_at_min_containment(n_words):
    template = prose(n_words, n_words).encode().split()
    rng = random.Random(n_words)
    index = WindowIndex(
        [template], shingle_words=5, min_containment=0.8, miss_rate=1e-4
    )
    excerpt = template[: n_words - (n_words - 4) // 5]
    for trial in range(40):
        prefix = (
            prose(trial + 10_000, rng.choice([0, 2040, rng.randrange(3000)]))
            .encode()
            .split()
        )
        windows = list(
            index.candidates(
                [*prefix, *excerpt, *prose(-trial - 1, 200).encode().split()]
            )
        )
        assert any(
            start <= len(prefix) and len(prefix) + len(excerpt) <= end
            for _, start, end in windows
        )


@pytest.mark.parametrize("similarity", [0.19, 0.5, 0.9])
def test_band_count_is_minimal_for_target_miss_rate(similarity):
    n_bands = min_bands_for_similarity(similarity, 2, 1e-4)
    assert (1 - similarity**2) ** n_bands <= 1e-4 < (1 - similarity**2) ** (n_bands - 1)

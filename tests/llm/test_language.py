"""Test language identification by measuring accuracy on held-out texts."""

import random
import zlib

import numpy as np
import pytest

from quayside.llm import jobs, language
from tests.llm.corpus import collect_by_doc_id, documents, make_dirty_documents
from tests.support.tables import dicts, frame, read_rows, values

# Syllables for synthetic languages that reuse real language codes. Related languages share all but two syllables.
NORTH = "sk en et ik ke og de er hv st".split()
SOUTH = "la os que ci on ar es do ra mi".split()
SYLLABLES = {
    "da": [*NORTH, "æg", "øj"],
    "no": [*NORTH, "kj", "øy"],
    "sv": [*NORTH, "ck", "än"],
    "es": [*SOUTH, "ñe", "ll"],
    "pt": [*SOUTH, "ão", "nh"],
    "zz": "ка ро ми ну ше".split(),
}


def make_sentence(lang, seed):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(30)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (make_sentence(lang, seed), lang)
        for lang in SYLLABLES
        for seed in range(600 if lang == "da" else 60)
    ]
    return frame(
        spark,
        "text string, lang string",
        [*rows, *rows[:5], (None, "da"), ("123", "xx"), ("words", None)],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return language.train_language_model(labelled, max_examples=50)


def test_every_document_gets_a_learned_label_or_und(spark, corpus_dir):
    predictions = collect_by_doc_id(jobs.language_predictions(spark, corpus_dir))
    docs = read_rows(corpus_dir, "documents")
    assert len(predictions) == len(docs)
    for doc in docs:
        row = predictions[doc["doc_id"]]
        has_letter = any(map(str.isalpha, doc["text"] or ""))
        assert (
            row["held_out"] == (zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2)
            and 0 <= row["score"] <= 1
        )
        assert row["lang_pred"] in (
            ("de", "en", "es", "fr") if has_letter else ("und",)
        )


def test_held_out_accuracy(spark, sample_dir):
    predictions = collect_by_doc_id(
        jobs.language_predictions(spark, sample_dir).filter("held_out")
    )
    docs = [
        doc
        for doc in read_rows(sample_dir, "documents")
        if doc["doc_id"] in predictions
    ]
    assert (
        np.mean(
            [predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in docs]
        )
        >= 0.95
    )


def test_distinguishes_languages_within_a_family(spark, model):
    assert (
        model.families == (("da", "no", "sv"), ("es", "pt"), ("zz",))
        and len(model.machines) == 3 + 3 + 1
    )
    held_out_rows = [
        (make_sentence(lang, -seed), lang)
        for lang in SYLLABLES
        for seed in range(1, 40)
    ]
    rows = dicts(
        language.identify_languages(
            frame(spark, "text string, lang string", held_out_rows), model
        )
    )
    assert np.mean([row["lang_pred"] == row["lang"] for row in rows]) >= 0.97


def test_model_is_independent_of_partitioning(labelled, model):
    retrained = language.train_language_model(labelled.repartition(5), max_examples=50)
    assert all(
        np.array_equal(retrained.machines[key], weights)
        for key, weights in model.machines.items()
    )


def test_prediction_uses_full_text(model):
    text = " ".join(
        [
            *(make_sentence("es", seed) for seed in range(60)),
            *(make_sentence("zz", seed) for seed in range(3000)),
        ]
    )
    assert model.predict(text)[0] == "zz"


def test_filter_drops_unknown_scripts_and_unselected_languages(spark, model):
    texts = [
        make_sentence("sv", -1),
        None,
        "12 ... 34",
        "日本語のテキストです" * 20,
        make_sentence("pt", -1),
    ]
    docs_df = make_dirty_documents(spark, texts, "score", "_record")
    assert values(language.filter_by_language(docs_df, model)) == [None, 0, 0, 4]
    assert values(language.filter_by_language(docs_df, model, languages=["sv"])) == [
        0,
        0,
    ]
    assert language.identify_languages(docs_df, model).columns == [
        *docs_df.columns,
        "lang_pred",
    ]


def test_training_handles_single_language_or_no_labels(spark, labelled):
    for predicate, expected in (("lang = 'es'", "es"), ("lang IS NULL", "und")):
        model = language.train_language_model(labelled.filter(predicate))
        assert values(
            language.identify_languages(documents(spark, ["text"]), model).select(
                "lang_pred"
            )
        ) == [expected]

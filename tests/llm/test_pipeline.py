"""Per-stage and end-to-end tests for the corpus pipeline."""

from pyspark.sql import functions as F

import corpus_pipeline
from quayside.storage import materialize
from tests.llm.corpus import DOCUMENT_COLUMNS, prose
from tests.support.tables import dicts, frame, values


def test_pipeline_encodes_each_document_at_most_twice(spark, corpus_dir, texts):
    rows = dicts(corpus_pipeline.run(spark, corpus_dir))
    doc_ids = [row["doc_id"] for row in rows]
    assert (
        bool(rows) == bool(texts)
        and set(doc_ids) <= texts.keys()
        and all(doc_ids.count(doc_id) <= 2 for doc_id in doc_ids)
    )
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in rows
    )


def test_each_stage_takes_effect_and_preserves_clean_documents(spark):
    alphabets = {"en": "abcdefghijklm", "fr": "nopqrstuvwxyz"}
    clean_rows = [
        (doc_id, prose(doc_id, 2000, alphabets[lang]), lang)
        for doc_id, lang in enumerate(["en", "fr"] * 10)
    ]
    rows = [
        *((doc_id, f"{text}\nfeed back", lang) for doc_id, text, lang in clean_rows),
        (20, None, "en"),
        (21, "1 2 3", None),
        (22, "feed back", "en"),
        (23, f"{clean_rows[5][1]} zoo", "fr"),
    ]
    docs_df = frame(
        spark,
        DOCUMENT_COLUMNS,
        [(*row, f"s{row[0] % 3}", None) for row in [*rows, rows[7]]],
    )
    docs_df = docs_df.withColumns(
        {name: F.lit(name) for name in ("dropped_lines", "score", "size", "token_ids")}
    )
    input_dtypes, stage_outputs = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stage_outputs[name] = materialize(
            stage(spark, docs_df, "unused"), name
        )

    assert values(stage_outputs["language_id"]) == sorted([*range(20), 7, 22, 23])
    assert values(stage_outputs["line_dedup"]) == sorted([*range(20), 7, 23])
    assert {
        row["doc_id"]: (row["text"], row["n_chars"])
        for row in dicts(stage_outputs["simhash_dedup"])
    } == {doc_id: (text, len(text)) for doc_id, text, _ in [rows[0], *clean_rows[1:]]}
    assert dict(stage_outputs["mix_sources"].groupBy("source").count().collect()) == {
        "s0": 14,
        "s1": 11,
        "s2": 5,
    }
    assert values(stage_outputs["bpe_encode"]) == values(stage_outputs["mix_sources"])

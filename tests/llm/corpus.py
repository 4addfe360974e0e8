"""Small corpora for operator tests. All texts are synthetic."""

import random
import re

from tests.support.tables import dicts, frame

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One two THREE",
    "same line\nsame line\n\n \nsame line\r\nend\n",
    "a b c a b c a b",
    "no break and　wide   spaces\x85 \x1c\x1f  end  ",
    "İstanbul ÆØÅ straße ǅ é 😀😀 𝒳 日本語のテキスト",
    "it's they'll I'M don't 'd <|endoftext|> 12345 6.78",
    "#*$%&|<> \x00 �",
    "x" * 30_000,
    " " * 5_000 + "y",
    "1234567890" * 2_000,
    "word " * 40_000,
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, n_words=60, letters="abcdefghijklmnopqrstuvwxyz"):
    """Generate one line of random words. Lines from different seeds have almost no overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def documents(spark, texts):
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return frame(spark, "doc_id long, text string", list(enumerate(texts)))


def make_dirty_documents(spark, texts, *conflicting_columns):
    """Create documents with IDs from 0, plus a duplicate of the first and a null-ID copy of the last.

    Each of `conflicting_columns` is added as a string column containing its own name, to test name collisions.
    """
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[-1])]
    extra_schema = "".join(f", `{name}` string" for name in conflicting_columns)
    return frame(
        spark,
        f"doc_id long, text string{extra_schema}",
        [(*row, *conflicting_columns) for row in rows],
    )


def collect_by_doc_id(df):
    rows = dicts(df)
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}

"""Extract PII in known formats and other identifier-like strings, along with their surrounding context.

The regexes use possessive quantifiers and start only where a match is possible, so they run in linear time and
cannot overflow the stack on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import bind_once
from quayside.llm.frames import document_key
from quayside.llm.text import extract_matches

CONTEXT_CHARS = 48

_CODE_PATTERN = r"(?<![\w./-])[A-Za-z_./-]*+[0-9][\w./-]*(?<=[A-Za-z0-9])"
_HANDLE_PATTERN = r"@(?<![\w@]@)\w++(?:[./-]++\w++)*+"
_ASSIGNMENT_PATTERN = r"[:=](?<![:=]{2})[:=]*+>?+(?!//)[\x20\t]*+"
_KEY_PATTERN = r"""["']?+[\w-]++["']?+[\x20\t]*+(?::[\x20\t"']|=[\x20\t]*+[^\s="'])"""
_QUOTED_VALUE_PATTERN = r"""'[^'\n:=]++(?=')|"[^"\n:=]++(?=")"""
_UNQUOTED_VALUE_PATTERN = r"""["']?+(?:(?![?&;,]\w++=)[.,;:)\]}]*+[^\s"'.,;:)\]}])++"""


@dataclass(frozen=True)
class PiiFormat:
    """A PII format, detected as the leftmost non-overlapping matches of `pattern` that pass `is_valid`.

    An invalid match is not retried with a shorter span. A prefix matched by `lead` is stripped from the value and
    treated as preceding context.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    lead: str | None = None


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = F.aggregate(
        F.transform(F.reverse(extract_matches(value, "[0-9]")), luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(
        F.length(_extract_digits(value)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def is_quantity(value: Column) -> Column:
    """Check whether `value` is a decimal number, a year range or a date."""
    return value.rlike(
        r"^(?:\d+\.\d+|[12]\d{3}[-/][12]\d{3}|\d{1,4}[-/.]\d\d?[-/.]\d\d?)$"
    )


def is_distinctive_identifier(value: Column) -> Column:
    """Check whether `value` is a single code, not a quantity, with enough characters and digits to identify a person."""
    is_code = value.rlike(rf"^{_CODE_PATTERN}\z") & ~is_quantity(value)
    return (F.length(value) >= 7) & (F.length(_extract_digits(value)) >= 2) & is_code


def is_unlike_a_word(value: Column) -> Column:
    """Check whether `value` is a distinctive identifier or a mix of letters and digits of any length."""
    return (value.rlike("[A-Za-z]") & value.rlike("[0-9]")) | is_distinctive_identifier(
        value
    )


KNOWN_FORMATS = (
    PiiFormat(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    PiiFormat("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    PiiFormat("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    PiiFormat("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
)
CANDIDATE_FORMAT = PiiFormat("identifier", _CODE_PATTERN, is_unlike_a_word)
# Values explicitly marked in the text: an @handle, or whatever follows a colon or equals sign unless it is the next key.
LABELLED_VALUE_FORMAT = PiiFormat(
    "stated",
    rf"{_ASSIGNMENT_PATTERN}(?!{_KEY_PATTERN})(?:{_QUOTED_VALUE_PATTERN}|{_UNQUOTED_VALUE_PATTERN})|{_HANDLE_PATTERN}",
    lambda value: F.lit(True),
    lead=rf"""^{_ASSIGNMENT_PATTERN}["']?""",
)
PII_KINDS = tuple(pii_format.kind for pii_format in (*KNOWN_FORMATS, CANDIDATE_FORMAT))


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per valid match: `document`, `kind`, `start`, `end`, `value` and its `before` and `after` context.

    Offsets are in code points, and `end` is exclusive. Known formats may overlap each other. Candidate identifiers and
    labelled values may also overlap each other, but are dropped if they overlap a known format. Rows with the same id
    and text are deduplicated.
    """
    text = F.col("text")
    kind = F.col("kind")
    start = F.col("start")
    end = F.col("end")
    formats = (*KNOWN_FORMATS, CANDIDATE_FORMAT, LABELLED_VALUE_FORMAT)
    candidate_docs = docs.filter(text.rlike("[0-9@:=]")).select(
        document_key().alias("document"), "text"
    )
    matches = candidate_docs.select(
        "document",
        F.inline(
            F.concat(
                *(_find_format_matches(text, pii_format) for pii_format in formats)
            )
        ),
    )
    matches = (
        matches.dropDuplicates(["document", "kind", "number"])
        .repartition("document")
        .select("*", "match.*")
    )
    with_offsets = matches.withColumn(
        "end",
        F.sum("advance").over(Window.partitionBy("document", "kind").orderBy("number")),
    )
    valid_matches = with_offsets.withColumn("start", end - F.length("value")).filter(
        F.col("value").isNotNull()
    )
    resolved = resolve_overlaps(
        valid_matches, ~kind.isin(CANDIDATE_FORMAT.kind, LABELLED_VALUE_FORMAT.kind)
    )
    return resolved.select(
        "document", "kind", "start", "end", "value", "before", "after"
    )


def resolve_overlaps(mentions: DataFrame, has_priority: Column) -> DataFrame:
    """Keep the `mentions` that satisfy `has_priority`, plus any others that do not overlap them."""
    start = F.col("start")
    end = F.col("end")
    doc_window = Window.partitionBy("document")
    max_prev_end = F.max(F.when(has_priority, end)).over(doc_window.orderBy(start))
    next_start = F.min(F.when(has_priority, start)).over(
        doc_window.orderBy(start.desc())
    )
    has_overlap = F.coalesce((max_prev_end > start) | (next_start < end), F.lit(False))
    return (
        mentions.withColumn("overlapped", has_overlap)
        .filter(has_priority | ~F.col("overlapped"))
        .drop("overlapped")
    )


def _find_format_matches(text: Column, pii_format: PiiFormat) -> Column:
    """Return an array with one struct per match, or an empty array if no match is valid.

    `advance` is the distance from the end of the previous match to the end of this one. Invalid matches keep their
    `advance` but have a null `match`.
    """

    def build_match_struct(with_context: Column, index: Column) -> Column:
        value, before, after = (with_context[field] for field in "012")
        if pii_format.lead:
            before = F.concat(before, F.regexp_extract(value, pii_format.lead, 0))
            value = F.regexp_replace(value, pii_format.lead, "")
        match = F.struct(
            value.alias("value"),
            F.right(before, F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(after, F.lit(CONTEXT_CHARS)).alias("after"),
        )
        return F.struct(
            F.lit(pii_format.kind).alias("kind"),
            index.alias("number"),
            (F.length(before) + F.length(value)).alias("advance"),
            F.when(pii_format.is_valid(value), match).alias("match"),
        )

    def build_matches(gaps: Column) -> Column:
        n_matches = F.size(gaps) - 1
        with_context = F.arrays_zip(
            extract_matches(text, pii_format.pattern),
            F.slice(gaps, 1, n_matches),
            F.slice(gaps, 2, n_matches),
        )
        return F.when(n_matches > 0, F.transform(with_context, build_match_struct))

    def keep_if_any_valid(matches: Column) -> Column:
        return F.when(F.exists(matches["match"], F.isnotnull), matches).otherwise(
            F.array()
        )

    return bind_once(
        bind_once(F.split(text, pii_format.pattern), build_matches), keep_if_any_valid
    )

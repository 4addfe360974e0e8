"""Extract, validate, split and serialize RFC 4180 CSV records in a string column.

Spark's CSV parser silently repairs malformed quoting, but a load must reject it. All quantifiers in these
patterns are possessive, so matching takes linear time and constant stack space regardless of input length.
"""

import csv
import io
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.columns import any_of

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"?+|\r(?!\n))++'

_QUOTING_MODES = {
    "minimal": csv.QUOTE_MINIMAL,
    "all": csv.QUOTE_ALL,
    "non_numbers": csv.QUOTE_NONNUMERIC,
    "none": csv.QUOTE_NONE,
}
# Supported output encodings, each mapped to a regex for the characters it cannot encode.
_UNENCODABLE_PATTERNS = {
    "UTF-8": None,
    "UTF-16LE": None,
    "UTF-16BE": None,
    "ISO-8859-1": r"[^\x00-\xFF]",
    "US-ASCII": r"[^\x00-\x7F]",
}


@dataclass(frozen=True)
class CsvDialect:
    """Formatting options for writing CSV records.

    `quoting` selects which fields are quoted: those that need it, all, non-numeric ones, or none. Quotes inside a
    quoted field are doubled. With quoting disabled, `escape` precedes each delimiter, quote, CR, LF and escape
    character. A character that `encoding` cannot represent fails the write unless `replacement` is set.
    """

    delimiter: str = ","
    quote: str = '"'
    line_ending: str = "\n"
    quoting: Literal["minimal", "all", "non_numbers", "none"] = "minimal"
    escape: str | None = None
    encoding: str = "UTF-8"
    replacement: str | None = None

    def __post_init__(self) -> None:
        if self.quoting not in _QUOTING_MODES or (self.quoting == "none") != (
            self.escape is not None
        ):
            raise ValueError(
                f"Quoting is one of {', '.join(_QUOTING_MODES)}; the last, and no other, needs an escape"
            )
        if any(len(char) != 1 for char in self.special_signs) or len(
            set(self.special_signs)
        ) < len(self.special_signs):
            raise ValueError(
                "The delimiter, the quote and the escape must be different single characters"
            )
        if self.line_ending not in ("\n", "\r\n"):
            raise ValueError("A record must end in LF or CRLF")
        if self.encoding not in _UNENCODABLE_PATTERNS:
            raise ValueError(
                f"The encoding must be one of {', '.join(_UNENCODABLE_PATTERNS)}"
            )

    @property
    def special_signs(self) -> list[str]:
        """Characters that require quoting or escaping, with the escape character first."""
        return [
            char
            for char in (self.escape, self.delimiter, self.quote, "\r", "\n")
            if char is not None
        ]

    def encode(self, text: str) -> bytes:
        if self.replacement is not None and _UNENCODABLE_PATTERNS[self.encoding]:
            text = re.sub(
                _UNENCODABLE_PATTERNS[self.encoding], lambda _: self.replacement, text
            )
        return text.encode(self.encoding)

    def header(self, column_names: Sequence[str]) -> bytes:
        """Return the encoded header row, including its line ending."""
        buffer = io.StringIO()
        options = {
            "delimiter": self.delimiter,
            "quotechar": self.quote,
            "escapechar": self.escape,
        }
        csv.writer(
            buffer,
            quoting=_QUOTING_MODES[self.quoting],
            lineterminator=self.line_ending,
            **options,
        ).writerow(column_names)
        return self.encode(buffer.getvalue())


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark from `text`, if present."""
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def is_well_formed(text: Column) -> Column:
    """Check that every record in a CSV string has valid quoting."""
    field_pattern = _field_pattern(",", '"')
    return text.rlike(rf"\A{field_pattern}(?:(?:,|\r?\n){field_pattern})*+\z")


def split_records(text: Column) -> Column:
    """Split a CSV string into records, dropping LF or CRLF line endings and skipping blank lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def first_record(text: Column) -> Column:
    """Return the first record that `split_records` would produce, or null if there is none."""
    return F.regexp_substr(text, F.lit(_RECORD_PATTERN))


def split_fields(record: Column) -> Column:
    """Split a comma-separated record into unquoted, untrimmed fields. Return null if its quoting is malformed."""
    return split_fields_with_dialect(record, CsvDialect())


def split_fields_with_dialect(record: Column, dialect: CsvDialect) -> Column:
    """Split a record like `split_fields`, using the dialect's delimiter and quote character."""
    sep = escape_regex_char(dialect.delimiter)
    quote = escape_regex_char(dialect.quote)
    field_pattern = _field_pattern(sep, quote)
    value_pattern = rf"{quote}?+((?<={quote})(?:[^{quote}]++|{quote}{quote})*+|[^{quote}{sep}]*+){quote}?+{sep}"
    raw_values = F.regexp_extract_all(
        F.concat(record, F.lit(dialect.delimiter)), F.lit(value_pattern), 1
    )
    unquoted = F.transform(
        raw_values,
        lambda text: F.replace(text, F.lit(dialect.quote * 2), F.lit(dialect.quote)),
    )
    is_plain = ~record.contains(dialect.quote) & ~record.contains("\r")
    return F.when(is_plain, F.split(record, sep)).when(
        record.rlike(rf"\A{field_pattern}(?:{sep}{field_pattern})*+\z"), unquoted
    )


def get_field_by_name(fields: Column | str, header: Column | str, name: str) -> Column:
    """Return the field for the first header entry equal to `name`, or null if there is no match."""
    position = F.array_position(header, name).cast("int")
    return F.get(fields, position - 1)


def join_fields(
    fields: Sequence[Column], dialect: CsvDialect, numeric_flags: Sequence[bool]
) -> Column:
    """Serialize string fields as one CSV record without a line ending. Nulls are written as empty strings."""
    quote = F.lit(dialect.quote)
    escaped_quote = F.lit(dialect.quote * 2)

    def format_field(field: Column, is_numeric: bool) -> Column:
        text = F.coalesce(field, F.lit(""))
        if dialect.quoting == "none":
            for char in dialect.special_signs:
                text = F.replace(text, F.lit(char), F.lit(dialect.escape + char))
            return text
        quoted_text = F.concat(quote, F.replace(text, quote, escaped_quote), quote)
        if dialect.quoting == "all" or (
            dialect.quoting == "non_numbers" and not is_numeric
        ):
            return quoted_text
        needs_quotes = any_of(text.contains(char) for char in dialect.special_signs)
        # A null number counts as non-numeric, and a single empty field would produce a blank line, which readers skip.
        if dialect.quoting == "non_numbers" or len(fields) == 1:
            needs_quotes |= text == ""
        return F.when(needs_quotes, quoted_text).otherwise(text)

    return F.concat_ws(dialect.delimiter, *map(format_field, fields, numeric_flags))


def encode_text(text: Column, dialect: CsvDialect) -> Column:
    """Encode `text` as bytes using the dialect's encoding."""
    unencodable_pattern = _UNENCODABLE_PATTERNS[dialect.encoding]
    if unencodable_pattern and dialect.replacement is not None:
        text = F.regexp_replace(
            text, unencodable_pattern, re.sub(r"[\\$]", r"\\\g<0>", dialect.replacement)
        )
    elif unencodable_pattern:
        encoding_error = F.raise_error(
            f"A value has a character that {dialect.encoding} lacks"
        )
        text = F.when(text.rlike(unencodable_pattern), encoding_error).otherwise(text)
    return (
        text.cast("binary")
        if dialect.encoding == "UTF-8"
        else F.encode(text, dialect.encoding)
    )


def escape_regex_char(char: str) -> str:
    """Escape a character so that it matches literally in a regex, including inside a character class."""
    return char if char.isalnum() else f"\\{char}"


def _field_pattern(sep: str, quote: str) -> str:
    return rf"(?:{quote}(?:[^{quote}]++|{quote}{quote})*+{quote}|[^{quote}{sep}\r\n]*+)"

"""Normalize source column names to lowercase ASCII identifiers, in Python or as a column expression."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.errors import MappingError

# ASCII transliterations of Norwegian letters.
TRANSLITERATIONS = {"æ": "ae", "ø": "o", "å": "a"}
IDENTIFIER_PATTERN = "[a-z_][a-z0-9_]*"


def normalize_name(name: str) -> str:
    """Convert a source column name to its lowercase ASCII target name."""
    normalized = name.lower().translate(str.maketrans(TRANSLITERATIONS))
    if not re.fullmatch(IDENTIFIER_PATTERN, normalized):
        raise MappingError(f"{name!r} does not fold to an ASCII identifier")
    return normalized


def normalize_name_expr(name: Column) -> Column:
    """Normalize a column of names like `normalize_name`, returning null for invalid identifiers."""
    normalized = F.lower(name)
    for letter, replacement in TRANSLITERATIONS.items():
        normalized = F.replace(normalized, F.lit(letter), F.lit(replacement))
    return F.when(normalized.rlike(rf"\A{IDENTIFIER_PATTERN}\z"), normalized)

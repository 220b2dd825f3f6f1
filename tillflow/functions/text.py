"""String validation and normalization for flags, IDs, headers, paths and email addresses."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    translate,
    when,
)

from tillflow.functions import ColumnOrName, as_column

# Accepted email address format.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"
# Characters that may not appear in a column name.
FORBIDDEN_HEADER_CHARS = ";{}()\n\t="

_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"


def equals_ignore_case(text: ColumnOrName, expected: str) -> Column:
    """Compare ``text`` to ``expected`` case-insensitively, without trimming. Returns false for null."""
    return coalesce(
        as_column(text).rlike(rf"(?i)\A{re.escape(expected)}\z"), lit(False)
    )


def is_valid_email(address: ColumnOrName) -> Column:
    """Check whether the entire string is a well-formed email address. Returns false for null."""
    return coalesce(as_column(address).rlike(rf"\A{EMAIL_PATTERN}\z"), lit(False))


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a number with optional sign, fraction and exponent as a double, returning null for any other input."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def ascii_lower(text: ColumnOrName) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(text: ColumnOrName) -> Column:
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def clean_header(header: ColumnOrName) -> Column:
    """Convert a spreadsheet header to a column name: trim, replace spaces with underscores, drop forbidden characters."""
    stripped = regexp_replace(
        header, rf"\A{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+\z", ""
    )
    return translate(stripped, " " + FORBIDDEN_HEADER_CHARS, "_")


def extract_folder_date(path: ColumnOrName, parent: str | None = None) -> Column:
    """Extract the first ``yyyy-MM-dd`` directory name from a path as a string, or '' if there is none.

    If ``parent`` is given, only direct children of a directory with that name are matched.
    """
    prefix_pattern = f"/{re.escape(parent)}/" if parent else r"(?:\A|/)"
    return regexp_extract(path, prefix_pattern + r"(\d{4}-\d\d-\d\d)/", 1)

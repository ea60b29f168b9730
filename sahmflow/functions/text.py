"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sahmflow.functions.calendar import _col

# The six ASCII whitespace characters: space, tab, LF, VT, FF, CR.
ASCII_WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def strip_ascii_whitespace(c) -> Column:
    """Remove every ASCII whitespace character, inner ones too.

    NULL stays NULL, an all-blank value becomes the empty string, and
    non-ASCII characters such as U+00A0 and U+200C are kept."""
    return F.regexp_replace(_col(c).cast("string"), ASCII_WHITESPACE_CLASS, "")

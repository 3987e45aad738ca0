"""Text expressions: whitespace tokenising and payload unwrapping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters that are neither Unicode white space nor
# one of the information separators U+001C..U+001F (the same split as Python's
# ``str.split()``). Case, punctuation and code points are kept.
TOKEN_PATTERN = r"(?U)[^\s\x1c-\x1f]+"


def tokens(text: Column | str) -> Column:
    """Array of the whitespace-separated tokens of ``text`` (empty for blank text)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0)


def unwrap_bytes_literal(value: Column | str) -> Column:
    """Remove one enclosing ``b'...'`` wrapper, leaving every other ``b`` alone."""
    col = F.col(value) if isinstance(value, str) else value
    wrapped = col.startswith("b'") & col.endswith("'") & (F.length(col) >= 3)
    return F.when(wrapped, col.substr(F.lit(3), F.length(col) - 3)).otherwise(col)

"""Text column functions: null tokens, stripping, quote removal, tokens and composite keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.strip()/str.split() see it: the Unicode White_Space
# property plus the four information separators U+001C to U+001F.
WHITESPACE_CLASS = r"\p{IsWhite_Space}\x{1C}-\x{1F}"

# Field texts that mean "no value", compared after lower-casing the raw text.
NULL_TOKENS = ("", "null", "none", "na")

# Characters deleted anywhere in a cleaned field: double quote and apostrophe.
QUOTE_CHARS = "\"'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: Column | str, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Null when the raw text, lower-cased, is one of ``tokens``; otherwise unchanged.

    The test runs on the raw text, so `` NA`` or ``"na"`` are not null tokens.
    """
    c = _col(c)
    return F.when(~F.lower(c).isin(*tokens), c)


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (Unicode White_Space and U+001C..U+001F)."""
    return F.regexp_replace(_col(c), rf"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", "")


def delete_chars(c: Column | str, chars: str = QUOTE_CHARS) -> Column:
    """Delete every occurrence of the given characters, inner ones included."""
    return F.translate(_col(c), chars, "")


def clean_field(c: Column | str, tokens: Sequence[str] = NULL_TOKENS, chars: str = QUOTE_CHARS) -> Column:
    """Null tokens to null, then strip outer whitespace, then delete quote characters."""
    return delete_chars(strip_whitespace(null_if_token(c, tokens)), chars)


def tokens(c: Column | str) -> Column:
    """Array of whitespace-separated tokens: maximal runs of non-whitespace characters.

    Case and punctuation are kept; blank text gives an empty array.
    """
    return F.regexp_extract_all(_col(c), F.lit(f"[^{WHITESPACE_CLASS}]+"), 0)


def composite_key(*cols: Column | str, sep: str = "-", null_text: str = "None") -> Column:
    """``key1-key2`` text key; a null part is written as ``None``.

    Different pairs can give the same text, e.g. (``a-b``, ``c``) and (``a``, ``b-c``),
    so group on the real key columns and derive this text afterwards.
    """
    return F.concat_ws(sep, *[F.coalesce(_col(c), F.lit(null_text)) for c in cols])

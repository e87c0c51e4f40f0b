"""Splitting delimited text lines into fields, with or without quote handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_plain(c: Column | str, sep: str = ",") -> Column:
    """Split at every separator, quotes included and not protecting separators.

    A line with n separators gives n + 1 fields; an empty line gives one empty field.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.split(c, _quote_regex(sep), -1)


def _quote_regex(s: str) -> str:
    return "".join("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch for ch in s)


def split_quoted(c: Column | str) -> Column:
    """Split at commas where a field starting with ``"`` runs to its closing quote.

    Such a field may hold commas. It is returned without the enclosing quotes and with
    doubled quotes inside read as one; text after the closing quote is kept as is. A
    field with no closing quote runs to the end of the line.

    Each field is matched right after the start or a comma (a zero-width look-behind),
    so empty fields, including a trailing one, are kept. Possessive groups keep the match
    of a field of any length free of recursion.
    """
    c = F.col(c) if isinstance(c, str) else c
    field = r'(?<=\A|,)(?:"(?:[^"]++|"")*+"[^,]*+|"(?:[^"]++|"")*+\z|[^,"][^,]*+|)'
    raw = F.regexp_extract_all(c, F.lit(field), 0)
    return F.transform(raw, _unquote)


def _unquote(x: Column) -> Column:
    whole = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)\z'
    inner, rest = F.regexp_extract(x, whole, 1), F.regexp_extract(x, whole, 2)
    return F.when(x.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(x)

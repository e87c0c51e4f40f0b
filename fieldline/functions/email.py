"""E-mail address check."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local part of ASCII letters, digits or _.+-; one @; a domain label of letters, digits
# or -; a dot; then letters, digits, - or dots. Anchored at both ends (\z, so a trailing
# newline does not pass).
EMAIL_PATTERN = r"^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+\z"


def is_valid_email(c: Column | str, pattern: str = EMAIL_PATTERN) -> Column:
    """True when the whole text matches the pattern; null text is invalid."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.rlike(pattern), F.lit(False))

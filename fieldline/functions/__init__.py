"""Column -> Column helpers. Each returns a lazy expression evaluated inside Spark."""

from fieldline.functions.arrays import first_max, pick_fields, sum_field
from fieldline.functions.csvtext import split_plain, split_quoted
from fieldline.functions.email import EMAIL_PATTERN, is_valid_email
from fieldline.functions.jsonlines import conformance_reason, decode_fields, strict_json
from fieldline.functions.numbers import parse_number, round_half_even
from fieldline.functions.text import (
    clean_field,
    composite_key,
    delete_chars,
    null_if_token,
    strip_whitespace,
    tokens,
)

__all__ = [
    "EMAIL_PATTERN",
    "clean_field",
    "composite_key",
    "conformance_reason",
    "decode_fields",
    "delete_chars",
    "first_max",
    "is_valid_email",
    "null_if_token",
    "parse_number",
    "pick_fields",
    "round_half_even",
    "split_plain",
    "split_quoted",
    "strict_json",
    "strip_whitespace",
    "sum_field",
    "tokens",
]

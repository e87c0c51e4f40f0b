"""Strict decoding of JSON text columns against a fixed record schema.

Spark's JSON readers are lenient: they coerce ``"3"`` to a number, accept single-quoted
names and ignore text after the first value. Records here must conform exactly, so the
text is parsed into a VARIANT (which rejects repeated names at any level, single quotes
and leading zeros) and every required field is checked against the variant's own type.

Text after the first value is caught by parsing the line twice more inside wrappers:
inside ``[...]`` exactly one element must result, and inside ``{"k": ...}`` the object must
parse. Trailing text passes neither check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names reported by schema_of_variant.
STRING = "STRING"
INTEGER = "BIGINT"


@dataclass(frozen=True)
class FieldSpec:
    """A required field: its JSON name, its kind and, for arrays of objects, its element fields."""

    name: str
    kind: str  # "string", "integer" or "objects"
    fields: tuple["FieldSpec", ...] = ()

    def spark_type(self) -> str:
        if self.kind == "string":
            return "STRING"
        if self.kind == "integer":
            return "BIGINT"
        inner = ", ".join(f"{f.name}: {f.spark_type()}" for f in self.fields)
        return f"ARRAY<STRUCT<{inner}>>"


SCORER_FIELDS = (
    FieldSpec("scorer_first_name", "string"),
    FieldSpec("scorer_last_name", "string"),
    FieldSpec("goals", "integer"),
    FieldSpec("goal_assists", "integer"),
    FieldSpec("games", "integer"),
)
TEAM_FIELDS = (
    FieldSpec("team_name", "string"),
    FieldSpec("team_score", "integer"),
    FieldSpec("scorers", "objects", SCORER_FIELDS),
)


def _member(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _kind_ok(v: Column, spec: FieldSpec) -> Column:
    """The variant value ``v`` is non-null and of the spec's kind (recursively)."""
    if spec.kind == "string":
        return F.coalesce(F.schema_of_variant(v) == F.lit(STRING), F.lit(False))
    if spec.kind == "integer":
        return F.coalesce(F.schema_of_variant(v) == F.lit(INTEGER), F.lit(False))
    elements = F.try_variant_get(v, "$", "array<variant>")
    return F.coalesce(
        F.forall(elements, lambda e: _object_ok(e, spec.fields)),
        F.lit(False),
    )


def _object_ok(v: Column, fields: tuple[FieldSpec, ...]) -> Column:
    """Every required member present with its kind. A value that is not an object has no
    members, so it fails on the first field without a separate (costly) type test."""
    cond = None
    for f in fields:
        ok = _kind_ok(_member(v, f.name), f)
        cond = ok if cond is None else cond & ok
    return cond


def strict_json(text: Column | str) -> Column:
    """The text's single JSON value as a VARIANT, or null when the text is not exactly one
    strict JSON value (JSON whitespace around it is allowed)."""
    text = F.col(text) if isinstance(text, str) else text
    wrapped = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    single = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(single, F.try_variant_get(wrapped, "$.k", "variant"))


def conformance_reason(
    text: Column | str, parsed: Column | str, fields: tuple[FieldSpec, ...] = TEAM_FIELDS, nullable: tuple[str, ...] = ()
) -> Column:
    """Null for a conforming line, else a short reason naming the first problem found.

    The fields ``nullable`` may hold a null, but have to be there. ``parsed`` is ``strict_json(text)``, computed once as its own column by the caller.
    """
    text = F.col(text) if isinstance(text, str) else text
    v = F.col(parsed) if isinstance(parsed, str) else parsed
    # The text holds exactly one JSON value here, so its first character tells its type
    # (cheaper than building the schema of the whole document).
    is_object = text.rlike(r"^[ \t\r\n]*\{")
    reason = F.when(F.regexp_replace(text, r"[ \t\r\n]", "") == "", F.lit("blank line"))
    reason = reason.when(v.isNull(), F.lit("not one strict JSON value"))
    reason = reason.when(~is_object, F.lit("not a JSON object"))
    for f in fields:
        member = _member(v, f.name)
        is_null, wrong = F.coalesce(F.is_variant_null(member), F.lit(True)), ~_kind_ok(member, f)
        if f.name in nullable:
            is_null, wrong = F.lit(False), wrong & ~is_null
        reason = reason.when(member.isNull() | is_null, F.lit(f"missing or null field {f.name}"))
        reason = reason.when(wrong, F.lit(f"field {f.name} is not {_describe(f)}"))
    return reason


def _describe(f: FieldSpec) -> str:
    if f.kind == "objects":
        return "an array of complete " + ", ".join(x.name for x in f.fields) + " objects"
    return "a string" if f.kind == "string" else "a 64-bit integer"


def decode_fields(parsed: Column | str, fields: tuple[FieldSpec, ...] = TEAM_FIELDS) -> dict[str, Column]:
    """Typed columns for each top-level field of ``parsed`` (``strict_json`` of the text).

    Use together with ``conformance_reason``: values of non-conforming lines are not meaningful.
    """
    v = F.col(parsed) if isinstance(parsed, str) else parsed
    return {f.name: F.try_variant_get(v, f"$.{f.name}", f.spark_type()) for f in fields}

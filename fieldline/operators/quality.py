"""Data-quality rules: each rule is a predicate and a message; rows are routed or the job fails.

A rule's predicate is a boolean column that is true for a good row; a null predicate
counts as a failure. ``first_error`` yields the message of the first failing rule, so one
projection routes every row, and both outputs can be written from one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``ok`` is true for rows that pass; ``message`` describes a failure."""

    name: str
    ok: Column
    message: str


class RuleViolation(RuntimeError):
    """Raised by fail-fast jobs when a row breaks a rule."""


def first_error(rules: Sequence[Rule], with_name: bool = False) -> Column:
    """Message (or rule name) of the first failing rule, null when every rule passes."""
    expr = None
    for rule in rules:
        value = F.lit(rule.name if with_name else rule.message)
        cond = ~F.coalesce(rule.ok, F.lit(False))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if expr is not None else F.lit(None).cast("string")


def annotate(df: DataFrame, rules: Sequence[Rule], error_col: str = "error", rule_col: str | None = None) -> DataFrame:
    """Add the first failing rule's message (and optionally its name); null for good rows."""
    cols = {error_col: first_error(rules)}
    if rule_col:
        cols[rule_col] = first_error(rules, with_name=True)
    return df.withColumns(cols)


def fail_fast(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep every row, but make evaluation fail on the first row that breaks a rule.

    The guard sits in a filter right where the rule's inputs are produced, so Catalyst
    cannot prune it; the error message is the rule's message.
    """
    for rule in rules:
        df = df.where(F.assert_true(F.coalesce(rule.ok, F.lit(False)), F.lit(rule.message)).isNull())
    return df

"""Searched CASE expressions: first matching rule wins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match_label(rules: Sequence[tuple[Column, str]], default: str | None) -> Column:
    """``CASE WHEN cond1 THEN label1 WHEN ... ELSE default END``.

    A condition that evaluates to NULL does not match and falls through to the next rule."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def code_to_label(c: Column, mapping: Mapping[object, str]) -> Column:
    """Map codes to labels; an unmapped code gives NULL."""
    expr = None
    for code, label in mapping.items():
        expr = F.when(c == F.lit(code), F.lit(label)) if expr is None else expr.when(c == F.lit(code), F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")

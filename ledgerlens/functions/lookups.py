"""Expressions built from small configuration tables.

Merchant aliases are read with a hard row bound: within it they become
literal expressions evaluated inside whole-stage codegen (no join, no
shuffle); beyond it the callers switch to a distributed join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.schemas import PAYMENT_WORDS

# Largest configuration table turned into a literal expression.
MAX_LITERAL_ROWS = 2000


def bounded_rows(df: DataFrame, limit: int = MAX_LITERAL_ROWS) -> list | None:
    """All rows of a configuration table, or None when it holds more than ``limit`` rows."""
    rows = df.take(limit + 1)
    return None if len(rows) > limit else rows


def is_payment(merchant: Column, upper: Column | None = None) -> Column:
    """A card payment: the merchant text holds one of the payment words, any case."""
    upper = F.upper(merchant) if upper is None else upper
    cond = None
    for word in PAYMENT_WORDS:
        c = F.instr(upper, word) > 0
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def alias_rules(aliases: DataFrame) -> list[tuple[str, str]] | None:
    """(upper-case pattern, canonical) in priority order, or None when too many to inline."""
    rows = bounded_rows(aliases.select("canonical", "patterns", "position"))
    if rows is None:
        return None
    rules = []
    for r in sorted(rows, key=lambda r: r.position):
        for pattern in r.patterns or []:
            if pattern:
                rules.append((pattern.upper(), r.canonical))
    return rules if len(rules) <= MAX_LITERAL_ROWS else None


def canonical_of(merchant: Column, rules: list[tuple[str, str]], upper: Column | None = None) -> Column:
    """Canonical name of the first rule whose pattern occurs in the merchant text (any case), else null.

    ``upper`` may pass an already upper-cased merchant column to avoid recomputing it per rule.
    """
    upper = F.upper(merchant) if upper is None else upper
    expr = None
    for pattern, canonical in rules:
        cond = F.instr(upper, pattern) > 0
        expr = F.when(cond, F.lit(canonical)) if expr is None else expr.when(cond, F.lit(canonical))
    return F.lit(None).cast("string") if expr is None else expr

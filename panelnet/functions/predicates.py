"""Row predicates built as Spark columns, so Catalyst can push them into scans.

* ``tests``: an AND of column-versus-literal comparisons.
* ``any_in_ranges``: an OR of closed ranges, one per column.
* ``all_bands``: an AND of band tests -- around a value (within a relative
  tolerance, ordered so the band is never empty), at least, or at most.
* ``code_band``: a numeric code within ``code +- width``, for category codes.

SQL null semantics hold throughout: a test on a null is not true.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPARISONS = {
    "==": operator.eq,
    "!=": operator.ne,
    ">=": operator.ge,
    "<=": operator.le,
    ">": operator.gt,
    "<": operator.lt,
}

AROUND, UPPER, LOWER = "around", "upper", "lower"


def tests(conditions) -> Column:
    """AND of ``(column, op, literal)`` tests; no tests is always true."""
    parts = []
    for column, op, literal in conditions:
        if op not in COMPARISONS:
            raise ValueError(f"unknown comparison {op!r}; use one of {sorted(COMPARISONS)}")
        parts.append(COMPARISONS[op](F.col(column), F.lit(literal)))
    if not parts:
        return F.lit(True)
    return reduce(lambda a, b: a & b, parts)


def any_in_ranges(ranges) -> Column:
    """OR over ``(column, lo, hi)`` of ``lo <= column <= hi``; a null lies in no range."""
    parts = [F.coalesce(F.col(c).between(lo, hi), F.lit(False)) for c, lo, hi in ranges]
    if not parts:
        return F.lit(False)
    return reduce(lambda a, b: a | b, parts)


def band(column: str, kind: str, value: float, rel_tol: float = 0.05) -> Column:
    x = F.col(column)
    if kind == AROUND:
        a, b = (1 - rel_tol) * value, (1 + rel_tol) * value
        return x.between(min(a, b), max(a, b))
    if kind == UPPER:
        return x >= F.lit(value)
    return x <= F.lit(value)


def all_bands(bands, rel_tol: float = 0.05) -> Column:
    """AND over ``(column, kind, value)`` band tests, nulls failing."""
    parts = [F.coalesce(band(c, k, v, rel_tol), F.lit(False)) for c, k, v in bands]
    if not parts:
        return F.lit(True)
    return reduce(lambda a, b: a & b, parts)


def code_band(column: str, code: float, width: float = 0.5) -> Column:
    return F.col(column).between(code - width, code + width)

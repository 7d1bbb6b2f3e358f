"""Column builders that turn codes and measures into labels.

Three shapes cover almost every tag: a code map (exact text match), a band
ladder (ordered thresholds on a measure) and first-match substring rules.
All of them compile to one native CASE WHEN expression, so tags stay inside
whole-stage code generation and many tags can share a single scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SAME = object()


def code_map(code: Column, mapping: Mapping[str, str], other: str | None) -> Column:
    """Decode ``code`` by exact text match; anything else, null included, is ``other``."""
    expr = None
    for key, label in mapping.items():
        cond = code == F.lit(key)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(other)
    return expr.otherwise(F.lit(other))


def codes_with_label(code: Column, mapping: Mapping[str, str], other: str | None, label: str) -> Column:
    """The predicate ``code_map(code, mapping, other) == label`` written on the raw code.

    A predicate on the raw column reaches the Parquet scan (and its row-group
    statistics), where one on the decoded label cannot.
    """
    codes = [key for key, value in mapping.items() if value == label]
    if label == other:
        known = [key for key, value in mapping.items() if value != label]
        matched = code.isNull() | ~code.isin(known)
        return matched if not codes else matched | code.isin(codes)
    if not codes:
        return F.lit(False)
    return code.isin(codes)


def upper_ladder(
    value: Column,
    steps: Sequence[tuple[float, object]],
    other: object = None,
    *,
    floor: float | None = None,
    inclusive: bool = True,
    if_null: object = _SAME,
) -> Column:
    """Label ``value`` by the first step whose upper bound it does not exceed.

    ``steps`` are (upper bound, label) pairs in ascending order; ``inclusive``
    says whether the bound belongs to its band.  With ``floor`` set, values
    below it fall through to ``other`` like values above the last bound.
    ``if_null`` gives null values their own label; by default they get ``other``.
    """
    expr = None if floor is None else F.when(value < F.lit(floor), F.lit(other))
    for bound, label in steps:
        cond = value <= F.lit(bound) if inclusive else value < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.otherwise(F.lit(other))
    if if_null is not _SAME:
        expr = F.when(value.isNull(), F.lit(if_null)).otherwise(expr)
    return expr


def lower_ladder(
    value: Column,
    steps: Sequence[tuple[float, object]],
    other: object = None,
    *,
    if_null: object = _SAME,
) -> Column:
    """Label ``value`` by the first step whose inclusive lower bound it reaches.

    ``steps`` are (lower bound, label) pairs in descending order.
    """
    expr = None
    for bound, label in steps:
        cond = value >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.otherwise(F.lit(other))
    if if_null is not _SAME:
        expr = F.when(value.isNull(), F.lit(if_null)).otherwise(expr)
    return expr


def first_match(text: Column, rules: Iterable[tuple[str, Sequence[Sequence[str]]]]) -> Column:
    """Label ``text`` by the first rule with an alternative whose substrings all occur.

    Matching is case-sensitive; text that matches no rule, and null, gives null.
    """
    expr = None
    for label, alternatives in rules:
        cond = None
        for needles in alternatives:
            part = None
            for needle in needles:
                c = text.contains(needle)
                part = c if part is None else part & c
            cond = part if cond is None else cond | part
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr

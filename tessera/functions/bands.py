"""Ordered threshold ladders and code recoding, built as CASE expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(c: Column, ladder: Sequence[tuple[object, object]], default: object, inclusive_lower: bool = True) -> Column:
    """First matching rung wins: ``c >= bound`` (or ``c > bound``) gives its label.

    A NULL value matches no rung and falls to ``default``, as a CASE WHEN chain does.
    """
    expr = None
    for bound, label in ladder:
        test = c >= F.lit(bound) if inclusive_lower else c > F.lit(bound)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def band_upper(c: Column, ladder: Sequence[tuple[object, object]], default: object) -> Column:
    """First rung with ``c <= bound`` wins (upper bounds included)."""
    expr = None
    for bound, label in ladder:
        test = c <= F.lit(bound)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def recode(c: Column, mapping: dict, default: object) -> Column:
    """Look a code up in a literal map, falling back to ``default`` for unknown codes and NULL."""
    table = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(table, c), F.lit(default))

"""Null-safe row matching.

Warehouse keys may be NULL, and a NULL key must find its NULL twin: the
comparisons below use ``<=>`` so that Catalyst still plans them as equi-joins
(sort-merge or broadcast hash), never as nested loops.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _prefixed(df: DataFrame, cols, prefix: str) -> tuple[DataFrame, list[str]]:
    names = [f"{prefix}{c}" for c in cols]
    return df.select(*[F.col(c).alias(n) for c, n in zip(cols, names)]), names


def null_safe_semi(left: DataFrame, right: DataFrame, cols, right_cols=None) -> DataFrame:
    """Rows of ``left`` whose ``cols`` equal, NULL-safely, some row of ``right``."""
    r, names = _prefixed(right, list(right_cols or cols), "__r_")
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[n]) for c, n in zip(cols, names)])
    return left.join(r, cond, "left_semi")


def null_safe_anti(left: DataFrame, right: DataFrame, cols, right_cols=None) -> DataFrame:
    """Rows of ``left`` whose ``cols`` equal, NULL-safely, no row of ``right``."""
    r, names = _prefixed(right, list(right_cols or cols), "__r_")
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[n]) for c, n in zip(cols, names)])
    return left.join(r, cond, "left_anti")


def null_safe_left(left: DataFrame, right: DataFrame, cols, how: str = "left") -> DataFrame:
    """Join on ``cols`` NULL-safely, keeping ``left``'s copy of the key columns."""
    extra = [c for c in right.columns if c not in cols]
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in cols], *extra)
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"__r_{c}"]) for c in cols])
    return left.join(r, cond, how).drop(*[f"__r_{c}" for c in cols])


def nulls_last(col: Column) -> Column:
    """An ordering key that sorts NULL after every value when compared ascending."""
    return F.struct(col.isNull().alias("n"), col.alias("v"))

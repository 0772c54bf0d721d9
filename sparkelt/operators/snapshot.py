"""Operators that move staging rows to bronze.

Bronze holds one load day of each staging table, de-duplicated.  All of it is
expressed as relational operators Catalyst can optimize: the latest day is an
uncorrelated scalar subquery, de-duplication a hash aggregate (partially
aggregated before the shuffle, so repeated rows collapse map-side), and the
deletes of the warehouse are filters that keep every row whose predicate is not
TRUE.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkelt.functions.timefns import load_date, ts_lit


def keep_unless(df: DataFrame, predicate: Column) -> DataFrame:
    """The survivors of ``DELETE WHERE predicate``: rows where it is FALSE or NULL."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def load_day(df: DataFrame, ts_col: str = "loaded_at") -> Column:
    """The day of each row's load: the partition column where the table is stored by day, so that Spark skips other days."""
    return F.col("load_day") if "load_day" in df.columns else load_date(F.col(ts_col))


def max_load_date(df: DataFrame, ts_col: str = "loaded_at") -> Column:
    """``SELECT MAX(DATE(loaded_at))`` as a scalar subquery (NULL on empty input)."""
    return df.select(F.max(load_day(df, ts_col))).scalar()


def latest_batch(df: DataFrame, ts_col: str = "loaded_at") -> DataFrame:
    """Every row of the table's latest load day, all loads of that day included."""
    return df.where(load_day(df, ts_col) == max_load_date(df, ts_col))


def dedupe_latest(df: DataFrame, cols, ts_col: str = "loaded_at") -> DataFrame:
    """One row per distinct combination of ``cols`` (NULLs equal), with the latest load time."""
    return df.groupBy(*cols).agg(F.max(ts_col).alias(ts_col))


def purge_retention(df: DataFrame, cutoff: dt.datetime, ts_col: str = "loaded_at") -> DataFrame:
    """Drop rows loaded before ``cutoff``; the cutoff itself and NULL times are kept."""
    return df.where(F.col(ts_col).isNull() | (F.col(ts_col) >= ts_lit(cutoff)))


def purge_stale(bronze: DataFrame, staging: DataFrame, ts_col: str = "loaded_at") -> DataFrame:
    """Drop bronze rows whose load day is not staging's latest; empty staging drops nothing."""
    return keep_unless(bronze, load_date(F.col(ts_col)) != max_load_date(staging, ts_col))


def refresh_bronze(stage: DataFrame, cols, previous: DataFrame | None = None) -> DataFrame:
    """Bronze as staging's latest load day, de-duplicated on ``cols``.

    If staging has no load at all, the previous bronze (if any) is kept.
    """
    fresh = dedupe_latest(latest_batch(stage), cols)
    return fresh if previous is None else keep_if_empty(fresh, stage, previous)


def keep_if_empty(fresh: DataFrame, stage: DataFrame, previous: DataFrame) -> DataFrame:
    """``fresh``, or the previous bronze if staging has no load."""
    return fresh.unionByName(previous.select(*fresh.columns).where(max_load_date(stage).isNull()))


def _parent_key_stats(parent: DataFrame, key: str) -> tuple[int, bool]:
    row = parent.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.max(F.col(key).isNull()), F.lit(False)).alias("has_null"),
    ).first()
    return row["n"], row["has_null"]


def _flag_known(child: DataFrame, parent: DataFrame, key: str, parent_key: str) -> DataFrame:
    """``child`` with ``__known``: whether its key is among the parent's non-NULL keys.

    One left join against the distinct parent keys reads the child once; the
    distinct key set is small next to the child and is broadcast by adaptive
    execution when its measured size allows.
    """
    keys = (parent.select(F.col(parent_key).alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
            .withColumn("__known", F.lit(True)))
    return child.join(keys, child[key] == keys["__pk"], "left").drop("__pk")


def purge_orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """``DELETE FROM child WHERE key NOT IN (SELECT key FROM parent)``.

    Under SQL's three-valued logic a NULL child key survives, a NULL among the
    parent keys deletes nothing, and an empty parent deletes every row.  The
    membership test is an equi-join on non-NULL keys, which Catalyst plans as a
    hash or sort-merge join, unlike the null-aware anti join it would pick
    for ``NOT IN`` (a broadcast nested loop once it sits under an ``OR``).
    """
    parent_key = parent_key or key
    n, has_null = _parent_key_stats(parent.select(F.col(parent_key).alias(key)), key)
    if n == 0:
        return child.limit(0)
    if has_null:
        return child
    flagged = _flag_known(child, parent, key, parent_key)
    return flagged.where(F.col(key).isNull() | F.col("__known").isNotNull()).drop("__known")


def orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """The rows :func:`purge_orphans` deletes."""
    parent_key = parent_key or key
    n, has_null = _parent_key_stats(parent.select(F.col(parent_key).alias(key)), key)
    if n == 0:
        return child
    if has_null:
        return child.limit(0)
    flagged = _flag_known(child, parent, key, parent_key)
    return flagged.where(F.col(key).isNotNull() & F.col("__known").isNull()).drop("__known")


def new_rows(incoming: DataFrame, existing: DataFrame, cols, extra=None) -> DataFrame:
    """Correlated ``NOT EXISTS`` with ``=`` on every column: a NULL never matches.

    ``extra`` builds one more condition from the incoming and the (renamed)
    existing frame, e.g. a comparison of load times.
    """
    renamed = existing.select(*[F.col(c).alias(f"__e_{c}") for c in existing.columns])
    conds = [incoming[c] == renamed[f"__e_{c}"] for c in cols]
    if extra is not None:
        conds.append(extra(incoming, renamed))
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return incoming.join(renamed, cond, "left_anti")

"""Change capture: what a merge must apply to bring a target up to a source.

Two forms are used.  The whole-row form diffs two snapshots as multisets and
emits one ``INSERT`` or ``DELETE`` per surplus copy; a changed row appears as a
``DELETE`` of the old row and an ``INSERT`` of the new one.  The keyed form
compares a source with the *current* rows of a slowly changing dimension on
its match columns only, so unchanged rows emit nothing, a rerun emits nothing
and each key yields at most one change.

The whole-row form is one aggregation and the keyed form one full outer join
against a source reduced to one row per key: rows are never paired up within
a key, and a hot key is collapsed by partial aggregation before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkelt.functions.matching import nulls_last

INSERT = "INSERT"
DELETE = "DELETE"


def diff_multisets(before: DataFrame, after: DataFrame, cols) -> DataFrame:
    """Whole-row multiset difference, NULLs equal: applying the result to ``before`` gives ``after``."""
    signed = before.select(*cols, F.lit(-1).alias("__s")).unionByName(after.select(*cols, F.lit(1).alias("__s")))
    return explode_signed(signed.groupBy(*cols).agg(F.sum("__s").alias("__net")), cols)


def explode_signed(netted: DataFrame, cols, net_col: str = "__net") -> DataFrame:
    """Turn ``(row, net)`` into ``|net|`` copies of the row tagged INSERT (net > 0) or DELETE."""
    return (
        netted.where(F.col(net_col) != 0)
        .select(
            F.when(F.col(net_col) > 0, F.lit(INSERT)).otherwise(F.lit(DELETE)).alias("action"),
            *cols,
            F.explode(F.sequence(F.lit(1), F.abs(F.col(net_col)).cast("int"))).alias("__copy"),
        )
        .drop("__copy")
    )


def net_changes(snapshots: DataFrame, cols, step_col: str) -> DataFrame:
    """The day-to-day change log of a sequence of snapshots, netted per row.

    ``snapshots`` holds rows tagged with the snapshot they belong to in
    ``step_col`` (any orderable value); each snapshot counts as a set of
    distinct rows.  A row is logged with +1 whenever it appears and -1 whenever
    it vanishes between consecutive snapshots.  These signs alternate, so their
    sum is the row's presence in the last snapshot less that in the first, and
    one partially aggregated pass finds it without building the log.
    """
    first, last = (snapshots.select(edge(step_col)).scalar() for edge in (F.min, F.max))
    flagged = snapshots.select(*cols, (F.col(step_col) == first).cast("bigint").alias("__first"),
                               (F.col(step_col) == last).cast("bigint").alias("__last"))
    return flagged.groupBy(*cols).agg((F.max("__last") - F.max("__first")).alias("net")).where(F.col("net") != 0)


def current_rows(scd: DataFrame) -> DataFrame:
    return scd.where(F.col("current_flag_status") == "True")


def representative(df: DataFrame, keys, value_cols, latest_col: str | None = None) -> DataFrame:
    """One row per key: the row of the latest ``latest_col``, then the smallest values.

    Values compare in code-point order with NULL last.  This is one partial
    aggregate, so a key holding many rows is reduced before any shuffle.
    """
    order = []
    if latest_col is not None:
        order.append((-F.unix_micros(F.col(latest_col).cast("timestamp"))).alias("__t"))
    order += [nulls_last(F.col(c)).alias(f"__o{i}") for i, c in enumerate(value_cols)]
    payload = F.struct(*order, *[F.col(c).alias(f"__v{i}") for i, c in enumerate(value_cols)])
    best = df.groupBy(*keys).agg(F.min(payload).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.__v{i}").alias(c) for i, c in enumerate(value_cols)])


def keyed_diff(keyed: DataFrame, current: DataFrame, match_cols, value_cols) -> DataFrame:
    """``INSERT`` for keys only in ``keyed``, ``DELETE`` for rows of ``current`` whose key it lacks.

    One NULL-safe full outer join on the match columns, read by a single
    projection, finds both, so each side is shuffled once.  Both inputs carry
    the match columns and ``value_cols``; an insert takes its values from
    ``keyed`` and a delete from ``current``.
    """
    match_cols = list(match_cols)
    cols = [*match_cols, *value_cols]
    k = keyed.select(*[F.col(c).alias(f"__k_{c}") for c in cols], F.lit(True).alias("__in_keyed"))
    c = current.select(*[F.col(v).alias(f"__c_{v}") for v in cols], F.lit(True).alias("__in_current"))
    cond = reduce(lambda a, b: a & b, [k[f"__k_{m}"].eqNullSafe(c[f"__c_{m}"]) for m in match_cols])
    is_insert = F.col("__in_current").isNull()
    action = F.when(is_insert, F.lit(INSERT)).when(F.col("__in_keyed").isNull(), F.lit(DELETE))
    return (
        k.join(c, cond, "full_outer")
        .select(action.alias("action"),
                *[F.when(is_insert, F.col(f"__k_{v}")).otherwise(F.col(f"__c_{v}")).alias(v) for v in cols])
        .where(F.col("action").isNotNull())
    )


def capture_keyed_changes(source: DataFrame, scd: DataFrame, match_cols, value_cols,
                          latest_col: str | None = "loaded_at") -> DataFrame:
    """Changes that bring the current rows of ``scd`` to the key set of ``source``.

    ``INSERT`` once per source key no current row has, with the values of that
    key's representative source row; ``DELETE`` once per current row whose key
    is absent from the source, with that row's values.  Keys present on both
    sides emit nothing, even when other values differ.
    """
    match_cols = list(match_cols)
    value_cols = [c for c in value_cols if c not in match_cols]
    keyed = representative(source, match_cols, value_cols, latest_col) if value_cols else \
        source.select(*match_cols).distinct()
    return keyed_diff(keyed, current_rows(scd), match_cols, value_cols)

"""The bronze and silver procedures run literally, quirks included.

The warehouse's intended refresh (the ``bronze`` and ``silver`` plans) differs
from a literal reading of its procedures in a few places.  These jobs run the
literal reading so that every departure can be measured:

* bronze inserts the latest staging day's groups whose rows have no ``=``
  match in bronze *before* grouping, so NULLs never match and a rerun after two
  loads in one day inserts the earlier copy too; the sales check compares
  bronze's load time with itself, so yesterday's copy of an unchanged sale
  blocks today's insert and is then deleted as stale;
* the sales delete is ``date <> latest OR customer_id NOT IN (...)`` under
  three-valued logic;
* silver consumes whole-row change streams (a reload changes ``loaded_at``, so
  an unchanged row arrives as a delete plus an insert); the product merge
  compares the target's price with itself; the fact merge joins the stream to
  current dimensions (dropping unmatched rows) and stamps the unconverted UTC
  clock while dimensions use local time;
* a merge that would update one target row twice fails, leaving its table
  unchanged and stopping the procedure.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.functions.timefns import load_date, open_end, ts_lit
from sparkelt.operators.changes import DELETE, INSERT, diff_multisets
from sparkelt.operators.scd import FALSE, TRUE, assign_surrogate_keys, max_key
from sparkelt.operators.snapshot import dedupe_latest, keep_unless, latest_batch, max_load_date, new_rows, purge_stale
from sparkelt.plans.common import Job
from sparkelt.sources.staging import StagingTable
from sparkelt.tables import CUSTOMERS, DIMENSIONS, PRODUCTS, SALES, SALES_LOOKUPS, SALES_SCD_COLUMNS, TableSpec


class MergeConflict(RuntimeError):
    """A literal merge would update one target row more than once."""


# ---------------------------------------------------------------- bronze


def _and(conds) -> Column:
    return reduce(lambda a, b: a & b, conds)


def _same_load_time(new: DataFrame, old: DataFrame) -> Column:
    return new["loaded_at"] == old["__e_loaded_at"]


def _bronze_time_is_set(new: DataFrame, old: DataFrame) -> Column:
    # The sales check compares bronze's load time with itself: true unless it is NULL.
    return old["__e_loaded_at"].isNotNull()


def literal_bronze_insert(stage: DataFrame, bronze: DataFrame, cols, self_compare_time: bool) -> DataFrame:
    """``INSERT INTO bronze SELECT cols, MAX(loaded_at) ... WHERE latest day AND NOT EXISTS (=) GROUP BY``."""
    latest = latest_batch(stage).select(*cols, "loaded_at")
    fresh = new_rows(latest, bronze.select(*cols, "loaded_at"), cols,
                     _bronze_time_is_set if self_compare_time else _same_load_time)
    return bronze.select(*cols, "loaded_at").unionByName(dedupe_latest(fresh, cols))


def not_in(child_key: Column, parent: DataFrame, key: str) -> tuple[Column, DataFrame | None]:
    """``child_key NOT IN (SELECT key FROM parent)`` under three-valued logic.

    Returns the predicate and a table of distinct parent keys to left-join on
    ``__matched`` (or None when the answer does not depend on the row).
    """
    row = parent.agg(F.count(F.lit(1)).alias("n"), F.max(F.col(key).isNull()).alias("has_null")).first()
    if row["n"] == 0:
        return F.lit(True), None
    keys = parent.where(F.col(key).isNotNull()).select(F.col(key).alias("__k")).distinct().withColumn(
        "__matched", F.lit(True))
    unknown = F.lit(None).cast("boolean")
    pred = (F.when(child_key.isNull(), unknown)
            .when(F.col("__matched"), F.lit(False))
            .when(F.lit(bool(row["has_null"])), unknown)
            .otherwise(F.lit(True)))
    return pred, keys


def literal_sales_delete(bronze: DataFrame, stage: DataFrame, customers: DataFrame) -> DataFrame:
    """``DELETE ... WHERE DATE(loaded_at) <> latest OR customer_id NOT IN (customers)``."""
    pred, keys = not_in(F.col("customer_id"), customers, "customer_id")
    rows = bronze if keys is None else bronze.join(keys, bronze["customer_id"] == keys["__k"], "left")
    stale = load_date(F.col("loaded_at")) != max_load_date(stage)
    return keep_unless(rows, stale | pred).select(*SALES.names, "loaded_at")


def replay_bronze_literally(spark: SparkSession, job: Job, customer_stage: DataFrame, sales_stage: DataFrame
                            ) -> DataFrame:
    """Bronze of customers and sales after the literal procedure ran once per load day.

    The procedure looks only at staging's latest load day, so staging is stored by load day and each run opens one day.
    """
    def latest(loads: StagingTable, given: DataFrame, day: dt.date) -> DataFrame:
        loaded = [d for d in dates[loads.spec.entity] if d <= day]
        return loads.read_day(max(loaded)) if loaded else given.limit(0)

    customer_loads, sales_loads = job.by_day(CUSTOMERS, customer_stage), job.by_day(SALES, sales_stage)
    dates = {loads.spec.entity: loads.dates() for loads in (customer_loads, sales_loads)}
    days = sorted(set().union(*dates.values()))
    customers = spark.createDataFrame([], customer_stage.select(*CUSTOMERS.names, "loaded_at").schema)
    sales = spark.createDataFrame([], sales_stage.select(*SALES.names, "loaded_at").schema)
    for day in days:
        day_job = Job(spark, job.tables_dir, dt.datetime.combine(day, dt.time(14)), warehouse=job.warehouse)
        c_stage, s_stage = latest(customer_loads, customer_stage, day), latest(sales_loads, sales_stage, day)
        customers = literal_bronze_insert(c_stage, customers, CUSTOMERS.names, self_compare_time=False)
        customers = purge_stale(customers, c_stage)
        customers = day_job.write(customers, "bronze_as_written", CUSTOMERS.bronze_table)
        sales = literal_bronze_insert(s_stage, sales, SALES.names, self_compare_time=True)
        sales = day_job.write(literal_sales_delete(sales, s_stage, customers), "bronze_as_written",
                              SALES.bronze_table)
    return sales


def replay_bronze_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales bronze after replaying the literal bronze procedure over every staging day."""
    job = Job(spark, tables_dir)
    return replay_bronze_literally(spark, job, job.table(CUSTOMERS.stage_table), job.table(SALES.stage_table))


# ---------------------------------------------------------------- silver


def whole_row_stream(before: DataFrame, after: DataFrame, cols) -> DataFrame:
    """A table stream between two bronze snapshots: whole rows, load time included."""
    return diff_multisets(before.select(*cols, "loaded_at"), after.select(*cols, "loaded_at"), [*cols, "loaded_at"])


def literal_merge(target: DataFrame, source: DataFrame, on: Column, insert_cols, now: dt.datetime,
                  order_cols) -> DataFrame:
    """The three-clause MERGE with plain ``=`` matching; raises :class:`MergeConflict`.

    ``on`` compares ``target`` columns (prefixed ``t.``) with ``source``
    columns (prefixed ``s.``).
    """
    t = target.alias("t")
    s = source.alias("s")
    pairs = t.join(s, on, "inner").select(
        F.col("t.surrogate_key").alias("surrogate_key"),
        F.when(F.col("s.action") == DELETE, F.lit("close"))
        .when((F.col("t.current_flag_status") == FALSE) & (F.col("s.action") == INSERT), F.lit("reopen"))
        .alias("__op"),
    ).where(F.col("__op").isNotNull())
    per_row = pairs.groupBy("surrogate_key").agg(F.count(F.lit(1)).alias("__n"), F.first("__op").alias("__op"))
    if per_row.where(F.col("__n") > 1).limit(1).count() > 0:
        raise MergeConflict("a target row would be updated more than once")
    now_col = ts_lit(now)
    op = F.col("__op")
    business = [c for c in target.columns if c not in ("surrogate_key", "start_time", "end_time",
                                                         "current_flag_status")]
    updated = target.join(per_row.select("surrogate_key", "__op"), "surrogate_key", "left").select(
        "surrogate_key", *business,
        F.when(op == "reopen", now_col).otherwise(F.col("start_time")).alias("start_time"),
        F.when(op == "close", now_col).when(op == "reopen", open_end()).otherwise(F.col("end_time")).alias(
            "end_time"),
        F.when(op == "close", F.lit(FALSE)).when(op == "reopen", F.lit(TRUE)).otherwise(
            F.col("current_flag_status")).alias("current_flag_status"),
    )
    unmatched = s.where(F.col("s.action") == INSERT).join(t, on, "left_anti").select(
        *[F.col(f"s.{c}").alias(c) for c in insert_cols])
    added = assign_surrogate_keys(unmatched, order_cols, max_key(target)).select(
        "surrogate_key", *insert_cols, now_col.alias("start_time"), open_end().alias("end_time"),
        F.lit(TRUE).alias("current_flag_status"))
    return updated.unionByName(added, allowMissingColumns=True).select(*target.columns)


def _dimension_on(spec: TableSpec) -> Column:
    if spec is PRODUCTS:
        # The product condition compares the target's price with itself.
        return (F.col("t.product_id") == F.col("s.product_id")) & F.col("t.price").isNotNull()
    return _and([F.col(f"t.{c}") == F.col(f"s.{c}") for c in spec.match_cols])


def refresh_silver_literally(job: Job, before: dict[str, DataFrame], after: dict[str, DataFrame],
                             silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Run the literal silver procedure; stops at the first merge that conflicts."""
    local, utc = job.clock.local, job.clock.utc
    out = dict(silver)
    try:
        for spec in DIMENSIONS:
            stream = whole_row_stream(before[spec.entity], after[spec.entity], spec.names)
            merged = literal_merge(silver[spec.entity].select(*spec.scd_columns), stream, _dimension_on(spec),
                                   spec.names, local, spec.names)
            out[spec.entity] = job.write(merged, "silver_as_written", spec.scd_table)
        stream = whole_row_stream(before[SALES.entity], after[SALES.entity], SALES.names)
        source = stream
        for id_col, spec, key in SALES_LOOKUPS:
            dim = out[spec.entity].where(F.col("current_flag_status") == TRUE).select(
                F.col(spec.id_col).alias("__id"), F.col("surrogate_key").alias(key))
            source = source.join(dim, source[id_col] == dim["__id"]).drop("__id")
        source = source.select("action", "transaction_id", "product_surrogate_key", "customer_surrogate_key",
                               "store_surrogate_key", "t_date", "quantity")
        merged = literal_merge(silver[SALES.entity].select(*SALES_SCD_COLUMNS), source,
                               F.col("t.transaction_id") == F.col("s.transaction_id"),
                               SALES_SCD_COLUMNS[1:7], utc, ["transaction_id"])
        out[SALES.entity] = job.write(merged, "silver_as_written", SALES.scd_table)
    except MergeConflict:
        pass
    return out


def refresh_silver_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales fact after the literal silver procedure on the latest staging day.

    The streams hold what changed in bronze since the previous load day, the
    last one silver consumed.
    """
    job = Job(spark, tables_dir)
    before, after = {}, {}
    for spec in (*DIMENSIONS, SALES):
        stage = job.table(spec.stage_table).withColumn("__d", load_date(F.col("loaded_at")))
        latest = stage.select(F.max("__d")).scalar()
        previous = stage.where(F.col("__d") < latest).select(F.max("__d")).scalar()
        after[spec.entity] = dedupe_latest(stage.where(F.col("__d") == latest), spec.names)
        before[spec.entity] = dedupe_latest(stage.where(F.col("__d") == previous), spec.names)
    silver = {spec.entity: job.table(spec.scd_table) for spec in (*DIMENSIONS, SALES)}
    return refresh_silver_literally(job, before, after, silver)[SALES.entity]

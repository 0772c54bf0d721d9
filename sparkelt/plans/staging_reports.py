"""Jobs that inspect and maintain the staging history.

Staging keeps every load of every export for a week.  These jobs answer
operational questions about it (what was loaded when, what repeats, what is
late or missing) and apply its retention.  All of them are aggregations keyed
by load day or by record, so their shuffles carry partial aggregates, not
raw rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkelt.functions.timefns import load_date, retention_cutoff
from sparkelt.operators.changes import explode_signed, net_changes
from sparkelt.operators.snapshot import dedupe_latest, latest_batch, purge_retention
from sparkelt.plans.common import Job
from sparkelt.tables import CALENDAR, SALES, STAGED


def _union_all(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def latest_staging_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales staging row of the latest load day, repeats included."""
    return latest_batch(Job(spark, tables_dir).table(SALES.stage_table))


def dedupe_staging_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct sales record over all staging, with its latest load time."""
    return dedupe_latest(Job(spark, tables_dir).table(SALES.stage_table), SALES.names)


def purge_staging_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales staging without rows loaded before today minus seven days, rewritten."""
    job = Job(spark, tables_dir)
    kept = purge_retention(job.table(SALES.stage_table), retention_cutoff(job.clock.today))
    return job.write(kept, "staging", SALES.stage_table)


def latest_load_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staging table's latest load date, its number of loads and rows that day."""
    job = Job(spark, tables_dir)
    frames = []
    for spec in STAGED:
        per_day = (
            job.table(spec.stage_table)
            .where(F.col("loaded_at").isNotNull())
            .groupBy(load_date(F.col("loaded_at")).alias("d"))
            .agg(F.countDistinct("loaded_at").alias("loads"), F.count(F.lit(1)).alias("rows"))
        )
        latest = per_day.agg(F.max_by(F.struct("d", "loads", "rows"), "d").alias("m"))
        frames.append(
            latest.select(
                F.lit(spec.stage_table).alias("table_name"),
                F.col("m.d").alias("latest_load_date"),
                F.coalesce(F.col("m.loads"), F.lit(0)).cast("bigint").alias("load_count"),
                F.coalesce(F.col("m.rows"), F.lit(0)).cast("bigint").alias("row_count"),
            )
        )
    return _union_all(frames)


def missing_load_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between a staging table's first and last load day without a load."""
    job = Job(spark, tables_dir)
    frames = []
    for spec in STAGED:
        days = (
            job.table(spec.stage_table)
            .where(F.col("loaded_at").isNotNull())
            .select(load_date(F.col("loaded_at")).alias("d"))
            .distinct()
        )
        span = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
        calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("d"))
        tagged = calendar.join(days.withColumn("loaded", F.lit(True)), "d", "left")
        # One row per calendar day of the table's span, so this window is small.
        w = Window.orderBy("d").rowsBetween(1, Window.unboundedFollowing)
        nxt = tagged.withColumn("next_load_date", F.min(F.when(F.col("loaded"), F.col("d"))).over(w))
        frames.append(
            nxt.where(F.col("loaded").isNull()).select(
                F.lit(spec.stage_table).alias("table_name"),
                F.col("d").alias("missing_date"),
                "next_load_date",
            )
        )
    return _union_all(frames)


def staging_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staging table and load day: rows, loads, exact repeats, NULL, distinct and conflicting ids."""
    job = Job(spark, tables_dir)
    frames = []
    for spec in STAGED:
        t = job.table(spec.stage_table).withColumn("load_date", load_date(F.col("loaded_at")))
        records = t.groupBy("load_date", *spec.names).agg(F.count(F.lit(1)).alias("copies"))
        per_id = records.groupBy("load_date", spec.id_col).agg(
            F.count(F.lit(1)).alias("variants"), F.sum("copies").alias("copies")
        )
        stats = per_id.groupBy("load_date").agg(
            F.sum("copies").alias("row_count"),
            F.sum("variants").alias("distinct_rows"),
            F.coalesce(F.sum(F.when(F.col(spec.id_col).isNull(), F.col("copies"))), F.lit(0)).alias("null_ids"),
            F.count(F.col(spec.id_col)).alias("distinct_ids"),
            F.count(F.when(F.col(spec.id_col).isNotNull() & (F.col("variants") > 1), F.lit(1))).alias(
                "conflicting_ids"),
        )
        loads = t.groupBy("load_date").agg(F.countDistinct("loaded_at").alias("load_count"))
        frames.append(
            stats.join(loads, stats["load_date"].eqNullSafe(loads["load_date"])).select(
                F.lit(spec.stage_table).alias("table_name"),
                stats["load_date"],
                F.col("row_count").cast("bigint"),
                F.col("load_count").cast("bigint"),
                (F.col("row_count") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
                F.col("null_ids").cast("bigint"),
                F.col("distinct_ids").cast("bigint"),
                F.col("conflicting_ids").cast("bigint"),
            )
        )
    return _union_all(frames)


def late_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales whose first staging load came more than a day after their sale date.

    Sales first seen in the table's earliest load are not late: the history
    begins there.
    """
    job = Job(spark, tables_dir)
    sales = job.table(SALES.stage_table).where(F.col("transaction_id").isNotNull())
    first = sales.groupBy("transaction_id").agg(
        F.min(F.struct(load_date(F.col("loaded_at")).alias("d"), F.col("t_date").isNull().alias("n"),
                       F.col("t_date").alias("t"))).alias("f")
    )
    earliest = job.table(SALES.stage_table).select(F.min(load_date(F.col("loaded_at")))).scalar()
    out = first.select(
        "transaction_id",
        F.col("f.t").alias("t_date"),
        F.col("f.d").alias("first_load_date"),
        F.datediff(F.col("f.d"), F.col("f.t")).alias("days_late"),
    )
    return out.where((F.col("first_load_date") != earliest) & (F.col("days_late") > 1))


def diff_staging_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales staging of the latest load day against the day before, as whole rows with multiplicity."""
    stage = Job(spark, tables_dir).table(SALES.stage_table).withColumn("__d", load_date(F.col("loaded_at")))
    latest = stage.select(F.max("__d")).scalar()
    previous = stage.where(F.col("__d") < latest).select(F.max("__d")).scalar()
    both = stage.where((F.col("__d") == latest) | (F.col("__d") == previous))
    netted = both.groupBy(*SALES.names).agg(
        F.sum(F.when(F.col("__d") == latest, 1).otherwise(-1)).alias("__net")
    )
    return explode_signed(netted, SALES.names)


def net_sales_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net the day-to-day sales change log since the earliest load day."""
    stage = Job(spark, tables_dir).table(SALES.stage_table).where(F.col("loaded_at").isNotNull())
    days = stage.withColumn("__d", load_date(F.col("loaded_at")))
    return net_changes(days, SALES.names, "__d")


def validate_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, repeated and NULL dates, and ids that do not spell their date, in the latest calendar load."""
    cal = latest_batch(Job(spark, tables_dir).table(CALENDAR.stage_table)).select("id", "date")
    dated = cal.where(F.col("date").isNotNull())
    counts = dated.groupBy("date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(~F.col("id").eqNullSafe(F.date_format("date", "yyMMdd").cast("decimal(6,0)")),
                       F.lit(1))).alias("bad_ids"),
    )
    span = dated.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    every_day = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    missing = every_day.join(counts, "date", "left_anti").select(
        F.lit("missing").alias("issue"), "date", F.lit(0).cast("bigint").alias("occurrences"))
    repeated = counts.where(F.col("n") > 1).select(
        F.lit("repeated").alias("issue"), "date", F.col("n").cast("bigint").alias("occurrences"))
    mismatched = counts.where(F.col("bad_ids") > 0).select(
        F.lit("id_mismatch").alias("issue"), "date", F.col("bad_ids").cast("bigint").alias("occurrences"))
    null_dates = (
        cal.where(F.col("date").isNull())
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 0)
        .select(F.lit("null_date").alias("issue"), F.lit(None).cast("date").alias("date"),
                F.col("n").cast("bigint").alias("occurrences"))
    )
    return _union_all([missing, repeated, mismatched, null_dates])


def approx_distinct_keys_per_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct ids per staging table and load day (within 5%)."""
    job = Job(spark, tables_dir)
    frames = []
    for spec in STAGED:
        frames.append(
            job.table(spec.stage_table)
            .where(F.col("loaded_at").isNotNull())
            .groupBy(load_date(F.col("loaded_at")).alias("load_date"))
            .agg(F.approx_count_distinct(spec.id_col, rsd=0.01).cast("double").alias("approx_ids"))
            .select(F.lit(spec.stage_table).alias("table_name"), "load_date", "approx_ids")
        )
    return _union_all(frames)


HOT_SHARE = 0.01


def hot_values(df: DataFrame, cols, min_share: float = HOT_SHARE) -> DataFrame:
    """Values of ``cols`` holding at least ``min_share`` of all rows, with their exact share.

    A frequent-items pass (one aggregate of bounded summaries) yields a small
    superset of candidates; a second pass counts only those exactly.  No shuffle
    carries one row per distinct value, and the candidate set is bounded by
    ``1 / support`` per column, so broadcasting it is safe.
    """
    spark = df.sparkSession
    support = min_share / 2
    found = df.stat.freqItems(list(cols), support=support).first()
    candidates = [
        (c, v) for c in cols for v in (found[f"{c}_freqItems"] or []) if v is not None
    ]
    total = df.select(F.count(F.lit(1))).scalar()
    cand = spark.createDataFrame(candidates, "column_name string, value string")
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("p")).select("p.*")
    counted = pairs.join(F.broadcast(cand), ["column_name", "value"], "left_semi").groupBy(
        "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return counted.select("column_name", "value", (F.col("n") / total).cast("double").alias("share")).where(
        F.col("share") >= min_share)


def approx_hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter customer, product and store ids of sales staging, with their share of rows."""
    return hot_values(Job(spark, tables_dir).table(SALES.stage_table), ["customer_id", "product_id", "store_id"])


# The same results stated in SQL (DuckDB) over the input tables; the tests compare the jobs with them.

SALES_COLS_SQL = "transaction_id, product_id, customer_id, store_id, t_date, quantity"

LATEST_STAGING_BATCH_SQL = """
SELECT * FROM sales_stage
WHERE CAST(loaded_at AS DATE) = (SELECT MAX(CAST(loaded_at AS DATE)) FROM sales_stage)
"""

DEDUPE_STAGING_SALES_SQL = f"""
SELECT {SALES_COLS_SQL}, MAX(loaded_at) AS loaded_at FROM sales_stage GROUP BY {SALES_COLS_SQL}
"""

PURGE_STAGING_RETENTION_SQL = """
SELECT * FROM sales_stage WHERE (loaded_at < TIMESTAMP '2024-10-31 00:00:00') IS NOT TRUE
"""


def _per_table(template: str) -> str:
    return "\nUNION ALL\n".join(template.format(t=spec.stage_table, id=spec.id_col,
                                                cols=", ".join(spec.names)) for spec in STAGED)


LATEST_LOAD_DATES_SQL = _per_table("""
SELECT '{t}' AS table_name, m.d AS latest_load_date,
       (SELECT COUNT(DISTINCT loaded_at) FROM {t} WHERE CAST(loaded_at AS DATE) = m.d) AS load_count,
       (SELECT COUNT(*) FROM {t} WHERE CAST(loaded_at AS DATE) = m.d) AS row_count
FROM (SELECT MAX(CAST(loaded_at AS DATE)) AS d FROM {t}) m
""")

MISSING_LOAD_DAYS_SQL = _per_table("""
SELECT * FROM (
  WITH d AS (SELECT DISTINCT CAST(loaded_at AS DATE) AS d FROM {t} WHERE loaded_at IS NOT NULL),
       cal AS (SELECT CAST(g AS DATE) AS d
               FROM (SELECT MIN(d) AS lo, MAX(d) AS hi FROM d) s, generate_series(s.lo, s.hi, INTERVAL 1 DAY) t(g))
  SELECT '{t}' AS table_name, cal.d AS missing_date, (SELECT MIN(d.d) FROM d WHERE d.d > cal.d) AS next_load_date
  FROM cal WHERE cal.d NOT IN (SELECT d FROM d))
""")

STAGING_QUALITY_REPORT_SQL = _per_table("""
SELECT * FROM (
  WITH r AS (SELECT CAST(loaded_at AS DATE) AS load_date, {cols}, COUNT(*) AS copies FROM {t} GROUP BY ALL),
       i AS (SELECT load_date, {id}, COUNT(*) AS variants, SUM(copies) AS copies FROM r GROUP BY ALL),
       s AS (SELECT load_date, SUM(copies) AS row_count, SUM(variants) AS distinct_rows,
                    COALESCE(SUM(CASE WHEN {id} IS NULL THEN copies END), 0) AS null_ids,
                    COUNT({id}) AS distinct_ids,
                    COUNT(CASE WHEN {id} IS NOT NULL AND variants > 1 THEN 1 END) AS conflicting_ids
             FROM i GROUP BY load_date),
       l AS (SELECT CAST(loaded_at AS DATE) AS load_date, COUNT(DISTINCT loaded_at) AS load_count FROM {t} GROUP BY 1)
  SELECT '{t}' AS table_name, s.load_date, CAST(row_count AS BIGINT) AS row_count, load_count,
         CAST(row_count - distinct_rows AS BIGINT) AS repeated_rows, CAST(null_ids AS BIGINT) AS null_ids,
         distinct_ids, conflicting_ids
  FROM s JOIN l ON s.load_date IS NOT DISTINCT FROM l.load_date)
""")

LATE_SALES_SQL = """
WITH f AS (SELECT transaction_id, MIN(CAST(loaded_at AS DATE)) AS first_load_date
           FROM sales_stage WHERE transaction_id IS NOT NULL GROUP BY 1),
     t AS (SELECT f.transaction_id, f.first_load_date, MIN(s.t_date) AS t_date
           FROM f JOIN sales_stage s
             ON s.transaction_id = f.transaction_id AND CAST(s.loaded_at AS DATE) = f.first_load_date
           GROUP BY 1, 2)
SELECT transaction_id, t_date, first_load_date, CAST(first_load_date - t_date AS INTEGER) AS days_late
FROM t
WHERE first_load_date <> (SELECT MIN(CAST(loaded_at AS DATE)) FROM sales_stage) AND first_load_date - t_date > 1
"""

DIFF_STAGING_SNAPSHOTS_SQL = f"""
WITH d AS (SELECT MAX(CAST(loaded_at AS DATE)) AS b FROM sales_stage),
     p AS (SELECT MAX(CAST(loaded_at AS DATE)) AS a FROM sales_stage WHERE CAST(loaded_at AS DATE) < (SELECT b FROM d)),
     bs AS (SELECT {SALES_COLS_SQL} FROM sales_stage WHERE CAST(loaded_at AS DATE) = (SELECT b FROM d)),
     a_s AS (SELECT {SALES_COLS_SQL} FROM sales_stage WHERE CAST(loaded_at AS DATE) = (SELECT a FROM p))
SELECT 'INSERT' AS action, * FROM (SELECT * FROM bs EXCEPT ALL SELECT * FROM a_s)
UNION ALL
SELECT 'DELETE' AS action, * FROM (SELECT * FROM a_s EXCEPT ALL SELECT * FROM bs)
"""

NET_SALES_CHANGES_SQL = f"""
WITH e AS (SELECT DISTINCT {SALES_COLS_SQL} FROM sales_stage
           WHERE CAST(loaded_at AS DATE) = (SELECT MIN(CAST(loaded_at AS DATE)) FROM sales_stage)),
     l AS (SELECT DISTINCT {SALES_COLS_SQL} FROM sales_stage
           WHERE CAST(loaded_at AS DATE) = (SELECT MAX(CAST(loaded_at AS DATE)) FROM sales_stage))
SELECT *, CAST(1 AS BIGINT) AS net FROM (SELECT * FROM l EXCEPT SELECT * FROM e)
UNION ALL
SELECT *, CAST(-1 AS BIGINT) AS net FROM (SELECT * FROM e EXCEPT SELECT * FROM l)
"""

VALIDATE_CALENDAR_SQL = """
WITH c AS (SELECT id, date FROM calendar_stage
           WHERE CAST(loaded_at AS DATE) = (SELECT MAX(CAST(loaded_at AS DATE)) FROM calendar_stage))
SELECT 'missing' AS issue, CAST(g AS DATE) AS date, CAST(0 AS BIGINT) AS occurrences
FROM (SELECT MIN(date) AS lo, MAX(date) AS hi FROM c) s, generate_series(s.lo, s.hi, INTERVAL 1 DAY) t(g)
WHERE CAST(g AS DATE) NOT IN (SELECT date FROM c WHERE date IS NOT NULL)
UNION ALL
SELECT 'repeated', date, COUNT(*) FROM c WHERE date IS NOT NULL GROUP BY date HAVING COUNT(*) > 1
UNION ALL
SELECT 'id_mismatch', date, COUNT(*) FROM c
WHERE date IS NOT NULL AND id IS DISTINCT FROM CAST(strftime(date, '%y%m%d') AS DECIMAL(6,0)) GROUP BY date
UNION ALL
SELECT 'null_date', NULL, COUNT(*) FROM c WHERE date IS NULL HAVING COUNT(*) > 0
"""

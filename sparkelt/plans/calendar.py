"""The calendar dimension in silver, and the sales report that joins it.

Every one of the calendar's 46 columns belongs to a version's identity.  A digest of all of them is the version's match
key, so that the merge compares one column instead of 46.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.operators.changes import capture_keyed_changes, current_rows
from sparkelt.operators.scd import scd_merge
from sparkelt.plans.bronze import bronze_from_job
from sparkelt.plans.common import Job
from sparkelt.tables import CALENDAR

CALENDAR_SCD = "calendar_scd"


def version_digest() -> Column:
    """Equal for rows that agree in every calendar column, NULL with NULL.  JSON leaves NULL out and names the rest."""
    return F.sha2(F.to_json(F.struct(*CALENDAR.names)), 256)


def refresh_silver_dimdates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the latest calendar load into the calendar dimension: close, reopen or add versions."""
    job = Job(spark, tables_dir)
    bronze = job.write(bronze_from_job(job, CALENDAR), "bronze", CALENDAR.bronze_table)
    scd = job.table(CALENDAR_SCD).withColumn("version", version_digest())
    changes = capture_keyed_changes(bronze.withColumn("version", version_digest()), scd, ["version"], CALENDAR.names)
    if bronze.isEmpty():
        # No calendar was ever loaded, which says nothing about the dates in use.
        changes = changes.limit(0)
    changes = job.write(changes, "silver_changes", CALENDAR_SCD)
    merged = scd_merge(scd, changes, ["version"], job.clock.local, key_order_cols=["date"])
    return job.write(merged.drop("version"), "silver", CALENDAR_SCD)


def fiscal_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, units and revenue of the current sales by fiscal quarter and store, with subtotals and a total.

    Sales are summed by day, product and store before anything is joined.
    """
    job = Job(spark, tables_dir)
    facts = current_rows(job.table("sales_scd")).groupBy("t_date", "product_surrogate_key", "store_surrogate_key").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("units"))
    products = job.table("product_scd").select(F.col("surrogate_key").alias("product_surrogate_key"), "price")
    stores = job.table("store_scd").select(F.col("surrogate_key").alias("store_surrogate_key"), "store_id")
    latest = F.max_by(F.struct("fiscalyear", "fiscalquarter"), "surrogate_key")
    dates = current_rows(job.table(CALENDAR_SCD)).where("date IS NOT NULL").groupBy(F.col("date").alias("t_date")).agg(latest.alias("fiscal"))
    joined = facts.join(products, "product_surrogate_key", "left").join(stores, "store_surrogate_key", "left").join(dates, "t_date", "left")
    groups = ["fiscalyear", "fiscalquarter", "store_id"]
    sums = [F.sum(c).alias(c) for c in ("sales", "units", "revenue")]
    # One row a quarter and store: small enough to write, and all levels are summed from it.
    per_store = joined.select("fiscal.fiscalyear", "fiscal.fiscalquarter", "store_id", "sales", "units",
                              (F.col("units") * F.col("price")).alias("revenue")).groupBy(*groups).agg(*sums)
    per_store = job.write(per_store, "reports", "fiscal_store_sales")
    subtotals = per_store.groupingSets([groups, groups[:2], groups[:1]], *groups).agg(F.grouping_id().alias("rolled"), *sums)
    level = F.when(F.col("rolled") == 0, "store").when(F.col("rolled") == 1, "quarter").otherwise("year")
    # Apart from the others, because it has a row even without sales.
    total = per_store.agg(*sums).select(F.lit("total").alias("level"), *[
        F.lit(None).cast(per_store.schema[g].dataType).alias(g) for g in groups], "sales", "units", "revenue")
    return subtotals.select(level.alias("level"), *groups, "sales", "units", "revenue").unionByName(total).select(
        "level", *groups, *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in (
            ("sales", "bigint"), ("units", "bigint"), ("revenue", "decimal(18,2)"))])


# The same results stated in SQL (DuckDB) over the input tables; the tests compare the jobs with them.

_COLUMNS = ", ".join(CALENDAR.names)
_SAME = reduce(lambda a, b: f"{a} AND {b}", [f"b.{c} IS NOT DISTINCT FROM s.{c}" for c in CALENDAR.names])
REFRESH_SILVER_DIMDATES_SQL = f"""
WITH b AS (SELECT DISTINCT {_COLUMNS} FROM calendar_stage
           WHERE CAST(loaded_at AS DATE) = (SELECT MAX(CAST(loaded_at AS DATE)) FROM calendar_stage)),
     s AS (SELECT *, EXISTS (SELECT 1 FROM b WHERE {_SAME}) AS held FROM calendar_scd s),
     v AS (SELECT *, BOOL_OR(current_flag_status = 'True') OVER w AS has_current,
                  MAX(surrogate_key) FILTER (WHERE current_flag_status = 'False') OVER w AS newest
           FROM s WINDOW w AS (PARTITION BY {_COLUMNS}))
SELECT surrogate_key, {_COLUMNS},
       CASE WHEN held AND NOT has_current AND surrogate_key = newest THEN TIMESTAMP '2024-11-07 07:00:00'
            ELSE start_time END AS start_time,
       CASE WHEN NOT held AND current_flag_status = 'True' THEN TIMESTAMP '2024-11-07 07:00:00'
            WHEN held AND NOT has_current AND surrogate_key = newest THEN TIMESTAMP '9999-12-31 00:00:00'
            ELSE end_time END AS end_time,
       CASE WHEN NOT held AND current_flag_status = 'True' THEN 'False'
            WHEN held AND NOT has_current AND surrogate_key = newest THEN 'True'
            ELSE current_flag_status END AS current_flag_status
FROM v
UNION ALL
SELECT (SELECT COALESCE(MAX(surrogate_key), 0) FROM calendar_scd) + ROW_NUMBER() OVER (ORDER BY date NULLS FIRST,
       {_COLUMNS.replace(",", " NULLS FIRST,")} NULLS FIRST), {_COLUMNS}, TIMESTAMP '2024-11-07 07:00:00', TIMESTAMP '9999-12-31 00:00:00', 'True'
FROM b WHERE NOT EXISTS (SELECT 1 FROM calendar_scd s WHERE {_SAME})
"""

FISCAL_SALES_REPORT_SQL = """
WITH c AS (SELECT date, MAX(surrogate_key) AS k FROM calendar_scd
           WHERE current_flag_status = 'True' AND date IS NOT NULL GROUP BY date),
     d AS (SELECT c.date, s.fiscalyear, s.fiscalquarter FROM c JOIN calendar_scd s ON s.surrogate_key = c.k),
     f AS (SELECT d.fiscalyear, d.fiscalquarter, st.store_id, f.quantity, p.price
           FROM sales_scd f LEFT JOIN product_scd p ON p.surrogate_key = f.product_surrogate_key
           LEFT JOIN store_scd st ON st.surrogate_key = f.store_surrogate_key
           LEFT JOIN d ON d.date = f.t_date
           WHERE f.current_flag_status = 'True')
SELECT CASE GROUPING_ID(fiscalyear, fiscalquarter, store_id) WHEN 0 THEN 'store' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year'
            ELSE 'total' END AS level, fiscalyear, fiscalquarter, store_id, COUNT(*) AS sales,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(quantity * price), 0) AS DECIMAL(18, 2)) AS revenue
FROM f GROUP BY GROUPING SETS ((fiscalyear, fiscalquarter, store_id), (fiscalyear, fiscalquarter), (fiscalyear), ())
"""

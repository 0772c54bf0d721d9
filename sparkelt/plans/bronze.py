"""Bronze refresh: each staging table's latest load day, de-duplicated.

Customers refresh before sales, because sales whose customer is unknown to
the refreshed customers bronze are purged with ``NOT IN`` semantics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkelt.operators.snapshot import keep_if_empty, orphans, purge_orphans, refresh_bronze
from sparkelt.plans.common import Job
from sparkelt.tables import CALENDAR, CUSTOMERS, PRODUCTS, SALES, STORES, TableSpec


def bronze_table(stage: DataFrame, spec: TableSpec, previous: DataFrame | None = None) -> DataFrame:
    return refresh_bronze(stage, spec.names, previous)


def sales_bronze(sales_stage: DataFrame, customer_bronze: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Latest-day sales, de-duplicated, without sales of unknown customers.

    If staging has no load at all, the previous bronze stays as it is.
    """
    fresh = purge_orphans(bronze_table(sales_stage, SALES), customer_bronze, "customer_id")
    return fresh if previous is None else keep_if_empty(fresh, sales_stage, previous)


def bronze_from_job(job: Job, spec: TableSpec) -> DataFrame:
    """Lazy bronze of ``spec`` from the job's staging table (sales include the purge)."""
    if spec is SALES:
        customers = bronze_table(job.table(CUSTOMERS.stage_table), CUSTOMERS)
        return sales_bronze(job.table(SALES.stage_table), customers)
    return bronze_table(job.table(spec.stage_table), spec)


def _refresh(spark: SparkSession, tables_dir: str, spec: TableSpec) -> DataFrame:
    job = Job(spark, tables_dir)
    if spec is SALES:
        customers = job.write(bronze_table(job.table(CUSTOMERS.stage_table), CUSTOMERS), "bronze",
                              CUSTOMERS.bronze_table)
        out = sales_bronze(job.table(SALES.stage_table), customers)
    else:
        out = bronze_table(job.table(spec.stage_table), spec)
    return job.write(out, "bronze", spec.bronze_table)


def refresh_bronze_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers bronze: the latest staging day, one row per distinct record."""
    return _refresh(spark, tables_dir, CUSTOMERS)


def refresh_bronze_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products bronze: the latest staging day, one row per distinct record."""
    return _refresh(spark, tables_dir, PRODUCTS)


def refresh_bronze_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores bronze: the latest staging day, one row per distinct record."""
    return _refresh(spark, tables_dir, STORES)


def refresh_bronze_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar bronze: the latest staging day, one row per distinct record."""
    return _refresh(spark, tables_dir, CALENDAR)


def refresh_bronze_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales bronze: the latest staging day, de-duplicated, then purged of unknown customers."""
    return _refresh(spark, tables_dir, SALES)


def orphan_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-day sales the bronze refresh removes because their customer is unknown.

    The removed rows are written to a quarantine table for inspection.
    """
    job = Job(spark, tables_dir)
    sales = bronze_table(job.table(SALES.stage_table), SALES)
    customers = bronze_table(job.table(CUSTOMERS.stage_table), CUSTOMERS)
    return job.write(orphans(sales, customers, "customer_id"), "quarantine", "orphan_sales")


# The same results stated in SQL (DuckDB) over the input tables; the tests compare the jobs with them.

def _latest_day_sql(spec: TableSpec) -> str:
    cols = ", ".join(spec.names)
    return (f"SELECT {cols}, MAX(loaded_at) AS loaded_at FROM {spec.stage_table} "
            f"WHERE CAST(loaded_at AS DATE) = (SELECT MAX(CAST(loaded_at AS DATE)) FROM {spec.stage_table}) "
            f"GROUP BY {cols}")


REFRESH_BRONZE_CUSTOMERS_SQL = _latest_day_sql(CUSTOMERS)
REFRESH_BRONZE_PRODUCTS_SQL = _latest_day_sql(PRODUCTS)
REFRESH_BRONZE_STORES_SQL = _latest_day_sql(STORES)
REFRESH_BRONZE_CALENDAR_SQL = _latest_day_sql(CALENDAR)
REFRESH_BRONZE_SALES_SQL = f"""
WITH b AS ({_latest_day_sql(SALES)}), c AS ({_latest_day_sql(CUSTOMERS)})
SELECT * FROM b WHERE (customer_id NOT IN (SELECT customer_id FROM c)) IS NOT TRUE
"""
ORPHAN_SALES_SQL = f"""
WITH b AS ({_latest_day_sql(SALES)}), c AS ({_latest_day_sql(CUSTOMERS)})
SELECT * FROM b WHERE (customer_id NOT IN (SELECT customer_id FROM c)) IS TRUE
"""

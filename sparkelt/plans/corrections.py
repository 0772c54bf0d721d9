"""Bring the values of current silver rows up to date with bronze.

The silver refresh only opens and closes versions: a renamed store or a sale with a mended quantity keeps its first
values.  This job corrects them in place, without touching keys, validity times or closed versions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.functions.matching import null_safe_left
from sparkelt.operators.changes import representative
from sparkelt.plans.bronze import (REFRESH_BRONZE_CUSTOMERS_SQL, REFRESH_BRONZE_PRODUCTS_SQL, REFRESH_BRONZE_SALES_SQL,
                                   REFRESH_BRONZE_STORES_SQL, bronze_from_job)
from sparkelt.plans.common import Job
from sparkelt.plans.concurrency import run_steps
from sparkelt.plans.silver import dimension_lookup
from sparkelt.tables import DIMENSIONS, SALES, SALES_LOOKUPS, SALES_SCD_COLUMNS, TableSpec

SILVER_COLUMNS = ["surrogate_key", *[c for spec in DIMENSIONS for c in spec.names], "transaction_id", "product_surrogate_key",
                  "customer_surrogate_key", "store_surrogate_key", "t_date", "quantity", "start_time", "end_time",
                  "current_flag_status"]


def with_bronze_values(scd: DataFrame, bronze: DataFrame, spec: TableSpec) -> DataFrame:
    """``scd`` with the values of each row's bronze record as ``new_<column>``; NULL where there is none."""
    values = [c for c in spec.names if c not in spec.match_cols]
    newest = representative(bronze, spec.match_cols, values, "loaded_at")
    return null_safe_left(scd, newest.withColumnsRenamed({c: f"new_{c}" for c in values}), spec.match_cols)


def corrected(column: str, new: str) -> Column:
    """The new value for current rows that have one, else the old."""
    return F.when(F.col("current_flag_status") == "True", F.coalesce(new, column)).otherwise(F.col(column)).alias(column)


def correct_dimension(scd: DataFrame, bronze: DataFrame, spec: TableSpec) -> DataFrame:
    """A dimension whose current rows have the names that bronze gives them now."""
    return with_bronze_values(scd, bronze, spec).select(
        *[corrected(c, f"new_{c}") if c == spec.name_col else c for c in spec.scd_columns])


def correct_sales(scd: DataFrame, bronze: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The fact with bronze's dates, quantities and references in its current rows.

    A reference moves only if it leads to a row with another id than bronze's, or to none, and only to a current row; so a
    sale stays with the product version that was valid when it was made.
    """
    out = with_bronze_values(scd, bronze, SALES)
    for id_col, spec, key in SALES_LOOKUPS:
        dim = dims[spec.entity]
        out = out.join(dim.select(F.col("surrogate_key").alias(key), F.col(id_col).alias("__id")), key, "left")
        moved = (F.col("current_flag_status") == "True") & ~F.col("__id").eqNullSafe(F.col(f"new_{id_col}"))
        out = out.withColumn(id_col, F.when(moved, F.col(f"new_{id_col}"))).drop("__id")
        out = out.join(dimension_lookup(dim, id_col, f"new_{key}"), id_col, "left").drop(id_col)
    new = {"t_date", "quantity", *[key for *_, key in SALES_LOOKUPS]}
    return out.select(*[corrected(c, f"new_{c}") if c in new else c for c in SALES_SCD_COLUMNS])


def correct_silver_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrects and rewrites the four silver tables; returns all their rows.

    Current rows take names, dates, quantities and references from the bronze record with their match key: the last loaded,
    then that with the smallest values.  NULL in bronze corrects nothing, and a second run changes nothing.
    """
    job = Job(spark, tables_dir)
    dims = {spec.entity: job.table(spec.scd_table) for spec in DIMENSIONS}
    steps = {spec.scd_table: (lambda spec=spec: job.write(
        correct_dimension(dims[spec.entity], bronze_from_job(job, spec), spec), "silver", spec.scd_table)) for spec in DIMENSIONS}
    steps[SALES.scd_table] = lambda: job.write(
        correct_sales(job.table(SALES.scd_table), bronze_from_job(job, SALES), dims), "silver", SALES.scd_table)
    written = [rows.select(F.lit(name).alias("table_name"), "*") for name, rows in run_steps(steps).items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), written).select("table_name", *SILVER_COLUMNS)


# The same result stated in SQL (DuckDB) over the input tables.

def _newest_sql(spec: TableSpec, bronze_sql: str) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in spec.names if c not in spec.match_cols)
    return f"""(SELECT * FROM ({bronze_sql}) QUALIFY ROW_NUMBER() OVER (
                PARTITION BY {", ".join(spec.match_cols)} ORDER BY loaded_at DESC, {order}) = 1)"""


def _corrected_sql(spec: TableSpec, bronze_sql: str, new: dict[str, str]) -> str:
    has = SALES_SCD_COLUMNS if spec is SALES else spec.scd_columns
    values = ", ".join(
        f"CASE WHEN s.current_flag_status = 'True' THEN COALESCE({new[c]}, s.{c}) ELSE s.{c} END AS {c}" if c in new
        else f"s.{c}" if c in has else f"NULL AS {c}" for c in SILVER_COLUMNS)
    match = " AND ".join(f"s.{c} IS NOT DISTINCT FROM b.{c}" for c in spec.match_cols)
    return f"""
SELECT '{spec.scd_table}' AS table_name, {values}
FROM {spec.scd_table} s LEFT JOIN {_newest_sql(spec, bronze_sql)} b ON {match}"""


def _moved_key_sql(id_col: str, spec: TableSpec, key: str) -> str:
    return f"""(SELECT MAX(d.surrogate_key) FROM {spec.scd_table} d
                WHERE d.current_flag_status = 'True' AND d.{id_col} = b.{id_col} AND NOT EXISTS (
                  SELECT 1 FROM {spec.scd_table} o WHERE o.surrogate_key = s.{key} AND o.{id_col} = b.{id_col}))"""


CORRECT_SILVER_ATTRIBUTES_SQL = "\nUNION ALL\n".join([
    *[_corrected_sql(spec, bronze_sql, {spec.name_col: f"b.{spec.name_col}"}) for spec, bronze_sql in zip(
        DIMENSIONS, (REFRESH_BRONZE_CUSTOMERS_SQL, REFRESH_BRONZE_PRODUCTS_SQL, REFRESH_BRONZE_STORES_SQL))],
    _corrected_sql(SALES, REFRESH_BRONZE_SALES_SQL, {"t_date": "b.t_date", "quantity": "b.quantity"} | {
        lookup[2]: _moved_key_sql(*lookup) for lookup in SALES_LOOKUPS}),
])

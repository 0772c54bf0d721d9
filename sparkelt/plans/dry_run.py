"""What the next silver refresh would do, without writing any table or issuing any key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.operators.changes import DELETE, INSERT, current_rows
from sparkelt.operators.scd import merge_effects
from sparkelt.plans.bronze import bronze_from_job
from sparkelt.plans.common import Job
from sparkelt.plans.silver import (REFRESH_SILVER_CUSTOMERS_SQL, REFRESH_SILVER_PRODUCTS_SQL, REFRESH_SILVER_SALES_SQL,
                                   REFRESH_SILVER_STORES_SQL, dimension_changes, sales_changes)
from sparkelt.tables import DIMENSIONS, SALES, SALES_LOOKUPS, TableSpec

VALUES = {name: type_name for spec in (*DIMENSIONS, SALES) for name, type_name in spec.columns}


def listed(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """``rows`` (action, surrogate_key and values of one table) with the columns of all tables."""
    return rows.select(F.lit(spec.scd_table).alias("table_name"), "action", F.col("surrogate_key").cast("bigint").alias("surrogate_key"),
                       *[F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in VALUES.items()])


def effects(scd: DataFrame, changes: DataFrame, match_cols) -> DataFrame:
    """The rows of ``scd`` that the changes would close or reopen, and those they would add, without a key."""
    marks, fresh = merge_effects(scd, changes, match_cols)
    changed = scd.join(marks.withColumnRenamed("__op", "action"), "surrogate_key")
    added = fresh.drop("action").withColumn("action", F.lit("add"))
    return changed.unionByName(added, allowMissingColumns=True)


def silver_merge_dry_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row that the next silver refresh would close, reopen or add.

    Sales are matched with the ids that the dimensions would then hold.  Those that miss one would be skipped, and are not
    listed.
    """
    job, out = Job(spark, tables_dir), []
    changes = sales_changes(bronze_from_job(job, SALES), job.table(SALES.scd_table))
    inserts = changes.where(F.col("action") == INSERT)
    sales_scd = job.table(SALES.scd_table)
    for id_col, spec, key_name in SALES_LOOKUPS:
        scd = job.table(spec.scd_table).select(*spec.scd_columns)
        found = effects(scd, dimension_changes(bronze_from_job(job, spec), scd, spec), spec.match_cols)
        out.append(listed(found, spec))
        closed = found.where("action = 'close'").select("surrogate_key")
        current = current_rows(scd).join(closed, "surrogate_key", "left_anti").select(id_col).union(
            found.where("action <> 'close'").select(id_col))
        inserts = inserts.join(current.distinct(), id_col, "left_semi")
        ids = scd.select(F.col("surrogate_key").alias(key_name), id_col)
        sales_scd = sales_scd.join(ids, key_name, "left")
    applied = inserts.unionByName(changes.where(F.col("action") == DELETE))
    out.append(listed(effects(sales_scd, applied, ["transaction_id"]), SALES))
    return reduce(lambda a, b: a.unionByName(b), out)


# The same result stated in SQL (DuckDB) over the input tables: the refreshed tables compared with the given ones.

def _dry_run_sql(spec: TableSpec, after_sql: str, joins: str = "") -> str:
    joined = [id_col for id_col, *_ in SALES_LOOKUPS] if joins else []
    values = ", ".join(c if c in joined else f"a.{c}" if c in spec.names else f"NULL AS {c}" for c in VALUES)
    return f"""
SELECT '{spec.scd_table}' AS table_name,
       CASE WHEN b.surrogate_key IS NULL THEN 'add' WHEN a.current_flag_status = 'True' THEN 'reopen' ELSE 'close' END AS action,
       b.surrogate_key, {values}
FROM ({after_sql}) a LEFT JOIN {spec.scd_table} b ON a.surrogate_key = b.surrogate_key {joins}
WHERE b.surrogate_key IS NULL OR a.current_flag_status <> b.current_flag_status"""


_AFTER = dict(zip(DIMENSIONS, (REFRESH_SILVER_CUSTOMERS_SQL, REFRESH_SILVER_PRODUCTS_SQL, REFRESH_SILVER_STORES_SQL)))
SILVER_MERGE_DRY_RUN_SQL = "\nUNION ALL\n".join([
    *[_dry_run_sql(spec, after) for spec, after in _AFTER.items()],
    _dry_run_sql(SALES, REFRESH_SILVER_SALES_SQL, "".join(f"""
LEFT JOIN (SELECT surrogate_key AS {key}_of, {id_col} FROM ({_AFTER[spec]})) ON a.{key} = {key}_of""" for id_col, spec, key in SALES_LOOKUPS)),
])

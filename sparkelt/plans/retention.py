"""Retention of the staging tables: whole load days are dropped, kept days are not touched."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.functions.timefns import retention_cutoff
from sparkelt.plans.common import Job
from sparkelt.plans.concurrency import run_steps
from sparkelt.sources.staging import StagingTable
from sparkelt.tables import STAGED, TableSpec


def rows_per_day(table: StagingTable) -> DataFrame:
    return table.read().groupBy("load_day").agg(F.count(F.lit(1)).alias("n"))


def staging_retention_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the staging tables by load day, drops the expired days, and reports each day's rows before and after."""
    job = Job(spark, tables_dir)

    def purge(spec: TableSpec) -> DataFrame:
        table = StagingTable(spark, f"{job.warehouse.root}/staging_days/{spec.stage_table}", spec)
        table.start(job.table(spec.stage_table))
        before = job.write(rows_per_day(table), "retention", spec.stage_table).withColumnRenamed("n", "rows_before")
        table.drop_days_before(retention_cutoff(job.clock.today).date())
        after = rows_per_day(table).select(F.col("load_day").alias("kept_day"), F.col("n").alias("rows_after"))
        return before.join(after, F.col("load_day").eqNullSafe(F.col("kept_day")), "left").select(
            F.lit(spec.stage_table).alias("table_name"), F.col("load_day").alias("load_date"), "rows_before",
            F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after"))

    reports = run_steps({spec.entity: (lambda spec=spec: purge(spec)) for spec in STAGED})
    return reduce(lambda a, b: a.unionByName(b), reports.values())


# The same result stated in SQL (DuckDB) over the input tables; the tests compare the job with it.

STAGING_RETENTION_BY_PARTITION_SQL = "\nUNION ALL\n".join(f"""
SELECT '{spec.stage_table}' AS table_name, CAST(loaded_at AS DATE) AS load_date, COUNT(*) AS rows_before,
       COUNT(*) FILTER (WHERE loaded_at IS NULL OR loaded_at >= TIMESTAMP '2024-10-31 00:00:00') AS rows_after
FROM {spec.stage_table} GROUP BY ALL""" for spec in STAGED)

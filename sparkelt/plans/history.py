"""The history that staging still holds, for periods that silver has overwritten.

A version that vanishes and returns is reopened in place by the silver refresh, which loses its first stay.  While staging
retains the load days, each stay can be read from them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.operators.snapshot import load_day
from sparkelt.plans.common import Job
from sparkelt.tables import DIMENSIONS, SALES

HISTORY_TABLES = (*DIMENSIONS, SALES)
VERSION_COLUMNS = list(dict.fromkeys([
    *[c for spec in DIMENSIONS for c in spec.names], "transaction_id", *[c for c in SALES.names if c != "transaction_id"]]))


def version_periods(stage: DataFrame, cols) -> DataFrame:
    """Each distinct combination of ``cols`` with every unbroken run of load days that hold it, as valid_from and valid_to.

    ``valid_to`` is the table's next load day after the run, or the end of 9999 if there is none.  Days without a load break
    no run.  A version's days are gathered as numbers, at most one for each load day, after a partial aggregation.
    """
    days = stage.select(F.sort_array(F.collect_set(load_day(stage)))).scalar()
    held = stage.groupBy(*cols).agg(F.sort_array(F.collect_set(F.array_position(days, load_day(stage)))).alias("held"))
    starts = F.filter("held", lambda day, i: F.coalesce(F.get("held", i - 1) < day - 1, F.lit(True)))
    ends = F.filter("held", lambda day, i: F.coalesce(F.get("held", i + 1) > day + 1, F.lit(True)))
    runs = held.select(*cols, F.explode(F.arrays_zip(starts.alias("first"), ends.alias("last"))).alias("run"))
    return runs.select(*cols, F.get(days, F.col("run.first").cast("int") - 1).alias("valid_from"),
                       F.coalesce(F.get(days, F.col("run.last").cast("int")), F.to_date(F.lit("9999-12-31"))).alias("valid_to"))


def recover_history_from_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every period in which a customer, product, store or sale stood unchanged in staging, one row per stay."""
    job = Job(spark, tables_dir)
    periods = [version_periods(job.table(spec.stage_table), spec.names).select(F.lit(spec.stage_table).alias("table_name"), "*")
               for spec in HISTORY_TABLES]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), periods).select(
        "table_name", *VERSION_COLUMNS, "valid_from", "valid_to")


# The same result stated in SQL (DuckDB) over the input tables.

def _periods_sql(spec) -> str:
    cols = ", ".join(spec.names)
    values = ", ".join(c if c in spec.names else f"NULL AS {c}" for c in VERSION_COLUMNS)
    return f"""
SELECT '{spec.stage_table}' AS table_name, {values}, MIN(day) AS valid_from, COALESCE(MAX_BY(next_day, day), DATE '9999-12-31') AS valid_to
FROM (SELECT v.*, d.number - ROW_NUMBER() OVER (PARTITION BY {cols} ORDER BY v.day) AS run, COALESCE(d.next_day, DATE '9999-12-31') AS next_day
      FROM (SELECT DISTINCT {cols}, CAST(loaded_at AS DATE) AS day FROM {spec.stage_table}) v
      JOIN (SELECT day, ROW_NUMBER() OVER (ORDER BY day) AS number, LEAD(day) OVER (ORDER BY day) AS next_day
            FROM (SELECT DISTINCT CAST(loaded_at AS DATE) AS day FROM {spec.stage_table})) d ON v.day = d.day)
GROUP BY {cols}, run"""


RECOVER_HISTORY_FROM_STAGING_SQL = "\nUNION ALL\n".join(_periods_sql(spec) for spec in HISTORY_TABLES)

"""The daily job: staging loads, then bronze, then silver.

Every table a run writes is a committed snapshot keyed by the run's time, so
a run stopped anywhere (between or inside layers) is finished by starting it
again: committed writes are reused, the rest are computed from the same
inputs, and the previous run's tables are never touched.  Layers are ordered
by data dependence: bronze reads the staging snapshots this run wrote, silver
reads this run's bronze, and the fact reads the refreshed dimensions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.functions.timefns import retention_cutoff
from sparkelt.operators.snapshot import dedupe_latest, purge_orphans
from sparkelt.plans.bronze import bronze_table, sales_bronze
from sparkelt.plans.common import NEXT_RUN_UTC, Job, RunInterrupted
from sparkelt.plans.concurrency import run_steps
from sparkelt.plans.ingest import extend_ledger, load_table
from sparkelt.plans.silver import refresh_silver
from sparkelt.session import work_root
from sparkelt.sources.warehouse import Warehouse, fresh_warehouse
from sparkelt.tables import CALENDAR, CUSTOMERS, DIMENSIONS, PRODUCTS, SALES, STAGED, STORES

SILVER_SPECS = (*DIMENSIONS, SALES)


def run_daily(job: Job, staging: dict[str, DataFrame], ledger: DataFrame, stage_files: DataFrame,
              silver: dict[str, DataFrame], load_files: bool = True) -> dict[str, DataFrame]:
    """One daily run over the previous state; returns the written silver tables.

    A table whose staging load fails on a bad value keeps its purged staging
    and the run goes on.  Without ``load_files`` staging stays as it is.  A table
    without any load keeps the bronze of the last run.
    """
    def stage(spec):
        if load_files:
            return load_table(job, spec, staging[spec.entity], stage_files, ledger)
        since = retention_cutoff(job.clock.today).date()
        return job.staging(spec, staging[spec.entity]).read(since), None, False

    loads = run_steps({spec.entity: (lambda spec=spec: stage(spec)) for spec in STAGED})
    staged = {entity: result[0] for entity, result in loads.items()}
    extend_ledger(job, ledger, [loads[spec.entity][1] for spec in STAGED if load_files])

    def refresh(spec):
        previous = job.latest("bronze", spec.bronze_table)
        return job.write(bronze_table(staged[spec.entity], spec, previous), "bronze", spec.bronze_table)

    bronze = run_steps({spec.entity: (lambda spec=spec: refresh(spec)) for spec in (CUSTOMERS, PRODUCTS, STORES, CALENDAR)})
    previous = job.latest("bronze", SALES.bronze_table)
    bronze[SALES.entity] = job.write(sales_bronze(staged[SALES.entity], bronze[CUSTOMERS.entity], previous), "bronze",
                                     SALES.bronze_table)
    return refresh_silver(job, bronze, silver, job.clock.local)


def _previous_state(job: Job):
    """What the last run of the job's warehouse left; the given tables if there was none."""
    def last(layer: str, table: str) -> DataFrame:
        found = job.latest(layer, table)
        return job.table(table) if found is None else found

    staging = {spec.entity: job.table(spec.stage_table) for spec in STAGED}
    silver = {spec.entity: last("silver", spec.scd_table) for spec in SILVER_SPECS}
    return staging, last("staging", "load_ledger"), job.table("stage_files"), silver


def run_on(spark: SparkSession, tables_dir: str, warehouse_dir: str, run_at_utc: dt.datetime,
           load_files: bool = True) -> dict[str, DataFrame]:
    """The daily run of one time on a lasting warehouse folder; returns the written silver tables.

    Everything it needs to know of earlier runs is in ``warehouse_dir``.  A run that stopped is finished by the same
    call, from any process; a run that is repeated finds all its steps done.  ``tables_dir`` holds the stage, and the
    tables that the first run starts from.
    """
    job = Job(spark, tables_dir, run_at_utc, warehouse=Warehouse(spark, warehouse_dir))
    return run_daily(job, *_previous_state(job), load_files=load_files)


def catch_up_missed_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Makes up the silver run of the day before, then does the day's run on what that left; returns the sales fact.

    The missed run had its staging load already, so it refreshes only bronze and silver.
    """
    warehouse_dir = fresh_warehouse(spark, work_root(spark)).root
    run_on(spark, tables_dir, warehouse_dir, NEXT_RUN_UTC - dt.timedelta(days=1), load_files=False)
    return run_on(spark, tables_dir, warehouse_dir, NEXT_RUN_UTC)[SALES.entity]


def daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole daily job at 13:00 UTC; returns the final sales fact."""
    job = Job(spark, tables_dir)
    return run_daily(job, *_previous_state(job))[SALES.entity]


def daily_run_restart(spark: SparkSession, tables_dir: str, stop_before: str = "silver:product_scd") -> DataFrame:
    """A daily run stopped before one of its writes and started again; returns the final sales fact.

    The second start knows the first only by the warehouse folder, as a new process would.
    """
    job = Job(spark, tables_dir, stop_before=stop_before)
    try:
        run_daily(job, *_previous_state(job))
    except RunInterrupted:
        pass
    return run_on(spark, tables_dir, job.warehouse.root, job.clock.utc)[SALES.entity]


def _empty(spark: SparkSession, df: DataFrame) -> DataFrame:
    return spark.createDataFrame([], df.schema)


def bronze_by_day(job: Job, staging: dict[str, DataFrame], hour_utc: int = 13) -> Iterator[tuple[dt.date, dict[str, DataFrame]]]:
    """Each load day in order, with the bronze tables as they stood after it.

    A day's bronze is that day's de-duplicated load of each table, sales of
    unknown customers left out.  A table without a load that day keeps its
    previous bronze, which is then the same object as the day before.

    Staging is stored by load day first, and each day's bronze is written once,
    so the work of a day grows with that day's rows and not with all of staging.
    """
    specs = (*DIMENSIONS, SALES)
    loads = run_steps({spec.entity: (lambda spec=spec: job.by_day(spec, staging[spec.entity])) for spec in specs})
    dates = {entity: stored.dates() for entity, stored in loads.items()}
    bronze: dict[str, DataFrame] = {}
    for day in sorted(set().union(*dates.values())):
        day_job = Job(job.spark, job.tables_dir, dt.datetime.combine(day, dt.time(hour_utc)), warehouse=job.warehouse)

        def refresh(spec):
            loaded = day in dates[spec.entity]
            rows = dedupe_latest(loads[spec.entity].read_day(day) if loaded else staging[spec.entity].limit(0), spec.names)
            if spec is SALES:
                # Only when they arrive: sales kept from an earlier day stay as they are.
                rows = purge_orphans(rows, bronze[CUSTOMERS.entity], "customer_id")
            return day_job.write(rows, "replayed_bronze", spec.bronze_table)

        due = [spec for spec in specs if day in dates[spec.entity] or spec.entity not in bronze]
        bronze = bronze | run_steps({spec.entity: (lambda spec=spec: refresh(spec)) for spec in due if spec is not SALES})
        if SALES in due:
            bronze = bronze | {SALES.entity: refresh(SALES)}
        yield day, bronze


def replay_silver(spark: SparkSession, staging: dict[str, DataFrame], silver_schemas: dict[str, DataFrame],
                  job: Job, hour_utc: int = 13) -> dict[str, DataFrame]:
    """Rebuild silver from empty by replaying each staging load day in order.

    Silver merges each day's bronze at the local time of that day's scheduled
    run.  Each day's silver is written before the next day starts, so the plan
    never grows with the number of days.  The loop runs one distributed merge
    per load day: the days are few (the retention window) and each depends on
    the one before.
    """
    silver = {spec.entity: _empty(spark, silver_schemas[spec.entity]) for spec in SILVER_SPECS}
    for day, bronze in bronze_by_day(job, staging, hour_utc):
        day_job = Job(spark, job.tables_dir, dt.datetime.combine(day, dt.time(hour_utc)), warehouse=job.warehouse)
        written = refresh_silver(day_job, bronze, silver, day_job.clock.local, layer="replay",
                                 quarantine=False)
        silver = {spec.entity: written[spec.entity] for spec in SILVER_SPECS}
    return silver


def replay_silver_from_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rebuilt from empty over every retained staging day; returns the customer dimension."""
    job = Job(spark, tables_dir)
    staging = {spec.entity: job.table(spec.stage_table) for spec in (*DIMENSIONS, SALES)}
    schemas = {spec.entity: job.table(spec.scd_table) for spec in SILVER_SPECS}
    return replay_silver(spark, staging, schemas, job)[CUSTOMERS.entity]

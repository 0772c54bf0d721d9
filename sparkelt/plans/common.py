"""Shared pieces of the job entry points.

Every job takes the SparkSession and the folder holding the input tables.
Jobs that refresh a table write it to a warehouse below the session's shared
work folder (``spark.checkpoint.dir``) and return the written snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sparkelt.functions.timefns import RunClock, retention_cutoff, run_clock
from sparkelt.operators.snapshot import purge_retention
from sparkelt.session import apply_job_conf, work_root
from sparkelt.sources.staging import StagingTable
from sparkelt.sources.tables import read_table
from sparkelt.sources.warehouse import Warehouse, fresh_warehouse
from sparkelt.tables import TableSpec

# The daily run fires at 13:00 UTC; the bundled snapshot tables lead up to the
# run of this day.
NEXT_RUN_UTC = dt.datetime(2024, 11, 7, 13, 0)


class RunInterrupted(RuntimeError):
    """Raised when a run is stopped on purpose before one of its writes."""


class Job:
    """Inputs, clock and output warehouse of one job invocation.

    ``stop_before`` names a write (``"<layer>:<table>"``) before which the
    job stops with :class:`RunInterrupted`, as a crash there would.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, run_at_utc: dt.datetime = NEXT_RUN_UTC,
                 warehouse: Warehouse | None = None, stop_before: str | None = None):
        apply_job_conf(spark)
        self.spark = spark
        self.tables_dir = tables_dir
        self.clock: RunClock = run_clock(run_at_utc)
        # Made here, before any thread writes, so that all tables of a run share one folder.
        self.warehouse = warehouse or fresh_warehouse(spark, work_root(spark))
        self.stop_before = stop_before

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def about_to_write(self, layer: str, table: str) -> None:
        if self.stop_before == f"{layer}:{table}":
            raise RunInterrupted(self.stop_before)

    def write(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        self.about_to_write(layer, table)
        return self.warehouse.write(df, layer, table, self.clock.tag)

    def latest(self, layer: str, table: str) -> DataFrame | None:
        """The table as the last earlier run of this warehouse left it, if any did."""
        tag = self.warehouse.latest_before(layer, table, self.clock.tag)
        return self.warehouse.read(layer, table, tag) if tag else None

    def staging(self, spec: TableSpec, given: DataFrame) -> StagingTable:
        """The warehouse's staging table; the first run starts it from the retained rows of ``given``."""
        stored = StagingTable(self.spark, f"{self.warehouse.root}/staging_days/{spec.stage_table}", spec)
        stored.start(purge_retention(given, retention_cutoff(self.clock.today)))
        return stored

    def by_day(self, spec: TableSpec, given: DataFrame) -> StagingTable:
        """All rows of ``given`` stored by load day, for replays that read one day after the other."""
        stored = StagingTable(self.spark, f"{self.warehouse.root}/replayed_days/{spec.stage_table}", spec)
        stored.start(given)
        return stored

    def restarted(self) -> "Job":
        """The same run started again on the same warehouse."""
        return Job(self.spark, self.tables_dir, self.clock.utc, warehouse=self.warehouse)

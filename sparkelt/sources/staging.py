"""Staging tables stored by load day.

    <table>/load_day=2024-11-07/load_run=20241107T130000Z/part-*.parquet

Each run appends its rows as partitions of its own, so a restarted run replaces what it had half written and nothing
else.  Readers open only the folders of the days they keep: expired days are neither read nor listed, and kept days are
never written again.  Rows without a load time have a partition of their own and are kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.functions.timefns import load_date
from sparkelt.sources.warehouse import FileSystem
from sparkelt.tables import TableSpec

DAY, RUN = "load_day", "load_run"
UNDATED = "__HIVE_DEFAULT_PARTITION__"
STARTED = "_STARTED"


class StagingTable:
    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark, self.path, self.spec = spark, path.rstrip("/"), spec
        self._files = FileSystem(spark, self.path)
        self._written: set[str] = set()

    def start(self, rows: DataFrame) -> None:
        """Give the table its first rows, unless it has been started before."""
        if not self._files.exists(f"{self.path}/{STARTED}"):
            self.add(rows, "given")
            self._files.touch(f"{self.path}/{STARTED}")

    def add(self, rows: DataFrame, run_tag: str) -> None:
        """Append ``rows`` as the load of one run; the same run's earlier rows of these days are replaced."""
        dated = rows.select(*self.spec.names, "loaded_at", load_date(F.col("loaded_at")).alias(DAY), F.lit(run_tag).alias(RUN))
        self._written.add(run_tag)
        dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY, RUN).parquet(self.path)

    def days(self) -> list[str]:
        """The load days stored, as folder names; there are as many as days were kept."""
        return [name for name in self._files.list_names(self.path, dirs=True) if name.startswith(f"{DAY}=")]

    def dates(self) -> set[dt.date]:
        """The days of which rows are stored; rows without a load time have none."""
        return {dt.date.fromisoformat(name[len(DAY) + 1:]) for name in self.days() if name != f"{DAY}={UNDATED}"}

    def read_day(self, day: dt.date) -> DataFrame:
        """The rows loaded on one day, which must be among ``dates``; no other day's files are opened."""
        schema = self.spec.stage_schema.add(DAY, "date").add(RUN, "string")
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(f"{self.path}/{DAY}={day}").drop(RUN)

    def read(self, since: dt.date | None = None) -> DataFrame:
        """The rows loaded on ``since`` or later, and those without a load time, with their day in ``load_day``."""
        kept = [day for day in self.days() if since is None or day >= f"{DAY}={since}" or day == f"{DAY}={UNDATED}"]
        schema = self.spec.stage_schema.add(DAY, "date").add(RUN, "string")
        if not kept:
            return self.spark.createDataFrame([], schema).drop(RUN)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{day}" for day in kept]).drop(RUN)

    def drop_days_before(self, day: dt.date) -> None:
        """Delete the expired partitions that this object wrote.

        Those of earlier runs are only left out by ``read``; a lifecycle rule of the storage may remove them.
        """
        for name in self.days():
            if name < f"{DAY}={day}" and name != f"{DAY}={UNDATED}":
                for run_tag in self._written:
                    self._files.delete(f"{self.path}/{name}/{RUN}={run_tag}")

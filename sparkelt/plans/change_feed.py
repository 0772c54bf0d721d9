"""Bronze changes for readers that come when they like.

Every bronze refresh appends its row changes to a log.  A reader gets the net changes since its own last read: a row that
came and went in between gives nothing.  Log entries and reads are committed snapshots of the warehouse, named by run
time, so a reader's last committed read is its position in the log, and a read that is repeated returns the same rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.operators.changes import DELETE, INSERT
from sparkelt.plans.common import Job
from sparkelt.plans.daily import bronze_by_day
from sparkelt.sources.warehouse import Warehouse
from sparkelt.tables import CUSTOMERS, PRODUCTS, SALES, STORES

FEED_TABLES = (CUSTOMERS, PRODUCTS, STORES, SALES)
FEED_COLUMNS = {name: type_name for spec in FEED_TABLES for name, type_name in spec.columns}


class ChangeFeed:
    """The change log of a warehouse's bronze tables and the positions of its readers."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def append(self, before: dict[str, DataFrame], after: dict[str, DataFrame], run_tag: str) -> None:
        """Log how the bronze tables of ``after`` differ from ``before``, row by row, load times aside."""
        def changes(spec) -> DataFrame:
            # Netted by the table's own columns: those of other tables would only widen the rows that are shuffled.
            signed = before[spec.entity].select(*spec.names, F.lit(-1).alias("change")).unionByName(
                after[spec.entity].select(*spec.names, F.lit(1).alias("change")))
            return self._netted(signed, spec.names).select(F.lit(f"{spec.entity}_bronze").alias("table_name"), *[
                F.col(c) if c in spec.names else F.lit(None).cast(t).alias(c) for c, t in FEED_COLUMNS.items()], "change")

        changed = [changes(spec) for spec in FEED_TABLES if before[spec.entity] is not after[spec.entity]]
        self.warehouse.write(reduce(lambda a, b: a.unionByName(b), changed), "change_log", "bronze", run_tag)

    def read(self, reader: str, run_tag: str) -> DataFrame:
        """The net changes that ``reader`` has not seen, up to the run of ``run_tag``; this becomes its position."""
        position = self.warehouse.latest_before("reads", reader, run_tag) or ""
        missed = [tag for tag in self.warehouse.runs("change_log", "bronze") if position < tag <= run_tag]
        log = self.warehouse.read("change_log", "bronze", missed[0]) if missed else None
        for tag in missed[1:]:
            log = log.unionByName(self.warehouse.read("change_log", "bronze", tag))
        if log is None:
            raise ValueError(f"no run up to {run_tag} is in the change log that {reader} has not read")
        # The entry of a single run is net already.
        net = log if len(missed) == 1 else self._netted(log, ["table_name", *FEED_COLUMNS])
        return self.warehouse.write(net, "reads", reader, run_tag)

    @staticmethod
    def _netted(log: DataFrame, cols) -> DataFrame:
        return log.groupBy(*cols).agg(F.sum("change").alias("change")).where("change <> 0")


def bronze_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replays the staged days into the change log while two readers follow it, one daily, one that misses two runs each time."""
    job = Job(spark, tables_dir)
    feed, before, reads = ChangeFeed(job.warehouse), None, []
    days = list(bronze_by_day(job, {spec.entity: job.table(spec.stage_table) for spec in FEED_TABLES}))
    for number, (day, bronze) in enumerate(days):
        if before is not None:
            tag = f"{dt.datetime.combine(day, dt.time(13)):%Y%m%dT%H%M%SZ}"
            feed.append(before, bronze, tag)
            readers = ["daily"] + ["late"] * (number % 3 == 0 or number == len(days) - 1)
            reads += [(reader, day, feed.read(reader, tag)) for reader in readers]
        before = bronze
    if not reads:
        empty = ", ".join(f"{c} {t}" for c, t in FEED_COLUMNS.items())
        reads = [("daily", dt.date.min, spark.createDataFrame([], f"table_name string, {empty}, change bigint"))]
    return reduce(lambda a, b: a.unionByName(b), [
        rows.select(F.lit(reader).alias("reader"), F.lit(day).alias("read_date"), "table_name",
                    F.when(F.col("change") > 0, INSERT).otherwise(DELETE).alias("action"), *FEED_COLUMNS)
        for reader, day, rows in reads])

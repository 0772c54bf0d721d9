"""A staging load that stops and restarts while new files arrive."""

import pytest
from pyspark.sql import functions as F

from sparkelt.plans.common import Job, RunInterrupted
from sparkelt.plans.ingest import load_table
from sparkelt.tables import STORES


def test_file_arriving_before_the_restart_waits_for_the_next_load(spark, small_dir):
    job = Job(spark, small_dir, stop_before=f"loads:{STORES.stage_table}")
    staging, files, ledger = (job.table(t) for t in (STORES.stage_table, "stage_files", "load_ledger"))
    with pytest.raises(RunInterrupted):
        load_table(job, STORES, staging, files, ledger)
    stores = files.where(F.col("file_path").contains("/stores"))
    late = stores.withColumn("file_path", F.regexp_replace("file_path", "stores[^/]*$", "stores_late.csv"))
    files = files.unionByName(late.limit(1))
    again = job.restarted()
    staged, loaded, failed = load_table(again, STORES, staging, files, ledger)
    assert not failed
    paths = {r.file_path for r in loaded.collect()}
    assert paths and not any("late" in path for path in paths)
    loads = again.warehouse.read("loads", STORES.stage_table, again.clock.tag)
    assert {r.file_path for r in loads.select("file_path").distinct().collect()} <= paths
    ledger = ledger.unionByName(loaded.select(ledger.columns))
    following = Job(spark, small_dir)
    _, loaded, _ = load_table(following, STORES, staging, files, ledger)
    assert ["late" in r.file_path for r in loaded.collect()] == [True]

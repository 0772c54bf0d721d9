"""Whole-run behaviour: aborted loads, restarts and exactly-once staging."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from sparkelt.plans import bronze, daily, ingest
from sparkelt.plans.common import Job
from sparkelt.tables import SALES


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bad_value_aborts_only_that_tables_load(spark, small_dir):
    bad = ingest.validate_stage_records(spark, small_dir)
    bad_products = bad.where(F.col("file_path").contains("products")).count()
    staged = ingest.refresh_staging_products(spark, small_dir)
    new_rows = staged.where(F.to_date("loaded_at") == "2024-11-07").count()
    assert (bad_products > 0) == (new_rows == 0)


def test_resumed_staging_load_equals_uninterrupted(spark, small_dir):
    plain = ingest.refresh_staging_sales(spark, small_dir)
    for stop in ("loads:sales_stage", "staging:sales_stage", "staging:load_ledger"):
        assert _same_rows(plain, ingest.resume_staging_load(spark, small_dir, stop_before=stop))


def test_ledger_gets_one_row_per_loaded_file_version(spark, small_dir):
    job = Job(spark, small_dir)
    ledger = job.table("load_ledger")
    staged, loaded, failed = ingest.load_table(job, SALES, job.table(SALES.stage_table), job.table("stage_files"),
                                               ledger)
    written = ingest.extend_ledger(job, ledger, [loaded])
    assert written.count() == ledger.count() + loaded.count()
    again = job.restarted()
    assert ingest.extend_ledger(again, ledger, [loaded]).count() == written.count()


@pytest.mark.parametrize("stop", ["staging:store_stage", "bronze:sales_bronze", "silver:sales_scd"])
def test_restarted_daily_run_equals_uninterrupted(spark, small_dir, stop):
    plain = daily.daily_run(spark, small_dir)
    assert _same_rows(plain, daily.daily_run_restart(spark, small_dir, stop_before=stop))


def test_replayed_silver_has_one_current_version_per_key(spark, small_dir):
    customers = daily.replay_silver_from_staging(spark, small_dir)
    current = customers.where("current_flag_status = 'True'")
    assert current.count() == current.select("customer_id", "date_of_birth").distinct().count()
    assert customers.select("surrogate_key").distinct().count() == customers.count()


def _files(df):
    return {r[0] for r in df.select(F.input_file_name()).distinct().collect()}


def test_staging_load_writes_only_its_day_and_leaves_expired_days_out(spark, small_dir):
    first = Job(spark, small_dir, dt.datetime(2024, 11, 7, 13))
    ledger, given, files = (first.table(t) for t in ("load_ledger", SALES.stage_table, "stage_files"))
    stored = first.staging(SALES, given)
    before = _files(stored.read())
    staged, loaded, _ = ingest.load_table(first, SALES, given, files, ledger)
    own = _files(staged) - before
    assert before <= _files(staged) and own and all("load_day=2024-11-07/" in f for f in own)
    later = Job(spark, small_dir, dt.datetime(2024, 11, 19, 13), warehouse=first.warehouse)
    staged2, loaded2, _ = ingest.load_table(later, SALES, given, files, ledger.unionByName(loaded))
    assert loaded2.count() == 0
    # Expired days are not even among the files that Spark would list; undated rows stay.
    assert not any("load_day=20" in f for f in staged2.inputFiles())
    assert staged2.where("loaded_at IS NOT NULL").count() == 0


def test_bronze_reads_one_day_of_staging(spark, small_dir):
    job = Job(spark, small_dir)
    staged = job.staging(SALES, job.table(SALES.stage_table)).read()
    plan = bronze.bronze_table(staged, SALES)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*load_day#\d+ = Subquery", plan)


def test_runs_build_on_each_other(spark, small_dir, tmp_path):
    root, times = str(tmp_path / "warehouse"), [dt.datetime(2024, 11, d, 13) for d in (6, 7, 8)]
    first = daily.run_on(spark, small_dir, root, times[0], load_files=False)["sales"]
    second = daily.run_on(spark, small_dir, root, times[1])["sales"]
    assert _same_rows(second, daily.catch_up_missed_run(spark, small_dir))
    written = sorted(os.walk(root))
    assert _same_rows(second, daily.run_on(spark, small_dir, root, times[1])["sales"])
    assert [d for d in sorted(os.walk(root)) if "staging_days" not in d[0]] == [d for d in written if "staging_days" not in d[0]]
    # What the first run opened and the second closed is one row with both times.
    opened = first.where("start_time = timestamp_ntz'2024-11-06 07:00:00'")
    closed = second.join(opened.select("surrogate_key"), "surrogate_key").where("current_flag_status = 'False'")
    assert second.count() >= first.count() and opened.count() > 0
    assert closed.where("end_time <> timestamp_ntz'2024-11-07 07:00:00'").count() == 0
    # A day without new files changes nothing.
    assert _same_rows(second.select("surrogate_key", "current_flag_status"),
                      daily.run_on(spark, small_dir, root, times[2])["sales"].select("surrogate_key", "current_flag_status"))


def test_empty_staging_closes_nothing(spark, small_dir, tmp_path):
    for source in os.listdir(small_dir):
        name = source.split(".")[0]
        df = spark.read.parquet(f"{small_dir}/{source}")
        if name in ("store_stage", "customer_stage", "stage_files"):
            df = df.limit(0)
        if name.endswith(("_stage", "_scd", "_ledger", "_files")):
            df.write.parquet(str(tmp_path / "tables" / source))
    silver = daily.run_on(spark, str(tmp_path / "tables"), str(tmp_path / "warehouse"), dt.datetime(2024, 11, 7, 13))
    for entity, table in (("stores", "store_scd"), ("customers", "customer_scd")):
        assert _same_rows(silver[entity], spark.read.parquet(f"{small_dir}/{table}.parquet"))
    was = spark.read.parquet(f"{small_dir}/sales_scd.parquet").where("current_flag_status = 'True'").count()
    assert silver["sales"].where("current_flag_status = 'True'").count() >= was > 0

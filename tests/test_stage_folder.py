"""Loading a real folder of exports."""

import datetime as dt
import os

from pyspark.sql import functions as F

from sparkelt.plans import ingest
from sparkelt.plans.common import Job
from sparkelt.sources import stage
from sparkelt.sources.warehouse import Warehouse
from sparkelt.tables import STAGED


def lay_out(rows, folder):
    for row in rows:
        path = os.path.join(folder, row.file_path)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as file:
            file.write(row.content)


def test_folder_load_equals_the_files_records(spark, small_dir, tmp_path):
    files = spark.read.parquet(f"{small_dir}/stage_files.parquet")
    lay_out(files.collect(), tmp_path)
    # A made-up export without records, and one of no known table.
    lay_out([type("Row", (), {"file_path": f"exports/{name}", "content": "a,b\n"}) for name in ("stores_9.csv", "notes.csv")], tmp_path)
    got = {r.file_path: tuple(r)[1:] for r in ingest.load_new_warehouse(spark, str(tmp_path)).collect()}
    bad = {r.file_path: r["count"] for r in ingest.validate_stage_records(spark, small_dir).groupBy("file_path").count().collect()}
    aborted = {path.rsplit("/", 1)[1].split("_")[0].split(".")[0] for path in bad}
    expected = {"exports/stores_9.csv": ("stores", 0, 0, 0), "exports/notes.csv": ("notes", 0, 0, 0)}
    for r in ingest.stage_file_profile(spark, small_dir).collect():
        table = r.file_path.rsplit("/", 1)[1].split("_")[0].split(".")[0]
        expected[r.file_path] = (table, r.records, bad.get(r.file_path, 0), 0 if table in aborted else r.records)
    assert got == expected


def test_only_new_files_are_opened(spark, tmp_path, monkeypatch):
    folder, tables = str(tmp_path / "stage"), {s.entity: spark.createDataFrame([], s.stage_schema) for s in STAGED}
    row = lambda name, text: type("Row", (), {"file_path": name, "content": text})
    lay_out([row("1/stores_1.csv", 'STORE_ID,STORE_NAME\nST1,"Corner\nshop"\nST2,\n')], folder)
    warehouse, ledger = Warehouse(spark, str(tmp_path / "warehouse")), spark.createDataFrame([], ingest.LEDGER_SCHEMA)
    job = Job(spark, folder, dt.datetime(2024, 11, 7, 13), warehouse)
    assert [tuple(r) for r in ingest.load_folder(job, folder, tables, ledger).collect()] == [("1/stores_1.csv", "stores", 2, 0, 2)]
    lay_out([row("2/stores_2.csv", "STORE_ID,STORE_NAME\nST3,Kiosk\n")], folder)
    opened, read = [], stage.read_stage_dir
    monkeypatch.setattr(stage, "read_stage_dir", lambda spark, root, paths: opened.extend(paths) or read(spark, root, paths))
    later = Job(spark, folder, dt.datetime(2024, 11, 8, 13), warehouse)
    assert ingest.load_folder(later, folder, tables, later.latest("staging", "load_ledger")).count() == 1
    assert opened == ["2/stores_2.csv"]
    stores = later.staging(STAGED[3], tables["stores"]).read().orderBy("store_id")
    assert [tuple(r) for r in stores.select("store_id", "store_name", F.dayofmonth("load_day")).collect()] == [
        ("ST1", "Corner\nshop", 7), ("ST2", None, 7), ("ST3", "Kiosk", 8)]

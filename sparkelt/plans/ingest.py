"""Staging loads: from stage files to typed, time-stamped staging rows.

A daily load takes the stage files whose (path, size, modification time)
the load ledger has not seen, parses their records, converts the fields by
position to the table's types and appends them with the run's local time.
A value that does not convert aborts the whole table's load for the day.
Then rows older than the retention window are purged.

The load is written in three committed steps: the new rows with their
source file (``loads``), the staging table's new partition, and the ledger.  A restart
of the same run reuses every committed step, so no file is appended twice and
the ledger ends with exactly one row per loaded file version.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.functions.conversion import DECIMAL_SHAPE, converted, fails
from sparkelt.functions.timefns import retention_cutoff, to_local_time, ts_lit
from sparkelt.plans.common import NEXT_RUN_UTC, Job, RunInterrupted
from sparkelt.plans.concurrency import run_steps
from sparkelt.sources import stage
from sparkelt.tables import CALENDAR, CUSTOMERS, PRODUCTS, SALES, STAGED, STORES, TableSpec

LEDGER_COLUMNS = ["file_path", "size_bytes", "modified_at", "loaded_at_utc"]
LEDGER_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp_ntz, loaded_at_utc timestamp_ntz"


# ---------------------------------------------------------------- operators


def positional_values(spec: TableSpec):
    """The raw text of the table's columns, by position (missing fields are NULL)."""
    return [(name, type_name, F.try_element_at(F.col("fields"), F.lit(i + 1)))
            for i, (name, type_name) in enumerate(spec.columns)]


def typed_rows(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Records converted to the table's columns (extra fields ignored)."""
    return records.select(
        "file_path", *[converted(raw, t).alias(name) for name, t, raw in positional_values(spec)])


def value_failures(records: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per non-NULL field text that does not convert to its column's type."""
    checks = [
        F.struct(F.lit(name).alias("column_name"), raw.alias("value"), fails(raw, t).alias("bad"))
        for name, t, raw in positional_values(spec) if t != "string"
    ]
    if not checks:
        return records.select("file_path", "record_no", F.lit(None).cast("string").alias("column_name"),
                              F.lit(None).cast("string").alias("value")).limit(0)
    return (
        records.select("file_path", "record_no", F.explode(F.array(*checks)).alias("c"))
        .where("c.bad")
        .select("file_path", "record_no", "c.column_name", "c.value")
    )


def table_files(stage_files: DataFrame, spec: TableSpec) -> DataFrame:
    return stage_files.where(stage.table_name(F.col("file_path")) == spec.file_prefix)


def failed_values(spec: TableSpec):
    """How many of a record's values do not convert to their column's type."""
    checks = [fails(raw, t).cast("int") for _, t, raw in positional_values(spec) if t != "string"]
    return reduce(lambda a, b: a + b, checks, F.lit(0))


def load_table(job: Job, spec: TableSpec, staging: DataFrame, stage_files: DataFrame,
               ledger: DataFrame) -> tuple[DataFrame, DataFrame, bool]:
    """Append the table's new stage files to staging and purge expired rows.

    ``staging`` is the table that a warehouse without staging starts from.
    Returns the retained staging rows with their ``load_day``, the ledger rows
    of the files loaded and whether the load was aborted by a value that does
    not convert.

    The list of files to load is committed first; a restarted load reads the
    same files and records exactly those, whatever has arrived since.  They are
    parsed once: their converted rows are written with their number of failed
    values, and the load counts only if no row has any.  The new rows become a
    partition of their own, and expired days are left out when reading.
    """
    version = ["file_path", "size_bytes", "modified_at"]
    chosen = job.write(table_files(stage.new_files(stage_files, ledger), spec).select(*version),
                       "load_files", spec.stage_table)
    records = stage.parse_records(table_files(stage_files, spec).join(chosen, version, "left_semi"))
    converted_rows = records.select(
        "file_path", *[converted(raw, t).alias(name) for name, t, raw in positional_values(spec)],
        failed_values(spec).alias("failed_values"))
    loads = job.write(converted_rows.withColumn("loaded_at", ts_lit(job.clock.local)), "loads", spec.stage_table)
    failed = not loads.where("failed_values > 0").isEmpty()
    stored = job.staging(spec, staging)
    job.about_to_write("staging", spec.stage_table)
    if failed:
        chosen = chosen.limit(0)
    else:
        stored.add(loads, job.clock.tag)
    staged = stored.read(since=retention_cutoff(job.clock.today).date())
    return staged, chosen.withColumn("loaded_at_utc", ts_lit(job.clock.utc)), failed


def load_folder(job: Job, folder: str, staging: dict[str, DataFrame], ledger: DataFrame) -> DataFrame:
    """Load the new CSV exports below ``folder`` into the five staging tables; one row per file tells what it brought.

    The folder is listed first, and only files that the ledger has not seen are opened, each once.  Their paths, not their
    texts, pass through the driver.  ``failed_values`` are the values that keep a table's files from loading; then
    ``loaded_rows`` is 0 for all of them.  Files of no known table are listed without records.
    """
    files = job.write(stage.new_files(stage.list_stage_dir(job.spark, folder), ledger).select(
        "file_path", "size_bytes", "modified_at", stage.table_name(F.col("file_path")).alias("table_name")), "stage", "new_files")
    paths: dict[str, list[str]] = {}
    for row in files.select("table_name", "file_path").toLocalIterator():
        paths.setdefault(row.table_name, []).append(row.file_path)

    def load(spec: TableSpec) -> tuple[DataFrame, DataFrame]:
        texts = stage.read_stage_dir(job.spark, folder, paths.get(spec.file_prefix, []))
        _, loaded, failed = load_table(job, spec, staging[spec.entity], texts, ledger)
        rows = job.warehouse.read("loads", spec.stage_table, job.clock.tag)
        return loaded, rows.groupBy("file_path").agg(
            F.count(F.lit(1)).alias("records"), F.sum("failed_values").alias("failed_values"),
            (F.lit(0) if failed else F.count(F.lit(1))).cast("bigint").alias("loaded_rows"))

    loads = run_steps({spec.entity: (lambda spec=spec: load(spec)) for spec in STAGED})
    extend_ledger(job, ledger, [loaded for loaded, _ in loads.values()])
    brought = reduce(lambda a, b: a.unionByName(b), [report for _, report in loads.values()])
    return files.select("file_path", "table_name").join(brought, "file_path", "left").fillna(0)


def load_new_warehouse(spark: SparkSession, folder: str, run_at_utc: dt.datetime = NEXT_RUN_UTC) -> DataFrame:
    """Load a folder of CSV exports into five empty staging tables with an empty ledger; one row per file."""
    job = Job(spark, folder, run_at_utc)
    staging = {spec.entity: spark.createDataFrame([], spec.stage_schema) for spec in STAGED}
    return load_folder(job, folder, staging, spark.createDataFrame([], LEDGER_SCHEMA))


def extend_ledger(job: Job, ledger: DataFrame, loaded: list[DataFrame]) -> DataFrame:
    rows = reduce(lambda a, b: a.unionByName(b), [ledger.select(*LEDGER_COLUMNS), *loaded])
    return job.write(rows, "staging", "load_ledger")


# ---------------------------------------------------------------- stage reports


def _stage(job: Job) -> DataFrame:
    return job.table("stage_files")


def list_stage_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stage file with its table, export date, size and modification time."""
    return stage.list_files(_stage(Job(spark, tables_dir)))


def find_new_stage_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage files still to load: no ledger row matches their path, size and time."""
    job = Job(spark, tables_dir)
    return stage.new_files(_stage(job).drop("content"), job.table("load_ledger")).select(
        "file_path", "size_bytes", "modified_at", "reloaded")


def parse_stage_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data record of every stage file, split into fields."""
    return stage.parse_records(_stage(Job(spark, tables_dir))).select("file_path", "record_no", "fields")


def stage_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header, record count, short and long records and NULL fields of each stage file.

    Computed per file row with array functions: no shuffle.
    """
    per_file = stage.parsed_files(_stage(Job(spark, tables_dir))).select(
        "file_path", "header", F.transform("data", lambda r: stage.fields(r)).alias("rows"))
    width = F.size("header")
    sized = F.col("rows")
    return per_file.select(
        "file_path",
        F.array_join("header", ",").alias("header_text"),
        F.size("rows").cast("bigint").alias("records"),
        F.size(F.filter(sized, lambda f: F.size(f) < width)).cast("bigint").alias("short_records"),
        F.size(F.filter(sized, lambda f: F.size(f) > width)).cast("bigint").alias("long_records"),
        F.aggregate(sized, F.lit(0).cast("bigint"),
                    lambda acc, f: acc + F.size(F.filter(f, lambda v: v.isNull()))).alias("null_fields"),
    ).withColumnRenamed("header_text", "header")


def validate_stage_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stage value that does not convert to its staging column's type."""
    job = Job(spark, tables_dir)
    records = stage.parse_records(_stage(job).withColumn("__t", stage.table_name(F.col("file_path"))), keep=("__t",))
    frames = [value_failures(records.where(F.col("__t") == spec.file_prefix), spec) for spec in STAGED]
    return reduce(lambda a, b: a.unionByName(b), frames)


def _digits_after_point(text):
    return F.length(F.regexp_extract(text, r"\.([0-9]*)$", 1))


def _digits_before_point(text):
    return F.length(F.regexp_extract(text, r"^[+-]?0*([0-9]*)", 1))


def infer_columns(stage_files: DataFrame) -> DataFrame:
    """Column names, types and nullability of each stage table, inferred from its files.

    Names come from the header of the table's file with the smallest path.
    Types are decided by one aggregate per table and header position.
    """
    files = stage_files.withColumn("table_name", stage.table_name(F.col("file_path")))
    per_file = stage.parsed_files(files, keep=("table_name",))
    first = per_file.groupBy("table_name").agg(F.min(F.struct("file_path", "header")).alias("f")).select(
        "table_name", F.col("f.header").alias("header"))
    names = first.select("table_name", F.posexplode("header").alias("pos", "column_name"))
    records = per_file.select("table_name", F.explode("data").alias("record")).select(
        "table_name", stage.fields(F.col("record")).alias("fields"))
    total = records.groupBy("table_name").agg(F.count(F.lit(1)).alias("__records"))
    values = records.select("table_name", F.posexplode("fields").alias("pos", "v"))
    stats = values.groupBy("table_name", "pos").agg(
        F.count(F.lit(1)).alias("present"),
        F.count("v").alias("non_null"),
        F.count(F.when(converted(F.col("v"), "date").isNotNull(), 1)).alias("dates"),
        F.count(F.when(F.col("v").rlike(DECIMAL_SHAPE), 1)).alias("numbers"),
        F.max(F.when(F.col("v").rlike(DECIMAL_SHAPE), _digits_after_point(F.col("v")))).alias("scale"),
        F.max(F.when(F.col("v").rlike(DECIMAL_SHAPE), _digits_before_point(F.col("v")))).alias("int_digits"),
    )
    joined = names.join(stats, ["table_name", "pos"], "left").join(total, "table_name", "left")
    non_null = F.coalesce(F.col("non_null"), F.lit(0))
    precision = F.greatest(F.col("scale") + F.col("int_digits"), F.lit(1))
    type_name = (
        F.when(non_null == 0, F.lit("TEXT"))
        .when(F.col("dates") == non_null, F.lit("DATE"))
        .when(F.col("numbers") == non_null,
              F.format_string("NUMBER(%d, %d)", precision, F.col("scale")))
        .otherwise(F.lit("TEXT"))
    )
    nullable = (non_null < F.coalesce(F.col("__records"), F.lit(0))) | (
        F.coalesce(F.col("present"), F.lit(0)) < F.coalesce(F.col("__records"), F.lit(0)))
    return joined.select(
        "table_name", (F.col("pos") + 1).cast("int").alias("position"), "column_name",
        type_name.alias("type"), nullable.alias("nullable"))


def infer_stage_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred column names, types and nullability per stage table and position."""
    return infer_columns(_stage(Job(spark, tables_dir)))


def describe_columns(inferred: DataFrame) -> DataFrame:
    """Each table's inferred columns as one DDL column list (quoted name, space, type)."""
    entry = F.concat(F.lit('"'), F.regexp_replace(F.coalesce("column_name", F.lit("")), '"', '""'), F.lit('" '),
                     F.col("type"))
    per_table = inferred.groupBy("table_name").agg(
        F.array_sort(F.collect_list(F.struct("position", entry.alias("e")))).alias("cols"))
    return per_table.select("table_name", F.array_join(F.transform("cols", lambda c: c["e"]), ",\n").alias(
        "columns_ddl"))


def describe_stage_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stage table's inferred columns rendered as a DDL column list."""
    return describe_columns(infer_columns(_stage(Job(spark, tables_dir))))


def records_as_objects(records: DataFrame) -> DataFrame:
    """Each record as a JSON object from header names to field texts, in header order.

    NULL and missing fields are left out, fields beyond the header dropped, and
    a repeated header name keeps its last position.
    """
    entries = F.transform(F.col("header"), lambda name, i: F.struct(
        name.alias("key"), F.try_element_at(F.col("fields"), i + 1).alias("value"),
        F.array_contains(F.slice(F.col("header"), i + 2, F.greatest(F.size("header") - i - 1, F.lit(1))),
                         name).alias("later")))
    kept = F.filter(entries, lambda e: e["key"].isNotNull() & e["value"].isNotNull() & ~F.coalesce(
        e["later"], F.lit(False)))
    obj = F.to_json(F.map_from_entries(F.transform(kept, lambda e: F.struct(e["key"], e["value"]))))
    return records.select("file_path", "record_no", obj.alias("object"))


def stage_records_as_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stage data record as a JSON object keyed by its file's header names."""
    return records_as_objects(stage.parse_records(_stage(Job(spark, tables_dir))))


def local_load_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger load times converted from UTC to local wall-clock time and load date."""
    ledger = Job(spark, tables_dir).table("load_ledger")
    local = to_local_time(F.col("loaded_at_utc"))
    return ledger.select("file_path", "loaded_at_utc", local.alias("loaded_at_local"),
                         F.to_date(local).alias("load_date"))


# ---------------------------------------------------------------- staging loads


def _staging_job(spark: SparkSession, tables_dir: str, spec: TableSpec) -> DataFrame:
    return _load_and_record(Job(spark, tables_dir), spec)


def refresh_staging_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append new customers exports to staging, then purge rows older than seven days."""
    return _staging_job(spark, tables_dir, CUSTOMERS)


def refresh_staging_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append new products exports to staging, then purge rows older than seven days."""
    return _staging_job(spark, tables_dir, PRODUCTS)


def refresh_staging_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append new sales exports to staging, then purge rows older than seven days."""
    return _staging_job(spark, tables_dir, SALES)


def refresh_staging_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append new stores exports to staging, then purge rows older than seven days."""
    return _staging_job(spark, tables_dir, STORES)


def refresh_staging_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append new dimdates exports to calendar staging, then purge rows older than seven days."""
    return _staging_job(spark, tables_dir, CALENDAR)


def resume_staging_load(spark: SparkSession, tables_dir: str, stop_before: str = "staging:sales_stage") -> DataFrame:
    """Stop the sales staging load before one of its writes, restart it, return the final staging.

    The restarted run finds the writes its first attempt committed and reuses
    them, so every new file is appended exactly once and the ledger gets one
    row per loaded file version.
    """
    job = Job(spark, tables_dir, stop_before=stop_before)
    try:
        _load_and_record(job, SALES)
    except RunInterrupted:
        pass
    return _load_and_record(job.restarted(), SALES)


def _load_and_record(job: Job, spec: TableSpec) -> DataFrame:
    ledger = job.table("load_ledger")
    staged, loaded, _ = load_table(job, spec, job.table(spec.stage_table), _stage(job), ledger)
    extend_ledger(job, ledger, [loaded])
    return staged.select(*spec.names, "loaded_at")


# The same results stated in SQL (DuckDB) over the input tables; the tests compare the jobs with them.

LIST_STAGE_FILES_SQL = """
SELECT file_path, regexp_extract(file_path, '([^/_.]*)[^/]*$', 1) AS table_name,
       TRY_CAST(regexp_extract(file_path, '([^/]*)/[^/]*$', 1) AS DATE) AS export_date, size_bytes, modified_at
FROM stage_files
"""

FIND_NEW_STAGE_FILES_SQL = """
SELECT s.file_path, s.size_bytes, s.modified_at,
       EXISTS (SELECT 1 FROM load_ledger l WHERE l.file_path = s.file_path) AS reloaded
FROM stage_files s
WHERE NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.file_path = s.file_path AND l.size_bytes = s.size_bytes
                  AND l.modified_at = s.modified_at)
"""

LOCAL_LOAD_TIMES_SQL = """
SELECT file_path, loaded_at_utc,
       timezone('America/Chicago', timezone('UTC', loaded_at_utc)) AS loaded_at_local,
       CAST(timezone('America/Chicago', timezone('UTC', loaded_at_utc)) AS DATE) AS load_date
FROM load_ledger
"""

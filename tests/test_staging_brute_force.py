"""Staging loads and approximate reports against brute-force Python on the real tables."""

import datetime as dt
import os
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from sparkelt.plans import ingest, staging_reports
from sparkelt.tables import STAGED

from brute_csv import fits, parse_file

RUN_LOCAL = dt.datetime(2024, 11, 7, 7, 0)
CUTOFF = dt.datetime(2024, 10, 31)


def _convert(value, type_name):
    if value is None or type_name == "string":
        return value
    if type_name == "date":
        return dt.date.fromisoformat(value)
    if type_name == "bigint":
        return int(value)
    s = int(re.search(r",\s*(\d+)\)", type_name).group(1))
    return float(Decimal(value).quantize(Decimal(1).scaleb(-s), rounding=ROUND_HALF_UP))


def _norm(row):
    return tuple(float(v) if isinstance(v, Decimal) else v for v in row)


@pytest.mark.parametrize("spec", STAGED, ids=[s.stage_table for s in STAGED])
def test_staging_load_matches_brute_force(spark, small_dir, spec):
    stage = spark.read.parquet(f"{small_dir}/stage_files.parquet").collect()
    ledger = {(r.file_path, r.size_bytes, r.modified_at)
              for r in spark.read.parquet(f"{small_dir}/load_ledger.parquet").collect()}
    new_rows, failed = [], False
    for f in stage:
        if re.match(r"([^_.]*)", os.path.basename(f.file_path)).group(1) != spec.file_prefix:
            continue
        if (f.file_path, f.size_bytes, f.modified_at) in ledger:
            continue
        for rec in parse_file(f.content)[1]:
            values = [rec[i] if i < len(rec) else None for i in range(len(spec.columns))]
            if not all(fits(v, t) for v, (_, t) in zip(values, spec.columns)):
                failed = True
            new_rows.append(tuple(_convert(v, t) for v, (_, t) in zip(values, spec.columns)) + (RUN_LOCAL,))
    old = [_norm(r) for r in spark.read.parquet(f"{small_dir}/{spec.stage_table}.parquet")
           .select(*spec.names, "loaded_at").collect() if r.loaded_at is None or r.loaded_at >= CUTOFF]
    expected = Counter(old + ([] if failed else new_rows))
    job = getattr(ingest, f"refresh_staging_{spec.entity}")
    got = Counter(_norm(r) for r in job(spark, small_dir).select(*spec.names, "loaded_at").collect())
    assert got == expected


def test_approximate_distinct_ids_within_five_percent(spark, odd_dir):
    approx = {(r.table_name, r.load_date): r.approx_ids
              for r in staging_reports.approx_distinct_keys_per_load(spark, odd_dir).collect()}
    for spec in STAGED:
        exact = (spark.read.parquet(f"{odd_dir}/{spec.stage_table}.parquet")
                 .where(F.col("loaded_at").isNotNull())
                 .groupBy(F.to_date("loaded_at").alias("d")).agg(F.countDistinct(spec.id_col).alias("n")).collect())
        for r in exact:
            assert abs(approx[(spec.stage_table, r.d)] - r.n) <= 0.05 * r.n


def test_hot_keys_match_exact_shares(spark, odd_dir):
    sales = spark.read.parquet(f"{odd_dir}/sales_stage.parquet")
    total = sales.count()
    got = {(r.column_name, r.value): r.share for r in staging_reports.approx_hot_keys(spark, odd_dir).collect()}
    for col in ("customer_id", "product_id", "store_id"):
        for r in sales.where(F.col(col).isNotNull()).groupBy(col).count().collect():
            share = r["count"] / total
            if share >= 0.011:
                assert abs(got[(col, r[col])] - share) <= 0.1 * share
            if share < 0.009:
                assert (col, r[col]) not in got

"""Stage-file jobs against a brute-force Python reading of the same files."""

import json
import os
import re

import pytest

from sparkelt.plans import ingest
from sparkelt.tables import BY_PREFIX

from brute_csv import DECIMAL, fits, parse_file


def _files(spark, tables_dir):
    return [(r.file_path, r.content) for r in spark.read.parquet(f"{tables_dir}/stage_files.parquet").collect()]


def _table(path):
    return re.match(r"([^_.]*)", os.path.basename(path)).group(1)


@pytest.fixture(params=["small_dir", "odd_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_records_and_fields(spark, tables_dir):
    expected = {(p, i + 1): fields for p, text in _files(spark, tables_dir)
                for i, fields in enumerate(parse_file(text)[1])}
    got = {(r.file_path, r.record_no): list(r.fields) for r in ingest.parse_stage_records(spark, tables_dir).collect()}
    assert got == expected


def test_file_profile(spark, tables_dir):
    expected = {}
    for p, text in _files(spark, tables_dir):
        header, recs = parse_file(text)
        w = len(header)
        expected[p] = (",".join(h for h in header if h is not None), len(recs), sum(len(r) < w for r in recs),
                       sum(len(r) > w for r in recs), sum(v is None for r in recs for v in r))
    got = {r.file_path: (r.header, r.records, r.short_records, r.long_records, r.null_fields)
           for r in ingest.stage_file_profile(spark, tables_dir).collect()}
    assert got == expected


def test_records_as_objects_round_trip(spark, tables_dir):
    expected = {}
    for p, text in _files(spark, tables_dir):
        header, recs = parse_file(text)
        for i, rec in enumerate(recs):
            obj = {}
            for name, value in zip(header, rec):
                if name is not None:
                    obj.pop(name, None)
                    if value is not None:
                        obj[name] = value
            expected[(p, i + 1)] = obj
    got = {(r.file_path, r.record_no): json.loads(r.object)
           for r in ingest.stage_records_as_objects(spark, tables_dir).collect()}
    assert got == expected


def test_validation_failures(spark, tables_dir):
    expected = set()
    for p, text in _files(spark, tables_dir):
        spec = BY_PREFIX.get(_table(p))
        if spec is None:
            continue
        for i, rec in enumerate(parse_file(text)[1]):
            for pos, (name, type_name) in enumerate(spec.columns):
                value = rec[pos] if pos < len(rec) else None
                if not fits(value, type_name):
                    expected.add((p, i + 1, name, value))
    got = {(r.file_path, r.record_no, r.column_name, r.value)
           for r in ingest.validate_stage_records(spark, tables_dir).collect()}
    assert got == expected


def _infer(values, present, total):
    non_null = [v for v in values if v is not None]
    nullable = len(non_null) < total or present < total
    if not non_null:
        return "TEXT", nullable
    if all(fits(v, "date") for v in non_null):
        return "DATE", nullable
    if all(DECIMAL.match(v) for v in non_null):
        scale = max(len(v.split(".")[1]) if "." in v else 0 for v in non_null)
        ints = max(len(v.lstrip("+-").split(".")[0].lstrip("0")) for v in non_null)
        return f"NUMBER({max(scale + ints, 1)}, {scale})", nullable
    return "TEXT", nullable


def test_inferred_schema(spark, tables_dir):
    by_table = {}
    for p, text in sorted(_files(spark, tables_dir)):
        header, recs = parse_file(text)
        entry = by_table.setdefault(_table(p), {"header": header, "recs": []})
        entry["recs"].extend(recs)
    expected = {}
    for table, entry in by_table.items():
        total = len(entry["recs"])
        for pos, name in enumerate(entry["header"]):
            values = [r[pos] for r in entry["recs"] if pos < len(r)]
            expected[(table, pos + 1)] = (name, *_infer(values, len(values), total))
    got = {(r.table_name, r.position): (r.column_name, r.type, r.nullable)
           for r in ingest.infer_stage_schema(spark, tables_dir).collect()}
    assert got == expected

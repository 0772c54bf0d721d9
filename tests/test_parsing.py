"""CSV record and field rules, and text-to-type conversion."""

import brute_csv
from sparkelt.sources import stage

STAGE_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp_ntz, content string"

# Made-up export text exercising every quoting, NULL and width rule.
ODD_EXPORT = (
    'A,B,C\n'
    '  x  ," y ",NULL\n'
    '"p,q","say ""hi""",null\n'
    '"NULL",,""\n'
    'Null,"two\nlines",extra,more\n'
    'short\n'
)


def _records(spark, text, path="exports/2024-11-07/sales_001_002.csv"):
    df = spark.createDataFrame([(path, len(text), None, text)], STAGE_SCHEMA)
    return [(r.record_no, r.fields) for r in stage.parse_records(df).orderBy("record_no").collect()]


def test_fields_follow_the_csv_rules(spark):
    assert _records(spark, ODD_EXPORT) == [
        (1, ["x", " y ", None]),
        (2, ["p,q", 'say "hi"', None]),
        (3, [None, None, ""]),
        (4, ["Null", "two\nlines", "extra", "more"]),
        (5, ["short"]),
    ]


def test_empty_first_fields_and_stray_quotes_lose_nothing(spark):
    # Made-up lines: empty leading fields, inch marks, and a quote that never closes.
    text = 'A,B,C\n,b,c\n,\na,5" pipe\na,6" pipe\n"open,x\n' + ",".join(["v"] * 3000) + "\n"
    want = [[None, "b", "c"], [None, None], ["a", '5" pipe'], ["a", '6" pipe'], ['"open', "x"], ["v"] * 3000]
    assert [fields for _, fields in _records(spark, text)] == want
    assert brute_csv.parse_file(text)[1] == want


def test_header_only_and_missing_final_newline(spark):
    assert _records(spark, "A,B\n") == []
    assert _records(spark, "A,B\n1,2") == [(1, ["1", "2"])]


def test_long_quoted_field_does_not_overflow_the_regex(spark):
    name = "w" * 50_000 + '""' + "v" * 50_000
    assert _records(spark, f'A,B\n1,"{name}"\n') == [(1, ["1", "w" * 50_000 + '"' + "v" * 50_000])]


def test_table_name_and_export_date(spark):
    df = spark.createDataFrame(
        [("exports/2024-11-07/sales_003_001.csv", 1, None, ""), ("exports/2024-11-07/dimdates.csv", 1, None, ""),
         ("exports/bad-date/stores.csv", 1, None, "")], STAGE_SCHEMA)
    rows = {r.file_path: (r.table_name, r.export_date) for r in stage.list_files(df).collect()}
    assert rows["exports/2024-11-07/sales_003_001.csv"][0] == "sales"
    assert rows["exports/2024-11-07/dimdates.csv"][0] == "dimdates"
    assert str(rows["exports/2024-11-07/dimdates.csv"][1]) == "2024-11-07"
    assert rows["exports/bad-date/stores.csv"] == ("stores", None)


def test_stage_folder_reads_as_stage_rows(spark, tmp_path):
    # Made-up export files in a stage folder.
    day = tmp_path / "stage" / "exports" / "2024-11-07"
    day.mkdir(parents=True)
    text = 'STORE_ID,STORE_NAME\nST0001,"Online, main"\n'
    (day / "stores.csv").write_text(text, encoding="utf-8")
    (day / "notes.txt").write_text("not an export", encoding="utf-8")
    rows = stage.read_stage_dir(spark, str(tmp_path / "stage")).collect()
    assert [(r.file_path, r.size_bytes) for r in rows] == [("exports/2024-11-07/stores.csv", len(text.encode()))]
    assert _records(spark, rows[0].content) == [(1, ["ST0001", "Online, main"])]

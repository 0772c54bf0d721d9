"""The stage: exported CSV files waiting to be loaded.

A stage file arrives as one row (path, size, modification time and its whole
text).  Its records and fields are split JVM-side with Spark's regular
expression functions and higher-order array functions, so the parsing runs in
the executors, one file per row, with no Python in the loop.  The project's
CSV rules:

* fields are separated by commas and a record ends at a newline outside
  quotes; the first record is the header and an empty last line is no record;
* a field may be enclosed in double quotes, inside which a doubled quote is one
  quote and commas and newlines are data; spaces around the quotes are
  dropped, spaces inside are kept;
* unquoted fields lose leading and trailing spaces, and an empty one is NULL;
  a quoted empty field is the empty string;
* a field whose text is exactly ``NULL`` or ``null``, quoted or not, is NULL.

The patterns use possessive quantifiers throughout so that long quoted
names never make the regex engine backtrack or recurse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A field is quoted only if the quotes enclose all of it; any other quote is part of its text.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = r'(?: *+' + _QUOTED + r' *+(?=[,\n]|\z)|[^,\n]*+)'
# One record: fields up to a newline outside quotes.
RECORD_PATTERN = r'(' + _FIELD + r'(?:,' + _FIELD + r')*+)(?:\n|\z)'
# One field of a record that a comma was put in front of, so that no match is ever empty.
FIELD_PATTERN = r',( *+' + _QUOTED + r' *+(?=,|\z)|[^,]*+)'
_IS_QUOTED = r'^ *+' + _QUOTED + r' *+$'
NULL_TOKENS = ("NULL", "null")


def raw_records(content: Column) -> Column:
    """Every match of the record pattern, including the empty rest after a final newline."""
    return F.regexp_extract_all(content, F.lit(RECORD_PATTERN), 1)


def drop_empty_tail(found: Column) -> Column:
    """The records without the empty match after the final newline (an empty last line is no record)."""
    return F.when(F.element_at(found, -1) == "", F.slice(found, 1, F.size(found) - 1)).otherwise(found)


def records(content: Column) -> Column:
    """The records of a file's text as an array of strings (header first)."""
    return drop_empty_tail(raw_records(content))


def field_text(raw: Column) -> Column:
    """The text of one raw field: unquoted and unescaped, or trimmed (empty unquoted is NULL)."""
    inner = F.regexp_replace(F.regexp_extract(raw, r'(?s)^ *"(.*)" *$', 1), '""', '"')
    plain = F.trim(raw)
    return F.when(raw.rlike(_IS_QUOTED), inner).otherwise(F.when(plain != "", plain))


def field_value(raw: Column) -> Column:
    """The value of one raw field under the CSV rules above."""
    text = field_text(raw)
    return F.when(~text.isin(*NULL_TOKENS), text)


def fields(record: Column) -> Column:
    """The field values of one record as an array of strings.

    Two passes over the array, so each field's text is computed once (lambda
    bodies get no common-subexpression elimination).
    """
    texts = F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1), field_text)
    return F.transform(texts, lambda t: F.when(~t.isin(*NULL_TOKENS), t))


def table_name(path: Column) -> Column:
    """The export's table: the file name up to its first ``_`` or ``.``."""
    return F.regexp_extract(path, r"([^/_.]*)[^/]*$", 1)


def export_date(path: Column) -> Column:
    """The folder just above the file, read as a ``yyyy-MM-dd`` date."""
    return F.try_to_date(F.regexp_extract(path, r"([^/]*)/[^/]*$", 1), "yyyy-MM-dd")


def list_files(stage_files: DataFrame) -> DataFrame:
    """The stage's manifest: path, table, export date, size and modification time."""
    return stage_files.select(
        "file_path",
        table_name(F.col("file_path")).alias("table_name"),
        export_date(F.col("file_path")).alias("export_date"),
        "size_bytes",
        "modified_at",
    )


def parsed_files(stage_files: DataFrame, keep=()) -> DataFrame:
    """One row per file with its parsed header and its data records (raw text).

    The file's text is scanned once; the record array is then referenced by
    column, so the optimizer does not repeat the scan.
    """
    found = stage_files.select("file_path", *keep, raw_records(F.col("content")).alias("__found"))
    split = found.select("file_path", *keep, drop_empty_tail(F.col("__found")).alias("__recs"))
    recs = F.col("__recs")
    return split.select(
        "file_path",
        *keep,
        fields(F.element_at(recs, 1)).alias("header"),
        F.when(F.size(recs) > 1, F.slice(recs, 2, F.greatest(F.size(recs) - 1, F.lit(1))))
        .otherwise(F.array().cast("array<string>")).alias("data"),
    )


def parse_records(stage_files: DataFrame, keep=()) -> DataFrame:
    """One row per data record: file path, 1-based record number, field values.

    The explode turns one file row into its records inside the same task; a
    large export is split into numbered files upstream, so no single file
    dominates a stage.
    """
    return parsed_files(stage_files, keep).select(
        "file_path", *keep, "header", F.posexplode("data").alias("pos", "record")
    ).select(
        "file_path", *keep, "header", (F.col("pos") + 1).cast("bigint").alias("record_no"),
        fields(F.col("record")).alias("fields"),
    )


def new_files(stage_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stage files whose (path, size, modification time) matches no ledger entry.

    ``reloaded`` tells whether the path was loaded before in another version.
    """
    version = ["file_path", "size_bytes", "modified_at"]
    fresh = stage_files.join(ledger.select(*version), version, "left_anti")
    seen = ledger.select("file_path").distinct().withColumn("reloaded", F.lit(True))
    return fresh.join(seen, "file_path", "left").withColumn(
        "reloaded", F.coalesce(F.col("reloaded"), F.lit(False)))


def _folder_rows(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    """The CSV files below ``paths`` as stage rows; Spark opens them only if their text is selected."""
    raw = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .load(paths)
    )
    bare = root.split("://", 1)[1] if "://" in root else root.split(":", 1)[-1]
    bare = bare.rstrip("/")
    # The path below the root: everything after the root's first occurrence and its slash.
    start = F.locate(bare, F.col("path")) + F.lit(len(bare) + 1)
    return raw.select(
        F.col("path").substr(start, F.lit(1 << 30)).alias("file_path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.decode(F.col("content"), "UTF-8").alias("content"),
    )


def list_stage_dir(spark: SparkSession, root: str) -> DataFrame:
    """Path below ``root``, size and time of every CSV export in a stage folder.  No file is opened."""
    return _folder_rows(spark, root, [root]).drop("content")


def read_stage_dir(spark: SparkSession, root: str, paths: list[str] | None = None) -> DataFrame:
    """A stage folder of CSV exports as stage rows: path below ``root``, size, time and text.

    With ``paths`` (below the root), only these files are read.  Reading runs on the executors, one file per row.
    """
    full = [root] if paths is None else [f"{root.rstrip('/')}/{path}" for path in paths]
    if not full:
        return spark.createDataFrame([], "file_path string, size_bytes bigint, modified_at timestamp_ntz, content string")
    return _folder_rows(spark, root, full)


def table_files_of(stage_files: DataFrame, prefix: str) -> DataFrame:
    """The stage files of one export table."""
    return stage_files.where(table_name(F.col("file_path")) == prefix)

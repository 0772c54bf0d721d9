"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.session import work_root
from sparkelt.sources.tables import read_table

# Rows per Arrow batch: texts can be long, and a worker holds one batch at a time.
BATCH_ROWS = 500


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared(read_table(spark, tables_dir, "documents"))


def prepared(df: DataFrame) -> DataFrame:
    """``df``, after telling its session how to run Python workers.

    Arrow batches are bounded, and workers look for this package where the driver found it.  Where executors cannot
    see that folder, install the package on them or ship it with ``--py-files``.
    """
    spark = df.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return df


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written below the cluster's shared work folder and read back.

    A lost executor then costs a reread instead of the work before it, and Spark plans later joins by the table's
    true size.
    """
    path = f"{work_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8; null counts as empty.

    ``bytes.split()`` then cuts exactly at space and the characters 9 to 13, unlike ``str.split()``.
    """
    return [text or b"" for text in texts.cast(pa.binary()).to_pylist()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive entries of ``hashes``, by first entry."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += hashes[i:i + n]
    return out ^ (out >> np.uint64(29))


def arrow_map(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema) -> DataFrame:
    """``function`` applied to each Arrow batch of ``df``."""
    return df.mapInArrow(lambda batches: map(function, batches), schema)


class KeyFilter:
    """A Bloom filter of 64-bit keys, which says "maybe present" or "surely absent".

    It lets map tasks skip rows that can't match before they are shuffled; the join that follows stays exact.  It takes
    16 bits a key but never more than 64 MB: beyond some 30 million keys it lets more and more rows pass, at worst all.
    """

    LEAST_BITS, MOST_BITS = 16, 29
    PROBES = 4

    def __init__(self, keys: DataFrame):
        """``keys``: a stored table of one column of long keys; null is ignored."""
        keys = keys.toDF("key").where("key IS NOT NULL")
        self.bits = min(max(self.LEAST_BITS, (16 * keys.count()).bit_length()), self.MOST_BITS)
        slots = keys.select(F.explode(F.expr(
            f"transform(sequence(0, {self.PROBES - 1}), i -> "
            f"((key & 4294967295L) + i * shiftrightunsigned(key, 32)) & {(1 << self.bits) - 1}L)")).alias("slot"))
        words = (slots.groupBy(F.shiftright("slot", 6).alias("word"))
                 .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 AS int)))").alias("bits")).toArrow())
        bitmap = np.zeros(1 << (self.bits - 6), np.int64)
        bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
        self._bitmap = keys.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        keys, bitmap = keys.view(np.uint64), self._bitmap.value
        low, high = keys & np.uint64(0xFFFFFFFF), keys >> np.uint64(32)
        found = np.ones(len(keys), bool)
        for i in range(self.PROBES):
            slots = (low + np.uint64(i) * high) & np.uint64((1 << self.bits) - 1)
            found &= (bitmap[(slots >> np.uint64(3)).astype(np.int64)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found


def text_key(text: Column) -> Column:
    """Tells apart rows that share a doc_id but not a text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def grown(df: DataFrame) -> DataFrame:
    """``df``, for joins: a table that grows with the corpus is shuffled, and never passes the driver to be broadcast."""
    return df.hint("merge")


def own_columns(docs: DataFrame) -> list[Column]:
    """The columns of ``docs``, for selecting them from a join with a table that may use the same names."""
    return [docs[f"`{name}`"] for name in docs.columns]


def with_matches(docs: DataFrame, key: Column, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` left-joined with ``found``, a stored table with one row for each value of its column ``key``.

    ``key`` is the 64-bit key of a row of ``docs``.  Only documents that may have a match are shuffled and joined; the
    others are the second result, without the columns of ``found``.  Both tables may have columns of the same name, so
    pick columns of the first result by table, as in ``docs["text"]``.
    """
    keys = KeyFilter(found.select("key"))

    def matched(values: pa.Array) -> pa.Array:
        return pa.array(keys.may_contain(values.to_numpy()))

    matched.__annotations__ = {"values": pa.Array, "return": pa.Array}
    maybe = F.arrow_udf(matched, "boolean")(key)
    return docs.where(maybe).join(grown(found), key == found["key"], "left"), docs.where(~maybe)


def without_ids(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not in ``found``, a table with column doc_id; null counts as an id."""
    found = stored(found.select(F.xxhash64("doc_id").alias("key"), "doc_id").distinct().groupBy("key").agg(
        F.collect_list(F.struct("doc_id")).alias("ids")), "dropped-documents")
    joined, others = with_matches(docs, F.xxhash64(docs["doc_id"]), found)
    # Ids are compared too, since different ones may share a key.
    dropped = F.exists(found["ids"], lambda one: one["doc_id"].eqNullSafe(docs["doc_id"]))
    return joined.where(~F.coalesce(dropped, F.lit(False))).select(*own_columns(docs)).union(others)


def hex_digest(column: Column) -> Column:
    """SHA-256 of a text, as lower-case hex."""
    return F.sha2(F.coalesce(column, F.lit("")), 256)

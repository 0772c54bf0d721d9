"""Passages repeated across documents, removed from all but the first document that has them.

Hashing and shuffling every window of words would cost as many rows as the corpus has words.  Instead, shorter anchors
are hashed only at positions whose remainder modulo PERIOD lies in COVER.  COVER is a difference cover: for any two
offsets of one repeated passage, some shift below PERIOD puts both on covered positions, so two equal windows always
share an anchor that was hashed in both documents.  Only windows around shared anchors are then compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.llm.common import (KeyFilter, arrow_map, documents, grown, hex_digest, prepared, stored, text_key, utf8,
                                 window_hashes, with_matches, word_hashes)

WINDOW_WORDS = 13
PERIOD = 7
COVER = (0, 1, 3)
ANCHOR_WORDS = WINDOW_WORDS - PERIOD + 1


def anchor_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of a document, from its word hashes."""
    anchors = window_hashes(hashes, ANCHOR_WORDS)
    covered = np.nonzero(np.isin(np.arange(PERIOD), COVER)[np.arange(len(anchors)) % PERIOD])[0]
    return covered, anchors[covered]


def document_anchors(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The anchors of each document, each once."""
    anchors = [np.unique(anchor_hashes(word_hashes(text.split()))[1]) for text in utf8(batch["text"])]
    return pa.record_batch([pa.array(np.concatenate([np.empty(0, np.uint64), *anchors]).view(np.int64))], ["anchor"])


def candidate_windows(shared: KeyFilter):
    """Maps documents to their windows that hold a shared anchor: starts and hashes, one row per document."""

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        starts, windows, rows, keys = [], [], [], []
        for row, text in enumerate(utf8(batch["text"])):
            hashes = word_hashes(text.split())
            positions, anchors = anchor_hashes(hashes)
            positions = positions[shared.may_contain(anchors)]
            n = len(hashes) - WINDOW_WORDS + 1
            if len(positions) and n > 0:
                near = (positions[:, None] - np.arange(PERIOD)).ravel()
                near = np.unique(near[(near >= 0) & (near < n)])
                starts.append(near.astype(np.int32))
                windows.append(window_hashes(hashes, WINDOW_WORDS)[near].view(np.int64))
                rows.append(row)
                keys.append(xxhash.xxh64_intdigest(text, 42))
        offsets = np.cumsum([0, *map(len, starts)], dtype=np.int32)
        return pa.record_batch(
            [batch["doc_id"].take(pa.array(rows, pa.int32())), pa.array(np.array(keys, np.uint64).view(np.int64)),
             pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *starts])),
             pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int64), *windows]))],
            ["doc_id", "text_key", "starts", "windows"])

    return find


def without_windows(texts: pa.Array, starts: pa.Array) -> pa.Array:
    """Word counts and the remaining words of texts after removing the windows that begin at ``starts``."""
    rows = []
    for text, removed in zip(utf8(texts), starts.to_pylist()):
        words = text.split()
        kept = np.ones(len(words), bool)
        for start in removed or ():
            kept[start:start + WINDOW_WORDS] = False
        rest = [words[i] for i in np.nonzero(kept)[0]] if removed else words
        rows.append((len(words), len(words) - len(rest), b" ".join(rest).decode()))
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.StructArray.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                       pa.array(columns[2], pa.string())], ["n_words", "n_removed", "kept_text"])


def document_key(text: Column) -> Column:
    """A key of doc_id and text, from the text's key or anything that shares its upper half."""
    return F.xxhash64("doc_id", F.shiftright(text, 32))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(key, starts): the windows of each document that a document with a smaller doc_id has too, by document_key."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    anchors = arrow_map(docs.select("text"), document_anchors, "anchor bigint").groupBy("anchor").count()
    shared = stored(anchors.where("count > 1").select("anchor"), "shared-anchors")
    found = stored(arrow_map(docs, candidate_windows(KeyFilter(shared)), f"doc_id {id_type}, text_key bigint, "
                             "starts array<int>, windows array<bigint>"), "candidate-windows")
    # A window's place: its start in the lower half, and enough of the text's key to tell texts of one doc_id apart.
    windows = found.select("doc_id", "text_key", F.explode(F.arrays_zip("starts", "windows")).alias("w")).select(
        "doc_id", F.col("w.windows").alias("window"),
        F.expr("shiftleft(shiftright(text_key, 32), 32) | w.starts").alias("place"))
    owners = windows.groupBy("window").agg(F.min("doc_id").alias("owner"), F.count(F.lit(1)).alias("n"))
    # Written out, so that the join below reads plain shuffles, whose large partitions Spark can split.
    owners = stored(owners.where("n > 1 AND owner IS NOT NULL").select("window", "owner"), "window-owners")
    later = windows.join(grown(owners), "window").where("doc_id > owner OR doc_id IS NULL")
    return later.groupBy(document_key(F.col("place")).alias("key")).agg(
        F.collect_set(F.expr("cast(place & 4294967295L AS int)")).alias("starts"))


def first_passages(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text of each row of ``docs`` (doc_id, text; other columns are ignored).

    A word is removed if it lies in a window of 13 consecutive words that also begins in a document with a smaller
    doc_id.  All windows are judged on the given texts.  kept_text joins the other words by one space.  Null and empty
    texts have no words.  A null doc_id counts as larger than any other, so such a document gives way and never takes
    precedence; rows that repeat a doc_id don't remove each other's words.
    """
    docs = prepared(docs).select("doc_id", "text")
    removed = stored(repeated_windows(docs), "repeated-windows")
    cut = F.arrow_udf(without_windows, "struct<n_words: bigint, n_removed: bigint, kept_text: string>")
    joined, others = with_matches(docs, document_key(text_key(F.col("text"))), removed)
    joined = joined.select("doc_id", "text", "starts").union(others.withColumn("starts", F.lit(None)))
    return joined.select("doc_id", cut("text", "starts").alias("cut")).select("doc_id", "cut.*")


def passage_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier document, and a digest of the others."""
    return first_passages(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", hex_digest(F.col("kept_text")).alias("kept_sha256"))

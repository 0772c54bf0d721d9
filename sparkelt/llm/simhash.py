"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; similar texts differ in few of them.  To find all pairs within two bits without comparing
everything, a fingerprint is cut into two halves: if two fingerprints differ in at most two bits, one half differs in
at most one.  Each half is therefore indexed once for every bit, with that bit deleted, and equal entries meet in an
equality join whose matches are verified on all 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.llm.common import documents, grown, prepared, stored, utf8, without_ids
from sparkelt.llm.components import components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
# Index entries shared by more fingerprints than this are resolved by stars instead of pairs; see ``links``.
PAIRED_ENTRIES = 16


def simhash(text: bytes) -> int:
    """The fingerprint of a UTF-8 text: a bit is set if more than half of the shingle hashes have it set.

    A-Z are lowered; shingles are three neighbouring words, repeats included, or all words if there are fewer.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= SHINGLE_WORDS:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(words, words[1:], words[2:]))
    digest, n = xxhash.xxh64_digest, len(words) - SHINGLE_WORDS + 1
    hashes = np.frombuffer(b"".join([digest(s, SEED) for s in shingles]), np.uint8).reshape(n, 8)
    counts = np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprints_of(texts: pa.Array) -> pa.Array:
    return pa.array(np.array([simhash(text) for text in utf8(texts)], np.uint64).view(np.int64))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column, as a signed number of the same bits; null counts as an empty text."""
    return F.arrow_udf(fingerprints_of, "bigint")(text)


def index_entries(fingerprints: DataFrame) -> DataFrame:
    """(entry, f) for each fingerprint f: both halves with each bit deleted in turn, 64 entries in all.

    An entry packs the half, which half it is and which bit is missing into one number.
    """
    return fingerprints.select("f", F.explode(F.expr(
        "transform(sequence(0, 63), i -> shiftleft(cast(i AS bigint), 32) | "
        "(shiftrightunsigned(f, 32 * (i div 32)) & 4294967295L & ~shiftleft(1L, i % 32)))")).alias("entry"))


def distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def links(fingerprints: DataFrame) -> DataFrame:
    """Edges (a, b) between distinct fingerprints within two bits, enough to connect all that are linked.

    Most index entries belong to one fingerprint, and those of two are the pair itself.  Entries of up to
    PAIRED_ENTRIES fingerprints are joined with themselves.  Beyond that, pairs would grow with the square of a group:
    these crowded fingerprints are listed under themselves and under each of the 64 values one bit away.  Fingerprints
    within two bits of each other share such a value, and all that share one are within two bits, so linking each to
    the smallest of them loses nothing.
    """
    entries = index_entries(fingerprints)
    shared = stored(entries.groupBy("entry").agg(F.count("f").alias("n"), F.min("f").alias("a"), F.max("f").alias("b"))
                    .where("n > 1"), "simhash-entries")
    near = distance(F.col("a"), F.col("b")) <= MAX_DISTANCE
    pairs = shared.where("n = 2").where(near).select("a", "b")
    members = stored(entries.join(grown(shared.where("n > 2").select("entry", "n")), "entry"), "simhash-members")
    few = members.where(F.col("n") <= PAIRED_ENTRIES)
    joined = few.select("entry", F.col("f").alias("a")).join(grown(few.select("entry", F.col("f").alias("b"))), "entry")
    joined = joined.where("a < b").where(near).select("a", "b")
    crowded = members.where(F.col("n") > PAIRED_ENTRIES).select("f").distinct()
    flipped = crowded.select("f", F.explode(F.expr(
        "concat(array(f), transform(sequence(0, 63), i -> f ^ shiftleft(1L, i)))")).alias("near"))
    stars = flipped.groupBy("near").agg(F.min("f").alias("b"), F.count("f").alias("n")).where("n > 1")
    stars = flipped.join(grown(stars), "near").where("f <> b").select(F.col("f").alias("a"), "b")
    return pairs.union(joined).union(stars).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of each row of ``docs`` (doc_id, text).

    Documents are linked if their fingerprints differ in at most two bits; component_id is the smallest doc_id that
    can be reached over links, the document itself included.  Null and texts without words have fingerprint zero and
    are linked like any other.  Every row gives one row.  A null doc_id is never the smallest; component_id is null
    only if no document of the group has an id.
    """
    prints = stored(prepared(docs).select("doc_id", fingerprint(docs["text"]).alias("f")), "fingerprints")
    distinct = stored(prints.groupBy("f").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = components(links(distinct.select("f"))).toDF("f", "component")
    grouped = stored(distinct.join(grown(groups), "f", "left").withColumn("component", F.coalesce("component", "f")),
                     "grouped-fingerprints")
    # Written out first, so that Spark can split the join for a component of very many fingerprints.
    smallest = stored(grouped.groupBy("component").agg(F.min("first").alias("component_id")), "component-ids")
    owners = stored(grouped.join(grown(smallest), "component").select("f", "component_id"), "components")
    return prints.join(grown(owners), "f").select(
        "doc_id", F.lpad(F.lower(F.hex("f")), 16, "0").alias("fingerprint"), "component_id")


def group_representatives(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, the document with the smallest doc_id stays.

    Rows that repeat a doc_id are one document and stay or go together.
    """
    return without_ids(docs, near_duplicates(docs).where(~F.col("doc_id").eqNullSafe(F.col("component_id"))))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return near_duplicates(documents(spark, tables_dir))

"""Near-duplicate documents by the Jaccard similarity of their word shingles.

One hash of each shingle serves a whole signature: the range of hashes is cut into bins, each bin keeps its smallest hash,
and an empty bin borrows from a bin that a fixed random walk over the bins finds filled.  Similar sets then agree in most
bins.  The signature is cut into bands, and documents that share a band meet in a bucket.  In a bucket, all are compared
with one centre instead of with each other, on their full sets.  Buckets whose documents are not all connected by then go
another round with more centres, until all that are still apart have been compared.  Most of these are nearly, but not
quite, similar enough: a small sketch of each set proves that, so that their full sets need not be brought together.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.llm.common import documents, grown, prepared, stored, utf8, window_hashes, with_matches, word_hashes
from sparkelt.llm.components import components

SHINGLE_WORDS = 3
LEAST_PERCENT = 85
# Two sets of this similarity miss each other in all bands once in a billion times.
BANDS, BAND_BINS = 64, 8
BINS = BANDS * BAND_BINS
# Sets of fewer shingles are similar enough only if they are equal.
LEAST_SHINGLES = -(-LEAST_PERCENT // (100 - LEAST_PERCENT))
# Bin numbers that an empty bin tries one after the other, the same for every document.
WALKS = np.random.default_rng(20).integers(0, BINS, (4096, BINS))

# High and low are the two halves of a digest of the whole set.
PRINT = "struct<n_shingles: bigint, high: bigint, low: bigint, bands: array<bigint>>"
SET = "struct<shingles: array<bigint>, sketch: array<bigint>, high: bigint, low: bigint>"


def shingle_set(text: bytes) -> np.ndarray:
    """The sorted distinct hashes of a UTF-8 text's shingles: A-Z lowered, all words as one shingle if they are few."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(window_hashes(word_hashes(words), min(SHINGLE_WORDS, len(words))))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of every bin, empty bins filled from others; ``hashes`` is sorted and not empty."""
    bins = ((hashes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    used, first = np.unique(bins, return_index=True)
    source = np.full(BINS, -1)
    source[used] = first
    empty = np.flatnonzero(source < 0)
    filled = source.copy()
    for walk in WALKS:
        if not len(empty):
            break
        filled[empty] = source[walk[empty]]
        empty = empty[filled[empty] < 0]
    filled[empty] = 0
    return hashes[filled]


def band_keys(hashes: np.ndarray) -> np.ndarray | None:
    """One hash of each band of the signature; none for a set that only equal ones are similar to."""
    if len(hashes) < LEAST_SHINGLES:
        return None
    numbered = np.column_stack([np.arange(BANDS, dtype=np.uint64), signature(hashes).reshape(BANDS, BAND_BINS)])
    return window_hashes(numbered.ravel(), BAND_BINS + 1)[::BAND_BINS + 1].view(np.int64)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """One bit for each of at least as many bins as there are hashes: whether the bin holds an odd number of them.

    Two sketches differ in no more bits than their sets differ in hashes.  The number of 64-bit words is a power of two, and
    a sketch is halved by combining its halves with XOR.
    """
    words = 1 << (max(len(hashes) - 1, 0) // 64).bit_length()
    counts = np.bincount((hashes & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").view("<i8")


def digests(sets: list[np.ndarray]) -> tuple[pa.Array, pa.Array]:
    halves = np.array([np.frombuffer(xxhash.xxh3_128_digest(s.tobytes()), np.int64) for s in sets]).reshape(-1, 2)
    return pa.array(halves[:, 0]), pa.array(halves[:, 1])


def prints_of(texts: pa.Array) -> pa.Array:
    sets = [shingle_set(text) for text in utf8(texts)]
    bands = pa.array(map(band_keys, sets), pa.list_(pa.int64()))
    return pa.StructArray.from_arrays([pa.array(map(len, sets), pa.int64()), *digests(sets), bands],
                                      ["n_shingles", "high", "low", "bands"])


def sets_of(texts: pa.Array) -> pa.Array:
    sets = [shingle_set(text) for text in utf8(texts)]
    shingles = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
    sketches = pa.array(map(sketch, sets), pa.list_(pa.int64()))
    return pa.StructArray.from_arrays([shingles, sketches, *digests(sets)], ["shingles", "sketch", "high", "low"])


def similar(a: Column, b: Column) -> Column:
    """Whether two sets are similar enough; sizes that rule it out are tested first."""
    few, many = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return (100 * few >= LEAST_PERCENT * many) & (
        100 * shared >= LEAST_PERCENT * (F.size(a) + F.size(b) - shared))


def maybe_similar(a: str, b: str) -> Column:
    """False only for sets that surely are not similar enough, by the columns ``n_`` and ``sketch_`` of each."""
    def halved(x: str) -> str:
        half = f"int(size(sketch_{x}) / 2)"
        return f"zip_with(slice(sketch_{x}, 1, {half}), slice(sketch_{x}, {half} + 1, {half}), (x, y) -> x ^ y)"

    def differing(x: str, y: str) -> str:
        return f"aggregate(zip_with({x}, {y}, (x, y) -> bit_count(x ^ y)), 0, (sum, n) -> sum + n)"

    # Sets of similar size have sketches of the same size, or of twice the size.
    bits = (f"CASE WHEN size(sketch_{a}) = size(sketch_{b}) THEN {differing(f'sketch_{a}', f'sketch_{b}')} "
            f"WHEN size(sketch_{a}) > size(sketch_{b}) THEN {differing(halved(a), f'sketch_{b}')} "
            f"ELSE {differing(f'sketch_{a}', halved(b))} END")
    return F.expr(f"100 * least(n_{a}, n_{b}) >= {LEAST_PERCENT} * greatest(n_{a}, n_{b}) AND "
                  f"{100 + LEAST_PERCENT} * ({bits}) <= {100 - LEAST_PERCENT} * (n_{a} + n_{b})")


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar."""
    sets = sets.select("node", "shingles")
    both = pairs.join(grown(sets.toDF("a", "of_a")), "a").join(grown(sets.toDF("b", "of_b")), "b")
    return stored(both.where(similar(F.col("of_a"), F.col("of_b"))).select("a", "b"), "similar-sets")


def connected(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, component) of the nodes that similar pairs within buckets connect.

    ``buckets`` (bucket, node) and ``sets`` (node, shingles, sketch) are stored tables.  A bucket has one centre in the first
    round, then 4, 64, 4096 and so on; if it has no more nodes than that, all are centres.  Centres are compared with the
    nodes of the bucket that are not connected with them yet, and then leave it.  Buckets whose other nodes are still apart go
    on, so in the end any two nodes of a bucket are connected or have been compared.
    """
    sketches = sets.select("node", F.size("shingles").cast("bigint").alias("n"), "sketch")
    links = sets.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    groups = sets.select("node", F.col("node").alias("component")).limit(0)
    for turn in count():
        stars = 4 ** (turn * (turn + 1) // 2)
        sizes = stored(buckets.groupBy("bucket").agg(F.count("node").alias("nodes"), F.min("node").alias("first")), "bucket-sizes")
        # Hashes choose the centres, so that the same nodes serve in many buckets.
        also = F.expr(f"xxhash64(node) & (shiftleft(1L, int(greatest(0, ceil(log2(nodes / {stars}))))) - 1) = 0")
        members = stored(with_groups(buckets, groups).join(grown(sizes), "bucket").select(
            "bucket", "node", "component", ((F.col("node") == F.col("first")) | (also if turn else F.lit(False))).alias("centre")),
            "bucket-centres")
        sketched = members.join(grown(sketches), "node")
        centres, others = (side.select("bucket", F.col("node").alias(x), F.col("component").alias(f"of_{x}"), F.col("n").alias(f"n_{x}"),
                                       F.col("sketch").alias(f"sketch_{x}")) for x, side in (("a", sketched.where("centre")), ("b", sketched)))
        met = centres.join(grown(others), "bucket").where((F.col("of_a") != F.col("of_b")) & maybe_similar("a", "b"))
        found = compared(met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), sets)
        if not found.isEmpty():
            links = links.union(found)
            groups = stored(components(links).toDF("node", "component"), "components")
        rest = members.where("NOT centre").select("bucket", "node")
        apart = with_groups(rest, groups).groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b"))
        apart = stored(apart.where("a <> b").select("bucket"), "open-buckets")
        if apart.isEmpty():
            return groups
        buckets = stored(rest.join(grown(apart), "bucket"), "buckets")


def with_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``members`` with the component of each node, which is itself if it has no links."""
    return members.join(grown(groups), "node", "left").withColumn("component", F.coalesce("component", "node"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of each row of ``docs`` (doc_id, text).

    Documents are linked if their shingle sets share LEAST_PERCENT of their union; component_id is the smallest doc_id
    that can be reached over links, the document itself included, and ``kept`` tells whether that is the document's own.
    Null and texts without words have no shingles and are linked with nothing.  Every row gives one row.  A null doc_id is
    never the smallest; component_id is null only if no document of the group has an id, and these are kept.
    """
    key = F.xxhash64(docs["doc_id"], docs["text"])
    prints = prepared(docs).select("doc_id", key.alias("row_key"), F.arrow_udf(prints_of, PRINT)(docs["text"]).alias("print"))
    prints = stored(prints.select("doc_id", "row_key", "print.*"), "shingle-prints")
    worded = prints.where("n_shingles > 0")
    # Equal sets are one node, whose set is read from one of its documents.
    nodes = stored(worded.groupBy("high", "low", "bands").agg(F.min("doc_id").alias("first"), F.min("row_key").alias("row_key"))
                   .withColumn("node", F.monotonically_increasing_id()), "shingle-sets")
    entries = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = stored(entries.groupBy("bucket").agg(F.count("node").alias("n")).where("n > 1").select("bucket"), "shared-bands")
    buckets = stored(entries.join(grown(shared), "bucket").select("bucket", "node"), "buckets")
    wanted = stored(nodes.join(grown(buckets.select("node").distinct()), "node").select(
        F.col("row_key").alias("key"), "node", F.col("high").alias("node_high"), F.col("low").alias("node_low")), "compared-nodes")
    texts, _ = with_matches(docs.select("doc_id", "text"), key, wanted)
    sets = texts.where("node IS NOT NULL").select(
        "node", "node_high", "node_low", F.arrow_udf(sets_of, SET)("text").alias("set")).select("*", "set.*")
    sets = stored(sets.where("high = node_high AND low = node_low").select("node", "shingles", "sketch").dropDuplicates(["node"]), "sets")
    grouped = with_groups(nodes.select("high", "low", "first", "node"), connected(buckets, sets))
    smallest = stored(grouped.groupBy("component").agg(F.min("first").alias("component_id")), "smallest-documents")
    owners = stored(grouped.join(grown(smallest), "component").select("high", "low", "component_id"), "set-components")
    linked = worded.join(grown(owners), ["high", "low"]).select("doc_id", "n_shingles", "component_id")
    alone = prints.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document by shingle similarity, and whether it is the one to keep."""
    return near_duplicates(documents(spark, tables_dir))

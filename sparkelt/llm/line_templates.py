"""Boilerplate lines, found as recurring templates and dropped.

Lines are parsed like log messages, down a tree of fixed depth: first by their number of tokens, then by their leading
tokens.  Within a leaf, a token that many lines have at the same place is part of a template, and any other is a
variable field.  Templates that recur across unrelated documents are boilerplate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.llm.common import KeyFilter, arrow_map, documents, own_columns, prepared, stored, text_key, utf8, with_matches

LEADING_TOKENS = 3
# A template must recur in this many different texts ...
LEAST_TEXTS = 5
# ... of which this share must be unrelated, since copies of one document share all their lines.
LEAST_UNRELATED = 0.5
# ... and this share of its tokens, but no fewer than LEAST_TOKENS, must be fixed.
LEAST_FIXED = 0.6
LEAST_TOKENS = 4
# Shorter wordings recur by chance too.  They must be fixed but for numbers, and recur in this many unrelated texts.
LEAST_TEXTS_IF_SHORT = 20
# A line is a text's own if neither its first nor its last tokens recur: an edit seldom changes both.
EDGE_TOKENS = 4
# Texts with this share of their words in lines of their own are no copies, however many other lines they share.
LEAST_OWN = 0.1
FIELD = b"<*>"
DIGITS = set(b"0123456789")
# Odd multipliers, each of which puts hashes in another order.
ORDERS = np.array([1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def masked(token: bytes) -> bytes:
    """A token with a digit is a variable field whatever its leaf says."""
    return token if DIGITS.isdisjoint(token) else FIELD


def leading(tokens: list[bytes]) -> int:
    return xxhash.xxh3_64_intdigest(b" ".join(map(masked, tokens[:LEADING_TOKENS])))


def leaf(tokens: list[bytes]) -> int:
    """The leaf of a line: its token count and leading tokens, as one number."""
    return (leading(tokens) + len(tokens) * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF


def edges(tokens: list[bytes]) -> tuple[int, int]:
    """Hashes of a line's first and last tokens, without digits."""
    return (xxhash.xxh3_64_intdigest(b" ".join(tokens[:EDGE_TOKENS]).translate(None, b"0123456789"), 1),
            xxhash.xxh3_64_intdigest(b" ".join(tokens[-EDGE_TOKENS:]).translate(None, b"0123456789"), 2))


def parsed(text: bytes) -> list[tuple[int, list[bytes]]]:
    """(line number, tokens) of the lines that are not blank."""
    return [(i, tokens) for i, line in enumerate(text.split(b"\n")) if (tokens := line.split())]


def key_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """How many lines each leaf has, and how many texts have each edge of a line."""
    found: list[int] = []
    for text in utf8(batch["text"]):
        lines = parsed(text)
        found += [leaf(tokens) for _, tokens in lines]
        found += {edge for _, tokens in lines for edge in edges(tokens)}
    keys, counts = np.unique(np.array(found, np.uint64), return_counts=True)
    return pa.record_batch([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])


def relations(lines: np.ndarray, among: np.ndarray) -> np.ndarray:
    """For each line of a document, given by a hash: the first other line of ``among`` in each of three orders."""
    orders = np.sort(np.unique(among)[:, None] * ORDERS, axis=0)
    own = lines[:, None] * ORDERS
    second = orders[1] if len(orders) > 1 else np.zeros(len(ORDERS), np.uint64)
    return np.where(own == orders[0], second, orders[0])


def relations_of(lines: list[tuple[int, list[bytes]]], common: KeyFilter) -> np.ndarray:
    """What stands for a document beside each of its lines: equal for copies, even edited ones, and different for
    documents that merely share lines.

    That is one of the lines that no other document has.  Where they are next to nothing, the document is a copy, and
    any of its other lines stands for it.
    """
    ends = np.array([edges(tokens) for _, tokens in lines], np.uint64)
    own = ~common.may_contain(ends.ravel()).reshape(-1, 2).any(axis=1)
    words = np.array([len(tokens) for _, tokens in lines])
    if own.any() and words[own].sum() >= LEAST_OWN * words.sum():
        return relations(ends[:, 0], ends[own, 0])
    leads = np.array([leading(tokens) for _, tokens in lines], np.uint64)
    return relations(leads, leads)


def lines_in(common: KeyFilter):
    """Maps documents to their lines in common leaves."""
    schema = pa.schema({"text_key": pa.int64(), "line": pa.int32(), "leaf": pa.int64(),
                        "relations": pa.list_(pa.int64()), "tokens": pa.list_(pa.string())})

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text in utf8(batch["text"]):
            lines = parsed(text)
            leaves = np.array([leaf(tokens) for _, tokens in lines], np.uint64)
            hits = np.nonzero(common.may_contain(leaves))[0]
            if len(hits):
                key = np.uint64(xxhash.xxh64_intdigest(text, 42)).view(np.int64)
                others = relations_of(lines, common).view(np.int64)
                rows += [(key, lines[i][0], leaves[i].view(np.int64), others[i], [masked(t).decode() for t in lines[i][1]])
                         for i in hits]
        columns = list(zip(*rows)) or [()] * len(schema)
        return pa.record_batch([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)

    return find


def templates(lines: DataFrame) -> DataFrame:
    """(wording, template, short) of distinct lines: tokens that are rare at their place in the leaf become fields.

    The first two are hashes.  Lines with too few fixed tokens are left out; short tells that these are few, but all
    others are numbers.
    """
    distinct = stored(lines.groupBy("wording").agg(F.any_value("leaf").alias("leaf"), F.any_value("tokens").alias("tokens"),
                                                   F.count(F.lit(1)).alias("lines")), "distinct-lines")
    placed = distinct.select("wording", "leaf", "lines", F.posexplode("tokens").alias("place", "token")).where(
        F.col("token") != FIELD.decode()).select("wording", "lines", "place", F.xxhash64("leaf", "place", "token").alias("token"))
    # Written out first, so that Spark can split a join in which one token or wording has very many rows.
    fixed = stored(placed.groupBy("token").agg(F.sum("lines").alias("n")).where(F.col("n") >= LEAST_TEXTS).select("token"),
                   "fixed-tokens")
    known = placed.join(fixed, "token").groupBy("wording").agg(F.collect_set("place").alias("places"))
    template = F.expr(f"transform(tokens, (t, i) -> if(array_contains(places, i), t, '{FIELD.decode()}'))")
    numbers = F.size(F.filter("tokens", lambda t: t == FIELD.decode()))
    long = F.size("places") >= F.greatest(F.lit(LEAST_TOKENS), LEAST_FIXED * F.size("tokens"))
    short = ((F.size("places") + numbers == F.size("tokens")) & (F.size("places") >= numbers)
             & F.exists("tokens", lambda t: t.rlike(r"\p{L}")))
    return stored(distinct.join(known, "wording").where(long | short).select(
        "wording", F.xxhash64("leaf", template).alias("template"), (~long).alias("short")), "line-templates")


def boilerplate(docs: DataFrame) -> DataFrame:
    """(key, lines): the numbers of the lines of each text that follow a recurring template, by text_key."""
    common = arrow_map(docs.select("text"), key_counts, "key bigint, n bigint").groupBy("key").agg(
        F.sum("n").alias("n")).where(F.col("n") >= LEAST_TEXTS)
    common = stored(common.select("key"), "line-keys")
    lines = stored(arrow_map(docs.select("text"), lines_in(KeyFilter(common)),
                             "text_key bigint, line int, leaf bigint, relations array<bigint>, tokens array<string>"), "lines")
    lines = lines.withColumn("wording", F.xxhash64("leaf", "tokens"))
    found = lines.join(templates(lines), "wording").select("text_key", "line", "relations", "template", "short")
    found = stored(found, "templated-lines")
    # The middle count of the three orders: one may mislead, where an edited line happens to come first in it.
    unrelated = F.sort_array(F.array(*[F.count_distinct(F.col("relations")[i]) for i in range(len(ORDERS))]))[1]
    recurring = found.groupBy("template").agg(F.count_distinct("text_key").alias("texts"),
                                              unrelated.alias("unrelated"), F.any_value("short").alias("short"))
    recurring = recurring.where((F.col("texts") >= LEAST_TEXTS) & (F.col("unrelated") >= LEAST_UNRELATED * F.col("texts"))
                                & (F.col("unrelated") >= F.when(F.col("short"), LEAST_TEXTS_IF_SHORT).otherwise(LEAST_TEXTS)))
    recurring = stored(recurring.select("template"), "recurring-templates")
    return found.join(recurring, "template").groupBy(F.col("text_key").alias("key")).agg(
        F.collect_set("line").alias("lines"))


def without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    kept = []
    for text, lines in zip(texts.to_pylist(), dropped.to_pylist()):
        if lines:
            gone = set(lines)
            text = "\n".join([line for i, line in enumerate(text.split("\n")) if i not in gone])
        kept.append(text)
    return pa.array(kept, pa.string())


def without_boilerplate(docs: DataFrame) -> DataFrame:
    """``docs`` with the same rows and columns, and boilerplate lines taken out of ``text``.

    A line is dropped wherever its template recurs in at least LEAST_TEXTS different texts that are not copies of each
    other, or LEAST_TEXTS_IF_SHORT for wordings of few words.  Rows with equal texts get equal results.  Null texts stay
    null, and a text of nothing but boilerplate becomes empty; no row is removed, and an empty table stays empty.
    """
    found = stored(boilerplate(prepared(docs)), "boilerplate")
    joined, others = with_matches(docs, text_key(docs["text"]), found)
    text = F.arrow_udf(without_lines, "string")(docs["text"], found["lines"]).alias("text")
    return joined.select(*[text if name == "text" else column for name, column in zip(docs.columns, own_columns(docs))]).union(others)


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its boilerplate lines."""
    return without_boilerplate(documents(spark, tables_dir).select("doc_id", "text"))

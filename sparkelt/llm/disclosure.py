"""Personal data, and the words around it that give it away.

Addresses, card and phone numbers are found by pattern.  Removing them is not enough where a word occurs almost only
next to one of them: a rare name beside an e-mail address still says whose it is.  How strongly a term reveals an
entity is measured over the corpus, as the share of the entity's information that the term carries (pointwise mutual
information over the entity's information content).  Terms above one threshold are generalised, above another removed,
wherever they occur.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.llm.common import (KeyFilter, arrow_map, documents, hex_digest, prepared, stored, text_key, window_hashes,
                                 word_hashes)

# Pattern kinds, then the two kinds that the corpus adds, in the order in which spans with equal starts are listed.
KINDS = ("email", "ip", "card", "phone", "remove", "generalise")
# Terms are looked for among this many words on either side of an entity.
NEIGHBOURS = 8
# A term counts as evidence only in this many documents that are not copies of each other.
LEAST_DOCUMENTS = 3
# Odd multipliers, each of which puts hashes in another order.
ORDERS = np.array([1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
GENERALISE_FROM, REMOVE_FROM = 0.7, 0.9

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Looking behind skips starts within a run of digits, which can't begin the leftmost match.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = regex.compile(r"\p{L}+")


def emails(text: str) -> list[tuple[int, int]]:
    """Matches of local part, @ and domain.  Starting from each @ keeps long runs of letters cheap."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append((start, end))
        at = text.find("@", max(at + 1, end))
    return found


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all personal data found by pattern, by position; kinds are indexes of KINDS."""
    spans = [(start, 0, end) for start, end in emails(text)] if "@" in text else []
    for m in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in DIGITS.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def overlaps(start: int, end: int, spans: list[tuple[int, int, int]]) -> bool:
    return any(a < end and start < b for a, _, b in spans)


def mentions(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """Each word near each entity of a text, with the entity."""
    found = []
    terms = [m.span() for m in TERM.finditer(text)]
    starts, ends = [a for a, _ in terms], [b for _, b in terms]
    for start, kind, end in spans:
        before, after = bisect_right(ends, start), bisect_left(starts, end)
        value = text[start:end].lower() if kind < 2 else re.sub("[^0-9]", "", text[start:end])
        near = terms[max(0, before - NEIGHBOURS):before] + terms[after:after + NEIGHBOURS]
        near = [(a, b) for a, b in near if not overlaps(a, b, spans)]
        found += [{"entity": f"{KINDS[kind]}:{value}", "term": text[a:b].lower()} for a, b in near]
    return found


def origins(text: str) -> list[int]:
    """The first three words in a row of a text, in each of three orders: mostly equal for copies, even edited ones."""
    hashes = window_hashes(word_hashes(text.encode().split()), 3)
    if not len(hashes):
        hashes = np.array([xxhash.xxh3_64_intdigest(text.encode())], np.uint64)
    return (hashes[:, None] * ORDERS).min(axis=0).view(np.int64).tolist()


SPAN = "struct<start: int, kind: int, end: int>"
MENTION = "struct<entity: string, term: string>"
SPAN_TYPE = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
MENTION_TYPE = pa.struct([("entity", pa.string()), ("term", pa.string())])


def personal_data(texts: pa.Array) -> pa.Array:
    spans, near, sources = [], [], []
    for text in texts.to_pylist():
        found = personal_spans(text or "")
        spans.append([dict(zip(("start", "kind", "end"), span)) for span in found])
        near.append(mentions(text, found) if found else [])
        sources.append(origins(text) if found else [])
    return pa.StructArray.from_arrays([pa.array(spans, pa.list_(SPAN_TYPE)), pa.array(near, pa.list_(MENTION_TYPE)),
                                       pa.array(sources, pa.list_(pa.int64()))], ["spans", "mentions", "origins"])


def documents_with(terms: KeyFilter):
    """Maps documents to those of their distinct words that may be among ``terms``."""

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        found: list[str] = []
        for text in batch["text"].to_pylist():
            words = list(set(TERM.findall((text or "").lower())))
            keys = np.fromiter((xxhash.xxh64_intdigest(w.encode(), 42) for w in words), np.uint64, len(words))
            found += [words[i] for i in np.nonzero(terms.may_contain(keys))[0]]
        return pa.record_batch([pa.array(found, pa.string())], ["term"])

    return find


def occurrences(terms: KeyFilter):
    """Maps documents to the places of those of their words that may be among ``terms``, outside personal data."""

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, found = [], []
        for row, text in enumerate(batch["text"].to_pylist()):
            words = list(set(TERM.findall(text or "")))
            keys = np.fromiter((xxhash.xxh64_intdigest(w.lower().encode(), 42) for w in words), np.uint64, len(words))
            hits = {words[i] for i in np.nonzero(terms.may_contain(keys))[0]}
            if hits:
                key = np.uint64(xxhash.xxh64_intdigest(text.encode(), 42)).view(np.int64)
                spans = personal_spans(text)
                places = [(key, m[0].lower(), *m.span()) for m in TERM.finditer(text) if m[0] in hits
                          and not any(a < m.end() and m.start() < b for a, _, b in spans)]
                rows += [row] * len(places)
                found += places
        keys, words, starts, ends = zip(*found) if found else [()] * 4
        return pa.record_batch([batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(keys, pa.int64()),
                                pa.array(words, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                               ["doc_id", "key", "term", "start", "end"])

    return find


def revealing_terms(docs: DataFrame, near: DataFrame) -> DataFrame:
    """(entity, term, disclosure) of the terms that reveal an entity, from all documents and their mentions.

    disclosure is 1 if the term never occurs without the entity, and 0 if they are independent.
    """
    entities = near.groupBy("entity").agg(F.count_distinct("doc_id", "key").alias("entity_documents"))
    # Written out first, so that Spark can split the join for a pair that stands in very many documents.
    pairs = stored(near.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_DOCUMENTS)
                   .drop("n"), "frequent-pairs")
    together = near.join(pairs, ["entity", "term"]).select("entity", "term", "doc_id", "key", "origins").distinct()
    # The middle count of the three orders: one may mislead, where an edit happens to come first in it.
    unrelated = F.sort_array(F.array(*[F.count_distinct(F.col("origins")[i]) for i in range(len(ORDERS))]))[1]
    together = together.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("both"), unrelated.alias("unrelated"))
    together = together.where(F.col("unrelated") >= LEAST_DOCUMENTS).drop("unrelated")
    together = stored(together.join(entities, "entity"), "entity-terms")
    wanted = KeyFilter(together.select(F.xxhash64("term")))
    spread = arrow_map(docs.select("text"), documents_with(wanted), "term string").groupBy("term").agg(
        F.count(F.lit(1)).alias("term_documents"))
    total = docs.count()
    information = -F.log(F.col("entity_documents") / (total + 1))
    shared = F.log(F.col("both") * (total + 1) / (F.col("entity_documents") * F.greatest("term_documents", "both")))
    return together.join(spread, "term").select("entity", "term", (shared / information).alias("disclosure"))


def disclosures(docs: DataFrame) -> DataFrame:
    """doc_id, text_key and spans of each row of ``docs`` (doc_id, text; other columns are ignored).

    spans lists (start, kind, end) by position, in code points with an exclusive end; kind is an index of KINDS.  Null
    and empty texts have no spans; every row gives one row, and repeated rows equal ones.
    """
    docs = prepared(docs).select("doc_id", "text")
    found = F.arrow_udf(personal_data, f"struct<spans: array<{SPAN}>, mentions: array<{MENTION}>, origins: array<bigint>>")(docs["text"])
    rows = stored(docs.select("doc_id", text_key(docs["text"]).alias("key"), found.alias("found"))
                  .select("doc_id", "key", "found.*"), "personal-data")
    near = rows.select("doc_id", "key", "origins", F.explode("mentions").alias("m")).select("doc_id", "key", "origins", "m.*")
    terms = revealing_terms(docs, near).where(F.col("disclosure") >= GENERALISE_FROM)
    kind = F.when(F.col("disclosure") >= REMOVE_FROM, KINDS.index("remove")).otherwise(KINDS.index("generalise"))
    terms = stored(terms.groupBy("term").agg(F.min(kind).alias("kind")), "revealing-terms")
    places = arrow_map(docs, occurrences(KeyFilter(terms.select(F.xxhash64("term")))),
                       f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, key bigint, term string, start int, end int")
    added = places.join(terms, "term").groupBy(F.col("doc_id").alias("id"), F.col("key").alias("other_key")).agg(
        F.collect_set(F.struct("start", "kind", "end")).alias("added"))
    joined = rows.join(added, rows["doc_id"].eqNullSafe(added["id"]) & (rows["key"] == added["other_key"]), "left")
    return joined.select("doc_id", F.col("key").alias("text_key"), F.sort_array(
        F.concat("spans", F.coalesce("added", F.expr(f"cast(array() AS array<{SPAN}>)")))).alias("spans"))


def redacted(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        parts, end = [], 0
        for span in found or ():
            if span["start"] >= end:
                kind = KINDS[span["kind"]]
                word = text[span["start"]:span["end"]]
                label = {"remove": "", "generalise": "[name]" if word[0].isupper() else "[term]"}.get(kind, f"[{kind}]")
                parts += [text[end:span["start"]], label]
            end = max(end, span["end"])
        out.append("".join([*parts, text[end:]]) if parts else text)
    return pa.array(out, pa.string())


def sanitised(docs: DataFrame) -> DataFrame:
    """(doc_id, text) of ``docs`` with personal data labelled by kind, and revealing terms generalised or removed."""
    found = disclosures(docs).distinct().toDF("id", "key", "spans")
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["id"]) & (text_key(docs["text"]) == found["key"]), "left")
    return joined.select(docs["doc_id"], F.arrow_udf(redacted, "string")(docs["text"], found["spans"]).alias("text"))


def span_list(spans: Column, kinds: tuple[str, ...]) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data_report(spans: DataFrame) -> DataFrame:
    """Counts by kind, the list of spans, and a digest of those found by pattern, from the rows of ``disclosures``."""
    listed = F.col("spans")
    return spans.select("doc_id", *[count_kind(listed, i).alias(f"n_{KINDS[i]}") for i in range(4)],
                        hex_digest(span_list(F.filter(listed, lambda s: s["kind"] < 4), KINDS)).alias("base_sha256"),
                        span_list(listed, KINDS).alias("spans"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data and revealing terms of every document."""
    return personal_data_report(disclosures(documents(spark, tables_dir)))

"""Benchmark questions that leaked into the corpus, also with other numbers or names filled in.

Both sides are reduced to templates: numbers, units and names become typed placeholders.  Equal windows of template
words meet in a hash join, and a match counts only if the placeholders were filled consistently, the same benchmark
value always standing for the same document value.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.llm.common import (KeyFilter, arrow_map, documents, prepared, stored, utf8, window_hashes,
                                 without_ids)
from sparkelt.sources.tables import read_table

WINDOW_WORDS = 8
# A window of mostly placeholders would match any table of numbers or names, so it must match word by word.
LEAST_LITERALS = 5
# Items shorter than a window must match word by word.  Below this length they would turn up in any prose, so there they
# must be the whole text.
LEAST_WORDS_INSIDE = 5
# A document leaks an item if it holds this share of the item's words in one run.
LEAST_SHARE = 0.5

UNITS = frozenset("""% percent $ € £ mm cm m km kilometres kilometers metres meters miles inches feet mg g kg grams
kilograms pounds tons ml l litres liters s seconds min minutes h hours days weeks months years cents dollars euros
degrees °c °f mph km/h kwh w kw v a hz gb mb""".split())
NUMBER = re.compile(r"[-+]?[$€£]?\d[\d.,:/]*%?")
QUANTITY = re.compile(r"([-+]?\d[\d.,]*)([^\W\d]+)")
EDGES = "\"'`.,;:!?()[]{}<>*#&|_~…“”‘’«»"
# Placeholders in the place of a word's hash.
NUMBER_SLOT, UNIT_SLOT, NAME_SLOT = np.uint64(1), np.uint64(2), np.uint64(3)
# What a word may be, depending on its neighbours: flags in the lowest bits of its code.
ENDS_SENTENCE, IS_NUMBER, IS_UNIT, IS_CAPITALISED = 1, 2, 4, 8


@lru_cache(1 << 17)
def word_code(word: bytes) -> int:
    """The hash of a word without case and outer punctuation, with its flags in the lowest four bits; 0 if nothing is
    left of it."""
    if word.islower() and word.isalpha():  # most words: only ASCII letters, and lower-case
        return xxhash.xxh3_64_intdigest(word) & ~15 | IS_UNIT * (word.decode() in UNITS)
    text = word.decode()
    core = text if text.isalpha() else text.strip(EDGES)
    if not core:
        return 0
    lower = core.lower()
    flags = IS_UNIT * (lower in UNITS) | IS_CAPITALISED * (core[0].isupper() and core[1:].islower())
    if core is not text:
        flags |= ENDS_SENTENCE * (text.rstrip("\"')”’")[-1:] in ".!?:")
    if not core.isalpha() and (NUMBER.fullmatch(core) or (m := QUANTITY.fullmatch(core)) and m[2].lower() in UNITS):
        flags |= IS_NUMBER
    return xxhash.xxh3_64_intdigest(lower.encode()) & ~15 | flags


def template(text: bytes) -> tuple[list[np.ndarray], np.ndarray, list[bytes]]:
    """The templates of a text, one number per word, the hashes of its words, and the words.

    Numbers, units after a number, and capitalised words within a sentence are placeholders.  A capitalised word that
    opens a sentence may be a name or not: the first template takes it for a word, the second, if there is any such
    word, for a name.
    """
    words = text.split()
    codes = np.fromiter(map(word_code, words), np.uint64, len(words))
    solid = np.nonzero(codes)[0]
    codes = codes[solid]
    start = np.ones(len(codes), bool)
    start[1:] = codes[:-1] & np.uint64(ENDS_SENTENCE) > 0
    after_number = np.zeros(len(codes), bool)
    after_number[1:] = codes[:-1] & np.uint64(IS_NUMBER) > 0
    capitalised, plain = codes & np.uint64(IS_CAPITALISED) > 0, codes & ~np.uint64(15)
    slots = plain.copy()
    slots[capitalised & ~start] = NAME_SLOT
    slots[(codes & np.uint64(IS_UNIT) > 0) & after_number] = UNIT_SLOT
    slots[codes & np.uint64(IS_NUMBER) > 0] = NUMBER_SLOT
    openers = capitalised & start & (slots > NAME_SLOT)
    readings = [slots, np.where(openers, NAME_SLOT, slots)] if openers.any() else [slots]
    return readings, plain, words if len(solid) == len(words) else [words[i] for i in solid]


def template_windows(slots: np.ndarray, plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each window, and whether it has enough literal words; if not, the hash is that of its exact words."""
    hashes = window_hashes(slots, WINDOW_WORDS)
    if not len(hashes):
        return hashes, np.empty(0, bool)
    literals = np.cumsum(np.concatenate([[0], slots > NAME_SLOT]))
    enough = literals[WINDOW_WORDS:] - literals[:-WINDOW_WORDS] >= LEAST_LITERALS
    return hashes if enough.all() else np.where(enough, hashes, window_hashes(plain, WINDOW_WORDS)), enough


def short_matches(plain: np.ndarray, sizes: Iterable[int], only: KeyFilter | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Where a text may hold a short item of one of these word counts: the count, the hashes and their positions."""
    for size in sizes:
        if size == len(plain) or LEAST_WORDS_INSIDE <= size < len(plain):
            hashes = window_hashes(plain, size)
            at = np.arange(len(hashes)) if only is None else np.nonzero(only.may_contain(hashes))[0]
            yield size, hashes[at], at


def windows_of(key: str, only: KeyFilter | None = None, short: Sequence[int] = range(1, WINDOW_WORDS)):
    """Maps (key, text) to template windows: the hash, which template it is from, its position, the text's word count and
    the filled-in values.

    With ``only``, these are the windows that may be among its keys.  Sequences of as many words as ``short`` lists are
    added with their negative word count in place of the template; without ``only``, just a whole text counts as one.
    """

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, found, readings, positions, lengths, values = [], [], [], [], [], []
        for row, text in enumerate(utf8(batch["text"])):
            templates, plain, words = template(text)
            for reading, slots in enumerate(templates):
                hashes, enough = template_windows(slots, plain)
                at = np.arange(len(hashes)) if only is None else np.nonzero(only.may_contain(hashes))[0]
                for start in at.tolist():
                    open_slots = np.nonzero(slots[start:start + WINDOW_WORDS] <= NAME_SLOT)[0] if enough[start] else ()
                    values.append([words[start + i].decode().strip(EDGES).lower() for i in open_slots])
                rows.append(np.full(len(at), row))
                found.append(hashes[at])
                readings.append(np.full(len(at), reading))
                positions.append(at)
                lengths.append(np.full(len(at), len(slots)))
            sizes = short if only else [n for n in short if n == len(plain)]
            for size, hashes, at in short_matches(plain, sizes, only):
                values += [[]] * len(at)
                rows.append(np.full(len(at), row))
                found.append(hashes)
                readings.append(np.full(len(at), -size))
                positions.append(at)
                lengths.append(np.full(len(at), len(plain)))
        rows, found, readings, positions, lengths = (np.concatenate(x) if x else np.empty(0, np.int64)
                                                     for x in (rows, found, readings, positions, lengths))
        return pa.record_batch(
            [batch[key].take(pa.array(rows.astype(np.int64))), pa.array(found.view(np.int64)), pa.array(readings.astype(np.int64)),
             pa.array(positions.astype(np.int64)), pa.array(lengths.astype(np.int64)), pa.array(values, pa.list_(pa.string()))],
            [key, "window", "reading", "position", "length", "slots"])

    return find


def template_table(texts: DataFrame, key: str, *limits) -> DataFrame:
    """The rows of ``windows_of`` for a table, with the same ``limits``."""
    kind = texts.schema[key].dataType.simpleString()
    return arrow_map(texts.select(key, "text"), windows_of(key, *limits),
                     f"{key} {kind}, window bigint, reading bigint, position bigint, length bigint, slots array<string>")


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, share, changed): the benchmark items that each document of ``docs`` contains.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are ignored.  A document contains an
    item if it holds at least half of the item's words in one run of equal template windows, with placeholders filled
    consistently.  share: the part of the item found; changed: how many of its values were replaced.  Items of five to
    seven words must match word by word, but for case and punctuation, and shorter ones must be the document's whole text.
    Null texts count as empty, and items without words never match.  Repeated rows give one result, and empty tables none.
    """
    items = stored(template_table(prepared(benchmark), "item_id"), "benchmark-windows")
    short = [-row["reading"] for row in items.where("reading < 0").select("reading").distinct().collect()]
    hits = stored(template_table(docs, "doc_id", KeyFilter(items.select("window")), short), "document-windows")
    met = hits.withColumnsRenamed({"position": "at", "slots": "values"}).drop("length").join(items, ["window", "reading"])
    runs = met.groupBy("doc_id", "item_id", "length", "reading", (F.col("at") - F.col("position")).alias("shift")).agg(
        (F.count_distinct("position") + WINDOW_WORDS - 1).alias("words"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("slots", "values")))).alias("filled"))
    consistent = F.size(F.array_distinct("filled.slots")) == F.size("filled")
    runs = runs.where(consistent & (F.col("words") >= LEAST_SHARE * F.col("length")))
    return runs.groupBy("doc_id", "item_id").agg(
        F.max(F.least(F.lit(1.0), F.col("words") / F.col("length"))).alias("share"),
        F.min(F.size(F.filter("filled", lambda pair: pair["slots"] != pair["values"]))).alias("changed"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns."""
    return without_ids(docs, leaks(docs, benchmark))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return leaks(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))

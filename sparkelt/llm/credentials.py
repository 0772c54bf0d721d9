"""Secrets in texts: known formats, and values in a credential context that would be hard to guess.

What follows "password:" may be a secret or just a word.  The number of guesses an attacker needs decides: dynamic
programming finds the cheapest way to cut a value into words, dates, repeats, keyboard walks and brute-force spans.
Words cost less the more often the corpus uses them outside such values.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.llm.common import KeyFilter, arrow_map, documents, hex_digest, prepared, stored, text_key
from sparkelt.llm.disclosure import SPAN, SPAN_TYPE, count_kind, span_list

# Pattern kinds, then the kind that guess costs add, in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "guess")
# A value is a secret if it takes at least 10 to this power guesses.
LEAST_GUESSES = 10.0

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
# The name may go on, as in SECRET_KEY_BASE.  Longer operators come first, or their rest would be taken for the value.
CONTEXT = re.compile(r"""(?:pass(?:word|wd|phrase|code)?|pwd|(?:api|access|private|secret)[_ -]?key|secret|token|credentials?)"""
                     r"""(?:[_-][a-z0-9]{1,20}){0,3}["']?\]?[ \t]{0,8}(?:=>|->|:=|={1,3}|:|\bis\b)[ \t]{0,8}["']?([^\s"']+)""",
                     re.IGNORECASE | re.ASCII)

WORD = regex.compile(r"\p{L}+")
# Parts of this many letters may be words.  Longer words are known where they stand alone in a run of letters.
PART_CHARS = range(3, 17)
# A word is known if this many different texts use it, and then takes at most 10 to this power guesses, as many as there
# are words in a large dictionary.  So no single word turns into a secret as the corpus grows.
LEAST_TEXTS = 3
MOST_WORD_GUESSES = 6.0
# Letters that digits and signs commonly stand for.
LOOKALIKES = str.maketrans("@4310$57", "aaeiosst")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
REPEAT = re.compile(r"(.{1,8}?)\1+", re.DOTALL)
# Neighbouring keys and letters, walked forwards or backwards.
WALKS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz", "1qaz2wsx3edc4rfv5tgb6yhn7ujm")
STEPS = {a + b for row in WALKS for a, b in zip(row, row[1:])}
BACK_STEPS = {pair[::-1] for pair in STEPS}


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all secrets of a known format, by position; kinds are indexes of KINDS."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def credential_values(text: str, known: list[tuple[int, int, int]]) -> list[dict]:
    """Values in a credential context that no known secret covers."""
    values = []
    for m in CONTEXT.finditer(text):
        value = m[1].rstrip(".,;:!?)]}>")
        start, end = m.start(1), m.start(1) + len(value)
        if value and not any(a <= start and end <= b for a, _, b in known):
            values.append({"start": start, "end": end, "value": value})
    return values


def possible_words(value: str) -> set[str]:
    """All parts of a value that could be words, also with look-alike signs read as letters."""
    words = set()
    for form in {value.lower(), value.lower().translate(LOOKALIKES)}:
        for run in WORD.finditer(form):
            letters = run[0]
            words.update(letters[i:i + n] for n in PART_CHARS for i in range(len(letters) - n + 1))
            if len(letters) >= PART_CHARS.stop:
                words.add(letters)
    return words


def walk_ends(value: str) -> list[int]:
    """For each position, where the keyboard walk that begins there ends."""
    ends = list(range(1, len(value) + 1))
    for steps in (STEPS, BACK_STEPS):
        end = len(value)
        for i in range(len(value) - 2, -1, -1):
            if value[i:i + 2] not in steps:
                end = i + 1
            ends[i] = max(ends[i], end)
    return ends


def guess_cost(value: str, word_costs: dict[str, float]) -> float:
    """The decimal logarithm of the guesses that the cheapest segmentation of ``value`` needs.

    ``word_costs`` has that of each known word.  Every segment also costs a factor of two, for not knowing where it
    ends, and so does a word with capitals or look-alike signs.
    """
    n, lower = len(value), value.lower()
    plain = lower.translate(LOOKALIKES)
    segments: list[list[tuple[int, float]]] = [[] for _ in range(n)]
    for i, end in enumerate(walk_ends(lower)):
        if end - i >= 3:
            segments[i].append((end, math.log10(40 * (end - i))))
    sizes = sorted({len(word) for word in word_costs})
    for i in range(n):
        for size in sizes:
            if i + size > n:
                break
            cost = min(word_costs.get(lower[i:i + size], math.inf), word_costs.get(plain[i:i + size], math.inf))
            if cost < math.inf:
                changed = value[i:i + size] not in word_costs
                segments[i].append((i + size, cost + changed * math.log10(2)))
    for m in DATE.finditer(value):
        segments[m.start()].append((m.end(), math.log10(120 if m.end() - m.start() == 4 else 120 * 365)))
    for m in REPEAT.finditer(value):
        unit = len(m[1])
        segments[m.start()].append((m.end(), unit * 1.5 + math.log10((m.end() - m.start()) // unit)))
    kinds = sum(size for chars, size in (("[a-z]", 26), ("[A-Z]", 26), ("[0-9]", 10), ("[^a-zA-Z0-9]", 33))
                if re.search(chars, value))
    per_char, per_segment = math.log10(max(kinds, 10)), math.log10(2)
    best = [0.0] + [math.inf] * n
    brute = math.inf  # the cheapest way to be inside a brute-force span here
    for i in range(n + 1):
        best[i] = min(best[i], brute)
        brute = min(brute, best[i] + per_segment) + per_char
        for end, cost in segments[i] if i < n else ():
            best[end] = min(best[end], best[i] + cost + per_segment)
    return best[n]


VALUE_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())])


def secrets_of(texts: pa.Array) -> pa.Array:
    spans, values = [], []
    for text in texts.to_pylist():
        known = secret_spans(text or "")
        spans.append([dict(zip(("start", "kind", "end"), span)) for span in known])
        values.append(credential_values(text or "", known))
    return pa.StructArray.from_arrays([pa.array(spans, pa.list_(SPAN_TYPE)), pa.array(values, pa.list_(VALUE_TYPE))],
                                      ["spans", "values"])


def words_of(values: pa.Array) -> pa.Array:
    return pa.array([sorted(possible_words(value)) for value in values.to_pylist()], pa.list_(pa.string()))


def without_credentials(text: str) -> str:
    """A text with a space for each secret and each value in a credential context."""
    known = secret_spans(text)
    parts, at = [], 0
    for start, end in sorted([(a, b) for a, _, b in known] + [(v["start"], v["end"]) for v in credential_values(text, known)]):
        parts.append(text[at:max(at, start)])
        at = max(at, end)
    return " ".join([*parts, text[at:]])


def word_counts(wanted: KeyFilter, holders: KeyFilter):
    """Maps documents to the counts of those of their words that may be wanted; word "" counts all words.

    Words inside the credentials of a text, whose key is then in ``holders``, don't count.  Each word also comes with the
    keys of up to LEAST_TEXTS different texts, one a row.
    """

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts: dict[str, int] = {"": 0}
        texts: dict[str, set[int]] = {"": {0}}
        sources = [text or "" for text in batch["text"].to_pylist()]
        own = np.fromiter((xxhash.xxh64_intdigest(text.encode(), 42) for text in sources), np.uint64, len(sources))
        for text, key, holds in zip(sources, own.view(np.int64).tolist(), holders.may_contain(own)):
            words = WORD.findall((without_credentials(text) if holds else text).lower())
            counts[""] += len(words)
            keys = np.fromiter((xxhash.xxh64_intdigest(w.encode(), 42) for w in words), np.uint64, len(words))
            for i in np.nonzero(wanted.may_contain(keys))[0]:
                word = words[i]
                counts[word] = counts.get(word, 0) + 1
                if len(known := texts.setdefault(word, set())) < LEAST_TEXTS:
                    known.add(key)
        rows = [(word, 0 if i else counts[word], key) for word, known in texts.items() for i, key in enumerate(known)]
        words, n, keys = zip(*rows)
        return pa.record_batch([pa.array(words, pa.string()), pa.array(n, pa.int64()), pa.array(keys, pa.int64())],
                               ["word", "n", "text_key"])

    return count


def costs_of(values: pa.Array, words: pa.Array) -> pa.Array:
    return pa.array([guess_cost(value, dict(known or ())) for value, known in zip(values.to_pylist(), words.to_pylist())],
                    pa.float64())


def guess_costs(docs: DataFrame, values: DataFrame, holders: DataFrame) -> DataFrame:
    """(value, guesses) of distinct values, ``guesses`` being a decimal logarithm.

    A known word takes as many guesses as there are words in the corpus for each time it occurs, up to a fixed limit.
    ``holders`` has the keys of all texts with credentials.
    """
    words = F.arrow_udf(words_of, "array<string>")(values["value"])
    parts = stored(values.select("value", F.explode(words).alias("word")), "value-words")
    wanted = KeyFilter(parts.select(F.xxhash64("word")))
    counts = arrow_map(docs.select("text"), word_counts(wanted, KeyFilter(holders)), "word string, n bigint, text_key bigint")
    counts = counts.groupBy("word").agg(F.sum("n").alias("n"), F.count_distinct("text_key").alias("texts"))
    counts = stored(counts.where((F.col("texts") >= LEAST_TEXTS) | (F.col("word") == "")), "word-counts")
    total = counts.where("word = ''").agg(F.sum("n")).first()[0] or 1
    known = parts.join(counts, "word").groupBy("value").agg(F.map_from_entries(F.collect_set(
        F.struct("word", F.least(F.lit(MOST_WORD_GUESSES), F.log10(F.lit(float(total)) / F.col("n")))))).alias("words"))
    return values.join(known, "value", "left").select(
        "value", F.arrow_udf(costs_of, "double")("value", "words").alias("guesses"))


def secrets(docs: DataFrame) -> DataFrame:
    """doc_id and spans of each row of ``docs`` (doc_id, text; other columns are ignored).

    spans lists (start, kind, end) by position, in code points with an exclusive end; kind is an index of KINDS.  Null
    and empty texts have no spans; every row gives one row, and repeated rows equal ones.
    """
    docs = prepared(docs).select("doc_id", "text")
    found = F.arrow_udf(secrets_of, f"struct<spans: array<{SPAN}>, values: "
                                    "array<struct<start: int, end: int, value: string>>>")(docs["text"])
    rows = stored(docs.select("doc_id", text_key(docs["text"]).alias("key"), found.alias("found"))
                  .select("doc_id", "key", "found.*"), "secrets")
    values = rows.select("doc_id", "key", F.explode("values").alias("v")).select("doc_id", "key", "v.*")
    holders = stored(rows.where((F.size("spans") > 0) | (F.size("values") > 0)).select("key").distinct(), "credential-texts")
    hard = guess_costs(docs, stored(values.select("value").distinct(), "credential-values"), holders).where(
        F.col("guesses") >= LEAST_GUESSES)
    added = values.join(hard, "value").groupBy(F.col("doc_id").alias("id"), F.col("key").alias("other_key")).agg(
        F.collect_set(F.struct("start", F.lit(KINDS.index("guess")).alias("kind"), "end")).alias("added"))
    joined = rows.join(added, rows["doc_id"].eqNullSafe(added["id"]) & (rows["key"] == added["other_key"]), "left")
    return joined.select("doc_id", F.sort_array(
        F.concat("spans", F.coalesce("added", F.expr(f"cast(array() AS array<{SPAN}>)")))).alias("spans"))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: counts by format, the list of spans, and a digest of those of a known format."""
    spans = F.col("spans")
    return secrets(documents(spark, tables_dir)).select(
        "doc_id", *[count_kind(spans, i).alias(f"n_{KINDS[i]}") for i in range(3)],
        hex_digest(span_list(F.filter(spans, lambda s: s["kind"] < 3), KINDS)).alias("base_sha256"),
        span_list(spans, KINDS).alias("spans"))

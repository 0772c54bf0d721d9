"""Byte-pair encoding of texts to token ids, and back.

The vocabulary comes from a public tokenizer file; nothing is trained here.  Each word is encoded with a priority
queue of merge ranks over a doubly linked list of symbols: the queue's best pair is merged in place, its new
neighbours are queued, and entries whose symbols have changed since are skipped.  The short new words of many texts are
merged together, one merge of each at a time.  Decoding concatenates vocabulary strings.
"""

from __future__ import annotations

import gc
import heapq
import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.llm.common import documents, hex_digest, prepared

# Unicode white space.  str.split() also cuts at the four separators 1C to 1F, which tokenizers keep as symbols.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SEPARATORS = re.compile("[\x1c-\x1f]")
# Each worker remembers the ids of so many words and pieces up to this length, so that a frequent one is merged once.
REMEMBERED_CHARS = 48
REMEMBERED_WORDS = 3 << 18
# Texts are encoded in groups of about this many characters.  If a group has many new pieces, the short ones are merged together.
GROUP_CHARS = 1 << 20
MANY_PIECES = 256
SHORT_BYTES = 24


@cache
def characters(category: str) -> str:
    """All characters of a Unicode category, as ranges for a regular expression.

    These are the characters that Python knows.  The ``regex`` package also takes some unassigned code points for letters.
    """
    codes = [c for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c))[0] == category]
    first = [c for c, before in zip(codes, [-2, *codes]) if c != before + 1]
    last = [c for c, after in zip(codes, [*codes[1:], -2]) if c != after - 1]
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(first, last))


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def normalised(word: str) -> str:
    """A word as it is encoded.  Letters are lowered one by one, so a final capital sigma gets no special form."""
    return word.lower() if word.isascii() else unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()


@contextmanager
def no_cycle_search() -> Iterator[None]:
    """Pauses Python's search for reference cycles.  Encoding makes none, but its many small tuples start a search again and again."""
    enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if enabled:
            gc.enable()


class BytePairCodec:
    """Encodes and decodes one text with the merges of a tokenizer file."""

    def __init__(self, settings: dict):
        self.settings = settings
        model = settings["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        # The rank of each pair of symbols that merges, the pair as one number, and what each rank merges into.
        self.ids = 1 + max(self.vocabulary.values())
        pairs = [(self.vocabulary[a] * self.ids + self.vocabulary[b], self.vocabulary[a.removesuffix(self.suffix) + b])
                 for a, b in model["merges"]]
        self.ranks = {pair: rank for rank, (pair, _) in enumerate(pairs)}
        self.merged = [new for _, new in pairs]
        self.no_rank = len(pairs)
        # The same as arrays: the pairs in order, their ranks, and what each rank merges into.
        keys, ranks = np.array(list(self.ranks), np.int64), np.array(list(self.ranks.values()), np.int32)
        order = np.argsort(keys)
        self.sorted_pairs, self.sorted_ranks = keys[order], ranks[order]
        self.merged_array = np.array(self.merged, np.int64)
        self.specials = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self.strings = {i: token for token, i in (self.vocabulary | self.specials).items()}
        self.special = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")") if self.specials else None
        pattern = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", WHITE_SPACE)
        self.pieces = re.compile(pattern.replace(r"\p{L}", characters("L")).replace(r"\p{N}", characters("N")))
        # The same for ASCII words, whose small character classes match faster.
        self.ascii_pieces = re.compile(pattern.replace(r"\p{L}", "A-Za-z").replace(r"\p{N}", "0-9"))
        self.inner = [self.vocabulary.get(symbol) for symbol in byte_symbols()]
        self.final = [self.vocabulary.get(symbol + self.suffix) for symbol in byte_symbols()]
        self.complete = None not in self.inner and None not in self.final  # every byte has a symbol
        self.numbers = list(range(self.ids))  # one object for each id, however many words have it
        self.known: dict[str, tuple[int, ...]] = {}

    def __reduce__(self):
        return received, (self.settings,)

    @staticmethod
    def read(path: str) -> BytePairCodec:
        with open(path, encoding="utf-8") as file:
            return BytePairCodec(json.load(file))

    def merge(self, symbols: list[int]) -> list[int]:
        """The symbols after all merges, best rank first and leftmost among equals."""
        ranks, ids, end = self.ranks.get, self.ids, len(symbols)
        # A queue entry is one number that sorts by rank, then by place.
        queue = [rank * end + at for at, (a, b) in enumerate(zip(symbols, symbols[1:])) if (rank := ranks(a * ids + b)) is not None]
        if not queue:
            return symbols
        heapq.heapify(queue)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        gone = -1
        while queue:
            rank, at = divmod(heapq.heappop(queue), end)
            left, right = symbols[at], after[at]
            if left == gone or right == end or ranks(left * ids + symbols[right]) != rank:
                continue  # stale: one of the two symbols has been merged since
            new = self.merged[rank]
            symbols[at], symbols[right] = new, gone
            after[at] = follower = after[right]
            if follower != end:
                before[follower] = at
                if (rank := ranks(new * ids + symbols[follower])) is not None:
                    heapq.heappush(queue, rank * end + at)
            leader = before[at]
            if leader >= 0 and (rank := ranks(symbols[leader] * ids + new)) is not None:
                heapq.heappush(queue, rank * end + leader)
        return [s for s in symbols if s != gone]

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        symbols = list(map(self.inner.__getitem__, data))
        symbols[-1] = self.final[data[-1]]
        return tuple(self.merge([s for s in symbols if s is not None] if None in symbols else symbols))

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols; negative symbols are none and have no rank."""
        pairs = left * self.ids + right
        at = np.minimum(np.searchsorted(self.sorted_pairs, pairs), self.no_rank - 1)
        return np.where((self.sorted_pairs[at] == pairs) & (left >= 0) & (right >= 0), self.sorted_ranks[at], self.no_rank)

    def _encode_short_pieces(self, pieces: list[str]) -> dict[str, tuple[int, ...]]:
        """The ids of many pieces of at most SHORT_BYTES bytes.

        Each step does the best merge of every piece that has one, so all pieces left have lost the same number of symbols.
        """
        data = [piece.encode() for piece in pieces]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        inside = np.arange(sizes.max() + 1) < sizes[:, None]  # one more column, so that every symbol has a next one
        symbols = np.full(inside.shape, -1)
        codes = np.frombuffer(b"".join(data), np.uint8)
        symbols[inside] = np.array(self.inner)[codes]
        rows = np.arange(len(data))
        symbols[rows, sizes - 1] = np.array(self.final)[codes[np.cumsum(sizes) - 1]]
        ranks = np.full(symbols.shape, self.no_rank, np.int32)
        pairs = inside[:, 1:].nonzero()
        ranks[pairs] = self._ranks_of(symbols[pairs], symbols[pairs[0], pairs[1] + 1])
        found: dict[str, tuple[int, ...]] = {}
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            done = best == self.no_rank
            for row, size, ids in zip(rows[done].tolist(), sizes[done].tolist(), symbols[done].tolist()):
                found[pieces[row]] = tuple(map(self.numbers.__getitem__, ids[:size]))
            more = ~done
            rows, sizes, at, symbols, ranks = rows[more], sizes[more] - 1, at[more], symbols[more], ranks[more]
            new, each = self.merged_array[best[more]], np.arange(len(rows))
            symbols[each, at] = new
            kept, shape = np.arange(symbols.shape[1]) != at[:, None] + 1, (len(rows), symbols.shape[1] - 1)
            symbols, ranks = symbols[kept].reshape(shape), ranks[kept].reshape(shape)
            if not len(rows):
                break
            ranks[each, at] = self._ranks_of(new, symbols[each, at + 1])
            led = at > 0
            ranks[each[led], at[led] - 1] = self._ranks_of(symbols[each[led], at[led] - 1], new[led])
        return found

    def _encode_pieces(self, pieces: list[str]) -> dict[str, tuple[int, ...]]:
        short = [piece for piece in pieces if len(piece) <= SHORT_BYTES and (piece.isascii() or len(piece.encode()) <= SHORT_BYTES)]
        found = self._encode_short_pieces(short) if len(short) >= MANY_PIECES and self.complete else {}
        return found | {piece: self._encode_piece(piece) for piece in pieces if piece not in found}

    def _remember(self, found: dict[str, tuple[int, ...]]) -> None:
        self.known.update((word, ids) for word, ids in found.items() if len(word) <= REMEMBERED_CHARS)
        if len(self.known) > REMEMBERED_WORDS:
            for old in list(islice(self.known, len(self.known) - REMEMBERED_WORDS // 2)):
                del self.known[old]

    def encode_words(self, words: set[str]) -> dict[str, tuple[int, ...]]:
        """The ids of runs of characters without white space.  Special tokens have their own id."""
        pieces = {word: (self.ascii_pieces if word.isascii() else self.pieces).findall(normalised(word))
                  for word in words if word not in self.specials}
        known = {piece: self.known.get(piece) for piece in chain.from_iterable(pieces.values())}
        new = self._encode_pieces([piece for piece, ids in known.items() if ids is None])
        known |= new
        found = {word: known[of[0]] if len(of) == 1 else tuple(chain.from_iterable([known[piece] for piece in of]))
                 for word, of in pieces.items()}
        # Words and pieces share one memory, which a piece may enter only if it is the same as a word.
        self._remember({piece: ids for piece, ids in new.items() if piece.isascii() or normalised(piece) == piece} | found)
        return found | {word: (self.specials[word],) for word in words if word in self.specials}

    def _words(self, text: str) -> list[str]:
        """The words of a text.  Special tokens written out in it are words of their own."""
        if self.special and "<|" in text:
            return [word for part in self.special.split(text)
                    for word in ([part] if part in self.specials else self._plain_words(part))]
        return self._plain_words(text)

    def _plain_words(self, text: str) -> list[str]:
        if SEPARATORS.search(text):
            return re.split(f"[{WHITE_SPACE}]+", text)
        return text.split()

    def _encode_group(self, texts: list[str]) -> list[list[int]]:
        words = [self._words(text) for text in texts]
        found = [list(map(self.known.get, of_text)) for of_text in words]
        new = self.encode_words({word for of_text, ids in zip(words, found) if None in ids
                                 for word, of_word in zip(of_text, ids) if of_word is None})
        return [list(chain.from_iterable([new[word] if of_word is None else of_word for word, of_word in zip(of_text, ids)]
                                         if None in ids else ids)) for of_text, ids in zip(words, found)]

    def encode_all(self, texts: Iterable[str]) -> Iterator[list[int]]:
        """The ids of each text."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= GROUP_CHARS:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def encode(self, text: str) -> list[int]:
        """The ids of a text.  Special tokens written out in the text become their own id."""
        return self._encode_group([text])[0]

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of the ids, one space between them; unknown ids are left out."""
        strings = self.strings
        return " ".join([strings[i] for i in ids if i in strings])


def received(settings: dict) -> BytePairCodec:
    """A codec that was sent to a worker, which needs its tables but not the file's contents."""
    codec = BytePairCodec(settings)
    codec.settings = None
    return codec


def shared_codec(spark: SparkSession, tokenizer: str | None = None) -> Broadcast:
    """The codec of a tokenizer file, sent once to each executor; its vocabulary has a fixed size.

    ``tokenizer``: the file's path; by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return spark.sparkContext.broadcast(BytePairCodec.read(path))


def encoded_length(text: Column, codec: Broadcast) -> Column:
    """How many tokens a text column has; null counts as an empty text."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        with no_cycle_search():
            return pa.array(map(len, codec.value.encode_all(t or "" for t in texts.to_pylist())), pa.int64())

    return count(text)


def tokens(text: Column, codec: Broadcast) -> Column:
    """A text column's token_ids, and the decoded_text that they stand for; null counts as an empty text."""

    @F.arrow_udf("struct<token_ids: array<int>, decoded_text: string>")
    def code(texts: pa.Array) -> pa.Array:
        with no_cycle_search():
            ids = list(codec.value.encode_all(t or "" for t in texts.to_pylist()))
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1])
            decoded = pa.array([codec.value.decode(i) for i in ids], pa.string())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, values), decoded],
                                          ["token_ids", "decoded_text"])

    return code(text)


def with_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id, token_ids and decoded_text of each row of ``docs`` (doc_id, text; other columns are ignored).

    Every row gives one row, repeated ones too.  A null or empty text gives no tokens and an empty decoded text.
    """
    codec = shared_codec(docs.sparkSession, tokenizer)
    return prepared(docs).select("doc_id", tokens(F.col("text"), codec).alias("tokens")).select("doc_id", "tokens.*")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the number of tokens, and digests of its ids and of the text decoded from them."""
    return with_tokens(documents(spark, tables_dir)).select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                         hex_digest(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias("ids_sha256"),
                         hex_digest(F.col("decoded_text")).alias("decoded_sha256"))

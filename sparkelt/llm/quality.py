"""Document quality by weak supervision.

Rules look at a document's surface and vote that it is good or bad, or abstain.  No rule is trusted as such:
expectation-maximisation over all documents estimates how often each rule votes either way on good and on bad text,
and the posterior probability of good quality decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkelt.llm.common import documents, prepared, stored, utf8, window_hashes, word_hashes

FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_doubled_words",
            "n_upper", "n_lower")

# What each UTF-8 byte is: 0 part of a character begun before, 1 white space, 2 symbol, 3 A-Z, 4 a-z, 5 other.
BYTE_KINDS = np.full(256, 5, np.uint8)
BYTE_KINDS[0x80:0xC0] = 0
BYTE_KINDS[[32, *range(9, 14)]] = 1
BYTE_KINDS[list(b"#*$%&|<>")] = 2
BYTE_KINDS[65:91] = 3
BYTE_KINDS[97:123] = 4


def text_features(text: bytes) -> tuple[int, ...]:
    """The counts named in FEATURES; words are runs without space or the characters 9 to 13."""
    words = text.split()
    kinds = np.bincount(BYTE_KINDS[np.frombuffer(text, np.uint8)], minlength=6).tolist()
    lines = [line for line in text.split(b"\n") if line.strip()]
    hashes = word_hashes(words)
    windows = window_hashes(hashes, 3)
    repeated = 0
    if len(windows) > 1:
        _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
        starts = counts[which] > 1
        covered = np.zeros(len(words), bool)
        for i in range(3):
            covered[i:i + len(starts)] |= starts
        repeated = int(covered.sum())
    return (len(words), sum(kinds[2:]), kinds[2], len(lines) - len(set(lines)), repeated, len(lines),
            int((hashes[1:] == hashes[:-1]).sum()), kinds[3], kinds[4])


def features_of(texts: pa.Array) -> pa.Array:
    rows = np.array([text_features(text) for text in utf8(texts)], np.int64).reshape(-1, len(FEATURES))
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], FEATURES)


def features(text: Column) -> Column:
    """The counts named in FEATURES, as a struct; null counts as an empty text."""
    return F.arrow_udf(features_of, "struct<" + ", ".join(f"{name}: bigint" for name in FEATURES) + ">")(text)


def share(part: str, whole: str) -> Column:
    """part / whole of two features; null where whole is 0."""
    return F.try_divide(F.col(f"features.{part}"), F.col(f"features.{whole}"))


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``value`` exceeds ``bad_above``, good where it is at most ``good_to``, else abstains."""

    name: str
    value: Column
    good_to: float
    bad_above: float

    def vote(self) -> Column:
        """2 good, 1 bad, 0 abstains."""
        return (F.when(self.value > self.bad_above, 1).when(self.value <= self.good_to, 2).otherwise(0))


def rules() -> list[Rule]:
    mean_word = share("word_chars", "n_words")
    return [Rule("symbols", share("n_symbols", "n_words"), 0.02, 0.2),
            Rule("repeated phrases", share("n_repeat_words", "n_words"), 0.1, 0.4),
            Rule("repeated lines", share("n_dup_lines", "n_lines"), 0.0, 0.4),
            Rule("doubled words", share("n_doubled_words", "n_words"), 0.02, 0.2),
            Rule("capitals", F.try_divide(F.col("features.n_upper"), F.col("features.n_upper") + F.col("features.n_lower")),
                 0.15, 0.5),
            Rule("word length", F.abs(mean_word - 6.5), 2.5, 5.5)]


@dataclass
class RuleModel:
    """``votes[c, r, v]``: the chance that rule r, if it does not abstain, votes v on a document of class c; 1 for an
    abstention, which says nothing.  ``shares[c]``: the class's share of all documents.  Class 0 is good text; class
    r + 1 is text that is bad in the way rule r looks for."""

    votes: np.ndarray
    shares: np.ndarray

    def scores(self, votes: np.ndarray) -> np.ndarray:
        """Log probability of each row of votes (one per rule) together with each class."""
        return np.log(self.shares) + np.log(self.votes)[:, np.arange(votes.shape[1]), votes].sum(axis=2).T


def fit(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> RuleModel:
    """Expectation-maximisation over the distinct vote patterns and their document counts.

    It starts from the belief that a bad vote is right, and learns from how votes agree how far to trust each rule.
    Kinds of bad text have classes of their own, since a page of symbols has no reason to repeat itself too.  A rule
    calls at least half of its own kind bad, and good text at most once in 200: this keeps the classes' meaning when a
    corpus holds little or no bad text of that kind.
    """
    n_rules = votes.shape[1]
    one_hot = np.eye(3)[votes]
    bad = votes == 1
    belief = np.column_stack([np.where(bad.any(axis=1), 0.05, 0.95), bad + 0.05 / n_rules])
    belief /= belief.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        weights = belief * counts[:, None]
        cast = np.einsum("pc,prv->crv", weights, one_hot)[:, :, 1:] + 0.1
        wrong = cast[:, :, 0] / cast.sum(axis=2)
        wrong[0] = np.minimum(wrong[0], 0.005)
        own = np.arange(n_rules)
        wrong[own + 1, own] = np.maximum(wrong[own + 1, own], 0.5)
        chances = np.stack([np.ones_like(wrong), wrong, 1 - wrong], axis=2)
        model = RuleModel(chances, (weights.sum(axis=0) + 0.1) / (counts.sum() + 0.1 * (n_rules + 1)))
        scores = model.scores(votes)
        before, belief = belief, np.exp(scores - scores.max(axis=1, initial=-np.inf, keepdims=True))
        belief /= belief.sum(axis=1, keepdims=True)
        if np.abs(belief - before).max(initial=0) < 1e-9:
            break
    return model


def judged(docs: DataFrame) -> DataFrame:
    """``docs`` as they are, in column ``document``, with ``features`` and ``votes`` (one per rule)."""
    read = prepared(docs).select(F.struct(*[docs[c] for c in docs.columns]).alias("document"),
                                 features(docs["text"]).alias("features"))
    return read.withColumn("votes", F.array(*[rule.vote() for rule in rules()]))


def fit_rules(votes: DataFrame) -> RuleModel:
    """The model of all rows of ``votes``.  Only distinct vote patterns, at most 3 to the number of rules, leave Spark."""
    patterns = votes.groupBy("votes").count().orderBy("votes").collect()
    return fit(np.array([p["votes"] for p in patterns], int).reshape(-1, len(rules())),
               np.array([p["count"] for p in patterns], float))


def quality(model: RuleModel) -> Column:
    """The posterior probability of good quality, from column ``votes``."""
    chances = []
    for share_, rules_ in zip(model.shares, model.votes):
        chance = F.lit(float(share_))
        for r, by_vote in enumerate(rules_):
            chance *= F.element_at(F.array(*[F.lit(float(v)) for v in by_vote]), F.col("votes")[r] + 1)
        chances.append(chance)
    return chances[0] / sum(chances[1:], chances[0])


def too_poor() -> Column:
    """Documents that no vote can save: under 50 words, or more than half of them in repeated three-word phrases."""
    words = F.col("features.n_words")
    return (words < 50) | (100 * F.col("features.n_repeat_words") > 50 * words)


def document_quality(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Per row of ``docs`` (doc_id, text; other columns are ignored): features, quality, base_failed and kept.

    A document is kept if it passes the base limits (see ``too_poor``) and its quality is ``least`` or more.  Each row
    is judged on its own text, so repeated rows get equal results.  Null and empty texts have no words and fail; an
    empty table gives no rows.
    """
    rows = stored(judged(docs.select("doc_id", "text")).select("document.doc_id", "features", "votes"), "quality-votes")
    scored = rows.withColumn("quality", quality(fit_rules(rows))).withColumn("base_failed", too_poor())
    return scored.select("doc_id", "features.*", "quality", "base_failed",
                         (~F.col("base_failed") & (F.col("quality") >= least)).alias("kept"))


def good_documents(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``document_quality`` keeps, with all their columns.

    Texts are read twice, once to fit the rules and once to apply them, instead of being shuffled.
    """
    model = fit_rules(judged(docs))
    return judged(docs).where(~too_poor() & (quality(model) >= least)).select("document.*")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality decision for every document, with the counts behind it."""
    return document_quality(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")

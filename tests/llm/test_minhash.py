"""Near duplicates by shingle similarity against a comparison of all pairs.  All texts are made up for the tests."""

import random

import numpy as np
import pytest

from sparkelt.llm import minhash

DOCS = "doc_id bigint, text string, node string, component int, __match string"
WORDS = [f"{a}{b}{c}" for a in "bdfg" for b in "aeiou" for c in "klmnp"]


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    return {" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()


def brute_force(rows):
    sets = [(i, shingles(text)) for i, text in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in range(len(rows)):
        for b in range(a):
            x, y = sets[a][1], sets[b][1]
            if x and y and 100 * len(x & y) >= 85 * len(x | y):
                parent[root(a)] = root(b)
    smallest = {}
    for a, (i, _) in enumerate(sets):
        if i is not None:
            smallest[root(a)] = min(i, smallest.get(root(a), i))
    out = []
    for a, (i, s) in enumerate(sets):
        component = smallest.get(root(a)) if s else i
        out.append((i, len(s), component, i == component))
    return sorted(out, key=str)


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


def found(table, rows):
    docs = table([(i, text, "x", 1, None) for i, text in rows], DOCS)
    return sorted(map(tuple, minhash.near_duplicates(docs).collect()), key=str)


def test_groups_equal_brute_force(table):
    rng = random.Random(5)
    rows = []
    for length in (1, 2, 3, 5, 7, 8, 9, 12, 20, 60, 200):
        for _ in range(3):
            base = rng.choices(WORDS, k=length)
            rows += [edited(rng, base, rng.choice([0, 0, 1, 1, 2, 3, 4, 6])) for _ in range(8)]
            rows += [" ".join(base[1:]), " ".join(base + ["tail"]), " ".join(base).upper()]
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    odd = [None, "", " \n\t ", "one", "One", "one two", "word " * 30000, "x" * 50000, "Ünï Ünï Ünï", "ünï ünï ünï"]
    rows += [(1000 + i, text) for i, text in enumerate(odd)] + [rows[3], rows[3], (None, rows[4][1]), (None, None)]
    assert found(table, rows) == brute_force(rows)


def test_crowded_buckets_lose_no_link(table):
    # Pages of one template are nearly similar to each other; among them hide chains of truly similar ones.
    rng = random.Random(9)
    template = rng.choices(WORDS, k=120)
    rows = []
    for i in range(120):
        page = template + rng.choices(WORDS, k=rng.choice([8, 16, 24]))
        rows += [(3 * i, " ".join(page)), (3 * i + 1, edited(rng, page, 2)), (3 * i + 2, edited(rng, page, 5))]
    assert found(table, rows) == brute_force(rows)


def test_a_single_link_in_a_large_bucket(spark):
    # Made-up sets that all meet in one bucket, where only the last two are similar.
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 2 ** 64, 100, np.uint64, endpoint=False)) for _ in range(300)]
    sets.append(np.unique(np.concatenate([sets[-1][4:], sets[0][:3]])))
    rows = [(i, s.view(np.int64).tolist(), minhash.sketch(s).tolist()) for i, s in enumerate(sets)]
    nodes = spark.createDataFrame(rows, "node bigint, shingles array<bigint>, sketch array<bigint>")
    groups = minhash.connected(nodes.selectExpr("1L AS bucket", "node"), nodes)
    assert sorted(map(tuple, groups.collect())) == [(299, 299), (300, 299)]


@pytest.mark.parametrize("size", [7, 60, 64, 65, 130, 3000])
def test_sketches_rule_out_no_similar_sets(spark, size):
    rng, pairs = np.random.default_rng(size), []
    for changed in range(0, size // 3, max(size // 60, 1)):
        a = np.unique(rng.integers(0, 2 ** 64, size, np.uint64, endpoint=False))
        for b in (a[changed:], np.concatenate([a[changed:], rng.integers(0, 2 ** 64, changed, np.uint64, endpoint=False)])):
            b = np.unique(b)
            similar = 100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b))
            pairs.append((len(a), minhash.sketch(a).tolist(), len(b), minhash.sketch(b).tolist(), similar))
    rows = spark.createDataFrame(pairs, "n_a bigint, sketch_a array<bigint>, n_b bigint, sketch_b array<bigint>, similar boolean")
    kept = rows.select("similar", minhash.maybe_similar("a", "b").alias("maybe")).collect()
    assert all(r.maybe for r in kept if r.similar) and not all(r.maybe for r in kept)


def test_no_documents(table):
    assert found(table, []) == [] and found(table, [(1, None)]) == [(1, 0, 1, True)]


@pytest.mark.parametrize("size", [1, 6, 40, 5000])
def test_signatures_agree_as_often_as_sets(size):
    rng = np.random.default_rng(size)
    agree = []
    for _ in range(40):
        common = rng.integers(0, 2 ** 64, size, np.uint64, endpoint=False)
        other = rng.integers(0, 2 ** 64, max(size // 6, 1), np.uint64, endpoint=False)
        a, b = np.unique(common), np.unique(np.concatenate([common, other]))
        agree.append((minhash.signature(a) == minhash.signature(b)).mean() - len(a) / len(b))
    assert abs(np.mean(agree)) < 0.05

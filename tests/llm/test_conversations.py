"""Repair of conversations against a search over all edits.  All chat turns are made up for the tests."""

import hashlib
import random
from functools import cache

import pytest

from sparkelt.llm import conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, said string, position int"
SPACES = " \t\n\v\f\r"
SOUND = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(rows):
    """The (cost, audit, lines) of the best repair of (role, text, must go, breaks off) rows."""

    @cache
    def best(i, last, added):
        options = []
        if i == len(rows) and last in ("", "a"):
            options.append((0, "", ()))
        if added < 4:
            for role in ("user", "assistant"):
                if (last, role[0]) in SOUND:
                    cost, audit, lines = best(i, role[0], added + 1)
                    options.append((cost + 2, "I" + audit, (f"{role}:", *lines)))
        if i < len(rows):
            role, text, gone, broken = rows[i]
            cost, audit, lines = best(i + 1, last, 0)
            options.append((cost + 3, "D" + audit, lines))
            if not gone:
                for new, edit, price in ((role, "K", 0), ("user", "R", 2), ("assistant", "R", 2)):
                    if (last, new[:1]) in SOUND:
                        cost, audit, lines = best(i + 1, new[0], 0)
                        options.append((cost + price + broken, edit + audit, (f"{new}:{text}", *lines)))
        return min(options, default=(10 ** 9, "", ()))

    # From the end, so that long conversations do not recurse deeply.
    for i in range(len(rows), 0, -1):
        for last in ("", "s", "u", "a"):
            best(i, last, 0)
    return best(0, "", 0)


def brute_force(rows):
    out = []
    for conv_id in {r[0] for r in rows}:
        own = [(turn, " " if role is None else role, " " if text is None else text) for c, turn, role, text, *_ in rows if c == conv_id]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0))
        seen, counts, facts = set(), dict.fromkeys(("blank", "duplicate", "truncated"), 0), []
        for _, role, text in own:
            bare = text.strip(SPACES)
            fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
            if fault:
                counts[fault] += 1
            seen.add((role, text))
            facts.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
        turns = [t for t, *_ in own if t is not None]
        gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        cost, audit, lines = cheapest(tuple(facts))
        out.append((conv_id, gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()))
    return sorted(out, key=str)


def made_up(rng, conversations_, turns):
    rows = []
    for c in range(conversations_):
        for t in range(rng.randint(1, turns)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "Sage", "", None])
            text = rng.choice(["", " \n", None, "Yes.", "No", f"Answer {t}.", f"Question {t}? ", f"Cut {t}", f"Ünï {t}!\x0b", f"Line\n{t}\x85"])
            rows.append((c if c else None, None if t == 0 and rng.random() < 0.3 else t + t // 5, role, text, "x", None))
    return rows


@pytest.mark.parametrize("bits", [0, 1, 2, 16])
def test_repairs_equal_brute_force(table, monkeypatch, bits):
    # With few bits, every conversation spans many chunks.
    monkeypatch.setattr(conversations, "CHUNK_BITS", bits)
    rows = made_up(random.Random(bits), 60, 14)
    # Copies of one turn, next to each other.
    rows += [rows[0]] * 3 + [(500, 1, "user", "Hi.", None, 1)] * 40 + [(500, 2, "assistant", "Hello.", None, 1)]
    random.Random(1).shuffle(rows)
    assert sorted(map(tuple, conversations.repair_reports(table(rows, SCHEMA)).collect()), key=str) == brute_force(rows)


def test_one_long_conversation_among_short_ones(table, monkeypatch):
    monkeypatch.setattr(conversations, "CHUNK_BITS", 5)
    rng = random.Random(4)
    rows = [(1, t, rng.choice(["user", "assistant"]), f"{t} is it.", None, None) for t in range(400)]
    rows += [(2, t, "system", f"Note {t}", None, None) for t in range(150)] + [(3, 1, "user", "x" * 200000, None, None)]
    assert sorted(map(tuple, conversations.repair_reports(table(rows, SCHEMA)).collect()), key=str) == brute_force(rows)


def test_repaired_turns_keep_their_texts(table):
    rows = [(1, 1, "assistant", "Hello.", None, None), (1, 2, "assistant", "How are you?", None, None), (1, 3, "user", "Fine", None, None)]
    got = [(r.added, r.edit, r.role, r.text) for r in conversations.repaired(table(rows, SCHEMA)).orderBy("position").collect()]
    assert got == [("", "R", "user", "Hello."), ("", "K", "assistant", "How are you?"), ("", "D", None, None)]
    assert conversations.repair_reports(table([], SCHEMA)).count() == 0

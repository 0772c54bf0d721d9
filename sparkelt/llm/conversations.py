"""Repairs the turn structure of conversations at the least cost.

A sound conversation may open with a system turn, then alternates between user and assistant and ends with the
assistant; it may also be empty.  Turns that are blank or repeat an earlier one must go.  For the others the cheapest
edits are found by dynamic programming over the state that the turns so far have led to.

A conversation is cut into chunks, so that one of any length is worked on by many tasks.  All chunks start at once, each
from a guess of what the turns behind it will cost from every state.  Then the guesses are put right: a chunk is run
again if its guess differs from what the next chunk found by more than a constant, which changes no choice.  Since a few
turns settle what happened before them, hardly any chunk runs more than twice.  With the costs known, the states in
which the chunks begin are settled the same way, and each chunk writes down its edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkelt.llm.common import grown, prepared, stored

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# The role that a new or renamed turn must have in each state, as the state behind it.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEEP, RENAME, DELETE, INSERT, UNFINISHED = 0, 2, 3, 2, 1
# Cost of completing a conversation from each state.
END = (0, 2 * INSERT, INSERT, 0)
# A chunk has at most 2 ** CHUNK_BITS turns.
CHUNK_BITS = 16
LAST = 2 ** 63 - 1
SPACES = " \t\n\v\f\r"

Costs = tuple[int, ...]
EDITS = "array<struct<added: string, edit: string, became: string>>"


@cache
def step(turn: str, after: Costs) -> tuple[Costs, str]:
    """The costs from each state before a turn, less that of the first, and the edit to make there in each state.

    ``after`` are the costs behind the turn.  ``turn`` is the initial of its role, or x for other roles, and a capital if
    the text breaks off.  Of equally cheap edits the first in ASCII order is taken, which gives the least audit.
    """
    role, unfinished = turn.lower(), UNFINISHED * turn.isupper()

    def options(state: int) -> Iterator[tuple[int, str]]:
        yield DELETE + after[state], "D"
        yield RENAME + unfinished + after[NEXT[state]], "R"
        if STATE_OF.get(role) == NEXT[state] or (role, state) == ("s", START):
            yield KEEP + unfinished + after[STATE_OF[role]], "K"

    best = [min(options(state)) for state in range(4)]
    # Turns may be added first.  Two rounds over the states follow every useful row of additions.
    for state in (*range(4), *range(4)):
        best[state] = min(best[state], (INSERT + best[NEXT[state]][0], "I"))
    return tuple(cost - best[0][0] for cost, _ in best), "".join(edit for _, edit in best)


def costs_before(turns: str, after: Costs) -> Costs:
    for turn in reversed(turns):
        after = step(turn, after)[0]
    return after


def edits_in(turns: str, after: Costs, state: int) -> tuple[list[tuple[str, str, str | None]], int]:
    """(initials of turns added before, edit, new role) for each turn, and the state behind the last."""
    choices = []
    for turn in reversed(turns):
        after, edits = step(turn, after)
        choices.append(edits)
    out = []
    for turn, edits in zip(turns, reversed(choices)):
        added = ""
        while edits[state] == "I":
            state = NEXT[state]
            added += ROLES[state][0]
        edit = edits[state]
        if edit == "K":
            state = STATE_OF[turn.lower()]
        elif edit == "R":
            state = NEXT[state]
        out.append((added, edit, ROLES[state] if edit == "R" else None))
    return out, state


def arrow_function(function: Callable, inputs: int, arrow_type: pa.DataType, spark_type: str):
    """``function`` of Python values as a column function."""

    def run(*columns: pa.Array) -> pa.Array:
        return pa.array([function(*row) for row in zip(*(c.to_pylist() for c in columns))], arrow_type)

    def two(a: pa.Array, b: pa.Array) -> pa.Array:
        return run(a, b)

    def three(a: pa.Array, b: pa.Array, c: pa.Array) -> pa.Array:
        return run(a, b, c)

    wrapped = {2: two, 3: three}[inputs]
    wrapped.__annotations__ = {name: pa.Array for name in "abc"[:inputs]} | {"return": pa.Array}
    return F.arrow_udf(wrapped, spark_type)


def numbers(*values: int) -> Column:
    return F.array(*map(F.lit, values))


def settled(parts: DataFrame, told: Column, run: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``parts`` once each has been run from what its neighbour found.

    ``run`` fills column ``found`` from column ``given``, at first a guess; ``told`` is what the neighbour has found.
    """
    parts = stored(run(parts), "conversation-parts")
    while True:
        parts = stored(parts.withColumn("told", told), "told-parts")
        wrong = parts.where("told <> given")
        if wrong.isEmpty():
            return parts.drop("told", "found")
        again = run(wrong.withColumn("given", F.col("told")))
        parts = stored(parts.where("told = given").unionByName(again).drop("told"), "conversation-parts")


def with_context(chunks: DataFrame) -> DataFrame:
    """``chunks`` (conv_id, chunk, turns) with the costs behind each, its first state and whether it is the last."""
    in_order = Window.partitionBy("conv_id").orderBy("chunk")
    chunks = stored(chunks.withColumn("first", F.lag("chunk").over(in_order).isNull())
                    .withColumn("last", F.lead("chunk").over(in_order).isNull()), "conversation-chunks")
    costs = arrow_function(lambda turns, after: costs_before(turns, tuple(after)), 2, pa.list_(pa.int32()), "array<int>")
    exits = arrow_function(lambda turns, after, state: [edits_in(turns, tuple(after), state[0])[1]], 3,
                           pa.list_(pa.int32()), "array<int>")
    parts = chunks.where("NOT (first AND last)").withColumn("given", numbers(*END))
    parts = settled(parts, F.coalesce(F.lead("found").over(in_order), numbers(*END)),
                    lambda df: df.withColumn("found", costs("turns", "given")))
    parts = settled(parts.withColumnRenamed("given", "after").withColumn("given", numbers(START)),
                    F.coalesce(F.lag("found").over(in_order), numbers(START)),
                    lambda df: df.withColumn("found", exits("turns", "after", "given")))
    whole = chunks.where("first AND last").withColumn("after", numbers(*END)).withColumn("given", numbers(START))
    return whole.unionByName(parts).withColumnRenamed("given", "state")


def chunk_edits(turns: str, after: list[int], state: list[int]) -> list[tuple[str, str, str | None]]:
    """The edits of a chunk, and at the end the turns to add if nothing follows."""
    edits, end = edits_in(turns, tuple(after), state[0])
    return [*edits, ({SYSTEM: "ua", USER: "a"}.get(end, ""), "", None)]


def repaired(turns: DataFrame) -> DataFrame:
    """What to do with every turn of ``turns`` (conv_id, turn, role, text) so that each conversation is sound.

    Turns are taken in the order of ``turn``, nulls first; equal numbers in an order that depends on role and text only.
    One row for each distinct turn, plus one for turns added at the end: conv_id; position, which orders the rows; turn;
    copies, of rows equal in all columns; initial of the role (x if not s, u or a); fault (blank, duplicate, truncated or
    null) of the first copy, the others being duplicates; added, the initials of turns to put in front; edit, K, R or D for
    keep, rename and delete, of the first copy, the others being deleted; role and text afterwards, null if deleted.

    A null role or text is one space; a null conv_id is a conversation like any other.  Other columns are ignored.
    """
    role, text = (F.coalesce(turns[c], F.lit(" ")) for c in ("role", "text"))
    rows = prepared(turns).select("conv_id", "turn", role.alias("role"), text.alias("text"))
    # Tells apart what is said in each conversation.
    rows = rows.withColumn("said", F.md5(F.concat_ws("\0", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), "role", "text")))
    initial = F.when(F.substring("role", 1, 1).isin(*STATE_OF), F.substring("role", 1, 1)).otherwise("x")
    ending = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    kinds = rows.groupBy("conv_id", "turn", "said", initial.alias("initial"), (ending == "").alias("blank"),
                         ending.isin(".", "!", "?").alias("finished")).agg(F.count(F.lit(1)).alias("copies"))
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("said")]
    kinds = stored(kinds.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("position", F.monotonically_increasing_id()), "turns")
    repeats = stored(kinds.groupBy("said").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n"))
                     .where("n > 1").select("said", "first"), "repeated-turns")
    fault = F.when(F.col("blank"), "blank").when(F.col("position") > F.col("first"), "duplicate").when(~F.col("finished"), "truncated")
    kinds = stored(kinds.join(grown(repeats), "said", "left").select(
        "conv_id", "position", "turn", "said", "copies", "initial", fault.alias("fault")), "turn-faults")
    gone = F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False))

    code = F.when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    row = F.struct("position", "turn", "said", "copies", "initial", "fault", code.alias("code"))
    chunks = kinds.where(~gone).groupBy("conv_id", F.shiftright("position", CHUNK_BITS).alias("chunk")).agg(
        F.array_sort(F.collect_list(row)).alias("rows")).withColumn("turns", F.array_join("rows.code", ""))
    edits = arrow_function(chunk_edits, 3, pa.list_(pa.struct([(n, pa.string()) for n in ("added", "edit", "became")])), EDITS)
    # The row behind the last turn has no turn of its own.
    edited = with_context(chunks).withColumn("edits", edits("turns", "after", "state")).select(
        "conv_id", "last", F.inline(F.arrays_zip("rows", "edits"))).select("conv_id", "last", "rows.*", "edits.*")
    edited = stored(edited.where("position IS NOT NULL OR (last AND added <> '')").drop("last", "code"), "turn-edits")

    texts = rows.groupBy("said").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    kept = edited.where("edit IN ('K', 'R')").join(grown(texts), "said").withColumn("role", F.coalesce("became", "role"))
    silent = kinds.where(gone).select("*", F.lit("").alias("added"), F.lit("D").alias("edit")).unionByName(
        edited.where("edit IN ('D', '')").drop("became")).select("*", *[F.lit(None).cast("string").alias(c) for c in ("role", "text")])
    return kept.drop("became").unionByName(silent).withColumn("position", F.coalesce("position", F.lit(LAST))).select(
        "conv_id", "position", "turn", "copies", "initial", "fault", "added", "edit", "role", "text")


class Report:
    """Sums up one conversation from its repaired turns, which come in order and are not kept."""

    FIELDS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    SCHEMA = "conv_id bigint, " + ", ".join(f"{f} bigint" for f in FIELDS[:6]) + ", audit string, repaired_sha256 string"

    def __init__(self):
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.numbers = 0
        self.first = self.latest = None
        self.before, self.audit, self.text, self.separator = "", [], hashlib.sha256(), b""

    def write(self, role: str, text: str) -> None:
        self.text.update(self.separator + f"{role}:{text}".encode())
        self.separator = b"\n"

    def add(self, turn, copies, initial, fault, added, edit, role, text) -> None:
        for new in added:
            self.write(ROLES[STATE_OF[new]], "")
        self.audit.append("I" * len(added) + edit)
        self.cost += INSERT * len(added)
        if not edit:
            return
        if turn is not None and turn != self.latest:
            self.first, self.latest = turn if self.first is None else self.first, turn
            self.numbers += 1
        self.illegal += copies - 1 + (self.before + initial not in ("su", "ua", "au") and self.before != "")
        self.before = initial
        if fault:
            self.faults[fault] += 1
        self.faults["blank" if fault == "blank" else "duplicate"] += copies - 1
        self.audit.append("D" * (copies - 1))
        self.cost += DELETE * (copies - 1) + {"K": KEEP, "R": RENAME, "D": DELETE}[edit]
        if edit != "D":
            self.cost += UNFINISHED * (fault == "truncated")
            self.write(role, text)

    def row(self) -> tuple:
        gaps = self.latest - self.first + 1 - self.numbers if self.numbers else 0
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest())


def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * 9
        types = [pa.int64()] * 7 + [pa.string()] * 2
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", *Report.FIELDS])

    report, conversation = None, None
    for batch in batches:
        done = []
        for conv_id, _, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if report is None or conv_id != conversation:
                if report is not None:
                    done.append((conversation, *report.row()))
                report, conversation = Report(), conv_id
            report.add(*turn)
        yield table(done)
    if report is not None:
        yield table([(conversation, *report.row())])


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns``: its faults, the cost and audit of its repair, and a digest of the result.

    gaps: missing turn numbers; blank, duplicate, truncated: turns by their first fault; illegal: neighbours whose roles
    may not follow each other; audit: the edits in order, I for an added turn; repaired_sha256: of the repaired turns as
    "role:text" lines.  The digest needs a conversation's turns in one place and in order: they stream through one task,
    which never holds more than a batch of them.
    """
    return repaired(turns).repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(reports, Report.SCHEMA)

"""The cheapest repair of conversations whose turns were lost, emptied, repeated, cut or mislabelled.

A repaired conversation is empty, or has an optional system turn and then user and
assistant turns in alternation.  Turns can be kept, given the other role, deleted or
inserted, each at a price.  What a turn allows depends only on its role and its fault, so
a conversation is a sequence of symbols.  Equal neighbours form a run, and the prices of
a run follow from binary powers of one turn's transition between roles, in which
costs add up and the least sum wins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

SPACES = "\x20\x09\x0a\x0b\x0c\x0d"
#: Prices of the edits; a turn that is cut off and stays costs ``CUT_COST`` more.
REROLE_COST, DELETE_COST, INSERT_COST, CUT_COST = 1, 2, 5, 5
#: A symbol is four times the role's place in the first plus the fault's in the second.
ROLES, FAULTS = ("", "s", "u", "a"), ("", "blank", "duplicate", "truncated")
LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}
#: After a repaired prefix: nothing yet, a system turn, a user turn, an assistant turn.
STATES = range(4)
#: The state after one more user or assistant turn.
FOLLOWING = (2, 2, 3, 2)
NEVER = 1 << 60
#: Results leave a task in batches of about so many characters or rows.
BATCH_CHARS, BATCH_ROWS = 1 << 22, 10_000

Costs = tuple[int, ...]


def turn_edits(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits that a turn allows after ``state``, least letter first: letter, cost and new state."""
    role, fault = ROLES[symbol // 4], FAULTS[symbol % 4]
    yield "D", DELETE_COST, state
    if fault in ("blank", "duplicate"):
        return
    extra = CUT_COST if fault == "truncated" else 0
    if (role == "s" and state == 0) or (role and role == ROLES[FOLLOWING[state]]):
        yield "K", extra, ROLES.index(role)
    yield "R", REROLE_COST + extra, FOLLOWING[state]


def _after_inserts(costs: Costs) -> Costs:
    """The least costs if turns may be inserted first; more than two never pay."""
    for _ in range(2):
        costs = tuple(min(costs[s], INSERT_COST + costs[FOLLOWING[s]]) for s in STATES)
    return costs


#: The costs that remain after the last turn: a system or user turn can't be the end.
AT_END = _after_inserts((0, NEVER, NEVER, 0))


@lru_cache(maxsize=None)
def transition(symbol: int, power: int) -> tuple[Costs, ...]:
    """The least cost from each state to each other over ``2 ** power`` turns of ``symbol``."""
    if power:
        half = transition(symbol, power - 1)
        return tuple(tuple(min(half[s][m] + half[m][t] for m in STATES) for t in STATES) for s in STATES)
    to = []
    for target in STATES:
        reached = tuple(min((c for _, c, t in turn_edits(symbol, s) if t == target), default=NEVER) for s in STATES)
        to.append(_after_inserts(reached))
    return tuple(zip(*to))


@lru_cache(maxsize=1 << 16)
def advance(symbol: int, length: int, costs: Costs) -> Costs:
    """The least costs before a run, by state, given those after it."""
    for power in range(length.bit_length()):
        if length >> power & 1:
            steps = transition(symbol, power)
            costs = tuple(min(steps[s][t] + costs[t] for t in STATES) for s in STATES)
    return costs


def cheapest_edits(runs: list[tuple[int, int]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation, given as runs of symbol and length.

    Letters are D(elete), I(nsert), K(eep) and R(erole); of equally cheap edits the
    alphabetically first are taken.
    """
    after = [AT_END]
    for symbol, length in reversed(runs):
        after.append(advance(symbol, length, after[-1]))
    cost, state, letters = after.pop()[0], 0, []
    for symbol, length in runs:
        behind = after.pop()
        while length:
            here, rest = advance(symbol, length, behind), advance(symbol, length - 1, behind)
            options = [(letter, to, 1) for letter, price, to in turn_edits(symbol, state) if price + rest[to] == here[state]]
            if INSERT_COST + here[FOLLOWING[state]] == here[state]:
                options.append(("I", FOLLOWING[state], 0))
            letter, state, used = min(options)
            letters.append(letter)
            length -= used
    while AT_END[state]:
        letters.append("I")
        state = FOLLOWING[state]
    return cost, "".join(letters)


def _ordered(turns: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The turns without nulls in role and text, and their order within a conversation."""
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    marked = filled.withColumn("head", F.substring("text", 1, 64)).withColumn("digest", F.unhex(F.sha2("text", 256)))
    return marked, [F.col("turn").asc_nulls_first(), F.col("role"), F.col("head"), F.col("digest")]


def _symbols(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` from 1, ``symbol``, and ``missing`` turn numbers before it; clustered and in order."""
    marked, order = _ordered(turns)
    trimmed = F.rtrim(F.col("text"), F.lit(SPACES))
    light = marked.select(
        "conv_id", "turn", "role", "head", "digest", (trimmed == "").alias("blank"), (~F.right(trimmed, F.lit(1)).isin(".", "!", "?")).alias("cut")
    ).repartition("conv_id")
    equal = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    numbered = light.withColumn("nth", F.row_number().over(equal))
    inside = Window.partitionBy("conv_id").orderBy(*order, "nth")
    role = F.greatest(F.lit(0), F.array_position(F.array(*map(F.lit, ROLES[1:])), F.left("role", F.lit(1)))).cast("int")
    fault = F.when(F.col("blank"), 1).when(F.col("nth") > 1, 2).when(F.col("cut"), 3).otherwise(0)
    missing = F.greatest(F.lit(0), F.coalesce(F.col("turn") - F.lag("turn").over(inside) - 1, F.lit(0)))
    return numbered.select("conv_id", F.row_number().over(inside).alias("place"), (role * 4 + fault).alias("symbol"), missing.cast("long").alias("missing"))


def _summary(runs: list[tuple[int, int]]) -> list[int | str]:
    """Blank, duplicate, truncated and illegally following turns, cost and edits of one conversation."""
    counts = [sum(n for symbol, n in runs if symbol % 4 == fault) for fault in (1, 2, 3)]
    roles = [ROLES[symbol // 4] for symbol, _ in runs]
    illegal = sum(n - 1 for _, n in runs) + sum(pair not in LEGAL for pair in zip(roles, roles[1:]))
    return [*counts, illegal, *cheapest_edits(runs)]


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation with its faults and its cheapest edits.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null turns come first, and
    rows of one turn are taken by role and text.  ``gaps`` counts the turn numbers missing
    between the first and the last.  The first fault of a row counts: ``blank``,
    ``duplicate`` (an earlier row has its role and text) or ``truncated`` (no mark at the
    end of the sentence).  ``illegal`` counts neighbours whose roles can't follow each
    other.  ``cost`` and ``audit`` are those of ``cheapest_edits``.  A null role or text is
    a single space, null ids are one conversation, and an empty table gives an empty one.

    Only symbols are shuffled and held, as runs, so a conversation's length and texts
    don't matter; the rows of one are read in order by one task.
    """
    id_type = turns.schema["conv_id"]
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = StructType([id_type, *(StructField(n, LongType()) for n in names), StructField("audit", StringType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, gaps, runs = None, 0, []
        kind = None
        for batch in batches:
            kind, found = batch.schema.field("conv_id").type, []
            first, symbols, missing = (batch.column(c).to_numpy() for c in ("place", "symbol", "missing"))
            first = first == 1
            starts = np.flatnonzero(np.concatenate(([True], first[1:] | (symbols[1:] != symbols[:-1])))[: len(symbols)])
            lengths = np.diff(np.append(starts, len(symbols))).tolist()
            ids = batch.column("conv_id").take(pa.array(starts)).to_pylist()
            sums = np.add.reduceat(missing, starts).tolist() if len(starts) else []
            for new, symbol, length, key, jumped in zip(first[starts], symbols[starts].tolist(), lengths, ids, sums):
                if new:
                    if runs:
                        found.append([conv_id, gaps, *_summary(runs)])
                    conv_id, gaps, runs = key, 0, []
                gaps += jumped
                if runs and runs[-1][0] == symbol:
                    length += runs.pop()[1]
                runs.append((symbol, length))
            yield from _batches(found, kind)
        if runs:
            yield from _batches([[conv_id, gaps, *_summary(runs)]], kind)

    def _batches(found: list[list], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        if found:
            types = [kind, *[pa.int64()] * len(names), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), types)], ["conv_id", *names, "audit"])

    return _symbols(turns).mapInArrow(read, schema)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, str | None, str]]:
    """Follow the edits: id, role and text of each repaired turn; a null role where a conversation begins."""
    conv_id, edits, last = None, iter(""), ""

    def following() -> str:
        return "assistant" if last.startswith("u") else "user"

    for batch in batches:
        for key, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            # Before a turn come the inserted ones; before a new conversation, those that end the last one.
            for letter in edits:
                if letter in "DK":
                    last = role if letter == "K" else last
                else:
                    last = following()
                if letter != "D":
                    yield conv_id, last, "" if letter == "I" else text
                if letter != "I":
                    break
            if audit is not None:
                conv_id, edits, last = key, iter(audit), ""
                yield conv_id, None, ""
    for _ in edits:
        last = following()
        yield conv_id, last, ""


def _with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's ``audit`` in a row of its own, then its turns in order."""
    marked, order = _ordered(turns)
    rows = plans.select("conv_id", "audit").unionByName(marked, allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").asc_nulls_last(), *order)
    return ordered.select("conv_id", "audit", "role", "text")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` from 1, ``role`` and ``text``.

    ``plans`` is what ``plan_repairs`` gives for ``turns``.  Inserted turns have an empty
    text.  Conversations of which nothing is left have no rows.
    """
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL("place long, role string, text string")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, rows, size = 0, [], 0
        kind = pa.null()

        def typed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field("conv_id").type
                yield batch

        def packed() -> pa.RecordBatch:
            columns = zip(*rows)
            types = (kind, pa.int64(), pa.string(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], schema.names)

        for conv_id, role, text in _repaired(typed(batches)):
            place = 0 if role is None else place + 1
            if place:
                rows.append((conv_id, place, role, text))
                size += len(text) + 100
            if size > BATCH_CHARS:
                yield packed()
                rows, size = [], 0
        if rows:
            yield packed()

    return _with_plans(turns, plans).mapInArrow(read, schema)


def repaired_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``repaired_sha256`` of each conversation: of its repaired turns as ``role:text``, joined by line feeds."""
    schema = StructType([turns.schema["conv_id"], StructField("repaired_sha256", StringType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # The turns of a conversation may go on in the next batch, so digests wait for its end.
            kind = batch.schema.field("conv_id").type
            ids, digests, total, joint = [], [], hashlib.sha256(), b""
            for conv_id, role, text in _repaired(chain([batch], batches)):
                if role is None:
                    if ids:
                        digests.append(total.hexdigest())
                    ids.append(conv_id)
                    total, joint = hashlib.sha256(), b""
                else:
                    total.update(joint + f"{role}:{text}".encode())
                    joint = b"\n"
                if len(digests) == BATCH_ROWS:
                    yield pa.RecordBatch.from_arrays([pa.array(ids[:-1], kind), pa.array(digests)], schema.names)
                    ids, digests = ids[-1:], []
            if ids:
                digests.append(total.hexdigest())
                yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests)], schema.names)

    return _with_plans(turns, plans).mapInArrow(read, schema)

"""Repairing the structure of conversations with the cheapest edits.

A conversation shall have one system message or none, and then pairs of a user's
and an assistant's message. The cost of repairing its rest depends only on how far
such a pattern has got, so it is a vector of four numbers. Less its smallest
number, there are only a few different vectors. Tables made once tell for every
vector and every block of ``BLOCK`` messages which vector lies before the block and
what the block costs. So costs are found from the end to the start, a block at a
time, and then each block is expanded from the vector behind it to choose edits.

Messages are sorted over the cluster, and a long conversation may lie in several
partitions. Each partition sums up what its first and last conversation would do for
every vector behind it; with these few sums all partitions can work on their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.sources.lake import use_checkpoint_dir

#: Messages that one step through the tables covers.
BLOCK = 4
#: What edits cost; a cut-off message that stays costs more.
RENAME, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

#: How far the pattern has got: nothing yet, after the system message, after a user's, after an assistant's message.
START, LED, ASKED, ANSWERED = range(4)
_NEXT = {(START, "s"): LED, (START, "u"): ASKED, (LED, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
#: The message that can be put in at each point.
_MISSING = ("u", "u", "a", "u")
_NAMES = {"u": "user", "a": "assistant"}

_WHITE = " \t\n\v\f\r"
#: A message as a symbol: one that has to go, else its role's place here and whether it is cut off.
_ROLES = "sua"
SYMBOLS = 1 + 2 * (len(_ROLES) + 1)


def symbol(fault: str | None, role: str) -> int:
    """What matters of a message for the choice of edits."""
    if fault in ("blank", "duplicate"):
        return 0
    kind = _ROLES.find(role[0]) if role else -1
    return 1 + 2 * (kind % (len(_ROLES) + 1)) + (fault == "truncated")


def _with_inserts(costs: list[float]) -> tuple[float, ...]:
    """Costs of the rest if messages may be put in first."""
    for _ in range(3):
        costs = [min(c, INSERT + costs[_NEXT[q, _MISSING[q]]]) for q, c in enumerate(costs)]
    return tuple(costs)


def _choices(after: tuple, s: int, q: int) -> Iterator[tuple[str, float, int]]:
    """Ways to deal with message ``s`` at point ``q``: edit, cost with the rest, next point."""
    yield "D", DELETE + after[q], q
    if s:
        stays = CUT_OFF if (s - 1) % 2 else 0
        role = (_ROLES + " ")[(s - 1) // 2]
        if (q, role) in _NEXT:
            yield "K", stays + after[_NEXT[q, role]], _NEXT[q, role]
        new = _NEXT[q, _MISSING[q]]
        yield "R", stays + RENAME + after[new], new


def _before(after: tuple, s: int) -> tuple[float, ...]:
    return _with_inserts([min(c for _, c, _ in _choices(after, s, q)) for q in range(4)])


def _edits(after: tuple, s: int | None, q: int) -> tuple[str, int]:
    """The first in alphabetical order of the cheapest edits up to and with message ``s``, or up to the end; and the next point."""
    costs = _END if s is None else _before(after, s)
    out = ""
    while True:
        ways = [("", 0 if q in (START, ANSWERED) else np.inf, q)] if s is None else list(_choices(after, s, q))
        new = _NEXT[q, _MISSING[q]]
        ways.append(("I", INSERT + costs[new], new))
        edit, _, q = min(w for w in ways if w[1] == costs[q])
        out += edit
        if edit != "I":
            return out, q


_END = _with_inserts([0, np.inf, np.inf, 0])


class Tables:
    """All vectors (as numbers), and what blocks of messages do with them."""

    def __init__(self) -> None:
        self.vectors, found = [tuple(c - min(_END) for c in _END)], {}
        for v in self.vectors:  # grows until no message leads to a new vector
            for s in range(SYMBOLS):
                before = _before(v, s)
                least = min(before)
                normal = tuple(c - least for c in before)
                if normal not in self.vectors:
                    self.vectors.append(normal)
                found[self.vectors.index(v), s] = self.vectors.index(normal), int(least)
        n = len(self.vectors)
        step = np.array([[found[v, s] for s in range(SYMBOLS)] for v in range(n)])
        leaves = np.array([[[_edits(v, s, q)[1] for q in range(4)] for s in range(SYMBOLS)] for v in self.vectors])
        #: By number of messages: vector before the block, its cost, and the point after it by the point before it.
        self.blocks = [(np.arange(n)[:, None], np.zeros((n, 1), int), np.tile(np.arange(4), (n, 1, 1)))]
        for _ in range(BLOCK):
            vector, cost, leave = self.blocks[-1]
            # One more message at the front: it sees the vector before the others, and they start from where it leads.
            first = leaves[vector].transpose(0, 2, 1, 3)
            wider = np.take_along_axis(np.broadcast_to(leave[:, None], first.shape), first, 3)
            self.blocks.append((
                step[vector, :, 0].transpose(0, 2, 1).reshape(n, -1), (step[vector, :, 1] + cost[:, :, None]).transpose(0, 2, 1).reshape(n, -1), wider.reshape(n, -1, 4)
            ))


@cache
def tables() -> Tables:
    return Tables()


def blocks_of(symbols: list[int]) -> list[tuple[int, int]]:
    """Length and number of each block; only the last may be shorter."""
    out = []
    for i in range(0, len(symbols), BLOCK):
        code = 0
        for s in symbols[i : i + BLOCK]:
            code = code * SYMBOLS + s
        out.append((min(BLOCK, len(symbols) - i), code))
    return out


@lru_cache(1 << 16)
def _expanded(length: int, code: int, vector: int, q: int) -> tuple[tuple[str, ...], int]:
    """The edits for each message of a block with ``vector`` behind it, and the point after it."""
    t, symbols, behind = tables(), [], [vector]
    for _ in range(length):
        code, s = divmod(code, SYMBOLS)
        symbols.append(s)
        behind.append(int(t.blocks[1][0][behind[-1], s]))
    edits = []
    for s, v in zip(reversed(symbols), reversed(behind[:-1]), strict=True):
        edit, q = _edits(t.vectors[v], s, q)
        edits.append(edit)
    return tuple(edits), q


def choose_edits(symbols: list[int], vector: int = 0, q: int = START, ends: bool = True) -> list[str]:
    """The edits for each message, with those that come before it; if the conversation ends here, also those at its end."""
    t, blocks, behind = tables(), blocks_of(symbols), []
    for length, code in reversed(blocks):
        behind.append(vector)
        vector = int(t.blocks[length][0][vector, code])
    out: list[str] = []
    for (length, code), v in zip(blocks, reversed(behind), strict=True):
        edits, q = _expanded(length, code, v, q)
        out += edits
    return [*out, _edits((), None, q)[0]] if ends else out


def summed_up(symbols: list[int]) -> tuple[list[int], list[int]]:
    """For every vector behind the messages: the vector before them, and the point after them by the point before them."""
    t, blocks = tables(), blocks_of(symbols)
    vector, behind = np.arange(len(t.vectors)), []
    for length, code in reversed(blocks):
        behind.append(vector)
        vector = t.blocks[length][0][vector, code]
    leave = np.tile(np.arange(4), (len(t.vectors), 1))
    for (length, code), v in zip(blocks, reversed(behind), strict=True):
        leave = np.take_along_axis(t.blocks[length][2][v, code], leave, 1)
    return vector.tolist(), leave.ravel().tolist()


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[tuple]]]:
    """Each conversation's messages in a partition: turn, role, text, fault."""

    def rows() -> Iterator[tuple]:
        last = None
        for batch in batches:
            for key, turn, role, text, again in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                said = text.rstrip(_WHITE)
                now = (key, turn, role, text)
                fault = "blank" if not said else "duplicate" if again or now == last else None if said[-1] in ".!?" else "truncated"
                last = now
                yield key, turn, role, text, fault

    for key, own in groupby(rows(), lambda r: r[0]):
        yield key, [r[1:] for r in own]


def _edge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of the first and the last conversation of a partition; they may go on in others."""
    from pyspark import TaskContext

    part, edges = TaskContext.get().partitionId(), []
    for key, rows in _conversations(batches):
        edges = [*edges[:1], (key, [symbol(fault, role) for _, role, _, fault in rows])]
    keys, sums = [k for k, _ in edges], [summed_up(s) for _, s in edges]
    columns = [[part] * len(keys), keys, [s[0] for s in sums], [s[1] for s in sums]]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32())), strict=True)],
                                     ["part", "key", "vectors", "points"])


def _joined(edges: list) -> dict[tuple[int, str], tuple[int, int, bool]]:
    """By partition and conversation, where it goes on elsewhere: the vector behind it there, its point at the start, and whether it ends there."""
    out = {}
    for key, own in groupby(sorted(edges, key=lambda e: (e["key"], e["part"])), lambda e: e["key"]):
        own = list(own)
        vector, behind, q = 0, [], START
        for e in reversed(own):
            behind.append(vector)
            vector = e["vectors"][vector]
        for e, v in zip(own, reversed(behind), strict=True):
            out[e["part"], key] = v, q, e is own[-1]
            q = e["points"][4 * v + q]
    return out


def repair_conversations(messages: DataFrame) -> DataFrame:
    """The edits that repair each conversation at the least cost, one row each.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; each conversation is
    taken in the order of turns, nulls first, ties by role and text. Null roles and
    texts read as one space. Rows whose ``conv_id`` is null or empty form one conversation.

    Returns ``conv_id``, ``place``, which grows along a conversation, ``edit`` (``K`` keep,
    ``R`` rename the role, ``D`` delete, ``I`` insert), ``turn``, ``role`` and ``text`` as they were
    (null for inserted messages), ``new_role`` (null for deleted ones) and ``fault``: ``blank``,
    ``duplicate`` if role and text came before, or ``truncated`` if no sentence ends the text.
    Blank messages and duplicates are deleted. Of equally cheap repairs the one whose
    edits come first in alphabetical order is chosen. No messages give no rows.
    """
    use_checkpoint_dir(messages.sparkSession)
    kind = messages.schema["conv_id"].dataType.simpleString()
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    messages = messages.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("key"), F.col("turn").cast("long").alias("turn"), role, text)
    # Of messages said in several turns all but the first are duplicates. Those of one turn become neighbours below.
    said = F.struct(F.xxhash64("role", "text").alias("a"), F.hash("text", "role").alias("b")).alias("said")
    when = F.coalesce("turn", F.lit(-(2**63)))
    again = messages.select("key", said, when.alias("t")).groupBy("key", "said").agg(F.min("t").alias("first"), F.max("t").alias("last"))
    again = again.where("first < last").select("key", "said", "first")
    marked = messages.withColumn("said", said).join(again, ["key", "said"], "left").select("key", "turn", "role", "text", F.coalesce(when > F.col("first"), F.lit(False)).alias("again"))
    # A prefix spreads long conversations, and messages that are equal stay together.
    ordered = marked.repartitionByRange("key", "turn", "role", F.left("text", F.lit(40))).sortWithinPartitions("key", "turn", "role", "text").checkpoint()

    # At most two rows from each partition.
    edges = ordered.mapInArrow(_edge_sums, "part int, key string, vectors array<int>, points array<int>").collect()
    known = _joined(edges)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, place, out = TaskContext.get().partitionId(), 0, []
        for key, rows in _conversations(batches):
            vector, q, ends = known.get((part, key), (0, START, True))
            for letters, row in zip(choose_edits([symbol(r[3], r[1]) for r in rows], vector, q, ends), [*rows, None] if ends else rows, strict=True):
                for edit in letters:
                    turn, role, text, fault = row if edit != "I" else (None,) * 4
                    new = None
                    if edit != "D":
                        letter = role[0] if edit == "K" else _MISSING[q]
                        new, q = role if edit == "K" else _NAMES[letter], _NEXT[q, letter]
                    out.append((key, (part << 33) + place, edit, turn, role, text, new, fault))
                    place += 1
            if len(out) > 5_000:
                yield _batch(out)
        yield _batch(out)

    found = ordered.mapInArrow(repair, "key string, place long, edit string, turn long, role string, text string, new_role string, fault string")
    return found.select(F.when(F.col("key") != "", F.col("key")).cast(kind).alias("conv_id"), *found.columns[1:])


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation from the rows of :func:`repair_conversations`.

    ``gaps`` counts the turns missing between the first and the last, ``blank``,
    ``duplicate`` and ``truncated`` the faults, ``illegal`` the neighbours whose roles do not
    follow each other, ``cost`` is that of the repair, ``audit`` holds its edits in order and
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines. A conversation passes
    through one task, as such a digest is made in order, but row by row: only its edits are held.
    """
    kind = edits.schema["conv_id"].dataType.simpleString()
    rows = edits.select("conv_id", "edit", "turn", "role", "new_role", F.when(F.col("edit") != "D", F.col("text")).alias("text"), "fault", "place")
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns[:-1]), strict=True))
        for some in _portions(_summary(key, own) for key, own in groupby(rows, lambda r: r[0])):
            yield pa.RecordBatch.from_pylist(some, pa.schema([batch_key, *((n, pa.int64()) for n in names), ("audit", pa.string()), ("repaired_sha256", pa.string())]))

    batch_key = ("conv_id", pa.int64() if kind == "bigint" else pa.string())
    if kind != "bigint":
        rows = rows.withColumn("conv_id", F.col("conv_id").cast("string"))
    found = rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        sum_up, f"conv_id {'bigint' if kind == 'bigint' else 'string'}, {', '.join(f'{n} long' for n in names)}, audit string, repaired_sha256 string"
    )
    return found.withColumn("conv_id", F.col("conv_id").cast(kind))


def _portions(rows: Iterator[dict], size: int = 5_000) -> Iterator[list[dict]]:
    rows = iter(rows)
    while some := list(islice(rows, size)):
        yield some


_COSTS = {"K": 0, "R": RENAME, "D": DELETE, "I": INSERT}


def _summary(key: object, edits: Iterator[tuple]) -> dict:
    out = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
    audit, digest, lines = bytearray(), hashlib.sha256(), 0
    first = turn = role = None
    distinct = 0
    for _, edit, now, was, new, text, fault in edits:
        audit += edit.encode()
        out["cost"] += _COSTS[edit] + (CUT_OFF if fault == "truncated" and edit != "D" else 0)
        if fault:
            out[fault] += 1
        if edit != "I":
            if now is not None and now != turn:
                first, turn, distinct = now if first is None else first, now, distinct + 1
            out["illegal"] += role is not None and role[:1] + was[:1] not in ("su", "ua", "au")
            role = was
        if new is not None:
            digest.update(f"{chr(10) if lines else ''}{new}:{text or ''}".encode())
            lines += 1
    if distinct:
        out["gaps"] = turn - first + 1 - distinct
    return out | {"conv_id": key, "audit": audit.decode(), "repaired_sha256": digest.hexdigest()}


_EDIT_TYPES = {"key": pa.string(), "place": pa.int64(), "edit": pa.string(), "turn": pa.int64(), "role": pa.string(), "text": pa.string(), "new_role": pa.string(),
               "fault": pa.string()}


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) if rows else [()] * len(_EDIT_TYPES)
    rows.clear()
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _EDIT_TYPES.values(), strict=True)], list(_EDIT_TYPES))

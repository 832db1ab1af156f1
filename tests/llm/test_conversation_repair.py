"""Repairs against a search over all edits, on chat turns made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from shopstar.llm import conversation_repair as repair

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def _cheapest(rows: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and edits of the best repair of roles and faults, by trying every edit at every point."""
    best = {"": (0, ""), "a": (0, ""), "s": (6, "II"), "u": (3, "I")}
    for role, fault in reversed(rows):
        cut, stay = 3 * (fault == "truncated"), fault not in ("blank", "duplicate")
        now = {}
        for at in best:
            ways = [(best[at][0] + 4, "D" + best[at][1])]
            for letter in "sua":
                to = NEXT.get((at, letter))
                if to and stay and role[:1] == letter:
                    ways.append((best[to][0] + cut, "K" + best[to][1]))
                if to and stay and letter != "s":
                    ways.append((best[to][0] + cut + 3, "R" + best[to][1]))
            now[at] = min(ways)
        for _ in range(4):
            for at, to in (("", "u"), ("s", "u"), ("u", "a"), ("a", "u")):
                now[at] = min(now[at], (now[to][0] + 3, "I" + now[to][1]))
        best = now
    return best[""]


def _expected(rows: list[tuple]) -> tuple:
    """gaps, blank, duplicate, truncated, illegal, cost, audit and digest of one conversation's (turn, role, text)."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        said = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    cost, audit = _cheapest([(r[1], f) for r, f in zip(rows, faults, strict=True)])
    lines, left, at = [], list(rows), ""
    for edit in audit:
        row = left.pop(0) if edit != "I" else None
        if edit != "D":
            letter = row[1][0] if edit == "K" else "a" if at == "u" else "u"
            lines.append(f"{row[1] if edit == 'K' else {'u': 'user', 'a': 'assistant'}[letter]}:{row[2] if row else ''}")
            at = letter
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest


def _turns(rng: random.Random, n: int) -> list[tuple]:
    roles = ["user", "assistant"] * 4 + ["system", "tool", None, "", "User"]
    texts = ["Hello.", "Why?", "It is so", "So it is!", "", " \n", None, "é. "] + [f"Text {k}." for k in range(n)]
    return [(rng.choice([None, *range(n)]), rng.choice(roles), rng.choice(texts)) for _ in range(n)]


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(3)
    for n in [*range(14)] * 120:
        rows = [(rng.choice(["user", "assistant", "system", "tool"]), rng.choice([None] * 6 + ["truncated", "blank"])) for _ in range(n)]
        audit = "".join(repair.choose_edits([repair.symbol(f, r) for r, f in rows]))
        assert audit == _cheapest(rows)[1], rows


def test_parts_of_a_conversation_agree_on_its_repair():
    rng = random.Random(4)
    for _ in range(60):
        symbols = [rng.randrange(repair.SYMBOLS) for _ in range(rng.randint(3, 30))]
        a, b = sorted(rng.sample(range(len(symbols) + 1), 2))
        parts = [symbols[:a], symbols[a:b], symbols[b:]]
        edges = [dict(zip(("vectors", "points"), repair.summed_up(p), strict=True), key="x", part=k) for k, p in enumerate(parts)]
        known = repair._joined(edges)
        found = [e for k, p in enumerate(parts) for e in repair.choose_edits(p, *known[k, "x"])]
        assert found == repair.choose_edits(symbols)


@pytest.mark.parametrize("partitions", [3, 17])
def test_repaired_conversations_match_a_search_over_all_edits(spark, partitions):
    rng = random.Random(partitions)
    talks = {k: _turns(rng, rng.choice([1, 2, 5, 9])) for k in range(60)} | {60: _turns(rng, 700), 61: [(1, "user", "Same.")] * 300}
    rows = [(key, *row, "own") for key, own in talks.items() for row in own]
    rng.shuffle(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
        edits = repair.repair_conversations(messages)
        found = {r[0]: tuple(r)[1:] for r in repair.summarise_repairs(edits).collect()}
        kept = edits.where("new_role is not null").orderBy("conv_id", "place").select("conv_id", "new_role").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert found == {key: _expected(own) for key, own in talks.items()}
    for key in talks:
        assert re.fullmatch("(s?(ua)+)?", "".join(r.new_role[0] for r in kept if r.conv_id == key))


def test_no_messages_and_ids_of_text(spark):
    messages = spark.createDataFrame([("b", 1, "user", "Hi."), (None, 1, "user", "Hi.")], "conv_id string, turn int, role string, text string")
    none = repair.repair_conversations(messages.where("false"))
    assert none.count() == 0 and repair.summarise_repairs(none).count() == 0
    found = repair.summarise_repairs(repair.repair_conversations(messages)).collect()
    assert {(r.conv_id, r.audit) for r in found} == {("b", "KI"), (None, "KI")}

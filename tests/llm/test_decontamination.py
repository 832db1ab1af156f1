"""Contamination against a search for every window in every text."""

from __future__ import annotations

import random
import re

from shopstar.llm import decontamination

WINDOW = 13


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def _plain(text: str | None, items: list[tuple[str, str | None]]) -> tuple[int, int, list[str]]:
    words, hit, found = _words(text), set(), set()
    for name, item in items:
        w = _words(item)
        for k in range(max(1, len(w) - WINDOW + 1)) if w else ():
            part = w[k : k + WINDOW]
            for at in range(len(words) - len(part) + 1):
                if words[at : at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    found.add(name)
    return len(words), len(hit), sorted(found)


def _case(seed: int) -> tuple[list[tuple[str, str | None]], list[str | None]]:
    """Items over a tiny vocabulary, so that windows overlap, repeat and nest, and texts that quote them."""
    rng = random.Random(seed)
    vocabulary = ["a", "b", "Cé", "d1"]
    items: list[tuple[str, str | None]] = [(f"i{k}", " ".join(rng.choices(vocabulary, k=rng.choice([5, 9, 13, 14, 30])))) for k in range(14)]
    items += [("i2", items[3][1]), ("none", None), ("empty", ""), ("marks", "... ?"), ("long", " ".join(f"w{i}" for i in range(60)))]
    texts: list[str | None] = [None, "", "!!", " ".join(f"W{i}" for i in range(5, 50)), "w1 " * 3000]
    for _ in range(60):
        parts = [" ".join(rng.choices([*vocabulary, "zz"], k=rng.randrange(12)))]
        for _ in range(rng.randrange(3)):
            quoted = _words(rng.choice(items)[1])
            a = rng.randrange(len(quoted) + 1)
            parts += ["-".join(quoted[a : a + rng.randrange(25)]), rng.choice(["", "x", "a"])]
        texts.append(", ".join(parts))
    return items, texts


def _found(spark, items, texts, **limits):
    table = spark.createDataFrame(items, "item_id string, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    parts = decontamination.item_parts(table, **limits)
    return {r.doc_id: r.found for r in docs.select("doc_id", decontamination.find_contamination("text", parts).alias("found")).collect()}, parts


def test_windows_match_a_plain_search(spark):
    for seed in (1, 2):
        items, texts = _case(seed)
        found, _ = _found(spark, items, texts)
        assert {i: (f.n_words, f.n_hit, f["items"]) for i, f in found.items()} == {i: _plain(t, items) for i, t in enumerate(texts)}


def test_items_in_several_parts_give_the_same(spark):
    items, texts = _case(4)
    found, parts = _found(spark, items, texts, limit=150)
    assert len(parts) > 1
    assert {i: (f.n_words, f.n_hit, f["items"]) for i, f in found.items()} == {i: _plain(t, items) for i, t in enumerate(texts)}


def test_a_large_benchmark_gives_the_same_without_a_broadcast(spark, monkeypatch):
    items, texts = _case(6)
    table = spark.createDataFrame(items, "item_id string, text string")
    docs = spark.createDataFrame([(*r, 1, 2, 3) for r in [*enumerate(texts), (0, texts[9])]], "doc_id int, text string, found_key int, found_items int, row int").repartition(3)
    small = decontamination.add_contamination(docs, table).collect()
    monkeypatch.setattr(decontamination, "item_parts", None)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 2000)
    large = decontamination.add_contamination(docs, table, limit=300).collect()
    assert sum(r.found.n_hit > 0 for r in small) > 5
    assert sorted(large, key=repr) == sorted(small, key=repr)


def test_without_items_nothing_is_hit(spark):
    found, _ = _found(spark, [("a", None)], ["some words", None])
    assert [(f.n_words, f.n_hit, f["items"]) for f in found.values()] == [(2, 0, []), (0, 0, [])]


def test_hit_spans_can_be_cut_out(spark):
    item = " ".join(f"w{i}" for i in range(20))
    texts = [f"Début: {item.upper()}. fin", "w1 w2", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    parts = decontamination.item_parts(spark.createDataFrame([("i", item)], "item_id string, text string"))
    spans = decontamination.find_contamination("text", parts)["spans"]
    clean = docs.select("doc_id", decontamination.remove_spans("text", spans).alias("text")).orderBy("doc_id").collect()
    assert [r.text for r in clean] == ["Début: . fin", "w1 w2", None]

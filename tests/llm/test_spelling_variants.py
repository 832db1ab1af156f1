"""Near words and their forms against a comparison of all pairs, on words made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from shopstar.llm import spelling_variants as spelling


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(words: dict[str, int], times: int = 5) -> dict[str, tuple]:
    forms, near = {}, {}
    for w, n in words.items():
        others = sorted((-words[o], o) for o in words if _one_edit(w, o))
        near[w] = len(others)
        if others and -others[0][0] >= times * n:
            forms[w] = others[0][1]
    out = {}
    for w, n in words.items():
        root = w
        while root in forms:
            root = forms[root]
        out[w] = (forms.get(w), root, n, near[w], words[forms[w]] if w in forms else None)
    return out


def _found(spark, words: dict[str, int]) -> dict[str, tuple]:
    df = spark.createDataFrame(list(words.items()), "word string, n long").repartition(3)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_spellings(df).collect()}


@pytest.mark.parametrize("block", [5, 1024])
def test_forms_and_roots_match_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(block)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 8))): rng.choice([1, 2, 5, 10, 50, 60, 400, 3000]) for _ in range(700)}
    assert _found(spark, words) == _expected(words)


def test_chains_ties_and_repeats(spark):
    words = {"letters": 5000, "leters": 900, "leter": 60, "lete": 5, "kitten": 50, "mitten": 50, "itten": 5, "aa": 3, "b": 3, "ab": 2}
    found = _found(spark, words)
    assert found == _expected(words)
    assert found["lete"][:2] == ("leter", "letters") and found["itten"][0] == "kitten"
    rows = [("word", 2), ("word", 3), (None, 9)]
    df = spark.createDataFrame(rows, "word string, n long")
    assert list(map(tuple, spelling.group_spellings(df).collect())) == [("word", None, "word", 5, 0, None)]
    assert spelling.group_spellings(df.where("false")).count() == 0


def test_long_texts_are_read_in_pieces_without_cutting_words(monkeypatch):
    monkeypatch.setattr(spelling, "PIECE", 7)
    text = "some words, others areMuchLongerThanThat and ends"
    pieces = list(spelling.letter_runs(text))
    assert len(pieces) > 3 and [w for p in pieces for w in p] == spelling.LETTERS.findall(text)


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Äpfel and äpfel, AND x2y_z", None, "", "..", "longestword" * 30 + " end", "andĀand", "a" * 7 + " b"]
    docs = spark.createDataFrame([(t, "own") for t in texts], "text string, word string").repartition(2)
    want = Counter("Äpfel and äpfel and x y z end and and b".split() + ["longestword" * 30, "a" * 7])
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == want

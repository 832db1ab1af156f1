"""Removal of repeated passages against a dictionary of all strings, and the merge of sorted runs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shopstar.llm import repeated_passages, suffix_runs


def _plain(rows: list[tuple[int | None, str | None]], length: int = 50) -> dict:
    """Bytes that stay and removed spans, by the first document of every string."""
    first: dict[bytes, int] = {}
    for i, t in rows:
        data = (t or "").encode()
        for p in range(len(data) - length + 1) if i is not None else ():
            first[data[p : p + length]] = min(i, first.get(data[p : p + length], i))
    out = {}
    for i, t in rows:
        data = (t or "").encode()
        gone = bytearray(len(data) + 2)
        for p in range(len(data) - length + 1) if i is not None else ():
            if first[data[p : p + length]] < i:
                gone[p + 1 : p + length + 1] = b"\1" * length
        edges = [k for k in range(len(data) + 1) if gone[k] != gone[k + 1]]
        out[i, t] = bytes(b for k, b in enumerate(data) if not gone[k + 1]), list(zip(edges[::2], edges[1::2], strict=True))
    return out


def _texts(seed: int) -> list[tuple[int | None, str | None]]:
    """Random prose with quotes of 30 to 300 characters, whole copies, one line in most texts, and short periods."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randrange(1, 7))) for _ in range(80)]
    texts: list[str | None] = []
    for k in range(120):
        parts = [" ".join(rng.choices(words, k=rng.choice([2, 10, 60])))]
        for _ in range(rng.randrange(4)):
            source = rng.choice(texts) if texts else ""
            a = rng.randrange(len(source or "") + 1)
            parts += [(source or "")[a : a + rng.choice([30, 49, 50, 51, 70, 120, 300])], rng.choice(["", "x", rng.choice(words)])]
        if k % 3:
            parts.append("one line that stands on nearly every page of this little corpus, word for word")
        texts.append("".join(parts))
    texts += [texts[3], texts[3], "ab" * 200, "ba" * 90, "a" * 400, "a" * 49, "a" * 50, "", None, "é" * 60, "\0" * 70, "\0" * 80]
    ids = rng.sample(range(-50, 1000), len(texts))
    return list(zip(ids, texts, strict=True))


def _check(spark, rows, **limits):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "1 as block", "2 as id").repartition(5)
    found = repeated_passages.remove_repeated_passages(docs, **limits).collect()
    want, text_of = _plain(rows), {i: t for i, t in rows if i is not None}
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is not None:
            kept, spans = want[r.doc_id, text_of[r.doc_id]]
            assert (bytes(r.kept), [(s.start, s.end) for s in r.spans]) == (kept, spans), r.doc_id
            assert r.n_bytes == len((text_of[r.doc_id] or "").encode())
    return found


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_removed_bytes_match_a_dictionary_of_all_strings(spark, seed):
    _check(spark, _texts(seed), block_bytes=3000)


def test_one_block_and_strings_spread_over_tasks(spark, monkeypatch):
    _check(spark, _texts(4))
    monkeypatch.setattr(repeated_passages, "HOT_DOCUMENTS", 20)
    _check(spark, _texts(4), block_bytes=3000)


def test_rows_without_an_id_and_repeated_ids(spark):
    text = "a passage of more than fifty bytes that several rows hold in full"
    found = _check(spark, [(None, text), (None, text), (5, text)], block_bytes=100)
    assert sorted(len(r.kept) for r in found) == [len(text)] * 3
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame([(5, text), (5, text), (6, text)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, len(r.kept)) for r in found) == [(5, len(text)), (5, len(text)), (6, 0)]
    assert repeated_passages.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("alphabet", [2, 200])
def test_runs_are_merged_in_order(alphabet):
    rng = np.random.default_rng(alphabet)
    runs = []
    for n in (0, 1, 700, 3000, 3, 900):
        strings = rng.integers(0, alphabet, (n, 11), dtype=np.uint8)
        strings[n // 2 :, :9] = 1
        runs.append(strings[np.lexsort(strings.T[::-1])])
    shared = [suffix_runs.shared_prefixes(r) for r in runs]
    for r, s in zip(runs, shared, strict=True):
        assert (suffix_runs.front_decode(suffix_runs.front_code(r, s), s, 11) == r).all()
    every = np.concatenate(runs)
    order = suffix_runs.merge_runs(runs, shared)
    assert sorted(order) == list(range(len(every)))
    assert (every[order] == every[np.lexsort(every.T[::-1])]).all()

"""Benchmark decontamination with a suffix automaton over the test items.

The automaton knows every sequence of words that occurs in an item. Documents
stream through it word by word; the longest match that ends at a word tells
whether a window of an item ends there. Words that no item holds reset the
match, so only runs of known words are ever streamed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstar.llm.text import ALPHANUMERIC, chunks, lower_ascii, span_hashes, utf8, word_spans

#: Bytes of items in one automaton; further items get another one. ``add_contamination`` broadcasts items below this size only.
MAX_ITEM_BYTES = 4 << 20
#: Bytes of documents that meet a part of a larger benchmark in one task.
BLOCK_BYTES = 32 << 20
FOUND = "struct<n_words:long,n_hit:long,items:array<string>,spans:array<struct<start:long,end:long>>>"


class ItemAutomaton:
    """Suffix automaton of all items: state 0 is the empty match, ``link`` leads to the longest shorter match that ends alike."""

    def __init__(self, items: Iterable[tuple[str, np.ndarray]], window: int):
        items = [(i, w) for i, w in items if len(w)]
        self.window = window
        self.known = np.unique(np.concatenate([w for _, w in items])) if items else np.zeros(0, np.uint64)
        self.shortest = min([window, *(len(w) for _, w in items)])
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        words = [np.searchsorted(self.known, w).tolist() for _, w in items]
        for w in words:
            last = 0
            for word in w:
                last = self._extend(last, word)
        holders: list[set[int]] = [set() for _ in self.link]
        whole: dict[int, list[int]] = {}
        for i, w in enumerate(words):
            state = 0
            for word in w:
                state = self.next[state][word]
                up = state
                while up > 0 and i not in holders[up]:
                    holders[up].add(i)
                    up = self.link[up]
            if len(w) < window:
                whole.setdefault(state, []).append(i)
        self.names = [i for i, _ in items]
        # By state: the items that hold the window ending there, and the short items that end there as a whole.
        # Most states have the same few items, so equal sets are kept once.
        equal: dict[frozenset[int], frozenset[int]] = {}
        self.at_window: list[frozenset[int]] = [frozenset()] * len(self.link)
        self.short: list[tuple[tuple[int, int], ...]] = [()] * len(self.link)
        for s in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            up = self.link[s]
            if self.length[s] >= window:
                self.at_window[s] = self.at_window[up] if self.length[up] >= window else equal.setdefault(own := frozenset(holders[s]), own)
            self.short[s] = self.short[up] + tuple((self.length[s], i) for i in whole[s]) if s in whole else self.short[up]

    def _new(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for ``state`` + ``word`` and nothing longer."""
        old, length = self.next[state][word], self.length[state] + 1
        if self.length[old] == length:
            return old
        new = self._new(length, self.link[old], dict(self.next[old]))
        self.link[old] = new
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def stream(self, words: list[int]) -> tuple[list[tuple[int, int]], set[int]]:
        """Hit stretches of a run of known words, as disjoint ranges, and the items whose windows occur."""
        hits: list[tuple[int, int]] = []
        found: set[int] = set()
        state = length = 0
        for at, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word not in self.next[state]:
                continue
            state, length = self.next[state][word], length + 1
            size = 0
            if length >= self.window:
                size = self.window
                found |= self.at_window[state]
            for n, item in self.short[state]:
                if n <= length:
                    size = max(size, n)
                    found.add(item)
            if size:
                start = at - size
                while hits and hits[-1][1] >= start:
                    start = min(start, hits.pop()[0])
                hits.append((start, at))
        return hits, found


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, offsets, ALPHANUMERIC)
    return starts, ends, first, span_hashes(data, starts, ends)


@lru_cache(maxsize=4)
def _automaton(items: Broadcast, window: int) -> ItemAutomaton:
    names, texts = items.value
    return _built(names, pa.array(texts, pa.string()), window)


def _built(names: list[str], texts: pa.Array, window: int) -> ItemAutomaton:
    data, offsets = utf8(texts)
    _, _, first, hashes = _words(data, offsets)
    return ItemAutomaton([(n, hashes[first[i] : first[i + 1]]) for i, n in enumerate(names)], window)


def _matches(automaton: ItemAutomaton, texts: pa.Array) -> Iterator[tuple[int, int, list[str], list[tuple[int, int]]]]:
    """Of each text: words, hit words, items found, hit spans in bytes."""
    every, at = utf8(texts)
    for i, j in chunks(at):
        starts, ends, first, hashes = _words(every[at[i] : at[j]], at[i : j + 1] - at[i])
        word = np.searchsorted(automaton.known, hashes)
        known = np.zeros(len(hashes) + 1, bool)
        if len(automaton.known):
            known[:-1] = automaton.known[np.minimum(word, len(automaton.known) - 1)] == hashes
        begins = known[:-1] & ~np.r_[False, known[:-2]] if len(hashes) else known[:0]
        begins[first[:-1][first[:-1] < len(hashes)]] = known[first[:-1][first[:-1] < len(hashes)]]
        runs = np.flatnonzero(begins)
        # A run ends before the next unknown word or the next text.
        stops = np.sort(np.r_[np.flatnonzero(~known), first])
        until = stops[np.searchsorted(stops, runs, "right")]
        long = until - runs >= automaton.shortest
        found: dict[int, tuple[int, set[int], list[tuple[int, int]]]] = {}
        for a, b in zip(runs[long].tolist(), until[long].tolist(), strict=True):
            hits, items = automaton.stream(word[a:b].tolist())
            if hits:
                doc = int(np.searchsorted(first, a, "right")) - 1
                n, seen, spans = found.get(doc, (0, set(), []))
                base = at[i + doc] - at[i]
                spans += [(int(starts[a + x] - base), int(ends[a + y - 1] - base)) for x, y in hits]
                found[doc] = n + sum(y - x for x, y in hits), seen | items, spans
        for doc, n in enumerate(np.diff(first).tolist()):
            hit, items, spans = found.get(doc, (0, set(), []))
            yield n, hit, sorted({automaton.names[k] for k in items}), spans


def _with_text(items: DataFrame, item_id: str, text: str) -> tuple[DataFrame, int]:
    """``id`` and ``text`` of the items that have both, and the bytes of all texts."""
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(text).alias("text")).where("text != '' and id is not null")
    return items, items.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def item_parts(items: DataFrame, item_id: str = "item_id", text: str = "text", limit: int = MAX_ITEM_BYTES) -> list[Broadcast]:
    """The items for the executors, in parts of at most about ``limit`` bytes; null and empty texts are left out."""
    items, size = _with_text(items, item_id, text)
    parts = size // limit + 1
    out = []
    for k in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == k).collect()
        out.append(items.sparkSession.sparkContext.broadcast(([r["id"] for r in rows], [r["text"] for r in rows])))
    return out


def _scan(part: Broadcast, window: int):
    """The function of a text column that finds one part of the items."""

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        rows = list(_matches(_automaton(part, window), texts))
        n, hit, names, spans = zip(*rows, strict=True) if rows else ([], [], [], [])
        pairs = pa.array(([{"start": a, "end": b} for a, b in s] for s in spans), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(hit, pa.int64()), pa.array(names, pa.list_(pa.string())), pairs],
            ["n_words", "n_hit", "items", "spans"])

    return scan


def find_contamination(text: str | Column, items: list[Broadcast], window: int = 13) -> Column:
    """Item windows in each whole text: ``n_words``, ``n_hit``, ``items`` and ``spans``.

    Words are runs of letters and digits, A-Z in lower case. A window is
    ``window`` consecutive words of an item, or all words of a shorter one. A
    word inside any occurrence of a window is hit. ``items`` are sorted as
    strings; ``spans`` are the hit stretches in bytes. Null and empty texts have
    no words.
    """

    found = [_scan(part, window)(text) for part in items]
    if len(found) == 1:
        return found[0]
    return _united(text, F.flatten(F.array(*[f["items"] for f in found])), F.flatten(F.array(*[f["spans"] for f in found])))


def _united(text: str | Column, items: Column, spans: Column) -> Column:
    """Findings of several parts as one; words hit by two parts count once."""

    @F.arrow_udf("struct<n_words:long,n_hit:long,spans:array<struct<start:long,end:long>>>")
    def merge(texts: pa.Array, spans: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        starts, ends, first = word_spans(lower_ascii(data), offsets, ALPHANUMERIC)
        n, n_hit, merged = np.diff(first), [], []
        for i, parts in enumerate(spans.to_pylist()):
            begin, end = (x[first[i] : first[i + 1]] - offsets[i] for x in (starts, ends))
            hit = np.zeros(len(begin) + 2, bool)
            for s in parts or []:
                hit[np.searchsorted(begin, s["start"]) + 1 : np.searchsorted(begin, s["end"]) + 1] = True
            edges = np.flatnonzero(hit[1:] != hit[:-1])
            n_hit.append(int(hit.sum()))
            merged.append([{"start": a, "end": b} for a, b in zip(begin[edges[::2]].tolist(), end[edges[1::2] - 1].tolist(), strict=True)])
        pairs = pa.array(merged, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(n_hit, pa.int64()), pairs], ["n_words", "n_hit", "spans"])

    found = merge(text, spans)
    names = F.array_sort(F.array_distinct(items))
    return F.struct(found["n_words"].alias("n_words"), found["n_hit"].alias("n_hit"), names.alias("items"), found["spans"].alias("spans"))


def add_contamination(docs: DataFrame, items: DataFrame, text: str = "text", window: int = 13, limit: int = MAX_ITEM_BYTES) -> DataFrame:
    """``docs`` with ``found``: what ``find_contamination`` finds of the ``items`` (``item_id``, ``text``). A column of that name is replaced.

    Items of less than ``limit`` bytes are broadcast. A larger benchmark is dealt
    into parts of about that size, and each part meets every block of different
    texts in a task of its own, so no machine holds more than a part at once.
    """
    named, size = _with_text(items, "item_id", "text")
    if size < limit:
        # Spark would repeat a deterministic search, and its memory, for a filter on the result.
        return docs.withColumn("found", _scan(item_parts(items, limit=limit)[0], window).asNondeterministic()(text))
    texts = docs.select(F.col(text).alias("text")).where("text != ''")
    parts, blocks = size // limit + 1, (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    texts = texts.distinct().select("text", F.pmod(F.xxhash64("text"), F.lit(blocks)).cast("int").alias("block"), every(parts).alias("part"))
    named = named.select("id", "text", F.pmod(F.xxhash64("id", "text"), F.lit(parts)).cast("int").alias("part"), every(blocks).alias("block"))

    def scan(texts: pa.Table, items: pa.Table) -> pa.Table:
        rows = []
        if len(texts) and len(items):
            automaton = _built(items["id"].to_pylist(), items["text"], window)
            rows = [(k, names, spans) for k, (_, hit, names, spans) in enumerate(_matches(automaton, texts["text"])) if hit]
        pairs = pa.array(([{"start": a, "end": b} for a, b in s] for _, _, s in rows), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        same = texts["text"].take(pa.array([k for k, _, _ in rows], pa.int64())).cast(pa.string())
        return pa.table({"text": same, "items": pa.array([n for _, n, _ in rows], pa.list_(pa.string())), "spans": pairs})

    hits = texts.groupBy("part", "block").cogroup(named.groupBy("part", "block")).applyInArrow(scan, "text string, items array<string>, spans array<struct<start:long,end:long>>")
    hits = hits.groupBy(F.sha2("text", 256).alias("found_key")).agg(F.flatten(F.collect_list("items")).alias("found_items"), F.flatten(F.collect_list("spans")).alias("found_spans"))
    # The row travels as one value, so its columns may have any names.
    row = F.struct(*[F.col(c) for c in docs.columns if c != "found"]).alias("row")
    joined = docs.select(row, F.col(text).alias("text"), F.sha2(text, 256).alias("found_key")).join(hits, "found_key", "left")
    found = _united("text", F.coalesce("found_items", F.array().cast("array<string>")), F.col("found_spans"))
    return joined.select("row.*", found.alias("found"))


def remove_spans(text: str | Column, spans: Column, min_bytes: int = 0) -> Column:
    """Each text without the ``spans`` of at least ``min_bytes`` bytes; null stays null."""

    data = (F.col(text) if isinstance(text, str) else text).cast("binary")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(b"").alias("kept"))

    def between(at: Column, end: Column) -> Column:
        return F.substring(data, (at + 1).cast("int"), F.greatest(end - at, F.lit(0)).cast("int"))

    def skip(done: Column, s: Column) -> Column:
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["kept"], between(done["at"], s["start"])).alias("kept"))

    long = F.filter(spans, lambda s: s["end"] - s["start"] >= min_bytes)
    cut = F.aggregate(long, start, skip, lambda done: F.concat(done["kept"], between(done["at"], F.octet_length(data).cast("long"))).cast("string"))
    return F.when(F.size(long) > 0, cut).otherwise(data.cast("string"))

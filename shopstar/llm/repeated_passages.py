"""Removing passages that an earlier document already holds, by merging sorted runs of suffixes.

Documents are dealt to blocks of a few megabytes. Of every string of ``length``
bytes the rarest-looking short gram inside (the one with the smallest hash) is
its anchor, so equal strings have equal anchors. In three exchanges

1. blocks say which anchors they hold, and learn which of them others hold too;
2. blocks sort the suffixes that begin at those anchors, each followed by the
   bytes before it in reverse, and send them as front-coded runs, which loser
   trees merge: neighbours in the result show how far two passages agree;
3. blocks learn which of their bytes an earlier document holds.

An anchor that very many documents hold (a line on every page) would gather all
its suffixes in one task. Of such anchors the single strings are sent instead,
each to its own place, and only once from each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm.suffix_runs import front_code, front_decode, merge_runs, shared_prefixes
from shopstar.llm.text import mix

#: Bytes of an anchor.
GRAM = 24
#: Bytes of text in a block, on average.
BLOCK_BYTES = 8 << 20
#: Documents from which on an anchor's strings are spread over many tasks.
HOT_DOCUMENTS = 5_000
#: Bytes whose grams are compared at once; the arrays for them should fit into a processor's cache.
PIECE_BYTES = 1 << 18

_NONE = 0xFF  # a byte that UTF-8 never has
_LAST = np.uint64(2**64 - 1)
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                     0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], np.uint64)

_KEYS = "bucket long, block long, keys binary, often binary, counts binary"
_SHARED = "block long, bucket long, keys binary, hot binary"
_RUNS = "bucket long, block long, width int, shared binary, rest binary, ids binary, starts binary, before binary, after binary"
_FOUND = "block long, starts binary, ends binary"


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit number for each string of ``size`` bytes (8 or more) in ``data``."""
    words = mix(np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).astype(np.uint64))
    n = len(data) - size + 1
    out = np.zeros(n, np.uint64)
    for k, at in enumerate([*range(0, size - 8, 8), size - 8]):
        out += words[at : at + n] * _FACTORS[k % 7] ^ np.uint64(k)
    return mix(out)


def _row_hashes(strings: np.ndarray) -> np.ndarray:
    """A 64-bit number for each row."""
    words = np.pad(strings, [(0, 0), (0, -strings.shape[1] % 8)]).view("<u8")
    out = np.zeros(len(strings), np.uint64)
    for k in range(words.shape[1]):
        out = mix(out + words[:, k] + np.uint64(1))
    return out


def _sliding(f: np.ufunc, x: np.ndarray, span: int) -> np.ndarray:
    """``f`` (minimum or maximum) over every ``span`` neighbours."""
    step = 1
    while 2 * step <= span:
        x, step = f(x[:-step], x[step:]), 2 * step
    return f(x[: len(x) - (span - step)], x[span - step :]) if step < span else x


class _Block:
    """The texts of a block in one array, apart by ``length`` bytes that no text has, sorted by id."""

    def __init__(self, rows: pa.Table, length: int):
        rows = rows.select(["id", "text"]).sort_by([("id", "ascending"), ("text", "ascending")])
        self.length = length
        self.ids, self.known = rows["id"].fill_null(0).to_numpy(), rows["id"].is_valid().to_numpy()
        self.null_ids = rows["id"]
        texts = rows["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
        gap = bytes([_NONE]) * length
        self.data = np.frombuffer(gap + gap.join(texts) + gap, np.uint8)
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = length + np.r_[0, np.cumsum(self.sizes[:-1] + length)] if len(texts) else np.zeros(0, np.int64)
        self.ends = self.starts + self.sizes

    def row_of(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, at, "right") - 1

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the grams that are the smallest in any string of ``length`` bytes."""
        span = self.length - GRAM + 1
        places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        i = 0
        while i < len(self.starts):
            j = max(i + 1, int(np.searchsorted(self.ends, self.starts[i] + PIECE_BYTES)))
            a, b = int(self.starts[i]), int(self.ends[j - 1])
            left = np.repeat(self.ends[i:j], np.diff(np.r_[self.starts[i:j], b])) - np.arange(a, b)  # bytes up to the text's end
            left[~np.repeat(self.known[i:j], np.diff(np.r_[self.starts[i:j], b]))] = 0
            i = j
            if b - a < self.length:
                continue
            gram = np.full(b - a, _LAST)
            gram[: b - a - GRAM + 1] = _hashes(self.data[a:b], GRAM)
            gram[left < GRAM] = _LAST
            least = _sliding(np.minimum, gram, span)
            least[left[: len(least)] < self.length] = 0
            edge = np.zeros(span - 1, np.uint64)
            at = np.flatnonzero((gram == _sliding(np.maximum, np.r_[edge, least, edge], span)) & (gram < _LAST))
            places.append(at + a)
            hashes.append(mix(gram[at]))  # the smallest of many are small numbers, which would crowd the first buckets
        return np.concatenate(places), np.concatenate(hashes)

    def strings(self, at: np.ndarray, before: int) -> np.ndarray:
        """``length`` bytes from each place on, then ``before`` bytes back from it in reverse."""
        width = self.length + before
        order = np.r_[np.arange(before, width), np.arange(before)[::-1]]
        return np.lib.stride_tricks.sliding_window_view(self.data, width)[at - before].take(order, axis=1)


def _bucket(h: np.ndarray, buckets: int) -> np.ndarray:
    return (h >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)


def _name(h: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and lower half of a hash in one number: what is left of it in the exchange."""
    return _bucket(h, buckets) << np.uint64(32) | h & np.uint64(0xFFFFFFFF)


def _slices(sorted_values: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Each distinct value with the range that it takes."""
    edges = np.flatnonzero(np.r_[True, sorted_values[1:] != sorted_values[:-1], True]) if len(sorted_values) else [0]
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        yield int(sorted_values[a]), int(a), int(b)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    return pa.table([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields, strict=True)], names=[n for n, _ in fields])


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _held_anchors(length: int, buckets: int):
    """Of a block: the distinct anchors for each bucket, and how many documents hold those that several do."""

    def run(rows: pa.Table) -> pa.Table:
        block = _Block(rows, length)
        at, h = block.anchors()
        name = _name(h, buckets)
        order = np.argsort(name, kind="stable")
        name, doc = name[order], block.ids[block.row_of(at[order])]
        fresh = np.r_[True, (name[1:] != name[:-1]) | (doc[1:] != doc[:-1])] if len(name) else np.zeros(0, bool)
        name, count = np.unique(name[fresh], return_counts=True)
        key, out = name.astype(np.uint32), []
        for bucket, a, b in _slices(name >> np.uint64(32)):
            often = count[a:b] > 1
            out.append((bucket, rows["block"][0].as_py(), key[a:b].tobytes(), key[a:b][often].tobytes(), count[a:b][often].astype(np.uint32).tobytes()))
        return _table(out, _KEYS)

    return run


def _shared_anchors(hot: int):
    """Of a bucket: for each block, which of its anchors are held by two documents or more, and which by ``hot`` or more."""

    def run(rows: pa.Table) -> pa.Table:
        keys, n = np.unique(_joined(rows["keys"], np.uint32), return_counts=True)
        np.add.at(n, np.searchsorted(keys, _joined(rows["often"], np.uint32)), _joined(rows["counts"], np.uint32).astype(np.int64) - 1)
        out = []
        for bucket, block, own in zip(*(rows[c].to_pylist() for c in ("bucket", "block", "keys")), strict=True):
            own = np.frombuffer(own, np.uint32)
            held = n[np.searchsorted(keys, own)]
            if (held > 1).any():
                out.append((block, bucket, own[held > 1].tobytes(), own[held >= hot].tobytes()))
        return _table(out, _SHARED)

    return run


def _suffix_runs(length: int, buckets: int):
    """Of a block: its suffixes at shared anchors as sorted runs for each bucket.

    Of equal suffixes only those of the smallest id are sent; for the others the
    block already knows the result, which passes through under a negative bucket.
    """

    def places(at: np.ndarray, chosen: np.ndarray | slice) -> bytes:
        return at[chosen].astype(np.uint32).tobytes()

    def pack(block: _Block, number: int, at: np.ndarray, name: np.ndarray, before: int) -> Iterator[tuple]:
        strings = block.strings(at, before)
        bucket = (name >> np.uint64(32)).astype(np.int64)
        order = np.argsort(strings.view(f"S{strings.shape[1]}").ravel(), kind="stable")
        order = order[np.argsort(bucket[order], kind="stable")]
        strings, at, bucket = strings[order], at[order], bucket[order]
        row = block.row_of(at)
        ids, back, on = block.ids[row], np.minimum(at - block.starts[row], before), np.minimum(block.ends[row] - at, length)
        fresh = np.r_[True, (strings[1:] != strings[:-1]).any(1)]
        later = ids > ids[np.maximum.accumulate(np.where(fresh, np.arange(len(ids)), 0))]
        if later.any():
            yield (-1 - number, number, 0, b"", b"", b"", places(at - back, later), places(at + on, later), b"")
        strings, at, bucket, ids, back, on = (x[~later] for x in (strings, at, bucket, ids, back, on))
        for k, a, b in _slices(bucket):
            shared = shared_prefixes(strings[a:b])
            yield (k, number, strings.shape[1], shared.tobytes(), front_code(strings[a:b], shared), ids[a:b].tobytes(),
                   places(at, slice(a, b)), back[a:b].astype(np.uint8).tobytes(), on[a:b].astype(np.uint8).tobytes())

    def run(rows: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(rows) or not len(shared):
            return _table([], _RUNS)
        block, number, out = _Block(rows, length), rows["block"][0].as_py(), []
        at, h = block.anchors()
        name = _name(h, buckets)

        def among(column: str) -> np.ndarray:
            known = [np.frombuffer(k, np.uint32).astype(np.uint64) | np.uint64(b << 32) for b, k in zip(shared["bucket"].to_pylist(), shared[column].to_pylist(), strict=True)]
            return np.isin(name, np.concatenate(known))

        hot = among("hot")
        few = among("keys") & ~hot
        if few.any():
            out += pack(block, number, at[few], name[few], length - GRAM)
        if hot.any():
            begin = np.unique(at[hot][:, None] - np.arange(length - GRAM + 1))
            row = np.maximum(block.row_of(begin), 0)
            begin = begin[(begin >= block.starts[row]) & (begin + length <= block.ends[row])]
            out += pack(block, number, begin, _name(_row_hashes(block.strings(begin, 0)), buckets), 0)
        return _table(out, _RUNS)

    return run


def _agreements(length: int):
    """Of a bucket: the bytes of each block that a document with a smaller id holds as part of an equal string."""

    def merged(rows: list[dict], width: int) -> Iterator[tuple]:
        shared = [np.frombuffer(r["shared"], np.uint8) for r in rows]
        runs = [front_decode(r["rest"], s, width) for r, s in zip(rows, shared, strict=True)]
        order = merge_runs(runs, shared)
        strings = np.concatenate(runs)[order]
        ids = np.concatenate([np.frombuffer(r["ids"], np.int64) for r in rows])[order]
        at = np.concatenate([np.frombuffer(r["starts"], np.uint32) for r in rows])[order].astype(np.int64)
        back, on = (np.concatenate([np.frombuffer(r[c], np.uint8) for r in rows])[order].astype(np.int64) for c in ("before", "after"))
        block = np.repeat([r["block"] for r in rows], [len(s) for s in shared])[order]
        common = shared_prefixes(strings)
        group = np.cumsum(common < width) - 1
        least = np.minimum.reduceat(ids, np.flatnonzero(common < width))[group]
        left, right = np.where(least < ids, back, -1), np.where(least < ids, on, 0)
        if width > length:
            # Different suffixes of one anchor may agree in part: `o` bytes before it and `length - o` from it on.
            anchor = np.cumsum(common < GRAM) - 1
            distinct = np.bincount(anchor[common < width])
            rest = np.flatnonzero((least == ids) & (distinct[anchor] > 1))
            rest = rest[np.argsort(ids[rest], kind="stable")]
            own, tail = ids[rest], np.zeros(len(rest), np.uint64)
            for o in range(width - length + 1):
                if o:
                    tail = mix(tail + strings[rest, length + o - 1] + np.uint64(1))
                key = mix(tail + np.cumsum(common < length - o).astype(np.uint64)[rest] * _FACTORS[0])
                first = np.argsort(key, kind="stable")
                heads = np.r_[True, key[first][1:] != key[first][:-1]] if len(first) else np.zeros(0, bool)
                earliest = own[first][np.maximum.accumulate(np.where(heads, np.arange(len(first)), 0))]
                hit = rest[first[earliest < own[first]]]
                hit = hit[(back[hit] >= o) & (on[hit] >= length - o)]
                left[hit], right[hit] = o, np.maximum(right[hit], length - o)
        found = np.flatnonzero(left >= 0)
        found = found[np.argsort(block[found], kind="stable")]
        for k, a, b in _slices(block[found]):
            part = found[a:b]
            yield k, (at - left)[part].astype(np.uint32).tobytes(), (at + right)[part].astype(np.uint32).tobytes()

    def run(rows: pa.Table) -> pa.Table:
        records = rows.to_pylist()
        if records[0]["bucket"] < 0:
            return _table([(r["block"], r["starts"], r["before"]) for r in records], _FOUND)
        out = []
        for width in sorted({r["width"] for r in records}):
            out += merged([r for r in records if r["width"] == width], width)
        return _table(out, _FOUND)

    return run


def _without(length: int):
    """The documents of a block without the bytes found; what is left may begin or end inside a character."""

    def run(rows: pa.Table, found: pa.Table) -> pa.Table:
        block = _Block(rows, length)
        n = len(block.data) + 1
        gone = np.zeros(n, np.int32)
        for column, step in (("starts", 1), ("ends", -1)):
            at, times = np.unique(_joined(found[column], np.uint32), return_counts=True)
            gone[at] += step * times.astype(np.int32)
        gone = np.cumsum(gone, dtype=np.int32) > 0
        first, last = (np.flatnonzero(x) for x in (gone[1:] & ~gone[:-1], gone[:-1] & ~gone[1:]))
        row = block.row_of(first + 1)
        shift = block.starts[row] if len(row) else row
        spans = pa.StructArray.from_arrays([pa.array(first + 1 - shift), pa.array(last + 1 - shift)], ["start", "end"])
        counts = np.bincount(row, minlength=len(block.ids))
        keep = ~gone[:-1]
        kept = [block.data[a:b][keep[a:b]].tobytes() for a, b in zip(block.starts.tolist(), block.ends.tolist(), strict=True)]
        return pa.table({
            "id": block.null_ids, "n_bytes": pa.array(block.sizes), "kept": pa.array(kept, pa.binary()),
            "spans": pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), spans),
        })

    return run


def remove_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = 50, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` (the bytes that stay) and ``spans`` (what was removed, in bytes) of each document.

    A byte goes if it lies in a string of ``length`` bytes (32 to 128) that also
    starts in a document with a smaller id, as both were before anything was
    removed. Texts count as UTF-8 bytes and strings never cross documents. Null
    texts are empty. Rows without an id stay whole and take nothing from others;
    rows that repeat an id take nothing from each other.
    """
    if not 32 <= length <= 128:
        raise ValueError("length must be from 32 to 128 bytes")
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    blocks = int((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1)
    docs = docs.select(F.pmod(F.xxhash64("id", F.when(F.col("id").isNull(), F.xxhash64("text"))), F.lit(blocks)).alias("block"), "id", "text")

    held = docs.groupBy("block").applyInArrow(_held_anchors(length, blocks), _KEYS)
    shared = held.groupBy("bucket").applyInArrow(_shared_anchors(HOT_DOCUMENTS), _SHARED)
    runs = docs.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(_suffix_runs(length, blocks), _RUNS)
    found = runs.groupBy("bucket").applyInArrow(_agreements(length), _FOUND)
    kept = docs.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        _without(length), "id long, n_bytes long, kept binary, spans array<struct<start:long,end:long>>")
    return kept.select(F.col("id").alias(doc_id), "n_bytes", "kept", "spans")

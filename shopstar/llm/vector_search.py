"""Exact top-k search by inner product over a bit-sliced index.

A block of vectors is stored as bitmaps: one for each dimension and binary
digit, with one bit per vector. A query adds up the digits of all vectors at
once with bitwise operations (carry-save adders), on coarsely rounded numbers.
From the most significant digit of the sums downward it then finds the k-th
best coarse score. Rounding can move a score by a known distance at most, so
only rows within twice that distance can matter; these get their exact scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that meet in one task.
ROWS_PER_BLOCK = 32_768
QUERIES_PER_BLOCK = 256
#: Low binary digits that the coarse scores leave out, of vectors and of queries.
DROPPED_BITS = 4


def _packed(flags: np.ndarray) -> np.ndarray:
    """Rows of 0/1 as bitmaps of 64-bit words."""
    out = np.packbits(flags, axis=-1, bitorder="little")
    out = np.pad(out, [*[(0, 0)] * (out.ndim - 1), (0, -out.shape[-1] % 8)])
    return np.ascontiguousarray(out).view(np.uint64)


class BitSlicedIndex:
    """Bitmaps of whole-numbered ``vectors`` (rows by dimensions)."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.int64)
        self.low = self.vectors.min(0)
        raised = (self.vectors - self.low) >> DROPPED_BITS
        self.bits = max(1, int(raised.max()).bit_length())
        # slices[d, b]: binary digit b of dimension d; mirrored ones count down from the largest number, for negative factors.
        digits = (raised.T[:, None, :] >> np.arange(self.bits)[None, :, None]) & 1
        self.slices = _packed(digits.astype(np.uint8))
        self.everyone = _packed(np.ones((1, len(vectors)), np.uint8))[0]
        self.mirrored = ~self.slices & self.everyone
        # What rounding takes from a vector, around the middle of the range it can take.
        half = (1 << DROPPED_BITS) / 2 - 0.5
        rest = (self.vectors - self.low - (raised << DROPPED_BITS)) - half
        self.rest_norm = float(np.sqrt((rest**2).sum(1)).max())
        middle = self.low + ((1 << self.bits) - 1 << DROPPED_BITS) / 2 + half
        self.reach = float(np.sqrt(((self.vectors - middle) ** 2).sum(1)).max())

    def _sums(self, factors: np.ndarray) -> list[np.ndarray]:
        """Binary digits, lowest first, of each row's sum of |factor| times its (mirrored) coarse number."""
        columns: list[list[np.ndarray]] = []
        for d, f in enumerate(factors.tolist()):
            source, f = (self.slices[d], f) if f > 0 else (self.mirrored[d], -f)
            for j in range(f.bit_length()):
                if f >> j & 1:
                    while len(columns) < j + self.bits:
                        columns.append([])
                    for b in range(self.bits):
                        columns[j + b].append(source[b])
        out = []
        for k, column in enumerate(columns):  # grows while it runs
            while len(column) > 1:
                a, b = column.pop(), column.pop()
                half = a ^ b
                if column:
                    c = column.pop()
                    carry = (a & b) | (half & c)
                    half = half ^ c
                else:
                    carry = a & b
                column.insert(0, half)
                if k + 1 == len(columns):
                    columns.append([])
                columns[k + 1].append(carry)
            out.append(column[0] if column else np.zeros_like(self.everyone))
        return out

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows among which the ``k`` best of this query are, all ties included."""
        factors = np.round(query / (1 << DROPPED_BITS)).astype(np.int64)
        sums = self._sums(factors)
        if not sums or len(self.vectors) <= k:
            return np.arange(len(self.vectors))
        # The k-th largest sum, digit by digit: are there k rows left that have a 1 here?
        left, sure, best = self.everyone, 0, 0
        for digit in range(len(sums) - 1, -1, -1):
            ones = left & sums[digit]
            n = int(np.bitwise_count(ones).sum())
            if sure + n >= k:
                left, best = ones, best | 1 << digit
            else:
                sure, left = sure + n, left & ~sums[digit]
        # |exact - coarse| by Cauchy-Schwarz, for what rounding took from the vectors and from the query.
        scale = 1 << DROPPED_BITS
        error = np.linalg.norm(factors * scale) * self.rest_norm + np.linalg.norm(query - factors * scale) * self.reach
        least = best - math.ceil(2 * error / scale**2) - 1
        if least <= 0:
            return np.arange(len(self.vectors))
        above, equal = np.zeros_like(self.everyone), self.everyone
        for digit in range(len(sums) - 1, -1, -1):
            if least >> digit & 1:
                equal = equal & sums[digit]
            else:
                above, equal = above | (equal & sums[digit]), equal & ~sums[digit]
        flags = np.unpackbits((above | equal).view(np.uint8), bitorder="little")
        return np.flatnonzero(flags[: len(self.vectors)])


def _block_top(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> Iterator[tuple[int, int, int]]:
    """(query, row, score) of the ``k`` best rows of one block for each query of one block."""
    if not len(rows) or not len(queries):
        return
    ids = rows["id"].to_numpy()
    index = BitSlicedIndex(np.stack(rows["vector"].to_numpy()))
    for own, query in zip(queries["id"].to_numpy(), queries["vector"], strict=True):
        query = np.asarray(query, np.int64)
        near = index.candidates(query, k + int((ids == own).sum()))
        near = near[ids[near] != own]
        score = index.vectors[near] @ query
        for i in np.lexsort((ids[near], -score))[:k].tolist():
            yield int(own), int(ids[near[i]]), int(score[i])


def quantised(vector: str, scale: int = 1024) -> Column:
    """floor(scale * x) of each component; null where the vector is null or has a null or non-finite component."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def search_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query, best first.

    Both tables have ``id`` (long) and ``vector`` (whole numbers, all of one
    length). Equal scores are ranked by the smaller id; rows with the query's own
    id are no candidates. Rows with a null id or vector take no part, and of rows
    that repeat an id each counts; query ids should be distinct. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``.

    Blocks of queries meet blocks of vectors, each pair in a task of its own.
    """
    vectors = vectors.select("id", "vector").dropna()
    queries = queries.select("id", "vector").dropna()
    n_rows = vectors.count() // ROWS_PER_BLOCK + 1
    n_queries = queries.count() // QUERIES_PER_BLOCK + 1

    def blocks(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(m - 1)))
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")).withColumn(other, every)

    def top(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(list(_block_top(rows, asked, k)), columns=["query_id", "vec_id", "score"]).astype("int64")

    keys = ["row_block", "query_block"]
    found = (
        blocks(vectors, *("row_block", n_rows), *("query_block", n_queries)).groupBy(*keys)
        .cogroup(blocks(queries, *("query_block", n_queries), *("row_block", n_rows)).groupBy(*keys))
        .applyInPandas(top, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

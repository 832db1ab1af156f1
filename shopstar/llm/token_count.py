"""Token counts of a BPE vocabulary by merging all words of a batch at once.

Texts are split where no vocabulary piece can reach across. The distinct words
of a batch become one ragged array of symbols, in which every word merges its
own lowest-rank pair in the same numpy step, until no pair is left. What
survives are the tokens; no token text is ever built.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstar.llm.text import chunks, utf8

_SPACE = "▁"
_WORD = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
_NONE = np.int32(np.iinfo(np.int32).max)
#: Words whose counts a task remembers before it starts afresh.
MAX_REMEMBERED = 400_000
#: Words merged together; their symbols should fit into a processor's cache.
WORDS_AT_ONCE = 8_000
#: Blanks in a row from which on the library counts a word.
LONG_RUN = 500


class PieceCounter:
    """Counts the pieces of a sentencepiece BPE model with byte fallback."""

    def __init__(self, model_path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        size = self.model.get_piece_size()
        special = (self.model.is_control, self.model.is_unknown, self.model.is_byte, self.model.is_unused)
        ranks = {self.model.id_to_piece(i): -self.model.get_score(i) for i in range(size) if not any(f(i) for f in special)}
        if not any(self.model.is_byte(i) for i in range(size)):
            raise ValueError("the model has no byte pieces")
        if any(_SPACE in p.lstrip(_SPACE) for p in ranks):
            raise ValueError("pieces reach across words")
        order = sorted(ranks, key=lambda p: (ranks[p], p))
        symbols = {p: i for i, p in enumerate(order)}
        for c in sorted(set("".join(order)) - symbols.keys()):
            symbols[c] = len(symbols)
        self.n_pieces, self.n_symbols = len(order), len(symbols) + 1
        if self.n_symbols > 46_000:
            raise ValueError("pairs of symbols need more than 31 bits")
        self.of_char = np.full(0x110000, len(symbols), np.int32)  # the last symbol merges with nothing
        for s, i in symbols.items():
            if len(s) == 1:
                self.of_char[ord(s)] = i
        pairs = {
            symbols[p[:k]] * self.n_symbols + symbols[p[k:]]: i
            for i, p in enumerate(order) for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols
        }
        self.keys = np.array([*sorted(pairs), np.iinfo(np.int32).max], np.int32)
        self.formed = np.array([pairs.get(k, len(order)) for k in self.keys.tolist()], np.int32)
        rank_of = {r: k for k, r in enumerate(sorted(set(ranks.values())))}
        self.rank = np.array([*(rank_of[ranks[p]] for p in order), _NONE], np.int32)
        # A piece is steady if no merge that uses it ranks before its own: then all its pairs in a word can merge at once.
        least = np.full(self.n_symbols, _NONE)
        for part in (self.keys[:-1] // self.n_symbols, self.keys[:-1] % self.n_symbols):
            np.minimum.at(least, part, self.rank[self.formed[:-1]])
        self.steady = least[: self.n_pieces] > self.rank[:-1]
        # Characters that are neighbours in some piece.
        near = {symbols[a] * self.n_symbols + symbols[b] for p in order for a, b in zip(p, p[1:], strict=False)}
        self.near = np.array([*sorted(near), np.iinfo(np.int32).max], np.int32)
        self.counts: dict[str, int] = {}

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols forms, ``n_pieces`` if none."""
        key = left * np.int32(self.n_symbols) + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.formed[at], np.int32(self.n_pieces))

    def count_words(self, words: list[str]) -> np.ndarray:
        """Tokens of each word, none of which is empty."""
        code = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        of_word = np.repeat(np.arange(len(words), dtype=np.int32), np.fromiter(map(len, words), np.int64, len(words)))
        symbol = self.of_char[code]
        bytes_of = 1 + (code > 0x7F).astype(np.int32) + (code > 0x7FF) + (code > 0xFFFF)
        tokens = np.where(symbol < self.n_pieces, np.int32(1), bytes_of)  # a character without a piece falls back to its bytes
        total = np.bincount(of_word, tokens, len(words)).astype(np.int64)
        # Between characters that are neighbours in no piece nothing merges: words fall apart into shorter runs.
        pair = symbol[:-1] * np.int32(self.n_symbols) + symbol[1:]
        joined = (self.near[np.searchsorted(self.near, pair)] == pair) & (of_word[1:] == of_word[:-1])
        first = np.r_[True, ~joined]  # of its run
        none = np.int32(self.n_pieces)
        piece = np.full(len(code), none)  # that a symbol and the next one form
        piece[:-1] = np.where(joined, self._pairs(symbol[:-1], symbol[1:]), none)
        while True:
            starts = np.flatnonzero(first)
            sizes = np.diff(starts, append=len(first))
            rank = self.rank[piece]
            least = np.minimum.reduceat(rank, starts) if len(starts) else rank
            live = np.repeat(least < _NONE, sizes)
            symbol, tokens, of_word, piece, first, rank = (x[live] for x in (symbol, tokens, of_word, piece, first, rank))
            if not len(symbol):
                return total
            best = np.repeat(least[least < _NONE], sizes[least < _NONE])
            take = np.flatnonzero(rank == best)
            run = np.cumsum(first, dtype=np.int32)[take]
            alone = np.r_[True, run[1:] != run[:-1]]
            if not alone.all():  # further pairs of a steady piece merge too, unless they share a symbol with the one before
                group = np.flatnonzero(np.r_[True, np.diff(take) > 1])
                odd = (np.arange(len(take)) - np.repeat(group, np.diff(group, append=len(take)))) % 2 == 1
                take = take[alone | self.steady[piece[take]] & ~odd]
            total -= np.bincount(of_word[take], tokens[take] + tokens[take + 1] - 1, len(words)).astype(np.int64)
            symbol[take], tokens[take] = piece[take], 1
            keep = np.ones(len(symbol), bool)
            keep[take + 1] = False
            now = take - np.arange(len(take), dtype=take.dtype)
            symbol, tokens, of_word, piece, first = (x[keep] for x in (symbol, tokens, of_word, piece, first))
            after = np.minimum(now + 1, len(symbol) - 1)
            piece[now] = np.where((after > now) & ~first[after], self._pairs(symbol[now], symbol[after]), none)
            now = now[~first[now]]
            piece[now - 1] = self._pairs(symbol[now - 1], symbol[now])

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each whole text."""
        split = [_WORD.findall(t) for t in self.model.normalize(texts)] if texts else []
        new = list(set(chain.from_iterable(split)) - self.counts.keys())
        if len(self.counts) + len(new) > MAX_REMEMBERED:
            self.counts.clear()
            new = list(set(chain.from_iterable(split)))
        self._count_new(new)
        return [sum(map(self.counts.__getitem__, words)) for words in split]

    def _count_new(self, words: list[str]) -> None:
        """Runs of blanks tie in rank and so merge one pair at a time; the library takes the longest of them."""
        blanks = _SPACE * LONG_RUN
        for w in [w for w in words if w.startswith(blanks)]:
            self.counts[w] = len(self.model.encode(w[1:]))  # which puts the first blank back
        words = [w for w in words if not w.startswith(blanks)]
        for i in range(0, len(words), WORDS_AT_ONCE):
            part = words[i : i + WORDS_AT_ONCE]
            self.counts.update(zip(part, self.count_words(part).tolist(), strict=True))


@lru_cache(maxsize=2)
def piece_counter(model_path: str) -> PieceCounter:
    return PieceCounter(model_path)


def count_tokens(text: str | Column, model_path: str) -> Column:
    """Tokens of each whole text without begin, end or other special tokens.

    ``model_path``: a sentencepiece BPE model with byte fallback, at the same
    place on every machine. Strings of special tokens inside a text are ordinary
    text. Null and empty texts have 0 tokens.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter, out = piece_counter(model_path), []
        texts = texts.fill_null("")
        for i, j in chunks(utf8(texts)[1]):
            out += counter.count(texts[i:j].to_pylist())
        return pa.array(out, pa.int64())

    return count(text)

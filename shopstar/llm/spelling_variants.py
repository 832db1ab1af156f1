"""Grouping words that differ by one character with the spelling that most texts use.

Words are counted over the whole corpus first, so from then on the work grows
with the vocabulary. If one edit separates two words, they share at least the
first half or the second half of the longer one. Words meet in a task by these
halves and are laid out as matrices of code points there, one aligned at the
left and one at the right. Comparing two blocks column by column gives the
common prefix and suffix of all their pairs at once, and a pair is one edit apart
if both together reach the longer length minus one.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.sources.lake import use_checkpoint_dir

#: Runs of Latin letters.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Characters of a text whose words are listed at once.
PIECE = 1 << 20
#: Words counted in a task before it hands them on.
MAX_COUNTED = 200_000
#: Words of a block; larger gatherings are split into pairs of blocks.
BLOCK = 1024

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_latin(word: str) -> str:
    """A-Z in lower case, every other letter as it is."""
    return word.translate(_LOWER)


def letter_runs(text: str) -> Iterator[list[str]]:
    """All runs of letters, some at a time; none is cut."""
    at = 0
    while at < len(text):
        end = min(at + PIECE, len(text))
        over = LETTERS.match(text, end)
        end = over.end() if over else end
        yield LETTERS.findall(text, at, end)
        at = end


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n``, how often each occurs in all texts, A-Z in lower case. Null texts have no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def given() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(map(lower_latin, found), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])
            found.clear()
            return out

        for batch in batches:
            for t in batch.column(0):
                for runs in letter_runs(t.as_py() or ""):
                    found.update(runs)
                    if len(found) > MAX_COUNTED:
                        yield given()
        yield given()

    return docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _code_points(words: list[str], width: int) -> np.ndarray:
    """A row of code points for each word, padded with zeros."""
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each pair of rows the number of equal columns before the first that differs."""
    same = np.ones((len(a), len(b)), bool)
    length = np.zeros((len(a), len(b)), np.int32)
    for column in range(a.shape[1]):
        same &= a[:, column, None] == b[None, :, column]
        if not same.any():
            break
        length += same
    return length


def one_edit_apart(a: list[str], b: list[str], width: int, by_prefix: bool) -> np.ndarray:
    """Pairs whose longer word has ``width`` characters and that one edit separates.

    Either only those that share the first half of the width, or only those that do not.
    """
    prefix = _common(_code_points(a, width), _code_points(b, width))
    suffix = _common(_code_points([w[::-1] for w in a], width), _code_points([w[::-1] for w in b], width))
    longer = np.maximum.outer([len(w) for w in a], [len(w) for w in b])
    shares = prefix >= width // 2
    return (longer == width) & (prefix < width) & (prefix + suffix >= width - 1) & (shares if by_prefix else ~shares)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over rows sorted by gathering: for each word its neighbours there, counted, and the most frequent of them."""
    out: list[tuple[str, int, int, str]] = []

    def compare(key: tuple, rows: list[tuple]) -> None:
        width, by_prefix, _, first, second = key
        # The most frequent word comes first, and of equally frequent ones the smallest.
        rows.sort(key=lambda r: (-r[2], r[1]))
        a, b = ([r for r in rows if r[0] == block] for block in (first, second))
        if not a or not b:
            return
        near = one_edit_apart([r[1] for r in a], [r[1] for r in b], width, by_prefix)
        for own, others, pairs in ((a, b, near), (b, a, near.T))[: 1 if first == second else 2]:
            n, best = pairs.sum(1), pairs.argmax(1)
            out.extend((own[i][1], int(n[i]), others[best[i]][2], others[best[i]][1]) for i in np.flatnonzero(n))

    def given() -> pa.RecordBatch:
        columns = zip(*out, strict=True) if out else ([], [], [], [])
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
        made = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["word", "near", "best_n", "best"])
        out.clear()
        return made

    now, rows = None, []
    for batch in batches:
        *keys, block, word, n = (c.to_pylist() for c in batch.columns)
        for key, row in zip(zip(*keys, strict=True), zip(block, word, n, strict=True), strict=True):
            if key != now:
                if len(rows) > 1:
                    compare(now, rows)
                now, rows = key, []
            rows.append(row)
        if len(out) > 10_000:
            yield given()
    if len(rows) > 1:
        compare(now, rows)
    yield given()


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near``, the number of words one edit away, and the most frequent of them, ``best`` with ``best_n``.

    ``words`` holds distinct words and how often they occur, ``n``. Of equally
    frequent words the smallest is ``best``. Words without near ones are left out.
    """
    # As the longer or as long word of a pair, or as the shorter one.
    widths = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("width"))
    half = F.floor(F.col("width") / 2).cast("int")
    halves = widths.select("word", "n", "width", F.explode(F.array(
        F.struct(F.lit(True).alias("by_prefix"), F.left("word", half).alias("part")),
        F.struct(F.lit(False).alias("by_prefix"), F.right("word", F.col("width") - half).alias("part")),
    )).alias("half")).select("word", "n", "width", "half.*")
    key = ["width", "by_prefix", "part"]
    blocks = halves.groupBy(*key).agg(F.count("*").alias("size")).where("size > 1").select(*key, F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("word"), "blocks").cast("int")
    # A word in block i takes part in the pairs (0, i) to (i, last).
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, own).alias("first"), F.greatest(k, own).alias("second")))
    gathered = halves.join(blocks, key).select(*key, own.alias("block"), "word", "n", F.explode(pairs).alias("pair"))
    gathered = gathered.select(*key, "pair.first", "pair.second", "block", "word", "n")
    meeting = [*key, "first", "second"]
    found = gathered.repartition(*meeting).sortWithinPartitions(*meeting).mapInArrow(_neighbours, "word string, near long, best_n long, best string")
    best = F.min(F.struct(-F.col("best_n"), "best")).alias("top")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best).select("word", "n_near", (-F.col("top.col1")).alias("best_n"), "top.best")


def group_spellings(words: DataFrame, times: int = 5) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each of ``words`` (``word`` and ``n``, its occurrences).

    A word's ``form`` is the most frequent word one edit away, if it occurs at
    least ``times`` as often; else null. ``root`` is where following the forms ends, the
    word itself if it has none. Rows with a null word are left out, the counts of a
    repeated word are added up, and no words give no rows.
    """
    if times < 2:
        raise ValueError("a form has to be more frequent than its variants")
    use_checkpoint_dir(words.sparkSession)
    words = words.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    found = words.join(near_words(words), "word", "left")
    is_form = F.col("best_n") >= times * F.col("n")
    found = found.select(
        "word", F.when(is_form, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("best_n")).alias("form_n")
    ).checkpoint()
    # Every turn doubles the steps that are followed. Frequencies grow with each step, so there are few.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = roots.join(on, "root", "left").checkpoint()
        roots = longer.select("word", F.coalesce("next", "root").alias("root"))
        if longer.where("next is not null").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

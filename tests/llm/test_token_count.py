"""Token counts against the tokenizer's own library."""

from __future__ import annotations

import os
import random

import pytest

from shopstar.llm import token_count


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _texts() -> list[str]:
    rng = random.Random(2)
    words = ["the", "reading", "Été", "naïve", "aaaaaaaa", "1234567", "<s>", "</s>", "<unk>", "▁", "日本語", "🙂", "​", "ﬁne", "x" * 90, "http://a.b/c?d=e"]
    gaps = [" ", "  ", "\n", "\t", " ", "", "   " * 9]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(60))) for _ in range(300)]
    return [*texts, "", " ", " " * 700, "a" + " " * 1200 + "b", "\0a", "the " * 20_000, "ab" * 5_000, "".join(map(chr, range(1, 3000)))]


def test_counts_equal_the_library(spark, model_path):
    import sentencepiece

    texts = _texts()
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id int, text string").repartition(3)
    found = {r.doc_id: r.n for r in docs.select("doc_id", token_count.count_tokens("text", model_path).alias("n")).collect()}
    assert found == {-1: 0, **{i: len(model.encode(t)) for i, t in enumerate(texts)}}


def test_a_full_memory_of_words_changes_nothing(monkeypatch, model_path):
    texts = _texts()[:80]
    want = token_count.PieceCounter(model_path).count(texts)
    monkeypatch.setattr(token_count, "MAX_REMEMBERED", 5)
    small = token_count.PieceCounter(model_path)
    assert [small.count([t])[0] for t in texts] == want

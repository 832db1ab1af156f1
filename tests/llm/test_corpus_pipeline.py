"""Stages of the corpus pipeline on small documents that the test builds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ("found", "row_key", "row", "found_items", "found_key", "tokens", "level_0", "id", "key", "component_id")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with a small corpus of invented texts, its labels and a benchmark."""
    folder = str(tmp_path_factory.mktemp("corpus"))

    def words(name: str, n: int) -> str:
        return " ".join(f"{name}{i}" for i in range(n))

    rows = [(i, words(f"calm{i}x", 60)) for i in range(40)] + [(i, f"vile awful {words(f'u{i}x', 60)}") for i in range(40, 80)]
    rows += [(80, words("calm3x", 60)), (81, words("item", 13)), (82, f"{words('long', 400)} {words('item', 13)}"), (83, "token = abcdef123456 " + words("s", 40)), (84, None), (85, "")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 40)) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("i", words("item", 13))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_keeps_columns_of_any_name(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumns({c: F.concat(F.lit(f"{c} of "), "doc_id") for c in CLASHING})
    left = []
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, tables)
        assert kept.columns[: len(docs.columns)] == docs.columns, name
        docs = kept.checkpoint()
        rows = {r.doc_id: r for r in docs.collect()}
        assert all(r[c] == f"{c} of {i}" for i, r in rows.items() for c in CLASHING), name
        left.append(rows)
    toxic, near, benchmark, secrets, mixed = left
    calm = set(range(40))
    assert set(toxic) == calm | set(range(80, 86))
    assert set(near) == set(toxic) - {80}
    assert set(benchmark) == set(near) - {81} and "item3" not in benchmark[82].text
    assert secrets[83].text.startswith("[secret] s0 ") and secrets[83].n_chars == len(secrets[83].text)
    assert mixed.keys() <= secrets.keys() - {84, 85} and all(r.epochs >= 1 for r in mixed.values())


def test_the_whole_pipeline_and_an_empty_corpus(spark, tables, tmp_path):
    mixture = corpus_pipeline.run(spark, tables)
    assert 0 < mixture.count() <= 43
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    nothing = corpus_pipeline.run(spark, str(tmp_path))
    assert nothing.columns == mixture.columns and nothing.count() == 0


def test_benchmark_passages_are_cut_out_of_documents_that_stay(spark, tmp_path):
    item = " ".join(f"q{i}" for i in range(13))
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(1, f"{long} {item}. End"), (2, f"short {item}"), (3, "clean"), (4, None)]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.remove_benchmark_passages(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    texts = {r.doc_id: (r.text, r.n_chars) for r in kept.collect()}
    assert texts == {1: (f"{long} . End", len(long) + 6), 3: ("clean", 5), 4: (None, None)}


def test_different_texts_under_one_id_are_different_documents(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(7, one), (7, two), (7, two), (8, two), (9, three), (5, three), (5, ""), (5, ""), (None, one), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(7, one), (7, two), (5, three), (5, ""), (None, one), (None, one)], key=str)

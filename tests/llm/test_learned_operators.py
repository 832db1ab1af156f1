"""Language and toxicity models: accuracy on documents that they have not learned from, and odd texts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shopstar.llm import language_id, toxicity
from tests.conftest import data_root


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")


def test_languages_of_unseen_documents(spark, documents):
    unseen = F.col("doc_id") % 3 == 0
    model = language_id.fit_languages(documents.where(~unseen))
    found = documents.where(unseen & F.col("lang").isNotNull() & (F.length("text") >= 100)).select("lang", language_id.identify_language("text", model)["lang"].alias("guess"))
    right, n = found.agg(F.sum((F.col("lang") == F.col("guess")).cast("int")), F.count("*")).first()
    assert n > 100 and right / n >= 0.95

    odd = spark.createDataFrame([(None,), ("",), ("12 34 !",), ("the " * 50_000,), ("é",)], "text string")
    found = [r.f for r in odd.select(language_id.identify_language("text", model).alias("f")).collect()]
    assert [f.lang == "und" for f in found] == [True, True, True, False, False]
    assert all(0 <= f.score <= 1 for f in found)


def test_languages_that_were_not_learned_are_rejected(spark, documents):
    known = documents.where("lang in ('en', 'de')")
    model = language_id.fit_languages(known)

    def rejected(docs):
        return docs.where("length(text) >= 200").select(language_id.identify_language("text", model)["rejected"].cast("int").alias("r")).agg(F.avg("r")).first()[0]

    assert rejected(documents.where("lang = 'fr'")) > 0.9 > 0.1 > rejected(known)


def test_a_model_without_rows_knows_no_language(spark, documents):
    model = language_id.fit_languages(documents.limit(0))
    assert documents.limit(3).select(language_id.identify_language("text", model)["lang"].alias("l")).distinct().collect() == [("und",)]


def test_toxicity_of_unseen_documents(spark):
    documents, labels = (spark.read.parquet(os.path.join(data_root(), "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    unseen = F.col("doc_id") % 3 == 0
    model = toxicity.fit_chain(documents, labels.where(~unseen), ["quality", "toxic"])
    held = documents.join(labels.where(unseen), "doc_id").select("toxic", (toxicity.predict_toxicity("text", model)[1] >= 0.5).cast("int").alias("guess"))
    n = {(r.toxic, r.guess): r["count"] for r in held.groupBy("toxic", "guess").count().collect()}
    caught, missed, wrong, clean = (n.get(k, 0) for k in ((1, 1), (1, 0), (0, 1), (0, 0)))
    # About 300 toxic texts to learn from; with ten times as many, 99 in 100 are caught.
    assert caught / (caught + missed) >= 0.75 and wrong / (wrong + clean) <= 0.01

    odd = spark.createDataFrame([(None,), ("",), ("word " * 50_000,)], "text string")
    assert all(0 <= p <= 1 for r in odd.select(toxicity.predict_toxicity("text", model).alias("p")).collect() for p in r.p)


def test_without_labels_nothing_is_toxic(spark, documents):
    labels = spark.createDataFrame([(1, None, 1)], "doc_id long, quality int, toxic int")
    model = toxicity.fit_chain(documents, labels, ["quality", "toxic"])
    assert documents.limit(5).select(F.max(toxicity.predict_toxicity("text", model)[1])).first()[0] < 0.01

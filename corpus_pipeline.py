"""From raw documents to a training mixture, in five stages.

Each stage takes a session, the documents that the one before has kept, and the
folder of the stored tables. What it returns is written as Parquet and read
again by the next stage, so a lost executor costs one stage's work at most.
All stages but the last return the columns of the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm import decontamination, jaccard_join, queries, secret_scan, source_mixing
from shopstar.sources.lake import checkpoint_root, use_checkpoint_dir
from shopstar.sources.tables import table_path

#: Removed ids that are sent to every executor, 8 bytes each; more of them are joined by a shuffle.
MAX_BROADCAST_IDS = 1_000_000


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely fit than toxic. Those without text stay."""
    chance = queries.toxic_column(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.where(F.col("text").isNull() | (chance[queries.TOXICITY_CHAIN.index("toxic")] < 0.5))


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """``row``, the documents without repeated rows, and ``row_key``, unique and ordered like their ids; without an id it is null."""
    use_checkpoint_dir(docs.sparkSession)
    named = docs.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).select(_row(docs))
    # The text spreads an id with many rows, and the checkpoint keeps the numbers from being given out anew.
    order = ["row.doc_id", F.xxhash64("row.text")]
    named = named.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row_key", F.monotonically_increasing_id()).checkpoint()
    return named.unionByName(docs.where("doc_id is null").select(_row(docs), F.lit(None).cast("long").alias("row_key")))


def _row(docs: DataFrame) -> Column:
    """A document as one value, so that its columns may have any names."""
    return F.struct(*[F.col(c) for c in docs.columns]).alias("row")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Of rows that repeat an id and its text, one stays; different texts under one
    id are different documents. Documents without words or without an id belong
    to no group and stay.
    """
    if docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        rows = docs.select(_row(docs), F.col("doc_id").alias("row_key"))
    else:
        rows = _with_row_keys(docs)
    groups = jaccard_join.join_near_duplicates(rows.select("row_key", "row.text"), doc_id="row_key")
    gone = groups.where("component_id != row_key").select("row_key").distinct().checkpoint()
    return rows.join(F.broadcast(gone) if gone.count() <= MAX_BROADCAST_IDS else gone, "row_key", "left_anti").select("row.*")


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """The documents with another text, and its length if they tell one."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which fewer than one word in twenty occurs in a window of a benchmark item, without those windows."""
    found = decontamination.add_contamination(docs.select(_row(docs), "text"), spark.read.parquet(table_path(sf_dir, "benchmark")))
    found = found.where(~queries.is_contaminated(F.col("found")))
    clean = decontamination.remove_spans("text", F.col("found.spans"))
    return _with_text(found.select(F.col("row").withField("text", clean).alias("row")).select("row.*"), F.col("text"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mask in place of each secret."""
    return _with_text(docs, secret_scan.redact_secrets("text"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of a balanced mixture as large as its input, with ``n_tokens`` and ``epochs``, how often each is read."""
    words = source_mixing.word_count("text")
    return source_mixing.mix_sources(docs, queries.mix_levels(words), queries.MIX_WEIGHTS, tokens=words)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_passages),
    ("secret scans", mask_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the results between them lie in a new folder of the shared checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for k, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return STAGES[-1][1](spark, docs, sf_dir)

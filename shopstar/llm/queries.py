"""One job per operator over the stored text tables; each takes a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm import decontamination, jaccard_join, language_id, repeated_passages, secret_scan, sharding, source_mixing, token_count, toxicity, url_filter, vector_search
from shopstar.sources.lake import use_checkpoint_dir
from shopstar.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


#: Hosts by country or language edition: which parts of the web to read.
URL_RULES = (
    url_filter.host_rule("block", "net"),
    url_filter.host_rule("allow", "example.net", "/en/"),
    url_filter.host_rule("block", "example.com", "/de/"),
    url_filter.host_rule("allow", "org", "/fr/"),
)


def filter_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL and the host rule behind it."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    found = url_filter.filter_urls(pages, URL_RULES)
    return found.select("page_id", "host", "path", "rule", "verdict", "page_rule")


def find_contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document occur in windows of benchmark items, and in which items.

    A document is contaminated if at least one word in twenty is hit.
    """
    docs = decontamination.add_contamination(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return docs.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"), is_contaminated(F.col("found")).alias("contaminated"),
    )


def is_contaminated(found: Column) -> Column:
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])


#: Harm reads differently in well and badly written text, so quality is judged first.
TOXICITY_CHAIN = ("quality", "toxic")


def toxic_column(docs: DataFrame, labels: DataFrame) -> Column:
    """Probabilities of ``TOXICITY_CHAIN`` for ``docs``, learned from those that have ``labels``."""
    return toxicity.predict_toxicity("text", toxicity.fit_chain(docs, labels, TOXICITY_CHAIN))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities that each document is well written and that it is toxic, and the verdict."""
    docs = _table(spark, folder, "documents")
    chance = docs.select("doc_id", toxic_column(docs, _table(spark, folder, "labels")).alias("chance"))
    quality, toxic = F.col("chance")[0], F.col("chance")[1]
    return chance.select("doc_id", quality.alias("p_quality"), toxic.alias("p_toxic"), (toxic >= 0.5).alias("toxic"))


#: Texts from this many words on are articles, shorter ones are notes.
ARTICLE_WORDS = 300
#: More room for articles and for the smaller languages; all sources of a language count alike.
MIX_WEIGHTS = {"domain": {"articles": 4.0, "notes": 1.0}, "lang": {"en": 3.0, "de": 1.0, "fr": 1.0, "es": 1.0}}


def mix_levels(words: Column) -> dict[str, Column]:
    """Levels of the mixture's tree, from the root down."""
    return {"domain": F.when(words >= ARTICLE_WORDS, "articles").otherwise("notes"), "lang": F.col("lang"), "source": F.col("source")}


def mix_training_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a balanced mixture as large as the corpus, and how often each is read."""
    use_checkpoint_dir(spark)
    # The texts are read once, to count their words.
    docs = _table(spark, folder, "documents").select("doc_id", "lang", "source", source_mixing.word_count("text").alias("n_words")).checkpoint()
    return source_mixing.mix_sources(docs, mix_levels(F.col("n_words")), MIX_WEIGHTS, tokens=F.col("n_words"))


#: Longest context of the models that the corpus is for.
CONTEXT_TOKENS = 4096


def count_document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of each document, and whether it exceeds the context. ``tokenizers``: folder of the vocabulary, else $TOKENIZER_DIR."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = _table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_count.count_tokens("text", model).alias("n_tokens")
    )
    return docs.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document. A quarter of them, chosen by id, is held out from learning to measure accuracy on."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    docs = _table(spark, folder, "documents")
    model = language_id.fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify_language("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def scan_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and position of the secrets in each document."""
    docs = _table(spark, folder, "documents").select("doc_id", secret_scan.find_secrets("text").alias("found"))

    def joined(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin(*secret_scan.KINDS[:3]))
    return docs.select("doc_id", *map(count, secret_scan.KINDS[:3]), F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def search_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth embedding the ten others with the highest inner product."""
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), vector_search.quantised("embedding").alias("vector"))
    return vector_search.search_top_k(vectors, vectors.where(F.col("id") % 100 == 0), 10)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return jaccard_join.join_near_duplicates(_table(spark, folder, "documents"))


def remove_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document an earlier one already holds in passages of 50 bytes or more, and a digest of the rest."""
    kept = repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


#: Files of a corpus that readers share out among themselves.
SHARDS = 40
#: Bytes that a stored document takes beside its text.
ROW_OVERHEAD = 16


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, which holds about as many bytes as every other, and its place there."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = _table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    found = sharding.assign_shards(docs, ["doc_id"], F.col("size"), SHARDS)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

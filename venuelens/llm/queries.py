"""Queries that apply each operator to its input table in a data directory.

Tables: documents (doc_id, text, lang), benchmark (item_id, text), pages (page_id, url, html), embeddings (vec_id,
embedding) and conversations (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.llm import (
    bpe,
    chat,
    decontamination,
    html_text,
    language,
    nearest,
    sharding,
    simhash,
    token_counts,
    urls,
)
from venuelens.llm.vocabulary import load_vocabulary
from venuelens.session import repartition_if_small
from venuelens.sources.tables import Database

URL_RULES = (
    urls.Rule(urls.BLOCK, "net", "/"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by the longest matching rule, falling back to a tree model trained on rule labels."""
    pages = Database(spark, data_dir).read("pages")
    return urls.filter_urls(
        pages, URL_RULES, urls.fit_url_model(urls.label_by_rules(pages, URL_RULES))
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    token_limit: int = 1024,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length ``token_limit``."""
    counts = token_counts.count_tokens(
        _read_documents(spark, data_dir), load_vocabulary(tokenizer)
    )
    over_limit = (F.col("n_tokens") > token_limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each embedding whose id is divisible by ``query_every``."""
    embeddings = Database(spark, data_dir).read("embeddings")
    return nearest.nearest_neighbours(
        embeddings.filter(F.col("vec_id") % query_every == 0), embeddings, k
    )


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Return each document's shard, slot, and shard after adding one more. The law column names the strategy: by key."""
    manifest = sharding.build_shard_manifest(
        Database(spark, data_dir).read("documents"), n_shards
    )
    return manifest.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )


def benchmark_overlaps(
    spark: SparkSession, data_dir: str, window_words: int = 10
) -> DataFrame:
    """Return each document's count of words that overlap benchmark passages, and a digest of the matched item ids."""
    benchmark = Database(spark, data_dir).read("benchmark")
    return decontamination.find_overlaps(
        _read_documents(spark, data_dir), benchmark, window_words=window_words
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with its length in code points."""
    pages = repartition_if_small(Database(spark, data_dir).read("pages"), "page_id")
    texts = pages.select(
        "page_id", "url", html_text.extract_main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation and its loss mask once per participant, with that participant as the assistant."""
    return chat.build_chat_examples(Database(spark, data_dir).read("conversations"))


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    docs = _read_documents(spark, data_dir)
    groups = simhash.near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network. A third of the documents are held out from training."""
    model = fit_on_training_split(Database(spark, data_dir).read("documents"))
    prediction = language.identify_language("text", model).alias("found")
    classified = _read_documents(spark, data_dir).select(
        "doc_id", _is_held_out().alias("held_out"), prediction
    )
    return classified.select("doc_id", "held_out", "found.*")


def encoding_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count, and digests of its packed token ids and decoded text."""
    return with_digests(
        bpe.round_trip(_read_documents(spark, data_dir), load_vocabulary(tokenizer))
    ).drop("token_ids")


def fit_on_training_split(docs: DataFrame) -> language.LanguageModel:
    """Fit a language identification model on two thirds of the documents, selected by a checksum of their ids."""
    return language.fit_language_model(docs.filter(~_is_held_out()))


def with_digests(encoded: DataFrame) -> DataFrame:
    """Add SHA-256 digests to the output of ``bpe.round_trip`` and drop the decoded text."""
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", *digests, "token_ids")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(Database(spark, data_dir).read("documents"), "doc_id")

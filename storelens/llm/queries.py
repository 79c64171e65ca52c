"""Each operator with production parameters over the whole table it is for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import (
    chat,
    collocations,
    credentials,
    decontamination,
    hard_negatives,
    html_text,
    jaccard,
    language_id,
    language_model,
    packing,
    quality,
    sharding,
)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repetition and symbol measures of every document and whether it is kept."""
    return quality.quality_rules(_table(spark, base_dir, "documents"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles have a similarity of 0.85 or more."""
    return jaccard.similar_groups(_table(spark, base_dir, "documents"), n=4, num=85, den=100)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every token of the documents lies in windows of 1024 tokens."""
    pieces = packing.pack(_table(spark, base_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forty shards of equal bytes and each document's place in them."""
    placed = sharding.shard(_table(spark, base_dir, "documents").select("doc_id", "text"), shards=40)
    return placed.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, base_dir, "pages")
    return html_text.extract_text(pages, html_text.learn_weights(pages))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of all conversations, read back from their training windows."""
    return chat.conversation_digests(chat.format_conversations(turns))


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that repeat a benchmark passage, with the passage and its covered share."""
    return decontamination.find_passages(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def document_perplexity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a trigram model of all but a seventh of them."""
    docs = _table(spark, base_dir, "documents").withColumn("held_out", _fold("doc_id", 7) == 2)
    return language_model.score(docs, language_model.train(docs.where("not held_out"), order=3))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = _table(spark, base_dir, "documents").withColumn("held_out", _fold("doc_id", 4) == 2)
    found = language_id.identify(docs, language_id.train(docs.where("not held_out")))
    return found.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def document_credentials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document, by pattern and by learned format."""
    docs = _table(spark, base_dir, "documents")
    return credentials.find_credentials(docs, credentials.learn_formats(docs))


def language_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, base_dir, "documents"))


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Ten hard negatives for each anchor and each of its five nearest rows of the same label."""
    return hard_negatives.hard_negatives(embeddings)


def _fold(column: str, folds: int) -> Column:
    return F.crc32(F.col(column).cast("long").cast("string")) % folds

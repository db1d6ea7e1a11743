"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame.

The folder holds ``documents`` (doc_id, text, lang), ``pages`` (page_id, url,
html), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text) and
``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ordertide.llm.bpe import encode_texts
from ordertide.llm.exact_duplicates import exact_duplicates
from ordertide.llm.languages import learn_languages, predict_languages
from ordertide.llm.leaks import benchmark_leaks
from ordertide.llm.lexical_search import index_documents, search
from ordertide.llm.near_duplicates import near_duplicates
from ordertide.llm.page_text import extract_main_text
from ordertide.llm.personal_data import personal_data
from ordertide.llm.quality import learn_quality, quality_score
from ordertide.llm.sharding import shuffle_into_shards
from ordertide.llm.vector_neighbours import near_duplicate_vectors
from ordertide.session import table_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def held_out() -> Column:
    """A third of the documents, by the checksum of their id, from which no model learns."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def word_tokenizer() -> str:
    """The word-based BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-copies that each document belongs to."""
    return near_duplicates(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learned from those not held out."""
    documents = table(spark, folder, "documents")
    model = learn_languages(documents.filter(~held_out()))
    return predict_languages(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    return extract_main_text(table(spark, folder, "pages"))


def token_digests(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """How many tokens each document has, with digests of its ids and of their decoded text."""
    return digest_tokens(table(spark, folder, "documents"), tokenizer_file or word_tokenizer()).drop("ids")


def digest_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Ids of each document's text, decoded again, with digests of both."""
    return encode_texts(documents, tokenizer_file, decode=True).select(
        "doc_id",
        "n_tokens",
        "ids",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "utf-8"), 256).alias("decoded_sha256"),
    )


def quality_weights(documents: DataFrame, labels: DataFrame):
    """Quality model learned from the labels of documents that are not held out."""
    return learn_quality(documents, labels.filter(~held_out()).withColumnRenamed("quality", "label"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, and whether it is rather good than bad."""
    documents = table(spark, folder, "documents")
    weights = quality_weights(documents, table(spark, folder, "labels"))
    scored = documents.select("doc_id", held_out().alias("held_out"), quality_score(documents, weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies after a random shuffle into eight shards of equal row counts."""
    dealt = shuffle_into_shards(table(spark, folder, "documents"), shards=8)
    return dealt.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of those with the same text."""
    return exact_duplicates(table(spark, folder, "documents"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark passages, and which ones."""
    return benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, IP addresses, cards and phone numbers in each document."""
    found = personal_data(table(spark, folder, "documents"))
    return found.withColumn("base_sha256", F.sha2(F.col("base_spans").cast("binary"), 256)).drop("base_spans")


def documents_like_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    documents = table(spark, folder, "documents")
    return search(documents, index_documents(documents), table(spark, folder, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """How many vectors each vector is close to, and which one stays of those that are linked."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))

"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, folder) and returns the documents it keeps,
with the columns they came with; the last returns tokens. ``folder`` holds
the tables ``labels`` and ``benchmark`` besides ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ordertide.llm.exact_duplicates import exact_duplicates
from ordertide.llm.frames import stash
from ordertide.llm.jobs import digest_tokens, quality_weights, table, word_tokenizer
from ordertide.llm.leaks import benchmark_leaks
from ordertide.llm.near_duplicates import near_duplicates
from ordertide.llm.quality import quality_score


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``dropped``; rows without doc_id stay."""
    return docs.join(stash(dropped.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model, learned from ``labels``, finds rather bad than good."""
    weights = quality_weights(docs, table(spark, folder, "labels"))
    return docs.filter(quality_score(docs, weights) >= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the largest id of those with equal text; a row that is there twice stays once."""
    groups = stash(exact_duplicates(docs), "copies")
    repeated = stash(groups.filter("kept").groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id"), "repeated")
    once = _without(docs, groups.filter("not kept").select("doc_id").union(repeated))
    if repeated.isEmpty():
        return once
    return once.union(docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-copies."""
    return _without(docs, near_duplicates(docs).filter("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a passage of ``benchmark``."""
    return _without(docs, benchmark_leaks(docs, table(spark, folder, "benchmark")))


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the text they decode to."""
    return digest_tokens(docs, word_tokenizer())


STAGES = [
    ("keep_good_texts", keep_good_texts),
    ("drop_exact_copies", drop_exact_copies),
    ("drop_near_copies", drop_near_copies),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("to_tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written and read again as the next one's input."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stash(stage(spark, docs, folder), name)
    return docs

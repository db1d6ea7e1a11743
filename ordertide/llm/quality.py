"""Text quality: logistic regression over hashed word n-grams, trained by FTRL."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ordertide.llm.frames import map_groups
from ordertide.llm.words import mix, token_hashes

DIMENSIONS = 1 << 18
SHARD_ROWS = 4000
"""Sample rows that one task trains on; the weights of several tasks are averaged."""
AGAIN = np.uint64(0x5851F42D4C957F2D)
"""Stands for a token equal to the one before it."""


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the words, symbol runs and neighbouring pairs of a text; length 1 in all."""
    tokens = token_hashes(text, symbols=True)
    if len(tokens) > 1:
        tokens[1:][tokens[1:] == tokens[:-1]] = AGAIN
    pairs = mix(tokens[:-1] * np.uint64(3) + tokens[1:])
    places, counts = np.unique(np.concatenate((tokens, pairs)) % np.uint64(DIMENSIONS), return_counts=True)
    values = 1 + np.log(counts)
    return places.astype(np.int64), values / max(1e-9, math.sqrt(values @ values))


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-35.0, min(35.0, x))))


def follow_the_leader(rows: list[tuple], epochs: int = 8, alpha: float = 10.0, beta: float = 1.0, l1: float = 0.01) -> np.ndarray:
    """Weights after FTRL-proximal updates, one row at a time; the last weight is the bias."""
    pull, square = np.zeros(DIMENSIONS + 1), np.zeros(DIMENSIONS + 1)

    def weights(at) -> np.ndarray:
        z = pull[at]
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(square[at])) / alpha))

    for _ in range(epochs):
        for places, values, label in rows:
            now = weights(places)
            gradient = (_sigmoid(now @ values) - label) * values
            step = (np.sqrt(square[places] + gradient**2) - np.sqrt(square[places])) / alpha
            pull[places] += gradient - step * now
            square[places] += gradient**2
    return weights(np.arange(DIMENSIONS + 1))


def _train(group: pa.Table) -> dict:
    group = group.sort_by([("mark", "ascending"), ("label", "ascending")])
    rows = []
    for text, label in zip(group.column("text").to_pylist(), group.column("label").to_pylist()):
        places, values = features(text or "")
        rows.append((np.append(places, DIMENSIONS), np.append(values, 0.3), label))
    weights = follow_the_leader(rows)
    used = np.flatnonzero(weights)
    return {"place": used, "weight": weights[used]}


def learn_quality(documents: DataFrame, labels: DataFrame, rows_per_label: int = 8000) -> np.ndarray:
    """Weights learned from ``labels`` (doc_id, label 0 or 1) on the texts of ``documents``.

    At most about ``rows_per_label`` rows of each label are used, picked by
    hash, so fitting costs the same at any size. Rows with a null label or
    doc_id, or without a text row, are left out.
    """
    labels = labels.select("doc_id", F.col("label").cast("int").alias("label")).filter("label in (0, 1)").dropna()
    sizes = {row.label: row["count"] for row in labels.groupBy("label").count().collect()}
    mark, picked = F.xxhash64("doc_id"), F.lit(False)
    for label, size in sizes.items():
        share = F.pmod(mark, F.lit(1_000_000)) < math.ceil(1e6 * rows_per_label / size)
        picked = picked | ((F.col("label") == label) & share)
    sample = labels.filter(picked).withColumn("mark", mark)
    # bounded by rows_per_label, so it may go to every task
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    shards = 1 + sum(min(size, rows_per_label) for size in sizes.values()) // SHARD_ROWS
    texts = texts.withColumn("shard", F.pmod(F.xxhash64("mark"), F.lit(shards)))
    parts = map_groups(texts.select("shard", "text", "label", "mark"), "shard", _train, "place long, weight double")
    mean = parts.groupBy("place").agg((F.sum("weight") / shards).alias("weight")).toPandas()
    weights = np.zeros(DIMENSIONS + 1)
    weights[mean["place"]] = mean["weight"]
    return weights


def quality_score(documents: DataFrame, weights: np.ndarray) -> Column:
    """Expression for the probability, 0 to 1, that the column ``text`` is of label 1.

    Every whole text counts; a null or empty one gets the score of no words.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def score(texts: pa.Array) -> pa.Array:
        weights, out = shared.value, []
        for text in texts.to_pylist():
            places, values = features(text or "")
            out.append(_sigmoid(weights[places] @ values + 0.3 * weights[DIMENSIONS]))
        return pa.array(out, pa.float64())

    # a filter on the score must not be pushed below it and score twice
    return F.arrow_udf(score, "double").asNondeterministic()(F.col("text").cast("string"))

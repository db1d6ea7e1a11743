"""Benchmark passages inside documents: latent semantic search, then word-by-word checks."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ordertide.llm.frames import map_texts
from ordertide.llm.words import token_hashes

BLOCK = 512
"""Benchmark items searched for at a time, and the rank of their latent space: no item loses its own direction."""
CLOSE, COVERED = 0.45, 0.3
"""Least cosine between a window and an item, and least part of the item's vector in it, for the word-by-word check."""
COPIED, PARAPHRASED, ANSWERED = 0.8, 0.6, 0.8
"""Share of an item's words found in order: enough alone, or enough if this share of the answer is there too."""


@dataclass(frozen=True)
class Item:
    item_id: int
    words: np.ndarray
    answer: np.ndarray

    @property
    def window(self) -> int:
        """Largest power of two that is no longer than the item, 8 at least."""
        return max(8, 1 << (len(self.words).bit_length() - 1))


def read_item(item_id: int, text: str) -> Item:
    """The answer of an item is its last sentence or line with at least three words, else the whole item."""
    words = token_hashes(text)
    last = next((x for x in reversed(re.split(r"[.!?\n]+", text)) if len(token_hashes(x)) >= 3), text)
    return Item(item_id, words, token_hashes(last))


def word_places(words: np.ndarray) -> dict[int, int]:
    """For each word a number whose bits say where it stands."""
    places: dict[int, int] = {}
    for i, word in enumerate(words.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    return places


def common_length(places: dict[int, int], size: int, passage: list[int]) -> int:
    """Length of the longest common subsequence of a text of ``size`` words and a passage."""
    free = whole = (1 << size) - 1
    for match in filter(None, map(places.get, passage)):
        found = free & match
        free = (free + found | free - found) & whole
    return size - free.bit_count()


def _summed(df: DataFrame, arrays, shape: tuple[int, int]) -> np.ndarray:
    """Sum of the matrices that ``arrays`` makes of each batch; one per batch reaches the driver."""
    made = map_texts(df, lambda batch: {"part": [arrays(batch).astype(np.float32).tobytes()]}, "part binary")
    return sum((np.frombuffer(row.part, np.float32).reshape(shape) for row in made.toLocalIterator()), np.zeros(shape))


def latent_space(items: DataFrame, vocabulary: np.ndarray, weights: np.ndarray, rank: int, rounds: int = 2) -> np.ndarray:
    """Right singular vectors (terms by rank) of the items' TF-IDF rows, by a distributed randomised SVD.

    The rows stay in their partitions. Random directions are sent through
    them and back, summed and made orthogonal, ``rounds`` times; a small
    eigenproblem then turns the basis.
    """

    def rows(batch: pa.RecordBatch) -> np.ndarray:
        out = np.zeros((len(batch), len(vocabulary)))
        for row, text in zip(out, batch.column("text").to_pylist()):
            words = token_hashes(text or "")
            np.add.at(row, np.searchsorted(vocabulary, words), weights[np.searchsorted(vocabulary, words)])
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    size = min(len(vocabulary), rank + 10)
    basis = np.random.default_rng(0).standard_normal((len(vocabulary), size))
    for _ in range(rounds):
        basis = np.linalg.qr(_summed(items, lambda x, q=basis: (a := rows(x)).T @ (a @ q), basis.shape))[0]
    small = _summed(items, lambda x: (a := rows(x) @ basis).T @ a, (size, size))
    return (basis @ np.linalg.eigh(small)[1][:, ::-1][:, :rank]).astype(np.float32)


def _document_counts(documents: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many of all documents each term stands, and how many documents there are."""

    def rows(batch: pa.RecordBatch) -> dict:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for text in batch.column("text").to_pylist():
            words = token_hashes(text or "")
            at = np.searchsorted(vocabulary, words)
            at[at == len(vocabulary)] = 0
            counts[np.unique(at[vocabulary[at] == words])] += 1
        counts[-1] = len(batch)
        used = np.flatnonzero(counts)
        return {"term": used, "documents": counts[used]}

    found = map_texts(documents.select("text"), rows, "term long, documents long").groupBy("term").sum("documents").toPandas()
    counts = np.zeros(len(vocabulary) + 1)
    counts[found["term"]] = found["sum(documents)"]
    return counts[:-1], int(counts[-1])


class Search:
    """Items of one block with their latent vectors, ready to be found in texts."""

    def __init__(self, items: list[Item], vocabulary: np.ndarray, weights: np.ndarray, space: np.ndarray):
        self.vocabulary, self.telling = vocabulary, weights > 0
        self.items = items = sorted(items, key=lambda item: item.window)
        self.terms = space * weights[:, None].astype(np.float32)
        terms = [np.searchsorted(vocabulary, item.words) for item in items]
        self.places = [(word_places(x), word_places(np.searchsorted(vocabulary, item.answer))) for x, item in zip(terms, items)]
        vectors = np.array([self.terms[x].sum(axis=0) for x in terms])
        self.lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
        # what one occurrence of a term adds to the product of a window and an item
        self.products = np.ascontiguousarray(self.terms @ (vectors / self.lengths[:, None]).T)
        windows = [item.window for item in items]
        self.groups = [(x, slice(windows.index(x), windows.index(x) + windows.count(x))) for x in sorted(set(windows))]

    def find(self, text: str) -> list[tuple[int, float]]:
        """(item_id, share of its words found in order) for each item that the text gives away."""
        words = token_hashes(text)
        at = np.searchsorted(self.vocabulary, words)
        at[at == len(self.vocabulary)] = 0
        places = np.flatnonzero(self.vocabulary[at] == words)
        terms = at[places]
        telling = self.telling[terms]
        near, own = places[telling], terms[telling]
        found: dict[int, float] = {}
        for start in range(0, len(near), 8192):
            # pieces overlap by more than a window
            self._find(near[start : start + 9216], own[start : start + 9216], places, terms, found)
        return sorted(found.items())

    def _find(self, near: np.ndarray, own: np.ndarray, places: np.ndarray, terms: np.ndarray, found: dict[int, float]) -> None:
        products = self.products[own]
        for window, columns in self.groups:
            half = window // 2
            edges = np.searchsorted(near, np.arange(near[0], near[-1] + half + 1, half))
            full = edges[:-1] < edges[1:]
            sums = np.zeros((len(edges), columns.stop - columns.start), np.float32)
            sums[:-1][full] = np.add.reduceat(products[:, columns], edges[:-1][full], axis=0)
            sums[:-1] += sums[1:]
            for row, column in zip(*np.nonzero(sums >= COVERED * self.lengths[columns])):
                inside = self.terms[own[edges[row] : edges[min(row + 2, len(edges) - 1)]]].sum(axis=0)
                if sums[row, column] < CLOSE * np.linalg.norm(inside):
                    continue
                index = columns.start + int(column)
                item = self.items[index]
                if found.get(item.item_id, 0) < 1:
                    middle, reach = near[0] + (row + 1) * half, len(item.words) * 5 // 4
                    first, last = np.searchsorted(places, (middle - reach, middle + reach))
                    share = self._share(index, terms[first:last].tolist())
                    if share:
                        found[item.item_id] = max(share, found.get(item.item_id, 0))

    def _share(self, index: int, passage: list[int]) -> float:
        """Share of an item's words in a passage, in order, or 0 if that gives nothing away."""
        item, (places, answer) = self.items[index], self.places[index]
        share = common_length(places, len(item.words), passage) / len(item.words)
        if share >= (COPIED if len(item.words) >= 8 else 1):
            return share
        answered = share >= PARAPHRASED and common_length(answer, len(item.answer), passage) >= ANSWERED * len(item.answer)
        return share if answered and len(item.words) >= 8 else 0.0


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, share): the benchmark items that each whole document contains.

    A document gives an item away if it holds most of its words in order, or
    fewer together with its answer. Case and punctuation do not matter. Items
    of under eight words must be there in full; items without words or id are
    left out, as are null texts. A repeated document or item gives each pair
    once. Other columns are ignored.

    The benchmark is the query set: it is taken in blocks of 512 items, each
    of which goes to all tasks and meets every document. Term weights come
    from all documents.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    queries = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    queries = queries.dropna().distinct()
    blocks = math.ceil(queries.count() / (BLOCK - 4 * math.isqrt(BLOCK)))
    found = []
    for block in range(blocks):
        part = queries.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = [item for row in part.collect() if len((item := read_item(*row)).words)]
        if items:
            found.append(_leaks_of_block(docs, part, items))
    empty = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, share double")
    return reduce(DataFrame.union, found, empty).groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def telling_weights(items: list[Item], vocabulary: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``weights``, but 0 for terms that no item needs: each keeps its rarest terms up to 9/10 of its squared length."""
    needed = np.zeros(len(vocabulary), bool)
    for item in items:
        terms, counts = np.unique(np.searchsorted(vocabulary, item.words), return_counts=True)
        order = np.argsort(-weights[terms], kind="stable")
        parts = (counts[order] * weights[terms[order]]) ** 2
        needed[terms[order][np.cumsum(parts) - parts < 0.9 * parts.sum()]] = True
    return np.where(needed, weights, 0.0)


def _leaks_of_block(docs: DataFrame, part: DataFrame, items: list[Item]) -> DataFrame:
    vocabulary = np.unique(np.concatenate([item.words for item in items]))
    counts, documents = _document_counts(docs, vocabulary)
    weights = telling_weights(items, vocabulary, np.log((documents + 1) / (counts + 0.5)).clip(0.01))
    space = latent_space(part, vocabulary, weights, min(BLOCK, len(items)))
    shared = docs.sparkSession.sparkContext.broadcast(Search(items, vocabulary, weights, space))

    def rows(batch: pa.RecordBatch) -> dict:
        found = [
            (doc_id, *hit)
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
            for hit in shared.value.find(text or "")
        ]
        return {name: [x[k] for x in found] for k, name in enumerate(("doc_id", "item_id", "share"))}

    return map_texts(docs, rows, "doc_id long, item_id long, share double")

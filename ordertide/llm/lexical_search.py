"""Ranked search for words over bit-sliced Bloom signatures.

The index holds a Bloom signature of each document, stored across documents:
a slice is one bit position of about a hundred signatures. The slices of a
word overestimate which documents hold it and how often, so their weighted
sums bound every document's score from above. Only documents whose bound
reaches the best scores known are read and scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ordertide.llm.frames import stash
from ordertide.llm.words import mix, span_hashes

BLOCK_DOCS, BITS, HASHES = 128, 24, 8
"""Documents in a block of slices; bits and hashes for each entry of a signature (one false hit in 20,000, as a rare word weighs much)."""
LEVELS = np.array(sorted({x << k for k in range(40) for x in range(8, 16)} | set(range(1, 8))), np.int64)
"""A word that occurs n times has an entry for each of these counts up to n."""

_FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).translate(
    bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
)
"""By byte of UTF-8: letters, digits and all beyond ASCII stay, A-Z in lower case; the rest are gaps."""

INDEX = (
    "doc_ids array<long>, lengths array<long>, width int, slices binary, "
    "words array<long>, word_docs array<long>, texts long, length long"
)


def word_counts(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hashes, counts) of the words of each text in UTF-8, by ascending hash."""
    first = 0
    while first < len(texts):
        # many short texts are cut into words together
        last, size = first, 0
        while last < len(texts) and (last == first or size < 1 << 16):
            size += len(texts[last] or b"") + 1
            last += 1
        part = [(text or b"").translate(_FOLD) for text in texts[first:last]]
        codes = np.frombuffer(b" ".join([b"", *part, b""]), np.uint8)
        edges = np.flatnonzero(np.diff(codes != 32)) + 1
        hashes = span_hashes(codes, edges[::2], edges[1::2])
        ends = np.searchsorted(edges[::2], 1 + np.cumsum([len(text) + 1 for text in part]))
        for start, end in zip([0, *ends], ends):
            yield np.unique(hashes[start:end], return_counts=True)
        first = last


def _places(words: np.ndarray, level: np.ndarray | int, width: int) -> np.ndarray:
    """Bit positions (one row for each hash function) of the entry of a word at a level."""
    entry = mix(words + np.uint64(0x9E3779B97F4A7C15) * np.asarray(level, np.uint64))
    low, high = np.uint64(0xFFFFFFFF), entry >> np.uint64(32) | np.uint64(1)
    return np.stack([((entry + np.uint64(k) * high & low) * np.uint64(width) >> np.uint64(32)).view(np.int64) for k in range(HASHES)])


def _slices(counts: list[tuple[np.ndarray, np.ndarray]], width: int) -> bytes:
    bits = np.zeros((width, len(counts)), bool)
    for column, (words, times) in enumerate(counts):
        levels = np.searchsorted(LEVELS, times, "right")
        first = np.cumsum(levels) - levels
        level = np.arange(levels.sum()) - np.repeat(first, levels)
        bits[_places(np.repeat(words, levels), level, width).ravel(), column] = True
    return np.packbits(bits, axis=1).tobytes()


def _parts(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows, a few at a time, so that a task holds little beside its batch."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def _index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [(name, pa.list_(pa.int64())) for name in ("doc_ids", "lengths")]
        + [("width", pa.int32()), ("slices", pa.binary())]
        + [(name, pa.list_(pa.int64())) for name in ("words", "word_docs")]
        + [("texts", pa.int64()), ("length", pa.int64())]
    )
    for batch in _parts(batches, 2000):
        ids, counts = batch.column("doc_id").to_pylist(), list(word_counts(batch.column("text").to_pylist()))
        sizes = [int(np.searchsorted(LEVELS, times, "right").sum()) for _, times in counts]
        rows, block = [], []
        # documents of like length share a block, so that short ones need no long signature
        for doc in sorted((doc for doc in range(len(ids)) if sizes[doc]), key=sizes.__getitem__):
            if block and (len(block) == BLOCK_DOCS or sizes[doc] > 2 * sizes[block[0]]):
                rows.append(block)
                block = []
            block.append(doc)
        for block in [*rows, block] if block else rows:
            width = max(64, BITS * sizes[block[-1]])
            row = {
                "doc_ids": [[ids[doc] for doc in block]],
                "lengths": [[int(counts[doc][1].sum()) for doc in block]],
                "width": [width],
                "slices": [_slices([counts[doc] for doc in block], width)],
            }
            yield pa.RecordBatch.from_pydict(row | {name: [None] for name in schema.names[4:]}, schema=schema)
        words, docs = np.unique(np.concatenate([np.empty(0, np.uint64), *(x for x, _ in counts)]), return_counts=True)
        totals = {
            "words": [words.view(np.int64)],
            "word_docs": [docs],
            "texts": [sum(size > 0 for size in sizes)],
            "length": [sum(int(times.sum()) for _, times in counts)],
        }
        yield pa.RecordBatch.from_pydict({name: [None] for name in schema.names[:4]} | totals, schema=schema)


class Items(NamedTuple):
    """Search items by number: distinct words with weights, and which item (owner) picked which word."""

    words: np.ndarray
    weights: np.ndarray
    picked: np.ndarray
    owners: np.ndarray
    count: int
    texts: int
    length: int

    def _parts(self, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a word of weight 1 adds when it occurs so many times in documents of these lengths."""
        return 10**9 * times // (1000 * times + 8 * (10 + 90 * lengths * self.texts // self.length))

    def _sums(self, words: np.ndarray, parts: np.ndarray) -> np.ndarray:
        """Sum for each item (rows) the parts of those of its words that are among ``words``."""
        row = np.full(len(self.words), -1)
        row[words] = np.arange(len(words))
        used = np.flatnonzero(row[self.picked] >= 0)
        sums = np.zeros((self.count, parts.shape[1]), np.int64)
        if len(used):
            owner = self.owners[used]
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sums[owner[starts]] = np.add.reduceat(parts[row[self.picked[used]]], starts, axis=0)
        return sums

    def scores(self, words: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Score of a text with these words for each item."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        found = np.flatnonzero(self.words[at] == words)
        parts = self.weights[at[found]] * self._parts(times[found], times.sum())
        return self._sums(at[found], parts[:, None])[:, 0]

    def bounds(self, lengths: np.ndarray, width: int, slices: bytes) -> np.ndarray:
        """For each item (rows) and document of a block (columns) a score that it cannot exceed."""
        rows = np.frombuffer(slices, np.uint8).reshape(width, -1)
        alive = np.arange(len(self.words))
        held = np.bitwise_and.reduce(rows[_places(self.words, 0, width)], axis=0)
        some, depth = held.any(axis=1), 0
        present = alive = alive[some]
        level = np.zeros((len(self.words), len(lengths)), np.uint16)
        while len(alive):
            held, depth = held[some], depth + 1
            level[alive] += np.unpackbits(held, axis=1, count=len(lengths))
            held &= np.bitwise_and.reduce(rows[_places(self.words[alive], depth, width)], axis=0)
            some = held.any(axis=1)
            alive = alive[some]
        # a word seen up to some level occurs less often than the next level says
        most = np.minimum(np.append(0, LEVELS[1:] - 1)[: depth + 1, None], lengths)
        parts = self._parts(most, lengths)[level[present], np.arange(len(lengths))]
        return self._sums(present, self.weights[present, None] * parts)


def index_documents(documents: DataFrame) -> DataFrame:
    """Bloom signatures of all documents (doc_id, text), in slices, with the counts that weights need."""
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), _utf8("text").alias("text"))
    return stash(docs.mapInArrow(_index, INDEX), "signatures")


def _utf8(column: str) -> Column:
    return F.col(column).cast("string").cast("binary")


def _load(index: DataFrame, texts: list[bytes | None]) -> Items:
    """Words of the items with their weights."""
    spark = index.sparkSession
    own = [words for words, _ in word_counts(texts)]
    words, picked = np.unique(np.concatenate([np.empty(0, np.uint64), *own]), return_inverse=True)
    total = index.agg(F.sum("texts"), F.sum("length")).first()
    wanted = spark.createDataFrame([(x,) for x in words.view(np.int64).tolist()], "word long")
    held = index.select(F.explode(F.arrays_zip("words", "word_docs")).alias("x")).select(F.col("x.words").alias("word"), "x.word_docs")
    counts = dict(held.join(F.broadcast(wanted), "word").groupBy("word").agg(F.sum("word_docs")).collect())
    weights = [
        math.floor(1000 * math.log((2 * total[0] + 2) / (2 * counts.get(word, 0) + 1))) if total[0] else 0
        for word in words.view(np.int64).tolist()
    ]
    owners = np.repeat(np.arange(len(own)), np.array([len(x) for x in own], int))
    return Items(words, np.array(weights, np.int64), picked, owners, len(own), total[0] or 0, max(total[1] or 0, 1))


def _highest_bounds(items: Items, best: int):
    """The documents of a task with the highest bounds for each item."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = np.zeros((items.count, 0), np.int64)
        ids = bounds
        for batch in _parts(batches, 1):
            for row in batch.to_pylist():
                new = items.bounds(np.array(row["lengths"]), row["width"], row["slices"])
                bounds = np.concatenate([bounds, new], axis=1)
                ids = np.concatenate([ids, np.broadcast_to(np.array(row["doc_ids"]), new.shape)], axis=1)
                top = np.argsort(-bounds, axis=1, kind="stable")[:, :best]
                bounds, ids = np.take_along_axis(bounds, top, 1), np.take_along_axis(ids, top, 1)
        item, place = np.nonzero(bounds)
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids[item, place]), pa.array(bounds[item, place])], ["item", "doc_id", "bound"])

    return run


def _reaching(items: Items, least: np.ndarray):
    """Each document whose bound reaches what an item's results need, with those items."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches, 1):
            for row in batch.to_pylist():
                reach = items.bounds(np.array(row["lengths"]), row["width"], row["slices"]) >= least[:, None]
                docs = np.flatnonzero(reach.any(axis=0))
                found = [np.flatnonzero(reach[:, doc]) for doc in docs]
                ids = pa.array(np.array(row["doc_ids"])[docs], pa.int64())
                yield pa.RecordBatch.from_arrays([ids, pa.array(found, pa.list_(pa.int64()))], ["doc_id", "items"])

    return run


def _exact(items: Items):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches, 500):
            ids, texts, items_of = (batch.column(name).to_pylist() for name in ("doc_id", "text", "items"))
            for doc_id, counts, wanted in zip(ids, word_counts(texts), items_of):
                scores = items.scores(*counts)[wanted]
                good = np.flatnonzero(scores > 0)
                columns = [pa.array(np.array(wanted)[good], pa.int64()), pa.array([doc_id] * len(good), pa.int64()), pa.array(scores[good], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    return run


def _best(scored: DataFrame, score: str, best: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc(score), "doc_id")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)


def search(documents: DataFrame, index: DataFrame, items: DataFrame, best: int = 10, items_at_once: int = 500) -> DataFrame:
    """The ``best`` documents for each item: (item_id, rank, doc_id, score).

    ``index`` comes from :func:`index_documents` over the same ``documents``
    (doc_id, text); ``items`` are (item_id, text). Words are runs of letters,
    digits and signs beyond ASCII; only A-Z lose their case. A score sums the
    weights of the item's distinct words, rare words weighing more, each
    damped by its count and the document's length. Equal scores go by
    ascending doc_id. Only scores above 0 count, so an item may have fewer
    results, and one without words has none.

    1. The bounds of all signatures name promising documents; the scores of
       these set what a result must reach.
    2. Every document whose bound reaches that is read and scored.

    Items are searched ``items_at_once`` at a time; each time reads the
    signatures twice, and of the documents those not excluded. Null texts have no words.
    Rows with one item_id make one item with the words of all, also if the id
    is null. Documents that share an id are ranked each on its own. Other columns are ignored.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), _utf8("text").alias("text"))
    texts = F.concat_ws(" ", F.sort_array(F.collect_set(F.col("text").cast("string"))))
    merged = items.groupBy("item_id").agg(texts.cast("binary").alias("text"))
    parts = max(1, -(-merged.count() // items_at_once))
    merged = stash(merged.withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(parts))), "items")
    kind = items.schema["item_id"].dataType.simpleString()
    results = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    slices = index.select("doc_ids", "lengths", "width", "slices").filter("slices is not null")
    for part in range(parts):
        wanted = merged.filter(F.col("part") == part).collect()
        loaded = _load(index, [x.text for x in wanted])
        if not len(loaded.words):
            continue

        def score(candidates: DataFrame, name: str) -> DataFrame:
            met = docs.join(candidates.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id")))
            scored = met.select("doc_id", "text", "items").mapInArrow(_exact(loaded), "item long, doc_id long, score long")
            return stash(_best(scored, "score", best), name)

        promising = _best(slices.mapInArrow(_highest_bounds(loaded, best), "item long, doc_id long, bound long"), "bound", 3 * best)
        known = score(promising.groupBy("doc_id").agg(F.collect_set("item").alias("items")), "promising")
        least = np.ones(len(wanted), np.int64)
        for item, reached in known.filter(F.col("rank") == best).select("item", "score").collect():
            least[item] = reached
        reaching = stash(slices.mapInArrow(_reaching(loaded, least), "doc_id long, items array<long>"), "reaching")
        names = spark.createDataFrame([(k, x.item_id) for k, x in enumerate(wanted)], f"item long, item_id {kind}")
        results = results.union(score(reaching, "found").join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return results

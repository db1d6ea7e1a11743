"""Near-duplicate documents by MinHash, banding and exact verification."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ordertide.llm.frames import connected_components, deal_pairs_of_blocks, linked, map_groups, map_texts, stash
from ordertide.llm.words import mix, shingle_hashes, token_hashes

REGISTERS, BAND_ROWS = 120, 5
"""24 bands of 5: texts at similarity 0.8 share a band with probability 0.9999."""
LARGE_GROUP = 4096
"""Groups with more rows are compared block by block, in several tasks."""


def probability_minhash(elements: np.ndarray, weights: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """For each register the element whose weighted Poisson process reaches it first.

    An element with weight w sends arrivals at rate w to random registers. It
    stops as soon as its next arrival is later than the latest first arrival,
    so large sets cost little more than one draw per element. The share of
    equal registers of two texts estimates their probability Jaccard.
    """
    first, winner = np.full(registers, np.inf), np.zeros(registers, np.uint64)
    clock, drawn = np.zeros(len(elements)), 0
    while len(elements):
        depth = 1 + 1024 // len(elements)
        steps = np.arange(drawn + 1, drawn + depth + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)
        draws = mix(elements[:, None] + steps)
        gaps = -np.log(((draws >> np.uint64(11)) + 0.5) * 2.0**-53) / weights[:, None]
        times = clock[:, None] + np.cumsum(gaps, axis=1)
        slots = (mix(draws) % np.uint64(registers)).astype(np.int64)
        soon = times < first.max()
        at, slot = times[soon], slots[soon]
        np.minimum.at(first, slot, at)
        wins = first[slot] == at
        winner[slot[wins]] = np.broadcast_to(elements[:, None], times.shape)[soon][wins]
        clock, drawn = times[:, -1], drawn + depth
        going = clock < first.max()
        elements, weights, clock = elements[going], weights[going], clock[going]
    return winner


def _sketches(shingle_words: int):
    def rows(batch: pa.RecordBatch) -> dict:
        keys, bands, marks = [], [], []
        for text in batch.column("text").to_pylist():
            elements = np.unique(_elements(text, shingle_words))
            # equal weights: the registers then estimate the similarity of sets, by which texts are linked
            winners = probability_minhash(elements, np.ones(len(elements)))
            by_band = winners.reshape(-1, BAND_ROWS)
            value = np.arange(len(by_band), dtype=np.uint64)
            for k in range(BAND_ROWS):
                value = mix(value + by_band[:, k])
            spread = mix(elements)
            keys.append(spread.sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(spread).tobytes())
            bands.append(value.view(np.int64))
            marks.append((winners & np.uint64(0xFF)).astype(np.uint8).tobytes())
        return {"doc_id": batch.column("doc_id"), "set_key": keys, "bands": bands, "marks": marks}

    return rows


def _elements(text: str | None, shingle_words: int) -> np.ndarray:
    """Shingles of ``text`` in order; without words, one made of its symbols."""
    shingles = shingle_hashes(token_hashes(text or ""), shingle_words)
    if len(shingles):
        return shingles
    symbols = "".join((text or "").split()).encode("utf-8", "replace")
    return np.frombuffer(hashlib.blake2b(symbols, digest_size=8).digest(), np.uint64)


def _alike_marks(least: float):
    def rows(group: pa.Table) -> dict:
        ids = group.column("doc_id").to_numpy()
        marks = np.frombuffer(b"".join(group.column("marks").to_pylist()), np.uint8).reshape(len(ids), -1)
        root = linked(len(ids), lambda i, rest: (marks[rest] == marks[i]).mean(axis=1) >= least)
        member = root != np.arange(len(ids))
        return {"src": ids[member], "dst": ids[root[member]]}

    return rows


def _alike_sets(shingle_words: int, threshold: float):
    def rows(group: pa.Table) -> dict:
        ids = group.column("doc_id").to_numpy()
        sets = [np.unique(_elements(text, shingle_words)) for text in group.column("text").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        ends = np.cumsum(sizes)
        starts = ends - sizes
        names, codes = np.unique(np.concatenate(sets), return_inverse=True)

        def similar(i: int, rest: np.ndarray) -> np.ndarray:
            mark = np.zeros(len(names), np.int64)
            mark[codes[starts[i] : ends[i]]] = 1
            shared = np.add.reduceat(mark[codes], starts)[rest]
            return shared >= threshold * (sizes[i] + sizes[rest] - shared) - 1e-9

        root = linked(len(ids), similar)
        member = root != np.arange(len(ids))
        return {"src": ids[member], "dst": ids[root[member]]}

    return rows


def near_duplicates(documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """Class of near-copies of each document: (doc_id, class_id, kept).

    Two texts are linked when the Jaccard similarity of their sets of
    ``shingle_words`` words is at least ``threshold``; a class is all that
    links connect, named by its smallest doc_id, which is the one kept.

    1. Texts with equal sets collapse into one before any comparison.
    2. Texts that share a band meet; those whose registers differ too much
       to reach the threshold part again. What remains forms families.
    3. Inside each family the full sets decide. No pairs are written out:
       each member names one link towards its component.

    A null text counts as empty. Texts without words are alike only if their
    symbols are the same. A repeated row joins its twin's class; of rows with
    null doc_id the class has the smallest id known, or null. Other columns
    are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stash(
        map_texts(docs, _sketches(shingle_words), "doc_id long, set_key binary, bands array<long>, marks binary"),
        "sketches",
    )
    single = sketches.filter("doc_id is not null").groupBy("set_key")
    texts = stash(single.agg(F.min(F.struct("doc_id", "bands", "marks")).alias("x")).select("set_key", "x.*"), "texts")

    in_bands = texts.select("doc_id", F.explode("bands").alias("bucket"))
    shared = in_bands.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    members = in_bands.join(shared, "bucket").join(texts.select("doc_id", "marks"), "doc_id")
    members = deal_pairs_of_blocks(members, "bucket", "size", 16 * LARGE_GROUP, "doc_id")
    slack = 4 * (threshold * (1 - threshold) / REGISTERS) ** 0.5
    maybe = map_groups(members.select("bucket", "doc_id", "marks"), "bucket", _alike_marks(threshold - slack), "src long, dst long")

    families = connected_components(maybe)
    sizes = families.groupBy("component").agg(F.count("*").alias("size"))
    met = families.join(sizes, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("family"), "size")
    # always a merge join: the texts are then moved once at any size of the families
    met = deal_pairs_of_blocks(docs.join(met.hint("merge"), "doc_id"), "family", "size", LARGE_GROUP, "doc_id")
    links = map_groups(met.select("family", "doc_id", "text"), "family", _alike_sets(shingle_words, threshold), "src long, dst long")

    classes = connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("class_id"))
    named = texts.select("set_key", "doc_id").join(classes, "doc_id", "left").select(
        "set_key", F.coalesce("class_id", "doc_id").alias("class_id")
    )
    return sketches.select("doc_id", "set_key").join(named, "set_key", "left").select(
        "doc_id", "class_id", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(False)).alias("kept")
    )

"""Exact duplicate texts through a cuckoo-filter index of live digests."""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ordertide.llm.frames import map_texts, stash


class CuckooIndex:
    """Digests that can be added and removed, each with a value.

    A 16-bit tag of each digest sits in one of two buckets of four slots; the
    digest itself lies in the same slot of the stored keys. A lookup compares
    tags and reads a stored key only on a hit, which the whole digest then
    confirms. When no slot can be freed the index doubles, refilled from the
    stored keys.
    """

    SLOTS, KICKS = 4, 100

    def __init__(self, buckets: int = 256):
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self._mask = buckets - 1
        self._tags = array("H", bytes(2 * buckets * self.SLOTS))
        self._stored: list[tuple | None] = [None] * (buckets * self.SLOTS)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        tag = int.from_bytes(digest[-2:], "big") or 1
        home = int.from_bytes(digest[-10:-2], "big") & self._mask
        return tag, home, self._other(home, tag)

    def _other(self, bucket: int, tag: int) -> int:
        return bucket ^ (tag * 0x5BD1E995 & self._mask)

    def _slot(self, digest: bytes) -> int:
        tag, *homes = self._places(digest)
        for home in homes:
            for slot in range(home * self.SLOTS, (home + 1) * self.SLOTS):
                if self._tags[slot] == tag and self._stored[slot][0] == digest:
                    return slot
        return -1

    def get(self, digest: bytes):
        slot = self._slot(digest)
        return None if slot < 0 else self._stored[slot][1]

    def remove(self, digest: bytes) -> bool:
        slot = self._slot(digest)
        if slot >= 0:
            self._tags[slot], self._stored[slot] = 0, None
        return slot >= 0

    def add(self, digest: bytes, value) -> None:
        """Store ``value`` under a digest that is not in the index."""
        entry = (digest, value)
        tag, home, other = self._places(digest)
        for kick in range(self.KICKS):
            for bucket in (home, other):
                for slot in range(bucket * self.SLOTS, (bucket + 1) * self.SLOTS):
                    if not self._tags[slot]:
                        self._tags[slot], self._stored[slot] = tag, entry
                        return
            slot = other * self.SLOTS + kick % self.SLOTS
            entry, self._stored[slot] = self._stored[slot], entry
            tag, self._tags[slot] = self._tags[slot], tag
            home, other = other, self._other(other, tag)
        entries = [entry, *self.items()]
        self._clear(2 * (self._mask + 1))
        for digest, value in entries:
            self.add(digest, value)

    def items(self) -> Iterator[tuple]:
        return (entry for entry in self._stored if entry)


def _digests(batch: pa.RecordBatch) -> dict:
    # bytes.lower() changes A-Z only
    texts = ((text or "").encode("utf-8", "replace").lower() for text in batch.column("text").to_pylist())
    return {"doc_id": batch.column("doc_id"), "digest": [hashlib.sha256(text).digest() for text in texts]}


def _live(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The document that stays for each digest, and how many rows it speaks for."""
    index = CuckooIndex()
    for batch in batches:
        for digest, doc_id, rows in zip(*(batch.column(name).to_pylist() for name in ("digest", "keep_id", "group_size"))):
            live = index.get(digest)
            if live is not None:
                index.remove(digest)
                known = [x for x in (doc_id, live[0]) if x is not None]
                doc_id, rows = max(known, default=None), rows + live[1]
            index.add(digest, (doc_id, rows))
    entries = list(index.items())
    for start in range(0, len(entries), 10_000):
        part = entries[start : start + 10_000]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([digest for digest, _ in part], pa.binary()),
                pa.array([live[0] for _, live in part], pa.int64()),
                pa.array([live[1] for _, live in part], pa.int64()),
            ],
            ["digest", "keep_id", "group_size"],
        )


def _combined(batch: pa.RecordBatch) -> dict:
    """One row for each digest of a batch, so that a text with many copies is shuffled rarely."""
    found: dict[bytes, list] = {}
    for digest, doc_id in zip(batch.column("digest").to_pylist(), batch.column("doc_id").to_pylist()):
        entry = found.setdefault(digest, [doc_id, 0])
        entry[1] += 1
        if doc_id is not None and (entry[0] is None or doc_id > entry[0]):
            entry[0] = doc_id
    return {"digest": list(found), "keep_id": [x[0] for x in found.values()], "group_size": [x[1] for x in found.values()]}


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Which document stays of those with equal text: one row per input row.

    Texts are equal when identical after lower-casing A-Z; a null text counts
    as empty. The largest doc_id of a group stays: (doc_id, keep_id,
    group_size, kept, text_sha256). Rows repeated with one doc_id count
    towards group_size and are all marked kept or all dropped. A row without
    doc_id cannot be named, so it is kept unless a named row has its text.
    Other columns are ignored.

    Each task indexes its own range of digests in a :class:`CuckooIndex`; a
    newer copy replaces the live one there. Copies inside a batch are merged
    before the shuffle.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    digests = stash(map_texts(docs, _digests, "doc_id long, digest binary"), "digests")
    live = map_texts(digests, _combined, "digest binary, keep_id long, group_size long").repartition("digest")
    live = live.mapInArrow(_live, "digest binary, keep_id long, group_size long")
    return digests.join(live, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )

"""Byte-pair encoding and decoding with the vocabulary and merges of a tokenizer file."""

from __future__ import annotations

import functools
import heapq
import json
import re
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from ordertide.llm.frames import map_texts

SHORT = 256
"""Longest word, in symbols, that is merged by scanning its ranks."""
MEMORY = 200_000
"""Words whose ids a worker remembers before it starts afresh."""
MARKS = ".,;:!?$%&*#"
NONE = 1 << 60
BYTE_SYMBOLS = {
    byte: 256 + place
    for place, byte in enumerate(x for x in range(256) if x < 33 or 126 < x < 161 or x == 173)
}
"""Byte-level vocabularies write these bytes as the characters from 256 on, others as themselves."""


class WordCoder:
    """Ids of the words of a text under one tokenizer file.

    The file's normalizer and splitting rules turn text into words. Merging
    is done here: a word keeps the boundaries of its parts and the merge rank
    of every adjacent pair; the lowest rank goes first, leftmost on a tie.
    """

    def __init__(self, file_text: str):
        spec = json.loads(file_text)
        model = spec["model"]
        rules = Tokenizer.from_str(file_text)
        self._normalize, self._split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self._ids: dict[str, int] = model["vocab"]
        self._end = model["end_of_word_suffix"] or ""
        ids = self._ids
        self._ranks = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(model["merges"])}
        self._merged = [ids[a + b] for a, b in model["merges"]]
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._special = special
        self._marks = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self._tokens = {i: token for token, i in (self._ids | special).items()}
        self._known: dict[str, bytes] = {}

    def parts(self, symbols: str) -> list[int]:
        """Ids of the merged parts of one word."""
        ids = self._ids
        parts = [ids[symbol] for symbol in symbols[:-1]]
        parts.append(ids[symbols[-1] + self._end])
        if len(parts) > SHORT:
            return self._parts_of_long(parts)
        rank = self._ranks.get
        ranks = [rank(a << 32 | b, NONE) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < NONE:
            i = ranks.index(least)
            parts[i] = now = self._merged[least]
            del parts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank(now << 32 | parts[i + 1], NONE)
            if i:
                ranks[i - 1] = rank(parts[i - 1] << 32 | now, NONE)
        return parts

    def _parts_of_long(self, parts: list[int]) -> list[int]:
        """The same merges in the same order from a heap, for words where scanning would be quadratic."""
        count = len(parts)
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(a: int) -> None:
            if a >= 0 and (b := after[a]) < count:
                rank = self._ranks.get(parts[a] << 32 | parts[b], NONE)
                if rank < NONE:
                    heapq.heappush(heap, (rank, a, parts[a], parts[b]))

        for a in range(count):
            offer(a)
        while heap:
            rank, a, left, right = heapq.heappop(heap)
            b = after[a]
            if parts[a] != left or b >= count or parts[b] != right:
                continue
            parts[a], parts[b] = self._merged[rank], -1
            after[a] = after[b]
            if after[b] < count:
                before[after[b]] = a
            offer(before[a])
            offer(a)
        return [part for part in parts if part >= 0]

    def _words(self, text: str) -> list[str]:
        """The words of a piece without blanks, each byte written as one symbol."""
        low = text.lower()
        if text.isalpha() and low.isalpha() and "Σ" not in text and unicodedata.is_normalized("NFC", text):
            return [low if low.isascii() else low.encode().decode("latin-1").translate(BYTE_SYMBOLS)]
        return [word for word, _ in self._split(self._normalize(text))]

    def _encode_run(self, run: str) -> bytes:
        """Ids of text without blanks, as little-endian 32-bit integers."""
        ids: list[int] = []
        for piece in self._marks.split(run) if self._marks else [run]:
            if piece in self._special:
                ids.append(self._special[piece])
            elif piece:
                for word in self._words(piece):
                    ids += self.parts(word)
        return np.array(ids, "<u4").tobytes()

    def _encode_known(self, run: str) -> bytes:
        ids = self._known.get(run)
        if ids is None:
            ids = self._encode_run(run)
            if len(self._known) >= MEMORY:
                self._known.clear()
            if len(run) <= SHORT:
                self._known[run] = ids
        return ids

    def encode(self, text: str) -> bytes:
        known = self._known
        out = []
        if "<|" not in text and "Σ" not in text and "İ" not in text and unicodedata.is_normalized("NFC", text):
            low = text.lower()
            # some letters join the mark after them in lower case only; the file's rules compose before they lower
            if unicodedata.is_normalized("NFC", low):
                text = low  # words that differ in case only are then remembered once
        for run in text.replace("\n", " ").split(" "):
            ids = known.get(run)
            if ids is None:
                # a word never reaches into the marks after it, so both are remembered apart;
                # not so if the rules turn its last letter into a letter and an accent
                word = run.rstrip(MARKS)
                if word and word != run and word[-1].lower().isalpha() and unicodedata.is_normalized("NFC", word[-1]):
                    ids = self._encode_known(word) + self._encode_known(run[len(word) :])
                else:
                    ids = self._encode_known(run)
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=2)
def _coder(file_text: str) -> WordCoder:
    return WordCoder(file_text)


def encode_texts(documents: DataFrame, tokenizer_file: str, decode: bool = False) -> DataFrame:
    """(doc_id, n_tokens, ids): the token ids of each whole text, without special tokens added.

    ``decode`` adds ``decoded``, the text that the ids give again, in the same pass.

    ``ids`` are little-endian unsigned 32-bit integers, the layout of token
    files. The file is a BPE tokenizer in the tokenizers library's JSON form;
    the ids are those that library gives. A null or empty text has no ids.
    Repeated rows stay; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        file_text = file.read()

    def rows(batch: pa.RecordBatch) -> dict:
        coder = _coder(file_text)
        ids = [coder.encode(text or "") for text in batch.column("text").to_pylist()]
        out = {"doc_id": batch.column("doc_id"), "n_tokens": [len(x) // 4 for x in ids], "ids": ids}
        return out | {"decoded": [coder.decode(x) for x in ids]} if decode else out

    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_texts(docs, rows, "doc_id long, n_tokens long, ids binary" + ", decoded string" * decode)


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded``, the text that the tokenizer file gives for ``ids``, to the rows of :func:`encode_texts`."""
    with open(tokenizer_file, encoding="utf-8") as file:
        file_text = file.read()

    def rows(batch: pa.RecordBatch) -> dict:
        coder = _coder(file_text)
        same = {name: batch.column(name) for name in ("doc_id", "n_tokens", "ids")}
        return same | {"decoded": [coder.decode(ids) for ids in batch.column("ids").to_pylist()]}

    return map_texts(encoded.select("doc_id", "n_tokens", "ids"), rows, "doc_id long, n_tokens long, ids binary, decoded string")

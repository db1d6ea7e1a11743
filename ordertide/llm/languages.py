"""Which language a text is in, from known words first and letter groups for the rest."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ordertide.llm.frames import map_texts

WORD = re.compile(r"[^\W\d_]+")
LONGEST_GROUP = 5


def _letters(word: str) -> list[str]:
    """Runs of letters in a word, which may also hold signs such as ½ or ²."""
    return [word] if word.isalpha() else "".join(c if c.isalpha() else " " for c in word).split()


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies of words and letter groups, a row each and a column per language."""

    languages: list[str]
    words: dict[str, int]
    groups: dict[str, int]
    table: np.ndarray

    def predict(self, text: str) -> tuple[str, float]:
        """Known words count by their own frequency, others by the longest letter groups that are known."""
        words = Counter(word for found in WORD.findall(text.lower()) for word in _letters(found))
        if not words or not self.languages:
            return "und", 0.0
        rows, weights = [], []
        for word, count in words.items():
            row = self.words.get(word)
            if row is not None:
                rows.append(row)
                weights.append(count)
                continue
            marked = f"^{word}$"
            for size in range(min(LONGEST_GROUP, len(marked)), 0, -1):
                found = [x for i in range(len(marked) - size + 1) if (x := self.groups.get(marked[i : i + size])) is not None]
                if found:
                    rows += found
                    weights += [count / len(found)] * len(found)
                    break
        total = np.array(weights, float) @ self.table[np.array(rows, np.int64)]
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def _log_frequencies(counts: dict[str, Counter], languages: list[str]) -> tuple[dict[str, int], np.ndarray]:
    names = {name: row for row, name in enumerate(sorted(set().union(*counts.values())))}
    table = np.full((len(names), len(languages)), 0.5)
    for column, lang in enumerate(languages):
        if counts[lang]:
            table[[names[x] for x in counts[lang]], column] += list(counts[lang].values())
    return names, np.log(table / table.sum(axis=0))


def learn_languages(documents: DataFrame, texts_per_language: int = 2000, words_kept: int = 50_000) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``; rows with a null in either are left out.

    The model is fitted on about ``texts_per_language`` whole texts of each
    language, picked by the hash of the text, and keeps the ``words_kept``
    most frequent words of each, so its size does not grow with the table.
    """
    rows = documents.select("lang", "text").dropna()
    sizes = {row.lang: row["count"] for row in rows.groupBy("lang").count().collect()}
    share = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    picked = F.lit(False)
    for lang, size in sizes.items():
        picked = picked | ((F.col("lang") == lang) & (share < math.ceil(1e6 * texts_per_language / size)))
    words = rows.filter(picked).select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    top = words.filter("word <> ''").groupBy("lang", "word").count()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    counts, groups = defaultdict(Counter), defaultdict(Counter)
    for lang, word, count in top.withColumn("place", place).filter(F.col("place") <= words_kept).drop("place").collect():
        counts[lang][word] = count
        marked = f"^{word}$"
        for size in range(1, LONGEST_GROUP + 1):
            for i in range(len(marked) - size + 1):
                groups[lang][marked[i : i + size]] += count
    languages = sorted(sizes)
    words_found, word_table = _log_frequencies(counts, languages)
    groups_found, group_table = _log_frequencies(groups, languages)
    groups_found = {name: row + len(words_found) for name, row in groups_found.items()}
    return LanguageModel(languages, words_found, groups_found, np.concatenate((word_table, group_table)))


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every whole text; score is the language's share of belief, 0 to 1.

    A null text, or one without letters, is ``und`` with score 0. Of equally
    likely languages the first by name wins. Repeated rows stay; other columns
    are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def rows(batch: pa.RecordBatch) -> dict:
        found = [shared.value.predict(text or "") for text in batch.column("text").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "lang_pred": [x[0] for x in found], "score": [x[1] for x in found]}

    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_texts(docs, rows, "doc_id long, lang_pred string, score double")

"""Ranked search against a plain loop over all documents."""

import math
import re
from collections import Counter

from ordertide.llm.lexical_search import index_documents, search


def words(text):
    lower = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranked(documents, items, best):
    counts = [(doc_id, Counter(words(text))) for doc_id, text in documents]
    lengths = [sum(x.values()) for _, x in counts]
    texts, total = sum(n > 0 for n in lengths), sum(lengths)
    holding = Counter(word for _, x in counts for word in x)
    found = set()
    for item_id, text in items:
        scores = []
        for (doc_id, held), length in zip(counts, lengths):
            score = 0
            for word in set(words(text)) & set(held):
                weight = math.floor(1000 * math.log((2 * texts + 2) / (2 * holding[word] + 1)))
                score += weight * (10**9 * held[word] // (1000 * held[word] + 8 * (10 + 90 * length * texts // total)))
            if score > 0:
                scores.append((-score, doc_id))
        found |= {(item_id, k + 1, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(scores)[:best])}
    return found


def test_search_equals_scoring_everything(spark):
    # made-up words: frequent and rare ones, in texts of very different lengths
    stock = [f"w{k * k % 97}" for k in range(300)]
    documents = [(k, " ".join(stock[(k * 7 + j * (1 + k % 5)) % 300] for j in range(1 + k * k % 60))) for k in range(400)]
    documents += [(900, None), (901, ""), (902, "--- !"), (903, "Été ÉTÉ w1W2,w3"), (904, "w1 " * 5000), (905, documents[3][1]), (906, " ".join(stock * 40))]
    items = [(1, "w1 w4 W9 w9"), (2, stock[5] + " été"), (3, None), (4, "..."), (5, "nowhere"), (6, " ".join(stock)), (7, documents[3][1])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in documents], "doc_id long, text string, score string").repartition(5)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    index = index_documents(docs)
    for at_once in (500, 2):
        found = search(docs, index, asked, best=3, items_at_once=at_once)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        rows = [tuple(x) for x in found.collect()]
        assert len(rows) == len(set(rows)) and set(rows) == ranked(documents, items, 3)


def test_search_without_documents_or_items(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a word")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a word")], "item_id long, text string")
    assert search(none, index_documents(none), asked).count() == 0
    assert search(one, index_documents(one), asked.limit(0)).count() == 0
    assert [tuple(x)[:3] for x in search(one, index_documents(one), asked).collect()] == [(1, 1, 1)]

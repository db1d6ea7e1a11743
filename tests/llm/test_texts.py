"""Corpus operators on small tables made up for the tests: nulls, empty texts, copies, repeated rows, odd columns."""

import hashlib
import itertools
import os
import random
import re
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordertide.llm.archives import arc_records, from_arc, mark_revisits, read_warc, write_warc
from ordertide.llm.bpe import WordCoder, encode_texts
from ordertide.llm.exact_duplicates import CuckooIndex, exact_duplicates
from ordertide.llm.languages import learn_languages, predict_languages
from ordertide.llm.leaks import benchmark_leaks
from ordertide.llm.near_duplicates import near_duplicates, probability_minhash
from ordertide.llm.personal_data import EXAMPLES, Crf, crf_spans, pattern_spans, personal_data, read_example, token_features
from ordertide.llm.quality import learn_quality, quality_score
from ordertide.llm.sharding import shuffle_into_shards

WORDS = [a + b for a, b in itertools.product("ba ke li mo nu pra sti tro va zen".split(), repeat=2)]


def sentence(seed: int, size: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=size)


@pytest.fixture(scope="module")
def texts():
    """Ten texts with a near copy each, an exact copy, and rows that are null, empty, wordless, repeated or long."""
    rows = []
    for k in range(10):
        words = sentence(k, 120)
        near = words[:60] + ["changed"] + words[61:]
        rows += [(10 * k, " ".join(words)), (10 * k + 1, " ".join(near))]
    rows += [(200, rows[0][1].upper()), (300, None), (301, ""), (302, "?!"), (303, "?!"), (304, "one two")]
    return [*rows, rows[4], (400, " ".join(sentence(99, 30_000)))]


@pytest.fixture()
def docs(spark, texts):
    # columns with the names that the operators add
    return spark.createDataFrame([(*row, "x", 1) for row in texts], "doc_id long, text string, kept string, size int")


@pytest.fixture()
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, quality int")


def brute_classes(texts, threshold=0.8):
    sets = {}
    for doc_id, text in texts:
        words = re.findall(r"\w+", (text or "").lower())
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else {(text or "").strip()}
    name = {x: x for x in sets}
    for a, b in itertools.combinations(sets, 2):
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            old, new = sorted((name[a], name[b]), reverse=True)
            name = {x: new if y == old else y for x, y in name.items()}
    return name


def test_near_duplicates_match_brute_force(docs, texts):
    found = {row.doc_id: row for row in near_duplicates(docs).collect()}
    assert {x: row.class_id for x, row in found.items()} == brute_classes(texts)
    assert all(row.kept == (row.doc_id == row.class_id) for row in found.values())


def test_near_duplicates_that_repeat_a_passage_many_times(spark):
    rows = []
    for k in range(8):
        words = sentence(k, 400)
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(words + words[:100] * 100))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id: x.class_id for x in found} == {k: k - k % 2 for k in range(16)}


def test_minhash_estimates_weighted_similarity():
    elements = np.arange(1, 301, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    left, right = probability_minhash(elements[:250], np.ones(250), 2000), probability_minhash(elements[50:], np.ones(250), 2000)
    assert abs((left == right).mean() - 200 / 300) < 0.05
    heavy = probability_minhash(elements[:2], np.array([9.0, 1.0]), 2000)
    assert abs((heavy == elements[0]).mean() - 0.9) < 0.05


def test_exact_duplicates(docs, texts):
    groups = {}
    for doc_id, text in texts:
        groups.setdefault((text or "").lower(), []).append(doc_id)
    rows = exact_duplicates(docs).collect()
    assert len(rows) == len(texts)
    by_digest = {hashlib.sha256(text.encode()).hexdigest(): ids for text, ids in groups.items()}
    for row in rows:
        ids = by_digest[row.text_sha256]
        assert (row.keep_id, row.group_size, row.kept) == (max(ids), len(ids), row.doc_id == max(ids))


def test_cuckoo_index_grows_and_forgets():
    index, digests = CuckooIndex(buckets=1), [hashlib.sha256(str(k).encode()).digest() for k in range(5000)]
    for k, digest in enumerate(digests):
        assert index.get(digest) is None
        index.add(digest, k)
    assert all(index.remove(digest) for digest in digests[::2])
    assert not index.remove(digests[0])
    assert [index.get(digest) for digest in digests] == [k if k % 2 else None for k in range(5000)]


def test_shards_hold_every_row_once_in_equal_parts(docs, texts):
    rows = shuffle_into_shards(docs, shards=4).collect()
    assert sorted((row.doc_id, row.text or "") for row in rows) == sorted((doc_id, text or "") for doc_id, text in texts)
    assert all(row["size"] == len((row.text or "").encode()) + 1 for row in rows)
    slots = [sorted(row.slot for row in rows if row.shard == k) for k in range(4)]
    assert [x == list(range(len(x))) for x in slots] == [True] * 4
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    again = shuffle_into_shards(docs.repartition(5), shards=4).collect()
    assert {(x.doc_id, x.shard, x.slot) for x in rows} == {(x.doc_id, x.shard, x.slot) for x in again}


def test_shards_keep_other_columns(docs):
    extra = docs.selectExpr("doc_id", "text", "doc_id as bucket", "'b' as before", "1 as row_in_group")
    rows = shuffle_into_shards(extra, shards=2).collect()
    assert len(rows) == extra.count()
    assert all((x.bucket, x.before, x.row_in_group) == (x.doc_id, "b", 1) for x in rows)


def test_shape_is_of_the_whole_token():
    # made-up tokens that differ only behind their eightieth character
    assert token_features("a" * 90 + "@b.org") != token_features("a" * 90 + "b")


def test_tokens_are_those_of_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", " \n", "It's 12.5% of ÀÉ, don't!", "a<|endoftext|>b", "x" * 900, "then" * 300, "ΑΣ İi ½² 漢字 \x1c é"]
    rows = encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, decode=True).collect()
    known = Tokenizer.from_file(path)
    for row in rows:
        ids = known.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == known.decode(ids, skip_special_tokens=False)


def test_ids_of_odd_letters_equal_the_library():
    """Letters with accents that join or part when they change case, and random text of all scripts."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        coder, known = WordCoder(file.read()), Tokenizer.from_file(path)
    draw = random.Random(3)
    pools = [range(32, 127), range(0x300, 0x370), range(0xA0, 0x250), range(0x370, 0x530), range(0x900, 0xE00), map(ord, "İΣJHTWΩ.%! ")]
    pools = [[chr(c) for c in pool if unicodedata.category(chr(c)) != "Cn"] for pool in pools]
    texts = ["J\u030cazz", "H\u0331at", "T\u0308est", "W\u030a", "\u03a9\u0342", "\u0130%", "\u0a59!", "\u0391\u03a3."]
    texts += ["".join(draw.choice(draw.choice(pools)) for _ in range(draw.randint(1, 12))) for _ in range(20_000)]
    wanted = known.encode_batch(texts, add_special_tokens=False)
    assert [text for text, x in zip(texts, wanted) if np.frombuffer(coder.encode(text), "<u4").tolist() != x.ids] == []


def test_every_language_keeps_its_words(spark):
    """Made-up languages: one with long texts must not push out the words of one with short texts."""
    rows = [(k, " ".join(sentence(k, 200)), "long") for k in range(30)] + [(100 + k, "qua" * 30 + " qui", "short") for k in range(5)]
    df = spark.createDataFrame([*rows, (900, "\u00bd + \u00b2", None)], "doc_id long, text string, lang string")
    model = learn_languages(df, words_kept=10)
    assert {"qua" * 30, "qui"} <= set(model.words)
    found = {x.doc_id: (x.lang_pred, x.score) for x in predict_languages(df, model).collect()}
    assert all(found[doc_id][0] == lang for doc_id, _, lang in rows) and found[900] == ("und", 0.0)


def test_languages_of_held_out_texts(spark):
    endings = {"aa": "os", "bb": "ung"}
    rows = [(k, " ".join(w + endings[lang] for w in sentence(k, 40)), lang) for k, lang in enumerate(["aa", "bb"] * 40)]
    df = spark.createDataFrame([*rows, (900, None, "aa"), (901, "123", None)], "doc_id long, text string, lang string")
    found = {x.doc_id: x for x in predict_languages(df, learn_languages(df.filter("doc_id < 40"))).collect()}
    assert all(found[doc_id].lang_pred == lang and 0 <= found[doc_id].score <= 1 for doc_id, _, lang in rows)
    assert found[900].lang_pred == found[901].lang_pred == "und"


def test_quality_of_held_out_texts(spark):
    rows = [(k, (" !! " if k % 4 == 0 else " ").join(sentence(k, 50)), int(k % 4 > 0)) for k in range(200)]
    df = spark.createDataFrame([*rows, (900, None, None), (901, "", 1)], "doc_id long, text string, label int")
    weights = learn_quality(df.drop("label"), df.filter("doc_id < 100 or doc_id > 800").select("doc_id", "label"))
    scores = {x.doc_id: x.score for x in df.select("doc_id", quality_score(df, weights).alias("score")).collect()}
    assert all((scores[doc_id] >= 0.5) == label for doc_id, _, label in rows)
    assert all(0 <= x <= 1 for x in scores.values()) and len(scores) == 202


def test_benchmark_leaks_find_copies_and_paraphrases(spark):
    items = [(k, " ".join(sentence(500 + k, 30)) + ".") for k in range(40)]
    changed = items[3][1].split()
    changed[2:20:3] = ["other"] * 6  # a fifth of the words; the end of the item stays
    around = " ".join(sentence(7, 200))
    docs = [(1, f"{around} {items[5][1].upper()} {around}"), (2, f"{around} {' '.join(changed)}"), (3, around), (4, None), (5, "")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([*items, items[0], (90, None), (None, "x"), (91, "...")], "item_id long, text string")
    assert {(x.doc_id, x.item_id) for x in benchmark_leaks(docs, bench).collect()} == {(1, 5), (2, 3)}


def test_personal_data_patterns_match_plain_search(spark):
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    pick = random.Random(5)
    for _ in range(3000):
        text = "".join(pick.choices("a1@.+- 9", k=30))
        found = pattern_spans(text)
        assert [x[1:] for x in found if x[0] == 0] == [x.span() for x in re.finditer(patterns[0], text)]
        octets = [x.span() for x in re.finditer(patterns[1], text) if all(int(part) <= 255 for part in x[0].split("."))]
        assert [x[1:] for x in found if x[0] == 1] == octets
    # made-up contacts and the card industry's test number
    texts = ["mail a.b@c.org or +1 (555) 010-2030, card 4111 1111 1111 1111", None, "", "a" * 200_000]
    rows = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert next(x.base_spans for x in rows if x.doc_id == 0) == "email:5:14,card:42:61,phone:18:35"
    assert [(x.n_email, x.n_ip, x.n_card, x.n_phone) for x in sorted(rows)] == [(1, 0, 1, 1), (0,) * 4, (0,) * 4, (0,) * 4]


def test_crf_finds_numbers_that_patterns_miss():
    crf = Crf([read_example(x) for x in EXAMPLES])
    assert crf_spans(["please call 555-713-9999 today", "chapter 12 of 30"], crf) == [[(3, 12, 24)], []]


def test_crf_keeps_neighbouring_items_apart():
    crf = Crf([read_example(x) for x in EXAMPLES])
    # made-up contacts
    lists = [
        ["555-713-2040", "555-713-2041"],
        ["030 5557 7130", "030 5557 7131", "030 5557 7132"],
        ["(017) 555-7713", "(017) 555-7714"],
        ["ana(at)web.org", "bob(at)web.org", "eva(at)web.org"],
    ]
    for items in lists:
        for between in ("\n", ", "):
            text = between.join(items)
            assert [text[start:end] for _, start, end in crf_spans([text], crf)[0]] == items


def test_crf_finds_every_number_of_a_long_text():
    crf = Crf([read_example(x) for x in EXAMPLES])
    # made-up numbers of three tokens, more than are tagged at once
    numbers = [f"030 5557 {k}" for k in range(7000, 7900)]
    for line in ("call %s daily", "%s"):
        text = "\n".join(line % x for x in numbers)
        assert [text[start:end] for _, start, end in crf_spans([text], crf)[0]] == numbers


def arc_file(version: int, pages: list[bytes]) -> bytes:
    names = "URL IP-address Archive-date Content-type Archive-length"
    middle = ""
    if version == 2:
        names, middle = names.replace("Archive-length", "Result-code Checksum Location Offset Filename Archive-length"), "200 - - 0 f.arc "
    about = f"{version} 0 test\n{names}\n\n".encode()
    out = f"filedesc://f.arc 0.0.0.0 20200102030405 text/plain {middle}{len(about)}\n".encode() + about
    for k, page in enumerate(pages):
        block = b"HTTP/1.1 200 OK\r\nX-Number: %d\r\n\r\n" % k + page
        out += f"http://a.org/{k} b 1.2.3.4 20200102030405 text/html {middle}{len(block)}\n".encode() + block + b"\n"
    return out


@pytest.mark.parametrize("version", [1, 2])
def test_arc_files_become_warc_files(spark, scratch, version):
    same = b"WARC/1.1\r\n\r\n" + b"z" * 120
    pages = [same, b"", b"\xff\x00\r\n\r\nshort", same, b"short", b"short"]
    records = from_arc(spark.createDataFrame([("f.arc", bytearray(arc_file(version, pages))), ("g.arc", None)], "path string, content binary"))
    number = F.regexp_extract("http_headers", r"X-Number: (\d+)", 1).cast("int")
    write_warc(mark_revisits(records.withColumn("number", number), "number"), f"{scratch}/warc")
    back = {x.number: x for x in read_warc(spark, f"{scratch}/warc").withColumn("number", number).collect()}
    assert [back[k].record_type for k in range(6)] == ["response"] * 3 + ["revisit"] + ["response"] * 2
    assert back[3].refers_to == back[0].record_id and back[3].payload is None
    assert [bytes(back[k].payload) for k in (0, 1, 2, 4, 5)] == [pages[k] for k in (0, 1, 2, 4, 5)]
    assert back[0].url == "http://a.org/0 b" and back[0].date == "2020-01-02T03:04:05Z"
    assert all(back[k].payload_digest == hashlib.sha256(pages[k]).hexdigest() for k in range(6))


def test_a_broken_arc_header_names_its_place():
    with pytest.raises(ValueError, match="byte 0"):
        list(arc_records(b"no header\n"))

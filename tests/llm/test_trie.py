"""The trie of shared openings against one built in memory."""

import hashlib
from collections import defaultdict

from ordertide.llm.prefix_trie import digest_ends, prefix_trie, rank_list


def trie_in_memory(conversations):
    """Rows as digest_ends gives them, from {conv_id: [(role, text), ...]}."""
    members, children = defaultdict(list), defaultdict(list)
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            members[tuple(conversations[conv_id][:depth])].append(conv_id)
    for opening in members:
        if opening:
            children[opening[:-1]].append(opening)
    rows = {}
    for opening in sorted(members, key=len, reverse=True):
        own = members[opening]
        below = [rows[x] for x in children[opening]]
        ends = ",".join(str(x) for x in own if len(conversations[x]) == len(opening))
        saved = (len(own) - 1) * len(opening[-1][1].split()) if opening else 0
        rows[opening] = (
            own[0], len(opening), members[opening[:-1]][0] if opening else None, len(own), len(below),
            sum(x[5] for x in below) or 1, saved + sum(x[6] for x in below), hashlib.sha256(ends.encode()).hexdigest(),
        )
    return set(rows.values())


COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def test_trie_equals_one_in_memory(spark):
    # made-up chat turns: a common opening with many answers, equal conversations, a long one, empty ones
    chats = {k: [("user", "hello there"), ("bot", f"answer {k % 2500}"), ("user", f"more {k % 3}")][: 1 + k % 3] for k in range(4000)}
    chats |= {5000: [("user", "a b")] * 300, 5001: [("user", "a b")] * 299, 5002: [], -5: [("", "")], 5003: [("u", "serx")]}
    rows = [(c, turn, role or None, text or None, 1) for c, turns in chats.items() for turn, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(7)
    ids = spark.createDataFrame([(c,) for c in chats] + [(None,)], "conv_id long")
    got = [tuple(x) for x in digest_ends(prefix_trie(turns, ids)).select(*COLUMNS).collect()]
    assert len(got) == len(set(got)) and set(got) == trie_in_memory(chats)


def test_order_of_odd_turns(spark):
    # made-up turns: no number comes first, equal numbers go by role and text, a repeated row counts twice
    rows = [(1, 2, "b", "x"), (1, None, "a", "first"), (1, 2, "a", "y"), (1, 2, "a", "y"), (None, 1, "a", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {tuple(x) for x in digest_ends(prefix_trie(turns)).select(*COLUMNS).collect()}
    assert got == trie_in_memory({1: [("a", "first"), ("a", "y"), ("a", "y"), ("b", "x")]})
    assert digest_ends(prefix_trie(turns.limit(0))).count() == 0


def test_ranking_in_rounds(spark):
    arc = lambda k: (k * 7919 % 1009, 0, k % 2 == 0)
    rows = [(arc(k), arc(k + 1) if k < 999 else None, k, 1) for k in range(1000)]
    kind = "struct<conv_id: long, depth: long, back: boolean>"
    arcs = spark.createDataFrame(rows, f"arc {kind}, next {kind}, leaves long, saved long")
    got = {tuple(x.arc): (x.leaves, x.saved) for x in rank_list(arcs, ranked_at_once=50).collect()}
    assert got == {arc(k): (sum(range(k, 1000)), 1000 - k) for k in range(1000)}

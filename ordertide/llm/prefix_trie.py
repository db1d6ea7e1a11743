"""Shared openings of conversations as a trie, summed up along an Euler tour."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ordertide.llm.frames import stash

SIBLINGS = 1000
"""Children of a node are put in order in groups of about this size, in several tasks."""
RANKED_AT_ONCE = 16384
"""A tour shortened to so many arcs is ranked in one task."""
TOTALS = ("leaves", "saved")


class PrefixTrie(NamedTuple):
    """``nodes`` has one row per node; ``ends`` the conversations (conv_id) that end at each node (node)."""

    nodes: DataFrame
    ends: DataFrame


def _openings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each opening of a conversation, from the digest of the opening before it."""
    digest = b""
    for batch in batches:
        above, own, words = [], [], []
        for depth, role, text in zip(*(batch.column(name).to_pylist() for name in ("depth", "role", "text"))):
            above.append(digest if depth > 1 else b"")
            digest = hashlib.blake2b(above[-1] + len(role).to_bytes(8, "big") + role + text, digest_size=16).digest()
            own.append(digest)
            words.append(len(text.split()))
        columns = [batch.column("conv_id"), batch.column("depth"), pa.array(above, pa.binary()), pa.array(own, pa.binary()), pa.array(words, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "depth", "above", "opening", "words"])


def _node(conv_id: str | Column, depth: str | Column) -> Column:
    as_column = lambda x: F.col(x) if isinstance(x, str) else x
    return F.struct(as_column(conv_id).alias("conv_id"), as_column(depth).alias("depth"))


def _arc(node: Column, back: bool) -> Column:
    """The arc that enters a node, or the one that goes back up from it."""
    return F.when(node.isNotNull(), F.struct(node["conv_id"].alias("conv_id"), node["depth"].alias("depth"), F.lit(back).alias("back")))


def _tour(nodes: DataFrame) -> DataFrame:
    """Arcs of the Euler tour (arc, next) with what each adds to the totals: down into every node and up again."""
    children = nodes.filter("depth > 0").withColumn(
        "part", F.pmod(F.xxhash64("conv_id"), F.ceil(F.col("siblings") / SIBLINGS).cast("int")).cast("int")
    )
    in_part = Window.partitionBy("parent_conv_id", "depth", "part").orderBy("conv_id")
    children = children.withColumn("sibling", F.lead("conv_id").over(in_part))
    firsts = children.groupBy("parent_conv_id", "depth", "part").agg(F.min("conv_id").alias("first"))
    next_part = F.lead("first").over(Window.partitionBy("parent_conv_id", "depth").orderBy("part"))
    firsts = stash(firsts.withColumn("next_first", next_part), "siblings")
    last = children.filter("sibling is null").join(firsts, ["parent_conv_id", "depth", "part"]).withColumn("sibling", F.col("next_first"))
    ordered = children.filter("sibling is not null").select("conv_id", "depth", "sibling").union(last.select("conv_id", "depth", "sibling"))

    eldest = firsts.groupBy("parent_conv_id", "depth").agg(F.min_by("first", "part").alias("eldest"))
    eldest = eldest.select(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"), "eldest")
    known = nodes.join(ordered, ["conv_id", "depth"], "left").join(eldest, ["conv_id", "depth"], "left")
    node, up = _node("conv_id", "depth"), _node("parent_conv_id", F.col("depth") - 1)
    down_next = F.when(F.col("eldest").isNotNull(), _arc(_node("eldest", F.col("depth") + 1), False)).otherwise(_arc(node, True))
    up_next = F.when(F.col("sibling").isNotNull(), _arc(_node("sibling", "depth"), False)).when(F.col("depth") > 0, _arc(up, True))
    nothing = [F.lit(0).cast("long").alias(name) for name in TOTALS]
    arcs = F.array(
        F.struct(_arc(node, False).alias("arc"), down_next.alias("next"), F.col("eldest").isNull().cast("long").alias("leaves"), F.col("saved")),
        F.struct(_arc(node, True).alias("arc"), up_next.alias("next"), *nothing),
    )
    return known.select(F.explode(arcs).alias("x")).select("x.*")


def _rank_rest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up a short list from its end."""
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held)
    key = lambda arc: arc and (arc["conv_id"], arc["depth"], arc["back"])
    place = {key(arc): row for row, arc in enumerate(table.column("arc").to_pylist())}
    before = {key(arc): row for row, arc in enumerate(table.column("next").to_pylist())}
    own = np.stack([table.column(name).to_numpy() for name in TOTALS])
    rows, arc = [], None
    names = list(place)
    while arc in before:
        rows.append(before[arc])
        arc = names[before[arc]]
    sums = np.empty_like(own)
    sums[:, rows] = np.cumsum(own[:, rows], axis=1)
    yield from pa.table([table.column("arc"), *map(pa.array, sums)], ["arc", *TOTALS]).to_batches()


def rank_list(arcs: DataFrame, ranked_at_once: int = RANKED_AT_ONCE) -> DataFrame:
    """Totals from each arc to the end of the list: (arc, leaves, saved).

    ``arcs`` (arc, next, leaves, saved) form one linked list; the last has no
    next. Each round takes out about a quarter of the arcs, no two of them
    neighbours, and adds what they hold to the arcs before them. The short
    list that is left is summed up, then the arcs taken out get their totals
    from the arcs after them, in reverse order. All rounds together read a few times the list.
    """
    taken: list[DataFrame] = []
    arcs = stash(arcs, "tour")
    while arcs.count() > ranked_at_once:
        coin = lambda arc: F.pmod(F.xxhash64(arc, F.lit(len(taken))), F.lit(2)) == 0
        out = coin("arc") & ~F.coalesce(coin("next"), F.lit(True)) & F.col("next").isNotNull()
        tossed = stash(arcs.withColumn("out", out), "tossed")
        taken.append(tossed.filter("out").drop("out"))
        skipped = taken[-1].select(F.col("arc").alias("next"), F.col("next").alias("after"), *(F.col(x).alias(f"more_{x}") for x in TOTALS))
        arcs = tossed.filter("not out").join(skipped, "next", "left").select(
            "arc",
            F.coalesce("after", "next").alias("next"),
            *((F.col(x) + F.coalesce(f"more_{x}", F.lit(0))).alias(x) for x in TOTALS),
        )
        arcs = stash(arcs, "shorter")
    ranked = stash(arcs.coalesce(1).mapInArrow(_rank_rest, arcs.drop("next").schema), "ranked")
    for out in reversed(taken):
        after = ranked.select(F.col("arc").alias("next"), *(F.col(x).alias(f"more_{x}") for x in TOTALS))
        found = out.join(after, "next").select("arc", *((F.col(x) + F.col(f"more_{x}")).alias(x) for x in TOTALS))
        ranked = ranked.union(stash(found, "ranked"))
    return ranked


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """Trie of the openings that conversations share.

    ``turns`` are (conv_id, turn, role, text), in the order of turn (null
    first; equal turns by role, then text; a row that is there twice is two turns).
    Null role or text counts as empty. ``conversations`` (conv_id) names those to
    count even if they have no turns; rows without conv_id are left out, and other columns are ignored.

    Each distinct sequence of first turns is a node; the root has depth 0. A
    node is named by its depth and ``conv_id``, the smallest conversation that
    starts with it. ``n_convs`` counts these conversations, ``n_children`` the
    nodes one turn longer, ``n_leaves`` the nodes below it (itself included)
    without children. ``saved_tokens`` are the words that a store of the whole
    subtree saves by keeping shared turns once.

    The tree is walked around once: every node has an arc down into it and one
    up from it. Ranking this list gives totals at each arc; what lies between
    a node's two arcs is its subtree.
    """
    binary = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary").alias(name)
    own = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", binary("role"), binary("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    own = own.withColumn("depth", F.row_number().over(order).cast("long")).select("conv_id", "depth", "role", "text")
    openings = stash(own.mapInArrow(_openings, "conv_id long, depth long, above binary, opening binary, words long"), "openings")

    everyone = openings.select("conv_id")
    if conversations is not None:
        everyone = everyone.union(conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long")))
    lengths = everyone.distinct().join(openings.groupBy("conv_id").agg(F.max("depth").alias("depth")), "conv_id", "left")
    lengths = stash(lengths.select("conv_id", F.coalesce("depth", F.lit(0)).alias("depth")), "lengths")

    shared = openings.groupBy("opening").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("above").alias("above"),
        F.count("*").alias("n_convs"), F.min("words").alias("words"),
    )
    root = lengths.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        F.lit(b"").alias("opening"), "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("binary").alias("above"),
        "n_convs", F.lit(0).cast("long").alias("words"),
    )
    shared = stash(shared.unionByName(root), "nodes")
    families = shared.groupBy(F.col("above").alias("opening")).agg(F.count("*").alias("n_children"))
    parents = shared.select("opening", F.col("conv_id").alias("parent_conv_id")).join(families, "opening")
    parents = parents.select(F.col("opening").alias("above"), "parent_conv_id", F.col("n_children").alias("siblings"))
    nodes = shared.join(families, "opening", "left").join(parents, "above", "left").select(
        "opening", "conv_id", "depth", "parent_conv_id", "siblings", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )
    nodes = stash(nodes, "trie")

    ranked = rank_list(_tour(nodes))
    subtree = ranked.groupBy("arc.conv_id", "arc.depth").agg(
        *(F.sum(F.when(F.col("arc.back"), -F.col(x)).otherwise(F.col(x))).alias(x) for x in TOTALS)
    )
    summed = nodes.drop("saved", "siblings").join(subtree, ["conv_id", "depth"]).withColumnsRenamed({"leaves": "n_leaves", "saved": "saved_tokens"})
    last = lengths.join(openings.select("conv_id", "depth", "opening"), ["conv_id", "depth"], "left")
    ends = last.select(F.coalesce("opening", F.lit(b"")).alias("opening"), "conv_id")
    return PrefixTrie(summed, ends)


def _digest_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each opening's ids, which come in order; only the sum at hand is held."""
    at, sums = None, None
    for batch in batches:
        done = []
        openings, ids = batch.column("opening").to_pylist(), batch.column("conv_id").to_pylist()
        start = 0
        while start < len(ids):
            end = start + 1
            while end < len(ids) and openings[end] == openings[start]:
                end += 1
            listed = ",".join(map(str, ids[start:end])).encode()
            if openings[start] == at:
                sums.update(b"," + listed)
            else:
                if sums:
                    done.append((at, sums.hexdigest()))
                at, sums = openings[start], hashlib.sha256(listed)
            start = end
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in done], kind) for k, kind in enumerate((pa.binary(), pa.string()))], ["opening", "ends_sha256"])
    if sums:
        yield pa.RecordBatch.from_pydict({"opening": [at], "ends_sha256": [sums.hexdigest()]})


def digest_ends(trie: PrefixTrie) -> DataFrame:
    """The nodes with ``ends_sha256``, the SHA-256 of the ids that end there: decimal, ascending, joined by commas."""
    order = Window.partitionBy("opening").orderBy("conv_id")
    listed = trie.ends.withColumn("place", F.row_number().over(order)).mapInArrow(_digest_lists, "opening binary, ends_sha256 string")
    none = hashlib.sha256().hexdigest()
    return trie.nodes.join(listed, "opening", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(none))).drop("opening")

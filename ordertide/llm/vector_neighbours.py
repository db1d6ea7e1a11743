"""Near-duplicate embeddings through a forest of random-projection trees."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ordertide.llm.frames import connected_components, linked, map_groups, map_texts, stash

TREES = 8
CELL_ROWS, LEAF_ROWS = 2048, 256
"""Vectors that a cell of the forest holds on average, and at most those of a leaf inside it."""
SAMPLE_ROWS = 65536
"""About so many vectors set where the trees split; every vector is then dealt out by these splits."""
BLOCK_ROWS = 4096
"""Larger families are compared block by block, in several tasks."""


def _directions(size: int, tree: int, count: int) -> np.ndarray:
    """Random unit vectors of a length, as columns; the same in every task."""
    drawn = np.random.default_rng([size, tree]).standard_normal((size, count))
    return drawn / np.linalg.norm(drawn, axis=0)


def _overlap(threshold: float, size: int) -> float:
    """How far beyond a split vectors still go to both sides: a quarter of what parts two that just reach the threshold."""
    return 0.25 * math.sqrt(2 * (1 - threshold) / size)


def _descend(vectors: np.ndarray, tree: int, depth: int, overlap: float, split: Callable) -> tuple:
    """(rows, nodes) after ``depth`` splits from the root down; ``split`` gives the threshold of each row's node."""
    along = vectors @ _directions(vectors.shape[1], tree, max(depth, 1))
    rows, nodes = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
    for level in range(depth):
        value = along[rows, level]
        middle = split(level, nodes, value)
        left, right = value <= middle + overlap, value >= middle - overlap
        nodes = np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
        rows = np.concatenate([rows[left], rows[right]])
    return rows, nodes


def _fit(vectors: np.ndarray, tree: int, depth: int, overlap: float) -> list[np.ndarray]:
    """Median of each node's vectors along its direction, level by level."""
    splits: list[np.ndarray] = []

    def median(level: int, nodes: np.ndarray, value: np.ndarray) -> np.ndarray:
        order = np.lexsort((value, nodes))
        ends = np.searchsorted(nodes[order], np.arange(2**level), "right")
        starts = np.append(0, ends[:-1])
        middle = np.minimum((starts + ends) // 2, len(order) - 1)
        splits.append(np.where(ends > starts, value[order][middle], 0.0))
        return splits[-1][nodes]

    _descend(vectors, tree, depth, overlap, median)
    return splits


def _codes(batch: pa.RecordBatch) -> dict:
    """Unit vectors rounded to a byte a component, and how far each lies from its rounded form."""
    columns: dict[str, list] = {name: [] for name in ("digest", "code", "scale", "off")}
    for vector in batch.column("embedding").to_pylist():
        x = np.array([math.nan] if vector is None or None in vector else vector, np.float64)
        biggest = np.abs(x).max(initial=0)
        if not (0 < biggest < math.inf):
            row = (None, None, None, None)
        else:
            x = x / biggest
            unit = x / np.linalg.norm(x)
            scale = np.abs(unit).max() / 127
            code = np.round(unit / scale).astype(np.int8)
            row = (hashlib.blake2b(unit.tobytes(), digest_size=16).digest(), code.tobytes(), scale, np.linalg.norm(unit - scale * code))
        for values, value in zip(columns.values(), row):
            values.append(value)
    return {"vec_id": batch.column("vec_id"), "embedding": batch.column("embedding"), **columns}


def _rounded(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    codes = np.frombuffer(b"".join(table.column("code").to_pylist()), np.int8).reshape(len(table), -1)
    return codes * np.asarray(table.column("scale").to_numpy(), np.float32)[:, None]


def _cells(fitted: dict[int, list], depth: int, threshold: float):
    """The cells that a vector falls into, over all trees."""

    def rows(batch: pa.RecordBatch) -> dict:
        sizes = np.array([len(code) for code in batch.column("code").to_pylist()])
        cells: list[list[int]] = [[] for _ in sizes]
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            vectors = _rounded(batch.take(pa.array(own)))
            for tree in range(TREES):
                splits = fitted.get(int(size))

                def known(level: int, nodes: np.ndarray, value: np.ndarray):
                    return splits[tree][level][nodes] if splits else np.zeros(len(nodes))

                at, nodes = _descend(vectors, tree, depth, _overlap(threshold, size), known)
                for row, node in zip(own[at].tolist(), nodes.tolist()):
                    cells[row].append((int(size) * TREES + tree << depth) + node)
        return {name: batch.column(name) for name in ("vec_id", "code", "scale", "off")} | {"cells": cells}

    return rows


def _leaves(vectors: np.ndarray, overlap: float) -> Iterator[np.ndarray]:
    """Rows of each leaf: split at random until few are left, or until a split parts next to nothing."""
    todo, drawn = [np.arange(len(vectors))], 0
    while todo:
        rows = todo.pop()
        if len(rows) > LEAF_ROWS:
            drawn += 1
            value = vectors[rows] @ _directions(vectors.shape[1], TREES + drawn, 1)[:, 0]
            middle = np.median(value)
            sides = rows[value <= middle + overlap], rows[value >= middle - overlap]
            if max(map(len, sides)) < 0.8 * len(rows):
                todo.extend(sides)
                continue
        yield rows


def _maybe_alike(threshold: float):
    """Links between vectors of a cell that the rounded forms cannot rule out."""

    def rows(group: pa.Table) -> dict:
        ids, off = group.column("vec_id").to_numpy(), group.column("off").to_numpy().astype(np.float32)
        vectors = _rounded(group)
        src, dst = [], []
        for leaf in _leaves(vectors, _overlap(threshold, vectors.shape[1])):
            own, spare = vectors[leaf], 1.01 * off[leaf] + 1e-4
            least = lambda i, rest: threshold - spare[i] - spare[rest]
            some = np.zeros(len(leaf), bool)
            for start in range(0, len(leaf), 512):
                part = np.arange(start, min(start + 512, len(leaf)))
                near = own[part] @ own.T >= least(part[:, None], np.arange(len(leaf)))
                some[part] = near.sum(axis=1) > 1
            met = np.flatnonzero(some)
            root = linked(len(met), lambda i, rest: own[met[rest]] @ own[met[i]] >= least(met[i], met[rest]))
            member = root != np.arange(len(met))
            src.append(ids[leaf[met[member]]])
            dst.append(ids[leaf[met[root[member]]]])
        return {"src": np.concatenate(src), "dst": np.concatenate(dst)}

    return rows


def _alike(threshold: float):
    """Exact number of links of each vector of a family, and one link towards its component."""

    def rows(group: pa.Table) -> dict:
        ids, copies, block = (group.column(name).to_numpy() for name in ("vec_id", "copies", "block"))
        vectors = np.array(group.column("embedding").to_pylist(), np.float64)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        alone = group.column("alone")[0].as_py()
        links = np.zeros(len(ids), np.int64)
        for start in range(0, len(ids), 512):
            part = slice(start, start + 512)
            near = vectors[part] @ vectors.T >= threshold
            if not alone:  # the links inside a block count where the block is alone
                near &= block[part, None] != block
            links[part] = near @ copies
        root = linked(len(ids), lambda i, rest: vectors[rest] @ vectors[i] >= threshold)
        return {"vec_id": ids, "links": links, "toward": ids[root]}

    return rows


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Vectors linked by a cosine of at least ``threshold``: (vec_id, n_links, component_id, kept).

    ``n_links`` counts the other vectors linked directly; a component is all
    that links connect, named by its smallest vec_id, which is the one kept.

    1. Equal directions collapse into one vector with a number of copies.
    2. Random trees deal the vectors into cells. Splits overlap, so that
       vectors close to one go to both sides. Cells are split further into
       leaves, where vectors rounded to a byte a component are compared. What
       may be linked forms families. A pair just above the threshold is parted
       by all trees about once in a thousand times.
    3. Inside each family the whole vectors decide, all pairs in double precision.

    Vectors of ``embedding`` (an array of numbers) that are null, zero or empty, or hold null
    or non-finite components, have no links. Vectors of different lengths are never linked. Rows with one
    vec_id count as one vector, the smallest of theirs; those without id give one row without
    links. Other columns are ignored. Work grows with the square of a family.
    """
    single = vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))
    single = single.withColumn("embedding", F.when(F.col("vec_id").isNotNull(), F.col("embedding")))
    kind = single.schema["embedding"].dataType.simpleString()
    coded = stash(
        map_texts(single, _codes, f"vec_id long, embedding {kind}, digest binary, code binary, scale double, off double"), "vectors"
    )
    groups = coded.filter("digest is not null").groupBy("digest").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    groups = stash(groups, "copies")
    firsts = coded.join(groups.select(F.col("first").alias("vec_id"), "copies"), "vec_id")

    count = groups.count()
    depth = min(max(0, math.ceil(math.log2(max(count, 1) / CELL_ROWS))), int(math.log2(SAMPLE_ROWS / 16)))
    share = min(1.0, SAMPLE_ROWS / max(count, 1))
    sample = firsts.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)) < F.lit(int(share * (1 << 40)))).select("code", "scale").toArrow()
    sizes = np.array([len(code) for code in sample.column("code").to_pylist()])
    fitted = {}
    for size in np.unique(sizes).tolist():
        own = _rounded(sample.take(pa.array(np.flatnonzero(sizes == size))))
        fitted[size] = [_fit(own, tree, depth, _overlap(threshold, size)) for tree in range(TREES)]

    dealt = map_texts(
        firsts.select("vec_id", "code", "scale", "off"),
        _cells(fitted, depth, threshold),
        "vec_id long, code binary, scale double, off double, cells array<long>",
    )
    dealt = dealt.withColumn("cell", F.explode("cells")).drop("cells")
    families = connected_components(map_groups(dealt, "cell", _maybe_alike(threshold), "src long, dst long"))

    sized = families.groupBy("component").agg(F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    met = families.join(sized, "component").withColumnRenamed("node", "vec_id").withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks).cast("int"))
    meetings = F.transform(
        F.sequence(F.lit(0), blocks - 1),
        lambda other: F.struct(
            F.xxhash64("component", F.least("block", other), F.greatest("block", other)).alias("meeting"),
            (other == F.col("block")).alias("alone"),
        ),
    )
    met = met.select("vec_id", "block", F.explode(meetings).alias("x")).select("vec_id", "block", "x.*")
    met = met.join(firsts.select("vec_id", "embedding", "copies"), "vec_id")
    decided = stash(map_groups(met, "meeting", _alike(threshold), "vec_id long, links long, toward long"), "decided")

    components = connected_components(decided.select(F.col("vec_id").alias("src"), F.col("toward").alias("dst")))
    links = decided.groupBy("vec_id").agg(F.sum("links").alias("links"))
    known = links.join(components.withColumnRenamed("node", "vec_id"), "vec_id").withColumnRenamed("vec_id", "first")
    known = groups.join(known, "first", "left").select(
        "digest",
        (F.coalesce("links", "copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    )
    return coded.select("vec_id", "digest").join(known, "digest", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )

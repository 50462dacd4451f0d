"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Each text gets a 64-bit fingerprint; texts whose fingerprints differ in few bits are
linked, and linked texts form groups.  Fingerprints are compared within shards: two
fingerprints that differ in at most ``radius`` bits agree on at least one of
``radius + 1`` blocks of their bits, and within the rest on one more, so grouping by
pairs of blocks loses no link.  Each shard is searched through BK-trees, whose edges carry the
Hamming distance from a child to its parent: a search follows only the edges within
the radius of its own distance.  A shard too large for one tree is dealt out to
several trees, and each tree is searched for the fingerprints of the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricestar.llm.tables import stored

BITS = 64
RADIUS = 3
SHINGLE_WORDS = 3
HASH_SEED = 42
#: Fingerprints in one BK-tree.  It bounds the memory of a search, not the result.
TREE_SIZE = 2048
WORDS_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text; zero if it has no words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A text
    shorter than a shingle counts as one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n, ones = max(1, len(words) - shingle_words + 1), np.zeros(BITS, np.int64)
    for start in range(0, n, WORDS_AT_ONCE):
        some = words[start:min(n, start + WORDS_AT_ONCE) + shingle_words - 1]
        shingles = zip(*(some[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [some]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed 64-bit number."""
    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64))

    return of(text)


class BKTree:
    """A BK-tree over distinct fingerprints, built and searched a level at a time."""

    def __init__(self, points: np.ndarray):
        n = len(points)
        self.points = points
        self.first_edge, self.last_edge = np.zeros(n, np.int64), np.zeros(n, np.int64)
        edges, n_edges = [], 0
        rest, parent = np.arange(1, n), np.zeros(max(0, n - 1), np.int64)
        while len(rest):
            distance = np.bitwise_count(points[rest] ^ points[parent]).astype(np.int64)
            order = np.lexsort((rest, distance, parent))
            rest, parent, distance = rest[order], parent[order], distance[order]
            new = np.append(True, (parent[1:] != parent[:-1]) | (distance[1:] != distance[:-1]))
            # The first of those at one distance from a parent becomes its child, the others go below it.
            child = rest[new]
            edges.append(np.stack([child, distance[new]]))
            at = n_edges + np.arange(len(child))
            parents, begins = np.unique(parent[new], return_index=True)
            self.first_edge[parents] = at[begins]
            self.last_edge[parents] = np.append(at[begins[1:]], n_edges + len(child))
            n_edges += len(child)
            parent = child[np.cumsum(new) - 1][~new]
            rest = rest[~new]
        self.child, self.distance = np.concatenate(edges, axis=1) if edges else np.zeros((2, 0), np.int64)

    def search(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of (query number, point number) at most ``radius`` bits apart, in blocks."""
        for start in range(0, len(queries), 512):
            query = np.arange(start, min(len(queries), start + 512))
            node = np.zeros(len(query), np.int64)
            while len(query):
                distance = np.bitwise_count(queries[query] ^ self.points[node]).astype(np.int64)
                near = distance <= radius
                yield query[near], node[near]
                n = self.last_edge[node] - self.first_edge[node]
                edge = np.repeat(self.first_edge[node] - np.cumsum(n) + n, n) + np.arange(n.sum())
                query, distance = np.repeat(query, n), np.repeat(distance, n)
                follow = np.abs(self.distance[edge] - distance) <= radius
                query, node = query[follow], self.child[edge[follow]]


def smallest_linked(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` points the smallest number that it is linked to over any path."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        # Hook the roots too, so that long chains shrink by half or more each time.
        for ends in (left, right, label[left], label[right]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _forest(own: np.ndarray, other: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the near fingerprints of ``own`` and ``other`` into the right groups, one per fingerprint."""
    points = np.concatenate([own, other])
    pairs = [(q + (len(own) if len(other) else 0), p) for q, p in BKTree(own).search(other if len(other) else own, radius)]
    label = smallest_linked(len(points), *(np.concatenate(x) for x in zip(*pairs, strict=True)))
    linked = label != np.arange(len(points))
    return points[linked], points[label[linked]]


def _keys(radius: int) -> Column:
    """The shard keys of a fingerprint ``fp``: pairs of blocks with their numbers."""
    blocks, width = radius + 1, BITS // (radius + 1)
    keys = []
    for i, j in product(range(blocks), range(blocks)):
        # The first block is cut out, and the remaining bits are cut into blocks again.
        outer = F.shiftrightunsigned("fp", i * width).bitwiseAND(F.lit((1 << width) - 1))
        low = F.col("fp").bitwiseAND(F.lit((1 << i * width) - 1))
        high = F.shiftrightunsigned(F.shiftrightunsigned("fp", i * width), width)
        rest = F.shiftleft(high.cast("bigint"), i * width).bitwiseOR(low)
        inner_width = -(-(BITS - width) // blocks)
        inner = F.shiftrightunsigned(rest, j * inner_width).bitwiseAND(F.lit((1 << inner_width) - 1))
        keys.append(F.struct(F.lit(i * blocks + j).alias("shard"), F.shiftleft(outer.cast("bigint"), inner_width).bitwiseOR(inner).alias("bits")))
    return F.array(*keys)


def near_links(fingerprints: DataFrame, radius: int = RADIUS, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (a, b) among distinct fingerprints ``fp`` that connect all groups of near ones.

    Two fingerprints are connected by these links exactly if a chain of steps of at
    most ``radius`` bits leads from one to the other.  There is at most one link per
    fingerprint and tree pair, not one per near pair.
    """
    keyed = fingerprints.select("fp", F.explode(_keys(radius)).alias("key")).select("fp", "key.*")
    sizes = keyed.groupBy("shard", "bits").agg(F.count("*").alias("n")).where("n > 1")
    trees = F.ceil(F.col("n") / tree_size)
    own = F.pmod(F.xxhash64("fp"), trees)
    cells = F.transform(F.sequence(F.lit(0).cast("bigint"), trees - 1), lambda k: F.struct(
        F.least(own, k).alias("tree"), F.greatest(own, k).alias("against"), own.alias("own")))
    dealt = (keyed.join(sizes, ["shard", "bits"]).select("shard", "bits", "fp", F.explode(cells).alias("cell"))
             .select("shard", "bits", "cell.tree", "cell.against", "cell.own", "fp"))
    cell = ["shard", "bits", "tree", "against"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in (*batches, None):
            rows = np.stack([batch.column(c).to_numpy() for c in (*cell, "own", "fp")]) if batch else np.zeros((6, 0), np.int64)
            rows = rows if waiting is None else np.concatenate([waiting, rows], axis=1)
            if not rows.shape[1]:
                continue
            starts = np.flatnonzero(np.append(True, (rows[:4, 1:] != rows[:4, :-1]).any(0)))
            ends = np.append(starts[1:], rows.shape[1])
            if batch:  # the last cell may go on in the next batch
                waiting, starts, ends = rows[:, starts[-1]:], starts[:-1], ends[:-1]
            found = []
            fp, mine = rows[5].view(np.uint64), rows[2] == rows[4]
            for start, end in zip(starts, ends, strict=True):
                if end - start == 2:
                    a, b = fp[start:end]
                    if int(a ^ b).bit_count() <= radius:
                        found.append((fp[start:start + 1], fp[start + 1:end]))
                elif end - start > 2:
                    here = mine[start:end]
                    if here.any():
                        found.append(_forest(fp[start:end][here], fp[start:end][~here], radius))
            if found:
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (dealt.repartition(*cell).sortWithinPartitions(*cell)
            .mapInArrow(link, "a bigint, b bigint").distinct())


def components(links: DataFrame) -> DataFrame:
    """The smallest member of each node's group, over links (a, b); returns (node, root).

    Every round replaces each node's links by links to its smallest neighbour, first
    for larger neighbours, then for smaller ones, until only stars are left.  Rounds grow with
    the logarithm of a group's size, and all work is joins and minimums, so a group
    of any size is spread over all tasks.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .where("high != low").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
        large = (both.where("near > node").join(least, "node")
                 .select(F.col("near").alias("high"), F.col("least").alias("low")).distinct())
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (large.join(least, "high").select(
            F.explode(F.array(F.struct(F.col("low").alias("high"), F.col("least").alias("low")),
                              F.struct("high", F.col("least").alias("low")))).alias("e"))
                 .select("e.*").where("high != low").distinct())
        edges = stored(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.toDF("node", "root")
        before = now


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Fingerprint every text of ``docs`` and group those linked by near fingerprints.

    Reads ``doc_id`` and ``text``.  Returns doc_id, fp (the fingerprint as a signed number) and
    component_id, the smallest doc_id of the group, for every input row.  A null or
    empty text has fingerprint zero and is linked like any other.  Equal fingerprints
    are compared once, so thousands of copies cost no more than one.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = components(near_links(distinct.select("fp"), radius))
    rooted = (distinct.join(roots, distinct["fp"] == roots["node"], "left")
              .select("fp", "first_id", F.coalesce("root", "fp").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(least, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")

"""Near-duplicate documents by SimHash and a self-join of a binary trie.

A fingerprint has one bit for each of 64 votes over the hashes of a text's
shingles.  Two fingerprints link if few bits differ.  The links come from
walking pairs of trie nodes down together: a pair adds one to its differing
bits when the two sides turn apart and is dropped once the budget is spent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakcast.llm.components import connected_components
from peakcast.llm.texts import lower_words, map_texts, utf8
from peakcast.session import cut_lineage

SEED = 42
#: Shingles voted on at a time, which bounds the memory a very long text needs.
VOTES = 1 << 16
#: Node pairs a task expands at a time.
FRONTIER = 1 << 19


def text_fingerprint(text: bytes | None, shingle: int) -> int:
    """64-bit SimHash; a text without words has fingerprint zero."""
    words = lower_words(text)
    if not words:
        return 0
    width = min(shingle, len(words))
    count = len(words) - width + 1
    votes = np.zeros(64, np.int64)
    for start in range(0, count, VOTES):
        part = words[start:start + VOTES + width - 1]
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in zip(*(part[i:] for i in range(width)))]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > count).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fp``: every document's fingerprint as a signed long."""

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = np.array([text_fingerprint(t, shingle) for t in utf8(batch.column(1))], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return map_texts(docs, ["doc_id", "text"], "doc_id long, fp long", rows)


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components as the links (a, b), as one link from each node to a root."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        for side in (left, right):
            np.minimum.at(new, root[side], low)
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def trie_links(values: np.ndarray, cells: np.ndarray, prefix: int, distance: int) -> Iterator[tuple]:
    """Pairs of ``values`` (sorted, distinct) at most ``distance`` bits apart.

    ``cells`` names the pairs of ``prefix``-bit nodes to start from.  A node is
    a range of the sorted values.  Pairs wait on a stack in blocks, so memory
    stays bounded however many there are.
    """
    def start_of(node: np.ndarray, depth: int) -> np.ndarray:
        if depth == 0:
            return np.zeros(len(node), np.int64)
        return np.searchsorted(values, node << np.uint64(64 - depth))

    def end_of(node: np.ndarray, depth: int) -> np.ndarray:
        if depth == 0:
            return np.full(len(node), len(values))
        last = (node << np.uint64(64 - depth)) | np.uint64((1 << (64 - depth)) - 1)
        return np.searchsorted(values, last, side="right")

    left, right = cells[:, 0], cells[:, 1]
    apart = np.bitwise_count(left ^ right).astype(np.int64)
    pairs = np.stack([start_of(left, prefix), end_of(left, prefix),
                      start_of(right, prefix), end_of(right, prefix), apart], axis=1)
    stack = [(prefix, pairs)]
    while stack:
        depth, pairs = stack.pop()
        a0, a1, b0, b1, apart = pairs.T
        alive = (a1 > a0) & (b1 > b0) & (apart <= distance) & ~((a0 == b0) & (a1 - a0 == 1))
        pairs = pairs[alive]
        single = (pairs[:, 1] - pairs[:, 0] == 1) & (pairs[:, 3] - pairs[:, 2] == 1)
        x, y = values[pairs[single, 0]], values[pairs[single, 2]]
        near = np.bitwise_count(x ^ y) <= distance
        if near.any():
            yield x[near], y[near]
        pairs = pairs[~single]
        if not len(pairs):
            continue
        if len(pairs) > FRONTIER:
            stack += [(depth, block) for block in np.array_split(pairs, len(pairs) // FRONTIER + 1)]
            continue
        a0, a1, b0, b1, apart = pairs.T
        bit = np.uint64(1 << (63 - depth))
        above = np.uint64(((1 << depth) - 1) << (64 - depth))
        a_half = np.searchsorted(values, (values[a0] & above) | bit)
        b_half = np.searchsorted(values, (values[b0] & above) | bit)
        same = a0 == b0
        stack.append((depth + 1, np.concatenate([
            np.stack([a0, a_half, b0, b_half, apart], axis=1),
            np.stack([a_half, a1, b_half, b1, apart], axis=1),
            np.stack([a0, a_half, b_half, b1, apart + 1], axis=1),
            np.stack([a_half, a1, b0, b_half, apart + 1], axis=1)[~same]])))


def near_links(points: DataFrame, distance: int = 2, cell_size: int = 1 << 18) -> DataFrame:
    """Links ``a, b`` joining all fingerprints that chains of near pairs connect.

    The trie is cut at a depth that gives nodes of about ``cell_size``
    fingerprints, at least 5 bits.  Each fingerprint goes to the node pairs it
    belongs to and whose prefixes keep the budget; each task walks its pairs
    and returns a spanning forest of the links it finds, never all pairs.
    """
    prefix = max(5, int(np.ceil(np.log2(max(1, points.count()) / cell_size + 1))))
    flips = [0]
    for _ in range(distance):
        flips = sorted({f ^ (1 << i) for f in flips for i in range(prefix)} | set(flips))
    node = F.shiftrightunsigned("fp", 64 - prefix)
    dealt = points.select("fp", node.alias("p"), F.explode(F.array(*map(F.lit, flips))).alias("flip")).select(
        "fp", F.least("p", F.col("p").bitwiseXOR(F.col("flip"))).cast("long").alias("p"),
        F.greatest("p", F.col("p").bitwiseXOR(F.col("flip"))).cast("long").alias("q"))
    spread = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.stack([b.column(i).to_numpy() for i in range(3)], axis=1).view(np.uint64) for b in batches if b.num_rows]
        if not parts:
            return
        rows = np.concatenate(parts)
        values, cells = np.unique(rows[:, 0]), np.unique(rows[:, 1:], axis=0)
        a = b = np.zeros(0, np.uint64)
        for x, y in trie_links(values, cells, prefix, distance):
            a, b = np.concatenate([a, x]), np.concatenate([b, y])
            if len(a) > 4 * FRONTIER:
                a, b = forest(a, b)
        if len(a):
            a, b = forest(a, b)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return dealt.repartition(spread, "p", "q").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the least doc_id that links reach, the document's own if
    none.  Empty and null texts have fingerprint zero and link like any other.
    Rows that share a doc_id each keep their row; a null doc_id takes part, and
    is a component's id only where no other id is in it.  Other columns of
    ``docs`` are ignored; no rows give no rows.
    """
    marked = cut_lineage(fingerprints(docs, shingle))
    least = cut_lineage(marked.groupBy("fp").agg(F.min("doc_id").alias("least_id")))
    groups = connected_components(near_links(least.select("fp"), distance))
    of_point = least.join(groups, least.fp == groups.node, "left").select(
        "fp", "least_id", F.coalesce("component", "fp").alias("root"))
    smallest = of_point.groupBy("root").agg(F.min("least_id").alias("component_id"))
    ids = of_point.join(smallest, "root").select("fp", "component_id")
    return marked.join(ids, "fp").select("doc_id", "fp", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with only the least doc_id of each near-duplicate group.

    Columns stay as they are.  Rows that repeat a kept doc_id all stay, and so
    does a document without an id.
    """
    found = near_duplicates(docs, shingle, distance)
    gone = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)

"""How far the sources of a language differ in their words.

A term's share in a source is smoothed and rounded to a billionth.  Two sources
differ by the sum over all terms of the gap between their shares.  Going through
every term for every pair of sources is avoided by a frequent-pattern tree:

- A term's row lists its shares in the sources that use it, largest source first.
  Equal rows are one row with a multiplicity.
- For two sources and a term that neither uses, the gap is known beforehand.
  Every use corrects it by a summand that depends on one or two of the shares.
- Rows that begin alike share a path of the tree, so a node adds its corrections
  once for each of its ancestors, times the terms that pass through it.

Rows are dealt and sorted by their beginning, so that those of one path meet.  A
task adds up its tree whenever that has grown to a set size: corrections of
several trees simply add.  All numbers are whole, and their sums stay below a few
times a billion plus the number of terms, which floats still hold exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakcast.llm.texts import utf8
from peakcast.session import cut_lineage

#: A share of one, and what is added to each count.
UNIT, ADDED = 1_000_000_000, 5
#: Least documents of a language that hold a term, and terms listed for a source.
LEAST_DOCS, LISTED = 30, 50
#: Counts, or nodes of a tree, that a task gathers before it passes them on.
HELD = 400_000
#: Bytes of a term, with A-Z lower-cased; all others become spaces.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs`` of some rows each; sums over equal keys are the counts."""
    names = ["lang", "source", "term", "n", "docs"]

    def counted(held: dict[tuple[str, str], tuple[Counter, Counter]]) -> pa.RecordBatch:
        rows = [(*group, term, n, docs[term]) for group, (uses, docs) in held.items() for term, n in uses.items()]
        columns = list(zip(*rows)) if rows else [[]] * len(names)
        kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        lang, source, term, *numbers = (pa.array(c, k) for c, k in zip(columns, kinds))
        return pa.RecordBatch.from_arrays([lang, source, term.cast(pa.string()), *numbers], names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, new = defaultdict(lambda: (Counter(), Counter())), 0
        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8(batch.column(2))):
                uses, documents = held[lang, source]
                found, before = Counter(text.translate(TERM_BYTES).split()), len(uses)
                uses.update(found)
                documents.update(found.keys())
                new += len(uses) - before
                if new > HELD:
                    yield counted(held)
                    held.clear()
                    new = 0
        yield counted(held)

    return docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, n long, docs long")


def share(n: Column | int, total: Column, terms: Column) -> Column:
    """``1 + floor(UNIT * (n + ADDED) / (total + ADDED * terms))``, exactly."""
    wide = lambda c: (F.lit(c) if isinstance(c, int) else c).cast("decimal(20,0)")
    above, below = wide(n) + F.lit(ADDED), wide(total) + F.lit(ADDED) * wide(terms)
    part = F.call_function("div", (above * F.lit(UNIT)).cast("decimal(38,0)"), below.cast("decimal(38,0)"))
    return F.when(below > 0, part + 1).otherwise(1).cast("long")


class PatternTree:
    """A tree of term rows that arrive in order; nodes are numbered as they appear."""

    def __init__(self):
        self.nodes: list[tuple[int, int, int, int]] = []  # source, share, number of the node above, depth
        self.ending: list[int] = []  # terms whose row ends at the node
        self.row: list[tuple[int, int]] = []
        self.path: list[int] = []

    def add(self, row: list[tuple[int, int]], terms: int) -> None:
        common = 0
        while common < min(len(row), len(self.row)) and row[common] == self.row[common]:
            common += 1
        del self.path[common:]
        for depth in range(common, len(row)):
            self.nodes.append((*row[depth], self.path[-1] if depth else -1, depth))
            self.path.append(len(self.ending))
            self.ending.append(0)
        self.ending[self.path[-1]] += terms
        self.row = row

    def corrections(self, unused: np.ndarray) -> np.ndarray:
        """What the terms add to the gap of any two sources, whose shares of an unused term are given."""
        size, terms = len(unused), np.array(self.ending, np.int64)
        source, value, above, depth = np.array(self.nodes, np.int64).T
        for level in range(depth.max(), 0, -1):
            at = np.flatnonzero(depth == level)
            np.add.at(terms, above[at], terms[at])
        apart = np.abs(unused[:, None] - unused)
        sums = np.stack([np.bincount(source, terms * (np.abs(value - unused[other]) - apart[source, other]), size)
                         for other in range(size)], axis=1)
        node, up = np.arange(len(terms)), above
        while (climbs := up >= 0).any():
            node, up = node[climbs], up[climbs]
            a, b, x, y = source[node], source[up], value[node], value[up]
            both = np.abs(x - y) - np.abs(x - unused[b]) - np.abs(y - unused[a]) + apart[a, b]
            sums += np.bincount(a * size + b, terms[node] * both, size * size).reshape(size, size)
            up = above[up]
        return np.rint(sums + sums.T).astype(np.int64)


def pair_sums(rows: DataFrame, unused: DataFrame) -> DataFrame:
    """``lang, a, b, part``: what the terms of ``rows`` add to the gap of sources number a and b.

    ``rows`` has ``lang, row, terms``; ``unused`` has ``lang, shares``: the share of
    an unused term in each source.  Parts of equal keys add up to the correction.
    """
    sorted_rows = rows.join(unused, "lang").repartitionByRange("lang", "row").sortWithinPartitions("lang", "row")

    def summed(lang: str, tree: PatternTree, shares: list[int]) -> pa.RecordBatch:
        sums = tree.corrections(np.array(shares, np.int64))
        a, b = np.nonzero(sums)
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(a), pa.string()), pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)),
                                           pa.array(sums[a, b])], ["lang", "a", "b", "part"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, tree, shares = None, None, None
        for batch in batches:
            for i, (of, row, terms) in enumerate(zip(*(c.to_pylist() for c in batch.columns[:3]))):
                if tree is None or of != lang or len(tree.nodes) > HELD:
                    if tree is not None:
                        yield summed(lang, tree, shares)
                    lang, tree, shares = of, PatternTree(), batch.column(3)[i].as_py()
                tree.add([(r["source"], r["share"]) for r in row], terms)
        if tree is not None:
            yield summed(lang, tree, shares)

    return sorted_rows.select("lang", "row", "terms", "shares").mapInArrow(run, "lang string, a int, b int, part long")


def source_divergence(docs: DataFrame) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Null text, lang and source are read as empty.  Part ``pair`` ranks the
    language's other sources (``item``) by how far their words differ; part
    ``term`` the terms that the source uses more than the language does, up to
    ``LISTED``.  Terms count if ``LEAST_DOCS`` documents of the language hold
    them.  Ties go by item.  Repeated rows count as often as they occur.

    There is a row for every two sources of a language, so sources are taken to be
    few enough for such a table; one task holds that table for one language.
    """
    read = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = count_terms(read).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("uses"),
                                               F.collect_list(F.struct("source", "n")).alias("by_source")).where(F.col("docs") >= LEAST_DOCS)
    terms = cut_lineage(terms.drop("docs"))
    used = terms.select("lang", "term", "uses", F.inline("by_source").alias("source", "n"))

    langs = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("uses").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    largest_first = Window.partitionBy("lang").orderBy(F.desc("total"), "source")
    groups = read.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left") \
        .fillna(0, ["total", "kept", "lang_total"]).withColumn("number", F.row_number().over(largest_first) - 1) \
        .withColumn("unused", share(0, F.col("total"), F.col("kept")))
    groups = cut_lineage(groups)

    shares = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "number", share(F.col("n"), F.col("total"), F.col("kept")).alias("share"),
        share(F.col("uses"), F.col("lang_total"), F.col("kept")).alias("lang_share"))
    rows = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct(F.col("number").alias("source"), "share"))).alias("row")) \
        .groupBy("lang", "row").agg(F.count("*").alias("terms"))
    unused = groups.groupBy("lang").agg(F.transform(F.sort_array(F.collect_list(F.struct("number", "unused"))), lambda g: g["unused"]).alias("shares"))
    corrected = pair_sums(rows, unused).groupBy("lang", "a", "b").agg(F.sum("part").alias("corrected"))

    one = groups.select("lang", "source", "kept", F.col("number").alias("a"), F.col("unused").alias("unused_a"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("b"), F.col("unused").alias("unused_b"))
    gap = F.abs(F.col("unused_a") - F.col("unused_b")) * F.col("kept") + F.coalesce("corrected", F.lit(0))
    pairs = one.join(other, "lang").where("a <> b").join(corrected, ["lang", "a", "b"], "left") \
        .select("lang", "source", F.lit("pair").alias("part"), "item", gap.alias("value"))
    more = shares.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionAll(more.withColumn("rank", rank).where(F.col("rank") <= LISTED))

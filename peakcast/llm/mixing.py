"""Mixing sources to target sizes by entropy balancing.

Each document gets a rate, the number of times the mix should hold it.  The
rates stay as close to one as the targets allow, measured by relative entropy:
``min(2, exp(tilt * size))`` with one tilt per source, which Newton's method
finds from sums that Spark takes over all documents.  Rates are then rounded to
whole copies.  A source that must shrink thus gives up its long documents first.

Sources are few enough to have weights chosen for them, so one row per source
comes to the driver; nothing else does.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakcast.llm.texts import WORD
from peakcast.session import cut_lineage

WEIGHTS = (3, 1, 2)
MOST_COPIES = 2
NEWTON_STEPS = 40
#: Parts into which each search round splits the range of a rounding threshold, and rounds.
PARTS, ROUNDS = 64, 5


def share_targets(sizes: list[int], weights: list[float], total: float) -> list[float]:
    """``total`` shared by weight; what exceeds ``MOST_COPIES`` times a size is shared again."""
    caps = np.array(sizes, float) * MOST_COPIES
    weights, targets, open_ = np.array(weights, float), np.zeros(len(sizes)), caps > 0
    while open_.any():
        left = total - targets[~open_].sum()
        share = left * weights / weights[open_].sum()
        over = open_ & (share >= caps)
        if not over.any():
            targets[open_] = share[open_]
            break
        targets[over] = caps[over]
        open_ &= ~over
    return targets.tolist()


def _by_source(df: DataFrame, values: dict[str, list[float]]) -> DataFrame:
    """``df`` with one more column per entry, looked up by its column ``s``."""
    names = list(values)
    rows = [(i, *map(float, row)) for i, row in enumerate(zip(*values.values()))]
    table = df.sparkSession.createDataFrame(rows, "s int, " + ", ".join(f"{n} double" for n in names))
    return df.join(table, "s")


def tilts(sizes: DataFrame, totals: list[int], targets: list[float]) -> list[float]:
    """The tilt of each source, in units of one over its mean size.

    ``sizes`` has ``s, size, n, mean``: how many documents of a source have a size.
    Newton's steps that leave the bracket around the root are halved back into it.
    """
    low, high = np.full(len(totals), -1e3), np.full(len(totals), 1e3)
    tilt = np.zeros(len(totals))
    goal = np.array(targets)
    for _ in range(NEWTON_STEPS):
        x = F.col("size") / F.col("mean")
        rate = F.exp(F.least(F.col("tilt") * x, F.lit(math.log(MOST_COPIES))))
        moving = F.when(F.col("tilt") * x < math.log(MOST_COPIES), rate * x).otherwise(0.0)
        sums = _by_source(sizes, {"tilt": tilt}).groupBy("s").agg(
            F.sum(F.col("n") * F.col("size") * rate).alias("have"), F.sum(F.col("n") * F.col("size") * moving).alias("slope"))
        have, slope = np.array(totals, float), np.zeros(len(totals))
        for r in sums.collect():
            have[r.s], slope[r.s] = r.have, r.slope
        off = have - goal
        if (np.abs(off) <= 1e-6 * np.maximum(goal, 1)).all():
            break
        high, low = np.where(off > 0, tilt, high), np.where(off <= 0, tilt, low)
        step = tilt - off / np.maximum(slope, 1e-9)
        inside = (step > low) & (step < high)
        tilt = np.where(np.abs(off) <= 1e-6 * np.maximum(goal, 1), tilt, np.where(inside, step, (low + high) / 2))
    return tilt.tolist()


def thresholds(docs: DataFrame, goal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per source, the threshold under which ``draw`` adds a copy, and the words so added.

    Each round sums sizes in equal parts of the range that still holds the
    threshold, until the documents in it hardly differ.
    """
    low, width, below = np.full(len(goal), -1.0), 2.0 + 1e-9, np.zeros(len(goal))
    for _ in range(ROUNDS):
        part = F.floor((F.col("draw") - F.col("low")) / (width / PARTS)).cast("int")
        sums = np.zeros((len(goal), PARTS))
        for r in _by_source(docs, {"low": low}).withColumn("part", part).where(F.col("part").between(0, PARTS - 1)) \
                .groupBy("s", "part").agg(F.sum("size").alias("words")).collect():
            sums[r.s, r.part] = r.words
        upto = below[:, None] + np.concatenate([np.zeros((len(goal), 1)), np.cumsum(sums, axis=1)], axis=1)
        chosen = np.minimum((upto[:, 1:] <= goal[:, None]).sum(axis=1), PARTS - 1)
        width /= PARTS
        low, below = low + chosen * width, upto[np.arange(len(goal)), chosen]
        last = upto[np.arange(len(goal)), chosen + 1]
    take = last - goal < goal - below
    return np.where(take, low + width, low), np.where(take, last, below)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, share: float = 1.5, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for every row of ``docs``.

    ``size`` counts words (null text: 0).  Sources in code point order, null last,
    take ``weights`` in turn and share ``share`` times all words; none gets more
    than ``MOST_COPIES`` times its own.  Copies depend on the rows alone, so reruns
    agree and rows equal in doc_id and size get equal copies.  Documents without
    words have rate one.
    """
    sized = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    found = sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()
    found.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
    if not found:
        return sized.select("*", F.lit(0).cast("long").alias("source_size"), F.lit(0.0).alias("target"), F.lit(0).alias("copies"))
    totals = [r.words for r in found]
    means = [max(r.words / r.n, 1e-9) for r in found]
    targets = share_targets(totals, [weights[i % len(weights)] for i in range(len(found))], share * sum(totals))
    numbers = docs.sparkSession.createDataFrame([(i, r.source) for i, r in enumerate(found)], "s int, _source string")
    placed = sized.join(numbers, sized["source"].eqNullSafe(numbers["_source"])).drop("_source")
    counted = cut_lineage(_by_source(placed.groupBy("s", "size").agg(F.count("*").alias("n")), {"mean": means}))
    tilt = tilts(counted, totals, targets)

    full = [float(t >= MOST_COPIES * n > 0) for t, n in zip(targets, totals)]
    rate = F.when(F.col("full") == 1, float(MOST_COPIES)).otherwise(
        F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(math.log(MOST_COPIES)))))
    chance = F.pmod(F.xxhash64("doc_id", "size", F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    rated = _by_source(placed, {"tilt": tilt, "mean": means, "full": full}).withColumn("rate", rate) \
        .withColumn("whole", F.floor(F.col("rate") + 1e-9).cast("int")) \
        .withColumn("draw", F.when(F.col("whole") >= MOST_COPIES, 1.0).otherwise(chance - (F.col("rate") - F.col("whole")))) \
        .withColumn("long", F.col("size") > F.col("mean"))
    rated = cut_lineage(rated.select("doc_id", "source", "size", "s", "rate", "whole", "draw", "long"))
    # Long documents are rounded to their own sum first; short ones then make up the difference.
    sums = {(r.s, r.long): r for r in rated.groupBy("s", "long").agg(
        F.sum(F.col("size") * F.col("whole")).alias("whole"), F.sum(F.col("size") * F.col("rate")).alias("rated")).collect()}
    part = lambda name, long: np.array([float(getattr(sums.get((i, long)), name, 0.0)) for i in range(len(found))])
    free = rated.where(F.col("whole") < MOST_COPIES)
    cut_long, added = thresholds(free.where("long"), part("rated", True) - part("whole", True))
    cut_short, _ = thresholds(free.where("not long"), np.array(targets) - part("whole", True) - added - part("whole", False))
    extra = (F.col("whole") < MOST_COPIES) & (F.col("draw") < F.when(F.col("long"), F.col("cut_long")).otherwise(F.col("cut_short")))
    return _by_source(rated, {"cut_long": cut_long, "cut_short": cut_short, "source_size": totals, "target": targets}).select(
        "doc_id", "source", "size", F.col("source_size").cast("long").alias("source_size"), "target",
        (F.col("whole") + extra.cast("int")).alias("copies"))


def mixed_documents(docs: DataFrame, share: float = 1.5) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it has copies; columns stay.

    Rows that share a doc_id, or have none, are all taken as often as the one of
    them with the most copies.  Null and empty texts add no words and stay.
    """
    copies = mix_sources(docs, share).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    # The row goes along as one column, so that its names can't clash with those of ``copies``.
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(copies, F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
    taken = joined.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("copy"))
    return taken.select(*(F.col("row")[c].alias(c) for c in docs.columns))

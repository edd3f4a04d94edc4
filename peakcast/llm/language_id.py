"""Language identification by rank-order profiles.

A language's profile is the list of its most frequent letter n-grams, commonest
first.  A text gets such a list too, and the language whose places differ least
from the text's, summed over the text's n-grams, is the answer.  An n-gram that a
profile lacks counts as far out of place as the profile is long.

N-grams have one to three letters and stay within a word, whose ends count as one
letter each.  Three code points fit in a long, so an n-gram is a number.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: N-grams of a profile.
PLACES = 400
#: Stands for a word's end; no letter has this code point.
EDGE = 1
#: Code points of a text that are looked at together, and n-grams that a task counts before it passes them on.
TOGETHER, HELD = 1 << 20, 1 << 20
UNKNOWN = "und"


class Profiles(NamedTuple):
    """``places[i, j]``: where language j lists n-gram i, or ``PLACES`` if it doesn't."""

    langs: list[str]
    grams: np.ndarray
    places: np.ndarray


@cache
def letters() -> np.ndarray:
    """Every code point's lower-case letter; ``EDGE`` for what is no letter."""
    table = np.full(0x110000, EDGE, np.int64)
    for code in range(len(table)):
        if chr(code).isalpha():
            table[code] = ord(chr(code).lower()[0])
    return table


def add_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct numbers of all parts and the sums of their counts."""
    if len(parts) == 1:
        return parts[0]
    grams, counts = (np.concatenate(c) for c in zip(*parts))
    order = np.argsort(grams, kind="stable")
    grams, counts = grams[order], counts[order]
    begins = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[:len(grams)])
    return grams[begins], np.add.reduceat(counts, begins) if len(begins) else counts


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's n-grams in ascending order and how often it has each."""
    parts, before = [], np.array([EDGE])
    for at in range(0, len(text) + 1, TOGETHER):
        piece = text[at:at + TOGETHER].encode("utf-32-le")
        closing = np.full(int(at + TOGETHER > len(text)), EDGE)
        codes = np.concatenate([before, letters()[np.frombuffer(piece, "<u4")], closing])
        codes = codes[np.append(True, (codes[1:] != EDGE) | (codes[:-1] != EDGE))]
        new = codes[len(before):]
        pairs = (codes[:-1] << 21 | codes[1:])[len(before) - 1:]
        triples = (codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:])[codes[1:-1] != EDGE]
        parts.append(np.unique(np.concatenate([new[new != EDGE], pairs, triples]), return_counts=True))
        before = codes[-2:]
    return add_up(parts)


def count_grams(texts: DataFrame) -> DataFrame:
    """``lang, gram, n`` of the ``lang, text`` rows; sums of a task's rows, so several rows may share a key."""

    def counted(held: dict[str, list]) -> pa.RecordBatch:
        sums = {lang: add_up(parts) for lang, parts in held.items()}
        langs = np.repeat(np.array(list(sums), object), [len(g) for g, _ in sums.values()])
        grams, counts = (np.concatenate([s[i] for s in sums.values()] or [[]]).astype(np.int64) for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = gram_counts(text)
                held.setdefault(lang, []).append(found)
                size += len(found[0])
                if size > HELD:
                    held = {k: [add_up(parts)] for k, parts in held.items()}
                    size = sum(len(parts[0][0]) for parts in held.values())
                    if size > HELD // 2:
                        yield counted(held)
                        held, size = {}, 0
        yield counted(held)

    return texts.mapInArrow(run, "lang string, gram long, n long")


def learn_profiles(docs: DataFrame) -> Profiles:
    """The profile of every language in ``lang`` from the whole texts of ``docs``.

    Rows without a lang or text teach nothing; n-grams that are equally frequent
    are listed by code point.  A profile takes a few kilobytes, and one for each
    language code goes to the driver and to the tasks.
    """
    counted = count_grams(docs.select("lang", "text").where("lang is not null and text is not null")).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = counted.withColumn("place", place).where(F.col("place") <= PLACES).select("lang", "gram", "place").collect()
    langs, grams = sorted({r.lang for r in rows}), np.array(sorted({r.gram for r in rows}), np.int64)
    places = np.full((len(grams), len(langs)), PLACES, np.int32)
    number = {lang: i for i, lang in enumerate(langs)}
    places[np.searchsorted(grams, [r.gram for r in rows]), [number[r.lang] for r in rows]] = [r.place - 1 for r in rows]
    return Profiles(langs, grams, places)


def nearest(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The language least out of place, and how near it is: 1 if all places agree, 0 if it shares no n-gram."""
    grams, counts = gram_counts(text or "")
    if not profiles.langs or not (grams < 1 << 21).any():
        return UNKNOWN, 0.0
    grams = grams[np.argsort(-counts, kind="stable")[:PLACES]]
    at = np.minimum(np.searchsorted(profiles.grams, grams), len(profiles.grams) - 1)
    listed = profiles.places[at]
    absent = (listed == PLACES) | (profiles.grams[at] != grams)[:, None]
    apart = np.where(absent, PLACES, np.abs(listed - np.arange(len(grams))[:, None])).sum(axis=0)
    best = int(apart.argmin())
    return profiles.langs[best], 1 - float(apart[best]) / (PLACES * len(grams))


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``, by its whole text.

    Null texts and texts without a letter are ``und`` with score 0, and so are all
    texts if no language was learned.  Equal texts get equal answers; of equally
    near languages the first by code is chosen.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(text, profiles) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")

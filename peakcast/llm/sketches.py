"""Threshold-scaled sketches: document fingerprints of all small shingle hashes.

A sketch keeps every hash below a fixed fraction of the hash range, so it grows
with its text, sketches of parts merge into the sketch of the whole, and the
share of a small text's hashes found in a large one estimates containment.  The
least hash always stays, so only a text without words has an empty sketch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakcast.llm.texts import lower_words

SHINGLE = 5
#: One in so many hashes stays.
SCALE = 4
REMEMBERED = 400_000
#: Odd multipliers that tell the places in a shingle apart.
PLACES = np.array([2 * pow(3, 17 * i + 40, 1 << 63) + 1 for i in range(SHINGLE)], np.uint64)


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a limit."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


def sketch(text: bytes, known: WordHashes) -> np.ndarray:
    """Sorted distinct 32-bit heads of the kept shingle hashes."""
    words = lower_words(text)
    if not words:
        return np.zeros(0, np.uint32)
    each = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    mixed = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        mixed += each[i:len(each) - width + 1 + i] * PLACES[i]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    heads = ((mixed ^ (mixed >> np.uint64(32))) >> np.uint64(32)).astype(np.uint32)
    return np.unique(np.append(heads[heads < (1 << 32) // SCALE], heads.min()))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the smaller text's shingles that the other one holds."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def to_text(sketched: np.ndarray) -> str:
    return sketched.astype(">u4").tobytes().hex()


def with_next(docs: DataFrame) -> tuple[DataFrame, int]:
    """Rows ``part, ahead, doc_id, text`` that set each document beside its successor.

    Parts are ranges of doc_id that begin at ids of the table.  The document that
    begins a part also goes, marked ``ahead``, to the part before, and the first
    of all to the last; so each text moves once and no task sees more than a part.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*(F.lit(i / parts) for i in range(1, parts))) if parts > 1 else F.array(F.lit(0.5))
    found = docs.agg(F.percentile_approx("doc_id", shares, 10_000).alias("cuts"), F.min("doc_id").alias("least")).first()
    cuts, least = np.unique(np.array(found.cuts or [], np.int64)), found.least

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            known = np.asarray(ids.is_valid())
            value = ids.fill_null(0).to_numpy()
            part = np.where(known, np.searchsorted(cuts, value, side="right"), len(cuts))
            begins = np.flatnonzero(known & np.isin(value, cuts))
            first = np.flatnonzero(known & (value == least)) if least is not None else np.flatnonzero(~known)
            row = np.concatenate([np.arange(len(value)), begins, first])
            to = np.concatenate([part, part[begins] - 1, np.full(len(first), len(cuts))])
            ahead = np.arange(len(row)) >= len(value)
            picked = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(to.astype(np.int32)), pa.array(ahead), *picked.columns],
                                             ["part", "ahead", "doc_id", "text"])

    return docs.select("doc_id", "text").mapInArrow(deal, "part int, ahead boolean, doc_id long, text string"), parts


def fingerprints(docs: DataFrame) -> DataFrame:
    """Each document's sketch beside those of an edited text and of the next document.

    The edited text has its last half (rounded down, in code points) replaced by
    as much of the next document's beginning, or all of that one if shorter.
    Next is by ascending doc_id, after the last comes the first; rows without an
    id come last, rows with equal ids by text.  Null texts are empty.  Columns:
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``; other columns of ``docs`` are ignored.
    """
    rows, parts = with_next(docs)
    ordered = rows.repartition(parts, "part").sortWithinPartitions("part", "ahead", F.col("doc_id").asc_nulls_last(), "text")
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        before = None
        for batch in batches:
            done = []
            for part, ahead, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if ahead and (before is None or before[0] != part):
                    continue
                text = text or ""
                own = sketch(text.encode(), known)
                if before is not None and before[0] == part:
                    _, last_id, last, its = before
                    half = len(last) // 2
                    edited = (last[:len(last) - half] + text[:half]).encode()
                    new = sketch(edited, known)
                    done.append((last_id, len(last), hashlib.sha256(edited).hexdigest(), to_text(its), to_text(new),
                                 likeness(its, new), likeness(its, own)))
                before = None if ahead else (part, doc_id, text, own)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*done) if done else ((),) * 7, kinds)], names)

    return ordered.mapInArrow(run, schema)

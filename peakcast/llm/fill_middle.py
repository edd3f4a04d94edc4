"""Fill-in-the-middle examples, cut at token counts that chunks remember.

A text is cut at two of its tokens into prefix, middle and suffix, which are
written in another order so that a model learns to fill gaps.  A token is a word
with the white space before it, or the white space that ends the text.

Texts of a corpus share long passages.  A rolling hash therefore splits each text
into chunks where its own content says so: a shared passage gives the same chunks
wherever it stands.  What a chunk adds to the counts is kept under its content, and
a cut is found by adding chunks up and reading only the one that holds it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakcast.llm.texts import utf8

MARKS = PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of the texts that are reordered, and percent of those with the suffix first.
REORDERED, SUFFIX_FIRST = 50, 80
#: Bytes that the rolling hash sees, and how many bytes a chunk has on average.
WINDOW, CHUNK = 16, 512
#: Chunks that a task remembers, and the most bytes of one.
REMEMBERED, LONGEST = 100_000, 16 * CHUNK
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


@cache
def byte_hashes() -> np.ndarray:
    return np.frombuffer(b"".join(sha256(bytes([b])).digest()[:4] for b in range(256)), "<u4")


def chunks(text: bytes) -> list[bytes]:
    """The text in pieces that end where the hash of the last ``WINDOW`` bytes is a multiple of ``CHUNK``.

    Of neighbouring places that all qualify, as in runs of one character, only the first ends a piece.
    """
    rolled = byte_hashes()[np.frombuffer(text, np.uint8)]
    width = 1
    while width < WINDOW:
        rolled[width:] += rolled[:-width] << np.uint32(width)
        width *= 2
    ends = rolled >> np.uint32(WINDOW) & np.uint32(CHUNK - 1) == 0
    ends[1:] &= ~ends[:-1]
    cuts = [0, *(np.flatnonzero(ends) + 1).tolist(), len(text)]
    return [text[a:b] for a, b in pairwise(cuts) if a < b]


class ChunkCounts(dict):
    """Of each chunk: how many words begin or go on in it, and whether it begins and ends inside one."""

    def __missing__(self, chunk: bytes) -> tuple[int, bool, bool]:
        words = len(chunk.split())
        found = words, not chunk[:1].isspace(), not chunk[-1:].isspace()
        if len(chunk) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[chunk] = found
        return found


class TokenPlaces:
    """The tokens of one text: ``count`` of them, and the byte at which any number of them ends."""

    def __init__(self, text: bytes, known: ChunkCounts):
        self.text, self.chunks = text, chunks(text)
        parts = [known[c] for c in self.chunks]
        # A word that goes on from the chunk before was counted there.
        self.goes_on = [False, *(a[2] and b[1] for a, b in pairwise(parts))]
        self.words = [0, *accumulate(p[0] - on for p, on in zip(parts, self.goes_on))]
        self.count = self.words[-1] + (bool(parts) and not parts[-1][2])

    def end(self, tokens: int) -> int:
        """Where the first ``tokens`` tokens end."""
        if tokens == 0 or tokens == self.count:
            return len(self.text) if tokens else 0
        at = int(np.searchsorted(self.words, tokens)) - 1
        skip = tokens - self.words[at] + self.goes_on[at]
        start = sum(map(len, self.chunks[:at]))
        for word in WORD.finditer(self.text, start):
            skip -= 1
            if not skip:
                return word.end()
        raise ValueError(f"the text has fewer than {tokens} tokens")


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2**32 that the seed and the document's id alone decide."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def reorder(doc_id: int | None, text: bytes, known: ChunkCounts, seed: int) -> tuple[int, str, int | None, int | None, bytes]:
    """Number of tokens, form, code points of prefix and middle, and the new text."""
    places = TokenPlaces(text, known)
    one, two, whether, which = draws(doc_id, seed)
    if not text or whether % 100 >= REORDERED or any(m.encode() in text for m in MARKS):
        return places.count, "plain", None, None, text
    first, last = (places.end(n) for n in sorted((one % (places.count + 1), two % (places.count + 1))))
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    form = "spm" if which % 100 < SUFFIX_FIRST else "psm"
    start = [(PREFIX, prefix), (SUFFIX, suffix)]
    parts = [*(start if form == "psm" else start[::-1]), (MIDDLE, middle)]
    return places.count, form, len(prefix.decode()), len(middle.decode()), b"".join(m.encode() + part for m, part in parts)


def fill_in_middle(docs: DataFrame, seed: int = 42) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain`` for texts that stay as they are: half of them, empty ones (null is
    empty) and those that hold a mark themselves.  Cuts depend on the doc_id and
    the text alone, so rows equal in both get equal results; rows without an id
    share one draw.
    """
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ChunkCounts()
        for batch in batches:
            ids = batch.column(0).to_pylist()
            rows = [(i, *reorder(i, text or b"", known, seed)) for i, text in zip(ids, utf8(batch.column(1)))]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * len(kinds), kinds)]
            yield pa.RecordBatch.from_arrays([*columns[:-1], columns[-1].cast(pa.string())], names)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    part = lambda i: F.get(F.split(output, "|".join(MARKS)), F.lit(i))
    return F.when(form == "plain", output).when(form == "psm", F.concat(part(1), part(3), part(2))) \
        .otherwise(F.concat(part(2), part(3), part(1)))

"""Exact token counts of every prefix, by dynamic programming over a text.

Merges of the piece vocabulary never cross the start of a word, so the count up
to a word's end is the count up to the word before plus the word's own.  The
table of these sums answers how long a text is, how many tokens a cut leaves and
where to cut for a budget; only the word that a cut splits is looked at again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from peakcast.llm.texts import map_texts

#: Words whose counts a task remembers.
REMEMBERED = 500_000


class PrefixCounts:
    """Counts tokens of texts and of their prefixes under one piece vocabulary.

    ``model`` is the content of the vocabulary's file.
    """

    #: A word with the spaces before it; the text starts as if after a space.
    word = re.compile(r" *[^ ]+| +$")

    def __init__(self, model: bytes):
        self.model, self.known, self.pieces = model, {"": 1}, None

    def __reduce__(self):
        return PrefixCounts, (self.model,)

    def count(self, words: list[str]) -> list[int]:
        """Tokens of each word, given without its leading space, which alone is one."""
        missing = list({w for w in words if w not in self.known})
        if missing:
            if self.pieces is None:
                self.pieces = sentencepiece.SentencePieceProcessor(model_proto=self.model)
            if len(self.known) + len(missing) > REMEMBERED:
                self.known = {"": 1}
                missing = [w for w in set(words) if w]
            self.known.update(zip(missing, map(len, self.pieces.encode(missing, num_threads=1))))
        return [self.known[w] for w in words]

    def words(self, text: str) -> list[str]:
        text = text.replace("▁", " ")
        if "  " in text or text[:1] == " " or text[-1:] == " ":
            return [w[1:] for w in self.word.findall(" " + text)]
        return text.split(" ") if text else []

    def table(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Where prefixes end, in code points from 0, and the tokens up to there."""
        words = self.words(text)
        ends = np.cumsum([0] + [len(w) + 1 for w in words]) - 1
        ends[0] = 0
        return ends, np.cumsum([0] + self.count(words))

    def prefix(self, text: str, chars: int, table: tuple[np.ndarray, np.ndarray] | None = None) -> int:
        """Tokens of the first ``chars`` code points."""
        ends, counts = table or self.table(text)
        at = int(np.searchsorted(ends, min(chars, len(text)), side="right")) - 1
        start = int(ends[at])
        if start == min(chars, len(text)):
            return int(counts[at])
        part = text[start:chars].replace("▁", " ")
        return int(counts[at]) + self.count([part[1:] if at else part])[0]

    def longest_prefix(self, text: str, budget: int) -> int:
        """The most code points, up to a word's end, that take at most ``budget`` tokens."""
        ends, counts = self.table(text)
        return int(ends[np.searchsorted(counts, budget, side="right") - 1])


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row's whole text (null: empty)."""
    counts = PrefixCounts(model)

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        tokens = [int(counts.table(t)[1][-1]) for t in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(tokens, pa.int64())],
            ["doc_id", "n_bytes", "n_tokens"])

    return map_texts(docs, ["doc_id", "text"], "doc_id long, n_bytes long, n_tokens long", rows)


def cut_to_budget(docs: DataFrame, model: bytes, budget: int) -> DataFrame:
    """``doc_id, text``: each text up to the last word that ``budget`` tokens hold."""
    counts = PrefixCounts(model)

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        cut = [t[:counts.longest_prefix(t, budget)] for t in texts]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cut, pa.string())], ["doc_id", "text"])

    return map_texts(docs, ["doc_id", "text"], "doc_id long, text string", rows)

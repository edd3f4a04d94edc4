"""Packing documents into training sequences by the sum-of-squares rule.

Texts become token ids, documents longer than a sequence are cut, and each piece
goes to the open sequence that leaves the smallest sum of squares of the number
of open sequences per remaining gap.  That keeps many different gaps open, so a
later piece finds one that fits.
"""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakcast.llm.texts import map_texts
from peakcast.session import cut_lineage

#: How the byte-level vocabulary splits texts before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Chunks of text whose ids a task remembers.
REMEMBERED = 300_000
#: Documents one task packs, on average; the sequences it leaves part-filled are few beside them.
SHARD = 12_000


class TokenIds(dict):
    """Token ids as little-endian 32-bit bytes, by chunk of text after a space.

    A single space between two other characters always starts a token, so the
    chunks between such spaces have ids of their own and can be remembered.
    """

    unsafe = re.compile(r"\s | \s")
    safe_space = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, ranks: str):
        super().__init__()
        self.ranks, self.encoding = ranks, None

    def __reduce__(self):
        return TokenIds, (self.ranks,)

    def open(self) -> None:
        pairs = map(bytes.split, self.ranks.encode().splitlines())
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table,
                                          special_tokens={END_OF_TEXT: len(table)})

    def encode(self, text: str) -> bytes:
        return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[chunk] = array("I", self.encoding.encode_ordinary(" " + chunk)).tobytes()
        return ids

    def document(self, text: str | None) -> bytes:
        if self.encoding is None:
            self.open()
        if not text:
            return b""
        if END_OF_TEXT in text:
            return self.encode(text)
        first, *rest = self.safe_space.split(text) if self.unsafe.search(text) else text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


def token_pieces(docs: DataFrame, ranks: str, limit: int = 1024, end: int = 2) -> DataFrame:
    """``doc_id, n_ids, crcs``: each document's ids, ``end`` included, and a checksum per piece.

    ``ranks`` is the text of a file of base64 tokens and their ranks.  Documents
    of more than ``limit`` ids are cut into pieces of ``limit``, the first shorter.
    """
    known, last = TokenIds(ranks), array("I", [end]).tobytes()

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes, crcs = [], []
        for text in batch.column(1).to_pylist():
            ids = known.document(text) + last
            size = len(ids) // 4
            cuts = [0, *range((size - 1) % limit + 1, size + 1, limit)]
            sizes.append(size)
            crcs.append([zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(cuts, cuts[1:])])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()),
                                          pa.array(crcs, pa.list_(pa.int64()))], ["doc_id", "n_ids", "crcs"])

    return map_texts(docs, ["doc_id", "text"], "doc_id long, n_ids long, crcs array<long>", rows)


def pack(sizes: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed in the order given.

    A new sequence opens only for a piece that fits in no open one.
    """
    count = np.zeros(limit + 1, np.int64)
    opened: list[list[int]] = [[] for _ in range(limit + 1)]
    place, offset, bins = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), 0
    for i, size in enumerate(sizes.tolist()):
        gap = limit
        if size < limit and count[size:limit].any():
            # Half the change of the sum, were the piece put where the gap is size, size + 1, ...
            change = np.where(count[size:limit] > 0, count[:limit - size] - count[size:limit] + 1.0, np.inf)
            change[0] -= 0.5
            gap = size + int(change.argmin())
        if gap < limit:
            place[i] = opened[gap].pop()
            count[gap] -= 1
        else:
            place[i], bins = bins, bins + 1
        offset[i], left = limit - gap, gap - size
        if left:
            opened[left].append(int(place[i]))
            count[left] += 1
    return place, offset


def pack_documents(docs: DataFrame, ranks: str, limit: int = 1024, end: int = 2, shard: int = SHARD) -> DataFrame:
    """One row per piece of every document, with its place in a sequence.

    Columns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    Null and empty texts are the end id alone.  Rows that share a doc_id, or have
    none, are packed one by one; other columns are ignored.  Documents are dealt
    to tasks by a hash of their ids and packed there from the longest piece down.
    """
    pieces = cut_lineage(token_pieces(docs, ranks, limit, end))
    shards = -(-pieces.count() // shard) or 1
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("crcs")[0])), F.lit(shards)))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"

    def place(table: pa.Table) -> pa.Table:
        frame = table.select(["doc_id", "n_ids", "crcs"]).to_pandas()
        frame["head"] = (frame.n_ids - 1) % limit + 1
        frame["crc"] = frame.crcs.map(lambda c: c[0])
        frame = frame.sort_values(["head", "doc_id", "n_ids", "crc"], ascending=[False, True, True, True], ignore_index=True)
        number, offset = pack(frame["head"].to_numpy(), limit)
        counts = frame.crcs.map(len).to_numpy()
        row = np.repeat(np.arange(len(frame)), counts)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        head, first = frame["head"].to_numpy()[row], piece == 0
        own = number.max() + np.cumsum(~first)
        base = int(table.column("shard")[0].as_py()) << 40
        return pa.table({
            "doc_id": pa.array(frame.doc_id, pa.int64(), from_pandas=True).take(pa.array(row)),
            "piece": pa.array(piece, pa.int32()), "start": np.where(first, 0, head + (piece - 1) * limit),
            "length": np.where(first, head, limit), "ids_crc32": np.concatenate(frame.crcs.to_list()).astype(np.int64),
            "sequence_id": base + np.where(first, number[row], own), "offset": np.where(first, offset[row], 0)})

    return dealt.groupBy("shard").applyInArrow(place, schema)

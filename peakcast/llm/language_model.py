"""Scoring texts with a trigram model of the corpus itself.

Every word, pair and triple of the training texts counts, however rare, so the
model grows with the corpus and is never in one place.  It lies in shards by the
hash of the context; each is a trie of its contexts and all their successors.
Texts are read once, into bundles of numbered words.  A bundle sends each distinct
n-gram once to the shard of its context.  The shard builds its trie from those of
the training texts, looks up all of them, and answers every bundle with what it
needs to score its texts: exact counts of single words, quantised probabilities of
the others.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakcast.llm.ngram_trie import CONTEXT_BITS, VALUES, WORD_BITS, Trie
from peakcast.llm.texts import lower_words, utf8

#: Words of a bundle, unless one text has more, and bytes of text whose n-grams a shard gets on average.
TOGETHER, SHARD_BYTES = 500_000, 16 << 20
#: What each seen n-gram's count gives to the successors not seen after its context.
DISCOUNT = 0.5
#: Not words, as they are empty or a space: before and after each text.
START, END = b"", b" "
BUNDLE = pa.schema([("bundle", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("train", pa.list_(pa.bool_())),
                    ("sizes", pa.list_(pa.int32())), ("words", pa.binary()), ("said", pa.binary())])
BLOCK = pa.schema([("part", pa.int32()), ("bundle", pa.int64()), ("words", pa.binary()), ("uses", pa.binary()),
                   ("grams", pa.binary()), ("counts", pa.binary())])
ANSWER = pa.schema([("bundle", pa.int64()), ("part", pa.int32()), ("uses", pa.binary()), ("chances", pa.binary()), ("rests", pa.binary()),
                    ("tokens", pa.int64()), ("distinct", pa.int64())])
SCORE = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()),
                   ("base_score", pa.float64()), ("score", pa.float64())])
SPARK = {pa.int32(): "int", pa.int64(): "long", pa.float64(): "double", pa.binary(): "binary",
         pa.list_(pa.int64()): "array<long>", pa.list_(pa.bool_()): "array<boolean>", pa.list_(pa.int32()): "array<int>"}


def ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {SPARK[f.type]}" for f in schema)


def word_hash(word: bytes) -> int:
    """56 bits: one less byte for each word that is sent, and still hardly two alike among billions."""
    return xxhash.xxh64_intdigest(word) >> 8


def pack(values: np.ndarray) -> bytes:
    """The array compressed, first bytes of all values first: sorted and small values take little room."""
    columns = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(columns.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, kind: np.dtype | str) -> np.ndarray:
    size, kind = int.from_bytes(data[:8], "little"), np.dtype(kind)
    columns = pa.decompress(data[8:], decompressed_size=size * kind.itemsize, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(columns, np.uint8).reshape(kind.itemsize, size).T).view(kind).reshape(size)


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending numbers as their steps."""
    return pack(np.diff(values, prepend=values.dtype.type(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, "<u8"), dtype="<u8")


def bundles(docs: DataFrame) -> DataFrame:
    """Texts as numbers into the bundle's own list of word hashes, two starts before and an end after each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        name = TaskContext.get().partitionId() << 32
        for batch in batches:
            rows, last = list(zip(batch.column(0).to_pylist(), utf8(batch.column(1)), batch.column(2).to_pylist())), batch.num_rows - 1
            ids, held, waiting = defaultdict(), [], 0
            for i, (doc_id, text, train) in enumerate(rows):
                if not held:
                    ids = defaultdict()
                    ids.default_factory = ids.__len__
                    start, end = ids[START], ids[END]
                said = [start, start, *map(ids.__getitem__, lower_words(text)), end]
                held.append((doc_id, train, len(said) - 2, np.array(said, "<u4")))
                waiting += len(said)
                if waiting >= TOGETHER or i == last:
                    words = np.fromiter(map(word_hash, ids), "<u8", len(ids))
                    doc_ids, trains, sizes, texts = zip(*held)
                    yield pa.RecordBatch.from_pylist([{"bundle": name, "doc_ids": doc_ids, "train": trains, "sizes": sizes,
                                                       "words": pack(words), "said": pack(np.concatenate(texts))}], BUNDLE)
                    name, held, waiting = name + 1, [], 0

    return docs.mapInArrow(run, ddl(BUNDLE))


def mixed(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hashes of pairs of hashes."""
    x = first * np.uint64(0x9E3779B97F4A7C15) + np.uint64(second)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shard_of(hashes: np.ndarray, parts: int, bits: int) -> np.ndarray:
    """Equal shares of all hashes below 2**``bits``, in ascending order."""
    return (hashes >> np.uint64(bits - 28)) * np.uint64(parts) >> np.uint64(28)


class Grams:
    """A bundle's distinct words and n-grams in the order in which its shards get them.

    ``words`` and ``grams`` ascend within each shard, which ``word_shards`` and
    ``gram_shards`` tell.  For each word said, ``word_at`` has the place of the word
    and ``gram_at`` those of the pair and triple that it ends.
    """

    def __init__(self, words: np.ndarray, said: np.ndarray, parts: int):
        said, size = said.astype(np.int64), len(words)
        at = np.flatnonzero(said)  # starts have number 0
        pairs, pair = np.unique(said[:-1] * size + said[1:], return_inverse=True)
        triples, triple = np.unique(pair[at - 2] * size + said[at], return_inverse=True)
        first, second = words[pairs // size], words[pairs % size]
        context = np.concatenate([mixed(first, 2), mixed(first * np.uint64(3) ^ second, second)[triples // size]])
        last = np.concatenate([second, words[triples % size]]) & np.uint64((1 << WORD_BITS) - 1)
        self.words, self.word_shards, self.word_at = self.ordered(words, shard_of(words, parts, 56), said[at])
        self.grams, self.gram_shards, self.gram_at = self.ordered(
            (context & np.uint64((1 << CONTEXT_BITS) - 1)) << np.uint64(WORD_BITS) | last, shard_of(context, parts, 64), np.stack([pair[at - 1], len(pairs) + triple]))

    @staticmethod
    def ordered(keys: np.ndarray, shards: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.lexsort((keys, shards))
        now = np.empty(len(order), np.int64)
        now[order] = np.arange(len(order))
        return keys[order], shards[order], now[places]


def gram_blocks(read: DataFrame, parts: int) -> DataFrame:
    """Each bundle's distinct n-grams and their counts in its training texts, by shard; all shards get a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
            own = Grams(unpack(row["words"], "<u8"), unpack(row["said"], "<u4"), parts)
            learned = np.repeat(np.array(row["train"], bool), row["sizes"])
            uses = np.bincount(own.word_at[learned], minlength=len(own.words)).astype("<u4")
            counts = np.bincount(own.gram_at[:, learned].ravel(), minlength=len(own.grams)).astype("<u4")
            every = np.arange(parts + 1, dtype=np.uint64)
            words, grams = (np.searchsorted(shards, every) for shards in (own.word_shards, own.gram_shards))
            for i in range(parts):
                a, b, c, d = words[i], words[i + 1], grams[i], grams[i + 1]
                yield pa.RecordBatch.from_pylist([{"part": i, "bundle": row["bundle"], "words": pack_sorted(own.words[a:b]), "uses": pack(uses[a:b]),
                                                   "grams": pack_sorted(own.grams[c:d]), "counts": pack(counts[c:d])}], BLOCK)

    # All columns go in, needed or not: only then do both readers of ``read`` share one shuffle.
    return read.mapInArrow(run, ddl(BLOCK))


def add_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys that were counted at all, ascending, and the sums of their counts."""
    key, count = (np.concatenate([part[c > 0] for part, c in zip(parts, counts)]) for parts in (keys, counts))
    order = np.argsort(key)
    key = key[order]
    begins = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    return key[begins], np.add.reduceat(count[order].astype(np.int64), begins) if len(begins) else np.zeros(0, np.int64)


def answer_blocks(table: pa.Table) -> pa.Table:
    """A shard's answers to each bundle, in the order in which the bundle sent its n-grams."""
    column = lambda name: table.column(name).to_pylist()
    words, grams = ([unpack_sorted(b) for b in column(name)] for name in ("words", "grams"))
    known, uses = add_up(words, [unpack(b, "<u4") for b in column("uses")])
    trie = Trie(*add_up(grams, [unpack(b, "<u4") for b in column("counts")]), DISCOUNT)
    known, uses = np.append(known, ~np.uint64(0)), np.append(uses, 0)
    rows = []
    for bundle, part, its_words, its_grams in zip(column("bundle"), column("part"), words, grams):
        at = np.searchsorted(known, its_words)
        chances, rests = trie.look_up(its_grams)
        rows.append({"bundle": bundle, "part": part, "uses": pack(np.where(known[at] == its_words, uses[at], 0)), "chances": pack(chances),
                     "rests": pack(rests), "tokens": int(uses.sum()), "distinct": len(uses) - 1})
    return pa.Table.from_pylist(rows, ANSWER)


def score_bundle(bundle: pa.Table, answers: pa.Table, parts: int) -> pa.Table:
    """Scores of a bundle's texts, from what the shards found."""
    row, answers = bundle.to_pylist()[0], answers.sort_by("part")
    own = Grams(unpack(row["words"], "<u8"), unpack(row["said"], "<u4"), parts)
    found = lambda name, kind: np.concatenate([unpack(b, kind) for b in answers.column(name).to_pylist()])
    total, distinct = (sum(answers.column(name).to_pylist()) for name in ("tokens", "distinct"))
    texts = np.repeat(np.arange(len(row["sizes"])), row["sizes"])
    sums = lambda values: np.bincount(texts, values, len(row["sizes"]))
    uses = found("uses", "<i8")[own.word_at]
    chance = base = (uses + 1.0) / (total + distinct + 1)
    for own_part, rest in zip(VALUES[found("chances", "u1")][own.gram_at], VALUES[found("rests", "u1")][own.gram_at]):
        chance = own_part + rest * chance
    return pa.table([pa.array(row["doc_ids"], pa.int64()), pa.array(row["sizes"], pa.int64()), pa.array(sums(uses > 0).astype(np.int64)),
                     pa.array([total] * len(row["sizes"]), pa.int64()), pa.array(sums(np.log10(base))), pa.array(sums(np.log10(chance)))], schema=SCORE)


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Every row's score under a model of the rows where ``held_out`` is false.

    Columns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``; both
    scores are sums of log10 probabilities over the text's words and its end.
    ``base_score`` uses single words only.  Null and empty texts are one end.
    Rows that share a doc_id, or have none, are scored one by one.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // SHARD_BYTES
    # Dealt by bundle, so that scoring finds the bundles where they were sent.
    read = bundles(docs.select("doc_id", "text", (~held_out).alias("train"))).repartition("bundle")
    answers = gram_blocks(read, parts).groupBy("part").applyInArrow(answer_blocks, ddl(ANSWER))
    return read.groupBy("bundle").cogroup(answers.groupBy("bundle")).applyInArrow(
        lambda bundle, found: score_bundle(bundle, found, parts), ddl(SCORE))

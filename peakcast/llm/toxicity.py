"""Toxic documents by multiple-instance learning over their sentences.

Only whole documents carry labels.  A document is toxic unless every sentence
is clean, so its probability is the noisy-or of its sentences' and the labels
train the sentence scores, which then tell where the offence lies.  A sentence
scores by its words; a word by itself and its beginnings, so inflected forms of
a known word count as well.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakcast.llm.texts import map_texts, utf8

#: Hashed weights of words and of their beginnings; the last one is the bias.
WEIGHTS = 1 << 18
#: Lengths in bytes of the beginnings that count as features.
BEGINNINGS = (4, 5, 6)
#: Labelled documents read of each class, at most.
SAMPLE = 3000
STEPS = 300
#: Standard errors by which a feature's share of toxic documents must exceed its share of others.
SIGNIFICANT = 5.0
#: Weight of the squared weights in what training makes small.
PENALTY = 1e-5
#: Words whose scores a task remembers.
REMEMBERED = 400_000
BREAK = b"\x1f"


def sentence_words(text: bytes | None) -> list[bytes]:
    """Lower-case words; a line's end shows as a word of its own."""
    return text.lower().replace(b"\n", b" " + BREAK + b" ").split() if text else []


def ends_sentence(word: bytes) -> bool:
    return word[-1:] in b".!?" + BREAK


def word_features(word: bytes) -> list[int]:
    bare = word.strip(b".,;:!?\"'()[]|*#$%&-" + BREAK)
    parts = [bare] + [b"^" + bare[:n] for n in BEGINNINGS if len(bare) > n]
    return [zlib.crc32(p) % WEIGHTS for p in parts] if bare else []


def noisy_or(words: np.ndarray, ends: np.ndarray, bias: float) -> tuple[float, np.ndarray]:
    """The document's probability and its sentences', from the words' weights."""
    if not len(words):
        return 0.0, np.zeros(0)
    starts = np.concatenate([[0], np.flatnonzero(ends[:-1]) + 1])
    z = np.clip(np.add.reduceat(words, starts) + bias, -40, 40)
    return float(-np.expm1(-np.logaddexp(0, z).sum())), 1 / (1 + np.exp(-z))


def fit_weights(texts: list[bytes | None], labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Full-batch Adam on the likelihood of the documents' labels."""
    ids: dict[bytes, int] = {}
    tokens, sentence, document = [], [], []
    count = 0
    for d, text in enumerate(texts):
        words = sentence_words(text)
        if not words:
            continue
        ends = np.fromiter(map(ends_sentence, words), bool, len(words))
        of = np.concatenate([[0], np.cumsum(ends[:-1])]) + count
        tokens.append(np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words)))
        sentence.append(of)
        document.append(np.full(of[-1] + 1 - count, d))
        count = of[-1] + 1
    theta = np.zeros(WEIGHTS + 1)
    theta[-1] = -6.0
    if not count:
        return theta
    tokens, sentence, document = map(np.concatenate, (tokens, sentence, document))
    features = [word_features(w) for w in ids]
    owner = np.repeat(np.arange(len(ids)), [len(f) for f in features])
    feature = np.fromiter((x for f in features for x in f), np.int64, len(owner))
    # Only features that toxic documents hold clearly more often get a weight:
    # with all of them the sum fits chance, not offence.
    said = np.unique(document[sentence] * len(ids) + tokens)
    held = np.zeros((2, WEIGHTS))
    of_word = np.split(feature, np.cumsum([len(f) for f in features])[:-1])
    for d in np.split(said, np.flatnonzero(np.diff(said // len(ids))) + 1):
        held[int(labels[d[0] // len(ids)]), np.unique(np.concatenate([of_word[w] for w in d % len(ids)]))] += 1
    sizes = np.maximum(np.bincount(labels.astype(int), minlength=2), 1)
    pooled = held.sum(axis=0) / sizes.sum()
    error = np.sqrt(pooled * (1 - pooled) * (1 / sizes).sum())
    telling = held[1] / sizes[1] - held[0] / sizes[0] > SIGNIFICANT * np.maximum(error, 1e-9)
    common = telling[feature]
    owner, feature = owner[common], feature[common]
    telling_word = np.bincount(owner, minlength=len(ids)) > 0
    sentence, tokens = sentence[telling_word[tokens]], tokens[telling_word[tokens]]
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        word = np.bincount(owner, theta[feature], len(ids))
        z = np.clip(np.bincount(sentence, word[tokens], count) + theta[-1], -40, 40)
        total = np.bincount(document, np.logaddexp(0, z), len(texts))
        slope = np.where(labels == 1, -1 / np.expm1(np.maximum(total, 1e-9)), 1.0) * weights
        slope = np.clip(slope[document] / (1 + np.exp(-z)), -50, 50)
        by_word = np.bincount(tokens, slope[sentence], len(ids))
        grad = np.append(np.bincount(feature, by_word[owner], WEIGHTS), slope.sum()) / len(texts)
        grad[:-1] += PENALTY * theta[:-1]
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        theta -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return theta


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Weights learned from ``labels`` (doc_id, toxic) and the texts of ``docs``.

    Reads at most ``sample`` documents of each class, the first by a hash of
    their ids, weighted so that the classes keep their true shares.  Labels that
    are null or have no document are left out; without labels every text scores
    near zero.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    parts = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
             .withColumn("share", F.lit(n / min(n, sample))) for c, n in sorted(sizes.items())]
    if not parts:
        return fit_weights([], np.zeros(0), np.zeros(0))
    chosen = parts[0] if len(parts) == 1 else parts[0].unionAll(parts[1])
    read = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic", "share")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)).sort_by([("doc_id", "ascending"), ("text", "ascending")])
        share = table.column("share").to_numpy()
        weights = fit_weights(utf8(table.column("text")), table.column("toxic").to_numpy(), share / max(share.mean(), 1e-9))
        yield pa.RecordBatch.from_arrays([pa.array([weights.astype("<f4").tobytes()])], ["weights"])

    fitted = read.repartition(1).mapInArrow(run, "weights binary").first()
    return np.frombuffer(fitted.weights, "<f4") if fitted else fit_weights([], np.zeros(0), np.zeros(0))


class WordScores(dict):
    """Complex numbers by word: its weight, and 1j if it ends a sentence."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> complex:
        if len(self) >= REMEMBERED:
            self.clear()
        score = complex(sum(float(self.weights[f]) for f in word_features(word)), ends_sentence(word))
        self[word] = score
        return score

    def __reduce__(self):
        return WordScores, (self.weights,)

    def document(self, words: list[bytes]) -> tuple[float, np.ndarray, np.ndarray]:
        """The document's score, its sentences' scores, and where sentences end."""
        scores = np.fromiter(map(self.__getitem__, words), complex, len(words))
        return *noisy_or(scores.real, scores.imag > 0, float(self.weights[-1])), scores.imag > 0


def sentence(words: list[bytes], ends: np.ndarray, i: int) -> str:
    """Words of sentence ``i``, one space apart; ``ends`` says which words end one."""
    starts = np.concatenate([[0], np.flatnonzero(ends[:-1]) + 1, [len(words)]])
    return b" ".join(w for w in words[starts[i]:starts[i + 1]] if w != BREAK).decode()


def score_documents(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, score, worst_sentence, sentence_score`` for every row.

    The worst sentence is the first with the highest score.  Null and empty texts
    score zero and have none.
    """
    known = WordScores(weights)

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = []
        for text in utf8(batch.column(1)):
            words = sentence_words(text)
            score, scores, ends = known.document(words)
            worst = int(scores.argmax()) if words else 0
            found.append((score, sentence(words, ends, worst), float(scores[worst])) if words else (score, None, None))
        columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate([pa.float64(), pa.string(), pa.float64()])]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "score", "worst_sentence", "sentence_score"])

    return map_texts(docs, ["doc_id", "text"], "doc_id long, score double, worst_sentence string, sentence_score double", rows)


def offending_sentences(docs: DataFrame, weights: np.ndarray, threshold: float = 0.5) -> DataFrame:
    """``doc_id, sentence_no, score, sentence`` of each sentence at ``threshold`` or above.

    Sentences count from 0; their words are lower-case and one space apart.
    """
    known = WordScores(weights)

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = []
        for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
            words = sentence_words(text)
            _, scores, ends = known.document(words)
            for i in np.flatnonzero(scores >= threshold):
                found.append((doc_id, int(i), float(scores[i]), sentence(words, ends, i)))
        names = ["doc_id", "sentence_no", "score", "sentence"]
        kinds = [pa.int64(), pa.int32(), pa.float64(), pa.string()]
        columns = zip(*found) if found else ((),) * 4
        yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)

    return map_texts(docs, ["doc_id", "text"], "doc_id long, sentence_no int, score double, sentence string", rows)


def drop_toxic(docs: DataFrame, weights: np.ndarray, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; columns stay.

    Null and empty texts score zero and stay; equal texts all stay or all go.
    """
    known = WordScores(weights)
    schema = docs.schema
    text = schema.names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [known.document(sentence_words(t))[0] < threshold for t in utf8(batch.column(text))]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, schema)

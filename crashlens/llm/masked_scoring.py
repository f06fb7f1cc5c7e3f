"""Score documents by masked pseudo-likelihood.

A small network predicts every word from the words on both sides of it, as if
the word itself were masked. A document's score is the sum of the logarithms
of these conditional probabilities; per word, it tells fluent text from noise.

A word is predicted as the digits of its hash, each from the context and the
digits before it, so probabilities are exactly normalised over all codes at the
price of DIGITS outputs a digit. The number of digits follows from the distinct
words of the documents, so that hardly any two of them share a code. Only as
context, and as digits already known, do words share rows of a table.

Training is data-parallel over all documents: in each round every task improves
the shared weights on its own documents by stochastic gradient descent in
numpy, and the results are averaged, weighted by words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.common import read_documents, stored
from crashlens.llm.hashing import blocks, lowered, scramble, word_hashes

#: Values of a digit, its bits, and the most digits that a hash gives.
DIGITS, BITS, MOST = 32, 5, 12
#: Rows of a table of context words or of known digits.
WORDS = DIGITS * DIGITS
HIDDEN = 16
#: Places of the context words; beyond a text's edge stands the word WORDS.
WINDOW = (-2, -1, 1, 2)
#: Rounds of training; each uses its share of every task's documents.
ROUNDS = 2
RATE = 0.1
BATCH = 4096
#: Weight sets that one task, or the driver, averages at once.
AVERAGED = 32

_CONTEXT = len(WINDOW) * (WORDS + 1) * HIDDEN
_DIGIT = WORDS * HIDDEN + HIDDEN * DIGITS


def digits_for(distinct: int) -> int:
    """Digits with which under one in a thousand of so many words shares its
    code with another, two at least."""
    return min(MOST, max(2, -(-(1000 * distinct).bit_length() // BITS)))


def initial_weights(digits: int = 2, seed: int = 3) -> np.ndarray:
    """Small random weights for words of so many digits, as one flat array."""
    return np.random.default_rng(seed).normal(0, 0.05, _CONTEXT + digits * _DIGIT).astype(np.float32)


def _parts(flat: np.ndarray) -> list[np.ndarray]:
    """The context tables, and for each digit the table of the digits before
    it and the output weights."""
    digits = (len(flat) - _CONTEXT) // _DIGIT
    shapes = ((len(WINDOW), WORDS + 1, HIDDEN), (digits, WORDS, HIDDEN), (digits, HIDDEN, DIGITS))
    ends = np.cumsum([np.prod(s) for s in shapes])
    return [flat[e - np.prod(s):e].reshape(s) for e, s in zip(ends, shapes)]


def masked_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all words of the texts in order: the hash, the context (one row per
    place in WINDOW), and each text's first word, the total last."""
    hashes, first = word_hashes(texts)
    words = (hashes >> np.uint64(64 - MOST * BITS)).astype(np.int64)
    reach = max(WINDOW)
    padded = np.full(len(words) + reach * (len(texts) + 1), WORDS, np.int64)
    at = np.arange(len(words)) + reach * (1 + np.repeat(np.arange(len(texts)), np.diff(first)))
    padded[at] = words % WORDS
    return words, np.stack([padded[at + j] for j in WINDOW]), first


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(np.minimum(logits, 60, out=logits), out=logits)
    odds /= (odds @ np.ones(DIGITS, np.float32))[:, None]
    return odds


def _coded(words: np.ndarray, digits: int) -> tuple[np.ndarray, np.ndarray]:
    """For each digit, its values, and the table rows of the digits before it."""
    at = np.arange(digits)[:, None] * BITS
    known = words & ((1 << at) - 1)
    known[3:] = scramble(known[3:].astype(np.uint64)) % np.uint64(WORDS)
    return (words >> at) & (DIGITS - 1), known


def _hidden(tables: np.ndarray, context: np.ndarray) -> np.ndarray:
    hidden = tables[0].take(context[0], 0)
    for table, c in zip(tables[1:], context[1:]):
        hidden += table.take(c, 0)
    return np.tanh(hidden, out=hidden)


def log_probabilities(flat: np.ndarray, words: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Logarithm of each word's probability given its context."""
    (tables, given, out), chances = _parts(flat), np.zeros(len(words))
    for i in range(0, len(words), BATCH):
        hidden = _hidden(tables, context[:, i:i + BATCH])
        row = np.arange(len(hidden))
        for digit, known, table, weights in zip(*_coded(words[i:i + BATCH], len(given)), given, out):
            logits = np.minimum((hidden + table.take(known, 0)) @ weights, 60)
            chances[i:i + BATCH] += logits[row, digit] - np.log(np.exp(logits) @ np.ones(DIGITS, np.float32))
    return chances


def _sums(rows: np.ndarray, slopes: np.ndarray, size: int) -> np.ndarray:
    """Sum of the slopes of each of ``size`` table rows."""
    at = rows[..., None] * HIDDEN + np.arange(HIDDEN)
    return np.bincount(at.ravel(), np.broadcast_to(slopes, at.shape).ravel(), size * HIDDEN).astype(np.float32)


class Trainer:
    """Improves a copy of the weights batch by batch. Each weight's steps
    shrink with the squared slopes it has met so far."""

    def __init__(self, flat: np.ndarray):
        self.flat, self.seen = flat.copy(), 0
        self.parts, self.met = _parts(self.flat), _parts(np.full_like(flat, 1e-4))

    def _step(self, part: int, at: int | slice, slope: np.ndarray) -> None:
        met = self.met[part][at]
        met += slope * slope
        self.parts[part][at] -= RATE * slope / np.sqrt(met)

    def learn(self, words: np.ndarray, context: np.ndarray) -> None:
        """One pass over masked words. A table row's slope is the sum over
        the places where its word stands."""
        tables, given, out = self.parts
        places = np.arange(len(WINDOW))[:, None] * (WORDS + 1)
        for i in range(0, len(words), BATCH):
            c = context[:, i:i + BATCH]
            hidden = _hidden(tables, c)
            row, total = np.arange(len(hidden)), np.zeros_like(hidden)
            for k, (digit, known) in enumerate(zip(*_coded(words[i:i + BATCH], len(given)))):
                after = hidden + given[k].take(known, 0)
                wrong = _softmax(after @ out[k])
                wrong[row, digit] -= 1
                back = wrong @ out[k].T
                total += back
                self._step(1, k, _sums(known, back, WORDS).reshape(given[k].shape))
                self._step(2, k, after.T @ wrong)
            slope = _sums(c + places, total * (1 - hidden * hidden), len(WINDOW) * (WORDS + 1))
            self._step(0, slice(None), slope.reshape(tables.shape))
        self.seen += len(words)


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [lowered(t) for t in batch.column("text").to_pylist()]


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = _texts(batch)
        for i, j in blocks(texts):
            yield pa.RecordBatch.from_pydict({"word": np.unique(word_hashes(texts[i:j])[0]).view(np.int64)})


def distinct_words(docs: DataFrame) -> int:
    """Number of different words in all texts, in lower case."""
    return docs.select("text").mapInArrow(_vocabulary, "word long").distinct().count()


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, seen = 0.0, 0
    for batch in batches:
        for flat, n in zip(batch.column("weights"), batch.column("seen").to_pylist()):
            total, seen = total + np.frombuffer(flat.as_buffer(), np.float32) * float(n), seen + n
    if seen:
        yield pa.RecordBatch.from_pydict({"weights": pa.array([(total / seen).astype(np.float32).tobytes()], pa.binary()),
                                          "seen": pa.array([seen], pa.int64())})


def fit(docs: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Learn the weights from the whole texts of all ``docs``. Without any
    word, the initial weights are returned."""
    flat = initial_weights(digits_for(distinct_words(docs)))
    schema = "weights binary, seen long"
    for r in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(flat)

        def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trainer = Trainer(shared.value)
            for batch in batches:
                texts = _texts(batch)
                for i, j in blocks(texts):
                    words, context, _ = masked_words(texts[i:j])
                    trainer.learn(words, context)
            if trainer.seen:
                yield pa.RecordBatch.from_pydict({"weights": pa.array([trainer.flat.tobytes()], pa.binary()),
                                                  "seen": pa.array([trainer.seen], pa.int64())})

        mine = docs.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == r).select("text")
        found = stored(mine.mapInArrow(improve, schema), "language-model")
        while (count := found.count()) > AVERAGED:
            found = stored(found.repartition(-(-count // AVERAGED)).mapInArrow(_average, schema), "language-model")
        sets = found.collect()
        if seen := sum(x.seen for x in sets):
            flat = sum(np.frombuffer(x.weights, np.float32) * (x.seen / seen) for x in sets).astype(np.float32)
    return flat


def score(docs: DataFrame, flat: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` (sum over all words, natural
    logarithm) and ``mean_log_likelihood`` of every document. A text without
    words, or null, has sum 0 and no mean."""
    shared = docs.sparkSession.sparkContext.broadcast(flat)
    of = dict(docs.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sums, counts = _texts(batch), [], []
            for i, j in blocks(texts):
                words, context, first = masked_words(texts[i:j])
                running = np.concatenate([[0.0], np.cumsum(log_probabilities(shared.value, words, context))])
                sums.append(running[first[1:]] - running[first[:-1]])
                counts.append(np.diff(first))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate([np.empty(0, np.int64), *counts]), pa.int64()),
                 pa.array(np.concatenate([np.empty(0), *sums]), pa.float64())], ["doc_id", "n_words", "log_likelihood"])

    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {of}, n_words long, log_likelihood double")
    return scored.withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a model of all stored documents predicts each of them."""
    docs = read_documents(spark, data_dir)
    return score(docs, fit(docs))

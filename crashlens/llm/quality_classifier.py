"""Quality classifier: supervised subword embeddings.

A document is the average of learned vectors, one for each hashed word and
each hashed character n-gram inside a word; a softmax layer turns the average
into class probabilities. Both layers are trained together by stochastic
gradient descent in numpy.

At most FIT_DOCUMENTS labelled documents are used to fit; every document is
scored on its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.common import held_out, read_documents, stored
from crashlens.llm.hashing import BLOCK_BYTES, blocks, joined, lowered, portions, word_hashes
from crashlens.sources.tables import read_table

#: Bits of a feature's hash (a row of the embedding table), vector length, and character n-gram lengths.
BITS = 16
WIDTH = 16
NGRAMS = (3, 4)
#: Most labelled documents a model is fitted on; a random sample beyond that.
FIT_DOCUMENTS = 4_000
#: A document is predicted to be good at or above this probability.
GOOD = 0.7


def feature_rows(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Table rows of the features of lower-case texts, and for each feature the
    text it belongs to, in portions of bounded size however long a text is.

    Features are words, pairs of neighbouring words, and n-grams that lie
    inside a word or touch its edge. A pair is hashed so that a repeated word
    gives one and the same feature, whatever the word."""
    data, begins = joined(texts)
    words, first = word_hashes(texts)
    of_word = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(first))
    yield (words >> np.uint64(64 - BITS)).astype(np.int32), of_word
    pair = of_word[1:] == of_word[:-1]
    yield ((words[1:] ^ words[:-1])[pair] >> np.uint64(64 - BITS)).astype(np.int32), of_word[1:][pair]
    for begin in range(0, len(data), BLOCK_BYTES):
        part = data[begin:begin + BLOCK_BYTES + max(NGRAMS) - 1]
        codes = np.where(part < 33, 32, part).astype(np.uint64)
        of_byte = (np.searchsorted(begins, np.arange(begin, begin + len(part)), "right") - 1).astype(np.int32)
        for n in NGRAMS:
            size = max(min(len(codes) - n + 1, BLOCK_BYTES), 0)
            gram, inside = np.full(size, n, np.uint64), of_byte[:size] == of_byte[n - 1:n - 1 + size]
            for i in range(n):
                gram = (gram << np.uint64(8)) | codes[i:i + size]
                inside &= (codes[i:i + size] != 32) | (i in (0, n - 1))
            gram = gram[inside] * np.uint64(0x9E3779B97F4A7C15)
            yield (gram >> np.uint64(64 - BITS)).astype(np.int32), of_byte[:size][inside]


@dataclass
class Classifier:
    """Trained weights: ``vectors`` (2^BITS x WIDTH), ``output``
    (WIDTH x 2) and ``bias`` (2)."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1 for each text; an empty text gets the
        probability that follows from the bias alone.

        A feature's vector matters only through what it adds to the margin
        between the classes, so one number per feature is summed up."""
        lean = (self.vectors @ (self.output[:, 1] - self.output[:, 0])).astype(np.float64)
        texts, margins = [lowered(t) for t in texts], []
        for i, j in blocks(texts):
            counts, sums = np.zeros(j - i), np.zeros(j - i)
            for rows, owners in feature_rows(texts[i:j]):
                counts += np.bincount(owners, minlength=j - i)
                sums += np.bincount(owners, lean[rows], j - i)
            margins.append(sums / np.maximum(counts, 1))
        margin = np.concatenate([np.empty(0), *margins]) + (self.bias[1] - self.bias[0])
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of a whole text and their shares."""
    counts = np.zeros(1 << BITS, np.int64)
    for rows, _ in feature_rows([lowered(text)]):
        counts += np.bincount(rows, minlength=1 << BITS)
    rows = np.flatnonzero(counts)
    return rows, (counts[rows] / max(counts.sum(), 1)).astype(np.float32)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        bags = [_bag(t) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_pydict({
            "label": batch.column("label"),
            "rows": pa.array([r.astype(np.int32).tobytes() for r, _ in bags], pa.binary()),
            "shares": pa.array([s.tobytes() for _, s in bags], pa.binary())})


def train(labels: np.ndarray, bags: list[tuple[np.ndarray, np.ndarray]], epochs: int = 12,
          rate: float = 0.5, seed: int = 1) -> Classifier:
    """Fit by stochastic gradient descent, one document at a time, with a
    rate that falls to zero. Without both labels present, the model returns
    the (smoothed) share of label 1 for every text."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (1 << BITS, WIDTH)).astype(np.float32)
    output = np.zeros((WIDTH, 2), np.float32)
    share = (float(np.sum(labels)) + 1) / (len(labels) + 2)
    bias = np.log(np.array([1 - share, share], np.float32))
    if len(set(labels.tolist())) < 2:
        return Classifier(vectors, output, bias)
    steps, done = epochs * len(labels), 0
    for _ in range(epochs):
        for i in rng.permutation(len(labels)):
            rows, shares = bags[i]
            step, done = rate * (1 - done / steps), done + 1
            mean = shares @ vectors[rows]
            logits = mean @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            pull = output @ error
            output -= step * np.outer(mean, error)
            bias -= 0.1 * step * error
            # A shared average would move each vector by its tiny share only;
            # the square root keeps rare, telling features learning.
            vectors[rows] -= step * np.outer(np.sqrt(shares), pull)
    return Classifier(vectors, output, bias)


def _train_on_bags(training: dict):
    """Train on all rows of a partition and return the weights as one row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"label": pa.int32(), "rows": pa.binary(), "shares": pa.binary()})
        found = pa.Table.from_batches([b.cast(schema) for b in batches], schema)
        order = pc.sort_indices(found, [(c, "ascending") for c in schema.names]).to_pylist()
        data = {c: [np.frombuffer(x.as_buffer(), kind) for x in found[c]] for c, kind in (("rows", np.int32), ("shares", np.float32))}
        labels = found["label"].to_numpy()[order].astype(np.int64)
        model = train(labels, [(data["rows"][i], data["shares"][i]) for i in order], **training)
        yield pa.RecordBatch.from_pydict({
            c: pa.array([getattr(model, c).astype(np.float32).tobytes()], pa.binary()) for c in ("vectors", "output", "bias")})
    return run


def fit(docs: DataFrame, labels: DataFrame, most: int = FIT_DOCUMENTS, **training) -> Classifier:
    """Learn ``label`` (0 or 1) of (doc_id, label) from the texts of ``docs``.

    Rows with a null id or label teach nothing. At most ``most`` labelled
    documents are used, chosen by a hash of their id; that bound also allows
    the broadcast of the chosen ids, and one task to train on all of them. Only
    the weights come back from it.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("text", F.col("label").cast("int").alias("label"))
            .mapInArrow(_bags, "label int, rows binary, shares binary"))
    # Repeated ids may bring more rows than labels; a hash chooses among them.
    rows = stored(rows, "quality-bags").orderBy(F.xxhash64("rows", "shares"), "label").limit(most)
    weights = rows.coalesce(1).mapInArrow(_train_on_bags(training), "vectors binary, output binary, bias binary").first()
    if weights is None:  # no partition, so no task either
        return train(np.empty(0, np.int64), [], **training)
    vectors, output, bias = (np.frombuffer(w, np.float32) for w in weights)
    return Classifier(vectors.reshape(-1, WIDTH), output.reshape(WIDTH, 2), bias)


def score(docs: DataFrame, model: Classifier, text: str = "text") -> DataFrame:
    """Add ``score``, the probability of label 1, to the rows; an existing
    column of that name is replaced. ``text`` names the column that holds the
    text, or a field of a column, as in ``row.text``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = [c for c in docs.columns if c != "score"]
    schema = docs.select(*rest).withColumn("score", F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            column, *field = text.split(".")
            texts = pc.struct_field(batch.column(column), field) if field else batch.column(column)
            scores = shared.value.score(texts.to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*rest, "score"])

    return docs.select(*rest).mapInArrow(run, schema)


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, label) of the labelled documents outside the held-out quarter."""
    return (read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
            .select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents
    outside the held-out quarter."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    model = fit(docs, quality_labels(spark, data_dir))
    scored = score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))

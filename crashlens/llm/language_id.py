"""Language identification by rank-order profiles.

A language's profile lists its most frequent character n-grams in order. A
document's own most frequent n-grams are compared with each profile: every
n-gram costs the distance between its two ranks, and a fixed price if the
profile lacks it. The language with the smallest sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.common import held_out, read_documents

#: Ranks in a profile, and the longest n-gram.
PROFILE = 400
LONGEST = 3
UNKNOWN = "und"

#: n-grams are counted by a hash of so many bits.
BITS = 14
#: Characters counted at once, so that memory doesn't follow a text's length.
_PIECE = 1 << 20


@cache
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else a space."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(0x110000)], dtype=np.uint64)


def ngram_counts(text: str | None) -> np.ndarray:
    """How often each hashed n-gram of one to LONGEST characters occurs. Case
    is folded, and a run of characters that aren't letters counts as one
    space. A text without letters has no n-grams."""
    codes = _letters()[np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)]
    space = codes == 32
    counts = np.zeros(1 << BITS, np.int64)
    if space.all():
        return counts
    edge = np.array([32], np.uint64)
    codes = np.concatenate([edge, codes[~(space & np.roll(space, 1))], edge])
    for at in range(0, len(codes), _PIECE):
        part = codes[at:at + _PIECE + LONGEST - 1]
        gram, found = np.zeros(len(part), np.uint64), []
        for n in range(LONGEST):
            gram = (gram[:len(part) - n] << np.uint64(21)) | part[n:]
            found.append(gram[:_PIECE] + np.uint64(n))
        mixed = np.concatenate(found) * np.uint64(0x9E3779B97F4A7C15)
        counts += np.bincount((mixed >> np.uint64(64 - BITS)).view(np.int64), minlength=1 << BITS)
    return counts


def most_frequent(counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams in order; ties go by n-gram."""
    found = np.flatnonzero(counts)
    return found[np.lexsort((found, -counts[found]))[:size]]


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    by_lang: dict = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            by_lang[lang] = by_lang.get(lang, 0) + ngram_counts(text)
    for lang, counts in by_lang.items():
        grams = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams, "n": counts[grams]})


def learn_profiles(docs: DataFrame, size: int = PROFILE) -> dict[str, np.ndarray]:
    """The ``size`` most frequent n-grams of every language in (lang, text),
    most frequent first, counted over all rows with a language. Ties go by
    n-gram. No language has more than 2^BITS of them to order, and only the
    finished profiles reach the driver."""
    counts = (docs.where("lang IS NOT NULL AND text IS NOT NULL")
              .select(F.col("lang").cast("string").alias("lang"), "text")
              .mapInArrow(_count_batches, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = counts.withColumn("r", F.row_number().over(order)).where(F.col("r") <= size)
    profiles: dict = {}
    for row in ranked.orderBy("lang", "r").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(grams, np.int64) for lang, grams in profiles.items()}


class Identifier:
    """Compares texts with learned profiles."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int = PROFILE):
        self.size, self.names = size, sorted(profiles)
        #: Rank of each n-gram in each profile; negative if it has none.
        self.ranks = np.full((1 << BITS, len(self.names)), -1, np.int64)
        for j, name in enumerate(self.names):
            self.ranks[profiles[name], j] = np.arange(len(profiles[name]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how near it is, from 0 (shares nothing) to 1
        (equal ranks). A text without letters is UNKNOWN with score 0; ties go to
        the first name."""
        top = most_frequent(ngram_counts(text), self.size)
        if not len(top) or not self.names:
            return UNKNOWN, 0.0
        ranks = self.ranks[top]
        distance = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top))[:, None])).sum(0)
        best = int(distance.argmin())
        return self.names[best], float(1 - distance[best] / (self.size * len(top)))


def identify(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document, from its
    whole text alone."""
    of = dict(docs.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(profiles)
        for batch in batches:
            found = [identifier.predict(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x for x, _ in found], pa.string()),
                 pa.array([x for _, x in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {of}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with profiles learned from the
    documents outside the held-out quarter."""
    docs = read_documents(spark, data_dir)
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    found = identify(docs, profiles)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")

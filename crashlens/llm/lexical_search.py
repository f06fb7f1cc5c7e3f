"""Ranked lexical search of many items at once over all documents.

Items (queries) share many of their terms. Instead of scoring each item by
itself, the sets of terms that several items share are mined first: the pair of
operands that most items have in common becomes one operand, again and again.
The result is an acyclic graph of sums. For every block of documents each
shared sum is worked out once, and the items' scores are put together from
these sums. All scores are whole numbers, so no order of adding changes them.

The items are a bounded set of queries. They are read in groups of ITEMS, and
each group's graph is handed to all tasks.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.common import read_documents, stored
from crashlens.llm.hashing import blocks, lowered, word_hashes
from crashlens.sources.tables import read_table

#: Documents returned for each item.
BEST = 20
#: Items whose graph is built and scored together.
ITEMS = 500
#: Documents scored at once.
BLOCK_DOCUMENTS = 512
#: Least number of items that share a sum.
SHARED = 2

#: Bytes that are part of no term: all of ASCII but letters and digits.
_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class SharedSums:
    """A graph of sums. Operands are numbered: first the ``leaves``, each a
    (term, times it occurs in an item), then one for each pair of earlier
    operands in ``sums``. ``items`` lists the operands that make up an item."""

    leaves: list[tuple[int, int]]
    sums: list[tuple[int, int]]
    items: list[list[int]]


def share_sums(items: list[list[int]], least: int = SHARED) -> SharedSums:
    """Build the graph for items given as lists of terms, repeats included, by
    replacing the pair of operands that most items share until no pair is
    shared by ``least`` items."""
    number: dict[tuple[int, int], int] = {}
    left = [{number.setdefault(leaf, len(number)) for leaf in Counter(terms).items()} for terms in items]
    shared, sums = Counter(), []
    for own in left:
        shared.update(combinations(sorted(own), 2))
    holders = defaultdict(set)
    for i, own in enumerate(left):
        for operand in own:
            holders[operand].add(i)
    queue = [(-n, pair) for pair, n in shared.items() if n >= least]
    heapq.heapify(queue)
    while queue:
        n, (a, b) = heapq.heappop(queue)
        if shared[a, b] != -n:
            if shared[a, b] >= least:
                heapq.heappush(queue, (-shared[a, b], (a, b)))
            continue
        new, gained = len(number) + len(sums), Counter()
        sums.append((a, b))
        for i in holders[a] & holders[b]:
            own = left[i]
            own -= {a, b}
            for other in own:
                shared[min(a, other), max(a, other)] -= 1
                shared[min(b, other), max(b, other)] -= 1
                gained[other, new] += 1
            own.add(new)
            holders[a].discard(i)
            holders[b].discard(i)
            holders[new].add(i)
        shared[a, b] = 0
        shared.update(gained)
        for pair, count in gained.items():
            if count >= least:
                heapq.heappush(queue, (-count, pair))
    return SharedSums(list(number), sums, [sorted(own) for own in left])


def term_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of the texts, and each text's first one."""
    return word_hashes([lowered(t) for t in texts], _GAPS)


def _occurrences(terms: np.ndarray):
    """For each document its number of terms, and which of the sorted
    ``terms`` it holds how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rows = [lowered(t) for t in batch.column("text").to_pylist()], []
            for i, j in blocks(texts):
                hashes, first = word_hashes(texts[i:j], _GAPS)
                place = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
                known = terms[place] == hashes if len(terms) else np.zeros(len(hashes), bool)
                for a, b in zip(first[:-1], first[1:]):
                    found, times = np.unique(place[a:b][known[a:b]], return_counts=True)
                    rows.append((int(b - a), found, times))
            n, found, times = zip(*rows) if rows else [()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(n, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.int64()))], ["doc_id", "n", "terms", "times"])
    return run


def block_scores(graph: SharedSums, weights: np.ndarray, scale: np.ndarray, held: np.ndarray,
                 terms: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Scores (item x document) of a block of documents with the length parts
    ``scale``. Each has as many entries in ``terms`` and ``times`` as ``held``
    says: the terms in it and how often it has them."""
    of = np.repeat(np.arange(len(scale)), held)
    single = np.zeros((len(weights), len(scale)), np.int64)
    single[terms, of] = weights[terms] * ((1_000_000_000 * times) // (1000 * times + 12 * scale[of]))
    sums = np.empty((len(graph.leaves) + len(graph.sums), len(scale)), np.int64)
    leaves = np.array(graph.leaves, np.int64).reshape(-1, 2)
    np.multiply(single[leaves[:, 0]], leaves[:, 1:], out=sums[:len(leaves)])
    for i, (a, b) in enumerate(graph.sums, len(leaves)):
        np.add(sums[a], sums[b], out=sums[i])
    return np.stack([sums[own].sum(0) for own in graph.items])


def keep_best(scores: np.ndarray, ids: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``best`` columns of every row by falling score, then rising id."""
    order = np.argsort(ids, axis=1, kind="stable")
    order = np.take_along_axis(order, np.argsort(-np.take_along_axis(scores, order, 1), axis=1, kind="stable"), 1)[:, :best]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _search(shared, best: int):
    """The best documents of one task for every item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph, weights, count, total = shared.value
        scores = np.empty((len(graph.items), 0), np.int64)
        ids = scores.copy()
        for batch in batches:
            for at in range(0, len(batch), BLOCK_DOCUMENTS):
                part = batch.slice(at, BLOCK_DOCUMENTS)
                n = part.column("n").to_numpy()
                new = block_scores(graph, weights, 75 + (25 * n * count) // total, part.column("terms").value_lengths().to_numpy(),
                                   *(part.column(c).flatten().to_numpy() for c in ("terms", "times")))
                own = np.broadcast_to(part.column("doc_id").to_numpy(), new.shape)
                scores, ids = keep_best(np.hstack([scores, new]), np.hstack([ids, own]), best)
        item, place = np.nonzero(scores > 0)
        yield pa.RecordBatch.from_pydict({
            "item": item.astype(np.int32), "doc_id": ids[item, place], "score": scores[item, place]})
    return run


def search(items: DataFrame, docs: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``best`` documents
    for each row of (item_id, text), by falling score, then rising id.

    Every row of ``items`` is an item of its own, also if it repeats an id.
    Null and empty texts have no terms: such items find nothing, such documents
    are never found. Repeated documents are ranked each; documents without an
    id take no part in the results, but count in the statistics.
    """
    items = stored(items.select("item_id", "text").withColumn("item", F.monotonically_increasing_id()), "search-items")
    groups = math.ceil(items.count() / ITEMS) or 1
    found = None
    for group in range(groups):
        rows = items.where(F.pmod(F.xxhash64("item"), F.lit(groups)) == group).orderBy("item").collect()
        result = _search_group(rows, docs, best)
        names = docs.sparkSession.createDataFrame(
            [(i, r.item_id) for i, r in enumerate(rows)], f"item int, item_id {dict(items.dtypes)['item_id']}")
        result = stored(result.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"), "search-found")
        found = result if found is None else found.union(result)
    return found


def _search_group(rows: list, docs: DataFrame, best: int) -> DataFrame:
    """(item, rank, doc_id, score) for a bounded number of items."""
    hashes, first = term_hashes([r.text for r in rows])
    terms, places = np.unique(hashes, return_inverse=True)
    graph = share_sums([places[a:b].tolist() for a, b in zip(first[:-1], first[1:])])
    held = stored(docs.select("doc_id", "text").mapInArrow(
        _occurrences(terms), "doc_id long, n long, terms array<int>, times array<long>"), "search-terms")
    count, total = held.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(terms), np.int64)
    for term, df in held.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1)))
    shared = docs.sparkSession.sparkContext.broadcast((graph, weights, count, max(total, 1)))
    near = held.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(_search(shared, best), "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item, to find
    documents that quote or discuss it."""
    return search(read_table(spark, data_dir, "benchmark"), read_documents(spark, data_dir))

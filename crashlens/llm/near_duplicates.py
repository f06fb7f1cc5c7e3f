"""Link documents whose sets of word shingles are nearly equal: a size-aware
heavy-light Jaccard join.

Small sets are light: a linked set lacks one of their elements at most, so each
set enumerates its subsets of one element less. Sets that meet in a subset are
links by their sizes alone, without any verification.

Large sets are heavy: they enter the inverted lists of their elements, and the
lists are scanned. A linked set lacks so few of a set's elements that one more
than those is certain to be shared, if both choose by the same order; so only
these elements' lists are needed, and no link is missed. The order puts rare
elements first, by a table of counts over all documents, which keeps the lists of
frequent words and passages short. :func:`small_limit` puts the boundary where
scanning lists and verifying becomes cheaper than enumerating.

A list's members are first linked through one of them. Only members still apart
after that are compared with each other, by sketches that can rule a link out
but never lose one. Members with a possible link left are then compared on their
whole sets within the task that holds the list, and only links leave it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.common import WORD, read_documents, small_side, stored
from crashlens.llm.groups import CHUNK_ROWS, connected, side_by_side, smallest_linked
from crashlens.llm.hashing import blocks, lowered, portions, scramble, word_hashes

#: Defaults for dropping near copies from a corpus.
WORDS = 5
PERCENT = 80
#: Fewest buckets of a sketch; each holds one byte, the sum of its elements' hashes.
SKETCH = 256
#: Counters of the table that tells rare elements from frequent ones, whatever
#: the number of documents, and slices in which it is added up.
COUNTERS, SLICES = 1 << 20, 16
#: Shingles of one list's sets that a task gets from either side of a
#: comparison (unless a single set has more), and cells of its table of them.
CHUNK_SHINGLES, TABLE_CELLS = 1 << 19, 1 << 22


def most_missing(size: int, percent: int) -> int:
    """Elements of a set of this size that a linked set may lack."""
    return (100 - percent) * size // 100


@cache
def small_limit(percent: int) -> int:
    """Largest size whose subsets are enumerated. Enumerating costs one key
    for each way to leave out what a linked set may lack; scanning costs the
    lists and reading the set once more to verify."""
    if not 0 < percent < 100:
        raise ValueError("percent must lie between 0 and 100")
    size = 0
    while True:
        missing = most_missing(size + 1, percent)
        if sum(math.comb(size + 1, k) for k in range(missing + 1)) > missing + 1 + size + 1:
            return size
        size += 1


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each lower-case text. A text with
    fewer words is one shingle; one without words has none."""
    hashes, first = word_hashes(texts)
    out = []
    for i, j in zip(first[:-1], first[1:]):
        own, size = hashes[i:j], min(words, j - i)
        if not size:
            out.append(np.empty(0, np.uint64))
            continue
        mixed = np.full(j - i - size + 1, size, np.uint64)
        for k in range(size):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + own[k:len(own) - size + 1 + k]
            mixed ^= mixed >> np.uint64(32)
        out.append(np.unique(scramble(mixed)))
    return out


def _is_large(size: int, percent: int) -> bool:
    """Whether a set may be linked with one beyond the small sizes."""
    return size * 100 >= (small_limit(percent) + 1) * percent


def _count_elements(words: int, percent: int):
    """Count in how many large sets the elements of each counter are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in portions(batches):
            texts = [lowered(t) for t in batch.column("text").to_pylist()]
            for i, j in blocks(texts):
                large = [s for s in shingle_sets(texts[i:j], words) if _is_large(len(s), percent)]
                if large:
                    np.add.at(counts, (np.concatenate(large) & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
        if counts.any():
            yield _sliced(dict(enumerate(counts.reshape(SLICES, -1))))
    return run


def _sliced(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(counts, pa.int32()), pa.array([c.tobytes() for c in counts.values()], pa.binary())], ["slice", "counts"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, counts in zip(batch.column("slice").to_pylist(), batch.column("counts")):
            total[number] = total.get(number, 0) + np.frombuffer(counts.as_buffer(), np.int64)
    yield _sliced(total)


def element_levels(docs: DataFrame, words: int, percent: int) -> np.ndarray:
    """How frequent the elements of each counter are, as a byte that grows with
    the logarithm of their count over all documents."""
    schema, counts = "slice int, counts binary", np.zeros((SLICES, COUNTERS // SLICES), np.int64)
    found = docs.select("text").mapInArrow(_count_elements(words, percent), schema)
    for row in found.repartition(SLICES, "slice").mapInArrow(_add_up, schema).collect():
        counts[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    return np.minimum(6 * np.log2(counts.ravel() + 1), 255).astype(np.uint8)


def list_keys(elements: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """The inverted lists that a set enters: those of its rarest elements, one
    more than a linked set may lack. Any order that is the same for all sets
    would do, so the levels affect the length of lists only."""
    order = levels[elements & np.uint64(COUNTERS - 1)].astype(np.uint64) << np.uint64(56) | elements >> np.uint64(8)
    last = most_missing(len(elements), percent)
    return np.partition(order, last)[:last + 1]


def sketch(elements: np.ndarray, percent: int) -> bytes:
    """Sums of hashes per bucket. Buckets that differ between two sets are at
    most as many as the elements that only one of them has.

    There are at least twice as many buckets as linked sets of this size may
    differ in, so that unlike sets are told apart however large they are."""
    size = SKETCH
    while size * (100 + percent) < 4 * (100 - percent) * len(elements):
        size *= 2
    at = (elements & np.uint64(size - 1)).astype(np.int64)
    return np.bincount(at, elements >> np.uint64(56), size).astype(np.int64).astype(np.uint8).tobytes()


def folded(sketches: list[bytes], size: int) -> np.ndarray:
    """The sketches as rows of ``size`` buckets, to which larger ones are added up."""
    rows = [np.frombuffer(s, np.uint8).reshape(-1, size) for s in sketches]
    return np.array([r[0] if len(r) == 1 else r.sum(0, dtype=np.uint8) for r in rows], np.uint8).reshape(-1, size)


def _describe(words: int, percent: int, levels: np.ndarray):
    limit = small_limit(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            texts, rows = [lowered(t) for t in batch.column("text").to_pylist()], []
            for i, j in blocks(texts):
                sets = shingle_sets(texts[i:j], words)
                for s in sets:
                    total = np.add.reduce(scramble(s), dtype=np.uint64)
                    subsets = total - scramble(s) if 1 < len(s) <= limit else s[:0]
                    lists = list_keys(s, levels, percent) if _is_large(len(s), percent) else s[:0]
                    rows.append((len(s), int(total.astype(np.int64)), subsets.view(np.int64), lists.view(np.int64), sketch(s, percent)))
            n, ids, subsets, lists, sketches = zip(*rows) if rows else [()] * 5
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(ids, pa.int64()), pa.array(subsets, longs),
                 pa.array(lists, longs), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "set_id", "subsets", "lists", "sketch"])
    return run


def _not_ruled_out(percent: int):
    """Pairs whose sketches allow a link."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            differ = np.zeros(batch.num_rows, np.int64)
            for i, pair in enumerate(zip(batch.column("sketch_a").to_pylist(), batch.column("sketch_b").to_pylist())):
                a, b = (folded([s], min(map(len, pair))) for s in pair)
                differ[i] = np.count_nonzero(a != b)
            keep = differ * (100 + percent) <= (100 - percent) * batch.column("sizes").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array(keep))
    return run


def _hopeful(percent: int):
    """Members of a list for which its sketches leave open a link to a member
    of another component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            for row in batch.to_pylist():
                m = row["members"]
                ids, size, chunk, part = (np.array([x[c] for x in m]) for c in ("set_id", "n_shingles", "chunk", "component"))
                buckets, open_ = np.array([len(x["sketch"]) for x in m]), np.zeros(len(m), bool)
                for width in np.unique(buckets).tolist():
                    # Members with sketches of this width meet each other and those with larger ones.
                    own, others = np.flatnonzero(buckets == width), np.flatnonzero(buckets >= width)
                    marks = folded([m[i]["sketch"] for i in others], width)
                    step = max(1, 64 * SKETCH // width)
                    for i in range(0, len(own), step):
                        some = own[i:i + step, None]
                        differ = (marks[np.searchsorted(others, some[:, 0]), None] != marks).sum(2)
                        keep = differ * (100 + percent) <= (100 - percent) * (size[some] + size[others])
                        keep &= part[some] != part[others]
                        keep &= 100 * np.minimum(size[some], size[others]) >= percent * np.maximum(size[some], size[others])
                        if row["left"] != row["right"]:
                            keep &= chunk[some] != chunk[others]
                        open_[some[:, 0]] |= keep.any(1)
                        open_[others] |= keep.any(0)
                found = ids[open_]
                yield pa.RecordBatch.from_pydict({"key": np.full(len(found), row["key"], np.int64), "set_id": found})
    return run


def shared_elements(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements every two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    owner, element = owner[common[element]], (np.cumsum(common) - 1)[element[common[element]]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    width, both = max(1, TABLE_CELLS // len(sets)), np.zeros((len(sets), len(sets)))
    for begin in range(0, int(common.sum()), width):
        i, j = np.searchsorted(element, [begin, begin + width])
        held = np.zeros((len(sets), min(width, int(common.sum()) - begin)), np.float32)
        held[owner[i:j], element[i:j] - begin] = 1
        both += held @ held.T
    return both.astype(np.int64)


def _late_links(percent: int):
    """Links between members of one list that lie in different components, by
    their whole sets. Only as many leave as connect the same members."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                m = row["members"]
                ids, chunk, part = (np.array([x[c] for x in m]) for c in ("set_id", "chunk", "component"))
                sets = [np.frombuffer(x["elements"], np.uint64) for x in m]
                size, both = np.array([len(s) for s in sets]), shared_elements(sets)
                keep = (100 * both >= percent * (size[:, None] + size - both)) & (part[:, None] != part)
                if row["left"] != row["right"]:
                    keep &= chunk[:, None] != chunk
                top = smallest_linked(len(m), *np.nonzero(keep))
                hung = np.flatnonzero(top != np.arange(len(m)))
                yield pa.RecordBatch.from_pydict({"a": ids[top[hung]], "b": ids[hung]})
    return run


def distinct_lists(listed: DataFrame) -> DataFrame:
    """(key, first) of the lists (key, set_id) with several members, ``first``
    being the smallest. Near copies meet in many lists; of lists with the same
    members, one is enough."""
    same = [F.min("set_id").alias("first"), F.max("set_id").alias("last"), F.count("*").alias("n"),
            F.bit_xor(F.xxhash64("set_id")).alias("all")]
    return (listed.groupBy("key").agg(*same).where("first < last").groupBy("first", "last", "n", "all")
            .agg(F.min("key").alias("key")).select("key", "first"))


def _whole_sets(ids: DataFrame, docs: DataFrame, sets: DataFrame, words: int) -> DataFrame:
    """(set_id, elements) of the distinct ids, built again from one document's text each."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            found = [s.tobytes() for t in batch.column("text").to_pylist() for s in shingle_sets([lowered(t)], words)]
            yield pa.RecordBatch.from_arrays([batch.column("set_id"), pa.array(found, pa.binary())], ["set_id", "elements"])

    texts = docs.select("doc_id", "text").join(ids.join(sets, "set_id"), "doc_id").select("set_id", "text")
    return stored(texts.mapInArrow(build, "set_id long, elements binary").dropDuplicates(["set_id"]), "near-sets")


def _verify(pairs: DataFrame, docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids that are linked, by their whole sets."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            keep = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = stored(pairs.distinct(), "near-candidates")
    elements = _whole_sets(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), docs, sets, words)
    full = (pairs.join(elements.select(F.col("set_id").alias("a"), F.col("elements").alias("x")), "a")
            .join(elements.select(F.col("set_id").alias("b"), F.col("elements").alias("y")), "b"))
    return stored(full.select("a", "b", "x", "y").mapInArrow(check, "a long, b long"), "near-links")


def near_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id
    reachable by links, its own included) for every row of (doc_id, text).

    Equal sets are one node, however many documents share it. Null and empty
    texts have no shingles and link with nothing. Rows that repeat an id are
    described each.
    """
    levels = element_levels(docs, words, percent)
    known = stored(docs.select("doc_id", "text").mapInArrow(
        _describe(words, percent, levels), f"doc_id {dict(docs.dtypes)['doc_id']}, n_shingles long, set_id long, "
        "subsets array<long>, lists array<long>, sketch binary"), "near-described")
    filled = known.where("n_shingles > 0")
    sets = stored(filled.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "near-ids")
    one_each = filled.join(sets, ["set_id", "doc_id"]).drop("doc_id").dropDuplicates(["set_id"])
    details = stored(one_each, "near-details")

    smaller = details.select("set_id", F.col("n_shingles").alias("n"), F.explode("subsets").alias("b"))
    light = (smaller.where(100 * (F.col("n") - 1) >= percent * F.col("n")).join(sets, F.col("b") == sets["set_id"])
             .select(smaller["set_id"].alias("a"), "b"))
    swapped = smaller.where(100 * (F.col("n") - 1) >= percent * (F.col("n") + 1))
    heads = swapped.groupBy("b").agg(F.min("set_id").alias("a"))
    light = light.union(swapped.join(heads, "b").where("a != set_id").select("a", F.col("set_id").alias("b")))

    listed = details.select(F.explode("lists").alias("key"), "set_id")
    details = details.drop("subsets", "lists")
    members = stored(listed.join(distinct_lists(listed), "key"), "near-lists")
    stars = members.where("set_id != first").select(F.col("first").alias("a"), F.col("set_id").alias("b")).distinct()
    one = details.select(F.col("set_id").alias("a"), F.col("sketch").alias("sketch_a"), F.col("n_shingles").alias("size"))
    two = details.select(F.col("set_id").alias("b"), F.col("sketch").alias("sketch_b"), "n_shingles")
    alike = 100 * F.least("size", "n_shingles") >= percent * F.greatest("size", "n_shingles")
    stars = stars.join(one, "a").join(two, "b").where(alike).select(
        "a", "b", "sketch_a", "sketch_b", (F.col("size") + F.col("n_shingles")).alias("sizes"))
    links = stored(light.union(_verify(stars.mapInArrow(_not_ruled_out(percent), "a long, b long"),
                                       docs, sets, words, percent)), "near-links")
    parts = stored(connected(links), "near-parts")

    parted = stored(details.join(parts, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "n_shingles", "sketch", F.coalesce("component", "set_id").alias("component")), "near-parted")
    apart = (members.join(parted.select("set_id", "component"), "set_id").groupBy("key")
             .agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("key"))
    room = parted.select("set_id", (F.length("sketch") / (SKETCH * CHUNK_ROWS)).alias("room"))
    rest = side_by_side(members.select("key", "set_id").join(apart, "key").join(room, "set_id"), "key", "set_id", parted, F.col("room"))
    hopeful = stored(rest.mapInArrow(_hopeful(percent), "key long, set_id long").distinct(), "near-hopeful")
    # Lists that differed before may have the same members left.
    hopeful = stored(hopeful.join(distinct_lists(hopeful).select("key"), "key"), "near-hopeful")
    elements = _whole_sets(hopeful.select("set_id").distinct(), docs, sets, words)
    weighed = hopeful.join(parted.select("set_id", "n_shingles"), "set_id")
    rest = side_by_side(weighed, "key", "set_id", elements.join(parted.select("set_id", "component"), "set_id"),
                        F.col("n_shingles") / CHUNK_SHINGLES)
    late = stored(rest.mapInArrow(_late_links(percent), "a long, b long"), "near-links")
    if not late.isEmpty():
        parts = stored(connected(links.union(late)), "near-parts")

    placed = known.join(parts, F.col("set_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")).alias("part"))
    placed = stored(placed, "near-placed")
    # Stored, so that the join below is free to split a very large group.
    heads = stored(placed.where("part IS NOT NULL").groupBy("part").agg(F.min("doc_id").alias("head")), "near-heads")
    return placed.join(heads, "part", "left").select(
        "doc_id", "n_shingles", F.coalesce("head", "doc_id").alias("component_id"))


def without_near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Keep one document of each group, the one with the smallest id (a null id
    comes last). Documents without words all stay, and so does every column.

    Rows are told apart by id and text, so different texts that share an id are
    different documents; of rows that repeat both, one stays."""
    wordy = F.coalesce("text", F.lit("")).rlike(WORD)
    keyed = docs.where(wordy).select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    groups = near_groups(keyed.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text")), words, percent)
    ids = keyed.select("key", F.col("row.doc_id").alias("id")).distinct()
    heads = (groups.select(F.col("doc_id").alias("key"), "component_id").distinct().join(ids, "key")
             .groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("head")))
    heads = small_side(stored(heads.select("head.key"), "near-kept"))
    return keyed.join(heads, "key").dropDuplicates(["key"]).select("row.*").unionByName(docs.where(~wordy))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word
    shingles or are linked through such documents."""
    return near_groups(read_documents(spark, data_dir), words=3, percent=90)

"""Remove passages that occur more than once in a corpus, by sorting suffixes.

A byte goes if a string of LENGTH bytes that covers it starts anywhere else
too. Sorting every suffix of a large corpus would multiply it, so strings meet
by an anchor: the place in a string where the hash of the next CORE bytes is
smallest. Equal strings have equal anchors. Neighbouring strings with the same
anchor form a segment; equal segments are counted together, and only where
segments with the same core differ do their suffixes have to be sorted.

There, what follows the anchor and (backwards) what precedes it are sorted
deep-shallow: a multikey quicksort orders the suffixes by their first SHALLOW
bytes, and a blind trie, which looks at branching bits only, orders each group
that is still equal then. The lengths of common prefixes tell which strings
around the anchors are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.common import read_documents, stored
from crashlens.llm.hashing import blocks, joined, rolling_hashes, span_hashes

LENGTH = 200
CORE = 64
#: Anchors lie this far into a string at most.
REACH = LENGTH - CORE
SHALLOW = 32
#: A core with more distinct segments than this has its strings counted one by
#: one, each by its own hash, so that no task gets them all.
HEAVY = 2000
#: Longest stretch of text in which anchors are sought at once.
STRETCH = 1 << 22

_SEGMENT = "doc_key long, start long, strings int, anchor int, times int, core long, segment long"


def segments(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
    """Segments of texts joined in ``data``, text i lying in [begins[i],
    begins[i + 1] - 1): the text's number, start, number of strings, anchor
    (from the start), how often it repeats at the next places, core and hash."""
    hashes = rolling_hashes(data, CORE)
    if len(hashes) <= REACH:
        return tuple(np.empty(0, np.int64) for _ in range(7))
    place = np.uint64((1 << 24) - 1)
    least, reach = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64), 1
    while reach <= REACH:  # the minimum over REACH + 1 places, by doubling
        step = min(reach, REACH + 1 - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    last = begins[1:] - 1 - LENGTH
    starts = np.concatenate([np.empty(0, np.int64), *[np.arange(b, e + 1) for b, e in zip(begins, last) if e >= b]])
    anchors = (least[starts] & place).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (np.diff(starts) != 1)
    first = np.flatnonzero(new)
    strings = np.diff(np.append(first, len(starts)))
    starts, anchors = starts[first], anchors[first]
    text = span_hashes(data, starts, starts + strings - 1 + LENGTH)
    same = np.zeros(len(starts), bool)
    same[1:] = (text[1:] == text[:-1]) & (np.diff(starts) == 1)
    first = np.flatnonzero(~same)
    times = np.diff(np.append(first, len(starts)))
    starts, anchors = starts[first], anchors[first]
    owner = np.searchsorted(begins, starts, "right") - 1
    return (owner, starts - begins[owner], strings[first], anchors - starts, times,
            hashes[anchors].view(np.int64), text[first].view(np.int64))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pieces = []
        for key, text in zip(batch.column("doc_key").to_pylist(), batch.column("text").to_pylist()):
            raw = (text or "").encode("utf-8", "replace")
            pieces += [(key, at, raw[at:at + STRETCH + LENGTH - 1]) for at in range(0, max(len(raw) - LENGTH + 1, 0), STRETCH)]
        for i, j in blocks([p[2] for p in pieces]):
            owner, start, *rest = segments(*joined([p[2] for p in pieces[i:j]]))
            keys, offsets = np.array([p[:2] for p in pieces[i:j]], np.int64).T
            columns = [keys[owner], offsets[owner] + start, *rest]
            names = [c.split()[0] for c in _SEGMENT.split(", ")]
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


class _Branch(list):
    """An inner node of the trie: branching bit, zero side, one side."""


def blind_trie(values: list[int], bits: int) -> tuple[list[int], list[int]]:
    """Order of ``values`` (strings as big-endian integers of ``bits`` bits)
    and each one's common prefix with the one before it, in bytes.

    Each string goes down by branching bits alone, is compared once with the
    leaf it reaches, and is put in where they part. A leaf lists equal strings.
    """
    root = _Branch([bits, [0], None])
    for i in range(1, len(values)):
        value, node = values[i], root[1]
        while type(node) is _Branch:
            node = node[1 + (value >> node[0] & 1)]
        part = (value ^ values[node[0]]).bit_length() - 1
        if part < 0:
            node.append(i)
            continue
        above, side = root, 1
        while type(below := above[side]) is _Branch and below[0] > part:
            above, side = below, 1 + (value >> below[0] & 1)
        above[side] = _Branch([part, below, [i]] if value >> part & 1 else [part, [i], below])
    order, common, stack = [], [], [(root[1], 0)]
    while stack:
        node, shared = stack.pop()
        if type(node) is _Branch:
            stack += [(node[2], (bits - 1 - node[0]) // 8), (node[1], shared)]
        else:
            order += node
            common += [shared] + [bits // 8] * (len(node) - 1)
    return order, common


def sort_suffixes(suffixes: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rank of each suffix by its first ``length`` bytes, and for each rank the
    common prefix with the rank before it. Shorter suffixes end in zeros."""
    padded = [s[:length].ljust(length, b"\0") for s in suffixes]
    heads = np.frombuffer(b"".join(p[:SHALLOW].ljust(SHALLOW, b"\0") for p in padded), ">u8").reshape(len(padded), -1)
    order, common = [], []
    # Multikey quicksort with eight bytes as one character; the stack holds
    # (suffixes, characters they share, prefix shared with what comes before).
    stack = [(np.arange(len(padded)), 0)]
    while stack:
        some, depth = stack.pop()
        if not len(some):
            continue
        if len(some) == 1 or depth == heads.shape[1]:
            got, shared = blind_trie([int.from_bytes(padded[i], "big") for i in some], 8 * length)
            before = _common(padded[order[-1]], padded[some[got[0]]]) if order else 0
            order += some[got].tolist()
            common += [before, *shared[1:]]
            continue
        keys = heads[some, depth]
        pivot = keys[len(keys) // 2]
        stack += [(some[keys > pivot], depth), (some[keys == pivot], depth + 1), (some[keys < pivot], depth)]
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return rank, np.array(common, np.int64)


def _common(a: bytes, b: bytes) -> int:
    return len(a) - ((int.from_bytes(a, "big") ^ int.from_bytes(b, "big")).bit_length() + 7) // 8


def repeated_strings(texts: list[bytes], anchors: np.ndarray, strings: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Which strings (columns) of which segments (rows) occur more than once
    among all segments, each of which occurs ``times`` times."""
    after, long_after = sort_suffixes([t[a:] for t, a in zip(texts, anchors)], LENGTH)
    ahead, long_ahead = sort_suffixes([t[:a][::-1] for t, a in zip(texts, anchors)], REACH)
    found = np.zeros((len(texts), REACH + 1), bool)
    for back in range(REACH + 1):  # strings that begin so many bytes before their anchor
        at = anchors - back
        rows = np.flatnonzero((at >= 0) & (at < strings))
        right = np.cumsum(long_after < LENGTH - back)[after[rows]]
        left = np.cumsum(long_ahead < back)[ahead[rows]]
        _, same = np.unique(right << 32 | left, return_inverse=True)
        found[rows, at[rows]] = np.bincount(same, times[rows])[same] > 1
    return found


_RUNS = "core long, segment long, runs array<struct<first:int,last:int>>"


def _sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorts all segments of the partition, which holds whole cores."""
    if not sum(map(len, batches := list(batches))):
        return
    table = pa.Table.from_batches(batches)
    core, segment, anchors, strings, times = (
        table.column(c).to_numpy() for c in ("core", "segment", "anchor", "strings", "times"))
    _, first = np.unique(np.stack([core, segment], 1), axis=0, return_index=True)
    texts = table.column("text").to_pylist()
    found = repeated_strings([texts[i] for i in first], anchors[first], strings[first], times[first])
    edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, begin = np.nonzero(edges == 1)
    end = np.nonzero(edges == -1)[1] - 1
    rows, offsets = np.unique(row, return_index=True)
    runs = pa.StructArray.from_arrays([pa.array(begin, pa.int32()), pa.array(end, pa.int32())], ["first", "last"])
    yield pa.RecordBatch.from_pydict({
        "core": core[first][rows], "segment": segment[first][rows],
        "runs": pa.ListArray.from_arrays(pa.array(np.append(offsets, len(row)), pa.int32()), runs)})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of the segments wanted from each document."""
    for batch in batches:
        out = []
        for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
            raw = text.encode("utf-8", "replace")
            out += [(w["core"], w["segment"], w["anchor"], w["strings"], w["times"], w["heavy"],
                     raw[w["start"]:w["start"] + w["strings"] - 1 + LENGTH]) for w in wanted]
        columns = list(zip(*out)) or [()] * 7
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.bool_(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         ["core", "segment", "anchor", "strings", "times", "heavy", "text"])


def _single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            at = np.arange(row["strings"])
            hashes = span_hashes(np.frombuffer(row["text"], np.uint8), at, at + LENGTH)
            yield pa.RecordBatch.from_pydict({
                "core": np.full(len(at), row["core"]), "segment": np.full(len(at), row["segment"]),
                "at": at.astype(np.int32), "times": np.full(len(at), row["times"]), "string": hashes.view(np.int64)})


def repeated_runs(docs: DataFrame, found: DataFrame) -> DataFrame:
    """(core, segment, runs): for every segment with repeated strings, the
    runs of their places in it. ``found`` are the segments of ``docs``."""
    distinct = stored(found.groupBy("core", "segment").agg(
        F.sum("times").alias("times"), F.min(F.struct("doc_key", "start", "strings", "anchor")).alias("at")), "segments")
    cores = distinct.groupBy("core").agg(F.sum("times").alias("all"), F.count("*").alias("kinds")).where("all > 1")
    shared = stored(distinct.join(cores, "core"), "shared-segments")
    whole = shared.where("kinds = 1").select("core", "segment", F.array(F.struct(
        F.lit(0).alias("first"), (F.col("at.strings") - 1).alias("last"))).alias("runs"))
    wanted = (shared.where("kinds > 1").select("core", "segment", "times", "at.*", (F.col("kinds") > HEAVY).alias("heavy"))
              .groupBy("doc_key").agg(F.collect_list(F.struct(
                  "core", "segment", "anchor", "strings", "times", "heavy", "start")).alias("wanted")))
    texts = stored(docs.join(wanted, "doc_key").select("text", "wanted").mapInArrow(
        _cut, "core long, segment long, anchor int, strings int, times long, heavy boolean, text binary"), "segment-texts")
    light = texts.where("NOT heavy").repartition("core").mapInArrow(_sort, _RUNS)
    single = texts.where("heavy").dropDuplicates(["core", "segment"]).mapInArrow(
        _single_strings, "core long, segment long, at int, times long, string long")
    often = single.groupBy("string").agg(F.sum("times").alias("all")).where("all > 1").select("string")
    heavy = single.join(often, "string").groupBy("core", "segment").agg(
        F.collect_list(F.struct(F.col("at").alias("first"), F.col("at").alias("last"))).alias("runs"))
    return stored(whole.union(light).union(heavy), "repeated-runs")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept`` (the bytes that stay, in order) of every document.

    Texts are UTF-8 bytes; null counts as empty. Matches never cross documents.
    Rows that repeat id and text are repeats of each other, so both go.
    """
    of = dict(docs.dtypes)["doc_id"]
    docs = docs.select(F.xxhash64("doc_id", "text").alias("doc_key"), "doc_id", "text")
    found = stored(docs.select("doc_key", "text").mapInArrow(_find, _SEGMENT), "text-segments")
    removed = (found.join(repeated_runs(docs.select("doc_key", "text"), found), ["core", "segment"])
               .select("doc_key", "start", "times", "runs").distinct()
               .groupBy("doc_key").agg(F.collect_list(F.struct("start", "times", "runs")).alias("removed")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, places in zip(batch.column("text").to_pylist(), batch.column("removed").to_pylist()):
                data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
                edge = np.zeros(len(data) + 1, np.int64)
                for p in places or ():
                    for r in p["runs"]:
                        edge[p["start"] + r["first"]] += 1
                        edge[p["start"] + r["last"] + p["times"] - 1 + LENGTH] -= 1
                gone = np.cumsum(edge)[:-1] > 0
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                out.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            columns = list(zip(*out)) or [()] * 4
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(columns, types)]],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(removed, "doc_key", "left").select("doc_id", "text", "removed").mapInArrow(
        run, f"doc_id {of}, n_bytes long, n_removed long, n_spans long, kept binary")


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes or more
    that occur elsewhere too: sizes and the checksum of the rest."""
    left = without_repeats(read_documents(spark, data_dir))
    return left.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")

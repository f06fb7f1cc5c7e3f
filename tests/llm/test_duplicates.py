"""Passages, near copies and embeddings against brute force."""

from __future__ import annotations

import os
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from crashlens.llm import groups, near_duplicates, repeated_passages
from crashlens.llm.common import SHUFFLE_CLEANUP, stored
from tests.llm.conftest import prose


def test_removed_passages_match_brute_force(odd_docs, odd_rows, no_docs):
    length = repeated_passages.LENGTH
    texts = [(r[1] or "").encode() for r in odd_rows]
    count = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    want = []
    for row, text in zip(odd_rows, texts):
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if count[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(c for c, g in zip(text, gone) if not g)
        want.append((str(row[0]), len(text), sum(gone), bytes(gone).replace(b"\0", b" ").decode().split().__len__(), kept))
    got = [(str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in repeated_passages.without_repeats(odd_docs).collect()]
    assert sorted(got) == sorted(want)
    assert repeated_passages.without_repeats(no_docs).count() == 0


def test_strings_of_heavy_cores_are_counted_one_by_one(odd_docs, monkeypatch):
    want = sorted(map(str, repeated_passages.without_repeats(odd_docs).drop("kept").collect()))
    monkeypatch.setattr(repeated_passages, "HEAVY", 1)
    assert sorted(map(str, repeated_passages.without_repeats(odd_docs).drop("kept").collect())) == want


def test_suffixes_are_sorted_with_common_prefixes():
    rng = np.random.default_rng(0)
    suffixes = [bytes(rng.integers(97, 99, rng.integers(1, 60)).astype(np.uint8)) for _ in range(300)]
    suffixes += [b"c" * 50 + s for s in suffixes[:100]] + suffixes[:20]
    rank, common = repeated_passages.sort_suffixes(suffixes, 80)
    ordered = [suffixes[i].ljust(80, b"\0") for i in np.argsort(rank)]
    assert ordered == sorted(ordered)
    shared = [next((k for k in range(80) if a[k] != b[k]), 80) for a, b in zip(ordered, ordered[1:])]
    assert common.tolist()[1:] == shared


def _groups(sets: dict, percent: int) -> dict:
    top = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    top[i] = top[j] = min(top[i], top[j])
    return top


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_near_groups_match_brute_force(spark, words, percent):
    rng = np.random.default_rng(words)
    texts = {}
    for size in (1, 2, 5, 8, 11, 12, 20, 21, 30, 60, 200):
        base = [f"w{x}" for x in rng.integers(0, 10_000, size)]
        for change in range(9):
            own = list(base)
            for at in rng.integers(0, size, change // 3):
                own[at] = f"n{rng.integers(0, 99)}"
            texts[len(texts)] = " ".join(own[:size - change % 2] if size > 2 else own)
    texts |= {1000: None, 1001: "", 1002: "W1\vw2", 1003: "w1 w2"}
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = near_duplicates.near_groups(rows, words, percent).collect()
    assert {r.doc_id: r.component_id for r in got} == _groups(sets, percent)
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}


def test_small_sets_that_differ_in_one_element_each_are_linked(spark):
    base = prose(9, 21).split()
    texts = [" ".join([*base[:20], last]) for last in ("one", "two", "three")] + [" ".join([*base[:19], "x", "y"])]
    got = near_duplicates.near_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 90)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == {0: (19, 0), 1: (19, 0), 2: (19, 0), 3: (19, 3)}


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_linked_sets_share_a_list(percent):
    rng = np.random.default_rng(percent)
    levels = rng.integers(0, 4, near_duplicates.COUNTERS).astype(np.uint8)
    for size in rng.integers(20, 400, 200):
        one = np.unique(rng.integers(0, 1 << 62, size).astype(np.uint64))
        gone = rng.integers(0, (100 - percent) * size // 100 + 1)
        two = np.setdiff1d(one, rng.choice(one, gone, replace=False))
        assert 100 * len(two) >= percent * len(one)
        assert np.intersect1d(*(near_duplicates.list_keys(s, levels, percent) for s in (one, two))).size


@pytest.mark.parametrize("cells", [1, 40, 1 << 22])
def test_shared_elements_of_every_two_sets(monkeypatch, cells):
    monkeypatch.setattr(near_duplicates, "TABLE_CELLS", cells)
    rng = np.random.default_rng(cells)
    sets = [np.unique(rng.integers(0, 90, n).astype(np.uint64)) for n in (1, 5, 40, 40, 200)] + [np.array([1000], np.uint64)]
    want = [[len(np.intersect1d(a, b)) if a is not b else None for b in sets] for a in sets]
    got = near_duplicates.shared_elements(sets)
    assert all(w is None or w == g for row, own in zip(want, got) for w, g in zip(row, own))


@pytest.mark.parametrize("rows, shingles", [(1024, 1 << 19), (8, 1024)])
def test_copies_around_the_threshold_match_brute_force(spark, monkeypatch, rows, shingles):
    """Copies of one text that differ from each other by about as much as a
    link allows, so that many are linked through others or not at all."""
    monkeypatch.setattr(groups, "CHUNK_ROWS", rows)
    monkeypatch.setattr(near_duplicates, "CHUNK_SHINGLES", shingles)
    rng, base, texts = np.random.default_rng(3), prose(3, 200).split(), {}
    for i in range(60):
        own = list(base)
        for at in rng.choice(200, 3 + i % 3, replace=False):
            own[at] = f"n{i}x{at}"
        texts[i] = " ".join(own)
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(196)} for i, t in texts.items()}
    want = _groups(sets, 80)
    assert 1 < len(set(want.values())) < 60
    got = near_duplicates.near_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == want


def test_one_of_each_near_copy_group_stays(odd_docs, no_docs):
    kept = near_duplicates.without_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(0) == 1 and not {1, 2} & set(ids) and {3, 4, 5, None} <= set(ids)
    assert near_duplicates.without_near_copies(no_docs).count() == 0


def test_different_texts_that_share_an_id_all_stay(spark):
    rows = [(1, prose(1, 80)), (1, prose(2, 80)), (1, prose(3, 80)), (2, prose(1, 80) + " end"), (None, prose(2, 80)),
            (None, prose(4, 80)), (None, prose(4, 80)), (3, None), (3, None)]
    kept = near_duplicates.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(str(Row(doc_id=i, text=t)) for i, t in [*rows[:3], rows[5], *rows[7:]])


@pytest.mark.parametrize("percent", [80, 90])
def test_sketches_tell_large_unlike_sets_apart(percent):
    """Half of the elements differ, far more than in linked sets, whatever the
    size; sets that differ as little as linked ones are never ruled out."""
    values = np.random.default_rng(7).integers(0, 2**63, 60_000).astype(np.uint64)
    for n in (200, 3_000, 20_000):
        base, unlike, less = values[:n], values[n // 2:n // 2 + n], int(n * percent / 100) + 1
        allowed = (100 - percent) * 2 * n / (100 + percent)
        sketches = [near_duplicates.sketch(x, percent) for x in (base, unlike, base[:less])]
        width = min(map(len, sketches))
        a, b, c = near_duplicates.folded(sketches, width)
        assert (a != b).sum() > allowed
        assert (a != c).sum() <= n - less


def test_lists_with_the_same_members_are_scanned_once(spark):
    rows = [(1, 5), (1, 6), (2, 6), (2, 5), (3, 5), (3, 7), (4, 9)]
    found = near_duplicates.distinct_lists(spark.createDataFrame(rows, "key long, set_id long")).collect()
    assert sorted(map(tuple, found)) == [(1, 5), (3, 5)]


def test_storing_rows_leaves_the_session_as_it_was(spark):
    before = spark.conf.get(SHUFFLE_CLEANUP)
    assert stored(spark.range(100).repartition(3), "kept").count() == 100
    assert spark.conf.get(SHUFFLE_CLEANUP) == before


def test_repeated_minima_are_not_broadcast(spark, capsys):
    """Each minimum is repeated for every part of a node's links, which size
    estimates miss."""
    links = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "a long, b long")
    joined = groups._with_least(links, links.groupBy("a").agg(F.min("b").alias("m")))
    assert sorted((r.a, r.b, r.m) for r in joined.collect()) == [(1, 2, 2), (1, 3, 2), (2, 3, 3)]
    joined.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_stored_ids_take_few_bits(spark):
    """Token ids repeat in no pattern; these are made up, 6 bits of entropy in 16."""
    ids = np.random.default_rng(1).integers(0, 64, 400_000).astype("<u2").tobytes()
    table = stored(spark.createDataFrame([(bytearray(ids),)], "ids binary"), "test-ids")
    size = sum(os.path.getsize(f.removeprefix("file://")) for f in table.inputFiles())
    assert size < 0.5 * len(ids) and bytes(table.first().ids) == ids


def test_large_batches_are_described_in_portions():
    """A task never holds a second copy of all texts of a batch."""
    texts = [prose(i, 400) for i in range(50)] * 200
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    describe = near_duplicates._describe(5, 80, np.zeros(near_duplicates.COUNTERS, np.uint8))
    list(describe(iter([batch.slice(0, 1)])))  # tables that a process keeps
    tracemalloc.start()
    try:
        ids = [i for out in describe(iter([batch])) for i in out.column("doc_id").to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert ids == list(range(len(texts)))
    assert peak < batch.nbytes

"""Pack documents into fixed training windows with a controlled mixture.

Documents wait in one queue per source. Every window grants each source its
share of the window as credit; the source with the most credit is served
next. What a source gets beyond its credit, or misses, is carried to the next
window, and from one partition's end to the next one's start. Windows are
filled to the last token, cutting a document where the window ends.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import deque
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.common import read_documents, small_side, stored

WINDOW_TOKENS = 4096
#: Id appended to every document.
END_ID = 2
#: Smallest cut made only to keep to the mixture, in tokens.
LEAST_CUT = 256
#: Tokens one packing task works on, and most tokens in one stored row.
PARTITION_TOKENS = 1_000_000
ROW_TOKENS = 1 << 16

#: Latin characters that have one composed and one lower-case form each, with
#: the letters and digits among them.
_LATIN = [c for c in map(chr, range(33, 0x180)) if c.isprintable() and len(c.lower()) == 1]
_LETTERS = "".join(c for c in _LATIN if c.isalpha())
_DIGITS = "".join(c for c in _LATIN if c.isnumeric())
#: The tokenizer's own split of a lower-case text, for these characters.
_PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_DIGITS}]|[^\s{_LETTERS}{_DIGITS}]+")
#: Anything else, or what may be a special token.
_UNUSUAL = re.compile(rf"[^\x20\x09-\x0D{re.escape(''.join(_LATIN))}]|<\|")
#: Pieces, and unusual words, whose ids a Python worker remembers.
REMEMBERED = 400_000


def _byte_characters() -> dict[int, str]:
    """The visible character that stands for each byte of a byte-level
    vocabulary: printable Latin-1 ones for themselves, the others counted on
    from U+0100."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


_SHOWN = _byte_characters()


class RememberedWords(dict):
    """Values computed per distinct word on first use; starts afresh when it
    holds ``most``."""

    def __init__(self, compute, most: int):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, word):
        if len(self) >= self.most:
            self.clear()
        value = self[word] = self.compute(word)
        return value


class WordTokenizer:
    """Ids of whole texts, one piece of a word at a time.

    The tokenizer drops white space and never joins characters across it, nor
    across the pieces into which it splits a word, so a text's ids are its
    pieces' ids in order. Each piece goes to the tokenizer's model once and is
    remembered. Words with characters other than Latin ones, or that could hold
    a special token, go through the tokenizer's full chain.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._full = Tokenizer.from_file(path)
        self.size = self._full.get_vocab_size()
        self._pieces = RememberedWords(self._piece, REMEMBERED)
        self._words = RememberedWords(self._word, REMEMBERED // 4)

    def _piece(self, piece: str) -> bytes:
        shown = piece if piece.isascii() else "".join(map(_SHOWN.__getitem__, piece.encode()))
        return b"".join([t.id.to_bytes(4, "little") for t in self._full.model.tokenize(shown)])

    def _word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if _UNUSUAL.search(text):
            return np.array(self._full.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self._usual(text)

    def _usual(self, text: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, _PIECES.findall(text.lower())))

    def ids(self, text: str | None) -> bytes:
        """Little-endian unsigned 32-bit ids of ``text``; none for null."""
        if not text or not _UNUSUAL.search(text):
            return self._usual(text or "")
        return b"".join(map(self._words.__getitem__, text.encode("utf-8", "replace").split()))


@cache
def shared_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, whose later tasks find its words
    remembered."""
    return WordTokenizer(path)


def stored_type(tokenizer_path: str) -> str:
    """The smallest type that holds every id: most of what is shuffled are ids."""
    return "<u2" if shared_tokenizer(tokenizer_path).size <= 1 << 16 else "<u4"


def tokenized(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Rows (doc_id, source, start, doc_tokens, n, crc, ids) of at most
    ROW_TOKENS tokens, ``n`` of them with the checksum ``crc``, the ids in
    :func:`stored_type`. Each document ends with END_ID, so none is without a row."""
    kind = stored_type(tokenizer_path)
    names = ["doc_id", "source", "start", "doc_tokens", "n", "crc", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_tokenizer(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, source, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "source", "text"))):
                ids = np.frombuffer(encoder.ids(text) + END_ID.to_bytes(4, "little"), "<u4").astype(kind)
                for s in range(0, len(ids), ROW_TOKENS):
                    own = ids[s:s + ROW_TOKENS].tobytes()
                    rows.append((doc_id, source, s, len(ids), len(ids[s:s + ROW_TOKENS]), zlib.crc32(own), own))
            types = (batch.schema.field("doc_id").type, pa.string(), *[pa.int64()] * 4, pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 7, types)], names)

    of = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", F.col("source").cast("string").alias("source"), "text").mapInArrow(
        run, f"doc_id {of}, source string, start long, doc_tokens long, n long, crc long, ids binary")


def fill_windows(queues: dict, shares: dict, credit: dict, window: int = WINDOW_TOKENS) -> Iterator[tuple]:
    """Yield (window number, offset, key, start, length) for queues of
    ``(key, length)`` by deficit round-robin.

    ``shares`` are the target proportions; a source that has run dry leaves
    its share to the others. ``credit`` holds the deficits carried in.
    """
    queues = {s: deque(q) for s, q in queues.items() if q}
    credit, begun, number = dict(credit), dict.fromkeys(queues, 0), 0
    while queues:
        waiting = sum(shares.get(s, 0.0) for s in queues)
        for s in queues:
            credit[s] = credit.get(s, 0.0) + window * (shares.get(s, 0.0) / waiting if waiting else 1 / len(queues))
        offset = 0
        while offset < window and queues:
            s = max(queues, key=lambda x: (credit[x], str(x)))
            key, length = queues[s][0]
            left = length - begun[s]
            take = min(left, window - offset, max(int(credit[s]), LEAST_CUT))
            yield number, offset, key, begun[s], take
            offset, credit[s], begun[s] = offset + take, credit[s] - take, begun[s] + take
            if take == left:
                queues[s].popleft()
                begun[s] = 0
                if not queues[s]:
                    del queues[s]
        number += 1


PIECES = ("doc_id {}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, source string, ids binary")


def _pack(window: int, kind: str):
    def run(tokens: pd.DataFrame, plan: pd.DataFrame) -> pd.DataFrame:
        names = [None if pd.isna(s) else s for s in plan["source"]]
        queues: dict = {}
        tokens = tokens.sort_values(["lot", "start"], kind="stable").reset_index(drop=True)
        for i, (source, n) in enumerate(zip(tokens["source"], tokens["n"])):
            queues.setdefault(None if pd.isna(source) else source, []).append((i, n))
        out = []
        for number, offset, i, start, length in fill_windows(
                queues, dict(zip(names, plan["share"])), dict(zip(names, plan["carried"])), window):
            ids = np.frombuffer(tokens["ids"][i], kind)[start:start + length].astype("<u4").tobytes()
            out.append((tokens["doc_id"][i], tokens["start"][i] + start, length, zlib.crc32(ids), tokens["doc_tokens"][i],
                        (int(tokens["part"][0]) << 32) + number, offset, tokens["source"][i], ids))
        return pd.DataFrame(out, columns=[c.split()[0] for c in PIECES.split(", ")])
    return run


def pack(docs: DataFrame, tokenizer_path: str, window: int = WINDOW_TOKENS,
         targets: dict[str | None, float] | None = None) -> DataFrame:
    """Pack every token of ``docs`` into windows; one row per piece with its
    document, place, ids and window.

    ``targets`` gives the proportion of each source in a window; sources it
    leaves out only fill up. By default the proportions are the sources' shares
    of all tokens, so every queue lasts to the end and the mixture stays even
    throughout; with others, some sources run out before the rest.

    Documents are dealt to partitions of about PARTITION_TOKENS by a hash,
    whatever their source. A null text is an empty document (its end id only),
    null sources form a queue of their own, repeated rows are packed each, and
    an empty table gives no pieces.
    """
    rows = stored(tokenized(docs, tokenizer_path), "tokens")
    tokens = rows.agg(F.sum("n")).first()[0] or 0
    parts = int(tokens // PARTITION_TOKENS) + 1
    lot = F.xxhash64("doc_id", "start", "crc")
    dealt = rows.withColumn("lot", lot).withColumn("part", F.pmod("lot", F.lit(parts)))
    counts = stored(dealt.groupBy("part", "source").agg(F.sum("n").alias("n")), "token-counts")
    plan = _carried(counts, _shares(counts, tokens, targets))
    if targets:
        # A source that ran out owes nothing, so no more than a window is carried.
        plan = plan.withColumn("carried", F.greatest(F.lit(-window), F.least(F.lit(window), "carried")))
    of = dict(docs.dtypes)["doc_id"]
    return dealt.groupBy("part").cogroup(plan.groupBy("part")).applyInPandas(
        _pack(window, stored_type(tokenizer_path)), PIECES.format(of))


def _shares(counts: DataFrame, total: int, targets: dict | None) -> DataFrame:
    """(of, share): the target proportion of every source."""
    share = F.col("n") / float(total or 1)
    if targets:
        share = F.lit(0.0)
        for source, value in targets.items():
            share = F.when(F.col("source").eqNullSafe(F.lit(source)), value / sum(targets.values())).otherwise(share)
    sums = counts.groupBy("source").agg(F.sum("n").alias("n"))
    return stored(sums.select(F.col("source").alias("of"), share.alias("share")), "token-shares")


def _carried(counts: DataFrame, shares: DataFrame) -> DataFrame:
    """(part, source, share, carried): the credit a source brings into a
    partition is what all partitions before it owe it. A partition packs all
    it holds, so that follows from token counts alone. These are one row per
    source and PARTITION_TOKENS tokens, few enough to be ordered in one task."""
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    mine = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.groupBy("part").agg(F.sum("n").alias("size")).withColumn(
        "before", F.coalesce(F.sum("size").over(order), F.lit(0)))
    return (
        counts.withColumn("had", F.coalesce(F.sum("n").over(mine), F.lit(0)))
        .join(before, "part")
        .join(small_side(shares), F.col("source").eqNullSafe(F.col("of")))
        .select("part", "source", "share", (F.col("share") * F.col("before") - F.col("had")).alias("carried")))


def tokenizer_file() -> str:
    """The word-level tokenizer in the folder that $TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in windows of 4096 tokens: one row per piece with the
    checksum of its ids."""
    return pack(read_documents(spark, data_dir), tokenizer_file()).drop("ids")

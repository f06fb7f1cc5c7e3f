"""Repair the structure of conversations with the fewest edits.

A conversation should read as an optional system turn, then user and assistant
in turn, ending with the assistant. Every turn is kept, given another role or
deleted, and empty turns may be inserted. Dynamic programming runs over the
turns with the role of the last turn as its state. The edits made so far form
the audit, one letter each: D, I, K or R.

Among equally cheap audits the least one by ASCII counts. Audits of one row share
their beginnings as linked nodes that never change; a node knows its ancestors at
distances 1, 2, 4, ... and a rolling hash of the whole audit up to it. Two audits
are compared by finding where their common beginning ends, with a number of
hash comparisons that grows with the logarithm of its length. That the
beginnings are equal is then verified.

Spark sorts all turns by conversation and cuts them into partitions of even
size. A conversation that lies inside a partition is repaired there. Only those
that cross its edges, or are longer than CHUNK turns, are handed on in chunks. For
these, the cost of every way through a chunk is worked out in parallel first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import stored

#: Most turns of a conversation, and most characters of their texts, handled at once.
CHUNK, CHUNK_CHARACTERS = 4096, 1 << 20

#: States: nothing yet, or the initial of the last role. A conversation may
#: end in the first and in the last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FREE, NEVER = 0, 1 << 60
ENDS = (FREE, NEVER, NEVER, FREE)
#: Where a role leads from each state, and what may be inserted there.
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
GIVEN = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}

RENAME, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

_PRIME, _BASE = (1 << 61) - 1, 1_000_003


class Audit:
    """The last letter of an audit, linked to what comes before it."""

    __slots__ = ("letter", "length", "hash", "up")

    def __init__(self, letter: str, before: Audit | None):
        self.letter = letter
        if before is None:
            self.length, self.hash, self.up = 0, 0, ()
            return
        self.length = before.length + 1
        self.hash = (before.hash * _BASE + ord(letter)) % _PRIME
        up = [before]
        while len(up[-1].up) >= len(up):
            up.append(up[-1].up[len(up) - 1])
        self.up = tuple(up)

    def text(self) -> str:
        letters, node = [], self
        while node.up:
            letters.append(node.letter)
            node = node.up[0]
        return "".join(reversed(letters))

    def first(self, length: int) -> Audit:
        """The node that ends the first ``length`` letters."""
        node = self
        while node.length > length:
            node = node.up[(node.length - length).bit_length() - 1]
        return node


def precedes(a: Audit, b: Audit) -> bool:
    """Whether audit ``a`` is less than ``b`` by ASCII."""
    size = min(a.length, b.length)
    x, y = a.first(size), b.first(size)
    if x.hash == y.hash:
        return a.length < b.length if x is y else a.text() < b.text()
    for step in range(len(x.up) - 1, -1, -1):
        if step < len(x.up) and x.up[step].hash != y.up[step].hash:
            x, y = x.up[step], y.up[step]
    if x.up[0] is not y.up[0]:
        # Equal beginnings are the same nodes, so these hashes only collide.
        return a.text() < b.text()
    return x.letter < y.letter


def _offer(best: list, state: int, cost: int, letter: str, before: Audit) -> bool:
    """Let a way compete for ``state``; True if it is the best so far."""
    old = best[state]
    if old is not None and old[0] < cost:
        return False
    node = Audit(letter, before)
    if old is None or cost < old[0] or precedes(node, old[1]):
        best[state] = (cost, node)
        return True
    return False


def _insertions(best: list) -> list:
    """Add the ways that insert turns here. A gain may open another one."""
    waiting = [s for s in range(4) if best[s]]
    while waiting:
        state = waiting.pop(0)
        cost, node = best[state]
        if _offer(best, GIVEN[state], cost + INSERT, "I", node):
            waiting.append(GIVEN[state])
    return best


def ways(turns: list[tuple[str, str | None]], start: int) -> list:
    """(cost, audit) of the best way from state ``start`` to each state, or
    None, for turns of (role, fault)."""
    best: list = [None] * 4
    best[start] = (0, Audit("", None))
    _insertions(best)
    for role, fault in turns:
        after: list = [None] * 4
        for state, way in enumerate(best):
            if way is None:
                continue
            cost, node = way
            _offer(after, state, cost + DELETE, "D", node)
            if fault not in ("blank", "duplicate"):
                extra = cost + CUT_OFF * (fault == "truncated")
                if role[:1] in FOLLOWS[state]:
                    _offer(after, FOLLOWS[state][role[:1]], extra, "K", node)
                _offer(after, GIVEN[state], extra + RENAME, "R", node)
        best = _insertions(after)
    return best


def _least(found: list, ends: tuple | list) -> tuple[int, int, Audit]:
    """(cost, state, audit) of the way that is cheapest with what follows."""
    best = None
    for state, way in enumerate(found):
        if way and ends[state] < NEVER:
            total = way[0] + ends[state]
            if best is None or total < best[0] or (total == best[0] and precedes(way[1], best[2])):
                best = (total, state, way[1])
    return best[0] - ends[best[1]], best[1], best[2]


class Repair:
    """One conversation, repaired chunk by chunk."""

    def __init__(self):
        self.state, self.audit, self.digest, self.cost = NOTHING, [], hashlib.sha256(), 0
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal, self.last, self.turns, self.distinct, self.begun = 0, None, [], 0, False

    def add(self, rows: list[dict], ends=ENDS) -> None:
        """``rows`` hold turn, role, text and fault; ``ends`` has the cost of what
        follows them from each state."""
        cost, end, audit = _least(ways([(r["role"], r["fault"]) for r in rows], self.state), ends)
        letters, at = audit.text(), 0
        for letter in letters:
            row = None if letter == "I" else rows[at]
            at += letter != "I"
            if letter == "D":
                continue
            role = row["role"] if letter == "K" else NAMES[GIVEN[self.state]]
            self.state = FOLLOWS[self.state][role[:1]]
            self.digest.update(f"{chr(10) * self.begun}{role}:{row['text'] if row else ''}".encode("utf-8", "replace"))
            self.begun = True
        self.audit.append(letters)
        self.cost += cost
        for row in rows:
            if row["fault"]:
                self.counts[row["fault"]] += 1
            if self.last is not None:
                self.illegal += self.last + row["role"][:1] not in ("su", "ua", "au")
            self.last = row["role"][:1]
            if row["turn"] is not None:
                if not self.turns:
                    self.turns = [row["turn"]] * 2
                    self.distinct = 1
                self.distinct += row["turn"] != self.turns[1]
                self.turns[1] = row["turn"]

    def result(self) -> dict:
        gaps = self.turns[1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        return {"gaps": gaps, **self.counts, "illegal": self.illegal, "cost": self.cost,
                "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def mark_repeats(rows: list[dict]) -> None:
    """Call turns duplicates whose role and text occurred before in ``rows``,
    unless they are blank."""
    seen = set()
    for row in rows:
        if row["fault"] != "blank":
            if (row["role"], row["text"]) in seen:
                row["fault"] = "duplicate"
            seen.add((row["role"], row["text"]))


RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")
_TURNS = "array<struct<turn:long,role:string,text:string,fault:string>>"
_COLUMNS = [(name, pa.int64() if kind == "long" else pa.string()) for name, kind in map(str.split, RESULT.split(", "))]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict], bool]]:
    """(conversation, turns, more) from sorted rows; ``more`` if its chunk was
    full and others may follow."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv, turns in groupby(rows, key=lambda r: r.pop("conv_id")):
        chunk, size = [], 0
        for turn in turns:
            if len(chunk) >= CHUNK or size > CHUNK_CHARACTERS:
                yield conv, chunk, True
                chunk, size = [], 0
            chunk.append(turn)
            size += len(turn["text"])
        yield conv, chunk, False


def _repair_inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results of the conversations inside a partition, and chunks of those
    that may go on in another one."""
    turn = pa.struct([("turn", pa.int64()), *[(n, pa.string()) for n in ("role", "text", "fault")]])
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), *_COLUMNS, ("turns", pa.list_(turn))])
    place, held, cut, first, out = TaskContext.get().partitionId() << 32, None, False, True, []

    def finished(chunk: tuple, open_: bool) -> dict:
        conv, rows, _ = chunk
        mark_repeats(rows)
        if open_:
            return {"conv_id": conv, "place": place, "turns": rows}
        repair = Repair()
        repair.add(rows)
        return {"conv_id": conv, "place": place, **repair.result()}

    for chunk in _chunks(batches):
        if held is not None:
            same = held[0] == chunk[0]
            out.append(finished(held, first or cut or same))
            first, cut = first and same, same
            place += 1
        held = chunk
        if len(out) >= 500 or (out and out[-1].get("turns")):
            yield pa.RecordBatch.from_pylist(out, schema)
            out = []
    if held is not None:
        out.append(finished(held, True))
    yield pa.RecordBatch.from_pylist(out, schema)


def _costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every chunk the least cost from each state to each state."""
    for batch in batches:
        costs = []
        for turns in batch.column("turns").to_pylist():
            rows = [(t["role"], t["fault"]) for t in turns]
            costs.append([way[0] if way else NEVER for start in range(4) for way in ways(rows, start)])
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("place"),
                                          pa.array(costs, pa.list_(pa.int64()))], ["conv_id", "place", "costs"])


def _repair_across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair conversations from their sorted chunks, one chunk at a time."""
    chunks = (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist())
    for conv, parts in groupby(chunks, key=lambda r: r["conv_id"]):
        repair = Repair()
        for part in parts:
            repair.add(part["turns"], part["ends"])
        yield pa.RecordBatch.from_pylist([{"conv_id": conv, **repair.result()}], pa.schema([("conv_id", pa.int64()), *_COLUMNS]))


def _following(costs: DataFrame) -> DataFrame:
    """(conv_id, place, ends): what the chunks after each chunk cost at least
    from every state. One short row per chunk, added up from the last one."""
    def back(later: Column, c: Column) -> Column:
        ends = later[0]["ends"]
        through = F.array(*[F.array_min(F.array(*[c["costs"][4 * s + e] + ends[e] for e in range(4)])) for s in range(4)])
        step = F.struct(c["place"].alias("place"), F.transform(through, lambda x: F.least(x, F.lit(NEVER))).alias("ends"))
        return F.concat(F.array(step), later)

    end = F.array(F.struct(F.lit(-1).cast("long").alias("place"), F.array(*[F.lit(e).cast("long") for e in ENDS]).alias("ends")))
    falling = F.sort_array(F.collect_list(F.struct("place", "costs")), False)
    rows = costs.groupBy("conv_id").agg(F.aggregate(falling, end, back).alias("steps"))
    # The ends of a chunk are those noted with the chunk after it.
    return rows.select("conv_id", F.explode(F.zip_with(
        F.slice("steps", F.lit(1), F.size("steps") - 1), F.slice("steps", F.lit(2), F.size("steps") - 1),
        lambda own, after: F.struct(own["place"].alias("place"), after["ends"].alias("ends")))).alias("s")).select("conv_id", "s.*")


def repair_turns(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in rows of (conv_id,
    turn, role, text).

    Turns are taken in the order of ``turn``, nulls first, then by role and text.
    A null role or text counts as one space. A turn's first fault counts: it is
    blank, repeats role and text of an earlier turn, or does not end in ``.``,
    ``!`` or ``?``. Blank and repeated turns must go. Returned are the ``gaps`` in
    the numbering, the number of each fault, neighbouring roles that may not
    follow one another (``illegal``), the ``cost`` and letters (``audit``) of the
    repair, and a digest of the repaired conversation. A null ``conv_id`` is a
    conversation of its own.
    """
    text = F.coalesce("text", F.lit(" "))
    last = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*+\z", 1)
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
        F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated").alias("fault"))
    order = ["conv_id", "turn", "role", "text"]
    # The last key lets even equal rows be dealt to several partitions.
    rows = rows.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order, "row")
    found = stored(rows.sortWithinPartitions(*order).drop("row").mapInArrow(
        _repair_inside, f"conv_id long, place long, {RESULT}, turns {_TURNS}"), "conversations")
    inside = found.where("turns IS NULL").drop("place", "turns")

    parts = found.where("turns IS NOT NULL").select("conv_id", "place", "turns")
    said = parts.select("conv_id", "place", F.posexplode("turns").alias("at", "t")).where(
        "t.fault IS NULL OR t.fault = 'truncated'").select(
        "conv_id", F.sha2(F.concat("t.role", F.lit("\0"), "t.text"), 256).alias("said"), F.struct("place", "at").alias("spot"))
    early = said.groupBy("conv_id", "said").agg(F.min("spot").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = (said.alias("s").join(early.alias("e"), F.expr("s.conv_id <=> e.conv_id AND s.said = e.said AND s.spot != e.first"))
             .groupBy("s.spot.place").agg(F.collect_list("s.spot.at").alias("again")))
    marked = F.transform("turns", lambda t, i: t.withField(
        "fault", F.when(F.array_contains("again", i), "duplicate").otherwise(t["fault"])))
    parts = stored(parts.join(again, "place", "left").select(
        "conv_id", "place", F.when(F.col("again").isNull(), F.col("turns")).otherwise(marked).alias("turns")), "conversation-chunks")
    ends = _following(parts.mapInArrow(_costs, "conv_id long, place long, costs array<long>")).drop("conv_id")
    across = (parts.join(ends, "place").repartition("conv_id").sortWithinPartitions("conv_id", "place")
              .mapInArrow(_repair_across, f"conv_id long, {RESULT}"))
    return inside.unionByName(across)

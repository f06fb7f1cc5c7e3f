"""Conversation repair against trying every edit. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from crashlens.llm import conversation_repair as repair

LEGAL = re.compile(r"(s?(ua)+)?")


def faults(rows: list[tuple]) -> list[str | None]:
    out, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        out.append("blank" if not bare else "duplicate" if (role, text) in seen
                   else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def by_trying(rows: list[tuple]) -> tuple[int, str, str]:
    """Cost, audit and digest from all ways to edit (turn, role, text)."""
    best, most = None, 3 * len(rows)
    marks = faults(rows)

    def go(i, cost, audit, roles, texts):
        nonlocal best
        if cost > most or (best and cost > best[0]) or not re.match(r"s?(ua)*u?$", roles):
            return
        if i == len(rows) and LEGAL.fullmatch(roles):
            best = min(best or (cost + 1,), (cost, audit, texts))
        for role in ("user", "assistant"):
            go(i, cost + 2, audit + "I", roles + role[0], texts + (role + ":",))
        if i < len(rows):
            _, role, text = rows[i]
            go(i + 1, cost + 3, audit + "D", roles, texts)
            if marks[i] not in ("blank", "duplicate"):
                extra = cost + (marks[i] == "truncated")
                go(i + 1, extra, audit + "K", roles + (role[:1] or "?"), texts + (f"{role}:{text}",))
                for new in ("user", "assistant"):
                    go(i + 1, extra + 2, audit + "R", roles + new[0], texts + (f"{new}:{text}",))

    go(0, 0, "", "", ())
    return best[0], best[1], hashlib.sha256("\n".join(best[2]).encode()).hexdigest()


@pytest.fixture(scope="module")
def conversations() -> dict:
    rng = random.Random(3)
    line = lambda i: (i, rng.choice(["user", "user", "assistant", "assistant", "system", " ", "tool"]),
                      rng.choice(["", " \n", "Yes.", "No!", "cut o", "Why? ", "More, é"]))
    made = {c: sorted(line(rng.choice([i, i, i + 5])) for i in range(rng.randint(1, 6))) for c in range(120)}
    made[500] = [(i, ["user", "assistant"][i % 2], f"Line {i}.") for i in range(40)]
    return made


@pytest.mark.parametrize("chunk", [4096, 2])
def test_repairs_equal_all_edits_tried(spark, conversations, monkeypatch, chunk):
    monkeypatch.setattr(repair, "CHUNK", chunk)
    rows = [(c, *r, "x") for c, turns in conversations.items() for r in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string").repartition(3)
    found = repair.repair_turns(frame).collect()
    assert sorted(r.conv_id for r in found) == sorted(conversations)
    for r in found:
        turns, marks = conversations[r.conv_id], faults(conversations[r.conv_id])
        assert [r.blank, r.duplicate, r.truncated] == [marks.count(f) for f in ("blank", "duplicate", "truncated")]
        numbers = {t[0] for t in turns}
        assert r.gaps == max(numbers) - min(numbers) + 1 - len(numbers)
        assert r.illegal == sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        if len(turns) < 10:
            assert (r.cost, r.audit, r.repaired_sha256) == by_trying(turns), turns
        else:
            assert r.cost == 0 and r.audit == "K" * 40


def test_odd_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(None, None, None, None), (None, 1, "user", "Hi."), (1, None, "user", "Hi."), (1, None, "assistant", "Ho.")]
    found = {r.conv_id: r for r in repair.repair_turns(spark.createDataFrame(rows, schema)).collect()}
    assert found[None].audit == "DKI" and found[None].blank == 1 and found[None].gaps == 0
    assert (found[1].gaps, found[1].illegal, found[1].cost, found[1].audit) == (0, 0, 4, "IKKI")
    assert repair.repair_turns(spark.createDataFrame([], schema)).count() == 0


def test_audits_compare_as_their_texts(monkeypatch):
    rng, start = random.Random(1), repair.Audit("", None)
    nodes = [start]
    for _ in range(600):
        node = repair.Audit(rng.choice("DIKR"), rng.choice(nodes[-40:]))
        if node.text() not in {n.text() for n in nodes}:
            nodes.append(node)
    pairs = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(3000)]
    for prime in (repair._PRIME, 5):
        monkeypatch.setattr(repair, "_PRIME", prime)
        assert all(repair.precedes(a, b) == (a.text() < b.text()) for a, b in pairs)

"""Scoring, filtering, masking, mixing and packing of texts."""

from __future__ import annotations

import math
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm import (
    language_id, masked_scoring, mixing, packing, personal_data, quality_classifier, quality_rules)
from tests.llm.conftest import SCHEMA, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_masked_scores_prefer_known_order(spark, odd_docs, no_docs):
    rows = [(i, f"{i} " + "the cat sat on the mat and the dog ran to the door " * 30) for i in range(500)]
    flat = masked_scoring.fit(spark.createDataFrame(rows, "doc_id long, text string"))
    mean = lambda t: masked_scoring.log_probabilities(flat, *masked_scoring.masked_words([t])[:2]).mean()
    assert mean(b"the cat sat on the mat") > mean(b"mat cat the on the sat") + 0.5
    got = {r.doc_id: r for r in masked_scoring.score(odd_docs, flat).collect()}
    assert got[3].log_likelihood == got[4].log_likelihood == 0 and got[3].mean_log_likelihood is None
    assert got[8].n_words == 6000 and got[8].log_likelihood < 0
    assert np.array_equal(masked_scoring.fit(no_docs), masked_scoring.initial_weights())


def test_masked_probabilities_add_to_one():
    flat, n = masked_scoring.initial_weights(), masked_scoring.WORDS
    context = np.repeat([[1], [2], [3], [n]], n, 1)
    assert np.exp(masked_scoring.log_probabilities(flat, np.arange(n), context)).sum() == pytest.approx(1, abs=1e-4)


def test_predicted_vocabulary_grows_with_the_documents(spark):
    """A word exchanged for any other changes the score, in a text of rare words too."""
    rows = [(i, " ".join(f"w{j}" for j in range(i * 100, i * 100 + 100))) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert masked_scoring.distinct_words(docs) == 5000
    flat = masked_scoring.fit(docs)
    assert len(masked_scoring.initial_weights()) < len(flat) < len(masked_scoring.initial_weights(masked_scoring.digits_for(10 ** 6)))
    words, context, _ = masked_scoring.masked_words([f"w{j}".encode() for j in range(5000)])
    chances = masked_scoring.log_probabilities(flat, words, np.repeat(context[:, :1], 5000, 1))
    assert len(np.unique(chances)) > 4900


def test_word_ids_equal_the_whole_tokenizer():
    from tokenizers import Tokenizer

    path = packing.tokenizer_file()
    full, words = Tokenizer.from_file(path), packing.WordTokenizer(path)
    texts = [f"A{chr(c)}'S{chr(c)}b1\u00b2 \u00df{chr(c)}\n{more}" for c in range(1, 0x400)
             for more in ("Don't STOP", "\u03a3x\u0301 \u6587 <|endoftext|>")]
    for text in texts:
        assert words.ids(text) == np.array(full.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_packing_is_an_exact_round_trip(odd_docs, odd_rows, no_docs):
    from tokenizers import Tokenizer

    path = packing.tokenizer_file()
    full = Tokenizer.from_file(path)
    want = Counter()
    for r in odd_rows:
        want[(r[0], tuple(full.encode(r[1] or "", add_special_tokens=False).ids) + (packing.END_ID,))] += 1
    pieces = packing.pack(odd_docs, path, window=512).collect()
    windows, docs = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length and zlib.crc32(p.ids) == p.ids_crc32
        windows[p.sequence_id].append((p.offset, p.length))
        docs[p.doc_id, p.doc_tokens].append((p.start, tuple(ids.tolist())))
    for parts in windows.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert sum(sum(n for _, n in w) < 512 for w in windows.values()) <= 1
    for (doc, ids), times in want.items():
        whole = sorted(docs[doc, len(ids)])
        assert sum(len(x) for _, x in whole) % len(ids) == 0
        assert all(ids[s:s + len(x)] == x for s, x in whole if times == 1 and doc is not None)
    assert packing.pack(no_docs, path).count() == 0


def test_windows_keep_the_mixture():
    queues = {"a": [(("a", i), 700) for i in range(60)], "b": [(("b", i), 100) for i in range(140)]}
    tokens = defaultdict(Counter)
    for number, _, key, _, length in packing.fill_windows(queues, {"a": 0.75, "b": 0.25}, {}, 4096):
        tokens[number][key[0]] += length
    shares = [t["a"] / 4096 for n, t in tokens.items() if n < max(tokens)]
    assert all(abs(s - 0.75) < 0.2 for s in shares) and abs(np.mean(shares) - 0.75) < 0.03


def test_windows_meet_given_proportions(spark):
    rows = [(i, "a b c d e f g h i j " * 20, "web" if i % 4 else "books") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = packing.pack(docs, packing.tokenizer_file(), 512, {"web": 1, "books": 1}).collect()
    assert sum(p.length for p in pieces) == 400 * 201
    tokens = defaultdict(Counter)
    for p in pieces:
        tokens[p.sequence_id][p.source] += p.length
    early = [tokens[s] for s in sorted(tokens)[:60]]
    assert np.mean([t["web"] / sum(t.values()) for t in early]) == pytest.approx(0.5, abs=0.03)


def test_languages_of_held_out_texts(spark, odd_docs, no_docs):
    made = {"xx": "aeiou", "yy": "bcdfg", "zz": "äöüßé"}
    text = lambda lang, i: "".join(chr(ord(c)) if c == " " else made[lang][ord(c) % 5] for c in prose(i, 80))
    rows = [(i, text(lang, i), lang) for lang in made for i in range(12)]
    profiles = language_id.learn_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    identifier = language_id.Identifier(profiles)
    assert all(identifier.predict(text(lang, i))[0] == lang for lang in made for i in range(50, 60))
    got = {r.doc_id: r for r in language_id.identify(odd_docs, profiles).collect()}
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (3, 4, 5))
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language_id.learn_profiles(no_docs) == {} and language_id.identify(no_docs, {}).count() == 0


def test_quality_rules_count_as_stated(odd_docs, odd_rows, no_docs):
    want = Counter()
    for r in odd_rows:
        words, lines = WORD.findall(r[1] or ""), [x for x in (r[1] or "").split("\n") if WORD.search(x)]
        grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(grams)
        repeated = {j for i, g in enumerate(grams) if often[g] > 1 for j in range(i, i + 5)}
        want[r[0], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r[1] or "")),
             len(lines) - len(set(lines)), len(repeated)] += 1
    got = quality_rules.measured(odd_docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert Counter(map(tuple, got)) == want
    empty = quality_rules.measured(no_docs.withColumn("stratum", F.col("lang")))
    assert quality_rules.judge(empty, quality_rules.safe_cutoffs(empty)).count() == 0


def test_binomial_tail_is_exact(spark):
    cases = [(50, 0), (400, 3), (9000, 60)]
    rows = spark.createDataFrame(cases, "n long, k long").select(
        "n", "k", quality_rules.log_binomial_tail(F.col("n"), F.col("k"), 0.01).alias("p")).collect()
    for r in rows:
        terms = [math.lgamma(r.n + 1) - math.lgamma(i + 1) - math.lgamma(r.n - i + 1)
                 + i * math.log(0.01) + (r.n - i) * math.log(0.99) for i in range(r.k + 1)]
        assert r.p == pytest.approx(max(terms) + math.log(sum(math.exp(t - max(terms)) for t in terms)), abs=1e-6)


def test_cutoffs_need_proof(spark):
    value = {"value": ("v", (0.1, 0.5, 0.9))}
    rows = [("many", 0.05)] * 9990 + [("many", 0.95)] * 10 + [("few", 0.0)] * 20
    found = quality_rules.safe_cutoffs(spark.createDataFrame(rows, "stratum string, v double"), value).collect()
    assert {r.stratum: r["value"] for r in found} == {"many": 0.1}


def test_mixture_meets_targets(spark, odd_docs, no_docs):
    rows = [(i, "w " * (1 + i % 90), None, ["a", "b", "c", None][min(i % 7, 3)], None, "r", 1, "s") for i in range(4000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    sizes = mixing._drawn(docs, 7, F.col("doc_id"))
    got = mixing.with_copies(sizes, mixing.source_plan(sizes)).collect()
    taken, target, size = Counter(), {}, Counter()
    for r in got:
        taken[r.source] += r["size"] * r.copies
        size[r.source] += r["size"]
        target[r.source] = r.target
        assert r.copies <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    free = [s for s in target if target[s] < 2 * size[s] - 1e-6]
    assert len({round(target[s] / weights[s], 3) for s in free}) == 1
    assert all(abs(taken[s] - target[s]) < 0.03 * target[s] for s in target)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)
    assert mixing.mix(odd_docs).columns == odd_docs.columns and mixing.mix(no_docs).count() == 0


def test_empty_documents_keep_to_the_cap(spark):
    rows = [(i, "w " * 50 if i < 40 else "", "small" if i < 400 else "big") for i in range(400)] + [(i, "w " * 90, "big") for i in range(400, 900)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert max(r["count"] for r in mixed.groupBy("doc_id").count().collect()) == 2


def test_quality_classifier_on_held_out_texts(spark, odd_docs, no_docs):
    text = lambda i: prose(i, 60) if i % 2 else " ".join(w + "###" for w in prose(i, 60).split())
    docs = spark.createDataFrame([(i, text(i)) for i in range(240)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(160)] + [(None, 1), (5, None)], "doc_id long, label int")
    model = quality_classifier.fit(docs, labels)
    scores = model.score([text(i) for i in range(160, 240)])
    assert np.mean((scores > 0.5) == (np.arange(160, 240) % 2)) > 0.95
    scored = quality_classifier.score(odd_docs, model)
    assert set(scored.columns) == set(odd_docs.columns) and scored.where("score BETWEEN 0 AND 1").count() == odd_docs.count()
    assert quality_classifier.score(no_docs, quality_classifier.fit(no_docs, labels)).count() == 0


def test_quality_classifier_is_trained_in_a_task(spark, monkeypatch):
    """Only weights reach the caller's process, not the features of the texts."""
    docs = spark.createDataFrame([(i, prose(i, 20)) for i in range(20)], "doc_id long, text string")
    train, caller = quality_classifier.train, os.getpid()

    def elsewhere(*args, **training):
        assert os.getpid() != caller
        return train(*args, **training)

    monkeypatch.setattr(quality_classifier, "train", elsewhere)
    model = quality_classifier.fit(docs, docs.selectExpr("doc_id", "int(doc_id % 2) AS label"))
    assert model.vectors.shape == (1 << quality_classifier.BITS, quality_classifier.WIDTH) and model.output.any()


def test_personal_data(spark, odd_docs, no_docs):
    """All names and numbers here are made up for the test."""
    text = "Write x.y@ex.org_z@b.co or 10.0.0.256 and 10.0.0.25; card 4111 1111 1111 1111, +1 (555) 010-0000."
    seeds = [f"reach them: member no {4000000000000002 if i == 0 else 4111111111111111 + 0}" for i in range(2)]
    luhn = [n for n in range(4111111111111100, 4111111111111300) if _luhn(str(n))]
    rows = [text, None, "", *seeds, *[f"so member no {n} came" for n in luhn], "late member no 77712345 came"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[0] == "Write [email][email] or 10.0.0.256 and [ip]; card [card], [phone]."
    assert clean[1] is None and clean[2] == ""
    assert clean[len(rows) - 1] == "late member no [card] came"
    assert personal_data.redact(odd_docs).columns == odd_docs.columns and personal_data.redact(no_docs).count() == 0


def test_context_patterns_bear_punctuation(spark):
    """All numbers here are made up for the test."""
    rows = [f"the host at 192.168.10.{i}, then" for i in range(20, 40)] + ["the host at 192.168.10.777, then"]
    rows += [f"tel +1555010{i}, tel +1555020{i}." for i in range(1000, 1020)] + ["tel 5551234, tel 5559876."]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[20] == "the host at [ip], then"
    assert clean[41] == "tel 5551234, tel [phone]."


def test_context_finds_identifiers_of_other_formats(spark):
    """All names and numbers here are made up for the test."""
    rows = ["please write to alice@localhost now", "please write to bob(at)example.com, thanks",
            "my number is 555 010 0000 now", "my number is 7 now"]
    rows += [f"please write to user{i}@example.org now" for i in range(20)]
    rows += [f"my number is +1555010{i} now" for i in range(1000, 1020)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert [clean[i] for i in range(4)] == [
        "please write to [email] now", "please write to [email], thanks", "my number is [phone] now", "my number is 7 now"]


def test_discovered_identifiers_lead_to_new_patterns(spark):
    """All numbers here are made up for the test. Numbers of an own format are
    known from the first context only; they reveal the second one."""
    rows = [f"dial phone no +1555010{i} now" for i in range(1000, 1060)]
    rows += [f"dial phone no 7-{i}-333 now" for i in range(10, 18)]
    rows += [f"or try desk 7-{i}-333 now" for i in range(10, 18)] + ["or try desk 9-99-444 now"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[60] == "dial phone no [phone] now" and clean[len(rows) - 1] == "or try desk [phone] now"


def test_many_numbers_take_time_in_proportion(spark):
    """All addresses here are made up for the test; overlapping finds go as one."""
    rows = ["ask +1 555 0100000@x.org now", " ".join(f"{i} 10.0.{i % 256}.7 w\U0001F600" for i in range(50_000)), "x 1 " * 100_000]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    begin = time.monotonic()
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert time.monotonic() - begin < 90
    assert clean[0] == "ask [phone] now" and clean[2] == rows[2]
    assert clean[1] == " ".join(f"{i} [ip] w\U0001F600" for i in range(50_000))


FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_fixed_formats_equal_a_plain_search(spark):
    """Random strings of the characters that the formats use, made up for the test."""
    rng = random.Random(4)
    rows = ["".join(rng.choice(["1", "7", "42", "255", "4111111111111111", "+1", " ", "-", ".", ".", "@", "a", "b.c", "(", "\n", "é"])
                    for _ in range(rng.randint(0, 120))) for _ in range(400)]
    found = personal_data.fixed_formats(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    for r in found.select("doc_id", "spans").collect():
        want = []
        for kind, (name, pattern) in enumerate(FORMATS.items()):
            for m in re.finditer(pattern, rows[r.doc_id]):
                digits = re.sub("[^0-9]", "", m[0])
                if {"email": True, "ip": all(int(x) < 256 for x in m[0].split(".")) if name == "ip" else None,
                        "card": 14 <= len(digits) <= 19 and _luhn(digits), "phone": 10 <= len(digits) <= 15}[name]:
                    want.append((m.start(), kind, m.end()))
        assert [(s.start, s.kind, s.end) for s in r.spans] == sorted(want)


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0

"""Quality rules whose thresholds carry a guarantee.

A rule rejects documents whose measure lies above a cutoff. Cutoffs are not
guessed: labelled good documents that no rule was tuned on show how many of
them each cutoff would reject. Per stratum (language) and rule, the strictest
cutoff is chosen for which an exact binomial test rules out, at the corrected
significance level, that more than the allowed share of good documents would
be lost. A stratum with too few labels to prove that keeps all its documents.
All steps are DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.common import WORD, read_documents, small_side, stored
from crashlens.sources.tables import read_table

#: Share of good documents that all rules together may reject in a stratum,
#: and the chance that any of the guarantees fails.
RISK = 0.02
ERROR = 0.05
#: Words in a window for finding repeated passages.
SPAN = 5

#: Measures of a document, higher is worse, each with its candidate cutoffs.
RULES = {
    "symbol_share": ("n_symbols / nullif(word_chars, 0)", (0.01, 0.02, 0.05, 0.1, 0.2, 0.4)),
    "repeat_share": ("n_repeat_words / nullif(n_words, 0)", (0.02, 0.05, 0.1, 0.2, 0.4)),
    "dup_line_share": ("n_dup_lines / nullif(n_lines, 0)", (0.05, 0.1, 0.2, 0.3, 0.5)),
    "word_length": ("word_chars / nullif(n_words, 0)", (8.0, 10.0, 12.0, 15.0, 20.0)),
}


def _repeated_windows(df: DataFrame) -> DataFrame:
    """Replace ``words`` (hashes) by ``n_repeat_words``, the words in windows
    of SPAN words that occur twice or more in the text.

    Windows are sorted by hash, so equal ones are neighbours, and each new
    repeated window adds the words that the one before it doesn't cover.
    """
    windows = F.when(F.size("words") >= SPAN, F.transform(
        F.sequence(F.lit(0), F.size("words") - SPAN),
        lambda i: F.xxhash64(*[F.col("words")[i + k] for k in range(SPAN)]))).otherwise(F.array().cast("array<long>"))
    df = df.withColumn("windows", windows).drop("words")
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    df = df.withColumn("sorted", F.when(repeats, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("windows")
    pairs = F.zip_with("sorted", F.slice("sorted", 2, F.size("sorted")),
                       lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    df = df.withColumn("starts", F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull())))))
    covered = F.aggregate(
        "starts", F.struct(F.lit(-SPAN).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(SPAN), i - s["last"])).alias("n")),
        lambda s: s["n"])
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("sorted", "starts")


def measured(docs: DataFrame) -> DataFrame:
    """Add the counts the rules need: ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_lines`` (lines with a word), ``n_dup_lines`` and
    ``n_repeat_words``; drops ``text``. A null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))
    df = docs.select(
        *[c for c in docs.columns if c != "text"],
        F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)).alias("words"),
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"))
    df = df.select("*", F.size("words").cast("long").alias("n_words"), F.size("lines").cast("long").alias("n_lines"),
                   (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines")).drop("lines")
    return _repeated_windows(df)


def base_failed() -> Column:
    """Documents that fail without any labels: under ten words, or over a
    fifth of the words in repeated passages."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def log_binomial_tail(n: Column, k: Column, p: float) -> Column:
    """Logarithm of P(X <= k) for X ~ Binomial(n, p) and k < n * p.

    Each term follows from the one before. The sum is carried in units of the
    latest term, the largest so far, so nothing underflows for large n.
    """
    odds = p / (1 - p)
    steps = F.filter(F.sequence(F.lit(0).cast("long"), k), lambda i: i > 0)
    start = F.struct((n * math.log(1 - p)).alias("term"), F.lit(1.0).alias("sum"))

    def step(state: Column, i: Column) -> Column:
        ratio = (n - i + 1) / i * odds
        return F.struct((state["term"] + F.log(ratio)).alias("term"), (state["sum"] / ratio + 1).alias("sum"))

    return F.aggregate(steps, start, step, lambda s: s["term"] + F.log(s["sum"]))


def safe_cutoffs(good: DataFrame, rules=None, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """Per ``stratum``, a column for each rule with its strictest proven
    cutoff (null: none proven) from measured good documents.

    The risk is divided among the rules and the error among all rules and
    strata (Bonferroni). Cutoffs of one rule need no further correction: a
    stricter one rejects all that a laxer one does, so they are tested in
    order and the first failure ends the search.
    """
    rules = rules or RULES
    cells = [(name, cut, value) for name, (value, cuts) in rules.items() for cut in cuts]
    counts = good.groupBy("stratum").agg(
        F.count("*").alias("n"),
        F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(float(cut)).alias("cut"),
                           F.sum(F.when(F.expr(value) > cut, 1).otherwise(0)).alias("lost"))
                  for name, cut, value in cells]).alias("cells"))
    counts = stored(counts, "rule-counts")
    allowed = risk / len(rules)
    level = math.log(error / (len(rules) * max(counts.count(), 1)))
    cell = counts.select("stratum", "n", F.explode("cells").alias("c")).select("stratum", "n", "c.*")
    proven = F.when(F.col("lost") < F.col("n") * allowed,
                    log_binomial_tail(F.col("n"), F.col("lost"), allowed) <= level).otherwise(False)
    return cell.where(proven).groupBy("stratum").agg(
        *[F.min(F.when(F.col("rule") == name, F.col("cut"))).alias(name) for name in rules])


def judge(measures: DataFrame, cutoffs: DataFrame, rules=None) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents with a
    ``stratum``: kept unless they fail the base or lie above a cutoff."""
    rules = rules or RULES
    limits = small_side(stored(cutoffs, "rule-cutoffs")).select(
        F.col("stratum").alias("of_stratum"), F.struct(*rules).alias("limits"))
    above = [F.coalesce(F.expr(value) > F.col("limits")[name], F.lit(False)) for name, (value, _) in rules.items()]
    rejected = above[0]
    for one in above[1:]:
        rejected = rejected | one
    return (measures.join(limits, F.col("stratum").eqNullSafe(F.col("of_stratum")), "left")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & ~rejected).drop("of_stratum", "limits"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules for every document, and whether it is
    kept, with cutoffs proven on the documents labelled good."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", F.col("lang").alias("stratum"))
    measures = stored(measured(docs), "rule-measures")
    good = read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id").distinct()
    # Documents that fail the base are lost whatever the cutoffs; the rules answer for the others.
    cutoffs = safe_cutoffs(measures.where(~base_failed()).join(good, "doc_id"))
    return judge(measures, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")

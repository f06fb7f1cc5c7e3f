"""Find personal data: fixed formats, and identifiers known by their context.

Addresses, numbers and phone numbers of fixed format are found by pattern and
checked. They then serve as seeds: the two words before a seed form a lexical
pattern, the patterns and the tokens they precede form a graph, and scores pass
between both sides for a few rounds. A pattern that mostly precedes known
identifiers of one kind marks the other tokens it precedes as that kind, and
what is found with certainty is a seed of the next round. All steps are DataFrame
expressions whose work is in proportion to the text; places count code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.common import read_documents, stored

KINDS = ("email", "ip", "card", "phone")

#: A match can only begin where a run of its first characters begins or where
#: the last match ended, so a long run is read once, not once per character.
#: Loops don't step back unless the format needs it.
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
FORMATS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]+\.[0-9]"),
    "card": (r"[0-9](?:[\x20-]?+[0-9])++", r"[0-9](?:[\x20-]?[0-9]){13}"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
}
#: Tokens that may be identifiers: numbers, also in groups with spaces between,
#: and white-space separated tokens with a digit or an at sign.
_GROUP = r"[0-9]++(?:[().-]++[0-9]++)*+\)?+"
_SIGN = r"(?:@|[(\[]at[)\]])"
TOKEN = rf"(?<!\S)(?:[+(]?{_GROUP}(?:\x20\(?{_GROUP})*+\S*+|\S*?(?:[0-9]|{_SIGN})\S*+)"
ADDRESS = rf"[\p{{L}}\p{{N}}]{_SIGN}[\p{{L}}\p{{N}}]"
#: Digits of a candidate that is no address: half those of the shortest seed.
TOKEN_DIGITS = 2
#: Punctuation before and after a token, which is not part of it.
OPENING, CLOSING = r"^(?:[^\p{L}\p{N}+(]|\((?![0-9]))++", r"(?<![^\p{L}\p{N}])[^\p{L}\p{N}]++$"

#: Characters before a match, and matches before it, in which its two words of
#: context are sought.
CONTEXT, MATCHES = 60, 8
#: Entries added up at once in an array, and characters of a text cut at once.
RUN, PIECE = 64, 1024
#: Rounds of scoring, distinct seeds that a pattern needs, and the scores at
#: which a pattern passes belief on and at which it marks new identifiers.
ROUNDS, SUPPORT, BELIEF, CERTAIN = 3, 5, 0.5, 0.8

_SPANS = "array<struct<start:int,end:int,value:string,before:string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it is named."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array of non-negative integers, by sum or maximum.

    An array grows by copying, so short runs are added up first, and each is
    then moved by what comes before it."""
    zero = F.lit(0).cast("long")

    def grown(out: Column, x: Column) -> Column:
        return F.concat(out, F.array(merge(F.element_at(out, -1), x)))

    def runs(v: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / RUN).cast("int")), lambda r: F.aggregate(
            F.slice(v, r * RUN + 1, F.lit(RUN)), F.array(zero), grown))

    def moved(parts: Column) -> Column:
        before = F.aggregate(parts, F.array(zero), lambda out, part: grown(out, F.element_at(part, -1)))
        return F.flatten(F.zip_with(parts, F.slice(before, F.lit(1), F.size(parts)), lambda part, base: F.transform(
            F.slice(part, F.lit(2), F.lit(RUN)), lambda x: merge(base, x))))

    return _let(values, lambda v: F.when(F.size(v) > 0, _let(runs(v), moved)).otherwise(F.array().cast("array<long>")))


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their places. What lies between
    matches is split off by the same pattern, so lengths add up to places."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.filter(F.zip_with(F.split(text, pattern, -1), found, lambda g, v: F.struct(g.alias("g"), v.alias("v"))),
                     lambda s: s["v"].isNotNull())
    last = lambda c: F.right(c, F.lit(CONTEXT))

    def placed(steps: Column) -> Column:
        def before(s: Column, i: Column) -> Column:
            first = F.greatest(i - MATCHES, F.lit(0))
            earlier = F.transform(F.slice(steps, first + 1, i - first), lambda e: F.concat(last(e["g"]), last(e["v"])))
            return last(F.concat(F.array_join(earlier, ""), last(s["g"])))

        ends = _running(F.transform(steps, lambda s: (F.length(s["g"]) + F.length(s["v"])).cast("long")), lambda a, b: a + b)
        read = F.transform(steps, lambda s, i: F.struct(s["v"].alias("value"), before(s, i).alias("before")))
        return F.zip_with(read, ends, lambda s, end: F.struct(
            (end - F.length(s["value"])).cast("int").alias("start"), end.cast("int").alias("end"), s["value"], s["before"]))

    return _let(steps, placed).cast(_SPANS)


def _bare(s: Column) -> Column:
    """A match without the punctuation at its edges."""
    opened = F.regexp_replace(s["value"], OPENING, "")
    start, value = s["end"] - F.length(opened), F.regexp_replace(opened, CLOSING, "")
    return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"), s["before"].alias("before"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    turned = F.reverse(_digits(value))
    doubled = lambda i: F.substring(turned, i, F.lit(1)).cast("int") * (F.lit(2) - i % 2)
    total = F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0),
                        lambda s, i: s + doubled(i) % 10 + F.floor(doubled(i) / 10).cast("int"))
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    count = F.length(_digits(value))
    return {"email": F.lit(True), "ip": value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
            "card": count.between(14, 19) & _luhn(value), "phone": count.between(10, 15)}[kind]


def _context(before: Column) -> Column:
    """The last two words before a match in lower case, numbers as 0 whatever
    their format; null if there are fewer."""
    words = F.split(F.lower(F.regexp_replace(F.trim(F.regexp_replace(before, r"\s+", " ")), "[+(]*[0-9][0-9().,-]*", "0")), " ")
    return F.when(F.size(words) >= 2, F.array_join(F.slice(words, -2, 2), " "))


def _apart(tokens: Column, spans: Column) -> Column:
    """The tokens that overlap none of the spans: up to a token's end, no span
    may have begun that reaches beyond the token's start."""
    marks = F.array_sort(F.concat(
        F.transform(tokens, lambda t: F.struct(t["end"].alias("at"), F.lit(0).alias("order"), F.lit(0).alias("reach"), t.alias("token"))),
        F.transform(spans, lambda s: F.struct(s["start"].alias("at"), F.lit(1).alias("order"), s["end"].alias("reach"), F.lit(None).alias("token")))))
    reach = lambda m: _running(F.transform(m, lambda x: x["reach"].cast("long")), F.greatest)
    free = lambda m: F.zip_with(m, reach(m), lambda x, r: F.when(r <= x["token"]["start"], x["token"]))
    return F.filter(_let(marks, free), lambda t: t.isNotNull())


def fixed_formats(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``spans`` (start, end, kind number, value, context),
    the valid matches of all kinds, and ``tokens`` (start, end, value,
    context), the candidates for context patterns outside of these. Null texts
    have neither."""
    text, none = F.col("text"), F.array().cast(_SPANS)
    found = {k: F.when(text.rlike(gate), _matches(text, p)).otherwise(none) for k, (p, gate) in FORMATS.items()}
    found["token"] = F.when(text.rlike(rf"[0-9]|{_SIGN}"), F.transform(_matches(text, TOKEN), _bare)).otherwise(none)
    rest = [c for c in docs.columns if c != "text"]
    df = docs.select(*rest, *[v.alias(f"_{k}") for k, v in found.items()])

    def shaped(k: str, number: int) -> Column:
        keep = (lambda s: _valid(k, s["value"])) if k in KINDS else (
            lambda s: s["value"].rlike(ADDRESS) | (F.length(_digits(s["value"])) >= TOKEN_DIGITS))
        return F.transform(F.filter(f"_{k}", keep), lambda s: F.struct(
            s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end"),
            s["value"].alias("value"), _context(s["before"]).alias("context")))

    spans = F.array_sort(F.concat(*[shaped(k, i) for i, k in enumerate(KINDS)]))
    df = df.select(*rest, spans.alias("spans"), shaped("token", -1).alias("tokens"))
    return df.withColumn("tokens", F.when(F.size("spans") > 0, _apart(F.col("tokens"), F.col("spans"))).otherwise(F.col("tokens")))


def _fits(value: Column, kind: Column, least: Column) -> Column:
    """Whether a token has the shape of its pattern's seeds: an address for
    email, else a number with at least half the digits of the shortest."""
    number = ~value.rlike(ADDRESS) & (2 * F.length(_digits(value)) >= least)
    return F.when(kind == KINDS.index("email"), value.rlike(ADDRESS)).otherwise(number)


def context_patterns(found: DataFrame) -> DataFrame:
    """(context, kind, least) of the patterns that are certain enough, with the
    fewest digits of their seeds, by scoring the graph of contexts and the
    values they precede.

    A pattern's score for a kind is the mean belief in its values, counting one
    unknown value more. It needs SUPPORT certain values: seeds of fixed format,
    or values that other patterns found. A value's belief follows from all
    patterns before it whose values it resembles, and is 1 for seeds.
    """
    seeds = found.select(F.explode("spans").alias("s")).select("s.context", "s.value", "s.kind")
    others = found.select(F.explode("tokens").alias("s")).select("s.context", "s.value")
    seeds = stored(seeds.distinct(), "pii-seeds")
    known = seeds.select("value", "kind", F.lit(1.0).alias("belief")).distinct()
    edges = stored(seeds.select("context", "value").union(others).where("context IS NOT NULL").distinct(), "pii-edges")
    sizes = edges.groupBy("context").agg(F.count("*").alias("values"))
    belief = known
    for _ in range(ROUNDS):
        sure = F.when(F.col("belief") >= CERTAIN, F.length(_digits(F.col("value"))))
        patterns = stored(
            edges.join(belief, "value").groupBy("context", "kind")
            .agg(F.sum("belief").alias("sum"), F.count(sure).alias("seeds"), F.min(sure).alias("least"))
            .where(F.col("seeds") >= SUPPORT).join(sizes, "context")
            .select("context", "kind", "least", (F.col("sum") / (F.col("values") + 1)).alias("score")), "pii-patterns")
        derived = (edges.join(patterns.where(F.col("score") >= BELIEF), "context")
                   .where(_fits(F.col("value"), F.col("kind"), F.col("least"))).groupBy("value", "kind")
                   .agg((1 - F.exp(F.sum(F.log(1 - F.col("score"))))).alias("belief")))
        belief = stored(known.union(derived).groupBy("value", "kind").agg(F.max("belief").alias("belief")), "pii-belief")
    best = patterns.where(F.col("score") >= CERTAIN).groupBy("context").agg(
        F.max(F.struct("score", (-F.col("kind")).alias("order"), "least")).alias("best"))
    return best.select("context", (-F.col("best")["order"]).alias("kind"), F.col("best")["least"].alias("least"))


def with_discovered(found: DataFrame) -> DataFrame:
    """Add ``all_spans`` to the rows of :func:`fixed_formats`: the fixed ones
    and tokens after a certain pattern.
    ``found`` must be a stored table with a unique ``row_id``."""
    tokens = found.select("row_id", F.explode("tokens").alias("t")).select("row_id", F.col("t.context").alias("context"), "t")
    new = (tokens.join(context_patterns(found), "context")
           .where(_fits(F.col("t.value"), F.col("kind"), F.col("least")))
           .groupBy("row_id").agg(F.collect_list(F.struct(
               F.col("t.start").alias("start"), "kind", F.col("t.end").alias("end"),
               F.col("t.value").alias("value"), "context")).alias("new")))
    return found.join(new, "row_id", "left").withColumn(
        "all_spans", F.when(F.col("new").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", "new")))).drop("new")


def _numbered(docs: DataFrame, *columns) -> DataFrame:
    """The stored spans of every document under a ``row_id``, as ids may repeat."""
    return stored(fixed_formats(docs.select(*columns)).withColumn("row_id", F.monotonically_increasing_id()), "pii-spans")


def redact(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets, such as
    ``[email]``. All rows and columns stay; a null text stays null."""
    found = with_discovered(_numbered(docs, F.struct("*").alias("row"), "text"))
    text = F.col("row")["text"]
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])

    def between(pieces: Column, start: Column, end: Column) -> Column:
        """The text from ``start`` to ``end``, read from the pieces it lies in."""
        first, last = F.floor(start / PIECE).cast("int"), F.floor(end / PIECE).cast("int")
        head = F.substring(F.get(pieces, first), (start % PIECE + 1).cast("int"), F.when(
            first == last, end - start).otherwise(F.lit(PIECE)).cast("int"))
        tail = F.when(first < last, F.substring(F.get(pieces, last), F.lit(1), (end % PIECE).cast("int")))
        return F.concat(F.coalesce(head, F.lit("")), F.array_join(F.slice(pieces, first + 2, F.greatest(last - first - 1, F.lit(0))), ""),
                        F.coalesce(tail, F.lit("")))

    def masked(pieces: Column) -> Column:
        ends = _running(F.transform("all_spans", lambda s: s["end"].cast("long")), F.greatest)
        return _let(ends, lambda reach: F.concat(
            F.array_join(F.transform("all_spans", lambda s, i: F.when(
                s["start"] >= F.coalesce(F.get(reach, i - 1), F.lit(0)),
                F.concat(between(pieces, F.coalesce(F.get(reach, i - 1), F.lit(0).cast("long")), s["start"]), names[s["kind"]]))), ""),
            between(pieces, F.element_at(reach, -1), F.length(text))))

    # Overlapping finds are cut as one, up to the furthest end.
    clean = _let(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)), masked)
    clean = F.when(F.size("all_spans") > 0, clean).otherwise(text)
    return found.select(*[clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def _listed(spans: str) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the fixed formats, a digest
    of their places, and all places including those found by context."""
    found = with_discovered(_numbered(read_documents(spark, data_dir), "doc_id", "text"))
    count = lambda i: F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long")
    return found.select("doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
                        F.sha2(_listed("spans"), 256).alias("base_sha256"), _listed("all_spans").alias("spans"))

"""Mix sources to target weights by capped water-filling.

Each source gets a share of the mixture in proportion to its weight, but
never more than ``max_epochs`` times its own size. What a clamped source
cannot take goes to the others in proportion to their weights until no
source is above its cap. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.common import WORD, read_documents, small_side, stored

#: Weights of the sources in code-point order, repeated as often as needed.
WEIGHTS = (5.0, 2.0, 1.0)
#: Size of the mixture as a multiple of the input, and most repeats of a source.
TOTAL_EPOCHS = 1.5
MAX_EPOCHS = 2.0
#: Resolution at which a fractional repetition is cut off within a source.
BUCKETS = 1024


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights=WEIGHTS) -> DataFrame:
    """Add ``weight``: the given weights dealt to the sources in code-point
    order, the null source last. One row per source, so one task suffices."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (rank - 1) % len(weights) + 1))


def water_fill(sources: DataFrame, total_epochs: float = TOTAL_EPOCHS,
               max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    Sources reach their caps in the order of cap / weight. A source is
    clamped if, with all earlier ones clamped, its share of what remains is
    still at or above its cap; the rest is shared by weight. This is the fixed
    point of repeated clamping and redistribution. If even all caps together
    fall short of the total, every source stays at its cap.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    total = total_epochs * F.sum("source_size").over(everything)
    left = F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = ((F.col("total") - F.sum(F.when(F.col("clamped"), F.col("cap")).otherwise(0.0)).over(everything))
             / F.sum(F.when(~F.col("clamped"), F.col("weight"))).over(everything))
    return (
        sources.withColumn("cap", max_epochs * F.col("source_size"))
        .withColumn("total", total)
        .withColumn("clamped", left * F.col("weight") >= F.col("cap") * F.sum("weight").over(onward))
        .withColumn("target", F.when(F.col("clamped"), F.col("cap")).otherwise(level * F.col("weight")))
        .drop("cap", "total", "clamped")
    )


def _drawn(docs: DataFrame, seed: int, *keep: Column) -> DataFrame:
    """``keep`` with each document's source, size, bucket and lot. The draw
    depends on id and text only, so neither file layout nor a rerun changes it."""
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    return docs.select(
        *keep, F.col("source"), word_count(F.col("text")).alias("size"),
        F.pmod(draw, F.lit(BUCKETS)).cast("int").alias("bucket"),
        (F.pmod(F.xxhash64(draw), F.lit(1 << 30)) / float(1 << 30)).alias("lot"))


def source_plan(sizes: DataFrame, total_epochs: float = TOTAL_EPOCHS,
                max_epochs: float = MAX_EPOCHS, weights=WEIGHTS) -> DataFrame:
    """One row per source: its size, target, whole repetitions, and where the
    fractional repetition ends.

    Documents lie in random buckets. The fraction takes whole buckets until
    the next would exceed it, and of that one the documents whose lot is below
    the share still missing. Only sums per (source, bucket) are ordered, never
    documents, so a source with a third of all rows costs no more than others.
    """
    buckets = stored(sizes.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "mix-buckets")
    sources = buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = (
        water_fill(cyclic_weights(sources, weights), total_epochs, max_epochs)
        .withColumn("whole", F.floor(epochs).cast("int"))
        .withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size")))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    ends = buckets.withColumn("until", running).withColumnRenamed("source", "from")
    share = (F.col("missing") - F.col("until") + F.col("words")) / F.nullif("words", F.lit(0))
    return (
        targets.join(ends, F.col("from").eqNullSafe(F.col("source")))
        .groupBy("source", "source_size", "target", "whole")
        .agg(F.min(F.when((F.col("missing") > 0) & (F.col("until") > F.col("missing")),
                          F.struct("bucket", share.alias("share")))).alias("cut")))


def with_copies(drawn: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mixture
    holds each document, to the rows of :func:`_drawn`."""
    cut = F.col("cut")
    extra = (F.col("bucket") < cut["bucket"]) | (
        (F.col("bucket") == cut["bucket"]) & (F.col("lot") < cut["share"]))
    plan = small_side(stored(sources, "mix-sources")).withColumnRenamed("source", "of_source")
    return (
        drawn.join(plan, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("copies", F.col("whole") + F.coalesce(extra, F.lit(False)).cast("int"))
        .drop("of_source", "whole", "cut", "bucket", "lot"))


def mix(docs: DataFrame, seed: int = 7, **plan) -> DataFrame:
    """The mixture itself: the documents, each as often as the plan takes it.

    A null or empty text has size 0 and follows its source. Rows that repeat
    id and text share one draw. Columns beyond id, text and source pass
    through, whatever their names. An empty table gives an empty mixture.
    """
    sources = source_plan(_drawn(docs, seed), **plan)
    taken = with_copies(_drawn(docs, seed, F.struct("*").alias("row")), sources)
    return taken.select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a mixture of 150% of all words takes, and how often:
    words taken per document beside its source's size and target."""
    sizes = stored(_drawn(read_documents(spark, data_dir), 7, F.col("doc_id")), "mix-sizes")
    return with_copies(sizes, source_plan(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")

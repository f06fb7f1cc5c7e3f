"""Links between rows: connected components, and comparing the members of
groups that may be very large."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import stored

#: Most rows of one group that a task gets from either side of a comparison.
CHUNK_ROWS = 1024
#: Tasks among which the links of one node are dealt.
SPREAD = 16


def _with_least(links: DataFrame, least: DataFrame) -> DataFrame:
    """Join ``least`` (a, m) to the links (a, b) without sending all links of a
    node to one task. Spark's size estimate leaves out that the rows of ``least``
    are repeated, so it must not choose to broadcast them."""
    part = F.pmod(F.xxhash64("b"), F.lit(SPREAD)).cast("int")
    copies = least.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return links.withColumn("part", part).join(copies.hint("merge"), ["a", "part"])


def connected(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b), the component
    being its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones,
    below the smallest node it knows; the rounds needed grow with the logarithm
    of the longest path. Only minima per node are aggregated, and the links of one
    node are joined in several tasks, so a node with very many does no harm.
    """
    state = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        far = stored(_with_least(both.where("b > a"), least).select(F.col("b").alias("a"), F.col("m").alias("b"))
                     .where("a != b").distinct(), "links")
        low = far.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(_with_least(far, low).select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*").where("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
    tops = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops)


def side_by_side(members: DataFrame, key: str, node: str, details: DataFrame,
                 size: Column | None = None) -> DataFrame:
    """Bring every two nodes with the same ``key`` together in some row (key,
    left, right, members), without ever holding a whole group.

    A group is cut into chunks of at most about CHUNK_ROWS by a hash of the
    node, and each pair of chunks becomes one row whose ``members`` are structs
    of ``chunk`` and the columns of ``details``, joined by node only then. Nodes
    of one chunk meet where left = right. ``size`` is a member's part of the
    room that a chunk has, for members that may be large.
    """
    share = F.lit(1 / CHUNK_ROWS) if size is None else F.greatest(size, F.lit(1 / CHUNK_ROWS))
    sizes = members.groupBy(key).agg(F.ceil(F.sum(share)).cast("int").alias("chunks"))
    cut = (members.join(sizes, key).withColumn("chunk", F.pmod(F.xxhash64(node), "chunks").cast("int"))
           .select(key, node, "chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other")))
    return (cut.join(details, node)
            .groupBy(key, F.least("chunk", "other").alias("left"), F.greatest("chunk", "other").alias("right"))
            .agg(F.collect_list(F.struct("chunk", *details.columns)).alias("members")))


def smallest_linked(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows, the smallest row reachable by links a-b."""
    top = np.arange(size)
    while True:
        before = top.copy()
        least = np.minimum(top[a], top[b])
        np.minimum.at(top, a, least)
        np.minimum.at(top, b, least)
        top = top[top]
        if (top == before).all():
            return top

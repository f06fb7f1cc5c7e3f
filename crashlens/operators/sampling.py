"""Sampling, train/test splits and class balancing.

Splits are keyed: a row's side follows from a hash of its own values and the
seed, so the same seed gives the same split however the data is partitioned
or re-read, and a recomputed task after an executor loss makes the same
choice. Balancing draws each row in the same way with a per-class
probability; only the per-class counts reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_BITS = 53


def keyed_uniform(columns: Sequence[str], seed: int) -> Column:
    """A uniform number in [0, 1) from a 64-bit hash of the seed and the
    row's values (identical rows draw the same number)."""
    h = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in columns])
    mask = F.lit((1 << _HASH_BITS) - 1).cast("long")
    return h.bitwiseAND(mask).cast("double") / F.lit(float(1 << _HASH_BITS))


#: Column that :func:`keyed` adds.
ROW_KEY = "row_key"


def keyed(df: DataFrame) -> DataFrame:
    """Add a key of each row's values. Taken before a table is cleaned, it
    stays the same where filled-in means differ in their last bits, as they may
    from run to run."""
    return df.withColumn(ROW_KEY, F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))


def sample(df: DataFrame, fraction: float, seed: int, keyed: bool = False) -> DataFrame:
    """Bernoulli sample without replacement; ``keyed`` makes the choice
    depend only on each row's values."""
    if keyed:
        return df.where(keyed_uniform(df.columns, seed) < F.lit(fraction))
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def train_test_split(df: DataFrame, train_fraction: float = 0.8, seed: int = 42,
                     key_columns: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Disjoint, complete keyed split: a row goes to train when its keyed
    uniform number is below ``train_fraction``."""
    u = keyed_uniform(list(key_columns or df.columns), seed)
    marked = df.withColumn("_u", u)
    train = marked.where(F.col("_u") < F.lit(train_fraction)).drop("_u")
    test = marked.where(F.col("_u") >= F.lit(train_fraction)).drop("_u")
    return train, test


def class_counts(df: DataFrame, label: str) -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))


def undersample(df: DataFrame, label: str, target: int | None = None, seed: int = 42,
                key_columns: Sequence[str] | None = None) -> DataFrame:
    """Keep each row of class k with probability min(1, m / c_k), where c_k
    is the class size and m the target (default: the smallest class).

    The class counts are one small aggregate (a row per class); the sampling
    itself is a per-row filter, so no class is ever gathered in one task.
    """
    counts = {r[label]: r["count"] for r in class_counts(df, label).collect() if r[label] is not None}
    if not counts:
        return df.limit(0)
    m = target if target is not None else min(counts.values())
    fractions = {k: min(1.0, m / c) for k, c in counts.items()}
    chances = F.create_map(*[F.lit(x) for pair in fractions.items() for x in pair])
    # Another seed than a split's, as both draw from the same values.
    draw = keyed_uniform(list(key_columns or df.columns), seed + 1)
    return df.where(draw < F.coalesce(F.try_element_at(chances, F.col(label)), F.lit(0.0)))

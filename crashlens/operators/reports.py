"""Generic grouped reports: counts, top-k, shares and cross-tabs.

All of them are partial aggregations: each task combines its own rows before
the shuffle, so a hot key costs one pre-aggregated row per task rather than
all of its rows in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "count") -> DataFrame:
    """Rows per distinct key combination; NULL keys form their own groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows under a total order (Spark plans a per-task
    top-n followed by one small merge, never a full sort)."""
    return df.orderBy(*order).limit(n)


def top_k_counts(df: DataFrame, key: str, n: int = 10, name: str = "count") -> DataFrame:
    """The ``n`` keys with the most rows; ties go to the smaller key, NULL
    ranking as the smallest."""
    counts = count_by(df, [key], name)
    return top_k(counts, [F.col(name).desc(), F.col(key).asc_nulls_first()], n)


def with_share(df: DataFrame, count_col: str, out: str, within: Sequence[str] = (),
               scale: float = 100.0) -> DataFrame:
    """Add ``scale * count / total`` to an aggregated table.

    Without ``within`` the total is a scalar subquery over the same
    aggregate (Spark reuses its shuffle), so no window gathers the groups
    into one task. With ``within`` the total is taken per group by a window
    partitioned on those keys.
    """
    if within:
        total = F.sum(count_col).over(Window.partitionBy(*within))
    else:
        total = df.agg(F.sum(count_col)).scalar()
    return df.withColumn(out, F.lit(scale) * F.col(count_col) / total)


def cross_tab(df: DataFrame, row_key: str, col_key: str, values: Sequence[int],
              label: Callable[[int], str]) -> DataFrame:
    """Counts of ``row_key`` by ``col_key`` as one column per listed value
    (named by ``label(value)``); empty cells are 0.

    Conditional counts in one aggregate replace ``pivot`` so the value list
    is fixed up front and no extra job discovers it.
    """
    cells = [F.count_if(F.col(col_key) == F.lit(v)).alias(label(v)) for v in values]
    return df.groupBy(row_key).agg(*cells)

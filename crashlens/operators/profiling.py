"""Column profiles, histograms and kernel density curves.

A profile of every column is one aggregate over the table; histograms and
density curves pre-aggregate the data (per bin, per distinct value) before
any wider work, so the shuffle carries counts, not rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions import columns as C

NUMERIC_PROFILE_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                         T.DoubleType, T.DecimalType)


def profile(df: DataFrame, stage: str | None = None) -> DataFrame:
    """One row per column: position, non-NULL and NULL counts, NULL share,
    and for numeric columns mean, sample stddev, min and max.

    NaN counts as present and as a value above all others, so it turns the
    mean and stddev into NaN, as Spark's aggregates do. Everything comes from
    one aggregate: a single scan of the table.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    parts = []
    null_d = F.lit(None).cast("double")
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(c).alias(f"nn{i}"))
        numeric = isinstance(f.dataType, NUMERIC_PROFILE_TYPES)
        if numeric:
            x = c.cast("double")
            aggs += [F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"sd{i}"),
                     F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}")]
        parts.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
            F.col(f"nn{i}").alias("non_null"),
            (F.col(f"mean{i}") if numeric else null_d).alias("mean"),
            (F.col(f"sd{i}") if numeric else null_d).alias("stddev"),
            (F.col(f"min{i}") if numeric else null_d).alias("min"),
            (F.col(f"max{i}") if numeric else null_d).alias("max"),
        ))
    long = df.agg(*aggs).select("_rows", F.inline(F.array(*parts)))
    null_count = F.col("_rows") - F.col("non_null")
    out = long.select(
        F.col("column_name"), F.col("position"), F.col("non_null"), null_count.alias("null_count"),
        F.try_divide(F.lit(100.0) * null_count, F.col("_rows")).alias("null_percent"),
        "mean", "stddev", "min", "max",
    )
    if stage is not None:
        out = out.select(F.lit(stage).alias("stage"), *out.columns)
    return out


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width histograms from each column's min to max, last bin closed.

    Per column, over values neither NULL nor NaN: ``bin = min(bins,
    floor((v - min) / width) + 1)``, and every value falls in bin 1 when the
    width is 0. Every bin of a column with values is listed, empty ones with
    count 0; density is count / (n * width), NULL when the width is 0.

    The ranges of all columns come from one aggregate row and are
    broadcast to the binning step; the counts are a partial aggregate on
    (column, bin), so at most ``len(columns) * bins`` groups are shuffled.
    """
    numbers = {c: C.nan_to_null(F.col(c).cast("double")) for c in columns}
    parts = [F.struct(F.lit(c).alias("column_name"), v.alias("v")) for c, v in numbers.items()]
    values = df.select(F.inline(F.array(*parts))).where(F.col("v").isNotNull())
    ranges = df.agg(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.count(v).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi"))
        for c, v in numbers.items()
    ]).alias("_ranges")).select(F.inline("_ranges")).where("n > 0").withColumn(
        "width", (F.col("hi") - F.col("lo")) / F.lit(bins))
    # One row per listed column at most: a bounded broadcast.
    binned = values.join(F.broadcast(ranges.select("column_name", "lo", "width")), "column_name")
    raw_bin = F.floor((F.col("v") - F.col("lo")) / F.col("width")).cast("int") + 1
    bin_of = F.when(F.col("width") == 0, F.lit(1)).otherwise(F.least(F.lit(bins), raw_bin))
    counts = binned.groupBy("column_name", bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("column_name", "n", "lo", "width",
                         F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, ["column_name", "bin"], "left").fillna(0, subset=["count"])
    return out.select(
        "column_name", "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_low"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_high"),
        F.col("count").cast("long").alias("count"),
        F.when(F.col("width") > 0, F.col("count") / (F.col("n") * F.col("width"))).alias("density"),
    )


#: Bins of a density curve in each bandwidth.
BINS = 1000


def density_curve(df: DataFrame, column: str = "temperature_f", points: int = 200,
                  margin: float = 3.0) -> DataFrame:
    """Gaussian kernel density of a column on an even grid of ``points``
    from min - margin * h to max + margin * h, with Scott's bandwidth h = s * n^(-1/5).

    Values are first gathered in bins of h / BINS (a partial aggregate), and each
    bin adds its kernels to every grid point, so the work depends on the range
    of the values and not on how many there are. A bin counts with its mean and
    variance, which leaves an error below BINS^-3 / (3 h) at any point, and none
    where bins hold one value each.
    """
    values = df.select(C.nan_to_null(F.col(column).cast("double")).alias("v")).where(
        F.col("v").isNotNull()
    )
    stats = values.agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"),
        F.stddev_samp("v").alias("s"),
    )
    n = stats.select("n").scalar()
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    s = stats.select("s").scalar()
    h = s * F.pow(n.cast("double"), F.lit(-0.2))
    start = lo - F.lit(margin) * h
    step = ((hi + F.lit(margin) * h) - start) / F.lit(points - 1)
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    binned = values.where((n >= 2) & (h > 0)).groupBy(F.floor((F.col("v") - lo) / h * BINS)).agg(
        F.count("v").alias("w"), F.avg("v").alias("v"), F.var_pop("v").alias("var"))
    contrib = binned.select(
        "v", "w", "var", F.posexplode(grid).alias("point", "_i")
    ).withColumn("x", start + F.col("point") * step)
    z = (F.col("x") - F.col("v")) / h
    spread = 1 + (z * z - 1) * F.col("var") / (2 * h * h)
    kernel = F.col("w") * spread * F.exp(F.lit(-0.5) * z * z) / F.lit(math.sqrt(2 * math.pi))
    return contrib.groupBy("point", "x").agg(F.sum(kernel).alias("_k")).select(
        F.col("point").cast("int").alias("point"), "x", (F.col("_k") / (n * h)).alias("density")
    )

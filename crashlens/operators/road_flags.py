"""Road-feature flags against severity: counts, shares, per-side moments,
box-plot figures, Welch's t-test, Cohen's d and pair means.

Per-flag statistics come from one aggregate of conditional expressions
(``avg(CASE WHEN flag THEN severity END)`` and so on) over the whole table;
only its single row is reshaped into long form. Input rows are never
multiplied by the number of flags.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.stats import student_t_two_sided_p
from crashlens.schema import ROAD_FLAGS

FIRST_SIX = ROAD_FLAGS[:6]
FIRST_NINE = ROAD_FLAGS[:9]


def flag_counts(df: DataFrame, flags: Sequence[str] = ROAD_FLAGS) -> DataFrame:
    """Rows where each flag is true, and their percentage of all rows
    (rounded half up to 2 places); every flag listed even when never true."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_if(F.col(f)).alias(f"_n{i}") for i, f in enumerate(flags)]
    wide = df.agg(*aggs)
    parts = [F.struct(F.lit(f).alias("flag"), F.col(f"_n{i}").alias("count")) for i, f in enumerate(flags)]
    long = wide.select("_total", F.inline(F.array(*parts)))
    # A count of 18 digits leaves the quotient 16 places, so it is rounded once only.
    pct = F.lit(100) * F.col("count").cast("decimal(18,0)") / F.col("_total")
    return long.select(
        "flag", "count", F.round(pct, 2).cast("double").alias("percent")
    )


def _side_aggregate(df: DataFrame, flags: Sequence[str], measure: str) -> DataFrame:
    """One row: n, mean and sample variance of ``measure`` on each side of
    each flag (columns n{i}_{1|0}, m..., v...). Rows with a NULL measure or
    NULL flag are left out for that flag."""
    aggs = []
    x = F.col(measure)
    for i, f in enumerate(flags):
        for side in (True, False):
            v = F.when(F.col(f) == F.lit(side), x)
            tag = f"{i}_{int(side)}"
            aggs += [F.count(v).alias(f"n{tag}"), F.avg(v).alias(f"m{tag}"),
                     F.var_samp(v).alias(f"v{tag}")]
    return df.agg(*aggs)


def flag_side_moments(df: DataFrame, flags: Sequence[str] = ROAD_FLAGS,
                      measure: str = "severity") -> DataFrame:
    """Per flag and side (present true/false): n, mean, sample variance and
    stddev of ``measure``; sides with no rows are absent."""
    parts = [
        F.struct(
            F.lit(f).alias("flag"), F.lit(side).alias("present"),
            F.col(f"n{i}_{int(side)}").alias("n"), F.col(f"m{i}_{int(side)}").alias("mean"),
            F.col(f"v{i}_{int(side)}").alias("var"),
        )
        for i, f in enumerate(flags) for side in (True, False)
    ]
    long = _side_aggregate(df, flags, measure).select(F.inline(F.array(*parts)))
    return long.where(F.col("n") > 0).withColumn("stddev", F.sqrt("var"))


def flag_mean_severity(df: DataFrame, flags: Sequence[str] = ROAD_FLAGS) -> DataFrame:
    return flag_side_moments(df, flags).select("flag", "present", "n", "mean", "stddev")


def flag_combinations(df: DataFrame, flags: Sequence[str] = FIRST_SIX) -> DataFrame:
    """Severity statistics per observed combination of the flags' values."""
    return df.groupBy(*flags).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("severity").alias("mean_severity"),
        F.stddev_samp("severity").alias("stddev_severity"),
    )


def _two_sides(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """One row per flag with both sides' n, mean and variance, keeping flags
    with at least two rows on each side; one scan, no join."""
    parts = [
        F.struct(
            F.lit(f).alias("flag"),
            F.col(f"n{i}_1").alias("n1"), F.col(f"m{i}_1").alias("m1"), F.col(f"v{i}_1").alias("v1"),
            F.col(f"n{i}_0").alias("n0"), F.col(f"m{i}_0").alias("m0"), F.col(f"v{i}_0").alias("v0"),
        )
        for i, f in enumerate(flags)
    ]
    sides = _side_aggregate(df, flags, "severity").select(F.inline(F.array(*parts)))
    return sides.where((F.col("n1") >= 2) & (F.col("n0") >= 2))


def flag_welch_test(df: DataFrame, flags: Sequence[str] = ROAD_FLAGS,
                    alpha: float = 0.05) -> DataFrame:
    """Two-sided unequal-variance t-test of severity with and without each
    flag. When both variances are 0 the test is undefined: t, df and p are
    NULL and the flag is not significant."""
    sides = _two_sides(df, flags)
    a = F.col("v1") / F.col("n1")
    b = F.col("v0") / F.col("n0")
    defined = (a + b) > 0
    t = F.when(defined, (F.col("m1") - F.col("m0")) / F.sqrt(a + b))
    dof = F.when(defined, (a + b) * (a + b) / (a * a / (F.col("n1") - 1) + b * b / (F.col("n0") - 1)))
    tested = sides.select(
        "flag", F.col("n1").alias("n_present"), F.col("n0").alias("n_absent"),
        F.col("m1").alias("present_mean"), F.col("m0").alias("absent_mean"),
        t.alias("t_stat"), dof.alias("df"),
    )
    p = student_t_two_sided_p(F.col("t_stat"), F.col("df"))
    return tested.withColumn("p_value", p).withColumn(
        "significant", F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False))
    )


def flag_effect_size(df: DataFrame, flags: Sequence[str] = ROAD_FLAGS) -> DataFrame:
    """Cohen's d with pooled standard deviation (0 when that is not
    positive), sorted by mean difference, largest first."""
    sides = _two_sides(df, flags)
    pooled = F.sqrt(
        ((F.col("n1") - 1) * F.col("v1") + (F.col("n0") - 1) * F.col("v0"))
        / (F.col("n1") + F.col("n0") - 2)
    )
    diff = F.col("m1") - F.col("m0")
    return sides.select(
        "flag", F.col("m1").alias("present_mean"), F.col("m0").alias("absent_mean"),
        diff.alias("mean_difference"),
        F.when(pooled > 0, diff / pooled).otherwise(F.lit(0.0)).alias("cohens_d"),
    ).orderBy(F.col("mean_difference").desc(), F.col("flag"))


def flag_pair_severity(df: DataFrame, flags: Sequence[str] = FIRST_SIX) -> DataFrame:
    """Rows and mean severity where both flags of a pair are true, for every
    pair in list order; unseen pairs have 0 rows and a NULL mean."""
    aggs, parts = [], []
    for i, (fa, fb) in enumerate(combinations(flags, 2)):
        both = F.col(fa) & F.col(fb)
        aggs += [F.count_if(both).alias(f"r{i}"), F.avg(F.when(both, F.col("severity"))).alias(f"m{i}")]
        parts.append(F.struct(
            F.lit(fa).alias("flag_a"), F.lit(fb).alias("flag_b"),
            F.col(f"r{i}").alias("rows_both"), F.col(f"m{i}").alias("mean_severity"),
        ))
    return df.agg(*aggs).select(F.inline(F.array(*parts)))


def flag_box_stats(df: DataFrame, flags: Sequence[str] = FIRST_NINE) -> DataFrame:
    """Box-plot figures of severity per flag and side: interpolated
    quartiles and the outermost values within 1.5 IQR of them.

    One pass counts rows per (flags..., severity) combination; that table is
    bounded by the number of flag and severity values, not by the input, and
    all quantile work runs on it with ``percentile``'s frequency argument.
    """
    combos = df.where(F.col("severity").isNotNull()).groupBy(*flags, "severity").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    parts = [F.struct(F.lit(f).alias("flag"), F.col(f).alias("present")) for f in flags]
    long = (
        combos.select("severity", "cnt", F.inline(F.array(*parts)))
        .where(F.col("present").isNotNull())
        .groupBy("flag", "present", "severity").agg(F.sum("cnt").alias("cnt"))
    )
    quart = long.groupBy("flag", "present").agg(
        F.sum("cnt").alias("n"),
        F.percentile(F.col("severity").cast("double"), [0.25, 0.5, 0.75], F.col("cnt")).alias("q"),
    ).select(
        "flag", "present", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    lo = F.col("q1") - F.lit(1.5) * iqr
    hi = F.col("q3") + F.lit(1.5) * iqr
    sev = F.col("severity").cast("double")
    return quart.join(long, ["flag", "present"]).groupBy(
        "flag", "present", "n", "q1", "median", "q3"
    ).agg(
        F.min(F.when(sev >= lo, sev)).alias("lower_whisker"),
        F.max(F.when(sev <= hi, sev)).alias("upper_whisker"),
    )

"""Regional risk: a per-state profile, a high-risk label, and models that
explain or predict it.

The profile is one grouped aggregate over all incident rows; everything
after it works on one row per state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import columns as C

RISK_FEATURES = [
    "Avg_Visibility", "Avg_Precipitation", "Avg_Temperature", "Avg_Accident_Distance",
    "Num_Unique_Cities",
]


def _risk_score() -> Column:
    return (F.count(F.lit(1)) * F.avg("severity")).alias("Risk_Score")


def state_risk(df: DataFrame, key: str = "state") -> DataFrame:
    """Means of visibility, precipitation, temperature and distance (NULL
    and NaN skipped), night share, distinct cities, mean duration in
    seconds, and Risk_Score = rows x mean severity."""
    both = F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
    return df.groupBy(key).agg(
        F.avg(C.nan_to_null("visibility_mi")).alias("Avg_Visibility"),
        F.avg(F.when(F.col("sunrise_sunset") == "Night", 1.0).otherwise(0.0)).alias(
            "Prop_Night_Accidents"),
        F.avg(C.nan_to_null("precipitation_in")).alias("Avg_Precipitation"),
        F.avg(C.nan_to_null("temperature_f")).alias("Avg_Temperature"),
        F.avg(C.nan_to_null("distance_mi")).alias("Avg_Accident_Distance"),
        F.count_distinct("city").alias("Num_Unique_Cities"),
        F.avg(F.when(both, C.duration_seconds("start_time", "end_time").cast("double"))).alias(
            "Avg_Accident_Duration_Seconds"),
        _risk_score(),
    )


def high_risk_label(profile: DataFrame, quantile: float = 0.75,
                    score: str = "Risk_Score") -> DataFrame:
    """1 when the score is above the smallest score that at least
    ``quantile`` of the scores do not exceed, else 0."""
    threshold = profile.agg(
        F.expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY `{score}`)")
    ).scalar()
    return profile.withColumn(
        "Is_High_Risk", F.when(F.col(score) > threshold, 1).otherwise(0)
    )


def risk_totals(df: DataFrame) -> DataFrame:
    """Incidents and Risk_Score per state."""
    return df.groupBy("state").agg(F.count("*").alias("incidents"), _risk_score())


def risk_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Labelled totals of two incident tables side by side. A state that one of
    them lacks has 0 incidents there and no score or label."""
    both = before.withColumn("part", F.lit("before")).unionByName(after.withColumn("part", F.lit("after")))
    value = lambda name, part: F.max(F.when(F.col("part") == part, F.col(name)))
    return both.groupBy("state").agg(
        *[F.coalesce(value("incidents", p), F.lit(0)).cast("long").alias(f"incidents_{p}") for p in ("before", "after")],
        *[value(name, p).alias(f"{name}_{p}") for name in ("Risk_Score", "Is_High_Risk") for p in ("before", "after")])


def model_rows(profile: DataFrame) -> DataFrame:
    """States with every risk feature present."""
    return profile.na.drop(subset=RISK_FEATURES).withColumn(
        "Num_Unique_Cities", F.col("Num_Unique_Cities").cast("double")
    )

"""Reports by place, weather and severity class.

Each function takes a raw incident DataFrame and returns an aggregated
table. Means skip NULL and NaN; groups keep NULL keys as their own group.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import columns as C
from crashlens.operators.reports import count_by, top_k, top_k_counts, with_share


def severity_distribution(df: DataFrame) -> DataFrame:
    return count_by(df, ["severity"])


def top_states_severity(df: DataFrame, n: int = 10, key: str = "state") -> DataFrame:
    """Highest mean severity per key, no minimum count; NULL means last."""
    means = df.groupBy(key).agg(F.avg("severity").alias("Avg_Severity"))
    return top_k(means, [F.col("Avg_Severity").desc_nulls_last(), F.col(key).asc_nulls_first()], n)


def top_places(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` names of ``key`` (city, county, state) with most rows."""
    return top_k_counts(df, key, n, "Accident_Count")


def top_weather(df: DataFrame, n: int = 15, key: str = "weather_condition") -> DataFrame:
    """Commonest conditions with their share of rows that have one; the
    share's denominator is taken before the limit."""
    counts = count_by(df.where(F.col(key).isNotNull()), [key])
    shared = with_share(counts, "count", "percentage")
    return top_k(shared, [F.col("count").desc(), F.col(key).asc()], n)


def state_temperature(df: DataFrame, key: str = "state") -> DataFrame:
    return df.groupBy(key).agg(
        F.avg(C.nan_to_null("temperature_f")).alias("avg_temperature")
    )


def band_by_severity(df: DataFrame) -> DataFrame:
    band = C.temperature_band(C.fahrenheit_to_celsius("temperature_f")).alias("band")
    return count_by(df, [band, F.col("severity")])


def weather_family_severity(df: DataFrame) -> DataFrame:
    family = C.weather_family("weather_condition").alias("family")
    counts = count_by(df, [family, F.col("severity")])
    return with_share(counts, "count", "percent_of_family", within=["family"])


def weather_factors() -> dict[str, Column]:
    """The five weather measures described per severity, in their units."""
    return {
        "temperature_c": C.fahrenheit_to_celsius("temperature_f"),
        "humidity": F.col("humidity_pct"),
        "pressure": F.col("pressure_in"),
        "visibility": F.col("visibility_mi"),
        "wind_speed": F.col("wind_speed_mph"),
    }


def describe_by(df: DataFrame, group: str, factors: Mapping[str, Column]) -> DataFrame:
    """n, mean, min, max and sample stddev of each factor per group, in long
    form (group, factor, ...). NULL and NaN values are skipped.

    One grouped aggregate computes every factor's statistics side by side;
    only the small result is turned into long form, so input rows are never
    multiplied by the number of factors.
    """
    aggs, parts = [], []
    for i, (name, expr) in enumerate(factors.items()):
        v = C.nan_to_null(expr)
        aggs += [
            F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"), F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"), F.stddev_samp(v).alias(f"sd{i}"),
        ]
        parts.append(
            F.struct(
                F.lit(name).alias("factor"), F.col(f"n{i}").alias("n"),
                F.col(f"mean{i}").alias("mean"), F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"), F.col(f"sd{i}").alias("stddev"),
            )
        )
    wide = df.groupBy(group).agg(*aggs)
    return wide.select(F.col(group), F.inline(F.array(*parts)))


def weather_by_severity(df: DataFrame) -> DataFrame:
    return describe_by(df, "severity", weather_factors())


def approx_distinct_cities_by_state(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct city texts per state: one pass,
    fixed-size state per group whatever the group's size."""
    return df.groupBy("state").agg(
        F.approx_count_distinct("city", rsd).cast("double").alias("approx_cities")
    )


def with_duration_minutes(df: DataFrame) -> DataFrame:
    return df.where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull()).withColumn(
        "duration", C.duration_minutes("start_time", "end_time")
    )


def duration_by_severity(df: DataFrame) -> DataFrame:
    """Duration statistics per severity with an exact, interpolated median.

    Rows are counted per severity and duration first, so the common severity's
    rows are spread over all tasks and its median reads only one row for each
    distinct duration.
    """
    counted = with_duration_minutes(df).groupBy("severity", "duration").agg(F.count(F.lit(1)).alias("copies"))
    return counted.groupBy("severity").agg(
        F.sum("copies").alias("n"), (F.sum(F.col("duration") * F.col("copies")) / F.sum("copies")).alias("mean"),
        F.percentile("duration", 0.5, F.col("copies")).alias("median"),
        F.min("duration").alias("min"), F.max("duration").alias("max"),
    )


def approx_duration_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile per severity from a fixed-size
    quantile sketch; rank error at most 1/accuracy of the group size."""
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return (
        with_duration_minutes(df).groupBy("severity")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("severity", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def road_class(street: str = "street"):
    """Interstate for streets named I-<n>, US Route for US-<n>, Local for
    any other name, NULL without a street (leading spaces ignored)."""
    name = F.ltrim(F.col(street))
    return (
        F.when(F.col(street).isNull(), F.lit(None).cast("string"))
        .when(name.rlike(r"^I-[0-9]+"), "Interstate")
        .when(name.rlike(r"^US-[0-9]+"), "US Route")
        .otherwise("Local")
    )


def road_class_severity(df: DataFrame, threshold: int = 3) -> DataFrame:
    """Incidents, mean severity, severe share (0 to 100) and mean affected
    length per road class."""
    return df.groupBy(road_class().alias("road_class")).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.avg("severity").alias("mean_severity"),
        (F.lit(100.0) * F.avg(C.severe_flag("severity", threshold))).alias("percent_severe"),
        F.avg(C.nan_to_null("distance_mi")).alias("mean_distance_mi"),
    )

"""Clustering: fixed-step Lloyd k-means on Spark, and cluster reports.

Lloyd's method here keeps the points in a persisted DataFrame and moves only
k centres between rounds: each round is one pass that assigns every point to
its nearest centre (an expression over k literal centres) and a partial
aggregate of per-cluster sums, so the shuffle carries k rows per task and the
Spark driver holds k centres. Initial centres are k distinct points with the
smallest seeded hashes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import columns as C


@dataclass
class LloydResult:
    centres: list[list[float]]
    costs: list[float] = field(default_factory=list)


def squared_distance(features: Sequence[str], centre: Sequence[float]) -> Column:
    total = None
    for f, c in zip(features, centre):
        d = F.col(f) - F.lit(float(c))
        total = d * d if total is None else total + d * d
    return total


def nearest(features: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Struct (dist, cluster) of the nearest centre; ties go to the lower
    index because structs compare field by field."""
    candidates = [
        F.struct(squared_distance(features, c).alias("dist"), F.lit(i).alias("cluster"))
        for i, c in enumerate(centres)
    ]
    return F.array_min(F.array(*candidates))


def initial_centres(points: DataFrame, features: Sequence[str], k: int, seed: int) -> list[list[float]]:
    """k distinct points chosen at random (the smallest seeded hashes)."""
    hashed = points.select(F.xxhash64(F.lit(seed), *[F.col(f) for f in features]).alias("key"), *features)
    centres: list[list[float]] = []
    while len(centres) < k:
        # One pass for each centre moves a single row per task, however many distinct points there are.
        least = hashed.agg(F.min(F.struct("key", *features)).alias("point")).first()["point"]
        if least is None:
            break
        centres.append([float(least[f]) for f in features])
        hashed = hashed.where(F.col("key") > least["key"])
    return centres


def lloyd(points: DataFrame, features: Sequence[str], k: int, seed: int, rounds: int,
          tolerance: float | None = None) -> LloydResult:
    """Lloyd's k-means. Exactly ``rounds`` rounds when ``tolerance`` is None;
    otherwise stops early once no centre moves more than ``tolerance``. An
    empty cluster keeps its centre. ``costs`` holds the sum of squared
    distances to the assigned centres at each round's assignment."""
    data = points.select(*features).persist(StorageLevel.MEMORY_AND_DISK)
    centres = initial_centres(data, features, k, seed)
    result = LloydResult(centres)
    for _ in range(rounds):
        near = nearest(features, centres)
        stats = (
            data.select(near.alias("n"), *features)
            .groupBy(F.col("n.cluster").alias("cluster"))
            .agg(F.count(F.lit(1)).alias("size"), F.sum("n.dist").alias("cost"),
                 *[F.avg(f).alias(f) for f in features])
            .collect()
        )
        result.costs.append(float(sum(r["cost"] for r in stats)))
        moved = [list(c) for c in centres]
        for r in stats:
            moved[r["cluster"]] = [float(r[f]) for f in features]
        shift = max(sum((a - b) ** 2 for a, b in zip(old, new)) ** 0.5
                    for old, new in zip(centres, moved))
        centres = moved
        if tolerance is not None and shift <= tolerance:
            break
    data.unpersist()
    result.centres = centres
    return result


def assign(df: DataFrame, features: Sequence[str], centres: Sequence[Sequence[float]],
           cluster: str = "cluster", distance: str = "distance") -> DataFrame:
    """Add the nearest centre's index and the squared distance to it."""
    near = nearest(features, centres)
    return df.withColumn("_n", near).withColumn(cluster, F.col("_n.cluster")).withColumn(
        distance, F.col("_n.dist")
    ).drop("_n")


def centres_table(spark, centres: Sequence[Sequence[float]], features: Sequence[str]) -> DataFrame:
    rows = [(i, *[float(v) for v in c]) for i, c in enumerate(centres)]
    return spark.createDataFrame(rows, ["cluster", *features])


def cluster_profile(assigned: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Count, severity mean and stddev, night and severe ratios per cluster."""
    return assigned.groupBy(cluster).agg(
        F.count(F.lit(1)).alias("Accident_Count"),
        F.avg("severity").alias("Avg_Severity"),
        F.avg("is_night").alias("Night_Accident_Ratio"),
        F.avg("severe_accident").alias("Severe_Accident_Ratio"),
    )


def cluster_top_weather(assigned: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Commonest weather code per cluster (ties to the lower code), decoded."""
    counts = assigned.groupBy(cluster, "weather_condition_cat").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy(cluster).agg(
        F.max(F.struct(F.col("n"), (-F.col("weather_condition_cat")).alias("neg"))).alias("b")
    )
    return best.select(
        cluster, C.weather_code_label(-F.col("b.neg")).alias("Top_Weather"),
        F.col("b.n").alias("Weather_Count"),
    )


def cluster_nearest_places(assigned: DataFrame, cluster: str = "cluster",
                           distance: str = "distance") -> DataFrame:
    """Distinct (city, state) of the members nearest their own centre; all
    tied places survive. The per-cluster minimum is a k-row aggregate."""
    closest = assigned.groupBy(cluster).agg(F.min(distance).alias("_min"))
    members = assigned.join(F.broadcast(closest), cluster)
    return members.where(F.col(distance) == F.col("_min")).select(cluster, "city", "state").distinct()


def cluster_insights(assigned: DataFrame) -> DataFrame:
    """Profile, top weather and nearest places joined per cluster."""
    return (
        cluster_profile(assigned).join(cluster_top_weather(assigned), "cluster")
        .join(cluster_nearest_places(assigned), "cluster")
        .select("cluster", "Accident_Count", "Avg_Severity", "Night_Accident_Ratio",
                "Severe_Accident_Ratio", "Top_Weather", "Weather_Count", "city", "state")
    )


def cluster_footprint(assigned: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Size, share of all rows, severity and mean position per cluster."""
    sizes = assigned.groupBy(cluster).agg(
        F.count(F.lit(1)).alias("Total_Accidents"),
        F.avg("severity").alias("Avg_Severity"),
        F.stddev_samp("severity").alias("Severity_STD"),
        F.avg("start_lat").alias("mean_lat"), F.avg("start_lng").alias("mean_lng"),
    )
    total = sizes.agg(F.sum("Total_Accidents")).scalar()
    return sizes.select(
        F.col(cluster).cast("int").alias("cluster"), "Total_Accidents",
        (F.lit(100.0) * F.col("Total_Accidents") / total).alias("percent"),
        "Avg_Severity", "Severity_STD", "mean_lat", "mean_lng",
    )

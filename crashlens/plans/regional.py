"""Hotspot, clustering and regional-risk jobs.

K-means runs either as MLlib's estimator or as the fixed-step Lloyd job of
``crashlens.operators.clustering`` (which records the cost of every round
and keeps only k centres on the Spark driver). The state risk jobs work on
one row per state. ``*_SQL`` constants state the SQL-expressible results for
checks in DuckDB.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import columns as C
from crashlens.operators import clustering as CK
from crashlens.operators import encoding as EN
from crashlens.operators import features as FE
from crashlens.operators import metrics as MT
from crashlens.operators import models as MD
from crashlens.operators import risk as RK
from crashlens.operators.sampling import train_test_split
from crashlens.session import new_work_dir
from crashlens.sources.sinks import write_csv_report, write_table
from crashlens.sources.tables import read_accidents

POSITION = ["start_lat", "start_lng"]
WEATHER_MEASURES = [
    "temperature_f", "wind_chill_f", "humidity_pct", "pressure_in", "visibility_mi",
    "wind_speed_mph", "precipitation_in",
]


# ------------------------------------------------------------ hotspots ---

def location_hotspots(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """MLlib k-means on raw latitude and longitude of every incident; the
    per-row cluster ids are stored, the centres and sizes returned."""
    work = new_work_dir(spark, "location-hotspots")
    points = read_accidents(spark, data_dir).select("id", *POSITION)
    assembler = VectorAssembler(inputCols=POSITION, outputCol="features")
    model = Pipeline(stages=[assembler, KMeans(k=k, seed=seed, maxIter=20)]).fit(points)
    assigned = write_table(
        model.transform(points).select("id", *POSITION, F.col("prediction").alias("cluster")),
        f"{work}/assignments",
    )
    centres = CK.centres_table(spark, [list(c) for c in model.stages[-1].clusterCenters()],
                               ["center_lat", "center_lng"])
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    return centres.join(sizes, "cluster").select(
        F.col("cluster").cast("int"), "center_lat", "center_lng", "n"
    )


def severity_hotspots(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 1) -> DataFrame:
    """K-means on position and severity (unscaled), at most 20 rounds, with
    each round's cost stored; returns each cluster's profile."""
    work = new_work_dir(spark, "severity-hotspots")
    rows = FE.compact_features(read_accidents(spark, data_dir))
    features = [*POSITION, "severity"]
    points = rows.withColumn("severity", F.col("severity").cast("double"))
    fit = CK.lloyd(points, features, k, seed, rounds=20, tolerance=1e-4)
    costs = spark.createDataFrame(list(enumerate(fit.costs, 1)), "round int, cost double")
    write_table(costs, f"{work}/costs")
    assigned = CK.assign(points, features, fit.centres)
    return CK.cluster_footprint(assigned)


def weather_regimes(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 42) -> DataFrame:
    """K-means on standardised weather measures; profile per regime. The
    mean silhouette (squared Euclidean) is stored beside it."""
    work = new_work_dir(spark, "weather-regimes")
    acc = read_accidents(spark, data_dir)
    complete = acc.where(C.all_present(WEATHER_MEASURES))
    for m in WEATHER_MEASURES:
        complete = complete.where(~F.isnan(m))
    stages = EN.standardize(WEATHER_MEASURES, "features") + [
        KMeans(k=k, seed=seed, maxIter=20, featuresCol="features")
    ]
    model = Pipeline(stages=stages).fit(complete)
    assigned = model.transform(complete).withColumnRenamed("prediction", "cluster")
    silhouette = ClusteringEvaluator(featuresCol="features", predictionCol="cluster",
                                     distanceMeasure="squaredEuclidean").evaluate(assigned)
    write_table(spark.createDataFrame([(float(silhouette),)], "silhouette double"),
                f"{work}/silhouette")
    return assigned.groupBy(F.col("cluster").cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(m).alias(f"avg_{m}") for m in WEATHER_MEASURES],
        F.avg("severity").alias("avg_severity"),
    )


def hotspot_insights_report(spark: SparkSession, data_dir: str, k: int = 5,
                            seed: int = 42, rounds: int = 10) -> DataFrame:
    """Five hotspots by fixed-step k-means on position, each with size,
    severity, night and severe shares, top weather and nearest places;
    written as a headed CSV report with the centres and assignments."""
    work = new_work_dir(spark, "hotspot-insights")
    rows = FE.compact_features(read_accidents(spark, data_dir))
    fit = CK.lloyd(rows, POSITION, k, seed, rounds=rounds)
    write_table(CK.centres_table(spark, fit.centres, POSITION), f"{work}/centres")
    assigned = write_table(CK.assign(rows, POSITION, fit.centres), f"{work}/assignments")
    return write_csv_report(CK.cluster_insights(assigned), f"{work}/report")


def cluster_footprint(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42, rounds: int = 10) -> DataFrame:
    """Size, share of all rows and mean position of the hotspots that
    ``hotspot_insights_report`` describes."""
    rows = FE.compact_features(read_accidents(spark, data_dir))
    fit = CK.lloyd(rows, POSITION, k, seed, rounds=rounds)
    found = CK.cluster_footprint(CK.assign(rows, POSITION, fit.centres))
    return found.select("cluster", F.col("Total_Accidents").alias("n"), "percent", "mean_lat", "mean_lng")


# ---------------------------------------------------------------- risk ---

def state_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-state risk profile with the top-quarter high-risk label.

    The profile is stored before the label's threshold is taken from it, so
    the incident table is read once."""
    profile = write_table(RK.state_risk(read_accidents(spark, data_dir)), new_work_dir(spark, "state-risk"))
    return RK.high_risk_label(profile)


_NAN_FREE = "(CASE WHEN isnan(CAST(CAST({c} AS VARCHAR) AS DOUBLE)) THEN NULL ELSE {c} END)"

STATE_RISK_PROFILE_SQL = (
    "WITH p AS (SELECT state, "
    f"avg({_NAN_FREE.format(c='visibility_mi')}) AS Avg_Visibility, "
    "avg(CASE WHEN sunrise_sunset = 'Night' THEN 1.0 ELSE 0.0 END) AS Prop_Night_Accidents, "
    f"avg({_NAN_FREE.format(c='precipitation_in')}) AS Avg_Precipitation, "
    f"avg({_NAN_FREE.format(c='temperature_f')}) AS Avg_Temperature, "
    f"avg({_NAN_FREE.format(c='distance_mi')}) AS Avg_Accident_Distance, "
    "count(DISTINCT city) AS Num_Unique_Cities, "
    "avg(floor(epoch(end_time)) - floor(epoch(start_time))) AS Avg_Accident_Duration_Seconds, "
    "count(*) * avg(severity) AS Risk_Score FROM accidents GROUP BY state) "
    "SELECT *, CASE WHEN Risk_Score > (SELECT quantile_disc(Risk_Score, 0.75) FROM p) THEN 1 ELSE 0 END "
    "AS Is_High_Risk FROM p"
)


def _risk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """States with every feature, stored as each stage of a model reads them again."""
    return write_table(RK.model_rows(state_risk_profile(spark, data_dir)), new_work_dir(spark, "risk-rows"))


def state_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression of the high-risk label on five state features;
    coefficients in raw units are stored, ordered by absolute value."""
    work = new_work_dir(spark, "risk-classifier")
    rows = MD.as_label(_risk_rows(spark, data_dir), "Is_High_Risk")
    train, test = train_test_split(rows, 0.8, 42, key_columns=["state"])
    stages = [EN.assembler(RK.RISK_FEATURES, handle_invalid="skip")]
    model = MD.fit_pipeline(train, stages, LogisticRegression(regParam=0.0))
    result = MD.evaluate_classifier(model, {"train": train, "test": test}, binary=True)
    write_table(MT.feature_weights(spark, RK.RISK_FEATURES,
                                   model.stages[-1].coefficients.toArray(), "coefficient"),
                f"{work}/coefficients")
    kept = {s: {k: m[k] for k in ("n", "accuracy", "weighted_f1", "auc")}
            for s, m in result.metrics.items()}
    return MT.metric_table(spark, kept)


def state_risk_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of the risk score on five state features; test
    predictions and coefficient shares are stored."""
    work = new_work_dir(spark, "risk-regression")
    rows = MD.as_label(_risk_rows(spark, data_dir), "Risk_Score")
    train, test = train_test_split(rows, 0.8, 123, key_columns=["state"])
    stages = [EN.assembler(RK.RISK_FEATURES, handle_invalid="skip")]
    model = MD.fit_pipeline(train, stages, LinearRegression(regParam=0.0, solver="normal"))
    scores = MD.evaluate_regressor(model, {"train": train, "test": test})
    write_table(model.transform(test).select("state", "Risk_Score", "prediction"),
                f"{work}/predictions")
    coefficients = MT.feature_weights(spark, RK.RISK_FEATURES,
                                      model.stages[-1].coefficients.toArray(), "coefficient")
    write_table(MT.coefficient_shares(coefficients), f"{work}/coefficient_shares")
    return MT.metric_table(spark, scores)

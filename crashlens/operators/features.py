"""Derived features: road complexity, calendar parts, season, duration,
weekend, severity flags, night, weather codes and light conditions.

All are column expressions added in one projection, so deriving ten features
is one pass fused with whatever comes before it.
"""

from __future__ import annotations

from pyspark.ml.feature import Imputer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import columns as C


def complex_road(junction="junction", railway="railway", crossing="crossing"):
    """1 when any of the three flags is set; a NULL flag makes it 0."""
    total = F.col(junction).cast("int") + F.col(railway).cast("int") + F.col(crossing).cast("int")
    return F.when(total > 0, 1).otherwise(0)


def feature_columns(ts: str = "start_time", end: str = "end_time", severity: str = "severity"):
    """The ten derived columns, in output order."""
    return {
        "Is_Complex_Road": complex_road(),
        "Hour": F.hour(ts),
        "Day_of_Week": C.monday_first_weekday(ts),
        "Month": F.month(ts),
        "Year": F.year(ts),
        "Season": C.season(F.month(ts)),
        "DayOfWeek": F.dayofweek(ts),
        "Duration": C.duration_minutes(ts, end),
        "Is_Weekend": F.when(F.dayofweek(ts).isin(1, 7), 1).otherwise(0),
        "Is_Severe": C.severe_flag(severity),
    }


def feature_pipeline(cleaned: DataFrame) -> DataFrame:
    """Add the ten derived columns to a cleaned incident table."""
    return cleaned.withColumns(feature_columns())


#: Most keys whose counts are copied to every task.
BROADCAST_KEYS = 10_000


def row_risk_score(df: DataFrame, key: str = "state") -> DataFrame:
    """Severity times the number of rows sharing the row's key.

    The counts are worked out first. If there are few keys, they are copied to
    every task and the rows stay where they are; otherwise both sides are
    joined by key. NULL keys match each other.
    """
    counts = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("Num_Accidents"))
    known = counts.limit(BROADCAST_KEYS + 1).collect()
    if len(known) <= BROADCAST_KEYS:
        counts = F.broadcast(df.sparkSession.createDataFrame(known, counts.schema))
    joined = df.join(counts, F.col(key).eqNullSafe(F.col("_key")))
    return joined.select(
        "id", key, "severity", "Num_Accidents",
        (F.col("severity").cast("long") * F.col("Num_Accidents")).alias("Risk_Score"),
    )


COMPACT_WEATHER = {
    "temperature_f": "Temperature_imputed",
    "wind_speed_mph": "Wind_Speed_imputed",
    "humidity_pct": "Humidity_imputed",
}

COMPACT_FEATURES = [
    "hour_of_day", "day_of_week", "month", "Temperature_imputed", "Wind_Speed_imputed",
    "Humidity_imputed", "is_night", "weather_condition_cat",
]


def compact_base(df: DataFrame) -> DataFrame:
    """The rows of :func:`compact_columns` that have a severity."""
    return compact_columns(df.where(F.col("severity").isNotNull()))


def compact_columns(df: DataFrame, *others: str) -> DataFrame:
    """The calendar, night, weather-code and severe columns of the compact
    model input, with raw weather and any ``others``."""
    hour = F.hour("start_time")
    return df.select(
        *others,
        "id",
        hour.alias("hour_of_day"),
        F.dayofweek("start_time").alias("day_of_week"),
        F.month("start_time").alias("month"),
        F.year("start_time").alias("year"),
        *COMPACT_WEATHER.keys(),
        C.is_night_hour(hour).alias("is_night"),
        C.weather_code("weather_condition").alias("weather_condition_cat"),
        C.severe_flag("severity").alias("severe_accident"),
        "start_lat", "start_lng", "city", "state", "severity", "distance_mi",
    )


def weather_imputer() -> Imputer:
    """Mean imputer for the three compact weather measures (NULL and NaN
    are missing)."""
    return Imputer(
        inputCols=list(COMPACT_WEATHER.keys()), outputCols=list(COMPACT_WEATHER.values()),
        strategy="mean",
    )


def compact_features(df: DataFrame) -> DataFrame:
    """The compact model input: weather means from all rows, then rows with
    a severity, one output row each."""
    model = weather_imputer().fit(df.select(*COMPACT_WEATHER.keys()))
    imputed = model.transform(compact_base(df))
    return imputed.select(
        "id", "hour_of_day", "day_of_week", "month", "year", *COMPACT_WEATHER.values(),
        "is_night", "weather_condition_cat", "severe_accident", "start_lat", "start_lng",
        "city", "state", "severity", "distance_mi",
    )

"""Reports over the time of day, week and year and the light conditions.

Each function takes a raw incident DataFrame (``start_time``, ``severity``,
``state`` and the day/night indicators) and returns an aggregated table.
They count every row: callers who want a sample apply one first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import columns as C
from crashlens.operators.reports import count_by, cross_tab, top_k
from crashlens.schema import LIGHT_COLUMNS


def by_hour(df: DataFrame, ts: str = "start_time") -> DataFrame:
    return count_by(df, [F.hour(ts).alias("Hour")])


def by_weekday(df: DataFrame, ts: str = "start_time") -> DataFrame:
    return count_by(df, [F.dayofweek(ts).alias("DayOfWeek"), C.day_name(ts).alias("day_name")])


def by_month(df: DataFrame, ts: str = "start_time") -> DataFrame:
    return count_by(df, [F.month(ts).alias("Month")])


def by_season(df: DataFrame, ts: str = "start_time") -> DataFrame:
    return count_by(df, [C.season(F.month(ts)).alias("Season")])


def by_year(df: DataFrame, ts: str = "start_time") -> DataFrame:
    return count_by(df, [F.year(ts).alias("Year")])


def hour_by_severity(df: DataFrame, ts: str = "start_time") -> DataFrame:
    return count_by(df, [F.hour(ts).alias("Hour"), F.col("severity")])


def weekday_hour_matrix(df: DataFrame, ts: str = "start_time") -> DataFrame:
    """7 x 24 counts: a row per weekday (Sunday 1), columns h00 to h23."""
    timed = df.where(F.col(ts).isNotNull()).select(
        F.dayofweek(ts).alias("DayOfWeek"), F.hour(ts).alias("Hour")
    )
    return cross_tab(timed, "DayOfWeek", "Hour", range(24), lambda h: f"h{h:02d}")


def monthly_state_trend(df: DataFrame, ts: str = "start_time", threshold: int = 3) -> DataFrame:
    """Incidents and severe incidents per state and calendar month."""
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(F.col("state"), F.trunc(F.col(ts), "month").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("accidents"),
            F.count_if(F.col("severity") >= threshold).alias("severe"),
        )
    )


# ---------------------------------------------------------------- light ---

DAY_NIGHT_REQUIRED = ["start_time", "state", "severity", *LIGHT_COLUMNS]


def complete_light_rows(df: DataFrame) -> DataFrame:
    """Rows with time, state, severity and all four day/night indicators."""
    return df.where(C.all_present(DAY_NIGHT_REQUIRED))


def with_light_condition(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "condition", C.light_condition("sunrise_sunset", "civil_twilight")
    )


def weekend_by_hour(df: DataFrame, ts: str = "start_time") -> DataFrame:
    rows = complete_light_rows(df)
    weekend = F.when(F.dayofweek(ts).isin(1, 7), 1).otherwise(0)
    return count_by(rows, [F.hour(ts).alias("Hour"), weekend.alias("Is_Weekend")])


def day_night(df: DataFrame) -> DataFrame:
    return count_by(complete_light_rows(df), ["sunrise_sunset"])


def twilight_by_severity(df: DataFrame) -> DataFrame:
    return count_by(with_light_condition(complete_light_rows(df)), ["condition", "severity"])


def transition_counts(df: DataFrame) -> DataFrame:
    rows = complete_light_rows(df)
    return count_by(
        rows, [C.twilight_transition("sunrise_sunset", "civil_twilight").alias("transition")]
    )


def _severity_summary(threshold: int = 3):
    return [
        F.count(F.lit(1)).alias("count"),
        F.avg("severity").alias("mean_severity"),
        (F.lit(100.0) * F.avg(C.severe_flag("severity", threshold))).alias("percent_severe"),
    ]


def twilight_summary(df: DataFrame, ts: str = "start_time") -> DataFrame:
    rows = with_light_condition(complete_light_rows(df))
    return rows.groupBy("condition").agg(
        *_severity_summary(), F.avg(F.hour(ts).cast("double")).alias("mean_hour")
    )


def _by_light_in_busiest(df: DataFrame, n: int, measures: list[Column]) -> DataFrame:
    """``measures`` (the first is the row count) per light condition in the
    ``n`` states with the most rows, ties to the smaller name.

    The rows are read and aggregated once; the states are then chosen from
    the few lines that each has."""
    lines = with_light_condition(complete_light_rows(df)).groupBy("state", "condition").agg(*measures)
    own = [c for c in lines.columns if c != "state"]
    states = lines.groupBy("state").agg(
        F.sum("count").alias("rows"), F.collect_list(F.struct(*own)).alias("lines"))
    busiest = top_k(states, [F.col("rows").desc(), F.col("state").asc()], n)
    return busiest.select("state", F.inline("lines"))


def top_states_twilight(df: DataFrame, n: int = 5) -> DataFrame:
    return _by_light_in_busiest(df, n, [F.count(F.lit(1)).alias("count")])


def state_twilight_summary(df: DataFrame, n: int = 5) -> DataFrame:
    return _by_light_in_busiest(df, n, _severity_summary())

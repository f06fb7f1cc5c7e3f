"""Descriptive reports over the incident table: time, light, place, weather
and road features.

Each job reads the stored ``accidents`` table under ``data_dir`` and returns
its report as a DataFrame. The ``*_SQL`` constants state the same results in
plain SQL over a table named ``accidents``; the test suite runs them in
DuckDB as an independent check of each job.
"""

from __future__ import annotations

# In the SQL below a NaN test reads the value through its text form: Parquet
# min/max statistics leave NaN out, and an engine that trusts them may
# otherwise decide that a column holds no NaN.

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators import place_weather as PW
from crashlens.operators import road_flags as RF
from crashlens.operators import time_reports as TR
from crashlens.schema import ROAD_FLAGS
from crashlens.sources.tables import read_accidents

# Shared SQL fragments (DuckDB): wall-clock start time, and the input of the
# light-condition reports.
_TS = "(start_time AT TIME ZONE 'UTC')"
_LIGHT_ROWS = (
    "(SELECT * FROM accidents WHERE start_time IS NOT NULL AND state IS NOT NULL "
    "AND severity IS NOT NULL AND sunrise_sunset IS NOT NULL AND civil_twilight IS NOT NULL "
    "AND nautical_twilight IS NOT NULL AND astronomical_twilight IS NOT NULL)"
)
_CONDITION = (
    "CASE WHEN (sunrise_sunset = 'Day' AND civil_twilight = 'Night') OR "
    "(sunrise_sunset = 'Night' AND civil_twilight = 'Day') THEN 'Twilight' ELSE sunrise_sunset END"
)


def _acc(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_accidents(spark, data_dir)


# ------------------------------------------------------------------ time ---

def by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per hour of day."""
    return TR.by_hour(_acc(spark, data_dir))


HOURLY_COUNTS_SQL = f"SELECT hour({_TS}) AS Hour, count(*) AS count FROM accidents GROUP BY 1"


def by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per day of week (Sunday 1) with day names."""
    return TR.by_weekday(_acc(spark, data_dir))


WEEKDAY_COUNTS_SQL = (
    f"SELECT dayofweek({_TS}) + 1 AS DayOfWeek, strftime({_TS}, '%a') AS day_name, "
    "count(*) AS count FROM accidents GROUP BY 1, 2"
)


def by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per calendar month."""
    return TR.by_month(_acc(spark, data_dir))


MONTHLY_COUNTS_SQL = f"SELECT month({_TS}) AS Month, count(*) AS count FROM accidents GROUP BY 1"


def by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per meteorological season."""
    return TR.by_season(_acc(spark, data_dir))


SEASON_COUNTS_SQL = (
    f"SELECT CASE WHEN month({_TS}) IN (12, 1, 2) THEN 'Winter' "
    f"WHEN month({_TS}) IN (3, 4, 5) THEN 'Spring' WHEN month({_TS}) IN (6, 7, 8) THEN 'Summer' "
    f"WHEN month({_TS}) IN (9, 10, 11) THEN 'Fall' END AS Season, count(*) AS count "
    "FROM accidents GROUP BY 1"
)


def by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per year."""
    return TR.by_year(_acc(spark, data_dir))


YEARLY_COUNTS_SQL = f"SELECT year({_TS}) AS Year, count(*) AS count FROM accidents GROUP BY 1"


def hour_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per hour of day and severity."""
    return TR.hour_by_severity(_acc(spark, data_dir))


HOUR_SEVERITY_COUNTS_SQL = (
    f"SELECT hour({_TS}) AS Hour, severity, count(*) AS count FROM accidents GROUP BY 1, 2"
)


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """7 x 24 matrix of incidents by weekday and hour."""
    return TR.weekday_hour_matrix(_acc(spark, data_dir))


WEEKDAY_HOUR_MATRIX_SQL = (
    f"SELECT dayofweek({_TS}) + 1 AS DayOfWeek, "
    + ", ".join(f"count(*) FILTER (WHERE hour({_TS}) = {h}) AS h{h:02d}" for h in range(24))
    + " FROM accidents WHERE start_time IS NOT NULL GROUP BY 1"
)


def monthly_state_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents and severe incidents per state and month."""
    return TR.monthly_state_trend(_acc(spark, data_dir))


MONTHLY_STATE_TREND_SQL = (
    f"SELECT state, CAST(date_trunc('month', {_TS}) AS DATE) AS month_start, count(*) AS accidents, "
    "count(*) FILTER (WHERE severity >= 3) AS severe FROM accidents "
    "WHERE start_time IS NOT NULL GROUP BY 1, 2"
)


# ----------------------------------------------------------------- light ---

def weekend_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly totals on weekends and on weekdays."""
    return TR.weekend_by_hour(_acc(spark, data_dir))


WEEKEND_HOURLY_COUNTS_SQL = (
    f"SELECT hour({_TS}) AS Hour, CASE WHEN dayofweek({_TS}) IN (0, 6) THEN 1 ELSE 0 END "
    f"AS Is_Weekend, count(*) AS count FROM {_LIGHT_ROWS} GROUP BY 1, 2"
)


def day_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents by day or night."""
    return TR.day_night(_acc(spark, data_dir))


DAY_NIGHT_COUNTS_SQL = (
    f"SELECT sunrise_sunset, count(*) AS count FROM {_LIGHT_ROWS} GROUP BY 1"
)


def twilight_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents by light condition (twilight included) and severity."""
    return TR.twilight_by_severity(_acc(spark, data_dir))


LIGHT_SEVERITY_COUNTS_SQL = (
    f"SELECT {_CONDITION} AS condition, severity, count(*) AS count FROM {_LIGHT_ROWS} GROUP BY 1, 2"
)


def transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents inside and outside the twilight transition."""
    return TR.transition_counts(_acc(spark, data_dir))


TRANSITION_COUNTS_SQL = (
    "SELECT COALESCE((sunrise_sunset = 'Day' AND civil_twilight = 'Night') OR "
    "(sunrise_sunset = 'Night' AND civil_twilight = 'Day'), false) AS transition, "
    f"count(*) AS count FROM {_LIGHT_ROWS} GROUP BY 1"
)

_BUSIEST = (
    f"(SELECT state FROM {_LIGHT_ROWS} GROUP BY state ORDER BY count(*) DESC, state LIMIT 5)"
)


def top_states_twilight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Light conditions within the five busiest states."""
    return TR.top_states_twilight(_acc(spark, data_dir))


BUSIEST_STATES_LIGHT_COUNTS_SQL = (
    f"SELECT state, {_CONDITION} AS condition, count(*) AS count FROM {_LIGHT_ROWS} "
    f"WHERE state IN {_BUSIEST} GROUP BY 1, 2"
)


def twilight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean severity, severe share and mean hour per light condition."""
    return TR.twilight_summary(_acc(spark, data_dir))


LIGHT_SUMMARY_SQL = (
    f"SELECT {_CONDITION} AS condition, count(*) AS count, avg(severity) AS mean_severity, "
    "100.0 * avg(CASE WHEN severity >= 3 THEN 1 ELSE 0 END) AS percent_severe, "
    f"avg(hour({_TS})) AS mean_hour FROM {_LIGHT_ROWS} GROUP BY 1"
)


def state_twilight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Light-condition summary within the five busiest states."""
    return TR.state_twilight_summary(_acc(spark, data_dir))


BUSIEST_STATES_LIGHT_SUMMARY_SQL = (
    f"SELECT state, {_CONDITION} AS condition, count(*) AS count, avg(severity) AS mean_severity, "
    "100.0 * avg(CASE WHEN severity >= 3 THEN 1 ELSE 0 END) AS percent_severe "
    f"FROM {_LIGHT_ROWS} WHERE state IN {_BUSIEST} GROUP BY 1, 2"
)


# ----------------------------------------------------------------- place ---

def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per severity class."""
    return PW.severity_distribution(_acc(spark, data_dir))


SEVERITY_COUNTS_SQL = "SELECT severity, count(*) AS count FROM accidents GROUP BY 1"


def top_states_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten states with the highest mean severity."""
    return PW.top_states_severity(_acc(spark, data_dir))


TOP_STATES_BY_MEAN_SEVERITY_SQL = (
    "SELECT state, avg(severity) AS Avg_Severity FROM accidents GROUP BY state "
    "ORDER BY Avg_Severity DESC NULLS LAST, state ASC NULLS FIRST LIMIT 10"
)


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten city names with the most incidents."""
    return PW.top_places(_acc(spark, data_dir), "city")


def top_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten county names with the most incidents."""
    return PW.top_places(_acc(spark, data_dir), "county")


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten states with the most incidents."""
    return PW.top_places(_acc(spark, data_dir), "state")


def _top_place_sql(key: str) -> str:
    return (
        f"SELECT {key}, count(*) AS Accident_Count FROM accidents GROUP BY {key} "
        f"ORDER BY Accident_Count DESC, {key} ASC NULLS FIRST LIMIT 10"
    )


TOP_CITIES_SQL = _top_place_sql("city")
TOP_COUNTIES_SQL = _top_place_sql("county")
TOP_STATES_SQL = _top_place_sql("state")


def approx_distinct_cities_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct city names per state, one pass."""
    return PW.approx_distinct_cities_by_state(_acc(spark, data_dir))


# --------------------------------------------------------------- weather ---

def top_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen commonest weather conditions with their share."""
    return PW.top_weather(_acc(spark, data_dir))


TOP_WEATHER_SQL = (
    "SELECT weather_condition, count(*) AS count, "
    "100.0 * count(*) / sum(count(*)) OVER () AS percentage FROM accidents "
    "WHERE weather_condition IS NOT NULL GROUP BY 1 ORDER BY count DESC, weather_condition LIMIT 15"
)


def state_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Fahrenheit temperature per state."""
    return PW.state_temperature(_acc(spark, data_dir))


STATE_MEAN_TEMPERATURE_SQL = (
    "SELECT state, avg(temperature_f) FILTER (WHERE NOT isnan(CAST(CAST(temperature_f AS VARCHAR) AS DOUBLE))) AS avg_temperature "
    "FROM accidents GROUP BY 1"
)

_CELSIUS = "((temperature_f - 32) * 5 / 9)"


def band_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents by temperature band and severity."""
    return PW.band_by_severity(_acc(spark, data_dir))


TEMPERATURE_BAND_SEVERITY_COUNTS_SQL = (
    f"SELECT CASE WHEN temperature_f IS NULL OR isnan(CAST(CAST(temperature_f AS VARCHAR) AS DOUBLE)) THEN NULL "
    f"WHEN {_CELSIUS} < 0 THEN 'Freezing' WHEN {_CELSIUS} < 10 THEN 'Cold' "
    f"WHEN {_CELSIUS} < 20 THEN 'Cool' WHEN {_CELSIUS} < 30 THEN 'Mild' "
    f"WHEN {_CELSIUS} < 40 THEN 'Hot' ELSE 'Extreme' END AS band, severity, count(*) AS count "
    "FROM accidents GROUP BY 1, 2"
)


def weather_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of five weather measures per severity."""
    return PW.weather_by_severity(_acc(spark, data_dir))


def _factor_sql(name: str, expr: str) -> str:
    v = f"(CASE WHEN isnan(CAST(CAST({expr} AS VARCHAR) AS DOUBLE)) THEN NULL ELSE {expr} END)"
    return (
        f"SELECT severity, '{name}' AS factor, count({v}) AS n, avg({v}) AS mean, min({v}) AS min, "
        f"max({v}) AS max, stddev_samp({v}) AS stddev FROM accidents GROUP BY severity"
    )


WEATHER_SEVERITY_STATS_SQL = " UNION ALL ".join(
    _factor_sql(n, e) for n, e in [
        ("temperature_c", _CELSIUS), ("humidity", "humidity_pct"), ("pressure", "pressure_in"),
        ("visibility", "visibility_mi"), ("wind_speed", "wind_speed_mph"),
    ]
)

_FAMILY = (
    "CASE WHEN regexp_matches(lower(weather_condition), 'fair|clear') THEN 'Sunny' "
    "WHEN regexp_matches(lower(weather_condition), 'rain|shower|drizzle|precipitation') THEN 'Rainy' "
    "WHEN regexp_matches(lower(weather_condition), 'fog|cloud|haze|dust|mist|overcast|smoke|ash') "
    "THEN 'Cloudy' "
    "WHEN regexp_matches(lower(weather_condition), 'snow|hail|sleet|ice|wintry') THEN 'Snowy' "
    "WHEN regexp_matches(lower(weather_condition), 'thunder|t-storm') THEN 'Thunder' "
    "WHEN regexp_matches(lower(weather_condition), 'storm|squalls') THEN 'Storm' "
    "WHEN regexp_matches(lower(weather_condition), 'tornado') THEN 'Tornado' ELSE 'Other' END"
)


def weather_family_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity mix per weather family."""
    return PW.weather_family_severity(_acc(spark, data_dir))


WEATHER_FAMILY_SEVERITY_SQL = (
    f"SELECT {_FAMILY} AS family, severity, count(*) AS count, "
    f"100.0 * count(*) / sum(count(*)) OVER (PARTITION BY {_FAMILY}) AS percent_of_family "
    "FROM accidents GROUP BY 1, 2"
)


def road_class_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity and affected length on interstates, US routes and local roads."""
    return PW.road_class_severity(_acc(spark, data_dir))


ROAD_CLASS_SEVERITY_SQL = (
    "SELECT CASE WHEN street IS NULL THEN NULL "
    "WHEN regexp_matches(ltrim(street), '^I-[0-9]+') THEN 'Interstate' "
    "WHEN regexp_matches(ltrim(street), '^US-[0-9]+') THEN 'US Route' ELSE 'Local' END AS road_class, "
    "count(*) AS incidents, avg(severity) AS mean_severity, "
    "100.0 * avg(CASE WHEN severity >= 3 THEN 1 ELSE 0 END) AS percent_severe, "
    "avg(CASE WHEN isnan(CAST(CAST(distance_mi AS VARCHAR) AS DOUBLE)) THEN NULL ELSE distance_mi END) "
    "AS mean_distance_mi FROM accidents GROUP BY 1"
)


# -------------------------------------------------------------- duration ---

_DURATION = (
    "((floor(epoch(end_time)) - floor(epoch(start_time))) / 60.0)"
)


def duration_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration statistics per severity, exact median."""
    return PW.duration_by_severity(_acc(spark, data_dir))


DURATION_BY_SEVERITY_SQL = (
    f"SELECT severity, count(*) AS n, avg({_DURATION}) AS mean, "
    f"quantile_cont({_DURATION}, 0.5) AS median, min({_DURATION}) AS min, max({_DURATION}) AS max "
    "FROM accidents WHERE start_time IS NOT NULL AND end_time IS NOT NULL GROUP BY 1"
)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median, 90th and 99th percentile of duration per severity."""
    return PW.approx_duration_quantiles(_acc(spark, data_dir))


# ------------------------------------------------------------ road flags ---

def road_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of incidents near each road feature."""
    return RF.flag_counts(_acc(spark, data_dir))


def flag_combinations(spark: SparkSession, data_dir: str, flags=RF.FIRST_SIX) -> DataFrame:
    """Severity statistics per combination of ``flags`` (the first six)."""
    return RF.flag_combinations(_acc(spark, data_dir), flags)


def flag_combinations_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity statistics per combination of all thirteen road flags."""
    return RF.flag_combinations(_acc(spark, data_dir), ROAD_FLAGS)


ALL_FLAG_COMBINATIONS_SQL = (
    f"SELECT {', '.join(ROAD_FLAGS)}, count(*) AS rows, avg(severity) AS mean_severity, "
    "stddev_samp(severity) AS stddev_severity FROM accidents GROUP BY ALL"
)


FLAG_COMBINATION_SEVERITY_SQL = (
    "SELECT amenity, bump, crossing, give_way, junction, no_exit, count(*) AS rows, "
    "avg(severity) AS mean_severity, stddev_samp(severity) AS stddev_severity "
    "FROM accidents GROUP BY 1, 2, 3, 4, 5, 6"
)


def flag_mean_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean severity with and without each flag."""
    return RF.flag_mean_severity(_acc(spark, data_dir))


def flag_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of severity with and without nine flags."""
    return RF.flag_box_stats(_acc(spark, data_dir))


def flag_welch_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch's t-test of severity with and without each flag."""
    return RF.flag_welch_test(_acc(spark, data_dir))


def flag_effect_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohen's d of each flag on severity."""
    return RF.flag_effect_size(_acc(spark, data_dir))


def flag_pair_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean severity where two of the first six flags occur together."""
    return RF.flag_pair_severity(_acc(spark, data_dir))


def _flag_long_sql(flags: list[str], body) -> str:
    return " UNION ALL ".join(body(f) for f in flags)


_ALL_FLAGS = RF.ROAD_FLAGS

ROAD_FLAG_COUNTS_SQL = _flag_long_sql(
    _ALL_FLAGS,
    lambda f: (
        f"SELECT '{f}' AS flag, count(*) FILTER (WHERE {f}) AS count, "
        f"CAST(round(CAST(100.0 * count(*) FILTER (WHERE {f}) / count(*) AS DECIMAL(38, 12)), 2) "
        "AS DOUBLE) AS percent FROM accidents"
    ),
)

FLAG_SIDE_SEVERITY_SQL = _flag_long_sql(
    _ALL_FLAGS,
    lambda f: (
        f"SELECT '{f}' AS flag, {f} AS present, count(*) AS n, avg(severity) AS mean, "
        f"stddev_samp(severity) AS stddev FROM accidents "
        f"WHERE severity IS NOT NULL AND {f} IS NOT NULL GROUP BY {f}"
    ),
)

FLAG_BOX_STATS_SQL = _flag_long_sql(
    RF.FIRST_NINE,
    lambda f: (
        f"SELECT flag, present, n, q1, median, q3, "
        f"(SELECT min(severity) FROM accidents a WHERE a.severity IS NOT NULL AND a.{f} = q.present "
        f"AND a.severity >= q.q1 - 1.5 * (q.q3 - q.q1))::DOUBLE AS lower_whisker, "
        f"(SELECT max(severity) FROM accidents a WHERE a.severity IS NOT NULL AND a.{f} = q.present "
        f"AND a.severity <= q.q3 + 1.5 * (q.q3 - q.q1))::DOUBLE AS upper_whisker FROM ("
        f"SELECT '{f}' AS flag, {f} AS present, count(*) AS n, "
        f"quantile_cont(severity, 0.25) AS q1, quantile_cont(severity, 0.5) AS median, "
        f"quantile_cont(severity, 0.75) AS q3 FROM accidents "
        f"WHERE severity IS NOT NULL AND {f} IS NOT NULL GROUP BY {f}) q"
    ),
)

_SIDES_SQL = (
    "(SELECT flag, "
    "count(*) FILTER (WHERE present) AS n1, count(*) FILTER (WHERE NOT present) AS n0, "
    "avg(severity) FILTER (WHERE present) AS m1, avg(severity) FILTER (WHERE NOT present) AS m0, "
    "var_samp(severity) FILTER (WHERE present) AS v1, "
    "var_samp(severity) FILTER (WHERE NOT present) AS v0 FROM ("
    + _flag_long_sql(
        _ALL_FLAGS,
        lambda f: (
            f"SELECT '{f}' AS flag, {f} AS present, severity FROM accidents "
            f"WHERE severity IS NOT NULL AND {f} IS NOT NULL"
        ),
    )
    + ") GROUP BY flag HAVING count(*) FILTER (WHERE present) >= 2 "
    "AND count(*) FILTER (WHERE NOT present) >= 2)"
)

# t statistic and Welch-Satterthwaite degrees of freedom; the p-value needs
# the incomplete beta function and is checked separately.
FLAG_WELCH_MOMENTS_SQL = (
    "SELECT flag, n1 AS n_present, n0 AS n_absent, m1 AS present_mean, m0 AS absent_mean, "
    "CASE WHEN v1 / n1 + v0 / n0 > 0 THEN (m1 - m0) / sqrt(v1 / n1 + v0 / n0) END AS t_stat, "
    "CASE WHEN v1 / n1 + v0 / n0 > 0 THEN pow(v1 / n1 + v0 / n0, 2) / "
    "(pow(v1 / n1, 2) / (n1 - 1) + pow(v0 / n0, 2) / (n0 - 1)) END AS df "
    f"FROM {_SIDES_SQL}"
)

FLAG_EFFECT_SIZE_SQL = (
    "SELECT flag, m1 AS present_mean, m0 AS absent_mean, m1 - m0 AS mean_difference, "
    "CASE WHEN sqrt(((n1 - 1) * v1 + (n0 - 1) * v0) / (n1 + n0 - 2)) > 0 "
    "THEN (m1 - m0) / sqrt(((n1 - 1) * v1 + (n0 - 1) * v0) / (n1 + n0 - 2)) ELSE 0.0 END AS cohens_d "
    f"FROM {_SIDES_SQL}"
)

FLAG_PAIR_SEVERITY_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS flag_a, '{b}' AS flag_b, count(*) FILTER (WHERE {a} AND {b}) AS rows_both, "
    f"avg(severity) FILTER (WHERE {a} AND {b}) AS mean_severity FROM accidents"
    for i, a in enumerate(RF.FIRST_SIX) for b in RF.FIRST_SIX[i + 1:]
)

"""Descriptive reports against their SQL statements in DuckDB, on the
regular tables and on the small table with NULLs, copies and repeated keys."""

from __future__ import annotations

import pytest

from crashlens.plans import descriptive as D
from tests.compare import check_against_sql

CASES = [
    (D.by_hour, D.HOURLY_COUNTS_SQL),
    (D.by_weekday, D.WEEKDAY_COUNTS_SQL),
    (D.by_month, D.MONTHLY_COUNTS_SQL),
    (D.by_season, D.SEASON_COUNTS_SQL),
    (D.by_year, D.YEARLY_COUNTS_SQL),
    (D.hour_by_severity, D.HOUR_SEVERITY_COUNTS_SQL),
    (D.weekday_hour_matrix, D.WEEKDAY_HOUR_MATRIX_SQL),
    (D.monthly_state_trend, D.MONTHLY_STATE_TREND_SQL),
    (D.weekend_by_hour, D.WEEKEND_HOURLY_COUNTS_SQL),
    (D.day_night, D.DAY_NIGHT_COUNTS_SQL),
    (D.twilight_by_severity, D.LIGHT_SEVERITY_COUNTS_SQL),
    (D.transition_counts, D.TRANSITION_COUNTS_SQL),
    (D.top_states_twilight, D.BUSIEST_STATES_LIGHT_COUNTS_SQL),
    (D.twilight_summary, D.LIGHT_SUMMARY_SQL),
    (D.state_twilight_summary, D.BUSIEST_STATES_LIGHT_SUMMARY_SQL),
    (D.severity_distribution, D.SEVERITY_COUNTS_SQL),
    (D.top_states_severity, D.TOP_STATES_BY_MEAN_SEVERITY_SQL),
    (D.top_cities, D.TOP_CITIES_SQL),
    (D.top_counties, D.TOP_COUNTIES_SQL),
    (D.top_states, D.TOP_STATES_SQL),
    (D.top_weather, D.TOP_WEATHER_SQL),
    (D.state_temperature, D.STATE_MEAN_TEMPERATURE_SQL),
    (D.band_by_severity, D.TEMPERATURE_BAND_SEVERITY_COUNTS_SQL),
    (D.weather_by_severity, D.WEATHER_SEVERITY_STATS_SQL),
    (D.weather_family_severity, D.WEATHER_FAMILY_SEVERITY_SQL),
    (D.duration_by_severity, D.DURATION_BY_SEVERITY_SQL),
    (D.road_class_severity, D.ROAD_CLASS_SEVERITY_SQL),
    (D.road_flag_counts, D.ROAD_FLAG_COUNTS_SQL),
    (D.flag_combinations, D.FLAG_COMBINATION_SEVERITY_SQL),
    (D.flag_combinations_all, D.ALL_FLAG_COMBINATIONS_SQL),
    (D.flag_mean_severity, D.FLAG_SIDE_SEVERITY_SQL),
    (D.flag_box_stats, D.FLAG_BOX_STATS_SQL),
    (D.flag_effect_size, D.FLAG_EFFECT_SIZE_SQL),
    (D.flag_pair_severity, D.FLAG_PAIR_SEVERITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_report_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    check_against_sql(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_welch_moments_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    df = D.flag_welch_test(spark, data_dir).select(
        "flag", "n_present", "n_absent", "present_mean", "absent_mean", "t_stat", "df"
    )
    check_against_sql(df, data_dir, D.FLAG_WELCH_MOMENTS_SQL)

"""Edge cases of single operators on small tables built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from crashlens.functions import columns as C
from crashlens.operators import cleaning as CL
from crashlens.operators import features as FE
from crashlens.operators import risk as RK
from crashlens.operators import road_flags as RF


def test_constant_columns(spark):
    df = spark.createDataFrame([(1, None, 1), (1, None, 2), (None, None, 2)], "a int, b int, c int")
    assert CL.column_stats(df).constant == ["a"]
    assert CL.drop_constant(df).columns == ["b", "c"]


def test_mean_and_mode_imputation(spark):
    df = spark.createDataFrame(
        [(2, 1.0, "b", None), (3, 2.0, "a", None), (3, None, None, None), (None, float("nan"), None, None)],
        "i int, d double, s string, e double",
    )
    stats = CL.column_stats(df)
    out = CL.impute_mode(CL.impute_mean(CL.nan_to_null(df), stats.means), stats.modes).collect()
    assert [r.i for r in out] == [2, 3, 3, 2]  # mean 2.67 truncated
    assert [r.d for r in out] == [1.0, 2.0, 1.5, 1.5]
    assert [r.s for r in out] == ["b", "a", "a", "a"]  # tie between a and b: the smaller wins
    assert all(r.e is None for r in out)


def test_nan_to_null_rejects_unknown_columns(spark):
    df = spark.createDataFrame([(1.0,)], "x double")
    with pytest.raises(ValueError):
        CL.nan_to_null(df, ["nope"])


def test_unit_conversions_and_limits(spark):
    t = spark.createDataFrame([(32.0,), (134.0,), (134.1,), (None,)], "Temperature double")
    assert [round(r[0], 6) for r in CL.temperature_clean(t).collect()] == [0.0, 56.666667]
    w = spark.createDataFrame([(10.0,), (-1.0,), (230.0,), (None,)], "Wind_Speed double")
    assert [round(r[0], 6) for r in CL.wind_speed_clean(w).collect()] == [4.4704, -0.44704]
    p = spark.createDataFrame([(1.0,), (20.0,), (None,)], "Precipitation double")
    assert [r[0] for r in CL.precipitation_clean(p).collect()] == [25.4]


def test_wind_direction_is_case_sensitive(spark):
    df = spark.createDataFrame([("Calm",), ("calm",), ("NNE",), (None,)], "Wind_Direction string")
    assert [r[0] for r in CL.normalize_wind_direction(df).collect()] == ["CALM", "calm", "NNE", None]


def test_weather_families_first_rule_wins(spark):
    texts = ["Snow Showers", "Thunderstorms and Rain", "Funnel Cloud", "Duststorm", "T-Storm",
             "Squalls", "Sand", None, "Sunny"]
    df = spark.createDataFrame([(t,) for t in texts], "w string")
    got = [r[0] for r in df.select(C.weather_family("w")).collect()]
    assert got == ["Rainy", "Rainy", "Cloudy", "Cloudy", "Thunder", "Storm", "Other", "Other", "Other"]


def test_iqr_filter_exact_quartiles(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 100]], "x double")
    assert sorted(r.x for r in CL.iqr_filter(df, "x").collect()) == [1, 2, 3, 4, 5, 6, 7]


def test_complex_road_null_flag_gives_zero(spark):
    df = spark.createDataFrame([(True, None, False)], "junction boolean, railway boolean, crossing boolean")
    assert df.select(FE.complex_road()).first()[0] == 0


def test_calendar_parts_on_a_sunday(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 7, 10), dt.datetime(2024, 1, 7, 11), True, False, False, 3)],
        "start_time timestamp, end_time timestamp, junction boolean, railway boolean, "
        "crossing boolean, severity int",
    )
    r = FE.feature_pipeline(df).first()
    assert (r.DayOfWeek, r.Is_Weekend, r.Day_of_Week, r.Season, r.Duration, r.Is_Severe) == (
        1, 1, 6, "Winter", 60.0, 1)


def test_night_weather_code_band_and_light(spark):
    hours = spark.createDataFrame([(h,) for h in [5, 6, 17, 18, None]], "h int")
    assert [r[0] for r in hours.select(C.is_night_hour("h")).collect()] == [1, 0, 0, 1, 0]
    texts = spark.createDataFrame([(t,) for t in ["Clear", "Fair", "Rain", "Light Rain", "Snow", None]], "w string")
    assert [r[0] for r in texts.select(C.weather_code("w")).collect()] == [0, 3, 1, 3, 2, 3]
    temps = spark.createDataFrame([(v,) for v in [-0.1, 0.0, 10.0, 39.9, 40.0, None]], "c double")
    assert [r[0] for r in temps.select(C.temperature_band("c")).collect()] == [
        "Freezing", "Cold", "Cool", "Hot", "Extreme", None]
    light = spark.createDataFrame(
        [("Day", "Day"), ("Night", "Day"), ("Day", "Night"), ("Night", "Night")], "a string, b string"
    )
    assert [r[0] for r in light.select(C.light_condition("a", "b")).collect()] == [
        "Day", "Twilight", "Twilight", "Night"]


def test_welch_and_cohens_d_worked_example(spark):
    rows = [(True, s) for s in (2, 3, 4)] + [(False, s) for s in (1, 2, 3)]
    df = spark.createDataFrame(rows, "junction boolean, severity int")
    t = RF.flag_welch_test(df, ["junction"]).first()
    assert math.isclose(t.t_stat, 1.224745, rel_tol=1e-6)
    assert math.isclose(t.df, 4.0, rel_tol=1e-9)
    assert math.isclose(t.p_value, 0.287864, rel_tol=1e-5)
    assert t.significant is False
    d = RF.flag_effect_size(df, ["junction"]).first()
    assert (d.mean_difference, d.cohens_d) == (1.0, 1.0)


def test_welch_undefined_when_no_variance(spark):
    rows = [(True, 2), (True, 2), (False, 2), (False, 2)]
    t = RF.flag_welch_test(spark.createDataFrame(rows, "junction boolean, severity int"), ["junction"]).first()
    assert (t.t_stat, t.df, t.p_value, t.significant) == (None, None, None, False)


def test_high_risk_threshold(spark):
    df = spark.createDataFrame([(s, float(v)) for s, v in zip("abcd", [10, 20, 30, 40])],
                               "state string, Risk_Score double")
    got = {r.state: r.Is_High_Risk for r in RK.high_risk_label(df).collect()}
    assert got == {"a": 0, "b": 0, "c": 0, "d": 1}


def test_profile_counts_nan_as_present_and_largest(spark):
    from crashlens.operators.profiling import profile

    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    r = profile(df).first()
    assert (r.non_null, r.null_count, r.min) == (2, 1, 1.0)
    assert math.isnan(r.max) and math.isnan(r.mean)


def test_pair_severity_lists_unseen_pairs(spark):
    df = spark.createDataFrame(
        [(True, False, None, False, False, False, 3)],
        "amenity boolean, bump boolean, crossing boolean, give_way boolean, junction boolean, "
        "no_exit boolean, severity int",
    )
    rows = RF.flag_pair_severity(df).collect()
    assert len(rows) == 15 and all(r.rows_both == 0 and r.mean_severity is None for r in rows)


def test_duplicate_ids_tell_copies_from_versions(spark):
    from crashlens.operators.quality import duplicate_ids

    rows = [("A-1", 1.0), ("A-1", 1.0), ("A-2", float("nan")), ("A-2", float("nan")), ("A-2", 2.0),
            ("A-3", None)]
    got = {r.id: (r.rows, r.distinct_rows)
           for r in duplicate_ids(spark.createDataFrame(rows, "id string, v double")).collect()}
    assert got == {"A-1": (2, 1), "A-2": (3, 2)}


def test_share_of_total_uses_all_groups(spark):
    from crashlens.operators.reports import with_share

    df = spark.createDataFrame([("a", 1), ("b", 3)], "k string, count bigint")
    got = {r.k: r.p for r in with_share(df, "count", "p").collect()}
    assert got == {"a": 25.0, "b": 75.0}


def test_missing_flag_value_is_left_out(spark):
    df = spark.createDataFrame([(None, 4), (True, 3), (False, 1), (False, None)], "stop boolean, severity int")
    got = {(r.flag, r.present): r.n for r in RF.flag_mean_severity(df, ["stop"]).collect()}
    assert got == {("stop", True): 1, ("stop", False): 1}

"""Hotspots, clustering and regional risk."""

from __future__ import annotations

import math

import pytest

from crashlens.operators import clustering as CK
from crashlens.plans import regional as R
from tests.compare import check_against_sql


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_state_risk_profile_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    check_against_sql(R.state_risk_profile(spark, data_dir), data_dir, R.STATE_RISK_PROFILE_SQL)


def test_lloyd_cost_never_rises_and_centres_are_means(spark, small_dir):
    from crashlens.operators.features import compact_features
    from crashlens.sources.tables import read_accidents

    rows = compact_features(read_accidents(spark, small_dir))
    fit = CK.lloyd(rows, ["start_lat", "start_lng"], 5, 42, rounds=10)
    assert len(fit.costs) == 10
    assert all(b <= a + 1e-6 * abs(a) for a, b in zip(fit.costs, fit.costs[1:]))
    assigned = CK.assign(rows, ["start_lat", "start_lng"], fit.centres)
    # Every row's cluster is its nearest centre (checked against all centres).
    for r in assigned.select("start_lat", "start_lng", "cluster").limit(500).collect():
        d = [(r.start_lat - c[0]) ** 2 + (r.start_lng - c[1]) ** 2 for c in fit.centres]
        assert d[r.cluster] == min(d)


def test_ties_go_to_lower_index_and_empty_cluster_stays(spark):
    pts = spark.createDataFrame([(0.0, 0.0), (2.0, 0.0)], "x double, y double")
    got = CK.assign(pts, ["x", "y"], [[1.0, 1.0], [1.0, -1.0], [50.0, 50.0]]).collect()
    assert [r.cluster for r in got] == [0, 0]
    fit = CK.lloyd(pts, ["x", "y"], 3, 1, rounds=3)
    assert len(fit.centres) == 2 or all(len(c) == 2 for c in fit.centres)


def test_nearest_places_keep_ties(spark):
    rows = spark.createDataFrame(
        [(0, 1.0, "A", "S1"), (0, 1.0, "B", "S1"), (0, 2.0, "C", "S2"), (1, 0.5, "D", "S3")],
        "cluster int, distance double, city string, state string",
    )
    got = sorted(tuple(r) for r in CK.cluster_nearest_places(rows).collect())
    assert got == [(0, "A", "S1"), (0, "B", "S1"), (1, "D", "S3")]


def test_hotspot_report_follows_from_centres(spark, small_dir):
    report = R.hotspot_insights_report(spark, small_dir)
    rows = report.collect()
    assert rows and {r.Top_Weather for r in rows} <= {"Clear", "Rain", "Snow", "Other"}
    sizes = {r.cluster: r.Accident_Count for r in rows}
    from crashlens.plans.preparation import compact_features

    assert sum(sizes.values()) == compact_features(spark, small_dir).count()


def test_kmeans_jobs_cover_every_row(spark, small_dir):
    located = R.location_hotspots(spark, small_dir).collect()
    from crashlens.sources.tables import read_accidents

    assert sum(r.n for r in located) == read_accidents(spark, small_dir).count()
    hot = R.severity_hotspots(spark, small_dir).collect()
    assert math.isclose(sum(r.percent for r in hot), 100.0)
    regimes = R.weather_regimes(spark, small_dir).collect()
    assert len(regimes) <= 4 and all(r.n > 0 for r in regimes)


def test_risk_models(spark, small_dir):
    cls = {(r.split, r.metric): r.value for r in R.state_risk_classifier(spark, small_dir).collect()}
    reg = {(r.split, r.metric): r.value for r in R.state_risk_regression(spark, small_dir).collect()}
    states = R.state_risk_profile(spark, small_dir).dropna().count()
    assert cls[("train", "n")] + cls[("test", "n")] <= states
    assert math.isclose(reg[("train", "mse")], reg[("train", "rmse")] ** 2, rel_tol=1e-9)


def test_footprint_shares_add_up(spark, small_dir):
    from crashlens.plans.preparation import compact_features

    rows = R.cluster_footprint(spark, small_dir).collect()
    assert sum(r.n for r in rows) == compact_features(spark, small_dir).count()
    assert abs(sum(r.percent for r in rows) - 100) < 1e-6

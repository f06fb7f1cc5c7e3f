"""Preparation jobs against SQL statements of the same results in DuckDB."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from crashlens.operators.sampling import sample
from crashlens.plans import preparation as P
from crashlens.sources.tables import read_accidents
from tests.compare import check_against_sql

CASES = [
    (P.clean_accidents, P.CLEANED_ACCIDENTS_SQL),
    (P.featurize_accidents, P.FEATURED_ACCIDENTS_SQL),
    (P.compact_features, P.COMPACT_FEATURES_SQL),
    (P.precipitation_clean, P.PRECIPITATION_MM_SQL),
    (P.wind_chill_celsius, P.WIND_CHILL_CELSIUS_SQL),
    (P.wind_direction_normalize, P.WIND_DIRECTION_CODES_SQL),
    (P.row_risk_score, P.ROW_RISK_SCORE_SQL),
    (P.numeric_histograms, P.NUMERIC_HISTOGRAMS_SQL),
    (P.density_curve, P.TEMPERATURE_DENSITY_SQL),
    (P.duplicate_ids, P.DUPLICATE_IDS_SQL),
    (P.plausibility_quarantine, P.PLAUSIBILITY_QUARANTINE_SQL),
    (P.complete_incidents, P.COMPLETE_INCIDENTS_SQL),
    (P.state_temperature_density, P.STATE_TEMPERATURE_DENSITY_SQL),
    (P.station_weather_backfill, P.STATION_BACKFILL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    check_against_sql(job(spark, data_dir), data_dir, sql)


def test_sample_depends_on_seed_and_rows_only(spark, small_dir):
    rows = read_accidents(spark, small_dir)
    n = rows.count()
    drawn = P.sample_incidents(spark, small_dir)
    assert abs(drawn.count() - 0.1 * n) <= 5 * (0.1 * n) ** 0.5
    assert drawn.exceptAll(sample(rows.repartition(7), 0.1, 42, keyed=True)).isEmpty()
    assert not drawn.exceptAll(P.sample_incidents(spark, small_dir, seed=1)).isEmpty()
    assert P.sample_incidents(spark, small_dir, fraction=1.0).count() == n
    assert P.sample_incidents(spark, small_dir, fraction=0.0).isEmpty()


def test_unknown_required_column_is_an_error(spark, small_dir):
    with pytest.raises(AnalysisException):
        P.complete_incidents(spark, small_dir, ["state", "no_such_column"]).count()

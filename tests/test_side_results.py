"""Tables that jobs store beside their result, column profiles, and estimates
against exact answers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from crashlens.plans import descriptive as D
from crashlens.plans import preparation as P
from tests.compare import assert_same_rows, duck


def _values(rows, value):
    """The values, after checking that the largest come first."""
    values = [r[value] for r in rows.collect()]
    assert [abs(v) for v in values] == sorted(map(abs, values), reverse=True)
    return values


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_profiles_count_each_column_before_and_after(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = P.profile_before_after(spark, data_dir).collect()
    for stage, sql in (("raw", "SELECT * FROM accidents"), ("featured", P.FEATURED_ACCIDENTS_SQL)):
        exact, names = duck(data_dir, sql)
        want = [(c, i + 1, sum(r[i] is not None for r in exact), sum(r[i] is None for r in exact)) for i, c in enumerate(names)]
        assert_same_rows([(r.column_name, r.position, r.non_null, r.null_count) for r in rows if r.stage == stage], want)
    values = [float(r[0]) for r in duck(data_dir, "SELECT severity FROM accidents WHERE severity IS NOT NULL")[0]]
    (own,) = [r for r in rows if (r.stage, r.column_name) == ("raw", "severity")]
    assert np.allclose([own["mean"], own.stddev, own["min"], own["max"]],
                       [np.mean(values), np.std(values, ddof=1), min(values), max(values)])


def _within_rank(values: list, found: float, share: float) -> bool:
    """Whether a value's rank is within a hundredth of all from the share's."""
    low, high = np.searchsorted(values, found, "left"), np.searchsorted(values, found, "right")
    return low < high and low <= (share + 0.01) * len(values) + 1 and high >= (share - 0.01) * len(values) - 1


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_estimates_keep_their_allowed_errors(spark, request, which):
    data_dir = request.getfixturevalue(which)
    cities = dict(duck(data_dir, "SELECT state, count(DISTINCT city) FROM accidents GROUP BY 1")[0])
    got = {r.state: r.approx_cities for r in D.approx_distinct_cities_by_state(spark, data_dir).collect()}
    assert got.keys() == cities.keys() and all(abs(got[s] - n) <= 0.05 * n for s, n in cities.items())

    minutes = dict(duck(data_dir, "SELECT severity, list_sort(list((epoch_us(end_time) - epoch_us(start_time)) // 1000000 / 60)) "
                                  "FROM accidents WHERE start_time IS NOT NULL AND end_time IS NOT NULL GROUP BY 1")[0])
    rows = D.approx_duration_quantiles(spark, data_dir).collect()
    assert {r.severity: r.n for r in rows} == {s: len(v) for s, v in minutes.items()}
    for r in rows:
        for found, share in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert _within_rank(np.round(minutes[r.severity], 9), round(found, 9), share)


def test_rows_kept_by_estimated_fences(spark, small_dir):
    values = np.sort([r[0] for r in duck(small_dir, "SELECT distance_mi FROM accidents WHERE distance_mi IS NOT NULL "
                                         "AND NOT isnan(distance_mi)")[0]])
    n = len(values)
    at = lambda share: values[min(max(round(share * n), 0), n - 1)]
    narrow = at(0.74) - at(0.26), at(0.26), at(0.74)
    wide = at(0.76) - at(0.24), at(0.24), at(0.76)
    kept = [r.distance_mi for r in P.approx_distance_iqr_filter(spark, small_dir).collect()]
    fewest = ((values >= narrow[1] - 1.5 * narrow[0]) & (values <= narrow[2] + 1.5 * narrow[0])).sum()
    most = ((values >= wide[1] - 1.5 * wide[0]) & (values <= wide[2] + 1.5 * wide[0])).sum()
    assert fewest <= len(kept) <= most

"""Splits that survive a last-bit change, casts of text tables, exact
quantiles, binned densities and approximate reports against exact answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.operators import cleaning as CL
from crashlens.operators import profiling as PR
from crashlens.plans import descriptive, preparation
from crashlens.schema import INCIDENT_SCHEMA
from crashlens.sources.tables import read_accidents


def test_text_tables_clean_like_typed_ones(spark, odd_dir, monkeypatch):
    typed = read_accidents(spark, odd_dir)
    text = typed.select(*[F.coalesce(F.col(c).cast("string"), F.lit("N/A")).alias(c) for c in typed.columns])
    texts = [f.name for f in INCIDENT_SCHEMA.fields if f.dataType.simpleString() == "string"]
    text = text.withColumns({c: F.nullif(F.col(c), F.lit("N/A")) for c in texts})
    rows = lambda df: Counter(str(tuple(r)) for r in df.collect())
    assert rows(CL.cast_types(text, INCIDENT_SCHEMA)) == rows(typed.select(*text.columns))
    counts = {r.column_name: (r["values"], r.unreadable) for r in CL.unreadable_values(text, INCIDENT_SCHEMA).collect()}
    n, known = typed.count(), typed.agg(*[F.count(F.col(c)).alias(c) for c in typed.columns]).first()
    assert counts == {c: (known[c], 0) if c in texts else (n, n - known[c]) for c in typed.columns}
    paths, write = [], preparation.write_table
    monkeypatch.setattr(preparation, "write_table", lambda df, path: paths.append(path) or write(df, path))
    assert preparation.clean_text_incidents(text).count() == CL.clean_pipeline(typed).count()
    assert spark.read.parquet(next(p for p in paths if p.endswith("unreadable"))).count() == len(typed.columns)


def test_exact_quantiles_are_values_at_their_ranks(spark):
    rng = np.random.default_rng(0)
    for values in (rng.lognormal(0, 4, 3001), rng.integers(0, 4, 500) * 1.0, np.array([7.0]), np.array([-1e300, 0, 1e-300, 1e300])):
        df = spark.createDataFrame([(float(v),) for v in values] + [(None,), (float("nan"),)], "x double")
        ordered, shares = np.sort(values), (0.001, 0.25, 0.5, 0.75, 1.0)
        assert CL.exact_quantiles(df, "x", shares, bins=16) == [ordered[math.ceil(s * len(values)) - 1] for s in shares]
    assert CL.exact_quantiles(df.limit(0), "x", (0.5,)) == []


def test_density_stays_within_its_error_bound(spark, monkeypatch):
    values = np.random.default_rng(1).normal(50, 9, 4000)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    h = values.std(ddof=1) * len(values) ** -0.2
    for bins in (1000, 5):
        monkeypatch.setattr(PR, "BINS", bins)
        for r in PR.density_curve(df, "x", points=40).collect():
            exact = np.exp(-0.5 * ((r.x - values) / h) ** 2).sum() / (len(values) * h * math.sqrt(2 * math.pi))
            assert abs(r.density - exact) <= bins ** -3 / (3 * h) + 1e-12


def test_approximate_reports_are_near_the_exact_ones(spark, tiny_dir):
    rows = read_accidents(spark, tiny_dir).select("state", "city", "severity", "distance_mi").collect()
    cities = defaultdict(set)
    for r in rows:
        cities[r.state] |= {r.city} - {None}
    for state, count in map(tuple, descriptive.approx_distinct_cities_by_state(spark, tiny_dir).collect()):
        assert count == pytest.approx(len(cities[state]), rel=0.15, abs=1)
    near = preparation.approx_distance_iqr_filter(spark, tiny_dir).count()
    exact = CL.iqr_filter(read_accidents(spark, tiny_dir), "distance_mi").count()
    assert near == pytest.approx(exact, rel=0.01)

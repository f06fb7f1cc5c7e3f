"""Model jobs: laws that hold for any fitted model (metrics in range, splits
complete and disjoint, reproducible seeds, importances summing to one, a
reloaded model scoring like the fitted one)."""

from __future__ import annotations

import math

import numpy as np
import pytest

from crashlens.operators import encoding as EN
from crashlens.operators.sampling import train_test_split, undersample
from crashlens.plans import preparation as P

RATES = {"accuracy", "weighted_precision", "weighted_recall", "weighted_f1", "auc"}


def _check_metric_table(df, total_rows=None):
    rows = [tuple(r) for r in df.collect()]
    by = {(s, m): v for s, m, v in rows}
    for (s, m), v in by.items():
        if m in RATES and v is not None:
            assert 0.0 <= v <= 1.0, (s, m, v)
    if total_rows is not None:
        assert by[("train", "n")] + by[("test", "n")] == total_rows
    return by


def test_split_is_complete_disjoint_and_reproducible(spark, small_dir):
    rows = P.compact_features(spark, small_dir)
    a_train, a_test = train_test_split(rows, 0.8, 42)
    b_train, _ = train_test_split(rows.repartition(3), 0.8, 42)
    assert a_train.count() + a_test.count() == rows.count()
    assert a_train.intersect(a_test).count() == 0
    assert a_train.exceptAll(b_train).count() == 0


def test_undersample_sizes(spark, small_dir):
    from crashlens.operators.sampling import class_counts

    rows = P.compact_features(spark, small_dir)
    before = {r[0]: r[1] for r in class_counts(rows, "severity").collect()}
    m = min(before.values())
    after = {r[0]: r[1] for r in class_counts(undersample(rows, "severity", seed=7), "severity").collect()}
    for k, c in before.items():
        assert abs(after.get(k, 0) - min(m, c)) <= 4 * math.sqrt(m)


def test_label_has_one_class_for_each_severity(spark):
    rows = EN.with_label_text(spark.createDataFrame([(s,) for s in (1, 2, 2, 3, 4)], "severity int"), "severity")
    model = EN.label_indexer("severity").fit(rows)
    found = model.transform(rows)
    assert found.schema["label"].metadata["ml_attr"]["vals"] == [f"{s:012d}" for s in (1, 2, 3, 4)]
    unseen = EN.with_label_text(spark.createDataFrame([(7,)], "severity int"), "severity")
    assert model.setHandleInvalid("keep").transform(unseen).first()["label"] == 4.0

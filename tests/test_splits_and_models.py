"""Splits, linear fits and neighbours against plain computations; models by held-out accuracy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurelab.operators import sampling
from featurelab.plans import evaluation, regression
from featurelab.sources.tables import load_table


def test_folds_are_balanced_in_every_class(spark):
    rows = spark.range(997).select("id", F.when(F.col("id") % 7 == 0, "a").when(F.col("id") % 7 < 4, "b").alias("kind"))
    folded = sampling.balanced_folds(rows, "id", 5, stratify="kind")
    assert folded.count() == 997 and folded.columns == ["id", "kind", "fold"]
    sizes = {}
    for r in folded.groupBy("kind", "fold").count().collect():
        sizes.setdefault(r.kind, []).append(r["count"])
    assert set(sizes) == {"a", "b", None}
    assert all(len(s) == 5 and max(s) - min(s) <= 1 for s in sizes.values())


def test_a_group_stays_in_one_fold(spark):
    rows = spark.range(600).select("id", (F.col("id") % 60).alias("sample"))
    folded = sampling.balanced_folds(rows, "id", 5, group="sample")
    assert folded.groupBy("sample").agg(F.count_distinct("fold").alias("n")).where("n > 1").isEmpty()
    assert sorted(r["count"] for r in folded.groupBy("fold").count().collect()) == [120] * 5


def test_hold_out_share_and_repeatability(spark, mid_dir):
    first, again = ({r[0]: r[1] for r in evaluation.train_test_split(spark, mid_dir).select("sk_id_curr", "is_test").collect()}
                    for _ in range(2))
    assert first == again
    assert 0.25 < np.mean(list(first.values())) < 0.35


def test_ridge_solves_the_penalised_least_squares(spark, small_dir):
    cols = [*regression.RIDGE_FEATURES, regression.RIDGE_LABEL]
    data = np.array(load_table(spark, small_dir, "application_train").select(*cols).dropna().collect(), dtype=float)
    x, y = data[:, :-1], data[:, -1]
    xc, yc = x - x.mean(axis=0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + np.eye(x.shape[1]), xc.T @ yc)
    got = [r.coefficient for r in regression.ridge_regression(spark, small_dir).collect()]
    assert np.allclose(got, [y.mean() - w @ x.mean(axis=0), *w], rtol=1e-6)


def test_learning_curve_has_every_share(spark, small_dir):
    rows = regression.learning_curve(spark, small_dir).orderBy("fraction").collect()
    assert [round(r.fraction, 6) for r in rows] == [round(j / 10, 6) for j in range(1, 11)]
    sizes = [r.train_rows for r in rows]
    assert sizes[0] > 0 and all(abs(s - sizes[-1] * r.fraction) <= 10 for s, r in zip(sizes, rows, strict=True))
    assert all(np.isfinite([r.train_score, r.validation_score]).all() for r in rows)

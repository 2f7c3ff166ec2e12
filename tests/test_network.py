"""Networks over folds: what they learn, which rows they may learn from, and rows spread over several tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from featurelab.operators import network


def _rows(spark, n: int):
    """Nine random values; the label tells which third of them has the highest sum."""
    values = np.random.default_rng(3).random((n, 9))
    labels = values.reshape(n, 3, 3).sum(axis=2).argmax(axis=1)
    rows = [(k, v.tolist(), int(label), k % 2) for k, (v, label) in enumerate(zip(values, labels, strict=True))]
    return network.with_packed(spark.createDataFrame(rows, "id long, cells array<double>, label int, fold int"))


def _right(rows, model) -> float:
    return network.read_classes(rows, model).agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]


def test_averaged_weights_learn_from_all_tasks(spark, monkeypatch):
    monkeypatch.setattr(network, "ROWS_PER_TASK", 500)
    rows = _rows(spark, 2_000)
    models = network.fit_folds(rows, 3, 9, 3, hidden=16, rounds=20, rate=0.02)
    assert [_right(rows.where(F.col("fold") == k), models[k]) > 0.9 for k in range(2)] == [True, True]
    assert _right(rows, models[2]) > 0.9


def test_a_model_never_sees_the_labels_of_its_fold(spark):
    rows = _rows(spark, 600)
    other = rows.withColumn("label", F.when(F.col("fold") == 0, 0).otherwise(F.col("label")))
    first, second = (network.fit_folds(r.coalesce(1), 2, 9, 3, hidden=8, rounds=3) for r in (rows, other))
    assert np.allclose(first[0].weights, second[0].weights)
    assert not np.allclose(first[1].weights, second[1].weights)


def test_equal_scores_give_the_smallest_class(spark):
    model = network.Network(np.zeros(9 * 4 + 4 + 4 * 3 + 3, np.float32), 9, 3)
    read = network.read_classes(_rows(spark, 5), model).collect()
    assert {(r.predicted, round(r.score, 6)) for r in read} == {(0, 0.333333)}
    assert len(network.fit_folds(_rows(spark, 5).where("id < 0"), 2, 9, 3)) == 2

"""Small exact cases for nulls, ties and boundaries, with hand-worked answers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurelab.functions.columns import pearson
from featurelab.operators import linear
from featurelab.operators import transforms as T
from featurelab.operators.correlation import correlation_pairs
from featurelab.operators.pixels import find_peaks

PARENTS = [(1,), (2,), (3,)]
# made-up child rows: (id, parent, amount, kind), one without a parent
CHILDREN = [(10, 1, 100.0, "a"), (11, 1, None, "b"), (12, 1, 300.0, None), (13, 2, None, "a"), (14, None, 50.0, "a")]


@pytest.fixture()
def family(spark):
    parents = spark.createDataFrame(PARENTS, "parent long")
    children = spark.createDataFrame(CHILDREN, "id long, parent long, amount double, kind string")
    return parents, children


def test_correlation_matrix_equals_pairwise_aggregates(spark):
    rng = np.random.default_rng(3)
    # made-up columns with nulls and one constant column
    data = rng.normal(size=(200, 6))
    data[::7, 1] = np.nan
    data[:, 5] = 2.0
    rows = [tuple(None if np.isnan(v) else float(v) for v in r) for r in data]
    df = spark.createDataFrame(rows, ", ".join(f"c{i} double" for i in range(6)))
    cols = [f"c{i}" for i in range(6)]
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    small = df.agg(*[pearson(a, b).alias(f"{a}_{b}") for a, b in pairs]).first()
    small = {(a, b): small[f"{a}_{b}"] for a, b in pairs}
    wide = {(r.col_a, r.col_b): r.r for r in correlation_pairs(df, cols).collect()}
    assert set(wide) == set(pairs)
    for k, v in small.items():
        if v is None:
            assert wide[k] is None, k
        else:
            assert math.isclose(v, wide[k], rel_tol=1e-9, abs_tol=1e-12), k


def test_quantile_bins_are_right_closed(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 12)], "v double")
    name, expr = T.fit_quantile_bins(df, "v", 10)
    got = {r.v: r[name] for r in df.selectExpr("v", f"{expr} AS `{name}`").collect()}
    assert got[1.0] == 0 and got[2.0] == 0 and got[3.0] == 1 and got[11.0] == 9


def test_repeated_edges_fail(spark):
    df = spark.createDataFrame([(1.0,)] * 20 + [(2.0,)], "v double")
    with pytest.raises(ValueError):
        T.fit_quantile_bins(df, "v", 10)


def test_simple_imputer_statistics(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 1.0, 4.0, 4.0, 5.0, 9.0, None]], "v double")
    probe = spark.createDataFrame([(None,)], "v double")
    for how, want in [("mean", 4.0), ("median", 4.0), ("most_frequent", 1.0)]:
        steps = T.fit_simple_imputer(df, {"v": how})
        assert T.Recipe(steps=steps).transform(probe).first().v == want


def test_minmax_and_standard_scaling(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4)], "v double")
    probe = spark.createDataFrame([(7.0,)], "v double")
    assert T.Recipe(steps=T.fit_minmax(df, ["v"])).transform(probe).first().v == 2.0
    got = [r.v for r in T.Recipe(steps=T.fit_standard(df, ["v"])).transform(df).orderBy("v").collect()]
    assert np.allclose(got, [-1.341641, -0.447214, 0.447214, 1.341641], atol=1e-6)


def test_recipe_survives_save_and_load(spark, tmp_path):
    from pyspark.ml import PipelineModel

    df = spark.createDataFrame([(1.0, "a"), (2.0, "b"), (None, "a")], "v double, k string")
    recipe = T.Recipe(steps=[T.log1p_step("v"), T.fit_target_encoding(df.withColumn("t", F.lit(1.0)), "k", "t")])
    PipelineModel(stages=[recipe]).write().overwrite().save(str(tmp_path / "r"))
    again = PipelineModel.load(str(tmp_path / "r"))
    assert again.transform(df).collect() == recipe.transform(df).collect()


def test_gradient_rules_on_known_surface():
    # rows (2, 0) and (0, sqrt 2), target 0, mean squared error, start (5, 5)
    x = np.array([[2.0, 0.0], [0.0, math.sqrt(2)]])
    hist = linear.gradient_histories(x.T @ x, np.zeros(2), 0.0, 2.0, lr=0.01, steps=2, start=(5.0, 5.0))
    at = {(r[0], r[1]): (r[3], r[4]) for r in hist}
    assert np.allclose(at[("plain", 2)], (4.608, 4.802))
    assert np.allclose(at[("momentum", 2)], (4.428, 4.712))
    assert np.allclose(at[("nesterov", 2)], (4.4352, 4.7138))
    assert np.allclose(at[("adagrad", 1)], (4.99, 4.99))
    assert np.allclose(at[("adam", 1)], (4.99, 4.99))


def test_find_peaks_plateau_distance_and_prominence():
    series = [0, 1, 1, 1, 0, 0, 0.5, 0, 0, 0, 0, 0, 0, 0.9, 0]
    got = [(p, round(h, 2), round(r, 2)) for p, h, r in find_peaks(np.array(series), distance=10, prominence=0.4)]
    # the plateau 1..3 is shown at its middle (2); 0.5 at 6 is closer than 10 to it and lower
    assert got == [(2, 1.0, 1.0), (13, 0.9, 0.9)]


def test_global_rank_is_gapless_over_many_ranges(spark):
    from featurelab.operators.profile import global_rank

    values = spark.range(50_000).select(F.xxhash64("id").alias("v"))
    ranked = global_rank(values, ["v"], partitions=16).orderBy("v").select("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 50_001))

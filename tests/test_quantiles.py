"""Exact quantiles equal numpy's over groups of every size, and the built-in percentile."""

from __future__ import annotations

import math
import random

import numpy as np

from featurelab.operators import transforms as T
from featurelab.operators.quantiles import column_quantiles, exact_quantiles, group_medians

PROBS = [0.0, 0.125, 0.5, 0.9, 1.0]


def _rows():
    """One hot group, single rows, repeated values, a null group, nulls among and instead of values."""
    draw = random.Random(5)
    rows = [("hot", draw.gauss(0, 100), draw.randrange(4)) for _ in range(3000)]
    rows += [("one", 4.5, None), ("two", 1.0, 1), ("two", 2.0, 2), (None, -3.0, 7), (None, None, 9), ("none", None, None)]
    return rows + [("same", 2.5, 3)] * 40


def test_quantiles_of_every_group_and_column(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, x double, k int").repartition(7)
    got = {(r["g"], r["column"]): (r["n"], r["q"]) for r in exact_quantiles(df, ["g"], ["x", "k"], PROBS).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        for place, column in ((1, "x"), (2, "k")):
            values = [r[place] for r in rows if r[0] == g and r[place] is not None]
            if values:
                want[g, column] = (len(values), np.quantile(values, PROBS).tolist())
    assert got.keys() == want.keys()
    for key, (n, q) in want.items():
        assert got[key][0] == n
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(got[key][1], q, strict=True)), key


def test_whole_columns_and_medians(spark):
    df = spark.createDataFrame(_rows(), "g string, x double, k int").withColumn("empty", df_null())
    many = [j / 999 for j in range(1000)]
    got = column_quantiles(df, ["x", "empty"], many)
    assert list(got) == ["x"]
    assert np.allclose(got["x"], np.quantile([r[1] for r in _rows() if r[1] is not None], many))
    assert {tuple(r) for r in group_medians(df.where("g <> 'hot'"), ["g"], "k", "m").collect()} == {("two", 1.5), ("same", 3.0)}
    assert exact_quantiles(df.limit(0), ["g"], ["x"], PROBS).count() == 0


def df_null():
    from pyspark.sql import functions as F

    return F.lit(None).cast("double")


def test_encodings_of_more_levels_than_fit_into_an_expression(spark):
    """Levels beyond the inline limit are kept as a table and joined, also after the recipe was saved."""
    levels = 120_001
    train = spark.range(levels * 2).selectExpr(f"concat('L', id % {levels}) AS level", "CAST(id AS DOUBLE) AS y")
    probe = spark.createDataFrame([("L0", None), ("L120000", 1.0), ("new", None), (None, None)], "level string, y double")
    recipe = T.Recipe(steps=[T.fit_target_encoding(train, "level", "y"), T.fit_group_median(train, "y", "level")])
    path = f"{spark.conf.get('spark.checkpoint.dir')}/recipe-of-levels"
    recipe.write().overwrite().save(path)
    for fitted in (recipe, T.Recipe.load(path)):
        got = {r["level"]: (r["enclevel"], r["y"]) for r in fitted.transform(probe).collect()}
        assert got["L0"] == (levels / 2, levels / 2)
        assert got["L120000"] == (120_000 + levels / 2, 1.0)
        assert got["new"] == (None, (2 * levels - 1) / 2)
        assert got[None] == (None, (2 * levels - 1) / 2)

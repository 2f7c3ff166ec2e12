"""Approximate reports, dataset typing, storage types and fold predictions against plain pandas and numpy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from featurelab.plans import explorer, features, regression


def test_approximate_applicants_per_credit_type(spark, mid_dir):
    bureau = pd.read_parquet(f"{mid_dir}/bureau.parquet")
    exact = bureau.groupby("credit_type", dropna=False)["sk_id_curr"].nunique()
    got = {r["credit_type"]: r["approx_applicants"] for r in explorer.approx_category_cardinality(spark, mid_dir).collect()}
    assert len(got) == len(exact)
    for kind, n in exact.items():
        assert got[None if pd.isna(kind) else kind] == pytest.approx(n, rel=0 if n <= 100 else 0.05)


def test_approximate_deciles_bracket_their_shares(spark, mid_dir):
    amounts = pd.read_parquet(f"{mid_dir}/application_train.parquet")["amt_credit"].dropna().to_numpy()
    rows = features.approx_quantile_edges(spark, mid_dir).orderBy("i").collect()
    assert [r["i"] for r in rows] == list(range(11))
    for r in rows:
        assert r["edge"] in amounts
        assert (amounts < r["edge"]).mean() - 0.001 <= r["p"] <= (amounts <= r["edge"]).mean() + 0.001


def test_dataset_columns_are_typed_by_their_values(spark, small_dir):
    train = pd.read_parquet(f"{small_dir}/application_train.parquet")
    got = {r["name"]: r for r in explorer.explorer_dataset_load(spark, small_dir).collect()}
    assert list(train.columns) == [c for c in train.columns if c in got] and len(got) == train.shape[1]
    for name, values in train.items():
        text = not pd.api.types.is_numeric_dtype(values) or pd.api.types.is_bool_dtype(values)
        kind = "cat" if text else "pnum" if values.nunique() <= 10 else "num"
        role = {"sk_id_curr": "id", "target": "target"}.get(name, "feature")
        assert (got[name]["feature_type"], got[name]["role"], got[name]["task"]) == (kind, role, "classification")


def test_predictions_come_from_the_other_folds(spark, small_dir):
    names = list(regression.RIDGE_FEATURES)
    train = pd.read_parquet(f"{small_dir}/application_train.parquet").dropna(subset=[*names, "amt_annuity"])
    got = regression.cross_val_predict(spark, small_dir).toPandas().merge(train, on="sk_id_curr")
    assert len(got) == len(train) and set(got["fold"]) == set(range(5))
    for fold, held_out in got.groupby("fold"):
        others = got[got["fold"] != fold]
        x, y = others[names].to_numpy(float), others["amt_annuity"].to_numpy(float)
        centred = x - x.mean(axis=0)
        w = np.linalg.solve(centred.T @ centred + np.eye(len(names)), centred.T @ (y - y.mean()))
        expected = y.mean() + (held_out[names].to_numpy(float) - x.mean(axis=0)) @ w
        np.testing.assert_allclose(held_out["prediction"], expected, rtol=1e-6)

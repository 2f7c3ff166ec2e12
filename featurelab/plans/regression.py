"""Ridge regression of the annuity with cross-validation, curves, and gradient-rule histories.

All folds, penalties and training sizes share one grouped moment aggregate; each job then
scores its models in one more pass over the rows.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.operators import linear, sampling
from featurelab.sources.tables import load_table

RIDGE_FEATURES = ("amt_credit", "amt_goods_price", "days_birth")
RIDGE_LABEL = "amt_annuity"
FOLDS = 5


def _ridge_rows(spark, data_dir):
    train = load_table(spark, data_dir, "application_train")
    return linear.complete_rows(train.select("sk_id_curr", RIDGE_LABEL, *RIDGE_FEATURES), RIDGE_FEATURES, RIDGE_LABEL)


def _folded(spark, data_dir):
    rows = _ridge_rows(spark, data_dir)
    return sampling.balanced_folds(rows, "sk_id_curr", FOLDS).cache()


def ridge_regression(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Intercept and weights of annuity ~ credit + goods price + age, penalty ``alpha``."""
    model = linear.fit_ridge(_ridge_rows(spark, data_dir), RIDGE_FEATURES, RIDGE_LABEL, alpha)
    return spark.createDataFrame(model.terms(), "term string, coefficient double")


def _fold_models(df, alphas, shift):
    per_fold = linear.grouped_moments(df, RIDGE_FEATURES, RIDGE_LABEL, ["fold"], shift)
    models = {}
    for a in alphas:
        for f in range(FOLDS):
            train = None
            for (g,), mom in per_fold.items():
                if g != f:
                    train = mom if train is None else train + mom
            models[(a, f)] = linear.solve_ridge(train, RIDGE_FEATURES, shift, a)
    return models


def _fold_scores(df, models, alphas):
    masks = {}
    names = {}
    for a in alphas:
        for f in range(FOLDS):
            names[(a, f)] = f"m{len(names)}"
    named = {names[k]: m for k, m in models.items()}
    for (a, f), nm in names.items():
        masks[f"{nm}_train"] = (nm, F.col("fold") != f)
        masks[f"{nm}_val"] = (nm, F.col("fold") == f)
    sums = linear.squared_error_sums(df, RIDGE_LABEL, named, masks)
    return {k: (linear.neg_rmse(*sums[f"{nm}_train"]), linear.neg_rmse(*sums[f"{nm}_val"])) for k, nm in names.items()}


def cross_val_score(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Five-fold train and validation negated RMSE of the ridge model, with mean and deviation."""
    df = _folded(spark, data_dir)
    shift = linear.shifts(df, RIDGE_FEATURES, RIDGE_LABEL)
    scores = _fold_scores(df, _fold_models(df, [alpha], shift), [alpha])
    rows = [(str(f), scores[(alpha, f)][0], scores[(alpha, f)][1]) for f in range(FOLDS)]
    tr = np.array([r[1] for r in rows])
    va = np.array([r[2] for r in rows])
    rows += [("mean", float(tr.mean()), float(va.mean())), ("std", float(tr.std()), float(va.std()))]
    return spark.createDataFrame(rows, "fold string, train_score double, validation_score double")


def cross_val_predict(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Each applicant's annuity predicted by the ridge fitted without its fold."""
    df = _folded(spark, data_dir)
    shift = linear.shifts(df, RIDGE_FEATURES, RIDGE_LABEL)
    models = _fold_models(df, [alpha], shift)
    pred = F.lit(None).cast("double")
    for f in range(FOLDS):
        pred = F.when(F.col("fold") == f, models[(alpha, f)].predict()).otherwise(pred)
    return df.select("sk_id_curr", "fold", pred.alias("prediction"))


def validation_curve(spark: SparkSession, data_dir: str, alphas=(0.01, 0.1, 1.0, 10.0, 100.0)) -> DataFrame:
    """Mean train and validation negated RMSE per penalty, on the same five folds."""
    df = _folded(spark, data_dir)
    shift = linear.shifts(df, RIDGE_FEATURES, RIDGE_LABEL)
    scores = _fold_scores(df, _fold_models(df, alphas, shift), alphas)
    rows = [(float(a), float(np.mean([scores[(a, f)][0] for f in range(FOLDS)])),
             float(np.mean([scores[(a, f)][1] for f in range(FOLDS)]))) for a in alphas]
    return spark.createDataFrame(rows, "alpha double, train_score double, validation_score double")


def learning_curve(spark: SparkSession, data_dir: str, alpha: float = 1.0, samples: int = 10, seed: int = 7) -> DataFrame:
    """Mean scores as the training share grows: nested subsets of each fold's training rows.

    The rows of every fold are dealt to ``samples`` parts of equal size, and the first of them make
    a subset. Every subset is fitted, small ones too: the penalty keeps the solution unique.
    """
    df = sampling.balanced_folds(_folded(spark, data_dir), "sk_id_curr", samples, stratify="fold", seed=seed,
                                 fold_col="part").cache()
    shift = linear.shifts(df, RIDGE_FEATURES, RIDGE_LABEL)
    moments = linear.grouped_moments(df, RIDGE_FEATURES, RIDGE_LABEL, ["fold", "part"], shift)
    models, masks, sizes = {}, {}, {}
    for j in range(1, samples + 1):
        for f in range(FOLDS):
            name = f"s{j}_{f}"
            subset = reduce(add, [m for (fold, part), m in moments.items() if fold != f and part < j])
            sizes[name] = subset.n
            models[name] = linear.solve_ridge(subset, RIDGE_FEATURES, shift, alpha)
            masks[f"{name}_train"] = (name, (F.col("fold") != f) & (F.col("part") < j))
            masks[f"{name}_val"] = (name, F.col("fold") == f)
    sums = linear.squared_error_sums(df, RIDGE_LABEL, models, masks)
    rows = []
    for j in range(1, samples + 1):
        names = [f"s{j}_{f}" for f in range(FOLDS)]
        scores = [[linear.neg_rmse(*sums[f"{n}_{side}"]) for n in names] for side in ("train", "val")]
        rows.append((j / samples, float(np.mean([sizes[n] for n in names])), *(float(np.mean(s)) for s in scores)))
    return spark.createDataFrame(rows, "fraction double, train_rows double, train_score double, validation_score double")


def gradient_rule_histories(spark: SparkSession, data_dir: str, lr: float = 0.01, steps: int = 50) -> DataFrame:
    """Weights and loss of five gradient rules fitting target ~ w1·ext_source_2 + w2·ext_source_3."""
    train = load_table(spark, data_dir, "application_train").dropna(subset=["ext_source_2", "ext_source_3"])
    xtx, xty, yty, n = linear.normal_statistics(train, ["ext_source_2", "ext_source_3"], "target")
    rows = linear.gradient_histories(xtx, xty, yty, n, lr=lr, steps=steps)
    return spark.createDataFrame(rows, "rule string, step int, loss double, w1 double, w2 double")

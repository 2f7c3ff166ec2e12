"""Least-squares models from sufficient statistics.

A ridge fit needs only the Gram matrix of the (centred) features and their products with the
label. One aggregate, grouped by fold (and by subset bucket for learning curves), yields the
statistics of every fold at once; the statistics of any training set are sums of groups, so
all folds, penalties and training sizes are solved on the driver from a table whose size is
bounded by (groups × features²), never by rows. Scoring is a second pass of conditional sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Shifted sums of one group of rows: n, Σx, Σy, Σxxᵀ, Σxy, Σy² (x and y minus a fixed shift)."""

    n: float
    sx: np.ndarray
    sy: float
    sxx: np.ndarray
    sxy: np.ndarray
    syy: float

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.n + other.n, self.sx + other.sx, self.sy + other.sy, self.sxx + other.sxx,
                       self.sxy + other.sxy, self.syy + other.syy)


@dataclass
class LinearModel:
    features: list[str]
    intercept: float
    weights: np.ndarray

    def predict(self) -> Column:
        expr = F.lit(float(self.intercept))
        for c, w in zip(self.features, self.weights):
            expr = expr + F.lit(float(w)) * F.col(c).cast("double")
        return expr

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", float(self.intercept))] + [(c, float(w)) for c, w in zip(self.features, self.weights)]


def shifts(df: DataFrame, features: Sequence[str], label: str) -> tuple[np.ndarray, float]:
    """Column means, used as the shift that keeps the sums well conditioned."""
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(features)], F.avg(label).alias("my")).first()
    return np.array([row[f"m{i}"] or 0.0 for i in range(len(features))], dtype=float), float(row["my"] or 0.0)


def grouped_moments(df: DataFrame, features: Sequence[str], label: str, groups: Sequence[str] = (),
                    shift: tuple[np.ndarray, float] | None = None) -> dict[tuple, Moments]:
    """Shifted moments per group key (one aggregate; result bounded by groups × p²)."""
    p = len(features)
    m, my = shift if shift is not None else shifts(df, features, label)
    xs = [(F.col(c).cast("double") - F.lit(float(m[i]))) for i, c in enumerate(features)]
    y = F.col(label).cast("double") - F.lit(my)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    aggs += [F.sum(xs[i]).alias(f"sx{i}") for i in range(p)]
    aggs += [F.sum(xs[i] * y).alias(f"sxy{i}") for i in range(p)]
    aggs += [F.sum(xs[i] * xs[j]).alias(f"sxx{i}_{j}") for i in range(p) for j in range(i, p)]
    rows = (df.groupBy(*groups).agg(*aggs) if groups else df.agg(*aggs)).collect()
    out = {}
    for r in rows:
        sxx = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                sxx[i, j] = sxx[j, i] = r[f"sxx{i}_{j}"]
        key = tuple(r[g] for g in groups)
        out[key] = Moments(float(r["n"]), np.array([r[f"sx{i}"] for i in range(p)], dtype=float), float(r["sy"]),
                           sxx, np.array([r[f"sxy{i}"] for i in range(p)], dtype=float), float(r["syy"]))
    return out


def solve_ridge(mom: Moments, features: Sequence[str], shift: tuple[np.ndarray, float], alpha: float) -> LinearModel:
    """Minimise Σ(y - b - w·x)² + alpha·‖w‖² with a free, unpenalised intercept."""
    m, my = shift
    xb, yb = mom.sx / mom.n, mom.sy / mom.n
    cxx = mom.sxx - mom.n * np.outer(xb, xb)
    cxy = mom.sxy - mom.n * xb * yb
    w = np.linalg.solve(cxx + alpha * np.eye(len(features)), cxy)
    b = (my + yb) - float(w @ (m + xb))
    return LinearModel(list(features), b, w)


def complete_rows(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    return df.dropna(subset=[*features, label])


def fit_ridge(df: DataFrame, features: Sequence[str], label: str, alpha: float = 1.0) -> LinearModel:
    rows = complete_rows(df, features, label)
    shift = shifts(rows, features, label)
    mom = grouped_moments(rows, features, label, (), shift)[()]
    return solve_ridge(mom, features, shift, alpha)


def squared_error_sums(df: DataFrame, label: str, models: dict, masks: dict) -> dict:
    """For each name: (Σ (pred - y)², count) over the rows where its mask holds, in one pass."""
    y = F.col(label).cast("double")
    aggs = []
    for name, (model_name, mask) in masks.items():
        e = models[model_name].predict() - y
        aggs += [F.sum(F.when(mask, e * e)).alias(f"sse_{name}"), F.count_if(mask).alias(f"n_{name}")]
    row = df.agg(*aggs).first()
    return {name: (row[f"sse_{name}"] or 0.0, row[f"n_{name}"]) for name in masks}


def neg_rmse(sse: float, n: int) -> float | None:
    return None if not n else -float(np.sqrt(sse / n))


# ---- gradient rules on squared loss -------------------------------------------------------

def gradient_histories(xtx: np.ndarray, xty: np.ndarray, yty: float, n: float, lr: float = 0.01, steps: int = 50,
                       start=(0.0, 0.0), mu: float = 0.9, beta1: float = 0.9, beta2: float = 0.9,
                       eps: float = 1e-8) -> list[tuple[str, int, float, float, float]]:
    """Weight and loss histories of five gradient rules on mean squared error.

    The loss and its gradient are exact functions of XᵀX, Xᵀy, yᵀy and n, so every step of
    every rule is computed from one aggregate over the table.
    """
    def loss(w):
        return float((yty - 2 * w @ xty + w @ xtx @ w) / n)

    def grad(w):
        return 2.0 * (xtx @ w - xty) / n

    out = []
    for rule in ("plain", "momentum", "nesterov", "adagrad", "adam"):
        w = np.array(start, dtype=float)
        v = np.zeros_like(w)
        g2 = np.zeros_like(w)
        m = np.zeros_like(w)
        s = np.zeros_like(w)
        out.append((rule, 0, loss(w), float(w[0]), float(w[1])))
        for t in range(1, steps + 1):
            if rule == "plain":
                w = w - lr * grad(w)
            elif rule == "momentum":
                v = mu * v - lr * grad(w)
                w = w + v
            elif rule == "nesterov":
                v = mu * v - lr * grad(w + mu * v)
                w = w + v
            elif rule == "adagrad":
                g = grad(w)
                g2 = g2 + g * g
                w = w - lr * g / (np.sqrt(g2) + eps)
            else:
                g = grad(w)
                m = beta1 * m + (1 - beta1) * g
                s = beta2 * s + (1 - beta2) * g * g
                mhat = m / (1 - beta1 ** t)
                shat = s / (1 - beta2 ** t)
                w = w - lr * mhat / (np.sqrt(shat) + eps)
            out.append((rule, t, loss(w), float(w[0]), float(w[1])))
    return out


def normal_statistics(df: DataFrame, features: Sequence[str], label: str):
    """XᵀX, Xᵀy, yᵀy and n (no intercept, no shift) from one aggregate."""
    p = len(features)
    x = [F.col(c).cast("double") for c in features]
    y = F.col(label).cast("double")
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(y * y).alias("yy"),
                 *[F.sum(x[i] * y).alias(f"xy{i}") for i in range(p)],
                 *[F.sum(x[i] * x[j]).alias(f"xx{i}_{j}") for i in range(p) for j in range(i, p)]).first()
    xtx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[f"xx{i}_{j}"]
    return xtx, np.array([row[f"xy{i}"] for i in range(p)], dtype=float), float(row["yy"]), float(row["n"])

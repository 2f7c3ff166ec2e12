"""Pearson correlation with pairwise deletion, for a few or for hundreds of columns.

Each task turns its rows into centred, null-masked matrices and emits the six sums per pair,
and one ``groupBy`` adds them up. Only a table of pairs (bounded by the column count squared)
leaves the tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def correlation_pairs(df: DataFrame, columns: Sequence[str], pairs: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """One row per pair (col_a, col_b, r); pairs default to every a before b in ``columns``."""
    columns = list(columns)
    if pairs is None:
        pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    if not pairs:
        return df.sparkSession.createDataFrame([], "col_a string, col_b string, r double")
    return _pairs_by_matrices(df, columns, pairs)


def _pairs_by_matrices(df: DataFrame, columns: list[str], pairs) -> DataFrame:
    spark = df.sparkSession
    p = len(columns)
    data = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    means_row = data.agg(*[F.avg(f"c{i}").alias(f"c{i}") for i in range(p)]).first()
    shift = np.array([0.0 if means_row[i] is None else float(means_row[i]) for i in range(p)])

    def partial_sums(batches):
        acc = None
        for pdf in batches:
            x = pdf.to_numpy(dtype=float, na_value=np.nan) - shift
            m = (~np.isnan(x)).astype(float)
            x0 = np.where(m > 0, x, 0.0)
            parts = (m.T @ m, x0.T @ m, (x0 * x0).T @ m, x0.T @ x0)
            acc = parts if acc is None else tuple(a + b for a, b in zip(acc, parts))
        if acc is None:
            return
        n, sx, sxx, sxy = acc
        ii, jj = np.triu_indices(p, k=1)
        yield pd.DataFrame({
            "i": ii.astype("int32"), "j": jj.astype("int32"),
            "n": n[ii, jj], "sx": sx[ii, jj], "sy": sx[jj, ii],
            "sxx": sxx[ii, jj], "syy": sxx[jj, ii], "sxy": sxy[ii, jj],
        })

    schema = "i int, j int, n double, sx double, sy double, sxx double, syy double, sxy double"
    sums = data.mapInPandas(partial_sums, schema).groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")]
    )
    vxx = F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n")
    vyy = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")
    # relative tolerance: a constant column leaves only rounding noise in its centred sums
    tol_x = 1e-12 * (F.col("sxx") + F.lit(1e-300))
    tol_y = 1e-12 * (F.col("syy") + F.lit(1e-300))
    r = F.when((F.col("n") >= 2) & (vxx > tol_x) & (vyy > tol_y),
               F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cxy / F.sqrt(vxx * vyy))))
    index = {c: i for i, c in enumerate(columns)}
    wanted = spark.createDataFrame(
        [(min(index[a], index[b]), max(index[a], index[b]), a, b) for a, b in pairs],
        "i int, j int, col_a string, col_b string",
    )
    return F.broadcast(wanted).join(sums, ["i", "j"], "left").select("col_a", "col_b", r.alias("r"))


def correlations_with(df: DataFrame, target: str, columns: Sequence[str]) -> DataFrame:
    """(column, r) of each column with ``target`` over rows where both are present."""
    pairs = correlation_pairs(df, [target, *columns], [(c, target) for c in columns])
    return pairs.select(F.col("col_a").alias("column"), "r")

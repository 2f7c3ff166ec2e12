"""Reproducible splits: hash hold-outs and exactly balanced, stratified k-folds.

Membership depends only on the row id (or group id) and a seed, never on partitioning or row
order. Balanced folds number the rows of each class in hash order without a per-class window
over the whole class: rows are spread over hash buckets, bucket sizes (one number per class and
bucket) give each bucket its offset, and a window inside each bucket does the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MASK53 = (1 << 53) - 1


def hash_uniform(c: str | Column, seed: int = 42) -> Column:
    """A uniform number in [0, 1) determined by the value and the seed."""
    x = F.col(c) if isinstance(c, str) else c
    return (F.xxhash64(x, F.lit(seed)).bitwiseAND(F.lit(_MASK53))).cast("double") / float(1 << 53)


def train_test_split(df: DataFrame, id_col: str, test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Add ``is_test``: true for a reproducible random ``test_fraction`` of the ids."""
    return df.withColumn("is_test", hash_uniform(id_col, seed) < F.lit(test_fraction))


def balanced_folds(
    df: DataFrame, id_col: str, k: int = 5, stratify: str | None = None, group: str | None = None,
    seed: int = 42, buckets: int = 4096, fold_col: str = "fold",
) -> DataFrame:
    """Add ``fold`` in 0..k-1 so that, per class, fold sizes differ by at most one.

    With ``group``, every row of a group lands in the same fold (balance is then over groups),
    which keeps augmented copies of one sample together.
    """
    unit = group or id_col
    if group:
        units = df.groupBy(group).agg(F.min(stratify).alias("__strat") if stratify else F.lit(0).alias("__strat"))
    else:
        units = df.withColumn("__strat", F.col(stratify) if stratify else F.lit(0))
    units = (units.withColumn("__h", F.xxhash64(F.col(unit), F.lit(seed)))
             .withColumn("__b", F.pmod(F.col("__h"), F.lit(buckets))))
    sizes = sorted(
        ((r["__strat"], r["__b"], r["count"]) for r in units.groupBy("__strat", "__b").count().collect()),
        key=lambda t: (str(t[0]), t[1]),
    )
    offsets, running = [], {}
    for s, b, n in sizes:
        offsets.append((s, b, running.get(s, 0)))
        running[s] = running.get(s, 0) + n
    strat_type = dict(units.dtypes)["__strat"]
    off = df.sparkSession.createDataFrame(offsets, f"__class {strat_type}, __bucket bigint, __offset bigint")
    w = Window.partitionBy("__strat", "__b").orderBy("__h", unit)
    assigned = (units.join(F.broadcast(off), F.col("__strat").eqNullSafe(F.col("__class")) & (F.col("__b") == F.col("__bucket")))
                .withColumn(fold_col, F.pmod(F.col("__offset") + F.row_number().over(w) - 1, F.lit(k)).cast("int")))
    if group:
        return df.join(assigned.select(group, fold_col), group)
    return assigned.select(*df.columns, fold_col)

"""Column profiles: missing values, dominant values, cardinalities, distributions, ranks.

Each profile is one or two aggregates over the table. Only results bounded by the number of
columns, levels, bins or grid points are collected to the driver; per-row work (ranks,
running totals) is spread over range partitions instead of one global window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.functions.columns import NUMERIC_TYPE_NAMES
from featurelab.operators.quantiles import exact_quantiles
from featurelab.session import materialize


def stack_columns(df: DataFrame, columns: Sequence[str], as_string: bool = True) -> DataFrame:
    """(column, value) rows: one per input row and column, values as text when asked."""
    cols = [F.struct(F.lit(c).alias("column"), (F.col(c).cast("string") if as_string else F.col(c)).alias("value"))
            for c in columns]
    return df.select(F.explode(F.array(*cols)).alias("kv")).select("kv.column", "kv.value")


def missing_values(df: DataFrame) -> DataFrame:
    """(column, missing, percent) for every column; percent has one decimal, ties to even."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(cols)])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"m{i}").alias("missing"))
                                  for i, c in enumerate(cols)]))
    out = row.select("__rows", stacked.alias("kv")).select("kv.column", "kv.missing", "__rows")
    pct = F.bround(F.try_divide(F.col("missing") * 100.0, F.col("__rows")), 1)
    return out.select("column", F.col("missing").cast("bigint").alias("missing"), pct.alias("percent"))


def dominant_value_share(df: DataFrame, n: int = 5) -> DataFrame:
    """Columns ranked by the share of rows holding their most frequent non-null value."""
    rows = df.count()
    counts = stack_columns(df, df.columns).where(F.col("value").isNotNull()).groupBy("column", "value").count()
    top = counts.groupBy("column").agg(F.max("count").alias("top"))
    shares = top.select("column", (F.col("top") / F.lit(rows)).alias("share"))
    return rank_top(shares, [F.desc("share"), F.asc("column")], n).select("rank", "column", "share")


def category_cardinality(df: DataFrame, n: int = 5) -> DataFrame:
    """Text columns ranked by number of distinct non-null values."""
    text = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    distinct = (stack_columns(df, text).where(F.col("value").isNotNull())
                .groupBy("column").agg(F.count_distinct("value").alias("distinct")))
    return rank_top(distinct, [F.desc("distinct"), F.asc("column")], n).select("rank", "column", "distinct")


def rank_top(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Keep the first n rows in ``order`` with their rank; for small (per-column) inputs."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Exact number of distinct non-null values per column, from one aggregate."""
    if not columns:
        return {}
    row = df.agg(*[F.count_distinct(F.col(c)).alias(f"d{i}") for i, c in enumerate(columns)]).first()
    return {c: int(row[f"d{i}"]) for i, c in enumerate(columns)}


def approx_distinct_by(df: DataFrame, group: str, value: str, exact_below: int = 1000, rsd: float = 0.01) -> DataFrame:
    """Distinct non-null ``value`` per ``group`` (NULL group included).

    A HyperLogLog++ sketch per group merges map-side, so a group holding most rows costs no
    more than a small one. Groups whose estimate is small are recounted exactly, which makes
    small counts exact while the large ones keep the sketch's relative error.
    """
    approx = df.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias("approx"))
    small = approx.where(F.col("approx") <= exact_below).select(group)
    exact = (df.join(small, df[group].eqNullSafe(small[group]), "left_semi")
             .groupBy(group).agg(F.count_distinct(value).alias("exact")))
    joined = approx.join(exact, approx[group].eqNullSafe(exact[group]), "left")
    return joined.select(approx[group].alias(group), F.coalesce("exact", "approx").cast("bigint").alias("approx"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Count and share of each value, NULL as its own row."""
    rows = df.count()
    return df.groupBy(col).count().select(col, F.col("count").cast("bigint").alias("count"),
                                          (F.col("count") / F.lit(rows)).alias("share"))


def letter_values(df: DataFrame, group: str, col: str, depth: int = 4) -> DataFrame:
    """Median and nested tail quantiles (1/4, 1/8, ...) per group, with the count beyond the deepest."""
    probs = []
    for k in range(1, depth + 1):
        probs += [2.0 ** -k, 1 - 2.0 ** -k]
    q = exact_quantiles(df, [group], [col], probs)
    deepest = q.select(group, F.col("q")[2 * depth - 2].alias("lo"), F.col("q")[2 * depth - 1].alias("hi"))
    vals = df.where(F.col(col).isNotNull()).select(group, col)
    outside = (vals.join(deepest, vals[group].eqNullSafe(deepest[group]))
               .groupBy(vals[group].alias(group))
               .agg(F.count_if((F.col(col) < F.col("lo")) | (F.col(col) > F.col("hi"))).alias("outside")))
    depths = F.explode(F.array(*[F.struct(F.lit(k).alias("depth"), F.col("q")[2 * k - 2].alias("lower"),
                                          F.col("q")[2 * k - 1].alias("upper")) for k in range(1, depth + 1)]))
    per_depth = q.select(group, depths.alias("d")).select(group, "d.depth", "d.lower", "d.upper")
    return (per_depth.join(outside, per_depth[group].eqNullSafe(outside[group]))
            .select(per_depth[group].alias(group), F.col("depth").cast("int"), "lower", "upper",
                    F.col("outside").cast("bigint")))


def shared_edge_histogram(df: DataFrame, x: str, hue: str, bins: int = 10) -> DataFrame:
    """Equal-width counts on edges shared by every hue; the last bin includes the maximum."""
    vals = df.where(F.col(x).isNotNull()).select(hue, x)
    stats = vals.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    hues = [r[0] for r in vals.select(hue).distinct().collect()]
    if stats.lo is None:
        return df.sparkSession.createDataFrame([], f"{hue} int, bin int, lo double, hi double, count bigint")
    lo, hi = float(stats.lo), float(stats.hi)
    width = (hi - lo) / bins
    b = F.when(F.lit(width) == 0, F.lit(0)).otherwise(
        F.least(F.lit(bins - 1), F.floor((F.col(x) - F.lit(lo)) / F.lit(width if width else 1.0)).cast("int")))
    counts = vals.groupBy(hue, b.alias("bin")).count()
    grid = df.sparkSession.createDataFrame(
        [(h, i, lo + i * width, lo + (i + 1) * width if i < bins - 1 else hi) for h in hues for i in range(bins)],
        f"{hue} {dict(df.dtypes)[hue]}, bin int, lo double, hi double",
    )
    return (grid.join(counts, [hue, "bin"], "left")
            .select(hue, "bin", "lo", "hi", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def density_by_class(df: DataFrame, x: str, by: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density per class on a shared grid (bandwidth: sample sd · n^(-1/5)).

    Each row contributes to every grid point through a generated array; a ``groupBy`` of
    (class, point) then combines partial sums map-side. Work is rows × points, no join.
    """
    vals = df.where(F.col(x).isNotNull()).select(by, x)
    overall = vals.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    per_class = vals.groupBy(by).agg(F.count(x).alias("n"), F.stddev_samp(x).alias("sd")).collect()
    if overall.lo is None:
        return df.sparkSession.createDataFrame([], f"{by} int, point int, x double, density double")
    lo, hi = float(overall.lo), float(overall.hi)
    step = (hi - lo) / (points - 1)
    bw = {r[by]: r.sd * r.n ** (-0.2) for r in per_class if r.n >= 2 and r.sd}
    if not bw:
        return df.sparkSession.createDataFrame([], f"{by} int, point int, x double, density double")
    h = F.lit(None).cast("double")
    for k, v in bw.items():
        h = F.when(F.col(by) == F.lit(k), F.lit(v)).otherwise(h)
    with_h = vals.where(F.col(by).isin(list(bw))).withColumn("h", h)
    grid = F.posexplode(F.sequence(F.lit(0), F.lit(points - 1)))
    exploded = with_h.select(by, x, "h", grid.alias("point", "p"))
    gx = F.lit(lo) + F.col("point") * F.lit(step)
    z = (gx - F.col(x)) / F.col("h")
    k = F.exp(-0.5 * z * z) / (F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return (exploded.groupBy(by, "point").agg(F.avg(k).alias("density"))
            .select(by, F.col("point").cast("int"), (F.lit(lo) + F.col("point") * F.lit(step)).alias("x"), "density"))


def global_rank(df: DataFrame, order: Sequence[str], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add a 1-based rank in ``order`` (which must be unique) without a single-partition window.

    One job sorts the rows into ranges and writes them with their place in their range. The sizes
    of the ranges, one number for each, then turn places into ranks. Ranges are drawn from a sample
    and may differ from run to run, so they are written once rather than computed twice.
    """
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = materialize(
        df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
        .withColumn("__place", F.monotonically_increasing_id()), "ranked")
    bits = 33  # monotonically_increasing_id keeps the partition number above this bit
    placed = placed.withColumn("__range", F.shiftright("__place", bits))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("__range").count()
               .select("__range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__offset")))
    place = F.col("__place").bitwiseAND(F.lit((1 << bits) - 1))
    return (placed.join(F.broadcast(offsets), "__range")
            .withColumn(name, F.col("__offset") + place + 1)
            .drop("__range", "__place", "__offset"))


def is_numeric_type(type_name: str) -> bool:
    return type_name in NUMERIC_TYPE_NAMES

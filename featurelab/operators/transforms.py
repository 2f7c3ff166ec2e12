"""Fitted column transforms, expressed as SQL expressions and replayed as a saved recipe.

Every fitter reads its statistics from the training table in one aggregate and returns
*steps*: ``(output column, SQL expression)`` pairs with the fitted numbers written in as
literals. :class:`Recipe` is a ``pyspark.ml`` Transformer holding an ordered list of steps; it
saves and loads with the standard ML persistence, and applying it is a plain projection, so the
fitted transforms run inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.functions.columns import quote
from featurelab.operators.quantiles import column_quantiles, group_medians
from featurelab.session import output_dir

Step = tuple[str, ...]  # output column, expression; then, for a table of levels, its key column and path

# Levels up to this many stand in the expression of a step; more are kept as a table and joined.
INLINE_LEVELS = 1_000
LEVEL_VALUE = "__level_value"


def sql_double(v) -> str:
    """A double literal in Spark SQL (NULL, infinities and NaN included)."""
    if v is None:
        return "CAST(NULL AS DOUBLE)"
    v = float(v)
    if math.isnan(v):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(v):
        return "CAST('Infinity' AS DOUBLE)" if v > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"{v!r}D"


def sql_string(v) -> str:
    if v is None:
        return "CAST(NULL AS STRING)"
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_literal(v) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return f"{v}L" if abs(v) >= 2**31 else str(v)
    if isinstance(v, float):
        return sql_double(v)
    return sql_string(v)


class Recipe(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """An ordered list of (column, SQL expression) steps, applied as projections."""

    steps = Param(Params._dummy(), "steps", "ordered [column, SQL expression] pairs", TypeConverters.toList)

    @keyword_only
    def __init__(self, steps=None):
        super().__init__()
        self._setDefault(steps=[])
        kwargs = self._input_kwargs
        if steps is not None:
            self._set(steps=[list(s) for s in kwargs["steps"]])

    def getSteps(self) -> list[Step]:
        return [tuple(s) for s in self.getOrDefault(self.steps)]

    def then(self, more: Sequence[Step]) -> Recipe:
        return Recipe(steps=self.getSteps() + [tuple(s) for s in more])

    def _transform(self, df: DataFrame) -> DataFrame:
        out = df
        batch: dict[str, str] = {}
        for name, expr, *levels in self.getSteps():
            # a step may read a column written by an earlier one: start a new projection then
            if levels or any(quote(prev) in expr for prev in batch):
                out = out.withColumns({k: F.expr(v) for k, v in batch.items()})
                batch = {}
            if levels:
                out = _with_level_value(out, *levels).withColumn(name, F.expr(expr)).drop(LEVEL_VALUE)
            else:
                batch[name] = expr
        if batch:
            out = out.withColumns({k: F.expr(v) for k, v in batch.items()})
        return out


# ---- stateless steps ---------------------------------------------------------------------

def log1p_step(col: str, out: str | None = None) -> Step:
    """``log<col>`` = ln(1 + x); NULL for NULL or x <= -1."""
    c = quote(col)
    return out or f"log{col}", f"CASE WHEN {c} > -1 THEN log1p({c}) END"


def clip_step(col: str, lo, hi, out: str | None = None) -> Step:
    """``clip<col>``: x limited to [lo, hi], NULL stays NULL, type kept."""
    c = quote(col)
    return out or f"clip{col}", (
        f"CASE WHEN {c} IS NULL THEN {c} WHEN {c} < {sql_literal(lo)} THEN CAST({sql_literal(lo)} AS {{t}}) "
        f"WHEN {c} > {sql_literal(hi)} THEN CAST({sql_literal(hi)} AS {{t}}) ELSE {c} END"
    )


def clip_feature(df: DataFrame, col: str, lo, hi) -> Step:
    name, expr = clip_step(col, lo, hi)
    return name, expr.format(t=dict(df.dtypes)[col])


def constant_fill_step(col: str, value, dtype: str) -> Step:
    return col, f"coalesce({quote(col)}, CAST({sql_literal(value)} AS {dtype}))"


def ratio_step(name: str, num: str, den: str) -> Step:
    """num / den as a double; NULL when an input is NULL or den is 0."""
    return name, f"try_divide(CAST({quote(num)} AS DOUBLE), CAST({quote(den)} AS DOUBLE))"


# ---- fitted steps ------------------------------------------------------------------------

def quantile_edges(df: DataFrame, col: str, q: int = 10) -> list[float]:
    """Exact quantiles at i/q, interpolated at position p·(n-1)."""
    probs = [i / q for i in range(q + 1)]
    edges = column_quantiles(df, [col], probs).get(col)
    if edges is None:
        raise ValueError(f"{col} has no values to bin")
    return edges


def fit_quantile_bins(df: DataFrame, col: str, q: int = 10, out: str | None = None) -> Step:
    """``bin<col>`` = number of inner edges strictly below x (right-closed bins from 0)."""
    edges = quantile_edges(df, col, q)
    if len(set(edges)) != len(edges):
        raise ValueError(f"repeated quantile edges for {col}: {edges}")
    c = quote(col)
    terms = " + ".join(f"CASE WHEN {c} > {sql_double(e)} THEN 1 ELSE 0 END" for e in edges[1:-1])
    return out or f"bin{col}", f"CASE WHEN {c} IS NULL THEN CAST(NULL AS INT) ELSE CAST({terms} AS INT) END"


def fit_one_hot(df: DataFrame, col: str, max_levels: int = 11) -> list[Step]:
    """One 0/1 column ``<col>_<level>`` per non-null training level; too many levels raise."""
    stats = df.groupBy(col).count().limit(max_levels + 2).collect()
    levels = sorted(r[0] for r in stats if r[0] is not None)
    if len(stats) > max_levels:
        raise ValueError(f"{col} has more than {max_levels} levels")
    c = quote(col)
    return [(f"{col}_{lv}", f"CASE WHEN {c} = {sql_string(lv)} THEN 1 ELSE 0 END") for lv in levels]


def fit_map_encoding(df: DataFrame, col: str, mapping: dict) -> Step:
    """``enc<col>`` from a user map; a key that never occurs in the column raises."""
    found = df.agg(*[F.count_if(F.col(col) == F.lit(k)).alias(f"k{i}") for i, k in enumerate(mapping)]).first()
    missing = [k for i, k in enumerate(mapping) if found[f"k{i}"] == 0]
    if missing:
        raise ValueError(f"map keys never seen in {col}: {missing}")
    return f"enc{col}", _lookup(col, {k: float(v) for k, v in mapping.items()})


def _lookup(col: str, mapping: dict, default: str = "CAST(NULL AS DOUBLE)") -> str:
    if not mapping:
        return default
    pairs = ", ".join(f"{sql_string(k)}, {sql_double(v)}" for k, v in sorted(mapping.items()))
    return f"coalesce(try_element_at(map({pairs}), {quote(col)}), {default})"


def _with_level_value(df: DataFrame, col: str, path: str) -> DataFrame:
    """Add the fitted value of each row's level from the table of levels at ``path``."""
    levels = df.sparkSession.read.parquet(path).select(F.col("level").alias("__level"), F.col("value").alias(LEVEL_VALUE))
    return df.join(levels, df[quote(col)] == F.col("__level"), "left").drop("__level")


def _level_step(out: str, col: str, levels: DataFrame, template: str, default: str = "CAST(NULL AS DOUBLE)") -> Step:
    """A step whose ``template`` holds, as ``{value}``, the value of the row's level or else ``default``.

    ``levels`` is (level, value). Many levels stay in a table in the shared folder, which a saved recipe names.
    """
    few = levels.limit(INLINE_LEVELS + 1).collect()
    if len(few) <= INLINE_LEVELS:
        return out, template.format(value=_lookup(col, {r["level"]: r["value"] for r in few}, default))
    path = output_dir(levels.sparkSession, "levels")
    levels.write.parquet(path)
    return out, template.format(value=f"coalesce({LEVEL_VALUE}, {default})"), col, path


def fit_target_encoding(df: DataFrame, col: str, target: str, stat: str = "mean") -> Step:
    """``enc<col>`` = mean (or median) target of the training level; unseen or NULL give NULL."""
    seen = df.where(F.col(col).isNotNull())
    if stat == "mean":
        levels = seen.groupBy(col).agg(F.avg(target).alias("value"))
    else:
        levels = group_medians(seen, [col], target, "value")
    return _level_step(f"enc{col}", col, levels.withColumnRenamed(col, "level"), "{value}")


def fit_rare_collapse(df: DataFrame, col: str, n: int, other: str = "other") -> Step:
    """Keep the n most frequent non-null values (ties by text); everything else becomes ``other``."""
    top = (df.where(F.col(col).isNotNull()).groupBy(col).count()
           .orderBy(F.desc("count"), F.asc(col)).limit(n).collect())
    keep = ", ".join(sql_string(r[0]) for r in top)
    c = quote(col)
    if not keep:
        return col, sql_string(other)
    return col, f"CASE WHEN {c} IN ({keep}) THEN {c} ELSE {sql_string(other)} END"


def most_frequent(df: DataFrame, col: str):
    """The most frequent non-null value; the smallest wins ties."""
    row = (df.where(F.col(col).isNotNull()).groupBy(col).count()
           .orderBy(F.desc("count"), F.asc(col)).limit(1).first())
    return None if row is None else row[0]


def fit_simple_imputer(df: DataFrame, strategies: dict[str, str]) -> list[Step]:
    """Fill NULLs with the training mean, median or most frequent value of each column."""
    types = dict(df.dtypes)
    unknown = set(strategies.values()) - {"mean", "median", "most_frequent"}
    if unknown:
        raise ValueError(f"unknown imputation strategies {sorted(unknown)}")
    means = [c for c, how in strategies.items() if how == "mean"]
    medians = [c for c, how in strategies.items() if how == "median"]
    stats = df.agg(*[F.avg(c).alias(c) for c in means]).first().asDict() if means else {}
    if medians:
        stats |= {c: q[0] for c, q in column_quantiles(df, medians, [0.5]).items()}
    steps = []
    for c, how in strategies.items():
        v = most_frequent(df, c) if how == "most_frequent" else stats.get(c)
        steps.append((c, f"coalesce({quote(c)}, CAST({sql_literal(v)} AS {types[c]}))"))
    return steps


def fit_group_median(df: DataFrame, col: str, by: str) -> Step:
    """Fill NULLs with the training median of the row's level, else the overall median."""
    overall = column_quantiles(df, [col], [0.5]).get(col, [None])[0]
    levels = group_medians(df.where(F.col(by).isNotNull()), [by], col, "value").withColumnRenamed(by, "level")
    return _level_step(col, by, levels, f"coalesce({quote(col)}, {{value}})", sql_double(overall))


def fit_minmax(df: DataFrame, cols: Sequence[str]) -> list[Step]:
    """(x - min) / (max - min) with training bounds, unclipped; a constant column gives 0."""
    row = df.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)],
                 *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    steps = []
    for i, c in enumerate(cols):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        x = f"CAST({quote(c)} AS DOUBLE)"
        if lo is None or hi == lo:
            steps.append((c, f"CASE WHEN {quote(c)} IS NULL THEN CAST(NULL AS DOUBLE) ELSE 0.0D END"))
        else:
            steps.append((c, f"({x} - {sql_double(lo)}) / {sql_double(float(hi) - float(lo))}"))
    return steps


def fit_standard(df: DataFrame, cols: Sequence[str], ddof: int = 0) -> list[Step]:
    """(x - mean) / deviation (population by default); zero deviation gives 0."""
    dev = F.stddev_pop if ddof == 0 else F.stddev_samp
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[dev(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    steps = []
    for i, c in enumerate(cols):
        m, s = row[f"m{i}"], row[f"s{i}"]
        x = f"CAST({quote(c)} AS DOUBLE)"
        if not s:
            steps.append((c, f"CASE WHEN {quote(c)} IS NULL THEN CAST(NULL AS DOUBLE) ELSE 0.0D END"))
        else:
            steps.append((c, f"({x} - {sql_double(m)}) / {sql_double(s)}"))
    return steps


def fit_quantile_uniform(df: DataFrame, col: str, n_quantiles: int = 1000) -> Step:
    """Map x to [0, 1] through min(n_quantiles, n) training quantiles.

    Between two distinct quantiles the reference level is interpolated linearly; where
    several quantiles equal x the midpoint of their lowest and highest reference is used;
    below the first gives 0 and above the last gives 1.
    """
    n = df.where(F.col(col).isNotNull()).count()
    m = min(n_quantiles, n)
    if m < 2:
        return col, f"CASE WHEN {quote(col)} IS NULL THEN CAST(NULL AS DOUBLE) ELSE 0.0D END"
    probs = [j / (m - 1) for j in range(m)]
    q = column_quantiles(df, [col], probs)[col]
    arr = "array(" + ", ".join(sql_double(v) for v in q) + ")"
    x = f"CAST({quote(col)} AS DOUBLE)"
    d = f"{float(m - 1)!r}D"
    # the quantile array and the two counts are bound once through single-element transforms
    body = (
        f"CASE WHEN s.le > s.lt THEN (s.lt + s.le - 1) / (2 * {d}) "
        f"WHEN s.lt = 0 THEN 0.0D WHEN s.lt = {m} THEN 1.0D "
        f"ELSE ((s.lt - 1) + (x - element_at(q, s.lt)) / (element_at(q, s.lt + 1) - element_at(q, s.lt))) / {d} END"
    )
    counts = "named_struct('lt', size(filter(q, v -> v < x)), 'le', size(filter(q, v -> v <= x)))"
    bound = f"element_at(transform(array({counts}), s -> {body}), 1)"
    expr = f"element_at(transform(array({arr}), q -> element_at(transform(array({x}), x -> {bound}), 1)), 1)"
    return col, f"CASE WHEN {quote(col)} IS NULL THEN CAST(NULL AS DOUBLE) ELSE {expr} END"


def polynomial_terms(cols: Sequence[str], degree: int = 2, interaction_only: bool = False,
                     include_bias: bool = True) -> list[Step]:
    """Every monomial up to ``degree`` as a named product column ('1', 'a', 'a^2', 'a b')."""
    from itertools import combinations, combinations_with_replacement

    steps: list[Step] = [("1", "1.0D")] if include_bias else []
    for d in range(1, degree + 1):
        combos = combinations(cols, d) if interaction_only else combinations_with_replacement(cols, d)
        for combo in combos:
            counts: dict[str, int] = {}
            for c in combo:
                counts[c] = counts.get(c, 0) + 1
            name = " ".join(c if k == 1 else f"{c}^{k}" for c, k in counts.items())
            expr = " * ".join(f"CAST({quote(c)} AS DOUBLE)" for c in combo)
            steps.append((name, expr))
    return steps

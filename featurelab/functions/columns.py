"""Column expressions shared across jobs.

All of them stay inside Spark's code generation: no Python runs per row. Division and
logarithms are guarded so that ANSI mode never fails a job on a zero or a bad domain; the
guarded cases give NULL instead, which is what the jobs report as "undefined".
"""

from __future__ import annotations



from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructType

NUMERIC_TYPE_NAMES = ("byte", "short", "integer", "long", "float", "double", "decimal")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_log1p(c: str | Column) -> Column:
    """ln(1 + x); NULL when x is NULL or x <= -1."""
    x = col_(c)
    return F.when(x > -1, F.log1p(x))


def clip(c: str | Column, lo, hi) -> Column:
    """Limit x to [lo, hi]; NULL stays NULL. Keeps the input type."""
    x = col_(c)
    return F.when(x.isNull(), x).when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)


def pearson(a: str | Column, b: str | Column) -> Column:
    """Pearson r over rows where both inputs are present.

    NULL with fewer than two such rows or when either side has zero variance there.
    """
    x, y = col_(a).cast("double"), col_(b).cast("double")
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when((sxx > 0) & (syy > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; NULL when either is NULL or den is 0."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def feature_name(*parts: str) -> str:
    """Join name parts with '_' and replace spaces, as rolled-up feature names do."""
    return "_".join(str(p) for p in parts).replace(" ", "_")


def is_numeric(dtype: DataType) -> bool:
    return isinstance(dtype, NumericType)


def numeric_columns(schema: StructType, exclude=()) -> list[str]:
    """int/bigint/float/double columns in table order, minus ``exclude``."""
    return [
        f.name
        for f in schema.fields
        if f.dataType.typeName() in NUMERIC_TYPE_NAMES and f.name not in exclude
    ]


def string_columns(schema: StructType, exclude=()) -> list[str]:
    return [f.name for f in schema.fields if f.dataType.typeName() == "string" and f.name not in exclude]


def quote(name: str) -> str:
    """Backtick-quote a column name for use inside SQL expressions."""
    return "`" + name.replace("`", "``") + "`"





def check_unique_names(names) -> None:
    """Raise when generated column names collide, including by case."""
    seen: dict[str, str] = {}
    for n in names:
        k = n.lower()
        if k in seen:
            raise ValueError(f"generated column names collide: {seen[k]!r} and {n!r}")
        seen[k] = n

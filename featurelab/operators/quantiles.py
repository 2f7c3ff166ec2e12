"""Exact quantiles of large columns and large groups, without a task that holds one of them whole.

The built-in exact percentile merges all distinct values of a group in one task. Here equal values are
counted first, the counts are sorted into ranges over all tasks, and the sizes of the ranges tell which
of them hold the wanted places. Only those ranges are read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.session import materialize


def _position(p: Column) -> Column:
    """Where quantile ``p`` lies among the sorted values, counted from 0; often between two places."""
    return (F.col("total") - 1) * p


def exact_quantiles(df: DataFrame, by: Sequence[str], columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """(``by``..., column, n, q): the quantiles ``probs`` of each column in each group, as an array of doubles.

    A quantile is interpolated at position p·(n-1) of the sorted values. ``n`` counts the values. NULLs are
    left out, and a group without values in a column has no row for it. NULL is a group of its own in ``by``.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])
    counts = (df.select(F.struct(*[F.col(b) for b in by], F.lit(0).alias("__all")).alias("group"), F.explode(cells).alias("c"))
              .select("group", "c.column", "c.value").where(F.col("value").isNotNull())
              .groupBy("group", "column", "value").agg(F.count(F.lit(1)).alias("n")))
    # Ranges are drawn from a sample and may differ from run to run, so they are written once.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = materialize(counts.repartitionByRange(parts, "group", "column", "value")
                         .withColumn("range", F.spark_partition_id()), "quantile_ranges")

    wanted = F.array(*[F.lit(float(p)) for p in probs])
    series = Window.partitionBy("group", "column")
    inside = lambda place: (place >= F.col("before")) & (place < F.col("before") + F.col("size"))
    places = F.array_distinct(F.concat(F.transform(wanted, lambda p: F.floor(_position(p))),
                                       F.transform(wanted, lambda p: F.ceil(_position(p)))))
    ranges = (placed.groupBy("group", "column", "range").agg(F.sum("n").alias("size"))
              .withColumn("total", F.sum("size").over(series))
              .withColumn("before", F.sum("size").over(series.orderBy("range")) - F.col("size"))
              .withColumn("places", F.filter(places, inside)).where(F.size("places") > 0))

    upto = F.col("before") + F.sum("n").over(Window.partitionBy("group", "column", "range").orderBy("value"))
    held = F.filter("places", lambda place: (place < F.col("upto")) & (place >= F.col("upto") - F.col("n")))
    found = (placed.join(ranges, ["group", "column", "range"]).withColumn("upto", upto)
             .select("group", "column", "total", "value", F.explode(held).alias("place"))
             .groupBy("group", "column", "total")
             .agg(F.map_from_entries(F.collect_list(F.struct("place", "value"))).alias("at")))

    def quantile(p: Column) -> Column:
        position = _position(p)
        low, high = F.floor(position), F.ceil(position)
        below, above = F.element_at("at", low), F.element_at("at", high)
        return F.when(below == above, below).otherwise((high - position) * below + (position - low) * above)

    return found.select(*[F.col("group")[b].alias(b) for b in by], "column", F.col("total").alias("n"),
                        F.transform(wanted, quantile).alias("q"))


def column_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, list[float]]:
    """The exact quantiles of whole columns; a column without values is left out."""
    return {r["column"]: list(r["q"]) for r in exact_quantiles(df, [], columns, probs).collect()}


def group_medians(df: DataFrame, by: Sequence[str], col: str, name: str) -> DataFrame:
    """(``by``..., name): the exact median of ``col`` in each group that has values."""
    return exact_quantiles(df, by, [col], [0.5]).select(*by, F.col("q")[0].alias(name))

"""Mixing sources to target weights by hash thresholds.

Every source gets a share of the corpus by weight, up to a few times its own size. Its documents
carry a fixed pseudo-random number; the mix takes all documents below a threshold, so that reruns
agree and a larger target takes a superset. The thresholds come from histograms: words are summed
by source and by the leading digits of the number, which finds the bucket where the target is
reached, and only that bucket is split further. No step sorts the documents, and the widest table
that is moved has one row for each source and bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
DIGIT_BITS = 12
DIGITS = 3
MOST_REPEATS = 3


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...], most: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources take the weights in turn, in code point order with null last, and share the sum of all
    sizes. A source whose share is above ``most`` times its size gets just that, and what is left is
    shared among the others by weight until no share is above. Each round of sharing reads three
    sums, whatever the number of sources.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    table = materialize(sources.withColumn("weight", turn.cast("double")), "mix_sources")
    limit = F.col("source_size") * F.lit(float(most))
    per_weight, open_weight = None, -1.0
    while True:
        # At a higher share for each weight more sources reach their limit, never fewer.
        full = F.lit(False) if per_weight is None else limit <= F.col("weight") * per_weight
        total, kept, weight = table.agg(F.sum("source_size"), F.sum(F.when(full, limit)),
                                        F.sum(F.when(~full, F.col("weight")))).first()
        if not weight or weight == open_weight:
            break
        open_weight, per_weight = weight, (total - (kept or 0.0)) / weight
    share = F.lit(0.0) if per_weight is None else F.least(limit, F.col("weight") * F.lit(per_weight))
    return table.select("source", "source_size", share.alias("target"))


def _thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source, whole passes over it and the draw below which one more copy is taken."""
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = materialize(targets.select(
        F.col("source").alias("s"), "source_size", "target", passes.cast("int").alias("passes"),
        (F.col("target") - passes * F.col("source_size")).alias("wanted"), F.lit(0).cast("long").alias("below")),
        "mix_thresholds")
    for level in range(1, DIGITS + 1):
        step = DIGIT_BITS * (DIGITS - level)
        # The documents between the threshold so far and the end of its bucket.
        inside = F.shiftright("draw", step + DIGIT_BITS) == F.shiftright("below", step + DIGIT_BITS)
        digit = F.shiftright("draw", step).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
        histogram = (sizes.join(state.select("s", "below", "wanted"), F.col("source").eqNullSafe(F.col("s")) & inside)
                     .groupBy("s", "wanted", digit.alias("digit")).agg(F.sum("size").alias("words")))
        upto = F.sum("words").over(Window.partitionBy("s").orderBy("digit"))
        # The last split takes the bucket at the edge too if that comes nearer to the target.
        fits = F.col("upto") - (F.col("words") / 2 if level == DIGITS else 0) <= F.col("wanted")
        found = (histogram.withColumn("upto", upto).groupBy(F.col("s").alias("t"))
                 .agg(F.max(F.when(fits, F.col("upto"))).alias("got"),
                      F.coalesce(F.min(F.when(~fits, F.col("digit"))), F.lit(1 << DIGIT_BITS)).alias("edge")))
        state = materialize(
            state.join(found, F.col("s").eqNullSafe(F.col("t")), "left")
            .withColumn("below", F.col("below") + F.coalesce(F.col("edge"), F.lit(0)) * F.lit(1 << step))
            .withColumn("wanted", F.col("wanted") - F.coalesce(F.col("got"), F.lit(0)))
            .drop("t", "got", "edge"), "mix_thresholds")
    return state


def _draw(key: str, seed: int) -> Column:
    return F.xxhash64(F.col(f"`{key}`"), F.lit(seed)).bitwiseAND(F.lit((1 << DIGIT_BITS * DIGITS) - 1))


def mix_thresholds(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), key: str = "doc_id",
                   source: str = "source", text: str = "text", seed: int = 17) -> DataFrame:
    """What decides for each source which documents the mix takes: one row for each source."""
    sizes = materialize(docs.select(F.col(source).alias("source"), word_count(text).alias("size"),
                                    _draw(key, seed).alias("draw")), "mix_sizes")
    return _thresholds(sizes, source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights))


def with_copies(docs: DataFrame, thresholds: DataFrame, key: str = "doc_id", source: str = "source", seed: int = 17) -> DataFrame:
    """Add ``copies``, how often the mix takes each document, and its ``source_size`` and ``target``.

    Documents without words (null and empty texts too) follow the draw of their key like any other.
    Rows with the same key share their draw and are taken together. A null source is a source of its
    own. Columns with the names of the new ones give way to them, and an empty table stays empty.
    """
    copies = F.least(F.col("__passes") + (_draw(key, seed) < F.col("__below")).cast("int"), F.lit(MOST_REPEATS))
    new = ("source_size", "target", "copies")
    state = thresholds.select(*[F.col(c).alias(f"__{c}") for c in ("s", "passes", "below", *new[:2])])
    joined = docs.join(state, F.col(f"`{source}`").eqNullSafe(F.col("__s"))).withColumn("__copies", copies)
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns if c not in new], *[F.col(f"__{c}").alias(c) for c in new])


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by weights 5, 2 and 1 takes from every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    mixed = with_copies(docs.select("doc_id", "source", word_count().alias("size")), mix_thresholds(docs))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "copies")

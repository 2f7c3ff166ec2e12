"""Shards along a Hilbert curve through several metadata columns.

Each column is quantised to a few levels of about equal weight. The levels of a row are a cell of a
small grid, and a Hilbert curve visits neighbouring cells one after the other. Rows sorted by their
place on the curve and cut into runs therefore span a small range of every column at once, so that
readers that filter on any of them can skip most shards by their minimum and maximum.

Runs are cut by exact row numbers: the sizes of two shards differ by one row at most.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.operators.profile import global_rank

LEVEL_BITS = 4
SHARDS = 40


def hilbert_index(cell: Sequence[int], bits: int) -> int:
    """The place of a grid cell on the Hilbert curve (Skilling's transform of 2004)."""
    axes = list(cell)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for k, value in enumerate(axes):
            if value >> level & 1:
                axes[0] ^= low
            else:
                swap = (axes[0] ^ value) & low
                axes[0] ^= swap
                axes[k] ^= swap
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    turn = 0
    for level in range(bits - 1, 0, -1):
        if axes[-1] >> level & 1:
            turn ^= (1 << level) - 1
    place = 0
    for level in reversed(range(bits)):
        for value in axes:
            place = place << 1 | (value ^ turn) >> level & 1
    return place


def _as_number(docs: DataFrame, name: str) -> Column:
    """A number in the order of the column: of text, the first seven bytes."""
    column = F.col(f"`{name}`")
    if docs.schema[name].dataType.typeName() not in ("string", "binary"):
        return column.cast("double")
    start = F.substring(F.rpad(F.hex(column.cast("binary")), 14, "0"), 1, 14)
    return F.conv(start, 16, 10).cast("double")


def curve_place(docs: DataFrame, columns: Sequence[str], bits: int = LEVEL_BITS) -> Column:
    """The place on the curve of each row of ``docs``, by the quantiles of ``columns``.

    Quantiles come from sketches over all rows. Null is the lowest level.
    """
    steps = [k / (1 << bits) for k in range(1, 1 << bits)]
    numbers = [_as_number(docs, name) for name in columns]
    edges = docs.agg(*[F.percentile_approx(n, steps, 2_000).alias(f"e{k}") for k, n in enumerate(numbers)]).first()
    cell = F.lit(0)
    for number, cuts in zip(numbers, edges, strict=True):
        above = [F.when(number > cut, 1).otherwise(0) for cut in sorted(set(cuts or []))]
        cell = cell * (1 << bits) + sum(above, F.lit(0))
    places = ",".join(str(hilbert_index(c, bits)) for c in product(range(1 << bits), repeat=len(columns)))
    return F.element_at(F.split(F.lit(places), ",").cast("array<int>"), cell + 1)


def assign_shards(docs: DataFrame, columns: Sequence[str], order: Sequence[str], shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the gapless place in the shard, to every row.

    ``order`` breaks ties within a cell, so it should tell rows apart: a cell with a large part of
    all rows is then spread over many tasks. Repeated rows take neighbouring slots, nulls in any
    column sort first, columns called ``shard`` or ``slot`` give way, and an empty table stays empty.
    """
    plain = docs.drop("shard", "slot")
    ranked = global_rank(plain.withColumn("__curve", curve_place(plain, columns)), ["__curve", *order], "__rank")
    rows = ranked.agg(F.max("__rank")).first()[0] or 0
    at = F.col("__rank") - 1
    shard = F.call_function("div", at * shards, F.lit(max(rows, 1))).cast("int")
    first = F.call_function("div", F.col("shard").cast("long") * rows + (shards - 1), F.lit(shards))  # rounded up
    return (ranked.withColumn("shard", shard).withColumn("slot", at - first)
            .drop("__rank", "__curve"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, near in source, language and size.

    Within a cell, documents with equal texts stand together.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return assign_shards(docs, ["source", "lang", "size"], ["text_crc32", "doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source", "lang")

"""Benchmark items inside documents, found by fingerprints of word windows.

Documents are tiled into windows of a few words, and every window of the same size inside an item
gets a fingerprint too. A copy of an item covers at least one whole tile, whatever its place in the
document, so one fingerprint for each tile is enough. The window size follows the item: any copy
with a shingle similarity of 0.75 or more has a run of unchanged words that covers a tile. Short items
have room for no tile at a fixed place, so for them documents get a window at every word.

A fingerprint is a SimHash of 60 bits. Two that differ in three bits at most agree in one of their
four blocks of 15 bits, so a join on the blocks finds all of them. Each hit lines the item up with
the document; the words there are then compared exactly, by five-word shingles and how often each
occurs.

The search moves no text: the benchmark travels to the documents, in blocks of a bounded number of
windows. Only the comparison joins the hits to their documents. Everything is built from DataFrame
functions.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.session import materialize

SPACES = r"[\x20\x09-\x0D]+"
SHINGLE = 5
# Words in a window, by the least number of words of the items that use it. A tile of six words needs a run
# of eleven, and an item of eleven words with another one at its end has only ten.
WINDOW_SIZES = {21: 10, 12: 6, SHINGLE: 5}
# Words from one window of a document to the next, by their size.
STEPS = {10: 10, 6: 6, 5: 1}
MIN_SIMILARITY = 0.75
RADIUS = 3
BROADCAST_ROWS = 200_000

_BLOCKS, _BLOCK_BITS = 4, 15
_LANES = sum(1 << 4 * k for k in range(15))  # fifteen counters of four bits


def word_hashes(text: str) -> Column:
    """One hash for each word of a text, in order. Case is ignored."""
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), SPACES), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _simhash(words: str, size: str) -> Column:
    """The SimHash of a window: each bit is what most hashes of its word pairs have there.

    Pairs tell windows of common words apart better than words do. Fifteen bits are counted at a
    time, in the four-bit lanes of one number.
    """
    word = [F.get(F.col(words), F.lit(k)) for k in range(max(WINDOW_SIZES.values()))]
    hashes = [F.coalesce(a.bitwiseXOR(F.shiftleft(b, 1)), F.lit(0)) for a, b in pairwise(word)]
    bits = F.lit(0).cast("long")
    for bit in range(4):
        ones = reduce(lambda a, b: a + b, [F.shiftrightunsigned(h, bit).bitwiseAND(F.lit(_LANES)) for h in hashes])
        # A majority lifts its lane to 8 or more.
        lifted = ones + F.lit(_LANES) * (7 - F.floor((F.col(size) - 1) / 2))
        bits = bits.bitwiseOR(F.shiftleft(F.shiftrightunsigned(lifted, 3).bitwiseAND(F.lit(_LANES)), bit))
    return F.coalesce(bits, F.lit(0))  # never null, so that no join tests it beforehand


def _blocks(size: Column, simhash: str) -> Column:
    """One join key for each block of a fingerprint: window size, number and bits of the block."""
    return F.array(*[
        F.shiftright(simhash, k * _BLOCK_BITS).bitwiseAND(F.lit((1 << _BLOCK_BITS) - 1))
        + F.lit(k << _BLOCK_BITS) + size.cast("long") * (_BLOCKS << _BLOCK_BITS)
        for k in range(_BLOCKS)])


def _windows(words: str, size: int, step: int) -> Column:
    """The full windows of ``size`` words of a text, every ``step`` words: start, size and words."""
    count = F.floor((F.size(words) - size) / step).cast("int") + 1
    starts = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.struct(
        (at * step).alias("start"), F.lit(size).alias("size"),
        F.array(*[F.get(F.col(words), at * step + k) for k in range(size)]).alias("words")))


def _item_windows(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """Every window of every item, once for each block of its fingerprint."""
    items = benchmark.select(F.col(item).alias("item_id"), word_hashes(text).alias("item")).distinct()
    windows = reduce(lambda rest, use: F.when(F.size("item") >= use[0], _windows("item", use[1], 1)).otherwise(rest),
                     sorted(WINDOW_SIZES.items()), F.lit(None))
    return (items.withColumn("w", F.explode_outer(windows)).where("w IS NOT NULL")
            .select("item_id", "item", F.col("w.start").alias("offset"), F.col("w.size").alias("size"),
                    _simhash("w.words", "w.size").alias("item_print"))
            .withColumn("item_block", F.explode(_blocks(F.col("size"), "item_print"))))


def _shingle_counts(words: str) -> Column:
    count = F.greatest(F.size(words) - SHINGLE + 1, F.lit(0))
    return F.transform(F.slice(F.sequence(F.lit(0), F.greatest(count, F.lit(1))), F.lit(1), count),
                       lambda at: F.xxhash64(*[F.get(F.col(words), at + k) for k in range(SHINGLE)]))


def _weighted_similarity(left: str, right: str) -> Column:
    """Shingles in common over shingles in either, each as often as it occurs."""
    def common(shingle: Column) -> Column:
        return F.least(*[F.size(F.filter(F.col(side), lambda s: s == shingle)) for side in (left, right)])

    both = F.aggregate(F.array_intersect(left, right), F.lit(0), lambda total, s: total + common(s))
    return F.coalesce(F.try_divide(both, F.size(left) + F.size(right) - both), F.lit(0.0))


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The benchmark items that documents hold: ``key``, ``item_id``, ``first_word``, ``similarity``.

    One row for each document and item, at the place of the best match; documents without a leak
    have no row. Items of fewer than five words have no shingle to compare and are never reported, and
    neither are null texts on either side. Repeated rows give one result.
    """
    windows = materialize(_item_windows(benchmark, item, item_text), "benchmark_windows")
    items = windows.select("item_id", "item").distinct()
    parts = max(-(-windows.count() // BROADCAST_ROWS), 1)
    sizes = [r["size"] for r in windows.select("size").distinct().orderBy("size").collect()]
    words = docs.select(F.col(key).alias("key"), word_hashes(text).alias("words"))
    tiles = F.concat(F.array().cast("array<struct<start:int,size:int,words:array<bigint>>>"),
                     *[_windows("words", n, STEPS[n]) for n in sizes])
    # The outer form keeps the optimizer from testing for empty arrays before the hashes are made,
    # which would make them anew for every word. Its null rows match nothing.
    probes = (words.select("key", F.explode_outer(tiles).alias("tile"))
              .select("key", "tile.start", "tile.size", _simhash("tile.words", "tile.size").alias("print"))
              .select("key", "start", "print", F.explode(_blocks(F.col("size"), "print")).alias("block")))
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    found = [
        probes.join(F.broadcast(windows.drop("item", "size").where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)),
                    (F.col("block") == F.col("item_block")) & near)
        .select("key", "item_id", F.greatest(F.col("start") - F.col("offset"), F.lit(0)).alias("first_word"))
        for part in range(parts)]
    places = materialize(reduce(DataFrame.unionAll, found).distinct(), "benchmark_hits")
    there = F.slice("words", F.col("first_word") + 1, F.size("item"))
    candidates = places.join(items, "item_id").join(words, "key").withColumn("there", there)
    scored = (candidates.withColumn("item", _shingle_counts("item")).withColumn("there", _shingle_counts("there"))
              .withColumn("similarity", _weighted_similarity("item", "there")))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("at")))
    return (scored.groupBy("key", "item_id").agg(best.alias("best")).where(F.col("best.similarity") >= MIN_SIMILARITY)
            .select(F.col("key").alias(key), "item_id", (-F.col("best.at")).alias("first_word"), "best.similarity"))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items found in the documents."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"),
                      spark.read.parquet(f"{data_dir}/benchmark.parquet"))

"""How far the sources of a language differ in the words they use.

Every language gets a vocabulary of its own: the terms that stand in at least ``min_docs`` of its
documents. A count vectorizer turns the terms of its texts, gathered by source, into sparse vectors over
it, and sums of those vectors describe the sources. The smoothed shares of a term in two sources, p and
q, differ by (p - q)**2 / q; the sum over all terms compares two sources, and the largest differences
between a source and its whole language name the terms that set it apart.

Shares are integers (parts of a thousand million), so results are exact and equal on every run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import IllegalArgumentException
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.llm import textbytes
from featurelab.session import materialize, output_dir, shuffle_files_freed

PARTS = 1_000_000_000
FITS_LONG = 9_000_000_000  # times PARTS
MIN_DOCS = 3
TOP_TERMS = 200
# The driver holds the vocabulary that a vectorizer fits, and so does every executor. Languages with more
# distinct terms than this get several vectorizers, each for a slice of the terms.
TERMS_AT_ONCE = 5_000_000
CELLS_AT_ONCE = 1 << 21
TEXT_AT_ONCE = 1 << 22  # bytes of text that a task splits at a time
COUNTS_AT_ONCE = 1_000_000  # counts of terms that a task keeps before it writes them
LANGUAGE_FOLDERS = 64

_BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
_NO_LETTERS = "".join(chr(k) for k in (*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)))
_TERMS = "lang string, source string, terms array<string>, times long, layer boolean"


def _term_counts(docs: pa.RecordBatch) -> pa.Table:
    """How often each source has a term (``n``), and in how many of its texts (``docs``)."""
    text = pc.ascii_trim(pc.ascii_lower(docs.column(2)), characters=_NO_LETTERS)
    filled = pc.not_equal(text, "")
    terms = pc.split_pattern_regex(text.filter(filled), pattern=_BETWEEN_TERMS)
    coded = terms.flatten().dictionary_encode()
    langs, sources = (docs.column(k).filter(filled).dictionary_encode() for k in range(2))
    group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
    size = max(1, len(coded.dictionary))
    in_text = np.repeat(np.arange(len(terms)), np.diff(terms.offsets.to_numpy())) * size + coded.indices.to_numpy()
    in_text, n = np.unique(in_text, return_counts=True)
    cell = group[in_text // size] * size + in_text % size
    order = np.argsort(cell)
    cells, first, texts = np.unique(cell[order], return_index=True, return_counts=True)
    group, n = cells // size, np.add.reduceat(n[order], first) if len(first) else n
    return pa.table({
        "lang": langs.dictionary.take(pa.array(group // max(1, len(sources.dictionary)))),
        "source": sources.dictionary.take(pa.array(group % max(1, len(sources.dictionary)))),
        "term": coded.dictionary.take(pa.array(cells % size)), "n": n.astype(np.int64), "docs": texts.astype(np.int64)})


def _added_up(counts: list[pa.Table], keys: list[str]) -> pa.Table:
    sums = pa.concat_tables(counts).group_by(keys, use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
    return sums.select([*keys, "n_sum", "docs_sum"]).rename_columns([*keys, "n", "docs"])


def _gathered(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Add counts up, in as few tables as memory allows."""
    waiting, size = [], 0
    for table in tables:
        waiting.append(table)
        size += len(table)
        if size > COUNTS_AT_ONCE:
            waiting = [_added_up(waiting, ["lang", "source", "term"])]
            size = len(waiting[0])
            if 2 * size > COUNTS_AT_ONCE:
                yield waiting[0]
                waiting, size = [], 0
    if size:
        yield _added_up(waiting, ["lang", "source", "term"])


def _dealt(counts: pa.Table, blocks: int) -> pa.RecordBatch:
    """The counts by block, each term with all its sources in one block."""
    _, _, data, offsets = next(textbytes.slices(counts["term"].combine_chunks().cast(pa.binary()), 1 << 31))
    block = (textbytes.Rolling(data).ranges(offsets[:-1], offsets[1:]) % np.uint64(blocks)).astype(np.int32)
    order = np.argsort(block, kind="stable")
    filled, first = np.unique(block[order], return_index=True)
    counts, packed = counts.take(pa.array(order)).combine_chunks(), []
    for start, end in zip(first, [*first[1:], len(order)], strict=True):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, counts.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(counts.slice(start, end - start))
        packed.append(sink.getvalue().to_pybytes())
    return pa.RecordBatch.from_arrays([pa.array(filled), pa.array(packed, pa.binary())], ["block", "counts"])


def _as_documents(counts: pa.Table, keys: list[str], rows: list[np.ndarray]) -> tuple[list[pa.Array], np.ndarray, pa.Array]:
    """For each value of ``keys`` and each k, a list of the terms at the places ``rows[k]``: keys, k and lists."""
    group = np.zeros(len(counts), np.int64)
    names = []
    for key in keys:
        coded = counts[key].combine_chunks().dictionary_encode()
        names.append(coded.dictionary)
        group = group * len(coded.dictionary) + coded.indices.to_numpy()
    at = np.concatenate(rows)
    row = group[at] * len(rows) + np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    order = np.argsort(row, kind="stable")
    row, first = np.unique(row[order], return_index=True)
    terms = counts["term"].combine_chunks().take(pa.array(at[order]))
    lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(order)), pa.int32()), terms)
    group, columns = row // len(rows), []
    for name in reversed(names):
        columns.insert(0, name.take(pa.array(group % len(name))))
        group //= len(name)
    return columns, row % len(rows), lists


def _written(counts: pa.Table, min_docs: int) -> Iterator[pa.RecordBatch]:
    names = ["lang", "source", "terms", "times", "layer"]
    n = counts["n"].to_numpy()
    bits = [np.flatnonzero(n >> k & 1) for k in range(int(n.max()).bit_length())]
    (langs, sources), bit, terms = _as_documents(counts, ["lang", "source"], bits)
    yield pa.RecordBatch.from_arrays([langs, sources, terms, pa.array(1 << bit), pa.array(np.zeros(len(bit), bool))], names)

    whole = _added_up([counts], ["lang", "term"])
    docs = whole["docs"].to_numpy()
    layers = [np.flatnonzero(docs >= k) for k in range(1, min(min_docs, int(docs.max())) + 1)]
    (langs,), layer, terms = _as_documents(whole, ["lang"], layers)
    yield pa.RecordBatch.from_arrays([langs, pa.nulls(len(layer), pa.string()), terms, pa.array(np.ones(len(layer), np.int64)),
                                      pa.array(np.ones(len(layer), bool))], names)


def with_terms(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """The terms of all texts: runs of ASCII letters and of all characters beyond ASCII, A to Z in lower case.

    A few rows stand for the many texts of a source, as only sums over them matter. Each lists different terms and
    counts ``times``, a power of two, so that a term of 5 occurrences is in the rows for 4 and for 1. Rows marked
    ``layer`` do the same for document frequencies: a term of n documents is in the first n of them, and in no
    more than ``min_docs``, so a vectorizer that is fitted on them finds the terms of at least ``min_docs`` documents.
    """
    blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some = (_term_counts(batch.slice(first, end - first)) for batch in batches
                for first, end, *_ in textbytes.slices(batch.column(2).cast(pa.binary()), TEXT_AT_ONCE))
        for counts in _gathered(some):
            yield _dealt(counts, blocks)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some = (pa.ipc.open_stream(packed.as_buffer()).read_all() for batch in batches for packed in batch.column(1))
        for counts in _gathered(some):
            yield from _written(counts, min_docs)

    dealt = docs.select("lang", "source", "text").mapInArrow(split, "block int, counts binary")
    return dealt.repartition(blocks, "block").mapInArrow(add, _TERMS)


def _slice_counts(terms: DataFrame, min_docs: int) -> tuple[DataFrame, DataFrame] | None:
    """Of the kept terms of one language, (place, term) and (source, place, n); None if it keeps none."""
    vectorizer = CountVectorizer(inputCol="terms", outputCol="vector", minDF=float(min_docs), vocabSize=2**31 - 1)
    try:
        model = vectorizer.fit(terms.where("layer"))
    except IllegalArgumentException as error:
        if "vocabulary size" not in str(error):
            raise
        return None
    path = output_dir(terms.sparkSession, "vocabulary")
    model.save(path)
    vocabulary = terms.sparkSession.read.parquet(f"{path}/data").select(F.posexplode("vocabulary").alias("place", "term"))
    # The terms of a row differ, so each place that a vector fills counts as often as the row.
    sums = (model.transform(terms.where("NOT layer"))
            .select("source", "times", F.explode(F.unwrap_udt("vector")["indices"]).alias("place"))
            .groupBy("source", "place").agg(F.sum("times").alias("n")))
    return vocabulary, sums


def _in_slice(k: int, slices: int) -> Column:
    return F.filter("terms", lambda term: F.pmod(F.xxhash64(term), F.lit(slices)) == k)


def _written_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """The terms of all texts as a table in which a reader of one language, or of its layers, finds them apart.

    Languages share ``LANGUAGE_FOLDERS`` folders, so that any name and any number of them will do.
    """
    terms = with_terms(docs, min_docs).withColumn("folder", _folder(F.col("lang")))
    path = output_dir(docs.sparkSession, "terms")
    with shuffle_files_freed(docs.sparkSession):
        terms.write.partitionBy("layer", "folder").parquet(path)
    return docs.sparkSession.read.schema(terms.schema).parquet(path)


def _folder(lang: Column) -> Column:
    return F.pmod(F.xxhash64(lang), F.lit(LANGUAGE_FOLDERS)).cast("int")


def source_term_counts(docs: DataFrame, min_docs: int = MIN_DOCS,
                       terms_at_once: int = TERMS_AT_ONCE) -> tuple[DataFrame, DataFrame]:
    """The kept terms of each language, and how often each of its sources has them.

    ``docs`` has text, lang and source without nulls. The first table is (lang, part, place, term), where part
    and place number the terms. The second is (lang, part, place, lang_n, cells): the occurrences of a term in
    its language, and a list of (source, n) for the sources that have it.
    """
    spark = docs.sparkSession
    terms = _written_terms(docs, min_docs)
    # The first layers hold every term, so these sizes never cut too few slices. They only decide how many
    # vectorizers share the work; all documents go into each of them.
    sizes = (terms.where("layer").select("lang", F.explode("terms").alias("term"))
             .groupBy("lang").agg(F.approx_count_distinct("term").alias("n"))
             .select("lang", _folder(F.col("lang")).alias("folder"), "n"))
    vocabulary = spark.createDataFrame([], "lang string, part int, place int, term string")
    counts = spark.createDataFrame([], "lang string, part int, place int, lang_n long, cells array<struct<source: string, n: long>>")
    for lang, folder, n in sorted(sizes.collect()):
        slices = n // terms_at_once + 1
        for k in range(slices):
            some = terms.where((F.col("folder") == folder) & (F.col("lang") == lang))
            if slices > 1:
                some = some.withColumn("terms", _in_slice(k, slices))
            found = _slice_counts(some, min_docs)
            if found is not None:
                named = [F.lit(lang).alias("lang"), F.lit(k).alias("part")]
                by_term = found[1].groupBy("place").agg(
                    F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("cells"))
                vocabulary = vocabulary.unionByName(found[0].select(*named, "place", "term"))
                counts = counts.unionByName(materialize(by_term.select(*named, "place", "lang_n", "cells"), "term_counts"))
    return vocabulary, counts


def _share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term that occurs ``n`` times, in parts of a thousand million, from 1 up."""
    count, size = n + F.lit(1).cast("long"), total + terms
    return F.when(count < FITS_LONG, F.call_function("div", count * PARTS, size)).otherwise(
        F.call_function("div", count.cast("decimal(20,0)") * PARTS, size)) + 1


def _shares(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The same for arrays."""
    if len(counts) and counts.max() >= FITS_LONG:
        return np.array([PARTS * (int(n) + 1) // int(s) + 1 for n, s in zip(counts, sizes, strict=True)], np.int64)
    return PARTS * (counts + 1) // sizes + 1


def _pair_sums(groups: dict[str, list[tuple[str, int]]]):
    """A function for Arrow batches of (lang, sources, counts) that sums the differences of all pairs of sources.

    ``groups`` lists the sources of each language, each with the total of its counts plus the number of terms.
    Every task returns one row for a pair of sources of a language, however many terms it saw.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            lengths = np.diff(batch.column(1).offsets.to_numpy())
            holders, counts = batch.column(1).flatten(), batch.column(2).flatten().to_numpy()
            row = np.repeat(np.arange(len(lengths)), lengths)
            for lang in set(langs):
                names = pa.array([name for name, _ in groups[lang]], pa.string())
                sizes = np.array([size for _, size in groups[lang]], np.int64)
                missing = _shares(np.zeros(len(sizes), np.int64), sizes)
                total = sums.setdefault(lang, np.zeros((len(sizes), len(sizes)), np.int64))
                rows = np.flatnonzero(langs == lang)
                step = max(1, CELLS_AT_ONCE // len(sizes))
                for first in range(0, len(rows), step):
                    some = rows[first: first + step]
                    line = np.full(len(langs), -1)
                    line[some] = np.arange(len(some))
                    here = np.flatnonzero(line[row] >= 0)
                    places = pc.index_in(holders.take(pa.array(here)), value_set=names).to_numpy(zero_copy_only=False)
                    table = np.repeat(missing[:, None], len(some), axis=1)
                    table[places, line[row[here]]] = _shares(counts[here], sizes[places])
                    for k, q in enumerate(table):
                        gap = table - q
                        total[:, k] += (gap * gap // q).sum(axis=1)
        for lang, total in sums.items():
            names = [name for name, _ in groups[lang]]
            a, b = np.nonzero(~np.eye(len(names), dtype=bool))
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(a), pa.string()), "source": pa.array([names[k] for k in a], pa.string()),
                "item": pa.array([names[k] for k in b], pa.string()), "value": pa.array(total[a, b], pa.int64())})

    return compute


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS,
                      terms_at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """How the sources of each language differ: (lang, source, part, item, value, rank).

    Part ``pair`` compares a source with each other source of its language. Part ``term`` lists up to ``top``
    terms that the source uses more than its language does. The larger the value, the larger the difference;
    ranks start at 1, and items break ties.

    Nulls in text, lang and source count as empty text. A source without kept terms is compared as one that
    lacks every term; a language without kept terms gives pairs of value 0. Repeated rows count each time.
    Other columns are ignored, and no documents give no rows. The pairs of sources are a result of this
    report, so a task holds one number for each; sources are expected in thousands, not millions.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    vocabulary, by_term = source_term_counts(docs, min_docs, terms_at_once)
    sizes = by_term.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("lang_n").alias("lang_total"))
    sums = by_term.select("lang", F.inline("cells")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    totals = materialize(
        docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left")
        .join(sizes, "lang", "left").na.fill(0, ["total", "v", "lang_total"]), "source_totals")

    groups: dict[str, list[tuple[str, int]]] = {}
    for r in totals.orderBy("lang", "source").collect():
        groups.setdefault(r["lang"], []).append((r["source"], r["total"] + r["v"]))
    sums = (by_term.select("lang", F.col("cells.source").alias("sources"), F.col("cells.n").alias("counts"))
            .mapInArrow(_pair_sums(groups), "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    other = totals.select("lang", F.col("source").alias("item"))
    pairs = (totals.select("lang", "source").join(other, "lang").where("source <> item")
             .join(sums, ["lang", "source", "item"], "left").na.fill(0, ["value"]))

    p, q = _share(F.col("n"), F.col("total"), F.col("v")), _share(F.col("lang_n"), F.col("lang_total"), F.col("v"))
    terms = (by_term.select("lang", "part", "place", "lang_n", F.inline("cells")).join(totals, ["lang", "source"])
             .select("lang", "source", "part", "place", p.alias("p"), q.alias("q")).where("p > q")
             .withColumn("value", F.expr("(p - q) * (p - q) div q")))

    # Only terms that can be among the first, ties included, need their names.
    group = Window.partitionBy("lang", "source")
    first = terms.withColumn("rank", F.rank().over(group.orderBy(F.desc("value")))).where(F.col("rank") <= top)
    named = first.join(vocabulary, ["lang", "part", "place"]).select("lang", "source", F.col("term").alias("item"), "value")
    order = group.orderBy(F.desc("value"), "item")
    ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return (pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair"))
            .unionByName(ranked.withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of all documents differ, language by language."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))

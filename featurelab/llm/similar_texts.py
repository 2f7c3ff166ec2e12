"""Exact similarity join of documents on word shingles, by counting shared rare shingles.

Two documents link when their sets of five-word shingles have a Jaccard similarity of at least 0.75.
Such documents share most of their shingles, so they share some even of their rarest quarter. The
join therefore looks at inverted lists of rare shingles only: it merges these short lists, counts how
often two documents meet, and keeps pairs that meet often enough (T-occurrence). The long lists of
frequent shingles are never merged. They are probed for the pairs that are left, by binary search in
the sorted set of the other document, which gives the exact similarity.

How frequent a shingle is comes from a table of counts of a fixed size that covers all documents.
Shingles that fall into one cell share a count; this can only change the speed, since any order that
all documents agree on finds all pairs.

Equal sets are one node from the start. The lists first link each document to the most typical one in
its lists, which joins large groups of near copies by few comparisons; then all pairs that still lie in
different groups are counted and compared, so that no link is lost. How often two documents must meet
depends on the sizes of both. The lists of many documents are merged only for those that are in enough of
them to have a partner there; pairs that also meet in a list of few documents are found in that list. So the
outlying members of a large group, whose rare shingles are mostly their own, are not paired with all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from featurelab.llm import textbytes
from featurelab.session import materialize

SHINGLE = 5
SIMILARITY = 75  # percent
CELL_BITS = 20
_PART_BITS = 16
BITMAP_BITS = 23
FEW = 64  # documents in a list that is merged for all of them


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text. Case is ignored for A to Z only."""
    for _, _, data, offsets in textbytes.slices(column):
        starts, ends, first = textbytes.words(data, offsets)
        hashes, at = textbytes.shingles(textbytes.Rolling(data, lower_case=True).ranges(starts, ends), first, SHINGLE)
        bounds = np.searchsorted(at, first)
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(hashes[low:high])


def _node(shingles: np.ndarray) -> int:
    """The number that stands for a set."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _needed(n: int) -> int:
    """How often documents of ``n`` shingles must meet in the short lists."""
    return 1 + n // 12


def _needed_column(n: str) -> Column:
    return F.floor(F.col(n) / 12) + 1


def _meetings_needed() -> Column:
    """How often documents of ``n_a`` and ``n_b`` shingles must meet in the short lists to be similar.

    Similar sets share at least ``SIMILARITY / (100 + SIMILARITY)`` of the sum of their sizes. Only so many
    of these shingles can be missing from the lists as the document with more frequent shingles leaves out.
    """
    common = F.ceil(SIMILARITY * (F.col("n_a") + F.col("n_b")) / (100 + SIMILARITY))
    left_out = [F.greatest(F.ceil(SIMILARITY * F.col(n) / 100) - _needed_column(n), F.lit(0)) for n in ("n_a", "n_b")]
    return common - F.greatest(*left_out)


def _sets_and_counts(docs: DataFrame) -> DataFrame:
    """One row for each document with its node, and rows with the counts of shingles of each task."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, np.uint32)
        names = ["key", "n", "node", "part", "counts"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        for batch in batches:
            n, nodes = [], []
            for shingles in shingle_sets(batch.column(1)):
                n.append(len(shingles))
                nodes.append(_node(shingles) if len(shingles) else None)
                np.add.at(counts, shingles >> np.uint64(64 - CELL_BITS), 1)
            rows = len(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, types[1]), pa.array(nodes, types[2]), pa.nulls(rows, types[3]), pa.nulls(rows, types[4])], names)
        parts = counts.reshape(-1, 1 << _PART_BITS)
        packed = [zstandard.compress(p.tobytes(), 1) for p in parts]
        yield pa.RecordBatch.from_arrays(
            [*(pa.nulls(len(parts), t) for t in types[:3]), pa.array(range(len(parts)), types[3]), pa.array(packed, types[4])], names)

    return docs.mapInArrow(read, "key bigint, n bigint, node bigint, part int, counts binary")


def _frequencies(found: DataFrame) -> np.ndarray:
    """The counts of all tasks together: a few megabytes, however many documents there are."""
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                counts = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint32)
                sums[part] = sums.get(part, 0) + counts.astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["part", "counts"])

    parts = 1 << (CELL_BITS - _PART_BITS)
    sums = found.where("part IS NOT NULL").select("part", "counts").repartition(parts, "part").mapInArrow(total, "part int, counts binary")
    out = np.zeros((parts, 1 << _PART_BITS), np.int64)
    for row in sums.collect():
        out[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return np.minimum(out.ravel(), (1 << 32) - 1).astype(np.uint32)


def _short_lists(docs: DataFrame, frequency: np.ndarray, buckets: int) -> DataFrame:
    """The rare shingles that at least two nodes share: ``shingle``, ``node``, ``n`` and ``size``, the nodes in its list."""
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, hashes, nodes, sizes = set(), [], [], []
            for shingles in shingle_sets(batch.column(0)):
                n = len(shingles)
                node = _node(shingles) if n else None
                if not n or node in seen:
                    continue
                seen.add(node)
                length = n - -(-SIMILARITY * n // 100) + _needed(n)
                if length < n:
                    rare = frequency[shingles >> np.uint64(64 - CELL_BITS)].astype(np.uint64) << np.uint64(32)
                    rare |= shingles & np.uint64(0xFFFFFFFF)
                    shingles = shingles[np.argpartition(rare, length)[:length]]
                hashes.append(shingles)
                nodes.append(np.full(len(shingles), node, np.int64))
                sizes.append(np.full(len(shingles), n, np.int64))
            if not hashes:
                continue
            rows = np.stack([np.concatenate(hashes).view(np.int64), np.concatenate(nodes), np.concatenate(sizes)], axis=1)
            bucket = (rows[:, 0].view(np.uint64) % np.uint64(buckets)).astype(np.int64)
            rows = rows[np.argsort(bucket, kind="stable")]
            sizes = np.bincount(bucket, minlength=buckets)
            parts = np.split(rows, np.cumsum(sizes)[:-1])
            # Column by column, as the nodes come in runs.
            packed = [zstandard.compress(np.ascontiguousarray(p.T).tobytes(), 1) for p in parts if len(p)]
            yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(sizes), pa.int32()), pa.array(packed, pa.binary())], ["bucket", "rows"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for bucket, rows in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                kept.setdefault(bucket, []).append(np.frombuffer(zstandard.decompress(rows.as_py()), np.int64).reshape(3, -1).T)
        for parts in kept.values():
            rows = np.concatenate(parts)
            parts.clear()
            rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
            new = np.ones(len(rows), bool)
            new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
            rows = rows[new]
            _, sizes = np.unique(rows[:, 0], return_counts=True)
            sizes = np.repeat(sizes, sizes)
            rows, sizes = rows[sizes > 1], sizes[sizes > 1]
            yield pa.RecordBatch.from_arrays([*(pa.array(rows[:, k]) for k in range(3)), pa.array(sizes)], ["shingle", "node", "n", "size"])

    return (docs.select("text").mapInArrow(post, "bucket int, rows binary").repartition(buckets, "bucket")
            .mapInArrow(shared, "shingle bigint, node bigint, n bigint, size bigint"))


def _sets_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingle sets of the wanted nodes, from one more reading of the texts.

    A bitmap of fixed size tells the tasks which nodes may be wanted, so that few others are moved.
    """
    place = F.col("node").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))
    # One row for each 4 KB of the bitmap; the sizes of both are constants.
    pieces = (wanted.groupBy(F.bitmap_bucket_number(place + 1).alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place + 1)).alias("bits")).collect())
    bitmap = np.zeros(((1 << BITMAP_BITS) // 32768, 4096), np.uint8)
    for row in pieces:
        bitmap[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    bitmap = bitmap.ravel()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for shingles in shingle_sets(batch.column(0)):
                node = _node(shingles)
                at = node & ((1 << BITMAP_BITS) - 1)
                if len(shingles) and bitmap[at >> 3] >> (at & 7) & 1:
                    found[node] = shingles.tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.binary())], ["node", "shingles"])

    return (docs.select("text").mapInArrow(read, "node bigint, shingles binary").join(wanted, "node", "left_semi")
            .groupBy("node").agg(F.any_value("shingles").alias("shingles")))


@F.arrow_udf(BooleanType())
def _similar(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether each pair of sets is similar: probe the larger set for every shingle of the smaller."""
    out = []
    for a, b in zip(left, right, strict=True):
        few, many = sorted((np.frombuffer(s.as_buffer(), np.uint64) for s in (a, b)), key=len)
        common = int((many[np.minimum(np.searchsorted(many, few), len(many) - 1)] == few).sum())
        out.append(100 * common >= SIMILARITY * (len(few) + len(many) - common))
    return pa.array(out)


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of nodes whose sets are similar."""
    left, right = (sets.select(F.col("node").alias(c), F.col("shingles").alias(f"set_{c}")) for c in ("a", "b"))
    return pairs.join(left, "a").join(right, "b").where(_similar("set_a", "set_b")).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node`` and ``group``.

    Every round links a node's neighbours to the smallest of them, which halves long chains, until
    nothing changes. Links stay in the shared folder and never pass through the driver.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        # Larger neighbours of a node, and the node itself, go to its smallest neighbour.
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Smaller neighbours of a node, and the node itself, go to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        links = materialize(small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
                            .unionAll(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("group"))
        before = state


def _possible(met: str) -> Column:
    """Whether two nodes can be similar by their sizes, and by the number of lists that each is in."""
    sizes = 100 * F.least("n_a", "n_b") >= SIMILARITY * F.greatest("n_a", "n_b")
    return sizes & (F.least(f"{met}_a", f"{met}_b") >= _meetings_needed())


def _counted(meetings: DataFrame, met: str, elsewhere: str | None = None) -> DataFrame:
    """Pairs that meet often enough in lists of which each node is in ``met``, or may do so with the lists ``elsewhere``."""
    more = F.least(f"{elsewhere}_a", f"{elsewhere}_b") if elsewhere else F.lit(0)
    counted = meetings.where(_possible(met)).groupBy("a", "b", "n_a", "n_b").agg((F.count("*") + F.any_value(more)).alias("meetings"))
    return counted.where(F.col("meetings") >= _meetings_needed()).select("a", "b")


def _as(side: str) -> list[Column]:
    """The columns of a node in the lists as one side of a pair."""
    return [F.col("node").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("n", "met", "met_many"))]


def similar_nodes(docs: DataFrame, nodes: DataFrame, frequency: np.ndarray) -> DataFrame:
    """Groups of linked nodes: ``node`` and ``group``, for nodes with at least one link."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lists = materialize(_short_lists(docs, frequency, buckets), "short_lists")
    # A node that rarely meets any other has no partner. The most typical nodes have few shingles outside long lists.
    often = (lists.groupBy("node", "n").agg(F.count("*").alias("met"), (F.sum(F.log2("size")) / F.col("n")).alias("typical"),
                                         F.count_if(F.col("size") > FEW).alias("met_many"))
             .where(F.col("met") >= _needed_column("n")))
    often = materialize(often, "candidate_nodes")
    lists = lists.select("shingle", "node", "n", (F.col("size") > FEW).alias("many"))
    lists = materialize(lists.join(often, ["node", "n"]), "candidate_lists")
    sets = materialize(_sets_of(docs, often.select("node")), "candidate_sets")

    top = lists.groupBy("shingle").agg(F.max(F.struct("typical", "node", "n", "met", "met_many")).alias("top"))
    top = top.select("shingle", "top.*").select("shingle", *_as("b"))
    # Lists differ in their most typical node, so half of the meetings do here.
    first = lists.select("shingle", *_as("a")).join(top, "shingle").where("a <> b").where(_possible("met"))
    first = first.groupBy("a", "b", "n_a", "n_b").agg(F.count("*").alias("meetings")).where(2 * F.col("meetings") >= _meetings_needed())
    first = materialize(first.select("a", "b"), "first_pairs")
    links = materialize(_links(first, sets), "first_links")

    groups = components(links)
    placed = materialize(lists.drop("typical").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node")), "placed_lists")
    # In each list, all that lie outside its largest group meet all of other groups.
    sizes = placed.groupBy("shingle", "group").agg(F.count("*").alias("size"))
    main = (sizes.groupBy("shingle").agg(F.max(F.struct("size", "group")).alias("main"), F.count("*").alias("groups"))
            .where("groups > 1").select("shingle", F.col("main.group").alias("main")))
    several = placed.join(main, "shingle")
    outside = several.where("group <> main").select("shingle", "many", *_as("a"), F.col("group").alias("group_a"))
    others = several.select("shingle", "many", *_as("b"), F.col("group").alias("group_b"), "main")
    # Which of the two lies outside differs from list to list.
    pair = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    ordered = [f(f"{c}_a", f"{c}_b").alias(f"{c}_{side}") for c in ("n", "met", "met_many")
               for f, side in ((F.least, "a"), (F.greatest, "b"))]

    def met_in(lists: str) -> DataFrame:
        return (outside.where(lists).drop("many").join(others.where(lists).drop("many"), "shingle")
                .where("group_a <> group_b AND (group_b = main OR a < b)").select(*pair, *ordered))

    rest = _counted(met_in("NOT many"), "met", elsewhere="met_many").unionAll(_counted(met_in("many"), "met_many")).distinct()
    rest = materialize(rest.join(first.select(*pair), ["a", "b"], "left_anti"), "other_pairs")
    return components(links.unionAll(_links(rest, sets)))


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: the key, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest key that can be reached by links, the document's own included.
    Texts without a word, null ones too, have no shingles and link with nothing; texts of fewer words
    than a shingle have one, their whole sequence. Repeated rows are equal sets. The key must be a
    whole number; other columns are ignored, and an empty table gives an empty result.
    """
    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))
    found = materialize(_sets_and_counts(source), "shingle_counts")
    nodes = found.where("part IS NULL").select("key", "n", "node")
    groups = similar_nodes(source, nodes, _frequencies(found))
    # Equal sets first, so that a group of copies is one row when groups are joined.
    copies = nodes.where("node IS NOT NULL").groupBy("node").agg(F.min("key").alias("least"))
    placed = materialize(copies.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node")), "placed_nodes")
    smallest = placed.groupBy("group").agg(F.min("least").alias("component_id"))
    component = placed.join(smallest, "group").select("node", "component_id")
    return (nodes.join(component, "node", "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "key").alias("component_id")))


def document_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))

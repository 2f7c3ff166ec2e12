"""Removal of long byte strings that occur more than once, within a text or across texts.

A byte goes if it lies in any string of ``LENGTH`` bytes that also starts elsewhere. A sorted list of
all suffixes would put equal strings side by side, but has an entry for every byte. Here only suffixes
at the places of a difference cover are kept, one in sixteen. Any two places of any two texts have a
common distance, below the period of the cover, at which both are in the cover, so two equal strings
always meet in some pair of cover suffixes.

The cover suffixes are dealt to blocks by the hash of their first bytes, and each block is sorted by
itself, in the memory of one task. Long ties are settled by ranks of the cover suffixes, not by reading
on: as only strings up to a fixed length matter, the rank of a suffix is the hash of a window of it. A
short window tells where a repeat is possible, and a long one that all strings inside repeat. Only
starts near the ends of repeats are left undecided, and those go through the same blocks once more, one
entry for each start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm import textbytes
from featurelab.llm.keyfilter import KeyFilter
from featurelab.session import materialize

LENGTH = 400
PERIOD = 273
# A perfect difference set: every distance from 1 to 272 is the difference, modulo 273, of one pair.
COVER = (1, 2, 4, 8, 16, 32, 64, 91, 117, 128, 137, 182, 195, 205, 234, 239, 256)
SHORT = LENGTH - PERIOD + 1  # inside every string of LENGTH bytes, from a place of the cover on
LONG = LENGTH + PERIOD - 1  # holds PERIOD strings of LENGTH bytes

# A text has fewer than 2**31 bytes, as a cell of a table holds no more.
_ENTRY = np.dtype([("rank", np.uint64), ("key", np.int64), ("place", np.int32), ("more", np.uint64), ("tied", np.uint8)])


def _pack(entries: np.ndarray) -> bytes:
    """Entries column by column, which leaves little but the ranks to store."""
    columns = [entries["rank"], np.diff(entries["key"], prepend=0), entries["place"], entries["more"], entries["tied"]]
    return zstandard.compress(b"".join(np.ascontiguousarray(c).tobytes() for c in columns), 1)


def _unpack(packed: bytes) -> np.ndarray:
    data = zstandard.decompress(packed)
    n = len(data) // 29
    entries = np.empty(n, _ENTRY)
    entries["rank"] = np.frombuffer(data, np.uint64, n)
    entries["key"] = np.cumsum(np.frombuffer(data, np.int64, n, 8 * n))
    entries["place"] = np.frombuffer(data, np.int32, n, 16 * n)
    entries["more"] = np.frombuffer(data, np.uint64, n, 20 * n)
    entries["tied"] = np.frombuffer(data, np.uint8, n, 28 * n)
    return entries


def _ties(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the entries that share their rank, sorted, and which equal the one before in full.

    The second array has one entry more, so that from the second on it speaks of the one after.
    """
    order = np.argsort(entries["rank"])
    rank = entries["rank"][order]
    same = np.zeros(len(entries) + 1, bool)
    same[1:-1] = rank[1:] == rank[:-1]
    tied = order[same[1:] | same[:-1]]
    few = entries[tied]
    at = np.lexsort((few["place"], few["key"], few["more"], few["rank"]))
    tied, few = tied[at], few[at]
    full = np.zeros(len(few) + 1, bool)
    full[1:-1] = (few["rank"][1:] == few["rank"][:-1]) & (few["more"][1:] == few["more"][:-1]) & (few["more"][1:] > 0)
    return tied, full


# How a place repeats, in the lowest two bits beside it: its short window, its long one (and whether it
# is the first of those), or the string that starts there.
SHORTLY, WHOLE, FIRST, STRING = 0, 1, 3, 2


def _marked(places: np.ndarray, how: np.ndarray | int) -> np.ndarray:
    return places.astype(np.int64) << 2 | how


def _by_text(keys: np.ndarray, places: np.ndarray) -> list[pa.Array]:
    """One row for each text: its key and the list of its places."""
    order = np.argsort(keys, kind="stable")
    keys, first = np.unique(keys[order], return_index=True)
    return [pa.array(keys), pa.ListArray.from_arrays(pa.array(np.append(first, len(order)), pa.int32()), pa.array(places[order]))]


def _by_share(keys: np.ndarray, places: np.ndarray, shares: int) -> pa.RecordBatch:
    """One row for each share of the texts, with the keys and places packed."""
    share = (textbytes.mix(keys.view(np.uint64)) % np.uint64(shares)).astype(np.int32)
    order = np.lexsort((places, keys, share))
    filled, first = np.unique(share[order], return_index=True)
    packed = [zstandard.compress(np.diff(np.stack([keys[part], places[part]]), axis=1, prepend=0).tobytes(), 1)
              for part in np.split(order, first[1:])] if len(order) else []
    return pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array(packed, pa.binary())], ["share", "found"])


def _dealt(entries: np.ndarray, blocks: int) -> pa.RecordBatch:
    """The entries of one slice of texts by block, and what the slice can answer by itself.

    Of entries that tie in full within the slice only the first goes on, so that a string that fills
    much of the corpus reaches its block once from each slice.
    """
    tied, full = _ties(entries)
    entries["tied"][tied] = full[1:] & ~full[:-1]
    goes = np.ones(len(entries), bool)
    goes[tied[full[:-1]]] = False
    known = _by_text(entries["key"][~goes], _marked(entries["place"][~goes], WHOLE))
    entries = entries[goes]
    block = (entries["rank"] % np.uint64(blocks)).astype(np.int32)
    order = np.argsort(block, kind="stable")
    filled, first = np.unique(block[order], return_index=True)
    packed = [_pack(part) for part in np.split(entries[order], first[1:])] if len(entries) else []
    n, m = len(filled), len(known[0])
    return pa.RecordBatch.from_arrays([
        pa.concat_arrays([pa.array(filled, pa.int32()), pa.array(known[0].to_numpy() % blocks, pa.int32())]),
        pa.concat_arrays([pa.array(packed, pa.binary()), pa.nulls(m, pa.binary())]),
        pa.concat_arrays([pa.nulls(n, pa.int64()), known[0]]),
        pa.concat_arrays([pa.nulls(n, known[1].type), known[1]])], ["block", "entries", "key", "places"])


def _blocks(dealt: DataFrame, blocks: int, shares: int) -> DataFrame:
    """Sort each block and tell for each text which of its places have an equal elsewhere.

    The places of a text lie in many blocks, and in more of them the more blocks there are. So a block does
    not give a row for each of its texts, but packs its places by share of the texts, and each share is
    unpacked in one task.
    """
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            known = batch.filter(batch.column(1).is_null())
            if known.num_rows:
                sizes = known.column(3).value_lengths().to_numpy()
                yield _by_share(np.repeat(known.column(2).to_numpy(), sizes), known.column(3).flatten().to_numpy(), shares)
            for block, entries in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if entries.is_valid:
                    waiting.setdefault(block, []).append(_unpack(entries.as_py()))
        while waiting:
            entries = np.concatenate(waiting.popitem()[1])
            tied, full = _ties(entries)
            how = np.where(entries["tied"] > 0, FIRST, -1)  # has copies in its own slice, if nowhere else
            whole = full[1:] | full[:-1] | (how[tied] > 0)
            how[tied] = np.where(whole, np.where(full[:-1], WHOLE, FIRST), SHORTLY)
            found = how >= 0
            yield _by_share(entries["key"][found], _marked(entries["place"][found], how[found]), shares)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[bytes]] = {}
        for batch in batches:
            for share, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                waiting.setdefault(share, []).append(found)
        while waiting:
            parts = [np.frombuffer(zstandard.decompress(p), np.int64).reshape(2, -1).cumsum(axis=1) for p in waiting.popitem()[1]]
            yield pa.RecordBatch.from_arrays(_by_text(*np.concatenate(parts, axis=1)), ["key", "places"])

    return (dealt.repartition(blocks, "block").mapInArrow(sort, "share int, found binary")
            .repartition(shares, "share").mapInArrow(gather, "key bigint, places array<bigint>"))


_DEALT = "block int, entries binary, key bigint, places array<bigint>"


def _cover_places(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the cover suffixes of a slice start, if a short window fits in, and the text of each."""
    residues = np.zeros(PERIOD, bool)
    residues[list(COVER)] = True
    sizes = np.diff(offsets)
    place = np.arange(offsets[-1], dtype=np.int32)  # the work arrays of a task count, as many tasks share a machine
    place -= np.repeat(offsets[:-1].astype(np.int32), sizes)
    place %= PERIOD
    at = np.flatnonzero(residues[place])
    row = np.searchsorted(offsets, at, side="right") - 1
    fits = offsets[row + 1] - at >= SHORT
    return at[fits], row[fits]


def _cover_entries(docs: DataFrame, blocks: int) -> DataFrame:
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for low, high, data, offsets in textbytes.slices(batch.column(1)):
                at, row = _cover_places(offsets)
                rolling = textbytes.Rolling(data)
                entries = np.empty(len(at), _ENTRY)
                entries["rank"] = rolling.ranges(at, at + SHORT)
                entries["key"] = keys[low:high][row]
                entries["place"] = at - offsets[row]
                fits = offsets[row + 1] - at >= LONG
                entries["more"] = entries["tied"] = 0
                # All 64 bits: many texts may share a short window, and then only these tell them apart.
                entries["more"][fits] = np.maximum(rolling.ranges(at[fits], at[fits] + LONG), np.uint64(1))
                yield _dealt(entries, blocks)

    return docs.mapInArrow(deal, _DEALT)


def _read(places: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    values = places.values.to_numpy()
    return values >> 2, values & 3


def _covered(size: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``size`` bytes lie within ``length`` bytes from any of the starts."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, np.clip(starts, 0, size), 1)
    np.add.at(steps, np.clip(starts + length, 0, size), -1)
    return np.cumsum(steps[:-1]) > 0


def _open_entries(docs: DataFrame, blocks: int) -> DataFrame:
    """An entry for each start that a short repeat leaves undecided, from texts with their repeats.

    What repeats as a whole is known, but an undecided string may equal a part of it. So the first text
    that holds such a repeat gives its starts as well, and the other copies do not.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = [np.empty(0, _ENTRY)], 0
            for key, text, places in zip(*(batch.column(k) for k in range(3)), strict=True):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                starts = len(data) - LENGTH + 1
                if starts < 1:
                    continue
                places, how = _read(places)
                whole, first = how & WHOLE > 0, how == FIRST
                undecided = _covered(starts, places - PERIOD + 1, PERIOD) & ~_covered(starts, places[whole], PERIOD)
                at = np.flatnonzero(undecided | _covered(starts, places[first], PERIOD))
                entries = np.zeros(len(at), _ENTRY)
                entries["rank"] = textbytes.Rolling(data).ranges(at, at + LENGTH)
                entries["key"], entries["place"], entries["more"] = key.as_py(), at, 1
                found.append(entries)
                size += len(at)
                if size > 250_000:
                    yield _dealt(np.concatenate(found), blocks)
                    found, size = [np.empty(0, _ENTRY)], 0
            yield _dealt(np.concatenate(found), blocks)

    return docs.mapInArrow(deal, _DEALT)


def _cut(docs: DataFrame) -> DataFrame:
    """Remove the bytes of all repeats from texts with their places."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans = [], [], []
            for text, places in zip(batch.column(1), batch.column(2), strict=True):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                gone = np.zeros(len(data), bool)
                if places.is_valid and len(data):
                    at, how = _read(places)
                    gone = _covered(len(data), at[how & WHOLE > 0], LONG) | _covered(len(data), at[how == STRING], LENGTH)
                kept.append(data[~gone].tobytes())
                removed.append(int(gone.sum()))
                spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                ["key", "kept", "n_removed", "n_spans"])

    return docs.mapInArrow(cut, "key bigint, kept binary, n_removed bigint, n_spans bigint")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of each text: the key, ``kept`` (bytes), ``n_removed`` and ``n_spans``.

    Texts are UTF-8 bytes, a null text is an empty one, and strings are judged on the texts as given. A
    cut may fall within a character. The key must be a whole number that tells texts apart; fully
    repeated rows count as two texts, so what is long enough in them goes from both. Other columns are
    ignored, and an empty table gives an empty result.
    """
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = 4 * shares
    source = docs.select(F.col(key).cast("long").alias("key"),
                         F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))

    cover = materialize(_blocks(_cover_entries(source, blocks), blocks, shares), "cover_repeats")
    suspect = KeyFilter(cover, "key").maybe("key")
    open_texts = source.where(suspect).join(cover, "key").select("key", "text", "places")
    strings = _blocks(_open_entries(open_texts, blocks), blocks, shares).select(
        "key", F.transform("places", lambda p: p.bitwiseAND(F.lit(~3)).bitwiseOR(F.lit(STRING))).alias("places"))
    whole = cover.select("key", F.filter("places", lambda p: p.bitwiseAND(F.lit(WHOLE)) > 0).alias("places"))
    repeats = materialize(whole.where(F.size("places") > 0).unionAll(strings), "repeats")

    places = F.flatten(F.collect_list("places")).alias("places")
    marked = source.withColumn("marked", KeyFilter(repeats, "key").maybe("key"))
    clean = marked.where("NOT marked").select("key", "text", F.lit(None).cast("array<bigint>").alias("places"))
    cut = marked.where("marked").join(repeats.groupBy("key").agg(places), "key", "left").select("key", "text", "places")
    return _cut(clean.unionAll(cut)).withColumnRenamed("key", key)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and the hash of what is left."""
    left = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))

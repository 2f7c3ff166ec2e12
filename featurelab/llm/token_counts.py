"""Exact token counts of a byte-level BPE vocabulary, without a tokenizer library in the tasks.

A text is cut at its special strings, then into pre-tokens by the vocabulary's split pattern. Each
distinct pre-token of a batch is encoded once. Its symbols lie in one flat array together with
those of all the others, and every round merges, in every sequence at the same time, all places of
the sequence's lowest-ranked pair; a sequence is done when no pair of it has a rank. What is left
of each sequence is its number of tokens.

The vocabulary is read by the driver from a ``tokenizers`` JSON file and travels with the tasks;
its size is that of the file, whatever the size of the corpus.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.arrowmap import with_columns_from_text

# The split pattern of byte-level BPE: contractions, then words, numbers and other signs, each with
# the space before it, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PARTS = 400_000
TEXTS_AT_ONCE = 512

_ID_BITS = 21


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable}
    rest = (b for b in range(256) if b not in set(printable))
    return letters | {chr(256 + k): b for k, b in enumerate(rest)}


class Vocabulary:
    """Merge ranks as sorted arrays, and the special strings, of one byte-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, split = spec["model"], spec.get("pre_tokenizer") or {}
        plain = not spec.get("normalizer") and not split.get("add_prefix_space") and split.get("use_regex", True)
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or not plain:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError(f"{path} has special tokens that take in white space or whole words")
        ids = model["vocab"]
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.bytes = np.zeros(256, np.int64)
        for letter, b in _byte_letters().items():
            self.bytes[b] = ids[letter]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([ids[a] << _ID_BITS | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)  # by rank
        self.none = len(pairs)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols; ``none`` where no merge joins them."""
        wanted = left << _ID_BITS | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], self.none)


def merged_lengths(pieces: list[bytes], vocabulary: Vocabulary) -> np.ndarray:
    """The number of tokens of each pre-token (none may be empty)."""
    none = vocabulary.none
    out = np.fromiter(map(len, pieces), np.int64, len(pieces))
    number = np.repeat(np.arange(len(pieces)), out)
    symbols = vocabulary.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
    ranks = np.append(vocabulary.ranks_of(symbols[:-1], symbols[1:]), none)  # of a symbol and the next one
    ranks[:-1][number[:-1] != number[1:]] = none
    while len(symbols):
        first = np.flatnonzero(np.diff(number, prepend=-1))
        sizes = np.diff(np.append(first, len(number)))
        lowest = np.minimum.reduceat(ranks, first)
        out[number[first]] = sizes
        wanted = np.repeat(lowest, sizes)
        hit = (ranks == wanted) & (wanted < none)
        after = np.append(False, hit[:-1])
        if (hit & after).any():
            # In a run such as "aaa" two hits share a symbol: take every other one, from the left.
            at = np.arange(len(hit))
            hit &= (at - np.maximum.accumulate(np.where(hit & ~after, at, 0))) % 2 == 0
            after = np.append(False, hit[:-1])
        symbols[hit] = vocabulary.merged[wanted[hit]]
        keep = ~after & (wanted < none)
        symbols, number, ranks, hit = symbols[keep], number[keep], ranks[keep], hit[keep]
        changed = hit.copy()
        changed[:-1] |= hit[1:]
        changed = np.flatnonzero(changed)
        ranks[changed] = none
        changed = changed[changed + 1 < len(symbols)]
        changed = changed[number[changed] == number[changed + 1]]
        ranks[changed] = vocabulary.ranks_of(symbols[changed], symbols[changed + 1])
    return out


class Counter:
    """Counts the tokens of texts in one task, and remembers the parts it has seen.

    A space between two other signs always starts a new pre-token, so a text can be cut there
    first: the parts repeat often, and only new ones go through the split pattern and the merges.
    Where white space meets a space on both sides the split depends on the whole run, and such
    texts go through the pattern as they are.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.known = vocabulary, {}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.runs = re.compile(r"\s (?:\s|\Z)|\A \s").search
        escaped = "|".join(re.escape(s) for s in sorted(vocabulary.special, key=len, reverse=True))
        self.special = re.compile(escaped) if escaped else None

    def parts(self, text: str) -> list[str]:
        if self.runs(text):
            return self.split(text)
        first, *rest = text.split(" ")
        return [first, *map(" ".__add__, rest)]

    def learn(self, parts: list[str]) -> None:
        pieces = [[p] if p.isalpha() or p[1:].isalpha() and p[0] == " " else self.split(p) for p in parts]
        distinct = list({p for found in pieces for p in found})
        lengths = dict(zip(distinct, merged_lengths([p.encode() for p in distinct], self.vocabulary).tolist(), strict=True))
        for part, found in zip(parts, pieces, strict=True):
            self.known[part] = lengths[found[0]] if len(found) == 1 else sum(map(lengths.__getitem__, found))

    def count(self, texts: list[str]) -> list[int]:
        if len(self.known) > CACHED_PARTS:
            self.known.clear()
        found, extra = [], []
        for text in texts:
            within = self.special.split(text) if self.special and self.special.search(text) else [text]
            found.append([p for part in within for p in self.parts(part)] if len(within) > 1 else self.parts(text))
            extra.append(len(within) - 1)
        new = {p for parts in found for p in parts} - self.known.keys()
        if new:
            self.learn(list(new))
        return [sum(map(self.known.__getitem__, parts)) + more for parts, more in zip(found, extra, strict=True)]


def count_tokens(docs: DataFrame, vocabulary_path: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Replace each text by its number of tokens, as the vocabulary's own library counts them.

    No tokens are added at the ends; a special string inside a text counts as its one token. A null
    or empty text has no tokens. All other columns are kept, whatever their names, except one that is
    called ``into`` already. Repeated rows each get their count. Texts are never cut.
    """
    vocabulary = Vocabulary(vocabulary_path)

    def prepare():
        counter = Counter(vocabulary)

        def count(column: pa.Array) -> list[pa.Array]:
            counts: list[int] = []
            for at in range(0, len(column), TEXTS_AT_ONCE):
                counts += counter.count([t or "" for t in column.slice(at, TEXTS_AT_ONCE).to_pylist()])
            return [pa.array(counts, pa.int64())]

        return count

    return with_columns_from_text(docs, text, f"`{into}` bigint", prepare, keep_text=False, as_bytes=False)


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of ``limit`` tokens."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return count_tokens(docs, path).withColumn("over_limit", F.col("n_tokens") > limit)

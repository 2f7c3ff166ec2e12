"""Rules on words and lines, and a sequence model that marks boilerplate lines.

Every line of a text is described by a few shares (signs, capitals, digits, repeated words, ...)
in coarse bins. A linear-chain conditional random field weighs these bins and the change from one
line to the next; Viterbi decoding then labels all lines of a text at once as content or
boilerplate. A text whose content lines hold too small a part of its bytes is dropped.

The field is fitted by the driver on a bounded sample of labelled documents: all lines of a good
document count as content and all lines of a bad one as boilerplate. Everything else is computed
for whole texts in the tasks that read them, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm import textbytes
from featurelab.llm.arrowmap import with_columns_from_text
from featurelab.llm.quality_model import held_out, labelled_sample

FIT_ROWS = 2_000
MIN_CONTENT = 0.5
WINDOW = 5
NEWLINE = 10

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_CLOSING = np.isin(np.arange(256), np.frombuffer(b".!?:;\"')", np.uint8))
_CONTINUED = (np.arange(256) & 0xC0) == 0x80  # later bytes of a UTF-8 character

# Upper edges of the bins of each line feature, all shares but the two counts.
EDGES = {
    "words": (1, 3, 6, 12, 25, 50),
    "bytes_per_word": (2, 3.5, 5, 7, 10, 15),
    "symbols": (0.001, 0.01, 0.05, 0.1, 0.2),
    "capitals": (0.001, 0.03, 0.08, 0.2, 0.5),
    "digits": (0.001, 0.02, 0.1, 0.3),
    "repeated_words": (0.001, 0.1, 0.3, 0.6, 0.9),
    "closed": (0.5,),
    "seen_before": (0.5,),
}
_BINS = np.cumsum([0, *(len(e) + 1 for e in EDGES.values())])


def _repeats(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur at least twice in their row, and which equal an earlier one of it."""
    order = np.argsort(textbytes.mix(keys ^ textbytes.mix(rows.astype(np.uint64))), kind="stable")
    key, row = keys[order], rows[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = (key[1:] == key[:-1]) & (row[1:] == row[:-1])
    twice, earlier = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    twice[order], earlier[order] = same[1:] | same[:-1], same[:-1]
    return twice, earlier


@dataclass
class Lines:
    """The lines with at least one word of one slice of texts, and counts for each text."""

    first: np.ndarray  # number of the first line of each text, and the number of all lines
    bins: np.ndarray  # one column of bin numbers for each feature
    size: np.ndarray  # bytes
    counts: dict[str, np.ndarray]


def read_lines(data: np.ndarray, offsets: np.ndarray) -> Lines:
    """Split a slice of texts into lines and measure both."""
    rows = len(offsets) - 1
    starts, ends, first = textbytes.words(data, offsets)
    row = np.repeat(np.arange(rows), np.diff(first))
    rolling = textbytes.Rolling(data)

    hashes, at = textbytes.shingles(rolling.ranges(starts, ends), first, WINDOW)
    twice, _ = _repeats(hashes, row[at])
    repeated = np.zeros(len(starts) + WINDOW, bool)
    for k in range(WINDOW):
        repeated[at[twice] + k] = True
    repeated = repeated[: len(starts)]

    breaks = np.flatnonzero(data == NEWLINE)
    line = np.searchsorted(breaks, starts)  # line breaks before each word
    opens = np.ones(len(starts), bool)
    opens[1:] = (line[1:] != line[:-1]) | (row[1:] != row[:-1])
    word = np.flatnonzero(opens)  # the first word of each line
    line, line_row = line[word], row[word]
    edges = np.concatenate([[-1], breaks, [len(data)]])
    begin = np.maximum(edges[line] + 1, offsets[line_row])
    end = np.minimum(edges[line + 1], offsets[line_row + 1])
    _, seen = _repeats(rolling.ranges(begin, end), line_row)

    def total(flags: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[high] - sums[low]

    last_word = np.append(word[1:], len(starts))
    n_words, size = last_word - word, np.maximum(end - begin, 1)
    symbols = _SYMBOL[data]
    values = {
        "words": n_words,
        "bytes_per_word": size / np.maximum(n_words, 1),
        "symbols": total(symbols, begin, end) / size,
        "capitals": total(_UPPER[data], begin, end) / size,
        "digits": total(_DIGIT[data], begin, end) / size,
        "repeated_words": total(repeated, word, last_word) / np.maximum(n_words, 1),
        "closed": _CLOSING[data[ends[last_word - 1] - 1]] if len(word) else np.zeros(0),
        "seen_before": seen,
    }
    bins = np.stack([np.searchsorted(EDGES[name], v, side="right") + at
                     for (name, v), at in zip(values.items(), _BINS[:-1], strict=True)], axis=1)
    later = total(_CONTINUED[data], offsets[:-1], offsets[1:])
    word_bytes = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=word_bytes[1:])
    of_row = np.searchsorted(line_row, np.arange(rows + 1))
    counts = {
        "n_words": np.diff(first),
        "word_chars": word_bytes[first[1:]] - word_bytes[first[:-1]] - later,
        "n_symbols": total(symbols, offsets[:-1], offsets[1:]),
        "n_dup_lines": total(seen, of_row[:-1], of_row[1:]),
        "n_repeat_words": total(repeated, first[:-1], first[1:]),
    }
    return Lines(of_row, bins, size, counts)


def _by_place(first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each place in a text: the texts that have a line there, and the numbers of those lines.

    Texts come longest first, so each place's texts are the first few of the place before.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    ascending = lengths[order][::-1]
    for place in range(int(lengths.max(initial=0))):
        here = order[: len(order) - np.searchsorted(ascending, place, side="right")]
        yield here, first[here] + place


@dataclass(frozen=True)
class LineField:
    """A fitted field: the weight of each bin for content, and of each step between labels."""

    weights: np.ndarray
    steps: np.ndarray  # [from, to]; 0 is boilerplate, 1 is content

    def scores(self, lines: Lines) -> np.ndarray:
        return self.weights[lines.bins].sum(axis=1) if len(lines.bins) else np.zeros(0)

    def decode(self, lines: Lines) -> np.ndarray:
        """True for the content lines of the most likely labelling of each text."""
        gain = self.scores(lines)
        came = np.zeros((len(gain), 2), np.int8)
        best = np.zeros((len(lines.first) - 1, 2))
        places = list(_by_place(lines.first))
        for place, (texts, at) in enumerate(places):
            options = best[texts][:, :, None] + (self.steps if place else 0)
            came[at] = options.argmax(axis=1)
            best[texts] = options.max(axis=1)
            best[texts, 1] += gain[at]
        label = best.argmax(axis=1)
        content = np.zeros(len(gain), bool)
        for texts, at in reversed(places):
            content[at] = label[texts] == 1
            label[texts] = came[at, label[texts]]
        return content


def _gradient(field: LineField, lines: Lines, truth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Observed minus expected counts of each bin and step (forward and backward sums)."""
    gain = field.scores(lines)
    emit = np.stack([np.zeros(len(gain)), gain], axis=1)
    forward, backward = np.zeros((len(gain), 2)), np.zeros((len(gain), 2))
    places = list(_by_place(lines.first))
    for place, (_, at) in enumerate(places):
        forward[at] = emit[at]
        if place:
            forward[at] += np.logaddexp.reduce(forward[at - 1][:, :, None] + field.steps, axis=1)
    for _, at in reversed(places[1:]):
        backward[at - 1] = np.logaddexp.reduce(field.steps + (emit + backward)[at][:, None, :], axis=2)
    log_p = forward + backward
    share = 1 / (1 + np.exp(np.clip(log_p[:, 0] - log_p[:, 1], -50, 50)))
    bins = np.zeros(_BINS[-1])
    np.add.at(bins, lines.bins, (truth - share)[:, None])
    steps = np.zeros((2, 2))
    inner = np.ones(len(gain), bool)
    inner[lines.first[:-1][np.diff(lines.first) > 0]] = False
    at = np.flatnonzero(inner)
    if len(at):
        joint = forward[at - 1][:, :, None] + field.steps + (emit + backward)[at][:, None, :]
        joint -= np.logaddexp.reduce(log_p[at], axis=1)[:, None, None]
        steps -= np.exp(joint).sum(axis=0)
        np.add.at(steps, (truth[at - 1].astype(int), truth[at].astype(int)), 1)
    return bins, steps


def fit_lines(sample: list[tuple[bytes, int]], rounds: int = 150, penalty: float = 2.0) -> LineField:
    """Fit the field on (text, label) pairs by adaptive gradient steps.

    Without examples of both labels nothing can be told apart, and every line is content.
    """
    field = LineField(np.zeros(_BINS[-1]), np.zeros((2, 2)))
    if len({label for _, label in sample}) < 2:
        field.weights[: _BINS[1]] = 1.0
        return field
    texts = pa.array([t for t, _ in sample], pa.binary())
    labels = np.array([label for _, label in sample])
    parts = []
    for low, high, data, offsets in textbytes.slices(texts):
        lines = read_lines(data, offsets)
        parts.append((lines, np.repeat(labels[low:high], np.diff(lines.first)).astype(float)))
    squares = [np.full(_BINS[-1], 1e-8), np.full((2, 2), 1e-8)]
    for _ in range(rounds):
        slopes = [-penalty * field.weights, -penalty * field.steps]
        for lines, truth in parts:
            for slope, part in zip(slopes, _gradient(field, lines, truth), strict=True):
                slope += part
        for value, slope, square in zip((field.weights, field.steps), slopes, squares, strict=True):
            square += slope**2
            value += 0.5 * slope / np.sqrt(square)
    return field


def label_lines(docs: DataFrame, field: LineField, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add the counts of the rules and ``content_share``, the part of the bytes in content lines.

    Null and empty texts have counts of 0 and a share of 0, as have texts of white space only.
    Repeated rows are measured alike, other columns pass through, and one that has the name of a
    new column gives way to it.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def measure(column: pa.Array) -> list[pa.Array]:
        parts: dict[str, list[np.ndarray]] = {name: [np.zeros(0)] for name in (*names, "content_share")}
        for _, _, data, offsets in textbytes.slices(column):
            lines = read_lines(data, offsets)
            sums = np.zeros((2, len(lines.size) + 1))
            np.cumsum(lines.size, out=sums[0, 1:])
            np.cumsum(lines.size * field.decode(lines), out=sums[1, 1:])
            whole, content = sums[:, lines.first[1:]] - sums[:, lines.first[:-1]]
            for name, values in (*lines.counts.items(), ("content_share", content / np.maximum(whole, 1))):
                parts[name].append(values)
        found = {name: np.concatenate(values) for name, values in parts.items()}
        return [pa.array(found[n].astype(np.int64)) for n in names] + [pa.array(found["content_share"])]

    fields = ", ".join(f"{name} bigint" for name in names) + ", content_share double"
    return with_columns_from_text(docs, text, fields, lambda: measure, keep_text)


def document_line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the rules for every document, and whether rules and line labels keep it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    field = fit_lines(labelled_sample(docs, labels, "quality", FIT_ROWS))
    too_repetitive = 100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    return (label_lines(docs.select("doc_id", "text"), field, keep_text=False)
            .withColumn("base_failed", (F.col("n_words") < 10) | too_repetitive)
            .withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= MIN_CONTENT))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "content_share"))

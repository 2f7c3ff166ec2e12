"""A text quality score from how well good and bad examples compress a text.

Two zstandard dictionaries are trained, one on texts labelled good and one on texts labelled bad.
A text is compressed with each. The difference of the two sizes, relative to the text and relative
to the sizes themselves, says which examples it resembles; a logistic curve fitted on labelled
texts that neither dictionary has seen turns it into a probability.

The model is fitted by the driver on a bounded sample of the labelled texts. Scoring covers every
text, whole, in the tasks that read it, and needs no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.arrowmap import with_columns_from_text

SAMPLE_ROWS = 6_000
SAMPLE_TEXT_BYTES = 1 << 20
DICTIONARY_BYTES = 112 << 10
EXAMPLE_BYTES = 2_000
LEVEL = 3


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS,
                    text: str = "text", key: str = "doc_id") -> list[tuple[bytes, int]]:
    """At most ``rows`` labelled texts, the same ones in every run, as (UTF-8 bytes, 0 or 1).

    The rows are drawn from the labels first, so that the join with the documents sends only this
    bounded table to the tasks. Conflicting labels of one document, nulls and texts above a
    megabyte are left out of the sample (never out of what is scored).
    """
    agreed = (labels.where(F.col(label).isin(0, 1)).groupBy(key)
              .agg(F.min(label).alias("__label"), F.max(label).alias("__other"))
              .where(F.col("__label") == F.col("__other")))
    drawn = agreed.orderBy(F.xxhash64(key), key).limit(rows).select(key, "__label")
    found = (docs.join(F.broadcast(drawn), key)
             .where(F.octet_length(text) <= SAMPLE_TEXT_BYTES)
             .select(F.xxhash64(key, F.lit(1)).alias("h"), F.col(text).cast("binary").alias("t"), "__label"))
    return [(bytes(r["t"]), r["__label"]) for r in sorted(found.collect(), key=lambda r: (r["h"], r["t"]))]


def _dictionary(texts: list[bytes]) -> bytes:
    examples = [t[at: at + EXAMPLE_BYTES] for t in texts for at in range(0, len(t), EXAMPLE_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, examples).as_bytes()
    except zstandard.ZstdError:  # too few examples to train on: they are the dictionary themselves
        return b"\n".join(examples)[:DICTIONARY_BYTES]


class _Signals:
    """What the logistic curve sees of a text: four numbers from its two compressed sizes."""

    def __init__(self, good: bytes, bad: bytes):
        self.good, self.bad = (
            zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d)) for d in (good, bad))

    def of(self, text: bytes) -> tuple[float, float, float, float]:
        good, bad = len(self.good.compress(text)), len(self.bad.compress(text))
        size = max(len(text), 1)
        relative = (bad - good) / (bad + good)
        return (bad - good) / (size + 50), relative, math.log((good + 20) / (size + 20)), 1.0


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the weights of the logistic curve; small enough to travel with a task."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def scorer(self):
        """A function from one text to its score."""
        signals, weights = _Signals(self.good, self.bad), self.weights

        def score(text: bytes) -> float:
            z = sum(w * x for w, x in zip(weights, signals.of(text), strict=True))
            return 1 / (1 + math.exp(-min(max(z, -30.0), 30.0)))

        return score


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Penalised logistic regression by Newton steps (the intercept, last, is not penalised)."""
    w, ridge = np.zeros(x.shape[1]), penalty * np.diag([1.0] * (x.shape[1] - 1) + [1e-6]) * len(y)
    scale = np.append(np.maximum(x[:, :-1].std(axis=0), 1e-9), 1.0)
    z = x / scale
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z.T * (p * (1 - p) + 1e-9)) @ z + ridge, z.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w / scale


def fit_quality_model(sample: list[tuple[bytes, int]]) -> QualityModel:
    """Fit on (text, label) pairs: the first half makes the dictionaries, the second the curve.

    With a label missing altogether nothing can be told apart, and every text scores the share of
    good examples (one half without examples).
    """
    half = len(sample) // 2
    sides = [[t for t, label in sample[:half] if label == side and t] for side in (1, 0)]
    rest = sample[half:]
    share = (sum(label for _, label in sample) + 1) / (len(sample) + 2)
    if not sides[0] or not sides[1] or len({label for _, label in rest}) < 2:
        return QualityModel(b"good", b"bad", (0.0, 0.0, 0.0, math.log(share / (1 - share))))
    good, bad = _dictionary(sides[0]), _dictionary(sides[1])
    signals = _Signals(good, bad)
    x = np.array([signals.of(t) for t, _ in rest])
    return QualityModel(good, bad, tuple(_logistic(x, np.array([float(label) for _, label in rest]))))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", into: str = "score",
                  keep_text: bool = True) -> DataFrame:
    """Add a score from 0 to 1 to every row: the higher, the more it resembles good text.

    Null texts score as empty ones. Repeated rows score alike, other columns pass through, and an
    empty table gives an empty result.
    """
    def prepare():
        score = model.scorer()
        return lambda texts: [pa.array([score(t.as_buffer() if t.is_valid else b"") for t in texts], pa.float64())]

    return with_columns_from_text(docs, text, f"`{into}` double", prepare, keep_text)


def held_out(key: str = "doc_id"):
    """True for the third of the documents that no model may learn from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def fit_on_corpus(spark: SparkSession, data_dir: str, docs: DataFrame | None = None) -> QualityModel:
    """The model for the corpus in ``data_dir``, learnt from its labelled documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet") if docs is None else docs
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    return fit_quality_model(labelled_sample(docs, labels, "quality"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, and whether its label was kept from the model."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = score_quality(docs.select("doc_id", "text"), fit_on_corpus(spark, data_dir), keep_text=False)
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))

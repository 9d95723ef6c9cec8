"""Text quality by compression with dictionaries of good and bad texts.

Two Zstandard dictionaries are built from texts labelled good and bad. A text is cut into
pieces, each compressed with both, so that a long text profits from the dictionaries as much
as a short one. The difference of the two total sizes, divided by their sum, says which
texts it resembles; its size without a dictionary, divided by its length, tells texts that
repeat themselves. A logistic curve fitted on labelled texts that the dictionaries have not
seen turns both into the probability that the text is good.

Learning takes a bounded sample: at most ``SAMPLE`` labelled rows of each quality, chosen by
a hash of their id, and of each text up to ``EXCERPT`` characters from a random place.
Scoring reads every text whole. Null and empty texts get the score that the curve gives for
no difference. Labels that are null, or whose text is missing, teach nothing. If one of the
two qualities has no text, every score is the share of good labels (0.5 without labels).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickgem.llm.text import extended, per_slice, texts

SAMPLE = 3000
EXCERPT = 4000

# Bytes compressed at once, and the size of a dictionary.
PIECE = 1000
DICTIONARY = 112 << 10
LEVEL = 3


def pieces(text: bytes) -> list[bytes]:
    return [text[i:i + PIECE] for i in range(0, len(text), PIECE)]


def dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves if they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[:DICTIONARY]


def compressor(content: bytes = b"") -> zstandard.ZstdCompressor:
    known = {"dict_data": zstandard.ZstdCompressionDict(content)} if content else {}
    return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, write_dict_id=False, **known)


@dataclass
class CompressionModel:
    """Dictionaries of bad and good texts and the curve's weights; sent to the workers."""

    bad: bytes
    good: bytes
    weights: np.ndarray
    _compressors: list = field(default_factory=list, repr=False)

    def __reduce__(self):
        return CompressionModel, (self.bad, self.good, self.weights)

    def features(self, text: bytes) -> tuple[float, float, float]:
        """Constant, normalised size difference, and logarithm of the plain compressed share."""
        if not text:
            return 1.0, 0.0, 0.0
        if not self._compressors:
            self._compressors = [compressor(self.bad), compressor(self.good), compressor()]
        bad, good, plain = (sum(len(c.compress(p)) for p in pieces(text)) for c in self._compressors)
        return 1.0, 10 * (bad - good) / (bad + good), float(np.log(min(plain / len(text), 1)))

    def score(self, found: list[bytes]) -> np.ndarray:
        if not found:
            return np.zeros(0)
        return probability(np.array([self.features(t) for t in found]) @ self.weights)


def probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit_curve(x: np.ndarray, y: np.ndarray, share: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights of a logistic curve by Newton steps; ``share`` weighs the rows."""
    weights, ridge = np.zeros(x.shape[1]), 0.5 * np.eye(x.shape[1])
    for _ in range(steps):
        p = probability(x @ weights)
        slope = x.T @ (share * (y - p)) - ridge @ weights
        step = np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + ridge, slope)
        weights += step * min(1, 5 / max(np.abs(step).max(), 1e-12))
    return weights


def labelled_sample(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str) -> DataFrame:
    """Columns ``id, good, text``: the excerpts that teach, a bounded number of each quality."""
    chosen = [
        labels.where(F.col(label) == value).select(F.col(doc_id).alias("id"), F.lit(value).alias("good"))
        .orderBy(F.xxhash64("id"), "id").limit(SAMPLE) for value in (0, 1)]
    start = F.pmod(F.xxhash64("id", F.lit(1)), F.greatest(F.char_length("text") - EXCERPT, F.lit(0)) + 1) + 1
    return (
        docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where(F.char_length("text") > 0)
        .join(F.broadcast(chosen[0].union(chosen[1])), "id")  # at most twice SAMPLE rows
        .select("id", "good", F.substring("text", start.cast("int"), F.lit(EXCERPT)).alias("text"))
    )


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> CompressionModel:
    """Learn from ``labels`` (1 good, 0 bad) and the texts of ``docs`` with their ids."""
    counts = {r[label]: r["count"] for r in labels.where(F.col(label).isin(0, 1)).groupBy(label).count().collect()}
    rows = sorted((r.good, r.id, r.text.encode()) for r in labelled_sample(docs, labels, doc_id, text, label).collect())
    seen = {q: [t for good, _, t in rows if good == q] for q in (0, 1)}
    if not all(seen.values()):
        good, bad = counts.get(1, 0) + 1, counts.get(0, 0) + 1
        return CompressionModel(b"", b"", np.array([np.log(good / bad), 0, 0]))
    # Every other text builds the dictionaries, the rest fit the curve; a single text does both.
    bad, good = (dictionary([p for t in seen[q][::2] for p in pieces(t)]) for q in (0, 1))
    model = CompressionModel(bad, good, np.zeros(3))
    unseen = [(q, t) for q in (0, 1) for t in seen[q][1::2] or seen[q]]
    y = np.array([q for q, _ in unseen], float)
    # Both qualities count as often as they occur among all labels.
    share = np.where(y == 1, counts[1] / y.sum(), counts[0] / (1 - y).sum()) * len(y) / sum(counts.values())
    model.weights = fit_curve(np.array([model.features(t) for _, t in unseen]), y, share)
    return model


def score_quality(docs: DataFrame, model: CompressionModel, text: str = "text", keep: list[str | Column] = ()) -> DataFrame:
    """Columns ``keep`` of every row, then ``score``: the probability that its text is good."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = pa.array(shared.value.score(texts(batch, "_text")), pa.float64())
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], [*batch.schema.names[:-1], "score"])

    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(
        per_slice(convert, "_text"), extended(docs.select(*keep).schema, "score double"))

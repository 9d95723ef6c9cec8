"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams in order. A text is given the
language whose profile puts the text's own most frequent n-grams least out of place: each
of them adds the distance between its two ranks, or the profile's length if it is absent.

Letters are lower-cased, everything else separates words. Rows whose text is null or has
no letter get the language ``und`` and score 0. Equally distant languages go to the one
whose name sorts first. Repeated rows are predicted alike; columns other than those named
are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickgem.llm.text import extended

UNKNOWN = "und"
PROFILE = 400
LONGEST_GRAM = 3

# Characters of a text that are handled at once; longer texts are counted in pieces.
PIECE = 1 << 20
# N-gram counts that a training task holds before it adds them up and passes them on.
HELD_GRAMS = 4_000_000

# The lower-case form of each code point if it is a letter, else 0. No letter lies beyond.
_LETTERS = np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x33480)], np.int64)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text as integers (21 bits a letter), and their counts."""
    parts = []
    for start in range(0, len(text), PIECE):
        codes = np.frombuffer(text[start:start + PIECE].encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = _LETTERS[np.where(codes < len(_LETTERS), codes, 0)]
        # A single 0 stands before and after each word.
        letters = np.concatenate(([0], letters, [0]))
        letters = letters[(letters > 0) | np.append(letters[1:] > 0, True)]
        gram, grams = letters, [letters[letters > 0]]
        for n in range(2, LONGEST_GRAM + 1):
            gram = (gram[:-1] << 21) | letters[n - 1:]
            within = np.ones(len(gram), bool)
            for i in range(1, n - 1):
                within &= letters[i:i + len(gram)] > 0
            grams.append(gram[within])
        parts.append(np.unique(np.concatenate(grams), return_counts=True))
    if len(parts) == 1:
        return parts[0]
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(where, np.concatenate([c for _, c in parts])).astype(np.int64)


def _ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams in order; ties by n-gram."""
    if len(grams) > PROFILE:
        least = np.partition(counts, -PROFILE)[-PROFILE]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.lexsort((grams, -counts))][:PROFILE]


def train_profiles(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The profile of each language: columns ``lang, gram, rank`` (from 0).

    Counts come from every row with a text and a language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        size = 0

        def drain():
            for name, parts in held.items():
                grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                counts = np.bincount(where, np.concatenate([c for _, c in parts])).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(grams), pa.string()), "gram": grams, "n": counts})
            held.clear()

        for batch in batches:
            for t, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = ngram_counts(t)
                held.setdefault(name, []).append(found)
                size += len(found[0])
                if size > HELD_GRAMS:
                    yield from drain()
                    size = 0
        yield from drain()

    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (
        rows.mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= PROFILE)  # a plain limit, which Spark also applies before it shuffles by language
        .select("lang", "gram", (F.col("place") - 1).alias("rank"))
    )


class Profiles:
    """Profiles of all languages as one sorted table of n-grams with a rank for each language."""

    def __init__(self, rows: pd.DataFrame):
        self.names = sorted(rows["lang"].unique())
        self.grams = np.unique(rows["gram"].to_numpy(np.int64))
        self.ranks = np.full((len(self.grams) + 1, len(self.names)), -1, np.int64)
        where = np.searchsorted(self.grams, rows["gram"].to_numpy(np.int64))
        self.ranks[where, np.searchsorted(self.names, rows["lang"].to_numpy(str))] = rows["rank"]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and 1 minus its distance as a share of the largest possible distance."""
        own = _ranked(*ngram_counts(text or ""))
        if not len(own) or not self.names:
            return UNKNOWN, 0.0
        where = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        where = np.where(self.grams[where] == own, where, len(self.grams))
        ranks = self.ranks[where]
        distance = np.where(ranks < 0, PROFILE, np.abs(ranks - np.arange(len(own))[:, None])).sum(0)
        best = int(distance.argmin())
        return self.names[best], 1.0 - float(distance[best]) / (PROFILE * len(own))


def identify_language(docs: DataFrame, profiles: DataFrame, text: str = "text", keep: list[str | Column] = ()) -> DataFrame:
    """Columns ``keep`` of every row, then ``lang_pred`` and ``score`` (0 to 1).

    The profiles go to every task; there are ``PROFILE`` rows a language.
    """
    model = docs.sparkSession.sparkContext.broadcast(Profiles(profiles.toPandas()))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.value.predict(t) for t in batch.column(batch.num_columns - 1).to_pylist()]
            columns = [*batch.columns[:-1], pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "lang_pred", "score"])

    schema = extended(docs.select(*keep).schema, "lang_pred string, score double")
    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(predict, schema)

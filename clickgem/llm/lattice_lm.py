"""Document probability under a unigram model of subwords, summed over all segmentations.

The pieces and their first weights come from an existing sentencepiece vocabulary. A word,
with a mark for the space before it, spans a lattice of all ways to cut it into pieces; the
forward recursion adds up their probabilities in log space. Words are independent and a
text ends with one end symbol, so a document's log probability is a sum over its words.

Learning repeats expectation-maximisation steps until the training words' likelihood
settles: the words of all training documents, each counted once with its frequency, share
out their occurrences over the pieces of their segmentations, and these expected counts
become the weights. The recursion runs over many words at once.

Every distinct word is scored once in the corpus. The most frequent words, a bounded number,
are then known to every task; only the rest travel to meet their scores.

A-Z is read as a-z; words are separated by ASCII white space. A null text holds the end
symbol alone. Rows are scored alike however often they repeat; other columns are never read.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickgem.llm.text import extended, per_batch, texts
from clickgem.llm.workspace import Workspace

SPACE = "▁".encode()

# Frequent words that every task knows, and the longest of them in bytes.
FREQUENT = 200_000
LONGEST_FREQUENT = 64
# Distinct words that a task counts before it passes them on.
HELD_WORDS = 300_000
# Expected counts that every piece has before learning, in all.
PRIOR = 1000.0
# Learning ends when a step adds less to the mean log probability of a training word.
LEAST_GAIN = 0.05
# Words whose lattices are weighed together, and the longest of them in bytes.
TOGETHER = 2000
LONGEST_TOGETHER = 64


class Lattice:
    """Pieces with natural log weights; finds and weighs the segmentations of a word."""

    def __init__(self, weights: dict[bytes, float]):
        self.weights = weights
        self.names = list(weights)
        self.sizes = np.array([len(piece) for piece in weights])
        self.logs = np.array(list(weights.values()))
        self.pieces = ahocorasick.Automaton()
        for place, piece in enumerate(weights):
            # One character for each byte.
            self.pieces.add_word(piece.decode("latin-1"), place)
        self.pieces.make_automaton()

    def __reduce__(self):
        return Lattice, (self.weights,)

    @classmethod
    def from_file(cls, path: str) -> Lattice:
        """The pieces of a sentencepiece model, weighted by the Zipf law of their scores' order.

        A model with merge ranks for scores gives no probabilities, so a piece's weight is
        the inverse of its place. Single bytes are pieces too: any word has a segmentation.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        ids.sort(key=lambda i: (-model.get_score(i), i))
        weights = {bytes([i]): 1.0 / (len(ids) + 1) for i in range(256)}
        for place, i in enumerate(ids):
            weights[model.id_to_piece(i).encode()] = 1.0 / (place + 1)
        total = math.fsum(weights.values())
        return cls({piece: math.log(weight / total) for piece, weight in weights.items()})

    def arcs(self, word: bytes) -> list[tuple[int, int, float, bytes]]:
        """Start, end, weight and piece of every piece in the word, by end."""
        found = ((end + 1, self.names[place]) for end, place in self.pieces.iter((SPACE + word).decode("latin-1")))
        return [(end - len(piece), end, self.weights[piece], piece) for end, piece in found]

    def forward(self, arcs: list, size: int) -> list[float]:
        """The log probability of all ways to reach each byte."""
        reach = [0.0] + [-math.inf] * size
        exp, log1p = math.exp, math.log1p
        for start, end, weight, _ in arcs:
            one, other = reach[start] + weight, reach[end]
            if one < other:
                one, other = other, one
            reach[end] = one + log1p(exp(other - one))
        return reach

    def score(self, word: bytes) -> float:
        return self.forward(self.arcs(word), len(word) + len(SPACE))[-1]

    def share_out(self, word: bytes, times: int, counts: dict[bytes, float]) -> None:
        """Add the expected occurrences of each piece in ``times`` occurrences of the word."""
        size = len(word) + len(SPACE)
        arcs = self.arcs(word)
        reach = self.forward(arcs, size)
        back = self.forward([(size - end, size - start, weight, piece) for start, end, weight, piece in sorted(arcs, reverse=True)], size)
        for start, end, weight, piece in arcs:
            counts[piece] += times * math.exp(reach[start] + weight + back[size - end] - reach[size])


    def weigh(self, words: list[bytes], times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The words' log probabilities and, given how often each occurs, the pieces' expected occurrences."""
        scores, counts = np.zeros(len(words)), np.zeros(len(self.names))
        short = [i for i, word in enumerate(words) if len(word) <= LONGEST_TOGETHER]
        for at in range(0, len(short), TOGETHER):
            some = short[at:at + TOGETHER]
            scores[some], found = self._weigh_together([words[i] for i in some], None if times is None else times[some])
            counts += found
        for i in set(range(len(words))).difference(short):
            scores[i] = self.score(words[i])
            if times is not None:
                shared = dict.fromkeys(self.names, 0.0)
                self.share_out(words[i], times[i], shared)
                counts += np.array(list(shared.values()))
        return scores, counts

    def _weigh_together(self, words: list[bytes], times: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """``weigh`` for short words, whose lattices lie side by side in the same arrays."""
        sizes = np.array([len(SPACE) + len(word) for word in words])
        line = b"".join(SPACE + word for word in words).decode("latin-1")
        ends, places = np.fromiter(chain.from_iterable(self.pieces.iter(line)), np.int64).reshape(-1, 2).T
        word = np.repeat(np.arange(len(words)), sizes)[ends]
        to = ends + 1 - (np.cumsum(sizes) - sizes)[word]
        since = to - self.sizes[places]
        inside = since >= 0  # other pieces begin in the word before
        word, to, since, places = word[inside], to[inside], since[inside], places[inside]
        # A word of n bytes has n + 1 nodes.
        last = np.cumsum(sizes + 1) - 1
        first = last - sizes
        start, end, weights = first[word] + since, first[word] + to, self.logs[places]
        reach = sum_paths(start, end, to, weights, first, last[-1] + 1)
        scores = reach[last]
        if times is None:
            return scores, np.zeros(len(self.names))
        back = sum_paths(end, start, sizes.max() - since, weights, last, last[-1] + 1)
        share = np.exp(reach[start] + weights + back[end] - scores[word])
        return scores, np.bincount(places, times[word] * share, len(self.names))


def sum_paths(start: np.ndarray, end: np.ndarray, step: np.ndarray, weights: np.ndarray, sources: np.ndarray, nodes: int) -> np.ndarray:
    """For each node the log probability of all ways to it from the sources.

    Arcs lead from ``start`` to ``end`` and are taken in the order of ``step``. Those with the
    same step and end stand together.
    """
    reach = np.full(nodes, -np.inf)
    reach[sources] = 0.0
    order = np.argsort(step.astype(np.int16), kind="stable")
    start, end, step, weights = start[order], end[order], step[order], weights[order]
    bounds = [0, *(np.flatnonzero(np.diff(step)) + 1), len(step)]
    for low, high in zip(bounds, bounds[1:]):
        ends = end[low:high]
        groups = np.flatnonzero(np.diff(ends, prepend=-1))
        reach[ends[groups]] = np.logaddexp.reduceat(reach[start[low:high]] + weights[low:high], groups)
    return reach


def count_words(docs: DataFrame, learn: Column, text: str) -> DataFrame:
    """Columns ``word, n`` for every word of the corpus; ``n`` counts it in documents to learn from."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[Counter, Counter] = Counter(), Counter()

        def drain():
            seen, learnt = held
            words = list(seen.keys() | learnt.keys())
            yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.binary()), "n": pa.array([learnt[w] for w in words], pa.int64())})
            seen.clear()
            learnt.clear()

        for batch in batches:
            for t, use in zip(texts(batch, "text"), batch.column("learn").to_pylist()):
                held[bool(use)].update(t.lower().split())
                if len(held[0]) + len(held[1]) > HELD_WORDS:
                    yield from drain()
        yield from drain()

    rows = docs.select(F.col(text).alias("text"), learn.alias("learn"))
    return rows.mapInArrow(convert, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learn_once(words: DataFrame, lattice: Lattice) -> tuple[Lattice, float]:
    """The lattice with the weights that the counted words give its pieces, and their mean log probability before."""
    before = words.sparkSession.sparkContext.broadcast(lattice)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, likelihood, seen = np.zeros(len(before.value.names)), 0.0, 0
        for batch in batches:
            times = batch.column("n").to_numpy()
            scores, found = before.value.weigh(batch.column("word").to_pylist(), times)
            counts += found
            likelihood += float(scores @ times)
            seen += int(times.sum())
        places = np.flatnonzero(counts)
        # After the pieces' counts, two places for the words' log probability and number.
        yield pa.RecordBatch.from_pydict({
            "place": pa.array([*places, len(counts), len(counts) + 1], pa.int64()), "n": pa.array([*counts[places], likelihood, seen], pa.float64())})

    # One row for each piece of the vocabulary.
    sums = words.where("n > 0").mapInArrow(convert, "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).collect()
    expected = np.zeros(len(lattice.names) + 2)
    for r in sums:
        expected[r.place] = r.n
    *expected, likelihood, seen = expected
    counts = np.array(expected) + PRIOR * np.exp(lattice.logs)
    before.unpersist()
    return Lattice(dict(zip(lattice.names, np.log(counts / counts.sum()).tolist()))), likelihood / max(seen, 1.0)


def learn_weights(words: DataFrame, lattice: Lattice) -> Lattice:
    """The lattice with weights learnt from the counted words, in steps until their likelihood settles."""
    lattice, likelihood = learn_once(words, lattice)
    gain = math.inf
    while gain >= LEAST_GAIN:
        before = likelihood
        lattice, likelihood = learn_once(words, lattice)
        gain = likelihood - before
    return lattice


def frequent_words(words: DataFrame) -> DataFrame:
    """The short words seen most often in training, at most ``FREQUENT``.

    The least count comes from a histogram with eight steps to each doubling, so no task sorts words.
    """
    step = F.floor(F.log2("n") * 8)
    short = words.where((F.octet_length("word") <= LONGEST_FREQUENT) & (F.col("n") > 0))
    least, held = math.inf, 0
    for r in sorted(short.groupBy(step.alias("step")).count().collect(), reverse=True):
        held += r["count"]
        if held > FREQUENT:
            break
        least = r.step
    return short.where(step >= F.lit(least))


def score_documents(docs: DataFrame, vocabulary_file: str, learn: Column, text: str = "text", keep: list[str | Column] = ()) -> DataFrame:
    """Columns ``keep`` of every row, then the scores of its text.

    ``n_tokens`` counts words and the end; ``n_known`` those seen in training;
    ``train_tokens`` all tokens of the documents that ``learn`` selects; ``base_score`` is
    the log10 probability under their smoothed word counts and ``score`` under the lattice.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "document_scores")
    counted = space.store(count_words(docs, learn, text), "counted")
    model = spark.sparkContext.broadcast(learn_weights(counted, Lattice.from_file(vocabulary_file)))

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.append_column("score", pa.array(model.value.weigh(batch.column("word").to_pylist())[0]))

    words = space.store(counted.mapInArrow(per_batch(score), "word binary, n long, score double"), "words")
    space.drop("counted")
    ends = docs.where(learn).count()
    seen, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    train_tokens, kinds = seen + ends, kinds + (ends > 0)
    floor = math.log10(max(1, train_tokens + kinds + 1))
    end_score = math.log((ends + 1) / (train_tokens + 2))
    stay = math.log1p(-(ends + 1) / (train_tokens + 2))  # another word follows

    frequent = space.store(frequent_words(words), "frequent")
    common = spark.sparkContext.broadcast({bytes(r.word): (math.log10(r.n + 1), r.score, r.n > 0) for r in frequent.toLocalIterator()})

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Scores of the frequent words, and the others with their number."""
        known = common.value.get
        sums, rest = np.zeros((batch.num_rows, 3)), []
        sizes = []
        for row, t in enumerate(texts(batch, "_text")):
            own = t.lower().split()
            sizes.append(len(own) + 1)
            found = list(map(known, own))
            values = [x for x in found if x is not None]
            if values:
                sums[row] = np.array(values, np.float64).sum(0)
            rest.append(list(Counter(w for w, x in zip(own, found) if x is None).items()))
        pairs = pa.array(rest, pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())])))
        return pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(sizes, pa.int64()), *map(pa.array, sums.T), pairs],
            [*batch.schema.names[:-1], "_size", "_logs", "_scores", "_known", "_rest"])

    names = docs.select(*keep).columns
    kept = [f"_{i}" for i in range(len(names))]
    rows = docs.select(*keep, F.xxhash64(text, *keep).alias("_row"), F.col(text).alias("_text")).toDF(*kept, "_row", "_text")
    schema = extended(rows.drop("_text").schema, "_size long, _logs double, _scores double, _known double, _rest array<struct<word: binary, times: long>>")
    partly = space.store(rows.mapInArrow(per_batch(convert), schema), "partly")

    # Repeated rows have the same other words; they are looked up for all of them at once.
    others = partly.select("_row", F.explode("_rest").alias("x")).select("_row", "x.word", "x.times")
    others = others.join(words, "word").groupBy("_row").agg(
        F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs"), F.sum(F.col("times") * F.col("score")).alias("scores"),
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("known"))
    # As many times as the row is repeated.
    others = others.join(partly.groupBy("_row").agg(F.count("*").alias("rows")), "_row")
    zero = F.lit(0.0)
    rest = lambda name: F.coalesce(F.col(name) / F.col("rows"), zero)
    return partly.drop("_rest").join(others, "_row", "left").select(
        *[F.col(k).alias(name) for k, name in zip(kept, names)],
        F.col("_size").alias("n_tokens"),
        (F.col("_known") + rest("known") + (1 if ends else 0)).cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("_logs") + rest("logs") + math.log10(ends + 1) - F.col("_size") * floor).alias("base_score"),
        ((F.col("_scores") + rest("scores") + (F.col("_size") - 1) * stay + end_score) / math.log(10)).alias("score"))

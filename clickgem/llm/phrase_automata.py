"""Phrases whose words stand together more often than chance, counted with weighted automata.

Texts are lower-cased (A-Z) and cut at punctuation and line ends into pieces, within which
phrases lie. Everything is counted by language; a null one is ``und``.

1. Words and pairs of words are counted by hash. Those that occur often enough set a bit in a
   filter of fixed size: a phrase can only be frequent if all its words and pairs are.
2. Each task counts such words and the phrases made of such pairs, and cuts its sorted list
   into ranges of prefixes (the first two words, by hash).
3. The lists of a range are merged, a few at a time, into one acyclic automaton: states are
   prefixes, arcs are words, and the weights of equal paths are summed. It gives the exact
   count of each phrase.
4. The automata are composed by joins on the parts that each phrase can be cut into, which
   gives the counts of the parts, and from them the scores.

A full filter lets more phrases through to step 3 but changes no result. Null and empty texts
have no words. Repeated rows count as often as they occur. Phrases with equal scores and counts
are ordered by their text. Columns other than the text and the language are never read.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickgem.llm.text import GOLDEN, mix, texts
from clickgem.llm.workspace import Workspace

NO_LANGUAGE = "und"
# Bytes of text that a task counts at once.
SLICE = 4 << 20
# Rows whose texts are copied out of a batch at once.
ROWS = 500
# Rows of lists that are merged at once.
MERGED = 300_000
# The filter has two to this power bits.
FILTER_BITS = 27

PIECE_ENDS = b".,;:!?\n\v\f\r"
_next_end = re.compile(b"[%s]" % re.escape(PIECE_ENDS)).search
# What a byte does: 0 belongs to a word, 1 separates words, 2 ends a piece.
ROLES = np.zeros(256, np.uint8)
ROLES[[32, 9]] = 1
ROLES[list(PIECE_ENDS)] = 2


class Words:
    """The words of some texts in order, as numbers into ``vocabulary``."""

    def __init__(self, found: list[bytes], languages: list[str]):
        content = np.frombuffer(b"\n".join(found).lower(), np.uint8)
        roles = ROLES[content]
        edges = np.flatnonzero(np.diff(roles == 0, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(content[roles == 0])])
        words = words.dictionary_encode()
        self.vocabulary, self.ids = words.dictionary, words.indices.to_numpy().astype(np.int64)
        piece = np.searchsorted(np.flatnonzero(roles == 2), starts)
        self.goes_on = piece[1:] == piece[:-1]  # whether the next word is in the same piece
        firsts = np.cumsum([0] + [len(t) + 1 for t in found[:-1]])
        self.languages, numbers = np.unique(languages, return_inverse=True)
        self.language = numbers[np.searchsorted(firsts, starts, "right") - 1]
        self.hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in self.vocabulary.to_pylist()], np.uint64)
        self.salts = np.array([xxhash.xxh3_64_intdigest(x) for x in self.languages], np.uint64)

    def word_hashes(self, at: np.ndarray) -> np.ndarray:
        """A hash of the language and the word at each place."""
        return mix(self.hashes[self.ids[at]] + self.salts[self.language[at]])

    def pair_hashes(self, at: np.ndarray) -> np.ndarray:
        """A hash of the language and the two words from each place."""
        return mix(self.hashes[self.ids[at]] * GOLDEN + self.hashes[self.ids[at + 1]] + self.salts[self.language[at]])


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """The words of consecutive texts, about ``SLICE`` bytes at a time; long texts are cut between pieces."""
    held, languages, size = [], [], 0
    for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
        for text, language in zip(texts(batch, "text"), batch.column("lang").to_pylist()):
            start = 0
            while start < len(text):
                end = _next_end(text, start + SLICE)
                part = text[start:end.end() if end else len(text)]
                start += len(part)
                held.append(part)
                languages.append(language)
                size += len(part)
                if size >= SLICE:
                    yield Words(held, languages)
                    held, languages, size = [], [], 0
    if held:
        yield Words(held, languages)


def ranges(hashes: np.ndarray, count: int) -> np.ndarray:
    """The range, from 0 to ``count`` - 1, that each hash lies in."""
    return ((hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)


def cuts(numbers: np.ndarray, count: int) -> Iterator[tuple[int, int, int]]:
    """Each range that occurs in sorted range numbers, with its first row and the one after its last."""
    bounds = np.searchsorted(numbers, np.arange(count + 1))
    for k in np.flatnonzero(np.diff(bounds)):
        yield int(k), int(bounds[k]), int(bounds[k + 1])


def as_rows(found: list[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names)


def count_hashes(count: int, least: int) -> Callable:
    """Counts of words and pairs as ``part, hashes, counts``: packed hashes and numbers up to ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in slices(batches):
            found = np.concatenate((words.word_hashes(np.arange(len(words.ids))), words.pair_hashes(np.flatnonzero(words.goes_on))))
            found, counts = np.unique(found, return_counts=True)
            counts = np.minimum(counts, least).astype(np.uint16)
            yield from as_rows([(k, found[a:b].tobytes(), counts[a:b].tobytes()) for k, a, b in cuts(ranges(found, count), count)],
                               ["part", "hashes", "counts"])

    return run


def frequent_bits(least: int) -> Callable:
    """The filter's bits for the hashes in a partition, as ``first_byte, bits``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[tuple[bytes, bytes]]] = {}
        for batch in batches:
            for part, *packed in zip(*(c.to_pylist() for c in batch.columns)):
                parts.setdefault(part, []).append(packed)
        for packed in parts.values():
            hashes, counts = (np.frombuffer(b"".join(x), kind) for x, kind in zip(zip(*packed), (np.uint64, np.uint16)))
            order = np.argsort(hashes)
            starts = np.flatnonzero(np.diff(hashes[order], prepend=hashes[order[0]] ^ np.uint64(1)))
            frequent = hashes[order[starts]][np.add.reduceat(counts[order].astype(np.int64), starts) >= least]
            if len(frequent):
                bits = (frequent >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                first = int(bits[0]) // 8
                marks = np.zeros(int(bits[-1]) + 1 - 8 * first, bool)
                marks[bits - 8 * first] = True
                yield from as_rows([(first, np.packbits(marks).tobytes())], ["first_byte", "bits"])

    return run


def frequency_filter(docs: DataFrame, count: int, least: int) -> np.ndarray:
    """A bit for each word and pair that may occur ``least`` times; its size never changes."""
    hashes = docs.mapInArrow(count_hashes(count, least), "part long, hashes binary, counts binary")
    marked = hashes.repartition(count, "part").mapInArrow(frequent_bits(least), "first_byte long, bits binary")
    found = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for first, bits in marked.toLocalIterator():
        found[first:first + len(bits)] |= np.frombuffer(bits, np.uint8)
    return found


def passes(marked: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have their bit in the filter."""
    bits = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (marked[bits >> 3] >> (7 - (bits & 7)).astype(np.uint8) & 1).astype(bool)


def phrase_list(words: Words, marked: np.ndarray, longest: int, count: int) -> tuple[np.ndarray, pa.RecordBatch]:
    """Ranges and rows of a slice's phrases: language, words (nulls after the last one), count.

    A row without words has the number of all words of a language.
    """
    size, pairs = len(words.vocabulary), np.flatnonzero(words.goes_on)
    goes_on = np.zeros(len(words.ids), bool)
    goes_on[pairs[passes(marked, words.pair_hashes(pairs))]] = True
    languages = pa.array(words.languages, pa.string())
    parts = [ranges(words.salts, count)]
    columns = [[languages, *[pa.nulls(len(languages), pa.binary())] * longest, pa.array(np.bincount(words.language, minlength=len(languages)), pa.int32())]]
    # Level by level: ``state`` numbers the prefixes that begin at the places ``at``.
    at = np.flatnonzero(passes(marked, words.word_hashes(np.arange(len(words.ids)))))
    state = words.language[at]
    for length in range(1, longest + 1):
        if length > 1:
            kept = goes_on[at + length - 2]
            at, state = at[kept], state[kept]
        if not len(at):
            break
        _, first, state, counts = np.unique(state * size + words.ids[at + length - 1], return_index=True, return_inverse=True, return_counts=True)
        first = at[first]
        parts.append(ranges(words.pair_hashes(first) if length > 1 else words.word_hashes(first), count))
        own = [words.vocabulary.take(pa.array(words.ids[first + i])) if i < length else pa.nulls(len(first), pa.binary()) for i in range(longest)]
        columns.append([languages.take(pa.array(words.language[first])), *own, pa.array(counts, pa.int32())])
    return np.concatenate(parts), pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in zip(*columns)], list(map(str, range(longest + 2))))


def count_phrases(shared, longest: int, count: int) -> Callable:
    """Sorted phrase counts as ``part, list``: each list is an Arrow table of one prefix range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in slices(batches):
            part, table = phrase_list(words, shared.value, longest, count)
            order = np.argsort(part, kind="stable")
            table = table.take(pa.array(order))
            yield from as_rows([(k, packed(table.slice(a, b - a))) for k, a, b in cuts(part[order], count)], ["part", "list"])

    return run


def packed(table: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(table)
    return sink.getvalue().to_pybytes()


class Automaton:
    """States are prefixes and arcs are words; the states of one length are a level.

    ``levels[i]`` holds, for each arc that leads to a prefix of ``i + 1`` symbols, the state it
    leaves, its symbol and its weight, sorted by both. The first symbol is the
    language, and its weight the number of its words.
    """

    def __init__(self, lists: pa.Table):
        """The union of sorted lists of phrases, whose columns are the symbols and a count."""
        *columns, weights = (c.combine_chunks() for c in lists.columns)
        symbols = pa.concat_arrays([c.cast(pa.binary()) for c in columns]).dictionary_encode()
        self.symbols = symbols.dictionary
        numbers = symbols.indices.fill_null(-1).to_numpy().astype(np.int64).reshape(len(columns), -1)
        weights, rows, state = weights.to_numpy(), np.arange(len(lists)), np.zeros(len(lists), np.int64)
        self.levels = []
        for level, symbol in enumerate(numbers):
            rows, state = rows[symbol[rows] >= 0], state[symbol[rows] >= 0]
            arcs, state = np.unique(state * len(self.symbols) + symbol[rows], return_inverse=True)
            ends = numbers[level + 1][rows] < 0 if level + 1 < len(numbers) else np.ones(len(rows), bool)
            weight = np.bincount(state[ends], weights[rows[ends]], len(arcs)).astype(np.int64)
            self.levels.append((*np.divmod(arcs, max(len(self.symbols), 1)), weight))

    def paths(self, least: int = 1) -> Iterator[tuple[list[pa.Array], pa.Array]]:
        """For each length the symbols and weights of the paths that weigh ``least`` or more."""
        path: list[pa.Array] = []
        for origin, symbol, weight in self.levels:
            path = [*(c.take(pa.array(origin)) for c in path), self.symbols.take(pa.array(symbol))]
            heavy = pa.array(weight >= least)
            yield [c.filter(heavy) for c in path], pa.array(weight).filter(heavy)

    def as_list(self) -> pa.Table:
        """All paths as one sorted list."""
        found = []
        for path, weights in self.paths():
            rest = [pa.nulls(len(weights), pa.binary())] * (len(self.levels) - len(path))
            found.append([path[0].cast(pa.string()), *path[1:], *rest, weights])
        return pa.table([pa.chunked_array(c) for c in zip(*found)], list(map(str, range(len(self.levels) + 1))))


def merge(lists: Iterator[pa.Table]) -> Automaton | None:
    """The automaton of all lists. Lists are merged whenever many rows are held."""
    held, rows, limit = [], 0, MERGED
    for found in lists:
        held.append(found.set_column(found.num_columns - 1, str(found.num_columns - 1), found.column(-1).cast(pa.int64())))
        rows += len(found)
        if rows > limit:
            held = [Automaton(pa.concat_tables(held)).as_list()]
            rows = len(held[0])
            limit = MERGED + 2 * rows
    return Automaton(pa.concat_tables(held)) if held else None


def unite(least: int) -> Callable:
    """Frequent phrases of a partition's ranges as ``lang, size, phrase, n``; size 0 has the languages' words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = merge(pa.ipc.open_stream(x.as_buffer()).read_all() for batch in batches for x in batch.column("list"))
        if not automaton:
            return
        for size, ((language, *words), n) in enumerate(automaton.paths(least)):
            if size == 0:
                (language, *_), n = next(automaton.paths())
            phrase = pc.binary_join_element_wise(*words, b" ") if words else pa.array([b""] * len(n), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [language.cast(pa.string()), pa.array(np.full(len(n), size)), phrase.cast(pa.string()), n], ["lang", "size", "phrase", "n"])

    return run


def phrase_counts(docs: DataFrame, text: str = "text", language: str = "lang", longest: int = 3, least: int = 10) -> DataFrame:
    """``lang, size, phrase, n`` for all phrases of up to ``longest`` words that occur ``least`` times.

    Rows of size 0 hold parts of the number of all words of a language.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(text).alias("text"), F.coalesce(F.col(language), F.lit(NO_LANGUAGE)).alias("lang"))
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast(frequency_filter(docs, count, least))
    lists = docs.mapInArrow(count_phrases(shared, longest, count), "part long, list binary")
    return lists.repartition(count, "part").select("list").mapInArrow(unite(least), "lang string, size long, phrase string, n long")


def collocations(docs: DataFrame, text: str = "text", language: str = "lang", longest: int = 3, least: int = 10,
                 inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase that occurs ``a`` times is cut in two where its parts, which occur ``l`` and ``r``
    times, explain it best: ``score`` is the smallest 1,000,000 * a * a / (l * r), rounded down.
    Phrases that mostly (``inside_percent``) occur inside one longer phrase are left out. ``n``
    is the number of the language's words.
    """
    space = Workspace(docs.sparkSession, "collocations")
    counts = space.store(phrase_counts(docs, text, language, longest, least), "counts")
    phrases = counts.where("size > 0").select("lang", "size", "phrase", F.col("n").alias("a"))
    candidates = phrases.where("size > 1").withColumn("words", F.split("phrase", " "))

    def run(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    parts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size").cast("int") - 1))).select(
        "lang", "phrase", "a", "k", run(1, F.col("k")).alias("first"), run(F.col("k") + 1, F.col("size").cast("int") - F.col("k")).alias("rest"))
    known = phrases.select("lang", "phrase", "a")
    cut = parts.join(known.toDF("lang", "first", "l"), ["lang", "first"]).join(known.toDF("lang", "rest", "r"), ["lang", "rest"])
    # Products of counts may need more than 64 bits.
    wide = {c: F.col(c).cast("decimal(16,0)") for c in "alr"}
    cut = cut.withColumns({"above": wide["a"] * wide["a"] * F.lit(1_000_000).cast("decimal(7,0)"), "below": wide["l"] * wide["r"]})
    scored = cut.withColumn("score", F.expr("above div below")).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("best"))

    size = F.col("size").cast("int")
    inner = candidates.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), size - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)))
    inner = inner.groupBy("lang", run(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    free = scored.join(inner, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True)))

    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase"))
    best = free.withColumn("rank", place).where(F.col("rank") <= top)
    words = counts.where("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", F.col("best.score").alias("score"))

"""Removal of long passages that occur more than once in a corpus.

A window is 35 consecutive words of one document. A word is removed if some window that
covers it also starts anywhere else, in another document or in the same one.

Windows are grouped by minimizers: the run of eight words with the lowest hash in a window is
the window's node, and consecutive windows with the same node form a path of the text, at most
28 windows long. Equal windows have equal nodes, so:

1. Paths whose node occurs once hold no repeated window.
2. A node whose occurrences all lie on one and the same path does not branch, and a path
   that occurs twice is repeated as a whole: one joined row settles all its windows.
3. Only paths that occur once, on nodes where several paths meet, are expanded. Their
   windows are read again at their source coordinates and counted one by one, against one
   copy of every other path of the node.

Nodes, paths and windows are compared by 64-bit hashes, paths and windows only within
one node's hash, which leaves 128 bits between different texts.

A null text has no words. Repeated rows count as different documents, so their long
passages go from all of them. Columns other than those named are never read.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickgem.llm.text import extended, hash_runs, hash_spans, hash_words, per_batch, texts
from clickgem.llm.workspace import Workspace

WINDOW = 35
NODE = 8


def paths(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last window, node hash and text hash of each path of a document."""
    if len(words) < WINDOW:
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    runs = hash_runs(words, NODE)
    span = WINDOW - NODE + 1
    lowest = np.lib.stride_tricks.sliding_window_view(runs, span).argmin(1)
    lowest += np.arange(len(lowest))
    first = np.flatnonzero(np.diff(lowest, prepend=-1))
    last = np.append(first[1:], len(lowest)) - 1
    return first, last, runs[lowest[first]], hash_spans(words, first, last + WINDOW)


def find_paths(docs: DataFrame) -> DataFrame:
    """Columns ``key, first, last, node, path`` from ``docs`` with ``key, text``."""

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [paths(hash_words(t)) for t in texts(batch, "text")]
        keys = np.repeat(batch.column("key").to_numpy(), [len(x[0]) for x in found])
        first, last, node, path = (np.concatenate([x[i] for x in found]) for i in range(4))
        return pa.RecordBatch.from_pydict({
            "key": keys, "first": first.astype(np.int32), "last": last.astype(np.int32), "node": node.view(np.int64), "path": path.view(np.int64)})

    return docs.mapInArrow(per_batch(convert), "key long, first int, last int, node long, path long")


def read_windows(sources: DataFrame) -> DataFrame:
    """Columns ``node, window, key, at, single`` for every window of the listed paths.

    ``sources`` has ``key, text, paths``, the latter a list of ``first, last, node, single``.
    """

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        listed = batch.column("paths")
        sizes = np.diff(listed.offsets.to_numpy())
        flat = listed.flatten()
        first, last, node, single = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(4))
        windows, where = [], np.zeros(len(first), np.int64)
        total = row = 0
        for t, size in zip(texts(batch, "text"), sizes):
            own = hash_runs(hash_words(t), WINDOW)
            where[row:row + size] = total
            windows.append(own)
            total, row = total + len(own), row + size
        windows = np.concatenate(windows)
        count = last - first + 1
        source = np.repeat(np.arange(len(first)), count)
        at = np.arange(len(source)) - np.repeat(np.cumsum(count) - count, count) + first[source]
        keys = np.repeat(batch.column("key").to_numpy(), sizes)
        return pa.RecordBatch.from_pydict({
            "node": node[source], "window": windows[where[source] + at].view(np.int64), "key": keys[source],
            "at": at.astype(np.int32), "single": single[source]})

    return sources.select("key", "text", "paths").mapInArrow(per_batch(convert), "node long, window long, key long, at int, single boolean")


def repeated_spans(docs: DataFrame, space: Workspace) -> DataFrame:
    """Columns ``key, spans``: the repeated windows of each text as ``first, last`` pairs."""
    found = space.store(find_paths(docs), "paths")
    nodes = found.groupBy("node").agg(F.count("*").alias("n"), F.min("path").alias("low"), F.max("path").alias("high")).where("n > 1")
    # Stored on its own, so that the join below may split a node with very many paths.
    nodes = space.store(nodes, "nodes")
    shared = space.store(found.join(nodes, "node").select("key", "first", "last", "node", "path", (F.col("low") < F.col("high")).alias("branches")), "shared")
    space.drop("paths")

    meeting = space.store(
        shared.where("branches").groupBy("node", "path")
        .agg(F.count("*").alias("n"), F.min(F.struct("key", "first", "last")).alias("source")), "meeting")
    sources = meeting.select("source.*", "node", (F.col("n") == 1).alias("single")).groupBy("key").agg(
        F.collect_list(F.struct("first", "last", "node", "single")).alias("paths"))
    # Repeated rows share a key; one of them is enough to read its windows.
    windows = space.store(read_windows(docs.join(sources, "key").dropDuplicates(["key"])), "windows")
    again = windows.groupBy("node", "window").agg(F.count("*").alias("n")).where("n > 1").select("node", "window")

    whole = shared.where("not branches").select("key", "first", "last")
    copied = shared.where("branches").join(meeting.where("n > 1").select("node", "path"), ["node", "path"]).select("key", "first", "last")
    single = windows.where("single").join(again, ["node", "window"]).select("key", F.col("at").alias("first"), F.col("at").alias("last"))
    return whole.union(copied).union(single).groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def remove_repeats(docs: DataFrame, text: str = "text", keep: list[str | Column] = (), spare_layout: bool = False) -> DataFrame:
    """Columns ``keep`` of every row, then ``n_words, n_removed, kept_words``.

    ``kept_words`` is the text of the words that stay, joined by single spaces. With
    ``spare_layout`` a text that loses nothing stays as it is.
    """
    key = F.xxhash64(text, *[F.col(c) if isinstance(c, str) else c for c in keep]).alias("key")
    space = Workspace(docs.sparkSession, "repeated_passages")
    spans = space.store(repeated_spans(docs.select(key, F.col(text).alias("text")), space), "spans")

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        listed = batch.column(batch.num_columns - 1)
        offsets = listed.offsets.to_numpy()
        first, last = (listed.values.field(i).to_numpy(zero_copy_only=False) for i in range(2))
        sizes, removed, left = [], [], []
        for row, t in enumerate(texts(batch, "_text")):
            words = t.split()
            own = slice(offsets[row], offsets[row + 1])
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, first[own], 1)
            np.add.at(change, last[own] + WINDOW, -1)
            stays = np.cumsum(change)[:-1] == 0
            gone = len(words) - int(stays.sum())
            sizes.append(len(words))
            removed.append(gone)
            left.append(t if spare_layout and not gone else b" ".join(compress(words, stays.tolist()) if gone else words))
        return pa.RecordBatch.from_arrays(
            [*batch.columns[:-2], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.binary()).cast(pa.string())],
            [*batch.schema.names[:-2], "n_words", "n_removed", "kept_words"])

    schema = extended(docs.select(*keep).schema, "n_words long, n_removed long, kept_words string")
    rows = docs.select(*keep, key.alias("_key"), F.col(text).alias("_text")).join(spans.withColumnRenamed("key", "_key"), "_key", "left").drop("_key")
    return rows.mapInArrow(per_batch(convert), schema)

"""A trie over conversations: which openings they share, and what storing them once saves.

A node is a distinct sequence of first turns; its members are the conversations that begin
with it. Each conversation is read as a stream of turns, and a running digest of roles and
texts names the nodes on its path, so conversations meet at a node without being compared.

Totals over subtrees are rolled up in bands of ``HEIGHT`` levels: a node adds its values to
its ancestors within its own band only, and the nodes on top of the bands, once complete, add
theirs to the ``HEIGHT`` nodes above them. The tops form a trie of their own, ``HEIGHT`` times
lower, which is rolled up in the same way. A node thus makes at most ``HEIGHT`` rows, and the
rounds grow with the logarithm of the longest conversation.

Turns without a number come first; turns with one number are ordered by role and a digest of
their text, and repeated ones count as often as they occur. Null roles and texts are empty ones. Turns
without a conversation id are left out. An empty table has no nodes, not even a root. Other
columns are never read.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickgem.llm.workspace import Workspace

HEIGHT = 8
# Member ids that are hashed as one piece.
IDS = 10_000

ROOT = bytes(16)
PATH = "node binary, conv_id long, depth int, chars long, above array<array<binary>>, last boolean"
TOTALS = ("n_leaves", "saved_tokens")


def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes on each conversation's path, from turns sorted by conversation and place.

    ``above`` leads a node to its ancestors: entry ``i`` holds those whose depth is a multiple
    of ``HEIGHT ** i``, from the top of the band below which the node lies to just above it.
    It has an entry for each such power that divides the node's depth, and one more.
    """
    conv = held = None  # the last node, held back until it is known whether its conversation goes on
    recent: list[list[bytes]] = []
    for batch in batches:
        rows = []
        for conv_id, digest, chars in zip(*(c.to_pylist() for c in batch.columns)):
            if conv_id != conv:
                if held:
                    rows.append((*held, True))
                conv, recent = conv_id, []
                held = (ROOT, conv, 0, 0, [])
            if digest is not None:  # a row without one only says that the conversation exists
                rows.append((*held, False))
                node = hashlib.blake2b(held[0] + digest, digest_size=16).digest()
                depth = held[2] + 1
                held = (node, conv, depth, chars, extend(recent, node, depth))
        if rows:
            yield as_batch(rows)
    if held:
        yield as_batch([(*held, True)])


def extend(recent: list[list[bytes]], node: bytes, depth: int) -> list[list[bytes]]:
    """Put a node on the path and return what lies ``above`` it.

    ``recent[i]`` holds the latest nodes whose depth is a multiple of ``HEIGHT ** i``, back to
    the last one that is on top of a band.
    """
    above = []
    for level in itertools.count():
        if level == len(recent):
            recent.append([ROOT])
        above.append(recent[level])
        if depth % HEIGHT ** (level + 1):
            recent[level] = [*recent[level], node]
            return above
        recent[level] = [node]


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.binary(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.list_(pa.binary())), pa.bool_())
    names = ("node", "conv_id", "depth", "chars", "above", "last")
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def subtree_totals(tree: DataFrame, deepest: int, space: Workspace, level: int = 0) -> DataFrame:
    """``node`` and the sums of the ``TOTALS`` over its subtree.

    ``tree`` has ``node, depth, above`` and the nodes' own values; at ``level`` it holds the
    nodes whose depth is a multiple of ``HEIGHT ** level``.
    """
    step = HEIGHT ** level
    is_top = F.col("depth") % (step * HEIGHT) == 0
    own, higher = F.array("node"), F.try_element_at("above", F.lit(level + 1))
    in_band = add_up(tree, F.when(is_top, own).otherwise(F.concat(own, higher)))
    if deepest < step * HEIGHT:
        return in_band
    in_band = space.store(in_band, f"band_totals_{level}")
    tops = tree.where(is_top).drop(*TOTALS).join(in_band, "node")
    whole = subtree_totals(space.store(tops, f"band_tops_{level}"), deepest, space, level + 1)
    below = tops.where("depth > 0").drop(*TOTALS).join(whole, "node")
    return in_band.union(add_up(below, higher)).groupBy("node").agg(*sums())


def sums() -> list:
    return [F.sum(c).alias(c) for c in TOTALS]


def add_up(rows: DataFrame, receivers) -> DataFrame:
    """Add each row's values to all nodes in ``receivers``."""
    return rows.select(F.explode(receivers).alias("node"), *TOTALS).groupBy("node").agg(*sums())


def id_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted members of nodes as comma-joined pieces: ``node, first, ids``."""
    for batch in batches:
        found: list[tuple[bytes, int, str]] = []
        start, nodes, ids = 0, batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for i in range(1, len(ids) + 1):
            if i == len(ids) or nodes[i] != nodes[start] or i - start == IDS:
                found.append((nodes[start], ids[start], ",".join(map(str, ids[start:i]))))
                start = i
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["node", "first", "ids"])


def hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's joined pieces, which arrive in order: ``node, ends_sha256``."""
    node, running = None, None
    for batch in batches:
        done = []
        for now, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if now == node:
                running.update(b",")
            else:
                if running:
                    done.append((node, running.hexdigest()))
                node, running = now, hashlib.sha256()
            running.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["node", "ends_sha256"])
    if running:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [running.hexdigest()]})


def ends_digest(path: DataFrame) -> DataFrame:
    """``node, ends_sha256`` for the nodes at which conversations end.

    The ids are sorted and joined in ranges, so a node at which very many conversations end
    is spread over tasks; the last step reads a few long pieces of it.
    """
    ends = path.where("last").select("node", "conv_id")
    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(
        id_pieces, "node binary, first long, ids string")
    in_order = pieces.repartition("node").sortWithinPartitions("node", "first").select("node", "ids")
    return in_order.mapInArrow(hash_pieces, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, also: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """One row for each node of the trie over ``turns``.

    ``also`` may name, in ``conv_id``, conversations that have no turns; they are members of
    the root. Columns: ``conv_id`` (the smallest member), ``depth, parent_conv_id, n_convs``
    (members), ``n_children, n_leaves`` (childless nodes in the subtree), ``saved_tokens`` (over
    the subtree, the code points that storing each turn once saves) and ``ends_sha256`` (of the
    ids, in order and joined by commas, of the conversations that end at the node).
    """
    space = Workspace(turns.sparkSession, "prefix_trie")
    role, said = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    digest = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, said)))
    steps = turns.select(
        F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).alias("turn"), role.alias("role"),
        digest.alias("digest"), F.char_length(said).cast("long").alias("chars"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "digest"]
    if also is not None:
        nothing = [F.lit(None).cast(kind).alias(name) for name, kind in steps.dtypes[1:]]
        steps = steps.union(also.select(F.col(conv_id).cast("long"), *nothing))
    in_order = steps.where("conv_id is not null").repartition("conv_id").sortWithinPartitions(*order)
    path = space.store(in_order.select("conv_id", "digest", "chars").mapInArrow(paths, PATH), "paths")

    nodes = path.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("depth").alias("depth"),
        F.first("chars").alias("chars"), F.first("above").alias("above"))
    nodes = space.store(nodes.withColumn("parent", F.element_at(F.try_element_at("above", F.lit(1)), -1)), "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = space.store(
        nodes.join(children, "node", "left").select(
            "node", "conv_id", "depth", "n_convs", "parent", "above", F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.col("n_children").isNull().cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")),
        "tree")
    deepest = tree.agg(F.max("depth")).first()[0] or 0
    totals = subtree_totals(tree.select("node", "depth", "above", *TOTALS), deepest, space)
    found = tree.drop("above", *TOTALS).join(totals, "node").join(ends_digest(path), "node", "left")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return found.join(parents, "parent", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))

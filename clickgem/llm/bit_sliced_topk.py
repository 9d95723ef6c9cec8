"""Exact top-k inner products with a bit-sliced index.

Each component of a vector is turned into the integer ``floor(scale * x)``. The index cuts
the vectors into blocks; in a block, slice ``s`` of an attribute is a bitmap with bit ``s``
of that attribute for every row. A query's weights select which slices to add: for each bit
of the weights, the sums of the selected attributes are added with bitmap arithmetic, where
sums of eight attributes are looked up in tables made once a block. The result is a
bit-sliced score for all rows at once. The best rows are then selected from its most
significant slice downward, and rows tied at the boundary are resolved by their ids.

Vectors that are null, empty or hold a null or non-finite component take no part. Shorter
vectors count as ending in zeros. A repeated id counts once, with its smallest vector. The
query's own id is never among its results; equal scores go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickgem.llm.workspace import Workspace

# Components in a block of vectors: its tables take about 80 MB, whatever the length of a vector.
BLOCK_VALUES = 1 << 21
# Most shards of the index, and the tasks to aim for if each has a fair number of queries.
SHARDS = 32
TASKS = 192
LEAST_QUERIES = 512
# Queries whose bitmaps are added at once.
TOGETHER = 16
# Attributes whose partial sums are tabulated together.
GROUP = 8


def quantise(vectors: DataFrame, vec_id: str, vector: str, scale: int) -> DataFrame:
    """Columns ``id, vector`` (integers) of the vectors that take part."""
    x = F.col("vector")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (
        vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        .where(F.col("id").isNotNull() & (F.size(x) > 0) & finite)
        .select("id", F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("vector"))
        .groupBy("id").agg(F.min("vector").alias("vector"))
    )


def add(a: np.ndarray, b: np.ndarray, width: int, minus: bool = False) -> np.ndarray:
    """``a + b`` or ``a - b`` of bit-sliced numbers in two's complement; slices lie on axis -2."""

    def slice_of(x: np.ndarray, s: int) -> np.ndarray:
        return x[..., min(s, x.shape[-2] - 1), :]

    total = np.empty((*np.broadcast_shapes(a.shape[:-2], b.shape[:-2]), width, a.shape[-1]), np.uint64)
    carry = np.full(total[..., 0, :].shape, np.iinfo(np.uint64).max if minus else 0, np.uint64)
    for s in range(width):
        x, y = slice_of(a, s), slice_of(b, s)
        if minus:
            y = ~y
        different = x ^ y
        total[..., s, :] = different ^ carry
        carry = (x & y) | (carry & different)
    return total


def signed_width(most: int) -> int:
    """Slices that hold every integer from ``-most`` to ``most``."""
    return int(most).bit_length() + 1


class Block:
    """The bit-sliced index of some vectors: tables of the sums of every subset of eight attributes."""

    def __init__(self, vectors: np.ndarray):
        self.rows, self.attributes = vectors.shape
        self.most = max(1, int(np.abs(vectors).max()))
        words = -(-self.rows // 64)
        width = signed_width(self.most)
        padded = np.zeros((words * 64, -(-self.attributes // GROUP) * GROUP), np.int64)
        padded[:self.rows, :self.attributes] = vectors
        bits = (padded.T[:, None, :] >> np.arange(width)[None, :, None]) & 1
        slices = np.packbits(bits.astype(np.uint8), axis=-1, bitorder="little").view(np.uint64)
        self.valid = np.packbits(np.arange(words * 64) < self.rows, bitorder="little").view(np.uint64)
        self.width = signed_width(self.most * GROUP)
        self.tables = []
        for start in range(0, len(slices), GROUP):
            table = np.zeros((1, self.width, words), np.uint64)
            for attribute in slices[start:start + GROUP]:
                table = np.concatenate((table, add(table, attribute, self.width)))
            self.tables.append(table)

    def scores(self, queries: np.ndarray) -> np.ndarray:
        """Bit-sliced inner products of each query (rows of weights) with all vectors."""
        most = max(1, int(np.abs(queries).max()))
        bits = signed_width(most)
        width = min(64, signed_width(int(np.abs(queries).sum(1).max()) * self.most) + 1)
        weights = np.zeros((len(queries), len(self.tables) * GROUP), np.int64)
        weights[:, :queries.shape[1]] = queries
        total = None
        for bit in reversed(range(bits)):
            chosen = (weights >> bit) & 1
            chosen = (chosen.reshape(len(queries), -1, GROUP) << np.arange(GROUP)).sum(2)
            parts = [table[chosen[:, g]] for g, table in enumerate(self.tables)]
            while len(parts) > 1:
                size = parts[0].shape[-2] + 1
                parts = [add(a, b, size) for a, b in zip(parts[::2], parts[1::2])] + parts[len(parts) // 2 * 2:]
            if total is None:  # the sign bit of the weights counts negative
                total = add(np.zeros_like(parts[0]), parts[0], min(width, parts[0].shape[-2] + 1), minus=True)
                continue
            doubled = np.concatenate((np.zeros_like(total[:, :1]), total), 1)
            total = add(doubled, parts[0], min(width, max(doubled.shape[1], parts[0].shape[-2]) + 1))
        return total

    def best(self, scores: np.ndarray, k: int) -> list[np.ndarray]:
        """The rows of the ``k`` highest scores of each query, the first rows of equal ones."""
        sure = np.zeros((len(scores), len(self.valid)), np.uint64)
        open_ = np.repeat(self.valid[None, :], len(scores), 0)
        for s in reversed(range(scores.shape[1])):
            one = scores[:, s] if s < scores.shape[1] - 1 else ~scores[:, s]
            upper = open_ & one
            enough = np.bitwise_count(sure | upper).sum(1) >= k
            sure = np.where(enough[:, None], sure, sure | upper)
            open_ = np.where(enough[:, None], upper, open_ & ~one)
        found = []
        for own, tied in zip(sure, open_):
            own, tied = (np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little")) for x in (own, tied))
            found.append(np.concatenate((own, tied[:k - len(own)])))
        return found


def _matrix(packed: bytes, kind: str, rows: int) -> np.ndarray:
    return np.frombuffer(packed, kind).reshape(rows, -1).astype(np.int64)


def _pack(rows: DataFrame, block: Column) -> DataFrame:
    """One row for each block: ``block``, its ids in order and its vectors as one matrix of small integers."""

    def convert(key, table):
        table = table.sort_by("id")
        vectors = table.column("vector").combine_chunks()
        lengths = pc.list_value_length(vectors).to_numpy()
        matrix = np.zeros((len(lengths), lengths.max()), np.int64)
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
        kind = next(k for k in ("<i1", "<i2", "<i4", "<i8") if (matrix.astype(k) == matrix).all())
        ids = pa.array([table.column("id").to_numpy()], pa.list_(pa.int64()))
        return pa.table({"block": [key[0].as_py()], "ids": ids, "kind": [kind], "packed": pa.array([matrix.astype(kind).tobytes()], pa.binary())})

    return rows.withColumn("block", block).groupBy("block").applyInArrow(convert, "block long, ids array<long>, kind string, packed binary")


def _first(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """Of parallel arrays ``query_id, vec_id, score``, the ``k`` best of each query."""
    query, vec, score = found
    order = np.lexsort((vec, ~score, query))
    query = query[order]
    kept = order[np.arange(len(order)) - np.searchsorted(query, query) < k]
    return [x[kept] for x in found]


def top_k(vectors: DataFrame, is_query: Column, k: int, vec_id: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """Columns ``query_id, rank`` (from 1) ``, vec_id, score`` of the ``k`` best vectors for each query.

    ``is_query`` is a condition on the column ``id``. The index is dealt into shards of whole
    blocks, the queries into parts; a task searches one shard for one part and passes on ``k``
    rows a query. Both sides reach it by a shuffle: copies for each shard or part are never broadcast.
    """
    space = Workspace(vectors.sparkSession, "top_k")
    rows = space.store(quantise(vectors, vec_id, vector, scale), "vectors")
    asked = rows.where(is_query)
    values = F.coalesce(F.sum(F.size("vector")), F.lit(0))
    blocks = max(1, -(-rows.agg(values).first()[0] // BLOCK_VALUES))
    shards = min(blocks, SHARDS)
    n_asked, asked_values = asked.agg(F.count(F.lit(1)), values).first()
    parts = max(1, -(-asked_values // BLOCK_VALUES), min(-(-n_asked // LEAST_QUERIES), -(-TASKS // shards)))
    index = space.store(_pack(rows, F.pmod(F.xxhash64("id"), F.lit(blocks))), "index")
    queries = space.store(_pack(asked, F.pmod(F.xxhash64("id", F.lit(1)), F.lit(parts))), "queries")

    def search(queries: pa.Table, index: pa.Table) -> pa.Table:
        best = [np.zeros(0, np.int64)] * 3
        for part in queries.to_pylist():  # at most one row
            query_ids = part["ids"]
            asked = _matrix(part["packed"], part["kind"], len(query_ids))
            for row in range(index.num_rows):
                ids, kind, packed = (index.column(name)[row] for name in ("ids", "kind", "packed"))
                ids = ids.values.to_numpy()
                matrix = _matrix(packed.as_py(), kind.as_py(), len(ids))
                block, size = Block(matrix), min(asked.shape[1], matrix.shape[1])
                found = [best]
                for start in range(0, len(asked), TOGETHER):
                    together = asked[start:start + TOGETHER, :size]
                    # One more than asked for, as the query itself may be in the block.
                    for query, own, near in zip(query_ids[start:], together, block.best(block.scores(together), k + 1)):
                        near = near[ids[near] != query]
                        found.append([np.full(len(near), query), ids[near], matrix[near, :size] @ own])
                best = _first([np.concatenate(x) for x in zip(*found)], k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), best)))

    def cells(packed: DataFrame, first: Column, n: int, step: int) -> GroupedData:
        """``packed`` once for each of ``n`` cells, by cell."""
        numbers = F.sequence(first, first + (n - 1) * step, F.lit(step).cast("long"))
        # More partitions than cells, so that few cells share one.
        return packed.withColumn("cell", F.explode(numbers)).repartition(4 * shards * parts, "cell").groupBy("cell")

    # The cell of a shard and a part is numbered shard * parts + part.
    found = cells(queries, F.col("block"), shards, parts).cogroup(
        cells(index, F.col("block") % shards * parts, parts, 1)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )

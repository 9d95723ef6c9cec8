"""Byte-level BPE encoding and decoding with a bitmap queue over merge ranks.

Texts are cut at spaces between visible characters, where no token can cross, and the ids
of each such chunk are remembered. The chunks that are new in a batch are cut into
pre-tokens and merged together, through one queue: each merge rank has a bucket of linked
list positions, two levels of bitmaps mark the ranks in use, and the lowest set bit gives
the next merge. A position whose pair has changed since is skipped when its turn comes. A
merge costs the same however long its pre-token is, so very long ones do not slow down.

Null text is encoded as empty text. Special tokens are never produced. Columns other than
those named are never read.
"""

from __future__ import annotations

import base64
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickgem.llm.text import CHUNKS, extended, per_batch, per_slice, texts

# How a text is cut into pre-tokens: English endings, then words, numbers and symbols with
# the space before them, then white space.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Chunks, and pre-tokens, after which a Python worker forgets those it has not met of late, and
# the longest that it remembers.
REMEMBERED = 250_000
LONGEST_REMEMBERED = 40

WIDTH = 256


class RankQueue:
    """Positions by merge rank; the lowest rank comes first."""

    def __init__(self):
        self.top = 0
        self.leaves = [0] * WIDTH
        self.buckets: dict[int, list[int]] = {}

    def put(self, rank: int, positions: list[int]) -> None:
        self.buckets.setdefault(rank, []).extend(positions)
        high, low = divmod(rank, WIDTH)
        if high >= len(self.leaves):
            self.leaves.extend([0] * (high + 1 - len(self.leaves)))
        self.leaves[high] |= 1 << low
        self.top |= 1 << high

    def pop(self) -> tuple[int, list[int]]:
        """The lowest rank in use with its positions in order; they leave the queue."""
        high = (self.top & -self.top).bit_length() - 1
        leaf = self.leaves[high]
        self.leaves[high] = leaf & (leaf - 1)
        if not self.leaves[high]:
            self.top &= self.top - 1
        rank = high * WIDTH + (leaf & -leaf).bit_length() - 1
        return rank, sorted(self.buckets.pop(rank))


class ByteBpe:
    """An encoder for one vocabulary; it is sent to the workers and keeps its memory there."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pre_token = regex.compile(PRE_TOKEN)
        # Ids by chunk and by pre-token, each in a newer and an older half.
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        self.merged: dict[bytes, bytes] = {}
        self.merged_before: dict[bytes, bytes] = {}
        # For each two tokens that make up a third one its rank, which is also its id.
        self.pairs = {
            ranks[token[:i]] << 32 | ranks[token[i:]]: rank for token, rank in ranks.items()
            for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        self.byte_pairs = np.array([self.pairs.get(a << 32 | b, -1) for a in self.bytes.tolist() for b in self.bytes.tolist()])
        self.tokens = {rank: token for token, rank in ranks.items()}

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Read a file with a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def __reduce__(self):
        return ByteBpe, (self.ranks,)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each pre-token."""
        sizes = list(map(len, pieces))
        content = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64)
        owner = np.repeat(np.arange(len(pieces)), sizes)
        first = np.full(len(content), -1)
        first[:-1] = np.where(owner[1:] == owner[:-1], self.byte_pairs[content[:-1] << 8 | content[1:]], -1)
        # Lists by position; a token stands at its first byte. One more entry belongs to no piece.
        ids, piece, rank_at = self.bytes[content].tolist(), [*owner.tolist(), -1], first.tolist()
        end, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids)))
        queue, pairs = RankQueue(), self.pairs.get
        buckets = queue.buckets
        order = np.argsort(first, kind="stable")
        order = order[np.searchsorted(first[order], 0):]
        for positions in np.split(order, np.flatnonzero(np.diff(first[order])) + 1) if len(order) else ():
            queue.put(rank_at[positions[0]], positions.tolist())

        while queue.top:
            rank, positions = queue.pop()
            later, waiting = [], -1
            for p in positions:
                if rank_at[p] != rank:
                    continue
                own = piece[p]
                if own == waiting:  # a lower rank has come up in this piece
                    later.append(p)
                    continue
                middle = end[p]
                end[p] = stop = end[middle]
                ids[p] = rank
                rank_at[p] = rank_at[middle] = -1
                if piece[stop] == own:
                    before[stop] = p
                    if (new := pairs(rank << 32 | ids[stop])) is not None:
                        rank_at[p] = new
                        if new in buckets:
                            buckets[new].append(p)
                        else:
                            queue.put(new, [p])
                        if new < rank:
                            waiting = own
                q = before[p]
                if piece[q] == own:
                    if (new := pairs(ids[q] << 32 | rank)) is None:
                        rank_at[q] = -1
                    else:
                        rank_at[q] = new
                        if new in buckets:
                            buckets[new].append(q)
                        else:
                            queue.put(new, [q])
                        if new < rank:
                            waiting = own
            if later:
                queue.put(rank, later)

        found, at = [], 0
        for length in sizes:
            own, stop = [], at + length
            while at < stop:
                own.append(ids[at])
                at = end[at]
            found.append(array("I", own).tobytes())
        return found

    def learn(self, chunks: list[str]) -> None:
        """Work out the ids of new chunks together and remember them."""
        if len(self.merged) > REMEMBERED:
            self.merged_before, self.merged = self.merged, {}
        pieces = [[x.encode() for x in self.pre_token.findall(c)] for c in chunks]
        ranks, merged, older = self.ranks, self.merged, self.merged_before
        new = []
        for x in {x for own in pieces for x in own}.difference(merged):
            if x in ranks:
                merged[x] = array("I", [ranks[x]]).tobytes()
            elif x in older:
                merged[x] = older[x]
            else:
                new.append(x)
        if new:
            merged.update(zip(new, self.merge(new)))
        for chunk, own in zip(chunks, pieces):
            self.known[chunk] = merged[own[0]] if len(own) == 1 else b"".join(map(merged.__getitem__, own))
        for x in new:
            if len(x) > LONGEST_REMEMBERED:
                del merged[x]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as unsigned 32-bit integers in a row, lowest byte first."""
        chunks = [CHUNKS(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.before, self.known = self.known, {}
        known, older = self.known, self.before
        unknown = set().union(*chunks).difference(known)
        seen = unknown.intersection(older)
        known.update(zip(seen, map(older.__getitem__, seen)))
        new = list(unknown.difference(seen))
        self.learn(new)
        ids = [b"".join(map(known.__getitem__, own)) for own in chunks]
        for c in new:
            if len(c) > LONGEST_REMEMBERED:
                del known[c]
        return ids

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode(docs: DataFrame, ranks_file: str, text: str = "text", keep: list[str | Column] = (), decoded: str | None = None) -> DataFrame:
    """Columns ``keep`` of every row, then ``n_tokens`` and ``token_ids``.

    ``token_ids`` holds unsigned 32-bit integers, lowest byte first. With ``decoded`` a column
    of that name follows: the bytes that the ids stand for, decoded in the same pass. The
    driver reads the rank file and sends the vocabulary to the workers.
    """
    model = docs.sparkSession.sparkContext.broadcast(ByteBpe.from_file(ranks_file))

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = model.value.encode([t.decode() for t in texts(batch, "_text")])
        columns = {"n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()), "token_ids": pa.array(ids, pa.binary())}
        if decoded:
            columns[decoded] = pa.array(map(model.value.decode, ids), pa.binary())
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns.values()], [*batch.schema.names[:-1], *columns])

    added = "n_tokens long, token_ids binary" + (f", `{decoded}` binary" if decoded else "")
    schema = extended(docs.select(*keep).schema, added)
    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(per_slice(convert, "_text"), schema)


def decode(encoded: DataFrame, ranks_file: str, ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """All columns, then the bytes that the ids stand for."""
    model = encoded.sparkSession.sparkContext.broadcast(ByteBpe.from_file(ranks_file))

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.append_column(output, pa.array([model.value.decode(x or b"") for x in batch.column(ids).to_pylist()], pa.binary()))

    return encoded.mapInArrow(per_batch(convert), extended(encoded.schema, f"`{output}` binary"))
